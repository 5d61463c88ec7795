"""Data profiling queries for a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import HOLDOUT_START, TEST_START
from wardlight.exploration import cohort, delivery, events, matrix
from wardlight.features.blocks import get_feature_names
from wardlight.features.history import ADMISSIONS
from wardlight.features.matrices import fortnightly, weekly
from wardlight.operators.frames import union_all
from wardlight.plans import partitioning
from wardlight.plans.exploration import audit_delivery, explore_delivery
from wardlight.sources.records import Records
from wardlight.sources.scratch import new_scratch_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles of a delivery as tables and return an index of them."""
    return explore_delivery(Records(spark, data_dir), new_scratch_folder(spark))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and null count of every column in every raw table."""
    return delivery.table_profile(Records(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns that features and labels depend on."""
    return delivery.category_counts(Records(spark, data_dir))


def top_codes_and_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent diagnosis codes and transfer reasons, and the largest facilities."""
    return delivery.top_lists(Records(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's resident, facility and date coverage, and how much of it is retracted."""
    return delivery.source_coverage(Records(spark, data_dir))


def entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data entry lag, to validate the one-day gap before each window."""
    return delivery.entry_lag(Records(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the resident coverage and vocabulary size of the large tables."""
    return delivery.estimate_distinct_counts(Records(spark, data_dir))


def describe_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw distribution of each vital type with exact quartiles, to help spot outliers."""
    return cohort.vital_distributions(Records(spark, data_dir))


def approx_vitals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each vital type, as a cheap check of the clamping ranges."""
    return cohort.estimate_vital_quantiles(Records(spark, data_dir))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status counts, age at admission and length of completed stays."""
    return cohort.cohort_profile(Records(spark, data_dir))


def cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of age at admission and length of stay."""
    return cohort.cohort_histograms(Records(spark, data_dir))


def medication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missed and refused doses, and the number of distinct drugs per resident."""
    return cohort.medication_profile(Records(spark, data_dir))


def mobility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessed resident's mean dependence across four mobility activities."""
    return cohort.compute_mobility_scores(Records(spark, data_dir))


def mobility_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of mobility scores across assessed residents."""
    return cohort.mobility_distribution(Records(spark, data_dir))


def transfer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unplanned and emergency hospital transfers, which determine what counts as a return to hospital."""
    return events.transfer_profile(Records(spark, data_dir))


def event_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of residents who ever had each event type, and how often they had it."""
    return events.event_prevalence(Records(spark, data_dir))


def monthly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per calendar month since 2019."""
    return events.monthly_incidents(Records(spark, data_dir))


def label_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance per target at resident-month level, to assess which targets can be modelled."""
    return events.label_feasibility(Records(spark, data_dir))


def claim_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and claim cost per type, as annual exposure and potential savings per 100 residents."""
    return events.claim_exposure(Records(spark, data_dir))


def event_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the episodes recorded as hospital transfers and as facility admissions."""
    return events.transfer_admission_overlap(Records(spark, data_dir))


def incident_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with its injuries and any unplanned transfer that followed it."""
    return events.incident_outcomes(Records(spark, data_dir))


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate and mean of every feature and label in the weekly matrix."""
    spec = weekly()
    return matrix.profile_columns(
        spec.build(Records(spark, data_dir)), spec.feature_names, spec.label_names
    )


def feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in each target's rate when an admission feature is present, using pre-holdout data."""
    records = Records(spark, data_dir)
    return union_all(
        matrix.compute_feature_lift(
            spec.labelled_windows(records, [ADMISSIONS]),
            spec.label_names,
            get_feature_names([ADMISSIONS]),
        )
        for spec in (weekly(end=HOLDOUT_START), fortnightly(end=HOLDOUT_START))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every table in the directory, including unknown ones, for nulls, duplicate keys and broken foreign keys."""
    return audit_delivery(Records(spark, data_dir), new_scratch_folder(spark))


def partition_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw tables unchanged, partitioned by calendar month, and summarize each table's partitions."""
    return partitioning.partition_delivery(
        Records(spark, data_dir), new_scratch_folder(spark)
    )


def _build_monthly_store(spark: SparkSession, data_dir: str) -> Records:
    return partitioning.write_monthly_store(
        Records(spark, data_dir), new_scratch_folder(spark)
    )


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table over the test period, reading only the matching month partitions."""
    return partitioning.summarize_table_spans(
        partitioning.slice_records(
            _build_monthly_store(spark, data_dir), TEST_START, HOLDOUT_START
        )
    )


def snapshot_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's records before the test period, pruning all later month partitions."""
    return partitioning.summarize_table_spans(
        partitioning.slice_records(
            _build_monthly_store(spark, data_dir), end=TEST_START
        )
    )
