"""Queries for observation windows, labels, feature blocks and feature matrices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import HISTORY_END, HISTORY_START, HOLDOUT_START
from wardlight.features import history, residents, vitals
from wardlight.features.assessments import get_latest_mobility
from wardlight.features.blocks import (
    FeatureBlock,
    build_resident_features,
    build_window_features,
)
from wardlight.features.comorbidity import COMORBIDITY
from wardlight.features.matrices import (
    SCORING_BLOCKS,
    MatrixSpec,
    fortnightly,
    pack,
    study,
    weekly,
)
from wardlight.functions.times import Period
from wardlight.operators.windows import WINDOW_KEY, WindowGrid, get_observed_stays
from wardlight.plans.cleaning import clean_delivery
from wardlight.plans.daily_state import DailyState, replay_daily_runs
from wardlight.plans.matrices import build_matrices, build_study_matrix
from wardlight.plans.scoring_features import (
    backfill_scoring_features,
    build_scoring_features,
    declare_feature_store,
)
from wardlight.sources.records import Records
from wardlight.sources.scratch import new_scratch_folder
from wardlight.sources.workspace import Workspace


def _per_window(
    spark: SparkSession, data_dir: str, block: FeatureBlock, spec: MatrixSpec = weekly()
) -> DataFrame:
    records = Records(spark, data_dir)
    return build_window_features(records, spec.grid(records), [block])


def _materialize_matrix(
    spark: SparkSession, data_dir: str, spec: MatrixSpec
) -> DataFrame:
    (matrix_df,) = build_matrices(
        Records(spark, data_dir), Workspace.scratch(spark), spec
    )
    return pack(matrix_df, spec.blocks)


def _read_history_vitals(records: Records) -> DataFrame:
    return records.within(Period(HISTORY_START, HISTORY_END), ["vitals"]).valid(
        "vitals"
    )


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter invalid rows from the raw tables, write the results and return an audit of dropped rows."""
    return clean_delivery(Records(spark, data_dir), new_scratch_folder(spark))


def clip_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings in the history period, clamping data entry errors to each type's clinical range."""
    return vitals.clamp_readings(
        _read_history_vitals(Records(spark, data_dir)).drop("strikeout", "created_at")
    )


def observation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each admitted resident's stay, clipped to the history period."""
    stays_df = get_observed_stays(
        Records(spark, data_dir).residents, HISTORY_START, HISTORY_END
    )
    return stays_df.selectExpr("resident_id", "facility_id", "obs_start", "obs_end")


def window_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stay into weekly tumbling windows, each with a feature cutoff one day before its start."""
    return weekly().grid(Records(spark, data_dir)).windows()


def as_of_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring window for each resident active at the end of the history period."""
    return WindowGrid.daily(Records(spark, data_dir).residents, HISTORY_END).windows()


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each weekly window with whether a fall or an unplanned hospital transfer occurred."""
    return (
        weekly()
        .labelled_windows(Records(spark, data_dir))
        .drop("facility_id", "feature_cutoff")
    )


def wound_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fortnightly window with whether a wound was reported."""
    return fortnightly().labelled_windows(Records(spark, data_dir))


def age_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resident's age and length of stay at the start of each weekly window."""
    return _per_window(spark, data_dir, history.DEMOGRAPHICS)


def vitals_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics per vital type over the 3, 7 and 14 days before each cutoff, in long format."""
    records = Records(spark, data_dir)
    return vitals.long_vital_stats(
        weekly().grid(records), _read_history_vitals(records)
    )


def vitals_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each vital sign over the 7 and 14 days before each cutoff."""
    records = Records(spark, data_dir)
    return vitals.vital_trends(weekly().grid(records), _read_history_vitals(records))


def flat_vitals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 144 vitals features for each weekly window, one column per feature."""
    return _per_window(spark, data_dir, vitals.build_vitals_block(since=HISTORY_START))


def vitals_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack `flat_vitals_features` into one array per vital type and lookback, plus one flag array per lookback."""
    groups = vitals.build_vital_feature_groups().items()
    array_exprs = (
        f"array({', '.join(feature.name for feature in group)}) AS {name}"
        for name, group in groups
    )
    return flat_vitals_features(spark, data_dir).selectExpr(*WINDOW_KEY, *array_exprs)


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct diagnosis codes and chapters active at each cutoff, and flag high-risk code families."""
    return _per_window(spark, data_dir, history.DIAGNOSES)


def comorbidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 17 Charlson conditions among diagnoses active at each cutoff, and compute the weighted index."""
    return _per_window(spark, data_dir, COMORBIDITY)


def latest_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mobility assessment as of each cutoff, with the change from the previous assessment."""
    records = Records(spark, data_dir)
    return get_latest_mobility(records, weekly().grid(records))


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior falls, wounds and altercations as of each cutoff, over several lookback periods."""
    return _per_window(spark, data_dir, history.INCIDENTS)


def transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior unplanned and emergency hospital transfers as of each cutoff."""
    return _per_window(spark, data_dir, history.UNPLANNED_TRANSFERS)


def admission_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise active and recent admissions at each cutoff, using only rows created by that cutoff."""
    return _per_window(spark, data_dir, history.ADMISSIONS)


def open_needs_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care-plan needs open at each weekly cutoff, by category."""
    return _per_window(spark, data_dir, history.NEEDS_BY_CATEGORY)


def open_needs_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care-plan needs open at each fortnightly cutoff, by keyword match on their text."""
    return _per_window(spark, data_dir, history.NEEDS_BY_KEYWORD, fortnightly())


def lab_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, abnormal and critical lab reports in the 14 and 30 days before each cutoff."""
    return _per_window(spark, data_dir, history.LABS)


def tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the risk tags present in a resident's documents as of each cutoff."""
    return _per_window(spark, data_dir, history.TAGS)


def training_matrix_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the weekly matrix: 223 features with fall and return-to-hospital labels."""
    return _materialize_matrix(spark, data_dir, weekly())


def training_matrix_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fortnightly matrix: 223 features with the wound label."""
    return _materialize_matrix(spark, data_dir, fortnightly())


def training_matrix_as_entered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the point-in-time weekly matrix, using only records created by each cutoff."""
    return _materialize_matrix(spark, data_dir, weekly().as_entered())


def exploration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the study variant of the weekly matrix, with a train/test/holdout split column."""
    return pack(
        build_study_matrix(Records(spark, data_dir), Workspace.scratch(spark)),
        study().blocks,
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write scoring features for residents active at the end of the history period."""
    workspace = Workspace.scratch(spark)
    store = workspace.feature_store("weekly")
    declare_feature_store(spark, store)
    features_df = build_scoring_features(
        Records(spark, data_dir), HISTORY_END, store, workspace.scoring_features
    )
    return pack(features_df, SCORING_BLOCKS)


def scoring_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the dated feature store for every day of the holdout, then run the last day again."""
    records = Records(spark, data_dir)
    output = Workspace.scratch(spark).scoring_features
    backfill_scoring_features(records, HOLDOUT_START, HISTORY_END, output)
    return pack(
        backfill_scoring_features(
            records, HISTORY_END, HISTORY_END, output, replace=True
        ),
        SCORING_BLOCKS,
    )


def daily_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features incrementally for the last three daily runs, each from prior state and one day's new rows."""
    workspace = Workspace.scratch(spark)
    start_date = HISTORY_END - timedelta(days=2)
    state = DailyState(spark, workspace.daily_state, SCORING_BLOCKS)
    records = Records(spark, data_dir)
    return pack(
        replay_daily_runs(
            state, records, start_date, HISTORY_END, workspace.scoring_features
        ),
        SCORING_BLOCKS,
    )


def resident_diagnosis_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each resident's lifetime cognitive, behavioural and mood diagnoses."""
    return build_resident_features(
        Records(spark, data_dir), [residents.LIFETIME_DIAGNOSES]
    )


def resident_tag_need_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each resident's lifetime behavioural document tags and care-need keywords."""
    return build_resident_features(
        Records(spark, data_dir), [residents.LIFETIME_TAGS, residents.LIFETIME_NEEDS]
    )


def altercation_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 39 lifetime features per resident, labelled with whether the resident ever had an altercation."""
    return residents.build_lifetime_dataset(Records(spark, data_dir))


def altercation_dataset_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `altercation_dataset` using only records from before the holdout period."""
    return residents.build_dataset_as_of(Records(spark, data_dir), HOLDOUT_START)
