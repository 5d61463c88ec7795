"""Cohort statistics: resident age, length of stay, vital signs, medication and mobility."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.features.assessments import MEAN_DEPENDENCE_EXPR, get_mobility_responses
from wardlight.features.history import DAYS_PER_YEAR
from wardlight.functions.times import calendar_days_between
from wardlight.functions.values import finite_or_null, literal, map_lookup, named
from wardlight.operators import statistics
from wardlight.operators.frames import melt, merge_summaries
from wardlight.sources.records import Records

HISTOGRAM_BINS = {"age": 30, "stay": 50}
PERCENTILES = (1, 25, 50, 75, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 5_000

_DISTRIBUTION_COLUMNS = (
    "value_count",
    "null_count",
    "value_mean",
    "value_std",
    "value_min",
    "p25",
    "p50",
    "p75",
    "value_max",
)
_DURATION_DAYS_EXPRS = {
    "age": calendar_days_between("date_of_birth", "admission_date"),
    "stay": calendar_days_between("admission_date", "discharge_date"),
}
_DAYS_PER_UNIT = {"age": DAYS_PER_YEAR, "stay": 1.0}


def cohort_profile(records: Records) -> DataFrame:
    """Return a one-row summary of status counts, age at admission (years) and length of completed stays (days)."""
    counts = records.residents.agg(
        *named(
            n_residents="count(*)",
            n_facilities="count(DISTINCT facility_id)",
            n_discharged="count(discharge_date)",
            n_deceased="count(deceased_date)",
            n_outpatient="count_if(outpatient)",
            n_active="count_if(discharge_date IS NULL)",
        )
    )
    durations = melt(records.residents, [], "measure", "days", _DURATION_DAYS_EXPRS)
    stats = statistics.describe(durations, ["measure"], "days", discrete=True)
    stat_columns = {
        "mean": "value_mean",
        "std": "value_std",
        "min": "value_min",
        "median": "p50",
        "max": "value_max",
    }
    duration_stats = stats.selectExpr(
        *(
            f"if(measure = '{measure}', {column} / {literal(days_per_unit)}, NULL) AS {measure}_{name}"
            for measure, days_per_unit in _DAYS_PER_UNIT.items()
            for name, column in stat_columns.items()
        )
    )
    return merge_summaries([counts, duration_stats])


def cohort_histograms(records: Records) -> DataFrame:
    """Compute equal-width histograms of age at admission and length of stay, for stays of at least one day."""
    durations = melt(
        records.residents, [], "measure", "days", _DURATION_DAYS_EXPRS
    ).filter("measure = 'age' OR days > 0")
    bins = map_lookup("measure", HISTOGRAM_BINS)
    days_per_unit = map_lookup("measure", _DAYS_PER_UNIT)
    return statistics.compute_histograms(
        durations, ["measure"], "days", bins, days_per_unit
    ).withColumnRenamed("n_rows", "n_residents")


def _get_vital_readings(records: Records) -> DataFrame:
    vitals = records.valid("vitals").filter("vital_type IS NOT NULL")
    return vitals.selectExpr("vital_type", f"{finite_or_null('value')} AS value")


def vital_distributions(records: Records) -> DataFrame:
    """Summarize the unclamped distribution of each vital type, with exact quartiles."""
    return statistics.describe(
        _get_vital_readings(records), ["vital_type"], "value"
    ).selectExpr("vital_type", *_DISTRIBUTION_COLUMNS)


def estimate_vital_quantiles(records: Records) -> DataFrame:
    """Compute approximate quartiles and tail percentiles per vital type. Only the sketches are shuffled."""
    quantiles_sql = ", ".join(literal(percentile / 100) for percentile in PERCENTILES)
    approx_quantiles = (
        _get_vital_readings(records)
        .filter("value IS NOT NULL")
        .groupBy("vital_type")
        .agg(
            *named(
                value_count="count(*)",
                estimates=f"percentile_approx(value, array({quantiles_sql}), {_SKETCH_ACCURACY})",
            )
        )
    )
    estimate_exprs = {
        percentile: f"estimates[{index}]"
        for index, percentile in enumerate(PERCENTILES)
    }
    return melt(
        approx_quantiles,
        ["vital_type", "value_count"],
        "percentile",
        "estimate",
        estimate_exprs,
    ).selectExpr("vital_type", "percentile", "value_count", "estimate")


def medication_profile(records: Records) -> DataFrame:
    """Return a one-row summary of missed and refused dose rates and distinct drug counts per resident."""
    dose_aggs = {
        "doses": "count(*)",
        "missed": "count_if(status = 'Missed')",
        "refused": "count_if(status = 'Refused')",
    }
    per_resident = (
        records.raw("medications")
        .groupBy("resident_id", "description")
        .agg(*named(**dose_aggs))
        .groupBy("resident_id")
        .agg(*named(drugs="count(*)", **{name: f"sum({name})" for name in dose_aggs}))
        .selectExpr("*", "resident_id IS NOT NULL AS known")
    )
    sum_exprs = {
        **{name: name for name in dose_aggs},
        **{f"over_{threshold}": f"int(drugs > {threshold})" for threshold in (10, 20)},
    }
    return statistics.describe(
        per_resident, ["known"], "drugs", discrete=True, sums=sum_exprs
    ).agg(
        *named(
            n_doses="coalesce(sum(doses), 0L)",
            missed_share="try_divide(sum(missed), sum(doses))",
            refused_share="try_divide(sum(refused), sum(doses))",
            n_residents="coalesce(max(value_count) FILTER (WHERE known), 0L)",
            mean_drugs="max(value_mean) FILTER (WHERE known)",
            median_drugs="max(p50) FILTER (WHERE known)",
            max_drugs="max(value_max) FILTER (WHERE known)",
            residents_over_10="coalesce(max(over_10) FILTER (WHERE known), 0L)",
            residents_over_20="coalesce(max(over_20) FILTER (WHERE known), 0L)",
        )
    )


def compute_mobility_scores(records: Records) -> DataFrame:
    """Compute each assessed resident's mean dependence score (0 to 4) across the mobility activities."""
    per_resident = get_mobility_responses(records).groupBy("resident_id")
    return per_resident.agg(
        *named(n_responses="count(*)", mean_mobility_adl=MEAN_DEPENDENCE_EXPR)
    )


def mobility_distribution(records: Records) -> DataFrame:
    """Return a one-row summary of the assessed residents' mobility scores, with exact quartiles."""
    stats = statistics.describe(
        compute_mobility_scores(records), [], "mean_mobility_adl"
    )
    return (
        stats.selectExpr(*_DISTRIBUTION_COLUMNS)
        .drop("null_count")
        .fillna(0, ["value_count"])
    )
