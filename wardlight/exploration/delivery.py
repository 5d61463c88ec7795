"""Profiling of a source data delivery: columns, category values, coverage and data entry lag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardlight.functions.times import full_days_between
from wardlight.functions.values import is_in, literal, named
from wardlight.operators import statistics
from wardlight.operators.frames import (
    melt,
    create_local_frame,
    union_all,
    fill_missing_groups,
)
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES

# The categorical columns that features and labels depend on.
CATEGORY_COLUMNS = {
    "incidents": ("incident_type",),
    "hospital_admissions": ("admission_status",),
    "hospital_transfers": (
        "to_from_type",
        "transfer_outcome",
        "stay_purpose",
        "planned_flag",
        "emergency_flag",
    ),
    "medications": ("status",),
    "vitals": ("vital_type",),
    "needs": ("need_category",),
    "adl_responses": ("response",),
}

# For each large table, the column whose values are not limited to a fixed set.
VOCABULARY_COLUMNS = {
    "vitals": "vital_type",
    "medications": "description",
    "document_tags": "tag_id",
    "needs": "need_type",
    "diagnoses": "icd_10_code",
    "lab_reports": "lab_name",
}

LATE_ENTERED_TABLES = (
    "hospital_admissions",
    "hospital_transfers",
    "incidents",
    "vitals",
    "diagnoses",
    "needs",
    "lab_reports",
    "medications",
)

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def table_profile(records: Records, tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Profile the type, row count and nulls of every column. The tables do not need a declared schema."""
    return union_all(
        statistics.profile_columns(records.raw(name)).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name in tables
    )


def category_counts(records: Records) -> DataFrame:
    """Compute the count and share of each category value. Only retracted incidents are excluded."""
    category_values = union_all(
        melt(
            records.valid(name) if name == "incidents" else records.raw(name),
            [f"{literal(name)} AS table_name"],
            "column_name",
            "value",
            {column: f"string({column})" for column in columns},
        )
        for name, columns in CATEGORY_COLUMNS.items()
    )
    return statistics.value_counts(
        category_values, ["table_name", "column_name"], "value"
    )


def top_lists(records: Records) -> DataFrame:
    """Return the top 20 diagnosis codes, top 10 transfer reasons (excluding "Other") and 10 largest facilities."""
    top_n_specs = (
        (records.valid("diagnoses"), "icd_10_code", 20),
        (
            records.raw("hospital_transfers").filter("transfer_reason != 'Other'"),
            "transfer_reason",
            10,
        ),
        (records.residents, "facility_id", 10),
    )
    return union_all(
        statistics.get_top_values(df, column, limit).selectExpr(
            f"{literal(column)} AS list_name", "*"
        )
        for df, column, limit in top_n_specs
    )


def source_coverage(records: Records) -> DataFrame:
    """Summarize each table's row count, resident and facility coverage, time range and retracted rows."""
    agg_exprs = named(
        n_rows="sum(n_rows)",
        first_time="min(first_time)",
        last_time="max(last_time)",
        struck="sum(struck)",
    )
    retractable_tables = [
        name for name, table in TABLES.items() if "strikeout" in table.columns
    ]

    def build_coverage_rows(name: str) -> DataFrame:
        df = records.raw(name).selectExpr(
            "incident_id" if name == "injuries" else "resident_id",
            "facility_id",
            "1L AS n_rows",
            f"{TABLES[name].time} AS first_time",
            f"{TABLES[name].time} AS last_time",
            f"{'bigint(strikeout)' if name in retractable_tables else '0L'} AS struck",
        )
        if name == "injuries":
            incident_residents = records.raw("incidents").selectExpr(
                "incident_id", "resident_id"
            )
            df = (
                df.groupBy("incident_id", "facility_id")
                .agg(*agg_exprs)
                .join(incident_residents, "incident_id", "left")
            )
        return df.drop("incident_id").selectExpr(f"{literal(name)} AS source", "*")

    summary = (
        union_all(map(build_coverage_rows, TABLES))
        .groupBy("source", "resident_id", "facility_id")
        .agg(*agg_exprs)
        .groupBy("source")
        .agg(
            *agg_exprs,
            *named(
                n_residents="count(DISTINCT resident_id)",
                n_facilities="count(DISTINCT facility_id)",
            ),
        )
    )
    sources = create_local_frame(
        records.spark, [(name,) for name in TABLES], "source string"
    )
    retracted_expr = f"if({is_in('source', retractable_tables)}, struck, NULL)"
    return fill_missing_groups(
        summary, sources, zero=["n_rows", "n_residents", "n_facilities", "struck"]
    ).selectExpr(
        "source",
        "n_rows",
        "n_residents",
        "n_facilities",
        f"try_divide(n_residents, {records.residents.count()}L) AS coverage",
        "try_divide(n_rows, n_residents) AS rows_per_resident",
        "first_time",
        "last_time",
        f"{retracted_expr} AS struck_rows",
        f"try_divide({retracted_expr}, n_rows) AS struck_rate",
    )


def entry_lag(records: Records) -> DataFrame:
    """Summarize the lag between event time and entry time per source, in whole days.

    The feature cutoff is one day before the window start. Longer lags leak records into training that the
    daily run would not yet have. `hospital_stay_gap` is the time from a hospital stay to the admission.
    """
    lag_specs = {
        name: (name, TABLES[name].time, "created_at") for name in LATE_ENTERED_TABLES
    }
    lag_specs["hospital_stay_gap"] = (
        "hospital_admissions",
        "hospital_stay_to",
        "effective_date",
    )
    lags = union_all(
        records.raw(table).selectExpr(
            f"{literal(source)} AS source",
            f"{full_days_between(start_column, end_column)} AS lag",
        )
        for source, (table, start_column, end_column) in lag_specs.items()
    )
    late_flags = {f"over_{days}_days": f"if(lag > {days}, 1L, 0L)" for days in (7, 30)}
    summary = statistics.describe(
        lags, ["source"], "lag", discrete=True, sums=late_flags
    ).selectExpr(
        "source", "value_count AS n_rows", "median AS median_lag_days", *late_flags
    )
    sources = create_local_frame(
        records.spark, [(source,) for source in lag_specs], "source string"
    )
    return fill_missing_groups(summary, sources, zero=["n_rows", *late_flags])


def estimate_distinct_counts(records: Records) -> DataFrame:
    """Estimate distinct residents and vocabulary values in the large tables. Only HyperLogLog sketches are shuffled."""
    columns_by_table = {
        name: ("resident_id", column) for name, column in VOCABULARY_COLUMNS.items()
    }
    # Values are hashed first because the sketch would skip the empty string.
    hashes = union_all(
        melt(
            records.raw(name),
            [f"{literal(name)} AS table_name"],
            "column_name",
            "hash",
            {
                column: f"if({column} IS NULL, NULL, xxhash64({column}))"
                for column in columns
            },
        )
        for name, columns in columns_by_table.items()
    )
    summary = hashes.groupBy("table_name", "column_name").agg(
        *named(
            n_values="count(hash)",
            distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg(hash, {_SKETCH_BITS}))",
        )
    )
    group_keys = [
        (name, column)
        for name, columns in columns_by_table.items()
        for column in columns
    ]
    expected_groups = create_local_frame(
        records.spark, group_keys, "table_name string, column_name string"
    )
    return fill_missing_groups(
        summary, expected_groups, zero=["n_values", "distinct_estimate"]
    )
