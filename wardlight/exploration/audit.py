"""Data quality checks for nulls, duplicate keys and foreign key violations in any delivered table, known or not."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions.values import named
from wardlight.operators.frames import merge_summaries, create_local_frame
from wardlight.sources.records import Records

AUDIT_SCHEMA = """table_name string, n_rows bigint, n_columns int, null_cells bigint, key_column string, repeated_keys bigint,
    unlinked_resident_rows bigint, unlinked_facility_rows bigint, unlinked_incident_rows bigint,
    facility_mismatch_rows bigint"""
COLUMN_PROFILE_SCHEMA = "table_name string, column_position int, column_name string, data_type string, null_count bigint"

# Maps each entity to the parent table that holds its valid IDs.
_PARENT_TABLES = {
    "resident": "residents",
    "facility": "residents",
    "incident": "incidents",
}


def _ids(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*(f"string({column}) AS {column}" for column in columns))


def _listed(records: Records, name: str, *columns: str) -> DataFrame:
    """Return a parent table's ID columns, or an empty DataFrame if the table is not in the delivery."""
    if not records.has(name):
        return create_local_frame(
            records.spark, [], ", ".join(f"{column} string" for column in columns)
        )
    return _ids(records.raw(name), *columns)


def _find_foreign_key_violations(
    records: Records, df: DataFrame
) -> dict[str, DataFrame]:
    """Return the violating IDs and their row `count` for each check that applies to the table's columns.

    Rows are aggregated by ID before joining, so residents with many rows do not skew the join.
    """
    violations = {}
    for entity, name in _PARENT_TABLES.items():
        if (column := f"{entity}_id") in df.columns:
            counts_df = _ids(df, column).groupBy(column).count()
            valid_ids_df = _listed(records, name, column).distinct()
            violations[f"unlinked_{entity}_rows"] = counts_df.join(
                valid_ids_df, column, "left_anti"
            )
    if {"resident_id", "facility_id"} <= set(df.columns):
        residents_df = _listed(
            records, "residents", "resident_id", "facility_id"
        ).withColumnRenamed("facility_id", "home")
        counts_df = (
            _ids(df, "resident_id", "facility_id")
            .groupBy("resident_id", "facility_id")
            .count()
        )
        violations["facility_mismatch_rows"] = counts_df.join(
            residents_df, "resident_id"
        ).filter("facility_id != home")
    return violations


def audit_table(records: Records, name: str) -> tuple[dict, list[tuple]]:
    """Return a table's `AUDIT_SCHEMA` row and `COLUMN_PROFILE_SCHEMA` rows, treating the first column as its key."""
    df = records.delivered(name)
    # Use positional aliases because source column names can contain arbitrary characters.
    aliases = [f"c{position}" for position in range(len(df.columns))]
    aliased_df = df.toDF(*aliases)
    violations = _find_foreign_key_violations(records, df)
    metric_dfs = [
        aliased_df.agg(
            *named(
                n_rows="count(*)",
                **{column: f"count(*) - count({column})" for column in aliases},
            )
        ),
        aliased_df.agg(*named(repeated_keys="count(c0) - count(DISTINCT c0)")),
        *(
            violation_df.agg(*named(**{check: "coalesce(sum(count), 0)"}))
            for check, violation_df in violations.items()
        ),
    ]
    metrics = merge_summaries(metric_dfs).first().asDict()
    null_counts = [metrics[column] for column in aliases]
    summary = {
        "table_name": name,
        "n_columns": len(aliases),
        "null_cells": sum(null_counts),
        "key_column": df.columns[0],
    }
    return summary | metrics, [
        (name, position + 1, *column, null_counts[position])
        for position, column in enumerate(df.dtypes)
    ]
