"""Utilities for creating, reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.functions.values import literal, named

# Number of narrow rows that a task can comfortably sort or aggregate in memory.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_needed(
    df: DataFrame, num_partitions: int | None, *columns: str
) -> DataFrame:
    """Repartition by `columns` if `num_partitions` is set; otherwise return the input unchanged."""
    return df.repartition(num_partitions, *columns) if num_partitions else df


def merge_summaries(
    summaries: Iterable[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries without a join. Each must have its own value columns and at most one row per group."""
    unioned = union_all(summaries)
    return unioned.groupBy(*by).agg(
        *named(**{name: f"max({name})" for name in unioned.columns if name not in by})
    )


def melt(
    df: DataFrame,
    ids: Sequence[str],
    key_col: str,
    value_col: str,
    exprs: Mapping[str | int, str],
) -> DataFrame:
    """Unpivot to one row per entry of `exprs`, with its key in `key_col` and its value in `value_col`."""
    structs = ", ".join(
        f"struct({literal(key)} AS {key_col}, {expr} AS {value_col})"
        for key, expr in exprs.items()
    )
    return df.selectExpr(*ids, f"inline(array({structs}))")


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute multiple rows of global aggregates in a single scan, even if the input is empty."""
    structs = ", ".join(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in row.items())})"
        for row in rows
    )
    return df.selectExpr(f"array({structs}) AS _rows").selectExpr("inline(_rows)")


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its exact size.

    Rows given as mappings are matched by column name, and missing keys become null.
    """
    fields = StructType.fromDDL(schema).fields
    rows = [
        [row.get(field.name) for field in fields] if isinstance(row, Mapping) else row
        for row in rows
    ]
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(fields)]
    )
    columns = ", ".join(
        f"CAST(col{position} AS {field.dataType.simpleString()}) AS `{field.name}`"
        for position, field in enumerate(fields, 1)
    )
    return spark.sql(f"SELECT {columns} FROM VALUES {values} WHERE {bool(rows)}")


def fill_missing_groups(
    summary: DataFrame, groups: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Return a summary row for every group in `groups`, filling nulls in the `zero` columns with 0."""
    joined = groups.join(summary, groups.columns, "left")
    return joined.fillna(0, list(zero)) if zero else joined


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"missing {description}: {', '.join(missing)}")
