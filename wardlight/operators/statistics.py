"""Exact descriptive statistics and frequency tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.operators.frames import aggregate_rows
from wardlight.operators.ordering import (
    running_totals,
    running_totals_in_task,
    get_top_rows,
)


def describe(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    discrete: bool = False,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact statistics of `value` per group from the frequencies of its distinct values.

    The columns are `value_count`, `null_count`, `value_sum`, `value_mean`, sample `value_std`,
    `value_min`, `value_max`, the nearest-rank quartiles `p25`, `p50` (the upper middle value) and
    `p75`, `median` (the mean of the two middle values), and the total of each expression in `sums`.

    Set `discrete` for low-cardinality values, such as days or counts, to process each group in a single task.
    """
    sums = sums or {}
    frequencies_df = df.groupBy(*group_cols, *named(_value=value)).agg(
        *named(
            _rows="count(*)", **{name: f"sum({expr})" for name, expr in sums.items()}
        )
    )
    running_totals_fn = running_totals_in_task if discrete else running_totals
    weights = {
        "n": "if(_value IS NULL, 0L, _rows)",
        "mass": "coalesce(double(_value) * _rows, 0D)",
    }
    cumulative_df = running_totals_fn(frequencies_df, group_cols, ["_value"], weights)

    def value_at(position: str) -> str:
        return f"min(if(n_running > {position}, _value, NULL))"

    sum_of_squares = "sum(_rows * pow(_value - try_divide(mass_total, n_total), 2))"
    return cumulative_df.groupBy(*group_cols).agg(
        *named(
            value_count="max(n_total)",
            null_count="sum(_rows) - max(n_total)",
            value_sum="sum(_value * _rows)",
            value_mean="try_divide(max(mass_total), max(n_total))",
            value_std=f"sqrt(if(min(_value) = max(_value), 0D, {sum_of_squares}) / nullif(max(n_total) - 1, 0))",
            value_min="min(_value)",
            value_max="max(_value)",
            median=f"{value_at('(n_total - 1) div 2')} / 2 + {value_at('n_total div 2')} / 2",
            **{
                f"p{percentile}": value_at(
                    f"((n_total - 1) * {percentile} + 50) div 100"
                )
                for percentile in (25, 50, 75)
            },
            **{name: f"sum({name})" for name in sums},
        )
    )


def compute_histograms(
    df: DataFrame, group_cols: Sequence[str], value: str, bins: str, unit: str = "1D"
) -> DataFrame:
    """Compute an equal-width histogram of a discrete integer `value` per group, including empty bins.

    `bins` and `unit` are SQL expressions over the group columns. Bins are assigned with integer arithmetic and edges are
    reported in multiples of `unit`. The last bin includes its upper edge; a constant value gets a range one unit wide.
    """
    counts_df = (
        df.groupBy(*group_cols, *named(_value=f"bigint({value})"))
        .count()
        .filter("_value IS NOT NULL")
    )
    over_group = f"OVER (PARTITION BY {', '.join(group_cols)})"
    bounded_df = counts_df.selectExpr(
        "*", f"min(_value) {over_group} AS _low", f"max(_value) {over_group} AS _high"
    )
    bin_index = f"if(_low = _high, {bins} div 2, least({bins} - 1, (_value - _low) * {bins} div (_high - _low)))"
    bin_counts_df = (
        bounded_df.groupBy(
            *group_cols, "_low", "_high", *named(_bin=f"int({bin_index})")
        )
        .agg(*named(_rows="sum(count)"))
        .groupBy(*group_cols, "_low", "_high")
        .agg(*named(_filled="map_from_entries(collect_list(struct(_bin, _rows)))"))
    )

    def edge_expr(index: str) -> str:
        interpolated = f"(_low + (_high - _low) * ({index}) / {bins}) / {unit}"
        return f"if(_low = _high, _low / {unit} - 0.5D + ({index}) / {bins}, {interpolated})"

    return bin_counts_df.selectExpr(
        "*", f"explode(sequence(0, {bins} - 1)) AS bin"
    ).selectExpr(
        *group_cols,
        "bin",
        f"{edge_expr('bin')} AS lower_edge",
        f"{edge_expr('bin + 1')} AS upper_edge",
        "coalesce(try_element_at(_filled, bin), 0L) AS n_rows",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count, null count and null rate, using a single scan."""
    profile_exprs = (
        {
            "column_name": literal(name),
            "column_position": literal(position),
            "data_type": literal(dtype),
            "row_count": "count(*)",
            "null_count": f"count(*) - count(`{name}`)",
        }
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    )
    return aggregate_rows(df, profile_exprs).selectExpr(
        "*", "try_divide(null_count, row_count) AS null_rate"
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return `n_rows` and `share` per group and value, including null. The number of groups must be small and bounded."""
    counts_df = df.groupBy(*group_cols, value).agg(*named(n_rows="count(*)"))
    totals_df = counts_df.groupBy(*group_cols).agg(*named(_total="sum(n_rows)"))
    return counts_df.join(F.broadcast(totals_df), list(group_cols)).selectExpr(
        *counts_df.columns, "n_rows / _total AS share"
    )


def get_top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return a column's most frequent values with their `rank`. Ties are ordered by ascending value, nulls first."""
    counts_df = df.groupBy(*named(value=column)).agg(*named(n_rows="count(*)"))
    return get_top_rows(counts_df, ["n_rows DESC", "value"], limit)
