"""Mergeable summary statistics that can be stored in place of raw readings.

A moments struct holds the `count`, `total`, `min` and `max` of the non-null values, plus `squares`, the sum of squared
deviations from the mean. The struct is null if there are no readings; all-null readings give a `count` of 0 instead.
"""

from __future__ import annotations

MOMENTS_SCHEMA = (
    "struct<count: bigint, total: double, squares: double, min: double, max: double>"
)


def moments_agg_expr(value: str, condition: str = "true") -> str:
    """Build an aggregate expression for the moments of `value` over rows matching `condition`."""
    values = f"if({condition}, {value}, NULL)"
    return f"""if(bool_or({condition}),
                  struct(count({values}) AS count, sum({values}) AS total,
                         var_pop({values}) * count({values}) AS squares, min({values}) AS min, max({values}) AS max),
                  NULL)"""


def merge_moments_expr(left: str, right: str) -> str:
    """Build an expression that merges two moments structs (Chan et al., 1979), avoiding catastrophic cancellation."""
    count = f"({left}.count + {right}.count)"
    delta = f"({left}.total / {left}.count - {right}.total / {right}.count)"
    squares = f"{left}.squares + {right}.squares + {delta} * {delta} * {left}.count * {right}.count / {count}"
    return f"""CASE WHEN {left}.count > 0 AND {right}.count > 0
                    THEN struct({count} AS count, {left}.total + {right}.total AS total, {squares} AS squares,
                                least({left}.min, {right}.min) AS min, greatest({left}.max, {right}.max) AS max)
                    WHEN {right}.count > 0 THEN {right}
                    ELSE coalesce({left}, {right}) END"""


def merge_moments_agg_expr(moments: str) -> str:
    """Build an aggregate expression that merges a bounded number of moments structs, independent of row order."""
    partials = f"sort_array(collect_list({moments}))"
    return f"aggregate({partials}, CAST(NULL AS {MOMENTS_SCHEMA}), (so_far, part) -> {merge_moments_expr('so_far', 'part')})"


def moments_to_stats_expr(moments: str) -> str:
    """Build a struct of `count`, `mean`, sample `std`, `min` and `max`, matching a `rolling_stats` lookback."""
    count = f"{moments}.count"
    stddev = f"if({moments}.min = {moments}.max, 0D, sqrt({moments}.squares / ({count} - 1)))"
    return f"""if({moments} IS NULL, NULL,
                  struct({count} AS count, try_divide({moments}.total, {count}) AS mean,
                         if({count} > 1, {stddev}, NULL) AS std, {moments}.min AS min, {moments}.max AS max))"""
