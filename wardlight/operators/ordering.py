"""Exact ranks and running totals within groups of any size.

A standard window function sorts an entire group in one task. This module range-partitions the rows,
computes totals within each partition, and adds offsets for groups that span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import named
from wardlight.sources.scratch import checkpoint


def parse_sort_keys(order: Sequence[str]) -> list[Column]:
    """Convert column names with an optional ` DESC` suffix to sort expressions."""
    return [
        F.desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else F.asc(key)
        for key in order
    ]


def running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Add `<name>_running` (inclusive cumulative sum) and `<name>_total` (group total) for each weight.

    `order` must define a total ordering within each `by` group, and weights must not be null. Null keys form a group.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = frame.repartitionByRange(*by, *parse_sort_keys(order))
    checkpointed = checkpoint(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _everything"
        )
    )
    group_cols = list(by) or ["_everything"]

    partition_totals = checkpointed.groupBy("_slice", *group_cols).agg(
        *named(**{f"_{name}": f"sum({weight})" for name, weight in weights.items()})
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Only a partition's first and last groups can span partitions, so there are at most two rows per partition.
    offsets = partition_totals.selectExpr(
        f"struct(_slice, {', '.join(group_cols)}) AS _part",
        f"count(*) OVER ({group_window}) AS _slices",
        *(
            f"sum(_{name}) OVER ({preceding_window}) AS _{name}_before"
            for name in weights
        ),
        *(f"sum(_{name}) OVER ({group_window}) AS _{name}_overall" for name in weights),
    ).filter("_slices > 1")

    local_totals = running_totals_in_task(
        checkpointed, ["_slice", *group_cols], order, weights
    )
    joined = local_totals.join(
        F.broadcast(offsets),
        F.expr(f"_part = struct(_slice, {', '.join(group_cols)})"),
        "left",
    )
    return joined.selectExpr(
        *frame.columns,
        *(
            f"{name}_running + coalesce(_{name}_before, 0) AS {name}_running"
            for name in weights
        ),
        *(
            f"coalesce(_{name}_overall, {name}_total) AS {name}_total"
            for name in weights
        ),
    )


def running_totals_in_task(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Compute `running_totals` with a standard window function. Use only for groups of bounded size."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return frame.selectExpr(
        "*",
        *(
            f"sum({weight}) OVER ({window} CURRENT ROW) AS {name}_running"
            for name, weight in weights.items()
        ),
        *(
            f"sum({weight}) OVER ({window} UNBOUNDED FOLLOWING) AS {name}_total"
            for name, weight in weights.items()
        ),
    )


def rank_within_groups(
    frame: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `position` (the 1-based row number within each group) and `group_size`."""
    ranked = running_totals(frame, by, order, {"rows": "1L"})
    return ranked.withColumnsRenamed(
        {"rows_running": "position", "rows_total": "group_size"}
    )


def get_top_rows(frame: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` rows with their `rank`. Each task retains only its local top `n`."""
    top_rows = frame.orderBy(*parse_sort_keys(order)).limit(n)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order)}) AS rank", "*"
    )
