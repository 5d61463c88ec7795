"""Mix sources to target weights with token-level precision, without splitting documents.

Each source is first repeated for as many full epochs as fit in its target. Filling the remainder is a subset-sum
problem, solved on the source's histogram of exact lengths rather than on individual documents. Seeded sampling
then selects the required number of documents of each length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.operators.ordering import rank_within_groups, running_totals
from wardlight.sources.scratch import stored

# Token budgets reserved for the knapsack solver. Larger ones are tried only if no exact fit is found.
_KNAPSACK_RESERVES = (1 << 13, 1 << 17, 1 << 21)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per length for the reachable total closest to the budget, preferring the lower on a tie.

    Each count is split into bundles of 1, 2, 4 and so on, so the work is logarithmic in the count. Bundles are
    tried in random order, and the DP table records which one first reached each total.
    """
    target = math.ceil(budget - 0.5)
    max_total = min(math.floor(2 * budget), target + int(lengths.max()))
    bundles = []
    for index, count in enumerate(np.minimum(counts, max_total // lengths).tolist()):
        num_powers = (count + 1).bit_length() - 1
        bundles += [
            (index, bundle_size)
            for bundle_size in (
                *(1 << power for power in range(num_powers)),
                count + 1 - (1 << num_powers),
            )
            if bundle_size
        ]

    reachable = np.zeros(max_total + 1, bool)
    reached_by = np.zeros(max_total + 1, np.int32)
    reachable[0] = True
    for bundle_index in rng.permutation(len(bundles)).tolist():
        if reachable[target]:
            break
        tokens = int(lengths[bundles[bundle_index][0]]) * bundles[bundle_index][1]
        new_totals = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_totals], reached_by[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, bundle_size = bundles[reached_by[total]]
        selected[index] += bundle_size
        total -= lengths[index] * bundle_size
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select so the token total is closest to the budget.

    Every length is first sampled at the same rate to preserve the source's length distribution. This leaves a
    reserved part of the budget, which is filled by solving a bounded knapsack problem.
    """
    best = np.zeros_like(counts)
    for reserve in _KNAPSACK_RESERVES:
        rng = np.random.default_rng(seed)
        proportional_budget = max(budget - reserve, 0)
        cumulative_quotas = (
            np.cumsum(counts) * min(proportional_budget / (lengths @ counts), 1)
            + rng.random()
        )
        selected = np.minimum(
            np.diff(np.floor(cumulative_quotas).astype(np.int64), prepend=0), counts
        )
        # Rounding the count of a long document can shift the total by more than the reserve, so rebalance.
        slack = proportional_budget - lengths @ selected
        for index in rng.permutation(len(lengths)).tolist() * 2:
            if slack < 0 < selected[index]:
                selected[index], slack = selected[index] - 1, slack + lengths[index]
            elif lengths[index] <= slack and selected[index] < counts[index]:
                selected[index], slack = selected[index] + 1, slack - lengths[index]
        selected += _solve_knapsack(
            lengths, counts - selected, max(budget - lengths @ selected, 0), rng
        )
        best = min(
            best,
            selected,
            key=lambda candidate: (
                abs(lengths @ candidate - budget),
                lengths @ candidate,
            ),
        )
        if abs(lengths @ best - budget) <= 0.5 or not proportional_budget:
            break
    return best


def _allocate_source_targets(
    sources_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Each target is the minimum of the source's cap and a common level times its weight. Each source gives a
    candidate level: the remaining budget divided by the remaining weight, assuming that exactly the sources that
    saturate before it are capped. The actual level is the maximum of these candidates.
    """
    sources_df = sources_df.selectExpr(
        "*",
        f"if(weight > 0, {max_epochs} * source_size, 0) AS cap",
        "try_divide(source_size, weight) AS fills_at",
    )
    sum_columns = {"cap": "cap", "weight": "weight", "size": "source_size"}
    cumulative_df = running_totals(
        sources_df, [], ["fills_at", "source"], sum_columns
    ).filter("weight > 0")
    remaining_budget_sql = (
        f"{literal(float(total_share))} * size_total - (cap_running - cap)"
    )
    level = cumulative_df.selectExpr(
        f"max(({remaining_budget_sql}) / (weight_total - weight_running + weight))"
    ).first()[0]
    return sources_df.selectExpr(
        "source",
        "lengths",
        "source_size",
        f"least(double(cap), {literal(level or 0.0)} * weight) AS target",
    )


def _with_source_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(
            F.struct(F.col("source").alias("name")).alias("source")
        ).agg(*named(weight="double(sum(weight))"))
        return sources_df.join(weights_df, "source", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    if not weights or min(weights) < 0:
        raise ValueError("a cycle of weights needs at least one, and none below 0")
    ranked_df = rank_within_groups(
        sources_df.selectExpr("*", "source.name IS NULL AS unnamed"),
        [],
        ["unnamed", "source"],
    )
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked_df.select(
        *sources_df.columns,
        weight_cycle[((F.col("position") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def _row_key(id_column: str, source_column: str, size: Column) -> list[Column]:
    """Return the id, source and size columns. The source is wrapped in a struct to make joins null-safe."""
    return [
        F.col(id_column).alias("id"),
        F.struct(F.col(source_column).alias("name")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ]


def plan_mix(
    documents_df: DataFrame,
    size: Column,
    weights: DataFrame | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, source and `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    The mix size is `total_share` times the total input size, and no row appears more than `max_epochs` times.
    `weights` is either a DataFrame of `source` and `weight`, where missing sources have weight 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. A source's total equals its rounded target
    if its lengths allow, and is otherwise the closest total found. The plan is deterministic given the rows and seed.

    A null source is treated as a regular source. Null or negative sizes count as 0, and such rows are only included
    in their source's full epochs. Rows are never split, regardless of size. Duplicate rows and rows with a null id
    are counted individually. Other columns are ignored, and empty input gives an empty plan.
    """
    rows_df = stored(documents_df.select(*_row_key(id_column, source_column, size)))
    histogram_df = stored(
        rows_df.groupBy("source", "size").agg(*named(count="count(*)"))
    )
    sources_df = histogram_df.groupBy("source").agg(
        *named(lengths="count(*)", source_size="sum(size * count)")
    )
    targets_df = stored(
        _allocate_source_targets(
            stored(_with_source_weights(sources_df, weights)), total_share, max_epochs
        )
    )

    def allocate_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        epochs, remainder = divmod(
            histogram["target"][0].as_py(), max(histogram["source_size"][0].as_py(), 1)
        )
        quota = np.zeros_like(counts)
        positive_mask = lengths > 0
        if remainder:
            quota[positive_mask] = fit_budget(
                lengths[positive_mask], counts[positive_mask], remainder, seed
            )
        return histogram.append_column(
            "epochs", [np.full_like(counts, epochs)]
        ).append_column("quota", [quota])

    # A source with n tokens has fewer than sqrt(2n) distinct lengths, so its histogram fits in a single task.
    joined_df = join_salted(
        histogram_df,
        targets_df.drop("lengths"),
        "source",
        "size",
        select_hot_keys(targets_df, "source", "lengths"),
    )
    schema = joined_df.selectExpr("*", "0L AS epochs", "0L AS quota").schema
    quotas_df = stored(
        joined_df.groupBy("source").applyInArrow(allocate_quotas, schema)
    )
    quotas_df = quotas_df.selectExpr(
        "struct(source, size) AS kind", "* EXCEPT (source, size)"
    )

    candidates_df = rows_df.select("*", F.xxhash64(F.lit(seed), "id").alias("draw"))
    candidates_df = rank_within_groups(
        candidates_df, ["source", "size"], ["draw", "id"]
    ).selectExpr("*", "struct(source, size) AS kind")
    return join_salted(
        candidates_df,
        quotas_df,
        "kind",
        "position",
        select_hot_keys(quotas_df, "kind", "count"),
    ).select(
        F.col("id").alias(id_column),
        F.col("source.name").alias(source_column),
        "size",
        "source_size",
        "target",
        *named(copies="int(epochs + if(position <= quota, 1, 0))"),
    )


def apply_mix(
    documents_df: DataFrame,
    plan_df: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row, with all its columns, according to its `copies` in the plan.

    The plan cannot distinguish rows with the same id, source and size, which can occur with null ids. Their copies
    are split evenly, and a content hash decides which rows get an extra one, so reruns are deterministic.
    """
    copies_df = plan_df.groupBy(
        F.struct(*_row_key(id_column, source_column, F.col("size"))).alias("key")
    )
    copies_df = stored(copies_df.agg(*named(rows="count(*)", copies="sum(copies)")))
    join_key = F.struct(*_row_key(id_column, source_column, size))
    keyed_df = documents_df.select(join_key.alias("key"), F.struct("*").alias("row"))
    keyed_df = keyed_df.selectExpr("*", "xxhash64(string(row)) AS content")
    joined_df = join_salted(
        keyed_df, copies_df, "key", "content", select_hot_keys(copies_df, "key", "rows")
    )
    if not copies_df.filter("rows > 1").isEmpty():
        copies_per_row = F.expr("copies div rows + if(position <= copies % rows, 1, 0)")
        duplicates_df = rank_within_groups(
            stored(joined_df.filter("rows > 1")), ["key"], ["content"]
        ).withColumn("copies", copies_per_row)
        joined_df = joined_df.filter("rows = 1").union(
            duplicates_df.select(joined_df.columns)
        )
    return (
        joined_df.filter("copies > 0")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )
