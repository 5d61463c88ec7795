"""Group sequences into length buckets that minimise padding, and batch each bucket under a fixed token budget."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import is_in, named
from wardlight.operators.joins import HotKeys, select_hot_keys
from wardlight.operators.ordering import rank_within_groups
from wardlight.sources.scratch import stored


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending padded lengths that minimise total padding for a length histogram.

    Uses dynamic programming with the convex hull trick. With `cum_counts[i]` sequences among the first i lengths,
    covering the first j with one more bucket costs the minimum over i of
    `cost[i] + (cum_counts[j] - cum_counts[i]) * length[j]`. Each i is a line in `length[j]`, and their lower envelope
    gives a whole layer of the DP table in linear time with exact integer arithmetic.
    """
    lengths = sorted(length for length, count in histogram.items() if count)
    if len(lengths) <= buckets:
        return lengths
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [
        0,
        *(
            count * length
            for count, length in zip(cum_counts[1:], lengths, strict=True)
        ),
    ]
    layers = []
    for _ in range(buckets - 1):
        cost, split_points = _next_cost_layer(cost, cum_counts, lengths)
        layers.append(split_points)
    ends = [len(lengths)]
    for split_points in reversed(layers):
        ends.append(split_points[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _next_cost_layer(
    cost: list[int], cum_counts: list[int], lengths: list[int]
) -> tuple[list[int], list[int]]:
    """Return the next DP layer's costs and split points (the number of lengths before the last bucket)."""

    def evaluate(line: int, length: int) -> int:
        return cost[line] - cum_counts[line] * length

    def is_dominated(first: int, middle: int, last: int) -> bool:
        rise = cost[middle] - cost[first]
        run = cum_counts[middle] - cum_counts[first]
        return (cost[last] - cost[first]) * run <= rise * (
            cum_counts[last] - cum_counts[first]
        )

    envelope = deque()
    next_cost = [0]
    split_points = [0]
    for line, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], line):
            envelope.pop()
        envelope.append(line)
        while len(envelope) > 1 and evaluate(envelope[1], length) <= evaluate(
            envelope[0], length
        ):
            envelope.popleft()
        next_cost.append(evaluate(envelope[0], length) + cum_counts[line + 1] * length)
        split_points.append(envelope[0])
    return next_cost, split_points


def _with_duplicate_index(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a 0-based `copy` index per `id`, ordered by `tokens`. Hot ids are ranked across many tasks to avoid skew."""
    copy_index = "row_number() OVER (PARTITION BY id ORDER BY tokens, tie) - 1 AS copy"
    if not hot_keys:
        return df.selectExpr("*", copy_index)
    is_hot = is_in("xxhash64(id)", hot_keys)
    hot_df = rank_within_groups(
        df.filter(is_hot), ["id"], ["tokens", "tie"]
    ).selectExpr(*df.columns, "int(position - 1)")
    return df.filter(f"NOT {is_hot}").selectExpr("*", copy_index).union(hot_df)


def _find_hot_ids(df: DataFrame) -> HotKeys:
    return select_hot_keys(df.groupBy("id").count(), "id", "count")


def plan_batches(
    documents: DataFrame,
    length: Column,
    max_length: int = 8192,
    batch_tokens: int = 65536,
    buckets: int = 32,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign every sequence to a slot in a batch whose padded size is at most `batch_tokens`.

    `length` is a row's token count. A row longer than `max_length` is split into several sequences, so no tokens
    are lost, and the histogram used to choose the boundaries has at most `max_length` entries. Sequences are assigned
    to their bucket's batches in seeded random order, and only a bucket's last batch can be incomplete.

    A sequence is keyed by the id, `copy` (which distinguishes rows with the same id, including null) and `piece`. It
    spans `n_tokens` from `token_start`, and gets a `padded_length` plus a `bucket`, `batch_id` and `slot` numbered
    from 0 without gaps. A row with a null or zero length is listed with 0 tokens and no batch. Other columns are
    ignored, and an empty table gives an empty plan.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must have room for a sequence of max_length, and there must be a bucket"
        )
    token_count = F.greatest(length.cast("long"), F.lit(0))
    # Rows with the same id and length are interchangeable, so any tiebreak order produces the same plan.
    tiebreaker = F.monotonically_increasing_id().alias("tie")
    lengths_df = stored(
        documents.select(
            F.col(id_column).alias("id"), token_count.alias("tokens"), tiebreaker
        )
    )

    def split_sequences(df: DataFrame) -> DataFrame:
        starts_expr = f"posexplode(sequence(0L, greatest(tokens - 1, 0), {max_length}L)) AS (piece, token_start)"
        n_tokens_expr = f"int(least(tokens - token_start, {max_length})) AS n_tokens"
        return df.selectExpr("*", starts_expr).selectExpr("*", n_tokens_expr)

    histogram = dict(
        split_sequences(lengths_df)
        .filter("n_tokens > 0")
        .groupBy("n_tokens")
        .count()
        .collect()
    )
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]
    capacities = [batch_tokens // boundary for boundary in boundaries]
    cum_counts = [
        sum(count for size, count in histogram.items() if size <= boundary)
        for boundary in boundaries
    ]
    batch_counts = [
        -((start - end) // capacity)
        for start, end, capacity in zip(
            [0, *cum_counts], cum_counts, capacities, strict=False
        )
    ]

    bucket = F.when(F.col("n_tokens") == 0, F.lit(None).cast("int"))
    for index, boundary in enumerate(boundaries):
        bucket = bucket.when(F.col("n_tokens") <= boundary, index)
    sequences = split_sequences(
        _with_duplicate_index(lengths_df, _find_hot_ids(lengths_df)).drop("tie")
    )
    sequences = sequences.withColumns(
        {"bucket": bucket, "draw": F.xxhash64(F.lit(seed), "id", "copy", "piece")}
    )

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.get(
            F.array(*(F.lit(value).cast("long") for value in values)), F.col("bucket")
        )

    ranked = rank_within_groups(
        sequences, ["bucket"], ["draw", "id", "copy", "piece"]
    ).withColumn("room", lookup_by_bucket(capacities))
    return ranked.select(
        F.col("id").alias(id_column),
        "copy",
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            lookup_by_bucket([0, *accumulate(batch_counts)])
            + F.expr("(position - 1) div room")
        ).alias("batch_id"),
        F.expr("int((position - 1) % room)").alias("slot"),
    )


def fill_batches(
    documents: DataFrame,
    plan: DataFrame,
    token_ids: Column,
    pad_id: int,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per planned batch: `batch_id`, and its sequences' `lengths` and padded `input_ids` in slot order.

    `token_ids` is a row's token array, whose length must be the one used for the plan. The token budget bounds the
    size of each batch.
    """
    tokens = documents.select(F.col(id_column).alias("id"), token_ids.alias("ids"))
    hot_keys = _find_hot_ids(
        plan.filter("piece = 0").select(F.col(id_column).alias("id"))
    )
    tokens = _with_duplicate_index(
        tokens.selectExpr(
            "*", "greatest(size(ids), 0) AS tokens", "xxhash64(ids) AS tie"
        ),
        hot_keys,
    )
    tokens = tokens.selectExpr("struct(id) AS key", "copy", "ids")
    # Group the plan by document and slice after the join, so a long document is not copied for each of its pieces.
    assignments = plan.filter("batch_id IS NOT NULL").groupBy(
        F.struct(F.col(id_column).alias("id")).alias("key"), "copy"
    )
    assignments = assignments.agg(
        *named(
            places="collect_list(struct(batch_id, slot, token_start, n_tokens, padded_length))"
        )
    )
    padding = f"array_repeat({pad_id}, p.padded_length - p.n_tokens)"
    padded = f"concat(slice(ids, int(p.token_start) + 1, p.n_tokens), {padding})"
    sequences = tokens.join(assignments, ["key", "copy"]).selectExpr(
        f"inline(transform(places, p -> struct(p.batch_id, p.slot, p.n_tokens, {padded} AS input_ids)))"
    )
    sorted_rows = named(
        rows="sort_array(collect_list(struct(slot, n_tokens, input_ids)))"
    )
    batches = sequences.groupBy("batch_id").agg(*sorted_rows)
    return batches.selectExpr(
        "batch_id", "rows.n_tokens AS lengths", "rows.input_ids AS input_ids"
    )
