"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.sources.scratch import stored

MAX_CLASSES = 1000


def uniform(seed: int, *columns: str) -> Column:
    """Return a pseudo-random value in [0, 1) determined only by the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def balanced_sample(
    df: DataFrame,
    max_rows: int,
    seed: int,
    example: Column,
    size: Column | None = None,
    max_bytes: int = 0,
) -> DataFrame:
    """Return `label` and `example` for up to `max_rows` rows, roughly balanced across the non-null labels.

    Classes smaller than their quota are included in full. Rows are sampled and ordered by a hash of `id`, so the
    result is independent of partitioning, and `example` is only evaluated for sampled rows. If `size` gives the
    byte size of each `example`, the sample is also truncated before the first row that would exceed `max_bytes`.
    """
    labelled_df = df.filter(F.col("label").isNotNull())
    class_counts = (
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    sample_rate = F.when(F.lit(False), 1.0)
    for label, count in class_counts:
        sample_rate = sample_rate.when(
            F.col("label") == label, max_rows / len(class_counts) / count
        )
    sample_key = uniform(seed, "id") / sample_rate
    sampled_df = labelled_df.filter(sample_key < 1).select(
        sample_key.alias("draw"), "label", example.alias("example")
    )
    if size is not None:
        sampled_df = stored(sampled_df)
        row_sizes = (
            sampled_df.select("draw", size).orderBy("draw").limit(max_rows).collect()
        )
        cumulative_bytes = accumulate(num_bytes for _, num_bytes in row_sizes)
        overflow_keys = [
            key
            for (key, _), total in zip(row_sizes, cumulative_bytes, strict=True)
            if total > max_bytes
        ]
        sampled_df = sampled_df.filter(F.col("draw") < min(overflow_keys, default=1.0))
    return sampled_df.orderBy(*sampled_df.columns).limit(max_rows).drop("draw")


def uniform_sample(
    df: DataFrame, total_rows: int, max_rows: int, seed: int
) -> DataFrame:
    """Return up to `max_rows` rows with the smallest `id` hashes, prefiltering so that few extra rows are shuffled."""
    sample_key = uniform(seed, "id")
    return (
        df.filter(sample_key * total_rows < max_rows + 6 * max_rows**0.5)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
