"""Skew-resistant joins for data where one resident accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import DAY, to_micros
from wardlight.functions.values import floor_div, is_in, named
from wardlight.operators.frames import repartition_if_needed

# Estimated size of a row with an ID and a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 96
# Keys with at most this many rows are never salted.
ROWS_PER_SALT = 128

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def fits_broadcast(narrow: DataFrame) -> bool:
    """Check whether a narrow DataFrame fits the session's broadcast threshold, based on its row count.

    Counting stops at the first row over the threshold, so the check is cheap on large inputs.
    """
    threshold = (
        narrow.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold > 0
        and narrow.select().offset(threshold // NARROW_ROW_BYTES).isEmpty()
    )


def select_hot_keys(key_counts: DataFrame, key: str, count_col: str) -> HotKeys:
    """Select the keys to salt from a table of row counts per key.

    Returns at most four keys per shuffle partition, regardless of the data. Any omitted key has few rows or
    is smaller than a quarter of an average partition.
    """
    max_keys = 4 * int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = key_counts.filter(f"{count_col} > {ROWS_PER_SALT}").selectExpr(
        f"xxhash64({key}) AS key", f"{count_col} AS size"
    )
    top_keys = dict(candidates.orderBy(F.desc("size"), "key").limit(max_keys).collect())
    bucket_size = max(ROWS_PER_SALT, sum(top_keys.values()) / max_keys)
    return {
        key_hash: 2 ** math.ceil(math.log2(n / bucket_size))
        for key_hash, n in top_keys.items()
        if n > bucket_size
    }


def find_skewed_keys(df: DataFrame, key: str, tasks: int) -> HotKeys:
    """Find keys with more than a quarter of the average rows per task. Unskewed data has none."""
    key_counts = df.groupBy(key).count().selectExpr(f"xxhash64({key}) AS key", "count")
    with_total = key_counts.rollup("key").agg(*named(size="sum(count)"))
    top_keys = dict(
        with_total.orderBy(F.desc("size"), "key").limit(4 * tasks).collect()
    )
    bucket_size = max(ROWS_PER_SALT, top_keys.pop(None, 0) / (4 * tasks))
    return {
        key_hash: 2 ** math.ceil(math.log2(n / bucket_size))
        for key_hash, n in top_keys.items()
        if n > bucket_size
    }


def join_salted(
    facts: DataFrame,
    narrow: DataFrame,
    key: str,
    spread_by: str,
    hot: HotKeys,
    tasks: int | None = None,
) -> DataFrame:
    """Inner join skewed facts (batch or streaming) to a table with few rows per key, salting the hot keys.

    Only hot-key rows of `narrow` are replicated, once per salt. Each fact's salt is a hash of its `spread_by`
    value, which should have high cardinality. If `tasks` is unset, the join uses the session's shuffle partitions.
    """
    num_salts_expr = "1"
    for num_salts in sorted(set(hot.values())):
        key_hashes = (key_hash for key_hash in hot if hot[key_hash] == num_salts)
        num_salts_expr = f"if({is_in(f'xxhash64({key})', key_hashes)}, {num_salts}, {num_salts_expr})"
    salted = facts.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {num_salts_expr})) AS _salt"
    )
    replicated = narrow.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt"
    )
    salted, replicated = (
        repartition_if_needed(side, tasks, key, "_salt")
        for side in (salted, replicated)
    )
    # Size estimates ignore explode, so without the merge hint Spark could broadcast the replicated side.
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def join_preceding(
    events: DataFrame,
    markers: DataFrame,
    key: str,
    event_time: str,
    mark_time: str,
    days: str,
    bucket_days: int = 14,
) -> DataFrame:
    """Range join each event to markers with the same key, at the event time or less than `days` before it.

    Joining on the key and a time bucket limits comparisons to nearby markers and distributes a hot key
    across its buckets. Markers must be sparse in time, as prediction windows are.
    """
    bucket_size = bucket_days * DAY
    lower_bound = f"_event - ({days}) * {DAY}L + 1"
    left = events.selectExpr("*", f"{to_micros(event_time)} AS _event").selectExpr(
        "*",
        f"explode(sequence({floor_div(lower_bound, bucket_size)}, {floor_div('_event', bucket_size)})) AS _block",
    )
    right = markers.selectExpr("*", f"{to_micros(mark_time)} AS _mark").selectExpr(
        "*", f"{floor_div('_mark', bucket_size)} AS _block"
    )
    # Force a sort-merge join: both sides grow with the data and compress well, so estimates based on
    # file size would lead Spark to broadcast a side that is too large.
    joined = left.join(right.hint("merge"), [key, "_block"]).filter(
        f"_mark BETWEEN {lower_bound} AND _event"
    )
    return joined.drop("_event", "_mark", "_block")


def join_nearest(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    event_time: str,
    candidate_time: str,
    days: int,
    forward: bool = True,
) -> DataFrame:
    """As-of join each event to the earliest candidate with the same key at most `days` after it.

    If `forward` is false, match the latest candidate at most `days` before it. The new struct column `nearest`
    holds the candidate's non-key columns, or null if there is no match. Ties are broken by those columns in order.

    To avoid a many-to-many join, both sides are deduplicated by timestamp and sorted together within each
    key and day. Each day's first candidate is replicated to the earlier days within the tolerance.
    """
    sign = "" if forward else "-"
    payload = ", ".join(column for column in candidates.columns if column != key)
    events = events.selectExpr("*", f"{sign}{to_micros(event_time)} AS _time")
    has_key_and_time = f"{key} IS NOT NULL AND _time IS NOT NULL"
    day_expr = f"{floor_div('_time', DAY)} AS _day"

    event_times = events.filter(has_key_and_time).selectExpr(key, day_expr, "_time")
    valid_candidates = (
        candidates.selectExpr(
            key,
            f"{sign}{to_micros(candidate_time)} AS _time",
            f"struct({payload}) AS _row",
        )
        .filter(has_key_and_time)
        .selectExpr(key, day_expr, "_time", "struct(_time, _row) AS _offer")
    )
    # Replicas for earlier days are clamped to the end of that day, so the aggregation keeps only the earliest.
    replicated = valid_candidates.selectExpr(
        key, f"explode(sequence(_day - {days}, _day)) AS _day", "_time", "_offer"
    )
    replicated = replicated.withColumn(
        "_time", F.expr(f"least(_time, (_day + 1) * {DAY}L)")
    )

    next_candidate = f"min(_offer) OVER (PARTITION BY {key}, _day ORDER BY _time DESC ROWS UNBOUNDED PRECEDING)"
    matches = (
        event_times.unionByName(replicated, allowMissingColumns=True)
        .groupBy(key, "_day", "_time")
        .agg(*named(_offer="min(_offer)", _asked="bool_or(_offer IS NULL)"))
        .selectExpr(key, "_time", "_asked", f"{next_candidate} AS _next")
        .filter(f"_asked AND _next._time - _time <= {days * DAY}L")
        .selectExpr(key, "_time", "_next._row AS nearest")
    )
    return events.join(matches, [key, "_time"], "left").drop("_time")
