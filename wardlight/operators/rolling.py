"""Rolling statistics, trends and latest records for irregular readings, as of each window's cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.functions.times import DAY, to_micros
from wardlight.functions.values import floor_div, literal, named
from wardlight.operators.frames import repartition_if_needed, union_all
from wardlight.operators.moments import moments_agg_expr
from wardlight.operators.ordering import running_totals
from wardlight.operators.windows import SLOT, Span, WindowGrid, up_to_cutoff, last_days

# Per-day slopes below this magnitude are treated as floating-point error.
_FLAT_SLOPE_TOLERANCE = 1e-6


def _aggregate_by_window(
    grid: WindowGrid, readings: DataFrame, span: Span, kind: str, **aggregates: str
) -> DataFrame:
    """Aggregate the readings that match each window, grouped by `kind`.

    Most groups have few readings but a wide aggregation buffer. Large grids therefore repartition before aggregating,
    which bounds the buffers held in a task's memory regardless of how many readings a file or partition contains.
    This is skipped when the grid already partitions the readings by resident.
    """
    num_partitions = None if grid.gathers(readings) else grid.tasks

    def aggregate(matched_df: DataFrame) -> DataFrame:
        return (
            repartition_if_needed(matched_df, num_partitions, *SLOT, kind)
            .groupBy(*SLOT, kind)
            .agg(*named(**aggregates))
        )

    return grid.summarise_matches(readings, span, aggregate)


def rolling_stats(
    grid: WindowGrid,
    readings: DataFrame,
    kind: str,
    time: str,
    value: str,
    lookbacks: Sequence[int],
    known_at: tuple[str, ...] = (),
) -> DataFrame:
    """Compute rolling statistics for each window (`SLOT`) and `kind` with a reading in the longest lookback.

    The struct `stats` has a field `last_<days>` per lookback, with the `count`, `mean`, sample `std`,
    `min` and `max` of the non-null values. The field is null if that lookback contains no readings.

    All lookbacks are computed in a single aggregation. With `known_at`, a reading is included only after it was recorded.
    """
    span = last_days(max(lookbacks), time, known_at=known_at)
    fields = ", ".join(
        f"{_lookback_stats_expr(value, days)} AS last_{days}" for days in lookbacks
    )
    return _aggregate_by_window(grid, readings, span, kind, stats=f"struct({fields})")


def rolling_moments(
    grid: WindowGrid,
    readings: DataFrame,
    kind: str,
    time: str,
    value: str,
    lookbacks: Sequence[int],
) -> DataFrame:
    """Like `rolling_stats`, but return mergeable `moments` instead of the final `stats`."""
    fields = ", ".join(
        f"{moments_agg_expr(value, f'_age < {days * DAY}L')} AS last_{days}"
        for days in lookbacks
    )
    return _aggregate_by_window(
        grid,
        readings,
        last_days(max(lookbacks), time),
        kind,
        moments=f"struct({fields})",
    )


def _lookback_stats_expr(value: str, days: int) -> str:
    values = f"if(_age < {days * DAY}L, {value}, NULL)"
    # Merging partial moments can introduce floating-point error when the true standard deviation is 0.
    stddev = f"if(count({values}) > 1 AND min({values}) = max({values}), 0D, stddev_samp({values}))"
    return f"""if(min(_age) < {days * DAY}L,
                  struct(count({values}) AS count, avg({values}) AS mean, {stddev} AS std,
                         min({values}) AS min, max({values}) AS max),
                  NULL)"""


def rolling_slopes(
    grid: WindowGrid,
    readings: DataFrame,
    kind: str,
    time: str,
    value: str,
    lookbacks: Sequence[int],
) -> DataFrame:
    """Like `rolling_stats`, but return a `trend` per lookback with `n_values` and the least-squares `slope_per_day`.

    The slope is null unless there are at least two distinct timestamps. Times are relative to the cutoff, which
    avoids precision loss from large epoch values and gives the same slope for the same readings in any year.
    """

    def trend_expr(days: int) -> str:
        age = f"if(_age < {days * DAY}L, _age, NULL)"
        slope = f"regr_slope({value}, -{age}) * {DAY}L"
        slope = f"if(min({age}) = max({age}), NULL, if(abs({slope}) > {literal(_FLAT_SLOPE_TOLERANCE)}, {slope}, 0D))"
        return f"if(count({age}) > 0, struct(count({age}) AS n_values, {slope} AS slope_per_day), NULL) AS last_{days}"

    fields = ", ".join(map(trend_expr, lookbacks))
    return _aggregate_by_window(
        grid, readings, last_days(max(lookbacks), time), kind, trend=f"struct({fields})"
    )


def with_latest_two_records(
    grid: WindowGrid, records: DataFrame, time: str
) -> DataFrame:
    """Return every window with structs `latest` and `previous`: the resident's last two records as of the cutoff, or null.

    Timestamps must be unique per resident. Among records that first apply to the same window, only the latest two are
    kept. This happens before any shuffle, so the work per resident is bounded by their number of windows.
    """
    span = up_to_cutoff(time)
    partition_clause = "PARTITION BY resident_id, _origin"
    bounds = f"{grid.since(span)} AS _since", f"{grid.until(span)} AS _until"
    located_df = grid.locate(
        records.filter(grid.reaches(span)).selectExpr(
            "resident_id", "struct(*) AS _record", *bounds
        )
    )
    recency_rank = f"row_number() OVER ({partition_clause}, _from ORDER BY _since DESC) AS _recency"
    candidates_df = located_df.selectExpr(
        *SLOT[:2], "_from AS _index", "_record", recency_rank
    ).filter("_recency <= 2")

    over_preceding = f"OVER ({partition_clause} ORDER BY _index, _recency DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    timeline_df = (
        union_all([candidates_df, grid.slots().selectExpr(*SLOT, "0 AS _recency")])
        .selectExpr("*", f"last(_record, true) {over_preceding} AS latest")
        .selectExpr(
            "*",
            f"last(if(_recency > 0, latest, NULL), true) {over_preceding} AS previous",
        )
    )
    return grid.with_times(
        timeline_df.filter("_recency = 0").drop("_record", "_recency")
    )


def with_recent_member_count(
    windows: DataFrame, events: DataFrame, key: str, member: str, time: str, days: int
) -> DataFrame:
    """Add `recent_members`: the distinct count of members with an event for the window's key in the `days` up to its cutoff.

    Events are sessionized: a member is active from their first event until `days` pass without another. Session
    boundaries are unioned with the windows into one timeline per key and counted with a distributed running sum, so
    windows are never joined to events and no key has to fit in one task. Events with a null key, member or time are ignored.
    """
    over_member = f"OVER (PARTITION BY {key}, {member} ORDER BY _first)"
    session_timeout = f"{days * DAY}L"
    is_session_start = f"(_first > lag(_until) {over_member}) IS NOT FALSE"
    is_session_end = f"(lead(_first) {over_member} > _until) IS NOT FALSE"
    deltas_df = (
        events.dropna(subset=[key, member, time])
        .groupBy(key, member, *named(_day=floor_div(to_micros(time), DAY)))
        .agg(
            *named(
                _first=f"min({to_micros(time)})",
                _until=f"max({to_micros(time)}) + {session_timeout}",
            )
        )
        .selectExpr(
            key,
            "_first",
            "_until",
            f"bigint({is_session_start}) AS _opens",
            f"-bigint({is_session_end}) AS _closes",
        )
        .selectExpr(
            key, "stack(2, _first, _opens, _until, _closes) AS (_time, _change)"
        )
        .groupBy(key, "_time")
        .agg(*named(_change="sum(_change)"))
    )
    timeline_df = union_all(
        [
            windows.selectExpr(
                "*", f"{to_micros('feature_cutoff')} AS _time", "0L AS _change"
            ),
            deltas_df,
        ]
    )
    # Delta rows have a null resident_id, so they sort before windows with the same timestamp.
    totals_df = running_totals(
        timeline_df, [key], ["_time", "resident_id"], {"members": "_change"}
    )
    return totals_df.filter("resident_id IS NOT NULL").selectExpr(
        *windows.columns, "members_running AS recent_members"
    )
