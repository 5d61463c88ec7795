"""Prediction windows and the index arithmetic that assigns records to them.

A resident's windows start at regular steps from an origin, so the windows a record applies to form an index
range that can be computed from its timestamps. This avoids joining records to windows and then filtering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.times import (
    ALL_TIME,
    DAY,
    ONE_MICROSECOND,
    Period,
    from_micros,
    plus_days,
    to_micros,
    full_days_between,
)
from wardlight.functions.values import ceil_div, is_in, literal, named
from wardlight.operators.frames import repartition_if_needed
from wardlight.operators.joins import (
    HotKeys,
    find_skewed_keys,
    fits_broadcast,
    select_hot_keys,
    join_salted,
)
from wardlight.session import compute_num_tasks

WINDOW_KEY = ("resident_id", "window_start")
WINDOW_COLUMNS = (
    "resident_id",
    "facility_id",
    "window_start",
    "window_end",
    "feature_cutoff",
)
# Internal window key used during computation: resident, origin in microseconds and window index.
SLOT = ("resident_id", "_origin", "_index")
# Grouping or sorting uses a few kilobytes of task memory per window.
WINDOWS_PER_TASK = 50_000

_RUN = ("resident_id", "_origin", "_first", "_end")
_END_OF_TIME = datetime(9999, 1, 1)


@dataclass(frozen=True)
class Span:
    """The validity interval of a record, from `start` (inclusive) to `end` (exclusive).

    Both are record columns, offset by their shifts in microseconds. A null start never matches unless `undated_is_past`
    is set, and a null end never expires. The `known_at` timestamps, such as when the record was entered, must also have
    been reached. The span is evaluated at a window's feature cutoff, or at the window start for an `outcome`.
    """

    start: str
    end: str | None = None
    start_shift: int = 0
    end_shift: int = 0
    known_at: tuple[str, ...] = ()
    outcome: bool = False
    undated_is_past: bool = False

    @property
    def beginning(self) -> str:
        return (
            f"coalesce({self.start}, {literal(datetime.min)})"
            if self.undated_is_past
            else self.start
        )

    def touches(self, earliest: datetime, latest: datetime) -> str:
        """Build a predicate for spans that overlap a time range, using the raw time columns to allow pushdown."""
        predicates = [
            f"{self.beginning} <= {literal(latest - self.start_shift * ONE_MICROSECOND)}"
        ]
        predicates += [f"{time} <= {literal(latest)}" for time in self.known_at]
        if self.end:
            not_expired = (
                f"{self.end} > {literal(earliest - self.end_shift * ONE_MICROSECOND)}"
            )
            predicates.append(
                not_expired
                if self.end == self.start
                else f"({not_expired} OR {self.end} IS NULL)"
            )
        return " AND ".join(predicates)

    def period_of(self, time: str, earliest: datetime, latest: datetime) -> Period:
        """Return the possible range of a time column for records that satisfy `touches`."""
        if time == self.start:
            start = (
                earliest - (self.end_shift - 1) * ONE_MICROSECOND
                if time == self.end
                else None
            )
            return Period(
                start,
                latest - (self.start_shift - 1) * ONE_MICROSECOND,
                self.undated_is_past,
            )
        return (
            Period(end=latest + ONE_MICROSECOND)
            if time in self.known_at
            else Period(undated=True)
        )


def up_to_cutoff(time: str) -> Span:
    """Match records at or before the cutoff, with no lower bound."""
    return Span(time)


def before_window_start(time: str, undated_is_past: bool = False) -> Span:
    """Match records strictly before the window start, with no lower bound, as in a point-in-time snapshot."""
    return Span(time, start_shift=1, outcome=True, undated_is_past=undated_is_past)


def last_days(
    days: int, time: str, closed: bool = False, known_at: tuple[str, ...] = ()
) -> Span:
    """Match records in (cutoff - days, cutoff], or in [cutoff - days, cutoff] if `closed`."""
    return Span(time, time, end_shift=days * DAY + int(closed), known_at=known_at)


def previous_days(days: int, time: str) -> Span:
    """Match records in the period of equal length immediately before `last_days`."""
    return Span(time, time, start_shift=days * DAY, end_shift=2 * days * DAY)


def active_at_cutoff(
    start: str, end: str, undated_is_past: bool = False, known_at: tuple[str, ...] = ()
) -> Span:
    """Match records that have started but not ended as of the cutoff."""
    return Span(start, end, known_at=known_at, undated_is_past=undated_is_past)


def next_days(days: int, time: str) -> Span:
    """Match records in [window_start, window_start + days). For outcomes only: in a feature it would leak the label."""
    return Span(time, time, start_shift=1 - days * DAY, end_shift=1, outcome=True)


def get_observed_stays(
    residents: DataFrame, start: datetime, end: datetime, require_admission: bool = True
) -> DataFrame:
    """Return residents whose stay overlaps `start` to `end`, with the overlap as `obs_start` and `obs_end`.

    If `require_admission` is false, a resident without an admission date is observed from `start`.
    """
    if require_admission:
        residents = residents.filter("admission_date IS NOT NULL")
    return residents.selectExpr(
        "*",
        f"greatest(admission_date, {literal(start)}) AS obs_start",
        f"least(discharge_date, deceased_date, {literal(end)}) AS obs_end",
    ).filter("obs_start < obs_end")


def _find_hot_residents(records: DataFrame) -> HotKeys:
    return select_hot_keys(
        records.groupBy("resident_id").count(), "resident_id", "count"
    )


@dataclass(frozen=True, eq=False)
class WindowGrid:
    """Evenly spaced windows, stored as runs of consecutive indexes.

    Each row of `runs` represents a resident's windows `_first <= _index < _end`, each starting
    `_index` steps after `_origin`; its other columns are passed through to every window. All windows
    start between `earliest` and `latest`. In an `aligned` grid every origin is `earliest`. `hot` identifies the
    skewed residents whose records are salted across tasks; if unset, they are detected from the input records.
    """

    runs: DataFrame
    earliest: datetime
    latest: datetime
    step_days: int
    horizon_days: int
    embargo_days: int = 1
    aligned: bool = False
    hot: HotKeys | None = None

    @classmethod
    def over_stays(
        cls,
        residents: DataFrame,
        start: datetime,
        end: datetime,
        days: int = 7,
        require_admission: bool = True,
    ) -> WindowGrid:
        """Build full-length tumbling windows over `get_observed_stays`, anchored at each resident's `obs_start`."""
        runs = get_observed_stays(residents, start, end, require_admission).selectExpr(
            "* EXCEPT (obs_start, obs_end)",
            f"{to_micros('obs_start')} AS _origin",
            "0L AS _first",
            f"{full_days_between('obs_start', 'obs_end')} div {days} AS _end",
        )
        return cls(
            runs.filter("_first < _end"), start, end - timedelta(days=days), days, days
        )

    @classmethod
    def daily(
        cls,
        residents: DataFrame,
        first: datetime,
        last: datetime | None = None,
        horizon_days: int = 7,
    ) -> WindowGrid:
        """Build a window for each day from `first` to `last` on which a resident is present."""
        last = last or first
        origin = to_micros(literal(first))
        stay_start = to_micros(f"greatest(admission_date, {literal(first)})")
        stay_end = to_micros(
            f"least(discharge_date, deceased_date, {literal(last + timedelta(days=1))})"
        )
        runs = residents.filter(f"admission_date <= {literal(last)}").selectExpr(
            "*",
            f"{origin} AS _origin",
            f"{ceil_div(f'{stay_start} - {origin}', DAY)} AS _first",
            f"{ceil_div(f'{stay_end} - {origin}', DAY)} AS _end",
        )
        return cls(
            runs.filter("_first < _end"), first, last, 1, horizon_days, aligned=True
        )

    @classmethod
    def daily_from(cls, residents: DataFrame, first: datetime) -> WindowGrid:
        """Build an open-ended `daily` grid, so records are assigned to all future days they apply to."""
        return cls.daily(residents, first, _END_OF_TIME)

    @classmethod
    def covering(
        cls,
        windows: DataFrame,
        residents: DataFrame,
        earliest: datetime,
        latest: datetime,
        days: int = 7,
    ) -> WindowGrid:
        """Build a grid that includes the given windows, regardless of spacing, and may fill the gaps between them.

        A resident's windows share a run if they are a whole number of steps apart.
        """
        step = days * DAY
        runs = (
            windows.selectExpr("resident_id", f"{to_micros('window_start')} AS _start")
            .groupBy("resident_id", *named(_phase=f"pmod(_start, {step}L)"))
            .agg(
                *named(
                    _origin="min(_start)",
                    _first="0L",
                    _end=f"(max(_start) - min(_start)) div {step}L + 1",
                )
            )
            .drop("_phase")
            .join(residents, "resident_id", "left")
        )
        return cls(runs, earliest, latest, days, days, aligned=earliest == latest)

    @property
    def _step(self) -> int:
        return self.step_days * DAY

    @property
    def is_single_moment(self) -> bool:
        return self.aligned and self.earliest == self.latest

    def starting_from(self, min_start: datetime) -> WindowGrid:
        """Keep only the windows that start at or after `min_start`."""
        filtered_grid = self.starting_from_each(literal(min_start))
        return (
            filtered_grid
            if self.aligned
            else replace(filtered_grid, earliest=max(self.earliest, min_start))
        )

    def starting_from_each(self, min_start_expr: str) -> WindowGrid:
        """Keep only the windows that start at or after `min_start_expr`, a SQL expression over the passthrough columns."""
        first_index = ceil_div(f"{to_micros(min_start_expr)} - _origin", self._step)
        runs = self.runs.withColumn(
            "_first", F.expr(f"greatest(_first, {first_index})")
        )
        return replace(self, runs=runs.filter("_first < _end"))

    def slots(self) -> DataFrame:
        """Return one row per window with the `SLOT` and passthrough columns."""
        return self.runs.selectExpr(
            "*", "explode(sequence(_first, _end - 1)) AS _index"
        ).drop("_first", "_end")

    def with_times(self, slots_df: DataFrame) -> DataFrame:
        """Replace `_origin` and `_index` with `window_start`, `window_end` and `feature_cutoff`."""
        start = from_micros(f"_origin + _index * {self._step}L")
        return slots_df.selectExpr(
            "* EXCEPT (_origin, _index)",
            f"{start} AS window_start",
            f"{plus_days(start, self.horizon_days)} AS window_end",
            f"{plus_days(start, -self.embargo_days)} AS feature_cutoff",
        )

    def windows(self) -> DataFrame:
        return self.with_times(self.slots()).selectExpr(*WINDOW_COLUMNS)

    def _gap(self, span: Span) -> int:
        return 0 if span.outcome else self.embargo_days * DAY

    def _moments(self, span: Span) -> tuple[datetime, datetime]:
        """Return the earliest and latest times at which the grid evaluates a span."""
        return (
            self.earliest - self._gap(span) * ONE_MICROSECOND,
            self.latest - self._gap(span) * ONE_MICROSECOND,
        )

    def reaches(self, span: Span) -> str:
        """Build a scan filter that drops records whose span falls outside the grid's time range."""
        return span.touches(*self._moments(span))

    def needs(self, time: str, spans: Sequence[Span]) -> Period:
        """Return the range of a time column that must be read to evaluate all `spans` in every window."""
        periods = [span.period_of(time, *self._moments(span)) for span in spans] or [
            ALL_TIME
        ]
        starts = [period.start for period in periods]
        ends = [period.end for period in periods]
        include_undated = any(period.undated for period in periods)
        return Period(
            min(starts) if all(starts) else None,
            max(ends) if all(ends) else None,
            include_undated,
        )

    def since(self, span: Span) -> str:
        """Build SQL for `_since`: the earliest window start, in microseconds, that a record applies to."""
        span_start = f"{to_micros(span.beginning)} + {span.start_shift}L"
        effective_start = (
            f"greatest({span_start}, {', '.join(map(to_micros, span.known_at))})"
            if span.known_at
            else span_start
        )
        return f"({effective_start} + {self._gap(span)}L)"

    def until(self, span: Span) -> str:
        """Build SQL for `_until`: the earliest window start at which a record has expired, or null if it never does."""
        return (
            f"({to_micros(span.end)} + {span.end_shift + self._gap(span)}L)"
            if span.end
            else "bigint(NULL)"
        )

    @cached_property
    def size(self) -> int:
        """The number of windows."""
        return self.runs.selectExpr("sum(_end - _first)").first()[0] or 0

    @cached_property
    def tasks(self) -> int | None:
        """The number of tasks to partition the windows across, or None if there are too few windows for it to matter."""
        return compute_num_tasks(self.runs.sparkSession, self.size, WINDOWS_PER_TASK)

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.runs)

    def expecting(self, records: DataFrame) -> WindowGrid:
        """Return a grid with hot keys detected from `records`, such as a micro-batch, if it needs a shuffle join."""
        return (
            self
            if self.aligned or self._is_small
            else replace(self, hot=_find_hot_residents(records))
        )

    def locate(self, records: DataFrame) -> DataFrame:
        """Add `_origin` and the window index range `_from <= _index < _to` covered by `_since` and `_until`.

        The records must already be filtered by `reaches`, which is sufficient for a point-in-time grid. Records that
        fall between windows are dropped. An aligned grid needs no join, so it keeps records of residents outside the
        grid; these are dropped later, when the aggregates are combined with the slots.
        """
        if self.is_single_moment:
            origin = to_micros(literal(self.earliest))
            return records.selectExpr(
                "*", f"{origin} AS _origin", "1L AS _end", "0L AS _from", "1L AS _to"
            )
        if self.aligned:
            num_windows = (self.latest - self.earliest).days // self.step_days + 1
            origin = to_micros(literal(self.earliest))
            with_runs_df = records.selectExpr(
                "*", f"{origin} AS _origin", "0L AS _first", f"{num_windows}L AS _end"
            )
        elif self._is_small:
            with_runs_df = records.join(
                F.broadcast(self.runs.selectExpr(*_RUN)), "resident_id"
            )
        else:
            hot_keys = _find_hot_residents(records) if self.hot is None else self.hot
            with_runs_df = join_salted(
                records,
                self.runs.selectExpr(*_RUN),
                "resident_id",
                "_since",
                hot_keys,
                self.tasks,
            )
        return self._enclosed(with_runs_df)

    def _enclosed(self, with_runs_df: DataFrame) -> DataFrame:
        return with_runs_df.selectExpr(
            "*",
            f"greatest(_first, {ceil_div('_since - _origin', self._step)}) AS _from",
            f"least(_end, {ceil_div('_until - _origin', self._step)}) AS _to",
        ).filter("_from < _to")

    def gathers(self, records: DataFrame) -> bool:
        """Return whether `summarise` repartitions these records by resident."""
        return (
            not self.aligned
            and self.hot is None
            and not records.isStreaming
            and self.tasks is not None
        )

    def summarise(
        self,
        records: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
        bounds: Sequence[str] = (),
    ) -> DataFrame:
        """`locate` records and aggregate them with `agg_fn`, which must return a bounded number of rows per window.

        A large grid shuffles the records once, by resident. The join, the aggregation and any later grouping by
        resident then reuse that partitioning. Only skewed residents are salted across tasks, and their aggregates are
        unioned with the rest. Pass the `_since` and `_until` expressions as `bounds` if they can be added after the shuffle.
        """
        if not self.gathers(records):
            return agg_fn(self.locate(records.selectExpr("*", *bounds)))
        runs = self.runs.selectExpr(*_RUN)
        shuffle_partitions = records.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        hot_keys = find_skewed_keys(
            records, "resident_id", max(self.tasks, int(shuffle_partitions))
        )
        is_hot = is_in("xxhash64(resident_id)", hot_keys)
        non_skewed_df = self.by_resident(records.filter(f"NOT ({is_hot})")).selectExpr(
            "*", *bounds
        )
        # Spark would use the session's partition count for a join directly over two shuffles, so compute `_end` after the shuffle.
        run_lengths = self.by_resident(
            runs.selectExpr("* EXCEPT (_end)", "_end - _first AS _length")
        )
        partitioned_runs = run_lengths.selectExpr(
            "* EXCEPT (_length)", "_first + _length AS _end"
        )
        # A task has no more runs than windows, so a shuffle hash join is safe and avoids sorting the records.
        aggregated_df = agg_fn(
            self._enclosed(
                non_skewed_df.join(partitioned_runs.hint("shuffle_hash"), "resident_id")
            )
        )
        if not hot_keys:
            return aggregated_df
        skewed_df = records.filter(is_hot).selectExpr("*", *bounds)
        salted_df = join_salted(
            skewed_df,
            runs.filter(is_hot),
            "resident_id",
            "_since",
            hot_keys,
            self.tasks,
        )
        return aggregated_df.unionByName(
            self.by_resident(agg_fn(self._enclosed(salted_df)))
        )

    def by_resident(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by resident if the grid is large. Spark skips the shuffle if the partitioning already matches."""
        return repartition_if_needed(rows, self.tasks, "resident_id")

    def match(self, records: DataFrame, span: Span) -> DataFrame:
        """Return one row per record and window it applies to. Intended for spans that cover only a few steps.

        `_age` is the number of microseconds from the start of the span to that window's cutoff.
        """
        bounded_df = records.filter(self.reaches(span)).selectExpr(
            "*", *self._bounds(span)
        )
        return self._per_window(self.locate(bounded_df), span, records.columns)

    def summarise_matches(
        self, records: DataFrame, span: Span, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate the rows that `match` would return, using `summarise`."""
        return self.summarise(
            records.filter(self.reaches(span)),
            lambda located_df: agg_fn(
                self._per_window(located_df, span, records.columns)
            ),
            self._bounds(span),
        )

    def _bounds(self, span: Span) -> tuple[str, str]:
        return f"{self.since(span)} AS _since", f"{self.until(span)} AS _until"

    def _per_window(
        self, located_df: DataFrame, span: Span, columns: Sequence[str]
    ) -> DataFrame:
        span_start = (
            self.since(replace(span, known_at=())) if span.known_at else "_since"
        )
        matched_df = located_df.selectExpr(
            "*", "explode(sequence(_from, _to - 1)) AS _index"
        )
        return matched_df.selectExpr(
            *columns,
            "_origin",
            "_index",
            f"_origin + _index * {self._step}L - {span_start} AS _age",
        )
