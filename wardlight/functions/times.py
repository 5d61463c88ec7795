"""Arithmetic on timezone-naive timestamps. A day is always 24 hours, regardless of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from wardlight.functions.values import literal

DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"

DateLike = str | date | datetime


def parse_day(day: DateLike) -> datetime:
    """Convert a date or YYYY-MM-DD string to a datetime at midnight.

    Raises `ValueError` for any other string format, or for a datetime with a time of day or time zone.
    """
    if isinstance(day, str):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
            raise ValueError(f"expected a date as YYYY-MM-DD, got {day!r}")
        return datetime.fromisoformat(day)
    if isinstance(day, datetime) and day != start_of_day(day):
        raise ValueError(f"expected a date without time of day or zone, got {day}")
    return start_of_day(day)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def date_range(first_day: datetime, last_day: datetime) -> list[datetime]:
    """Return every day from `first_day` to `last_day`, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def to_epoch_day(day: datetime) -> int:
    return (day - EPOCH).days


def to_micros(timestamp: str) -> str:
    return f"(({timestamp} - {literal(EPOCH)}) div {MICROSECOND_INTERVAL})"


def from_micros(micros: str) -> str:
    return f"({literal(EPOCH)} + {MICROSECOND_INTERVAL} * ({micros}))"


def plus_days(timestamp: str, days: int | str) -> str:
    return f"({timestamp} + INTERVAL '1' DAY * ({days}))"


def full_days_between(start: str, end: str) -> str:
    """Count complete 24-hour periods, truncated toward zero. `datediff` would count calendar days instead."""
    return f"(({end} - {start}) div INTERVAL '1' DAY)"


def calendar_days_between(start: str, end: str) -> str:
    return f"datediff(date({end}), date({start}))"


def start_of_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def within(timestamp: str, start: datetime | None, end: datetime | None) -> str:
    """Return a predicate that checks whether `timestamp` is in [start, end). A `None` bound is ignored."""
    conditions = [
        f"{timestamp} {op} {literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return " AND ".join(conditions) or "true"


@dataclass(frozen=True)
class Period:
    """A half-open time range [start, end). A `None` bound is ignored, and `undated` also matches null timestamps."""

    start: datetime | None = None
    end: datetime | None = None
    undated: bool = False

    def holds(self, timestamp: str) -> str:
        return self._or_undated(timestamp, within(timestamp, self.start, self.end))

    def meets_month(self, month_start: str) -> str:
        """Return a predicate that checks whether the month beginning on `month_start` overlaps the period."""
        conditions = (
            [f"{month_start} >= {literal(self.start.date().replace(day=1))}"]
            if self.start
            else []
        )
        conditions += (
            [
                f"{month_start} <= {literal((self.end - ONE_MICROSECOND).date().replace(day=1))}"
            ]
            if self.end
            else []
        )
        return self._or_undated(month_start, " AND ".join(conditions) or "true")

    def holds_micros(self, micros: str) -> str:
        """Like `holds`, but for a timestamp in microseconds since the Unix epoch."""
        bounds = (">=", self.start), ("<", self.end)
        conditions = [
            f"{micros} {op} {(bound - EPOCH) // ONE_MICROSECOND}L"
            for op, bound in bounds
            if bound
        ]
        return self._or_undated(micros, " AND ".join(conditions) or "true")

    def _or_undated(self, column: str, condition: str) -> str:
        return f"({condition} OR {column} IS NULL)" if self.undated else condition


ALL_TIME = Period()
