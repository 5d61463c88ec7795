"""Read a delivery of raw tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wardlight.functions.times import ALL_TIME, Period
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.months import require_no_pending_batch
from wardlight.sources.publishing import find_published_path, get_staging_path
from wardlight.sources.schemas import (
    ENTERED_AT,
    ENTERED_MICROS,
    LAYOUT_COLUMNS,
    MICROS,
    MONTH,
    TABLES,
)

_PARQUET_SUFFIX = ".parquet"


def _prune_row_groups(
    table: DataFrame, period: Period, micros_column: str
) -> DataFrame:
    """Filter a month-partitioned table on an integer timestamp so that row groups outside `period` are skipped."""
    if not {MONTH, micros_column} <= set(table.columns):
        return table
    # Keep nulls: files written without the integer timestamp column read it as null and must not be skipped.
    return table.filter(replace(period, undated=True).holds_micros(micros_column))


class Records:
    """Lazily loads the tables `<folder>/<name>.parquet`, each of which is a file or a folder.

    Spark cannot skip Parquet row groups on a `timestamp_ntz` column. In a store created by `partition_delivery`, a
    period read prunes month partitions, then skips row groups in the first and last month using an integer timestamp.
    Filtering by entry time skips batches from other days in the same way.

    `frames` supplies tables from other sources, such as a catalog or a stream, and takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._frames = dict(frames or {})
        self._opened: dict[str, DataFrame] = {}
        self._checked: set[str] = set()

    def raw(self, name: str, period: Period = ALL_TIME) -> DataFrame:
        """Return a table's raw rows. `period` is only a pruning hint: rows outside it may still be returned."""
        return (
            self._reaching(name, period).drop(*LAYOUT_COLUMNS)
            if name in TABLES
            else self._reaching(name, ALL_TIME)
        )

    def delivered(self, name: str) -> DataFrame:
        """Return a table with its source schema, including any undeclared columns."""
        table = (
            self._frames[name]
            if name in self._frames
            else self._read(name, self.spark.read)
        )
        return table.drop(*LAYOUT_COLUMNS) if name in TABLES else table

    def names(self) -> list[str]:
        """List all tables in the delivery, including those without a declared schema."""
        entries = files.list_names(self.spark, self._folder) if self._folder else []
        return sorted(
            {
                *self._frames,
                *(
                    entry.removesuffix(_PARQUET_SUFFIX)
                    for entry in entries
                    if entry.endswith(_PARQUET_SUFFIX)
                ),
            }
        )

    def valid(self, name: str, period: Period = ALL_TIME) -> DataFrame:
        """Return a table without its retracted or deleted rows."""
        return self.raw(name, period).filter(TABLES[name].valid)

    @property
    def residents(self) -> DataFrame:
        return self.raw("residents")

    def has(self, name: str) -> bool:
        return name in self._frames or (
            self._folder is not None and files.exists(self.spark, self._path(name))
        )

    def replacing(self, frames: Mapping[str, DataFrame]) -> Records:
        """Return a copy with the given tables overridden."""
        return Records(self.spark, self._folder, {**self._frames, **frames})

    def with_residents_of(self, other: Records) -> Records:
        return self.replacing({"residents": other.residents})

    def within(self, period: Period, names: Iterable[str]) -> Records:
        """Return a copy with the named tables filtered to event times within `period`."""
        return self.replacing({name: self._dated(name, period) for name in names})

    def before(self, cutoff: datetime, names: Iterable[str]) -> Records:
        """Return a snapshot with the named tables filtered to event times strictly before `cutoff`.

        Diagnoses and needs with a null event time are treated as older than any cutoff.
        """
        periods = {
            name: Period(end=cutoff, undated=TABLES[name].undated_is_past)
            for name in names
        }
        return self.replacing(
            {name: self._dated(name, period) for name, period in periods.items()}
        )

    def entered(self, period: Period, names: Iterable[str]) -> Records:
        """Return a copy with the named tables filtered to entry times within `period`."""
        pruned_tables = {
            name: _prune_row_groups(
                self._reaching(name, ALL_TIME), period, ENTERED_MICROS
            )
            for name in names
        }
        return self.replacing(
            {
                name: table.filter(period.holds(ENTERED_AT))
                for name, table in pruned_tables.items()
            }
        )

    def _dated(self, name: str, period: Period) -> DataFrame:
        return self._reaching(name, period).filter(period.holds(TABLES[name].time))

    def _reaching(self, name: str, period: Period) -> DataFrame:
        """Prune partitions and row groups outside `period`, keeping the layout columns for further pruning."""
        table = self._frames[name] if name in self._frames else self._open(name)
        if period == ALL_TIME or MONTH not in table.columns:
            return table
        return _prune_row_groups(
            table.filter(period.meets_month(MONTH)), period, MICROS
        )

    def check(self, names: Iterable[str]) -> None:
        """Raise if a table or column is missing. A declared schema would silently read a missing column as nulls."""
        unchecked = [name for name in dict.fromkeys(names) if name not in self._checked]
        run_concurrently(
            self.spark, [partial(self._check_table, name) for name in unchecked]
        )
        self._checked.update(unchecked)

    def _check_table(self, name: str) -> None:
        if not self.has(name):
            raise FileNotFoundError(
                f"table {name} is missing from {self._folder or 'the given frames'}"
            )
        actual_columns = self.delivered(name).columns
        missing_columns = [
            column for column in TABLES[name].columns if column not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"table {name} lacks the columns {', '.join(missing_columns)}"
            )

    def _open(self, name: str) -> DataFrame:
        """Load a table on first use. The schema is inferred only for undeclared tables, which no job uses."""
        if name not in self._opened:
            reader = self.spark.read
            if name in TABLES:
                reader = reader.schema(
                    f"{TABLES[name].schema}, {MICROS} bigint, {ENTERED_MICROS} bigint"
                )
            self._opened[name] = self._read(name, reader)
        return self._opened[name]

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        return reader.parquet(files.escape_glob(self._path(name)))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise FileNotFoundError(f"table {name} is missing from the given frames")
        path = files.join(self._folder, name + _PARQUET_SUFFIX)
        require_no_pending_batch(self.spark, path)
        if not files.exists(self.spark, get_staging_path(path)):
            return path
        # Tables written by this library are readable only once they are marked complete.
        published_path = find_published_path(self.spark, path)
        if not published_path:
            raise FileNotFoundError(
                f"table {name} was not completely stored in {self._folder}"
            )
        return published_path
