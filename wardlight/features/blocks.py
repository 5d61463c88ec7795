"""Declarative feature definitions, and builders that compute any subset of them in a single query plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wardlight.functions.times import ALL_TIME
from wardlight.operators.tallies import (
    CountSource,
    CountSpec,
    count_by_resident,
    build_count_rows,
    count_by_window,
)
from wardlight.operators.windows import (
    WINDOW_KEY,
    Span,
    WindowGrid,
    before_window_start,
)
from wardlight.sources.records import Records
from wardlight.sources.schemas import ENTERED_AT, TABLES


@dataclass(frozen=True)
class Feature:
    """An output column. `value` is a SQL expression over counts and resident columns; `tally` defines its input count."""

    name: str
    data_type: str
    value: str
    tally: CountSpec | None = None

    @property
    def sql(self) -> str:
        return f"CAST({self.value} AS {self.data_type}) AS {self.name}"


def count(name: str, span: Span | None = None, where: str = "true") -> Feature:
    """Define a feature that counts matching records."""
    return Feature(name, "int", name, CountSpec(name, span, where))


def count_distinct(name: str, value_expr: str, span: Span | None = None) -> Feature:
    """Define a feature that counts distinct values. Null counts as a value."""
    return Feature(name, "int", name, CountSpec(name, span, distinct=value_expr))


def exists(name: str, span: Span | None = None, where: str = "true") -> Feature:
    """Define a flag that is 1 if a matching record exists and 0 otherwise."""
    return Feature(name, "tinyint", f"{name} > 0", CountSpec(name, span, where))


@dataclass(frozen=True)
class FeatureBlock:
    """A group of features computed from one table's valid rows, filtered by `where`."""

    name: str
    table: str
    features: tuple[Feature, ...]
    where: str = "true"

    @property
    def tallies(self) -> list[CountSpec]:
        return [feature.tally for feature in self.features if feature.tally]

    @property
    def spans(self) -> list[Span]:
        return [count_spec.span for count_spec in self.tallies]

    def rows(self, records: Records, grid: WindowGrid | None = None) -> DataFrame:
        """Return the block's input rows. Rows outside the time range required by the grid may be pruned."""
        required_period = (
            grid.needs(TABLES[self.table].time, self.spans) if grid else ALL_TIME
        )
        return records.valid(self.table, required_period).filter(self.where)

    def attachments(self, records: Records, grid: WindowGrid) -> list[DataFrame]:
        """Return the per-window aggregates, other than counts, that the features depend on."""
        return []

    @property
    def remembered_days(self) -> int:
        """The retention period, in days, for `daily_summaries` in the daily state."""
        return 0

    def daily_summaries(self, records: Records, grid: WindowGrid) -> list[DataFrame]:
        """Return the daily state rows needed to derive `attachments` for any day in the grid."""
        return []

    def recalled_attachments(
        self, state: DataFrame, grid: WindowGrid
    ) -> list[DataFrame]:
        """Rebuild a single day's `attachments` from the daily state rows that have become effective."""
        return []

    def as_entered(self) -> FeatureBlock:
        """Return a point-in-time copy of the block that uses only the rows entered by each cutoff."""

        def with_entry_time_filter(feature: Feature) -> Feature:
            if not feature.tally or feature.tally.span.known_at:
                return feature
            span = replace(feature.tally.span, known_at=(ENTERED_AT,))
            return replace(feature, tally=replace(feature.tally, span=span))

        return replace(self, features=tuple(map(with_entry_time_filter, self.features)))

    def as_snapshots(self) -> FeatureBlock:
        """Return a copy that computes time-independent features over the `Records.before` snapshot at each window start."""
        table = TABLES[self.table]
        span = before_window_start(table.time, table.undated_is_past)
        snapshot_features = (
            replace(feature, tally=feature.tally and replace(feature.tally, span=span))
            for feature in self.features
        )
        return replace(self, features=tuple(snapshot_features))


def get_features(blocks: Iterable[FeatureBlock]) -> list[Feature]:
    return [feature for block in blocks for feature in block.features]


def get_feature_names(blocks: Iterable[FeatureBlock]) -> list[str]:
    return [feature.name for feature in get_features(blocks)]


def get_source_tables(blocks: Iterable[FeatureBlock]) -> list[str]:
    return list(dict.fromkeys(["residents", *(block.table for block in blocks)]))


def build_aggregation_inputs(
    records: Records, blocks: Iterable[FeatureBlock], grid: WindowGrid | None = None
) -> list[CountSource]:
    return [
        CountSource(block.rows(records, grid), block.tallies)
        for block in blocks
        if block.tallies
    ]


def build_window_features(
    records: Records,
    grid: WindowGrid,
    blocks: Sequence[FeatureBlock],
    keep_columns: Sequence[str] = WINDOW_KEY,
) -> DataFrame:
    """Return one row per window in the grid, with `keep_columns` followed by the blocks' features."""
    extra_aggregates = [
        df for block in blocks for df in block.attachments(records, grid)
    ]
    counts = count_by_window(
        grid, build_aggregation_inputs(records, blocks, grid), extra_aggregates
    )
    return counts.selectExpr(
        *keep_columns, *(feature.sql for feature in get_features(blocks))
    )


def build_resident_features(
    records: Records,
    blocks: Sequence[FeatureBlock],
    keep_columns: Sequence[str] = ("resident_id",),
) -> DataFrame:
    """Return one row per resident, with `keep_columns` followed by the blocks' features over their full history."""
    return finalize_features(
        records.residents,
        build_count_rows(build_aggregation_inputs(records, blocks)),
        blocks,
        keep_columns,
    )


def finalize_features(
    residents: DataFrame,
    count_rows: DataFrame,
    blocks: Sequence[FeatureBlock],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Compute the final features from intermediate count rows, which may be accumulated over several batches."""
    counts = count_by_resident(
        residents,
        count_rows,
        [count_spec for block in blocks for count_spec in block.tallies],
    )
    return counts.selectExpr(
        *keep_columns, *(feature.sql for feature in get_features(blocks))
    )
