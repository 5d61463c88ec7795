"""Clean vital sign readings and compute rolling statistics before each cutoff."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.features.blocks import FeatureBlock, Feature
from wardlight.functions.times import DAY, to_epoch_day, within
from wardlight.functions.values import (
    ceil_div,
    clamp,
    equals,
    finite_or_null,
    is_in,
    named,
)
from wardlight.operators.frames import melt
from wardlight.operators.moments import (
    merge_moments_agg_expr,
    moments_agg_expr,
    moments_to_stats_expr,
)
from wardlight.operators.rolling import rolling_moments, rolling_slopes, rolling_stats
from wardlight.operators.windows import SLOT, WINDOW_KEY, Span, WindowGrid, last_days
from wardlight.sources.records import Records
from wardlight.sources.schemas import ENTERED_AT

# Vital types used as features, each with its clinically possible range.
CLINICAL_RANGES = {
    "BP - Systolic": (60, 250),
    "Pulse": (20, 200),
    "O2 sats": (50, 100),
    "Blood Sugar": (20, 600),
    "Temperature": (90, 108),
    "Respiration": (5, 60),
    "Pain Level": (0, 10),
    "Weight": (50, 500),
}
VITAL_TYPES = tuple(CLINICAL_RANGES)
# The models are trained and served with only blood pressure clamped.
MODEL_CLAMPED_TYPES = ("BP - Systolic",)
LOOKBACKS = (3, 7, 14)
TREND_LOOKBACKS = (7, 14)
STATISTICS = ("mean", "std", "min", "max", "count")
LONG_FORMAT_KEY = (*WINDOW_KEY, "vital_type", "lookback_days")


def clamp_readings(
    vitals: DataFrame, clamped: Sequence[str] = VITAL_TYPES
) -> DataFrame:
    """Clamp readings of the given vital types to their clinical ranges and add a `was_clipped` column.

    NaN and infinite values become null instead of being clamped.
    """
    finite_expr = finite_or_null("value")
    when_clauses = " ".join(
        f"WHEN {equals('vital_type', vital_type)} THEN {clamp('_finite', *CLINICAL_RANGES[vital_type])}"
        for vital_type in clamped
    )
    clamped_expr = f"CASE {when_clauses} ELSE _finite END" if clamped else "_finite"
    return vitals.selectExpr("*", f"{finite_expr} AS _finite").selectExpr(
        *(
            f"{clamped_expr} AS value" if column == "value" else column
            for column in vitals.columns
        ),
        f"NOT ({clamped_expr} <=> _finite) AS was_clipped",
    )


def _compute_stats_by_type(
    grid: WindowGrid,
    vitals: DataFrame,
    clamped: Sequence[str],
    known_at: tuple[str, ...] = (),
) -> DataFrame:
    readings = clamp_readings(vitals, clamped)
    return rolling_stats(
        grid, readings, "vital_type", "measured_at", "value", LOOKBACKS, known_at
    )


def _unpivot_lookbacks(
    grid: WindowGrid, df: DataFrame, column: str, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Unpivot a struct column with one field per lookback to one row per `LONG_FORMAT_KEY`, dropping nulls."""
    lookback_fields = {days: f"{column}.last_{days}" for days in lookbacks}
    return melt(
        grid.with_times(df),
        LONG_FORMAT_KEY[:-1],
        LONG_FORMAT_KEY[-1],
        column,
        lookback_fields,
    ).filter(f"{column} IS NOT NULL")


def long_format_columns(stats_col: str) -> list[str]:
    return [
        f"{stats_col}.{statistic} AS value_{statistic}"
        for statistic in ("count", "mean", "std", "min", "max")
    ]


def long_vital_stats(
    grid: WindowGrid, vitals: DataFrame, clamped: Sequence[str] = MODEL_CLAMPED_TYPES
) -> DataFrame:
    """Return statistics in long format: one row per window, vital type and lookback with at least one reading."""
    stats_df = _compute_stats_by_type(
        grid, vitals.filter("vital_type IS NOT NULL"), clamped
    )
    return _unpivot_lookbacks(grid, stats_df, "stats").selectExpr(
        *LONG_FORMAT_KEY, *long_format_columns("stats")
    )


def compute_long_vital_moments(
    grid: WindowGrid, vitals: DataFrame, clamped: Sequence[str] = MODEL_CLAMPED_TYPES
) -> DataFrame:
    """Like `long_vital_stats`, but return a `moments` column that can be merged with those of other readings."""
    readings = clamp_readings(vitals.filter("vital_type IS NOT NULL"), clamped)
    moments_df = rolling_moments(
        grid, readings, "vital_type", "measured_at", "value", LOOKBACKS
    )
    return _unpivot_lookbacks(grid, moments_df, "moments")


def vital_trends(
    grid: WindowGrid, vitals: DataFrame, lookbacks: Sequence[int] = TREND_LOOKBACKS
) -> DataFrame:
    """Return the slope of the clamped readings for each window, vital type and lookback with a non-null value."""
    readings = clamp_readings(vitals.filter(is_in("vital_type", VITAL_TYPES))).filter(
        "value IS NOT NULL"
    )
    slopes_df = rolling_slopes(
        grid, readings, "vital_type", "measured_at", "value", lookbacks
    )
    return _unpivot_lookbacks(grid, slopes_df, "trend", lookbacks).selectExpr(
        *LONG_FORMAT_KEY, "trend.*"
    )


def _slugify(vital_type: str) -> str:
    return re.sub(r"[ -]", "_", vital_type.lower())


def _pivot_by_type(stats_df: DataFrame) -> DataFrame:
    pivot_exprs = (
        f"if({equals('vital_type', vital_type)}, stats, NULL) AS {_slugify(vital_type)}"
        for vital_type in VITAL_TYPES
    )
    return stats_df.selectExpr(*SLOT, *pivot_exprs)


@dataclass(frozen=True)
class VitalsBlock(FeatureBlock):
    """Features derived from rolling statistics, which are attached as one struct column per vital type."""

    clamped: tuple[str, ...] = MODEL_CLAMPED_TYPES
    known_at: tuple[str, ...] = ()

    @property
    def spans(self) -> list[Span]:
        return [last_days(days, "measured_at") for days in LOOKBACKS]

    def as_entered(self) -> FeatureBlock:
        return replace(self, known_at=(ENTERED_AT,))

    def attachments(self, records: Records, grid: WindowGrid) -> list[DataFrame]:
        return [
            _pivot_by_type(
                _compute_stats_by_type(
                    grid, self.rows(records, grid), self.clamped, self.known_at
                )
            )
        ]

    @property
    def remembered_days(self) -> int:
        return max(LOOKBACKS)

    def daily_summaries(self, records: Records, grid: WindowGrid) -> list[DataFrame]:
        span = last_days(self.remembered_days, "measured_at")
        readings = self.rows(records, grid).filter(
            f"resident_id IS NOT NULL AND {grid.reaches(span)}"
        )
        grouped_by_day = clamp_readings(readings, self.clamped).groupBy(
            "resident_id",
            *named(name="vital_type", day=ceil_div(grid.since(span), DAY)),
        )
        return [grouped_by_day.agg(*named(moments=moments_agg_expr("value")))]

    def recalled_attachments(
        self, state: DataFrame, grid: WindowGrid
    ) -> list[DataFrame]:
        epoch_day = to_epoch_day(grid.earliest)
        lookback_aggs = {
            f"last_{days}": merge_moments_agg_expr(
                f"if(day > {epoch_day - days}, moments, NULL)"
            )
            for days in LOOKBACKS
        }
        stats_fields = ", ".join(
            f"{moments_to_stats_expr(lookback)} AS {lookback}"
            for lookback in lookback_aggs
        )
        moments_df = (
            state.filter("moments IS NOT NULL")
            .groupBy("resident_id", "name")
            .agg(*named(**lookback_aggs))
        )
        slot_exprs = "resident_id", f"{epoch_day * DAY}L AS _origin", "0L AS _index"
        return [
            _pivot_by_type(
                moments_df.selectExpr(
                    *slot_exprs,
                    "name AS vital_type",
                    f"struct({stats_fields}) AS stats",
                )
            )
        ]


def build_vital_feature_groups() -> dict[str, list[Feature]]:
    """Return the vitals feature groups in schema order: per lookback, each type's statistics, then the flags.

    If a lookback has no readings, every statistic (including the count) is null and the `measured` flag is 0.
    """
    groups = {}
    slugs = [_slugify(vital_type) for vital_type in VITAL_TYPES]
    for days in LOOKBACKS:
        for slug in slugs:
            groups[f"{slug}_{days}d"] = [
                Feature(
                    f"{slug}_{statistic}_{days}d",
                    "double",
                    f"{slug}.last_{days}.{statistic}",
                )
                for statistic in STATISTICS
            ]
        groups[f"measured_{days}d"] = [
            Feature(
                f"{slug}_measured_{days}d", "tinyint", f"{slug}.last_{days} IS NOT NULL"
            )
            for slug in slugs
        ]
    return groups


def build_vitals_block(
    since: datetime | None = None, clamped: Sequence[str] = MODEL_CLAMPED_TYPES
) -> FeatureBlock:
    """Build the vitals feature block, using only readings taken at or after `since` if given."""
    features = tuple(
        feature for group in build_vital_feature_groups().values() for feature in group
    )
    row_filter = (
        f"{is_in('vital_type', VITAL_TYPES)} AND {within('measured_at', since, None)}"
    )
    return VitalsBlock(
        "vitals_features", "vitals", features, row_filter, clamped=tuple(clamped)
    )
