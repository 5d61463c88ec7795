"""Train/test splits and cross-validation folds that avoid label leakage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.times import start_of_day, within
from wardlight.functions.values import literal, named
from wardlight.operators.frames import create_local_frame
from wardlight.operators.ordering import rank_within_groups

SEED = 42
INITIAL_TRAINING_PERIOD = timedelta(weeks=26)
FOLD_STEP = timedelta(weeks=4)
# Per-fold metrics are not meaningful with fewer positives than this.
MIN_TEST_POSITIVES = 2


def label_matured_condition(cutoff: datetime) -> str:
    """Build a SQL predicate for windows whose label is fully observed by the cutoff."""
    return f"window_end <= {literal(cutoff)}"


def held_out(cutoff: datetime) -> str:
    return f"window_start >= {literal(cutoff)}"


def purged_split_expr(cutoff: datetime) -> str:
    """Build a SQL expression assigning a window to `train`, `holdout`, or `purged` if it spans the cutoff."""
    return f"CASE WHEN {label_matured_condition(cutoff)} THEN 'train' WHEN {held_out(cutoff)} THEN 'holdout' ELSE 'purged' END"


def date_split_expr(test_start: datetime, holdout_start: datetime) -> str:
    """Build a SQL expression assigning `train`, `test` or `holdout` by window start only, without purging."""
    return f"if({held_out(holdout_start)}, 'holdout', if({held_out(test_start)}, 'test', 'train'))"


@dataclass(frozen=True)
class Fold:
    """SQL predicates that select a fold's train and test rows. Time-based folds also have a `boundary`."""

    number: int
    trains: str
    tests: str
    boundary: datetime | None = None

    @property
    def columns(self) -> tuple[str, str]:
        return f"{self.number} AS fold", f"date({literal(self.boundary)}) AS boundary"

    @property
    def role(self) -> str:
        return f"CASE WHEN {self.trains} THEN 'train' WHEN {self.tests} THEN 'test' END"

    def split(self, fold_expr: str, number: int) -> Fold:
        """Create an inner fold from the training rows, testing on those where `fold_expr` equals `number`."""
        return Fold(
            number,
            f"{self.trains} AND {fold_expr} != {number}",
            f"{self.trains} AND {fold_expr} = {number}",
        )


TRAIN_ALL_FOLD = Fold(0, trains="true", tests="false")
EMPTY_FOLD = Fold(0, trains="false", tests="false")


@dataclass(frozen=True)
class FoldSize:
    """Row and positive-label counts for a fold's train and test sets."""

    fold: Fold
    train_size: int
    train_positives: int
    test_size: int
    test_positives: int

    @property
    def train_rate(self) -> float | None:
        return self.train_positives / self.train_size if self.train_size else None

    @property
    def test_rate(self) -> float | None:
        return self.test_positives / self.test_size if self.test_size else None

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.train_positives < self.train_size

    @property
    def is_usable(self) -> bool:
        return self.has_both_classes and self.test_size > 0


def build_expanding_folds(
    windows: DataFrame, end: datetime, test_days: int
) -> list[Fold]:
    """Build expanding-window folds every four weeks, from 26 weeks after the earliest window's date until `end`.

    Each fold trains on windows that end by its boundary and tests on those that start in the next `test_days`.
    Windows that span the boundary are purged, so no training label overlaps the test period. All boundaries
    fall strictly before `end`.
    """
    min_start = windows.selectExpr("min(window_start)").first()[0]
    if min_start is None:
        return []
    first_cutoff = start_of_day(min_start) + INITIAL_TRAINING_PERIOD
    boundaries = (
        first_cutoff + step * FOLD_STEP
        for step in range(math.ceil((end - first_cutoff) / FOLD_STEP))
    )
    return [
        Fold(
            number,
            label_matured_condition(day),
            within("window_start", day, day + timedelta(days=test_days)),
            day,
        )
        for number, day in enumerate(boundaries)
    ]


def assign_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replicate each row for every fold that uses it, adding `fold`, `boundary` and `role` (train or test)."""
    roles = ", ".join(
        f"struct({', '.join(fold.columns)}, {fold.role} AS role)"
        for fold in folds or [EMPTY_FOLD]
    )
    return df.selectExpr(f"inline(array({roles}))", "*").filter("role IS NOT NULL")


def compute_fold_sizes(df: DataFrame, folds: Sequence[Fold]) -> list[FoldSize]:
    """Count the rows and positives of every fold in a single pass. Requires a `label` column."""
    roles = df.selectExpr(
        "label",
        f"posexplode(array({', '.join(fold.role for fold in folds)})) AS (fold, role)",
    )
    counts = roles.groupBy("fold", "role").agg(
        *named(size="count(*)", positives="count_if(label = 1)")
    )
    sizes = {
        (row.fold, row.role): (row.size, row.positives) for row in counts.collect()
    }
    return [
        FoldSize(
            fold,
            *sizes.get((index, "train"), (0, 0)),
            *sizes.get((index, "test"), (0, 0)),
        )
        for index, fold in enumerate(folds)
    ]


def build_fold_table(spark: SparkSession, sizes: Sequence[FoldSize]) -> DataFrame:
    """Return one row per fold with its boundary and sizes."""
    rows = [
        (
            size.fold.number,
            size.fold.boundary,
            size.train_size,
            size.test_size,
            size.test_positives,
        )
        for size in sizes
    ]
    schema = "fold int, boundary date, train_size bigint, test_size bigint, test_positives bigint"
    return create_local_frame(spark, rows, schema)


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column for shuffled, stratified k-fold cross-validation.

    Rows are sorted by class and a seeded hash of their unique key, then assigned round-robin. Fold sizes
    within a class differ by at most one, and the assignment is independent of row order and partitioning.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, got {folds}")
    hashed = df.selectExpr("*", f"xxhash64({seed}, {key}) AS _shuffle")
    ranked = rank_within_groups(hashed, [], [label_col, "_shuffle", key])
    return ranked.selectExpr(*df.columns, f"int((position - 1) % {folds}) AS fold")
