"""The four prediction targets and their training data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from wardlight.domain import HISTORY_END, HISTORY_START, HOLDOUT_START
from wardlight.features import residents
from wardlight.features.matrices import MatrixSpec, fortnightly, weekly
from wardlight.models.resident_model import ResidentTask
from wardlight.models.store import FoldFitCache
from wardlight.models.window_models import WindowTask, window_folds, window_training_set
from wardlight.plans.matrices import open_stored_matrix
from wardlight.session import run_concurrently
from wardlight.sources.records import Records
from wardlight.sources.workspace import Workspace

WINDOW_TARGETS = (*weekly().label_names, *fortnightly().label_names)
ALL_TARGETS = (*WINDOW_TARGETS, residents.TARGET)

Task = WindowTask | ResidentTask


def validate_targets(targets: Sequence[str], allowed_targets: Sequence[str]) -> None:
    if not targets or not set(targets) <= set(allowed_targets):
        raise ValueError(
            f"targets must be some of {', '.join(allowed_targets)}, got {list(targets)}"
        )


def get_target_matrices(
    targets: Sequence[str], start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> list[MatrixSpec]:
    """Return the specs of the matrices that contain the given targets."""
    validate_targets(targets, WINDOW_TARGETS)
    specs = weekly(start, end), fortnightly(start, end)
    return [
        matrix for matrix in specs if not set(matrix.label_names).isdisjoint(targets)
    ]


def build_window_tasks(
    spark: SparkSession,
    workspace: Workspace,
    targets: Sequence[str],
    cutoff: datetime = HOLDOUT_START,
    fit_cache: FoldFitCache | None = None,
    earlier_cutoffs: Sequence[datetime] = (),
) -> list[WindowTask]:
    """Build one task per target from the stored matrices, for `cutoff` and each of `earlier_cutoffs`.

    Tasks built from the same matrix share its encoded training set.
    """

    def build_matrix_tasks(matrix: MatrixSpec) -> list[WindowTask]:
        labels = [label for label in matrix.label_names if label in targets]
        matrix_df = open_stored_matrix(spark, workspace.matrix(matrix.name)).read()
        training_set = window_training_set(
            matrix_df,
            matrix.feature_names,
            labels,
            cutoff,
            matrix.days,
            earlier_cutoffs,
        )
        folds_per_cutoff = (
            [
                window_folds(matrix_df, day, matrix.days)
                for day in (*earlier_cutoffs, cutoff)
            ]
            if earlier_cutoffs
            else [None]
        )
        return [
            WindowTask(training_set, label, fit_cache, folds)
            for folds in folds_per_cutoff
            for label in labels
        ]

    tasks_per_matrix = run_concurrently(
        spark,
        [
            partial(build_matrix_tasks, matrix)
            for matrix in get_target_matrices(targets)
        ],
    )
    return [task for tasks in tasks_per_matrix for task in tasks]


def build_altercation_task(
    records: Records, end: datetime = HISTORY_END
) -> ResidentTask:
    records.check(residents.TABLES)
    return ResidentTask(
        residents.build_lifetime_dataset(records, end),
        residents.FEATURE_NAMES,
        residents.TARGET,
    )
