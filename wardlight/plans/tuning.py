"""Tune and cross-validate tree hyperparameters without saving a model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wardlight.models.search import HyperparameterSearch, best_trial, trials_table
from wardlight.models.store import ModelStore
from wardlight.models.trees import TreeSettings
from wardlight.operators import metrics
from wardlight.operators.folds import build_fold_table
from wardlight.plans.tasks import Task
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import write_report
from wardlight.sources.workspace import Workspace

log = logging.getLogger(__name__)


def tune(
    task: Task,
    workspace: Workspace,
    search: HyperparameterSearch = HyperparameterSearch(),
) -> DataFrame:
    """Run a hyperparameter search, save the best settings to the model store for training, and return all trials."""
    trials = search.run(task, task.search_folds)
    best = best_trial(trials)
    if best.oof_size:
        store = ModelStore(task.spark, workspace.models)
        store.save_settings(
            task.target, best.settings, log_loss=best.log_loss, trials=len(trials)
        )
    else:
        log.warning(
            "no fold of %s is usable, so the search saved no settings", task.target
        )
    return write_report(
        trials_table(task.spark, trials),
        workspace.report("search", task.target),
        "trial",
    )


def resolve_tree_settings(
    task: Task, workspace: Workspace, search: HyperparameterSearch | None = None
) -> TreeSettings:
    """Return the target's saved settings, or its defaults if none are saved. Runs `search` first if given."""
    if search:
        tune(task, workspace, search)
    return ModelStore(task.spark, workspace.models).settings(
        task.target, task.default_settings
    )


def cross_validate(
    task: Task, workspace: Workspace, settings: TreeSettings | None = None
) -> DataFrame:
    """Report per-fold sizes and metrics, plus each metric's pooled value, mean and spread. Returns the fold table."""
    folds = task.validation_folds
    predictions_df = task.out_of_fold(
        folds, task.fit_folds(folds, settings or resolve_tree_settings(task, workspace))
    )
    metrics_df = checkpoint(
        metrics.evaluate(metrics.explode_fold_scopes(predictions_df), ["scope"])
    )
    path_parts = ("cross_validation", task.target)
    write_report(
        metrics.summarize_folds(metrics_df),
        workspace.report(*path_parts, "fold_summary"),
        "metric",
        "scope",
    )
    folds_df = metrics.with_fold_metrics(
        build_fold_table(task.spark, folds), metrics_df
    )
    return write_report(folds_df, workspace.report(*path_parts, "folds"), "fold")
