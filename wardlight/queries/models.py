"""Queries for data splits, cross-validation folds and model training, starting from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import HISTORY_END, HOLDOUT_START, TEST_START
from wardlight.exploration.matrix import summarize_splits
from wardlight.features import residents
from wardlight.features.blocks import build_resident_features
from wardlight.features.matrices import fortnightly, weekly
from wardlight.models.risk_model import PREDICTED_CLASS
from wardlight.models.search import HyperparameterSearch
from wardlight.models.store import FINAL, ModelStore
from wardlight.models.window_models import WindowTask
from wardlight.operators.folds import (
    date_split_expr,
    assign_stratified_folds,
    build_expanding_folds,
    assign_fold_roles,
    held_out,
    purged_split_expr,
)
from wardlight.operators.frames import union_all
from wardlight.operators.windows import WINDOW_KEY
from wardlight.plans import tasks, training, tuning
from wardlight.plans.matrices import build_matrices, open_stored_matrix
from wardlight.plans.replay import replay_retraining
from wardlight.sources.records import Records
from wardlight.sources.tables import write_report
from wardlight.sources.workspace import Workspace


def _create_workspace_with_matrices(
    spark: SparkSession, data_dir: str, *targets: str
) -> Workspace:
    """Create a scratch workspace and build the feature matrices for the given targets in it."""
    workspace = Workspace.scratch(spark)
    build_matrices(
        Records(spark, data_dir),
        workspace,
        *tasks.get_target_matrices(targets),
        feature_stores=False,
    )
    return workspace


def _build_window_task(
    spark: SparkSession, data_dir: str, target: str
) -> tuple[WindowTask, Workspace]:
    workspace = _create_workspace_with_matrices(spark, data_dir, target)
    (task,) = tasks.build_window_tasks(spark, workspace, [target], HOLDOUT_START)
    return task, workspace


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the train, purged and holdout splits for each target."""
    records = Records(spark, data_dir)
    return union_all(
        summarize_splits(
            matrix.labelled_windows(records).selectExpr(
                "*", f"{purged_split_expr(HOLDOUT_START)} AS split"
            ),
            matrix.label_names,
            ("train", "purged", "holdout"),
        )
        for matrix in (weekly(), fortnightly())
    )


def study_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and positive rates of the study matrix's train, test and holdout splits."""
    windows_df = weekly().labelled_windows(Records(spark, data_dir))
    split_df = windows_df.selectExpr(
        "*", f"{date_split_expr(TEST_START, HOLDOUT_START)} AS split"
    )
    return summarize_splits(split_df, weekly().label_names)


def purged_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test role of each weekly window in each expanding time-series fold."""
    windows_df = weekly().grid(Records(spark, data_dir)).windows()
    roles_df = assign_fold_roles(
        windows_df, build_expanding_folds(windows_df, HOLDOUT_START, weekly().days)
    )
    return roles_df.selectExpr("fold", "boundary", *WINDOW_KEY, "role")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign residents to five shuffled folds, stratified by the altercation label."""
    labelled_df = build_resident_features(
        Records(spark, data_dir), [residents.EVER_ALTERCATION]
    )
    return assign_stratified_folds(labelled_df, "resident_id", residents.TARGET)


def train_window_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate, calibrate and save the fall, return-to-hospital and wound models."""
    return training.train_window_models(
        spark, _create_workspace_with_matrices(spark, data_dir, *tasks.WINDOW_TARGETS)
    )


def train_altercation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate, calibrate and save the resident-level altercation model."""
    return training.train_altercation_model(
        Records(spark, data_dir), Workspace.scratch(spark)
    )


def retrain_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save the production models on all labels that have matured by `HISTORY_END`."""
    workspace = _create_workspace_with_matrices(spark, data_dir, *tasks.WINDOW_TARGETS)
    return training.retrain(Records(spark, data_dir), workspace, HISTORY_END)


def monthly_retraining_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining of the window models over the last three months, against the initial models."""
    workspace = _create_workspace_with_matrices(spark, data_dir, *tasks.WINDOW_TARGETS)
    return replay_retraining(
        spark, workspace, ["2024-11-01", "2024-12-01", "2025-01-01"]
    )


def ensemble_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fall model, with early stopping on the loss over the two months before the holdout."""
    return training.size_ensemble(
        spark, _create_workspace_with_matrices(spark, data_dir, "fall_7d"), "fall_7d"
    )


def temporal_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fall model's metrics for each purged, expanding time-series fold."""
    return tuning.cross_validate(*_build_window_task(spark, data_dir, "fall_7d"))


def stratified_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the altercation model's metrics for each of five stratified folds."""
    task = tasks.build_altercation_task(Records(spark, data_dir))
    return tuning.cross_validate(task, Workspace.scratch(spark)).drop("boundary")


def temporal_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold return-to-hospital predictions for matured windows, as leakage-free calibration data."""
    task, _ = _build_window_task(spark, data_dir, "rth_7d")
    task.check_trainable()
    folds = task.calibration_folds
    predictions_df = task.out_of_fold(
        folds, task.fit_folds(folds, task.default_settings)
    )
    return predictions_df.selectExpr(
        *WINDOW_KEY, "fold", "boundary", "label", "score AS probability"
    )


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and calibrated wound probabilities for the holdout windows, using the saved and reloaded model."""
    workspace = _create_workspace_with_matrices(spark, data_dir, "wound_14d")
    training.fit_and_save(spark, workspace, ["wound_14d"], HOLDOUT_START, FINAL)
    model = ModelStore(spark, workspace.models).load("wound_14d", FINAL)
    holdout_df = (
        open_stored_matrix(spark, workspace.matrix("fortnightly"))
        .read()
        .filter(held_out(HOLDOUT_START))
    )
    predictions_df = model.predict(holdout_df)
    return predictions_df.selectExpr(
        *WINDOW_KEY, "wound_14d", "raw_probability", "probability", PREDICTED_CLASS
    )


def calibrated_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and calibrated altercation propensity for each resident."""
    task = tasks.build_altercation_task(Records(spark, data_dir))
    predictions_df = task.fit(task.default_settings).predict_encoded(
        task.rows(task.everyone.fold.trains)
    )
    return predictions_df.selectExpr(
        "resident_id", f"label AS {task.target}", "raw_probability", "probability"
    )


def temporal_parameter_search(
    spark: SparkSession,
    data_dir: str,
    search: HyperparameterSearch = HyperparameterSearch(),
) -> DataFrame:
    """Tune the fall model's tree hyperparameters on time-series folds, and save the best set."""
    return tuning.tune(*_build_window_task(spark, data_dir, "fall_7d"), search).drop(
        "l2_penalty"
    )


def stratified_parameter_search(
    spark: SparkSession,
    data_dir: str,
    search: HyperparameterSearch = HyperparameterSearch(),
) -> DataFrame:
    """Tune the altercation model's tree hyperparameters on stratified folds, and save the best set."""
    task = tasks.build_altercation_task(Records(spark, data_dir))
    return tuning.tune(task, Workspace.scratch(spark), search).drop("l2_penalty")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in the fall model, and write the ranking as a report."""
    task, workspace = _build_window_task(spark, data_dir, "fall_7d")
    ranking_df = task.fit_uncalibrated(task.default_settings).feature_ranking(spark)
    return write_report(
        ranking_df, workspace.report("feature_importance", task.target), "rank"
    )
