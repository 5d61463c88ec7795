"""Tests for training, scoring and the daily run, using synthetic data with a known signal."""

import math
import re
import shutil
from dataclasses import replace

import pytest
from tests.deliveries import at
from tests.settings import overriding
from wardlight import cli
from wardlight.features import ledger
from wardlight.features.matrices import fortnightly, weekly
from wardlight.models.resident_model import ResidentTask, fit_uncalibrated
from wardlight.models.store import FINAL, ModelStore
from wardlight.models.trees import TreeSettings
from wardlight.operators.folds import held_out
from wardlight.operators.frames import create_local_frame
from wardlight.operators.metrics import evaluate
from wardlight.plans import scoring, tasks
from wardlight.plans.matrices import build_matrices
from wardlight.plans.partitioning import write_monthly_store
from wardlight.plans.scoring import ScoringOptions
from wardlight.sources.records import Records

SINGLE_TREE_SETTINGS = TreeSettings(n_trees=1, column_fraction=1, min_leaf_rows=50)


@pytest.fixture(scope="module")
def records(spark, signal_dir):
    return Records(spark, signal_dir)


def report(spark, workspace, *path_parts):
    return spark.read.csv(
        workspace.report(*path_parts), header=True, inferSchema=True
    ).collect()


def test_fit_is_deterministic_across_cluster_sizes(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "string(id) AS resident_id",
        "sin(id) AS x",
        "cos(id * id) AS y",
        "int(sin(id) + cos(7 * id) > 1) AS target",
    )
    settings = TreeSettings(n_trees=2, row_fraction=0.5)
    predictions = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        spark_conf = {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.maxPartitionBytes": f"{cores}00k",
        }
        with overriding(spark, spark_conf):
            model = fit_uncalibrated(
                df.repartition(cores), ["x", "y"], "target", settings
            )
        predictions.append(
            model.predict(df.filter("length(resident_id) < 4"))
            .select("probability")
            .collect()
        )
    assert predictions[0] == predictions[1] and len(set(predictions[0])) > 4


def test_model_distinguishes_null_from_zero(spark):
    df = spark.range(400).selectExpr(
        "string(id) AS resident_id",
        "if(id % 4 = 0, NULL, 0D) AS measured",
        "if(id % 4 = 1, NULL, 0) AS counted",
        "int(id % 4 < 2) AS target",
    )
    model = ResidentTask(df, ["measured", "counted"], "target").fit(
        SINGLE_TREE_SETTINGS
    )
    assert all(
        (row.probability > 0.5) == bool(row.target)
        for row in model.predict(df).collect()
    )


def test_single_class_model_predicts_label_mean(spark, workspace):
    df = create_local_frame(
        spark,
        [("a", 1.0, 0), ("b", None, 0)],
        "resident_id string, age double, target int",
    )
    store = ModelStore(spark, workspace.models)
    store.save(
        "target",
        FINAL,
        ResidentTask(df, ["age"], "target").fit(TreeSettings()),
        TreeSettings(),
    )
    predictions = store.load("target", FINAL).predict(df).collect()
    assert all(
        row.raw_probability == 0 and 0 <= row.probability <= 1 for row in predictions
    )


def test_cli_saves_settings_and_rejects_invalid_arguments(spark, signal_dir, workspace):
    common_args = ["--data", signal_dir, "--workspace", workspace.root]
    cli.main(["set-trees", "fall_7d", "--n-trees", "40", *common_args])
    assert ModelStore(spark, workspace.models).settings("fall_7d", None) == replace(
        TreeSettings(), n_trees=40
    )
    with pytest.raises(SystemExit):
        cli.main(["daily", "--as-of", "02/01/2025", *common_args])
    with pytest.raises(ValueError, match="trial"):
        cli.main(["train", "--search", "--trials", "0", *common_args])
