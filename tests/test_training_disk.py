"""Tests that training on large datasets keeps disk usage low."""

import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests.settings import overriding
from wardlight.models import training_set
from wardlight.models.training_set import TrainingSet
from wardlight.models.trees import TreeSettings
from wardlight.models.window_models import WindowTask, window_training_set
from wardlight.operators.folds import Fold
from wardlight.session import run_concurrently


def encode(spark, rows: int) -> TrainingSet:
    df = spark.range(rows).selectExpr("id", "sin(id) AS x", "id % 2 AS y")
    return TrainingSet.of(df, ["x"], ["y"], ["id"], [Fold(0, "id < 50", "id >= 50")])


def test_large_training_set_cleans_up_shuffle_files_and_preserves_rows(
    spark, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    expected = encode(spark, 200)
    original_stored = training_set.stored
    leaked_ids = []

    def get_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_stored(*args, **kwargs):
        existing_ids = get_shuffle_ids()
        stored_df = original_stored(*args, **kwargs)
        deadline = time.monotonic() + 5
        while get_shuffle_ids() - existing_ids and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_ids.append(get_shuffle_ids() - existing_ids)
        return stored_df

    monkeypatch.setattr(training_set, "_LARGE_SET_ROWS", 100)
    monkeypatch.setattr(training_set, "stored", spy_stored)
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        large_set = encode(spark, 200)
    assert leaked_ids == [set()] and large_set.rows.sparkSession is spark
    assert all(".zstd." in path for path in large_set.rows.inputFiles())
    assert large_set.rows.schema == expected.rows.schema
    assert large_set.fingerprint("id < 50", "y") == expected.fingerprint("id < 50", "y")


@pytest.mark.parametrize(("large_from", "together"), [(100, 1), (1000, 2)])
def test_large_training_sets_are_encoded_sequentially(
    spark, monkeypatch, large_from, together
):
    running, concurrency_samples = [], []

    def fake_stored(df, **_):
        running.append(None)
        time.sleep(3)
        concurrency_samples.append(len(running))
        running.pop()
        return df

    monkeypatch.setattr(training_set, "_LARGE_SET_ROWS", large_from)
    monkeypatch.setattr(training_set, "stored", fake_stored)
    run_concurrently(spark, [partial(encode, spark, 200)] * 2)
    assert len(concurrency_samples) == 2 and max(concurrency_samples) == together


def test_out_of_fold_predictions_are_stored_as_parquet(spark):
    matrix_df = spark.range(640).selectExpr(
        "string(id % 20) AS resident_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(id div 20 * 7)) AS window_start",
        "window_start + INTERVAL 7 DAYS AS window_end",
        "double(id % 3) AS x",
        "int(id % 6 = 0) AS y",
    )
    task = WindowTask(
        window_training_set(matrix_df, ["x"], ["y"], datetime(2024, 8, 1), 7), "y"
    )
    oof_df = task.fit(TreeSettings(n_trees=1, min_leaf_rows=1)).out_of_fold
    assert oof_df.inputFiles() and all(
        path.endswith(".parquet") for path in oof_df.inputFiles()
    )
    assert oof_df.count() == task.sizes["calibration_size"] > 0
