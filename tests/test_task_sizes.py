"""Tests that memory-heavy stages scale their task count with the window count without changing results."""

import re
import time
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import DAY, at
from tests.settings import overriding
from wardlight.features.matrices import fortnightly, weekly
from wardlight.features.vitals import long_vital_stats, vital_trends
from wardlight.operators import windows
from wardlight.plans import matrices
from wardlight.plans.matrices import BY_RESIDENT, build_matrix, refresh_matrix
from wardlight.sources.buckets import BucketSpec
from wardlight.sources.tables import read_table


@pytest.fixture
def records(deliver):
    """Create records for 20 residents with eight weekly windows each."""
    residents = [
        {"resident_id": str(i), "admission_date": at("12-01")} for i in range(20)
    ]
    vitals = [
        {
            "resident_id": str(i % 20),
            "vital_type": "Pulse",
            "value": 60 + i % 7,
            "measured_at": timestamp,
        }
        for i, timestamp in enumerate(at("12-01") + DAY * i / 20 for i in range(800))
    ]
    return deliver(residents=residents, vitals=vitals)


@pytest.mark.parametrize("summary", [long_vital_stats, vital_trends])
def test_vitals_aggregation_partitions_scale_with_window_count(
    records, at_scale, monkeypatch, summary
):
    expected = summary(weekly().grid(records), records.valid("vitals")).collect()
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    actual_df = summary(weekly().grid(records), records.valid("vitals"))
    assert expected and actual_df.rdd.getNumPartitions() >= 16
    assert_same_rows(actual_df, expected)


def test_large_matrix_has_one_bucket_per_task_and_no_wide_row_shuffle(
    spark, records, workspace, plan_of, monkeypatch
):
    expected = weekly().build(records).collect()
    path = workspace.matrix("weekly")
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    assert_same_rows(build_matrix(records, weekly(), path), expected)
    bucket_spec = BucketSpec.of(spark, path)
    assert bucket_spec.columns == BY_RESIDENT and bucket_spec.count >= 16
    column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]",
        plan_of(bucket_spec.deal(weekly().build(records))),
    )
    assert max(map(int, column_counts)) < 32


def test_large_matrix_cleans_up_shuffle_files_after_write(
    spark, records, workspace, monkeypatch
):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_write = matrices.write_bucketed
    write_results = []
    leaked_ids = []

    def get_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_write(*args):
        existing_ids = get_shuffle_ids()
        write_results.append(original_write(*args))
        deadline = time.monotonic() + 5
        while get_shuffle_ids() - existing_ids and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_ids.extend(get_shuffle_ids() - existing_ids)
        return write_results[0]

    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    monkeypatch.setattr(matrices, "write_bucketed", spy_write)
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        matrix_df = build_matrix(records, weekly(), workspace.matrix("weekly"))
    assert write_results and not leaked_ids
    assert matrix_df.sparkSession is spark and matrix_df.count() == 160


@pytest.mark.parametrize(("windows_per_task", "together"), [(1, 1), (1000, 2)])
def test_large_matrices_are_built_sequentially(
    records, workspace, monkeypatch, windows_per_task, together
):
    running, concurrency_samples = [], []

    def fake_build_matrix(_, matrix, *paths):
        running.append(matrix)
        time.sleep(0.5)
        concurrency_samples.append(len(running))
        running.remove(matrix)

    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", windows_per_task)
    monkeypatch.setattr(matrices, "build_matrix", fake_build_matrix)
    matrices.build_matrices(records, workspace, weekly(), fortnightly())
    assert len(concurrency_samples) == 2 and max(concurrency_samples) == together


def test_feature_store_is_written_with_one_task_per_bucket(
    spark, records, workspace, monkeypatch
):
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    path = workspace.feature_store("weekly")
    with overriding(spark, {"spark.sql.files.openCostInBytes": "1"}):
        matrix_df = build_matrix(records, weekly(), workspace.matrix("weekly"), path)
    task_ids = [part_file.name.split("-")[1] for part_file in Path(path).glob("part-*")]
    assert len(set(task_ids)) == len(task_ids) > 1
    assert_same_rows(read_table(spark, path), matrix_df.drop(*weekly().label_names))
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )


def test_refresh_label_join_partitions_scale_with_window_count(
    records, workspace, plan_of, at_scale, monkeypatch
):
    path = workspace.matrix("weekly")
    build_matrix(records, weekly(end=at("12-16")), path)
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    refreshed_df = refresh_matrix(records, records, weekly(), path)
    partition_counts = re.findall(
        r"\) Exchange\nInput \[\d{3}\].*\nArguments: hashpartitioning\(.*?, (\d+)\)",
        plan_of(refreshed_df),
    )
    assert partition_counts and min(map(int, partition_counts)) >= 16
    assert dict(refreshed_df.groupBy("is_new").count().collect()) == {
        True: 120,
        False: 40,
    }
