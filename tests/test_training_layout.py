"""Tests that model fits share materialized training data and cache only what fits in executor memory."""

import time

import pytest
from pyspark.ml.classification import GBTClassifier

from wardlight.models import training_set, trees
from wardlight.models.search import HyperparameterSearch
from wardlight.models.training_set import TrainingSet
from wardlight.models.validation import CrossValidationTask
from wardlight.operators.folds import Fold


def make_expanding_training_set(spark, *fold_ends: int) -> TrainingSet:
    df = spark.range(max(fold_ends)).selectExpr(
        "id", "string(id) AS name", "sin(id) AS x", "id % 2 AS a", "1 - a AS b"
    )
    folds = [Fold(index, f"id < {end}", "false") for index, end in enumerate(fold_ends)]
    return TrainingSet.of(df, ["x"], ["a", "b"], ["name"], folds)


def collect_with_partition_ids(df) -> list:
    return df.selectExpr("spark_partition_id()", "name", "label").collect()


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(training_set, "_FEWEST_ROWS_PER_TASK", 10)
    monkeypatch.setattr(training_set, "_MOST_ROWS_PER_TASK", 100)


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_folds_are_partitioned_by_key_without_per_fold_shuffle(spark, small_tasks):
    dataset = make_expanding_training_set(spark, 10, 20, 200, 400, 600, 700)
    existing_ids = get_cached_rdd_ids(spark)
    for target in dataset.targets:
        for fold_size, num_partitions in zip(
            dataset.sizes(target), (1, 2, 6, 6, 6, 24), strict=True
        ):
            train_df = dataset.for_fitting(fold_size, target)
            assert (
                "RepartitionByExpression"
                not in train_df._jdf.queryExecution().optimizedPlan().toString()
            )
            shuffled_df = dataset.matching(fold_size.fold.trains, target).repartition(
                num_partitions, "name"
            )
            assert collect_with_partition_ids(train_df) == collect_with_partition_ids(
                shuffled_df.sortWithinPartitions("name")
            )
    assert len(get_cached_rdd_ids(spark) - existing_ids) == 3
    del dataset
    deadline = time.monotonic() + 30
    while get_cached_rdd_ids(spark) - existing_ids:
        assert time.monotonic() < deadline, "the copies outlive their training set"
        time.sleep(0.1)


@pytest.mark.parametrize(("memory", "together"), [(0, 1), (50_000, 2)])
def test_fit_concurrency_is_limited_by_cache_memory(
    spark, monkeypatch, memory, together
):
    running = []
    concurrency_samples = []
    original_fit = GBTClassifier.fit

    def spy_fit(estimator, df):
        running.append(estimator)
        concurrency_samples.append(len(running))
        try:
            return original_fit(estimator, df)
        finally:
            running.remove(estimator)

    assert trees.cache_bytes(spark) > 100 << 20
    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr(trees, "cache_bytes", lambda _: memory)
    dataset = make_expanding_training_set(spark, 100, 101, 102, 103)
    fitted = CrossValidationTask(dataset, "a").fit_folds(
        dataset.sizes("a"), trees.TreeSettings(n_trees=4)
    )
    assert len(fitted) == 4 and max(concurrency_samples) == together


def test_search_caches_training_data_once_for_all_trials_and_folds(spark, monkeypatch):
    dataset = make_expanding_training_set(spark, 100, 200)
    existing_ids = get_cached_rdd_ids(spark)
    monkeypatch.setattr(
        type(dataset.rows),
        "checkpoint",
        lambda _: pytest.fail("a fit stored rows of its own"),
    )
    assert (
        len(
            HyperparameterSearch(trials=2, n_trees=1).run(
                CrossValidationTask(dataset, "a"), dataset.sizes("a")
            )
        )
        == 2
    )
    assert len(get_cached_rdd_ids(spark) - existing_ids) == 1
