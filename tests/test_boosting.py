"""Tests for L2-regularised second-order boosting against its formulas, and for ensemble sizing by validation loss."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from wardlight.features.matrices import weekly
from wardlight.features.residents import TARGET
from wardlight.models.boosting import TREES_PER_STAGE, Margins, _fit_leaf_values, boost
from wardlight.models.resident_model import fit_uncalibrated
from wardlight.models.store import FINAL, ModelStore
from wardlight.models.trees import TreeSettings
from wardlight.monitoring.attribution import extract_leaves, with_top_contributors
from wardlight.operators.folds import held_out
from wardlight.plans.matrices import build_matrices
from wardlight.sources.tables import write_table

SETTINGS = TreeSettings(
    TREES_PER_STAGE + 2, 0.3, 2, 0.7, 0.7, min_leaf_rows=5, l2_penalty=4.0
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 600, 1, 1).selectExpr(
        "string(id) AS resident_id",
        "sin(id) AS x",
        "if(id % 5 = 0, NULL, cos(id * id)) AS y",
        "0 AS unused",
        "int(sin(id) + coalesce(y, 1) + cos(7 * id) > 1.2) AS target",
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit_uncalibrated(rows, ["x", "y", "unused"], "target", SETTINGS)


def test_leaf_values_equal_regularised_newton_step(rows, model):
    encoded_df = rows.select("target", model.encoding.vector(rows))
    labels = np.array(rows.select("target").collect())[:, 0]
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    assert list(map(len, model.trees.stages)) == [TREES_PER_STAGE, 2]
    for stage in model.trees.stages:
        leaves = np.array(
            stage.model.transform(encoded_df)
            .select(vector_to_array("_leaves"))
            .collect(),
            int,
        )[:, 0]
        for leaf_ids, leaf_values in zip(leaves.T, stage.leaf_values):
            probs = 1 / (1 + np.exp(-margins))
            steps = (
                0.3
                * np.bincount(leaf_ids, labels - probs)
                / (np.bincount(leaf_ids, probs * (1 - probs)) + 4)
            )
            assert leaf_values == pytest.approx(steps, abs=1e-7)
            margins += steps[leaf_ids]
    assert [row.probability for row in model.predict(rows).collect()] == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert np.mean((margins > 0) == labels) > max(labels.mean(), 1 - labels.mean())


def test_small_fold_runs_few_jobs_and_matches_distributed_leaf_values(
    spark, rows, model
):
    initial_margins = Margins.starting_at(
        rows.select(rows.target.alias("label"), model.encoding.vector(rows)), -1.0
    )
    spark.sparkContext.setJobGroup("one stage", "one stage")
    try:
        ((_, stage),) = boost(
            initial_margins, SETTINGS.estimator(), TREES_PER_STAGE, 0.3, 4.0
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one stage"))
        < TREES_PER_STAGE
    )
    distributed_stage = _fit_leaf_values(
        stage.model, initial_margins.rows.repartition(3), TREES_PER_STAGE, 0.3, 4.0
    )
    assert np.concatenate(distributed_stage.leaf_values) == pytest.approx(
        np.concatenate(stage.leaf_values), abs=1e-7
    )
    assert distributed_stage.gains == pytest.approx(stage.gains)


def test_smaller_ensemble_is_prefix_of_larger_regardless_of_partitioning(rows, model):
    small_model = fit_uncalibrated(
        rows.repartition(5),
        model.encoding.features,
        "target",
        replace(SETTINGS, n_trees=3),
    )
    assert [stage.leaf_values for stage in small_model.trees.stages] == [
        model.trees.stages[0].leaf_values[:3]
    ]


def test_loaded_model_gives_same_predictions_and_contributions_sum_to_log_odds(
    spark, rows, model, workspace
):
    store = ModelStore(spark, workspace.models)
    store.save("target", FINAL, model, SETTINGS)
    loaded = store.load("target", FINAL)
    assert loaded.predict(rows).collect() == model.predict(rows).collect()
    importances = loaded.trees.importances(model.encoding.features)
    assert importances["unused"] == 0 and importances["x"] + importances[
        "y"
    ] == pytest.approx(1)
    leaves = extract_leaves(loaded.trees, partial(store.tree_nodes, "target", FINAL))
    for row in with_top_contributors(rows, loaded, leaves, 1).collect():
        assert row.base_log_odds + sum(
            row.driver_contributions
        ) + row.other_contribution == pytest.approx(row.log_odds)
