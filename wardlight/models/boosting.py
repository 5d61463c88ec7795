"""Second-order gradient boosting with L2-regularised leaf values, built on Spark ML trees.

Spark's built-in boosting takes first-order gradient steps and supports neither an L2 penalty nor warm starts. Here the
trees of a stage are trained together as a regression forest on the log loss's Newton steps, weighted by its Hessian.
One aggregation per tree then computes each leaf's gradient sum G and Hessian sum H, and the leaf value is set to

    learning rate * G / (H + penalty)

(Chen and Guestrin, 2016). Each tree depends only on earlier trees, so a model's first n trees equal an n-tree fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.operators.metrics import log_loss_sum_expr
from wardlight.sources.scratch import checkpoint

# A stage needs as many passes over the data as a single tree, but its later trees choose splits from stale gradients.
TREES_PER_STAGE = 8

_STAGES_PER_CHECKPOINT = 4
_MIN_HESSIAN = 1e-9
# Floating-point sums across tasks vary slightly between runs. Round the steps so this cannot change a later split.
_STEP_DIGITS = 8
_STEPS_SCHEMA = "steps array<double>, weights array<double>"
_PROBABILITY_SQL = "(1 / (1 + exp(-_margin)))"
_GRADIENT = f"(label - {_PROBABILITY_SQL})"
_CURVATURE = f"({_PROBABILITY_SQL} * (1 - {_PROBABILITY_SQL}))"


def _with_leaves(
    forest: RandomForestRegressionModel, encoded_df: DataFrame
) -> DataFrame:
    return forest.transform(encoded_df).withColumn(
        "_leaves", vector_to_array("_leaves").cast("array<int>")
    )


def _leaf_value_sql(tree: int, values: Sequence[float]) -> str:
    return f"{literal(list(values))}[_leaves[{tree}]]"


@dataclass(frozen=True, eq=False)
class Stage:
    """A group of trees trained together. Only trees with `leaf_values` (ordered left to right) are used.

    `gains` holds the estimated loss reduction of each of these trees.
    """

    model: RandomForestRegressionModel
    leaf_values: Sequence[Sequence[float]]
    gains: Sequence[float]

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Return the encoded rows with this stage's leaf values added to `_margin`."""
        margin_sql = " + ".join(
            ["_margin", *map(_leaf_value_sql, count(), self.leaf_values)]
        )
        return (
            _with_leaves(self.model, rows)
            .withColumn("_margin", F.expr(margin_sql))
            .drop("_leaves")
        )

    def losses(self, rows: DataFrame) -> list[float]:
        """Return the mean log loss of the labelled rows after each successive tree is added to `_margin`."""
        margin_sql, score_exprs = "_margin", []
        for tree, values in enumerate(self.leaf_values):
            margin_sql = f"{margin_sql} + {_leaf_value_sql(tree, values)}"
            score_exprs.append(f"1 / (1 + exp(-({margin_sql})))")
        scores_df = _with_leaves(self.model, rows).selectExpr(
            "label", f"posexplode(array({', '.join(score_exprs)}))"
        )
        loss_aggs = named(loss=f"avg({log_loss_sum_expr('label', '(1 - label)')})")
        return [
            loss
            for _, loss in sorted(
                scores_df.toDF("label", "tree", "score")
                .groupBy("tree")
                .agg(*loss_aggs)
                .collect()
            )
        ]

    def importances(self) -> np.ndarray:
        tree_importances = (
            tree.featureImportances.toArray() for tree in self.model.trees
        )
        return sum(
            gain * importance
            for gain, importance in zip(self.gains, tree_importances, strict=False)
        )

    def value_of(self, tree: int, leaf: int, prediction: float) -> float:
        return self.leaf_values[tree][leaf]

    def __len__(self) -> int:
        return len(self.leaf_values)


@dataclass(frozen=True, eq=False)
class Margins:
    """Labelled, encoded rows with the current log-odds in `_margin`, checkpointed every few stages."""

    rows: DataFrame
    stages: int = 0

    @classmethod
    def starting_at(cls, rows: DataFrame, log_odds: float) -> Margins:
        """Initialise `_margin` to `log_odds`. Each stage scans `rows` several times, so materialise them first."""
        return cls(rows.withColumn("_margin", F.lit(log_odds)))

    def plus(self, stage: Stage) -> Margins:
        updated_df = stage.added_to(self.rows)
        n_stages = self.stages + 1
        return Margins(
            updated_df if n_stages % _STAGES_PER_CHECKPOINT else checkpoint(updated_df),
            n_stages,
        )


def boost(
    margins: Margins,
    regressor: RandomForestRegressor,
    n_trees: int,
    learning_rate: float,
    penalty: float,
) -> Iterator[tuple[Margins, Stage]]:
    """Lazily fit `n_trees` trees in stages, yielding each stage with the margins it was fitted on."""
    weight_sql = f"greatest({_CURVATURE}, {literal(_MIN_HESSIAN)})"
    params = {
        regressor.labelCol: "_step",
        regressor.weightCol: "_weight",
        regressor.numTrees: TREES_PER_STAGE,
    }
    fit_leaves = (
        _fit_leaf_values_single_partition
        if margins.rows.rdd.getNumPartitions() == 1
        else _fit_leaf_values
    )
    for n_fitted in range(0, n_trees, TREES_PER_STAGE):
        steps_df = margins.rows.selectExpr(
            "*", f"{weight_sql} AS _weight", f"{_GRADIENT} / _weight AS _step"
        )
        forest = regressor.fit(
            steps_df, params | {regressor.seed: regressor.getSeed() + 1000 * n_fitted}
        )
        forest = forest.setPredictionCol("").setLeafCol("_leaves")
        stage = fit_leaves(
            forest,
            margins.rows,
            min(TREES_PER_STAGE, n_trees - n_fitted),
            learning_rate,
            penalty,
        )
        yield margins, stage
        if n_fitted + len(stage) < n_trees:
            margins = margins.plus(stage)


def _fit_leaf_values(
    forest: RandomForestRegressionModel,
    rows: DataFrame,
    trees: int,
    rate: float,
    penalty: float,
) -> Stage:
    """Fit the leaf values of the first `trees` trees by regularised Newton steps, updating margins after each tree."""
    leaves_df = cached_df = (
        _with_leaves(forest, rows).select("label", "_margin", "_leaves").persist()
    )
    leaf_values, gains = [], []
    try:
        for tree in range(trees):
            leaf_stats_df = leaves_df.groupBy(F.col("_leaves")[tree]).agg(
                *named(g=f"sum({_GRADIENT})", h=f"sum({_CURVATURE})")
            )
            _, gradients, hessians = np.array(sorted(leaf_stats_df.collect())).T
            steps = np.round(gradients / (hessians + penalty), _STEP_DIGITS)
            leaf_values.append((rate * steps).tolist())
            gains.append(_gain(steps, hessians + penalty))
            leaves_df = leaves_df.withColumn(
                "_margin", F.expr(f"_margin + {_leaf_value_sql(tree, leaf_values[-1])}")
            )
    finally:
        cached_df.unpersist()
    return Stage(forest, leaf_values, gains)


def _fit_leaf_values_single_partition(
    forest: RandomForestRegressionModel,
    rows: DataFrame,
    trees: int,
    rate: float,
    penalty: float,
) -> Stage:
    """Variant of `_fit_leaf_values` for small, single-partition folds that avoids the overhead of one job per tree."""

    def compute_newton_steps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        labels, margins, *leaf_columns = (
            column.to_numpy() for column in pa.Table.from_batches(list(batches)).columns
        )
        for leaf_ids in leaf_columns:
            probabilities = 1 / (1 + np.exp(-margins))
            weights = (
                np.bincount(leaf_ids, probabilities * (1 - probabilities)) + penalty
            )
            steps = np.round(
                np.bincount(leaf_ids, labels - probabilities) / weights, _STEP_DIGITS
            )
            margins = margins + (rate * steps)[leaf_ids]
            yield pa.record_batch({"steps": [steps], "weights": [weights]})

    leaf_exprs = (f"_leaves[{tree}] AS leaf_{tree}" for tree in range(trees))
    leaves_df = _with_leaves(forest, rows).selectExpr("label", "_margin", *leaf_exprs)
    tree_stats = [
        np.array(row)
        for row in leaves_df.mapInArrow(compute_newton_steps, _STEPS_SCHEMA).collect()
    ]
    return Stage(
        forest,
        [(rate * steps).tolist() for steps, _ in tree_stats],
        [_gain(*stats) for stats in tree_stats],
    )


def _gain(steps: np.ndarray, weights: np.ndarray) -> float:
    return float(steps**2 @ np.round(weights, 6) / 2)
