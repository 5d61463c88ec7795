"""Boosted-tree classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.models.boosting import Margins, Stage, boost
from wardlight.models.calibration import SigmoidCalibrator
from wardlight.models.room import MemoryLimiter, cache_bytes
from wardlight.models.training_set import VECTOR, get_num_features
from wardlight.operators.folds import SEED, FoldSize

# Bin width for the margin histogram. The settings bound the margin range, and therefore the number of bins.
_MARGIN_STEP = 2.0**-10
# Spark's default link function: its margins are half the log-odds.
_PLAIN_LINK = SigmoidCalibrator(2.0, 0.0)
# Each running fit caches its own binned copy of the rows, with their labels and the latest margins.
_BYTES_PER_BIN, _BYTES_PER_ROW = 4, 200
_ROOM = MemoryLimiter()


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a boosted-tree ensemble.

    Without an `l2_penalty`, Spark's built-in boosting is used. Its first-order gradient steps are small for rare
    events, so the defaults use a learning rate of 1 and the tree count at which loss on later windows plateaued for
    2,000 residents. A penalty selects the second-order implementation in `boosting`, for which `Sizing` finds the
    number of trees a data delivery supports. With `rescale`, `fit_link` rescales the margins of an ensemble whose
    steps were too small to converge.
    """

    n_trees: int = 24
    learning_rate: float = 1.0
    depth: int = 2
    row_fraction: float = 1.0
    column_fraction: float = 0.15
    min_leaf_rows: int = 200
    rescale: bool = False
    l2_penalty: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.l2_penalty < math.inf:
            raise ValueError(
                f"the L2 penalty must be finite and not negative, got {self.l2_penalty}"
            )

    @property
    def _shape(self) -> dict:
        return {
            "featuresCol": VECTOR,
            "seed": SEED,
            "maxDepth": self.depth,
            "subsamplingRate": self.row_fraction,
            "featureSubsetStrategy": str(float(self.column_fraction)),
            "minInstancesPerNode": self.min_leaf_rows,
        }

    def estimator(self) -> GBTClassifier | RandomForestRegressor:
        """Build the Spark ML estimator for the whole ensemble, or for a single stage if `l2_penalty` is set."""
        if self.l2_penalty:
            return RandomForestRegressor(bootstrap=False, **self._shape)
        return GBTClassifier(
            lossType="logistic",
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            **self._shape,
        )


class GradientStage:
    """Adapts a Spark GBT model to the `Stage` interface, so it can serve as an ensemble's only stage."""

    def __init__(self, model: GBTClassificationModel):
        self.model = (
            model.setRawPredictionCol("_margins")
            .setPredictionCol("")
            .setProbabilityCol("")
        )

    @cached_property
    def _weights(self) -> list[float]:
        return self.model.treeWeights

    def added_to(self, rows: DataFrame) -> DataFrame:
        margin = F.col("_margin") + vector_to_array("_margins")[1]
        return self.model.transform(rows).withColumn("_margin", margin).drop("_margins")

    def importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def value_of(self, tree_index: int, leaf_index: int, prediction: float) -> float:
        return self._weights[tree_index] * prediction

    def __len__(self) -> int:
        return len(self._weights)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Fitted `stages` and a `link` from margin to probability, or a `constant` label mean for single-class data."""

    stages: tuple[Stage | GradientStage, ...] = ()
    link: SigmoidCalibrator = _PLAIN_LINK
    constant: float | None = None

    def with_margin(self, encoded_df: DataFrame) -> DataFrame:
        """Add `_margin`, the weighted sum of the tree predictions."""
        df = encoded_df.withColumn("_margin", F.lit(0.0))
        for stage in self.stages:
            df = stage.added_to(df)
        return df

    def score(self, encoded_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of the positive class."""
        if self.constant is not None:
            return encoded_df.selectExpr(
                "*", f"{literal(self.constant)} AS {output_col}"
            )
        return self.with_margin(encoded_df).selectExpr(
            "* EXCEPT (_margin)", f"{self.link.of('_margin')} AS {output_col}"
        )

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        """Return each feature's share of the total loss reduction across all splits."""
        gains = sum(
            (stage.importances() for stage in self.stages), np.zeros(len(features))
        )
        return dict(zip(features, (gains / (gains.sum() or 1)).tolist(), strict=True))


def fit_link(
    margins: np.ndarray, positives: np.ndarray, rows: np.ndarray
) -> SigmoidCalibrator:
    """Fit the margin slope and intercept that minimize log loss against Platt's smoothed targets.

    Spark fits its first tree directly to the labels and then takes first-order gradient steps. At a low learning rate
    it would need hundreds of trees just to reach the base rate, which this final fit corrects directly.
    """
    num_positives = positives.sum()
    num_negatives = rows.sum() - positives.sum()
    targets = (
        positives * (num_positives + 1) / (num_positives + 2)
        + (rows - positives) / (num_negatives + 2)
    ) / rows
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return rows @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    mean = np.average(targets, weights=rows)
    coefs = np.array([0.0, np.log(mean / (1 - mean))])
    for _ in range(25):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T @ (design * (rows * probs * (1 - probs))[:, None])
        newton_step = np.linalg.lstsq(
            hessian, design.T @ (rows * (targets - probs)), rcond=1e-12
        )[0]
        coefs = min(
            (coefs + newton_step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return SigmoidCalibrator(*coefs.tolist())


def base_log_odds(size: FoldSize) -> float:
    return math.log(size.train_positives / (size.train_size - size.train_positives))


def fit_penalised_stages(
    rows: DataFrame, size: FoldSize, settings: TreeSettings
) -> Iterator[tuple[Margins, Stage]]:
    """Run `boost` on a fold's encoded training rows, starting from the log-odds of their label mean."""
    initial_margins = Margins.starting_at(
        rows.select("label", VECTOR), base_log_odds(size)
    )
    return boost(
        initial_margins,
        settings.estimator(),
        settings.n_trees,
        settings.learning_rate,
        settings.l2_penalty,
    )


def fit_trees(rows: DataFrame, size: FoldSize, settings: TreeSettings) -> TreeEnsemble:
    """Fit an ensemble on a fold's encoded training rows, which must have a `label` column."""
    if not size.has_both_classes:
        return TreeEnsemble(constant=size.train_rate or 0.0)
    required_bytes = size.train_size * (
        _BYTES_PER_ROW + _BYTES_PER_BIN * get_num_features(rows)
    )
    with _ROOM.taking(required_bytes, cache_bytes(rows.sparkSession)):
        if settings.l2_penalty:
            stages = tuple(
                stage for _, stage in fit_penalised_stages(rows, size, settings)
            )
            trees = TreeEnsemble(stages, SigmoidCalibrator(1.0, base_log_odds(size)))
        else:
            trees = TreeEnsemble((GradientStage(settings.estimator().fit(rows)),))
    if not settings.rescale:
        return trees
    margin_bins = trees.with_margin(rows).groupBy(
        *named(step=f"rint(_margin / {literal(_MARGIN_STEP)})")
    )
    histogram = np.array(
        sorted(
            margin_bins.agg(
                *named(positives="count_if(label = 1)", rows="count(*)")
            ).collect()
        )
    )
    return replace(
        trees,
        link=fit_link(histogram[:, 0] * _MARGIN_STEP, histogram[:, 1], histogram[:, 2]),
    )
