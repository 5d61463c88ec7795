"""Model evaluation: metrics, curves and feature importances for any number of targets in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlight.functions.values import is_in, literal
from wardlight.models.risk_model import VARIANTS, RiskModel
from wardlight.models.trees import TreeSettings
from wardlight.operators import metrics
from wardlight.operators.folds import FoldSize, build_fold_table
from wardlight.operators.frames import melt, union_all
from wardlight.sources.scratch import checkpoint

_GROUP_KEYS = ("target", "scope")
_IS_VARIANT = is_in("scope", VARIANTS)


@dataclass(frozen=True, eq=False)
class TrainingRun:
    """A trained model with the dataset sizes and predictions needed to evaluate it.

    `in_folds` holds the `label` and `score` of each validation `fold`. `unseen` holds the `label` and
    both variants' probabilities for held-out rows, which the predicting model was not fitted on.
    """

    target: str
    model: RiskModel
    settings: TreeSettings
    sizes: dict
    folds: Sequence[FoldSize]
    in_folds: DataFrame
    unseen: DataFrame


class Evaluation:
    """Evaluation metrics for training runs. A `scope` is a fold, all folds pooled, or a model variant."""

    def __init__(self, runs: Sequence[TrainingRun]):
        self._runs = runs
        self._spark = runs[0].unseen.sparkSession
        self._variants = self._per_target(
            lambda run: melt(run.unseen, ["label"], "scope", "score", VARIANTS)
        )
        fold_scores_df = self._per_target(
            lambda run: metrics.explode_fold_scopes(run.in_folds)
        )
        self._thresholds = metrics.build_threshold_table(
            self._variants.unionByName(fold_scores_df), _GROUP_KEYS
        )
        self._quality = checkpoint(
            metrics.compute_threshold_metrics(self._thresholds, _GROUP_KEYS)
        )
        self._measured = {
            (row.target, row.scope): row.asDict()
            for row in self._quality.filter(_IS_VARIANT).collect()
        }

    def _per_target(self, build_df: Callable[[TrainingRun], DataFrame]) -> DataFrame:
        return union_all(
            build_df(run).selectExpr(f"{literal(run.target)} AS target", "*")
            for run in self._runs
        )

    def figures(self, target: str, variant: str) -> dict[str, float | None]:
        """Return a variant's metrics on the held-out rows; the values are None if there are no such rows."""
        variant_metrics = self._measured.get((target, variant), {})
        return {metric: variant_metrics.get(metric) for metric in metrics.METRICS}

    def folds(self) -> DataFrame:
        fold_sizes_df = self._per_target(
            lambda run: build_fold_table(self._spark, run.folds)
        )
        return metrics.with_fold_metrics(fold_sizes_df, self._quality, ["target"])

    def fold_summary(self) -> DataFrame:
        return metrics.summarize_folds(
            self._quality.filter(f"NOT {_IS_VARIANT}"), ["target"]
        )

    def feature_importance(self) -> DataFrame:
        return self._per_target(lambda run: run.model.feature_ranking(self._spark))

    def reliability(self) -> DataFrame:
        return metrics.compute_calibration_bins(self._variants, _GROUP_KEYS)

    def curves(self) -> DataFrame:
        return metrics.compute_curve_points(
            self._thresholds.filter(_IS_VARIANT), _GROUP_KEYS
        )
