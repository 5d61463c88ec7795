"""Resident-level model of whether an event ever occurs, validated and calibrated on stratified folds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardlight.models.calibration import SigmoidCalibrator
from wardlight.models.risk_model import RiskModel, SigmoidEnsemble
from wardlight.models.training_set import TrainingSet
from wardlight.models.trees import TreeEnsemble, TreeSettings
from wardlight.models.validation import CrossValidationTask
from wardlight.operators.folds import TRAIN_ALL_FOLD, FoldSize, assign_stratified_folds
from wardlight.operators.frames import union_all
from wardlight.session import run_concurrently
from wardlight.sources.scratch import checkpoint

OUTER_FOLDS = 5
INNER_FOLDS = 3

EnsembleMember = tuple[TreeEnsemble, SigmoidCalibrator]


def fit_uncalibrated(
    dataset: DataFrame, features: Sequence[str], target: str, settings: TreeSettings
) -> RiskModel:
    """Fit an uncalibrated model on all residents of a stored dataset."""
    training_set = TrainingSet.of(
        dataset, features, [target], ["resident_id"], [TRAIN_ALL_FOLD]
    )
    (full_size,) = training_set.sizes(target)
    return RiskModel(
        training_set.encoding,
        CrossValidationTask(training_set, target).fit_fold(full_size, settings),
    )


class ResidentTask(CrossValidationTask):
    """Binary classification task on a dataset with one row per resident.

    Residents are assigned once to 15 stratified buckets (`_hand`). As 5 and 3 are coprime, the bucket
    modulo 5 gives the outer fold, and modulo 3 splits that fold's training rows evenly into inner folds.
    """

    default_settings = TreeSettings(
        n_trees=32, learning_rate=0.3, depth=2, column_fraction=0.5, min_leaf_rows=20
    )

    def __init__(self, dataset: DataFrame, features: Sequence[str], target: str):
        stratified_df = assign_stratified_folds(
            dataset, "resident_id", target, OUTER_FOLDS * INNER_FOLDS
        ).withColumnRenamed("fold", "_hand")
        outer = [
            TRAIN_ALL_FOLD.split(f"_hand % {OUTER_FOLDS}", i)
            for i in range(OUTER_FOLDS)
        ]
        inner = [
            fold.split(f"_hand % {INNER_FOLDS}", i)
            for fold in outer
            for i in range(INNER_FOLDS)
        ]
        training_set = TrainingSet.of(
            stratified_df,
            features,
            [target],
            ["resident_id"],
            [TRAIN_ALL_FOLD, *outer, *inner],
        )
        super().__init__(training_set, target)
        self.everyone, *fold_sizes = training_set.sizes(target)
        self.validation_folds = self.search_folds = fold_sizes[:OUTER_FOLDS]
        self.inner_folds = fold_sizes[OUTER_FOLDS:]

    @property
    def sizes(self) -> dict:
        return {
            "n_residents": self.everyone.train_size,
            "n_features": len(self.encoding.features),
            "positive_rate": self.everyone.train_rate,
        }

    def fit(self, settings: TreeSettings) -> RiskModel:
        """Fit trees on all residents, plus an ensemble of the fold models, each calibrated on its test fold."""
        return self._fit(settings, [])[0]

    def fit_and_validate(self, settings: TreeSettings) -> tuple[RiskModel, DataFrame]:
        """Fit as in `fit`, and also return every resident's raw and calibrated out-of-fold probability.

        The raw probability comes from the ensemble's own fold model. The calibrated one needs inner folds,
        because a calibrator must not be evaluated on the rows that it was fitted on.
        """
        model, inner_members = self._fit(settings, self.inner_folds)
        predictions = []
        for fold_index, (trees, _) in enumerate(model.calibration.members):
            inner_ensemble = SigmoidEnsemble(
                tuple(
                    inner_members[
                        fold_index * INNER_FOLDS : (fold_index + 1) * INNER_FOLDS
                    ]
                )
            )
            test_df = self.test_rows(self.validation_folds[fold_index].fold)
            scored_df = RiskModel(self.encoding, trees, inner_ensemble).predict_encoded(
                test_df
            )
            predictions.append(
                scored_df.selectExpr(
                    "resident_id",
                    f"{fold_index} AS fold",
                    "label",
                    "raw_probability",
                    "probability",
                )
            )
        return model, checkpoint(union_all(predictions))

    def _fit(
        self, settings: TreeSettings, extra_folds: Sequence[FoldSize]
    ) -> tuple[RiskModel, list[EnsembleMember]]:
        """Concurrently fit the model and a calibrated classifier for each extra fold."""
        jobs = [partial(self.fit_fold, self.everyone, settings)]
        jobs += [
            partial(self._fit_member, size, settings)
            for size in (*self.validation_folds, *extra_folds)
        ]
        trees, *members = run_concurrently(self.spark, jobs)
        return (
            RiskModel(
                self.encoding, trees, SigmoidEnsemble(tuple(members[:OUTER_FOLDS]))
            ),
            members[OUTER_FOLDS:],
        )

    def _fit_member(self, size: FoldSize, settings: TreeSettings) -> EnsembleMember:
        trees = self.fit_fold(size, settings)
        return trees, SigmoidCalibrator.fit(trees.score(self.test_rows(size.fold)))
