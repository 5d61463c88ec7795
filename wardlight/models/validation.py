"""Cross-validation shared by all prediction tasks: concurrent fold fitting and out-of-fold scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardlight.models.joint_boosting import fit_jointly, can_fit_jointly
from wardlight.models.store import FoldFitCache
from wardlight.models.training_set import VECTOR, TrainingSet
from wardlight.models.trees import TreeEnsemble, TreeSettings, fit_trees
from wardlight.operators.folds import EMPTY_FOLD, Fold, FoldSize
from wardlight.operators.frames import union_all
from wardlight.session import run_concurrently


class CrossValidationTask:
    """Cross-validation for one binary target of a training set. With a `fit_cache`, cached folds are not refitted."""

    default_settings = TreeSettings()

    def __init__(
        self,
        training_set: TrainingSet,
        target: str,
        fit_cache: FoldFitCache | None = None,
    ):
        self.target = target
        self.encoding = training_set.encoding
        self.spark = training_set.rows.sparkSession
        self._training = training_set
        self._fits = fit_cache
        self._fingerprints = {
            fold: training_set.fingerprint(fold.trains, target)
            for fold in training_set.folds
            if fit_cache
        }

    def rows(self, side: str) -> DataFrame:
        """Return the labelled rows matching `side`, the train or test condition of one of the folds."""
        return self._training.matching(side, self.target)

    def training_rows(self, size: FoldSize, often: bool = False) -> DataFrame:
        return self._training.for_fitting(size, self.target, often)

    def test_rows(self, fold: Fold) -> DataFrame:
        return self.rows(fold.tests)

    def fit_fold(self, size: FoldSize, settings: TreeSettings) -> TreeEnsemble:
        return self.fit_folds([size], settings)[size.fold.number]

    def fit_folds(
        self, folds: Sequence[FoldSize], settings: TreeSettings
    ) -> dict[int, TreeEnsemble]:
        """Fit the folds and return their ensembles keyed by fold number.

        Large folds are fitted jointly. The rest run concurrently, largest first to avoid stragglers.
        """

        def is_cached(size: FoldSize) -> bool:
            return bool(self._fits) and self._fits.has(
                self.target, self._fingerprints[size.fold], settings
            )

        sorted_folds = sorted(folds, key=lambda size: -size.train_size)
        joint_folds = [
            size
            for size in sorted_folds
            if can_fit_jointly(size, settings) and not is_cached(size)
        ]
        joint_fits = dict(
            zip(
                joint_folds,
                fit_jointly(self._training, self.target, joint_folds, settings),
                strict=True,
            )
        )

        def fit(size: FoldSize) -> TreeEnsemble:
            if not can_fit_jointly(size, settings):
                return fit_trees(
                    self.training_rows(size, often=bool(settings.l2_penalty)),
                    size,
                    settings,
                )
            return (
                joint_fits.get(size)
                or fit_jointly(self._training, self.target, [size], settings)[0]
            )

        def load_or_fit(size: FoldSize) -> TreeEnsemble:
            return self._fits.fitted(
                self.target, self._fingerprints[size.fold], settings, partial(fit, size)
            )

        ensembles = run_concurrently(
            self.spark,
            [
                partial(load_or_fit if self._fits else fit, size)
                for size in sorted_folds
            ],
        )
        return {
            size.fold.number: trees
            for size, trees in zip(sorted_folds, ensembles, strict=True)
        }

    def out_of_fold(
        self, folds: Sequence[FoldSize], ensembles: Mapping[int, TreeEnsemble]
    ) -> DataFrame:
        """Score each fold's test rows with that fold's ensemble, adding `fold`, `boundary` and `score` columns."""
        fold_ensembles = [
            (size.fold, ensembles[size.fold.number]) for size in folds
        ] or [(EMPTY_FOLD, TreeEnsemble(constant=0.0))]
        return union_all(
            trees.score(self.test_rows(fold)).selectExpr(
                f"* EXCEPT ({VECTOR})", *fold.columns
            )
            for fold, trees in fold_ensembles
        )
