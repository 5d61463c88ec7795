"""Window-level outcome models, validated and calibrated on purged, expanding time folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.functions.values import is_in
from wardlight.models.calibration import IsotonicCalibrator
from wardlight.models.risk_model import RiskModel
from wardlight.models.store import FoldFitCache
from wardlight.models.training_set import TrainingSet
from wardlight.models.trees import TreeSettings
from wardlight.models.validation import CrossValidationTask
from wardlight.operators.folds import (
    MIN_TEST_POSITIVES,
    Fold,
    FoldSize,
    build_expanding_folds,
    held_out,
    label_matured_condition,
)
from wardlight.operators.windows import WINDOW_KEY
from wardlight.sources.scratch import stored


def window_folds(matrix_df: DataFrame, cutoff: datetime, test_days: int) -> list[Fold]:
    """Build the folds that train on windows whose labels have matured by `cutoff`.

    Each time fold tests on the windows starting within `test_days` of its boundary, one per resident present.
    The result lists the time folds, then the same folds restricted to matured test windows, then the holdout.
    """
    folds = build_expanding_folds(matrix_df, cutoff, test_days)
    matured_folds = [
        replace(fold, tests=f"{fold.tests} AND {label_matured_condition(cutoff)}")
        for fold in folds
    ]
    return [
        *folds,
        *matured_folds,
        Fold(len(folds), label_matured_condition(cutoff), held_out(cutoff), cutoff),
    ]


def window_training_set(
    matrix_df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    cutoff: datetime,
    test_days: int,
    earlier_cutoffs: Sequence[datetime] = (),
) -> TrainingSet:
    """Encode a materialized feature matrix once for all targets and for the `window_folds` of every given cutoff."""
    folds = [
        fold
        for label_cutoff in (*earlier_cutoffs, cutoff)
        for fold in window_folds(matrix_df, label_cutoff, test_days)
    ]
    return TrainingSet.of(
        matrix_df, features, targets, WINDOW_KEY, folds, keep=["window_end"]
    )


class WindowTask(CrossValidationTask):
    """Prediction task for one target of a `window_training_set`. If it has several cutoffs, pass the `folds` of one.

    Attributes:
        holdout: the fold that trains on all matured windows and tests on those starting at or after the cutoff.
        search_folds: the folds with both classes in the training split and a non-empty test split.
        validation_folds: the search folds with enough test positives for per-fold metrics.
        calibration_folds: the usable folds restricted to matured test windows, so that no label
            from the holdout period leaks into the calibrator.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        target: str,
        fit_cache: FoldFitCache | None = None,
        folds: Sequence[Fold] | None = None,
    ):
        super().__init__(training_set, target, fit_cache)
        *sizes, self.holdout = training_set.sizes(target, folds)
        self.cutoff = self.holdout.fold.boundary
        self.search_folds = [
            size for size in sizes[: len(sizes) // 2] if size.is_usable
        ]
        self.validation_folds = [
            size
            for size in self.search_folds
            if size.test_positives >= MIN_TEST_POSITIVES
        ]
        self.calibration_folds = [
            size for size in sizes[len(sizes) // 2 :] if size.is_usable
        ]

    @property
    def sizes(self) -> dict:
        """Window counts and positive rates for the training, calibration and holdout sets."""
        calibration_size = sum(size.test_size for size in self.calibration_folds)
        calibration_positives = sum(
            size.test_positives for size in self.calibration_folds
        )
        return {
            "label_cutoff": self.cutoff.date(),
            "n_features": len(self.encoding.features),
            "train_size": self.holdout.train_size,
            "train_positive_rate": self.holdout.train_rate,
            "calibration_folds": len(self.calibration_folds),
            "calibration_size": calibration_size,
            "calibration_positive_rate": (
                calibration_positives / calibration_size if calibration_size else None
            ),
            "holdout_size": self.holdout.test_size,
            "holdout_positive_rate": self.holdout.test_rate,
        }

    def check_trainable(self) -> None:
        """Raise `ValueError` unless there are matured windows and the calibration set contains both classes."""
        if not self.holdout.train_size:
            raise ValueError(
                f"no window of {self.target} has matured by {self.cutoff:%Y-%m-%d}"
            )
        if self.sizes["calibration_positive_rate"] in (None, 0, 1):
            raise ValueError(
                f"cannot calibrate {self.target}: its out-of-fold windows are absent or of one class"
            )

    def fit_uncalibrated(self, settings: TreeSettings) -> RiskModel:
        """Fit an uncalibrated ensemble on all matured windows."""
        return RiskModel(self.encoding, self.fit_fold(self.holdout, settings))

    def fit(self, settings: TreeSettings) -> RiskModel:
        """Fit an ensemble on all matured windows and an isotonic calibrator on their out-of-fold predictions."""
        return self._fit(settings, [])[0]

    def fit_and_validate(self, settings: TreeSettings) -> tuple[RiskModel, DataFrame]:
        """Like `fit`, but also return the validation folds' predictions, reusing the same fold models."""
        return self._fit(settings, self.validation_folds)

    def _fit(
        self, settings: TreeSettings, validation_folds: Sequence[FoldSize]
    ) -> tuple[RiskModel, DataFrame]:
        self.check_trainable()
        # Deduplicate by fold number: a validation fold's test rows include its calibration fold's, so it serves as both.
        folds = list(
            {
                size.fold.number: size
                for size in (*self.calibration_folds, *validation_folds)
            }.values()
        )
        ensembles = self.fit_folds([self.holdout, *folds], settings)
        predictions_df = stored(self.out_of_fold(folds, ensembles))
        calibration_df = predictions_df.filter(
            label_matured_condition(self.cutoff)
        ).select("label", "score")
        model = RiskModel(
            self.encoding,
            ensembles[self.holdout.fold.number],
            IsotonicCalibrator.fit(calibration_df),
            calibration_df,
        )
        return model, predictions_df.filter(
            is_in("fold", (size.fold.number for size in validation_folds))
        )
