"""Trained risk model that maps feature columns to a raw and a calibrated probability."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.values import flag
from wardlight.models.calibration import IsotonicCalibrator, SigmoidCalibrator
from wardlight.models.training_set import VECTOR, FeatureEncoding
from wardlight.models.trees import TreeEnsemble
from wardlight.operators.frames import create_local_frame

UNCALIBRATED = "uncalibrated"
CALIBRATED = "calibrated"
# The column that holds each variant's probability.
VARIANTS = {UNCALIBRATED: "raw_probability", CALIBRATED: "probability"}
PREDICTED_CLASS = f"{flag('probability >= 0.5D')} AS predicted"
TOP_FEATURES = 15


@dataclass(frozen=True)
class SigmoidEnsemble:
    """Averages the probabilities of several classifiers, each calibrated on held-out rows."""

    members: tuple[tuple[TreeEnsemble, SigmoidCalibrator], ...]

    def score(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        scored_df, member_exprs = encoded_df, []
        for i, (trees, calibrator) in enumerate(self.members):
            scored_df = trees.score(scored_df, f"_member_{i}")
            member_exprs.append(calibrator.of(f"_member_{i}"))
        return scored_df.selectExpr(
            *encoded_df.columns,
            f"({' + '.join(member_exprs)}) / {len(member_exprs)} AS {output_col}",
        )


@dataclass(frozen=True)
class RiskModel:
    """A tree ensemble fitted on all training rows, with optional probability calibration.

    `out_of_fold` holds the `label` and raw `score` of the predictions that an isotonic calibrator was fitted on.
    """

    encoding: FeatureEncoding
    trees: TreeEnsemble
    calibration: IsotonicCalibrator | SigmoidEnsemble | None = None
    out_of_fold: DataFrame | None = None

    def uncalibrated(self) -> RiskModel:
        return replace(self, calibration=None)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `raw_probability` and `probability`. Every feature column must be present, but may contain nulls."""
        return self.predict_encoded(df.select("*", self.encoding.vector(df))).drop(
            VECTOR
        )

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self.trees.score(encoded_df, "raw_probability")
        match self.calibration:
            case IsotonicCalibrator():
                return self.calibration.apply(
                    scored_df, "raw_probability", "probability"
                )
            case SigmoidEnsemble():
                return self.calibration.score(scored_df, "probability")
        return scored_df.selectExpr("*", "raw_probability AS probability")

    def feature_ranking(self, spark: SparkSession) -> DataFrame:
        """Rank all features by descending importance, breaking ties by name."""
        importances = self.trees.importances(self.encoding.features)
        ranked_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        rows = [
            (rank, feature, importances[feature], rank <= TOP_FEATURES)
            for rank, feature in enumerate(ranked_features, 1)
        ]
        return create_local_frame(
            spark,
            rows,
            "rank int, feature string, importance double, in_top_15 boolean",
        )
