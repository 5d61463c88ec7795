"""Calibrators that map a raw score to a probability matching observed rates.

Both are fitted on label counts per distinct score, which is equivalent to fitting on individual rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    IsotonicRegression,
    IsotonicRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import clamp, literal, named
from wardlight.operators.metrics import count_labels_by_score


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression calibrator: interpolates linearly between fitted scores and is constant outside them."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, predictions: DataFrame) -> IsotonicCalibrator:
        rates_df = count_labels_by_score(predictions).selectExpr(
            "score AS _raw", "pos / (pos + neg) AS label", "double(pos + neg) AS weight"
        )
        return cls(
            IsotonicRegression(
                featuresCol="_raw", predictionCol="_mapped", weightCol="weight"
            ).fit(rates_df)
        )

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the calibrated score as `output_col`; it is null if the calibrator was fitted on no rows."""
        if len(self.model.boundaries) == 0:
            return df.selectExpr("*", f"double(NULL) AS {output_col}")
        calibrated_df = self.model.transform(df.selectExpr("*", f"{score_col} AS _raw"))
        return calibrated_df.selectExpr(
            "* EXCEPT (_raw, _mapped)", f"{clamp('_mapped', 0, 1)} AS {output_col}"
        )


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling: logistic regression on the raw score."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, predictions: DataFrame) -> SigmoidCalibrator:
        """Minimise cross-entropy against smoothed targets, which keeps the coefficients finite on any data."""
        counts_df = count_labels_by_score(predictions).persist()
        try:
            positives, negatives, min_score, max_score = counts_df.selectExpr(
                "sum(pos)", "sum(neg)", "min(score)", "max(score)"
            ).first()
            if min_score is None:
                return cls(0.0, 0.0)
            pos_target = (positives + 1) / (positives + 2)
            neg_target = 1 / (negatives + 2)
            if min_score == max_score or not positives or not negatives:
                mean = (positives * pos_target + negatives * neg_target) / (
                    positives + negatives
                )
                return cls(0.0, math.log(mean / (1 - mean)))
            # Min-max scale scores to [0, 1] so the solver stays numerically stable on a narrow range.
            scaled_score = F.expr(
                f"array((score - {literal(min_score)}) / {literal(max_score - min_score)})"
            )
            train_df = counts_df.select(
                array_to_vector(scaled_score).alias("features"),
                *named(
                    label=f"(pos * {literal(pos_target)} + neg * {literal(neg_target)}) / (pos + neg)",
                    weight="pos + neg",
                ),
            )
            estimator = GeneralizedLinearRegression(
                family="binomial", weightCol="weight", tol=1e-6, maxIter=100
            )
            model = estimator.fit(train_df)
        finally:
            counts_df.unpersist()
        slope = float(model.coefficients[0]) / (max_score - min_score)
        return cls(slope, model.intercept - slope * min_score)

    def log_odds(self, score_col: str) -> str:
        return f"({literal(self.slope)} * {score_col} + {literal(self.intercept)})"

    def of(self, score_col: str) -> str:
        """Return a SQL expression for the calibrated probability."""
        return f"1 / (1 + exp(-{self.log_odds(score_col)}))"
