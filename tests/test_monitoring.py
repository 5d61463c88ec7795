"""Tests for SHAP values against the Shapley definition, calibration checks and claims in overlapping windows."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.deliveries import at
from wardlight.monitoring.attribution import shap_values
from wardlight.monitoring.pilot import claims_ratios
from wardlight.operators.frames import create_local_frame


def test_shap_values_equal_mean_marginal_contribution_over_feature_permutations(spark):
    leaves = [
        (2.0, {0: (-math.inf, 1, 0.3), 1: (0, 5, 0.6), 3: (2, math.inf, 0.1)}),
        (-1.5, {0: (1, math.inf, 0.7), 3: (-math.inf, 4, 0.5)}),
        (0.25, {}),
    ]
    points = [[1.0, 5.0, 9.0, 3.0], [2.0, 0.0, 9.0, 4.0]]

    def coalition_value(point, coalition) -> float:
        def branch_probability(feature_index, low, high, cover_fraction):
            return (
                low < point[feature_index] <= high
                if feature_index in coalition
                else cover_fraction
            )

        return sum(
            leaf_value
            * math.prod(
                branch_probability(feature_index, *path[feature_index])
                for feature_index in path
            )
            for leaf_value, path in leaves
        )

    expected = np.zeros((2, 4))
    for permutation in permutations(range(4)):
        for position, feature_index in enumerate(permutation):
            contributions = [
                coalition_value(point, permutation[: position + 1])
                - coalition_value(point, permutation[:position])
                for point in points
            ]
            expected[:, feature_index] += np.array(contributions) / math.factorial(4)
    points_df = create_local_frame(
        spark, [(point,) for point in points], "point array<double>"
    )
    actual = points_df.select(shap_values(F.col("point"), leaves, 4)).collect()
    assert np.array([row[0] for row in actual]) == pytest.approx(expected)


def test_event_in_overlapping_windows_is_counted_once(spark):
    windows = [
        ("a", None, at(day), 100.0) for day in ("03-01", "03-02", "03-08", "03-10")
    ]
    key_schema = "resident_id string, facility_id string"
    scores_df = create_local_frame(
        spark,
        windows,
        f"{key_schema}, window_start timestamp_ntz, composite_expected_cost double",
    )
    ledger_df = create_local_frame(
        spark,
        [
            (day, "fall", "a", "elsewhere", at(day), 50.0)
            for day in ("03-03", "03-09", "03-16", "03-17")
        ],
        f"event_id string, event_type string, {key_schema}, event_time timestamp_ntz, claim_cost double",
    )
    ratios_df = claims_ratios(scores_df, ledger_df, at("03-10"))
    assert ratios_df.collect() == [
        (None, 2, 200, 50, 0.25, 1, 100, 50, 0.5, 0.25, None, None)
    ]
