"""Tests for evaluation metrics and calibrators against hand-computed and brute-force results."""

import math
import random

import pytest

from tests.compare import assert_same_rows
from wardlight.models.calibration import IsotonicCalibrator, SigmoidCalibrator
from wardlight.operators import metrics
from wardlight.operators.folds import Fold
from wardlight.operators.frames import create_local_frame

TIED_PREDICTIONS = [(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0)]


def make_predictions_df(spark, rows):
    return create_local_frame(spark, rows, "score double, label int")


def generate_noisy_predictions(count: int = 300) -> list[tuple[float, int]]:
    rng = random.Random(5)
    scores = [rng.randint(0, 40) / 40 for _ in range(count)]
    return [(score, int(rng.random() < score**2)) for score in scores]


def test_metrics_and_curves_with_tied_scores(spark):
    threshold_df = metrics.build_threshold_table(
        make_predictions_df(spark, TIED_PREDICTIONS)
    )
    actual = (
        metrics.compute_threshold_metrics(threshold_df).select(*metrics.METRICS).first()
    )
    assert tuple(actual) == pytest.approx((0.625, 2 / 3, 0.5, 0.5, 0.801613, 0.27))
    expected_points = [
        (0, None, 0, 0, 0, 0, 1),
        (1, 0.9, 1, 1, 0.5, 0.5, 0.5),
        (2, 0.5, 2, 1, 1, 0.5, 2 / 3),
    ]
    assert_same_rows(
        metrics.compute_curve_points(threshold_df),
        [*expected_points, (3, 0.1, 2, 2, 1, 1, 0.5)],
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, at_scale):
    rows = generate_noisy_predictions()
    concordances = [
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score, label in rows
        if label
        for neg_score, other_label in rows
        if not other_label
    ]
    assert metrics.evaluate(
        make_predictions_df(spark, rows)
    ).first().roc_auc == pytest.approx(sum(concordances) / len(concordances))


def test_single_class_has_losses_but_null_ranking_metrics(spark):
    row = metrics.evaluate(make_predictions_df(spark, [(1.0, 0), (0.0, 0)])).first()
    assert (row.roc_auc, row.pr_auc, row.ks_statistic, row.ks_max_threshold) == (
        None,
    ) * 4
    assert (row.log_loss, row.brier_score) == pytest.approx((26 * math.log(2), 0.5))
    assert tuple(metrics.evaluate(make_predictions_df(spark, [])).first()) == (
        0,
        0,
        *[None] * 6,
    )


def test_score_on_bin_edge_falls_in_lower_bin(spark):
    rows = [(0.0, 0), (0.1, 1), (0.3, 0), (0.30000000000000004, 0), (1.0, 1)]
    bins_df = metrics.compute_calibration_bins(make_predictions_df(spark, rows))
    assert_same_rows(bins_df.select("bin", "n_rows"), [(0, 2), (2, 1), (3, 1), (9, 1)])


def test_fold_summary_skips_folds_without_enough_of_both_classes(spark):
    rows_by_fold = [
        TIED_PREDICTIONS,
        [(0.8, 1), (0.7, 1), (0.2, 0)],
        [(0.3, 1), (0.9, 0)],
        [(0.1, 1), (0.2, 1)],
    ]
    rows = [
        (fold_number, *row)
        for fold_number, fold_rows in enumerate(rows_by_fold)
        for row in fold_rows
    ]
    df = create_local_frame(spark, rows, "part int, score double, label int")
    folds = [
        Fold(fold_number, "false", f"part = {fold_number}") for fold_number in range(4)
    ]

    def compute_roc_aucs(selected_folds):
        return dict(
            metrics.evaluate_in_folds(df, selected_folds)
            .filter("metric = 'roc_auc'")
            .drop("metric")
            .collect()
        )

    expected_std = 0.375 / math.sqrt(2)
    expected = {
        "fold_0": 0.625,
        "fold_1": 1,
        "pooled": 8.5 / 12,
        "mean": 0.8125,
        "std": expected_std,
    }
    assert compute_roc_aucs(folds) == pytest.approx(expected)
    assert compute_roc_aucs(folds[2:]) == {"pooled": None, "mean": None, "std": None}


def test_flag_confusion_counts_and_rates(spark):
    label_expr = "int(id BETWEEN 217 AND 256) AS actual"
    flags_df = spark.range(3000).selectExpr(
        "int(id < 240) AS raised", label_expr, "0 AS never"
    )
    metrics_df = metrics.evaluate_flags(
        flags_df, [("raised", "raised", "actual"), ("never", "never", "never")]
    )
    expected = [
        ("raised", 3000, 40, 240, 23, 217, 17, 23 / 240, 0.575, 0.08),
        ("never", 3000, *[0] * 8),
    ]
    assert_same_rows(metrics_df, expected)


def calibrate_scores(spark, calibrator: IsotonicCalibrator, scores) -> list[float]:
    df = make_predictions_df(spark, [(score, 0) for score in scores])
    return [row.p for row in calibrator.apply(df, "score", "p").collect()]


def test_isotonic_calibrator_interpolates_and_clips_out_of_range_scores(spark):
    calibrator = IsotonicCalibrator.fit(
        make_predictions_df(spark, [(0.1, 0), (0.2, 0), (0.2, 1), (0.6, 1)])
    )
    assert calibrate_scores(spark, calibrator, [0.0, 0.15, 0.4, 0.9]) == pytest.approx(
        [0, 0.25, 0.75, 1]
    )
    assert calibrate_scores(
        spark, IsotonicCalibrator.fit(make_predictions_df(spark, [])), [0.5]
    ) == [None]


def test_isotonic_calibrator_matches_least_squares_solution(spark, at_scale):
    rows = generate_noisy_predictions()
    scores = sorted({score for score, _ in rows})

    def positive_rate(low, high):
        labels = [label for score, label in rows if low <= score <= high]
        return sum(labels) / len(labels)

    expected = [
        max(
            min(positive_rate(low, high) for high in scores[i:])
            for low in scores[: i + 1]
        )
        for i in range(len(scores))
    ]
    assert calibrate_scores(
        spark, IsotonicCalibrator.fit(make_predictions_df(spark, rows)), scores
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows",
    [
        generate_noisy_predictions(),
        [(0.1, 0)] * 50 + [(0.1000001, 1)] * 5,
        [(0.3, 0), (0.3, 1), (0.3, 0)],
        [(0.1, 0), (0.2, 0)],
    ],
    ids=["noisy", "separable", "one score", "one class"],
)
def test_sigmoid_calibrator_converges_to_zero_gradient(spark, rows):
    df = make_predictions_df(spark, rows)
    calibrated_rows = df.selectExpr(
        "*", f"{SigmoidCalibrator.fit(df).of('score')} AS p"
    ).collect()
    n_positives = sum(label for _, label in rows)
    smoothed_targets = {
        1: (n_positives + 1) / (n_positives + 2),
        0: 1 / (len(rows) - n_positives + 2),
    }
    min_score, max_score = min(rows)[0], max(rows)[0]
    residuals = [
        (
            row.p - smoothed_targets[row.label],
            (row.score - min_score) / (max_score - min_score or 1),
        )
        for row in calibrated_rows
    ]
    assert all(0 < row.p < 1 for row in calibrated_rows)
    assert sum(residual for residual, _ in residuals) == pytest.approx(0, abs=1e-7)
    assert sum(residual * score for residual, score in residuals) == pytest.approx(
        0, abs=1e-7
    )
