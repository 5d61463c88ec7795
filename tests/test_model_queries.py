"""Tests for the single-model queries, using synthetic data with a known signal."""

import math
from datetime import date
from statistics import mean

import pytest

from tests.deliveries import DAY, at, incident, write_delivery
from wardlight.domain import HOLDOUT_START
from wardlight.models.search import HyperparameterSearch
from wardlight.queries import models
from wardlight.session import run_concurrently

QUERIES = (
    models.calibrated_predictions,
    models.temporal_oof_predictions,
    models.feature_importance,
    models.calibrated_propensity,
    models.stratified_cv,
)


@pytest.fixture(scope="module")
def results(spark, signal_dir):
    query_results = run_concurrently(
        spark,
        [lambda query=query: query(spark, signal_dir).collect() for query in QUERIES],
    )
    return dict(zip(QUERIES, query_results, strict=True))


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (models.calibrated_predictions, "wound_14d"),
        (models.temporal_oof_predictions, "label"),
        (models.calibrated_propensity, "has_altercation"),
    ],
)
def test_positives_have_higher_mean_probability(results, query, label):
    rows = results[query]
    negative_mean, positive_mean = (
        mean(row.probability for row in rows if row[label] == value) for value in (0, 1)
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert positive_mean > 1.5 * negative_mean


def test_oof_windows_are_unique_and_start_within_a_week_of_fold_boundary(results):
    rows = results[models.temporal_oof_predictions]
    assert (
        len({(row.resident_id, row.window_start) for row in rows}) == len(rows) == 480
    )
    assert all(0 <= (row.window_start.date() - row.boundary).days < 7 for row in rows)


def test_only_holdout_windows_are_predicted_and_classified(results):
    rows = results[models.calibrated_predictions]
    assert all(
        row.window_start >= HOLDOUT_START and row.predicted == (row.probability >= 0.5)
        for row in rows
    )


def test_features_are_ranked_by_importance_then_name(results):
    rows = sorted(
        results[models.feature_importance],
        key=lambda row: (-row.importance, row.feature),
    )
    assert [(row.rank, row.in_top_15) for row in rows] == [
        (rank, rank <= 15) for rank in range(1, 224)
    ]
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_stratified_folds_distribute_positives_evenly(results):
    rows = results[models.stratified_cv]
    positive_counts = [row.test_positives for row in rows]
    assert [(row.train_size, row.test_size) for row in rows] == [(192, 48)] * 5
    assert (
        max(positive_counts) - min(positive_counts) <= 1
        and mean(row.roc_auc for row in rows) > 0.7
    )


@pytest.mark.parametrize(
    ("query", "size", "rate"),
    [
        (models.temporal_parameter_search, 480, 0.0775),
        (models.stratified_parameter_search, 240, 0.2125),
    ],
)
def test_search_runs_ten_trials_and_best_trial_beats_base_rate_log_loss(
    spark, signal_dir, query, size, rate
):
    rows = sorted(query(spark, signal_dir, HyperparameterSearch(n_trees=3)).collect())
    (best_trial,) = (row for row in rows if row.is_best)
    assert [(row.trial, row.n_trees, row.oof_size) for row in rows] == [
        (trial, 3, size) for trial in range(10)
    ]
    assert len({row[2:7] for row in rows}) == 10
    param_ranges = (0.001, 0.1), (2, 7), (0.1, 1), (0.1, 1), (1, 100)
    assert all(
        low <= value <= high
        for row in rows
        for value, (low, high) in zip(row[2:7], param_ranges)
    )
    assert (
        best_trial.log_loss
        == min(row.log_loss for row in rows)
        < -rate * math.log(rate) - (1 - rate) * math.log1p(-rate)
    )


@pytest.fixture(scope="module")
def staggered(spark, tmp_path_factory):
    """Run the temporal CV and retraining queries on 14 residents admitted on consecutive days from 2024-03-02.

    Fold boundaries fall 182 days after the first admission and then every 28 days: 08-31, 09-28, 10-26, 11-23, 12-21
    and 2025-01-18. Resident i's weekly windows start i mod 7 days after a boundary, so an event six days after the
    boundary always falls in that resident's test window.
    """
    residents = [
        {"resident_id": str(i), "admission_date": at("03-02") + i * DAY}
        for i in range(14)
    ]
    resident_ids_by_boundary = {"08-31": "01", "09-28": "0", "11-23": "012"}
    events = [
        (at(boundary) + 6 * DAY, resident_id)
        for boundary, resident_ids in resident_ids_by_boundary.items()
        for resident_id in resident_ids
    ]
    data_dir = write_delivery(
        tmp_path_factory.mktemp("staggered"),
        residents=residents,
        incidents=[
            incident(event_time, incident_type, resident_id)
            for event_time, resident_id in events
            for incident_type in ("Fall", "Wound", "Altercation")
        ],
        hospital_transfers=[
            {"resident_id": resident_id, "effective_date": event_time}
            for event_time, resident_id in events
        ],
    )
    queries = models.temporal_cv, models.retrain_at_cutoff
    return dict(
        zip(
            queries,
            run_concurrently(
                spark, [lambda query=query: query(spark, data_dir) for query in queries]
            ),
        )
    )


def test_cross_validation_skips_folds_without_both_classes_or_two_positives(staggered):
    """Fold 0 has no training positives, fold 1 has one test positive, and folds 2 and 4 have no test positives.

    Fold 3's training period ends on day 266, when resident 0 has 38 complete weeks, residents 1 to 7 have 37 and the
    other six have 36.
    """
    folds_df = staggered[models.temporal_cv]
    assert [row[:5] for row in folds_df.collect()] == [
        (3, date(2024, 11, 23), 38 + 7 * 37 + 6 * 36, 14, 3)
    ]
    assert [dtype for _, dtype in folds_df.dtypes] == [
        "int",
        "date",
        *["bigint"] * 3,
        *["double"] * 6,
    ]


def test_retraining_summary_counts_matured_and_calibration_windows(staggered):
    """The cutoff is day 336. Fold 0 is skipped, and each remaining fold has one test window per resident.

    The last boundary is day 322. All 14 of its weekly windows have matured labels, but only resident 0's fortnightly
    window does.
    """
    n_weekly_windows = 48 + 7 * 47 + 6 * 46
    n_fortnightly_windows = 24 + 13 * 23
    expected_weekly = (
        True,
        date(2025, 2, 1),
        223,
        n_weekly_windows,
        6 / n_weekly_windows,
        5,
        70,
        4 / 70,
    )
    assert {
        row.target: row[2:] for row in staggered[models.retrain_at_cutoff].collect()
    } == {
        "fall_7d": expected_weekly,
        "rth_7d": expected_weekly,
        "wound_14d": (
            True,
            date(2025, 2, 1),
            223,
            n_fortnightly_windows,
            6 / n_fortnightly_windows,
            5,
            57,
            4 / 57,
        ),
        "has_altercation": (False, date(2025, 2, 1), 39, 14, 3 / 14, None, None, None),
    }
