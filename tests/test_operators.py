"""Tests for ranking, statistics, joins, folds and approximate aggregates against brute-force results."""

import bisect
import random
import statistics
from collections import Counter
from datetime import datetime

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.deliveries import DAY, ONE_MICROSECOND, at
from wardlight.functions.times import parse_day
from wardlight.operators.folds import (
    assign_stratified_folds,
    build_expanding_folds,
    assign_fold_roles,
)
from wardlight.operators.frames import create_local_frame
from wardlight.operators.joins import join_nearest, join_preceding
from wardlight.operators.ordering import rank_within_groups
from wardlight.operators.statistics import describe, compute_histograms
from wardlight.queries import exploration, models


def test_local_frame_round_trips_literals(spark):
    rows = [
        ('it\'s a \\ "test"\né ${x} {y}', -1e-300, at("03-10 02:30:00.000001"), True),
        (None,) * 4,
    ]
    assert (
        create_local_frame(
            spark, rows, "a string, b double, c timestamp_ntz, d boolean"
        ).collect()
        == rows
    )
    assert create_local_frame(spark, [], "a string").collect() == []


@pytest.mark.parametrize(
    "day", ["2025-2-1", "20250201", "2025-02-30", "2025-02-01T00:00", at("01-01 08:00")]
)
def test_malformed_dates_are_rejected(day):
    with pytest.raises(ValueError):
        parse_day(day)


def test_ranks_are_exact_when_group_spans_multiple_partitions(spark, at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + [None] * 2 + list("abc")), rng.randint(0, 3), key)
        for key in range(400)
    ]
    df = create_local_frame(
        spark, rows, "facility string, cost int, key int"
    ).repartition(5)
    group_sizes = Counter(row[0] for row in rows)
    running_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        running_counts[row[0]] += 1
        expected.append((*row, running_counts[row[0]], group_sizes[row[0]]))
    assert_same_rows(
        rank_within_groups(df, ["facility"], ["cost DESC", "key"]), expected
    )


@pytest.mark.parametrize("discrete", [False, True])
def test_summary_statistics_are_exact(spark, at_scale, discrete):
    rng = random.Random(2)
    groups = {
        f"of {size}": sorted(1e9 + rng.randint(-40, 40) for _ in range(size))
        for size in (2, 3, 6, 301)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_frame(
        spark,
        [*rows, ("one", 0.1), ("none", None), *[("same", 0.1)] * 7],
        "kind string, value double",
    )
    stats_by_group = {
        row.kind: row for row in describe(df, ["kind"], "value", discrete).collect()
    }
    for name, values in groups.items():
        row = stats_by_group[name]
        quartiles = [
            values[int((len(values) - 1) * quantile + 0.5)]
            for quantile in (0.25, 0.5, 0.75)
        ]
        assert [row.p25, row.p50, row.p75, row.median, row.null_count] == [
            *quartiles,
            statistics.median(values),
            1,
        ]
        assert row.value_std == pytest.approx(statistics.stdev(values))
    assert (stats_by_group["one"].value_std, stats_by_group["same"].value_std) == (
        None,
        0,
    )
    assert (
        stats_by_group["none"].value_count,
        stats_by_group["none"].median,
        stats_by_group["none"].value_std,
    ) == (0, None, None)


def test_histogram_of_constant_column_is_centred_on_its_value(spark):
    df = create_local_frame(
        spark, [("x", 5), ("x", 5), ("y", None)], "kind string, days int"
    )
    assert_same_rows(
        compute_histograms(df, ["kind"], "days", "2"),
        [("x", 0, 4.5, 5.0, 0), ("x", 1, 5.0, 5.5, 2)],
    )


def generate_timestamped_rows(seed: int) -> list[tuple]:
    """Generate rows with ties and nulls around the Unix epoch, where timestamps change sign."""
    rng = random.Random(seed)
    timestamps = [
        datetime(1969, 12, 1) + day * DAY + offset * ONE_MICROSECOND
        for day in range(70)
        for offset in (-1, 0, 0, 1)
    ]
    return [
        (
            rng.choice([*"aaabcdefg", None]),
            rng.choice(timestamps) if key % 20 else None,
            key,
        )
        for key in range(120)
    ]


@pytest.mark.parametrize("forward", [True, False])
def test_nearest_join_matches_brute_force(spark, forward):
    events = generate_timestamped_rows(3)
    candidates = generate_timestamped_rows(4)

    def find_nearest_id(join_key, event_time):
        gaps = (
            (
                candidate_time - event_time if forward else event_time - candidate_time,
                candidate_id,
            )
            for candidate_join_key, candidate_time, candidate_id in candidates
            if join_key
            and event_time
            and candidate_time
            and candidate_join_key == join_key
        )
        return min(
            (gap for gap in gaps if 0 * DAY <= gap[0] <= 7 * DAY), default=(None, None)
        )[1]

    input_dfs = (
        create_local_frame(spark, rows, "who string, time timestamp_ntz, key int")
        for rows in (events, candidates)
    )
    joined_df = join_nearest(*input_dfs, "who", "time", "time", 7, forward)
    assert_same_rows(
        joined_df.selectExpr("key", "nearest.key"),
        [
            (event_id, find_nearest_id(join_key, event_time))
            for join_key, event_time, event_id in events
        ],
    )


def test_binned_range_join_matches_brute_force(spark):
    events = generate_timestamped_rows(5)
    candidates = generate_timestamped_rows(6)
    expected = [
        (event_id, candidate_id)
        for join_key, event_time, event_id in events
        for candidate_join_key, start_time, candidate_id in candidates
        if join_key
        and event_time
        and start_time
        and candidate_join_key == join_key
        and start_time <= event_time < start_time + (1 + event_id % 30) * DAY
    ]
    left_df = create_local_frame(
        spark, events, "who string, time timestamp_ntz, key int"
    )
    right_df = create_local_frame(
        spark, candidates, "who string, start timestamp_ntz, mark int"
    )
    joined_df = join_preceding(
        left_df, right_df, "who", "time", "start", "1 + key % 30"
    )
    assert_same_rows(joined_df.select("key", "mark"), expected)


def test_expanding_folds_purge_windows_spanning_the_boundary(spark):
    starts = [
        datetime(2023, 7, 1, 9),
        at("07-06"),
        at("07-10"),
        at("07-13"),
        at("07-20"),
    ]
    rows = [(start, start + 7 * DAY) for start in starts]
    windows_df = create_local_frame(
        spark, rows, "window_start timestamp_ntz, window_end timestamp_ntz"
    )
    folds = build_expanding_folds(windows_df, datetime(2025, 1, 1), 7)
    assert (len(folds), folds[0].boundary, folds[-1].boundary) == (
        14,
        datetime(2023, 12, 30),
        at("12-28"),
    )
    roles_df = (
        assign_fold_roles(windows_df, folds)
        .filter("boundary = '2024-07-13'")
        .select("window_start", "role")
    )
    assert_same_rows(
        roles_df, [(starts[0], "train"), (at("07-06"), "train"), (at("07-13"), "test")]
    )
    assert build_expanding_folds(windows_df, datetime(2023, 12, 30), 7) == []


def test_stratified_folds_are_balanced_shuffled_and_independent_of_partitioning(
    spark, sample_dir, at_scale
):
    assignments_df = models.stratified_folds(spark, sample_dir)
    rows = sorted(assignments_df.collect())
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in rows if row.has_altercation == label)
        assert (
            set(fold_sizes) == set(range(5))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    negative_folds = [row.fold for row in rows if not row.has_altercation]
    assert (
        negative_folds != sorted(negative_folds)
        and negative_folds[5:] != negative_folds[:-5]
    )
    assert_same_rows(
        assign_stratified_folds(
            assignments_df.drop("fold").repartition(3), "resident_id", "has_altercation"
        ),
        rows,
    )


@pytest.mark.parametrize("delivery", ["sample_dir", "odd_dir", "empty_dir"])
def test_approximate_aggregates_stay_within_error_bounds(spark, request, delivery):
    data_dir = request.getfixturevalue(delivery)
    sql = """SELECT vital_type, list(value ORDER BY value) FROM vitals
             WHERE NOT strikeout AND isfinite(value) AND vital_type IS NOT NULL GROUP BY vital_type"""
    readings_by_type = dict(run_sql(sql, data_dir).fetchall())
    estimates = exploration.approx_vitals_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(readings_by_type)
    for row in estimates:
        values = readings_by_type[row.vital_type]
        quantile = row.percentile / 100
        assert row.value_count == len(values) and row.estimate in values
        assert (
            bisect.bisect_left(values, row.estimate)
            <= (quantile + 0.001) * len(values) + 1
        )
        assert (
            bisect.bisect_right(values, row.estimate)
            >= (quantile - 0.001) * len(values) - 1
        )

    profile = exploration.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 12
    for table, column, n_values, estimate in profile:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((values, n_distinct),) = run_sql(sql, data_dir).fetchall()
        assert n_values == values and abs(estimate - n_distinct) <= max(
            2, 0.05 * n_distinct
        )
