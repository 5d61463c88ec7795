"""Query plan checks for the jobs that run on the largest tables."""

import re
from pathlib import Path

import pytest

from tests.deliveries import at, incident
from tests.settings import overriding
from wardlight.domain import HISTORY_END
from wardlight.features.blocks import build_window_features
from wardlight.features.matrices import SCORING_BLOCKS, weekly
from wardlight.operators.joins import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    select_hot_keys,
    join_preceding,
)
from wardlight.operators.windows import WindowGrid, last_days
from wardlight.plans.matrices import (
    BY_RESIDENT,
    build_matrix,
    refresh_matrix,
    open_stored_matrix,
)
from wardlight.queries import exploration, features, rules
from wardlight.sources.buckets import BucketSpec
from wardlight.sources.records import Records


@pytest.mark.parametrize(
    "query",
    [
        features.vitals_features,
        features.altercation_dataset,
        rules.rule_scores,
        exploration.describe_vitals,
        exploration.incident_outcomes,
        exploration.feature_health,
    ],
)
def test_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, at_scale, plan_of, query
):
    assert not re.findall(
        r"EvalPython|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )


def test_matrix_shuffles_only_narrow_rows(spark, sample_dir, at_scale, plan_of):
    plan = plan_of(weekly().build(Records(spark, sample_dir)))
    widths = [int(width) for width in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]
    assert widths and max(widths) < 32
    assert "Broadcast" not in plan and "_salt" in plan


def test_wide_matrix_is_bucketed_and_refreshed_without_full_shuffle(
    spark, deliver, workspace, at_scale, plan_of
):
    def get_wide_shuffles(df) -> list[str]:
        inputs = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", plan_of(df))
        return [columns for width, columns in inputs if int(width) > 32]

    residents = [
        {"resident_id": str(i), "admission_date": at("12-01")} for i in range(50)
    ]
    records = deliver(
        residents=residents, incidents=[incident(at("12-20"), resident="7")]
    )
    path = workspace.matrix("w")
    assert not get_wide_shuffles(
        BucketSpec.by(spark, BY_RESIDENT).deal(weekly().build(records))
    )
    build_matrix(deliver(residents=residents), weekly(), path)
    assert len(list(Path(path).glob("part-*"))) == 8
    refreshed_df = refresh_matrix(
        records,
        Records(spark, frames={"incidents": records.raw("incidents")}),
        weekly(),
        path,
    )
    (changes_shuffle,) = get_wide_shuffles(open_stored_matrix(spark, path).read())
    assert "_version" in changes_shuffle and len(get_wide_shuffles(refreshed_df)) <= 1


def test_single_date_avoids_joins_and_pushes_down_filters(spark, sample_dir, plan_of):
    records = Records(spark, sample_dir)
    plan = plan_of(
        build_window_features(
            records, WindowGrid.daily(records.residents, HISTORY_END), SCORING_BLOCKS
        )
    )
    assert "Join" not in plan
    assert "GreaterThan(measured_at,2025-01-17T00:00)" in plan
    assert "dystolic_value" not in plan and "need_type" not in plan


def test_broadcast_decision_uses_row_count(spark):
    with overriding(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(100 * NARROW_ROW_BYTES)}
    ):
        assert [
            fits_broadcast(spark.range(num_rows)) for num_rows in (0, 100, 101, 10**12)
        ] == [True, True, False, False]


def test_single_day_of_hot_resident_is_salted_without_replicating_others(
    spark, at_scale
):
    residents_df = spark.range(500).selectExpr(
        "string(id) AS resident_id",
        "TIMESTAMP_NTZ '2024-01-01' AS admission_date",
        *(
            f"CAST(NULL AS TIMESTAMP_NTZ) AS {column}"
            for column in ("discharge_date", "deceased_date")
        ),
    )
    readings_df = spark.range(30_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS resident_id",
        "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 1 SECOND * id AS measured_at",
    )
    with overriding(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        batch_grid = WindowGrid.over_stays(residents_df, at("01-01"), at("06-01"))
        stream_grid = batch_grid.expecting(readings_df)
        assert list(stream_grid.hot.values()) == [128]
        for grid in (batch_grid, stream_grid):
            partition_ids_df = grid.match(
                readings_df, last_days(7, "measured_at")
            ).selectExpr("spark_partition_id() AS task")
            partition_sizes = [
                row["count"]
                for row in partition_ids_df.groupBy("task").count().collect()
            ]
            assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1_500


def test_hot_keys_are_bounded_by_partition_count(spark):
    key_sizes_df = spark.range(1, 10_000).selectExpr(
        "id AS key", "bigint(1e12 / id) AS size"
    )
    assert list(select_hot_keys(key_sizes_df, "key", "size").values()) == [
        8,
        4,
        4,
        2,
        2,
        2,
        2,
    ]


def test_events_and_windows_are_not_broadcast_despite_small_size_estimates(
    spark, plan_of
):
    events_df = spark.range(100).selectExpr(
        "id AS who", "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * id AS time"
    )
    windows_df = spark.range(100).selectExpr(
        "id AS who", "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * id AS start"
    )
    joined_df = join_preceding(events_df, windows_df, "who", "time", "start", "7")
    assert joined_df.count() == 100 and "Broadcast" not in plan_of(joined_df)
