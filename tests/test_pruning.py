"""The month-partitioned store gives the same results as the raw delivery while scanning only the period a job needs."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.deliveries import ONE_MICROSECOND, at, incident, write_delivery
from wardlight import cli
from wardlight.features.blocks import build_window_features
from wardlight.features.ledger import build_ledger
from wardlight.features.matrices import SCORING_BLOCKS, weekly
from wardlight.features.residents import build_dataset_as_of
from wardlight.features.rules import RULE_BLOCKS
from wardlight.functions.times import Period
from wardlight.operators.windows import (
    WindowGrid,
    active_at_cutoff,
    up_to_cutoff,
    last_days,
    next_days,
)
from wardlight.plans.partitioning import (
    slice_records,
    write_monthly_store,
    summarize_table_spans,
)
from wardlight.sources.records import Records


def past_date(records):
    return build_window_features(
        records,
        WindowGrid.daily(records.residents, at("03-10")),
        (*SCORING_BLOCKS, *RULE_BLOCKS),
    )


def backfill(records):
    return build_window_features(
        records,
        WindowGrid.daily(records.residents, at("03-20"), at("05-01")),
        SCORING_BLOCKS,
    )


def early_matrix(records):
    return weekly(at("02-01"), at("05-01")).as_entered().build(records)


def snapshot(records):
    return build_dataset_as_of(records, at("05-01"))


def spring_ledger(records):
    return build_ledger(
        records.before(at("05-01"), ["incidents"]), at("03-01"), at("06-01")
    )


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory) -> Path:
    """Partition the edge-case delivery by month, with corrupt files in the partitions that jobs must prune."""
    store_dir = tmp_path_factory.mktemp("store")
    write_monthly_store(Records(spark, odd_dir), str(store_dir))
    late_months = [
        month
        for month in store_dir.glob("*.parquet/event_month=2025-*")
        if "residents" not in month.parent.name
    ]
    for month in [
        *late_months,
        *(
            store_dir / f"{name}.parquet/event_month=2023-07-01"
            for name in ("vitals", "medications")
        ),
    ]:
        # Deliberately corrupt, so scanning a late month or an early month of a large table fails.
        (month / "unreadable.parquet").write_text("not parquet")
    return store_dir


@pytest.mark.parametrize(
    "job", [past_date, backfill, early_matrix, snapshot, spring_ledger]
)
def test_historical_jobs_match_raw_delivery(spark, odd_dir, store, job):
    expected = job(Records(spark, odd_dir)).collect()
    assert expected
    assert_same_rows(job(Records(spark, str(store))), expected)


@pytest.mark.parametrize(
    ("job", "time", "months"),
    [
        (past_date, "measured_at", ">= 2024-02 <= 2024-03"),
        (past_date, "hospital_stay_to", "<= 2024-03"),
        (backfill, "reported_at", ">= 2024-02 <= 2024-04"),
        (snapshot, "occurred_at", "<= 2024-04"),
        (snapshot, "onset_at", "<= 2024-04 isnull"),
        (spring_ledger, "occurred_at", "<= 2024-04 >= 2024-03 <= 2024-05"),
    ],
)
def test_scans_prune_month_partitions(spark, store, plan_of, job, time, months):
    scans = re.findall(
        r"PartitionFilters: (.*)\n.*\nReadSchema: (.*)",
        plan_of(job(Records(spark, str(store)))),
    )
    bounds = {
        " ".join(re.findall(r"[<>]= \d+-\d+|isnull", filters))
        for filters, columns in scans
        if time in columns
    }
    assert bounds == {months}


def test_required_period_has_microsecond_precision(deliver):
    grid = WindowGrid.daily(deliver().residents, at("03-10"), at("03-12"))
    assert grid.needs("t", [last_days(3, "t")]) == Period(
        at("03-06") + ONE_MICROSECOND, at("03-11") + ONE_MICROSECOND
    )
    assert grid.needs(
        "t", [last_days(3, "t", closed=True), next_days(7, "t")]
    ) == Period(at("03-06"), at("03-19"))
    undated = active_at_cutoff("t", "u", undated_is_past=True)
    assert grid.needs("t", [up_to_cutoff("t"), undated]) == Period(
        end=at("03-11") + ONE_MICROSECOND, undated=True
    )
    assert grid.needs("t", [last_days(3, "t"), up_to_cutoff("other")]) == Period(
        undated=True
    )


def test_single_day_scan_skips_most_of_month_partition(
    spark, deliver, tmp_path, at_scale
):
    records = deliver(vitals=[{}])
    timestamps_df = spark.range(400_000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-01' + INTERVAL 6 SECOND * id AS measured_at"
    )
    march_df = timestamps_df.unionByName(
        records.raw("vitals"), allowMissingColumns=True
    )
    stored_records = write_monthly_store(
        records.replacing({"vitals": march_df}), str(tmp_path)
    )
    day_df = (
        stored_records.within(Period(at("03-10"), at("03-11")), ["vitals"])
        .raw("vitals")
        .select("value")
    )
    assert len(day_df.collect()) == 14_400
    scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 400_000 / 8


def test_files_without_event_micros_column_lose_no_rows(
    spark, odd_dir, store, tmp_path
):
    store_copy = shutil.copytree(
        store, tmp_path / "store", ignore=shutil.ignore_patterns("*.crc")
    )
    for file in store_copy.glob("incidents.parquet/*/part-*"):
        pq.write_table(pq.ParquetFile(file).read().drop_columns("event_micros"), file)
    assert_same_rows(
        *(spring_ledger(Records(spark, str(path))) for path in (store_copy, odd_dir))
    )


def test_snapshot_is_written_as_standalone_delivery(spark, tmp_path):
    times = [at("03-01") - ONE_MICROSECOND, at("03-01"), None]
    delivery_dir = write_delivery(
        tmp_path / "whole",
        residents=[{"admission_date": at("06-01")}],
        incidents=[incident(time) for time in times],
        diagnoses=[{"onset_at": time} for time in times],
    )
    cli.main(
        [
            "partition",
            "--before",
            "2024-03-01",
            "--data",
            delivery_dir,
            "--workspace",
            str(tmp_path),
        ]
    )
    spans_df = summarize_table_spans(Records(spark, str(tmp_path / "delivery"))).select(
        "source", "n_rows", "n_undated"
    )
    assert_same_rows(
        spans_df.filter("n_rows > 0"),
        [("residents", 1, 0), ("incidents", 1, 0), ("diagnoses", 2, 1)],
    )
    with pytest.raises(ValueError, match="must precede"):
        slice_records(Records(spark, delivery_dir), "2024-03-01", "2024-03-01")
