"""Each streaming job matches its batch equivalent despite out-of-order data, restarts and replayed micro-batches."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.compare import assert_same_rows
from tests.deliveries import (
    DAY,
    ONE_MICROSECOND,
    at,
    incident,
    generate_edge_case_tables,
    write_rows,
)
from tests.settings import overriding
from wardlight.domain import HISTORY_END
from wardlight.features import ledger, rules
from wardlight.features.matrices import weekly
from wardlight.features.vitals import long_vital_stats
from wardlight.operators import windows
from wardlight.operators.backtest import ScoredPeriod, match_events_to_alerts
from wardlight.operators.windows import WindowGrid
from wardlight.sources import versions
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES
from wardlight.streaming import journal
from wardlight.streaming.events import maintain_label_table, track_captures
from wardlight.streaming.feed import ParquetFeed
from wardlight.streaming.residents import maintain_queue, maintain_rule_flags
from wardlight.streaming.vitals import ingest_vitals, maintain_vital_stats

RULE_FEEDS = ("medications", "incidents", "diagnoses", "document_tags")


class CrashingFeed(ParquetFeed):
    """Feed that fails after writing the second micro-batch but before Spark commits it, forcing a replay on restart."""

    def start(self, stream, on_batch, output):
        def write_then_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("crashed on purpose")

        return super().start(stream, write_then_crash, output)


@pytest.fixture
def records(spark, odd_dir):
    return Records(spark, odd_dir)


@pytest.fixture
def run_with_crash(tmp_path):
    """Write each table in random order across three files, then crash a job on them, restart it and return its result."""

    def run(job, tables):
        for name in tables:
            rows = generate_edge_case_tables()[name]
            random.Random(1).shuffle(rows)
            for part in range(3):
                write_rows(
                    tmp_path / "feed" / f"{name}.parquet" / f"{part}.parquet",
                    name,
                    rows[part::3],
                )
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job(CrashingFeed(str(tmp_path / "feed"), files_per_batch=1)).wait()
        return job(ParquetFeed(str(tmp_path / "feed"), files_per_batch=1)).wait()

    return run


def test_readings_are_ingested_exactly_once(spark, records, workspace, run_with_crash):
    ingested_df = run_with_crash(
        lambda feed: ingest_vitals(spark, feed, workspace.root), ["vitals"]
    )
    valid_df = records.valid("vitals").drop("strikeout").dropDuplicates(["vital_id"])
    has_required_fields = "resident_id IS NOT NULL AND measured_at IS NOT NULL"
    assert_same_rows(
        ingested_df,
        valid_df.filter(has_required_fields).selectExpr("*", "date(measured_at)"),
    )
    rejects_df = spark.read.parquet(workspace.path("rejects"))
    assert_same_rows(
        rejects_df.drop("measured_date"),
        valid_df.filter(f"NOT ({has_required_fields})"),
    )


def test_rolling_stats_match_batch_job(records, workspace, run_with_crash, at_scale):
    grid = weekly().grid(records)
    result_df = run_with_crash(
        lambda feed: maintain_vital_stats(grid, feed, workspace.root), ["vitals"]
    )
    assert_same_rows(result_df, long_vital_stats(grid, records.valid("vitals")))


def test_labels_match_batch_job(records, workspace, run_with_crash, at_scale):
    matrix = weekly()
    grid = matrix.grid(records)
    result_df = run_with_crash(
        lambda feed: maintain_label_table(grid, matrix.labels, feed, workspace.root),
        ledger.TABLES,
    )
    assert_same_rows(
        result_df, matrix.labelled_windows(records).select(result_df.columns)
    )


def test_captures_match_batch_job(records, workspace, run_with_crash):
    weeks_df = weekly().grid(records).windows()
    early_weeks_df = weeks_df.filter("day(window_start) < 16")
    alerts_df = early_weeks_df.selectExpr(
        "*", "'early' AS policy", "1D AS composite_expected_cost"
    )
    period = ScoredPeriod.of(weeks_df)
    result_df = run_with_crash(
        lambda feed: track_captures(alerts_df, period, feed, workspace.root),
        ledger.TABLES,
    )
    assert result_df.count() > 20
    assert_same_rows(
        result_df,
        match_events_to_alerts(
            alerts_df, period.events(ledger.build_ledger(records)), 0.2
        ),
    )


def test_rule_flags_match_batch_job(records, workspace, run_with_crash):
    result_df = run_with_crash(
        lambda feed: maintain_rule_flags(records, feed, HISTORY_END, workspace.root),
        RULE_FEEDS,
    )
    grid = WindowGrid.daily(records.residents, HISTORY_END)
    assert_same_rows(
        result_df, rules.evaluate_window_rules(records, grid).drop("window_start")
    )


def test_folders_read_per_micro_batch_stay_bounded(
    deliver, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    loaded_dfs = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: loaded_dfs.append(df := original_read(*args)) or df,
    )
    for name in RULE_FEEDS:
        Path(tmp_path, "feed", f"{name}.parquet").mkdir(parents=True)
    for part in range(5):
        doses = [
            {
                "description": f"drug {part}{suffix}",
                "scheduled_at": datetime(2025, 1, 30),
            }
            for suffix in "ab"
        ]
        write_rows(
            tmp_path / "feed" / "medications.parquet" / f"{part}.parquet",
            "medications",
            doses,
        )
    records = deliver(residents=[{"admission_date": datetime(2024, 1, 1)}])
    feed = ParquetFeed(str(tmp_path / "feed"), 1)
    assert (
        maintain_rule_flags(records, feed, HISTORY_END, workspace.root)
        .wait()
        .first()
        .rule_polypharmacy
        == 1
    )
    assert (
        max(
            len({os.path.dirname(path) for path in df.inputFiles()})
            for df in loaded_dfs
        )
        <= 3
    )


def test_rule_flag_clears_when_doses_arrive_in_backdated_file(
    deliver, workspace, tmp_path
):
    records = deliver(residents=[{"admission_date": datetime(2024, 1, 1)}])
    for name in RULE_FEEDS:
        Path(tmp_path, "feed", f"{name}.parquet").mkdir(parents=True)
    flags = []
    for part, statuses in enumerate([[], ["Missed"], ["On Time"] * 9]):
        doses = [
            {"status": status, "scheduled_at": datetime(2025, 1, 30)}
            for status in statuses
        ]
        if doses:
            path = tmp_path / "feed" / "medications.parquet" / f"{part}.parquet"
            write_rows(path, "medications", doses)
            mtime = datetime(2025 - part, 1, 1).timestamp()
            os.utime(path, (mtime, mtime))
        result_df = maintain_rule_flags(
            records, ParquetFeed(str(tmp_path / "feed")), HISTORY_END, workspace.root
        ).wait()
        flags += [row.rule_missed_rate for row in result_df.collect()]
    assert flags == [0, 1, 0]


def write_withdrawals(feed_dir: Path, part: int, withdrawals: list[tuple]) -> None:
    (feed_dir / "withdrawals.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.table(
        [pa.array(column, pa.string()) for column in zip(*withdrawals)],
        ["table_name", "record_id"],
    )
    pq.write_table(table, feed_dir / "withdrawals.parquet" / f"{part}.parquet")


@pytest.fixture
def remaining(records, tmp_path) -> Records:
    """Withdraw the hot resident's rows and a third of the others, and return the remaining records.

    Some withdrawals arrive before their rows, and many are duplicated. IDs overlap across tables, so a withdrawn ID
    also matches rows in other tables that must be retained.
    """
    rng = random.Random(2)
    table_names = [*RULE_FEEDS, "hospital_transfers", "vitals"]
    withdrawn_ids = {
        name: [
            key
            for key, row in enumerate(generate_edge_case_tables()[name])
            if row["resident_id"] == "r0" or rng.random() < 1 / 3
        ]
        for name in table_names
    }
    withdrawals = [
        (name, str(key)) for name in table_names for key in withdrawn_ids[name]
    ] + [(None, "1"), ("incidents", None)]
    for part in range(3):
        write_withdrawals(
            tmp_path / "feed",
            part,
            withdrawals[part::3] + rng.choices(withdrawals, k=900),
        )
    is_retained = {
        name: ~records.raw(name)[TABLES[name].key].cast("int").isin(withdrawn_ids[name])
        for name in table_names
    }
    return records.replacing(
        {name: records.raw(name).filter(is_retained[name]) for name in table_names}
    )


def test_withdrawn_readings_are_excluded_from_stats(
    records, remaining, workspace, run_with_crash, at_scale
):
    grid = weekly().grid(records)
    result_df = run_with_crash(
        lambda feed: maintain_vital_stats(grid, feed, workspace.root, withdrawals=True),
        ["vitals"],
    )
    assert (
        0 < result_df.count() < long_vital_stats(grid, records.valid("vitals")).count()
    )
    assert_same_rows(result_df, long_vital_stats(grid, remaining.valid("vitals")))


def test_journal_deduplicates_and_compacts_batches(spark, tmp_path, monkeypatch):
    batch_journal = journal.BatchJournal(
        spark, str(tmp_path), spark.range(0).schema, order=["id"]
    )
    folder_counts = []
    for batch_id in range(9):
        # Leave the first three batches uncompacted.
        monkeypatch.setattr(journal, "FAN_IN", 3 if batch_id > 2 else 32)
        for _ in range(1 + batch_id % 3 // 2):
            batch_journal.add(
                spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1), batch_id
            )
        journal_df = batch_journal.through(batch_id)
        assert sorted(row.id for row in journal_df.collect()) == list(
            range(2 * batch_id + 2)
        )
        folder_counts.append(
            len({os.path.dirname(path) for path in journal_df.inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 4, 5, 4, 5, 6, 1]


def test_withdrawn_outlier_stays_excluded_when_redelivered(
    deliver, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FAN_IN", 2)
    grid = weekly().grid(
        deliver(
            residents=[{"admission_date": at("01-20"), "discharge_date": at("01-27")}]
        )
    )
    outlier = {
        "vital_id": "slip",
        "vital_type": "Pulse",
        "value": 720.0,
        "measured_at": at("01-19"),
    }
    oldest = {
        "vital_id": "oldest",
        "vital_type": "Pulse",
        "value": 72.0,
        "measured_at": at("01-05") + ONE_MICROSECOND,
    }
    feed_dir = tmp_path / "feed"

    def compute_max_by_lookback() -> dict[int, float]:
        stats_df = maintain_vital_stats(
            grid, ParquetFeed(str(feed_dir)), workspace.root, withdrawals=True
        ).wait()
        return dict(stats_df.select("lookback_days", "value_max").collect())

    write_rows(
        feed_dir / "vitals.parquet" / "first.parquet", "vitals", [outlier, oldest]
    )
    assert compute_max_by_lookback() == {3: 720, 7: 720, 14: 720}
    write_withdrawals(feed_dir, 0, [("vitals", "slip"), ("incidents", "oldest")])
    assert compute_max_by_lookback() == {14: 72}
    write_rows(
        feed_dir / "vitals.parquet" / "again.parquet",
        "vitals",
        [outlier, outlier | {"vital_id": "new", "value": 70.0}],
    )
    assert compute_max_by_lookback() == {3: 70, 7: 70, 14: 72}


def test_withdrawn_readings_are_excluded_from_ingested_vitals(
    spark, remaining, workspace, run_with_crash
):
    ingested_df = run_with_crash(
        lambda feed: ingest_vitals(spark, feed, workspace.root, withdrawals=True),
        ["vitals"],
    )
    valid_df = remaining.valid("vitals").dropna(subset=["resident_id", "measured_at"])
    assert_same_rows(
        ingested_df.drop("measured_date"),
        valid_df.drop("strikeout").dropDuplicates(["vital_id"]),
    )


def test_withdrawn_events_are_not_matched_to_alerts(
    records, remaining, workspace, run_with_crash
):
    weeks_df = weekly().grid(records).windows()
    alerts_df = weeks_df.selectExpr(
        "*", "'all' AS policy", "1D AS composite_expected_cost"
    )
    period = ScoredPeriod.of(weeks_df)

    def run_batch_job(input_records):
        return match_events_to_alerts(
            alerts_df, period.events(ledger.build_ledger(input_records)), 0.2
        )

    def start_streaming_job(feed):
        return track_captures(alerts_df, period, feed, workspace.root, withdrawals=True)

    result_df = run_with_crash(start_streaming_job, ledger.TABLES)
    assert 0 < result_df.count() < run_batch_job(records).count()
    assert_same_rows(result_df, run_batch_job(remaining))


def test_label_clears_only_when_both_duplicate_incidents_are_withdrawn(
    deliver, workspace, tmp_path
):
    matrix = weekly()
    feed_dir = tmp_path / "feed"
    fall_labels = []
    grid = matrix.grid(
        deliver(
            residents=[{"admission_date": at("01-01"), "discharge_date": at("01-08")}]
        )
    )
    write_rows(
        feed_dir / "hospital_transfers.parquet" / "t.parquet", "hospital_transfers", []
    )
    write_rows(
        feed_dir / "incidents.parquet" / "i.parquet",
        "incidents",
        [incident(at("01-03"))] * 2,
    )
    for part in range(2):
        write_withdrawals(
            feed_dir, part, [("incidents", f"i-{part}"), ("incidents", "i-0")]
        )
        labels_df = maintain_label_table(
            grid,
            matrix.labels,
            ParquetFeed(str(feed_dir)),
            workspace.root,
            withdrawals=True,
        ).wait()
        fall_labels += [row.fall_7d for row in labels_df.collect()]
    assert fall_labels == [1, 0]


def test_newly_hot_resident_is_salted_in_same_micro_batch(
    spark, deliver, workspace, tmp_path, monkeypatch, at_scale
):
    def make_readings(resident_id: str, count: int) -> list[dict]:
        pulse = {"resident_id": resident_id, "vital_type": "Pulse"}
        return [
            pulse | {"value": step % 7, "measured_at": at("01-10") + DAY * step / count}
            for step in range(count)
        ]

    max_partition_shares = []
    original_join = windows.join_salted

    def spy_join_salted(*args):
        joined_df = original_join(*args)
        partition_ids_df = joined_df.selectExpr("spark_partition_id() AS task")
        partition_sizes = [
            row["count"] for row in partition_ids_df.groupBy("task").count().collect()
        ]
        max_partition_shares.extend(
            [max(partition_sizes) / sum(partition_sizes)] if partition_sizes else []
        )
        return joined_df

    resident_ids = [str(i) for i in range(40)]
    baseline = [
        reading
        for resident_id in resident_ids
        for reading in make_readings(resident_id, 5)
    ]
    batches = [
        baseline,
        baseline + make_readings("7", 4000),
        baseline + make_readings("8", 4000),
    ]
    for part, rows in enumerate(batches):
        write_rows(
            tmp_path / "feed" / "vitals.parquet" / f"{part}.parquet", "vitals", rows
        )
    residents = [
        {
            "resident_id": resident_id,
            "admission_date": at("01-01"),
            "discharge_date": at("02-01"),
        }
        for resident_id in resident_ids
    ]
    records = deliver(
        residents=residents, vitals=[row for rows in batches for row in rows]
    )
    grid = weekly().grid(records)
    expected = long_vital_stats(grid, records.valid("vitals")).collect()
    monkeypatch.setattr(windows, "join_salted", spy_join_salted)
    with overriding(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        result_df = maintain_vital_stats(
            grid, ParquetFeed(str(tmp_path / "feed"), files_per_batch=1), workspace.root
        ).wait()
    assert len(max_partition_shares) == 3 and max(max_partition_shares) < 0.35
    assert_same_rows(result_df, expected)
