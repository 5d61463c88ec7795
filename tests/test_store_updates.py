"""Incremental updates to the month-partitioned store match a full rebuild and leave unaffected files untouched."""

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.deliveries import (
    DAY,
    at,
    incident,
    generate_edge_case_tables,
    write_delivery,
    write_rows,
)
from wardlight import cli
from wardlight.features.blocks import build_window_features
from wardlight.features.matrices import SCORING_BLOCKS
from wardlight.functions.times import Period
from wardlight.operators.windows import WindowGrid
from wardlight.plans.partitioning import write_monthly_store, update_store
from wardlight.sources import files, months
from wardlight.sources.months import FileSizePolicy, MonthPartitionedTable
from wardlight.sources.records import Records
from wardlight.sources.schemas import ENTERED_MICROS, MICROS, TABLES

MARCH, APRIL, MAY = (
    incident(at(f"0{month}-10"), incident_id=str(month)) for month in (3, 4, 5)
)
LATER_IN_MARCH = incident(at("03-20"), incident_id="later")
UNDATED = incident(None, incident_id="undated")


@pytest.fixture
def incidents(spark, tmp_path_factory):
    """Return a factory for `Records` that contain only the given incidents."""

    def make_records(*rows: dict) -> Records:
        batch_dir = tmp_path_factory.mktemp("batch")
        write_rows(batch_dir / "incidents.parquet", "incidents", list(rows))
        return Records(spark, str(batch_dir))

    return make_records


@pytest.fixture
def store(spark, incidents, tmp_path) -> str:
    store_dir = str(tmp_path / "a store")
    MonthPartitionedTable(spark, store_dir, "incidents").replace(
        incidents(MARCH, LATER_IN_MARCH, APRIL, UNDATED).raw("incidents")
    )
    return store_dir


def read_incident_ids(spark, store: str) -> list[str]:
    return sorted(
        row.incident_id
        for row in Records(spark, store).delivered("incidents").collect()
    )


def list_incident_files(store: str) -> set[Path]:
    return set(Path(store).glob("incidents.parquet/event_month=*/part-*"))


def test_incremental_load_matches_full_edge_case_delivery(spark, odd_dir, tmp_path):
    """A third of the rows arrive late, and another third are loaded with a wrong timestamp and then corrected."""
    initial = {}
    late = {}
    misdated = {}
    corrected = {}
    for name, rows in generate_edge_case_tables().items():
        key_col, time_col = TABLES[name].key, TABLES[name].time
        on_time, late[name], corrected[name] = (
            [row for row in rows if ord(row[key_col][-1]) % 3 == n] for n in range(3)
        )
        misdated[name] = [
            row | {time_col: row[time_col] + 40 * DAY if row[time_col] else None}
            for row in corrected[name]
        ]
        initial[name] = on_time + misdated[name]
    del misdated["residents"]
    store = str(tmp_path / "store")
    write_monthly_store(
        Records(spark, write_delivery(tmp_path / "first", **initial)), store
    )
    arrived_dir = write_delivery(
        tmp_path / "arrived", **{name: late[name] + corrected[name] for name in TABLES}
    )
    batch_args = [
        "--batch",
        "one",
        "--arrived",
        arrived_dir,
        "--withdrawn",
        write_delivery(tmp_path / "wrong", **misdated),
    ]
    cli.main(
        ["update-delivery", *batch_args, "--data", store, "--workspace", str(tmp_path)]
    )

    updated = Records(spark, store)
    full = Records(spark, odd_dir)
    for name in TABLES:
        actual, expected = (
            Counter(map(repr, records.delivered(name).collect()))
            for records in (updated, full)
        )
        assert actual == expected, name
    feature_inputs = [
        (records, WindowGrid.daily(records.residents, at("03-10")))
        for records in (updated, full)
    ]
    assert_same_rows(
        *(build_window_features(*args, SCORING_BLOCKS) for args in feature_inputs)
    )


def test_rewrites_only_files_with_withdrawn_rows_and_skips_other_partitions(
    spark, store, incidents
):
    files_before = list_incident_files(store)
    (undated_file,) = (file for file in files_before if "2024" not in file.parent.name)
    original_bytes = undated_file.read_bytes()
    # Deliberately corrupt, so the update fails if it reads this partition.
    undated_file.write_bytes(b"not parquet")
    summary_df = update_store(store, "one", incidents(MAY), incidents(MARCH))
    undated_file.write_bytes(original_bytes)
    assert summary_df.collect() == [("incidents", 1, 1, 1, 1)]
    assert [file.parent.name for file in files_before - list_incident_files(store)] == [
        "event_month=2024-03-01"
    ]
    assert read_incident_ids(spark, store) == ["4", "5", "later", "undated"]


def test_batch_is_idempotent_and_withdrawal_deletes_duplicates(spark, store, incidents):
    summaries = [
        update_store(store, "one", incidents(MAY, UNDATED)).collect() for _ in range(2)
    ]
    assert summaries == [[("incidents", 2, 0, 0, 0)]] * 2
    assert read_incident_ids(spark, store) == [
        "3",
        "4",
        "5",
        "later",
        "undated",
        "undated",
    ]
    assert (
        update_store(store, "two", Records(spark), incidents(UNDATED))
        .first()
        .n_withdrawn
        == 2
    )
    assert read_incident_ids(spark, store) == ["3", "4", "5", "later"]


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_update_prevents_partial_reads_and_completes_on_retry(
    spark, store, incidents, monkeypatch, moves
):
    batch = (incidents(MAY), incidents(MARCH))
    ids_before = read_incident_ids(spark, store)
    move_counter = count()
    original_move = files.move

    def failing_move(*args):
        if next(move_counter) == moves:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(files, "move", failing_move)
    with pytest.raises(OSError, match="stopped"):
        update_store(store, "one", *batch)
    if moves:
        with pytest.raises(FileNotFoundError, match="partly updated"):
            read_incident_ids(spark, store)
    else:
        assert read_incident_ids(spark, store) == ids_before
    assert update_store(store, "one", *batch).collect() == [("incidents", 1, 1, 1, 1)]
    assert read_incident_ids(spark, store) == ["4", "5", "later", "undated"]


def test_small_files_are_compacted_past_threshold(spark, store, incidents):
    size_policy = FileSizePolicy(most_small=2)
    file_counts = []
    for day in range(1, 5):
        update_store(
            store,
            f"day-{day}",
            incidents(incident(at(f"04-0{day}"), incident_id=f"new{day}")),
            sizes=size_policy,
        )
        file_counts.append(
            sum("2024-04" in file.parent.name for file in list_incident_files(store))
        )
    assert file_counts == [2, 3, 1, 2]
    assert read_incident_ids(spark, store) == [
        "3",
        "4",
        "later",
        "new1",
        "new2",
        "new3",
        "new4",
        "undated",
    ]


def test_table_can_be_emptied_and_repopulated(spark, store, incidents):
    update_store(
        store, "gone", incidents(), incidents(MARCH, LATER_IN_MARCH, APRIL, UNDATED)
    )
    update_store(store, "nothing", incidents(), incidents())
    assert read_incident_ids(spark, store) == []
    update_store(store, "anew", incidents(MAY))
    may_df = (
        Records(spark, store)
        .within(Period(at("05-01")), ["incidents"])
        .raw("incidents")
    )
    assert (
        read_incident_ids(spark, store)
        == [row.incident_id for row in may_df.collect()]
        == ["5"]
    )


def test_invalid_batch_leaves_all_tables_unchanged(spark, store, incidents, deliver):
    MonthPartitionedTable(spark, store, "vitals").replace(
        deliver(vitals=[{}]).raw("vitals")
    )
    files_before = list_incident_files(store)
    vitals_df = deliver(vitals=[{"vital_id": "unknown"}]).raw("vitals")
    with_extra_column = incidents(MAY).replacing(
        {"vitals": vitals_df.selectExpr("*", "1 AS extra")}
    )
    for batch_name, arrived, withdrawn, expected_error in [
        (
            "one",
            incidents(MAY),
            Records(spark, frames={"vitals": vitals_df}),
            "vitals holds no row unknown",
        ),
        (
            "one",
            incidents(MAY),
            incidents(MARCH | {"occurred_at": at("03-11")}),
            "incidents holds no row 3",
        ),
        ("one", with_extra_column, None, "differ from the stored ones in extra"),
        ("../one", incidents(MAY), None, "a batch is named"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            update_store(store, batch_name, arrived, withdrawn)
    assert list_incident_files(store) == files_before and read_incident_ids(
        spark, store
    ) == ["3", "4", "later", "undated"]


def test_update_rejects_raw_delivery(incidents, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete table"):
        update_store(write_delivery(tmp_path / "files"), "one", incidents(MAY))
    incidents(MARCH).raw("incidents").write.parquet(str(tmp_path / "incidents.parquet"))
    with pytest.raises(ValueError, match="not stored by month"):
        update_store(str(tmp_path), "one", incidents(MAY))


def test_entry_date_filter_skips_other_batches(spark, incidents, tmp_path, at_scale):
    def make_batch(entry_date: str) -> Records:
        times = [at("03-01") + offset * DAY for offset in range(50)]
        return incidents(
            *(
                incident(
                    time, incident_id=f"{entry_date} {time}", created_at=at(entry_date)
                )
                for time in times
            )
        )

    MonthPartitionedTable(spark, str(tmp_path), "incidents").replace(
        make_batch("06-01").raw("incidents")
    )
    for day in ("06-02", "06-03"):
        update_store(str(tmp_path), day, make_batch(day))
    entered_df = (
        Records(spark, str(tmp_path))
        .entered(Period(at("06-02"), at("06-03")), ["incidents"])
        .raw("incidents")
    )
    assert [row.created_at for row in entered_df.collect()] == [at("06-02")] * 50
    scan = entered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50


def test_deleting_from_large_partition_does_not_sort_stored_rows(
    spark, store, incidents, monkeypatch
):
    sorted_row_counts = []
    original_laid_out = MonthPartitionedTable._laid_out
    size_policy = FileSizePolicy(small_bytes=1)

    def spy_laid_out(table, df, tasks=None):
        sorted_row_counts.append(df.count())
        return original_laid_out(table, df, tasks)

    monkeypatch.setattr(MonthPartitionedTable, "_laid_out", spy_laid_out)
    summary_df = update_store(
        store, "one", incidents(MAY), incidents(MARCH, MARCH, UNDATED), size_policy
    )
    assert summary_df.collect() == [
        ("incidents", 1, 2, 1, 2)
    ] and sorted_row_counts == [1]
    assert read_incident_ids(spark, store) == ["4", "5", "later"]
    added_df, withdrawn_df = MonthPartitionedTable(spark, store, "incidents").changes(
        ["one"]
    )
    assert (
        added_df.count(),
        sorted(row.incident_id for row in withdrawn_df.collect()),
    ) == (1, ["3", "undated"])
    update_store(
        store, "two", incidents(), incidents(LATER_IN_MARCH, APRIL, MAY), size_policy
    )
    assert read_incident_ids(spark, store) == []


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_large_partition_keeps_layout_regardless_of_delete_count(
    spark, store, incidents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(months, "_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        MonthPartitionedTable,
        "_laid_out",
        lambda *_: pytest.fail("stored rows were sorted again"),
    )
    summary_df = update_store(
        store,
        "one",
        incidents(),
        incidents(MARCH, UNDATED),
        FileSizePolicy(small_bytes=1),
    )
    assert summary_df.collect() == [("incidents", 0, 2, 1, 2)] and read_incident_ids(
        spark, store
    ) == ["4", "later"]
    for footer in map(pq.read_metadata, list_incident_files(store)):
        assert {MICROS, ENTERED_MICROS} <= set(footer.schema.names)
        assert (
            not footer.num_rows or footer.row_group(0).column(0).compression == "ZSTD"
        )
