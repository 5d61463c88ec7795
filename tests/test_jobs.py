"""Tests for the non-model jobs: stored outputs, reruns and interrupted writes."""

import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import (
    at,
    incident,
    generate_edge_case_tables,
    write_delivery,
    write_rows,
)
from wardlight import cli
from wardlight.domain import HOLDOUT_START
from wardlight.exploration.audit import audit_table
from wardlight.features.blocks import build_window_features
from wardlight.features.matrices import SCORING_BLOCKS, fortnightly, weekly
from wardlight.features.rules import FALLBACK_PRECISIONS, RULE_BLOCKS
from wardlight.operators.windows import WindowGrid
from wardlight.plans.backtest import run_backtest
from wardlight.plans.cleaning import clean_delivery
from wardlight.plans.matrices import (
    build_matrix,
    build_study_matrix,
    refresh_matrix,
    open_stored_matrix,
)
from wardlight.plans.partitioning import partition_delivery
from wardlight.session import run_concurrently
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES


def test_cleaned_tables_match_audit_row_counts_and_raw_columns(
    spark, odd_dir, workspace
):
    audit_df = clean_delivery(Records(spark, odd_dir), workspace.root)
    for row in audit_df.collect():
        cleaned_df = spark.read.parquet(workspace.path(f"{row.source}.parquet"))
        assert (cleaned_df.count(), cleaned_df.columns) == (
            row.kept_rows,
            Records(spark, odd_dir).raw(row.source).columns,
        )


@pytest.fixture(scope="module")
def by_month(odd_dir, tmp_path_factory, spark) -> Path:
    workspace_dir = tmp_path_factory.mktemp("by_month")
    cli.main(["partition", "--data", odd_dir, "--workspace", str(workspace_dir)])
    return workspace_dir / "delivery"


@pytest.fixture
def without_old_months(spark, by_month, tmp_path) -> Records:
    """Return a copy of the partitioned delivery with an unreadable old partition in each large table."""
    data_dir = shutil.copytree(by_month, tmp_path / "delivery")
    for table in ("vitals", "medications", "lab_reports"):
        # Add a corrupt file so that any read that does not prune this partition fails.
        (
            data_dir
            / f"{table}.parquet"
            / "event_month=2023-07-01"
            / "unreadable.parquet"
        ).write_text("not parquet")
    return Records(spark, str(data_dir))


def test_partitioning_preserves_rows_and_features(
    spark, odd_dir, by_month, without_old_months
):
    def build_recent_features(records):
        grid = WindowGrid.daily(records.residents, datetime(2025, 2, 8))
        return build_window_features(records, grid, (*SCORING_BLOCKS, *RULE_BLOCKS))

    raw = Records(spark, odd_dir)
    partitioned = Records(spark, str(by_month))
    json_pairs = (
        [
            records.raw(name).selectExpr("to_json(struct(*))")
            for records in (partitioned, raw)
        ]
        for name in TABLES
    )
    pairs = [
        (build_recent_features(without_old_months), build_recent_features(raw)),
        map(fortnightly().build, (partitioned, raw)),
        *json_pairs,
    ]
    run_concurrently(
        spark, [lambda pair=pair: assert_same_rows(*pair) for pair in pairs]
    )


def test_partitioning_overwrites_store_and_incomplete_table_is_rejected(
    spark, deliver, tmp_path
):
    records = deliver(incidents=[incident(at("01-31")), incident(None)])
    store_dir = str(tmp_path)
    partition_delivery(deliver(vitals=[{}]), store_dir)
    extended_records = records.replacing(
        {"incidents": records.raw("incidents").selectExpr("*", "1 AS undeclared")}
    )
    partition_counts_df = partition_delivery(extended_records, store_dir).select(
        "source", "month", "n_rows"
    )
    assert_same_rows(
        partition_counts_df,
        [("incidents", None, 1), ("incidents", at("01-01").date(), 1)],
    )
    assert "undeclared" in Records(spark, store_dir).delivered("incidents").columns
    (tmp_path / "incidents.parquet" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="not completely stored"):
        Records(spark, store_dir).raw("incidents")


def test_refresh_with_recent_rows_prunes_old_partitions(
    spark, odd_dir, without_old_months, workspace
):
    records = Records(spark, odd_dir)
    path = workspace.matrix("weekly")
    initial_rows = build_matrix(records, weekly(), path).collect()
    new_records = Records(
        spark,
        frames={"vitals": records.raw("vitals").filter("measured_at >= '2025-01-10'")},
    )
    refreshed_df = refresh_matrix(without_old_months, new_records, weekly(), path)
    assert_same_rows(refreshed_df, [(*row, False, False) for row in initial_rows])
    assert not spark.read.parquet(f"{path}/_versions/*").isEmpty()


def test_backtest_rejects_partially_written_score_table(spark, odd_dir, workspace):
    write_rows(Path(workspace.holdout_scores, "part-0.parquet"), "residents", [{}])
    with pytest.raises(FileNotFoundError, match="no complete table"):
        run_backtest(
            Records(spark, odd_dir),
            workspace.holdout_scores,
            workspace.report("backtest"),
        )


def test_audit_reports_unknown_tables_and_foreign_key_violations(
    spark, tmp_path, workspace
):
    facility_mismatch = {"vital_id": "v", "facility_id": "g"}
    unknown_resident = {"resident_id": "A", "facility_id": None}
    data_dir = write_delivery(
        tmp_path / "delivery",
        residents=[{}, {"resident_id": "b", "facility_id": "g"}],
        vitals=[
            {},
            facility_mismatch,
            facility_mismatch,
            unknown_resident,
            {"resident_id": None, "facility_id": "f "},
        ],
        incidents=[{"incident_id": "i"}],
        injuries=[{"incident_id": "i"}, {"incident_id": "j"}, {}],
    )
    notes_df = spark.sql(
        "SELECT array(NULL, 1) AS `odd.name`, double('NaN') AS x, int(NULL) AS y FROM range(3)"
    )
    notes_df.write.parquet(f"{data_dir}/notes.parquet")
    cli.main(["audit", "--data", data_dir, "--workspace", workspace.root])
    read_csv = spark.read.options(header=True, inferSchema=True).csv
    audit_by_table = {
        row[0]: row[1:]
        for row in read_csv(workspace.report("audit", "tables")).collect()
    }
    assert set(audit_by_table) == {*TABLES, "notes"}
    assert audit_by_table["notes"] == (3, 3, 3, "odd.name", 2, None, None, None, None)
    assert audit_by_table["vitals"] == (5, 9, 27, "vital_id", 1, 2, 2, None, 2)
    assert audit_by_table["injuries"] == (3, 7, 13, "injury_id", 0, None, 0, 2, None)
    assert audit_by_table["needs"] == (0, 11, 0, "need_id", 0, 0, 0, None, 0)
    columns_df = read_csv(workspace.report("audit", "columns")).filter(
        "table_name = 'notes'"
    )
    column_profiles = [row[2:] for row in columns_df.collect()]
    assert column_profiles == [
        ("odd.name", "array<int>", 0),
        ("x", "double", 0),
        ("y", "int", 3),
    ]


def test_audit_handles_arbitrary_table_names_and_schemas(spark, tmp_path):
    table_name = "visits [2025] {a,b}*"
    select_list = (
        "map('k', id % 2) AS tags, date(NULL) AS event_month, 7 AS resident_id"
    )
    spark.sql(f"SELECT {select_list} FROM range(3)").write.parquet(
        f"{tmp_path}/{table_name}.parquet"
    )
    records = Records(spark, str(tmp_path))
    summary, _ = audit_table(records, *records.names())
    fields = (
        "table_name",
        "n_columns",
        "null_cells",
        "repeated_keys",
        "unlinked_resident_rows",
    )
    assert [summary[field] for field in fields] == [table_name, 3, 3, 1, 3]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, deliver, workspace):
    current_tables = generate_edge_case_tables()
    late_tables = {
        name: [
            row
            for row in rows
            if not row["created_at"] or row["created_at"] >= HOLDOUT_START
        ]
        for name, rows in current_tables.items()
        if name != "residents"
    }
    initial_tables = {
        name: [row for row in current_tables[name] if row not in rows]
        for name, rows in late_tables.items()
    }
    # One admission date is corrected later, which shifts all of that resident's windows.
    misdated_resident = {
        **current_tables["residents"][0],
        "admission_date": datetime(2023, 9, 5),
    }
    paths = workspace.matrix("weekly"), workspace.feature_store("weekly")
    initial_records = deliver(
        residents=[misdated_resident, *current_tables["residents"][1:]],
        **initial_tables,
    )
    initial_labels = {
        row[:3:2]: row[5:7]
        for row in build_matrix(
            initial_records, weekly(end=HOLDOUT_START), *paths
        ).collect()
    }

    records = deliver(**current_tables)
    new_records = deliver(residents=current_tables["residents"][:1], **late_tables)
    rebuilt_rows = weekly().build(records).collect()
    expected = [
        (
            *row,
            row[:3:2] not in initial_labels,
            initial_labels.get(row[:3:2], row[5:7]) != row[5:7],
        )
        for row in rebuilt_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(refresh_matrix(records, new_records, weekly(), *paths), expected)
    assert_same_rows(
        open_stored_matrix(spark, paths[1]).read(),
        [(*row[:5], *row[7:]) for row in rebuilt_rows],
    )
    assert_same_rows(
        refresh_matrix(records, new_records, weekly(), paths[0]),
        [(*row, False, False) for row in rebuilt_rows],
    )


def test_refresh_rewrites_only_affected_windows(spark, deliver, workspace):
    residents = [
        {
            "resident_id": resident_id,
            "admission_date": at("01-01"),
            "discharge_date": at("01-29"),
        }
        for resident_id in "ab"
    ]
    path = workspace.matrix("weekly")
    build_matrix(deliver(residents=residents), weekly(), path)
    records = deliver(residents=residents, incidents=[incident(at("01-16"))])
    refresh_matrix(
        records,
        Records(spark, frames={"incidents": records.raw("incidents")}),
        weekly(),
        path,
    )
    versions_df = spark.read.parquet(f"{path}/_versions/*")
    changes_df = versions_df.select(
        "resident_id", "window_start", "fall_7d", "hist_fall_all"
    )
    assert_same_rows(changes_df, [("a", at("01-15"), 1, 0), ("a", at("01-22"), 0, 1)])
    with pytest.raises(FileNotFoundError, match="feature store"):
        refresh_matrix(
            records, records, weekly(), path, workspace.feature_store("weekly")
        )


def test_study_matrix_reports_splits_and_sparsest_features(spark, odd_dir, workspace):
    assert len(build_study_matrix(Records(spark, odd_dir), workspace).columns) == 219
    reports = (
        spark.read.csv(workspace.report("study", name), header=True)
        for name in ("splits", "sparsest_features")
    )
    assert [report.count() for report in reports] == [6, 10]


def test_exploration_index_lists_written_reports(spark, odd_dir, workspace, tmp_path):
    data_dir = str(shutil.copytree(odd_dir, tmp_path / "delivery"))
    spark.range(3).write.parquet(f"{data_dir}/care_plans.parquet")
    cli.main(["explore", "--data", data_dir, "--workspace", workspace.root])
    report_path = partial(workspace.report, "exploration")
    index_rows = spark.read.csv(
        report_path("index"), header=True, inferSchema=True
    ).collect()
    assert len(index_rows) == 15
    assert all(
        spark.read.parquet(report_path(row.report)).count() == row.n_rows > 0
        for row in index_rows
    )
    assert (
        spark.read.parquet(report_path("columns"))
        .filter("table_name = 'care_plans'")
        .first()
        .row_count
        == 3
    )
