"""Tests for reading deliveries, export round trips, and table consistency after failed writes."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import at
from tests.settings import overriding
from wardlight.operators.frames import create_local_frame
from wardlight.sources import files, versions
from wardlight.sources.records import Records
from wardlight.sources.scratch import checkpoint, new_scratch_folder, get_shared_folder
from wardlight.sources.tables import (
    DatePartitionedTable,
    append_new_rows,
    read_csv,
    read_table,
    write_bucketed,
    write_csv,
    write_table,
)
from wardlight.sources.versions import KeyedTable


def make_key_value_df(spark, *rows):
    return create_local_frame(spark, rows, "key string, value int")


def make_failing_df(spark):
    return spark.range(2).selectExpr(
        "string(id) AS key", "int(raise_error('stopped')) AS value"
    )


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incidents"):
        Records(spark, str(tmp_path)).check(["incidents"])
    spark.sql("SELECT 'x' AS incident_id").write.parquet(
        str(tmp_path / "incidents.parquet")
    )
    with pytest.raises(ValueError, match="strikeout"):
        Records(spark, str(tmp_path)).check(["incidents"])


def test_csv_export_round_trips(spark, tmp_path):
    texts = [" padded ", 'a, "quoted"\nnote', "back\\slash", "", None, "#é", "NULL"]
    rows = [(text, at("01-01 10:00:00.000001"), 23 / 240, None) for text in texts]
    df = create_local_frame(
        spark, rows, "text string, time timestamp_ntz, share double, flag boolean"
    )
    assert_same_rows(write_csv(df, str(tmp_path / "export")), rows)


def test_empty_csv_export_has_header(spark, tmp_path):
    write_csv(make_key_value_df(spark), str(tmp_path / "export"))
    assert [part.read_text() for part in tmp_path.glob("export/*.csv")] == [
        "key,value\n"
    ]


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_refuses_to_overwrite_unrelated_path(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(make_key_value_df(spark, ("a", 1)), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (write_table, read_table),
        (write_csv, lambda spark, path: read_csv(spark, path, "key string, value int")),
    ],
)
def test_failed_overwrite_leaves_previous_output_readable(
    spark, tmp_path, monkeypatch, write, read
):
    path = str(tmp_path / "output")
    original_move = files.move
    write(make_key_value_df(spark, ("a", 1)), path)
    with pytest.raises(Exception, match="stopped"):
        write(make_failing_df(spark), path)
    assert files.is_complete(spark, path) and read(spark, path).collect() == [("a", 1)]

    def fail_on_final_move(spark, source, target):
        assert target != path, "stopped between the moves"
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="between"):
        patch.setattr(files, "move", fail_on_final_move)
        write(make_key_value_df(spark, ("a", 2)), path)
    assert read(spark, path).collect() == [("a", 1)]
    assert write(make_key_value_df(spark, ("a", 3)), path).collect() == [("a", 3)]

    Path(path, files.COMPLETE).unlink()
    with pytest.raises(FileNotFoundError, match="no complete table"):
        read(spark, path)


def test_upserts_and_deletes(spark, tmp_path):
    root = str(tmp_path / "table")
    table = KeyedTable(spark, root, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    write_table(make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)), root)
    table.upsert(
        make_key_value_df(spark, ("b", 2), ("d", 2)),
        removed=make_key_value_df(spark, ("c", None)),
    )
    table.upsert(make_key_value_df(spark, ("d", None)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("d", None)])
    write_table(make_key_value_df(spark, ("z", 9)), root)
    assert_same_rows(table.read(), [("z", 9)])


def test_failed_upsert_preserves_previous_state(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(spark))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(make_key_value_df(spark, ("a", 2)))
    assert_same_rows(table.read(), [("a", 2)])


def test_changes_are_compacted_past_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for value in range(3):
        table.upsert(make_key_value_df(spark, ("a", value), (f"k{value}", value)))
    assert_same_rows(table.read(), [("a", 2), ("k0", 0), ("k1", 1), ("k2", 2)])
    assert [Path(path).name for path in table.superseded()] == [
        "000000002-changes",
        "000000001-changes",
    ]


def test_append_new_rows_deduplicates_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    for _ in range(2):
        append_new_rows(
            make_key_value_df(spark, ("a", 1), ("a", 1), ("b", 2)),
            path,
            ["key"],
            partition="value",
        )
    assert_same_rows(spark.read.parquet(path), [("a", 1), ("b", 2)])


def test_partition_overwrite_clears_empty_dates_and_preserves_others(spark, tmp_path):
    days = [at("01-01"), at("01-02"), at("01-03")]
    schema = "time timestamp_ntz, value int"
    table = DatePartitionedTable(spark, str(tmp_path))
    initial_df = create_local_frame(spark, [(day, 1) for day in days], schema)
    table.write_days(initial_df, "time", days)
    table.write_days(
        create_local_frame(spark, [(days[1], 2)], schema), "time", days[1:]
    )
    assert all(map(table.has, days))
    assert_same_rows(table.read(initial_df.schema), [(days[0], 1), (days[1], 2)])


def test_intermediate_results_are_stored_in_shared_folder(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert new_scratch_folder(spark) != new_scratch_folder(spark)
    assert new_scratch_folder(spark).startswith(get_shared_folder(spark))
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("partitions", ["3", "8", "50"])
@pytest.mark.parametrize("compact_after", [2, 32])
def test_pending_changes_do_not_shuffle_base_rows(
    spark, tmp_path, at_scale, plan_of, monkeypatch, partitions, compact_after
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", compact_after)
    root = str(tmp_path / "a table")
    base_df = spark.range(300).selectExpr(
        "string(id div 10) AS who", "id % 10 AS week", "id AS wide"
    )
    write_bucketed(base_df, root, ["who"])
    table = KeyedTable(spark, root, ["who", "week"], bucket_by=["who"])
    for i in range(3):
        updates_df = base_df.filter(f"wide = {i}").selectExpr(
            "who", "week", "-1L AS wide"
        )
        table.upsert(updates_df, removed=base_df.filter(f"wide = {10 + i}"))
    with overriding(spark, {"spark.sql.shuffle.partitions": partitions}):
        plan = plan_of(table.read())
        assert_same_rows(
            table.read().select("wide"),
            [(-1,)] * 3 + [(n,) for n in range(3, 300) if not 10 <= n < 13],
        )
        filtered_df = table.read(
            among=base_df.filter("wide < 14"),
            without=base_df.filter("wide BETWEEN 2 AND 8"),
        )
        assert_same_rows(
            filtered_df, [("0", 0, -1), ("0", 1, -1), ("0", 9, 9), ("1", 3, 13)]
        )
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    assert [
        "_version" in columns
        for columns in get_shuffled_columns(plan)
        if "wide" in columns
    ] == [True]


@pytest.mark.parametrize("size", [0, 100])
def test_bucketed_table_is_plain_parquet_and_stays_bucketed_across_sessions(
    spark, tmp_path, plan_of, size
):
    path = str(tmp_path / "table")
    df = spark.range(size).selectExpr("string(id % 20) AS who", "id")
    write_bucketed(df, path, ["who"])
    assert_same_rows(spark.read.parquet(path), df)
    counts_df = read_table(spark.newSession(), path).groupBy("who").count()
    assert_same_rows(counts_df, df.groupBy("who").count())
    assert "Exchange" not in plan_of(counts_df) and not spark.catalog.listTables()


def test_large_change_sets_are_repartitioned_and_filtered_before_ranking(
    spark, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    df = spark.range(200).selectExpr("id", "0 AS value")
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], df.schema)
    table.upsert(df)
    table.upsert(
        df.filter("id < 99").selectExpr("id", "1 AS value"),
        removed=df.filter("id = 99"),
    )
    assert table.read().rdd.getNumPartitions() >= 30
    assert_same_rows(
        table.read(), [(key, int(key < 99)) for key in range(200) if key != 99]
    )
    filtered_df = table.read(among=spark.range(98, 101))
    assert_same_rows(filtered_df, [(98, 1), (100, 0)])
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")
