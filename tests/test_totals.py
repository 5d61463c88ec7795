"""Tests that large batches merge into a keyed table's running totals, shuffling only existing keys."""

import pytest

from wardlight.operators import sieve
from wardlight.sources import versions
from wardlight.sources.versions import KeyedTable
from wardlight.streaming import totals


@pytest.fixture
def table(spark, tmp_path, monkeypatch) -> KeyedTable:
    for module in (totals, versions):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    empty_df = spark.range(0).selectExpr(
        "id AS owner", "id", "0L AS total", totals.NO_BATCH
    )
    return KeyedTable(
        spark,
        str(tmp_path / "totals"),
        ["owner", "id"],
        empty_df.schema,
        bucket_by=["owner"],
    )


def add(table: KeyedTable, batch_id: int, start: int, end: int) -> None:
    batch_df = table.spark.range(start, end, numPartitions=2).selectExpr(
        "id div 2 AS owner", "id"
    )
    totals.merge_batch(
        table, batch_df, batch_id, ["1 + coalesce(_old.total, 0) AS total"]
    )


def test_only_existing_keys_are_shuffled(spark, table, monkeypatch):
    shuffled_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    add(table, 0, 0, 200)
    add(table, 1, 190, 400)
    assert sorted(table.read().select("id", "total").collect()) == [
        (n, 1 + (190 <= n < 200)) for n in range(400)
    ]
    assert shuffled_row_counts == [0, 10, 20]


@pytest.mark.parametrize("words", [1, sieve._WORDS])
def test_totals_are_exact_after_snapshot_delete_and_replayed_batch(
    spark, table, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    snapshot_df = spark.range(200).selectExpr(
        "id div 2 AS owner", "id", "1L AS total", "0L AS _batch"
    )
    table.replace(snapshot_df)
    table.upsert(snapshot_df.limit(0), removed=snapshot_df.filter("id IN (0, 199)"))
    for _ in range(2):
        add(table, 1, 151, 300)
    add(table, 2, 299, 420)
    expected = [(n, 1 + (151 <= n < 199 or n == 299)) for n in range(1, 420)]
    assert sorted(table.read().select("id", "total").collect()) == expected
