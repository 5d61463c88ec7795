"""The pre-join Bloom filter has no false negatives, regardless of its size."""

import pytest

from wardlight.operators import sieve
from wardlight.operators.sieve import bloom_filter_rows


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (sieve._WORDS, 110)])
def test_no_false_negatives_and_semi_and_anti_are_complementary(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = spark.range(0, 5000, 50).selectExpr("int(nullif(id, 0)) AS key")
    results = (
        bloom_filter_rows(df, keys_df.union(keys_df), ["key"], how).collect()
        for how in ("left_semi", "left_anti")
    )
    semi_ids, anti_ids = ([row.id for row in rows] for rows in results)
    assert set(range(0, 5000, 50)) <= set(semi_ids) and len(semi_ids) <= most
    assert sorted(semi_ids + anti_ids) == list(range(5000))
