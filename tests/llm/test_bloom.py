"""Tests that the Bloom filter has no false negatives and respects its size limit."""

import pytest
from pyspark.sql import functions as F

from wardlight.llm.bloom import might_contain


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(1 << 20, 40), (3000, 6000), (2999, 100_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_strangers
):
    filtered_df = spark.range(103_000).filter(
        might_contain(spark.range(3000), F.col("id"), max_bytes)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 3000)", "count_if(id >= 3000)"
    ).first()
    assert true_positives == 3000 and false_positives <= most_strangers
    assert (false_positives == 100_000) == (max_bytes < 3000)


def test_empty_filter_matches_nothing(spark):
    assert spark.range(9).filter(might_contain(spark.range(0), F.col("id"))).isEmpty()
