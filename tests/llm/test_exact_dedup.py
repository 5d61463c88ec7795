"""Tests for exact deduplication against a pure-Python reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, add_conflicting_columns, create_df
from wardlight.llm.exact_dedup import drop_exact_duplicates, exact_copies

TEXTS = [
    "a b",
    "a \t\r\n\x0b\x0cb",
    "a  b",
    " a b",
    "a b ",
    "A b",
    "a b",
    None,
    "",
    " ",
    "\n\n",
]
TEXTS += ["long " * 400_000 + suffix for suffix in ("a", "a", "b")]
TEXTS += ["hot"] * 400 + [f"text {index % 500}" for index in range(700)]
ROWS = [(1000 - index, text) for index, text in enumerate(TEXTS)]


def reference_exact_dedup(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_duplicates_correctly_despite_hash_collisions(
    spark, at_scale, hash_bytes
):
    assert_same_rows(
        exact_copies(create_df(spark, ROWS + ROWS[:3]), hash_bytes=hash_bytes),
        reference_exact_dedup(ROWS),
    )


def test_removes_duplicates_and_preserves_columns_and_null_id_rows(spark):
    documents_df = add_conflicting_columns(
        create_df(
            spark,
            [
                (3, "a"),
                (2, "a"),
                (2, "a"),
                (5, None),
                (6, ""),
                (None, "a"),
                (None, "b"),
            ],
        )
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "a"), (5, None), (None, "a"), (None, "b")],
    )


def test_handles_empty_input(spark):
    assert exact_copies(create_df(spark, [])).isEmpty()


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "a", None, source) for source in "pqrstu"]
    input_dfs = (
        create_df(spark, ordered_rows, DOCUMENT_SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    (first,), (second,) = (drop_exact_duplicates(df).collect() for df in input_dfs)
    assert first == second
