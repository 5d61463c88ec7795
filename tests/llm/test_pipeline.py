"""Tests for each pipeline stage on synthetic documents, and for a full run on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    replace_random_words,
    create_df,
    generate_text,
)
from wardlight.session import run_concurrently
from wardlight.sources.scratch import stored

CLEAN_ROWS = [
    (doc_id, generate_text(100 + doc_id, doc_id, lang), lang, f"s{doc_id % 3}")
    for doc_id, lang in enumerate(["en", "fr"] * 30)
]
CLEAN_ROWS += [(60, generate_text(20_000, "long"), None, None)]
NO_LANGUAGE_ROWS = [
    (100, None, "en", "s0"),
    (101, "", None, None),
    (102, "12 345", "fr", "s1"),
]
EXACT_DUPLICATES = [
    CLEAN_ROWS[5],
    (110, CLEAN_ROWS[0][1].replace(" ", "\n "), "en", "s2"),
]
NEAR_DUPLICATES = [
    (120, replace_random_words(CLEAN_ROWS[2][1], 1, 0), "en", "s0"),
    (121, CLEAN_ROWS[3][1].upper(), "fr", None),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the synthetic input with each stage's output, and the result of a full run on empty input."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")

    def run_stages() -> list:
        dfs = [
            add_conflicting_columns(
                create_df(
                    spark,
                    CLEAN_ROWS + NO_LANGUAGE_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES,
                    DOCUMENT_SCHEMA,
                )
            )
        ]
        for _, stage in corpus_pipeline.STAGES:
            dfs.append(stored(stage(spark, dfs[-1], data_dir)))
        return dfs

    return run_concurrently(
        spark, [run_stages, lambda: corpus_pipeline.run(spark, data_dir)]
    )


def test_each_filter_drops_only_its_target_rows(outputs):
    input_df, *stage_dfs, _ = outputs[0]
    assert all(stage_df.columns == input_df.columns for stage_df in stage_dfs)
    for stage_df, expected in zip(
        stage_dfs,
        [
            CLEAN_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES,
            CLEAN_ROWS + NEAR_DUPLICATES,
            CLEAN_ROWS,
        ],
    ):
        assert Counter(row[:4] for row in stage_df.collect()) == Counter(expected)


def test_mix_is_applied_and_all_mixed_rows_are_packed(outputs):
    *_, mixed_df, packed_df = outputs[0]
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert max(copy_counts.values()) == 2 and set(copy_counts) <= {
        row[0] for row in CLEAN_ROWS
    }
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == copy_counts
    )
    assert packed_df.filter("doc_id = 60 AND piece > 0").count() > 0


def test_empty_corpus_produces_no_batches(outputs):
    assert outputs[1].isEmpty() and outputs[1].columns == outputs[0][-1].columns
