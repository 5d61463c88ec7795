"""Tests for the prefix-filtered join against a brute-force sliding-window reference. All texts are synthetic."""

import random
import re
import string
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from tests.llm.corpora import add_conflicting_columns, create_df, generate_text
from wardlight.llm.decontamination import (
    OverlapSettings,
    decontaminate,
    find_contamination,
    match_benchmark,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = (
    "Which of the 7 lamps in the old mill burns longest on a winter night, and why?"
)


def words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(documents, items, overlap=OverlapSettings()):
    window_size, results = overlap.window_words, []
    tokenized_items = [(item_id, words(text)) for item_id, text in items if words(text)]
    windows = [
        (item_id, tokens[i : i + window_size])
        for item_id, tokens in tokenized_items
        for i in range(max(len(tokens) - window_size, 0) + 1)
    ]
    for doc_id, text in set(documents):
        tokens, matched_positions, matched_items = words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(tokens) - len(window) + 1):
                if (
                    sum(map(str.__eq__, window, tokens[start : start + window_size]))
                    / len(window)
                    >= overlap.min_containment
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_items.add(item_id)
        spans = [
            list(span)
            for is_match, span in groupby(
                range(len(tokens)), matched_positions.__contains__
            )
            if is_match
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                [(span[0], span[-1] + 1) for span in spans],
                sorted(matched_items - {None}),
            )
        )
    return results


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapSettings(),
        OverlapSettings(6, 0.8, 2),
        OverlapSettings(10, 0.7, 4),
        OverlapSettings(5, 1.0, 9),
    ],
)
def test_matches_reference_on_small_vocabulary(spark, overlap):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return " ".join(rng.choices("aaabbc", k=length))

    items = [
        (item_id, random_text(length))
        for item_id, length in enumerate([4, 5, 9, 10, 11, 14, 30])
    ]
    documents = [(doc_id, random_text(doc_id % 60)) for doc_id in range(200)]
    expected = reference_contamination(documents, items, overlap)
    assert 20 < sum(row[2] > 0 for row in expected) < 200
    assert_same_rows(
        find_contamination(
            create_df(spark, documents), create_df(spark, items, ITEM_SCHEMA), overlap
        ),
        expected,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question_words = words(QUESTION)
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (10, QUESTION),
        (2, "Éa"),
        (3, "two words"),
        (3, "same id"),
    ]
    items += [(None, "no id"), (4, None), (5, ""), (6, "?!")]
    documents = [
        (1, None),
        (2, ""),
        (3, " ... "),
        (4, QUESTION.upper().replace(" ", "_\n")),
        (5, "éa ÉA"),
    ]
    documents += [
        (7, " ".join(question_words[:9])),
        (8, " ".join(question_words[-10:])),
        (9, "no id two words; same id"),
    ] * 2
    documents += [
        (6, "two"),
        (10, "two words"),
        (10, "other words"),
        (None, "two words"),
        (None, "clean"),
    ]
    documents += [
        (11, f"{generate_text(60_000, 0)} {QUESTION}"),
        (12, " ".join(question_words[5:] + question_words[:5])),
    ]
    result_df = find_contamination(
        add_conflicting_columns(create_df(spark, documents)),
        add_conflicting_columns(create_df(spark, items, ITEM_SCHEMA)),
    )
    assert_same_rows(result_df, reference_contamination(documents, items))


def test_finds_frequent_passage_without_python_udfs_or_shuffling_text(
    spark, at_scale, plan_of, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    documents = [
        (doc_id, f"{generate_text(20, doc_id)} {QUESTION * (doc_id % 3 == 0)}")
        for doc_id in range(1500)
    ]
    result_df = find_contamination(
        create_df(spark, documents), create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    )
    assert_same_rows(result_df, reference_contamination(documents, [(1, QUESTION)]))
    assert not re.search(
        r"Python|InArrow|Cartesian|NestedLoop|\) Exchange\nInput.*\b(text|words)#",
        "".join(plans),
    )


def test_repeated_instruction_joins_each_item_once_per_document(spark):
    instruction = "Read the passage and choose the best of four answers."
    items = [
        (item_id, f"{instruction} {generate_text(5, item_id)}") for item_id in range(60)
    ]
    documents = [
        (doc_id, f"{instruction} page {doc_id}\n" * 200) for doc_id in range(3)
    ]
    matches = match_benchmark(
        create_df(spark, documents), create_df(spark, items, ITEM_SCHEMA)
    )
    assert (matches.occurrences.count(), matches._credited().count()) == (
        3 * 200,
        3 * 60,
    )
    assert_same_rows(
        matches.by_document().drop("form"), reference_contamination(documents, items)
    )


def test_handles_empty_inputs(spark):
    documents_df = create_df(spark, [(1, QUESTION)])
    items_df = create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert find_contamination(documents_df.limit(0), items_df).isEmpty()
    assert find_contamination(documents_df, items_df.limit(0)).collect() == [
        (1, 17, 0, [], [])
    ]


def test_removes_contaminated_spans_and_drops_documents_above_threshold(spark):
    filler = generate_text(40, 1)
    items_df = create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    clean_rows = [(1, filler), (1, filler), (2, None), (None, "Clean.")]
    contaminated_rows = [
        (3, QUESTION),
        (4, f'"{QUESTION}" {filler} {QUESTION}'),
        (None, f"{filler} {QUESTION} The End."),
    ]
    documents_df = add_conflicting_columns(
        create_df(spark, clean_rows + contaminated_rows)
    )
    decontaminated_df = decontaminate(documents_df, items_df, max_share=0.5)
    assert decontaminated_df.columns == documents_df.columns
    assert_same_rows(
        decontaminated_df.select("doc_id", "text"),
        [*clean_rows, (4, f'"\n{filler} \n'), (None, f"{filler} \nThe End.")],
    )
    assert_same_rows(
        decontaminate(documents_df, items_df).select("doc_id", "text"), clean_rows
    )


@pytest.mark.parametrize(
    "settings", [{"window_words": 0}, {"shingle_words": 0}, {"min_containment": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        OverlapSettings(**settings)


def test_reports_leakage_per_benchmark_item(spark):
    items = [
        ("whole", "a b c d"),
        ("split", "p q r s"),
        ("clean", "x y z"),
        ("blank", None),
        (None, "c d"),
    ]
    documents = [
        (5, "a b c d, a b c"),
        (4, "A b c"),
        (None, "p q r"),
        (9, "q r s"),
        (8, "p q r"),
        (8, "p q r"),
        (1, None),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id string, text string")
    documents_df = spark.createDataFrame(documents, "doc_id long, text string")
    assert set(
        match_benchmark(documents_df, benchmark_df, OverlapSettings(window_words=3))
        .by_item()
        .collect()
    ) == {
        ("whole", 2, 2, 2, 5, 1.0),
        ("split", 2, 2, 3, 8, 0.5),
        ("clean", 1, 0, 0, None, 0.0),
        ("blank", 0, 0, 0, None, 0.0),
        (None, 1, 1, 1, 5, 1.0),
    }
    empty_corpus_report = (
        match_benchmark(documents_df.limit(0), benchmark_df).by_item().collect()
    )
    assert [row.n_leaked for row in empty_corpus_report] == [0] * len(items)
