"""Tests that bucket boundaries match the brute-force optimum and that batching preserves every token."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import add_conflicting_columns, create_df, generate_text
from wardlight.llm.packing import fill_batches, optimal_boundaries, plan_batches
from wardlight.llm.tokens import SPLIT_PATTERN, Tokenizer
from wardlight.sources.scratch import stored

SCHEMA = "doc_id long, length long"
SETTINGS = {"max_length": 64, "batch_tokens": 200, "buckets": 4}


def total_padding(histogram: dict, boundaries) -> int:
    padded_lengths = {
        length: min(boundary for boundary in boundaries if boundary >= length)
        for length in histogram
    }
    return sum(
        count * (padded_lengths[length] - length) for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    actual, (*shorter, longest) = optimal_boundaries(histogram, num_buckets), sorted(
        histogram
    )
    candidates = (
        (*inner, longest)
        for inner in combinations(shorter, min(num_buckets - 1, len(shorter)))
    )
    assert len(actual) <= num_buckets and actual == sorted(set(actual))
    assert total_padding(histogram, actual) == min(
        total_padding(histogram, boundaries) for boundaries in candidates
    )


def test_plan_assigns_every_token_once_within_batch_budget(spark, at_scale):
    rng = random.Random(0)
    rows = [(i, rng.choice([20, rng.randint(1, 70)])) for i in range(900)]
    rows += [
        (900, 0),
        (901, None),
        (902, 64),
        (903, 6401),
        (None, 5),
        (None, 9),
        rows[0],
    ]
    documents_df = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    plan_rows = plan_batches(documents_df, F.col("length"), **SETTINGS).collect()
    assert Counter(plan_rows) == Counter(
        plan_batches(documents_df.repartition(3), F.col("length"), **SETTINGS).collect()
    )

    token_totals = Counter()
    batches = defaultdict(list)
    for row in plan_rows:
        token_totals[row.doc_id, row["copy"]] += row.n_tokens
        batches[row.batch_id].append(row)
        assert row.token_start == 64 * row.piece
    assert Counter((key[0], total) for key, total in token_totals.items()) == Counter(
        (doc_id, size or 0) for doc_id, size in rows
    )
    assert {row.doc_id for row in batches.pop(None)} == {900, 901} and sorted(
        batches
    ) == list(range(len(batches)))

    partial_batch_buckets = []
    for batch_rows in batches.values():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert (
            sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
            and len(batch_rows) * padded_length <= 200
        )
        partial_batch_buckets += [padded_length] * (
            len(batch_rows) < 200 // padded_length
        )
    histogram = Counter(row.n_tokens for row in plan_rows if row.n_tokens)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    min_padding = total_padding(histogram, optimal_boundaries(histogram, 4))
    assert (
        sum(row.padded_length - row.n_tokens for row in plan_rows if row.n_tokens)
        == min_padding
    )


def test_filled_batches_decode_to_original_texts(spark):
    texts = {
        1: generate_text(200, 1, "ru"),
        2: "short <|endoftext|>",
        3: None,
        4: "a" * 20_000 + " \n" * 5000,
        None: "no id",
    }
    documents_df = add_conflicting_columns(
        create_df(spark, [*texts.items(), (2, texts[2])])
    )
    tokenizer = Tokenizer.load()
    plan_df = plan_batches(documents_df, tokenizer.count(F.col("text")), **SETTINGS)
    batches = {
        row.batch_id: row
        for row in fill_batches(
            documents_df, plan_df, tokenizer.ids(F.col("text")), -1
        ).collect()
    }
    token_by_id = {rank: token for token, rank in tokenizer.ranks.items()}
    decoded = defaultdict(bytes)
    for row in sorted(
        plan_df.filter("n_tokens > 0").collect(), key=lambda row: row.piece
    ):
        ids, length = (
            batches[row.batch_id].input_ids[row.slot],
            batches[row.batch_id].lengths[row.slot],
        )
        assert ids[length:] == [-1] * (row.padded_length - length)
        decoded[row.doc_id, row["copy"]] += b"".join(
            token_by_id[token_id] for token_id in ids[:length]
        )
    assert decoded == {
        (doc_id, 0): text.encode() for doc_id, text in texts.items() if text
    } | {(2, 1): texts[2].encode()}


def test_tokenization_of_long_runs_matches_reference_encoder(spark):
    tokenizer = Tokenizer.load()
    reference_encoder = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    minified_json = json.dumps(
        [{"id": i, "name": generate_text(1, i)} for i in range(2000)], separators=",:"
    )
    texts = [
        minified_json,
        "没有空格的句子，" * 3000,
        generate_text(5000, 0).replace(" ", "").replace(".", ""),
    ]
    texts.append("it's" + " \n" * 9000 + " x")
    documents_df = create_df(spark, list(enumerate([*texts, " " * 3_000_000 + "x"])))
    *encoded_rows, (_, whitespace_ids) = sorted(
        documents_df.select("doc_id", tokenizer.ids(F.col("text"))).collect()
    )
    assert [ids for _, ids in encoded_rows] == list(
        map(reference_encoder.encode_ordinary, texts)
    )
    assert reference_encoder.decode(whitespace_ids) == " " * 3_000_000 + "x"


def test_packs_every_row_with_skewed_ids(spark, at_scale):
    rows = [((None, 7, 1000 + i)[i % 3], 1 + i % 50) for i in range(900)]
    documents_df = create_df(spark, rows, SCHEMA)
    plan_df = stored(plan_batches(documents_df, F.col("length"), **SETTINGS))
    assert sorted(
        row["copy"] for row in plan_df.filter("doc_id IS NULL").collect()
    ) == list(range(300))
    batches = fill_batches(
        documents_df, plan_df, F.expr("sequence(1, int(length))"), 0
    ).collect()
    sequences = [
        pair for batch in batches for pair in zip(batch.lengths, batch.input_ids)
    ]
    assert all(max(ids) == length for length, ids in sequences)
    assert Counter(length for length, _ in sequences) == Counter(
        length for _, length in rows
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert plan_batches(create_df(spark, [], SCHEMA), F.col("length")).isEmpty()
    with pytest.raises(ValueError):
        plan_batches(
            create_df(spark, [], SCHEMA), F.col("length"), max_length=10, batch_tokens=5
        )
