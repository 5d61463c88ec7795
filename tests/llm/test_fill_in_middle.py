"""Tests that fill-in-the-middle (FIM) examples match a pure-Python reference and round-trip losslessly."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import add_conflicting_columns, create_df, generate_text
from wardlight.llm.fill_in_middle import (
    FimSettings,
    fill_in_middle,
    build_fim_examples,
    restored,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "\n\n\n",
    "one line",
    "a\r\nb\rc\n",
    " \x85\x00\n😀é\n中",
]
EDGE_CASE_TEXTS += ["has <S> in it\n", "<\nP>\n<M\n>"]


def reference_fill_in_middle(text, draws, fim_settings: FimSettings = FimSettings()):
    text, (prefix_marker, suffix_marker, middle_marker) = (
        text or "",
        fim_settings.markers,
    )
    units = (
        re.findall("[^{0}]*{0}|[^{0}]+".format(fim_settings.separator), text)
        if fim_settings.separator
        else list(text)
    )
    if (
        not text
        or draws is None
        or any(marker in text for marker in fim_settings.markers)
        or draws[2] % 100 >= fim_settings.percent
    ):
        return text, "plain", len(units), None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < fim_settings.suffix_first_percent:
        return (
            suffix_marker + suffix + prefix_marker + prefix + middle_marker + middle,
            "spm",
            len(units),
            len(prefix),
            len(middle),
        )
    return (
        prefix_marker + prefix + suffix_marker + suffix + middle_marker + middle,
        "psm",
        len(units),
        len(prefix),
        len(middle),
    )


def reference_random_draws(doc_id, seed: int):
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return (
        None
        if doc_id is None
        else [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    )


@pytest.mark.parametrize("how", [FimSettings(), FimSettings(separator=None)])
@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text("a😀\n\n<P>"), st.tuples(*[st.integers(0, 2**32)] * 4)
        ),
        min_size=2,
    )
)
def test_sliced_arrow_batch_matches_reference(how, rows):
    texts, draws = zip(*rows)
    examples = build_fim_examples(
        pa.array(texts, pa.string())[1:],
        [pa.array(column)[1:] for column in zip(*draws)],
        how,
    )
    assert [tuple(example.values()) for example in examples.to_pylist()] == [
        reference_fill_in_middle(*row, how) for row in rows[1:]
    ]


@pytest.mark.parametrize(
    "how",
    [
        FimSettings(seed=7),
        FimSettings(60, 20, 1, " ", ("<|pre|>", "<|suf|>", "<|mid|>")),
        FimSettings(separator=None),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, plan_of, how):
    texts = [
        *EDGE_CASE_TEXTS * 9,
        *(generate_text(50, seed).replace(". ", ".\n") for seed in range(50)),
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (-3, "a\nb\n"),
        (None, "no\nid"),
        (2**62, "a long text\n" * 500_000),
    ]
    examples_df = fill_in_middle(add_conflicting_columns(create_df(spark, rows)), how)
    round_trip_df = examples_df.withColumn(
        "restored", restored(F.col("text"), F.col("form"), how)
    )
    expected = [
        (
            doc_id,
            *reference_fill_in_middle(
                text, reference_random_draws(doc_id, how.seed), how
            ),
            text or "",
        )
        for doc_id, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(round_trip_df, expected)
    assert (
        "Exchange" not in plan_of(round_trip_df)
        and plan_of(round_trip_df).count(") ArrowEvalPython") == 1
    )


def test_handles_empty_input(spark):
    assert fill_in_middle(create_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"percent": 101},
        {"separator": ""},
        {"markers": ("a", "a", "b")},
        {"markers": ("|a|", "|b|", "|c|")},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        FimSettings(**wrong)
