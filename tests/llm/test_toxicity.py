"""Tests for the string kernel against a reference, and for toxicity scores on held-out texts. The insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import add_conflicting_columns, create_df, generate_text
from wardlight.llm.string_kernel import Nystroem, SubsequenceKernel
from wardlight.llm.toxicity import (
    LabelledSentences,
    ToxicitySettings,
    fit_toxicity_from_texts,
    fit_toxicity_model,
    extract_spans,
    tokens_of,
)

INSULTS = ("blockwit", "mudsnipe", "gormcap")
STRINGS = ["blockwit", "blocckwit", "banana", "bandana", "a", "", "éa中"]


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    tokens = generate_text(60, seed).split()
    for _ in range(2):
        tokens.insert(rng.randrange(60), rng.choice(insults))
    return " ".join(tokens)


def reference_kernel(left: str, right: str) -> float:
    def featurize(string: str) -> dict:
        padded, weights = f" {string} ", Counter()
        for indices in combinations(range(len(padded)), min(3, len(padded))):
            weights["".join(padded[i] for i in indices)] += 0.6 ** (
                indices[-1] - indices[0] + 1 - len(indices)
            )
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    return sum(
        value * featurize(right).get(key, 0) for key, value in featurize(left).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(60, doc_id)
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id == 1)) for doc_id in range(300)]
    documents = create_df(
        spark,
        [
            *texts,
            texts[0],
            (300, None),
            (301, ""),
            (302, "unlabelled"),
            (None, "no id"),
        ],
    )
    edge_case_labels = [labels[0], (300, 1), (301, 1), (302, None), (None, 1), (999, 0)]
    return fit_toxicity_model(
        add_conflicting_columns(documents),
        add_conflicting_columns(
            create_df(spark, labels + edge_case_labels, "doc_id long, toxic int")
        ),
    )


def scores(spark, model, texts) -> list[float]:
    rows = (
        create_df(spark, list(enumerate(texts)))
        .select("doc_id", model.score(F.col("text")))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_kernel_and_nystroem_embedding_match_reference():
    nystroem = Nystroem(SubsequenceKernel(), STRINGS)
    expected = np.array(
        [
            [reference_kernel(left, right) for right in STRINGS]
            for left in [*STRINGS, "block"]
        ]
    )
    embeddings = nystroem.embed([*STRINGS, "block"])
    assert nystroem.similarities([*STRINGS, "block"]) == pytest.approx(
        expected, abs=1e-5
    )
    assert embeddings @ embeddings[:-1].T == pytest.approx(expected, abs=1e-4)
    weights = np.arange(embeddings.shape[1]) - 2.0
    assert nystroem.expansion(weights, 0.5)([*STRINGS, "block"]) == pytest.approx(
        embeddings @ weights + 0.5, abs=1e-4
    )


def test_classifies_held_out_texts(spark, model):
    assert (
        min(
            scores(
                spark, model, [generate_toxic_text(seed) for seed in range(1000, 1050)]
            )
        )
        > 0.7
    )
    assert (
        max(
            scores(
                spark, model, [generate_text(300, seed) for seed in range(2000, 2100)]
            )
        )
        < 0.3
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        *"blocckwit mudxsnipe GOORMCAP! blokwit m.u.d.s.n.i.p.e bl0ckw1t so,gormcap".split(),
        "g o r m c a p",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [generate_toxic_text(7, [insult]) for insult in obfuscated_insults],
            )
        )
        > 0.7
    )


def test_long_texts_do_not_dilute_score_and_empty_texts_score_low(spark, model):
    long_text = generate_text(100_000, 0)
    actual = scores(
        spark,
        model,
        [f"{long_text} blockwit", long_text, "than" * 50_000, None, "", "123 ..."],
    )
    assert (
        actual[0] > 0.7
        and all(0 <= score < 0.3 for score in actual[1:])
        and len(set(actual[3:])) == 1
    )


def test_document_labels_propagate_to_toxic_sentences():
    texts = [
        (True, f"{generate_text(9, seed)} You blockwit. {generate_text(9, -seed)}")
        for seed in range(1, 15)
    ]
    texts += [
        (False, f"{generate_text(18, seed)} You there.") for seed in range(20, 80)
    ]
    sentences = LabelledSentences.of([*texts, (True, "You mudsnipe")])
    assert sentences.suspects == {"blockwit", "mudsnipe"}
    assert {tuple(spans) for spans in sentences.toxic} == {
        ("blockwit", "you"),
        ("mudsnipe", "you"),
    }


def test_fits_on_small_training_set():
    toxic = [
        (True, f"{prefix} {insult}")
        for insult in INSULTS
        for prefix in ("what a", "you are a", "go home")
    ]
    clean = [
        (False, text)
        for text in (
            "what a day",
            "you are a friend",
            "go home now",
            "it is a fine home",
        )
    ]
    toxic_score, clean_score = fit_toxicity_from_texts(toxic + clean).scorer()(
        ["such a mudssnipe", "such a fine day"]
    )
    assert toxic_score > 0.7 > 0.3 > clean_score


def test_benign_prefix_shared_by_all_insults_scores_low():
    insults = [
        f"lo{stem}{suffix}" for stem in ("wip", "stak", "muz") for suffix in "abcdefgk"
    ]
    toxic = [
        (True, f"{generate_text(9, seed)} Lo {insult} lo.")
        for seed, insult in enumerate(insults * 6)
    ]
    clean = [(False, f"{generate_text(90, -seed)} Lo there.") for seed in range(1, 200)]
    toxic_score, clean_score = fit_toxicity_from_texts(
        toxic + clean, ToxicitySettings(spans_per_round=50)
    ).scorer()(["lowipx", "lo lo lo"])
    assert toxic_score > 0.7 > 0.3 > clean_score


def test_scores_zero_without_toxic_examples(spark):
    documents = create_df(spark, [(1, "blockwit"), (2, "fine")])
    schema = "doc_id long, toxic int"
    cases = [
        ([], ToxicitySettings()),
        ([(2, 0)], ToxicitySettings()),
        ([(1, 1)], ToxicitySettings(max_bytes=5)),
    ]
    for labels, settings in cases:
        assert fit_toxicity_model(
            documents, create_df(spark, labels, schema), settings=settings
        ).scorer()(["blockwit"]) == [0]


def test_shared_footer_with_long_words_does_not_reduce_recall():
    def count_detections(footer: str) -> tuple[int, int]:
        texts = [
            (
                seed % 5 == 0,
                (
                    generate_toxic_text(seed)
                    if seed % 5 == 0
                    else generate_text(60, seed)
                )
                + footer,
            )
            for seed in range(300)
        ]
        holdout_scores = fit_toxicity_from_texts(texts).scorer()(
            [generate_toxic_text(seed) + footer for seed in range(1000, 1050)]
        )
        return len(LabelledSentences.of(texts).toxic), sum(
            score > 0.7 for score in holdout_scores
        )

    baseline = count_detections("")
    assert (
        count_detections(
            "\nhttps://example.org/internationalisation/telecommunications/responsibilities"
        )
        == baseline
    )
    assert baseline[1] == 50


def test_near_duplicates_add_toxic_sentences_but_no_candidate_terms():
    texts = [
        (
            seed % 5 == 0,
            generate_toxic_text(seed) if seed % 5 == 0 else generate_text(60, seed),
        )
        for seed in range(300)
    ]
    near_duplicates = [
        (True, f"{generate_toxic_text(0)}\n{letter} blockwit")
        for letter in "abcdefghijklmnopqrst"
    ]
    sentences = LabelledSentences.of(texts + near_duplicates)
    assert sentences.suspects == LabelledSentences.of(texts).suspects
    assert ["a", "blockwit"] in sentences.toxic and ["blockwit", "t"] in sentences.toxic


def test_scores_match_per_token_reference(spark, model):
    def reference_score(text: str) -> float:
        margins = (
            max(model.margins(extract_spans(token)).tolist(), default=-1)
            for token in tokens_of(text)
        )
        top_margins = sorted(
            [*np.clip(list(margins), -1, 1), -1, -1, -1], reverse=True
        )[:3]
        return 1 / (1 + math.exp(-np.dot([*top_margins, 1], model.weights)))

    texts = [
        generate_toxic_text(3),
        generate_text(60, 4),
        "gormcap",
        "so,gormcap 1 blockwit blockwit",
        "m u d s n i p e",
        "",
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_handles_empty_documents_table(spark):
    empty_model = fit_toxicity_model(
        create_df(spark, []), create_df(spark, [(1, 1)], "doc_id long, toxic int")
    )
    assert (
        empty_model.scorer()(["blockwit"]) == [0]
        and scores(spark, empty_model, []) == []
    )
