"""Tests for language identification on held-out, short and edge-case texts."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    add_conflicting_columns,
    create_df,
    generate_text,
)
from wardlight.llm import language
from wardlight.llm.language import (
    OneVsOneClassifier,
    NgramVectorizer,
    fit_language_model,
    filter_by_language_score,
)
from wardlight.llm.sampling import balanced_sample
from wardlight.llm.svm import fit_svm

LABELLED_ROWS = [
    (doc_id, generate_text(40, doc_id, lang), lang, "s")
    for doc_id, lang in enumerate(list(SYLLABLES) * 20)
]
EDGE_CASE_ROWS = [
    (500, None, "en", None),
    (501, "12 34", "xx", "s"),
    (502, "no label", None, "s"),
    (None, "anly", "en", "s"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        add_conflicting_columns(
            create_df(
                spark,
                LABELLED_ROWS + EDGE_CASE_ROWS + LABELLED_ROWS[:3],
                DOCUMENT_SCHEMA,
            )
        )
    )


def identify(spark, model, texts):
    rows = (
        create_df(spark, list(enumerate(texts)))
        .select("doc_id", model.identify(F.col("text")))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_classifies_by_family_then_language(model):
    assert model.families.names == ("germanic", "romance", "slavic")
    assert {
        family: classifier.names for family, classifier in model.languages.items()
    } == {
        "germanic": ("de", "en"),
        "romance": ("es", "fr"),
        "slavic": ("ru",),
    }
    assert [
        len(model.languages[family].machines) for family in model.families.names
    ] == [1, 1, 0]


def test_distinguishes_regional_tags_within_base_language_family(spark):
    tags = {"en": "en-GB", "de": "DE", "fr": "xx_north", "es": "xx_south", "ru": "ru"}
    regional_model = fit_language_model(
        create_df(
            spark,
            [(*row[:2], tags[row[2]], None) for row in LABELLED_ROWS],
            DOCUMENT_SCHEMA,
        )
    )
    assert regional_model.languages["germanic"].names == ("DE", "en-GB")
    assert identify(spark, regional_model, [generate_text(30, "new", "es")])[0][:2] == (
        "xx_south",
        "xx",
    )


def test_identifies_held_out_texts_with_lower_confidence_for_short_texts(spark, model):
    langs = list(SYLLABLES) * 20
    long_predictions, short_predictions = (
        identify(
            spark,
            model,
            [
                generate_text(num_words, f"new{index}", lang).upper()
                for index, lang in enumerate(langs)
            ],
        )
        for num_words in (30, 1)
    )
    assert [prediction.language for prediction in long_predictions] == langs
    assert all(0.75 < prediction.score <= 1 for prediction in long_predictions)
    assert np.mean([prediction.score for prediction in short_predictions]) < np.mean(
        [prediction.score for prediction in long_predictions]
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_spanish = generate_text(500, 1, "en") + " " + generate_text(200_000, 2, "es")
    predictions = identify(
        spark, model, [None, "", " 42 ?! ", "́", "中", mostly_spanish]
    )
    assert [tuple(prediction) for prediction in predictions[:4]] == [
        ("und", None, 0.0)
    ] * 4
    assert predictions[4].language in SYLLABLES and predictions[5].language == "es"


def test_filter_keeps_valid_rows_unchanged(spark, model):
    documents_df = add_conflicting_columns(
        create_df(
            spark,
            LABELLED_ROWS[:10] + LABELLED_ROWS[:1] + EDGE_CASE_ROWS[:2],
            DOCUMENT_SCHEMA,
        )
    )
    filtered_df = filter_by_language_score(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row[:4] for row in filtered_df.collect()) == sorted(
        LABELLED_ROWS[:10] + LABELLED_ROWS[:1]
    )
    assert filter_by_language_score(documents_df, model, min_score=1.1).isEmpty()


def test_handles_empty_and_single_language_training_data(spark):
    empty_model, english_model = (
        fit_language_model(create_df(spark, rows, DOCUMENT_SCHEMA))
        for rows in ([], LABELLED_ROWS[:1])
    )
    assert [
        identify(spark, fitted_model, ["text"])[0].language
        for fitted_model in (empty_model, english_model)
    ] == ["und", "en"]
    assert (
        filter_by_language_score(
            create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA), empty_model
        ).count()
        == 2
    )
    assert identify(spark, english_model, []) == []


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    vectorizer = NgramVectorizer()
    text = generate_text(50, 0, "fr")
    expected = vectorizer(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert all(map(np.array_equal, expected, vectorizer(text))) and np.linalg.norm(
        expected[1]
    ) == pytest.approx(1)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled_df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 10 THEN 'rare' WHEN id < 4000 THEN 'usual' END AS label"
    )
    first, second = (
        balanced_sample(df, 200, 0, F.col("id")).collect()
        for df in (labelled_df, labelled_df.repartition(3))
    )
    labels = [row.label for row in first]
    assert (
        first == second
        and labels.count("rare") == 10
        and 60 < labels.count("usual") < 140
        and None not in labels
    )


def test_svm_finds_maximum_margin():
    points = np.array([[2.0, 0], [3, 3], [-2, 0], [-4, 1]])
    weights = fit_svm(
        [(slice(None), point) for point in points], [1, 1, -1, -1], width=2, cost=100
    )
    assert weights == pytest.approx([0.5, 0], abs=0.03)


def test_predictions_match_one_vs_one_voting_on_dense_vectors(spark, model):
    def predict_by_vote(
        classifier: OneVsOneClassifier, dense_vector: np.ndarray
    ) -> str:
        pairwise_margins = zip(
            combinations(classifier.names, 2), classifier.machines @ dense_vector
        )
        votes = Counter(pair[int(margin < 0)] for pair, margin in pairwise_margins)
        return max(classifier.names, key=votes.__getitem__)

    texts = [
        f"{generate_text(3, seed, lang)} {generate_text(1, seed, 'fr')}"
        for seed in range(9)
        for lang in SYLLABLES
    ]
    expected = []
    for indices, values in map(NgramVectorizer(), texts):
        dense_vector = np.bincount(indices, values, model.families.machines.shape[1])
        family = predict_by_vote(model.families, dense_vector)
        expected.append(
            (predict_by_vote(model.languages[family], dense_vector), family)
        )
    assert [prediction[:2] for prediction in identify(spark, model, texts)] == expected


def test_tie_resolves_to_first_class(model):
    zero_weight_classifier = OneVsOneClassifier(
        model.families.names, np.zeros_like(model.families.machines)
    )
    assert zero_weight_classifier.winner(NgramVectorizer()("any text")) == (
        "germanic",
        pytest.approx(1 / 3),
    )


def test_sample_is_truncated_at_max_bytes(spark):
    labelled_df = spark.range(100).selectExpr("id", "id % 2 AS label")
    full_sample = balanced_sample(labelled_df, 60, 0, F.col("id")).collect()
    assert (
        balanced_sample(
            labelled_df, 60, 0, F.col("id"), size=F.lit(10), max_bytes=259
        ).collect()
        == full_sample[:25]
    )
