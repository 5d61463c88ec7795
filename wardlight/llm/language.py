"""Two-stage language identification: predict the language family, then the language within that family.

Both stages are one-vs-one ensembles of linear SVMs over hashed character n-grams. Each second-stage SVM is trained
on only two related languages, so its weights focus on the features that distinguish them. Adding a language costs
one SVM per language in the same family, rather than one per known language.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_texts
from wardlight.llm.sampling import balanced_sample
from wardlight.llm.svm import Vector, fit_slope, fit_svm, sigmoid

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_LONGEST_NGRAM = 4
_WIDTH = 1 << 16
_MIXER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_CHARACTERS_AT_ONCE = 1 << 20
_EXCERPT_WORDS = 8
_CALIBRATE_EVERY = 5


class NgramVectorizer:
    """Converts text to an L2-normalized sparse vector of the square roots of its hashed character n-gram counts."""

    def __init__(self):
        self._is_letter = np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )
        self._in_word = self._is_letter.copy()
        self._in_word[
            [
                code_point
                for code_point in range(0x10000)
                if unicodedata.category(chr(code_point))[0] == "M"
            ]
        ] = True

    def __call__(self, text: str) -> Vector | None:
        """Return the feature vector, or None if the text has no letters.

        The text is lowercased, and each run of non-word characters is collapsed to a single space.
        """
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        if not self._is_letter[code_points].any():
            return None
        in_word = self._in_word[code_points]
        code_points = np.where(in_word, code_points, _SPACE)[
            in_word | np.concatenate(([True], in_word[:-1]))
        ]
        if len(code_points) <= _CHARACTERS_AT_ONCE:
            indices, counts = np.unique(
                self._hashes(code_points, 0), return_counts=True
            )
        else:
            chunk_starts = range(0, len(code_points), _CHARACTERS_AT_ONCE)
            counts = sum(
                np.bincount(self._hashes(code_points, start), minlength=_WIDTH)
                for start in chunk_starts
            )
            indices = np.flatnonzero(counts)
            counts = counts[counts > 0]
        return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)

    @staticmethod
    def _hashes(code_points: np.ndarray, start: int) -> np.ndarray:
        state = np.zeros(min(len(code_points) - start, _CHARACTERS_AT_ONCE), np.uint32)
        hashes = []
        for offset in range(_LONGEST_NGRAM):
            next_chars = code_points[start + offset : start + offset + len(state)]
            state = (state[: len(next_chars)] ^ next_chars) * _MIXER
            hashes.append(state >> 16)
        return np.concatenate(hashes)


@dataclass(frozen=True, eq=False)
class OneVsOneClassifier:
    """One SVM per pair of classes in `names`, calibrated so that its margin is the log-odds of the first class."""

    names: tuple[str, ...]
    machines: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[Vector]], cost: float
    ) -> OneVsOneClassifier:
        names = tuple(sorted(examples))
        weights = [
            _fit_pairwise_svm(examples[first], examples[second], cost)
            for first, second in combinations(names, 2)
        ]
        return cls(names, np.array(weights, np.float32).reshape(-1, _WIDTH))

    def winner(self, vector: Vector) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its probability, estimated by pairwise coupling.

        Tied votes are resolved in favor of the higher probability.
        """
        indices, values = vector
        pairwise_probs = sigmoid(
            (self.machines.take(indices, axis=1) @ values).astype(float)
        ).tolist()
        votes = [0] * len(self.names)
        odds_against = [0.0] * len(self.names)
        for (first, second), prob in zip(
            combinations(range(len(self.names)), 2), pairwise_probs, strict=True
        ):
            votes[first if prob >= 0.5 else second] += 1
            odds_against[first] += (1 - prob) / prob
            odds_against[second] += prob / (1 - prob)
        best = max(
            range(len(self.names)),
            key=lambda index: (votes[index], -odds_against[index]),
        )
        return self.names[best], 1 / (1 + odds_against[best])


def _fit_pairwise_svm(
    first: Sequence[Vector], second: Sequence[Vector], cost: float
) -> np.ndarray:
    """Fit an SVM on all examples and scale its weights by a calibration slope.

    The slope is estimated from the holdout margins of a separate SVM trained without the holdout examples.
    """
    vectors = [*first, *second]
    labels = np.repeat([1, -1], [len(first), len(second)])
    is_holdout = np.arange(len(vectors)) % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    weights = fit_svm(
        [vectors[i] for i in np.flatnonzero(~is_holdout)],
        labels[~is_holdout].tolist(),
        _WIDTH,
        cost,
    )
    margins = np.array(
        [weights[vectors[i][0]] @ vectors[i][1] for i in np.flatnonzero(is_holdout)]
    )
    return fit_slope(margins, labels[is_holdout]) * fit_svm(
        vectors, labels.tolist(), _WIDTH, cost
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, text: Column) -> Column:
        """Classify each full text and return a struct of `language`, `family` and `score`.

        `score` is the product of the family and language probabilities. Null texts and texts with no letters get
        `und`, a null family and a score of 0, as do all texts if the model is empty. Exact ties are broken
        alphabetically.
        """
        family_classifier = self.families
        language_classifiers = self.languages

        def predict(vector: Vector | None) -> tuple[str, str | None, float]:
            if vector is None or not language_classifiers:
                return UNDETERMINED, None, 0.0
            family, family_prob = family_classifier.winner(vector)
            language, language_prob = language_classifiers[family].winner(vector)
            return language, family, family_prob * language_prob

        def make_batch_predictor() -> Callable:
            vectorizer = NgramVectorizer()
            return lambda texts: [predict(vectorizer(text)) for text in texts]

        return map_texts(
            text,
            make_batch_predictor,
            "struct<language: string, family: string, score: double>",
        )


def _make_example_extractor() -> Callable:
    vectorizer = NgramVectorizer()

    def extract_examples(text: str) -> list[tuple[bytes, bytes]]:
        """Vectorize the full text and a short excerpt from its middle, so that training also covers short texts."""
        words = text.split()
        excerpt = " ".join(words[len(words) // 2 :][: 1 + len(text) % _EXCERPT_WORDS])
        vectors = filter(None, map(vectorizer, (text, excerpt)))
        return [
            (indices.astype(np.uint16).tobytes(), values.astype(np.float16).tobytes())
            for indices, values in vectors
        ]

    return lambda texts: map(extract_examples, texts)


def fit_language_model(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_documents: int = 4000,
    max_bytes: int = 64 << 20,
    cost: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most `max_documents` texts, sampled evenly across languages by a hash of their id.

    Texts of any length are vectorized on the executors; at most `max_bytes` of vectors are collected to the driver.
    A tag such as `pt-BR` is a separate language in the family of its primary subtag, matched case-insensitively.
    Rows with a null language or no letters are ignored, and duplicate rows count once for each time they are sampled.
    Other columns are ignored, and an empty DataFrame produces an empty model.
    """
    labeled_df = documents.select(
        F.col(id_column).alias("id"),
        F.col(language_column).alias("label"),
        F.col(text_column).alias("text"),
    )
    vectors = map_texts(
        F.col("text"),
        _make_example_extractor,
        "array<struct<positions: binary, values: binary>>",
    )
    size_bytes = F.expr(
        "aggregate(example, 0L, (total, part) -> total + length(part.positions) + length(part.values))"
    )
    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    examples: dict[str, dict[str, list[Vector]]] = {}
    for language, encoded_vectors in balanced_sample(
        labeled_df, max_documents, seed, vectors, size_bytes, max_bytes
    ).collect():
        primary_subtag = re.split("[-_]", language)[0].lower()
        family = language_to_family.get(language) or language_to_family.get(
            primary_subtag, primary_subtag
        )
        for indices, values in encoded_vectors:
            family_examples = examples.setdefault(family, {})
            vector = np.frombuffer(indices, np.uint16), np.frombuffer(
                values, np.float16
            )
            family_examples.setdefault(language, []).append(vector)

    pooled_examples = {
        family: [row for rows in members.values() for row in rows]
        for family, members in examples.items()
    }
    language_classifiers = {
        family: OneVsOneClassifier.fit(members, cost)
        for family, members in examples.items()
    }
    return LanguageModel(
        OneVsOneClassifier.fit(pooled_examples, cost), language_classifiers
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose text contains a letter and has a language score of at least `min_score`.

    An empty model cannot score texts, so in that case only rows with no letters are dropped.
    """
    text = F.col(text_column)
    with_letters_df = documents.filter(text.rlike(r"\p{L}"))
    return (
        with_letters_df.filter(model.identify(text)["score"] >= min_score)
        if model.languages
        else with_letters_df
    )
