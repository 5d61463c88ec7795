"""Toxicity classification using an SVM with a subsequence string kernel and Nyström landmarks.

A single insult makes a sentence toxic, regardless of the surrounding text. Each sentence is therefore modelled as a
bag of short spans and scored by its highest-margin span. The SVM is trained on these bags with multiple-instance
learning (MI-SVM; Andrews et al., 2002): it fits the top span of each toxic sentence against the top spans of the
clean sentences, then reselects those spans and repeats. The kernel tolerates inserted or missing letters. A text's
score is a logistic function of its top few margins, regardless of their position in the text.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.batches import decode_utf8, map_texts
from wardlight.llm.sampling import balanced_sample
from wardlight.llm.string_kernel import KernelExpansion, Nystroem, SubsequenceKernel
from wardlight.llm.svm import fit_logistic, fit_svm, sigmoid
from wardlight.sources.scratch import stored

_SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s+(?=\S\S\S)|\n")
# Treat three or more consecutive single letters as a spelled-out word.
_SPELLED_OUT = re.compile(r" \w(?:[.\-*_]? \w){2,}(?!\w)")
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
# Digits and symbols used as letter substitutes within a word.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_MASK_CHAR = "*"
_SPAN_LENGTH = 16
_PREFIX_LENGTHS = (4, 5, 6, 7)
_TOP_MARGINS_PER_TEXT = 3
_NEAR_DUPLICATE_THRESHOLD = 0.6
_TOKEN_CACHE_SIZE = 600_000
# L2 penalties for the weights of the top three margins and the intercept. The highest margin dominates the
# score unless the labels show that a single match is often a false positive.
_RIDGE_PENALTIES = (0.05, 2.0, 2.0, 0.05)


def tokens_of(text: str) -> list[str]:
    """Return the lowercase tokens of a text, plus any words spelled out letter by letter."""
    words = text.lower().split()
    return words + [
        spelled.replace(" ", "")
        for spelled in _SPELLED_OUT.findall(" " + " ".join(words))
    ]


def extract_spans(token: str) -> list[str]:
    """Return a token's letter runs and their concatenation, splitting long ones into overlapping windows."""
    token = unicodedata.normalize("NFKC", token).strip(string.punctuation)
    if token.isalpha() and len(token) <= _SPAN_LENGTH:
        return [token]
    runs = _LETTERS.findall(token)
    stride = _SPAN_LENGTH // 2
    words = dict.fromkeys(
        [*runs, "".join(_LETTERS.findall(token.translate(_LEETSPEAK_TABLE)))]
        if runs
        else []
    )
    return [
        word[start : start + _SPAN_LENGTH]
        for word in words
        for start in range(0, max(len(word) - stride, 1), stride)
    ]


@dataclass(frozen=True)
class ToxicitySettings:
    """Kernel and SVM hyperparameters, and size limits for the training data."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    cost: float = 10.0
    rounds: int = 3
    spans_per_round: int = 1200
    max_documents: int = 3000
    max_bytes: int = 6_000_000
    seed: int = 0


@dataclass(frozen=True)
class LabelledSentences:
    """Labelled sentences as lists of spans, with the candidate toxic spans in `suspects`."""

    toxic: Sequence[list[str]]
    clean: Sequence[list[str]]
    suspects: frozenset[str]

    @classmethod
    def of(cls, texts: Iterable[tuple[bool, str]]) -> LabelledSentences:
        """Propagate text-level labels to sentences.

        All sentences of a clean text are clean. In a toxic text, sentences with a candidate span are toxic and the
        rest are unlabelled. A single-sentence text keeps its label if it has a span found in no clean text.
        Near-duplicates are merged and counted as one text; otherwise all their words would become candidates.
        """
        spans_by_token, parsed = {}, []
        for is_toxic, text in texts:
            tokenised = [
                set(tokens_of(sentence)) for sentence in _SENTENCE_END.split(text)
            ]
            spans_by_token.update(
                (token, extract_spans(token))
                for token in set().union(*tokenised).difference(spans_by_token)
            )
            sentences = [
                sorted({span for token in tokens for span in spans_by_token[token]})
                for tokens in tokenised
            ]
            parsed.append(
                (
                    is_toxic,
                    set(chain.from_iterable(sentences)),
                    list(filter(None, sentences)),
                )
            )

        doc_freq = Counter(span for _, spans, _ in parsed for span in spans)
        idf = {span: math.log(len(parsed) / count) for span, count in doc_freq.items()}
        toxic, clean = (
            _group_near_duplicates(
                [text for label, *text in parsed if label == target], idf
            )
            for target in (True, False)
        )
        toxic_counts, clean_counts = (
            Counter(span for spans, _ in groups for span in spans)
            for groups in (toxic, clean)
        )
        candidates = _find_candidate_toxic_spans(
            [spans for spans, _ in toxic], toxic_counts, clean_counts
        )
        for spans, sentences in toxic:
            if len(sentences) == 1 and candidates.isdisjoint(spans):
                toxic_only = [span for span in spans if span not in clean_counts]
                candidates.update(
                    sorted(
                        toxic_only, key=lambda span: (toxic_counts[span], len(span))
                    )[-1:]
                )
        toxic_sentences = [
            sentence
            for _, sentences in toxic
            for sentence in sentences
            if not candidates.isdisjoint(sentence)
        ]
        return cls(
            toxic_sentences,
            [sentence for _, sentences in clean for sentence in sentences],
            frozenset(candidates),
        )


def _group_near_duplicates(
    texts: Sequence[Sequence], idf: dict[str, float]
) -> list[tuple[list[str], list[list[str]]]]:
    """Group near-duplicate texts and return each group's spans and distinct sentences. No sentence is dropped.

    A text joins the first group whose representative it matches by IDF-weighted Jaccard similarity, so shared
    boilerplate does not create duplicates. Prefix filtering limits the comparisons: a matching representative must
    have one of the text's rarest spans among its own rarest spans.
    """

    def sum_idf(spans: Iterable[str]) -> float:
        return math.fsum(map(idf.__getitem__, spans))

    representatives = []
    groups = []
    inverted_index = defaultdict(list)
    for text_spans, sentences in texts:
        text_weight, sorted_spans = sum_idf(text_spans), sorted(
            sorted(text_spans), key=idf.__getitem__, reverse=True
        )
        cumulative_idf = np.cumsum([idf[span] for span in sorted_spans])
        rarest_spans = sorted_spans[
            : np.searchsorted(
                cumulative_idf, (1 - _NEAR_DUPLICATE_THRESHOLD) * text_weight, "right"
            )
            + 1
        ]
        for group_id in sorted(
            {
                candidate_id
                for span in rarest_spans
                for candidate_id in inverted_index.get(span, ())
            }
        ):
            other_spans, other_weight = representatives[group_id]
            if min(text_weight, other_weight) >= _NEAR_DUPLICATE_THRESHOLD * max(
                text_weight, other_weight
            ):
                shared_weight = sum_idf(text_spans & other_spans)
                if shared_weight >= _NEAR_DUPLICATE_THRESHOLD * (
                    text_weight + other_weight - shared_weight
                ):
                    break
        else:
            group_id = len(groups)
            representatives.append((text_spans, text_weight))
            groups.append({})
            for span in rarest_spans:
                inverted_index[span].append(group_id)
        groups[group_id].update((tuple(sentence), sentence) for sentence in sentences)
    return [
        (sorted(set(chain.from_iterable(group))), list(group.values()))
        for group in groups
    ]


def _span_prefixes(span: str) -> set[str]:
    """Return the full span and its prefixes, which are shared by inflected forms of a word."""
    return {
        f"{span} ",
        *(span[:length] for length in _PREFIX_LENGTHS if length < len(span)),
    }


def _find_candidate_toxic_spans(
    toxic_texts: Sequence[Sequence[str]], toxic_counts: Counter, clean_counts: Counter
) -> set[str]:
    """Return spans with a prefix significantly overrepresented in toxic texts, correcting for multiple testing."""
    base_rate = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )

    def log_likelihood_ratio(toxic_count: int, clean_count: int) -> float:
        """Return the log-likelihood ratio for being ten times rarer in clean text than expected by chance."""
        return toxic_count * math.log(
            (1 - (1 - base_rate) / 10) / base_rate
        ) - clean_count * math.log(10)

    prefixes = {span: _span_prefixes(span) for span in toxic_counts}
    toxic_hits, clean_hits = Counter(), Counter()
    for spans in toxic_texts:
        prefix_counts = Counter(chain.from_iterable(map(prefixes.__getitem__, spans)))
        toxic_hits.update(
            {
                prefix: min(count, _TOP_MARGINS_PER_TEXT)
                for prefix, count in prefix_counts.items()
            }
        )
    for span, count in clean_counts.items():
        clean_hits.update(dict.fromkeys(_span_prefixes(span), count))
    threshold = math.log(sum(count > 1 for count in toxic_hits.values()) + 1)
    significant = {
        prefix
        for prefix in toxic_hits
        if log_likelihood_ratio(toxic_hits[prefix], clean_hits[prefix]) > threshold
    }
    return {
        span
        for span in prefixes
        if prefixes[span] & significant
        and log_likelihood_ratio(toxic_counts[span], clean_counts[span]) > 0
    }


def _fit_kernel_svm(
    positives: list[str], negatives: list[str], settings: ToxicitySettings
) -> KernelExpansion:
    """Fit a kernel SVM on spans. Both lists must be ordered by importance, as their first spans become the landmarks.

    Positive landmarks are augmented with an inserted character to make the classifier robust to insertions.
    """
    landmarks = positives[: settings.landmarks // 2]
    feature_map = Nystroem(
        settings.kernel, landmarks + negatives[: settings.landmarks - len(landmarks)]
    )
    insertions = dict.fromkeys(
        (span, round(len(span) * quarter / 4))
        for span in landmarks
        for quarter in (1, 2, 3)
    )
    positives = positives + [
        span[:position] + _MASK_CHAR + span[position:] for span, position in insertions
    ]
    # The last column is the intercept. The last row is a synthetic negative with zero similarity to every landmark.
    features = np.pad(feature_map.embed(positives + negatives), (0, 1))
    features[:, -1] = 1
    labels = [1] * len(positives) + [-1] * (len(negatives) + 1)
    weights = fit_svm(
        [(slice(None), row) for row in features],
        labels,
        features.shape[1],
        settings.cost,
    )
    return feature_map.expansion(weights[:-1], weights[-1])


def fit_span_classifier(
    sentences: LabelledSentences, settings: ToxicitySettings
) -> KernelExpansion:
    """Train the span-level SVM and return its decision function.

    The first round fits the candidate toxic spans against the most frequent spans of clean sentences. A non-candidate
    span that occurs in a clean sentence is never selected as a positive, however closely it resembles an insult.
    """
    clean_counts = Counter(
        span
        for spans in sentences.clean
        for span in spans
        if span not in sentences.suspects
    )
    clean_spans = [span for span, _ in clean_counts.most_common()]
    bags = [
        [span for span in spans if span not in clean_counts]
        for spans in sentences.toxic
    ]
    bag_spans = sorted(set(chain.from_iterable(bags)))
    positive_counts = Counter(
        span for bag in bags for span in bag if span in sentences.suspects
    )
    hard_negative_indices, negatives, decision_fn = range(len(clean_spans)), [], None
    for _ in range(settings.rounds):
        if decision_fn:
            margin_by_span = dict(
                zip(bag_spans, decision_fn(bag_spans).tolist(), strict=True)
            )
            positive_counts |= Counter(
                max(bag, key=margin_by_span.__getitem__) for bag in bags
            )
            hard_negative_indices = np.argsort(-decision_fn(clean_spans), kind="stable")
        negatives = list(
            dict.fromkeys(
                [
                    clean_spans[index]
                    for index in hard_negative_indices[: settings.spans_per_round]
                ]
                + negatives
            )
        )
        decision_fn = _fit_kernel_svm(
            [span for span, _ in positive_counts.most_common(settings.spans_per_round)],
            negatives,
            settings,
        )
    return decision_fn


class TopMarginScorer:
    """Computes the top three margins of each text, clipped to [-1, 1]. Kernel evaluations are cached per token.

    Most tokens are non-toxic, so only margins above -1 are stored, keeping the lookup table within the CPU cache.
    """

    def __init__(self, margins: KernelExpansion):
        self._margins = margins
        self._known: set[str] = set()
        self._raised: dict[str, float] = {}

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return one feature row per text: its top margins in descending order, then a 1 for the intercept."""
        if len(self._known) >= _TOKEN_CACHE_SIZE:
            self._known, self._raised = set(), {}
        seen = self._known
        margin_cache = self._raised
        tokenised = list(map(tokens_of, texts))
        new_token_spans = {
            token: extract_spans(token) for token in set().union(*tokenised) - seen
        }
        spans = list(set(chain.from_iterable(new_token_spans.values())) - seen)
        margins = self._margins(spans).clip(-1, 1)
        margin_cache.update(
            (spans[index], margins[index].item())
            for index in np.flatnonzero(margins > -1).tolist()
        )
        flagged_tokens = (
            token
            for token, token_spans in new_token_spans.items()
            if not margin_cache.keys().isdisjoint(token_spans)
        )
        margin_cache.update(
            {
                token: max(
                    margin_cache.get(span, -1.0) for span in new_token_spans[token]
                )
                for token in flagged_tokens
            }
        )
        seen.update(spans, new_token_spans)

        features = np.ones((len(texts), len(_RIDGE_PENALTIES)))
        for row, tokens in zip(features, tokenised, strict=True):
            token_margins = [
                *map(
                    margin_cache.__getitem__, filter(margin_cache.__contains__, tokens)
                ),
                *[-1.0] * len(row),
            ]
            row[:-1] = np.sort(token_margins)[: -len(row) : -1]
        return features


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The span-level SVM decision function and the logistic weights that map a text's top margins to a probability."""

    margins: KernelExpansion | None = None
    weights: np.ndarray | None = None

    def scorer(self) -> Callable[[Sequence[str]], list[float]]:
        if self.margins is None:
            return lambda texts: [0.0] * len(texts)
        margin_scorer = TopMarginScorer(self.margins)
        return lambda texts: sigmoid(
            (margin_scorer(texts) * self.weights).sum(axis=1)
        ).tolist()

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is toxic.

        Null texts and texts without letters get the same score as a fully clean text. Every text scores 0 if the
        training data yielded no toxic sentences.
        """
        return map_texts(text, self.scorer, "double")


def fit_toxicity_from_texts(
    texts: Sequence[tuple[bool, str]], settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the SVM on the sentences of a bounded sample of labelled texts, then logistic regression on the texts."""
    sentences = LabelledSentences.of(texts)
    if not sentences.toxic:
        return ToxicityModel()
    decision_fn = fit_span_classifier(sentences, settings)
    margin_scorer = TopMarginScorer(decision_fn)
    labels = np.array([1 if is_toxic else -1 for is_toxic, _ in texts])
    feature_batches = [
        margin_scorer([text for _, text in texts[start : start + 200]])
        for start in range(0, len(texts), 200)
    ]
    return ToxicityModel(
        decision_fn,
        fit_logistic(np.concatenate(feature_batches), labels, _RIDGE_PENALTIES),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the texts (sentences or whole documents) that `labels` marks by id as toxic (non-zero) or clean.

    Up to `max_documents` labels are sampled by a hash of the id, half of them toxic if enough are available. Their
    texts are taken in hash order up to a total of `max_bytes`. Null labels and labels without an id or a text are
    skipped, and sentences from duplicate texts count once. Other columns are ignored. Empty inputs produce a model
    that scores every text 0.
    """
    labels_df = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("double") != 0).alias("label"),
    )
    sampled_labels_df = balanced_sample(
        labels_df, settings.max_documents, settings.seed, F.col("id")
    ).distinct()
    texts_df = documents.select(
        F.col(id_column).alias("example"),
        F.col(text_column).cast("binary").alias("text"),
    )
    sample_df = stored(
        texts_df.join(F.broadcast(sampled_labels_df), "example").filter(
            F.length("text") <= settings.max_bytes
        )
    )

    sizes_df = sample_df.groupBy("example").agg(F.sum(F.length("text")).alias("size"))
    cumulative_bytes = F.sum("size").over(
        Window.orderBy(F.xxhash64(F.lit(settings.seed + 1), "example"), "example")
    )
    within_budget_df = sizes_df.withColumn("used", cumulative_bytes).filter(
        F.col("used") <= settings.max_bytes
    )
    rows = sorted(
        sample_df.join(F.broadcast(within_budget_df), "example")
        .select("used", "label", "text")
        .collect()
    )
    return fit_toxicity_from_texts(
        [(label, decode_utf8(text)) for _, label, text in rows], settings
    )
