"""Detect license texts and notices in documents by aligning them to templates with the patience diff algorithm.

Each document is scanned independently against a fixed set of templates, so no shuffle is needed. SPDX tags are
lists of identifiers rather than free text, so they are parsed directly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_texts
from wardlight.llm.license_templates import TEMPLATES, LicenseTemplate

_WORD = re.compile(r"\w+(?:\.\d+)*")
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "2.0": "2",
    "3.0": "3",
    "v2.0": "v2",
    "v3.0": "v3",
}
_ASCII_ALNUM_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)
_EPSILON = 1e-9
_SPDX_NAME = r"[ \t(]*([A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
_SPDX_TAG = re.compile(rf"SPDX-License-Identifier:{_SPDX_NAME}", re.IGNORECASE)
_SPDX_CONTINUATION = re.compile(
    rf"[ \t)]+(AND|OR|WITH)(?=[ \t(]){_SPDX_NAME}", re.IGNORECASE
)
_SPDX_VERSION_SUFFIX = re.compile(r"(?:-only|-or-later|\+)$")

Pair = tuple[int, int]


class LicenseFinding(NamedTuple):
    """A license match spanning the code point offsets `start <= i < end`.

    `coverage` is the fraction of the template's words that were aligned, and `density` is the fraction of the
    span's words that were aligned.
    """

    license: str
    category: str
    start: int
    end: int
    matched_words: int
    coverage: float
    density: float


_FINDING_SCHEMA = "license string, category string, start int, end int, matched_words int, coverage double, density double"


def _tokenize(text: str) -> list[str]:
    return [
        _SPELLING_VARIANTS.get(word, word)
        for word in map(str.lower, _WORD.findall(text))
    ]


def _ascii_tokens(text: str) -> list[bytes]:
    """Return the runs of ASCII letters and digits, plus an empty token. Much faster than full tokenization."""
    return [*text.lower().encode().translate(_ASCII_ALNUM_TABLE).split(), b""]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second values, using patience sorting.

    `pairs` must be sorted by their first value.
    """
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    chain = chains[-1] if chains else None
    subsequence = []
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {
        words[position]: position
        for position in range(start, end)
        if counts[words[position]] == 1
    }


def patience_align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) positions of aligned words, increasing in both sequences.

    Words that occur exactly once in both sequences are anchors, and their longest increasing subsequence is kept.
    Each gap between anchors is aligned the same way, since a repeated word may be unique within the gap. If a gap
    has no anchors, its common prefix and suffix are still aligned.
    """
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        if text_start == text_end or template_start == template_end:
            continue
        text_unique, template_unique = _unique_word_positions(
            text, text_start, text_end
        ), _unique_word_positions(template, template_start, template_end)
        anchors = longest_increasing_subsequence(
            [
                (i, template_unique[word])
                for word, i in text_unique.items()
                if word in template_unique
            ]
        )
        if not anchors:
            # Try the boundary next to an existing anchor first.
            boundaries = [
                (text_start, template_start),
                (text_end - 1, template_end - 1),
            ][:: 1 if template_start else -1]
            anchors = [(i, j) for i, j in boundaries if text[i] == template[j]][:1]
        if anchors:
            aligned += anchors
            left_bounds, right_bounds = [
                (text_start - 1, template_start - 1),
                *anchors,
            ], [*anchors, (text_end, template_end)]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(left_bounds, right_bounds, strict=True)
            ]
    return sorted(aligned)


class LicenseScanner:
    """Aligns a text against every template that shares enough words with it to reach the minimum coverage."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        min_density: float,
    ):
        self._templates = templates
        self._min_density = min_density
        self._wordings = [_tokenize(template.text) for template in templates]
        self._keys = [
            self._key(words, template)
            for words, template in zip(self._wordings, templates, strict=True)
        ]
        self._needed = np.ceil(
            [max(min_coverage * len(words) - _EPSILON, 1) for words in self._wordings]
        )
        self._spread = Counter(word for words in self._wordings for word in set(words))
        # Prefilter index: a text can contain a word only if it contains the first ASCII token of one of its spellings.
        self._uses = defaultdict(lambda: np.zeros(len(templates), int))
        for template_idx, words in enumerate(self._wordings):
            for word in words:
                variants = (
                    variant
                    for variant, canonical in _SPELLING_VARIANTS.items()
                    if canonical == word
                )
                for token in {
                    _ascii_tokens(spelling)[0] for spelling in (word, *variants)
                }:
                    self._uses[token][template_idx] += 1
        self._vocabulary = set(self._uses)
        self._by_identifier = {
            template.license.lower(): template for template in templates
        }

    @staticmethod
    def _key(words: list[str], template: LicenseTemplate) -> range:
        key_words = _tokenize(template.key)
        for start in range(len(words)):
            if words[start : start + len(key_words)] == key_words:
                return range(start, start + len(key_words))
        raise ValueError(
            f"a template of {template.license} is empty or lacks its key phrase"
        )

    def __call__(self, text: str) -> list[LicenseFinding]:
        """Return the findings in text order. Overlaps are resolved by highest `matched_words * coverage * density`."""
        tokens = set(_ascii_tokens(text))
        max_matched_words = sum(map(self._uses.get, tokens & self._vocabulary))
        candidates = np.flatnonzero(max_matched_words >= self._needed).tolist()
        spdx_findings = list(self._tagged(text)) if b"spdx" in tokens else []
        if not candidates:
            return spdx_findings

        words = _tokenize(text)
        spans = [match.span() for match in _WORD.finditer(text)]
        word_positions = defaultdict(list)
        for position, word in enumerate(words):
            word_positions[word].append(position)
        findings = {*spdx_findings} | {
            self._finding(idx, pairs, spans)
            for idx in candidates
            for pairs in self._matches(idx, words, word_positions)
        }

        selected = []
        is_covered = np.zeros(len(text), bool)
        for finding in sorted(
            findings, key=lambda f: (-f.matched_words * f.coverage * f.density, f)
        ):
            if not is_covered[finding.start : finding.end].any():
                is_covered[finding.start : finding.end] = True
                selected.append(finding)
        return sorted(selected, key=lambda f: f.start)

    def _tagged(self, text: str) -> Iterator[LicenseFinding]:
        """Yield a finding for each license in each SPDX expression, skipping `WITH` exceptions.

        Licenses without a template get the category `unknown`.
        """
        for match in _SPDX_TAG.finditer(text):
            while match:
                if match.lastindex == 1 or match[1].upper() != "WITH":
                    name = match[match.lastindex]
                    template = self._by_identifier.get(
                        _SPDX_VERSION_SUFFIX.sub("", name.lower()),
                        LicenseTemplate(name, "unknown", ""),
                    )
                    yield LicenseFinding(
                        template.license,
                        template.category,
                        *match.span(match.lastindex),
                        1,
                        1.0,
                        1.0,
                    )
                match = _SPDX_CONTINUATION.match(text, match.end())

    def _matches(
        self, template_idx: int, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[list[Pair]]:
        """Yield valid alignments from windows around the template's rarest words, one of which any match must contain.

        Aligning within a window keeps anchor words unique even if the text repeats the same notice many times.
        """
        template = self._wordings[template_idx]
        min_matched_words = int(self._needed[template_idx])
        if any(template[j] not in word_positions for j in self._keys[template_idx]):
            return
        rare_positions = sorted(
            range(len(template)), key=lambda j: self._spread[template[j]]
        )[: len(template) - min_matched_words + 1]
        candidate_starts = sorted(
            {i - j for j in rare_positions for i in word_positions.get(template[j], ())}
        )
        template_counts = Counter(template)
        min_padding = len(template) // 3
        previous_start = None
        for start in candidate_starts:
            if (
                previous_start is not None
                and start - previous_start <= min_padding // 4
            ):
                continue
            previous_start = start
            for padding in (min_padding, len(template)):
                offset = max(start - padding, 0)
                window = words[offset : start + len(template) + padding]
                if (Counter(window) & template_counts).total() >= min_matched_words:
                    pairs = [
                        (offset + i, j) for i, j in patience_align(window, template)
                    ]
                    if self._holds(template_idx, pairs):
                        yield pairs

    def _holds(self, template_idx: int, pairs: list[Pair]) -> bool:
        """Check that an alignment meets the coverage and density thresholds and matches the key phrase contiguously."""
        if len(pairs) < self._needed[template_idx] or len(pairs) < self._min_density * (
            pairs[-1][0] - pairs[0][0] + 1
        ):
            return False
        key_offsets = [i - j for i, j in pairs if j in self._keys[template_idx]]
        return (
            len(key_offsets) == len(self._keys[template_idx])
            and len(set(key_offsets)) <= 1
        )

    def _finding(
        self, template_idx: int, pairs: list[Pair], spans: list[Pair]
    ) -> LicenseFinding:
        template = self._templates[template_idx]
        first = pairs[0][0]
        last = pairs[-1][0]
        coverage = len(pairs) / len(self._wordings[template_idx])
        density = len(pairs) / (last - first + 1)
        start, end = spans[first][0], spans[last][1]
        return LicenseFinding(
            template.license,
            template.category,
            start,
            end,
            len(pairs),
            coverage,
            density,
        )


def license_findings(
    text: Column,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    min_density: float = 0.5,
) -> Column:
    """Return an array of every `LicenseFinding` in the full text, ignoring case, punctuation and line breaks."""

    def make_batch_scanner():
        scanner = LicenseScanner(templates, min_coverage, min_density)
        return lambda texts: map(scanner, texts)

    return map_texts(text, make_batch_scanner, f"array<struct<{_FINDING_SCHEMA}>>")


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return one row of id and `LicenseFinding` fields per license text or notice, including repeated notices.

    A document with no findings, such as one with null or empty text, gets one row with null finding fields. Each row
    is scanned independently, regardless of its id, and is never truncated. Ties between matches are broken by license
    name. Other columns are ignored, and an empty DataFrame produces an empty result.
    """
    findings = license_findings(F.col(text_column), templates, min_coverage)
    return documents.select(id_column, F.inline_outer(findings))
