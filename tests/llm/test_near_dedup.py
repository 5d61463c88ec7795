"""Tests for weighted MinHash and near-duplicate grouping, checked against all-pairs comparison."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    add_conflicting_columns,
    reference_connected_components,
    replace_random_words,
    create_df,
    generate_text,
)
from wardlight.llm.linking import Similarity, connected_components, link_similar
from wardlight.llm.near_dedup import NearDedupSettings, near_copies
from wardlight.llm.shingles import ShingleBags, fit_tf_idf
from wardlight.llm.weighted_minhash import (
    WeightedMinHash,
    count_mismatches,
    occurrences,
    build_sketches,
    weighted_jaccard,
)
from wardlight.session import run_concurrently


def corpus() -> list[tuple[int, str | None]]:
    """Return near-duplicates around the threshold, a chain of edits, dissimilar texts sharing a passage, and edge cases."""
    base = generate_text(150, "base")
    passage = generate_text(70, "passage")
    long_text = generate_text(30_000, "long")
    texts = [replace_random_words(base, i % 6, i) for i in range(60)]
    texts += [f"{passage} {generate_text(25, i)}" for i in range(30)]
    chain = [generate_text(200, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 3, f"step{step}"))
    texts += [
        *chain,
        long_text,
        replace_random_words(long_text, 200, "tail"),
        long_text[: len(long_text) // 2] + generate_text(15_000, "other end"),
    ]
    texts += [None, "", " \n", "Two words", "two  WORDS", "two others"]
    texts += ["a b c d e " * repeats for repeats in (40, 36, 9)]
    random.Random(0).shuffle(texts)
    return [(i - 5, text) for i, text in enumerate(texts)]


def brute_force_duplicate_groups(rows, rare_share: float) -> list[tuple]:
    bags = {}
    for doc_id, text in rows:
        tokens = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
    doc_frequency = Counter(shingle for doc_id, _ in rows for shingle in bags[doc_id])
    frequency_floor = rare_share * len(rows)
    idf = {
        shingle: 1 + math.log(len(rows) / max(count, frequency_floor))
        for shingle, count in doc_frequency.items()
    }
    bags.pop(None, None)
    total_weights = {
        doc_id: sum(map(idf.get, bag.elements())) for doc_id, bag in bags.items()
    }

    def is_near_duplicate(left_id: int, right_id: int) -> bool:
        shared = bags[left_id].keys() & bags[right_id].keys()
        overlap = sum(
            idf[shingle] * min(bags[left_id][shingle], bags[right_id][shingle])
            for shingle in shared
        )
        return (
            overlap / (total_weights[left_id] + total_weights[right_id] - overlap)
            >= 0.8 - 1e-9
        )

    roots = reference_connected_components(
        bags, (pair for pair in combinations(bags, 2) if is_near_duplicate(*pair))
    )
    group_sizes = Counter(roots.values())
    return sorted(
        (doc_id, root, group_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    )


ROWS = [*corpus(), *corpus()[:2], (None, "no id")]
CASES = {
    "as in production": (ROWS, NearDedupSettings()),
    "floored, in small blocks, by joins": (
        ROWS,
        NearDedupSettings(rare_share=0.3, block_members=8, max_broadcast=0),
    ),
    "with crowded buckets": (
        ROWS,
        NearDedupSettings(rare_share=0.3, crowded_members=4),
    ),
    "empty": ([], replace(NearDedupSettings(), rare_share=0)),
}


@pytest.fixture(scope="module")
def results(spark):
    def run_case(rows, settings):
        return sorted(
            near_copies(
                add_conflicting_columns(create_df(spark, rows)), settings=settings
            ).collect()
        )

    return dict(
        zip(
            CASES,
            run_concurrently(
                spark, [lambda case=case: run_case(*case) for case in CASES.values()]
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_duplicate_groups_match_brute_force(results, case):
    rows, settings = CASES[case]
    assert results[case] == brute_force_duplicate_groups(rows, settings.rare_share)
    assert not rows or max(row.class_size for row in results[case]) > 15


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAÉé\0\xa0  \n", "w" * 7])).map("".join), min_size=1
    )
)
def test_batched_shingle_overlap_matches_word_ngram_overlap(texts):
    bags = ShingleBags.of([text.encode() for text in texts], 2)
    actual = [
        Counter(dict(zip(bags.shingles[text_slice], bags.counts[text_slice])))
        for text_slice in bags.texts()
    ]
    tokenized = [text.lower().encode().split() for text in texts]
    expected = [
        Counter(list(pairwise(tokens)) or [tuple(tokens)]) for tokens in tokenized
    ]
    assert [(a & b).total() for a in actual for b in actual] == [
        (a & b).total() for a in expected for b in expected
    ]


def test_document_frequencies_above_floor_are_exact(spark):
    texts = [
        f"{generate_text(6, i % 7)} {generate_text(6, i // 25)} {generate_text(6, f'own{i}')}"
        for i in range(240)
    ]
    contents_df = create_df(
        spark,
        [(i, text.encode()) for i, text in enumerate(texts)],
        "id long, content binary",
    )
    doc_frequency = Counter(
        shingle
        for text in texts
        for shingle in ShingleBags.of([text.encode()], 5).shingles
    )
    tf_idf, _ = fit_tf_idf(contents_df, 5, rare_share=0.1)
    expected = {
        shingle: count for shingle, count in doc_frequency.items() if count > 24
    }
    assert dict(zip(tf_idf.common.shingles, tf_idf.common.numbers)) == expected != {}


@pytest.mark.parametrize(
    "choices", [(0, 1, 1, 1), (0, 0.3, 1, 1, 2), (0.5, 1), (1, 7.5)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(choices):
    rng = np.random.default_rng(1)
    minhash = WeightedMinHash(4096, seed=0)
    keys = rng.integers(-(2**63), 2**63, 1200)
    weights = rng.choice(choices, (2, 1200))
    set_indices, key_indices = np.nonzero(weights)
    left, right = signatures = minhash(
        keys[key_indices],
        weights[set_indices, key_indices],
        np.searchsorted(set_indices, range(3)),
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert (
        0.9
        < count_mismatches(build_sketches(signatures), build_sketches(signatures))[0, 1]
        / (left != right).sum()
        <= 1
    )


def test_weighted_jaccard_equals_sum_of_minima_over_sum_of_maxima():
    rng = np.random.default_rng(2)
    keys = rng.integers(-(2**62), 2**62, 3000)
    idf = rng.random(3000)
    counts = rng.integers(0, 4, (5, 3000))
    text_indices, key_indices = np.nonzero(counts)
    texts = occurrences(
        ShingleBags(
            keys[key_indices],
            counts[text_indices, key_indices],
            np.searchsorted(text_indices, range(6)),
        ),
        idf[key_indices],
    )
    expected = np.array(
        [
            [np.minimum(a, b) @ idf / (np.maximum(a, b) @ idf) for b in counts]
            for a in counts
        ]
    )
    assert weighted_jaccard(texts, texts) == pytest.approx(expected)
    assert weighted_jaccard(texts[:2], texts[2:]) == pytest.approx(expected[:2, 2:])


def test_split_group_preserves_connectivity_without_emitting_all_pairs(spark):
    """Use a large cluster of identical values, plus chains in which only consecutive values are similar."""
    values = [0] * 300 + [value for value in range(10, 70) if value % 10]
    rows = [(7, i, 1 / 16, -value, bytes([value])) for i, value in enumerate(values)]
    df = create_df(
        spark, rows, "group long, id long, load double, centrality int, payload binary"
    )
    members_df = df.drop("payload")
    payloads_df = df.select("id", "payload")
    similarity = Similarity(
        lambda payloads: list(b"".join(payloads)),
        lambda *operands: abs(np.subtract.outer(*operands)) <= 1,
    )
    edges = [
        row[:2] for row in link_similar(members_df, payloads_df, similarity).collect()
    ]
    ids = range(len(values))
    expected = [
        (left_id, right_id)
        for left_id, right_id in pairwise(ids)
        if values[right_id] - values[left_id] <= 1
    ]
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, expected
    )
    assert len(edges) < 2 * len(values)


def test_connected_components_handles_long_chains_and_high_degree_node(spark):
    shuffled = random.Random(3).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (2, 1),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_df(spark, edges, "id long, root long"), links_per_task=16
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
