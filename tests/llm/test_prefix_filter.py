"""Tests for the prefix filter, checked against all-pairs comparison of weighted sets."""

import random
from itertools import combinations, count, islice

import pytest

from tests.llm.corpora import create_df
from wardlight.llm.prefix_filter import ENTRIES_SCHEMA, partition_sets

THRESHOLD = 0.8 - 1e-9


def weight(key: int) -> float:
    return 0.25 + key % 4 if key < 0 else 1.0


def generate_sets_by_kind() -> dict[str, dict[int, set[int]]]:
    rng = random.Random(0)
    ids = count()
    unused_keys = count(1000)
    original, passage = range(100), range(100, 170)

    def replace_random_keys(num_keys: int) -> set[int]:
        return {
            *rng.sample(original, len(original) - num_keys),
            *islice(unused_keys, num_keys),
        }

    sets_by_kind = {
        "close edits": [replace_random_keys(1 + i % 11) for i in range(150)],
        "original": [set(original)],
        "distant edits": [replace_random_keys(12 + i % 20) for i in range(150)],
        "sharing a passage": [
            {*passage, *islice(unused_keys, 10 + i % 30)} for i in range(150)
        ],
        "at the threshold": [set(range(200, 210)), set(range(200, 208))],
        "dense": [
            set(rng.sample(range(-12, 0), rng.randint(1, 9))) for _ in range(120)
        ],
    }
    return {
        kind: {next(ids): keys for keys in sets} for kind, sets in sets_by_kind.items()
    }


SETS_BY_KIND = generate_sets_by_kind()
SETS = {set_id: keys for sets in SETS_BY_KIND.values() for set_id, keys in sets.items()}
TOTAL_WEIGHTS = {set_id: sum(map(weight, keys)) for set_id, keys in SETS.items()}


@pytest.fixture(scope="module")
def parts(spark):
    rows = [
        (set_id, key, weight(key), TOTAL_WEIGHTS[set_id])
        for set_id, keys in SETS.items()
        for key in keys
    ]
    return {
        row.id: row
        for row in partition_sets(
            create_df(spark, rows, ENTRIES_SCHEMA), THRESHOLD
        ).collect()
    }


def test_similar_pairs_share_a_partition(parts):
    def is_similar(left_id: int, right_id: int) -> bool:
        overlap = sum(map(weight, SETS[left_id] & SETS[right_id]))
        return overlap >= THRESHOLD * (
            TOTAL_WEIGHTS[left_id] + TOTAL_WEIGHTS[right_id] - overlap
        )

    similar_pairs = [pair for pair in combinations(SETS, 2) if is_similar(*pair)]
    assert tuple(SETS_BY_KIND["at the threshold"]) in similar_pairs and any(
        left_id in SETS_BY_KIND["dense"] for left_id, _ in similar_pairs
    )
    assert all(
        parts[left_id].part == parts[right_id].part
        for left_id, right_id in similar_pairs
    )


def test_prunes_overlapping_sets_below_threshold(parts):
    assert parts.keys().isdisjoint(
        SETS_BY_KIND["distant edits"] | SETS_BY_KIND["sharing a passage"]
    )


def test_original_has_highest_centrality_among_near_duplicates(parts):
    near_duplicates = SETS_BY_KIND["close edits"] | SETS_BY_KIND["original"]
    assert (
        max(near_duplicates, key=lambda set_id: parts[set_id].centrality)
        in SETS_BY_KIND["original"]
    )
