"""Tests for the inverted multi-index, checked against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns, create_df
from wardlight.llm.multi_index import MultiIndex, cells_by_distance

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, queries, k):
    neighbours = []
    for query_id, query in queries:
        products = [
            (vec_id, [a * b for a, b in zip(query, vector)])
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        scores = [(np.cumsum(terms)[-1], vec_id) for vec_id, terms in products]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.fixture(scope="module")
def rows():
    """Return clustered vectors with varying norms, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 9))[rng.integers(12, size=1500)]
    vectors = (centroids + rng.normal(size=(1500, 9)) / 2) * rng.uniform(
        0.5, 2, (1500, 1)
    )
    vectors[::3] = vectors[0] * 2
    return list(enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def index(spark, rows):
    return MultiIndex.build(create_df(spark, rows, SCHEMA), max_training_rows=600)


def test_visits_all_cells_in_order_of_summed_distance():
    first_distances = np.random.default_rng(1).integers(5, size=7)
    second_distances = np.random.default_rng(2).random(4)
    cells = list(cells_by_distance(first_distances, second_distances))
    assert (
        sorted(cells) == list(range(28))
        and (
            np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
        ).all()
    )


def test_exhaustive_search_in_small_blocks_is_exact_and_breaks_ties_by_id(
    spark, rows, index
):
    assert index.sizes.sum() == len(rows)
    neighbours_df = index.search(
        create_df(spark, rows[::20], SCHEMA), k=5, depth=len(rows), block_rows=50
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        rows, rows[::20], 5
    )


def test_calibrated_depth_meets_recall_on_held_out_queries(spark, rows, index):
    depth = index.depth_for_recall(create_df(spark, rows[::10], SCHEMA), k=10)
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(
            create_df(spark, rows[7::20], SCHEMA), 10, depth
        ).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(rows, rows[7::20], 10)
    }
    assert (
        len(actual) == len(expected)
        and len(actual & expected) >= 0.9 * len(expected)
        and depth < len(rows) / 2
    )


def test_shallow_search_reranks_exactly_the_probed_cells(spark, rows, index):
    cell_by_id = dict(index.entries.select("id", "cell").collect())
    expected = []
    for query in rows[1::150]:
        cell_iter, probed_cells = index.codebooks.walk(query[1]), []
        while index.sizes[probed_cells].sum() < 12:
            probed_cells.append(next(cell_iter))
        expected += brute_force_neighbours(
            [row for row in rows if cell_by_id[row[0]] in probed_cells], [query], 10
        )
    assert (
        sorted(
            index.search(
                create_df(spark, rows[1::150], SCHEMA), 10, depth=12, block_rows=3
            ).collect()
        )
        == expected
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0, 2.0]), (2, [-1.0]), (3, [0.5, 0.5])]
    invalid_rows = [
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [math.nan], [-math.inf, 1.0]], 4
        ),
        (None, [1.0]),
    ]
    vectors_df = add_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, SCHEMA)
    )
    index = MultiIndex.build(vectors_df)
    neighbours_df = index.search(vectors_df, 20, index.depth_for_recall(vectors_df, 20))
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(
        valid_rows, valid_rows, 20
    )


def test_duplicate_rows_are_indexed_separately_and_empty_index_returns_no_results(
    spark,
):
    query_df = create_df(spark, [(9, [1.0])], SCHEMA)
    duplicate_index, empty_index = (
        MultiIndex.build(create_df(spark, rows, SCHEMA))
        for rows in ([(1, [2.0])] * 2, [])
    )
    assert sorted(duplicate_index.search(query_df, 3, 10).collect()) == [
        (9, 1, 1, 2.0),
        (9, 2, 1, 2.0),
    ]
    assert empty_index.search(
        query_df, 3, empty_index.depth_for_recall(query_df, 3)
    ).isEmpty()
