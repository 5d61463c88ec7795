"""Tests for k-means with Ptolemaic pivot pruning against a brute-force reference implementation."""

import hashlib
import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import add_conflicting_columns, create_df
from wardlight.llm.clustering import (
    KMeansSettings,
    Pivots,
    cluster_vectors,
    find_nearest_centroids,
)

SCHEMA = "vec_id long, embedding array<double>"


def squared_distance(left, right) -> int:
    return sum((int(a) - int(b)) ** 2 for a, b in zip(left, right))


def nearest(vector, centroids) -> tuple[int, int]:
    return min(
        (squared_distance(vector, centroid), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_k_means(rows, settings: KMeansSettings):
    points = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    candidates = [
        (
            vec_id is None,
            hashlib.sha256(f"{settings.seed}:{vec_id}".encode()).digest(),
            vector,
        )
        for vec_id, vector in points
    ]
    centroids = [vector for *_, vector in sorted(candidates)[: settings.clusters]]
    for _ in range(settings.rounds):
        labels = [nearest(vector, centroids)[0] for _, vector in points]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(coordinates) // len(members) for coordinates in zip(*members)
            ]
    return centroids, [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in points
    ]


@given(
    st.data(),
    st.integers(1, 3),
    st.sampled_from([(3, 0), (10**6, 0), (4, 2**55), (2**62, 0)]),
)
def test_lower_bounds_never_exceed_distance_and_preserve_ties(
    data, dimensions, value_range
):
    """Collinear or concyclic points make the inequality tight, and distant pivots cause numerical cancellation."""
    max_abs, offset = value_range
    points = st.lists(
        st.lists(
            st.integers(-max_abs, max_abs), min_size=dimensions, max_size=dimensions
        ),
        min_size=1,
        max_size=6,
    )
    vectors, centroids = (np.array(data.draw(points)) + offset for _ in range(2))
    pivots = Pivots.among(np.array(data.draw(points)), 4)
    bounds = pivots.lower_bounds(pivots.distances(vectors), pivots.distances(centroids))
    assert all(
        Fraction(bound) ** 2 <= squared_distance(vectors[i], centroids[j])
        for (i, j), bound in np.ndenumerate(bounds)
    )
    actual = find_nearest_centroids(vectors, centroids, bounds)
    assert list(zip(*actual[:2])) == [nearest(vector, centroids) for vector in vectors]


def test_pruning_matches_reference_with_fewer_distance_computations(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 16))[rng.integers(12, size=900)]
        + rng.normal(size=(900, 16)) / 8
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    settings = KMeansSettings(clusters=24, dimensions=16, rounds=3, seed=5)
    centroids, members = reference_k_means(rows, settings)
    clustering = cluster_vectors(
        create_df(spark, rows, SCHEMA).repartition(7), settings
    )
    assert_same_rows(clustering.members.drop("n_measured"), members)
    assert clustering.members.selectExpr("avg(n_measured)").first()[0] < 24 / 4

    cluster_distances = [
        [distance for _, label, distance in members if label == cluster_id]
        for cluster_id in range(24)
    ]
    summary = [
        (
            cluster_id,
            centroids[cluster_id],
            len(distances),
            sum(distances),
            sum(map(sum, cluster_distances)),
        )
        for cluster_id, distances in enumerate(cluster_distances)
    ]
    assert [] in cluster_distances
    assert_same_rows(clustering.clusters(), summary)
    assert_same_rows(
        clustering.predict(create_df(spark, rows[:50], SCHEMA)).drop("n_measured"),
        members[:50],
    )
    unpruned_df = cluster_vectors(
        create_df(spark, rows, SCHEMA), replace(settings, pivots=0)
    ).members
    assert_same_rows(unpruned_df, [(*member, 24) for member in members])


@pytest.mark.parametrize("clusters", [2, 9])
def test_handles_edge_case_rows_and_fewer_vectors_than_clusters(spark, clusters):
    valid_rows = [
        (1, [-0.001, 0.0]),
        (2, [-1.0, 0.5]),
        (2, [-1.0, 0.5]),
        (3, [0.0, 0.0]),
        (-4, [3.0, 1.0]),
    ]
    valid_rows.append((None, [2.0, 2.0]))
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [1.0],
                [1.0] * 3,
                [1.0, None],
                [math.nan, 0.0],
                [0.0, -math.inf],
            ],
            10,
        )
    )
    settings = KMeansSettings(clusters, dimensions=2)
    members_df = cluster_vectors(
        add_conflicting_columns(create_df(spark, valid_rows + invalid_rows, SCHEMA)),
        settings,
    ).members
    assert_same_rows(
        members_df.drop("n_measured"), reference_k_means(valid_rows, settings)[1]
    )


def test_large_components_are_compared_exactly_and_overflow_returns_null(spark):
    rows = list(
        enumerate(
            [
                [1e16, 0.0],
                [1e16, 1.0],
                [1e16, 3.0],
                [1e16, 9.0],
                [-1e16, 0.0],
                [0.0, 1.0],
                [5.0, 1e15],
            ]
        )
    )
    settings = KMeansSettings(clusters=3, dimensions=2)
    clustering = cluster_vectors(create_df(spark, rows, SCHEMA).coalesce(1), settings)
    expected = [
        (vec_id, label, distance if distance < 2**63 else None)
        for vec_id, label, distance in reference_k_means(rows, settings)[1]
    ]
    assert_same_rows(clustering.members.drop("n_measured"), expected)
    assert {row.inertia for row in clustering.clusters().collect()} == {None}
    saturated = cluster_vectors(
        create_df(spark, [(1, [1e308, -1e30])], SCHEMA), settings
    )
    assert saturated.clusters().collect() == [(0, [2**62, -(2**62)], 1, 0, 0)]


def test_refit_warm_starts_from_previous_centroids(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(200, 3)).tolist()))
    vectors_df = create_df(spark, rows, SCHEMA)
    settings = KMeansSettings(clusters=6, dimensions=3, rounds=1)
    first_fit = cluster_vectors(vectors_df.limit(0), settings).refit(vectors_df)
    second_fit, (centroids, members) = first_fit.refit(
        add_conflicting_columns(vectors_df)
    ), reference_k_means(rows, replace(settings, rounds=2))
    assert (
        first_fit.centroids.centres.tolist()
        == reference_k_means(rows, settings)[0]
        != centroids
    )
    assert_same_rows(second_fit.members.drop("n_measured"), members)
    empty_fit = second_fit.refit(vectors_df.limit(0))
    assert (
        empty_fit.centroids.centres.tolist() == centroids
        and empty_fit.members.isEmpty()
    )


def test_empty_input_produces_no_clusters(spark):
    clustering = cluster_vectors(
        create_df(spark, [], SCHEMA), KMeansSettings(clusters=3, dimensions=2)
    )
    assert clustering.members.isEmpty() and clustering.clusters().isEmpty()
    assert clustering.predict(create_df(spark, [(1, [1.0, 2.0])], SCHEMA)).isEmpty()
