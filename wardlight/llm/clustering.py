"""Exact k-means on integer vectors, using Ptolemaic pivots to prune most distance computations on clustered data.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

(Hetland et al., 2013). The pivots are fixed, so each vector's pivot distances are computed once and stored with it.
Each iteration derives a lower bound on the distance to every centroid, and evaluates only the centroids whose bound
does not exceed the best distance so far. Bounds are rounded down and distances are exact integers, so the result
matches a brute-force search regardless of partitioning. An iteration shuffles only each task's per-cluster sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.sources.scratch import stored

_MAX_LONG = 2**63 - 1
_MAX_COMPONENT = 2**62
# Thousands of times larger than the floating-point error accumulated when computing a bound.
_FLOAT_TOLERANCE = 2.0**-40
_MAX_CELLS_PER_CHUNK = 1 << 16


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis, using Python integers if int64 could overflow."""
    max_diff = sum(int(np.abs(operand).max(initial=0)) for operand in (left, right))
    diffs = (
        left.astype(object) if max_diff**2 * left.shape[-1] > _MAX_LONG else left
    ) - right
    return (diffs * diffs).sum(axis=-1)


def _to_euclidean(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float))


@dataclass(frozen=True, eq=False)
class Pivots:
    """A small set of distinct, fixed reference points. Each pair of them yields a distance lower bound."""

    points: np.ndarray

    @classmethod
    def among(cls, candidates: np.ndarray, count: int) -> Pivots:
        """Select up to `count` pivots from the candidates by farthest-first traversal."""
        selected = []
        min_distances = np.full(len(candidates), np.inf)
        while len(selected) < count and min_distances.max(initial=0) > 0:
            selected.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances,
                _to_euclidean(squared_distances(candidates, candidates[selected[-1]])),
            )
        return cls(candidates[selected])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance matrix with one row per vector and one column per pivot."""
        return _to_euclidean(squared_distances(vectors[:, None], self.points))

    def lower_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise distance lower bounds between two sets of vectors, given their pivot `distances`."""
        pivot_distances = self.distances(self.points)
        bounds = np.zeros((len(left), len(right)))
        for p, q in zip(*np.triu_indices(len(pivot_distances), 1), strict=True):
            pq = np.outer(left[:, p], right[:, q])
            qp = np.outer(left[:, q], right[:, p])
            np.maximum(
                bounds,
                (np.abs(pq - qp) - _FLOAT_TOLERANCE * (pq + qp))
                / pivot_distances[p, q],
                out=bounds,
            )
        return bounds


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid, the squared distance to it, and the number of centroids evaluated.

    Centroids are evaluated in ascending order of their lower `bounds`. A centroid that could tie is not pruned,
    because ties go to the lowest index.
    """
    order = np.argsort(bounds, axis=1, kind="stable")
    nearest = order[:, 0].copy()
    n_measured = np.ones(len(vectors), np.int32)
    active_rows = np.arange(len(vectors))
    min_squared = squared_distances(vectors, centroids[nearest])
    for candidates in order.T[1:]:
        active_rows = active_rows[
            bounds[active_rows, candidates[active_rows]]
            <= _to_euclidean(min_squared[active_rows]) * (1 + _FLOAT_TOLERANCE)
        ]
        if not len(active_rows):
            break
        candidate = candidates[active_rows]
        best_distance = min_squared[active_rows]
        distance = squared_distances(vectors[active_rows], centroids[candidate])
        is_better = (distance < best_distance) | (distance == best_distance) & (
            candidate < nearest[active_rows]
        )
        nearest[active_rows[is_better]], min_squared[active_rows[is_better]] = (
            candidate[is_better],
            distance[is_better],
        )
        n_measured[active_rows] += 1
    return nearest, min_squared, n_measured


def _list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True, eq=False)
class Centroids:
    """The cluster `centres`, with the row index as cluster id, and the pivots used to bound distances to them."""

    centres: np.ndarray
    pivots: Pivots

    def _portions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _MAX_CELLS_PER_CHUNK // max(self.centres.shape) + 1
        return (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )

    def _searched(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of rows with its vectors and their `find_nearest_centroids` results."""
        centroid_pivot_distances = self.pivots.distances(self.centres)
        for chunk in self._portions(batches):
            vectors = _list_array_to_matrix(chunk["vector"])
            bounds = self.pivots.lower_bounds(
                _list_array_to_matrix(chunk["to_pivots"]), centroid_pivot_distances
            )
            yield chunk, vectors, *find_nearest_centroids(vectors, self.centres, bounds)

    def with_pivot_distances(self, points: DataFrame) -> DataFrame:
        def add_pivot_distances(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in self._portions(batches):
                yield chunk.append_column(
                    "to_pivots",
                    _matrix_to_list_array(
                        self.pivots.distances(_list_array_to_matrix(chunk["vector"]))
                    ),
                )

        return points.mapInArrow(
            add_pivot_distances,
            points.withColumn("to_pivots", F.lit(None).cast("array<double>")).schema,
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Return each point's `id`, `cluster`, squared `distance` and `n_measured`. Requires pivot distances."""
        template_df = points.selectExpr(
            "id",
            "int(NULL) AS cluster",
            "bigint(NULL) AS distance",
            "int(NULL) AS n_measured",
        )
        column_names = template_df.columns

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, _, nearest, min_squared, n_measured in self._searched(batches):
                distances = pa.array(
                    np.minimum(min_squared, _MAX_LONG).astype(np.int64),
                    mask=min_squared > _MAX_LONG,
                )
                yield pa.record_batch(
                    [chunk["id"], nearest.astype(np.int32), distances, n_measured],
                    column_names,
                )

        return points.mapInArrow(assign_batches, template_df.schema)

    def moved(self, points: DataFrame) -> Centroids:
        """Run one iteration, updating each centroid to the floored mean of its points. Empty clusters are unchanged."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.centres.shape, object)
            sizes = np.zeros(len(self.centres), np.int64)
            for _, vectors, nearest, _, _ in self._searched(batches):
                order, (clusters, counts) = np.argsort(nearest), np.unique(
                    nearest, return_counts=True
                )
                dtype = (
                    object
                    if int(np.abs(vectors).max()) * len(vectors) > _MAX_LONG
                    else np.int64
                )
                totals[clusters] += np.add.reduceat(
                    vectors[order].astype(dtype), np.cumsum(counts) - counts
                )
                sizes[clusters] += counts
            non_empty = np.flatnonzero(sizes)
            decimal_totals = pa.array(
                totals[non_empty].tolist(), pa.list_(pa.decimal128(38))
            )
            yield pa.record_batch(
                [non_empty, sizes[non_empty], decimal_totals],
                ["cluster", "size", "totals"],
            )

        partial_sums = points.mapInArrow(
            compute_partial_sums,
            "cluster long, size long, totals array<decimal(38, 0)>",
        )
        by_axis = partial_sums.selectExpr(
            "*", "posexplode(totals) AS (axis, total)"
        ).groupBy("cluster", "axis")
        # Collects only one row per centroid and axis.
        means = by_axis.agg(
            F.expr("(sum(total) - pmod(sum(total), sum(size))) div sum(size) AS mean")
        ).toArrow()
        centres = self.centres.copy()
        centres[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
            "mean"
        ].to_numpy()
        return replace(self, centres=centres)


@dataclass(frozen=True)
class KMeansSettings:
    """K-means configuration. Each vector component x is first quantized to the integer floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<id>`, in that order. The `pivots` are
    selected from them, and their count affects only performance: more pivots give tighter bounds, but each pair of
    pivots adds computation.
    """

    clusters: int
    dimensions: int
    rounds: int = 5
    scale: float = 256.0
    seed: int = 0
    pivots: int = 8

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions) < 1 or min(self.rounds, self.pivots) < 0:
            raise ValueError(
                "k-means needs a cluster and a dimension, and no negative number of rounds or pivots"
            )

    def points(
        self, vectors: DataFrame, id_column: str, vector_column: str
    ) -> DataFrame:
        """Return the `id` and quantized `vector` of rows with the expected dimension and only finite components."""
        vectors_df = vectors.select(
            F.col(id_column).alias("id"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        )
        is_finite = f"forall(vector, x -> (abs(x) < {literal(math.inf)}) IS TRUE)"
        scaled_expr = f"least(greatest(x * {literal(float(self.scale))}, -{_MAX_COMPONENT}D), {_MAX_COMPONENT}D)"
        valid_df = vectors_df.filter(
            f"size(vector) = {self.dimensions} AND {is_finite}"
        )
        return valid_df.selectExpr(
            "id", f"transform(vector, x -> floor({scaled_expr})) AS vector"
        )

    def first_centroids(self, points: DataFrame) -> Centroids:
        id_hash = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("id").cast("string")), 256
        )
        sorted_df = points.select(id_hash.alias("draw"), "vector").orderBy(
            F.asc_nulls_last("draw"), "vector"
        )
        centres = [vector for _, vector in sorted_df.limit(self.clusters).collect()]
        centres = np.array(centres, np.int64).reshape(-1, self.dimensions)
        return Centroids(centres, Pivots.among(centres, self.pivots))


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """The final `centroids` and the materialized `members`: id, `cluster`, squared `distance` and `n_measured`."""

    settings: KMeansSettings
    centroids: Centroids
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return one row per centroid: `cluster`, `centroid`, `size`, `cluster_inertia` and the total `inertia`."""
        centres = self.centroids.centres
        aggregates = named(
            size="count(*)",
            known="count(distance)",
            total="sum(CAST(distance AS DECIMAL(28, 0)))",
        )
        sizes = [0] * len(centres)
        totals = [0] * len(centres)
        for cluster_id, size, n_non_null, total in (
            self.members.groupBy("cluster").agg(*aggregates).collect()
        ):
            sizes[cluster_id], totals[cluster_id] = size, (
                int(total) if n_non_null == size else math.inf
            )

        def to_long_array(values: list) -> pa.Array:
            return pa.array(
                [value if value <= _MAX_LONG else None for value in values], pa.int64()
            )

        columns = {
            "cluster": np.arange(len(centres), dtype=np.int32),
            "centroid": _matrix_to_list_array(centres),
            "size": to_long_array(sizes),
            "cluster_inertia": to_long_array(totals),
            "inertia": to_long_array([sum(totals)] * len(centres)),
        }
        return self.members.sparkSession.createDataFrame(pa.table(columns))

    def predict(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Assign new vectors to the fitted centroids without a shuffle. The output has the columns of `members`."""
        points = self.centroids.with_pivot_distances(
            self.settings.points(vectors, id_column, vector_column)
        )
        assignments = self.centroids.assign(
            points if len(self.centroids.centres) else points.limit(0)
        )
        return assignments.withColumnRenamed("id", id_column)

    def refit(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> ClusteringResult:
        """Rerun k-means with a warm start from these centroids, so cluster ids stay stable when the corpus changes.

        Edge cases are handled as in `cluster_vectors`. Empty input leaves the centroids unchanged. If there are no
        centroids yet, they are initialized from the input.
        """
        points = self.settings.points(vectors, id_column, vector_column)
        initial_centroids = (
            self.centroids
            if len(self.centroids.centres)
            else self.settings.first_centroids(points)
        )
        return _run_k_means(points, initial_centroids, self.settings, id_column)


def cluster_vectors(
    vectors: DataFrame,
    settings: KMeansSettings,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Fit k-means on all vectors and assign each to its nearest final centroid. Ties go to the lowest cluster id.

    A vector is skipped if it is null, has the wrong dimension, or contains a null or non-finite component. With fewer
    vectors than clusters, each vector seeds a centroid, and empty input yields no centroids. Duplicate rows each count.
    Rows with a null id are clustered too, but are picked last as initial centroids. Other columns are ignored. Scaled
    components are clamped to +/-2**62. A distance or inertia that overflows int64 is compared exactly but reported as
    null.
    """
    points = stored(settings.points(vectors, id_column, vector_column))
    return _run_k_means(points, settings.first_centroids(points), settings, id_column)


def _run_k_means(
    points: DataFrame, centroids: Centroids, settings: KMeansSettings, id_column: str
) -> ClusteringResult:
    points = stored(centroids.with_pivot_distances(points))
    for _ in range(settings.rounds):
        previous = centroids
        centroids = centroids.moved(points)
        if np.array_equal(previous.centres, centroids.centres):
            break
    return ClusteringResult(
        settings,
        centroids,
        stored(centroids.assign(points).withColumnRenamed("id", id_column)),
    )
