"""Approximate maximum-inner-product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and the two codes identify the vector's cell. A query probes
cells in ascending order of its summed distances to their two centroids until it has enough candidates, which are
then reranked on the original vectors. The distance is the negated inner product, which is additive over the halves.

The required number of candidates depends on the data, so it is calibrated: a sample of queries is answered by brute
force, and the search depth is set to reach the target recall on that sample.

Entries are stored sorted by cell and are never shuffled again. A query's probed cells are summarised by its `reach`,
the distance to the last of them, so each query is sent to the tasks as a vector and one number, in bounded blocks.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import is_in, literal, named
from wardlight.llm.sampling import uniform_sample
from wardlight.operators.ordering import rank_within_groups
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.scratch import new_scratch_folder, stored

_KMEANS_ITERATIONS = 12
_ENTRY_BATCH_SIZE = 512
_BLOCKS_PER_BATCH = 4
_MAX_SCORES_PER_BATCH = 2_000_000
_MATCHES_SCHEMA = "query_id long, found array<struct<distance: double, id: long>>"

# Ascending query row indices, and the slice of entries to score them against.
Probe = tuple[np.ndarray, slice]
# Parallel arrays of query row indices, distances and entry ids.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = (
        f"forall(vector, x -> x IS NOT NULL AND abs(double(x)) < {literal(math.inf)})"
    )
    return vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of doubles.

    Components beyond `width` are dropped, since they would only be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(
        points, len(points) * len(centroids) // _MAX_SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int, seed: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(unique_points)[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unique_points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, unique_points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield cells `i * len(second) + j` in ascending order of `first[i] + second[j]` (the multi-sequence algorithm)."""
    rows = np.argsort(first, kind="stable")
    columns = np.argsort(second, kind="stable")
    first = first[rows].tolist()
    second = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    frontier = [(first[0] + second[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] + columns[column]
        if column + 1 < len(second):
            heapq.heappush(frontier, (first[row] + second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(first):
            heapq.heappush(frontier, (first[row + 1] + second[0], row + 1, 0))


@dataclass(frozen=True, eq=False)
class Codebooks:
    """The centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, 2)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's distances to one or more queries, with one row per centroid."""
        first, second = np.split(queries.T, 2)
        return -self.first @ first, -self.second @ second

    def walk(self, query: Iterable[float]) -> Iterator[int]:
        return cells_by_distance(
            *self.distances(np.array([*query, *[0.0] * self.width][: self.width]))
        )


def _top_k_matches(matches: Iterable[Matches], k: int) -> Matches:
    """Return the `k` nearest matches per query, sorted by query, distance and id."""
    rows, distances, ids = map(np.concatenate, zip(*matches, strict=True))
    order = np.lexsort((ids, distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[top_k], distances[top_k], ids[top_k]


class _Reranker:
    """Tracks the top `k` entries for each query in a block, excluding entries with the query's own id."""

    def __init__(self, queries: pa.Table, k: int, width: int):
        self.vectors = _to_matrix(queries["vector"], width)
        self._ids = queries["id"].to_numpy()
        self._k = k
        self._matches: Matches = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)
        self._to_beat = np.full(len(queries), -np.inf)

    def see(self, entries: pa.RecordBatch, probes: Iterable[Probe]) -> None:
        """Score a batch of entries and update each query's top `k`.

        Matrix products select a shortlist. Their rounding depends on a vector's position in the matrix, so the
        shortlist is rescored by summing the components in order, which makes equal vectors tie exactly.
        """
        query_vecs = self.vectors
        ids = entries["id"].to_numpy()
        k = min(self._k, len(entries))
        entry_vecs = _to_matrix(entries["vector"], query_vecs.shape[1])
        scores = np.full((len(query_vecs), len(ids)), -np.inf)
        for query_rows, entry_slice in probes:
            scores[query_rows, entry_slice] = (
                query_vecs[query_rows] @ entry_vecs[entry_slice].T
            )
        scores[self._ids[:, None] == ids] = -np.inf
        tolerance = (
            1e-12
            * np.linalg.norm(query_vecs, axis=1)
            * np.linalg.norm(entry_vecs, axis=1).max()
        )
        cutoff = np.maximum(np.partition(scores, -k)[:, -k], self._to_beat) - tolerance
        rows, columns = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
        distances = -sum(
            query_vecs[rows, dim] * entry_vecs[columns, dim]
            for dim in range(query_vecs.shape[1])
        )
        rows, distances, _ = self._matches = _top_k_matches(
            [self._matches, (rows, distances, ids[columns])], self._k
        )
        is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == self._k - 1
        self._to_beat[rows[is_kth]] = -distances[is_kth]

    def found(self) -> pa.RecordBatch:
        rows, distances, ids = self._matches
        matched_rows, offsets = np.unique(rows, return_index=True)
        pairs = pa.StructArray.from_arrays([distances, ids], ["distance", "id"])
        match_lists = pa.ListArray.from_arrays(
            pa.array([*offsets, len(rows)], pa.int32()), pairs
        )
        return pa.record_batch(
            {"query_id": self._ids[matched_rows], "found": match_lists}
        )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial top-k lists, using a salted two-stage aggregation to limit group sizes."""
    top_k = named(found=f"slice(sort_array(flatten(collect_list(found))), 1, {k})")
    salted = matches.groupBy(
        "query_id", *named(salt="hash(get(found.id, 0)) & 63")
    ).agg(*top_k)
    ranked = (
        salted.groupBy("query_id")
        .agg(*top_k)
        .selectExpr("query_id", "posexplode(found) AS (place, entry)")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "entry.id AS id", "0 - entry.distance AS score"
    )


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """An index of materialised `entries` (`id`, `vector`, `cell`), with its codebooks and entry counts per cell.

    A row is skipped, as an entry or as a query, if its id is null or its vector is null, zero, or contains a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows are separate entries, and queries
    with the same id share one result list. Other columns are ignored, and an empty index returns no results.
    """

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        entries_per_cell: int = 4,
        max_centroids: int = 1024,
        max_training_rows: int = 32768,
        seed: int = 0,
    ) -> MultiIndex:
        """Index every valid row, fitting the codebooks on at most `max_training_rows` sampled by a hash of the id.

        The codebooks are sized for about `entries_per_cell`. Smaller cells let a search skip more entries, but it
        has to probe more cells.
        """
        valid_df = _select_valid_vectors(vectors, id_column, vector_column)
        row_count, max_dim = valid_df.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        width = max_dim + max_dim % 2
        sample = uniform_sample(valid_df, row_count, max_training_rows, seed).toArrow()[
            "vector"
        ]
        halves = np.hsplit(
            _to_matrix(sample, width) if len(sample) else np.zeros((1, width)), 2
        )
        num_centroids = min(
            max_centroids, math.isqrt(row_count // entries_per_cell) + 1
        )
        codebooks = Codebooks(
            *(_fit_kmeans(half, num_centroids, seed) for half in halves)
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = codebooks.cells(_to_matrix(batch["vector"], width))
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        assigned_df = stored(
            valid_df.mapInArrow(
                assign_cells,
                valid_df.withColumn("cell", F.lit(None).cast("int")).schema,
            )
        )
        sorted_df = assigned_df.repartitionByRange("cell", "id").sortWithinPartitions(
            "cell"
        )
        entries = stored(
            sorted_df.selectExpr(
                "*", f"int(cell div {len(codebooks.second)}) AS first_code"
            )
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, sizes)

    def _scanned(self, queries: pa.Table, k: int) -> DataFrame:
        """Return each task's top `k` entries for a block of queries.

        Only cells within a query's `reach` are scanned. Without that column, all cells are scanned.
        """
        codebooks = self.codebooks
        entries = self.entries
        has_reach = "reach" in queries.column_names
        if has_reach:
            first, second = codebooks.distances(
                _to_matrix(queries["vector"], codebooks.width)
            )
            is_probed = (first + second.min(axis=0) <= queries["reach"].to_numpy()).any(
                axis=1
            )
            entries = entries.filter(
                is_in("first_code", np.flatnonzero(is_probed).tolist())
            )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reranker = _Reranker(queries, k, codebooks.width)
            first, second = codebooks.distances(reranker.vectors)

            def iter_probes(cells: np.ndarray) -> Iterator[Probe]:
                reach = queries["reach"].to_numpy()
                starts = np.flatnonzero(np.diff(cells, prepend=-1)).tolist()
                for start, end in zip(starts, [*starts[1:], len(cells)], strict=True):
                    row, column = divmod(cells[start], len(second))
                    yield np.flatnonzero(first[row] + second[column] <= reach), slice(
                        start, end
                    )

            full_scan = [(np.arange(len(queries)), slice(None))]
            for batch in batches:
                for chunk in (
                    batch.slice(start, _ENTRY_BATCH_SIZE)
                    for start in range(0, len(batch), _ENTRY_BATCH_SIZE)
                ):
                    reranker.see(
                        chunk,
                        (
                            iter_probes(chunk["cell"].to_numpy())
                            if has_reach
                            else full_scan
                        ),
                    )
            yield reranker.found()

        return entries.mapInArrow(scan_partition, _MATCHES_SCHEMA)

    def _walked(self, queries: DataFrame, depth: int) -> DataFrame:
        """Add each query's `nearest` cell and its `reach`, the cell distance needed to cover `depth` entries."""
        codebooks, sizes = self.codebooks, self.sizes

        def compute_reach(
            query: np.ndarray, cell_sizes: list[int]
        ) -> tuple[int, float]:
            (first, second), num_visited = codebooks.distances(query), 0
            for cell in cells_by_distance(first, second):
                if (num_visited := num_visited + cell_sizes[cell]) >= depth:
                    break
            # The scan sums these distances in a different order, so allow for rounding or it could miss the last cell.
            tolerance = 1e-9 * (np.abs(first).max() + np.abs(second).max())
            reach = first[cell // len(second)] + second[cell % len(second)] + tolerance
            return first.argmin() * len(second) + second.argmin(), reach

        def append_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell_sizes = sizes.tolist()
            for batch in batches:
                nearest, reach = zip(
                    *(
                        compute_reach(query, cell_sizes)
                        for query in _to_matrix(batch["vector"], codebooks.width)
                    )
                )
                yield batch.append_column("nearest", pa.array(nearest)).append_column(
                    "reach", pa.array(reach)
                )

        template_df = queries.selectExpr(
            "*", "bigint(NULL) AS nearest", "double(NULL) AS reach"
        )
        return stored(queries.mapInArrow(append_reach, template_df.schema))

    def depth_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        max_queries: int = 256,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> int:
        """Estimate how many entries a search must visit to achieve `recall`, using a sample of the queries."""
        valid_queries = _select_valid_vectors(queries, id_column, vector_column)
        sample = uniform_sample(
            valid_queries, valid_queries.count(), max_queries, seed=0
        ).toArrow()
        if not len(sample):
            return k + 1
        # Small enough to broadcast: at most k rows per sampled query.
        ground_truth = self.entries.join(
            F.broadcast(_merge_top_k(self._scanned(sample, k), k)), "id"
        )
        neighbour_counts = defaultdict(dict)
        for query_id, cell, count in (
            ground_truth.groupBy("query_id", "cell").count().collect()
        ):
            neighbour_counts[query_id][cell] = count

        sizes, depths = self.sizes.tolist(), []
        for query_id, vector in zip(
            sample["id"].to_pylist(), sample["vector"].to_pylist(), strict=True
        ):
            remaining_cells = neighbour_counts[query_id]
            probe_order = self.codebooks.walk(vector)
            num_visited = 0
            while remaining_cells:
                cell = next(probe_order)
                depths += [num_visited + 1] * remaining_cells.pop(cell, 0)
                num_visited += sizes[cell]
        return max(int(np.quantile(depths or [0], recall, method="higher")), k + 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        depth: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's top `k` of at least `depth` entries as `query_id`, 1-based `rank`, the id and `score`.

        The score is the inner product in double precision, and ties go to the smaller id. Entries with the query's
        own id are excluded. Queries are sorted by nearest cell and split into blocks of `block_rows`. Each block is
        sent to the tasks scanning the entries, which skip the cell ranges that none of its queries probes.
        """
        spark = self.entries.sparkSession
        folder = new_scratch_folder(self.entries.sparkSession)
        reach_df = self._walked(
            _select_valid_vectors(queries, id_column, vector_column), max(depth, k + 1)
        )
        numbered_df = rank_within_groups(reach_df, [], ["nearest", "id"]).selectExpr(
            "*", f"(position - 1) div {block_rows} AS block"
        )
        blocks_df = stored(
            numbered_df.select("id", "vector", "reach", "block"), partition="block"
        )

        def search_block(block: int) -> None:
            matches = self._scanned(
                blocks_df.filter(F.col("block") == block).toArrow(), k
            )
            matches.write.parquet(files.join(folder, f"block={block}"))

        num_blocks = max(math.ceil(reach_df.count() / block_rows), 1)
        run_concurrently(
            spark,
            [partial(search_block, block) for block in range(num_blocks)],
            _BLOCKS_PER_BATCH,
        )
        return _merge_top_k(
            spark.read.schema(_MATCHES_SCHEMA).parquet(folder), k
        ).withColumnRenamed("id", id_column)
