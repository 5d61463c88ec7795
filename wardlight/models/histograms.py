"""Executor-side code for `joint_boosting`: index rows by feature and build residual histograms.

This module is pickled by value and shipped with the tasks, so it must not import the rest of the library.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Residuals are quantised to integer multiples of this step, so sums do not depend on row or task order.
RESIDUAL_STEP = 2.0**-24

# Row indices and row counts within a block fit in 16 bits.
_ROWS_PER_BLOCK, _COUNT_BITS = 1 << 15, 16


class Split(NamedTuple):
    """A tree split: rows go right if `feature` exceeds `threshold`, the upper bound of the fold's `bin`."""

    feature: int
    bin: int
    threshold: float


class BoostingState(NamedTuple):
    """Boosting progress of one fold, which trains on the rows in `parts`.

    `finished` holds each completed tree as its splits and a value table indexed by the bitmask of split outcomes.
    `paths` maps each frontier node to its path from the root, as (split, goes right) pairs.
    """

    parts: frozenset[int]
    finished: Sequence[tuple[Sequence[Split], np.ndarray]]
    paths: Mapping[int, Sequence[tuple[Split, bool]]]


def column_of(feature: int) -> str:
    return f"feature_{feature}"


def index_blocks(
    batches: Iterator[pa.RecordBatch], thresholds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack rows of `part`, `label` and `values` into one row per block, given `thresholds` by fold and feature.

    Each feature column holds every fold's bin end offsets, then the non-zero rows' indices sorted by value.
    """
    for part, chunks in _runs(batches):
        labels = np.concatenate([chunk["label"].to_numpy() for chunk in chunks]).astype(
            np.int8
        )
        values = [
            chunk["values"].flatten().to_numpy().reshape(len(chunk), -1).T
            for chunk in chunks
        ]
        block = {"part": pa.array([part], pa.int32()), "labels": [labels.tobytes()]}
        for feature, column in enumerate(
            np.concatenate(values, axis=1, out=np.empty((len(values[0]), len(labels))))
        ):
            nonzero_idx = np.flatnonzero(column != 0)
            sorted_idx = nonzero_idx[np.argsort(column[nonzero_idx])]
            bin_ends = np.searchsorted(
                column[sorted_idx], thresholds[:, feature].ravel(), side="right"
            )
            block[column_of(feature)] = [
                np.concatenate([bin_ends, sorted_idx]).astype(np.uint16).tobytes()
            ]
        yield pa.record_batch(block)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Group consecutive rows with the same `part` into blocks of at most `_ROWS_PER_BLOCK` rows."""
    current_part, chunks, remaining = None, [], 0
    for batch in batches:
        parts, start = batch["part"].to_numpy(), 0
        for end in (*np.flatnonzero(np.diff(parts)) + 1, len(parts)):
            while start < end:
                if parts[start] != current_part or not remaining:
                    if chunks:
                        yield current_part, chunks
                    current_part = int(parts[start])
                    chunks = []
                    remaining = _ROWS_PER_BLOCK
                chunks.append(batch.slice(start, min(remaining, end - start)))
                start = start + len(chunks[-1])
                remaining = remaining - len(chunks[-1])
    if chunks:
        yield current_part, chunks


class _Block:
    """One output row of `index_blocks`. Caches intermediate results that are shared across folds."""

    def __init__(self, row: dict, folds: int):
        self._row = row
        self._folds = folds
        self._sides = {}
        self._joined = {}
        self._signs = np.frombuffer(row["labels"], np.int8) * 2.0 - 1

    def _index(self, feature: int) -> tuple[np.ndarray, np.ndarray]:
        index = np.frombuffer(self._row[column_of(feature)], np.uint16)
        header_len = self._folds * (BINS - 1)
        return index[:header_len].reshape(self._folds, -1), index[header_len:]

    def goes_right(self, fold: int, split: Split) -> np.ndarray:
        bin_ends, sorted_idx = self._index(split.feature)
        end = bin_ends[fold, split.bin]
        zero_goes_right = split.threshold < 0
        if (key := (split.feature, end, zero_goes_right)) not in self._sides:
            self._sides[key] = np.full(len(self._signs), zero_goes_right)
            self._sides[key][
                sorted_idx[:end] if zero_goes_right else sorted_idx[end:]
            ] = not zero_goes_right
        return self._sides[key]

    def residuals(
        self, fold: int, fitted_trees: Sequence[tuple[Sequence[Split], np.ndarray]]
    ) -> np.ndarray:
        """Return the next tree's targets, as in Spark ML: -1/1 labels first, then the negative log loss gradient."""
        margins = np.zeros(len(self._signs))
        for splits, leaf_values in fitted_trees:
            bitmasks = np.zeros(len(margins), np.uint8)
            for split in reversed(splits):
                bitmasks += bitmasks
                bitmasks += self.goes_right(fold, split).view(np.uint8)
            margins += leaf_values.take(bitmasks.astype(np.intp), mode="wrap")
        return (
            4 * self._signs / (1 + np.exp(2 * self._signs * margins))
            if fitted_trees
            else self._signs
        )

    def sums(
        self, fold: int, features: tuple[int, ...], row_stats: np.ndarray
    ) -> np.ndarray:
        """Sum `row_stats` per feature and bin, skipping rows where the feature is 0, and append the overall total."""
        if features not in self._joined:
            bin_ends, feature_indices = zip(*map(self._index, features), strict=True)
            offsets = np.cumsum([0, *map(len, feature_indices)])
            edges = (
                np.pad(np.stack(bin_ends, axis=1), ((0, 0), (0, 0), (1, 0)))
                + offsets[:-1, None]
            )
            edges = np.column_stack(
                [edges.reshape(self._folds, -1), np.full(self._folds, offsets[-1])]
            )
            self._joined[features] = (
                np.concatenate([*feature_indices, [0]], dtype=np.intp),
                edges,
            )
        sorted_idx, edges = self._joined[features]
        bin_sums = np.add.reduceat(row_stats.take(sorted_idx, mode="wrap"), edges[fold])
        return np.append(bin_sums[:-1] * (np.diff(edges[fold]) > 0), row_stats.sum())


def sum_bins(
    batches: Iterator[pa.RecordBatch],
    folds: Sequence[BoostingState],
    drawn: Mapping[int, tuple[int, ...]],
) -> Iterator[pa.RecordBatch]:
    """Yield row count and residual histograms per fold and frontier node, over the node's features in `drawn`."""
    histograms = {}
    for row in (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    ):
        block = _Block(row, len(folds))
        for fold, (parts, fitted_trees, paths) in enumerate(folds):
            if row["part"] not in parts or not paths:
                continue
            # Pack a count of 1 into the low bits, so one sum gives both the row count and the residual total.
            row_stats = (
                np.rint(block.residuals(fold, fitted_trees) / RESIDUAL_STEP).astype(
                    np.int64
                )
                << _COUNT_BITS
            ) + 1
            for node, path in paths.items():
                node_stats = row_stats
                for split, is_right in path:
                    node_stats = node_stats * (
                        block.goes_right(fold, split) == is_right
                    )
                residuals, counts = np.divmod(
                    block.sums(fold, drawn[node], node_stats), 1 << _COUNT_BITS
                )
                histograms[fold, node] = histograms.get((fold, node), 0) + np.stack(
                    [counts, residuals]
                )
    for (fold, node), sums in histograms.items():
        yield pa.record_batch(
            {"fold": [fold], "node": [node], "sums": [sums.tobytes()]}
        )
