"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystroem approximation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCES_PER_BATCH = 200_000
_PATTERN_BITS = np.uint64(16)
_TRAILING_BITS = np.uint64(28)


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared subsequences of `length` characters, which need not be contiguous.

    Each occurrence is weighted by `decay` to the power of the number of skipped characters, so an inserted character
    weakens a match without removing it. Strings are padded with a boundary character at each end. The kernel is
    normalised to 1 for identical strings. Cost is O(n ** `length`) in the string length n, so use it on short strings.
    """

    length: int = 3
    decay: float = 0.6

    def features(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the kernel's L2-normalised feature vectors as sparse batches of (string index, subsequence, weight).

        The entries for each string are contiguous and never split across batches.
        """
        indices_by_length = defaultdict(list)
        for i, string in enumerate(strings):
            indices_by_length[len(string) + 2].append(i)
        for padded_length, indices in indices_by_length.items():
            patterns = np.array(
                list(
                    combinations(range(padded_length), min(self.length, padded_length))
                )
            )
            weights = self.decay ** (
                patterns[:, -1] - patterns[:, 0] + 1 - patterns.shape[1]
            )
            batch_size = _OCCURRENCES_PER_BATCH // len(patterns) + 1
            for start in range(0, len(indices), batch_size):
                batch_indices = indices[start : start + batch_size]
                encoded = "".join(f" {strings[i]} " for i in batch_indices).encode(
                    "utf-32-le"
                )
                code_points = (
                    np.frombuffer(encoded, "<u4")
                    .reshape(len(batch_indices), padded_length)
                    .astype(np.uint64)
                )
                rows, keys, weight_sums = _sum_subsequence_weights(
                    code_points, patterns, weights
                )
                yield np.array(batch_indices)[rows], keys, weight_sums / np.sqrt(
                    np.bincount(rows, weight_sums**2)
                )[rows]


def _sum_subsequence_weights(
    code_points: np.ndarray, patterns: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum weights per row and distinct subsequence. Each key's low bits carry its pattern index through the sort."""
    keys = np.zeros((len(code_points), len(patterns)), np.uint64)
    for positions in patterns.T:
        keys += code_points[:, positions]
        keys *= _HASH_MULTIPLIER
    keys = np.sort(
        keys >> _PATTERN_BITS << _PATTERN_BITS
        | np.arange(len(patterns), dtype=np.uint64)
    )
    occurrence_weights = weights[keys.astype(np.uint16)].ravel()
    keys = keys >> _PATTERN_BITS
    is_run_start = np.ones(keys.shape, bool)
    is_run_start[:, 1:] = keys[:, 1:] != keys[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    return (
        run_starts // len(patterns),
        keys.ravel()[run_starts],
        np.add.reduceat(occurrence_weights, run_starts),
    )


def _lookup_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and their positions there.

    Bucketing by the high bits resolves nearly all lookups without a binary search.
    """
    buckets, start_indices = np.unique(sorted_keys >> _TRAILING_BITS, return_index=True)
    bucket_starts = np.full(1 << 20, -1, np.int32)
    bucket_starts[buckets] = start_indices
    positions = bucket_starts[(keys >> _TRAILING_BITS).view(np.int64)]
    candidates = np.flatnonzero(positions >= 0)
    positions = positions[candidates]
    unresolved = np.flatnonzero(sorted_keys[positions] < keys[candidates])
    positions[unresolved] = np.minimum(
        np.searchsorted(sorted_keys, keys[candidates[unresolved]]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


@dataclass(frozen=True, eq=False)
class KernelExpansion:
    """A weighted sum of kernel values against landmarks, precomputed as one weight per landmark subsequence."""

    kernel: SubsequenceKernel
    subsequences: np.ndarray
    weights: np.ndarray
    intercept: float

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        scores = np.full(len(strings), self.intercept)
        for string_indices, keys, weights in self.kernel.features(strings):
            matched, positions = _lookup_keys(self.subsequences, keys)
            np.add.at(
                scores,
                string_indices[matched],
                weights[matched] * self.weights[positions],
            )
        return scores


class Nystroem:
    """Embeds strings in the span of a set of landmarks, so that inner products approximate the kernel."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: Sequence[str]):
        landmark_indices, keys, weights = map(
            np.concatenate, zip(*kernel.features(landmarks), strict=True)
        )
        self._kernel, (self._subsequences, positions) = kernel, np.unique(
            keys, return_inverse=True
        )
        self._landmarks = np.zeros(
            (len(self._subsequences), len(landmarks)), np.float32
        )
        self._landmarks[positions, landmark_indices] = weights
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._landmarks.T @ self._landmarks).astype(float)
        )
        is_significant = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )

    def similarities(self, strings: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between the strings and the landmarks."""
        kernel_matrix = np.zeros((len(strings), self._landmarks.shape[1]))
        for string_indices, keys, weights in self._kernel.features(strings):
            matched, positions = _lookup_keys(self._subsequences, keys)
            rows, row_starts = np.unique(string_indices[matched], return_index=True)
            row_splits = (
                np.split(positions, row_starts)[1:],
                np.split(weights[matched].astype(np.float32), row_starts)[1:],
            )
            for row, row_positions, row_weights in zip(rows, *row_splits, strict=True):
                kernel_matrix[row] = row_weights @ self._landmarks[row_positions]
        return kernel_matrix

    def embed(self, strings: Sequence[str]) -> np.ndarray:
        return self.similarities(strings) @ self._whitening

    def expansion(self, weights: np.ndarray, intercept: float) -> KernelExpansion:
        """Return a callable for `embed(strings) @ weights + intercept` whose cost does not grow with landmark count."""
        subsequence_weights = self._landmarks @ (self._whitening @ weights).astype(
            np.float32
        )
        return KernelExpansion(
            self._kernel, self._subsequences, subsequence_weights, float(intercept)
        )
