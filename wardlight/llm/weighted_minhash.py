"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardlight.llm.shingles import ShingleBags, mix_hash64

SKETCH_BITS = 4

_KEYS_PER_BATCH = 128
_LEVEL_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COLUMNS_PER_BATCH = 2048
_UNIT_INTERVAL_SCALE = np.float32((1 - 2.0**-23) / 2**32)


class WeightedMinHash:
    """Computes MinHash signatures whose per-sample collision probability equals the weighted Jaccard similarity.

    For each sample, a key of weight w draws r and c from Gamma(2, 1) and a uniform b. Its level is
    t = floor(ln(w) / r + b), and the sample is the key and level that minimise a = c / exp(r * (t - b + 1)).

    The three variables are derived from independent exponentials as c = e1 + e2, r = e3 + ln(c / e1) and b = e3 / r.
    This gives their exact distribution and simplifies a to e1 / exp(r * t). Nearly all shingles have weight 1 and
    therefore level 0, so their minimum is found by comparing a single integer hash per key.
    """

    def __init__(self, num_samples: int, seed: int):
        self._multipliers = (
            np.random.default_rng(seed).integers(
                0, 1 << 32, (3, num_samples), np.uint32
            )
            | 1
        )

    def __call__(
        self, keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one signature of hashed (key, level) samples for each non-empty set delimited by `offsets`."""
        keys = (mix_hash64(keys) >> 32).astype(np.uint32) | 1
        is_unit_weight = weights == 1
        set_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        minima = np.full(
            (len(offsets) - 1, self._multipliers.shape[1]), np.iinfo(np.uint64).max
        )
        if is_unit_weight.any():
            (unique_ids, starts), unit_keys = (
                _runs(set_ids[is_unit_weight]),
                keys[is_unit_weight],
            )
            min_hashes = np.stack(
                [
                    np.minimum.reduceat(unit_keys * factor, starts)
                    for factor in self._multipliers[0]
                ],
                axis=1,
            )
            minima[unique_ids] = _pack_sort_keys(
                _to_exponential(min_hashes), min_hashes
            )

        weighted_indices = np.flatnonzero(~is_unit_weight)
        for start in range(0, len(weighted_indices), _KEYS_PER_BATCH):
            batch = weighted_indices[start : start + _KEYS_PER_BATCH]
            (unique_ids, starts), sort_keys = _runs(set_ids[batch]), self._draw(
                keys[batch, None], weights[batch, None]
            )
            minima[unique_ids] = np.minimum(
                minima[unique_ids], np.minimum.reduceat(sort_keys, starts)
            )
        return mix_hash64(minima & np.uint64(0xFFFFFFFF)).view(np.int64)

    def _draw(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        hashes = [keys * factors for factors in self._multipliers]
        e1, e2, e3 = map(_to_exponential, hashes)
        r = e3 + np.log1p(e2 / e1)
        levels = np.floor((np.log(weights, dtype=np.float32) + e3) / r)
        return _pack_sort_keys(
            e1 * np.exp(-r * levels),
            hashes[0]
            + levels.astype(np.int32).view(np.uint32) * _LEVEL_HASH_MULTIPLIER,
        )


def _to_exponential(hashes: np.ndarray) -> np.ndarray:
    return -np.log1p(hashes.astype(np.float32) * -_UNIT_INTERVAL_SCALE)


def _pack_sort_keys(a: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Return 64-bit integers that sort by `a` and hold the samples in their low 32 bits."""
    return a.view(np.uint32).astype(np.uint64) << np.uint64(32) | samples


def _runs(set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the start index of each run."""
    starts = np.flatnonzero(np.concatenate(([True], set_ids[1:] != set_ids[:-1])))
    return set_ids[starts], starts


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band for each signature, salted by position to distinguish the bands."""
    return (
        mix_hash64(signatures + np.arange(signatures.shape[1]))
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
    )


def build_sketches(signatures: np.ndarray) -> list[bytes]:
    """Pack the lowest `SKETCH_BITS` bits of each signature's samples into bit planes of 64-bit words."""
    planes = (
        signatures.astype(np.uint8)[:, None, :]
        >> np.arange(SKETCH_BITS, dtype=np.uint8)[:, None]
        & 1
    )
    padded = np.pad(planes, ((0, 0), (0, 0), (0, -signatures.shape[1] % 64)))
    return [row.tobytes() for row in np.packbits(padded, axis=2)]


def count_mismatches(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Count the differing samples for every pair of left and right sketches. Equal samples are never counted."""
    left_words, right_words = (
        np.frombuffer(b"".join(sketches), np.uint64)
        .reshape(len(sketches), SKETCH_BITS, -1)
        .T
        for sketches in (left, right)
    )
    mismatches = np.zeros((len(left), len(right)), np.int32)
    for left_word, right_word in zip(left_words, right_words, strict=True):
        mismatches += np.bitwise_count(
            np.bitwise_or.reduce(left_word[:, :, None] ^ right_word[:, None, :])
        )
    return mismatches


def occurrences(
    bags: ShingleBags, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Expand each text into a distinct key and an IDF weight for every occurrence of every shingle.

    The total weight of the keys shared by two texts then equals the sum of the minima of their TF-IDF weights.
    """
    ends = np.cumsum(bags.counts)
    keys = np.repeat(bags.shingles - ends + bags.counts, bags.counts) + np.arange(
        ends[-1]
    )
    split_indices = ends[bags.bounds[1:-1] - 1]
    return list(
        zip(
            np.split(keys, split_indices),
            np.split(np.repeat(idf, bags.counts), split_indices),
            strict=True,
        )
    )


def weighted_jaccard(left: Sequence[tuple], right: Sequence[tuple]) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard similarity (sum of minima over sum of maxima) of `occurrences`."""
    texts = left if left is right else [*left, *right]
    keys, weights = (np.concatenate(column) for column in zip(*texts, strict=True))
    text_ids = np.repeat(np.arange(len(texts)), [len(text[0]) for text in texts])
    totals = np.bincount(text_ids, weights)

    # Only keys found in multiple texts can overlap. Use them as the columns of a matrix, built in batches.
    order = np.argsort(keys)
    is_duplicate = keys[order[1:]] == keys[order[:-1]]
    equals_prev = np.concatenate(([False], is_duplicate))
    equals_next = np.concatenate((is_duplicate, [False]))
    shared_indices = order[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    overlap = np.zeros((len(left), len(right)))
    for start in range(
        0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS_PER_BATCH
    ):
        batch = slice(*np.searchsorted(columns, (start, start + _COLUMNS_PER_BATCH)))
        matrix = np.zeros((len(texts), columns[batch][-1] - start + 1))
        matrix[text_ids[shared_indices[batch]], columns[batch] - start] = np.sqrt(
            weights[shared_indices[batch]]
        )
        overlap += matrix[: len(left)] @ matrix[-len(right) :].T
    if left is right:
        np.fill_diagonal(overlap, totals)
    return overlap / (totals[: len(left), None] + totals[None, -len(right) :] - overlap)
