"""Word shingles and their TF-IDF weights.

A shingle that occurs `tf` times in a text and in `df` of the `n` documents has the weight

    tf * (1 + ln(n / max(df, rare_share * n)))

so all shingles below a minimum document frequency get the same IDF. Without this floor, near-duplicates would
score as less similar the more copies there are, because each copy's typos would outweigh the shared shingles.
The floor also means that only the few shingles above it need a document frequency. Those are counted exactly
over all documents, and the rest are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlight.functions.values import named
from wardlight.llm.batches import decode_utf8, map_rows, chunk_by_size, iter_rows
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

# Maximum number of frequencies (16 bytes each) to broadcast. Larger tables are joined to the documents instead.
MAX_BROADCAST_SHINGLES = 2_000_000

# Texts are shingled in batches that fit in the CPU cache, then counted in larger chunks.
_BYTES_PER_BATCH = 200_000
_SHINGLES_PER_CHUNK = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_FILTER_MASK = (1 << 19) - 1
_FREQUENCIES_SCHEMA = "shingle long, frequency long"


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = keys.view(np.uint64)
    for _ in range(2):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))).view(keys.dtype)


def iter_content_batches(rows: Iterator[tuple]) -> Iterator[tuple[tuple, ...]]:
    """Yield small batches of rows as tuples of columns. The last column must be the content."""
    return (
        tuple(zip(*batch, strict=True))
        for batch in chunk_by_size(
            rows, lambda row: len(row[-1]) + 200, _BYTES_PER_BATCH
        )
    )


def _word_hashes(contents: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased word in the UTF-8 texts, and the word count per text."""
    lowered = [
        content.lower() if content.isascii() else decode_utf8(content).lower().encode()
        for content in contents
    ]
    joined = b" ".join([b"", *lowered, b" " * 16])
    raw_bytes = np.frombuffer(joined, np.uint8)
    is_space = (raw_bytes == 0x20) | (raw_bytes - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Fast path: nearly every word fits in two 64-bit integers, read directly from the buffer at its start offset.
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = (
        mix_hash64(uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes = mix_hash64(
        hashes ^ (uint64_view[starts + 8] & _BYTE_MASKS.take(lengths - 8, mode="clip"))
    )
    long_word_indices = np.flatnonzero(lengths > 16)
    hashes[long_word_indices] = [
        xxh3_64_intdigest(joined[start:end])
        for start, end in boundaries.reshape(-1, 2)[long_word_indices].tolist()
    ]
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in lowered)]))
    )


def shingle_hashes(
    contents: Sequence[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle of `shingle_size` words, and the shingle count per text.

    Shorter texts, including empty ones, produce a single shingle.
    """
    hashes, word_counts = _word_hashes(contents)
    hashes = np.insert(
        hashes,
        np.repeat(np.cumsum(word_counts), np.maximum(shingle_size - word_counts, 0)),
        0,
    )
    word_counts = np.maximum(word_counts, shingle_size)
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        shingles *= _HASH_MULTIPLIER
        shingles[:-offset] += hashes[offset:]
    cross_text_indices = np.subtract.outer(
        np.cumsum(word_counts), np.arange(1, shingle_size)
    )
    return (
        np.delete(shingles, cross_text_indices.ravel()).view(np.int64),
        word_counts - shingle_size + 1,
    )


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts per text, in CSR layout: text i spans `bounds[i]` to `bounds[i + 1]`."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, contents: Sequence[bytes], shingle_size: int) -> ShingleBags:
        hashes, shingle_counts = shingle_hashes(contents, shingle_size)
        bounds = np.concatenate(([0], np.cumsum(shingle_counts)))
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_run_start = np.concatenate(([True], hashes[1:] != hashes[:-1], [True]))
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, bounds),
        )

    def texts(self) -> list[slice]:
        return [slice(*span) for span in pairwise(self.bounds.tolist())]


class ShingleTable:
    """Lookup table from shingle to integer, defaulting to 0. A bitmap filter skips the search for most misses."""

    def __init__(self, shingles: np.ndarray, values: np.ndarray):
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.numbers = values[order]
        self._filter = np.zeros(_FILTER_MASK + 1, bool)
        self._filter[shingles & _FILTER_MASK] = True

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._filter[keys & _FILTER_MASK])
        values = np.zeros(len(keys), np.int64)
        positions = np.minimum(
            np.searchsorted(self.shingles, keys[candidates]), len(self.shingles) - 1
        )
        values[candidates] = self.numbers[positions] * (
            self.shingles[positions] == keys[candidates]
        )
        return values


@dataclass(frozen=True, eq=False)
class TfIdf:
    """Converts document `content` to bags of shingles and their IDFs, normalised so that rare shingles have IDF 1.

    `common` holds the document frequencies above the floor, and the content is the plain text. If `common` is None,
    each content value is instead prefixed with the frequency table entries that its text needs.
    """

    words: int
    documents: int
    floor: float
    common: ShingleTable | None

    def __call__(self, contents: Sequence[bytes]) -> tuple[ShingleBags, np.ndarray]:
        frequency_table = self.common
        if frequency_table is None:
            header_ends = [
                8 + 16 * int.from_bytes(content[:8], "little") for content in contents
            ]
            table_bytes = b"".join(
                content[8:end]
                for content, end in zip(contents, header_ends, strict=True)
            )
            frequency_table = ShingleTable(
                *np.frombuffer(table_bytes, "<i8").reshape(-1, 2).T
            )
            contents = [
                content[end:]
                for content, end in zip(contents, header_ends, strict=True)
            ]
        bags = ShingleBags.of(contents, self.words)
        frequencies = frequency_table[bags.shingles]
        common_indices = np.flatnonzero(frequencies)
        idf = np.ones(len(frequencies))
        idf[common_indices] = (
            1 + np.log(self.documents / frequencies[common_indices])
        ) / (1 + np.log(self.documents / self.floor))
        return bags, idf


def _count_frequent_shingles(
    contents_df: DataFrame, shingle_size: int, prune_share: float
) -> DataFrame:
    """Count shingle occurrences, omitting chunks where a shingle occurs at most `prune_share` times per document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_batches = (
            shingle_hashes(contents, shingle_size)
            for (contents,) in iter_content_batches(iter_rows(batches))
        )
        for chunk in chunk_by_size(
            hashed_batches, lambda batch: len(batch[0]), _SHINGLES_PER_CHUNK
        ):
            hashes = np.concatenate([batch_hashes for batch_hashes, _ in chunk])
            hashes.sort()
            threshold = int(
                prune_share * sum(len(shingle_counts) for _, shingle_counts in chunk)
            )
            above_threshold = hashes[threshold:][
                hashes[threshold:] == hashes[: len(hashes) - threshold]
            ]
            shingles, counts = np.unique(above_threshold, return_counts=True)
            yield pa.record_batch(
                [shingles, counts + threshold], ["shingle", "frequency"]
            )

    return _sum_frequencies(
        contents_df.select("content").mapInArrow(count_partition, _FREQUENCIES_SCHEMA)
    )


def _document_frequencies(
    contents_df: DataFrame, shingle_size: int, candidates: np.ndarray
) -> DataFrame:
    """Count the documents that contain each candidate shingle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_lookup = ShingleTable(candidates, np.arange(1, len(candidates) + 1))
        counts = np.zeros(len(candidates), np.int64)
        for (contents,) in iter_content_batches(iter_rows(batches)):
            candidate_ids = id_lookup[ShingleBags.of(contents, shingle_size).shingles]
            np.add.at(counts, candidate_ids[candidate_ids > 0] - 1, 1)
        yield pa.record_batch(
            [candidates[counts > 0], counts[counts > 0]], ["shingle", "frequency"]
        )

    return _sum_frequencies(
        contents_df.select("content").mapInArrow(count_partition, _FREQUENCIES_SCHEMA)
    )


def _sum_frequencies(frequencies_df: DataFrame) -> DataFrame:
    return frequencies_df.groupBy("shingle").agg(*named(frequency="sum(frequency)"))


def _with_inline_frequencies(
    contents_df: DataFrame, shingle_size: int, floor: float
) -> DataFrame:
    """Count all shingles and prefix each text with the document frequencies of its common shingles."""

    def extract_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, contents in iter_content_batches(rows):
            bags = ShingleBags.of(contents, shingle_size)
            yield from zip(
                ids,
                (bags.shingles[text_slice].tolist() for text_slice in bags.texts()),
                strict=True,
            )

    def prepend_frequencies(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content, entries in rows:
            table = np.array(entries or [], "<i8")
            yield doc_id, len(table).to_bytes(8, "little") + table.tobytes() + content

    shingles_df = map_rows(
        contents_df, extract_shingles, "id long, shingles array<long>"
    ).selectExpr("id", "explode(shingles) AS shingle")
    common_df = stored(
        _sum_frequencies(shingles_df.selectExpr("shingle", "1L AS frequency")).filter(
            F.col("frequency") > floor
        )
    )
    hot_keys = select_hot_keys(common_df, "shingle", "frequency")
    matched_df = join_salted(
        shingles_df.filter("id IS NOT NULL"), common_df, "shingle", "id", hot_keys
    )
    entries_df = matched_df.groupBy("id").agg(
        *named(entries="collect_list(array(shingle, frequency))")
    )
    return stored(
        map_rows(
            contents_df.join(entries_df, "id", "left"),
            prepend_frequencies,
            "id long, content binary",
        )
    )


def fit_tf_idf(
    contents_df: DataFrame,
    shingle_size: int,
    rare_share: float,
    max_broadcast: int = MAX_BROADCAST_SHINGLES,
) -> tuple[TfIdf, DataFrame]:
    """Fit TF-IDF on rows of `id` and UTF-8 `content`. Return the model and the DataFrame to apply it to.

    The first pass counts a shingle only in chunks where its rate exceeds half of `rare_share`. This undercounts by
    at most half the floor, so keeping the shingles counted above half the floor cannot miss one above the floor.
    The second pass counts these candidates exactly. There are at most `2 / rare_share` times the average document's
    word count of them, regardless of the number of documents.
    """
    num_documents = max(contents_df.count(), 1)
    floor = max(rare_share * num_documents, 1.0)
    max_undercount = int(rare_share / 2 * num_documents)
    candidates_df = _count_frequent_shingles(
        contents_df, shingle_size, rare_share / 2
    ).filter(F.col("frequency") > floor - max_undercount)
    candidates = (
        candidates_df.select("shingle")
        .limit(max_broadcast + 1)
        .toArrow()["shingle"]
        .to_numpy()
    )
    if len(candidates) > max_broadcast:
        return TfIdf(
            shingle_size, num_documents, floor, None
        ), _with_inline_frequencies(contents_df, shingle_size, floor)
    frequencies = (
        _document_frequencies(contents_df, shingle_size, candidates)
        .filter(F.col("frequency") > floor)
        .toArrow()
    )
    return (
        TfIdf(
            shingle_size,
            num_documents,
            floor,
            ShingleTable(*(column.to_numpy() for column in frequencies.columns)),
        ),
        contents_df,
    )
