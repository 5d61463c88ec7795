"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Each text is reduced to a signature of consistent weighted samples of its shingles. Texts with identical shingles
   are deduplicated to one representative for the remaining steps.
2. Texts that match on a whole band of samples share an LSH bucket. Pairs whose other samples do not rule out the
   threshold are candidates, and their connected components form candidate groups. Oversized buckets first go through
   an exact prefix filter, which separates texts that cannot reach the threshold without comparing them.
3. The texts of each candidate group are fetched once and linked where their exact weighted Jaccard similarity
   reaches the threshold. The connected components of these links are the duplicate classes.

Buckets and candidate groups have no size cap; see `link_similar` for how large ones are split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardlight.functions.values import named
from wardlight.llm.batches import map_rows, iter_rows
from wardlight.llm.bloom import might_contain
from wardlight.llm.exact_dedup import apply_dedup_decisions
from wardlight.llm.linking import Similarity, connected_components, link_similar
from wardlight.llm.prefix_filter import ENTRIES_SCHEMA, partition_sets
from wardlight.llm.shingles import (
    MAX_BROADCAST_SHINGLES,
    TfIdf,
    iter_content_batches,
    fit_tf_idf,
)
from wardlight.llm.weighted_minhash import (
    WeightedMinHash,
    band_keys,
    count_mismatches,
    occurrences,
    build_sketches,
    weighted_jaccard,
)
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity parameters and per-task size limits for near-duplicate detection.

    With 32 bands of 6 samples, the false negative rate is 1 in 15,000 for a pair exactly at the threshold of 0.8,
    and 1 in four million at 0.85. `rare_share` is the floor on document frequencies; 0 gives plain IDF.
    Buckets larger than `crowded_members` go through the prefix filter, which saves comparisons and loses no pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 6
    rare_share: float = 0.005
    seed: int = 0
    block_members: int = 512
    block_bytes: int = 2 << 20
    crowded_members: int = 1024
    max_broadcast: int = MAX_BROADCAST_SHINGLES

    def __post_init__(self) -> None:
        if not 2 * _EPSILON < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def most_disagreements(self) -> float:
        """Five standard deviations more differing samples than a pair at the threshold has on average."""
        expected = self.samples * (1 - self.threshold)
        return expected + 5 * math.sqrt(expected * self.threshold)


def _compute_signatures(
    contents: DataFrame, tf_idf: TfIdf, settings: NearDedupSettings
) -> DataFrame:
    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        minhash = WeightedMinHash(settings.samples, settings.seed)
        for ids, texts in iter_content_batches(rows):
            bags, idf = tf_idf(texts)
            samples = minhash(bags.shingles, bags.counts * idf, bags.bounds)
            fingerprints = (
                xxh3_128_digest(bags.shingles[span] + bags.counts[span])
                for span in bags.texts()
            )
            buckets = band_keys(samples, settings.bands)
            yield from zip(
                ids,
                fingerprints,
                map(len, texts),
                buckets,
                build_sketches(samples),
                strict=True,
            )

    return map_rows(
        contents,
        hash_rows,
        "id long, form binary, bytes long, buckets array<long>, sketch binary",
    )


def _partition_candidates(
    candidate_ids: DataFrame, contents: DataFrame, tf_idf: TfIdf, threshold: float
) -> DataFrame:
    """Return the `part` and `centrality` of each candidate id. Texts in different parts are never near duplicates."""

    def explode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_content_batches(iter_rows(batches)):
            keys, weights = zip(*occurrences(*tf_idf(texts)), strict=True)
            sizes = list(map(len, keys))
            totals = list(map(np.sum, weights))
            columns = (
                np.repeat(ids, sizes),
                np.concatenate(keys),
                np.concatenate(weights),
                np.repeat(totals, sizes),
            )
            yield pa.record_batch(list(columns), ["id", "key", "weight", "total"])

    if candidate_ids.isEmpty():
        return candidate_ids.limit(0).selectExpr("id", "id AS part", "0D AS centrality")
    candidate_contents = contents.filter(
        might_contain(candidate_ids, F.col("id"))
    ).join(candidate_ids, "id", "left_semi")
    entries = stored(candidate_contents).mapInArrow(explode_entries, ENTRIES_SCHEMA)
    parts = candidate_ids.join(
        partition_sets(entries, threshold - 2 * _EPSILON), "id", "left"
    )
    return stored(
        parts.selectExpr(
            "id", "coalesce(part, id) AS part", "coalesce(centrality, 0D) AS centrality"
        )
    )


def _sketch_similarity(max_mismatches: float) -> Similarity:
    """Build a similarity over `<part>:<sketch>` payloads, where an empty part is compatible with any other."""

    def compare(
        left: Sequence[list[bytes]], right: Sequence[list[bytes]]
    ) -> np.ndarray:
        (left_parts, left_sketches), (right_parts, right_sketches) = zip(
            *left, strict=True
        ), zip(*right, strict=True)
        left_parts = np.array(left_parts)[:, None]
        right_parts = np.array(right_parts)
        is_compatible = (
            (left_parts == right_parts) | (left_parts == b"") | (right_parts == b"")
        )
        return is_compatible & (
            count_mismatches(left_sketches, right_sketches) <= max_mismatches
        )

    return Similarity(
        lambda payloads: [payload.split(b":", 1) for payload in payloads], compare
    )


def _build_candidate_groups(
    signatures: DataFrame,
    contents: DataFrame,
    tf_idf: TfIdf,
    settings: NearDedupSettings,
) -> DataFrame:
    """Return the `group` and `centrality` of every id that belongs to a candidate pair."""
    buckets = signatures.selectExpr("explode(buckets) AS bucket", "id")
    bucket_sizes = stored(
        buckets.groupBy("bucket").agg(*named(size="count(*)")).filter("size > 1")
    )
    buckets = stored(
        join_salted(
            buckets,
            bucket_sizes,
            "bucket",
            "id",
            select_hot_keys(bucket_sizes, "bucket", "size"),
        )
    )
    is_oversized = F.col("size") > settings.crowded_members
    parts = _partition_candidates(
        stored(buckets.filter(is_oversized).select("id").distinct()),
        contents,
        tf_idf,
        settings.threshold,
    )

    small_buckets = buckets.filter(~is_oversized).selectExpr(
        "bucket AS group", "id", "0D AS centrality"
    )
    split_buckets = (
        buckets.filter(is_oversized)
        .join(parts, "id")
        .withColumn("group", F.xxhash64("bucket", "part"))
    )
    members = small_buckets.union(
        split_buckets.select(small_buckets.columns)
    ).withColumn("load", F.lit(1 / settings.block_members))
    payload = named(payload="concat(binary(concat_ws('', string(part), ':')), sketch)")
    payloads = signatures.join(parts, "id", "left").select("id", *payload)
    links = link_similar(
        members, payloads, _sketch_similarity(settings.most_disagreements)
    )

    endpoints = links.selectExpr(
        "inline(array(struct(id, partners), struct(root AS id, 0L AS partners)))"
    )
    candidates = (
        endpoints.groupBy("id")
        .agg(*named(partners="sum(partners)"))
        .join(parts, "id", "left")
    )
    return candidates.join(connected_components(links), "id", "left").selectExpr(
        "coalesce(root, id) AS group",
        "id",
        "coalesce(centrality, partners) AS centrality",
    )


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Return one row per document with its integer id, `class_id`, `class_size` and `kept` flag.

    A class is a set of documents connected by similarities of at least the threshold. Its smallest id is the
    `class_id` and the document that is kept. Whole texts are compared, ignoring case and the kind of whitespace. A text
    shorter than one shingle matches only texts with the same words, and all null, empty and blank texts form one class.

    Rows that share an id are one document, which matches anything that one of its texts matches. Rows with a null id
    count towards document frequencies, but are neither compared nor returned. Other columns are ignored, and an empty
    table gives an empty result.
    """
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    contents = documents.select(
        F.col(id_column).cast("long").alias("id"), content.alias("content")
    )
    tf_idf, contents = fit_tf_idf(
        contents, settings.shingle_words, settings.rare_share, settings.max_broadcast
    )
    contents = contents.filter("id IS NOT NULL")

    signatures = stored(_compute_signatures(contents, tf_idf, settings))
    exact_groups = stored(
        signatures.groupBy("form")
        .agg(*named(root="min(id)", size="count(*)"))
        .filter("size > 1")
    )
    duplicates = join_salted(
        signatures.select("id", "form"),
        exact_groups,
        "form",
        "id",
        select_hot_keys(exact_groups, "form", "size"),
    )
    duplicates = stored(duplicates.filter("id != root").select("id", "form", "root"))
    unique_signatures = stored(
        signatures.join(duplicates, ["id", "form"], "left_anti")
        .dropDuplicates(["id", "form"])
        .drop("form")
    )

    load_expr = (
        f"greatest(1D / {settings.block_members}, sum(bytes) / {settings.block_bytes})"
    )
    loads = unique_signatures.groupBy("id").agg(*named(load=load_expr))
    members = stored(
        _build_candidate_groups(unique_signatures, contents, tf_idf, settings).join(
            loads, "id"
        )
    )
    min_similarity = settings.threshold - _EPSILON
    exact_similarity = Similarity(
        lambda texts: occurrences(*tf_idf(texts)),
        lambda left, right: weighted_jaccard(left, right) >= min_similarity,
    )
    candidate_contents = contents.filter(
        might_contain(members.select("id"), F.col("id"))
    )
    links = link_similar(
        members,
        candidate_contents.withColumnRenamed("content", "payload"),
        exact_similarity,
    )

    non_roots = connected_components(
        links.select("id", "root").unionByName(duplicates.select("id", "root"))
    )
    classes = non_roots.groupBy("root").agg(*named(size="count(*) + 1"))
    assignments = join_salted(
        non_roots, classes, "root", "id", select_hot_keys(classes, "root", "size")
    )
    assignments = assignments.unionByName(
        classes.selectExpr("root AS id", "root", "size")
    )
    return (
        signatures.select("id")
        .distinct()
        .join(assignments, "id", "left")
        .select(
            F.col("id").alias(id_column),
            *named(
                class_id="coalesce(root, id)",
                class_size="coalesce(size, 1L)",
                kept="coalesce(root = id, true)",
            ),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: NearDedupSettings = NearDedupSettings(),
) -> DataFrame:
    """Keep one document per `near_copies` class, with all its columns. Rows with a null id are also kept."""
    return apply_dedup_decisions(
        documents,
        near_copies(documents, id_column, text_column, settings),
        id_column,
        text_column,
    )
