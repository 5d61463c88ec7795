"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned and sorted by id, with shard boundaries that depend only on the data. Each task streams a
shard into files that roll over at a compressed size limit. Files are written under a temporary name and renamed on
completion, so retried and speculative tasks are idempotent. An archive is committed once its manifest exists, and
readers only open files listed in the manifest.

Tasks access the folder through PyArrow file systems: HDFS, S3, GCS, Azure or a mount shared by all executors.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.values import named
from wardlight.llm.batches import map_rows
from wardlight.llm.sampling import uniform
from wardlight.llm.warc_records import (
    PageRef,
    build_warcinfo_member,
    build_page_member,
    read_records,
)
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources import files
from wardlight.sources.scratch import stored
from wardlight.sources.versions import VersionStore

MANIFEST_SCHEMA = "file string, shard int, part int, records long, bytes long, sha256 string, first_id long, last_id long"
RECORDS_SCHEMA = """file string, record_id string, record_type string, id long, url string, payload_bytes long,
    payload_digest string, refers_to long, refers_to_record string, payload binary"""

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout settings. The same pages and settings always produce identical files.

    Each shard holds about `shard_bytes` of uncompressed records, subject to `min_shards` and `max_shards`. A file rolls
    over before a record would push it past `file_bytes`. Identical payloads of at least `revisit_bytes` are
    deduplicated. Pages have no capture timestamp, so every record uses `date`.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 8_000_000_000
    min_shards: int = 64
    max_shards: int = 65536
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    level: int = 6


class _AtomicArchiveFile:
    """An archive file that is written to a temporary path and renamed on commit."""

    def __init__(self, folder: str, shard: int, part: int, settings: ArchiveSettings):
        self._system, self._folder = FileSystem.from_uri(folder)
        self._name = f"pages-{shard:05d}-{part:05d}.warc.gz"
        self._shard = shard
        self.part = part
        self._temporary = f"{self._folder}/.{self._name}.{uuid.uuid4().hex}.open"
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._hash = hashlib.sha256()
        self.size = 0
        self._records = 0
        self._first = None
        self._last = None
        self._write(build_warcinfo_member(self._name, settings.date, settings.level))

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)

    def add(self, page_id: int | None, member: bytes) -> None:
        self._write(member)
        self._first, self._last = self._first if self._records else page_id, page_id
        self._records += 1

    def commit(self) -> tuple:
        """Close the file, move it to its final path and return its manifest row."""
        self._stream.close()
        self._system.move(self._temporary, f"{self._folder}/{self._name}")
        file_stats = self._records, self.size, self._hash.hexdigest()
        return self._name, self._shard, self.part, *file_stats, self._first, self._last


def _iter_gzip_members(
    rows: Iterator[tuple], settings: ArchiveSettings
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and gzip member of each page in a sorted shard. Revisit markers must precede their page."""
    for (page_id, url, _), page_rows in groupby(rows, itemgetter(1, 2, 3)):
        original, occurrence = None, 0
        for *_, payload, revisit_marker in page_rows:
            if revisit_marker:
                original = PageRef(**revisit_marker)
                continue
            yield page_id, build_page_member(
                PageRef(page_id, url),
                occurrence,
                payload,
                original,
                settings.date,
                settings.level,
            )
            occurrence += 1
            if len(payload) >= settings.revisit_bytes:
                original = original or PageRef(page_id, url)


def _write_shards(
    rows: Iterator[tuple], folder: str, settings: ArchiveSettings
) -> Iterator[tuple]:
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        file = None
        for page_id, member in _iter_gzip_members(shard_rows, settings):
            if file is None:
                file = _AtomicArchiveFile(folder, shard, 0, settings)
            elif file.size + len(member) > settings.file_bytes:
                yield file.commit()
                file = _AtomicArchiveFile(folder, shard, file.part + 1, settings)
            file.add(page_id, member)
        yield file.commit()


def _compute_shard_boundaries(
    summary_df: DataFrame, settings: ArchiveSettings
) -> np.ndarray:
    """Return the ids at which shards start, estimated from a size-weighted sample of pages.

    Spark's range partitioning samples differently on every run, so sample by a hash of the id to stay deterministic.
    """
    record_bytes = F.col("bytes") + _HEADER_BYTES
    total_bytes = summary_df.select(F.sum(record_bytes)).first()[0] or 0
    num_shards = min(
        max(-(-total_bytes // settings.shard_bytes), settings.min_shards),
        settings.max_shards,
    )
    sample_size = num_shards * _SAMPLES_PER_SHARD
    sample_df = (
        summary_df.filter(uniform(0, "id") * total_bytes < record_bytes * sample_size)
        .filter("id IS NOT NULL")
        .select("id")
        .distinct()
    )
    ids = sample_df.orderBy("id").limit(4 * sample_size).toArrow()["id"].to_numpy()
    return (
        np.unique(ids[np.arange(1, num_shards) * len(ids) // num_shards])
        if len(ids)
        else ids
    )


def _manifest_versions(spark: SparkSession, folder: str) -> VersionStore:
    return VersionStore(spark, files.join(folder, "_manifest"))


def write_archive(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row and return the manifest, with one row per file. Never overwrites a committed archive.

    Among large identical payloads, the row with the highest (id, URL) is written as the response. All others, including
    duplicates of that row, become revisits. Null payloads are written as empty, null or empty URLs as `about:invalid`,
    and null ids sort first. Other columns are ignored, and empty input produces an empty manifest. An interrupted job
    can be rerun on the same folder. Payloads are shuffled once and never split, even if one exceeds the file size limit.
    """
    spark = pages.sparkSession
    manifests = _manifest_versions(pages.sparkSession, folder)
    if manifests.newest():
        raise FileExistsError(f"{folder} already holds an archive")
    hashed_df = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(F.col(url_column).cast("string")).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("hash", F.unhex(F.sha2("payload", 256)))

    summary_df = stored(
        hashed_df.select(
            "id", "url", "hash", F.length("payload").cast("long").alias("bytes")
        )
    )
    large_pages_df = summary_df.filter(F.col("bytes") >= settings.revisit_bytes)
    groups_df = large_pages_df.groupBy("hash").agg(
        *named(original="max(struct(id, url))", size="count(*)")
    )
    groups_df = stored(groups_df.filter("size > 1"))
    duplicates_df = join_salted(
        large_pages_df,
        groups_df,
        "hash",
        "id",
        select_hot_keys(groups_df, "hash", "size"),
    )
    revisit_markers_df = duplicates_df.filter("struct(id, url) != original")
    boundaries = _compute_shard_boundaries(summary_df, settings)

    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        filled_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(boundaries, filled_ids, "right"), pa.int32())

    combined_df = hashed_df.unionByName(
        revisit_markers_df.select("id", "url", "hash", "original"),
        allowMissingColumns=True,
    )
    sharded_df = (
        combined_df.select(
            assign_shard("id").alias("shard"),
            "id",
            "url",
            "hash",
            "payload",
            "original",
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "id", "url", "hash", F.col("original").isNull())
    )
    folder_uri = files.qualify_path(spark, folder)
    with manifests.create("files") as manifest:
        map_rows(
            sharded_df,
            lambda rows: _write_shards(rows, folder_uri, settings),
            MANIFEST_SCHEMA,
        ).write.json(manifest.path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive with their sizes, SHA-256 digests and id ranges."""
    manifest = _manifest_versions(spark, folder).newest()
    if not manifest:
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest.path)


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all response and revisit records of a committed archive, verifying digests and per-file record counts."""
    folder_uri = files.qualify_path(spark, folder)

    def read_files(manifest_rows: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = FileSystem.from_uri(folder_uri)
        for name, expected_count in manifest_rows:
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as archive:
                actual_count = 0
                for record in read_records(archive):
                    actual_count += 1
                    yield name, *(record if payloads else record._replace(payload=None))
            if actual_count != expected_count:
                raise ValueError(
                    f"{name} holds {actual_count} records, but the manifest lists {expected_count}"
                )

    manifest_df = read_manifest(spark, folder).select("file", "records")
    return map_rows(
        manifest_df.repartition(max(manifest_df.count(), 1), "file"),
        read_files,
        RECORDS_SCHEMA,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return the `id`, `url` and full `payload` of every record, resolving each revisit's payload from its response."""
    responses_df = records.filter("record_type = 'response'")
    revisits_df = stored(
        records.filter("record_type = 'revisit'").selectExpr(
            "id", "url", "refers_to_record AS record_id"
        )
    )
    hot_keys = select_hot_keys(
        revisits_df.groupBy("record_id").count(), "record_id", "count"
    )
    resolved_df = join_salted(
        revisits_df,
        responses_df.select("record_id", "payload"),
        "record_id",
        "id",
        hot_keys,
    )
    return responses_df.select("id", "url", "payload").unionByName(
        resolved_df.drop("record_id")
    )
