"""A raw table partitioned by calendar month, with incremental batch updates for new and corrected rows.

New rows are appended as new files in their partitions. Existing files are rewritten only if they contain a withdrawn
row or their partition has too many small files. A batch is staged first, then its commit is recorded as pending so that
an interrupted update can be resumed. Readers reject the table while a commit is pending. Replaced files are kept under
`_staging`. A store assumes a single writer and no readers during an update.

Each batch leaves a commit record in `_batches`, plus a folder with the rows it added and withdrew. Stateful jobs use
these as a change log. A batch folder can be deleted once all of those jobs have processed it.
"""

from __future__ import annotations

import math
import re
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.functions.times import start_of_month, to_micros
from wardlight.functions.values import is_in, literal, named
from wardlight.operators.sieve import bloom_filter_rows
from wardlight.session import run_concurrently, compute_num_tasks
from wardlight.sources import files
from wardlight.sources.publishing import NO_SUCCESS_MARKER_OPTIONS, new_attempt_path
from wardlight.sources.schemas import (
    ENTERED_AT,
    ENTERED_MICROS,
    LAYOUT_COLUMNS,
    MICROS,
    MONTH,
    TABLES,
)
from wardlight.sources.scratch import stored
from wardlight.sources.tables import write_table

_PENDING = "_pending.json"
_BATCHES = "_batches"
_FILES = "files"
_ADDED = "added"
_WITHDRAWN = "withdrawn"
_WITH_AND_WITHOUT = "left_semi", "left_anti"
# Number of full-width rows that one task sorts in memory.
_SORTED_ROWS = 2_000_000
# Maximum number of withdrawn rows per month for which the keys (id and time) are broadcast.
_BROADCAST_ROWS = 250_000
# At or above this fraction of the small-file threshold, rewriting a month in its own job is cheaper than shuffling it.
_OWN_JOB_SHARE = 1 / 8
# Corrections rewrite most files, so use stronger compression than Spark's default.
_PACKED = {"compression": "zstd"}


def require_no_pending_batch(spark: SparkSession, path: str) -> None:
    """Raise if the table at `path` has a partially applied batch."""
    if not files.is_file(spark, path) and files.exists(
        spark, files.join(path, _PENDING)
    ):
        raise FileNotFoundError(f"{path} is partly updated; run that update again")


def _get_partition_folder(file: str) -> str:
    return file.partition("/")[0]


@dataclass(frozen=True)
class FileSizePolicy:
    """Target about `rows` rows per file, and compact a month with more than `most_small` files under `small_bytes`."""

    rows: int = 4_000_000
    small_bytes: int = 16 << 20
    most_small: int = 32


@dataclass(frozen=True)
class BatchCommit:
    """Commit metadata for a batch: the files staged in `folder` supersede the `replaced` files.

    All paths are relative to the table root.
    """

    name: str
    folder: str = ""
    replaced: Sequence[str] = ()
    n_added: int = 0
    n_withdrawn: int = 0
    n_rewritten: int = 0


class MonthPartitionedTable:
    """The table `<store>/<name>.parquet`, partitioned by month.

    Files written together are range-partitioned and sorted by time, so readers can skip row groups and pages using
    their statistics. Rows with the same or a null timestamp are split by id to avoid skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        name: str,
        sizes: FileSizePolicy = FileSizePolicy(),
    ):
        self.spark = spark
        self.name = name
        self.path = files.join(store, f"{name}.parquet")
        self._table = TABLES[name]
        self._sizes = sizes
        self._record = f"struct({self._table.key}, {self._table.time}) AS _record"

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table and reset its batch history once the new data is fully written."""
        row_count = rows.count()
        clustered_df = self._laid_out(
            rows, compute_num_tasks(self.spark, row_count, _SORTED_ROWS)
        )
        # An empty partitioned write produces no files, so write it unpartitioned to preserve the schema.
        write_table(
            clustered_df, self.path, partition=MONTH, flat=not row_count, **_PACKED
        )
        initial_commit = BatchCommit(f"copy-{time.time_ns()}")
        files.write_json(
            self.spark, self._receipt(initial_commit.name), asdict(initial_commit)
        )

    def batches(self) -> list[str]:
        """Return the names of all committed batches, including the initial load."""
        require_no_pending_batch(self.spark, self.path)
        entries = files.list_names(self.spark, files.join(self.path, _BATCHES))
        if not (
            batch_names := [
                entry.removesuffix(".json")
                for entry in entries
                if entry.endswith(".json")
            ]
        ):
            raise ValueError(f"{self.path} is not stored by month")
        return batch_names

    def changes(
        self, batch_names: Iterable[str]
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the added and withdrawn rows of the given batches, each None if there are no such rows."""
        batches = [self.applied(name) for name in batch_names]
        added = [files.join(batch.folder, _ADDED) for batch in batches if batch.n_added]
        withdrawn = [
            files.join(batch.folder, _WITHDRAWN)
            for batch in batches
            if batch.n_withdrawn
        ]
        return tuple(
            self._read(folders, self._table.schema) if folders else None
            for folders in (added, withdrawn)
        )

    def applied(self, name: str) -> BatchCommit | None:
        """Return the commit for the named batch, or None if it has not been applied."""
        return self._plan_at(self._receipt(name))

    def prepare(
        self, name: str, arrived: DataFrame | None, withdrawn: DataFrame | None
    ) -> BatchCommit:
        """Stage a batch without making it visible to readers.

        `withdrawn` rows are matched on id and time, and all duplicates are removed. An unmatched row is an error,
        because its corrected version could otherwise coexist with a stale version that has a different timestamp.
        """
        if not files.is_complete(self.spark, self.path):
            raise FileNotFoundError(f"no complete table is stored at {self.path}")
        existing_df = self.spark.read.parquet(files.escape_glob(self.path))
        if MONTH not in existing_df.columns:
            raise ValueError(f"{self.path} is not stored by month")
        empty_df = existing_df.drop(*LAYOUT_COLUMNS).limit(0)
        arrived = empty_df if arrived is None else arrived
        if mismatched_columns := sorted(
            {column for column, _ in set(arrived.dtypes) ^ set(empty_df.dtypes)}
        ):
            raise ValueError(
                f"the new rows of {self.name} differ from the stored ones in {', '.join(mismatched_columns)}"
            )

        withdrawn_counts, file_sizes = (
            ({}, {}) if withdrawn is None else self._holders(existing_df, withdrawn)
        )
        schema_only_files = [
            entry
            for entry in files.list_names(self.spark, self.path)
            if entry.startswith("part-")
        ]
        files_to_compact = schema_only_files or self._crowding()
        replaced = sorted({*withdrawn_counts, *files_to_compact})
        large_months = self._large_months(
            withdrawn_counts, file_sizes, files_to_compact
        )
        files_to_merge = [
            file for file in replaced if _get_partition_folder(file) not in large_months
        ]
        retained_df = (
            self._read(files_to_merge, empty_df.schema) if files_to_merge else empty_df
        )
        n_added = arrived.count()
        n_withdrawn = sum(withdrawn_counts.values())
        n_rewritten = n_retained = retained_df.count() - sum(
            withdrawn_counts.get(file, 0) for file in files_to_merge
        )
        batch_folder = files.join(_BATCHES, str(time.time_ns()))
        if n_added:
            arrived = self._write(arrived, files.join(batch_folder, _ADDED))
        if n_withdrawn:
            withdrawn_keys = withdrawn.selectExpr(self._record)
            withdrawn_keys = stored(withdrawn_keys) if large_months else withdrawn_keys
            removed_df, retained_df = self._parted(retained_df, withdrawn_keys)
            self._write(removed_df, files.join(batch_folder, _WITHDRAWN))
            rewrite_jobs = [
                partial(
                    self._rewrite, counts, empty_df.schema, withdrawn_keys, batch_folder
                )
                for counts in large_months.values()
            ]
            n_rewritten += sum(run_concurrently(self.spark, rewrite_jobs))

        if num_tasks := math.ceil((n_added + n_retained) / self._sizes.rows):
            self._write(
                self._laid_out(retained_df.unionByName(arrived), num_tasks),
                files.join(batch_folder, _FILES),
                MONTH,
            )
        elif replaced and not n_rewritten and len(replaced) == self._files().count():
            self._write(self._laid_out(empty_df), files.join(batch_folder, _FILES))
        return BatchCommit(
            name, batch_folder, replaced, n_added, n_withdrawn, n_rewritten
        )

    def decide(self, batch: BatchCommit) -> None:
        """Mark a staged batch as pending. This is the commit point: either this run or the next will apply it."""
        commit_path = files.join(self.path, batch.folder, _PENDING)
        files.write_json(self.spark, commit_path, asdict(batch))
        files.move(self.spark, commit_path, files.join(self.path, _PENDING))

    def finish(self) -> None:
        """Apply the remaining steps of the pending batch, if there is one."""
        pending_path = files.join(self.path, _PENDING)
        if not (batch := self._plan_at(pending_path)):
            return
        backup_path = new_attempt_path(self.path)
        staged_path = files.join(self.path, batch.folder, _FILES)
        for file in batch.replaced:
            if files.exists(self.spark, files.join(self.path, file)):
                files.move(
                    self.spark,
                    files.join(self.path, file),
                    files.join(backup_path, file),
                )
        for file in self._parts_below(staged_path):
            files.move(
                self.spark, files.join(staged_path, file), files.join(self.path, file)
            )
        files.move(self.spark, pending_path, self._receipt(batch.name))

    def _with_micros(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "*",
            *named(
                **{
                    MICROS: to_micros(self._table.time),
                    ENTERED_MICROS: to_micros(ENTERED_AT),
                }
            ),
        )

    def _laid_out(self, rows: DataFrame, num_tasks: int | None = None) -> DataFrame:
        range_columns = self._table.time, self._table.key
        partitioned_df = (
            rows.repartitionByRange(num_tasks, *range_columns)
            if num_tasks
            else rows.repartitionByRange(*range_columns)
        )
        with_month_df = self._with_micros(partitioned_df).selectExpr(
            "*", f"{start_of_month(self._table.time)} AS {MONTH}"
        )
        return with_month_df.sortWithinPartitions(MONTH, MICROS)

    def _holders(
        self, held: DataFrame, withdrawn: DataFrame
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Return withdrawn row counts and byte sizes per affected file, scanning only the keys of affected months."""
        months = {
            month
            for (month,) in withdrawn.selectExpr(start_of_month(self._table.time))
            .distinct()
            .collect()
        }
        if not months:
            return {}, {}
        pruned_df = held.filter(
            f"{is_in(MONTH, sorted(months - {None}))} OR ({MONTH} IS NULL AND {None in months})"
        )
        withdrawn_keys = withdrawn.selectExpr(self._record).distinct()
        file_columns = (
            "substring_index(_metadata.file_path, '/', -2) AS file",
            "_metadata.file_size AS length",
        )
        candidates_df = bloom_filter_rows(
            pruned_df.selectExpr(self._record, *file_columns),
            withdrawn.selectExpr(self._record),
            ["_record"],
        )
        matched_df = stored(
            candidates_df.join(withdrawn_keys, "_record", "left_semi")
            .groupBy("_record", "file", "length")
            .count()
        )
        if (
            missing_key := withdrawn_keys.join(matched_df, "_record", "left_anti")
            .select("_record.*")
            .first()
        ):
            raise ValueError(
                f"{self.name} holds no row {missing_key[0]} of the time {missing_key[1]} that could be withdrawn"
            )
        file_stats = matched_df.groupBy("file", "length").sum("count").collect()
        return {file: count for file, _, count in file_stats}, {
            file: length for file, length, _ in file_stats
        }

    def _large_months(
        self,
        withdrawn_counts: Mapping[str, int],
        lengths: Mapping[str, int],
        files_to_compact: Iterable[str],
    ) -> dict[str, dict[str, int]]:
        """Return per-file withdrawn counts for each month that warrants its own job and needs no compaction."""
        counts_by_month = defaultdict(dict)
        for file in sorted(withdrawn_counts):
            counts_by_month[_get_partition_folder(file)][file] = withdrawn_counts[file]
        months_to_compact = set(map(_get_partition_folder, files_to_compact))
        return {
            month: file_counts
            for month, file_counts in counts_by_month.items()
            if month not in months_to_compact
            and sum(map(lengths.get, file_counts))
            >= _OWN_JOB_SHARE * self._sizes.small_bytes
        }

    def _rewrite(
        self,
        withdrawn_counts: Mapping[str, int],
        schema: StructType,
        withdrawn_keys: DataFrame,
        batch_folder: str,
    ) -> int:
        """Stage one month's affected files without their withdrawn rows, and return the number of rows retained.

        The files are already sorted, so no shuffle or sort is needed. If there are too many withdrawn keys to
        broadcast, only the withdrawn rows and the Bloom filter's false positives are shuffled.
        """
        month_folder = _get_partition_folder(min(withdrawn_counts))
        month_start = f"try_cast({literal(month_folder.partition('=')[2])} AS DATE)"
        month_keys = withdrawn_keys.filter(
            f"{start_of_month(f'_record.{self._table.time}')} <=> {month_start}"
        ).distinct()
        rows = self._read(withdrawn_counts, schema)
        if sum(withdrawn_counts.values()) <= _BROADCAST_ROWS:
            keyed_df = rows.selectExpr("*", self._record)
            broadcast_keys = month_keys.hint("broadcast")
            removed_df, retained_df = (
                keyed_df.join(broadcast_keys, "_record", how).drop("_record")
                for how in _WITH_AND_WITHOUT
            )
        else:
            removed_df, retained_df = self._parted(rows, month_keys)
        if (
            n_retained := rows.count()
            - self._write(
                removed_df, files.join(batch_folder, _WITHDRAWN, month_folder)
            ).count()
        ):
            self._write(
                self._with_micros(retained_df),
                files.join(batch_folder, _FILES, month_folder),
            )
        return n_retained

    def _parted(
        self, rows: DataFrame, withdrawn_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into (removed, retained) by `_record`. A Bloom filter lets most retained rows skip the shuffle."""
        keyed_df = rows.selectExpr("*", self._record)
        candidates_df, unmatched_df = (
            bloom_filter_rows(keyed_df, withdrawn_keys, ["_record"], how)
            for how in _WITH_AND_WITHOUT
        )
        removed_df, false_positives_df = (
            candidates_df.join(withdrawn_keys, "_record", how)
            for how in _WITH_AND_WITHOUT
        )
        return removed_df.drop("_record"), unmatched_df.unionByName(
            false_positives_df
        ).drop("_record")

    def _files(self) -> DataFrame:
        """List each data `file` and its `length` without reading its contents."""
        listing_df = self.spark.read.format("binaryFile").load(
            files.escape_glob(self.path)
        )
        return listing_df.selectExpr("substring_index(path, '/', -2) AS file", "length")

    def _crowding(self) -> list[str]:
        """Return the small files in partitions that need compaction."""
        small_files_df = self._files().filter(f"length < {self._sizes.small_bytes}")
        counts_df = small_files_df.selectExpr(
            "file",
            "count(*) OVER (PARTITION BY substring_index(file, '/', 1)) AS fellows",
        )
        return [
            row.file
            for row in counts_df.filter(f"fellows > {self._sizes.most_small}").collect()
        ]

    def _read(
        self, relative_paths: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        """Read files or folders of the table without inferring the month partition column from their paths."""
        paths = (
            files.escape_glob(files.join(self.path, relative_path))
            for relative_path in relative_paths
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(
        self, rows: DataFrame, name: str, partition: str | None = None
    ) -> DataFrame:
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **_PACKED).parquet(
            files.join(self.path, name), "append", partition
        )
        return self._read([name], rows.schema)

    def _parts_below(self, folder: str) -> list[str]:
        part_files = []
        for entry in files.list_names(self.spark, folder):
            if entry.startswith(f"{MONTH}="):
                part_files += [
                    files.join(entry, part)
                    for part in self._parts_below(files.join(folder, entry))
                ]
            elif entry.startswith("part-"):
                part_files.append(entry)
        return part_files

    def _receipt(self, name: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", name, re.ASCII):
            raise ValueError(
                f"a batch is named with letters, digits, dots, dashes and underscores, got {name!r}"
            )
        return files.join(self.path, _BATCHES, f"{name}.json")

    def _plan_at(self, path: str) -> BatchCommit | None:
        return (
            BatchCommit(**files.read_json(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )
