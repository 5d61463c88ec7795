"""Versioned folders that become visible only once committed, and keyed tables built on them.

Data is never rewritten in place, so an interrupted job leaves the previous state readable and no atomic
rename is required. Each location assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.operators.frames import ROWS_PER_TASK, union_all
from wardlight.operators.sieve import bloom_filter_rows
from wardlight.session import compute_num_tasks
from wardlight.sources import files
from wardlight.sources.buckets import BucketSpec, read_folder
from wardlight.sources.publishing import find_published_path
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import empty_frame

# Maximum number of change sets merged on read before the table is compacted into a single snapshot.
COMPACT_AFTER = 32

_CHANGE = StructType().add("_removed", "boolean").add("_version", "long")


@dataclass(frozen=True)
class TableVersion:
    number: int
    kind: str
    path: str


class VersionStore:
    """Manages version folders named `<root>/<number>-<kind>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _all(self) -> list[TableVersion]:
        matches = (
            re.fullmatch(r"(\d+)-(\w+)", name)
            for name in files.list_names(self.spark, self.root)
        )
        return [
            TableVersion(int(match[1]), match[2], files.join(self.root, match[0]))
            for match in matches
            if match
        ]

    def newest_first(self) -> Iterator[TableVersion]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in reversed(self._all())
            if files.is_complete(self.spark, version.path)
        )

    def newest(self) -> TableVersion | None:
        return next(self.newest_first(), None)

    @contextmanager
    def create(self, kind: str) -> Iterator[TableVersion]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        next_number = max((version.number for version in self._all()), default=0) + 1
        version = TableVersion(
            next_number, kind, files.join(self.root, f"{next_number:09d}-{kind}")
        )
        yield version
        files.mark_complete(self.spark, version.path)


class KeyedTable:
    """A merge-on-read Parquet table with a non-null key, whose upserts write only the changed rows.

    A plain table written at `root` serves as the initial snapshot. Changes are stored as versions under it, so
    overwriting `root` resets the table. If `schema` is given, a table that was never written reads as empty.

    Snapshots are bucketed by `bucket_by`, a subset of the key with few rows per value (default: the full key).
    Pending changes are repartitioned to match those buckets, so reads never shuffle the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schema: StructType | None = None,
        bucket_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.root = find_published_path(spark, root) or root
        self.key = list(key)
        self._schema = schema
        self._bucket_by = bucket_by or self.key
        self._versions = VersionStore(spark, files.join(self.root, "_versions"))

    def _state(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest snapshot and of the change sets written after it."""
        change_paths = []
        for version in self._versions.newest_first():
            if version.kind == "snapshot":
                return version.path, change_paths
            change_paths.append(version.path)
        return (
            self.root if files.is_complete(self.spark, self.root) else None
        ), change_paths

    def exists(self) -> bool:
        return any(self._state())

    def read(
        self, among: DataFrame | None = None, without: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to keys in `among` and excluding keys in `without`."""
        snapshot_path, change_paths = self._state()
        if not (snapshot_path or change_paths or self._schema):
            raise FileNotFoundError(f"no complete table is stored at {self.root}")
        if snapshot_path:
            snapshot_df = read_folder(self.spark, snapshot_path, self._schema)
        else:
            schema = (
                self._schema
                or self.spark.read.parquet(change_paths[0]).drop(*_CHANGE.names).schema
            )
            # limit(0) tells the optimizer that this DataFrame is empty, so joins with it need no shuffle.
            snapshot_df = empty_frame(self.spark, schema).limit(0)
        buckets = snapshot_path and BucketSpec.of(self.spark, snapshot_path)

        def apply_key_filters(rows: DataFrame) -> DataFrame:
            for keys_df, how in ((among, "left_semi"), (without, "left_anti")):
                rows = (
                    rows
                    if keys_df is None
                    else self._sifted(rows, keys_df, how, buckets)
                )
            return rows

        if not change_paths:
            return apply_key_filters(snapshot_df)
        candidates_df = changes_df = self.spark.read.schema(
            StructType([*snapshot_df.schema, *_CHANGE])
        ).parquet(*change_paths)
        current_dfs = [
            apply_key_filters(
                self._sifted(snapshot_df, changes_df, "left_anti", buckets)
            )
        ]
        if num_tasks := compute_num_tasks(
            self.spark, changes_df.count(), ROWS_PER_TASK
        ):
            if among is not None:
                candidates_df = bloom_filter_rows(changes_df, among, self._bucket_by)
            elif without is None:
                multi_version_df, single_version_df = self._parted(
                    changes_df, self._changed_again(changes_df)
                )
                candidates_df = multi_version_df.repartition(
                    num_tasks, *self._bucket_by
                )
                current_dfs.append(single_version_df.filter("NOT _removed"))
        # Filter by key before ranking versions to avoid shuffling the changes of other keys.
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        latest_df = (
            apply_key_filters(candidates_df)
            .selectExpr("*", f"{rank_expr} AS _recency")
            .filter("_recency = 1 AND NOT _removed")
        )
        return union_all(
            df.drop("_recency", *_CHANGE.names) for df in (*current_dfs, latest_df)
        )

    def known_and_new(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows`, without shuffling them, into those whose key may already exist and those that are definitely new."""
        snapshot_path, change_paths = self._state()
        if not (
            paths := [*change_paths, snapshot_path] if snapshot_path else change_paths
        ):
            return rows.limit(0), rows
        existing_df = self.spark.read.schema(
            self._schema or rows.select(*self.key).schema
        ).parquet(*paths)
        candidate_keys_df = bloom_filter_rows(
            existing_df.select(*self._bucket_by), rows, self._bucket_by
        )
        return self._parted(rows, checkpoint(candidate_keys_df))

    def _changed_again(self, changes_df: DataFrame) -> DataFrame:
        """Return the bucket keys that appear in multiple change sets. Only their rows can have a later version."""
        bucket_keys_df = changes_df.groupBy(*self._bucket_by).agg(
            F.expr("min(_version) < max(_version) AS _again")
        )
        return bucket_keys_df.filter("_again")

    def _parted(
        self, rows: DataFrame, bucket_keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return tuple(
            bloom_filter_rows(rows, bucket_keys_df, self._bucket_by, how)
            for how in ("left_semi", "left_anti")
        )

    def _sifted(
        self, rows: DataFrame, keys_df: DataFrame, how: str, buckets: BucketSpec | None
    ) -> DataFrame:
        """Semi- or anti-join `rows` on the key without shuffling bucketed data.

        Spark reshuffles unless the join keys are exactly the bucket columns, so the remaining key columns are
        matched with `array_contains`.
        """
        join_columns, keys_df = (
            (buckets.columns, buckets.deal(keys_df.select(*self.key)))
            if buckets
            else (self.key, keys_df)
        )
        conditions = [f"{column} = _wanted_{column}" for column in join_columns]
        select_exprs = [f"{column} AS _wanted_{column}" for column in join_columns]
        if remaining_columns := [
            column for column in self.key if column not in join_columns
        ]:
            keys_df = keys_df.groupBy(*join_columns).agg(
                F.collect_set(F.struct(*remaining_columns)).alias("_listed")
            )
            conditions.append(
                f"array_contains(_listed, struct({', '.join(remaining_columns)}))"
            )
            select_exprs.append("_listed")
        return rows.join(
            keys_df.selectExpr(*select_exprs), F.expr(" AND ".join(conditions)), how
        )

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the latest snapshot, which a retention job may delete."""
        versions = list(self._versions.newest_first())
        num_retained = next(
            (
                count
                for count, version in enumerate(versions, 1)
                if version.kind == "snapshot"
            ),
            len(versions),
        )
        return [version.path for version in versions[num_retained:]]

    def replace(self, rows: DataFrame) -> None:
        buckets = BucketSpec.by(self.spark, self._bucket_by)
        with self._versions.create("snapshot") as version:
            buckets.write(buckets.deal(rows), version.path)

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert `rows` and delete the `removed` keys in a single commit. Keys must be unique across both inputs."""
        changes_df = rows.selectExpr("*", "false AS _removed")
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.selectExpr(*self.key, "true AS _removed"),
                allowMissingColumns=True,
            )
        with self._versions.create("changes") as version:
            changes_df.selectExpr("*", f"{version.number}L AS _version").write.parquet(
                version.path
            )
        if len(self._state()[1]) >= COMPACT_AFTER:
            self.replace(self.read())
