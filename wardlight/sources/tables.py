"""Read and write Parquet tables, date-partitioned tables and CSV exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.sources import files
from wardlight.sources.buckets import BucketSpec, read_folder
from wardlight.sources.publishing import (
    NO_SUCCESS_MARKER_OPTIONS,
    new_attempt_path,
    find_published_path,
    publishing,
)

# Use standard quoting and preserve whitespace and microseconds so that exports round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns)


def _require_published_path(spark: SparkSession, path: str) -> str:
    published_path = find_published_path(spark, path)
    if not published_path:
        raise FileNotFoundError(f"no complete table is stored at {path}")
    return published_path


def write_table(
    frame: DataFrame,
    path: str,
    partition: str | None = None,
    flat: bool = False,
    **options: str,
) -> DataFrame:
    """Overwrite a Parquet table via a staging folder, and return the written rows.

    The table is partitioned by the `partition` column, unless `flat` disables partitioning for this write.
    Any `options` are passed to the Parquet writer.
    """
    with publishing(frame.sparkSession, path, partition) as staged_path:
        frame.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options).parquet(
            staged_path, partitionBy=None if flat else partition
        )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_bucketed(
    frame: DataFrame, path: str, columns: Sequence[str], count: int | None = None
) -> DataFrame:
    """Like `write_table`, but bucket by `columns` so that joins and aggregations on them avoid a shuffle."""
    bucket_spec = (
        BucketSpec(tuple(columns), count)
        if count
        else BucketSpec.by(frame.sparkSession, columns)
    )
    with publishing(frame.sparkSession, path) as staged_path:
        bucket_spec.write(bucket_spec.deal(frame), staged_path)
    return bucket_spec.read(frame.sparkSession, path, frame.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a fully written Parquet table. Raise if no version has a completion marker."""
    return read_folder(spark, _require_published_path(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_frame(spark, schema)
    )


def append_new_rows(
    rows: DataFrame,
    path: str,
    key_columns: Sequence[str],
    existing_filter: str = "true",
    partition: str | None = None,
    cluster: Sequence[str] = (),
) -> None:
    """Idempotently append one row for each key that is not already in the table.

    `existing_filter` limits which existing rows are checked for matching keys. If `partition` is set, the table is
    partitioned by that column and sorted by `cluster` within partitions, so this lookup can skip unrelated data.
    """
    existing_keys = (
        read_or_empty(rows.sparkSession, path, rows.schema)
        .filter(existing_filter)
        .selectExpr(*key_columns)
    )
    new_df = rows.dropDuplicates(list(key_columns)).join(
        existing_keys, list(key_columns), "left_anti"
    )
    if partition:
        # Rebalancing coalesces each small partition into one file and splits skewed partitions across tasks.
        new_df = new_df.hint("rebalance", partition).sortWithinPartitions(
            partition, *cluster
        )
    new_df.write.mode("append").parquet(path, partitionBy=partition)


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of CSV files with headers via a staging folder, and return the written rows.

    For a sorted DataFrame, part file names follow the sort order. An empty DataFrame still writes its header.
    """
    with publishing(frame.sparkSession, path) as staged_path:
        frame.write.options(**CSV_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS).csv(staged_path)
    return read_csv(frame.sparkSession, path, frame.schema)


def write_report(frame: DataFrame, path: str, *order: str) -> DataFrame:
    """Write a summary as a single CSV part file. Use only for results whose size does not grow with the data."""
    single_partition_df = frame.repartition(1)
    return write_csv(
        (
            single_partition_df.sortWithinPartitions(*order)
            if order
            else single_partition_df
        ),
        path,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a complete export or a single CSV file, validating its header against the schema.

    `nullValue` is a sentinel that is never written, so `""` stays an empty string; an unquoted empty field is null.
    """
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(
            path if files.is_file(spark, path) else _require_published_path(spark, path)
        )
    )


class DatePartitionedTable:
    """A Parquet table partitioned by as-of date. Each partition is read and overwritten independently."""

    PARTITION = "as_of_date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, day: datetime) -> str:
        return files.join(self.root, f"{self.PARTITION}={day:%Y-%m-%d}")

    def has(self, day: datetime) -> bool:
        """Return whether the partition for `day` is fully written."""
        return files.is_complete(self.spark, self.path(day))

    def newest_before(self, day: datetime) -> datetime | None:
        """Return the date of the latest complete partition before `day`, if any."""
        parsed_names = (
            name.partition("=")
            for name in reversed(files.list_names(self.spark, self.root))
        )
        partition_dates = (
            datetime.fromisoformat(value)
            for column, _, value in parsed_names
            if column == self.PARTITION
        )
        return next(
            (
                candidate
                for candidate in partition_dates
                if candidate < day and self.has(candidate)
            ),
            None,
        )

    def write_day(self, rows: DataFrame, day: datetime) -> DataFrame:
        return write_table(rows, self.path(day))

    def write_days(
        self, rows: DataFrame, time_column: str, days: Iterable[datetime]
    ) -> None:
        """Overwrite several partitions in one job, deriving each row's date from `time_column`."""
        with_date_df = rows.selectExpr("*", f"date({time_column}) AS {self.PARTITION}")
        staging_root = new_attempt_path(files.join(self.root, "days"))
        with_date_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            staging_root, partitionBy=self.PARTITION
        )
        for day in days:
            partition_path = DatePartitionedTable(self.spark, staging_root).path(day)
            if files.exists(self.spark, partition_path):
                with publishing(self.spark, self.path(day)) as staged_path:
                    files.move(self.spark, partition_path, staged_path)
            else:
                self.write_day(empty_frame(self.spark, rows.schema), day)

    def read(self, schema: StructType) -> DataFrame:
        """Read all complete partitions."""
        folders = (
            files.join(self.root, name)
            for name in files.list_names(self.spark, self.root)
        )
        complete_folders = [
            folder for folder in folders if files.is_complete(self.spark, folder)
        ]
        return (
            self.spark.read.schema(schema).parquet(*complete_folders)
            if complete_folders
            else empty_frame(self.spark, schema)
        )
