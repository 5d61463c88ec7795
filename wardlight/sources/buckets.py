"""Hash-bucketed Parquet directories, which avoid a shuffle in joins and aggregations on the bucket columns.

Spark only tracks bucketing through its catalog. Here each directory stores its own bucket spec, and is registered as a
table in the session's current database only while it is being written or opened. Any session can therefore use it
without a shared metastore, and other readers see a plain Parquet table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.functions.values import literal
from wardlight.sources import files
from wardlight.sources.publishing import NO_SUCCESS_MARKER_OPTIONS

_BUCKET_SPEC_FILE = "_buckets.json"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are left in place."""
    table_name = f"wardlight_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_schema_only(df: DataFrame, path: str) -> None:
    """Write an empty file for bucket 0 so plain readers can infer the schema. Spark writes none for empty input."""
    spark = df.sparkSession
    staging_dir = files.join(path, "_empty")
    df.limit(0).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(staging_dir)
    (file_name,) = (
        file_name
        for file_name in files.list_names(spark, staging_dir)
        if file_name.startswith("part-")
    )
    files.move(
        spark,
        files.join(staging_dir, file_name),
        files.join(path, "part-empty_00000.parquet"),
    )


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout in which rows are hashed on `columns` into `count` buckets."""

    columns: tuple[str, ...]
    count: int

    @classmethod
    def by(cls, spark: SparkSession, columns: Sequence[str]) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition, so rows already shuffled on `columns` do not move."""
        return cls(tuple(columns), int(spark.conf.get("spark.sql.shuffle.partitions")))

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> BucketSpec | None:
        """Load the bucket spec stored in a directory, or return None if it has none."""
        if not files.exists(spark, files.join(path, _BUCKET_SPEC_FILE)):
            return None
        spec = files.read_json(spark, files.join(path, _BUCKET_SPEC_FILE))
        return cls(tuple(spec["columns"]), spec["count"])

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the DataFrame into one partition per bucket."""
        return df.repartition(self.count, *self.columns)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet to a new directory, without a success marker.

        Input that is not already partitioned by bucket (see `deal`) produces one file per task and bucket.
        """
        spark = df.sparkSession
        writer = (
            df.write.format("parquet")
            .bucketBy(self.count, *self.columns)
            .options(**NO_SUCCESS_MARKER_OPTIONS)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(table_name, path=files.to_catalog_location(spark, path))
        if not any(
            file_name.startswith("part-") for file_name in files.list_names(spark, path)
        ):
            _write_schema_only(df, path)
        files.write_json(spark, files.join(path, _BUCKET_SPEC_FILE), asdict(self))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS"
        )
        with _temp_table_name(spark) as table_name:
            location = literal(files.to_catalog_location(spark, path))
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {location}"
            )
            return spark.table(table_name)


def read_folder(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet directory, applying its bucket spec if it has one."""
    if bucket_spec := BucketSpec.of(spark, path):
        return bucket_spec.read(spark, path, schema or spark.read.parquet(path).schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
