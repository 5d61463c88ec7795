"""File-based streaming sources for the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.values import is_in, literal
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES

# By default, Spark ignores files whose modification time is more than a week older than the newest file seen.
_UNLIMITED_FILE_AGE = "36500d"

WITHDRAWALS_TABLE = "withdrawals"
WITHDRAWAL_SCHEMA = "table_name string, record_id string"


def record_key_sql(table: str) -> str:
    """Return the SQL for `_record`, the join key between a withdrawal and the rows derived from its source record."""
    return f"struct({literal(table)} AS table_name, {TABLES[table].key} AS record_id) AS _record"


@dataclass(frozen=True)
class ParquetFeed:
    """A streaming source for Parquet files that land in `<folder>/<table>.parquet/`.

    The `withdrawals` table identifies struck-out or deleted rows of the other tables by `table_name` and
    `record_id`. A job polls every `poll_seconds`; if that is unset, it processes all available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def streaming(self, records: Records, tables: Iterable[str]) -> Records:
        """Return `records` with the given tables replaced by streams from this feed."""
        return records.replacing(
            {
                name: self._stream(records.spark, name, TABLES[name].schema)
                for name in tables
            }
        )

    def with_withdrawals(self, counts_df: DataFrame) -> DataFrame:
        """Add retractions to a stream of counts: when a `_record` is withdrawn, emit its rows with `_records` negated.

        Both sides of the join are kept in streaming state, so a withdrawal may arrive before or after its row and may
        be duplicated. The state holds only the rows that the job counts and the withdrawn IDs.
        """
        withdrawals_df = self._withdrawals(counts_df.sparkSession).selectExpr(
            "struct(*) AS _record"
        )
        retractions_df = counts_df.join(
            withdrawals_df.dropDuplicates(), "_record"
        ).withColumn("_records", -F.col("_records"))
        return counts_df.unionByName(retractions_df)

    def beside_withdrawals(
        self, stream_df: DataFrame, tables: Iterable[str]
    ) -> DataFrame:
        """Union a stream with the withdrawals for `tables`, as separate rows with `_withdrawn` set. This is stateless."""
        withdrawals_df = self._withdrawals(stream_df.sparkSession).filter(
            f"{is_in('table_name', tables)} AND record_id IS NOT NULL"
        )
        return stream_df.unionByName(
            withdrawals_df.selectExpr("struct(*) AS _withdrawn"),
            allowMissingColumns=True,
        )

    def _withdrawals(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self._path(WITHDRAWALS_TABLE))
        return self._stream(spark, WITHDRAWALS_TABLE, WITHDRAWAL_SCHEMA)

    def _path(self, table: str) -> str:
        return files.join(self.folder, f"{table}.parquet")

    def _stream(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return reader.parquet(self._path(table))

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output: str,
    ) -> StreamingQuery:
        """Start a query that calls `on_batch` for each micro-batch and stores its checkpoint under `output`."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", files.join(output, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the stored result."""
        self.query.awaitTermination()
        return self.read()
