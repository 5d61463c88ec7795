"""Tombstones for withdrawn records, for streams that persist their rows and so need not keep them in streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.sources import files
from wardlight.sources.tables import append_new_rows, read_or_empty
from wardlight.streaming.feed import WITHDRAWAL_SCHEMA


class TombstoneStore:
    """Stores the distinct `table_name` and `record_id` pairs withdrawn by a job's feed in `<output>/_withdrawn`.

    Tombstones are applied at read time, so a withdrawal may arrive before or after its row and may be duplicated.
    A row that is redelivered after its withdrawal stays withdrawn.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._path = files.join(output, "_withdrawn")

    def note(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Persist the withdrawals in a `ParquetFeed.beside_withdrawals` batch, and return its data rows and withdrawals."""
        withdrawals_df = batch_df.filter("_withdrawn IS NOT NULL").select(
            "_withdrawn.*"
        )
        if not withdrawals_df.isEmpty():
            append_new_rows(withdrawals_df, self._path, withdrawals_df.columns)
        return batch_df.filter("_withdrawn IS NULL").drop("_withdrawn"), withdrawals_df

    def standing(
        self, df: DataFrame, table_expr: str, record_id_expr: str
    ) -> DataFrame:
        """Filter out withdrawn rows. `table_expr` and `record_id_expr` are SQL for a row's source table and record ID."""
        if not files.exists(self._spark, self._path):
            return df
        tombstones_df = read_or_empty(
            self._spark, self._path, StructType.fromDDL(WITHDRAWAL_SCHEMA)
        )
        return df.join(
            tombstones_df,
            F.expr(f"table_name = {table_expr} AND record_id = {record_id_expr}"),
            "left_anti",
        )
