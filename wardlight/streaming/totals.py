"""Exactly-once merging of micro-batches into running totals stored in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.operators.frames import ROWS_PER_TASK, repartition_if_needed, union_all
from wardlight.session import compute_num_tasks
from wardlight.sources.scratch import checkpoint
from wardlight.sources.versions import KeyedTable

NO_BATCH = "-1L AS _batch"


def merge_batch(
    table: KeyedTable, updates_df: DataFrame, batch_id: int, columns: Sequence[str]
) -> DataFrame:
    """Merge `updates_df`, which must have one row per key, into the table and return it checkpointed.

    `columns` holds SQL expressions for the non-key columns. They can reference the columns of `updates_df` and the
    existing row `_old`, which may be null. Each row records its last applied batch ID in `_batch`, so replays are
    idempotent. For large batches, only rows that may match an existing row are shuffled.
    """
    updates_df = checkpoint(updates_df)
    if num_tasks := compute_num_tasks(table.spark, updates_df.count(), ROWS_PER_TASK):
        maybe_existing_df, new_df = table.known_and_new(updates_df)
        joined_df = union_all(
            [_join_stored_rows(table, checkpoint(maybe_existing_df), num_tasks), new_df]
        )
    else:
        joined_df = _join_stored_rows(table, updates_df)
    unapplied_df = joined_df.filter(f"(_old._batch < {batch_id}) IS NOT FALSE")
    table.upsert(
        unapplied_df.selectExpr(*table.key, *columns, f"{batch_id}L AS _batch")
    )
    return updates_df


def _join_stored_rows(
    table: KeyedTable, updates_df: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    existing_df = table.read(among=updates_df).selectExpr(
        *table.key, "struct(*) AS _old"
    )
    return repartition_if_needed(updates_df, num_tasks, *table.key).join(
        existing_df, table.key, "left"
    )


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*(column for column in rows.columns if column.startswith("_")))
