"""Write and incrementally update a month-partitioned copy of a delivery, so date-range jobs can prune partitions."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from wardlight.functions.times import DateLike, Period, start_of_month, parse_day
from wardlight.functions.values import literal, named
from wardlight.operators.frames import (
    ROWS_PER_TASK,
    repartition_if_needed,
    create_local_frame,
    union_all,
    fill_missing_groups,
)
from wardlight.session import run_concurrently, compute_num_tasks
from wardlight.sources.months import BatchCommit, FileSizePolicy, MonthPartitionedTable
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES

_SPAN_AGGREGATES = {
    "n_ids": "count(DISTINCT id)",
    "first_time": "min(time)",
    "last_time": "max(time)",
}
_UPDATE_SUMMARY_SCHEMA = "source string, n_added bigint, n_withdrawn bigint, n_rewritten bigint, files_replaced int"


def write_monthly_store(records: Records, store_path: str) -> Records:
    """Copy all tables in full to a month-partitioned store, which any job can read in place of the delivery.

    Retracted, planned, duplicate and undated rows are preserved. Each table is replaced only once its copy is complete.
    """

    def copy_table(name: str) -> None:
        MonthPartitionedTable(records.spark, store_path, name).replace(
            records.delivered(name)
        )

    records.check(TABLES)
    run_concurrently(records.spark, [partial(copy_table, name) for name in TABLES])
    return Records(records.spark, store_path)


def update_store(
    store_path: str,
    batch_id: str,
    arrived: Records,
    withdrawn: Records | None = None,
    sizes: FileSizePolicy = FileSizePolicy(),
) -> DataFrame:
    """Apply a batch to a month-partitioned store. Cost scales with the new rows and the files holding corrected rows.

    `arrived` and `withdrawn` may omit any table. As in a daily run, `withdrawn` holds earlier rows as originally
    entered, and the new version of an updated row goes in `arrived`. Residents are upserted and need no withdrawal.
    No table changes unless the batch is valid for all of them. Each table applies a `batch_id` only once, so the
    update is idempotent; an interrupted update must be rerun. Returns a summary of the changes to each table.
    """
    spark, withdrawn = arrived.spark, withdrawn or Records(arrived.spark)
    tables = [MonthPartitionedTable(spark, store_path, name, sizes) for name in TABLES]
    run_concurrently(spark, [table.finish for table in tables])
    for records in (arrived, withdrawn):
        records.check(filter(records.has, TABLES))

    def prepare_commit(table: MonthPartitionedTable) -> BatchCommit:
        insert_df = arrived.delivered(table.name) if arrived.has(table.name) else None
        delete_dfs = [withdrawn.raw(table.name)] if withdrawn.has(table.name) else []
        if table.name == "residents" and insert_df is not None:
            delete_dfs.append(
                Records(spark, store_path).residents.join(
                    insert_df, "resident_id", "left_semi"
                )
            )
        return table.prepare(
            batch_id, insert_df, union_all(delete_dfs) if delete_dfs else None
        )

    affected_tables = [
        table
        for table in tables
        if arrived.has(table.name) or withdrawn.has(table.name)
    ]
    pending_tables = [table for table in affected_tables if not table.applied(batch_id)]
    for table, prepared_commit in zip(
        pending_tables,
        run_concurrently(
            spark, [partial(prepare_commit, table) for table in pending_tables]
        ),
        strict=True,
    ):
        table.decide(prepared_commit)
    run_concurrently(spark, [table.finish for table in pending_tables])
    commits = {table.name: table.applied(batch_id) for table in affected_tables}
    rows = [
        {"source": name, "files_replaced": len(commit.replaced), **asdict(commit)}
        for name, commit in commits.items()
    ]
    return create_local_frame(spark, rows, _UPDATE_SUMMARY_SCHEMA)


def profile_months(records: Records) -> DataFrame:
    """Return the row count, distinct id count, time span and non-retracted count (`n_valid`) per table and month."""
    ids_df = _union_ids_and_times(records)
    # Ids are nearly unique, so partial aggregation before the shuffle would only waste memory.
    ids_df = repartition_if_needed(
        ids_df, compute_num_tasks(records.spark, ids_df.count(), ROWS_PER_TASK), "id"
    )
    by_month = ids_df.groupBy("source", *named(month=start_of_month("time")))
    return by_month.agg(
        *named(n_rows="count(*)", **_SPAN_AGGREGATES, n_valid="count_if(valid)")
    )


def partition_delivery(records: Records, store_path: str) -> DataFrame:
    """Run `write_monthly_store` and read back the row count, distinct id count and time span per table and month."""
    return profile_months(write_monthly_store(records, store_path)).drop("n_valid")


def slice_records(
    records: Records, start: DateLike | None = None, end: DateLike | None = None
) -> Records:
    """Filter records to [start, end), keeping all residents. Without `start`, return the snapshot before `end`."""
    start, end = (day and parse_day(day) for day in (start, end))
    if start and end and start >= end:
        raise ValueError(
            f"the start {start:%Y-%m-%d} must precede the end {end:%Y-%m-%d}"
        )
    table_names = [name for name in TABLES if name != "residents"]
    if start:
        return records.within(Period(start, end), table_names)
    return records.before(end, table_names) if end else records


def summarize_table_spans(records: Records) -> DataFrame:
    """Return each table's row, undated row and distinct id counts, and its first and last timestamp."""
    spans_df = (
        _union_ids_and_times(records)
        .groupBy("source")
        .agg(
            *named(
                n_rows="count(*)",
                n_undated="count_if(time IS NULL)",
                **_SPAN_AGGREGATES,
            )
        )
    )
    sources_df = create_local_frame(
        records.spark, [(name,) for name in TABLES], "source string"
    )
    return fill_missing_groups(
        spans_df, sources_df, zero=("n_rows", "n_undated", "n_ids")
    )


def _union_ids_and_times(records: Records) -> DataFrame:
    return union_all(
        records.raw(name).select(
            *named(
                source=literal(name), id=table.key, time=table.time, valid=table.valid
            )
        )
        for name, table in TABLES.items()
    )
