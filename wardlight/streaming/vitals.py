"""Streaming ingestion of vitals and incremental updates to their rolling statistics."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.features.vitals import (
    LONG_FORMAT_KEY,
    LOOKBACKS,
    long_format_columns,
    compute_long_vital_moments,
)
from wardlight.functions.times import DAY, start_of_month, to_micros, within
from wardlight.functions.values import floor_div, is_in
from wardlight.operators.frames import union_all
from wardlight.operators.moments import merge_moments_expr, moments_to_stats_expr
from wardlight.operators.sieve import bloom_filter_rows
from wardlight.operators.windows import WINDOW_KEY, WindowGrid
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.scratch import stored
from wardlight.sources.tables import append_new_rows, empty_frame, read_or_empty
from wardlight.sources.versions import KeyedTable
from wardlight.streaming.feed import ParquetFeed, LiveTable
from wardlight.streaming.journal import BatchJournal
from wardlight.streaming.totals import NO_BATCH, merge_batch, drop_internal_columns
from wardlight.streaming.withdrawals import TombstoneStore

_VALID_READING_FILTER = "resident_id IS NOT NULL AND measured_at IS NOT NULL"
_RECORD_KEY_SQL = "'vitals'", "vital_id"
_SERIES_DAY_KEY = ["resident_id", "vital_type", "_day"]


def ingest_vitals(
    spark: SparkSession, feed: ParquetFeed, output: str, withdrawals: bool = False
) -> LiveTable:
    """Write deduplicated valid readings to `<output>/readings`, and those missing a resident or timestamp to `rejects`.

    A reading can be redelivered at any time, so deduplication uses the stored table rather than streaming
    state. A duplicate has the same date as its original, so only the dates in the batch are scanned.
    With `withdrawals`, the result excludes withdrawn readings, although they remain in storage.
    """
    tombstones = TombstoneStore(spark, output)
    readings_path = files.join(output, "readings")
    rejects_path = files.join(output, "rejects")
    vitals_df = feed.streaming(Records(spark), ["vitals"]).valid("vitals")
    stream_df = vitals_df.selectExpr(
        "* EXCEPT (strikeout)",
        "date(measured_at) AS measured_date",
        f"{start_of_month('measured_at')} AS measured_month",
    )

    def write_readings(batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(_VALID_READING_FILTER)
        dates = [
            row.measured_date
            for row in valid_df.selectExpr("measured_date").distinct().collect()
        ]
        months = {day.replace(day=1) for day in dates}
        date_filter = (
            f"{is_in('measured_month', months)} AND {is_in('measured_date', dates)}"
        )
        append_new_rows(
            valid_df,
            readings_path,
            ["vital_id"],
            date_filter,
            partition="measured_month",
            cluster=["measured_date"],
        )

    def write_rejects(batch_df: DataFrame) -> None:
        append_new_rows(
            batch_df.filter(f"NOT ({_VALID_READING_FILTER})").drop("measured_month"),
            rejects_path,
            ["vital_id"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = tombstones.note(batch_df)[0] if withdrawals else batch_df
        run_concurrently(
            spark,
            [partial(write_readings, incoming_df), partial(write_rejects, incoming_df)],
        )

    def read_ingested() -> DataFrame:
        return tombstones.standing(
            read_or_empty(spark, readings_path, stream_df.schema).drop(
                "measured_month"
            ),
            *_RECORD_KEY_SQL,
        )

    source_df = (
        feed.beside_withdrawals(stream_df, ["vitals"]) if withdrawals else stream_df
    )
    return LiveTable(feed.start(source_df, process_batch, output), read_ingested)


def _moments(
    grid: WindowGrid, readings_df: DataFrame, restated: bool = False
) -> DataFrame:
    projected_df = readings_df.select(
        "resident_id", "vital_type", "value", "measured_at"
    )
    return compute_long_vital_moments(
        grid.expecting(projected_df), projected_df
    ).selectExpr("*", f"{restated} AS restated")


def _recompute_moments_after_withdrawals(
    grid: WindowGrid, batch_df: DataFrame, batch_id: int, output: str
) -> DataFrame:
    """Return a batch's moments, with lookbacks that lost a reading recomputed from the remaining ones and marked `restated`.

    A minimum or maximum cannot be retracted, so every batch appends its readings to a journal. Only readings of the
    same resident and vital type within one lookback of a withdrawn reading are fetched. The join key includes the day
    to reduce skew from high-volume residents.
    """
    spark = batch_df.sparkSession
    max_lookback_days = max(LOOKBACKS)
    tombstones = TombstoneStore(spark, output)
    incoming_df, withdrawals_df = tombstones.note(batch_df)
    valid_df = incoming_df.filter(_VALID_READING_FILTER).selectExpr(
        "*", f"{floor_div(to_micros('measured_at'), DAY)} AS _day"
    )
    journal = BatchJournal(
        spark,
        files.join(output, "_journal"),
        valid_df.schema,
        order=["_day", "vital_id"],
    )
    batch_moments_df = _moments(
        grid, tombstones.standing(journal.add(valid_df, batch_id), *_RECORD_KEY_SQL)
    )
    if withdrawals_df.isEmpty():
        return batch_moments_df

    readings_df = journal.through(batch_id)
    withdrawn_ids_df = withdrawals_df.selectExpr("record_id AS vital_id")
    withdrawn_readings_df = stored(
        bloom_filter_rows(readings_df, withdrawn_ids_df, ["vital_id"]).join(
            withdrawn_ids_df, "vital_id", "left_semi"
        )
    )
    first_day, last_day = withdrawn_readings_df.selectExpr(
        f"min(_day) - {max_lookback_days}", f"max(_day) + {max_lookback_days}"
    ).first()
    if first_day is None:
        return batch_moments_df
    day_range_expr = f"explode(sequence(_day - {max_lookback_days}, _day + {max_lookback_days})) AS _day"
    days_df = (
        withdrawn_readings_df.select(_SERIES_DAY_KEY)
        .distinct()
        .selectExpr("resident_id", "vital_type", day_range_expr)
    )
    nearby_df = bloom_filter_rows(
        readings_df.filter(f"_day BETWEEN {first_day} AND {last_day}"),
        days_df,
        _SERIES_DAY_KEY,
    )
    nearby_df = nearby_df.join(days_df, _SERIES_DAY_KEY, "left_semi")
    recomputed_df = _moments(
        grid, stored(tombstones.standing(nearby_df, *_RECORD_KEY_SQL))
    ).drop("restated")
    join_key = list(LONG_FORMAT_KEY)
    affected_keys_df = stored(
        _moments(grid, withdrawn_readings_df, restated=True).drop("moments")
    )
    return union_all(
        [
            batch_moments_df.join(affected_keys_df, join_key, "left_anti"),
            affected_keys_df.join(recomputed_df, join_key, "left"),
        ]
    )


def maintain_vital_stats(
    grid: WindowGrid,
    feed: ParquetFeed,
    output: str,
    since: datetime | None = None,
    withdrawals: bool = False,
) -> LiveTable:
    """Maintain each window's rolling statistics over readings taken at or after `since`, however late they arrive.

    Each batch is aggregated into moments per window, vital type and lookback, which are merged with the moments stored
    alongside the statistics. State therefore does not grow with the number of readings, and a batch writes only changed
    rows. Skewed residents are detected per batch, so readings from a newly active monitor are spread across tasks at once.

    With `withdrawals`, a withdrawn reading is fully retracted, and a lookback with no remaining readings has no row.
    This requires a column-pruned copy of the readings, whose IDs are scanned by every batch that contains withdrawals.
    """
    spark = grid.runs.sparkSession
    readings_df = (
        feed.streaming(Records(spark), ["vitals"])
        .valid("vitals")
        .filter(within("measured_at", since, None))
    )
    readings_df = readings_df.select(
        "vital_id", "resident_id", "vital_type", "value", "measured_at"
    )
    stat_exprs = long_format_columns(moments_to_stats_expr("_moments"))
    empty_moments_df = compute_long_vital_moments(
        grid, empty_frame(spark, readings_df.schema)
    )
    template_df = empty_moments_df.selectExpr(
        *LONG_FORMAT_KEY, "moments AS _moments", *stat_exprs, NO_BATCH
    )
    table = KeyedTable(
        spark, output, LONG_FORMAT_KEY, template_df.schema, bucket_by=WINDOW_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            _recompute_moments_after_withdrawals(grid, batch_df, batch_id, output)
            if withdrawals
            else _moments(grid, batch_df)
        )
        merge_expr = f"if(restated, moments, {merge_moments_expr('_old._moments', 'moments')}) AS _moments"
        merge_batch(table, updates_df, batch_id, [merge_expr, *stat_exprs])

    def read_stats() -> DataFrame:
        return drop_internal_columns(table.read().filter("value_count IS NOT NULL"))

    stream_df = (
        feed.beside_withdrawals(readings_df, ["vitals"])
        if withdrawals
        else readings_df.drop("vital_id")
    )
    return LiveTable(feed.start(stream_df, process_batch, output), read_stats)
