"""Streaming updates to labels and captured events as incidents and transfers are reported."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from wardlight.domain import Assumptions
from wardlight.features import ledger
from wardlight.features.blocks import FeatureBlock, get_feature_names
from wardlight.functions.values import equals, flag, literal, named
from wardlight.operators.backtest import ScoredPeriod, match_events_to_alerts
from wardlight.operators.frames import union_all
from wardlight.operators.windows import SLOT, WINDOW_KEY, WindowGrid
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import append_new_rows, read_or_empty
from wardlight.sources.versions import KeyedTable
from wardlight.streaming.feed import ParquetFeed, LiveTable, record_key_sql
from wardlight.streaming.totals import NO_BATCH, merge_batch, drop_internal_columns
from wardlight.streaming.withdrawals import TombstoneStore


def maintain_label_table(
    grid: WindowGrid,
    label_blocks: Sequence[FeatureBlock],
    feed: ParquetFeed,
    output: str,
    withdrawals: bool = False,
) -> LiveTable:
    """Incrementally maintain a label table. All windows start at 0, and each batch upserts the windows it affects.

    Each label is stored with its event count, so with `withdrawals` it resets to 0 when its last event is withdrawn.
    To handle skew, the residents with the most events are identified in each batch and distributed across tasks.
    """
    spark = grid.runs.sparkSession
    label_names = get_feature_names(label_blocks)
    table = KeyedTable(spark, output, WINDOW_KEY, bucket_by=["resident_id"])
    if not table.exists():
        zero_exprs = (
            expr for name in label_names for expr in (f"0L AS _{name}", f"0Y AS {name}")
        )
        table.replace(
            grid.windows().selectExpr(*WINDOW_KEY, "window_end", *zero_exprs, NO_BATCH)
        )

    records = feed.streaming(
        Records(spark), dict.fromkeys(block.table for block in label_blocks)
    )
    label_specs = [(block, spec) for block in label_blocks for spec in block.tallies]
    events_df = union_all(
        block.rows(records).selectExpr(
            "resident_id",
            spec.span.start,
            f"{literal(spec.name)} AS label",
            "1L AS _records",
            record_key_sql(block.table),
        )
        for block, spec in label_specs
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.drop("_record"))
        skew_aware_grid = grid.expecting(batch_df)
        matched_df = union_all(
            skew_aware_grid.match(
                batch_df.filter(equals("label", spec.name)), spec.span
            )
            for _, spec in label_specs
        )
        delta_exprs = {
            f"added_{name}": f"sum(if({equals('label', name)}, _records, 0))"
            for name in label_names
        }
        merge_exprs = (
            (
                f"_old._{name} + added_{name} AS _{name}",
                f"{flag(f'_{name} > 0')} AS {name}",
            )
            for name in label_names
        )
        updates_df = grid.with_times(
            matched_df.groupBy(*SLOT).agg(*named(**delta_exprs))
        )
        merge_batch(
            table,
            updates_df,
            batch_id,
            ["window_end", *chain.from_iterable(merge_exprs)],
        )

    stream_df = feed.with_withdrawals(events_df) if withdrawals else events_df
    return LiveTable(
        feed.start(stream_df, process_batch, output),
        lambda: drop_internal_columns(table.read()),
    )


def track_captures(
    alerts_df: DataFrame,
    period: ScoredPeriod,
    feed: ParquetFeed,
    output: str,
    assumptions: Assumptions = Assumptions(),
    withdrawals: bool = False,
) -> LiveTable:
    """Append events in the period that were preceded by a stored alert to `<output>/captures`, skipping duplicates.

    With `withdrawals`, the result excludes captures of withdrawn events, so no alert is credited for them.
    """
    spark = alerts_df.sparkSession
    captures_path = files.join(output, "captures")
    tombstones = TombstoneStore(spark, output)
    events_df = period.events(
        ledger.build_ledger(feed.streaming(Records(spark), ledger.TABLES))
    )
    schema = match_events_to_alerts(
        alerts_df, events_df, assumptions.effectiveness
    ).schema

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reported_df = tombstones.note(batch_df)[0] if withdrawals else batch_df
        append_new_rows(
            match_events_to_alerts(alerts_df, reported_df, assumptions.effectiveness),
            captures_path,
            ["policy", *ledger.EVENT_KEY],
        )

    def read_captures() -> DataFrame:
        return tombstones.standing(
            read_or_empty(spark, captures_path, schema),
            ledger.SOURCE_TABLE_EXPR,
            "event_id",
        )

    stream_df = (
        feed.beside_withdrawals(events_df, ledger.TABLES) if withdrawals else events_df
    )
    return LiveTable(feed.start(stream_df, process_batch, output), read_captures)
