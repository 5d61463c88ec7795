"""Streaming updates to the rule flags, scores and action queue for the residents present on a given date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.features import ledger, rules
from wardlight.features.blocks import (
    FeatureBlock,
    build_aggregation_inputs,
    finalize_features,
    build_window_features,
)
from wardlight.features.matrices import SCORING_BLOCKS
from wardlight.functions.times import DateLike, parse_day
from wardlight.operators.alerts import AlertPolicy
from wardlight.operators.frames import union_all
from wardlight.operators.tallies import merge_count_rows, build_count_rows
from wardlight.operators.windows import WINDOW_COLUMNS, WindowGrid
from wardlight.plans.queues import export_queue, queue_candidates
from wardlight.plans.scoring import ResidentHistory, Scorer, ScoringOptions
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.tables import (
    DatePartitionedTable,
    empty_frame,
    read_csv,
    read_or_empty,
    write_table,
)
from wardlight.sources.versions import KeyedTable
from wardlight.sources.workspace import Workspace
from wardlight.streaming.feed import ParquetFeed, LiveTable, record_key_sql
from wardlight.streaming.totals import NO_BATCH, merge_batch

FeatureTransform = Callable[[DataFrame], DataFrame]

# Wrap the key in a struct so that joins also match when the counted value is null.
_COUNT_KEY_SQL = "struct(resident_id, _tally, _value)"


class _ResidentStateTable:
    """A table with one row per present resident, derived from static and streaming features.

    Features from static tables are computed once. Each batch is aggregated into counts that are added to
    running totals, and only the affected residents are recomputed. With `withdrawals`, a withdrawn row
    is retracted with a negative count, which fully cancels its contribution.
    """

    def __init__(
        self,
        records: Records,
        feed: ParquetFeed,
        streaming_tables: Sequence[str],
        day: datetime,
        blocks: Sequence[FeatureBlock],
        transform: FeatureTransform,
        root: str,
        withdrawals: bool,
    ):
        self._spark = records.spark
        self._derive = transform
        self._blocks = [block for block in blocks if block.table in streaming_tables]
        if not self._blocks or not all(block.tallies for block in self._blocks):
            raise ValueError(
                f"only tables whose rows are counted can arrive as a stream, got {', '.join(streaming_tables)}"
            )
        self.folder = DatePartitionedTable(self._spark, root).path(day)

        grid = WindowGrid.daily(records.residents, day)
        streams = feed.streaming(records, streaming_tables)
        counts_df = union_all(
            build_count_rows(
                build_aggregation_inputs(streams, [block]),
                at=grid,
                keep=[record_key_sql(block.table)],
            )
            for block in self._blocks
        )
        self.stream = (
            feed.with_withdrawals(counts_df) if withdrawals else counts_df
        ).drop("_record")
        static_blocks = [
            block for block in blocks if block.table not in streaming_tables
        ]
        static_features_df = build_window_features(
            records, grid, static_blocks, WINDOW_COLUMNS
        )
        static_features_path = files.join(self.folder, "_fixed_features")
        if not files.is_complete(self._spark, static_features_path):
            write_table(static_features_df, static_features_path)
        self._fixed = read_or_empty(
            self._spark, static_features_path, static_features_df.schema
        )

        initial_df = self._rows(
            self._fixed, empty_frame(self._spark, self.stream.schema)
        )
        self.table = KeyedTable(
            self._spark, self.folder, ["resident_id"], initial_df.schema
        )
        if not self.table.exists():
            self.table.replace(initial_df)
        totals_df = self.stream.selectExpr(
            f"{_COUNT_KEY_SQL} AS _key", "_records", NO_BATCH
        )
        self._totals = KeyedTable(
            self._spark, files.join(self.folder, "_totals"), ["_key"], totals_df.schema
        )

    def _rows(self, residents_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return self._derive(
            finalize_features(
                residents_df, counts_df, self._blocks, residents_df.columns
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's counts into the running totals and recompute the affected residents."""
        deltas_df = merge_count_rows(batch_df).selectExpr(
            f"{_COUNT_KEY_SQL} AS _key", "_records"
        )
        deltas_df = merge_batch(
            self._totals,
            deltas_df,
            batch_id,
            ["_records + coalesce(_old._records, 0) AS _records"],
        )

        affected_ids_df = deltas_df.selectExpr("_key.resident_id").distinct()
        residents_df = self._fixed.join(affected_ids_df, "resident_id", "left_semi")
        counts_df = (
            self._totals.read()
            .selectExpr("_key.*", "_records")
            .join(affected_ids_df, "resident_id", "left_semi")
        )
        self.table.upsert(self._rows(residents_df, counts_df))


def maintain_rule_flags(
    records: Records,
    feed: ParquetFeed,
    as_of: DateLike,
    output: str,
    withdrawals: bool = False,
) -> LiveTable:
    """Re-evaluate both rule sets as doses, incidents, diagnoses and tags arrive or, with `withdrawals`, are withdrawn.

    A flag can be cleared even without withdrawals, because additional doses can lower the missed-dose rate.
    """
    streaming_tables = [table for table in rules.TABLES if table != "residents"]

    def select_flags(features_df: DataFrame) -> DataFrame:
        return features_df.selectExpr("resident_id", *rules.RULE_COLUMNS)

    state = _ResidentStateTable(
        records,
        feed,
        streaming_tables,
        parse_day(as_of),
        rules.RULE_BLOCKS,
        select_flags,
        output,
        withdrawals,
    )
    return LiveTable(
        feed.start(state.stream, state.absorb, state.folder), state.table.read
    )


def maintain_queue(
    records: Records,
    feed: ParquetFeed,
    as_of: DateLike,
    workspace: Workspace,
    policy: AlertPolicy,
    blocks: Sequence[FeatureBlock],
    score_fn: FeatureTransform,
    streaming_tables: Sequence[str] = ledger.TABLES,
    withdrawals: bool = False,
) -> LiveTable:
    """Update a date's action queue as rows of `streaming_tables` arrive or, with `withdrawals`, are withdrawn.

    `score_fn` maps the features of `blocks` to rows with costs and explanations. Only affected residents are
    rescored, but the queue is rebuilt from all residents, since one resident can displace another.
    After each batch, the date's `live_candidates` partition holds every resident's flags, costs and `queued` status.
    A restart must use the same `streaming_tables` and `withdrawals` as the initial run.
    """
    day = parse_day(as_of)
    state = _ResidentStateTable(
        records,
        feed,
        streaming_tables,
        day,
        blocks,
        score_fn,
        workspace.live_scores,
        withdrawals,
    )
    queue_path = workspace.action_queue(day)

    def publish_queue() -> DataFrame:
        candidates_df = queue_candidates(state.table.read(), policy)
        return export_queue(
            DatePartitionedTable(records.spark, workspace.live_candidates).write_day(
                candidates_df, day
            ),
            queue_path,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.absorb(batch_df, batch_id)
        publish_queue()

    schema = publish_queue().schema
    return LiveTable(
        feed.start(state.stream, process_batch, state.folder),
        lambda: read_csv(records.spark, queue_path, schema),
    )


def maintain_model_queue(
    records: Records,
    feed: ParquetFeed,
    as_of: DateLike,
    workspace: Workspace,
    policy: AlertPolicy,
    options: ScoringOptions = ScoringOptions(),
    streaming_tables: Sequence[str] = ledger.TABLES,
    withdrawals: bool = False,
) -> LiveTable:
    """Run `maintain_queue` with the saved models and the rules, using the same scoring as the daily run.

    Lifetime altercation propensities come from `records` and are not updated during the day.
    """
    scorer = Scorer.load(ResidentHistory(records), workspace, parse_day(as_of), options)

    def score_features(features_df: DataFrame) -> DataFrame:
        probability_columns = (f"{event}_probability" for event in scorer.models)
        return scorer.price(
            scorer.predict(features_df).selectExpr(
                *WINDOW_COLUMNS, *probability_columns, *rules.RULE_COLUMNS
            )
        )

    blocks = (*SCORING_BLOCKS, *rules.RULE_BLOCKS)
    return maintain_queue(
        records,
        feed,
        as_of,
        workspace,
        policy,
        blocks,
        score_features,
        streaming_tables,
        withdrawals,
    )
