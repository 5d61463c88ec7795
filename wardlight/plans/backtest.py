"""Financial backtest of a stored score table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wardlight.domain import Assumptions
from wardlight.features import ledger
from wardlight.operators.backtest import Backtest, get_policy_captures_by_label
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.publishing import find_published_path
from wardlight.sources.records import Records
from wardlight.sources.tables import read_table, write_csv, write_report


def run_backtest(
    records: Records,
    scores_path: str,
    output: str,
    assumptions: Assumptions = Assumptions(),
    score_if_missing: Callable[[], object] | None = None,
) -> DataFrame:
    """Backtest the alert policies and write the results as CSV under `output`, overwriting previous results.

    A missing or partially written score table is an error, unless `score_if_missing` is provided to write it first.
    Returns the summary per policy.
    """
    spark = records.spark
    records.check(ledger.TABLES)
    if score_if_missing and not find_published_path(spark, scores_path):
        score_if_missing()
    backtest = Backtest(
        read_table(spark, scores_path), ledger.build_ledger(records), assumptions
    )
    captured_events_df = backtest.captured_events

    def write_summaries() -> DataFrame:
        write_report(
            backtest.sensitivity,
            files.join(output, "sensitivity"),
            "intervention_effectiveness",
            "policy",
        )
        return write_report(backtest.summary, files.join(output, "summary"), "policy")

    def write_captures_by_type() -> None:
        by_type_df = write_report(
            backtest.by_type,
            files.join(output, "capture_by_type"),
            "policy",
            "event_type",
        )
        write_csv(
            get_policy_captures_by_label(by_type_df, backtest.primary_policy),
            files.join(output, "primary_policy"),
        )

    write_events = partial(
        write_csv, captured_events_df, files.join(output, "captured_events")
    )
    return run_concurrently(
        spark, [write_summaries, write_captures_by_type, write_events]
    )[0]
