"""Run all profiling reports for a new data delivery."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from wardlight.exploration import audit, cohort, delivery, events
from wardlight.exploration.events import StudyPeriod
from wardlight.operators.frames import create_local_frame
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES
from wardlight.sources.tables import write_report, write_table


def audit_delivery(records: Records, output: str) -> DataFrame:
    """Audit every table in a delivery, write the `tables` and `columns` reports under `output`, and return `tables`."""
    spark = records.spark
    audits = run_concurrently(
        spark, [partial(audit.audit_table, records, name) for name in records.names()]
    )
    columns_df = create_local_frame(
        spark,
        [column for _, table_columns in audits for column in table_columns],
        audit.COLUMN_PROFILE_SCHEMA,
    )
    write_report(
        columns_df, files.join(output, "columns"), "table_name", "column_position"
    )
    tables_df = create_local_frame(
        spark, [summary for summary, _ in audits], audit.AUDIT_SCHEMA
    )
    return write_report(tables_df, files.join(output, "tables"), "table_name")


def explore_delivery(
    records: Records,
    output: str,
    period: StudyPeriod = StudyPeriod(),
    every_table: bool = False,
) -> DataFrame:
    """Write one Parquet table per profile under `output` and return an index of the reports.

    If `every_table` is set, the column and null profile also covers exported tables that no job uses.
    """
    profiles = {
        "columns": partial(
            delivery.table_profile, tables=records.names() if every_table else TABLES
        ),
        "categories": delivery.category_counts,
        "top_lists": delivery.top_lists,
        "coverage": delivery.source_coverage,
        "entry_lag": delivery.entry_lag,
        "vitals": cohort.vital_distributions,
        "cohort": cohort.cohort_profile,
        "cohort_histograms": cohort.cohort_histograms,
        "medications": cohort.medication_profile,
        "mobility": cohort.mobility_distribution,
        "transfers": events.transfer_profile,
        "event_prevalence": events.event_prevalence,
        "monthly_incidents": events.monthly_incidents,
        "label_feasibility": partial(events.label_feasibility, period=period),
        "claim_exposure": partial(events.claim_exposure, period=period),
    }

    def write_profile(
        name: str, profile_fn: Callable[[Records], DataFrame]
    ) -> tuple[str, int, str]:
        stored_df = write_table(profile_fn(records), files.join(output, name))
        return name, stored_df.count(), ", ".join(stored_df.columns)

    records.check(TABLES)
    index_rows = run_concurrently(
        records.spark,
        [
            partial(write_profile, name, profile_fn)
            for name, profile_fn in profiles.items()
        ],
    )
    index_df = create_local_frame(
        records.spark, index_rows, "report string, n_rows bigint, columns string"
    )
    return write_report(index_df, files.join(output, "index"), "report")
