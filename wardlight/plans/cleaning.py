"""Write a cleaned copy of a delivery with invalid and out-of-range rows removed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlight.domain import HISTORY_END, HISTORY_START
from wardlight.functions.times import within
from wardlight.functions.values import named
from wardlight.operators.frames import create_local_frame
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.schemas import SCORING_TABLES, TABLES, UNPLANNED
from wardlight.sources.tables import write_report, write_table

_AUDIT_SCHEMA = "source string, raw_rows bigint, excluded_rows bigint, out_of_range_rows bigint, kept_rows bigint"


def clean_delivery(
    records: Records,
    output: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Write `<output>/<table>.parquet` for every table the jobs use, and return an audit of row counts.

    Retracted rows, deleted tags and planned transfers are excluded, and vitals outside [start, end)
    are dropped as out of range. The remaining rows are written unchanged, including duplicates.

    The output is for analysis only. Jobs need some of the excluded rows, so they read the raw delivery or
    the copy written by `partition_delivery`.
    """

    def clean_table(table_name: str) -> dict:
        is_valid = (
            UNPLANNED
            if table_name == "hospital_transfers"
            else TABLES[table_name].valid
        )
        in_range = (
            within("measured_at", start, end) if table_name == "vitals" else "true"
        )
        cleaned_df = records.raw(table_name).filter(f"{is_valid} AND {in_range}")
        write_table(cleaned_df, files.join(output, f"{table_name}.parquet"))
        count_exprs = named(
            raw_rows="count(*)",
            excluded_rows=f"count_if(({is_valid}) IS NOT TRUE)",
            out_of_range_rows=f"count_if({is_valid} AND ({in_range}) IS NOT TRUE)",
            kept_rows=f"count_if({is_valid} AND {in_range})",
        )
        return {
            "source": table_name,
            **records.raw(table_name).agg(*count_exprs).first().asDict(),
        }

    records.check(SCORING_TABLES)
    audit_rows = run_concurrently(
        records.spark,
        [partial(clean_table, table_name) for table_name in SCORING_TABLES],
    )
    return write_report(
        create_local_frame(records.spark, audit_rows, _AUDIT_SCHEMA),
        files.join(output, "audit"),
        "source",
    )
