"""Mobility scores from activities of daily living (ADL) assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions.times import ALL_TIME, Period
from wardlight.functions.values import is_in, named
from wardlight.operators.rolling import with_latest_two_records
from wardlight.operators.windows import WINDOW_KEY, WindowGrid, up_to_cutoff
from wardlight.sources.records import Records

# The ADL activities used to score mobility, and the response scale from independent (0) to dependent (4).
MOBILITY_ACTIVITIES = (
    "Bed mobility - Self-Performance",
    "Transfer - Self-Performance",
    "Walking in room - Self-Performance",
    "Walking in corridor - Self-Performance",
)
DEPENDENCE_RESPONSES = ("0", "1", "2", "3", "4")
MEAN_DEPENDENCE_EXPR = "avg(try_cast(response AS int))"


def get_mobility_responses(records: Records, period: Period = ALL_TIME) -> DataFrame:
    """Return the scored responses for mobility activities, excluding rows with a null resident ID."""
    mobility_filter = f"{is_in('activity', MOBILITY_ACTIVITIES)} AND {is_in('response', DEPENDENCE_RESPONSES)}"
    return records.raw("adl_responses", period).filter(
        f"resident_id IS NOT NULL AND {mobility_filter}"
    )


def get_latest_mobility(records: Records, grid: WindowGrid) -> DataFrame:
    """Return the resident's latest assessment as of each window's cutoff, with the change from the previous one.

    An assessment is a resident's responses with the same timestamp, and its `score` is their mean. The lookback is
    unbounded. If there is no assessment, `n_responses` is 0 and the other values are null.
    """
    responses = get_mobility_responses(
        records, grid.needs("assessment_date", [up_to_cutoff("assessment_date")])
    )
    assessments = responses.groupBy("resident_id", "assessment_date").agg(
        *named(n_responses="count(*)", score=MEAN_DEPENDENCE_EXPR)
    )
    return with_latest_two_records(grid, assessments, "assessment_date").selectExpr(
        *WINDOW_KEY,
        "latest.assessment_date AS assessed_at",
        "coalesce(latest.n_responses, 0L) AS n_responses",
        "latest.score",
        "previous.assessment_date AS previous_assessed_at",
        "latest.score - previous.score AS score_change",
    )
