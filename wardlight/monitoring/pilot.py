"""Pilot evaluation: a difference-in-differences comparison of actual-to-expected claim costs across facilities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.features.ledger import EVENT_KEY
from wardlight.functions.times import plus_days
from wardlight.functions.values import literal, named
from wardlight.operators.joins import join_preceding
from wardlight.sources.scratch import checkpoint

_WINDOW_DAYS = 7


def claims_ratios(
    scores_df: DataFrame, ledger_df: DataFrame, deployed_at: datetime
) -> DataFrame:
    """Compare each facility's actual-to-expected claim cost ratio before and after deployment with all other facilities.

    Each event is attributed to the resident's latest window starting in the preceding seven days, and to that window's
    facility. Windows that span `deployed_at` are excluded from both periods. Null facility IDs form a single group.
    """
    windows_df = scores_df.selectExpr("resident_id", "facility_id", "window_start")
    events_df = ledger_df.drop("facility_id")
    matched_df = join_preceding(
        events_df,
        windows_df,
        "resident_id",
        "event_time",
        "window_start",
        str(_WINDOW_DAYS),
    )
    latest_window_agg = named(
        latest="max(struct(window_start, facility_id, claim_cost))"
    )
    claims_df = (
        matched_df.groupBy(*EVENT_KEY).agg(*latest_window_agg).select("latest.*")
    )
    expected_df = scores_df.selectExpr(
        "window_start", "facility_id", "1L AS windows", "composite_expected_cost"
    )

    period_conditions = {
        "before": f"{plus_days('window_start', _WINDOW_DAYS)} <= {literal(deployed_at)}",
        "after": f"window_start >= {literal(deployed_at)}",
    }
    metric_cols = {
        "windows": "windows",
        "expected_cost": "composite_expected_cost",
        "actual_cost": "claim_cost",
    }
    sum_exprs = {
        f"{period}_{metric}": f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)"
        for period, condition in period_conditions.items()
        for metric, column in metric_cols.items()
    }
    costs_df = expected_df.unionByName(claims_df, allowMissingColumns=True)
    facility_totals_df = checkpoint(
        costs_df.groupBy("facility_id").agg(*named(**sum_exprs))
    )
    grand_totals = facility_totals_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in sum_exprs)
    ).first()

    def build_others_ratio_expr(period: str) -> str:
        columns = (f"{period}_{metric}" for metric in metric_cols)
        window_count, expected_cost, actual_cost = (
            f"({literal(grand_totals[column])} - {column})" for column in columns
        )
        return (
            f"if({window_count} > 0, try_divide({actual_cost}, {expected_cost}), NULL)"
        )

    def build_facility_exprs(period: str) -> list[str]:
        ratio_expr = f"try_divide({period}_actual_cost, {period}_expected_cost) AS {period}_ratio"
        return [*(f"{period}_{metric}" for metric in metric_cols), ratio_expr]

    return facility_totals_df.selectExpr(
        "facility_id",
        *build_facility_exprs("before"),
        *build_facility_exprs("after"),
        "after_ratio - before_ratio AS ratio_change",
        f"{build_others_ratio_expr('after')} - {build_others_ratio_expr('before')} AS others_ratio_change",
        "ratio_change - others_ratio_change AS net_ratio_change",
    )
