"""Alert policies that select scored windows for staff review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from wardlight.domain import Assumptions, validate_rate
from wardlight.functions.values import literal
from wardlight.operators.ordering import rank_within_groups

# Calibrated scores often tie, so use the window key as a tiebreaker to keep the order deterministic.
ORDER_BY_COST_DESC = ("composite_expected_cost DESC", "window_start", "resident_id")


@dataclass(frozen=True)
class AlertPolicy:
    """Alerts on rows matching the SQL predicate `selects`, which can use per-facility ranks if `ranks` is set."""

    name: str
    selects: str
    ranks: bool = False


def capacity_policy(rate: float) -> AlertPolicy:
    """Build a policy that alerts on the top `rate` fraction of each facility's rows by expected cost.

    The alert count is rounded up and is at least one. It uses decimal arithmetic because 100 * 0.07 in
    floating point would round up to 8.
    """
    validate_rate("capacity rate", rate)
    decimal_rate = Decimal(str(rate))
    percent = f"{(decimal_rate * 100).normalize():f}".zfill(2)
    return AlertPolicy(
        f"top_{percent}pct_per_facility",
        f"position - 1 < greatest(1, group_size * {literal(decimal_rate)})",
        True,
    )


def economic_policy(assumptions: Assumptions = Assumptions()) -> AlertPolicy:
    """Build a policy that alerts on every row whose avoidable claim cost covers the cost of a review."""
    return AlertPolicy(
        "economic_threshold",
        f"composite_expected_cost >= {literal(assumptions.break_even_cost)}",
    )


def standard_policies(assumptions: Assumptions = Assumptions()) -> list[AlertPolicy]:
    return [
        *map(capacity_policy, dict.fromkeys(assumptions.capacity_rates)),
        economic_policy(assumptions),
    ]


def _with_ranks(
    scores_df: DataFrame, policies: Sequence[AlertPolicy], group_cols: Sequence[str]
) -> DataFrame:
    return (
        rank_within_groups(scores_df, group_cols, ORDER_BY_COST_DESC)
        if any(policy.ranks for policy in policies)
        else scores_df
    )


def mark_alerts(
    scores_df: DataFrame,
    policy: AlertPolicy,
    output_col: str,
    group_cols: Sequence[str] = ("facility_id",),
) -> DataFrame:
    """Add a boolean column indicating whether the policy alerts on each row."""
    return _with_ranks(scores_df, [policy], group_cols).selectExpr(
        *scores_df.columns, f"({policy.selects}) IS TRUE AS {output_col}"
    )


def select_alerts(
    scores_df: DataFrame,
    policies: Sequence[AlertPolicy],
    group_cols: Sequence[str] = ("facility_id",),
) -> DataFrame:
    """Return one row per alerted input row and matching `policy`. All capacity policies share one ranking."""
    policy_exprs = ", ".join(
        f"if({policy.selects}, {literal(policy.name)}, NULL)" for policy in policies
    )
    exploded_df = _with_ranks(scores_df, policies, group_cols).selectExpr(
        f"explode(array({policy_exprs})) AS policy", *scores_df.columns
    )
    return exploded_df.filter("policy IS NOT NULL")
