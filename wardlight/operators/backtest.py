"""Financial backtest of alert policies: claims captured by prior alerts, net savings and ROI."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.domain import EVENT_TYPES, Assumptions
from wardlight.functions.times import within
from wardlight.functions.values import (
    equals,
    is_in,
    literal,
    map_lookup,
    named,
    ratio_or_zero,
)
from wardlight.operators.alerts import (
    AlertPolicy,
    capacity_policy,
    select_alerts,
    standard_policies,
)
from wardlight.operators.frames import merge_summaries, create_local_frame
from wardlight.operators.joins import join_preceding
from wardlight.operators.statistics import describe
from wardlight.session import run_concurrently
from wardlight.sources.scratch import checkpoint

ALERT_COLUMNS = (
    "resident_id",
    "facility_id",
    "window_start",
    "composite_expected_cost",
)
_EVENT_COLUMNS = ("event_id", "event_type", "resident_id", "event_time", "claim_cost")


@dataclass(frozen=True)
class ScoredPeriod:
    """The number of scored windows and their time range, from earliest start to latest end."""

    windows: int
    start: datetime | None
    end: datetime | None

    @classmethod
    def of(cls, scores: DataFrame) -> ScoredPeriod:
        return cls(
            *scores.selectExpr(
                "count(*)", "min(window_start)", "max(window_end)"
            ).first()
        )

    def events(self, ledger: DataFrame) -> DataFrame:
        return ledger.filter(
            within("event_time", self.start, self.end) if self.windows else "false"
        )


def total_by_type(events: DataFrame) -> DataFrame:
    """Aggregate `actual_events` and `actual_claim_cost` by event type."""
    return events.groupBy("event_type").agg(
        *named(actual_events="count(*)", actual_claim_cost="sum(claim_cost)")
    )


def match_events_to_alerts(
    alerts: DataFrame, events: DataFrame, effectiveness: float
) -> DataFrame:
    """Return one row per policy and event with a prior alert for the same resident within the event's horizon.

    Any alert can capture any event type. Each event is attributed to the earliest matching alert.
    """
    matches = join_preceding(
        events.selectExpr(*_EVENT_COLUMNS, "horizon_days"),
        alerts.selectExpr("policy", *ALERT_COLUMNS),
        key="resident_id",
        event_time="event_time",
        mark_time="window_start",
        days="horizon_days",
    )
    return (
        matches.groupBy("policy", *_EVENT_COLUMNS)
        .agg(
            *named(
                alert="min(struct(window_start, facility_id, composite_expected_cost))"
            )
        )
        .selectExpr(
            "policy",
            "event_id",
            "event_type",
            "resident_id",
            "alert.facility_id",
            "event_time",
            "claim_cost",
            "alert.window_start AS alert_window_start",
            "alert.composite_expected_cost",
            f"claim_cost * {literal(float(effectiveness))} AS estimated_avoided_claim_cost",
        )
    )


class Backtest:
    """Apply alert policies to a score table and evaluate them against a ledger of observed events.

    Policies and effectiveness rates are represented as rows, so the scores are ranked and joined to
    the events only once. Each result is computed lazily on first access.
    """

    def __init__(
        self,
        scores: DataFrame,
        ledger: DataFrame,
        assumptions: Assumptions = Assumptions(),
    ):
        self.scores = scores
        self.ledger = ledger
        self.assumptions = assumptions
        self.policies = standard_policies(assumptions)

    @cached_property
    def period(self) -> ScoredPeriod:
        return ScoredPeriod.of(self.scores)

    @cached_property
    def _scenarios(self) -> list[tuple[float, str, AlertPolicy]]:
        """(effectiveness, name, policy) tuples. Policies that do not change with the rate are reused."""
        rates = sorted(
            {self.assumptions.effectiveness, *self.assumptions.effectiveness_sweep}
        )
        return [
            (
                rate,
                policy.name,
                (
                    policy
                    if policy in self.policies
                    else replace(policy, name=f"{policy.name} at {rate}")
                ),
            )
            for rate in rates
            for policy in standard_policies(
                replace(self.assumptions, effectiveness=rate)
            )
        ]

    @cached_property
    def _alerts(self) -> DataFrame:
        unique_policies = list(
            dict.fromkeys(policy for _, _, policy in self._scenarios)
        )
        return checkpoint(
            select_alerts(self.scores.selectExpr(*ALERT_COLUMNS), unique_policies)
        )

    @cached_property
    def _captures(self) -> DataFrame:
        alerts, period = run_concurrently(
            self.scores.sparkSession, [lambda: self._alerts, lambda: self.period]
        )
        return checkpoint(
            match_events_to_alerts(
                alerts, period.events(self.ledger), self.assumptions.effectiveness
            )
        )

    @property
    def captured_events(self) -> DataFrame:
        """The events captured by each policy, with the matching alert."""
        return self._captures.filter(
            is_in("policy", (policy.name for policy in self.policies))
        )

    @property
    def by_type(self) -> DataFrame:
        """Actual and captured event counts and costs by policy and event type, including groups with no captures."""
        captured_totals = self.captured_events.groupBy("policy", "event_type").agg(
            *named(captured_events="count(*)", captured_claim_cost="sum(claim_cost)")
        )
        names = ", ".join(literal(policy.name) for policy in self.policies)
        actuals = total_by_type(self.period.events(self.ledger)).selectExpr(
            f"explode(array({names})) AS policy", "*"
        )
        effectiveness = literal(float(self.assumptions.effectiveness))
        # Safe to broadcast: one row per policy and event type.
        return (
            actuals.join(F.broadcast(captured_totals), ["policy", "event_type"], "left")
            .fillna(0)
            .selectExpr(
                "*",
                f"{ratio_or_zero('captured_events', 'actual_events')} AS event_capture_rate",
                f"{ratio_or_zero('captured_claim_cost', 'actual_claim_cost')} AS claim_cost_capture_rate",
                f"captured_claim_cost * {effectiveness} AS estimated_avoided_claim_cost",
            )
        )

    @cached_property
    def sensitivity(self) -> DataFrame:
        """The policy summary for each effectiveness rate in the sweep, including the baseline."""
        spark = self.scores.sparkSession
        captured_totals = self._captures.groupBy("policy").agg(
            *named(captured_events="count(*)", captured_claim_cost="sum(claim_cost)")
        )
        cost_stats = describe(
            self._alerts, ["policy"], "composite_expected_cost"
        ).selectExpr("policy", "value_min AS lowest", "median", "value_sum AS expected")
        alert_counts = self._alerts.groupBy("policy").agg(
            *named(alerts="count(*)", alerted_residents="count(DISTINCT resident_id)")
        )
        policy_stats = merge_summaries(
            [captured_totals, cost_stats, alert_counts], ["policy"]
        )

        rows = [
            (float(rate), name, policy.name) for rate, name, policy in self._scenarios
        ]
        scenarios = create_local_frame(
            spark, rows, "effectiveness double, name string, policy string"
        )
        actuals = (
            self.period.events(self.ledger)
            .selectExpr("count(*)", "coalesce(sum(claim_cost), 0D)")
            .first()
        )
        # Safe to broadcast: one row per distinct policy.
        scenario_stats = scenarios.join(
            F.broadcast(policy_stats), "policy", "left"
        ).fillna(0)
        return checkpoint(self._with_returns(scenario_stats.repartition(1), *actuals))

    def _with_returns(
        self, scenario_stats: DataFrame, actual_events: int, actual_cost: float
    ) -> DataFrame:
        avoided_cost = "captured_claim_cost * effectiveness"
        intervention_cost = f"alerts * {literal(float(self.assumptions.review_cost))}"
        return scenario_stats.selectExpr(
            "int(round(effectiveness * 100)) AS effectiveness_pct",
            "name AS policy",
            f"{self.period.windows}L AS scored_windows",
            "alerts",
            f"{ratio_or_zero('alerts', f'{self.period.windows}L')} AS alert_rate",
            "alerted_residents",
            "lowest AS threshold_min_composite_expected_cost",
            "median AS threshold_median_composite_expected_cost",
            "expected AS expected_claim_cost_alerted",
            "expected * effectiveness AS expected_avoidable_cost_alerted",
            f"{actual_events}L AS actual_events",
            f"{literal(actual_cost)} AS actual_claim_cost",
            "captured_events",
            "captured_claim_cost",
            f"{ratio_or_zero('captured_claim_cost', literal(actual_cost))} AS claim_cost_capture_rate",
            "captured_events * effectiveness AS estimated_prevented_events",
            f"{avoided_cost} AS estimated_avoided_claim_cost",
            f"{intervention_cost} AS intervention_cost",
            f"{avoided_cost} - {intervention_cost} AS estimated_net_savings",
            f"{ratio_or_zero(f'{avoided_cost} - {intervention_cost}', intervention_cost)} AS estimated_roi",
            "effectiveness AS intervention_effectiveness",
        )

    @property
    def summary(self) -> DataFrame:
        """Alert count, captured cost, net savings and ROI per policy, including policies with no alerts."""
        is_baseline = equals(
            "intervention_effectiveness", float(self.assumptions.effectiveness)
        )
        return self.sensitivity.filter(is_baseline).drop("effectiveness_pct")

    @property
    def primary_policy(self) -> AlertPolicy:
        """The capacity policy at the primary rate, or the first policy if that rate is not tested."""
        primary = capacity_policy(self.assumptions.primary_rate)
        return primary if primary in self.policies else self.policies[0]


def get_policy_captures_by_label(by_type: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return a policy's captures by event type with a display `event_label`, sorted by actual cost descending."""
    label_expr = map_lookup(
        "event_type", {event.name: event.label for event in EVENT_TYPES}
    )
    captures = by_type.filter(equals("policy", policy.name)).selectExpr(
        f"{label_expr} AS event_label", "*"
    )
    return captures.orderBy(F.desc("actual_claim_cost"), "event_type")
