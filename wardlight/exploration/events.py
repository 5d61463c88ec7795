"""Event statistics: frequency, claim cost and follow-up events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.domain import HISTORY_START, Assumptions
from wardlight.features.blocks import (
    FeatureBlock,
    count,
    get_feature_names,
    build_resident_features,
)
from wardlight.features.history import HISTORY_INCIDENT_TYPES
from wardlight.features.ledger import build_ledger
from wardlight.functions.times import start_of_month
from wardlight.functions.values import equals, literal, named
from wardlight.operators import statistics
from wardlight.operators.backtest import total_by_type
from wardlight.operators.frames import (
    aggregate_rows,
    melt,
    create_local_frame,
    union_all,
    fill_missing_groups,
)
from wardlight.operators.joins import join_nearest
from wardlight.sources.records import Records
from wardlight.sources.schemas import UNPLANNED

TREND_START = datetime(2019, 1, 1)
EPISODE_DAYS = 7
MODELLED_EVENTS = ("fall", "rth", "wound")
# Reported as the class imbalance ratio when a target has no positives.
NO_POSITIVES_SENTINEL = 9999


@dataclass(frozen=True)
class StudyPeriod:
    """An inclusive time range, with the nominal durations used to compute rates."""

    first: datetime = HISTORY_START
    last: datetime = datetime(2025, 1, 31)
    months: int = 19
    years: float = 1.5

    def events(self, records: Records) -> DataFrame:
        return build_ledger(records).filter(
            f"event_time BETWEEN {literal(self.first)} AND {literal(self.last)}"
        )


def event_prevalence(records: Records) -> DataFrame:
    """Compute the share of residents who ever had each event type, and event counts among those affected."""
    type_counts = (
        count(incident_type.lower(), where=equals("incident_type", incident_type))
        for incident_type in HISTORY_INCIDENT_TYPES
    )
    blocks = (
        FeatureBlock("incidents", "incidents", (count("any_incident"), *type_counts)),
        FeatureBlock("transfers", "hospital_transfers", (count("transfer"),)),
    )
    event_groups = get_feature_names(blocks)
    counts = melt(
        build_resident_features(records, blocks),
        [],
        "event_group",
        "events",
        {name: name for name in event_groups},
    )
    summary = statistics.describe(
        counts, ["event_group"], "bigint(nullif(events, 0))", discrete=True
    ).selectExpr(
        "event_group",
        "value_sum AS n_events",
        "value_count AS n_affected",
        "value_count / (value_count + null_count) AS prevalence",
        "value_mean AS mean_events",
        "p50 AS median_events",
        "value_max AS max_events",
    )
    expected_groups = create_local_frame(
        records.spark, [(name,) for name in event_groups], "event_group string"
    )
    return fill_missing_groups(
        summary, expected_groups, zero=["n_events", "n_affected"]
    )


def transfer_profile(records: Records) -> DataFrame:
    """Return a one-row summary of hospital transfers: counts, date range, and unplanned and emergency shares."""
    counts = records.raw("hospital_transfers").agg(
        *named(
            n_transfers="count(*)",
            n_residents="count(DISTINCT resident_id)",
            first_time="min(effective_date)",
            last_time="max(effective_date)",
            n_unplanned=f"count_if({UNPLANNED})",
            n_emergency="count_if(emergency_flag)",
        )
    )
    share_exprs = (
        f"try_divide(n_{transfer_type}, n_transfers) AS {transfer_type}_share"
        for transfer_type in ("unplanned", "emergency")
    )
    return counts.selectExpr("*", *share_exprs)


def monthly_incidents(records: Records, since: datetime = TREND_START) -> DataFrame:
    """Count incidents by calendar month of occurrence. Months with no incidents are omitted."""
    recent_incidents = records.valid("incidents").filter(
        f"occurred_at >= {literal(since)}"
    )
    return recent_incidents.groupBy(*named(month=start_of_month("occurred_at"))).agg(
        *named(n_incidents="count(*)")
    )


def label_feasibility(
    records: Records, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Estimate each target's class balance by comparing its event count with the resident-months in the period."""
    discharge_filter = (
        f"(discharge_date IS NULL OR discharge_date >= {literal(period.first)})"
    )
    active_count = records.residents.filter(
        f"admission_date <= {literal(period.last)} AND {discharge_filter}"
    ).count()
    count_exprs = (
        {
            "event_type": literal(event),
            "n_events": f"count_if({equals('event_type', event)})",
        }
        for event in MODELLED_EVENTS
    )
    resident_months = f"{active_count * period.months}L"
    imbalance_expr = f"coalesce(bigint(bround(try_divide({resident_months} - n_events, n_events))), {NO_POSITIVES_SENTINEL})"
    return aggregate_rows(period.events(records), count_exprs).selectExpr(
        "*",
        f"{active_count}L AS active_residents",
        f"{resident_months} AS resident_months",
        f"try_divide(100 * n_events, {resident_months}) AS positive_pct",
        f"if({resident_months} > 0, {imbalance_expr}, NULL) AS negatives_per_positive",
    )


def claim_exposure(
    records: Records,
    period: StudyPeriod = StudyPeriod(),
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Total events and claim cost by type, with rates and potential intervention savings per 100 resident-years."""
    resident_count = records.residents.count()

    def per_100_resident_years(column: str) -> str:
        return (
            f"try_divide({column} * 100, {resident_count}L) / {literal(period.years)}"
        )

    return total_by_type(period.events(records)).selectExpr(
        "*",
        f"{per_100_resident_years('actual_events')} AS events_per_100_year",
        f"{per_100_resident_years('actual_claim_cost')} AS exposure_per_100_year",
        f"{per_100_resident_years('actual_claim_cost')} * {literal(assumptions.effectiveness)} AS savings_per_100_year",
    )


def transfer_admission_overlap(records: Records, days: int = EPISODE_DAYS) -> DataFrame:
    """Compute the share of transfers followed by an admission within `days`, and of admissions preceded by a transfer."""
    transfers, admissions = (
        records.raw(name).selectExpr("resident_id", "effective_date")
        for name in ("hospital_transfers", "hospital_admissions")
    )
    directions = {
        "transfer_then_admission": (transfers, admissions, True),
        "admission_after_transfer": (admissions, transfers, False),
    }
    return union_all(
        join_nearest(
            left_df,
            right_df,
            "resident_id",
            "effective_date",
            "effective_date",
            days,
            forward,
        ).selectExpr(
            f"{literal(direction)} AS direction",
            "count(*) AS n_rows",
            "count(nearest) AS n_matched",
            "try_divide(count(nearest), count(*)) AS share",
        )
        for direction, (left_df, right_df, forward) in directions.items()
    )


def incident_outcomes(records: Records, days: int = EPISODE_DAYS) -> DataFrame:
    """Join each incident to its injury counts and the first unplanned transfer within the following `days`."""
    incidents = records.valid("incidents").selectExpr(
        "incident_id", "resident_id", "incident_type", "occurred_at"
    )
    unplanned_transfers = records.raw("hospital_transfers").filter(UNPLANNED)
    transfers = unplanned_transfers.selectExpr(
        "resident_id", "effective_date", "transfer_id"
    )
    count_exprs = named(injuries="count(*)", later="count_if(is_post_incident)")
    injury_counts = records.raw("injuries").groupBy("incident_id").agg(*count_exprs)
    with_next_transfer = join_nearest(
        incidents, transfers, "resident_id", "occurred_at", "effective_date", days
    )
    return with_next_transfer.join(injury_counts, "incident_id", "left").selectExpr(
        *incidents.columns,
        "coalesce(injuries, 0L) AS n_injuries",
        "coalesce(later, 0L) AS n_post_incident_injuries",
        "nearest.transfer_id",
        "nearest.effective_date AS transfer_at",
    )
