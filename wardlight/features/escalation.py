"""Early warning triggers for altercations, based on a recent period and the preceding period of equal length."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlight.features.blocks import (
    FeatureBlock,
    Feature,
    count,
    exists,
    build_window_features,
)
from wardlight.features.vitals import clamp_readings
from wardlight.functions.times import DAY
from wardlight.functions.values import equals, flag, literal, contains_keyword, named
from wardlight.operators.rolling import with_recent_member_count
from wardlight.operators.windows import (
    SLOT,
    WINDOW_COLUMNS,
    Span,
    WindowGrid,
    last_days,
    previous_days,
)
from wardlight.sources.records import Records

TRIGGERS = ("new_psychotropic", "refusal_spike", "pain_spike", "facility_cluster")
TABLES = ("residents", "needs", "medications", "vitals", "incidents")

_PAIN_VITAL_TYPE = "Pain Level"


@dataclass(frozen=True)
class EscalationThresholds:
    """The lookback length in `days` and the thresholds at which the triggers fire."""

    days: int = 7
    more_refusals: int = 2
    pain_rise: float = 3.0
    cluster_residents: int = 2

    def __post_init__(self) -> None:
        if not all(value > 0 for value in vars(self).values()):
            raise ValueError(f"every threshold must be positive, got {self}")


@dataclass(frozen=True)
class _MaxPainBlock(FeatureBlock):
    """Adds the maximum pain level over the last `days` and over the preceding period of equal length."""

    days: int = EscalationThresholds.days

    @property
    def spans(self) -> list[Span]:
        return [last_days(2 * self.days, "measured_at")]

    def attachments(self, records: Records, grid: WindowGrid) -> list[DataFrame]:
        readings = grid.match(
            clamp_readings(self.rows(records, grid), [_PAIN_VITAL_TYPE]), *self.spans
        )
        max_pain_expr = f"max(value) FILTER (WHERE _age {{}} {self.days * DAY}L)".format
        return [
            readings.groupBy(*SLOT).agg(
                *named(recent_pain=max_pain_expr("<"), earlier_pain=max_pain_expr(">="))
            )
        ]


def _build_resident_trigger_blocks(
    thresholds: EscalationThresholds,
) -> tuple[FeatureBlock, ...]:
    new_psychotropic = exists(
        "new_psychotropic", last_days(thresholds.days, "initiated_at")
    )
    refusal_features = (
        count("recent_refusals", last_days(thresholds.days, "scheduled_at")),
        count("earlier_refusals", previous_days(thresholds.days, "scheduled_at")),
        Feature(
            "refusal_spike",
            "tinyint",
            f"recent_refusals - earlier_refusals >= {thresholds.more_refusals}",
        ),
    )
    pain_spike = Feature(
        "pain_spike",
        "tinyint",
        flag(f"recent_pain - earlier_pain >= {literal(float(thresholds.pain_rise))}"),
    )
    return (
        FeatureBlock(
            "psychotropic_care",
            "needs",
            (new_psychotropic,),
            contains_keyword("need_type", "psychotropic"),
        ),
        FeatureBlock(
            "refused_doses",
            "medications",
            refusal_features,
            equals("status", "Refused"),
        ),
        _MaxPainBlock(
            "worst_pain",
            "vitals",
            (pain_spike,),
            equals("vital_type", _PAIN_VITAL_TYPE),
            days=thresholds.days,
        ),
    )


def compute_escalation_triggers(
    records: Records,
    grid: WindowGrid,
    thresholds: EscalationThresholds = EscalationThresholds(),
) -> DataFrame:
    """Compute the four `TRIGGERS` for every window, as 0/1 flags.

    Three are resident-level: a new care need for psychotropic drugs, more refused doses, and increased pain. The
    fourth is facility-level: recent altercations at the facility have involved several residents.
    """
    resident_triggers = build_window_features(
        records, grid, _build_resident_trigger_blocks(thresholds), WINDOW_COLUMNS
    )
    recent_span = last_days(thresholds.days, "occurred_at")
    incidents = records.valid("incidents", grid.needs("occurred_at", [recent_span]))
    altercations = incidents.filter(
        f"{equals('incident_type', 'Altercation')} AND {grid.reaches(recent_span)}"
    )
    with_facility_counts = with_recent_member_count(
        resident_triggers,
        altercations,
        "facility_id",
        "resident_id",
        "occurred_at",
        thresholds.days,
    )
    cluster_expr = f"{flag(f'recent_members >= {thresholds.cluster_residents}')} AS facility_cluster"
    return with_facility_counts.selectExpr(
        "resident_id", "facility_id", "window_start", *TRIGGERS[:-1], cluster_expr
    )
