"""Event types with their claim costs, default date boundaries and business assumptions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

HISTORY_START = datetime(2023, 7, 1)
HISTORY_END = datetime(2025, 2, 1)
TEST_START = datetime(2024, 7, 1)
VALIDATION_START = datetime(2024, 11, 1)
HOLDOUT_START = datetime(2025, 1, 1)


@dataclass(frozen=True)
class EventType:
    """An adverse event type with its claim cost and alert horizon."""

    name: str
    label: str
    incident_type: str | None
    claim_cost: float
    horizon_days: int
    scored_by: str


# Average claim cost in dollars and alert horizon per event. This order breaks ties between alert reasons.
EVENT_TYPES = (
    EventType("fall", "Fall", "Fall", 3500.0, 7, "model"),
    EventType("rth", "Return to hospital", None, 20000.0, 7, "model"),
    EventType("wound", "Wound / pressure injury", "Wound", 4000.0, 14, "model"),
    EventType("altercation", "Altercation", "Altercation", 2500.0, 7, "model"),
    EventType("med_error", "Medication error", "Medication Error", 5000.0, 7, "rule"),
    EventType("elopement", "Elopement", "Elopement", 2500.0, 30, "rule"),
)
EVENTS = {event.name: event for event in EVENT_TYPES}


def validate_rate(name: str, value: float) -> None:
    """Raise ValueError if the rate is outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


@dataclass(frozen=True)
class Assumptions:
    """Business assumptions for alert reviews: cost per review, staff capacity and effectiveness.

    Effectiveness is assumed rather than measured, so backtests sweep over a range of values.
    """

    review_cost: float = 100.0
    effectiveness: float = 0.20
    effectiveness_sweep: tuple[float, ...] = (0.15, 0.20, 0.25)
    capacity_rates: tuple[float, ...] = (0.05, 0.10, 0.15, 0.20)
    primary_rate: float = 0.10

    def __post_init__(self) -> None:
        if not 0 <= self.review_cost < math.inf:
            raise ValueError(
                f"review cost must be finite and not negative, got {self.review_cost}"
            )
        for rate in (self.effectiveness, *self.effectiveness_sweep):
            validate_rate("effectiveness", rate)
        for rate in (self.primary_rate, *self.capacity_rates):
            validate_rate("capacity rate", rate)

    @property
    def break_even_cost(self) -> float:
        """The expected claim cost at which a review breaks even, using fractions to avoid floating-point error."""
        if self.effectiveness == 0:
            return math.inf if self.review_cost else 0.0
        return float(
            Fraction(str(self.review_cost)) / Fraction(str(self.effectiveness))
        )
