"""Outcome labels for events that occur after the start of a window."""

from __future__ import annotations

from wardlight.domain import EVENTS
from wardlight.features.blocks import FeatureBlock, exists
from wardlight.functions.values import equals
from wardlight.operators.windows import next_days
from wardlight.sources.schemas import TABLES, UNPLANNED


def get_event_source(event: str) -> tuple[str, str]:
    """Return the source table and SQL filter condition for an event."""
    incident_type = EVENTS[event].incident_type
    return (
        ("incidents", equals("incident_type", incident_type))
        if incident_type
        else ("hospital_transfers", UNPLANNED)
    )


def outcome(event: str) -> FeatureBlock:
    """Build the label `<event>_<horizon>d`, which is 1 if the event occurs within its horizon of the window start."""
    table, condition = get_event_source(event)
    horizon_days = EVENTS[event].horizon_days
    label_name = f"{event}_{horizon_days}d"
    return FeatureBlock(
        label_name,
        table,
        (exists(label_name, next_days(horizon_days, TABLES[table].time)),),
        condition,
    )


FALL_LABEL = outcome("fall")
RTH_LABEL = outcome("rth")
WOUND_LABEL = outcome("wound")
