"""Build the ledger of observed events and their claim costs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.domain import EVENT_TYPES
from wardlight.functions.times import Period
from wardlight.functions.values import is_in, map_lookup
from wardlight.sources.records import Records
from wardlight.sources.schemas import UNPLANNED

TABLES = ("incidents", "hospital_transfers")
# An incident and a transfer can share an ID, so the key includes the event type.
EVENT_KEY = ("event_id", "event_type")
SOURCE_TABLE_EXPR = "if(event_type = 'rth', 'hospital_transfers', 'incidents')"


def build_ledger(
    records: Records, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return incidents and unplanned transfers with their claim costs, optionally filtered to [start, end).

    Either source table may be a streaming DataFrame.
    """
    records = records.within(Period(start, end), TABLES)
    event_type_map = {
        event.incident_type: event.name for event in EVENT_TYPES if event.incident_type
    }
    incidents = (
        records.valid("incidents")
        .filter(is_in("incident_type", event_type_map))
        .selectExpr(
            "incident_id AS event_id",
            "resident_id",
            "facility_id",
            "occurred_at AS event_time",
            f"{map_lookup('incident_type', event_type_map)} AS event_type",
        )
    )
    transfers = (
        records.valid("hospital_transfers")
        .filter(UNPLANNED)
        .selectExpr(
            "transfer_id AS event_id",
            "resident_id",
            "facility_id",
            "effective_date AS event_time",
            "'rth' AS event_type",
        )
    )
    cost_expr = map_lookup(
        "event_type", {event.name: event.claim_cost for event in EVENT_TYPES}
    )
    horizon_expr = map_lookup(
        "event_type", {event.name: event.horizon_days for event in EVENT_TYPES}
    )
    events = incidents.unionByName(transfers)
    return events.selectExpr(
        "*", f"{cost_expr} AS claim_cost", f"smallint({horizon_expr}) AS horizon_days"
    )
