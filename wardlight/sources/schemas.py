"""Schemas, event time columns and validity filters for the raw exports of the care record system."""

from __future__ import annotations

from dataclasses import dataclass

ENTERED_AT = "created_at"
# Columns added to month-partitioned tables: the first day of the event month (the partition column), the event time
# in epoch microseconds (the sort key within each file), and the entry time in epoch microseconds.
LAYOUT_COLUMNS = MONTH, MICROS, ENTERED_MICROS = (
    "event_month",
    "event_micros",
    "entered_micros",
)
# Rows with a null strikeout are not known to be valid, so they are dropped along with retracted rows.
NOT_RETRACTED = "strikeout = false"
# Any transfer not flagged as planned counts as a return to hospital.
UNPLANNED = "(planned_flag = false OR planned_flag IS NULL)"


@dataclass(frozen=True)
class TableSpec:
    """Schema and metadata for a raw table.

    `time` names the event time column, while `created_at` is the entry time. `valid` is a SQL predicate that
    excludes withdrawn rows. With `undated_is_past`, rows with a null event time predate every snapshot.
    """

    name: str
    time: str
    schema: str
    valid: str = "true"
    undated_is_past: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to types, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def key(self) -> str:
        return next(iter(self.columns))


_TABLES = (
    TableSpec(
        "residents",
        "admission_date",
        """resident_id string, facility_id string, date_of_birth timestamp_ntz,
        admission_date timestamp_ntz, discharge_date timestamp_ntz, deceased_date timestamp_ntz,
        outpatient boolean, created_at timestamp_ntz, updated_at timestamp_ntz""",
    ),
    TableSpec(
        "vitals",
        "measured_at",
        """vital_id string, resident_id string, facility_id string, vital_type string, value double,
        dystolic_value double, measured_at timestamp_ntz, strikeout boolean, created_at timestamp_ntz""",
        valid=NOT_RETRACTED,
    ),
    TableSpec(
        "incidents",
        "occurred_at",
        """incident_id string, facility_id string, resident_id string, incident_type string,
        incident_location string, occurred_at timestamp_ntz, strikeout boolean, created_at timestamp_ntz""",
        valid=NOT_RETRACTED,
    ),
    TableSpec(
        "diagnoses",
        "onset_at",
        """diagnosis_id string, facility_id string, resident_id string, icd_10_code string,
        onset_at timestamp_ntz, resolved_at timestamp_ntz, strikeout boolean, created_at timestamp_ntz""",
        valid=NOT_RETRACTED,
        undated_is_past=True,
    ),
    TableSpec(
        "hospital_transfers",
        "effective_date",
        """transfer_id string, facility_id string, resident_id string, effective_date timestamp_ntz,
        ineffective_date timestamp_ntz, to_from_type string, transfer_outcome string, stay_purpose string,
        transfer_reason string, planned_flag boolean, emergency_flag boolean, created_at timestamp_ntz""",
    ),
    TableSpec(
        "hospital_admissions",
        "effective_date",
        """admission_id string, facility_id string, resident_id string, effective_date timestamp_ntz,
        ineffective_date timestamp_ntz, admission_status string, emergency_flag string,
        hospital_stay_to timestamp_ntz, created_at timestamp_ntz""",
    ),
    TableSpec(
        "needs",
        "initiated_at",
        """need_id string, resident_id string, facility_id string, care_plan_id string, need_type string,
        need_category string, initiated_at timestamp_ntz, resolved_at timestamp_ntz, strikeout boolean,
        current_row boolean, created_at timestamp_ntz""",
        valid=NOT_RETRACTED,
        undated_is_past=True,
    ),
    TableSpec(
        "lab_reports",
        "reported_at",
        """lab_report_id string, resident_id string, facility_id string, lab_name string, status string,
        severity_status string, reported_at timestamp_ntz, collected_at timestamp_ntz,
        created_at timestamp_ntz""",
    ),
    TableSpec(
        "document_tags",
        "created_at",
        """document_tag_id string, resident_id string, facility_id string, doc_type string, tag_id string,
        match_confidence double, editable boolean, created_at timestamp_ntz, deleted_at timestamp_ntz""",
        valid="deleted_at IS NULL",
    ),
    TableSpec(
        "medications",
        "scheduled_at",
        """medication_id string, resident_id string, facility_id string, description string,
        scheduled_at timestamp_ntz, administered_at timestamp_ntz, status string, created_at timestamp_ntz""",
    ),
    TableSpec(
        "adl_responses",
        "assessment_date",
        """adl_response_id string, resident_id string, facility_id string, assessment_date timestamp_ntz,
        activity string, category string, response string, response_description string,
        response_status string, previous_response string, adl_change bigint, created_at timestamp_ntz""",
    ),
    TableSpec(
        "injuries",
        "created_at",
        """injury_id string, incident_id string, facility_id string, injury_type string,
        injury_location string, is_post_incident boolean, created_at timestamp_ntz""",
    ),
)

TABLES = {table.name: table for table in _TABLES}
# Assessments and injuries are used only for exploratory analysis; the other tables feed features and rules.
SCORING_TABLES = tuple(
    name for name in TABLES if name not in ("adl_responses", "injuries")
)
