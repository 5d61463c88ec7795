"""Raw input tables for tests. All residents and clinical records are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlight.sources.schemas import TABLES

DAY = timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(month_day: str) -> datetime:
    """Parse MM-DD, with an optional time of day, as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{month_day}")


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file. By default, each row has a unique id, belongs to resident `a` and is not struck out."""
    columns = TABLES[table].columns
    primary_key = next(iter(columns))
    defaults = {"resident_id": "a", "facility_id": "f", "strikeout": False}
    records = [
        {primary_key: f"{path.stem}-{index}", **defaults, **row}
        for index, row in enumerate(rows)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_delivery(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `output_dir`. Tables that are not provided are written empty."""
    for name in TABLES:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def incident(
    occurred_at: datetime,
    incident_type: str = "Fall",
    resident: str = "a",
    **extra_fields,
) -> dict:
    return {
        "resident_id": resident,
        "incident_type": incident_type,
        "occurred_at": occurred_at,
        **extra_fields,
    }


# Deliberately dirty values: inconsistent casing, padding, near matches, free text and out-of-range readings.
_EDGE_CASE_VALUES = {
    "facility_id": ["big"] * 4 + ["small", "Small", "ü"],
    "vital_type": ["BP - Systolic"] * 2
    + ["Pulse", "O2 sats", "Blood Sugar", "Temperature", "Respiration"]
    + ["Pain Level", "Weight", "Height", "pulse"],
    "value": [
        0.0,
        -0.0,
        0.1,
        0.1,
        7.0,
        72.5,
        98.6,
        120.0,
        13385.0,
        -4.0,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "dystolic_value": [60.0, 80.0],
    "incident_type": ["Fall", "Fall", "Wound"] * 2
    + ["Altercation", "Medication Error", "Elopement", "Choking", " Fall"],
    "icd_10_code": [
        "R26.2",
        "R26.89",
        "M62.81",
        "M6281",
        "F03",
        "F05",
        "G30.1",
        "G31",
        "I10",
        "I50.9",
        "i10",
    ]
    + ["F71", "F20", "F33", "Z99", " E11", ""],
    "admission_status": ["Post Acute", "Chronic Long-Term", "post acute"],
    "need_type": [
        "Fall and WOUND care",
        "malnutrition",
        'Behaviour,\n"mood"',
        "Cognitive",
        "psychotropic é",
        "",
    ],
    "need_category": ["Fall", "Wound", "Nutrition", "Other", "FALL"],
    "severity_status": ["Normal", "Abnormal", "Critical", "critical"],
    "tag_id": [
        "fall_risk",
        "no_fall_risk",
        "pain",
        "pain_free",
        "dementia",
        "elopement_risk",
        "anxiety",
        "Bruise",
    ],
    "description": [f"drug {number}" for number in range(11)] + ["Drug 0", ""],
    "status": ["On Time"] * 12 + ["Late", "Missed", "Refused", "missed"],
    "transfer_reason": ["Other", "other", "Fever", "Pain", ""],
    "activity": [
        "Transfer - Self-Performance",
        "Bed mobility - Self-Performance",
        "Eating - Support",
    ],
    "response": ["0", "1", "2", "3", "4", "7", "n/a", " 2", "3.0", ""],
    "strikeout": [False] * 9 + [True],
    "adl_change": [-1, 0, 2],
    "match_confidence": [0.1, 0.9],
}
_EDGE_CASE_ROW_COUNTS = {
    "vitals": 2500,
    "medications": 2500,
    "incidents": 400,
    "hospital_transfers": 200,
    "diagnoses": 200,
}
_INTERVAL_END_COLUMNS = (
    "resolved_at",
    "ineffective_date",
    "hospital_stay_to",
    "deleted_at",
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small dataset of edge cases.

    Every column except the id is nullable, and most timestamps are on or one microsecond from a window boundary.
    Some intervals end before they start, some rows are duplicated, and a third of all records are skewed to one resident.
    """
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        day = rng.choice(
            [rng.randint(0, 640), rng.randint(20, 50), rng.randint(570, 620)]
        )
        jitter = rng.choice(
            [timedelta()] * 4
            + [
                ONE_MICROSECOND,
                -ONE_MICROSECOND,
                timedelta(hours=12),
                timedelta(hours=2, minutes=30),
            ]
        )
        return datetime(2023, 6, 1) + day * DAY + jitter

    def maybe_null(value, non_null_rate: float = 0.95):
        return value if rng.random() < non_null_rate else None

    residents = []
    for index in range(40):
        admission_date = random_timestamp() - rng.choice([0, 0, 300, 900]) * DAY
        residents.append(
            {
                "resident_id": f"r{index}",
                "facility_id": maybe_null(
                    rng.choice(_EDGE_CASE_VALUES["facility_id"]), 0.85
                ),
                "date_of_birth": maybe_null(
                    random_timestamp()
                    - rng.choice([-900, 25_000, 30_001, 45_000]) * DAY,
                    0.9,
                ),
                "admission_date": maybe_null(admission_date, 0.9),
                "discharge_date": maybe_null(
                    admission_date + rng.choice([-3, 0, 7, 21, 140, 400]) * DAY, 0.45
                ),
                "deceased_date": maybe_null(random_timestamp(), 0.15),
                "outpatient": rng.choice([True, False, None]),
            }
        )
    residents[0] |= {
        "admission_date": datetime(2022, 1, 1),
        "discharge_date": None,
        "deceased_date": None,
    }
    resident_ids = (
        ["r0"] * 20 + [resident["resident_id"] for resident in residents] + ["unknown"]
    )

    def generate_row(table: str, index: int) -> dict:
        event_time, row = random_timestamp(), {}
        for column, dtype in TABLES[table].columns.items():
            if column == TABLES[table].time:
                row[column] = maybe_null(event_time)
            elif dtype == "timestamp_ntz":
                non_null_rate = 0.3 if column in _INTERVAL_END_COLUMNS else 0.95
                row[column] = maybe_null(
                    event_time + rng.choice([-9, 0, 0, 1, 8, 31, 120]) * DAY,
                    non_null_rate,
                )
            else:
                foreign_keys = {
                    "resident_id": resident_ids,
                    "incident_id": [str(rng.randint(0, 450))],
                }
                fallback = [True, False] if dtype == "boolean" else ["x", "X", "y"]
                row[column] = maybe_null(
                    rng.choice((_EDGE_CASE_VALUES | foreign_keys).get(column, fallback))
                )
        return row | {next(iter(row)): str(index)}

    tables = {
        name: [
            generate_row(name, index)
            for index in range(_EDGE_CASE_ROW_COUNTS.get(name, 150))
        ]
        for name in TABLES
        if name != "residents"
    }
    for name in ("vitals", "medications"):
        tables[name] += rng.choices(tables[name], k=150)
    return {"residents": residents, **tables}


def generate_signal_tables(
    num_residents: int = 240, seed: int = 3
) -> dict[str, list[dict]]:
    """Generate a clean dataset in which one diagnosis strongly predicts every event type.

    Stays begin in May 2024, which leaves two time-based folds before the holdout period.
    """
    rng = random.Random(seed)
    tables = {
        name: []
        for name in (
            "residents",
            "diagnoses",
            "incidents",
            "hospital_transfers",
            "vitals",
        )
    }
    for index in range(num_residents):
        resident, admission_date, is_high_risk = (
            f"r{index:03d}",
            at("05-11") + index % 7 * DAY,
            index % 4 == 0,
        )
        tables["residents"].append(
            {
                "resident_id": resident,
                "facility_id": f"f{index % 3}" if index % 50 else None,
                "admission_date": admission_date,
                "date_of_birth": (
                    datetime(1940, 1, 1) + rng.randint(0, 5000) * DAY
                    if index % 9
                    else None
                ),
            }
        )
        if is_high_risk:
            tables["diagnoses"].append(
                {
                    "resident_id": resident,
                    "icd_10_code": "F03",
                    "onset_at": admission_date - 9 * DAY,
                }
            )
        if rng.random() < (0.7 if is_high_risk else 0.05):
            tables["incidents"].append(
                incident(
                    admission_date + rng.randint(0, 260) * DAY, "Altercation", resident
                )
            )
        for week in range(39):
            event_time = admission_date + (7 * week + 2) * DAY
            has_fall, has_wound, has_transfer, has_reading = (
                rng.random() < (0.25 if is_high_risk else 0.02) for _ in range(4)
            )
            tables["incidents"] += [incident(event_time, "Fall", resident)] * has_fall
            tables["incidents"] += [incident(event_time, "Wound", resident)] * has_wound
            tables["hospital_transfers"] += [
                {"resident_id": resident, "effective_date": event_time}
            ] * has_transfer
            reading = {
                "resident_id": resident,
                "vital_type": "Pulse",
                "value": rng.gauss(75, 9),
                "measured_at": event_time,
            }
            tables["vitals"] += [reading] * has_reading
    return tables
