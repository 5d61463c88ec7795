"""Tests for trends, assessments, comorbidity and escalation triggers against hand-computed values or reference SQL."""

from datetime import datetime

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.deliveries import (
    DAY,
    ONE_MICROSECOND,
    at,
    incident,
    generate_signal_tables,
    write_delivery,
)
from wardlight import cli
from wardlight.domain import HOLDOUT_START
from wardlight.features.assessments import get_latest_mobility
from wardlight.features.blocks import build_window_features
from wardlight.features.comorbidity import COMORBIDITY
from wardlight.features.escalation import (
    EscalationThresholds,
    compute_escalation_triggers,
)
from wardlight.features.matrices import weekly
from wardlight.features.vitals import vital_trends
from wardlight.operators.windows import WindowGrid
from wardlight.plans.escalations import alert_escalations
from wardlight.queries.scoring_sql import ESCALATION_TRIGGERS
from wardlight.sources.records import Records

CUTOFF = at("01-21")


def residents(*resident_ids: str, **overrides) -> list[dict]:
    return [
        {"resident_id": resident_id, "admission_date": at("01-01"), **overrides}
        for resident_id in resident_ids
    ]


def next_day_grid(records) -> WindowGrid:
    return WindowGrid.daily(records.residents, CUTOFF + DAY)


def test_slope_requires_two_timestamps_and_ignores_readings_after_cutoff(deliver):
    readings = [
        ("Pulse", 70, -0.5),
        ("Pulse", 73, 0),
        ("Pulse", 9, 0.1),
        ("Weight", 99, -8),
        ("Weight", 101, -8),
    ]
    readings += [
        ("Pain Level", 50, -7),
        ("Pain Level", 10, -1),
        ("Pain Level", None, -2),
    ]
    vitals = [
        {"vital_type": vital_type, "value": value, "measured_at": CUTOFF + offset * DAY}
        for vital_type, value, offset in readings
    ]
    records = deliver(residents=residents("a"), vitals=vitals)
    expected = [("Pulse", 7, 2, 6), ("Pulse", 14, 2, 6), ("Weight", 14, 2, None)]
    expected += [("Pain Level", 7, 1, None), ("Pain Level", 14, 2, 0)]
    assert_same_rows(
        [
            row[2:]
            for row in vital_trends(
                next_day_grid(records), records.valid("vitals")
            ).collect()
        ],
        expected,
    )


def test_previous_assessment_can_be_in_same_week(deliver):
    responses = [
        ("01-02", "4"),
        ("01-03", "1"),
        ("01-03", "2"),
        ("01-07", "3"),
        ("01-20", "0"),
        ("01-21", "7"),
    ]
    activity = {"activity": "Transfer - Self-Performance"}
    records = deliver(
        residents=residents("a", discharge_date=at("01-29")),
        adl_responses=[
            activity | {"assessment_date": at(day), "response": response}
            for day, response in responses
        ],
    )
    assert [
        row[2:]
        for row in sorted(
            get_latest_mobility(records, weekly().grid(records)).collect()
        )
    ] == [
        (None, 0, None, None, None),
        *[(at("01-07"), 1, 3, at("01-03"), 1.5)] * 2,
        (at("01-20"), 1, 0, at("01-07"), -3),
    ]


def test_conditions_count_once_and_severe_form_supersedes_mild(deliver):
    cases = {
        "failure_and_dementia": (["I50.9", "I110", " f03.90"], 2, 2),
        "diabetes": (["E11.9", "I10", "I25.10"], 1, 1),
        "complications": (["E11.9", "E11.22", "N18.3"], 2, 4),
        "cancer": (["C50.911", "C78.00", "K74.60", "K72.10"], 2, 9),
        "none": ([None, "", "C44.9"], 0, 0),
    }
    diagnoses = [
        {"resident_id": name, "icd_10_code": code, "onset_at": CUTOFF}
        for name in cases
        for code in cases[name][0]
    ]
    records = deliver(residents=residents(*cases), diagnoses=diagnoses)
    features_df = build_window_features(records, next_day_grid(records), [COMORBIDITY])
    expected = [
        (name, n_conditions, charlson_index)
        for name, (_, n_conditions, charlson_index) in cases.items()
    ]
    assert_same_rows(
        features_df.select("resident_id", "n_conditions", "charlson_index"), expected
    )


def test_trigger_boundary_conditions(deliver):
    boundary = CUTOFF - 7 * DAY
    doses = [
        ("a", boundary + ONE_MICROSECOND),
        ("a", CUTOFF),
        ("a", boundary - 7 * DAY),
        ("b", CUTOFF),
        ("b", CUTOFF),
        ("b", boundary),
    ]
    pain_readings = [
        ("a", boundary, 7),
        ("a", CUTOFF, 90),
        ("b", boundary, 8),
        ("b", CUTOFF, 90),
        ("c", CUTOFF, 9),
    ]
    altercations = [
        ("f", "x", boundary + ONE_MICROSECOND),
        ("f", "y", CUTOFF),
        (None, "x", CUTOFF),
        (None, "y", CUTOFF),
    ]
    altercations += [
        ("g", "x", CUTOFF),
        ("g", "x", CUTOFF - DAY),
        ("g", "y", boundary),
        ("g", None, CUTOFF),
    ]
    needs = [("a", CUTOFF), ("b", boundary)]
    records = deliver(
        residents=residents("a")
        + residents("b", facility_id="g")
        + residents("c", facility_id=None),
        needs=[
            {
                "resident_id": resident_id,
                "need_type": "On PSYCHOTROPICS",
                "initiated_at": time,
            }
            for resident_id, time in needs
        ],
        medications=[
            {"resident_id": resident_id, "status": "Refused", "scheduled_at": time}
            for resident_id, time in doses
        ],
        vitals=[
            {
                "resident_id": resident_id,
                "vital_type": "Pain Level",
                "measured_at": time,
                "value": value,
            }
            for resident_id, time, value in pain_readings
        ],
        incidents=[
            incident(time, "Altercation", resident_id, facility_id=facility_id)
            for facility_id, resident_id, time in altercations
        ],
    )
    triggers_df = compute_escalation_triggers(records, next_day_grid(records)).drop(
        "facility_id", "window_start"
    )
    assert_same_rows(
        triggers_df, [("a", 1, 1, 1, 1), ("b", 0, 0, 0, 0), ("c", 0, 0, 0, 0)]
    )
    with pytest.raises(ValueError):
        EscalationThresholds(days=0)


@pytest.mark.parametrize("delivery", ["sample_dir", "odd_dir"])
def test_triggers_match_reference_sql(spark, request, delivery, at_scale):
    records = Records(spark, data_dir := request.getfixturevalue(delivery))
    triggers_df = compute_escalation_triggers(
        records, weekly().grid(records).starting_from(HOLDOUT_START)
    )
    assert_matches_sql(triggers_df, ESCALATION_TRIGGERS, data_dir)


def test_alerts_require_high_propensity_and_trigger_and_rerun_overwrites(
    spark, tmp_path, workspace
):
    """All residents have a psychotropic need; altercations in the scoring period involve low-propensity residents."""
    tables = generate_signal_tables()
    event_date = datetime(2025, 1, 10)
    resident_ids = [row["resident_id"] for row in tables["residents"]]
    tables["needs"] = [
        {
            "resident_id": resident_id,
            "need_type": "psychotropic",
            "initiated_at": event_date,
        }
        for resident_id in resident_ids
    ]
    tables["incidents"] += [
        incident(event_date, "Altercation", resident_id)
        for resident_id in resident_ids[1::4]
    ]
    data_dir = write_delivery(tmp_path / "delivery", **tables)
    rows = alert_escalations(Records(spark, data_dir), workspace).collect()
    assert {row.prone_threshold for row in rows} == {
        rows[0].prone_threshold
    } and 0.1 < rows[0].prone_threshold < 0.25
    assert all(
        row.alert == (row.propensity > row.prone_threshold and 1 in row[3:7])
        for row in rows
    )
    alerted_ids = {row.resident_id for row in rows if row.alert}
    assert set(resident_ids[::4]) <= alerted_ids and len(alerted_ids) < 70
    cli.main(
        [
            "escalations",
            "--days",
            "14",
            "--data",
            data_dir,
            "--workspace",
            workspace.root,
        ]
    )
    assert (
        len(alerted_ids)
        < spark.read.parquet(workspace.path("scores", "escalations")).count()
        <= 2 * len(alerted_ids)
    )
