"""Boundary tests for windows, labels, features and rules, with hand-computed expected values."""

import math
from dataclasses import replace
from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import DAY, ONE_MICROSECOND, at, incident
from wardlight.features import history, rules
from wardlight.features.blocks import build_window_features
from wardlight.features.matrices import (
    SCORING_BLOCKS,
    conform_to_schema,
    feature_store_schema,
    fortnightly,
    study,
    weekly,
)
from wardlight.features.vitals import (
    MODEL_CLAMPED_TYPES,
    VITAL_TYPES,
    clamp_readings,
    build_vitals_block,
)
from wardlight.functions.values import literal
from wardlight.operators.windows import WINDOW_COLUMNS, WINDOW_KEY, WindowGrid
from wardlight.sources.records import Records

RESIDENT = [{"admission_date": at("01-01")}]
CUTOFF = at("01-14")


def features_on_january_15(records, *blocks) -> dict:
    rows = build_window_features(
        records, WindowGrid.daily(records.residents, at("01-15")), blocks
    ).collect()
    return {row.resident_id: row for row in rows}


def test_excludes_partial_windows(deliver):
    records = deliver(
        residents=[
            {
                "resident_id": "a",
                "admission_date": at("01-01"),
                "discharge_date": at("01-22"),
            },
            {
                "resident_id": "b",
                "admission_date": at("01-01 12:00"),
                "discharge_date": at("01-08"),
            },
            {"resident_id": "c", "deceased_date": datetime(2023, 7, 20)},
        ]
    )
    weekly_df, fortnightly_df = (
        matrix.grid(records).windows().select(*WINDOW_KEY)
        for matrix in (weekly(), fortnightly())
    )
    assert_same_rows(
        weekly_df, [("a", at("01-01")), ("a", at("01-08")), ("a", at("01-15"))]
    )
    assert_same_rows(fortnightly_df, [("a", at("01-01")), ("c", datetime(2023, 7, 1))])


def test_resident_is_present_from_admission_until_discharge(deliver):
    records = deliver(
        residents=[
            {"resident_id": "arrives", "admission_date": at("01-15")},
            {"resident_id": "later", "admission_date": at("01-15") + ONE_MICROSECOND},
            {
                "resident_id": "leaves",
                "admission_date": at("01-01"),
                "discharge_date": at("01-15"),
            },
            {
                "resident_id": "stays",
                "admission_date": at("01-01"),
                "deceased_date": at("01-15") + ONE_MICROSECOND,
            },
        ]
    )
    assert set(features_on_january_15(records)) == {"arrives", "stays"}


def test_event_at_window_end_labels_next_window(deliver):
    records = deliver(
        residents=RESIDENT, incidents=[incident(at("01-22")), incident(at("01-22"))]
    )
    positive_df = weekly().labelled_windows(records).filter("fall_7d = 1")
    assert [row.window_start for row in positive_df.collect()] == [at("01-22")]


@pytest.mark.parametrize(
    ("clamped", "saturation"), [(MODEL_CLAMPED_TYPES, 9994), (VITAL_TYPES, 100)]
)
def test_clamping_preserves_missing_values(deliver, clamped, saturation):
    readings = [
        ("BP - Systolic", 13385),
        ("O2 sats", 9994),
        ("BP - Systolic", None),
        ("BP - Systolic", math.inf),
    ]
    vitals = deliver(
        vitals=[
            {"vital_type": vital_type, "value": value} for vital_type, value in readings
        ]
    ).raw("vitals")
    assert [row.value for row in clamp_readings(vitals, clamped).collect()] == [
        250,
        saturation,
        None,
        None,
    ]


def test_vital_lookbacks_exclude_start_and_include_cutoff(deliver):
    readings = [
        ("Pulse", 60, at("01-11")),
        ("Pulse", 70, at("01-12")),
        ("Pulse", 90, CUTOFF),
    ]
    readings += [
        ("Pulse", 200, CUTOFF + ONE_MICROSECOND),
        ("Weight", 150, at("01-05")),
        ("Temperature", None, CUTOFF),
    ]
    vitals = [
        {"vital_type": vital_type, "value": value, "measured_at": time}
        for vital_type, value, time in readings
    ]
    row = features_on_january_15(
        deliver(residents=RESIDENT, vitals=vitals), build_vitals_block()
    )["a"]
    assert (row.pulse_count_3d, row.pulse_mean_3d, row.pulse_std_3d) == pytest.approx(
        (2, 80, 14.142136)
    )
    assert (row.pulse_count_7d, row.pulse_mean_7d, row.pulse_std_7d) == pytest.approx(
        (3, 73.333333, 15.275252)
    )
    assert (row.weight_count_7d, row.weight_measured_7d) == (None, 0)
    assert (row.weight_count_14d, row.weight_std_14d, row.weight_measured_14d) == (
        1,
        None,
        1,
    )
    assert (
        row.temperature_count_3d,
        row.temperature_mean_3d,
        row.temperature_measured_3d,
    ) == (0, None, 1)


def test_undated_diagnosis_counts_for_rules_but_not_features(deliver):
    diagnoses = [
        {"icd_10_code": code, "onset_at": at("01-02")}
        for code in ("R26.2", "R26.2", "R26.89", "I10")
    ]
    diagnoses += [
        {"icd_10_code": "G30", "onset_at": at("01-02"), "resolved_at": CUTOFF},
        {"icd_10_code": "F03"},
    ]
    records = deliver(
        residents=[*RESIDENT, {**RESIDENT[0], "resident_id": "b"}], diagnoses=diagnoses
    )
    rows = features_on_january_15(records, history.DIAGNOSES, *rules.RULE_BLOCKS)
    columns = (
        "dx_active_count",
        "dx_chapter_count",
        "dx_fall_G30",
        "dx_fall_risk_score",
        "rule_dementia",
    )
    assert [rows["a"][name] for name in columns] == [3, 2, 0, 1, 1]
    assert [rows["b"][name] for name in columns] == [0, None, None, 0, 0]


def test_history_and_keyword_counts(deliver):
    records = deliver(
        residents=RESIDENT,
        incidents=[
            incident(at("01-07")),
            incident(CUTOFF),
            incident(at("01-10"), "Choking"),
        ],
        needs=[
            {"need_type": text, "initiated_at": at("01-02")}
            for text in ("Fall and wound care", "Pain")
        ],
    )
    row = features_on_january_15(records, history.INCIDENTS, history.NEEDS_BY_KEYWORD)[
        "a"
    ]
    assert (row.hist_fall_7d, row.hist_fall_all, row.hist_incident_total) == (1, 2, 3)
    assert (
        row.needs_open_total,
        row.needs_open_fall,
        row.needs_open_wound,
        row.needs_open_other,
    ) == (2, 1, 1, 0)


def test_late_arriving_admission_counts_only_after_created_at(deliver):
    late_admission = {"effective_date": at("01-10"), "created_at": at("01-16")}
    records = deliver(residents=RESIDENT, hospital_admissions=[late_admission])
    active_df = build_window_features(
        records, weekly().grid(records), [history.ADMISSIONS]
    ).filter("admission_active_any = 1")
    assert active_df.selectExpr("min(window_start)").first()[0] == at("01-22")


def test_dose_rule_boundary_conditions(deliver):
    medications = [*"ABCDEFGH", None, "A"]
    doses = [
        {"description": name, "scheduled_at": at("01-05"), "status": "On Time"}
        for name in medications
    ]
    doses[0]["status"] = "Missed"
    doses[1]["scheduled_at"] = CUTOFF - 14 * DAY
    doses.append(
        {
            "description": "too early",
            "scheduled_at": CUTOFF - 14 * DAY - ONE_MICROSECOND,
            "status": "Missed",
        }
    )
    row = features_on_january_15(
        deliver(residents=RESIDENT, medications=doses), rules.DOSE_ADHERENCE
    )["a"]
    assert (
        row.total_doses_14d,
        row.n_distinct_meds_14d,
        row.rule_polypharmacy,
        row.rule_missed_rate,
    ) == (10, 9, 1, 0)


def test_new_admission_rule_applies_for_90_full_days(deliver):
    admission_dates = {
        "new": at("01-15") - 91 * DAY + ONE_MICROSECOND,
        "settled": at("01-15") - 91 * DAY,
    }
    records = deliver(
        residents=[
            {"resident_id": name, "admission_date": time}
            for name, time in admission_dates.items()
        ]
    )
    rows = features_on_january_15(records, *rules.RULE_BLOCKS)
    assert (rows["new"].rule_new_admission, rows["settled"].rule_new_admission) == (
        1,
        0,
    )


def test_embargo_period_is_configurable(deliver):
    records = deliver(
        residents=RESIDENT, incidents=[incident(at("01-12")), incident(at("01-13"))]
    )
    grid = replace(WindowGrid.daily(records.residents, at("01-15")), embargo_days=3)
    row = build_window_features(
        records, grid, [history.INCIDENTS], WINDOW_COLUMNS
    ).first()
    assert (row.feature_cutoff, row.hist_fall_all) == (at("01-12"), 1)


def test_schemas_do_not_depend_on_data(spark, empty_dir):
    dfs = [
        matrix.build(Records(spark, empty_dir))
        for matrix in (weekly(), fortnightly(), study())
    ]
    assert [len(df.columns) for df in dfs] == [230, 229, 218]
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in feature_store_schema()
    ]
    assert (
        dfs[0].drop("fall_7d", "rth_7d").dtypes
        == dfs[1].drop("wound_14d").dtypes
        == expected_dtypes
    )


def test_no_future_leakage_or_training_serving_skew(spark, odd_dir):
    records = Records(spark, odd_dir)
    day = at("06-29")
    past_records = records.before(
        day - DAY + ONE_MICROSECOND,
        (name for name in weekly().tables if name != "residents"),
    )
    training_rows = (
        weekly()
        .build(records)
        .filter(f"window_start = {literal(day)}")
        .drop("fall_7d", "rth_7d")
        .collect()
    )
    serving_rows = build_window_features(
        past_records,
        WindowGrid.daily(records.residents, day),
        SCORING_BLOCKS,
        WINDOW_COLUMNS,
    ).collect()
    resident_ids = {row.resident_id for row in training_rows}
    assert len(resident_ids) > 3
    assert_same_rows(
        [row for row in serving_rows if row.resident_id in resident_ids], training_rows
    )


def test_point_in_time_features_use_only_rows_created_by_cutoff(spark, odd_dir):
    records = Records(spark, odd_dir)
    day = datetime(2025, 1, 11)
    matrix = weekly()
    cutoff_filter = f"created_at <= {literal(day - DAY)}"
    filtered_records = records.replacing(
        {name: records.raw(name).filter(cutoff_filter) for name in matrix.tables[1:]}
    )

    def collect_features(matrix_spec, source_records):
        return (
            matrix_spec.build(source_records)
            .filter(f"window_start = {literal(day)}")
            .drop(*matrix_spec.label_names)
            .collect()
        )

    point_in_time_rows = collect_features(matrix.as_entered(), records)
    assert_same_rows(point_in_time_rows, collect_features(matrix, filtered_records))
    assert sorted(point_in_time_rows) != sorted(collect_features(matrix, records))


def test_covering_grid_supports_irregular_windows(spark, deliver):
    fall_times = [at("01-03"), at("01-09 06:00"), at("02-01")]
    records = deliver(
        residents=RESIDENT, incidents=[incident(time) for time in fall_times]
    )
    starts = [
        at("01-04"),
        at("01-10 05:00"),
        at("01-10 06:00"),
        at("01-25"),
        at("02-08"),
    ]
    schema = "resident_id string, window_start timestamp_ntz"
    windows = spark.createDataFrame([("a", start) for start in starts], schema)
    grid = WindowGrid.covering(windows, records.residents, starts[0], starts[-1])
    features_df = build_window_features(records, grid, [history.INCIDENTS]).join(
        windows, list(WINDOW_KEY)
    )
    fall_ages = {
        start: [start - DAY - time for time in fall_times if time <= start - DAY]
        for start in starts
    }
    expected = [
        (start, len(ages), sum(age < 7 * DAY for age in ages))
        for start, ages in fall_ages.items()
    ]
    assert_same_rows(
        features_df.select("window_start", "hist_fall_all", "hist_fall_7d"), expected
    )


def test_conforms_batch_to_feature_store_schema(deliver):
    records = deliver(residents=RESIDENT)
    windows = WindowGrid.daily(records.residents, at("01-15")).windows()
    batch_df = windows.selectExpr(
        "'x' AS extra", "'14' AS los_days", "int(NULL) AS hist_fall_7d", "*"
    )
    conformed_df = conform_to_schema(batch_df, feature_store_schema())
    row = conformed_df.first()
    assert conformed_df.columns == feature_store_schema().names
    assert (row.los_days, row.hist_fall_7d, row.hist_fall_30d) == (14, None, 0)
    assert (row.pulse_measured_3d, row.pulse_count_3d, row.age_at_window) == (
        0,
        None,
        None,
    )
    assert conform_to_schema(conformed_df, feature_store_schema()).first() == row
    with pytest.raises(ValueError, match="feature_cutoff"):
        conform_to_schema(batch_df.drop("feature_cutoff"), feature_store_schema())
