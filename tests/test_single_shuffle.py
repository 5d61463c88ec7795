"""A large grid shuffles its records once and salts only the residents that would skew a partition."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import DAY, at, incident
from wardlight.features.matrices import fortnightly, study, weekly
from wardlight.features.vitals import long_vital_stats, vital_trends
from wardlight.operators import windows
from wardlight.operators.joins import find_skewed_keys
from wardlight.sources.records import Records


def make_skewed_records(deliver, busy: int = 0) -> Records:
    """Build 20 residents with eight weekly windows each; the first gets `busy` extra readings and a third as many extra falls."""
    residents = [
        {"resident_id": str(i), "admission_date": at("12-01")} for i in range(20)
    ]
    events = [(str(step % 20), at("12-01") + DAY * step / 20) for step in range(800)]
    events += [("0", at("12-02") + DAY * step / 40) for step in range(busy)]
    vitals = [
        {
            "resident_id": resident,
            "vital_type": "Pulse",
            "value": 60 + step % 7,
            "measured_at": timestamp,
        }
        for step, (resident, timestamp) in enumerate(events)
    ]
    falls = [
        incident(timestamp, resident=resident) for resident, timestamp in events[::3]
    ]
    return deliver(residents=residents, vitals=vitals, incidents=falls)


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("summary", [long_vital_stats, vital_trends])
def test_readings_are_shuffled_once_and_never_per_window(
    deliver, at_scale, plan_of, monkeypatch, summary
):
    records = make_skewed_records(deliver)
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 10)
    shuffles = get_shuffled_columns(
        plan_of(summary(weekly().grid(records), records.valid("vitals")))
    )
    assert sum("value#" in columns for columns in shuffles) == 1
    assert not any("_index#" in columns for columns in shuffles)


def test_matrix_does_not_shuffle_stats_or_change_columns(
    deliver, at_scale, plan_of, monkeypatch
):
    records = make_skewed_records(deliver)
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 50)
    shuffles = get_shuffled_columns(plan_of(weekly().build(records)))
    assert shuffles and not any(
        re.search(r"pulse#|stats#|_entry#|_change#|sum#", columns)
        for columns in shuffles
    )


@pytest.mark.parametrize(
    "layout",
    [weekly().as_entered(), fortnightly(), study()],
    ids=lambda layout: layout.name,
)
def test_large_grid_builds_same_matrix_from_edge_case_records(
    spark, odd_dir, monkeypatch, layout
):
    records = Records(spark, odd_dir)
    expected = layout.build(records).collect()
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 1 + len(expected) // 4)
    assert layout.grid(records).gathers(records.valid("vitals"))
    assert_same_rows(layout.build(records), expected)


def test_hot_resident_is_salted_without_changing_results(
    deliver, at_scale, plan_of, monkeypatch
):
    records = make_skewed_records(deliver, busy=2000)
    expected = weekly().build(records).collect()
    monkeypatch.setattr(windows, "WINDOWS_PER_TASK", 50)
    matrix_df = weekly().build(records)
    salted_shuffles = [
        columns
        for columns in get_shuffled_columns(plan_of(matrix_df))
        if "_salt#" in columns
    ]
    assert any("vital_type#" in columns for columns in salted_shuffles) and any(
        "_tally#" in columns for columns in salted_shuffles
    )
    assert_same_rows(matrix_df, expected)


def test_only_skewed_keys_are_salted(spark):
    def get_salt_counts(key_expr: str) -> list[int]:
        return list(
            find_skewed_keys(
                spark.range(32_000).selectExpr(f"{key_expr} AS key"), "key", 8
            ).values()
        )

    assert get_salt_counts("id % 100") == []
    assert get_salt_counts("if(id % 4 = 0, -1, id % 100)") == [8]
    assert get_salt_counts("if(id % 2 = 0, NULL, id % 100)") == [16]
    assert find_skewed_keys(spark.range(0), "id", 8) == {}
