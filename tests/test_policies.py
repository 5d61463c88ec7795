"""Tests for risk pricing, reason codes, alert policies, queues and the backtest."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.deliveries import DAY, at, incident
from wardlight.domain import Assumptions
from wardlight.features.ledger import build_ledger
from wardlight.operators.alerts import capacity_policy, select_alerts, standard_policies
from wardlight.operators.backtest import Backtest
from wardlight.operators.frames import create_local_frame
from wardlight.operators.pricing import explain, rescale_to_rate
from wardlight.plans.backtest import run_backtest
from wardlight.plans.scoring import price_risks

RISK_SCHEMA = """fall_probability double, rth_probability double, wound_probability double, altercation_probability double,
    med_error_flag int, elopement_flag int"""


def make_score_table(spark, rows):
    """Build a score DataFrame with 7-day windows from (resident ID, facility ID, window start, expected cost) rows."""
    schema = "resident_id string, facility_id string, window_start timestamp_ntz, composite_expected_cost double"
    return create_local_frame(spark, rows, schema).selectExpr(
        "*", "window_start + INTERVAL 7 DAY AS window_end"
    )


def explain_risks(spark, risks, precision=0.02, **options):
    priced_df = price_risks(
        create_local_frame(spark, [risks], RISK_SCHEMA),
        {"med_error": precision, "elopement": precision},
    )
    return explain(priced_df, **options).first()


def test_expected_costs_reason_codes_and_recommended_actions(spark):
    row = explain_risks(spark, (0.1, 0.02, 0.05, 0.004, 0, 1))
    assert (row.composite_expected_cost, row.expected_avoidable_cost) == pytest.approx(
        (1010, 202)
    )
    assert (row.economic_action, row.top_reason) == (True, "rth")
    assert row.reason_codes == "model:rth|model:fall|model:wound|rule:elopement"
    assert (
        row.recommended_actions
        == "Review rth risk | Review fall risk | Review wound risk"
    )


def test_tied_costs_preserve_event_order_without_duplicate_reasons(spark):
    row = explain_risks(
        spark,
        (0.0, 0.0625, 0.3125, None, 1, 1),
        precision=0.25,
        advice={"wound": "Check the skin"},
    )
    assert row.reason_codes == "model:rth|model:wound|rule:med_error|rule:elopement"
    assert (row.recommended_actions, row.composite_expected_cost) == (
        "Check the skin",
        4375,
    )


def test_explanations_are_empty_strings_when_no_reason_applies(spark):
    row = explain_risks(spark, (0.0, None, math.nan, math.inf, 0, None))
    assert (row.top_reason, row.reason_codes, row.recommended_actions) == ("", "", "")
    zero_cost_row = explain_risks(spark, (0.0, 0.0, 0.0, 0.0, 0, 1), precision=0.0)
    assert (zero_cost_row.top_reason, zero_cost_row.reason_codes) == (
        "",
        "rule:elopement",
    )


def test_propensities_are_rescaled_to_base_rate(spark):
    windows_df = create_local_frame(
        spark, [("a",), ("b",), ("unknown",)], "resident_id string"
    )
    propensities_df = create_local_frame(
        spark, [("a", 0.1), ("b", 0.3)], "resident_id string, propensity double"
    )
    expected = [
        ("a", 0.1, 0.01, 0.02, 0.1),
        ("b", 0.3, 0.03, 0.02, 0.1),
        ("unknown", 0.2, 0.02, 0.02, 0.1),
    ]
    assert_same_rows(rescale_to_rate(windows_df, propensities_df, 0.02), expected)


def test_capacity_is_rounded_up_exactly_per_facility(spark, at_scale):
    facility_sizes = {"one": 1, "ten": 10, None: 11, "hundred": 100}
    rows = [
        (f"r{i:03d}", facility, at("01-01"), 1.0)
        for facility, size in facility_sizes.items()
        for i in range(size)
    ]
    alerts_df = select_alerts(
        make_score_table(spark, rows), [capacity_policy(0.10), capacity_policy(0.07)]
    )
    count_rows = alerts_df.groupBy("policy", "facility_id").count().collect()
    alert_counts = {(policy, facility): n for policy, facility, n in count_rows}
    assert [
        alert_counts["top_10pct_per_facility", facility] for facility in facility_sizes
    ] == [1, 1, 2, 10]
    assert alert_counts["top_07pct_per_facility", "hundred"] == 7
    assert alerts_df.selectExpr("max(resident_id)").first()[0] == "r009"


def test_policy_names_break_even_cost_and_assumption_validation():
    assert [capacity_policy(rate).name for rate in (0.29, 1)] == [
        "top_29pct_per_facility",
        "top_100pct_per_facility",
    ]
    assert Assumptions(review_cost=29, effectiveness=0.29).break_even_cost == 100
    assert Assumptions(effectiveness=0).break_even_cost == math.inf
    for invalid_kwargs in (
        {"effectiveness": 1.5},
        {"review_cost": -1},
        {"capacity_rates": (10,)},
    ):
        with pytest.raises(ValueError):
            Assumptions(**invalid_kwargs)


def test_event_is_attributed_to_earliest_alert_within_horizon(spark, deliver):
    null_resident_incident = incident(at("01-09"), resident=None)
    events = [
        incident(at("01-16"), "Wound"),
        incident(at("01-16")),
        incident(at("01-22")),
        null_resident_incident,
    ]
    score_rows = [
        ("a", "f", at("01-08"), 500.0),
        ("a", "f", at("01-15"), 600.0),
        ("a", "f", at("01-22"), 499.0),
    ]
    ledger_df = build_ledger(deliver(incidents=events))
    backtest = Backtest(
        make_score_table(spark, score_rows), ledger_df, Assumptions(capacity_rates=())
    )
    captured_df = backtest.captured_events.select("event_type", "alert_window_start")
    assert_same_rows(captured_df, [("wound", at("01-08")), ("fall", at("01-15"))])
    by_type_df = backtest.by_type.select(
        "event_type", "actual_events", "captured_events"
    )
    assert_same_rows(by_type_df, [("fall", 3, 1), ("wound", 1, 1)])
    sensitivity_df = backtest.sensitivity.select(
        "effectiveness_pct", "alerts", "threshold_median_composite_expected_cost"
    )
    assert_same_rows(sensitivity_df, [(15, 0, 0), (20, 2, 550), (25, 3, 500)])


def test_backtest_job_reports_net_savings_and_roi(spark, deliver, workspace):
    transfers = [
        {"resident_id": f"r{i}", "effective_date": at("01-02")} for i in range(11)
    ]
    incident_types = ["Fall"] * 41 + ["Wound"] * 9
    incidents = [
        incident(at("01-03"), incident_type, f"r{i}")
        for i, incident_type in enumerate(incident_types)
    ]
    records = deliver(hospital_transfers=transfers, incidents=incidents)
    scores_path = workspace.holdout_scores
    output_dir = workspace.report("backtest")
    with pytest.raises(FileNotFoundError):
        run_backtest(records, scores_path, output_dir)

    rows = [(f"r{i}", f"f{i}", at("01-01"), 1.0) for i in range(401)]
    scores_df = make_score_table(spark, rows)
    summary_df = run_backtest(
        records,
        scores_path,
        output_dir,
        score_if_missing=lambda: scores_df.write.parquet(scores_path),
    )
    by_policy = {row.policy: row for row in summary_df.collect()}
    primary = by_policy["top_10pct_per_facility"]
    economic = by_policy["economic_threshold"]
    assert set(by_policy) == {policy.name for policy in standard_policies()}
    assert (primary.alerts, primary.captured_claim_cost) == (401, 399_500)
    assert (primary.estimated_net_savings, primary.estimated_roi) == pytest.approx(
        (39_800, 0.992519)
    )
    assert (economic.alerts, economic.captured_events, economic.estimated_roi) == (
        0,
        0,
        0,
    )

    def read_report(name):
        return spark.read.csv(f"{output_dir}/{name}", header=True).collect()

    labels = [row.event_label for row in read_report("primary_policy")]
    assert labels == ["Return to hospital", "Fall", "Wound / pressure injury"]
    assert [
        len(read_report(name))
        for name in ("sensitivity", "capture_by_type", "captured_events")
    ] == [15, 15, 4 * 61]


def test_backtest_with_empty_scores_reports_zeros(spark, deliver):
    summary_df = Backtest(
        make_score_table(spark, []),
        build_ledger(deliver(incidents=[incident(at("01-01"))])),
    ).summary
    assert_same_rows(summary_df.drop("policy"), [(*[0] * 18, 0.2)] * 5)
