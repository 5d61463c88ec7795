"""Derive expected claim costs, reason codes and advice from event probabilities. Each step is a projection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlight.domain import EVENT_TYPES, Assumptions
from wardlight.functions.values import clamp, finite_or_null, literal, map_lookup, named

MAX_TOP_REASONS = 3
DEFAULT_ADVICE = {event.name: f"Review {event.name} risk" for event in EVENT_TYPES}
# Recommended first checks for each event type. A facility chain's clinical lead can override any entry.
STAFF_ADVICE = {
    "fall": "Watch the resident stand and walk; check footwear, walking aid, night-time toileting and dizziness",
    "rth": "Have a nurse examine the resident today and take new symptoms or lab results to the physician",
    "wound": "Look at heels, hips and lower back; confirm turning times, mattress, and food and fluid intake",
    "altercation": "Find out what upsets the resident, rule out pain, and rethink seating and room sharing",
    "med_error": "Compare the medication chart with the current orders and follow up every dose not taken",
    "elopement": "Test door alarms and the resident's tag, and agree who checks their whereabouts each shift",
}
# Assumed fraction of resident-weeks with an altercation when none has been observed.
FALLBACK_BASE_RATE = 0.0024


def price(scores: DataFrame, assumptions: Assumptions = Assumptions()) -> DataFrame:
    """Compute expected claim costs from the `<event>_probability` columns.

    Adds each event's expected and avoidable cost, the totals `composite_expected_cost` and
    `expected_avoidable_cost`, and `economic_action`, which is true if a review at least breaks even.
    """
    effectiveness = literal(float(assumptions.effectiveness))
    costs = {
        event.name: f"{event.name}_probability * {literal(event.claim_cost)}"
        for event in EVENT_TYPES
    }
    total_cost = " + ".join(f"coalesce({cost}, 0D)" for cost in costs.values())
    return scores.selectExpr(
        "*",
        *(f"{cost} AS {name}_expected_cost" for name, cost in costs.items()),
        *(
            f"{cost} * {effectiveness} AS {name}_expected_avoidable_cost"
            for name, cost in costs.items()
        ),
        f"{total_cost} AS composite_expected_cost",
    ).selectExpr(
        "*",
        f"composite_expected_cost * {effectiveness} AS expected_avoidable_cost",
        f"composite_expected_cost >= {literal(assumptions.break_even_cost)} AS economic_action",
    )


def explain(
    priced_scores: DataFrame, advice: Mapping[str, str] = DEFAULT_ADVICE
) -> DataFrame:
    """Add `top_reason`, `reason_codes` and `recommended_actions`; each is an empty string if nothing applies.

    Reasons are the top three events by expected cost, followed by any other events flagged by rules.
    Actions are the advice for the first three reasons; events with no advice are skipped.
    """
    contributions = ", ".join(
        f"""if({finite_or_null(f'{event.name}_expected_cost')} > 0,
               struct({event.name}_expected_cost AS cost, {-index} AS precedence, '{event.name}' AS event), NULL)"""
        for index, event in enumerate(EVENT_TYPES)
    )
    flagged_events = ", ".join(
        f"if({event.name}_flag = 1, '{event.name}', NULL)"
        for event in EVENT_TYPES
        if event.scored_by == "rule"
    )
    reason_code = map_lookup(
        "event",
        {event.name: f"{event.scored_by}:{event.name}" for event in EVENT_TYPES},
    )
    actions = f"transform(slice(_listed, 1, {MAX_TOP_REASONS}), event -> string({map_lookup('event', advice)}))"
    return (
        priced_scores.selectExpr(
            "*", f"sort_array(array({contributions}), false).event AS _ranked"
        )
        .selectExpr(
            "*",
            f"array_union(slice(_ranked, 1, {MAX_TOP_REASONS}), array({flagged_events})) AS _named",
        )
        .selectExpr("* EXCEPT (_named)", "array_compact(_named) AS _listed")
        .selectExpr(
            "* EXCEPT (_ranked, _listed)",
            "coalesce(_ranked[0], '') AS top_reason",
            f"array_join(transform(_listed, event -> {reason_code}), '|') AS reason_codes",
            f"array_join({actions}, ' | ') AS recommended_actions",
        )
    )


def base_rate(
    windows: DataFrame, label_col: str, fallback: float = FALLBACK_BASE_RATE
) -> DataFrame:
    """Return one row with the fraction of windows labeled positive, or `fallback` if there are no positives."""
    counts = windows.agg(
        *named(n_windows="count(*)", positive_windows=f"count_if({label_col} = 1)")
    )
    return counts.selectExpr(
        "*",
        f"if(positive_windows = 0, {literal(fallback)}, positive_windows / n_windows) AS base_rate",
        "positive_windows = 0 AS used_fallback",
    )


def rescale_to_rate(
    windows: DataFrame, propensities: DataFrame, rate: float, event: str = "altercation"
) -> DataFrame:
    """Convert each resident's lifetime `propensity` to a per-window probability.

    Propensities are scaled so that their mean equals the weekly `rate`, preserving their rank order.
    Missing propensities are imputed with the mean.
    """
    mean = propensities.selectExpr("avg(propensity)").first()[0] or 0.0
    scale = literal(rate / mean if mean > 0 else 0.0)
    return windows.join(
        propensities.selectExpr("resident_id", "propensity"), "resident_id", "left"
    ).selectExpr(
        *windows.columns,
        f"coalesce(propensity, {literal(mean)}) AS {event}_resident_probability",
        f"coalesce({clamp(f'propensity * {scale}', 0, 1)}, {literal(rate)}) AS {event}_probability",
        f"{literal(rate)} AS {event}_weekly_base_rate",
        f"{scale} AS {event}_probability_scale",
    )
