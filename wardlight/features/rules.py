"""Rule sets for medication errors and elopements, which are too rare to model.

Each set has four rules and flags a resident who meets at least two of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.domain import EVENTS, HISTORY_END
from wardlight.features.blocks import (
    FeatureBlock,
    Feature,
    count,
    count_distinct,
    exists,
    build_resident_features,
    get_source_tables,
    build_window_features,
)
from wardlight.functions.times import full_days_between
from wardlight.functions.values import (
    equals,
    flag,
    is_in,
    literal,
    ratio_or_zero,
    starts_with,
)
from wardlight.operators.windows import (
    WINDOW_KEY,
    Span,
    WindowGrid,
    active_at_cutoff,
    up_to_cutoff,
    last_days,
)
from wardlight.sources.records import Records

# ICD-10 code prefixes, document tags and dose statuses matched by the rules.
COGNITIVE_PREFIXES = ("F01", "F02", "F03", "F05", "G30", "G31")
DEMENTIA_PREFIXES = ("F01", "F02", "F03", "G30")
WANDER_TAGS = ("wandering_risk_assessment", "elopement_incident", "elopement_risk")
NOT_TAKEN_STATUSES = ("Missed", "Refused")

POLYPHARMACY_MIN_DRUGS = 9
MISSED_RATE_LIMIT = 0.10
DOSE_LOOKBACK_DAYS = 14
NEW_ADMISSION_DAYS = 90


@dataclass(frozen=True)
class RuleSet:
    """Flags a row when at least `needed` of the binary columns in `rules` are 1."""

    event: str
    title: str
    rules: tuple[str, ...]
    fallback_precision: float
    needed: int = 2

    @property
    def flag_column(self) -> str:
        return f"{self.event}_flag"

    def columns(self, score_column: str | None = None) -> list[str]:
        """Return select expressions for the rules, their total score and the flag. A null rule counts as 0."""
        score = " + ".join(f"coalesce(int({rule}), 0)" for rule in self.rules)
        return [
            *self.rules,
            f"{score} AS {score_column or f'{self.event}_rule_score'}",
            f"{flag(f'{score} >= {self.needed}')} AS {self.flag_column}",
        ]


# Expected costs use the fallback precisions until a validation run has measured the actual ones.
MEDICATION_RULES = RuleSet(
    "med_error",
    "Medication Errors",
    ("rule_polypharmacy", "rule_missed_rate", "rule_cognitive", "rule_prior_med_error"),
    fallback_precision=23 / 240,
)
ELOPEMENT_RULES = RuleSet(
    "elopement",
    "Elopement",
    ("rule_dementia", "rule_wander_tag", "rule_prior_elopement", "rule_new_admission"),
    fallback_precision=5 / 223,
)
RULE_SETS = (MEDICATION_RULES, ELOPEMENT_RULES)
FALLBACK_PRECISIONS = {
    rule_set.event: rule_set.fallback_precision for rule_set in RULE_SETS
}


def _dose_adherence_block(
    span: Span | None, suffix: str, rate_col: str
) -> FeatureBlock:
    drugs_col, doses_col, missed_col = (
        f"{name}{suffix}"
        for name in ("n_distinct_meds", "total_doses", "missed_refused")
    )
    rate_expr = ratio_or_zero(missed_col, doses_col)
    features = (
        count_distinct(drugs_col, "description", span),
        count(doses_col, span),
        count(missed_col, span, is_in("status", NOT_TAKEN_STATUSES)),
        Feature(rate_col, "double", rate_expr),
        Feature(
            "rule_polypharmacy", "tinyint", f"{drugs_col} >= {POLYPHARMACY_MIN_DRUGS}"
        ),
        Feature(
            "rule_missed_rate", "tinyint", f"{rate_expr} > {literal(MISSED_RATE_LIMIT)}"
        ),
    )
    return FeatureBlock("dose_adherence", "medications", features)


def _diagnosis_block(span: Span | None) -> FeatureBlock:
    features = (
        exists("rule_cognitive", span, starts_with("icd_10_code", *COGNITIVE_PREFIXES)),
        exists("rule_dementia", span, starts_with("icd_10_code", *DEMENTIA_PREFIXES)),
    )
    return FeatureBlock("diagnosis_rules", "diagnoses", features)


def _prior_event_block(span: Span | None) -> FeatureBlock:
    events = (EVENTS[rule_set.event] for rule_set in RULE_SETS)
    features = (
        exists(
            f"rule_prior_{event.name}",
            span,
            equals("incident_type", event.incident_type),
        )
        for event in events
    )
    return FeatureBlock("prior_event_rules", "incidents", tuple(features))


def _wandering_block(span: Span | None) -> FeatureBlock:
    return FeatureBlock(
        "wander_rule",
        "document_tags",
        (exists("rule_wander_tag", span),),
        is_in("tag_id", WANDER_TAGS),
    )


def _new_admission_block(condition: str) -> FeatureBlock:
    return FeatureBlock(
        "admission_rule",
        "residents",
        (Feature("rule_new_admission", "tinyint", condition),),
    )


DOSE_ADHERENCE = _dose_adherence_block(
    last_days(DOSE_LOOKBACK_DAYS, "scheduled_at", closed=True),
    f"_{DOSE_LOOKBACK_DAYS}d",
    f"med_missed_refused_rate_{DOSE_LOOKBACK_DAYS}d",
)

# Unlike the model features, the rules treat a diagnosis with a null onset date as active.
RULE_BLOCKS = (
    DOSE_ADHERENCE,
    _diagnosis_block(active_at_cutoff("onset_at", "resolved_at", undated_is_past=True)),
    _prior_event_block(up_to_cutoff("occurred_at")),
    _wandering_block(up_to_cutoff("created_at")),
    _new_admission_block(
        flag(
            f"{full_days_between('admission_date', 'window_start')} BETWEEN 0 AND {NEW_ADMISSION_DAYS}"
        )
    ),
)
RULE_COLUMNS = tuple(column for rule_set in RULE_SETS for column in rule_set.columns())
TABLES = tuple(get_source_tables(RULE_BLOCKS))


def evaluate_window_rules(records: Records, grid: WindowGrid) -> DataFrame:
    """Return the rules, scores and flags of both rule sets for each window, as of its cutoff."""
    return build_window_features(records, grid, RULE_BLOCKS).selectExpr(
        *WINDOW_KEY, *RULE_COLUMNS
    )


def _retrospective_columns(rule_set: RuleSet) -> list[str]:
    return [
        *rule_set.columns("rule_score"),
        f"rule_prior_{rule_set.event} AS actual_{rule_set.event}",
    ]


def evaluate_lifetime_medication_rules(records: Records) -> DataFrame:
    """Evaluate the medication rules over each resident's full history, alongside the actual outcome.

    Over the full history the prior-event rule equals the outcome, so label leakage inflates the rules' performance.
    """
    blocks = (
        _dose_adherence_block(None, "", "missed_rate"),
        _diagnosis_block(None),
        _prior_event_block(None),
    )
    return build_resident_features(records, blocks).selectExpr(
        "resident_id",
        "n_distinct_meds",
        "missed_rate",
        *_retrospective_columns(MEDICATION_RULES),
    )


def evaluate_lifetime_elopement_rules(
    records: Records, end: datetime = HISTORY_END
) -> DataFrame:
    """Evaluate the elopement rules over each resident's full history. Admission recency is relative to `end`."""
    admission_block = _new_admission_block(
        f"{full_days_between('admission_date', literal(end))} <= {NEW_ADMISSION_DAYS}"
    )
    blocks = (
        _diagnosis_block(None),
        _wandering_block(None),
        _prior_event_block(None),
        admission_block,
    )
    return build_resident_features(records, blocks).selectExpr(
        "resident_id", *_retrospective_columns(ELOPEMENT_RULES)
    )


def add_rule_expected_costs(
    flags_df: DataFrame, precisions: Mapping[str, float] = FALLBACK_PRECISIONS
) -> DataFrame:
    """Add each rule set's precision, probability (the precision if flagged, else 0) and expected cost."""
    columns = []
    for rule_set in RULE_SETS:
        event = EVENTS[rule_set.event]
        precision = literal(float(precisions[rule_set.event]))
        probability = f"if({rule_set.flag_column} = 1, {precision}, 0D)"
        columns += [
            f"{precision} AS {event.name}_rule_precision",
            f"{probability} AS {event.name}_rule_probability",
            f"{probability} * {literal(event.claim_cost)} AS {event.name}_rule_expected_cost",
        ]
    return flags_df.selectExpr("*", *columns)
