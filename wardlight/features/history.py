"""Resident history features as of each window's cutoff, excluding vital signs."""

from __future__ import annotations

from dataclasses import replace

from wardlight.features.blocks import (
    FeatureBlock,
    Feature,
    count,
    count_distinct,
    exists,
)
from wardlight.functions.times import full_days_between
from wardlight.functions.values import equals, is_in, contains_keyword, starts_with
from wardlight.operators.windows import active_at_cutoff, up_to_cutoff, last_days
from wardlight.sources.schemas import UNPLANNED

# ICD-10 code prefixes associated with falls and returns to hospital (RTH).
RISK_CODE_PREFIXES = {
    "fall": ("R26", "R27", "M62.81", "R29.6", "H81", "G40", "F01", "F02", "F03", "G30"),
    "rth": ("I50", "J44", "I10", "E11", "N18", "J18", "I63"),
}

# Document tags that indicate risk.
RISK_TAGS = (
    "actual_fall",
    "fall_risk",
    "actual_wound",
    "wound_risk",
    "aggressive_behavior",
    "alzheimers_disease",
    "dementia",
    "depression",
    "anxiety",
    "pain",
    "infection",
    "pressure_injury",
    "skin_tear",
    "bruise",
    "wandering",
    "elopement",
)

# Category values as they appear in the source system.
HISTORY_INCIDENT_TYPES = ("Fall", "Wound", "Altercation")
ADMISSION_STATUSES = {
    "post_acute": "Post Acute",
    "chronic_long_term": "Chronic Long-Term",
}
NEED_CATEGORIES = ("Fall", "Wound", "Nutrition", "Other")
NEED_KEYWORDS = ("fall", "wound", "nutrition")
LAB_SEVERITIES = ("Abnormal", "Critical")

DAYS_PER_YEAR = 365.25


def age_at(as_of: str) -> str:
    """Return a SQL expression for age in years at `as_of`, rounded to one decimal place."""
    return f"round({full_days_between('date_of_birth', as_of)} / {DAYS_PER_YEAR}D, 1)"


def _diagnosis_features() -> tuple[Feature, ...]:
    """Build the diagnosis features.

    The chapter count and flags are null without an active diagnosis, to distinguish missing data from a true negative.
    """
    span = active_at_cutoff("onset_at", "resolved_at")
    flags_by_risk = {
        risk: [
            exists(
                f"dx_{risk}_{prefix.replace('.', '_')}",
                span,
                starts_with("icd_10_code", prefix),
            )
            for prefix in prefixes
        ]
        for risk, prefixes in RISK_CODE_PREFIXES.items()
    }
    return (
        count_distinct("dx_active_count", "icd_10_code", span),
        _null_if_undiagnosed(
            count_distinct("dx_chapter_count", "left(icd_10_code, 1)", span)
        ),
        *(
            _null_if_undiagnosed(flag)
            for flags in flags_by_risk.values()
            for flag in flags
        ),
        *(
            Feature(
                f"dx_{risk}_risk_score",
                "int",
                " + ".join(f"int({flag.value})" for flag in flags),
            )
            for risk, flags in flags_by_risk.items()
        ),
    )


def _null_if_undiagnosed(feature: Feature) -> Feature:
    return replace(feature, value=f"if(dx_active_count > 0, {feature.value}, NULL)")


def _incident_features() -> tuple[Feature, ...]:
    spans = {
        "all": up_to_cutoff("occurred_at"),
        **{f"{days}d": last_days(days, "occurred_at") for days in (7, 30, 90)},
    }
    type_counts = (
        count(
            f"hist_{incident_type.lower()}_{suffix}",
            span,
            equals("incident_type", incident_type),
        )
        for incident_type in HISTORY_INCIDENT_TYPES
        for suffix, span in spans.items()
    )
    return (*type_counts, count("hist_incident_total", spans["all"]))


def _admission_features() -> tuple[Feature, ...]:
    """Build the admission features.

    Admissions are often entered weeks late, so each is counted only once it is both effective and entered.
    """
    entry_columns = ("created_at",)
    effective_and_entry_columns = ("effective_date", "created_at")
    active_span = active_at_cutoff(
        "effective_date", "ineffective_date", known_at=entry_columns
    )
    status_filters = {
        name: equals("admission_status", status)
        for name, status in ADMISSION_STATUSES.items()
    }
    return (
        count("admission_active_count", active_span),
        Feature("admission_active_any", "tinyint", "admission_active_count > 0"),
        *(
            exists(f"admission_active_{name}", active_span, predicate)
            for name, predicate in status_filters.items()
        ),
        *(
            count(
                f"admission_{name}_{days}d",
                last_days(days, "effective_date", known_at=entry_columns),
                predicate,
            )
            for name, predicate in {"count": "true", **status_filters}.items()
            for days in (30, 90)
        ),
        *(
            count(
                f"admission_hospital_stay_to_{days}d",
                last_days(
                    days, "hospital_stay_to", known_at=effective_and_entry_columns
                ),
            )
            for days in (30, 90)
        ),
    )


def _lab_features() -> tuple[Feature, ...]:
    severity_filters = {
        "total": "true",
        **{name.lower(): equals("severity_status", name) for name in LAB_SEVERITIES},
    }
    return tuple(
        count(f"labs_{name}_{days}d", last_days(days, "reported_at"), predicate)
        for days in (14, 30)
        for name, predicate in severity_filters.items()
    )


DEMOGRAPHICS = FeatureBlock(
    "age_and_tenure",
    "residents",
    (
        Feature("age_at_window", "double", age_at("window_start")),
        Feature(
            "los_days", "bigint", full_days_between("admission_date", "window_start")
        ),
    ),
)

DIAGNOSES = FeatureBlock(
    "diagnosis_features", "diagnoses", _diagnosis_features(), "icd_10_code IS NOT NULL"
)
DIAGNOSES_WITH_NULL_SCORES = replace(
    DIAGNOSES,
    features=tuple(
        feature if feature.tally else _null_if_undiagnosed(feature)
        for feature in DIAGNOSES.features
    ),
)

INCIDENTS = FeatureBlock("incident_history", "incidents", _incident_features())

ALL_TRANSFERS = FeatureBlock(
    "transfer_history",
    "hospital_transfers",
    (
        count("hist_rth_all", up_to_cutoff("effective_date")),
        count("hist_rth_30d", last_days(30, "effective_date")),
        count("hist_rth_90d", last_days(90, "effective_date")),
        count(
            "hist_rth_emergency_all", up_to_cutoff("effective_date"), "emergency_flag"
        ),
    ),
)
UNPLANNED_TRANSFERS = replace(ALL_TRANSFERS, where=UNPLANNED)

ADMISSIONS = FeatureBlock(
    "admission_context",
    "hospital_admissions",
    _admission_features(),
    "effective_date IS NOT NULL AND created_at IS NOT NULL",
)

_OPEN_NEED_SPAN = active_at_cutoff("initiated_at", "resolved_at")

NEEDS_BY_CATEGORY = FeatureBlock(
    "open_needs_by_category",
    "needs",
    (
        count("needs_open_total", _OPEN_NEED_SPAN),
        *(
            count(
                f"needs_open_{name.lower()}",
                _OPEN_NEED_SPAN,
                equals("need_category", name),
            )
            for name in NEED_CATEGORIES
        ),
    ),
    "need_category IS NOT NULL",
)

NEEDS_BY_KEYWORD = FeatureBlock(
    "open_needs_by_keyword",
    "needs",
    (
        count("needs_open_total", _OPEN_NEED_SPAN),
        *(
            count(
                f"needs_open_{keyword}",
                _OPEN_NEED_SPAN,
                contains_keyword("need_type", keyword),
            )
            for keyword in NEED_KEYWORDS
        ),
        # A need can match several keywords, so clamp the remainder at zero.
        Feature(
            "needs_open_other",
            "int",
            "greatest(0, needs_open_total - needs_open_fall - needs_open_wound - needs_open_nutrition)",
        ),
    ),
    "need_type IS NOT NULL",
)

LABS = FeatureBlock("lab_severity_counts", "lab_reports", _lab_features())

TAGS = FeatureBlock(
    "tag_flags",
    "document_tags",
    tuple(
        exists(f"tag_{tag}", up_to_cutoff("created_at"), equals("tag_id", tag))
        for tag in RISK_TAGS
    ),
    is_in("tag_id", RISK_TAGS),
)
