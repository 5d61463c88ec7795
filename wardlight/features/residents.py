"""Build the resident-level dataset for the altercation model.

Altercations are too rare to model per week, so the label is whether a resident ever has one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.domain import HISTORY_END
from wardlight.features.blocks import (
    FeatureBlock,
    Feature,
    count,
    count_distinct,
    exists,
    get_feature_names,
    build_resident_features,
    get_source_tables,
)
from wardlight.features.history import age_at
from wardlight.functions.times import full_days_between
from wardlight.functions.values import (
    any_of,
    equals,
    literal,
    contains_keyword,
    starts_with,
)
from wardlight.sources.records import Records

# ICD-10 code prefixes for cognitive, behavioural and mood disorders, keyed by feature name.
BEHAVIOUR_CODE_PREFIXES = {
    "dx_dementia_F01": "F01",
    "dx_dementia_F02": "F02",
    "dx_dementia_F03": "F03",
    "dx_alzheimers_G30": "G30",
    "dx_alcohol_F10": "F10",
    "dx_schizophrenia_F20": "F20",
    "dx_schizoaffective_F25": "F25",
    "dx_bipolar_F31": "F31",
    "dx_depression_F32": "F32",
    "dx_depression_F33": "F33",
    "dx_anxiety_F41": "F41",
    "dx_intellectual_F70_F79": "F7",
}
CODE_GROUPS = {
    "dx_any_dementia": ("F01", "F02", "F03", "G30"),
    "dx_any_behavioral": ("F20", "F25", "F31"),
    "dx_any_mood": ("F32", "F33", "F41"),
}

# Behaviour-related document tags and care-plan keywords.
BEHAVIOUR_TAGS = (
    "aggressive_behavior",
    "dementia",
    "alzheimers_disease",
    "psychotropic_medications",
    "wandering_risk_assessment",
    "hallucinations_delusions",
    "mental_status",
    "depression",
    "anxiety",
    "bipolar_disorder",
    "schizophrenia",
    "impaired_mobility",
)
BEHAVIOUR_KEYWORDS = {
    "need_psychotropic": "psychotropic",
    "need_cognitive": "cognitive",
    "need_behavioral": "behav",
    "need_mood": "mood",
}

RESIDENT_COLUMNS = (
    "resident_id",
    "facility_id",
    "date_of_birth",
    "admission_date",
    "discharge_date",
    "deceased_date",
)
TARGET = "has_altercation"

EVER_ALTERCATION = FeatureBlock(
    TARGET, "incidents", (exists(TARGET),), equals("incident_type", "Altercation")
)


def _code_group_feature(group: str) -> Feature:
    flag_columns = (
        name
        for name, prefix in BEHAVIOUR_CODE_PREFIXES.items()
        if prefix in CODE_GROUPS[group]
    )
    return Feature(group, "tinyint", any_of(f"{name} > 0" for name in flag_columns))


LIFETIME_DIAGNOSES = FeatureBlock(
    "lifetime_diagnoses",
    "diagnoses",
    (
        *(
            exists(name, where=starts_with("icd_10_code", prefix))
            for name, prefix in BEHAVIOUR_CODE_PREFIXES.items()
        ),
        count_distinct("dx_total_count", "icd_10_code"),
        *map(_code_group_feature, CODE_GROUPS),
    ),
    "icd_10_code IS NOT NULL",
)

LIFETIME_TAGS = FeatureBlock(
    "lifetime_tags",
    "document_tags",
    (
        *(exists(f"tag_{tag}", where=equals("tag_id", tag)) for tag in BEHAVIOUR_TAGS),
        count_distinct("tag_total_unique", "tag_id"),
    ),
    "tag_id IS NOT NULL",
)

LIFETIME_NEEDS = FeatureBlock(
    "lifetime_needs",
    "needs",
    (
        *(
            exists(name, where=contains_keyword("need_type", keyword))
            for name, keyword in BEHAVIOUR_KEYWORDS.items()
        ),
        count("need_total_count"),
    ),
    "need_type IS NOT NULL",
)

# Exclude altercations from the incident history to avoid label leakage.
OTHER_INCIDENTS = FeatureBlock(
    "other_incidents",
    "incidents",
    (
        count("hist_incident_total"),
        count("hist_fall_total", where=equals("incident_type", "Fall")),
        count("hist_wound_total", where=equals("incident_type", "Wound")),
    ),
    "incident_type != 'Altercation'",
)


def _build_feature_blocks(end: datetime) -> tuple[FeatureBlock, ...]:
    stay_end = f"least(discharge_date, deceased_date, {literal(end)})"
    age_and_stay = FeatureBlock(
        "age_and_stay",
        "residents",
        (
            Feature("age", "double", age_at(literal(end))),
            Feature(
                "los_days", "bigint", full_days_between("admission_date", stay_end)
            ),
        ),
    )
    return (
        age_and_stay,
        LIFETIME_DIAGNOSES,
        LIFETIME_TAGS,
        LIFETIME_NEEDS,
        OTHER_INCIDENTS,
    )


FEATURE_NAMES = tuple(get_feature_names(_build_feature_blocks(HISTORY_END)))
TABLES = tuple(get_source_tables(_build_feature_blocks(HISTORY_END)))


def build_dataset_blocks(end: datetime = HISTORY_END) -> tuple[FeatureBlock, ...]:
    """Return the label and feature blocks, with age and length of stay computed as of `end`."""
    return (EVER_ALTERCATION, *_build_feature_blocks(end))


def build_lifetime_dataset(records: Records, end: datetime = HISTORY_END) -> DataFrame:
    """Return one row per resident with the label and features computed over their full history.

    Age and length of stay are computed as of `end`.
    """
    return build_resident_features(records, build_dataset_blocks(end), RESIDENT_COLUMNS)


def build_dataset_as_of(records: Records, cutoff: datetime) -> DataFrame:
    """Build the dataset from records before `cutoff`, including residents who were not present at that time."""
    return build_lifetime_dataset(
        records.before(cutoff, (name for name in TABLES if name != "residents")), cutoff
    )
