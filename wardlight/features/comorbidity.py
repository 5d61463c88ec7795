"""The Charlson comorbidity index: a weighted score of a resident's chronic disease burden."""

from __future__ import annotations

from dataclasses import dataclass, replace

from wardlight.features.blocks import FeatureBlock, Feature, exists
from wardlight.functions.values import literal
from wardlight.operators.windows import active_at_cutoff


@dataclass(frozen=True)
class Condition:
    """A disease with its weight and ICD-10 `codes`, given as prefixes or ranges of equal-length prefixes (I60-I69).

    `yields_to` names the severe form that supersedes this condition when both are present.
    """

    name: str
    weight: int
    codes: str
    yields_to: str | None = None

    @property
    def is_coded(self) -> str:
        """A SQL predicate matching the codes. Source values vary in case and may omit the dot or be padded."""
        prefixes = []
        for code_range in self.codes.replace(".", "").split():
            first, last = code_range.split("-")[0], code_range.split("-")[-1]
            numbers = range(int(first[1:]), int(last[1:]) + 1)
            prefixes += [
                first[0] + str(number).zfill(len(first) - 1) for number in numbers
            ]
        prefix_pattern = "|".join(
            f"{prefix[:3]}[.]?{prefix[3:]}" for prefix in prefixes
        )
        return f"icd_10_code RLIKE {literal(f'(?i)^ *(?:{prefix_pattern})')}"


# Weights from Charlson et al. (1987); ICD-10 codes from Quan et al. (2005).
CONDITIONS = (
    Condition("myocardial_infarction", 1, "I21 I22 I25.2"),
    Condition(
        "congestive_heart_failure",
        1,
        "I09.9 I11.0 I13.0 I13.2 I25.5 I42.0 I42.5-I42.9 I43 I50 P29.0",
    ),
    Condition(
        "peripheral_vascular_disease",
        1,
        "I70 I71 I73.1 I73.8 I73.9 I77.1 I79.0 I79.2 K55.1 K55.8 K55.9 Z95.8 Z95.9",
    ),
    Condition("cerebrovascular_disease", 1, "G45 G46 H34.0 I60-I69"),
    Condition("dementia", 1, "F00-F03 F05.1 G30 G31.1"),
    Condition(
        "chronic_pulmonary_disease", 1, "I27.8 I27.9 J40-J47 J60-J67 J68.4 J70.1 J70.3"
    ),
    Condition("rheumatic_disease", 1, "M05 M06 M31.5 M32-M34 M35.1 M35.3 M36.0"),
    Condition("peptic_ulcer_disease", 1, "K25-K28"),
    Condition(
        "mild_liver_disease",
        1,
        "B18 K70.0-K70.3 K70.9 K71.3-K71.5 K71.7 K73 K74 K76.0 K76.2-K76.4 K76.8 K76.9 Z94.4",
        yields_to="severe_liver_disease",
    ),
    # The complicated codes are a subset of E10-E14 and take precedence, leaving only uncomplicated diabetes here.
    Condition("diabetes", 1, "E10-E14", yields_to="complicated_diabetes"),
    Condition(
        "complicated_diabetes",
        2,
        " ".join(
            f"E{category}.2-E{category}.5 E{category}.7" for category in range(10, 15)
        ),
    ),
    Condition(
        "hemiplegia_or_paraplegia",
        2,
        "G04.1 G11.4 G80.1 G80.2 G81 G82 G83.0-G83.4 G83.9",
    ),
    Condition(
        "renal_disease",
        2,
        "I12.0 I13.1 N03.2-N03.7 N05.2-N05.7 N18 N19 N25.0 Z49.0-Z49.2 Z94.0 Z99.2",
    ),
    Condition(
        "malignancy",
        2,
        "C00-C26 C30-C34 C37-C41 C43 C45-C58 C60-C76 C81-C85 C88 C90-C97",
        yields_to="metastatic_solid_tumour",
    ),
    Condition(
        "severe_liver_disease",
        3,
        "I85.0 I85.9 I86.4 I98.2 K70.4 K71.1 K72.1 K72.9 K76.5-K76.7",
    ),
    Condition("metastatic_solid_tumour", 6, "C77-C80"),
    Condition("aids", 6, "B20-B22 B24"),
)


def _features() -> tuple[Feature, ...]:
    span = active_at_cutoff("onset_at", "resolved_at")
    flags = []
    for condition in CONDITIONS:
        flag = exists(condition.name, span, condition.is_coded)
        exclusion_clause = (
            f" AND {condition.yields_to} = 0" if condition.yields_to else ""
        )
        flags.append(replace(flag, value=flag.value + exclusion_clause))
    indicators = [f"int({flag.value})" for flag in flags]
    weighted_terms = (
        f"{condition.weight} * {indicator}"
        for condition, indicator in zip(CONDITIONS, indicators, strict=True)
    )
    totals = Feature("n_conditions", "int", " + ".join(indicators)), Feature(
        "charlson_index", "int", " + ".join(weighted_terms)
    )
    return (*flags, *totals)


# One flag per condition active at the cutoff, plus their count and weighted sum. All are 0 if there is no diagnosis.
COMORBIDITY = FeatureBlock("comorbidity_index", "diagnoses", _features())
