"""Rule set queries: per-window and lifetime evaluation, validation and expected cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.features import rules
from wardlight.features.blocks import build_window_features
from wardlight.features.matrices import weekly
from wardlight.operators.windows import WINDOW_KEY
from wardlight.plans import rule_validation as validation
from wardlight.sources.records import Records
from wardlight.sources.workspace import Workspace


def dose_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug and missed-dose counts for the 14 days before each cutoff, with the two medication rules."""
    records = Records(spark, data_dir)
    return build_window_features(
        records, weekly().grid(records), [rules.DOSE_ADHERENCE]
    )


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both rule sets for each weekly window, as of its feature cutoff."""
    records = Records(spark, data_dir)
    return rules.evaluate_window_rules(records, weekly().grid(records))


def retro_medication_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the medication-error rules over each resident's full history, and include the actual outcome."""
    return rules.evaluate_lifetime_medication_rules(Records(spark, data_dir))


def retro_elopement_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the elopement rules over each resident's full history, and include the actual outcome."""
    return rules.evaluate_lifetime_elopement_rules(Records(spark, data_dir))


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both rule sets against lifetime outcomes, and save the precision values used in scoring."""
    return validation.validate_rules(Records(spark, data_dir), Workspace.scratch(spark))


def rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flagged residents and the precision for each individual rule."""
    return validation.rule_breakdown(Records(spark, data_dir))


def rule_validation_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weekly flag against subsequent outcomes only, to avoid target leakage."""
    records = Records(spark, data_dir)
    return validation.point_in_time_quality(records, weekly().grid(records))


def rule_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert weekly rule flags to probabilities and expected costs, using the validation file's precision values."""
    records = Records(spark, data_dir)
    workspace = Workspace.scratch(spark)
    validation.validate_rules(records, workspace)
    flags_df = rules.evaluate_window_rules(records, weekly().grid(records))
    costs_df = rules.add_rule_expected_costs(
        flags_df, validation.load_precisions(spark, workspace.rule_validation)
    )
    suffixes = ("flag", "rule_probability", "rule_expected_cost")
    return costs_df.selectExpr(
        *WINDOW_KEY,
        *(
            f"{rule_set.event}_{suffix}"
            for suffix in suffixes
            for rule_set in rules.RULE_SETS
        ),
    )
