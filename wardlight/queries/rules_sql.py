"""DuckDB SQL versions of the rule queries."""

from wardlight.queries.features_sql import (
    WEEKLY_WINDOWS,
    icd_prefix_condition,
    counted,
    flag_expr,
    incident_label_sql,
    open_at_cutoff_condition,
    resident_agg_sql,
    window_agg_sql,
)

_WINDOW_KEY = "resident_id, window_start"
_DISTINCT_DRUG_COUNT = (
    f"(count(DISTINCT description) + {flag_expr('description IS NULL')})::INTEGER"
)
_MISSED_DOSE_COUNT = counted("status IN ('Missed', 'Refused')")
_MISSED_RATE = f"coalesce({_MISSED_DOSE_COUNT} / nullif({counted()}, 0), 0)"
_DOSE_RULES = {
    "rule_polypharmacy": f"({_DISTINCT_DRUG_COUNT} >= 9)::TINYINT",
    "rule_missed_rate": f"(10 * {_MISSED_DOSE_COUNT} > {counted()})::TINYINT",
}
_DIAGNOSIS_RULES = {
    "rule_cognitive": flag_expr(
        icd_prefix_condition("F01", "F02", "F03", "F05", "G30", "G31")
    ),
    "rule_dementia": flag_expr(icd_prefix_condition("F01", "F02", "F03", "G30")),
}
_INCIDENT_RULES = {
    "rule_prior_med_error": flag_expr("incident_type = 'Medication Error'"),
    "rule_prior_elopement": flag_expr("incident_type = 'Elopement'"),
}
_TAG_RULES = {
    "rule_wander_tag": flag_expr(
        "tag_id IN ('wandering_risk_assessment', 'elopement_incident', 'elopement_risk')"
    ),
}
_MEDICATION_RULE_NAMES = (
    "rule_polypharmacy",
    "rule_missed_rate",
    "rule_cognitive",
    "rule_prior_med_error",
)
_ELOPEMENT_RULE_NAMES = (
    "rule_dementia",
    "rule_wander_tag",
    "rule_prior_elopement",
    "rule_new_admission",
)


def _rule_score_columns_sql(
    rule_names: tuple[str, ...], score_col: str, flag_col: str
) -> str:
    score_expr = f"list_sum([{', '.join(rule_names)}])::INTEGER"
    return f"{', '.join(rule_names)}, {score_expr} AS {score_col}, ({score_expr} >= 2)::TINYINT AS {flag_col}"


def _dose_adherence_sql(windows_sql: str) -> str:
    agg_exprs = {
        "n_distinct_meds_14d": _DISTINCT_DRUG_COUNT,
        "total_doses_14d": counted(),
        "missed_refused_14d": _MISSED_DOSE_COUNT,
        "med_missed_refused_rate_14d": _MISSED_RATE,
        **_DOSE_RULES,
    }
    lookback_filter = (
        "scheduled_at BETWEEN feature_cutoff - INTERVAL 14 DAY AND feature_cutoff"
    )
    return window_agg_sql(windows_sql, "medications", lookback_filter, agg_exprs)


def window_rules_sql(windows_sql: str) -> str:
    is_active = open_at_cutoff_condition(
        "coalesce(onset_at, feature_cutoff)", "resolved_at"
    )
    return f"""
    SELECT {_WINDOW_KEY}, {_rule_score_columns_sql(_MEDICATION_RULE_NAMES, "med_error_rule_score", "med_error_flag")},
           {_rule_score_columns_sql(_ELOPEMENT_RULE_NAMES, "elopement_rule_score", "elopement_flag")}
    FROM (SELECT *, (window_start < admission_date + INTERVAL 91 DAY)::TINYINT AS rule_new_admission FROM ({windows_sql}))
    JOIN ({_dose_adherence_sql(windows_sql)}) USING ({_WINDOW_KEY})
    JOIN ({window_agg_sql(windows_sql, "diagnoses", f"NOT strikeout AND {is_active}", _DIAGNOSIS_RULES)}) USING ({_WINDOW_KEY})
    JOIN ({window_agg_sql(windows_sql, "incidents", "NOT strikeout AND occurred_at <= feature_cutoff", _INCIDENT_RULES)})
         USING ({_WINDOW_KEY})
    JOIN ({window_agg_sql(windows_sql, "document_tags", "deleted_at IS NULL AND created_at <= feature_cutoff", _TAG_RULES)})
         USING ({_WINDOW_KEY})"""


def _quality(source_sql: str, name: str, flag_col: str, label_col: str) -> str:
    return f"""
    SELECT *, coalesce(tp / nullif(n_flagged, 0), 0) AS precision, coalesce(tp / nullif(n_actual, 0), 0) AS recall,
           coalesce(n_flagged / nullif(n_total, 0), 0) AS coverage
    FROM (SELECT '{name}' AS name, count(*) AS n_total, count(*) FILTER ({label_col} = 1) AS n_actual,
                 count(*) FILTER ({flag_col} = 1) AS n_flagged, count(*) FILTER ({flag_col} = 1 AND {label_col} = 1) AS tp,
                 count(*) FILTER ({flag_col} = 1 AND {label_col} = 0) AS fp,
                 count(*) FILTER ({flag_col} = 0 AND {label_col} = 1) AS fn
          FROM ({source_sql}))"""


_LIFETIME_RULES_SQL = f"""
SELECT * FROM (SELECT resident_id, (admission_date > TIMESTAMP '2024-11-02')::TINYINT AS rule_new_admission
               FROM residents)
JOIN ({resident_agg_sql("medications", "true", {"n_distinct_meds": _DISTINCT_DRUG_COUNT, "missed_rate": _MISSED_RATE, **_DOSE_RULES})})
     USING (resident_id)
JOIN ({resident_agg_sql("diagnoses", "NOT strikeout", _DIAGNOSIS_RULES)}) USING (resident_id)
JOIN ({resident_agg_sql("incidents", "NOT strikeout", _INCIDENT_RULES)}) USING (resident_id)
JOIN ({resident_agg_sql("document_tags", "deleted_at IS NULL", _TAG_RULES)}) USING (resident_id)"""

DOSE_ADHERENCE = _dose_adherence_sql(WEEKLY_WINDOWS)
RULE_SCORES = window_rules_sql(WEEKLY_WINDOWS)

RETRO_MEDICATION_RULES = f"""
SELECT resident_id, n_distinct_meds, missed_rate, {_rule_score_columns_sql(_MEDICATION_RULE_NAMES, "rule_score", "med_error_flag")},
       rule_prior_med_error AS actual_med_error
FROM ({_LIFETIME_RULES_SQL})"""

RETRO_ELOPEMENT_RULES = f"""
SELECT resident_id, {_rule_score_columns_sql(_ELOPEMENT_RULE_NAMES, "rule_score", "elopement_flag")}, rule_prior_elopement AS actual_elopement
FROM ({_LIFETIME_RULES_SQL})"""

_RULE_SETS = (
    (RETRO_MEDICATION_RULES, "Medication Errors", "med_error", _MEDICATION_RULE_NAMES),
    (RETRO_ELOPEMENT_RULES, "Elopement", "elopement", _ELOPEMENT_RULE_NAMES),
)

RULE_VALIDATION = " UNION ALL ".join(
    _quality(source_sql, name, f"{event}_flag", f"actual_{event}")
    for source_sql, name, event, _ in _RULE_SETS
)

RULE_BREAKDOWN = " UNION ALL ".join(
    f"""SELECT name, '{rule_name}' AS rule, n_flagged, coverage AS flagged_share, tp, precision
        FROM ({_quality(source_sql, name, rule_name, f"actual_{event}")})"""
    for source_sql, name, event, rule_names in _RULE_SETS
    for rule_name in rule_names
)

RULE_VALIDATION_POINT_IN_TIME = " UNION ALL ".join(
    _quality(
        f"FROM ({RULE_SCORES}) JOIN ({incident_label_sql(WEEKLY_WINDOWS, incident_type, 'hit', horizon_days)}) USING ({_WINDOW_KEY})",
        name,
        flag_col,
        "hit",
    )
    for name, flag_col, incident_type, horizon_days in (
        ("Medication Errors", "med_error_flag", "Medication Error", 7),
        ("Elopement", "elopement_flag", "Elopement", 30),
    )
)

RULE_PRICING = f"""
WITH validated AS ({RULE_VALIDATION})
SELECT *, med_error_rule_probability * 5000 AS med_error_rule_expected_cost,
       elopement_rule_probability * 2500 AS elopement_rule_expected_cost
FROM (SELECT {_WINDOW_KEY}, med_error_flag, elopement_flag,
             med_error_flag * (SELECT precision FROM validated WHERE name = 'Medication Errors')
                 AS med_error_rule_probability,
             elopement_flag * (SELECT precision FROM validated WHERE name = 'Elopement')
                 AS elopement_rule_probability
      FROM ({RULE_SCORES}))"""
