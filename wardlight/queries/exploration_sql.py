"""DuckDB SQL reference queries for the exact data profiles."""

from wardlight.features.matrices import weekly
from wardlight.queries.features_sql import (
    ADMISSION_CONTEXT,
    FORTNIGHTLY_ADMISSIONS,
    TRAINING_MATRIX_7D,
)
from wardlight.queries.models_sql import LABELS_BY_TARGET
from wardlight.queries.scoring_sql import EVENT_LEDGER
from wardlight.sources.schemas import TABLES

_UNION_ALL = " UNION ALL "
_IN_PERIOD = "event_time BETWEEN TIMESTAMP '2023-07-01' AND TIMESTAMP '2025-01-31'"
_EVENT_TIME_COLUMNS = {
    "hospital_admissions": "effective_date",
    "hospital_transfers": "effective_date",
    "incidents": "occurred_at",
    "vitals": "measured_at",
    "diagnoses": "onset_at",
    "needs": "initiated_at",
    "lab_reports": "reported_at",
    "medications": "scheduled_at",
}
_OTHER_TIME_COLUMNS = {
    "residents": "admission_date",
    "adl_responses": "assessment_date",
    "document_tags": "created_at",
    "injuries": "created_at",
}
_AGE_DAYS = "(admission_date::DATE - date_of_birth::DATE)"
_STAY_DAYS = "(discharge_date::DATE - admission_date::DATE)"


def _nearest_rank_expr(column: str, quantile: float = 0.5) -> str:
    return f"list_sort(list({column}) FILTER ({column} IS NOT NULL))[floor((count({column}) - 1) * {quantile} + 1.5)::BIGINT]"


def _spread(column: str) -> str:
    return f"""avg({column}) AS {column}_mean, stddev_samp({column}) AS {column}_std, min({column}) AS {column}_min,
               {_nearest_rank_expr(column)} AS {column}_median, max({column}) AS {column}_max"""


def _coverage_sql(table: str, time_col: str) -> str:
    from_clause = table
    if table == "injuries":
        from_clause = "injuries LEFT JOIN (SELECT incident_id, resident_id FROM incidents) USING (incident_id)"
    strikeout_count = (
        "count(*) FILTER (strikeout)"
        if table in ("vitals", "incidents", "diagnoses", "needs")
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(DISTINCT resident_id) AS n_residents,
           count(DISTINCT facility_id) AS n_facilities,
           n_residents / (SELECT nullif(count(*), 0) FROM residents) AS coverage,
           n_rows / nullif(n_residents, 0) AS rows_per_resident, min({time_col}) AS first_time, max({time_col}) AS last_time,
           {strikeout_count} AS struck_rows, struck_rows / nullif(n_rows, 0) AS struck_rate
    FROM {from_clause}"""


def _histogram_sql(
    measure: str, days_expr: str, condition: str, bins: int, days_per_unit: float
) -> str:
    return f"""
    SELECT '{measure}' AS measure, bin::INTEGER AS bin, (low + (high - low) * bin / {bins}) / {days_per_unit} AS lower_edge,
           (low + (high - low) * (bin + 1) / {bins}) / {days_per_unit} AS upper_edge,
           (SELECT count(*) FROM residents
            WHERE {condition} AND ({days_expr} - low) * {bins} >= (high - low) * bin
              AND (({days_expr} - low) * {bins} < (high - low) * (bin + 1) OR bin = {bins - 1})) AS n_residents
    FROM (SELECT smallest - margin AS low, largest + margin AS high, unnest(range({bins})) AS bin
          FROM (SELECT min({days_expr}) AS smallest, max({days_expr}) AS largest, if(smallest = largest, {days_per_unit} / 2, 0) AS margin
                FROM residents WHERE {condition})
          WHERE smallest IS NOT NULL)"""


TABLE_PROFILE = _UNION_ALL.join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) FILTER ("{column}" IS NULL) AS null_count,
               avg(("{column}" IS NULL)::INTEGER) AS null_rate FROM {name}"""
    for name, table in TABLES.items()
    for position, (column, data_type) in enumerate(table.columns.items(), 1)
)

VALUE_COUNTS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n_rows,
               count(*) / sum(count(*)) OVER () AS share
        FROM {table} WHERE {"NOT strikeout" if table == "incidents" else "true"} GROUP BY {column}"""
    for table, columns in {
        "incidents": "incident_type",
        "hospital_admissions": "admission_status",
        "hospital_transfers": "to_from_type transfer_outcome stay_purpose planned_flag emergency_flag",
        "medications": "status",
        "vitals": "vital_type",
        "needs": "need_category",
        "adl_responses": "response",
    }.items()
    for column in columns.split()
)

TOP_CODES_AND_REASONS = _UNION_ALL.join(
    f"""SELECT '{column}' AS list_name,
               row_number() OVER (ORDER BY count(*) DESC, {column} NULLS FIRST)::INTEGER AS rank,
               {column} AS value, count(*) AS n_rows
        FROM {from_clause} GROUP BY {column} QUALIFY rank <= {top_n}"""
    for column, from_clause, top_n in (
        ("icd_10_code", "diagnoses WHERE NOT strikeout", 20),
        ("transfer_reason", "hospital_transfers WHERE transfer_reason != 'Other'", 10),
        ("facility_id", "residents", 10),
    )
)

SOURCE_COVERAGE = _UNION_ALL.join(
    _coverage_sql(table, time_col)
    for table, time_col in (_EVENT_TIME_COLUMNS | _OTHER_TIME_COLUMNS).items()
)

ENTRY_LAG = _UNION_ALL.join(
    f"""SELECT '{source}' AS source, count(lag) AS n_rows, median(lag)::DOUBLE AS median_lag_days,
               count(*) FILTER (lag > 7) AS over_7_days, count(*) FILTER (lag > 30) AS over_30_days
        FROM (SELECT date_sub('day', {start_col}, {end_col}) AS lag FROM {table})"""
    for source, table, start_col, end_col in (
        *(
            (table, table, time_col, "created_at")
            for table, time_col in _EVENT_TIME_COLUMNS.items()
        ),
        (
            "hospital_stay_gap",
            "hospital_admissions",
            "hospital_stay_to",
            "effective_date",
        ),
    )
)

DESCRIBE_VITALS = f"""
SELECT vital_type, count(v) AS value_count, count(*) - count(v) AS null_count, avg(v) AS value_mean,
       stddev_samp(v) AS value_std, min(v) AS value_min, {_nearest_rank_expr("v", 0.25)} AS p25,
       {_nearest_rank_expr("v")} AS p50, {_nearest_rank_expr("v", 0.75)} AS p75, max(v) AS value_max
FROM (SELECT vital_type, if(isfinite(value), value, NULL) AS v
      FROM vitals WHERE NOT strikeout AND vital_type IS NOT NULL)
GROUP BY vital_type"""

COHORT_PROFILE = f"""
SELECT count(*) AS n_residents, count(DISTINCT facility_id) AS n_facilities, count(discharge_date) AS n_discharged,
       count(deceased_date) AS n_deceased, count(*) FILTER (outpatient) AS n_outpatient,
       count(*) FILTER (discharge_date IS NULL) AS n_active, {_spread("age")}, {_spread("stay")}
FROM (SELECT *, {_AGE_DAYS} / 365.25::DOUBLE AS age, {_STAY_DAYS}::DOUBLE AS stay FROM residents)"""

COHORT_HISTOGRAMS = _UNION_ALL.join(
    [
        _histogram_sql("age", _AGE_DAYS, "true", 30, 365.25),
        _histogram_sql("stay", _STAY_DAYS, f"{_STAY_DAYS} > 0", 50, 1),
    ]
)

MEDICATION_PROFILE = f"""
SELECT (SELECT count(*) FROM medications) AS n_doses,
       (SELECT avg((status IS NOT DISTINCT FROM 'Missed')::INTEGER) FROM medications) AS missed_share,
       (SELECT avg((status IS NOT DISTINCT FROM 'Refused')::INTEGER) FROM medications) AS refused_share,
       count(*) AS n_residents, avg(drugs) AS mean_drugs, {_nearest_rank_expr("drugs")} AS median_drugs,
       max(drugs) AS max_drugs, count(*) FILTER (drugs > 10) AS residents_over_10,
       count(*) FILTER (drugs > 20) AS residents_over_20
FROM (SELECT count(*) AS drugs FROM (SELECT DISTINCT resident_id, description FROM medications)
      WHERE resident_id IS NOT NULL GROUP BY resident_id)"""

MOBILITY_SCORE = """
SELECT resident_id, count(*) AS n_responses, avg(try_cast(response AS INTEGER)) AS mean_mobility_adl
FROM adl_responses
WHERE resident_id IS NOT NULL AND regexp_full_match(response, '[0-4]')
  AND regexp_full_match(activity, '(Bed mobility|Transfer|Walking in room|Walking in corridor) - Self-Performance')
GROUP BY resident_id"""

MOBILITY_DISTRIBUTION = f"""
SELECT count(v) AS value_count, avg(v) AS value_mean, stddev_samp(v) AS value_std, min(v) AS value_min,
       {_nearest_rank_expr("v", 0.25)} AS p25, {_nearest_rank_expr("v")} AS p50, {_nearest_rank_expr("v", 0.75)} AS p75,
       max(v) AS value_max
FROM (SELECT mean_mobility_adl AS v FROM ({MOBILITY_SCORE}))"""

TRANSFER_PROFILE = """
SELECT count(*) AS n_transfers, count(DISTINCT resident_id) AS n_residents, min(effective_date) AS first_time,
       max(effective_date) AS last_time, count(*) FILTER (planned_flag IS NOT TRUE) AS n_unplanned,
       count(*) FILTER (emergency_flag) AS n_emergency, n_unplanned / nullif(n_transfers, 0) AS unplanned_share,
       n_emergency / nullif(n_transfers, 0) AS emergency_share
FROM hospital_transfers"""

EVENT_PREVALENCE = _UNION_ALL.join(
    f"""SELECT '{group}' AS event_group, coalesce(sum(n), 0)::BIGINT AS n_events, count(*) AS n_affected,
               count(*) / (SELECT nullif(count(*), 0) FROM residents) AS prevalence, avg(n) AS mean_events,
               {_nearest_rank_expr("n")} AS median_events, max(n) AS max_events
        FROM (SELECT count(*) AS n FROM (FROM {from_clause}) JOIN residents USING (resident_id) GROUP BY resident_id)"""
    for group, from_clause in {
        "any_incident": "incidents WHERE NOT strikeout",
        "fall": "incidents WHERE NOT strikeout AND incident_type = 'Fall'",
        "wound": "incidents WHERE NOT strikeout AND incident_type = 'Wound'",
        "altercation": "incidents WHERE NOT strikeout AND incident_type = 'Altercation'",
        "transfer": "hospital_transfers",
    }.items()
)

MONTHLY_INCIDENT_COUNTS = """
SELECT date_trunc('month', occurred_at)::DATE AS month, count(*) AS n_incidents
FROM incidents WHERE NOT strikeout AND occurred_at >= TIMESTAMP '2019-01-01' GROUP BY ALL"""

LABEL_FEASIBILITY = f"""
SELECT *, 100 * n_events / nullif(resident_months, 0) AS positive_pct,
       CASE WHEN resident_months = 0 THEN NULL WHEN n_events = 0 THEN 9999
            ELSE round_even((resident_months - n_events) / n_events, 0) END::BIGINT AS negatives_per_positive
FROM (SELECT *, active_residents * 19 AS resident_months
      FROM (SELECT event_type, count(event_id) AS n_events,
                   (SELECT count(*) FROM residents WHERE admission_date <= TIMESTAMP '2025-01-31'
                       AND coalesce(discharge_date >= TIMESTAMP '2023-07-01', true)) AS active_residents
            FROM unnest(['fall', 'rth', 'wound']) t(event_type)
            LEFT JOIN (FROM ({EVENT_LEDGER}) WHERE {_IN_PERIOD}) USING (event_type) GROUP BY event_type))"""

CLAIM_EXPOSURE = f"""
SELECT * EXCLUDE (factor), actual_events * factor AS events_per_100_year,
       actual_claim_cost * factor AS exposure_per_100_year, actual_claim_cost * factor * 0.2 AS savings_per_100_year
FROM (SELECT event_type, count(*) AS actual_events, sum(claim_cost) AS actual_claim_cost,
             (SELECT 100 / nullif(count(*), 0) / 1.5 FROM residents) AS factor
      FROM ({EVENT_LEDGER}) WHERE {_IN_PERIOD} GROUP BY event_type)"""

EVENT_PROXIMITY = _UNION_ALL.join(
    f"""SELECT '{direction}' AS direction, count(*) AS n_rows, count(*) FILTER (found) AS n_matched,
               avg(found::INTEGER) AS share
        FROM (SELECT EXISTS (FROM {inner_table} WHERE a.resident_id = t.resident_id
                             AND a.effective_date BETWEEN t.effective_date AND t.effective_date + INTERVAL 7 DAY)
                     AS found
              FROM {outer_table})"""
    for direction, outer_table, inner_table in (
        ("transfer_then_admission", "hospital_transfers t", "hospital_admissions a"),
        ("admission_after_transfer", "hospital_admissions a", "hospital_transfers t"),
    )
)

INCIDENT_OUTCOMES = """
SELECT incident_id, i.resident_id, incident_type, occurred_at,
       (SELECT count(*) FROM injuries j WHERE j.incident_id = i.incident_id) AS n_injuries,
       (SELECT count(*) FROM injuries j WHERE j.incident_id = i.incident_id AND is_post_incident)
           AS n_post_incident_injuries,
       transfer_id, effective_date AS transfer_at
FROM incidents i
LEFT JOIN (FROM hospital_transfers WHERE planned_flag IS NOT TRUE) t
       ON t.resident_id = i.resident_id AND effective_date BETWEEN occurred_at AND occurred_at + INTERVAL 7 DAY
WHERE NOT strikeout
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY effective_date, transfer_id) = 1"""

_MATRIX_COLUMNS = [*weekly().label_names, *weekly().feature_names]

FEATURE_HEALTH = f"""
WITH cells AS (
    SELECT unnest({_MATRIX_COLUMNS}) AS column_name,
           unnest(flatten([[fall_7d, rth_7d, age_at_window, los_days], vitals_features, diagnosis_features,
                           incident_history, transfer_history, admission_context, open_needs_by_category,
                           lab_severity_counts, tag_flags])) AS cell, true AS present
    FROM ({TRAINING_MATRIX_7D}))
SELECT *, if(is_label, NULL, row_number() OVER (ORDER BY is_label, null_count DESC, column_name))::INTEGER AS null_rank
FROM (SELECT column_name, column_name IN ('fall_7d', 'rth_7d') AS is_label, count(present) AS n_rows,
             n_rows - count(cell) AS null_count, null_count / nullif(n_rows, 0) AS null_rate, avg(cell) AS mean_value
      FROM unnest({_MATRIX_COLUMNS}) t(column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name)"""

FEATURE_LIFT = _UNION_ALL.join(
    f"""SELECT '{target}' AS target, feature, count(label) AS n_windows, count(*) FILTER (amount > 0) AS n_present,
               avg(label) AS base_rate, avg(label) FILTER (amount > 0) AS present_rate,
               present_rate / nullif(base_rate, 0) AS lift
        FROM unnest({[name for name in _MATRIX_COLUMNS if name.startswith("admission_")]}) t(feature)
        LEFT JOIN (FROM (UNPIVOT ({features_sql}) ON COLUMNS('^admission_') INTO NAME feature VALUE amount)
                   JOIN ({LABELS_BY_TARGET}) USING (resident_id, window_start)
                   WHERE target = '{target}' AND window_end <= TIMESTAMP '2025-01-01') USING (feature)
        GROUP BY feature"""
    for target, features_sql in (
        ("fall_7d", ADMISSION_CONTEXT),
        ("rth_7d", ADMISSION_CONTEXT),
        ("wound_14d", FORTNIGHTLY_ADMISSIONS),
    )
)

PARTITION_DELIVERY = _UNION_ALL.join(
    f"""SELECT '{table}' AS source, date_trunc('month', {time_col})::DATE AS month, count(*) AS n_rows,
               count(DISTINCT #1) AS n_ids, min({time_col}) AS first_time, max({time_col}) AS last_time
        FROM {table} GROUP BY month"""
    for table, time_col in (_EVENT_TIME_COLUMNS | _OTHER_TIME_COLUMNS).items()
)


def _table_spans_sql(start: str, end: str, with_undated: tuple[str, ...] = ()) -> str:
    return _UNION_ALL.join(
        f"""SELECT '{table}' AS source, count(*) AS n_rows, count(*) - count({time_col}) AS n_undated,
                   count(DISTINCT #1) AS n_ids, min({time_col}) AS first_time, max({time_col}) AS last_time
            FROM {table}
            WHERE {table == "residents"}
               OR coalesce({time_col} >= TIMESTAMP '{start}' AND {time_col} < TIMESTAMP '{end}', {table in with_undated})"""
        for table, time_col in (_EVENT_TIME_COLUMNS | _OTHER_TIME_COLUMNS).items()
    )


TIME_RANGE = _table_spans_sql("2024-07-01", "2025-01-01")
SNAPSHOT_BEFORE = _table_spans_sql(
    "-infinity", "2024-07-01", with_undated=("diagnoses", "needs")
)
