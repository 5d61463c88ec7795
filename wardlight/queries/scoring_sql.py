"""DuckDB SQL versions of the scoring queries that do not depend on a fitted model."""

from wardlight.queries.features_sql import (
    CLIP_VITALS,
    WEEKLY_WINDOWS,
    WINDOW_SPINE,
    incident_label_sql,
    lookback_condition,
)

HOLDOUT_SCORING_ROWS = f"""
SELECT row_number() OVER (ORDER BY window_start, facility_id NULLS FIRST, resident_id) - 1 AS score_id, *
FROM ({WINDOW_SPINE}) WHERE window_start >= TIMESTAMP '2025-01-01'"""

ALTERCATION_BASE_RATE = f"""
SELECT count(*) AS n_windows, count(*) FILTER (label = 1) AS positive_windows,
       coalesce(nullif(avg(label), 0), 0.0024) AS base_rate, positive_windows = 0 AS used_fallback
FROM ({incident_label_sql(WEEKLY_WINDOWS, "Altercation", "label")}) WHERE window_start + INTERVAL 7 DAY <= TIMESTAMP '2025-01-01'"""

EVENT_LEDGER = """
SELECT incident_id AS event_id, resident_id, facility_id, occurred_at AS event_time, event_type,
       cost::DOUBLE AS claim_cost, horizon::SMALLINT AS horizon_days
FROM incidents
JOIN (VALUES ('Fall', 'fall', 3500, 7), ('Wound', 'wound', 4000, 14), ('Altercation', 'altercation', 2500, 7),
             ('Medication Error', 'med_error', 5000, 7), ('Elopement', 'elopement', 2500, 30))
     priced(incident_type, event_type, cost, horizon) USING (incident_type)
WHERE NOT strikeout
UNION ALL
SELECT transfer_id, resident_id, facility_id, effective_date, 'rth', 20000::DOUBLE, 7::SMALLINT
FROM hospital_transfers WHERE planned_flag IS NOT TRUE"""

# The rule-based stage of the two-stage altercation alert, which does not need a model.
ESCALATION_TRIGGERS = f"""
SELECT resident_id, facility_id, window_start,
       EXISTS (FROM needs r WHERE r.resident_id = w.resident_id AND NOT strikeout AND {lookback_condition("initiated_at", 7)}
                              AND contains(lower(need_type), 'psychotropic'))::TINYINT AS new_psychotropic,
       (SELECT 2 * count(*) FILTER ({lookback_condition("scheduled_at", 7)}) - count(*) >= 2 FROM medications r
        WHERE r.resident_id = w.resident_id AND status = 'Refused' AND {lookback_condition("scheduled_at", 14)}
       )::TINYINT AS refusal_spike,
       (SELECT coalesce(max(value) FILTER (is_recent) - max(value) FILTER (NOT is_recent) >= 3, false)
        FROM (SELECT value, {lookback_condition("measured_at", 7)} AS is_recent FROM ({CLIP_VITALS}) r
              WHERE r.resident_id = w.resident_id AND vital_type = 'Pain Level' AND {lookback_condition("measured_at", 14)})
       )::TINYINT AS pain_spike,
       (SELECT count(DISTINCT r.resident_id) >= 2 FROM incidents r
        WHERE r.facility_id = w.facility_id AND NOT strikeout AND incident_type = 'Altercation'
          AND {lookback_condition("occurred_at", 7)})::TINYINT AS facility_cluster
FROM ({HOLDOUT_SCORING_ROWS}) w"""
