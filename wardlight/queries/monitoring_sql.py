"""DuckDB SQL versions of the drift metrics that do not depend on a fitted model."""

from wardlight.features.matrices import weekly
from wardlight.queries.features_sql import TRAINING_MATRIX_7D
from wardlight.queries.models_sql import LABELS_BY_TARGET

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT feature, if(isfinite(cell), cell, NULL) AS cell, window_end <= TIMESTAMP '2025-01-01' AS is_baseline,
           window_start >= TIMESTAMP '2025-01-02' AND window_end <= TIMESTAMP '2025-02-01' AS is_recent
    FROM (SELECT window_start, window_end, unnest({weekly().feature_names}) AS feature,
                 unnest(flatten([[age_at_window, los_days], vitals_features, diagnosis_features, incident_history,
                                 transfer_history, admission_context, open_needs_by_category, lab_severity_counts,
                                 tag_flags])) AS cell
          FROM ({TRAINING_MATRIX_7D}))),
edges AS (
    SELECT feature, [sorted[greatest(1, (k * len(sorted) + 9) // 10)] FOR k IN range(10)] AS edges
    FROM (SELECT feature, list(cell ORDER BY cell) FILTER (is_baseline AND cell IS NOT NULL) AS sorted
          FROM cells GROUP BY feature)),
bins AS (
    SELECT feature, if(cell IS NULL, -1, len([edge FOR edge IN edges IF cell - edge > 1e-6])) AS bin,
           count(*) FILTER (is_baseline) AS baseline, count(*) FILTER (is_recent) AS recent
    FROM cells JOIN edges USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, greatest(baseline / nullif(sum(baseline) OVER (PARTITION BY feature), 0), 1e-4) AS b,
           greatest(recent / nullif(sum(recent) OVER (PARTITION BY feature), 0), 1e-4) AS r
    FROM bins)
SELECT feature, coalesce(sum(baseline), 0)::BIGINT AS baseline_size, coalesce(sum(recent), 0)::BIGINT AS recent_size,
       sum(if(bin < 0, baseline, 0)) / nullif(baseline_size, 0) AS baseline_null_rate,
       sum(if(bin < 0, recent, 0)) / nullif(recent_size, 0) AS recent_null_rate,
       if(baseline_size > 0 AND recent_size > 0, sum((r - b) * ln(r / b)), NULL) AS psi,
       coalesce(psi > 0.2, false) AS drifted
FROM unnest({weekly().feature_names}) t(feature) LEFT JOIN shares USING (feature) GROUP BY feature"""

EVENT_RATE_DRIFT = f"""
WITH labelled AS ({LABELS_BY_TARGET}),
weeks AS (
    SELECT target, date_trunc('week', window_start)::DATE AS week_start, count(*) AS n_windows,
           count(*) FILTER (label = 1) AS positives
    FROM labelled GROUP BY ALL),
compared AS (
    SELECT w.target, week_start, n_windows, positives, positives / n_windows AS event_rate,
           avg(label) AS historical_rate,
           coalesce(10 * abs(positives * count(label) - sum(label) * n_windows) > 3 * sum(label) * n_windows, false)
               AS shifted
    FROM weeks w LEFT JOIN labelled l ON l.target = w.target AND window_end <= week_start
    GROUP BY w.target, week_start, n_windows, positives)
SELECT *, shifted AND EXISTS (
           FROM compared p WHERE p.target = c.target AND p.week_start = c.week_start - 7 AND p.shifted) AS triggered
FROM compared c"""
