"""DuckDB SQL versions of the data split and time-series fold queries."""

from wardlight.queries.features_sql import HORIZON_LABELS, WEEKLY_WINDOWS, WOUND_LABELS

LABELS_BY_TARGET = " UNION ALL ".join(
    f"SELECT '{target}' AS target, resident_id, window_start, window_end, {target} AS label FROM ({labels_sql})"
    for target, labels_sql in (
        ("fall_7d", HORIZON_LABELS),
        ("rth_7d", HORIZON_LABELS),
        ("wound_14d", WOUND_LABELS),
    )
)

HOLDOUT_SPLIT = f"""
SELECT target, split, count(label) AS n_windows, count(DISTINCT resident_id) AS n_residents,
       count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate
FROM (SELECT target, unnest(['train', 'purged', 'holdout']) AS split
      FROM unnest(['fall_7d', 'rth_7d', 'wound_14d']) t(target))
LEFT JOIN (SELECT *, CASE WHEN window_end <= TIMESTAMP '2025-01-01' THEN 'train'
                          WHEN window_start >= TIMESTAMP '2025-01-01' THEN 'holdout' ELSE 'purged' END AS split
           FROM ({LABELS_BY_TARGET})) USING (target, split)
GROUP BY target, split"""

STUDY_SPLIT = f"""
SELECT target, CASE WHEN window_start < TIMESTAMP '2024-07-01' THEN 'train'
                    WHEN window_start < TIMESTAMP '2025-01-01' THEN 'test' ELSE 'holdout' END AS split,
       count(*) AS n_windows, count(DISTINCT resident_id) AS n_residents, count(*) FILTER (label = 1) AS positives,
       avg(label) AS positive_rate
FROM ({LABELS_BY_TARGET}) WHERE target != 'wound_14d' GROUP BY ALL"""

PURGED_FOLDS = f"""
WITH boundaries AS (
    SELECT unnest(range(min(window_start)::DATE + INTERVAL 182 DAY, TIMESTAMP '2025-01-01', INTERVAL 28 DAY)) AS edge
    FROM ({WEEKLY_WINDOWS}))
SELECT fold, edge::DATE AS boundary, resident_id, window_start,
       CASE WHEN window_end <= edge THEN 'train' ELSE 'test' END AS role
FROM (SELECT edge, (row_number() OVER (ORDER BY edge) - 1)::INTEGER AS fold FROM boundaries)
JOIN ({WEEKLY_WINDOWS}) ON window_end <= edge OR (window_start >= edge AND window_start < edge + INTERVAL 7 DAY)"""


def replay_sizes_sql(*cutoffs: str) -> str:
    """Build the SQL for the retraining replay columns that do not depend on a fitted model."""
    return f"""
    WITH windows AS MATERIALIZED ({LABELS_BY_TARGET}),
    months AS (
        SELECT target, min(window_start)::DATE AS first_day, any_value(window_end - window_start) AS horizon,
               unnest({list(cutoffs)}::TIMESTAMP[]) AS cutoff
        FROM windows GROUP BY target),
    folds AS (
        SELECT target, cutoff, edge,
               count(*) FILTER (window_start >= edge AND window_start < edge + horizon AND window_end <= cutoff) AS size
        FROM (SELECT *, unnest(range(first_day + INTERVAL 182 DAY, cutoff, INTERVAL 28 DAY)) AS edge FROM months)
        JOIN windows USING (target)
        GROUP BY ALL HAVING size > 0 AND count(DISTINCT label) FILTER (window_end <= edge) = 2)
    SELECT target, cutoff::DATE AS label_cutoff, train_size, calibration_folds, calibration_size, new_folds, test_size,
           test_positives
    FROM (SELECT target, cutoff, count(*) FILTER (window_end <= cutoff) AS train_size,
                 count(*) FILTER (is_tested) AS test_size, count(*) FILTER (is_tested AND label = 1) AS test_positives
          FROM (SELECT *, window_start >= cutoff AND window_start < cutoff + INTERVAL 1 MONTH AS is_tested
                FROM months JOIN windows USING (target))
          GROUP BY ALL)
    JOIN (SELECT target, cutoff, count(*)::INTEGER AS calibration_folds, sum(size)::BIGINT AS calibration_size,
                 (count(*) FILTER (is_new))::INTEGER AS new_folds
          FROM (SELECT *, cutoff = min(cutoff) OVER (PARTITION BY target, edge) AS is_new FROM folds)
          GROUP BY ALL) USING (target, cutoff)"""
