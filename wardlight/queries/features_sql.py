"""DuckDB SQL reference queries for the features: join each window to all of the resident's records, then filter.

Names and short code lists are deliberately duplicated here, so that a mistake in the library causes a result mismatch.
"""

from wardlight.features.comorbidity import CONDITIONS

_WINDOW_KEY = "resident_id, window_start"
_WINDOW_COLUMNS = "resident_id, facility_id, window_start, window_end, feature_cutoff"
_UNPLANNED = "planned_flag IS NOT TRUE"

# Vital types with their column names and clinical ranges.
_VITAL_SPECS = (
    ("BP - Systolic", "bp___systolic", 60, 250),
    ("Pulse", "pulse", 20, 200),
    ("O2 sats", "o2_sats", 50, 100),
    ("Blood Sugar", "blood_sugar", 20, 600),
    ("Temperature", "temperature", 90, 108),
    ("Respiration", "respiration", 5, 60),
    ("Pain Level", "pain_level", 0, 10),
    ("Weight", "weight", 50, 500),
)
_LOOKBACKS = (3, 7, 14)

# ICD-10 code families and document tags used by the window-level and resident-level features.
_FALL_CODES = "R26 R27 M62.81 R29.6 H81 G40 F01 F02 F03 G30".split()
_RTH_CODES = "I50 J44 I10 E11 N18 J18 I63".split()
_WINDOW_TAGS = """actual_fall fall_risk actual_wound wound_risk aggressive_behavior alzheimers_disease dementia
    depression anxiety pain infection pressure_injury skin_tear bruise wandering elopement""".split()
_RESIDENT_CODES = """dementia_F01 dementia_F02 dementia_F03 alzheimers_G30 alcohol_F10 schizophrenia_F20
    schizoaffective_F25 bipolar_F31 depression_F32 depression_F33 anxiety_F41""".split()
_RESIDENT_TAGS = (
    """aggressive_behavior dementia alzheimers_disease psychotropic_medications
    wandering_risk_assessment hallucinations_delusions mental_status depression anxiety bipolar_disorder
    schizophrenia impaired_mobility""".split()
)


def stay_windows_sql(
    days: int = 7, end: str = "2025-02-01", admitted: str = "admission_date IS NOT NULL"
) -> str:
    return f"""
    SELECT *, window_start + INTERVAL {days} DAY AS window_end, window_start - INTERVAL 1 DAY AS feature_cutoff
    FROM (SELECT * EXCLUDE (created_at),
                 unnest(generate_series(
                     greatest(admission_date, TIMESTAMP '2023-07-01'),
                     least(discharge_date, deceased_date, TIMESTAMP '{end}') - INTERVAL {days} DAY,
                     INTERVAL {days} DAY)) AS window_start
          FROM residents WHERE {admitted})"""


def daily_windows_sql(first_day: str, last_day: str) -> str:
    return f"""
    SELECT * EXCLUDE (created_at),
           window_start + INTERVAL 7 DAY AS window_end, window_start - INTERVAL 1 DAY AS feature_cutoff
    FROM residents JOIN generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY) d(window_start)
      ON admission_date <= window_start
    WHERE coalesce(discharge_date > window_start, true) AND coalesce(deceased_date > window_start, true)"""


WEEKLY_WINDOWS = stay_windows_sql()
FORTNIGHTLY_WINDOWS = stay_windows_sql(14, admitted="true")
LAST_DAY_WINDOWS = daily_windows_sql("2025-02-01", "2025-02-01")


def lookback_condition(time_col: str, days: int | str) -> str:
    return f"{time_col} > feature_cutoff - to_days({days}) AND {time_col} <= feature_cutoff"


def open_at_cutoff_condition(start_col: str, end_col: str) -> str:
    return (
        f"{start_col} <= feature_cutoff AND coalesce({end_col} > feature_cutoff, true)"
    )


def counted(condition: str = "true") -> str:
    return f"(count(r.resident_id) FILTER ({condition}))::INTEGER"


def flag_expr(condition: str = "true") -> str:
    return f"({counted(condition)} > 0)::TINYINT"


def icd_prefix_condition(*prefixes: str) -> str:
    return (
        "("
        + " OR ".join(f"starts_with(icd_10_code, '{prefix}')" for prefix in prefixes)
        + ")"
    )


def window_agg_sql(
    windows: str, table: str, condition: str, columns: dict[str, str]
) -> str:
    return f"""
    SELECT w.resident_id, w.window_start, {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
    FROM ({windows}) w
    LEFT JOIN (SELECT * EXCLUDE (window_end, feature_cutoff)
               FROM ({windows}) JOIN {table} USING (resident_id) WHERE {condition}) r
           ON r.resident_id = w.resident_id AND r.window_start = w.window_start
    GROUP BY w.resident_id, w.window_start"""


def resident_agg_sql(table: str, condition: str, columns: dict[str, str]) -> str:
    return f"""
    SELECT p.resident_id, {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
    FROM residents p LEFT JOIN (FROM {table} WHERE {condition}) r ON r.resident_id = p.resident_id
    GROUP BY p.resident_id"""


def incident_label_sql(
    windows: str, incident_type: str, label_col: str, days: int = 7
) -> str:
    in_horizon = f"occurred_at >= window_start AND occurred_at < window_start + INTERVAL {days} DAY"
    incident_filter = f"NOT strikeout AND incident_type = '{incident_type}'"
    return window_agg_sql(
        windows,
        "incidents",
        f"{incident_filter} AND {in_horizon}",
        {label_col: flag_expr()},
    )


def _clamp_expr(vital_specs: tuple) -> str:
    when_clauses = " ".join(
        f"WHEN vital_type = '{vital_type}' THEN least(greatest(value, {low}), {high})"
        for vital_type, _, low, high in vital_specs
    )
    return f"CASE WHEN value IS NULL OR NOT isfinite(value) THEN NULL {when_clauses} ELSE value END"


def _age_and_tenure_sql(windows: str) -> str:
    return f"""
    SELECT {_WINDOW_KEY}, round(date_sub('day', date_of_birth, window_start) / 365.25::DOUBLE, 1) AS age_at_window,
           date_sub('day', admission_date, window_start) AS los_days
    FROM ({windows})"""


def _rolling_stats_sql(windows: str, since: str, clamped: tuple) -> str:
    return f"""
    SELECT {_WINDOW_KEY}, vital_type, lookback_days, count(reading) AS value_count, avg(reading) AS value_mean,
           stddev_samp(reading) AS value_std, min(reading) AS value_min, max(reading) AS value_max
    FROM (SELECT *, unnest({list(_LOOKBACKS)}) AS lookback_days FROM ({windows}))
    JOIN (SELECT *, {_clamp_expr(clamped)} AS reading FROM vitals) USING (resident_id)
    WHERE NOT strikeout AND vital_type IS NOT NULL AND measured_at >= TIMESTAMP '{since}'
      AND {lookback_condition("measured_at", "lookback_days")}
    GROUP BY ALL"""


def _vital_arrays_sql(
    windows: str, since: str = "2023-07-01", clamped: tuple = _VITAL_SPECS[:1]
) -> str:
    stats = "[value_mean, value_std, value_min, value_max, value_count]"
    columns = []
    for days in _LOOKBACKS:
        filters = {
            name: f"FILTER (vital_type = '{vital_type}' AND lookback_days = {days})"
            for vital_type, name, _, _ in _VITAL_SPECS
        }
        for name, clause in filters.items():
            columns.append(
                f"coalesce(any_value({stats}) {clause}, [NULL, NULL, NULL, NULL, NULL]) AS {name}_{days}d"
            )
        columns.append(
            f"[{', '.join(f'count(*) {clause}' for clause in filters.values())}]::TINYINT[] AS measured_{days}d"
        )
    return f"""
    SELECT {_WINDOW_KEY}, {", ".join(columns)}
    FROM ({windows}) LEFT JOIN ({_rolling_stats_sql(windows, since, clamped)}) USING ({_WINDOW_KEY}) GROUP BY {_WINDOW_KEY}"""


def _diagnosis_features_sql(windows: str, score_if_none: str = "0") -> str:
    def if_any_diagnosis(expr: str, otherwise: str = "NULL") -> str:
        return f"CASE WHEN count(icd_10_code) > 0 THEN {expr} ELSE {otherwise} END"

    codes_by_risk = {"fall": _FALL_CODES, "rth": _RTH_CODES}
    columns = {
        "dx_active_count": "count(DISTINCT icd_10_code)::INTEGER",
        "dx_chapter_count": if_any_diagnosis(
            "count(DISTINCT substr(icd_10_code, 1, 1))::INTEGER"
        ),
    }
    for risk, codes in codes_by_risk.items():
        columns |= {
            f"dx_{risk}_{code.replace('.', '_')}": if_any_diagnosis(
                flag_expr(icd_prefix_condition(code))
            )
            for code in codes
        }
    for risk, codes in codes_by_risk.items():
        score = " + ".join(
            f"{flag_expr(icd_prefix_condition(code))}::INTEGER" for code in codes
        )
        columns[f"dx_{risk}_risk_score"] = if_any_diagnosis(score, score_if_none)
    return window_agg_sql(
        windows,
        "diagnoses",
        f"NOT strikeout AND {open_at_cutoff_condition('onset_at', 'resolved_at')}",
        columns,
    )


def _incident_history_sql(windows: str) -> str:
    columns = {}
    for incident_type in ("Fall", "Wound", "Altercation"):
        prefix = f"hist_{incident_type.lower()}"
        type_filter = f"incident_type = '{incident_type}'"
        columns[f"{prefix}_all"] = counted(type_filter)
        for days in (7, 30, 90):
            columns[f"{prefix}_{days}d"] = counted(
                f"{type_filter} AND {lookback_condition('occurred_at', days)}"
            )
    columns["hist_incident_total"] = counted()
    return window_agg_sql(
        windows, "incidents", "NOT strikeout AND occurred_at <= feature_cutoff", columns
    )


def _transfer_history_sql(windows: str, condition: str = _UNPLANNED) -> str:
    columns = {
        "hist_rth_all": counted(),
        "hist_rth_30d": counted(lookback_condition("effective_date", 30)),
        "hist_rth_90d": counted(lookback_condition("effective_date", 90)),
        "hist_rth_emergency_all": counted("emergency_flag"),
    }
    return window_agg_sql(
        windows,
        "hospital_transfers",
        f"{condition} AND effective_date <= feature_cutoff",
        columns,
    )


def _admission_context_sql(windows: str) -> str:
    is_active = open_at_cutoff_condition("effective_date", "ineffective_date")
    is_post_acute = "admission_status = 'Post Acute'"
    is_chronic = "admission_status = 'Chronic Long-Term'"
    columns = {
        "admission_active_count": counted(is_active),
        "admission_active_any": flag_expr(is_active),
        "admission_active_post_acute": flag_expr(f"{is_active} AND {is_post_acute}"),
        "admission_active_chronic_long_term": flag_expr(
            f"{is_active} AND {is_chronic}"
        ),
    }
    for name, status_filter, time_col in (
        ("count", "true", "effective_date"),
        ("post_acute", is_post_acute, "effective_date"),
        ("chronic_long_term", is_chronic, "effective_date"),
        ("hospital_stay_to", "true", "hospital_stay_to"),
    ):
        columns |= {
            f"admission_{name}_{days}d": counted(
                f"{status_filter} AND {lookback_condition(time_col, days)}"
            )
            for days in (30, 90)
        }
    as_of_filter = "effective_date <= feature_cutoff AND created_at <= feature_cutoff"
    return window_agg_sql(windows, "hospital_admissions", as_of_filter, columns)


def _open_needs_sql(windows: str, required_col: str, columns: dict[str, str]) -> str:
    is_open = f"NOT strikeout AND {required_col} IS NOT NULL AND {open_at_cutoff_condition('initiated_at', 'resolved_at')}"
    return window_agg_sql(
        windows, "needs", is_open, {"needs_open_total": counted(), **columns}
    )


def _needs_by_category_sql(windows: str) -> str:
    categories = ("Fall", "Wound", "Nutrition", "Other")
    columns = {
        f"needs_open_{category.lower()}": counted(f"need_category = '{category}'")
        for category in categories
    }
    return _open_needs_sql(windows, "need_category", columns)


def _needs_by_keyword_sql(windows: str) -> str:
    columns = {
        f"needs_open_{keyword}": counted(f"need_type ILIKE '%{keyword}%'")
        for keyword in ("fall", "wound", "nutrition")
    }
    other_count = f"greatest(0, {counted()} - {' - '.join(columns.values())})"
    return _open_needs_sql(
        windows, "need_type", {**columns, "needs_open_other": other_count}
    )


def _lab_counts_sql(windows: str) -> str:
    severity_filters = {
        "total": "true",
        "abnormal": "severity_status = 'Abnormal'",
        "critical": "severity_status = 'Critical'",
    }
    columns = {
        f"labs_{name}_{days}d": counted(
            f"{condition} AND {lookback_condition('reported_at', days)}"
        )
        for days in (14, 30)
        for name, condition in severity_filters.items()
    }
    return window_agg_sql(windows, "lab_reports", "true", columns)


def _tag_flags_sql(windows: str) -> str:
    columns = {f"tag_{tag}": flag_expr(f"tag_id = '{tag}'") for tag in _WINDOW_TAGS}
    return window_agg_sql(
        windows,
        "document_tags",
        "deleted_at IS NULL AND created_at <= feature_cutoff",
        columns,
    )


def _matrix_sql(windows: str, labels: str, vitals: str, **overrides: str | None) -> str:
    """Build SQL that joins the windows to their labels, age and tenure, with each other feature block as an array."""
    blocks = {
        "diagnosis_features": _diagnosis_features_sql(windows),
        "incident_history": _incident_history_sql(windows),
        "transfer_history": _transfer_history_sql(windows),
        "admission_context": _admission_context_sql(windows),
        "open_needs_by_category": _needs_by_category_sql(windows),
        "open_needs_by_keyword": None,
        "lab_severity_counts": _lab_counts_sql(windows),
        "tag_flags": _tag_flags_sql(windows),
        **overrides,
    }
    array_expr = f"list_value(*COLUMNS(* EXCLUDE ({_WINDOW_KEY})))"
    subqueries = [
        labels,
        _age_and_tenure_sql(windows),
        f"SELECT {_WINDOW_KEY}, flatten({array_expr}) AS vitals_features FROM ({vitals})",
    ]
    subqueries += [
        f"SELECT {_WINDOW_KEY}, {array_expr} AS {name} FROM ({block})"
        for name, block in blocks.items()
        if block
    ]
    joins = " ".join(
        f"JOIN ({subquery}) USING ({_WINDOW_KEY})" for subquery in subqueries
    )
    return f"SELECT * FROM (SELECT {_WINDOW_COLUMNS} FROM ({windows})) {joins}"


def _scoring_matrix_sql(windows: str) -> str:
    return _matrix_sql(
        windows,
        f"SELECT {_WINDOW_KEY} FROM ({windows})",
        _vital_arrays_sql(windows, since="-infinity"),
    )


def _scoring_matrix_as_entered_sql(day: str) -> str:
    """Build SQL that fully recomputes the scoring matrix for `day`, excluding rows created on or after that date."""
    tables = "vitals incidents diagnoses hospital_transfers hospital_admissions needs lab_reports document_tags".split()
    as_of_filter = f"coalesce(created_at < TIMESTAMP '{day}', true)"
    ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE {as_of_filter})" for table in tables
    )
    return f"(WITH {ctes} {_scoring_matrix_sql(daily_windows_sql(day, day))})"


def _lifetime_diagnoses_sql(date_filter: str = "true") -> str:
    columns = {
        f"dx_{name}": flag_expr(icd_prefix_condition(name[-3:]))
        for name in _RESIDENT_CODES
    } | {
        "dx_intellectual_F70_F79": flag_expr(icd_prefix_condition("F7")),
        "dx_total_count": "count(DISTINCT icd_10_code)::INTEGER",
        "dx_any_dementia": flag_expr(icd_prefix_condition("F01", "F02", "F03", "G30")),
        "dx_any_behavioral": flag_expr(icd_prefix_condition("F20", "F25", "F31")),
        "dx_any_mood": flag_expr(icd_prefix_condition("F32", "F33", "F41")),
    }
    return resident_agg_sql("diagnoses", f"NOT strikeout AND {date_filter}", columns)


def _lifetime_tags_and_needs_sql(
    tag_date_filter: str = "true", need_date_filter: str = "true"
) -> str:
    tag_columns = {
        f"tag_{tag}": flag_expr(f"tag_id = '{tag}'") for tag in _RESIDENT_TAGS
    }
    tag_columns["tag_total_unique"] = "count(DISTINCT tag_id)::INTEGER"
    need_columns = {
        "need_psychotropic": flag_expr("need_type ILIKE '%psychotropic%'"),
        "need_cognitive": flag_expr("need_type ILIKE '%cognitive%'"),
        "need_behavioral": flag_expr("need_type ILIKE '%behav%'"),
        "need_mood": flag_expr("need_type ILIKE '%mood%'"),
        "need_total_count": "count(need_type)::INTEGER",
    }
    return f"""
    SELECT * FROM ({resident_agg_sql("document_tags", f"deleted_at IS NULL AND {tag_date_filter}", tag_columns)})
    JOIN ({resident_agg_sql("needs", f"NOT strikeout AND {need_date_filter}", need_columns)}) USING (resident_id)"""


def _resident_dataset_sql(end: str, snapshot: bool) -> str:
    def as_of_condition(time_col: str, keep_nulls: str) -> str:
        return (
            f"coalesce({time_col} < TIMESTAMP '{end}', {keep_nulls})"
            if snapshot
            else "true"
        )

    incident_filter = f"NOT strikeout AND {as_of_condition('occurred_at', 'false')}"
    history_columns = {
        "hist_incident_total": counted("incident_type != 'Altercation'"),
        "hist_fall_total": counted("incident_type = 'Fall'"),
        "hist_wound_total": counted("incident_type = 'Wound'"),
    }
    label_sql = resident_agg_sql(
        "incidents",
        incident_filter,
        {"has_altercation": flag_expr("incident_type = 'Altercation'")},
    )
    return f"""
    SELECT * FROM (
        SELECT resident_id, facility_id, date_of_birth, admission_date, discharge_date, deceased_date, has_altercation,
               round(date_sub('day', date_of_birth, TIMESTAMP '{end}') / 365.25::DOUBLE, 1) AS age,
               date_sub('day', admission_date, least(discharge_date, deceased_date, TIMESTAMP '{end}')) AS los_days
        FROM residents JOIN ({label_sql}) USING (resident_id))
    JOIN ({_lifetime_diagnoses_sql(as_of_condition("onset_at", "true"))}) USING (resident_id)
    JOIN ({_lifetime_tags_and_needs_sql(as_of_condition("created_at", "false"), as_of_condition("initiated_at", "true"))}) USING (resident_id)
    JOIN ({resident_agg_sql("incidents", incident_filter, history_columns)}) USING (resident_id)"""


def _audit_sql(table: str, counts: str = "true", in_range: str = "true") -> str:
    return f"""
    SELECT '{table}' AS source, count(*) AS raw_rows, count(*) FILTER (({counts}) IS NOT TRUE) AS excluded_rows,
           count(*) FILTER ({counts} AND ({in_range}) IS NOT TRUE) AS out_of_range_rows,
           count(*) FILTER ({counts} AND {in_range}) AS kept_rows
    FROM {table}"""


_IN_HISTORY = (
    "measured_at >= TIMESTAMP '2023-07-01' AND measured_at < TIMESTAMP '2025-02-01'"
)
_RTH_LABEL = window_agg_sql(
    WEEKLY_WINDOWS,
    "hospital_transfers",
    f"{_UNPLANNED} AND effective_date >= window_start AND effective_date < window_end",
    {"rth_7d": flag_expr()},
)
WEEKLY_LABELS = f"SELECT * FROM ({incident_label_sql(WEEKLY_WINDOWS, 'Fall', 'fall_7d')}) JOIN ({_RTH_LABEL}) USING ({_WINDOW_KEY})"
FORTNIGHTLY_LABELS = incident_label_sql(FORTNIGHTLY_WINDOWS, "Wound", "wound_14d", 14)
FORTNIGHTLY_ADMISSIONS = _admission_context_sql(FORTNIGHTLY_WINDOWS)

CLEAN_SOURCES = " UNION ALL ".join(
    [
        *map(
            _audit_sql,
            ("residents", "hospital_admissions", "lab_reports", "medications"),
        ),
        *(
            _audit_sql(table, "NOT strikeout")
            for table in ("incidents", "diagnoses", "needs")
        ),
        _audit_sql("vitals", "NOT strikeout", _IN_HISTORY),
        _audit_sql("hospital_transfers", _UNPLANNED),
        _audit_sql("document_tags", "deleted_at IS NULL"),
    ]
)

CLIP_VITALS = f"""
SELECT vital_id, resident_id, facility_id, vital_type, clamped AS value, dystolic_value, measured_at,
       coalesce(clamped != v.value, false) AS was_clipped
FROM (SELECT *, {_clamp_expr(_VITAL_SPECS)} AS clamped FROM vitals) v WHERE NOT strikeout AND {_IN_HISTORY}"""

OBSERVATION_BOUNDS = """
SELECT resident_id, facility_id, greatest(admission_date, TIMESTAMP '2023-07-01') AS obs_start,
       least(discharge_date, deceased_date, TIMESTAMP '2025-02-01') AS obs_end
FROM residents WHERE admission_date IS NOT NULL AND obs_start < obs_end"""

AS_OF_SPINE = f"SELECT {_WINDOW_COLUMNS} FROM ({LAST_DAY_WINDOWS})"
WINDOW_SPINE = f"SELECT {_WINDOW_COLUMNS} FROM ({WEEKLY_WINDOWS})"
HORIZON_LABELS = f"SELECT {_WINDOW_KEY}, window_end, fall_7d, rth_7d FROM ({WEEKLY_WINDOWS}) JOIN ({WEEKLY_LABELS}) USING ({_WINDOW_KEY})"
WOUND_LABELS = f"SELECT {_WINDOW_COLUMNS}, wound_14d FROM ({FORTNIGHTLY_WINDOWS}) JOIN ({FORTNIGHTLY_LABELS}) USING ({_WINDOW_KEY})"
AGE_AND_TENURE = _age_and_tenure_sql(WEEKLY_WINDOWS)
VITALS_ROLLING_STATS = _rolling_stats_sql(
    WEEKLY_WINDOWS, "2023-07-01", _VITAL_SPECS[:1]
)
VITALS_FEATURES = _vital_arrays_sql(WEEKLY_WINDOWS)
DIAGNOSIS_FEATURES = _diagnosis_features_sql(WEEKLY_WINDOWS)
INCIDENT_HISTORY = _incident_history_sql(WEEKLY_WINDOWS)
TRANSFER_HISTORY = _transfer_history_sql(WEEKLY_WINDOWS)
ADMISSION_CONTEXT = _admission_context_sql(WEEKLY_WINDOWS)
OPEN_NEEDS_BY_CATEGORY = _needs_by_category_sql(WEEKLY_WINDOWS)
OPEN_NEEDS_BY_KEYWORD = _needs_by_keyword_sql(FORTNIGHTLY_WINDOWS)
LAB_SEVERITY_COUNTS = _lab_counts_sql(WEEKLY_WINDOWS)
TAG_FLAGS = _tag_flags_sql(WEEKLY_WINDOWS)

VITALS_TRENDS = f"""
SELECT {_WINDOW_KEY}, vital_type, lookback_days, n_values, CASE WHEN abs(slope) <= 1e-6 THEN 0 ELSE slope END AS slope_per_day
FROM (SELECT {_WINDOW_KEY}, vital_type, lookback_days, count(*) AS n_values,
             CASE WHEN count(DISTINCT measured_at) > 1
                  THEN regr_slope(value, epoch_us(measured_at) - epoch_us(feature_cutoff)) * 86400e6 END AS slope
      FROM (SELECT *, unnest([7, 14]) AS lookback_days FROM ({WEEKLY_WINDOWS})) JOIN ({CLIP_VITALS}) USING (resident_id)
      WHERE value IS NOT NULL AND vital_type IN {tuple(vital_type for vital_type, *_ in _VITAL_SPECS)}
        AND {lookback_condition("measured_at", "lookback_days")}
      GROUP BY ALL)"""

LATEST_ASSESSMENT = f"""
SELECT w.resident_id, window_start, assessed_at, coalesce(responses, 0) AS n_responses, score, previous_assessed_at,
       score_change
FROM ({WEEKLY_WINDOWS}) w ASOF LEFT JOIN (
    SELECT resident_id, assessment_date AS assessed_at, count(*) AS responses, avg(response::INTEGER) AS score,
           lag(assessed_at) OVER own AS previous_assessed_at, score - lag(score) OVER own AS score_change
    FROM adl_responses
    WHERE assessment_date IS NOT NULL AND response IN ('0', '1', '2', '3', '4')
      AND regexp_full_match(activity, '(Bed mobility|Transfer|Walking in room|Walking in corridor) - Self-Performance')
    GROUP BY resident_id, assessment_date
    WINDOW own AS (PARTITION BY resident_id ORDER BY assessment_date)
) a ON a.resident_id = w.resident_id AND assessed_at <= feature_cutoff"""

_CHARLSON_CODES = ", ".join(
    str(
        (
            condition.name,
            condition.weight,
            condition.yields_to or "",
            code_range.split("-")[0],
            code_range.split("-")[-1],
        )
    )
    for condition in CONDITIONS
    for code_range in condition.codes.replace(".", "").split()
)
COMORBIDITY_INDEX = f"""
WITH present AS (
    SELECT DISTINCT {_WINDOW_KEY}, name, weight, yields_to
    FROM ({WEEKLY_WINDOWS})
    JOIN (SELECT *, upper(replace(trim(icd_10_code), '.', '')) AS code FROM diagnoses) USING (resident_id)
    JOIN (VALUES {_CHARLSON_CODES}) charlson(name, weight, yields_to, low, high)
      ON code >= low AND (code <= high OR starts_with(code, high))
    WHERE NOT strikeout AND {open_at_cutoff_condition("onset_at", "resolved_at")}),
counting AS (FROM present QUALIFY NOT list_contains(list(name) OVER (PARTITION BY {_WINDOW_KEY}), yields_to))
SELECT {_WINDOW_KEY}, {", ".join(f"(count(*) FILTER (name = '{condition.name}'))::TINYINT AS {condition.name}" for condition in CONDITIONS)},
       count(name)::INTEGER AS n_conditions, coalesce(sum(weight), 0)::INTEGER AS charlson_index
FROM ({WEEKLY_WINDOWS}) LEFT JOIN counting USING ({_WINDOW_KEY}) GROUP BY {_WINDOW_KEY}"""

TRAINING_MATRIX_7D = _matrix_sql(WEEKLY_WINDOWS, WEEKLY_LABELS, VITALS_FEATURES)
TRAINING_MATRIX_14D = _matrix_sql(
    FORTNIGHTLY_WINDOWS,
    FORTNIGHTLY_LABELS,
    _vital_arrays_sql(FORTNIGHTLY_WINDOWS, since="-infinity"),
    transfer_history=_transfer_history_sql(FORTNIGHTLY_WINDOWS, "true"),
    open_needs_by_category=None,
    open_needs_by_keyword=OPEN_NEEDS_BY_KEYWORD,
)
_STUDY_MATRIX = _matrix_sql(
    WEEKLY_WINDOWS,
    WEEKLY_LABELS,
    _vital_arrays_sql(WEEKLY_WINDOWS, clamped=_VITAL_SPECS),
    diagnosis_features=_diagnosis_features_sql(WEEKLY_WINDOWS, score_if_none="NULL"),
    admission_context=None,
)
EXPLORATION_MATRIX = f"""
SELECT *, CASE WHEN window_start >= TIMESTAMP '2025-01-01' THEN 'holdout'
               WHEN window_start >= TIMESTAMP '2024-07-01' THEN 'test' ELSE 'train' END AS split
FROM ({_STUDY_MATRIX})"""
SCORING_FEATURES = _scoring_matrix_sql(LAST_DAY_WINDOWS)
SCORING_FEATURES_BACKFILL = _scoring_matrix_sql(
    daily_windows_sql("2025-01-01", "2025-02-01")
)
DAILY_STATE_UPDATE = " UNION ALL ".join(
    map(_scoring_matrix_as_entered_sql, ("2025-01-30", "2025-01-31", "2025-02-01"))
)

RESIDENT_DIAGNOSIS_FLAGS = _lifetime_diagnoses_sql()
RESIDENT_TAG_NEED_FLAGS = _lifetime_tags_and_needs_sql()
ALTERCATION_DATASET = _resident_dataset_sql("2025-02-01", snapshot=False)
ALTERCATION_DATASET_AS_OF = _resident_dataset_sql("2025-01-01", snapshot=True)
