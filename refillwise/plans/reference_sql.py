"""Reference SQL (DuckDB dialect) stating what the scoring queries return.

Each constant is a single statement over tables registered under their names
(``patient_dtl``, ``activity_log``, ``income_range_grade``, ...). The test
suite runs them in DuckDB and compares with the Spark jobs row for row, so the
formulas are written independently of the Spark code: rounding by
``round_even`` and ``printf``, means as integer sums over counts, constants as
doubles (a bare ``0.6`` is a DECIMAL in DuckDB).

The evaluation time is the default ``2025-06-01 00:00:00``.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-06-01 00:00:00'"


def _n(x: str, lo: int, hi: int) -> str:
    """Scaled to [0, 1] with null kept."""
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE "
        f"least(greatest((({x}) - {lo}) / ({hi} - {lo} + 1e-9), 0.0::DOUBLE), 1.0::DOUBLE) END)"
    )


def _z(x: str, lo: int, hi: int) -> str:
    """Scaled to [0, 1] with null as 0."""
    return f"coalesce({_n(x, lo, hi)}, 0.0::DOUBLE)"


def _r2(x: str) -> str:
    """Half-even rounding of x*100, divided back."""
    return f"(round_even(({x}) * 100.0::DOUBLE, 0) / 100.0::DOUBLE)"


def _r2e(x: str) -> str:
    """Rounding of the exact binary value to two decimals."""
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


_WS = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"

_GRADE = (
    "CASE WHEN regexp_full_match(regexp_replace(annual_income_grade, " + _WS + ", '', 'g'), "
    "'[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(annual_income_grade, " + _WS + ", '', 'g') AS DOUBLE) END"
)

_EVENT_TIME = (
    "CASE WHEN regexp_full_match(ts_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND substr(ts_txt, 1, 4) <> '0000' AND substr(ts_txt, 18, 2) <= '59' "
    "THEN try_strptime(replace(ts_txt, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


_GENDER_WEIGHT = (
    "(CASE lower(regexp_replace(g.gender, " + _WS + ", '', 'g')) "
    "WHEN 'female' THEN 0.1::DOUBLE WHEN 'non-binary' THEN 0.15::DOUBLE ELSE 0.05::DOUBLE END)"
)
_RURAL_WEIGHT = (
    "(CASE WHEN g.state IN ('MS','WV','AR','AL','KY','NM','MT','WY','AK') THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)"
)
_DEMOGRAPHIC = _r2e(
    "least(0.25::DOUBLE * " + _z("g.age", 18, 90)
    + " + 0.3::DOUBLE * (1 - " + _z("g.grade_value", 1, 4) + ")"
    + " + 0.15::DOUBLE * " + _z("g.no_of_dependant", 0, 5)
    + " + 0.2::DOUBLE * " + _GENDER_WEIGHT
    + " + 0.1::DOUBLE * " + _RURAL_WEIGHT
    + ", 1.0::DOUBLE)"
)
_ADHERENCE = _r2e(
    "(1 - refill_reminder_score) * 0.25::DOUBLE + (1 - price_sensitivity_score) * 0.2::DOUBLE"
    " + (1 - awareness_score) * 0.2::DOUBLE + (1 - coverage_confusion_score) * 0.15::DOUBLE"
    " + demographic_score * 0.2::DOUBLE"
)

_PARSED_CTE = f"""
parsed AS (
  SELECT *, {_EVENT_TIME} AS event_time
  FROM (SELECT *, regexp_replace(time_stamp, {_WS}, '', 'g') AS ts_txt FROM activity_log)
)"""

def _features_cte(as_of: str = AS_OF, where: str = "TRUE") -> str:
    return f"""{_PARSED_CTE},
feats AS (
  SELECT id, patient_id, time_stamp, event_time,
    coalesce(supply_days, 0) AS f_supply,
    coalesce(prescribed_medication_days, coalesce(supply_days, 0)) AS f_prescribed,
    CASE WHEN refill_reminder_response THEN 1 ELSE 0 END AS f_response,
    coalesce(session_duration, 0) AS f_session,
    coalesce(attempt_count, 1) AS f_attempts,
    coalesce(prescribed_medication_days, coalesce(supply_days, 0)) - coalesce(supply_days, 0) AS days_diff,
    CASE WHEN coalesce(supply_days, 0) < 0.7::DOUBLE * coalesce(prescribed_medication_days, coalesce(supply_days, 0))
         THEN 1 ELSE 0 END AS short_refill,
    CASE WHEN lower(event_type) = 'coverage_check' THEN 1 ELSE 0 END AS coverage_check,
    CASE WHEN lower(event_type) = 'coverage_check' AND lower(event_outcome) IN ('failed', 'abandoned')
         THEN 1 ELSE 0 END AS coverage_check_fail,
    CASE WHEN lower(event_type) = 'reminder' THEN 1 ELSE 0 END AS reminder_event,
    CASE WHEN lower(event_type) = 'reminder' AND NOT coalesce(refill_reminder_response, false)
         THEN 1 ELSE 0 END AS reminder_ignored,
    coalesce(CAST(floor((epoch_us({as_of}) - epoch_us(event_time)) / 86400000000) AS BIGINT), 90)
      AS days_since_last
  FROM parsed WHERE {where}
)"""


def _scores_cte(as_of: str = AS_OF, where: str = "TRUE") -> str:
    return f"""{_features_cte(as_of, where)},
summ AS (
  SELECT patient_id, count(*) AS n_events,
    CAST(sum(short_refill) AS BIGINT) AS short_refill_count,
    CAST(sum(coverage_check) AS BIGINT) AS coverage_check_attempts,
    CAST(sum(coverage_check_fail) AS BIGINT) AS fails,
    CAST(sum(reminder_ignored) AS BIGINT) AS ignored,
    CAST(sum(days_since_last) AS BIGINT) AS sum_days
  FROM feats WHERE patient_id IS NOT NULL GROUP BY patient_id
),
latest AS (
  SELECT patient_id, id AS event_id, event_time, days_since_last, f_session, f_response FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY (event_time IS NULL) DESC,
      event_time DESC, id DESC, f_response DESC, f_session DESC) AS rn
    FROM feats WHERE patient_id IS NOT NULL) WHERE rn = 1
),
pscores AS (
  SELECT s.patient_id, s.n_events, s.short_refill_count,
    {_r2(_n('l.days_since_last', 0, 90) + ' * 0.4::DOUBLE + ' + _n('l.f_session', 0, 600)
         + ' * 0.3::DOUBLE + l.f_response * 0.3::DOUBLE')} AS awareness_score,
    {_r2(_n('s.coverage_check_attempts', 0, 5) + ' * 0.5::DOUBLE + (s.fails / s.n_events) * 0.5::DOUBLE')}
      AS coverage_confusion_score,
    {_r2('(s.ignored / s.n_events) * 0.5::DOUBLE + ' + _n('s.sum_days / s.n_events', 0, 72) + ' * 0.5::DOUBLE')}
      AS refill_reminder_score
  FROM summ s JOIN latest l ON s.patient_id = l.patient_id
),
grades AS (SELECT *, {_GRADE} AS grade_value FROM patient_dtl),
matrix AS (
  SELECT g.*,
    {_r2('(1 - ' + _n('g.grade_value', 1, 4) + ') * 0.6::DOUBLE + ' + _n('ps.short_refill_count', 0, 5) + ' * 0.4::DOUBLE')}
      AS price_sensitivity_score,
    ps.awareness_score, ps.coverage_confusion_score, ps.refill_reminder_score, ps.short_refill_count,
    {_DEMOGRAPHIC} AS demographic_score
  FROM grades g LEFT JOIN pscores ps ON g.id = ps.patient_id
),
scored AS (
  SELECT *,
    {_ADHERENCE} AS adherence_score
  FROM matrix
)"""


_FEATURES_CTE = _features_cte()
_SCORES_CTE = _scores_cte()

COERCE_INCOME_GRADE_SQL = f"SELECT id, annual_income_grade, {_GRADE} AS grade_value FROM patient_dtl"

PARSE_EVENT_TIME_SQL = f"WITH {_PARSED_CTE} SELECT id, time_stamp, event_time FROM parsed"

EVENT_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, patient_id, event_time, f_supply, f_prescribed, f_response, f_session, f_attempts, days_diff,
  short_refill, coverage_check, coverage_check_fail, reminder_event, reminder_ignored, days_since_last
FROM feats"""

PATIENT_EVENTS_SQL = """SELECT p.id, p.state, p.gender, p.age, p.annual_income_grade, a.id AS event_id, a.event_type,
  a.supply_days, a.prescribed_medication_days, a.channel, a.time_stamp, a.event_outcome,
  a.refill_reminder_response, a.session_duration, a.attempt_count
FROM patient_dtl p JOIN activity_log a ON p.id = a.patient_id"""

EVENT_WINDOW_FEATURES_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, patient_id,
  CAST(sum(short_refill) OVER w AS BIGINT) AS short_refill_count,
  CAST(sum(coverage_check) OVER w AS BIGINT) AS coverage_check_attempts,
  sum(coverage_check_fail) OVER w / count(*) OVER w AS coverage_check_fail_rate,
  sum(reminder_ignored) OVER w / count(*) OVER w AS reminder_ignore_rate,
  sum(days_since_last) OVER w / count(*) OVER w AS avg_reminder_response_delay
FROM feats
WHERE patient_id IN (SELECT id FROM patient_dtl)
WINDOW w AS (PARTITION BY patient_id)"""

LATEST_EVENT_SQL = f"""WITH {_SCORES_CTE}
SELECT * FROM latest WHERE patient_id IN (SELECT id FROM patient_dtl)"""

PATIENT_TIMELINE_SQL = f"""WITH {_PARSED_CTE}
SELECT patient_id, id AS event_id, event_time, event_type,
  CAST(rank() OVER (PARTITION BY patient_id ORDER BY event_time ASC NULLS LAST, id ASC) AS BIGINT) AS position
FROM parsed WHERE patient_id IN (SELECT id FROM patient_dtl)"""

PRICE_SENSITIVITY_SQL = f"""WITH {_SCORES_CTE}
SELECT id, annual_income_grade, short_refill_count, price_sensitivity_score FROM scored"""

AWARENESS_SQL = f"""WITH {_SCORES_CTE}
SELECT d.id, ps.awareness_score FROM (SELECT DISTINCT id FROM patient_dtl) d
LEFT JOIN pscores ps ON d.id = ps.patient_id"""

COVERAGE_CONFUSION_SQL = f"""WITH {_SCORES_CTE}
SELECT d.id, ps.coverage_confusion_score FROM (SELECT DISTINCT id FROM patient_dtl) d
LEFT JOIN pscores ps ON d.id = ps.patient_id"""

REFILL_REMINDER_SQL = f"""WITH {_SCORES_CTE}
SELECT d.id, ps.refill_reminder_score FROM (SELECT DISTINCT id FROM patient_dtl) d
LEFT JOIN pscores ps ON d.id = ps.patient_id"""

BEHAVIOUR_SCORES_SQL = f"""WITH {_SCORES_CTE}
SELECT id, price_sensitivity_score, awareness_score, coverage_confusion_score, refill_reminder_score FROM scored"""

DEMOGRAPHIC_SCORE_SQL = f"""WITH {_SCORES_CTE}
SELECT id, demographic_score FROM scored"""

ADHERENCE_SCORE_SQL = f"""WITH {_SCORES_CTE}
SELECT id, adherence_score FROM scored"""

PATIENT_MATRIX_SQL = f"""WITH {_SCORES_CTE}
SELECT id, name, address_line1, address_line2, county, city, state, zip_code, age, email, phone, gender,
  maritial_status, occupation, annual_income_grade, patient_condition, no_of_dependant,
  price_sensitivity_score, awareness_score, coverage_confusion_score, refill_reminder_score, adherence_score
FROM scored"""

# ---------------------------------------------------------------- reports

ADHERENCE_BY_STATE_SQL = f"""WITH {_SCORES_CTE}
SELECT state, count(*) AS patients, count(adherence_score) AS scored, avg(adherence_score) AS avg_adherence,
  min(adherence_score) AS min_adherence, max(adherence_score) AS max_adherence
FROM scored GROUP BY state"""

TOP_ADHERENCE_BY_STATE_SQL = f"""WITH {_SCORES_CTE}
SELECT state, CAST(rn AS INTEGER) AS rank, id, adherence_score FROM (
  SELECT state, id, adherence_score,
    row_number() OVER (PARTITION BY state ORDER BY adherence_score DESC, id ASC) AS rn
  FROM scored WHERE adherence_score IS NOT NULL) WHERE rn <= 10"""

ADHERENCE_HISTOGRAM_SQL = f"""WITH {_SCORES_CTE}
SELECT least(floor(adherence_score * 10.0::DOUBLE), 9) / 10.0::DOUBLE AS bucket, count(*) AS patients
FROM scored GROUP BY 1"""

CHANNEL_ENGAGEMENT_SUMMARY_SQL = """SELECT channel, count(*) AS events, count(DISTINCT patient_id) AS patients,
  CASE WHEN count(refill_reminder_response) = 0 THEN NULL
       ELSE count_if(refill_reminder_response) / count(refill_reminder_response) END AS response_rate,
  avg(session_duration) AS avg_session
FROM activity_log GROUP BY channel"""

EVENT_OUTCOME_MIX_SQL = """WITH c AS (
  SELECT lower(event_type) AS event_type, lower(event_outcome) AS event_outcome, count(*) AS events
  FROM activity_log GROUP BY 1, 2)
SELECT event_type, event_outcome, events, events / sum(events) OVER (PARTITION BY event_type) AS share FROM c"""

_MATRIX_COLUMNS = (
    "id", "name", "address_line1", "address_line2", "county", "city", "state", "zip_code", "age", "email",
    "phone", "gender", "maritial_status", "occupation", "annual_income_grade", "patient_condition",
    "no_of_dependant", "price_sensitivity_score", "awareness_score", "coverage_confusion_score",
    "refill_reminder_score", "adherence_score",
)

COLUMN_COMPLETENESS_SQL = f"""WITH {_SCORES_CTE}
SELECT column_name, non_null_count FROM (
  UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c in _MATRIX_COLUMNS)} FROM scored)
  ON {", ".join(_MATRIX_COLUMNS)} INTO NAME column_name VALUE non_null_count)"""

_PATIENT_COLUMNS = _MATRIX_COLUMNS[:17]

TABLE_PREVIEW_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _PATIENT_COLUMNS)})
  AS INTEGER) AS position, id, name, state, age, gender, annual_income_grade
FROM (SELECT * FROM patient_dtl ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _PATIENT_COLUMNS)} LIMIT 5)"""

# ---------------------------------------------------------------- data quality

ACTIVITY_QUARANTINE_SQL = f"""WITH {_PARSED_CTE},
ids AS (SELECT DISTINCT id AS pid FROM patient_dtl),
cnt AS (SELECT id AS cid, count(*) AS n FROM activity_log GROUP BY id),
x AS (
  SELECT p.id, p.patient_id, p.event_type, p.time_stamp, list_filter([
    CASE WHEN p.patient_id IS NULL THEN 'null_patient' END,
    CASE WHEN p.patient_id IS NOT NULL AND ids.pid IS NULL THEN 'unknown_patient' END,
    CASE WHEN p.time_stamp IS NULL THEN 'missing_time' END,
    CASE WHEN p.time_stamp IS NOT NULL AND p.event_time IS NULL THEN 'bad_time' END,
    CASE WHEN cnt.n > 1 THEN 'repeated_id' END,
    CASE WHEN NOT coalesce(lower(p.event_type) IN ('coverage_check', 'reminder', 'refill_request', 'info_page_view'),
      false) THEN 'unknown_type' END], lambda v: v IS NOT NULL) AS issues
  FROM parsed p LEFT JOIN ids ON p.patient_id = ids.pid LEFT JOIN cnt ON p.id = cnt.cid)
SELECT * FROM x WHERE len(issues) > 0"""

PATIENT_VALIDATION_SQL = f"""WITH g AS (SELECT *, {_GRADE} AS gv, count(*) OVER (PARTITION BY id) AS n FROM patient_dtl),
x AS (
  SELECT g.id, g.annual_income_grade, g.zip_code, list_filter([
    CASE WHEN g.n > 1 THEN 'repeated_id' END,
    CASE WHEN g.annual_income_grade IS NULL THEN 'grade_missing' END,
    CASE WHEN g.annual_income_grade IS NOT NULL AND g.gv IS NULL THEN 'grade_unreadable' END,
    CASE WHEN g.gv IS NOT NULL AND b.grade IS NULL THEN 'grade_without_band' END,
    CASE WHEN g.zip_code IS NOT NULL AND NOT regexp_full_match(g.zip_code, '[0-9]{{5}}') THEN 'zip_not_five_digits' END
  ], lambda v: v IS NOT NULL) AS issues
  FROM g LEFT JOIN (SELECT DISTINCT grade FROM income_range_grade) b ON g.gv = CAST(b.grade AS DOUBLE))
SELECT * FROM x WHERE len(issues) > 0"""

DUPLICATE_PATIENT_IDS_SQL = f"""WITH d AS (
  SELECT {", ".join(_PATIENT_COLUMNS)}, count(*) AS k FROM patient_dtl GROUP BY ALL)
SELECT id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS distinct_rows,
  list_sort(list_distinct(list(annual_income_grade))) AS grades
FROM d GROUP BY id HAVING sum(k) >= 2"""

ORPHAN_EVENTS_SQL = f"""WITH {_PARSED_CTE}
SELECT patient_id, count(*) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM parsed WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_dtl)
GROUP BY patient_id"""

PATIENTS_WITHOUT_ACTIVITY_SQL = """SELECT id, count(*) AS patient_rows FROM patient_dtl
WHERE id NOT IN (SELECT patient_id FROM activity_log WHERE patient_id IS NOT NULL) GROUP BY id"""

_CATEGORICAL = (
    "county", "city", "zip_code", "state", "gender", "maritial_status", "occupation", "patient_condition",
    "annual_income_grade", "no_of_dependant",
)


def _level_pairs(table: str, columns: tuple[str, ...]) -> str:
    parts = []
    for f in _CATEGORICAL:
        value = f"CAST({f} AS VARCHAR)" if f in columns else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{f}' AS feature, {value} AS level FROM {table}")
    return " UNION ALL ".join(parts)


_LEVELS_CTE = f"""pairs AS ({_level_pairs("patient_dtl", _CATEGORICAL)}),
counts AS (SELECT feature, level, count(*) AS level_count FROM pairs WHERE level IS NOT NULL GROUP BY ALL),
levels AS (
  SELECT feature, level, level_count, CAST(rn AS INTEGER) AS level_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY level_count DESC, level ASC) AS rn FROM counts)
  WHERE rn <= 100)"""

ENCODE_CATEGORICALS_SQL = f"WITH {_LEVELS_CTE} SELECT * FROM levels"

UNSEEN_REQUEST_LEVELS_SQL = f"""WITH {_LEVELS_CTE},
req AS ({_level_pairs("patient_requests", tuple(c for c in _CATEGORICAL if c != "county"))})
SELECT r.feature, count(*) AS n_rows,
  count_if(r.level IS NOT NULL AND l.level IS NULL) AS unseen,
  count_if(r.level IS NULL) AS missing
FROM req r LEFT JOIN levels l ON r.feature = l.feature AND r.level = l.level
GROUP BY r.feature"""

# ---------------------------------------------------------------- older score model

_V1_ROLLUP_CTE = f"""{_PARSED_CTE},
r AS (
  SELECT patient_id,
    CASE WHEN supply_days IS NOT NULL AND supply_days <= 15 THEN 1 ELSE 0 END AS supply_short,
    coalesce(contains(lower(event_type), 'refill'), false) AS is_refill,
    CASE WHEN supply_days IS NOT NULL AND prescribed_medication_days IS NOT NULL AND prescribed_medication_days > 0
         THEN supply_days / prescribed_medication_days END AS ratio,
    supply_days, channel, refill_reminder_response, event_time
  FROM parsed WHERE patient_id IS NOT NULL),
ra AS (
  SELECT patient_id, CAST(sum(supply_short) AS BIGINT) AS num_short_refills,
    count_if(is_refill) AS num_refill_events, avg(supply_short) AS short_supply_rate,
    avg(ratio) AS mean_adherence_ratio, avg(supply_days) AS avg_supply_days,
    count(event_time) AS event_count, min(event_time) AS first_activity, max(event_time) AS last_activity,
    count(DISTINCT channel) AS unique_channels,
    count(*) FILTER (WHERE refill_reminder_response) AS reminder_response_count
  FROM r GROUP BY patient_id),
rollup AS (
  SELECT *,
    CASE WHEN num_refill_events = 0 THEN 0.0::DOUBLE ELSE num_short_refills / num_refill_events END
      AS multiple_short_refills_rate,
    CAST(floor((epoch_us({AS_OF}) - epoch_us(last_activity)) / 86400000000) AS BIGINT) AS days_since_last,
    CAST(floor((epoch_us(last_activity) - epoch_us(first_activity)) / 86400000000) AS BIGINT) AS active_days_span
  FROM ra)"""

_V1_COMPONENTS_CTE = f"""{_V1_ROLLUP_CTE},
g AS (SELECT *, {_GRADE} AS gv FROM patient_dtl),
c0 AS (
  SELECT g.*, b.grade, b.income_range_low, b.income_range_high, ro.*,
    {_z("1000000 - b.income_range_low", 0, 1000000)} AS income_score,
    CASE WHEN lower(g.occupation) IN ('unemployed', 'retired', 'part-time') THEN 1.0::DOUBLE ELSE 0.2::DOUBLE END
      AS occupation_risk,
    CASE WHEN g.patient_condition = 'acute' THEN 0 WHEN g.patient_condition = 'chronic' THEN 1 END
      AS condition_numeric,
    CASE WHEN g.email IS NOT NULL AND g.phone IS NOT NULL THEN 1 ELSE 0 END AS digital_access_score
  FROM g LEFT JOIN income_range_grade b ON g.gv = CAST(b.grade AS DOUBLE)
  LEFT JOIN rollup ro ON g.id = ro.patient_id),
comp AS (
  SELECT *, {_z("condition_numeric", 0, 1)} AS condition_score, {_z("age", 18, 100)} AS age_score,
    1 - {_z("coalesce(unique_channels, 0)", 1, 5)} AS channel_mismatch_score,
    1 - {_z("reminder_response_count", 0, 10)} AS notification_gap_score
  FROM c0),
v1 AS (
  SELECT *,
    coalesce(short_supply_rate, 0.0::DOUBLE) * 0.3::DOUBLE
      + coalesce(multiple_short_refills_rate, 0.0::DOUBLE) * 0.2::DOUBLE
      + (1 - coalesce(mean_adherence_ratio, 1.0::DOUBLE)) * 0.2::DOUBLE
      + income_score * 0.2::DOUBLE + occupation_risk * 0.1::DOUBLE AS score_price_sensitivity,
    {_n("coalesce(days_since_last, 90)", 0, 90)} * 0.4::DOUBLE + (1 - condition_score) * 0.3::DOUBLE
      + (1 - digital_access_score) * 0.3::DOUBLE AS score_awareness_gap,
    age_score * 0.4::DOUBLE + (1 - digital_access_score) * 0.3::DOUBLE + channel_mismatch_score * 0.3::DOUBLE
      AS score_coverage_confusion,
    notification_gap_score * 0.6::DOUBLE + (1 - digital_access_score) * 0.2::DOUBLE
      + channel_mismatch_score * 0.2::DOUBLE AS score_notification_response
  FROM comp)"""

V1_INCOME_LOOKUP_SQL = f"""WITH g AS (SELECT *, {_GRADE} AS gv FROM patient_dtl)
SELECT g.id, g.annual_income_grade, b.grade, b.income_range_low, b.income_range_high,
  {_z("1000000 - b.income_range_low", 0, 1000000)} AS income_score
FROM g LEFT JOIN income_range_grade b ON g.gv = CAST(b.grade AS DOUBLE)"""

V1_ACTIVITY_ROLLUP_SQL = f"""WITH {_V1_ROLLUP_CTE}
SELECT patient_id, num_short_refills, num_refill_events, short_supply_rate, mean_adherence_ratio, avg_supply_days,
  event_count, first_activity, last_activity, unique_channels, reminder_response_count,
  multiple_short_refills_rate, days_since_last, active_days_span
FROM rollup"""

V1_COMPONENTS_SQL = f"""WITH {_V1_COMPONENTS_CTE}
SELECT id, income_score, occupation_risk, condition_numeric, condition_score, age_score, digital_access_score,
  channel_mismatch_score, notification_gap_score
FROM v1"""

V1_SCORES_SQL = f"""WITH {_V1_COMPONENTS_CTE}
SELECT id, score_price_sensitivity, score_awareness_gap, score_coverage_confusion, score_notification_response
FROM v1"""

V1_VS_CURRENT_SCORES_SQL = f"""WITH {_V1_COMPONENTS_CTE},
{_SCORES_CTE[len(_PARSED_CTE) + 1:].split("grades AS")[0].rstrip().rstrip(",")}
SELECT v1.id, v1.patient_id IS NOT NULL AS has_activity,
  {_r2("(1 - " + _n("v1.gv", 1, 4) + ") * 0.6::DOUBLE + " + _n("ps.short_refill_count", 0, 5) + " * 0.4::DOUBLE")}
    AS price_sensitivity_score,
  v1.score_price_sensitivity, ps.awareness_score, v1.score_awareness_gap, ps.coverage_confusion_score,
  v1.score_coverage_confusion, ps.refill_reminder_score, v1.score_notification_response
FROM v1 LEFT JOIN pscores ps ON v1.id = ps.patient_id"""


_SNAPSHOT_TIMES = (
    "2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01",
)


def _snapshot(day: str) -> str:
    at = f"TIMESTAMP '{day} 00:00:00'"
    return f"""(WITH {_scores_cte(at, f"event_time < {at}")}
  SELECT {at} AS as_of, id, CAST(coalesce(ps.n_events, 0) AS BIGINT) AS events_used, adherence_score
  FROM scored LEFT JOIN (SELECT patient_id AS pid, n_events FROM pscores) ps ON scored.id = ps.pid)"""


SCORE_SNAPSHOTS_BY_MONTH_SQL = "\nUNION ALL\n".join(_snapshot(d) for d in _SNAPSHOT_TIMES)


def _snapshot_states(day: str) -> str:
    at = f"TIMESTAMP '{day} 00:00:00'"
    return f"""(WITH {_scores_cte(at, f"event_time < {at}")}
  SELECT {at} AS as_of, state, adherence_score FROM scored)"""


ADHERENCE_TREND_BY_STATE_SQL = f"""SELECT as_of, state, patients, scored, avg_adherence,
  avg_adherence - lag(avg_adherence) OVER (PARTITION BY state ORDER BY as_of) AS avg_change
FROM (SELECT as_of, state, count(*) AS patients, count(adherence_score) AS scored,
        avg(adherence_score) AS avg_adherence
      FROM ({" UNION ALL ".join(_snapshot_states(d) for d in _SNAPSHOT_TIMES)}) GROUP BY as_of, state)"""

# Building blocks for reference SQL of jobs defined elsewhere (streaming).
PARSED_EVENTS_CTE = _PARSED_CTE
SCORES_CTE = _SCORES_CTE


def _txt(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'unknown')"


EXPLAIN_COMPUTED_SCORES_SQL = f"""WITH {_SCORES_CTE}
SELECT id, concat_ws(chr(10),
  'Adherence score: ' || {_txt('adherence_score')},
  'Refill reminder score: ' || {_txt('refill_reminder_score')},
  'Price sensitivity score: ' || {_txt('price_sensitivity_score')},
  'Awareness score: ' || {_txt('awareness_score')},
  'Coverage confusion score: ' || {_txt('coverage_confusion_score')},
  'Profile: ' || {_txt('age')} || '-year-old ' || {_txt('gender')} || ' from ' || {_txt('state')}
    || ', income grade ' || {_txt('annual_income_grade')} || ',',
  {_txt('patient_condition')} || ' condition, working as ' || {_txt('occupation')} || ', '
    || {_txt('maritial_status')} || ', with ' || {_txt('no_of_dependant')} || ' dependents.'
) AS explanation
FROM scored"""


def _mean_metrics(col: str) -> str:
    return f"""SELECT '{col}' AS target, count(y) AS n_rows, avg((p - y) * (p - y)) AS mse,
  sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  sqrt(avg((ln(1 + p) - ln(1 + y)) * (ln(1 + p) - ln(1 + y)))) AS rmsle,
  sum((p - y) * (p - y)) AS residual_deviance
FROM (SELECT {col} AS y, avg({col}) OVER () AS p FROM scored) WHERE y IS NOT NULL"""


BASELINE_REGRESSION_METRICS_SQL = f"""WITH {_SCORES_CTE}
{" UNION ALL ".join(_mean_metrics(c) for c in (
    "price_sensitivity_score", "awareness_score", "coverage_confusion_score", "refill_reminder_score",
    "adherence_score"))}"""


REFILL_GAP_BY_PATIENT_SQL = f"""WITH {_PARSED_CTE},
r AS (SELECT patient_id, event_time FROM parsed
      WHERE patient_id IN (SELECT id FROM patient_dtl) AND lower(event_type) = 'refill_request'
        AND event_time IS NOT NULL),
g AS (SELECT patient_id, event_time,
        CAST(floor((epoch_us(event_time)
          - epoch_us(lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time))) / 86400000000) AS BIGINT)
          AS gap
      FROM r)
SELECT patient_id, count(*) AS refill_requests, min(event_time) AS first_refill, max(event_time) AS last_refill,
  max(gap) AS longest_gap_days,
  CASE WHEN count(*) > 1 THEN CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE)
    / 86400000000::DOUBLE / CAST(count(*) - 1 AS DOUBLE) END AS mean_gap_days
FROM g GROUP BY patient_id"""


def _snapshot_scores(day: str) -> str:
    at = f"TIMESTAMP '{day} 00:00:00'"
    return f"""(WITH {_scores_cte(at, f"event_time < {at}")}
  SELECT {at} AS as_of, scored.* FROM scored)"""


_ALL_SNAPSHOT_SCORES = " UNION ALL ".join(_snapshot_scores(d) for d in _SNAPSHOT_TIMES)
_PROFILE = "id, age, annual_income_grade, no_of_dependant, gender, state"

# Rows with the same profile always score alike, so any pairing of them over time will do.
ADHERENCE_CHANGE_BY_MONTH_SQL = f"""WITH s AS ({_ALL_SNAPSHOT_SCORES}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY as_of, {_PROFILE}) AS copy FROM s),
paired AS (SELECT as_of, id, adherence_score,
    lag(adherence_score) OVER (PARTITION BY {_PROFILE}, copy ORDER BY as_of) AS previous_score FROM numbered)
SELECT as_of, id, previous_score, adherence_score, adherence_score - previous_score AS change
FROM paired WHERE as_of > TIMESTAMP '{_SNAPSHOT_TIMES[0]} 00:00:00'"""

SCORE_DRIFT_BY_STATE_SQL = f"""SELECT as_of, state, count(*) AS patients, count(awareness_score) AS active_patients,
  CAST(sum(CAST(price_sensitivity_score AS DECIMAL(20, 2))) AS DOUBLE) / count(price_sensitivity_score), CAST(sum(CAST(awareness_score AS DECIMAL(20, 2))) AS DOUBLE) / count(awareness_score), CAST(sum(CAST(coverage_confusion_score AS DECIMAL(20, 2))) AS DOUBLE) / count(coverage_confusion_score), CAST(sum(CAST(refill_reminder_score AS DECIMAL(20, 2))) AS DOUBLE) / count(refill_reminder_score)
FROM ({_ALL_SNAPSHOT_SCORES}) GROUP BY as_of, state"""

_LATEST_CTE = f"""{_PARSED_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER () AS place FROM parsed)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1)"""

_COVERED_CTE = f"""{_LATEST_CTE},
refills AS (SELECT patient_id, CAST(event_time AS DATE) AS day, supply_days FROM latest
  WHERE contains(lower(event_type), 'refill') AND coalesce(lower(event_outcome) NOT IN ('failed', 'abandoned'), TRUE)
    AND supply_days > 0 AND CAST(event_time AS DATE) < DATE '2025-06-01' AND patient_id IN (SELECT id FROM patient_dtl)),
days AS (SELECT DISTINCT patient_id, day + CAST(unnest(range(supply_days)) AS INTEGER) AS covered FROM refills)"""

DAYS_COVERED_BY_PATIENT_SQL = f"""WITH {_COVERED_CTE},
n AS (SELECT patient_id, count(*) AS covered_days FROM days WHERE covered < DATE '2025-06-01' GROUP BY patient_id)
SELECT patient_id, count(*) AS refills, min(day) AS first_refill, DATE '2025-06-01' - min(day) AS window_days,
  any_value(covered_days) AS covered_days, any_value(covered_days) / (DATE '2025-06-01' - min(day)) AS proportion_covered
FROM refills JOIN n USING (patient_id) GROUP BY patient_id"""

BREAKS_IN_COVER_SQL = f"""WITH {_COVERED_CTE},
steps AS (SELECT patient_id, covered + 1 AS run_out, lead(covered) OVER (PARTITION BY patient_id ORDER BY covered) AS resumed
  FROM days WHERE covered < DATE '2025-06-01')
SELECT patient_id, run_out, resumed, coalesce(resumed, DATE '2025-06-01') - run_out AS days_out
FROM steps WHERE run_out < coalesce(resumed, DATE '2025-06-01')"""

# Each covered date with the next one; a stop is the date after a covered one that 30 dates without cover follow.
THERAPY_PERSISTENCE_CURVE_SQL = f"""WITH {_COVERED_CTE},
steps AS (SELECT patient_id, covered, lead(covered) OVER (PARTITION BY patient_id ORDER BY covered) AS following
  FROM days WHERE covered < DATE '2025-06-01'),
courses AS (SELECT patient_id, min(covered) AS first,
    min(covered + 1) FILTER (coalesce(following, DATE '2025-06-01') - covered - 1 >= 30) AS stopped_on
  FROM steps GROUP BY patient_id),
times AS (SELECT CAST(date_trunc('month', first) AS DATE) AS start_month, stopped_on IS NOT NULL AS has_stopped,
    coalesce(stopped_on, DATE '2025-05-02') - first AS t FROM courses WHERE first < DATE '2025-05-02'),
stops AS (SELECT start_month, t AS day, count(*) AS stopped FROM times WHERE has_stopped GROUP BY ALL),
risk AS (SELECT s.start_month, s.day, count(*) AS at_risk, any_value(s.stopped) AS stopped
  FROM stops s JOIN times t ON t.start_month = s.start_month AND t.t >= s.day GROUP BY s.start_month, s.day)
SELECT start_month, day, at_risk, stopped,
  list_reduce(list(1 - stopped / at_risk) OVER (PARTITION BY start_month ORDER BY day), lambda x, y: x * y) AS persistent_share FROM risk"""

_LONG_SCORES = " UNION ALL ".join(
    f"SELECT as_of, id, '{c}' AS score, {c} AS value FROM snapshots"
    for c in ("price_sensitivity_score", "awareness_score", "coverage_confusion_score", "refill_reminder_score", "adherence_score")
)

SCORE_VALIDATION_BY_MONTH_SQL = f"""WITH {_COVERED_CTE},
snapshots AS (SELECT * FROM ({_ALL_SNAPSHOT_SCORES}) WHERE as_of < TIMESTAMP '2025-06-01 00:00:00'),
long AS ({_LONG_SCORES}),
begun AS (SELECT patient_id, min(day) AS first FROM refills GROUP BY patient_id),
cover AS (SELECT patient_id, date_trunc('month', covered) AS as_of, count(*) AS covered FROM days GROUP BY ALL)
SELECT l.as_of, score, CAST(least(floor(value * 10), CASE WHEN value IS NOT NULL THEN 9 END) AS INTEGER) AS tenth,
  count(*) AS patients, sum(coalesce(covered, 0)) / (count(*) * date_diff('day', l.as_of, l.as_of + INTERVAL 1 MONTH)) AS mean_next_cover
FROM long l JOIN begun b ON b.patient_id = l.id AND b.first < l.as_of
LEFT JOIN cover c ON c.patient_id = l.id AND c.as_of = l.as_of
GROUP BY l.as_of, score, tenth"""

REFILLS_AFTER_REMINDERS_SQL = f"""WITH {_LATEST_CTE},
waits AS (SELECT r.id, any_value(r.channel) AS channel, any_value(coalesce(r.refill_reminder_response, FALSE)) AS responded,
    min(epoch_us(f.event_time) - epoch_us(r.event_time)) AS wait
  FROM latest r LEFT JOIN latest f ON f.patient_id = r.patient_id AND contains(lower(f.event_type), 'refill')
    AND f.event_time > r.event_time AND f.event_time <= r.event_time + INTERVAL 7 DAY
  WHERE lower(r.event_type) = 'reminder' AND r.patient_id IS NOT NULL
    AND r.event_time + INTERVAL 7 DAY <= TIMESTAMP '2025-06-01 00:00:00'
  GROUP BY r.id)
SELECT channel, responded, count(*) AS reminders, count(wait) AS followed, count(wait) / count(*) AS follow_rate,
  avg(wait) / 3600000000.0 AS avg_hours
FROM waits GROUP BY channel, responded"""
