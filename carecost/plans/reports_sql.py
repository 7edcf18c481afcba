"""Reference SQL (DuckDB dialect) for the report jobs that have an exact answer.

Each statement reads views named like the raw tables and re-states the job's
rules independently of the Spark code; the test-suite compares the two.
Tests with p-values, approximate answers and fitted models have no entry.
"""

from carecost.plans.marts_sql import (
    ADMISSION_TOTALS_SQL,
    EXPLORATION_MART_EXTENDED_SQL,
    EXPLORATION_MART_SQL,
    MODELLING_MART_SQL,
    PATIENT_DIMENSION_SQL,
    PATIENT_YEAR_MART_SQL,
    READMISSIONS_30DAY_SQL,
)

_DEMOGRAPHIC = ["gender_c", "resident_status_c", "race_c", "age_grp"]
_HISTORIES = [
    "medical_history_1",
    "medical_history_2_c",
    "medical_history_3_c",
    "medical_history_4",
    "medical_history_5_c",
    "medical_history_6",
    "medical_history_7",
]
_SYMPTOMS = [f"symptom_{i}" for i in range(1, 6)]
_LOG = "CASE WHEN {c} > 0 THEN ln(CAST({c} AS DOUBLE)) END"


def _unpivot(source: str, factors: list[str], extra: str) -> str:
    """UNION ALL of (factor, level, extra columns) over ``source``."""
    return " UNION ALL ".join(
        f"SELECT '{f}' AS factor, CAST({f} AS INTEGER) AS level, {extra} FROM {source}" for f in factors
    )


RESIDENT_COST_SQL = f"""
WITH t AS ({ADMISSION_TOTALS_SQL}), p AS ({PATIENT_DIMENSION_SQL})
SELECT p.resident_status_c, count(DISTINCT t.patient_id) AS n_patients, count(*) AS n_admissions,
  avg(CAST(t.tot_bill AS DOUBLE)) AS mean_tot_bill
FROM t LEFT JOIN p ON t.patient_id = p.patient_id
WHERE p.resident_status_c IS NOT NULL
GROUP BY p.resident_status_c
"""

READMISSION_EPISODES_SQL = f"""
WITH r AS ({READMISSIONS_30DAY_SQL}), t AS ({ADMISSION_TOTALS_SQL}),
x AS (SELECT r.*, t.tot_bill FROM r JOIN t ON r.id_ = t.id_
      WHERE r.patient_id IS NOT NULL AND r.date_of_admission IS NOT NULL),
e AS (SELECT *, sum(1 - readm30day) OVER (PARTITION BY patient_id ORDER BY date_of_admission
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM x)
SELECT arg_min(id_, date_of_admission) AS episode_id, patient_id, min(date_of_admission) AS first_admission,
  max(date_of_admission) AS last_admission, CAST(count(*) AS INTEGER) AS n_admissions,
  CAST(sum(tot_bill) AS DECIMAL(18,2)) AS episode_bill
FROM e GROUP BY patient_id, ep
"""

UNPRICED_BILLS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bill_id), a AS (SELECT DISTINCT * FROM bill_amount),
pa AS (SELECT bill_id, count(amount) AS n_priced FROM a GROUP BY bill_id)
SELECT b.bill_id, b.patient_id, b.date_of_admission,
  CASE WHEN pa.bill_id IS NULL THEN 'no_amount_row' ELSE 'null_amount' END AS reason
FROM b LEFT JOIN pa ON b.bill_id = pa.bill_id
WHERE pa.bill_id IS NULL OR pa.n_priced = 0
"""

ORPHAN_BILL_AMOUNTS_SQL = """
SELECT DISTINCT a.bill_id, a.amount FROM bill_amount a
WHERE NOT EXISTS (SELECT 1 FROM bill_id b WHERE b.bill_id = a.bill_id)
"""

ADMISSIONS_WITHOUT_CLINICAL_SQL = f"""
WITH t AS ({ADMISSION_TOTALS_SQL})
SELECT t.* FROM t WHERE NOT EXISTS (
  SELECT 1 FROM clinical_data c WHERE c.id = t.patient_id AND c.date_of_admission = t.date_of_admission)
"""

ADMISSIONS_WITHOUT_PATIENT_SQL = f"""
WITH t AS ({ADMISSION_TOTALS_SQL})
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM demographics d WHERE d.patient_id = t.patient_id)
"""


def _validation(table: str, keys: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  count(*) FILTER (WHERE {null_key}) AS null_key_rows,
  (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE {not_null}
     GROUP BY {key_list} HAVING count(*) > 1)) AS conflicting_keys
FROM {table}"""


RAW_LOAD_VALIDATION_SQL = " UNION ALL ".join(
    [
        _validation("bill_id", ["bill_id"]),
        _validation("bill_amount", ["bill_id"]),
        _validation("demographics", ["patient_id"]),
        _validation("clinical_data", ["id", "date_of_admission"]),
    ]
)

MART_DUPLICATE_ROWS_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL}), m AS ({MODELLING_MART_SQL}), y AS ({PATIENT_YEAR_MART_SQL})
SELECT 'exploration_mart' AS mart, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) AS duplicate_rows FROM e
UNION ALL
SELECT 'modelling_mart', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m)) FROM m
UNION ALL
SELECT 'patient_year_mart', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM y)) FROM y
"""

DISTINCT_PATIENTS_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL})
SELECT count(DISTINCT patient_id) AS n_patients, count(*) AS n_admissions FROM e
"""

MART_PREVIEW_SQL = f"WITH m AS ({MODELLING_MART_SQL}) SELECT * FROM m ORDER BY id_ LIMIT 5"

LEVEL_FREQUENCY_SQL = f"""
WITH m AS ({MODELLING_MART_SQL}),
u AS ({_unpivot("m", [*_DEMOGRAPHIC, "bmi_risk"], "1 AS one")})
SELECT factor, level, count(*) AS n_rows,
  100.0 * CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY factor) AS DOUBLE) AS pct
FROM u WHERE level IS NOT NULL GROUP BY factor, level
"""

GLOBAL_MEANS_SQL = f"""
WITH m AS ({MODELLING_MART_SQL})
SELECT count(*) AS n_rows, avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill, avg(CAST(bmi AS DOUBLE)) AS mean_bmi FROM m
"""

COHORT_COST_SUMMARY_SQL = f"""
WITH m AS ({MODELLING_MART_SQL})
SELECT count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients, avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill,
  avg({_LOG.format(c="tot_bill")}) AS mean_log_bill
FROM m WHERE age_grp = 1 AND foreigner = 1 AND medical_history_1 = 1
"""

DEMOGRAPHIC_COST_PROFILE_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL}),
u AS ({_unpivot("e", _DEMOGRAPHIC, "patient_id, tot_bill")})
SELECT factor, level, count(DISTINCT patient_id) AS n_patients, count(*) AS n_rows,
  avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill
FROM u WHERE level IS NOT NULL GROUP BY factor, level
"""

READMISSION_RATE_BY_FACTOR_SQL = f"""
WITH e AS ({EXPLORATION_MART_EXTENDED_SQL}),
u AS ({_unpivot("e", _DEMOGRAPHIC, "coalesce(readm30day, 0) AS r, tot_bill")})
SELECT factor, level, count(*) AS n_admissions, count(*) FILTER (WHERE r = 1) AS n_readmissions,
  100.0 * count(*) FILTER (WHERE r = 1) / count(*) AS readmission_pct,
  avg(CAST(tot_bill AS DOUBLE)) FILTER (WHERE r = 1) AS mean_cost_readmission,
  avg(CAST(tot_bill AS DOUBLE)) FILTER (WHERE r <> 1) AS mean_cost_other
FROM u WHERE level IS NOT NULL GROUP BY factor, level
"""

CLINICAL_COST_PROFILE_SQL = f"""
WITH m AS ({MODELLING_MART_SQL}),
u AS ({_unpivot("m", ["no_med_hist", *_HISTORIES], "patient_id AS entity, tot_bill")}
      UNION ALL {_unpivot("m", ["no_sym", *_SYMPTOMS], "CAST(id_ AS VARCHAR) AS entity, tot_bill")})
SELECT factor, level, count(DISTINCT entity) AS n_entities, count(*) AS n_rows,
  avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill
FROM u WHERE level IS NOT NULL GROUP BY factor, level
"""

COST_SHARE_SQL = f"""
WITH m AS ({MODELLING_MART_SQL})
SELECT flag, flagged_rows, CASE WHEN total <> 0 THEN 100.0 * coalesce(flagged, 0) / total END AS share_pct FROM (
  SELECT 'medical_history_1' AS flag, count(*) FILTER (WHERE medical_history_1 = 1) AS flagged_rows,
    sum(CAST(tot_bill AS DOUBLE)) FILTER (WHERE medical_history_1 = 1) AS flagged, sum(CAST(tot_bill AS DOUBLE)) AS total FROM m
  UNION ALL
  SELECT 'medical_history_6', count(*) FILTER (WHERE medical_history_6 = 1),
    sum(CAST(tot_bill AS DOUBLE)) FILTER (WHERE medical_history_6 = 1), sum(CAST(tot_bill AS DOUBLE)) FROM m)
"""

AGE_BAND_PROFILE_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL})
SELECT CASE WHEN age_at_adm < 36 THEN '35' WHEN age_at_adm < 46 THEN '45' WHEN age_at_adm < 56 THEN '55'
            WHEN age_at_adm < 66 THEN '65' ELSE '>65' END AS age_band,
  count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients, avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill,
  avg({_LOG.format(c="tot_bill")}) AS mean_log_bill
FROM e GROUP BY 1
"""

MONTHLY_COST_TREND_SQL = f"""
WITH x AS ({EXPLORATION_MART_EXTENDED_SQL})
SELECT yr_adm, mth_adm, count(*) AS n_admissions, count(*) FILTER (WHERE readm30day = 1) AS n_readmissions,
  CAST(coalesce(sum(tot_bill), 0) AS DECIMAL(20,2)) AS total_bill, avg(CAST(tot_bill AS DOUBLE)) AS mean_tot_bill,
  avg(CAST(los AS DOUBLE)) AS mean_los
FROM x WHERE yr_adm IS NOT NULL AND mth_adm IS NOT NULL GROUP BY yr_adm, mth_adm
"""

_DESCRIBE_COLUMNS = [
    "id_",
    "gender_c",
    "resident_status_c",
    "race_c",
    "age_at_adm",
    "age_grp",
    "los",
    "mth_adm",
    "qrt_adm",
    "yr_adm",
    *_HISTORIES,
    "no_med_hist",
    *[f"preop_medication_{i}" for i in range(1, 7)],
    "no_meds",
    *_SYMPTOMS,
    "no_sym",
    "lab_result_1",
    "lab_result_2",
    "lab_result_3",
    "weight",
    "height",
    "bmi",
    "bmi_risk_c",
    "tot_bill",
    "log_bill",
]

MART_DESCRIBE_SQL = (
    f"WITH e0 AS ({EXPLORATION_MART_SQL}), e AS (SELECT *, {_LOG.format(c='tot_bill')} AS log_bill FROM e0) "
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd,
  min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM e)"""
        for c in _DESCRIBE_COLUMNS
    )
)

BOX_SUMMARY_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL}), y AS ({PATIENT_YEAR_MART_SQL}),
g0 AS ({_unpivot("e", _DEMOGRAPHIC, "-1 AS stratum, " + _LOG.format(c="tot_bill") + " AS v")}
       UNION ALL SELECT 'no_enc', no_enc, age_grp, {_LOG.format(c="tot_bill_yr")} FROM y),
g AS (SELECT factor, CAST(stratum AS INTEGER) AS stratum, level, v FROM g0
      WHERE v IS NOT NULL AND level IS NOT NULL AND stratum IS NOT NULL),
q AS (SELECT factor, stratum, level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
      quantile_cont(v, 0.75) AS q3 FROM g GROUP BY factor, stratum, level)
SELECT q.factor, q.stratum, q.level, q.n, q.q1, q.median, q.q3,
  min(g.v) FILTER (WHERE g.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(g.v) FILTER (WHERE g.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE g.v < q.q1 - 1.5 * (q.q3 - q.q1) OR g.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN g ON q.factor = g.factor AND q.stratum = g.stratum AND q.level = g.level
GROUP BY q.factor, q.stratum, q.level, q.n, q.q1, q.median, q.q3
"""


def _trend(x: str, y: str, source: str, alias: str) -> str:
    xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    ok = f"regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) > 0"
    return f"""SELECT '{x}' AS x, '{y}' AS y, '{source}' AS source, regr_count({ys}, {xs}) AS n,
  CASE WHEN {ok} THEN regr_sxy({ys}, {xs}) / regr_sxx({ys}, {xs}) END AS slope,
  CASE WHEN {ok} THEN regr_avgy({ys}, {xs}) - regr_sxy({ys}, {xs}) / regr_sxx({ys}, {xs}) * regr_avgx({ys}, {xs}) END AS intercept
FROM {alias}"""


TREND_LINE_SQL = f"WITH e AS ({EXPLORATION_MART_SQL}), m AS ({MODELLING_MART_SQL}) " + " UNION ALL ".join(
    [
        _trend("los", "tot_bill", "exploration_mart", "e"),
        _trend("yr_adm", "tot_bill", "exploration_mart", "e"),
        _trend("no_med_hist", "tot_bill", "modelling_mart", "m"),
        _trend("no_sym", "tot_bill", "modelling_mart", "m"),
        _trend("tot_bill", "bmi", "modelling_mart", "m"),
    ]
)

_MEASURES = [
    "los",
    "yr_adm",
    "age_at_adm",
    "no_med_hist",
    "no_meds",
    "no_sym",
    "bmi",
    "lab_result_1",
    "lab_result_2",
    "lab_result_3",
    "log_bill",
]


def _corr(x: str, y: str) -> str:
    xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    ok = f"regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) > 0 AND regr_syy({ys}, {xs}) > 0"
    r = "1.0" if x == y else f"greatest(-1.0, least(1.0, regr_sxy({ys}, {xs}) / sqrt(regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs}))))"
    return f"SELECT '{x}' AS x, '{y}' AS y, regr_count({ys}, {xs}) AS n, CASE WHEN {ok} THEN {r} END AS r FROM e"


CORRELATION_MATRIX_SQL = (
    f"WITH e0 AS ({EXPLORATION_MART_SQL}), e AS (SELECT *, {_LOG.format(c='tot_bill')} AS log_bill FROM e0) "
    + " UNION ALL ".join(_corr(x, y) for x in _MEASURES for y in _MEASURES)
)

_PREDICTORS = [
    "medical_history_1",
    "medical_history_6",
    "bmi_high",
    "age_grp",
    "foreigner",
    "pr",
    "malay",
    "indian",
    "other",
    "symptom_5",
    "symptom_4",
    "symptom_3",
    "symptom_2",
    "symptom_1",
]

DESIGN_MATRIX_SQL = (
    f"WITH m AS ({MODELLING_MART_SQL}) SELECT id_, CAST(1.0 AS DOUBLE) AS const, "
    + ", ".join(f"CAST({p} AS DOUBLE) AS {p}" for p in _PREDICTORS)
    + ", ln(CAST(tot_bill AS DOUBLE)) AS log_bill FROM m WHERE tot_bill > 0 AND "
    + " AND ".join(f"{p} IS NOT NULL" for p in _PREDICTORS)
)

GROUP_POINTS_SQL = f"""
WITH e AS ({EXPLORATION_MART_SQL}),
u AS ({_unpivot("e", _DEMOGRAPHIC, "id_, " + _LOG.format(c="tot_bill") + " AS log_bill")}),
r AS (SELECT *, row_number() OVER (PARTITION BY factor, level ORDER BY md5(CAST(id_ AS VARCHAR)), id_) AS rk
      FROM u WHERE level IS NOT NULL AND log_bill IS NOT NULL)
SELECT factor, level, id_, log_bill FROM r WHERE rk <= 500
"""

DAILY_ADMISSION_COST_SQL = """
WITH b AS (SELECT DISTINCT * FROM bill_id WHERE date_of_admission IS NOT NULL), a AS (SELECT DISTINCT * FROM bill_amount)
SELECT b.date_of_admission,
  count(DISTINCT b.patient_id) + max(CASE WHEN b.patient_id IS NULL THEN 1 ELSE 0 END) AS n_admissions,
  count(DISTINCT b.bill_id) AS n_bills,
  CAST(coalesce(round(sum(a.amount), 2), 0) AS DECIMAL(18,2)) AS total_amount
FROM b LEFT JOIN a ON a.bill_id = b.bill_id
GROUP BY b.date_of_admission
"""
