"""SQL over the raw tables that states what the jobs of ``carecost.cost_jobs`` return."""

from __future__ import annotations

from carecost.plans.marts_sql import (
    ADMISSION_TOTALS_SQL,
    EXPLORATION_MART_SQL,
    MODELLING_MART_SQL,
    PATIENT_YEAR_MART_SQL,
    YEARLY_TOTALS_SQL,
)

AGE_DISTRIBUTION_SQL = f"""
WITH m AS (SELECT age_at_adm AS a FROM ({EXPLORATION_MART_SQL}) WHERE age_at_adm IS NOT NULL),
s AS (SELECT count(*) AS n, nullif(stddev_samp(a), 0) * power(count(*), -0.2) AS h, min(a) AS lo, max(a) AS hi FROM m),
c AS (SELECT a, count(*) AS c FROM m GROUP BY a),
g AS (SELECT unnest(range(lo, hi + 1)) AS x, n, h FROM s)
SELECT x AS age_at_adm, coalesce(sum(c) FILTER (WHERE a = x), 0) AS n_admissions,
  100.0 * coalesce(sum(c) FILTER (WHERE a = x), 0) / n AS share_pct,
  sum(c * exp(-0.5 * power((x - a) / h, 2))) / (sqrt(2 * pi()) * n * h) AS density
FROM g, c GROUP BY x, n, h
"""

_HISTORIES = [
    "medical_history_1", "medical_history_2_c", "medical_history_3_c", "medical_history_4", "medical_history_5_c",
    "medical_history_6", "medical_history_7",
]
_STRATA = [(f, s) for f in _HISTORIES for s in ("-1", "age_grp")]
_STRATA += [(f"symptom_{i}", "age_grp") for i in range(1, 6)] + [("bmi_risk", "-1")]

CLINICAL_BOX_SUMMARY_SQL = f"""
WITH m AS (SELECT *, ln(CAST(tot_bill AS DOUBLE)) AS v FROM ({MODELLING_MART_SQL}) WHERE tot_bill > 0),
g AS ({" UNION ALL ".join(f"SELECT '{f}' AS factor, {s} AS stratum, {f} AS level, v FROM m WHERE {f} IS NOT NULL" for f, s in _STRATA)}),
q AS (SELECT factor, stratum, level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
      quantile_cont(v, 0.75) AS q3 FROM g GROUP BY ALL)
SELECT q.*, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN g USING (factor, stratum, level) GROUP BY ALL
"""

COST_PER_DAY_PROFILE_SQL = f"""
WITH m AS (SELECT no_med_hist, los, CAST(tot_bill AS DOUBLE) AS b FROM ({EXPLORATION_MART_SQL})
           WHERE los > 0 AND no_med_hist IS NOT NULL AND tot_bill IS NOT NULL),
g AS (SELECT 'avg_bill' AS measure, no_med_hist, b / los AS d FROM m UNION ALL SELECT 'avg_max_bill', no_med_hist, b / los / los FROM m),
r AS (SELECT measure, no_med_hist, CAST(round(CAST(CAST(d AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS v FROM g)
SELECT measure, no_med_hist, count(*) AS n, avg(v) AS mean, min(v) AS min, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM r GROUP BY measure, no_med_hist
"""

_BILLS = """
b AS (SELECT DISTINCT * FROM bill_id), a AS (SELECT DISTINCT * FROM bill_amount), d AS (SELECT DISTINCT * FROM bill_detail)
"""

COST_BEFORE_SUBSIDY_SQL = f"""
WITH {_BILLS},
t AS (SELECT patient_id, date_of_admission, CAST(sum(amount) AS DOUBLE) AS billed,
        sum(CASE WHEN subsidy_pct < 100 THEN CAST(amount AS DOUBLE) / (1 - subsidy_pct / 100.0) END) AS full_cost
      FROM b JOIN a USING (bill_id) LEFT JOIN d USING (bill_id) WHERE amount IS NOT NULL
      GROUP BY ALL HAVING bool_and(coalesce(subsidy_pct >= 0 AND subsidy_pct < 100, false))),
p AS (SELECT DISTINCT m.patient_id, m.resident_status_c FROM ({MODELLING_MART_SQL}) m WHERE m.resident_status_c IS NOT NULL),
s AS (SELECT resident_status_c, count(*) AS n_admissions, avg(billed) AS mean_billed, avg(full_cost) AS mean_full
      FROM t JOIN p USING (patient_id) GROUP BY resident_status_c),
z AS (SELECT max(mean_billed) AS zb, max(mean_full) AS zf FROM s WHERE resident_status_c = 0)
SELECT s.*, CASE WHEN zb > 0 THEN 100 * (mean_billed / zb - 1) END AS billed_gap_pct,
  CASE WHEN zf > 0 THEN 100 * (mean_full / zf - 1) END AS full_gap_pct
FROM s, z
"""

_FACTORS = ["gender_c", "resident_status_c", "race_c", "age_grp"]

COST_BY_BILL_CATEGORY_SQL = f"""
WITH {_BILLS}, m AS ({EXPLORATION_MART_SQL}),
l AS ({" UNION ALL ".join(f"SELECT id_, '{f}' AS factor, {f} AS level FROM m WHERE {f} IS NOT NULL" for f in _FACTORS)}),
k AS (SELECT factor, level, count(*) AS admissions FROM l GROUP BY ALL),
x AS (SELECT max(bill_id) OVER (PARTITION BY patient_id, date_of_admission) AS id_, coalesce(lower(trim(category)), 'unknown') AS category, amount
      FROM b LEFT JOIN a USING (bill_id) LEFT JOIN d USING (bill_id)),
s AS (SELECT factor, level, category, count(*) AS n_bills, coalesce(round(sum(amount), 2), 0) AS cost FROM x JOIN l USING (id_) GROUP BY ALL)
SELECT s.*, CAST(cost AS DOUBLE) / admissions AS mean_cost,
  100 * CAST(cost AS DOUBLE) / nullif(CAST(sum(cost) OVER (PARTITION BY factor, level) AS DOUBLE), 0) AS share_pct
FROM s JOIN k USING (factor, level)
"""

WARD_BED_DAY_COST_SQL = f"""
WITH t AS ({ADMISSION_TOTALS_SQL}),
w AS (SELECT DISTINCT * FROM ward_stay WHERE ward_class IS NOT NULL AND moved_out > moved_in),
s AS (SELECT id_, upper(trim(ward_class)) AS ward_class, epoch_us(moved_out) / 864e8 - epoch_us(moved_in) / 864e8 AS days,
        CAST(tot_bill AS DOUBLE) AS total FROM w JOIN t USING (patient_id, date_of_admission) WHERE tot_bill IS NOT NULL),
c AS (SELECT *, total * days / sum(days) OVER (PARTITION BY id_) AS cost FROM s)
SELECT ward_class, count(DISTINCT id_) AS n_admissions, sum(days) AS bed_days, sum(cost) AS cost, sum(cost) / sum(days) AS cost_per_bed_day
FROM c GROUP BY ward_class
"""

PATIENT_COST_CONCENTRATION_SQL = f"""
WITH p AS (SELECT patient_id, count(*) AS k, sum(tot_bill) AS cost FROM ({ADMISSION_TOTALS_SQL})
           WHERE patient_id <> 'PT9990000000' GROUP BY patient_id HAVING sum(tot_bill) IS NOT NULL),
r AS (SELECT *, (10 * row_number() OVER (ORDER BY cost DESC, patient_id) + count(*) OVER () - 1) // count(*) OVER () AS tenth FROM p),
s AS (SELECT tenth, count(*) AS n_patients, sum(k) AS n_admissions, sum(cost) AS total_cost FROM r GROUP BY tenth)
SELECT *, 100 * CAST(total_cost AS DOUBLE) / nullif(CAST(sum(total_cost) OVER () AS DOUBLE), 0) AS share_pct,
  100 * CAST(sum(total_cost) OVER (ORDER BY tenth) AS DOUBLE) / nullif(CAST(sum(total_cost) OVER () AS DOUBLE), 0) AS cum_share_pct
FROM s
"""

YEARLY_COST_GROWTH_SQL = f"""
WITH y AS (SELECT *, lead(tot_bill_yr) OVER (PARTITION BY patient_id ORDER BY yr) AS later FROM ({YEARLY_TOTALS_SQL})
           WHERE patient_id <> 'PT9990000000' AND yr <> 1900),
g AS (SELECT y.patient_id, m.age_grp, CAST(y.later - y.tot_bill_yr AS DOUBLE) AS change,
        CASE WHEN y.tot_bill_yr > 0 THEN 100 * CAST(y.later - y.tot_bill_yr AS DOUBLE) / CAST(y.tot_bill_yr AS DOUBLE) END AS growth
      FROM y JOIN ({PATIENT_YEAR_MART_SQL}) m USING (id_) WHERE y.later IS NOT NULL AND y.tot_bill_yr IS NOT NULL)
SELECT age_grp, count(DISTINCT patient_id) AS n_patients, count(*) AS n_changes, avg(change) AS mean_change,
  quantile_cont(change, 0.25) AS q1_change, quantile_cont(change, 0.5) AS median_change, quantile_cont(change, 0.75) AS q3_change,
  quantile_cont(growth, 0.5) AS median_growth_pct
FROM g GROUP BY age_grp
"""

PATIENT_ID_REPAIR_SQL = f"""
WITH {_BILLS.rsplit(", d AS", 1)[0]},
r AS (SELECT DISTINCT patient_id FROM demographics),
u AS (SELECT upper(trim(patient_id)) AS k, min(patient_id) AS registered FROM r GROUP BY k HAVING count(*) = 1),
f AS (SELECT b.*, CASE WHEN b.patient_id NOT IN (SELECT patient_id FROM r) THEN u.registered END AS fixed
      FROM b LEFT JOIN u ON upper(trim(b.patient_id)) = u.k)
SELECT coalesce(fixed, patient_id) AS patient_id, date_of_admission, count(fixed) AS n_repaired,
  round(sum(amount) FILTER (WHERE fixed IS NULL), 2) AS tot_bill_before, round(sum(amount), 2) AS tot_bill_after
FROM f LEFT JOIN a USING (bill_id) GROUP BY coalesce(fixed, patient_id), date_of_admission HAVING count(fixed) > 0
"""

_CUBE_LEVELS = {"gender": "gender_c", "resident_status": "resident_status_c", "race": "race_c", "age_grp": "age_grp"}

COST_CUBE_SQL = f"""
WITH m AS (SELECT {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'unknown') AS {name}" for name, c in _CUBE_LEVELS.items())}, patient_id, tot_bill
           FROM ({EXPLORATION_MART_SQL}))
SELECT {", ".join(f"coalesce({name}, 'all') AS {name}" for name in _CUBE_LEVELS)}, count(*) AS n_admissions, count(DISTINCT patient_id) AS n_patients,
  coalesce(sum(tot_bill), 0) AS total_bill, avg(tot_bill) AS mean_tot_bill
FROM m GROUP BY CUBE ({", ".join(_CUBE_LEVELS)})
"""

RESIDENT_GAP_EXPLAINED_SQL = f"""
WITH {_BILLS},
t AS (SELECT patient_id, date_of_admission, CAST(sum(amount) AS DOUBLE) AS billed,
        sum(CASE WHEN subsidy_pct < 100 THEN CAST(amount AS DOUBLE) / (1 - subsidy_pct / 100.0) END) AS full_cost
      FROM b JOIN a USING (bill_id) LEFT JOIN d USING (bill_id) WHERE amount IS NOT NULL
      GROUP BY ALL HAVING bool_and(coalesce(subsidy_pct >= 0 AND subsidy_pct < 100, false))),
p AS (SELECT DISTINCT m.patient_id, m.resident_status_c AS r FROM ({MODELLING_MART_SQL}) m WHERE m.resident_status_c IS NOT NULL),
w AS (SELECT patient_id, date_of_admission, upper(trim(ward_class)) AS c,
        row_number() OVER (PARTITION BY patient_id, date_of_admission ORDER BY moved_in) AS place FROM ward_stay),
x AS (SELECT r, c, billed, full_cost FROM t JOIN p USING (patient_id) JOIN w USING (patient_id, date_of_admission) WHERE place = 1 AND c IS NOT NULL),
z AS (SELECT c, avg(billed) AS zb, avg(full_cost) AS zf FROM x WHERE r = 0 GROUP BY c),
g AS (SELECT r, count(*) AS n, avg(billed) - (SELECT avg(billed) FROM x WHERE r = 0) AS gap, count(*) = count(zb) AS comparable,
        avg(zb) - (SELECT avg(billed) FROM x WHERE r = 0) AS ward, avg(full_cost) - avg(zf) AS other
      FROM x LEFT JOIN z USING (c) WHERE r > 0 GROUP BY r)
SELECT r AS resident_status_c, n AS n_admissions, gap, CASE WHEN comparable THEN gap - ward - other END AS subsidy_part,
  CASE WHEN comparable THEN ward END AS ward_part, CASE WHEN comparable THEN other END AS other_part
FROM g WHERE gap IS NOT NULL
"""
