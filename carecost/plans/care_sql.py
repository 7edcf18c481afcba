"""SQL over the raw tables that states what the jobs of ``carecost.care_jobs`` return."""

from __future__ import annotations

from carecost.plans.marts_sql import ADMISSION_TOTALS_SQL, CLINICAL_ADMISSION_CLEAN_SQL, EXPLORATION_MART_SQL

# Counts every stay in every hour that it touches; the peak is looked up at each arrival and at the start of the hour.
WARD_OCCUPANCY_SQL = """
WITH s AS (SELECT DISTINCT patient_id, date_of_admission, moved_in, moved_out, upper(trim(ward_class)) AS c
           FROM ward_stay WHERE ward_class IS NOT NULL AND moved_out > moved_in),
h AS (SELECT c, unnest(generate_series(date_trunc('hour', moved_in), moved_out - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS t, moved_in, moved_out FROM s),
m AS (SELECT c, t, sum(epoch_us(least(moved_out, t + INTERVAL 1 HOUR)) - epoch_us(greatest(moved_in, t))) / 3.6e9 AS mean_patients FROM h GROUP BY c, t),
p AS (SELECT DISTINCT c, t, greatest(moved_in, t) AS moment FROM h),
k AS (SELECT p.c, p.t, p.moment, count(*) AS n FROM p JOIN h ON h.c = p.c AND h.t = p.t AND h.moved_in <= p.moment AND h.moved_out > p.moment GROUP BY ALL)
SELECT m.c AS ward_class, CAST(m.t AS DATE) AS day, CAST(hour(m.t) AS INT) AS hour, mean_patients, max(n) AS peak_patients
FROM m JOIN k USING (c, t) GROUP BY m.c, m.t, mean_patients
"""

WARD_TRANSFER_COST_SQL = f"""
WITH w AS (SELECT patient_id, date_of_admission, count(DISTINCT upper(trim(ward_class))) AS k, count(*) - count(ward_class) AS gaps
           FROM ward_stay GROUP BY ALL),
a AS (SELECT c.los, w.k > 1 AS changed, ln(CAST(t.tot_bill AS DOUBLE)) AS y
      FROM ({ADMISSION_TOTALS_SQL}) t JOIN w USING (patient_id, date_of_admission)
      JOIN ({CLINICAL_ADMISSION_CLEAN_SQL}) c ON c.id = t.patient_id AND c.date_of_admission = t.date_of_admission
      WHERE t.tot_bill > 0 AND c.los >= 0 AND (w.k > 1 OR (w.k = 1 AND w.gaps = 0))),
g AS (SELECT los, count(*) FILTER (WHERE changed) AS n1, count(*) FILTER (WHERE NOT changed) AS n0,
        avg(y) FILTER (WHERE changed) - avg(y) FILTER (WHERE NOT changed) AS d,
        var_samp(y) FILTER (WHERE changed) / n1 + var_samp(y) FILTER (WHERE NOT changed) / n0 AS v
      FROM a GROUP BY los HAVING n1 > 1 AND n0 > 1),
r AS (SELECT CAST(los AS VARCHAR) AS scope, n1, n0, d, v FROM g
      UNION ALL SELECT 'all', sum(n1), sum(n0), sum(n1 * d) / sum(n1), sum(n1 * n1 * v) / (sum(n1) * sum(n1)) FROM g HAVING count(*) > 0)
SELECT scope, CAST(n1 AS BIGINT) AS n_changed, CAST(n0 AS BIGINT) AS n_unchanged, 100 * (exp(d) - 1) AS extra_pct,
  100 * (exp(d - 1.959964 * sqrt(v)) - 1) AS ci_lower, 100 * (exp(d + 1.959964 * sqrt(v)) - 1) AS ci_upper
FROM r
"""

# All columns but the test's p-value, which SQL has no function for.
READMISSION_SURVIVAL_SQL = f"""
WITH t AS (SELECT patient_id AS p, date_of_admission AS d, id_ FROM ({ADMISSION_TOTALS_SQL})
           WHERE patient_id <> 'PT9990000000' AND date_of_admission <> DATE '1900-01-01'),
f AS (SELECT p, min(d) AS first, min_by(id_, d) AS id_ FROM t GROUP BY p),
n AS (SELECT f.p, f.id_, f.first, min(t.d) AS second FROM f LEFT JOIN t ON t.p = f.p AND t.d > f.first GROUP BY ALL),
s AS (SELECT m.age_grp, n.second IS NOT NULL AS back, coalesce(n.second, (SELECT max(d) FROM t)) - n.first AS days
      FROM n JOIN ({EXPLORATION_MART_SQL}) m USING (id_)),
e AS (SELECT age_grp, days, count(*) AS r FROM s WHERE back GROUP BY ALL),
k AS (SELECT e.age_grp, e.days, e.r, count(*) AS n FROM e JOIN s ON s.age_grp = e.age_grp AND s.days >= e.days GROUP BY ALL)
SELECT age_grp, CAST(days AS INT) AS day, n AS at_risk, r AS n_returned, product(1 - r / n) OVER (PARTITION BY age_grp ORDER BY days) AS not_back
FROM k
"""

READMISSION_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT patient_id, date_of_admission FROM ward_stay WHERE patient_id <> 'PT9990000000'),
g AS (SELECT *, date_of_admission - lag(date_of_admission) OVER (PARTITION BY patient_id ORDER BY date_of_admission) AS days_since FROM a)
SELECT patient_id, date_of_admission, CAST(days_since AS INT) AS days_since FROM g WHERE days_since < 30
"""
