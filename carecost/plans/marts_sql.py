"""Reference SQL (DuckDB dialect) stating what the cleaning steps and marts return.

These are independent statements of the same rules, written over views named
like the raw tables (bill_id, bill_amount, demographics, clinical_data).
The test-suite compares the Spark jobs with them.
"""

_RAW = """
b AS (SELECT DISTINCT * FROM bill_id),
a AS (SELECT DISTINCT * FROM bill_amount),
d AS (SELECT DISTINCT * FROM demographics),
c AS (SELECT DISTINCT * FROM clinical_data)
"""

_TOTALS = """
sums AS (
  SELECT b.patient_id, b.date_of_admission, max(b.bill_id) AS id_, sum(a.amount) AS raw_total
  FROM b LEFT JOIN a ON a.bill_id = b.bill_id
  GROUP BY b.patient_id, b.date_of_admission),
tot AS (
  SELECT id_, patient_id, date_of_admission, CAST(round(raw_total, 2) AS DECIMAL(18,2)) AS tot_bill FROM sums)
"""

_BMI = "CAST(round(CAST(CAST({w} / NULLIF(({h} / 100.0) * ({h} / 100.0), 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))"

_PATIENTS = """
pat AS (
  SELECT patient_id,
    CAST(CASE WHEN gender IN ('Female','f') THEN 1 WHEN gender IN ('Male','m') THEN 0 END AS INTEGER) AS gender_c,
    CAST(CASE WHEN race IN ('Indian','India') THEN 1 WHEN race IN ('Chinese','chinese') THEN 2
              WHEN race = 'Malay' THEN 3 WHEN race = 'Others' THEN 4 END AS INTEGER) AS race_c,
    CAST(CASE WHEN resident_status IN ('Singaporean','Singapore citizen') THEN 0 WHEN resident_status = 'PR' THEN 1
              WHEN resident_status = 'Foreigner' THEN 2 END AS INTEGER) AS resident_status_c,
    CASE WHEN gender IN ('Female','f') THEN 'Female' WHEN gender IN ('Male','m') THEN 'Male' ELSE gender END AS gender_str,
    CASE WHEN race IN ('Indian','India') THEN 'Indian' WHEN race IN ('Chinese','chinese') THEN 'Chinese'
         WHEN race = 'Malay' THEN 'Malay' WHEN race = 'Others' THEN 'Others' ELSE race END AS race_str,
    CASE WHEN resident_status IN ('Singaporean','Singapore citizen') THEN 'Singaporean'
         WHEN resident_status = 'PR' THEN 'PR' WHEN resident_status = 'Foreigner' THEN 'Foreigner'
         ELSE resident_status END AS resident_status_str,
    date_of_birth,
    resident_status AS rs
  FROM d),
pdim AS (
  SELECT patient_id, gender_c, race_c, resident_status_c, gender_str, race_str, resident_status_str, date_of_birth,
    CAST(coalesce(race_c = 1, false) AS INTEGER) AS indian,
    CAST(coalesce(race_c = 2, false) AS INTEGER) AS chinese,
    CAST(coalesce(race_c = 3, false) AS INTEGER) AS malay,
    CAST(coalesce(race_c = 4, false) AS INTEGER) AS other,
    CAST(coalesce(resident_status_c = 0, false) AS INTEGER) AS sg,
    CAST(coalesce(resident_status_c = 1, false) AS INTEGER) AS pr,
    CAST(coalesce(resident_status_c = 2, false) AS INTEGER) AS foreigner,
    CAST(coalesce(rs NOT IN ('Singaporean','Singapore citizen'), false) AS INTEGER) AS not_sg
  FROM pat)
"""

_CLINICAL = (
    """
cl0 AS (
  SELECT id, date_of_admission,
    CAST(date_of_discharge - date_of_admission AS INTEGER) AS los,
    CAST(month(date_of_admission) AS INTEGER) AS mth_adm,
    CAST(quarter(date_of_admission) AS INTEGER) AS qrt_adm,
    CAST(year(date_of_admission) AS INTEGER) AS yr_adm,
    medical_history_1,
    CAST(coalesce(CAST(medical_history_2 AS INTEGER), 0) AS INTEGER) AS medical_history_2_c,
    CAST(CASE WHEN medical_history_3 = 'Yes' THEN 1 WHEN medical_history_3 = 'No' THEN 0
              ELSE TRY_CAST(medical_history_3 AS INTEGER) END AS INTEGER) AS medical_history_3_c,
    medical_history_4,
    CAST(coalesce(CAST(medical_history_5 AS INTEGER), 0) AS INTEGER) AS medical_history_5_c,
    medical_history_6, medical_history_7,
    preop_medication_1, preop_medication_2, preop_medication_3, preop_medication_4, preop_medication_5, preop_medication_6,
    symptom_1, symptom_2, symptom_3, symptom_4, symptom_5,
    lab_result_1, lab_result_2, lab_result_3, weight, height,
    """
    + _BMI.format(w="weight", h="height")
    + """ AS bmi
  FROM c),
clin AS (
  SELECT id, date_of_admission, los, mth_adm, qrt_adm, yr_adm,
    medical_history_1, medical_history_2_c, medical_history_3_c, medical_history_4, medical_history_5_c,
    medical_history_6, medical_history_7,
    CAST(medical_history_1 + medical_history_2_c + medical_history_3_c + medical_history_4 + medical_history_5_c
         + medical_history_6 + medical_history_7 AS INTEGER) AS no_med_hist,
    preop_medication_1, preop_medication_2, preop_medication_3, preop_medication_4, preop_medication_5, preop_medication_6,
    CAST(preop_medication_1 + preop_medication_2 + preop_medication_3 + preop_medication_4 + preop_medication_5
         + preop_medication_6 AS INTEGER) AS no_meds,
    symptom_1, symptom_2, symptom_3, symptom_4, symptom_5,
    CAST(symptom_1 + symptom_2 + symptom_3 + symptom_4 + symptom_5 AS INTEGER) AS no_sym,
    lab_result_1, lab_result_2, lab_result_3, weight, height, bmi,
    CASE WHEN bmi > 27.5 THEN 'high' WHEN bmi > 23 THEN 'moderate' WHEN bmi > 18.5 THEN 'normal' ELSE 'deficiency' END AS bmi_risk,
    CAST(CASE WHEN bmi > 27.5 THEN 4 WHEN bmi > 23 THEN 3 WHEN bmi > 18.5 THEN 2 ELSE 1 END AS INTEGER) AS bmi_risk_c
  FROM cl0)
"""
)

_WITH_ALL = "WITH " + ",".join([_RAW, _TOTALS, _PATIENTS, _CLINICAL])

ADMISSION_TOTALS_SQL = "WITH " + ",".join([_RAW, _TOTALS]) + " SELECT id_, patient_id, date_of_admission, tot_bill FROM tot"

PATIENT_DIMENSION_SQL = (
    "WITH " + ",".join([_RAW, _PATIENTS]) + " SELECT patient_id, gender_c, race_c, resident_status_c, gender_str, "
    "race_str, resident_status_str, date_of_birth, indian, chinese, malay, other, sg, pr, foreigner, not_sg FROM pdim"
)

CLINICAL_ADMISSION_CLEAN_SQL = "WITH " + ",".join([_RAW, _CLINICAL]) + " SELECT * FROM clin"

EXPLORATION_MART_SQL = (
    _WITH_ALL
    + """
SELECT t.id_, clin.id AS patient_id, p.gender_c, p.resident_status_c, p.race_c,
  CAST(year(t.date_of_admission) - year(p.date_of_birth) AS INTEGER) AS age_at_adm,
  CAST(CASE WHEN year(t.date_of_admission) - year(p.date_of_birth) < 56 THEN 0 ELSE 1 END AS INTEGER) AS age_grp,
  clin.los, clin.mth_adm, clin.qrt_adm, clin.yr_adm,
  clin.medical_history_1, CAST(coalesce(clin.medical_history_2_c, 0) AS INTEGER) AS medical_history_2_c,
  clin.medical_history_3_c, clin.medical_history_4,
  CAST(coalesce(clin.medical_history_5_c, 0) AS INTEGER) AS medical_history_5_c,
  clin.medical_history_6, clin.medical_history_7, clin.no_med_hist,
  clin.preop_medication_1, clin.preop_medication_2, clin.preop_medication_3, clin.preop_medication_4,
  clin.preop_medication_5, clin.preop_medication_6, clin.no_meds,
  clin.symptom_1, clin.symptom_2, clin.symptom_3, clin.symptom_4, clin.symptom_5, clin.no_sym,
  clin.lab_result_1, clin.lab_result_2, clin.lab_result_3, clin.weight, clin.height, clin.bmi,
  CAST(CASE WHEN clin.bmi > 27.5 THEN 4 WHEN clin.bmi > 23 THEN 3 WHEN clin.bmi > 18.5 THEN 2 ELSE 1 END AS INTEGER) AS bmi_risk_c,
  t.tot_bill
FROM tot t
LEFT JOIN clin ON t.patient_id = clin.id AND t.date_of_admission = clin.date_of_admission
LEFT JOIN pdim p ON t.patient_id = p.patient_id
"""
)

MODELLING_MART_SQL = (
    _WITH_ALL
    + """
SELECT t.id_, t.patient_id,
  clin.medical_history_1, clin.medical_history_2_c, clin.medical_history_3_c, clin.medical_history_4,
  clin.medical_history_5_c, clin.medical_history_6, clin.medical_history_7, clin.no_med_hist,
  CAST(year(t.date_of_admission) - year(p.date_of_birth) AS INTEGER) AS age_at_adm,
  CAST(CASE WHEN year(t.date_of_admission) - year(p.date_of_birth) < 56 THEN 0 ELSE 1 END AS INTEGER) AS age_grp,
  p.gender_c, p.race_c, p.resident_status_c, clin.bmi,
  CAST(CASE WHEN clin.bmi > 27.5 THEN 4 WHEN clin.bmi > 23 THEN 3 WHEN clin.bmi > 18.5 THEN 2 ELSE 1 END AS INTEGER) AS bmi_risk,
  CAST(CASE WHEN clin.bmi > 27.5 THEN 1 ELSE 0 END AS INTEGER) AS bmi_high,
  CAST(coalesce(p.indian, 0) AS INTEGER) AS indian, CAST(coalesce(p.chinese, 0) AS INTEGER) AS chinese,
  CAST(coalesce(p.malay, 0) AS INTEGER) AS malay, CAST(coalesce(p.other, 0) AS INTEGER) AS other,
  CAST(coalesce(p.sg, 0) AS INTEGER) AS sg, CAST(coalesce(p.pr, 0) AS INTEGER) AS pr,
  CAST(coalesce(p.foreigner, 0) AS INTEGER) AS foreigner, CAST(coalesce(p.not_sg, 0) AS INTEGER) AS not_sg,
  clin.symptom_1, clin.symptom_2, clin.symptom_3, clin.symptom_4, clin.symptom_5, clin.no_sym,
  t.tot_bill
FROM tot t
LEFT JOIN pdim p ON t.patient_id = p.patient_id
LEFT JOIN clin ON t.patient_id = clin.id AND t.date_of_admission = clin.date_of_admission
"""
)

_YEARLY = (
    """
ysum AS (
  SELECT patient_id, CAST(year(date_of_admission) AS INTEGER) AS yr, max(id_) AS id_,
    CAST(count(date_of_admission) AS INTEGER) AS no_enc,
    CAST(round(sum(raw_total), 2) AS DECIMAL(18,2)) AS tot_bill_yr
  FROM sums GROUP BY patient_id, year(date_of_admission)),
ycl0 AS (
  SELECT id, CAST(year(date_of_admission) AS INTEGER) AS yr, count(*) AS n_rows,
    max(symptom_5) AS symptom_5, max(medical_history_1) AS medical_history_1, max(medical_history_4) AS medical_history_4,
    max(medical_history_6) AS medical_history_6, max(medical_history_7) AS medical_history_7,
    max(medical_history_2) AS mh2, max(medical_history_5) AS mh5, max(medical_history_3) AS mh3,
    avg(weight) AS aw, avg(height) AS ah
  FROM c GROUP BY id, year(date_of_admission)),
ycl AS (
  SELECT id, yr, n_rows, symptom_5, medical_history_1,
    CAST(coalesce(CAST(mh2 AS INTEGER), 0) AS INTEGER) AS medical_history_2_c,
    CAST(CASE WHEN mh3 = 'Yes' THEN 1 WHEN mh3 = 'No' THEN 0 ELSE TRY_CAST(mh3 AS INTEGER) END AS INTEGER) AS medical_history_3_c,
    medical_history_4,
    CAST(coalesce(CAST(mh5 AS INTEGER), 0) AS INTEGER) AS medical_history_5_c,
    medical_history_6, medical_history_7,
    """
    + _BMI.format(w="aw", h="ah")
    + """ AS avg_bmi
  FROM ycl0)
"""
)

YEARLY_TOTALS_SQL = (
    "WITH " + ",".join([_RAW, _TOTALS, _YEARLY]) + " SELECT id_, patient_id, yr, no_enc, tot_bill_yr FROM ysum"
)

YEARLY_CLINICAL_SUMMARY_SQL = "WITH " + ",".join([_RAW, _TOTALS, _YEARLY]) + " SELECT * FROM ycl"

PATIENT_YEAR_MART_SQL = (
    "WITH "
    + ",".join([_RAW, _TOTALS, _PATIENTS, _YEARLY])
    + """
SELECT y.id_, y.patient_id, y.no_enc, k.symptom_5, k.medical_history_1, k.medical_history_2_c, k.medical_history_3_c,
  k.medical_history_4, k.medical_history_5_c, k.medical_history_6, k.medical_history_7,
  CAST(k.medical_history_1 + k.medical_history_2_c + k.medical_history_3_c + k.medical_history_4
       + k.medical_history_5_c + k.medical_history_6 + k.medical_history_7 AS INTEGER) AS no_med_hist,
  CAST(y.yr - year(p.date_of_birth) AS INTEGER) AS age_at_yr,
  CAST(CASE WHEN y.yr - year(p.date_of_birth) < 56 THEN 0 ELSE 1 END AS INTEGER) AS age_grp,
  p.gender_c, p.race_c, p.resident_status_c, k.avg_bmi,
  CAST(CASE WHEN k.avg_bmi > 27.5 THEN 4 WHEN k.avg_bmi > 23 THEN 3 WHEN k.avg_bmi > 18.5 THEN 2 ELSE 1 END AS INTEGER) AS bmi_risk,
  CAST(CASE WHEN k.avg_bmi > 27.5 THEN 1 ELSE 0 END AS INTEGER) AS bmi_high,
  CAST(coalesce(p.indian, 0) AS INTEGER) AS indian, CAST(coalesce(p.chinese, 0) AS INTEGER) AS chinese,
  CAST(coalesce(p.malay, 0) AS INTEGER) AS malay, CAST(coalesce(p.other, 0) AS INTEGER) AS other,
  CAST(coalesce(p.sg, 0) AS INTEGER) AS sg, CAST(coalesce(p.pr, 0) AS INTEGER) AS pr,
  CAST(coalesce(p.foreigner, 0) AS INTEGER) AS foreigner, CAST(coalesce(p.not_sg, 0) AS INTEGER) AS not_sg,
  CAST(CASE WHEN y.no_enc > 1 THEN 1 ELSE 0 END AS INTEGER) AS readm,
  y.tot_bill_yr
FROM ysum y
LEFT JOIN pdim p ON y.patient_id = p.patient_id
LEFT JOIN ycl k ON y.patient_id = k.id AND y.yr = k.yr
"""
)

_ENCOUNTERS = """
enc AS (
  SELECT id_, patient_id, date_of_admission,
    CAST(row_number() OVER (PARTITION BY patient_id ORDER BY date_of_admission NULLS LAST, id_) AS INTEGER) AS enc_no,
    lag(date_of_admission) OVER (PARTITION BY patient_id ORDER BY date_of_admission NULLS LAST, id_) AS prev_date
  FROM tot),
readm AS (
  SELECT id_, patient_id, date_of_admission, enc_no,
    CAST(CASE WHEN patient_id IS NOT NULL AND date_of_admission - prev_date < 30 THEN 1 ELSE 0 END AS INTEGER) AS readm30day
  FROM enc)
"""

ENCOUNTER_NUMBERS_SQL = (
    "WITH " + ",".join([_RAW, _TOTALS, _ENCOUNTERS]) + " SELECT id_, patient_id, date_of_admission, enc_no FROM enc"
)

READMISSIONS_30DAY_SQL = "WITH " + ",".join([_RAW, _TOTALS, _ENCOUNTERS]) + " SELECT * FROM readm"

EXPLORATION_MART_EXTENDED_SQL = (
    "WITH x AS (" + EXPLORATION_MART_SQL + "), "
    + ",".join([_RAW, _TOTALS, _PATIENTS, _ENCOUNTERS])
    + """
SELECT x.*, r.enc_no,
  CASE WHEN t.patient_id IS NOT NULL AND t.date_of_admission IS NOT NULL THEN r.readm30day END AS readm30day,
  CAST(round(CAST(CAST(CAST(x.tot_bill AS DOUBLE) / NULLIF(x.los, 0) / NULLIF(x.los, 0) AS VARCHAR) AS DECIMAL(38,18)), 2)
       AS DECIMAL(18,2)) AS avg_max_bill,
  CASE x.bmi_risk_c WHEN 4 THEN 'high' WHEN 3 THEN 'moderate' WHEN 2 THEN 'normal' ELSE 'deficiency' END AS bmi_risk,
  p.gender_str, p.resident_status_str, p.race_str
FROM x
LEFT JOIN readm r ON x.id_ = r.id_
LEFT JOIN tot t ON x.id_ = t.id_
LEFT JOIN pdim p ON t.patient_id = p.patient_id
"""
)
