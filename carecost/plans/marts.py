"""The three feature marts: exploration, modelling and patient-year.

Each mart is one lazy plan over the de-duplicated raw tables. Bills are
aggregated to their grain before joining clinical and patient rows, so every
join is on unique keys and cannot fan out. The admission aggregate comes out
hash-partitioned on (patient_id, date_of_admission) and the clinical rows on
(id, date_of_admission), so their join adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions import columns as C
from carecost.operators import cleaning, encounters
from carecost.sources.tables import RawTables

EXPLORATION_COLUMNS = [
    "id_",
    "patient_id",
    "gender_c",
    "resident_status_c",
    "race_c",
    "age_at_adm",
    "age_grp",
    "los",
    "mth_adm",
    "qrt_adm",
    "yr_adm",
    *C.HISTORY_CLEAN,
    "no_med_hist",
    *C.MEDICATIONS,
    "no_meds",
    *C.SYMPTOMS,
    "no_sym",
    *C.LABS,
    "weight",
    "height",
    "bmi",
    "bmi_risk_c",
    "tot_bill",
]

EXTENDED_COLUMNS = EXPLORATION_COLUMNS + [
    "enc_no",
    "readm30day",
    "avg_max_bill",
    "bmi_risk",
    "gender_str",
    "resident_status_str",
    "race_str",
]

DUMMIES = ["bmi_high", "indian", "chinese", "malay", "other", "sg", "pr", "foreigner", "not_sg"]

MODELLING_COLUMNS = [
    "id_",
    "patient_id",
    *C.HISTORY_CLEAN,
    "no_med_hist",
    "age_at_adm",
    "age_grp",
    "gender_c",
    "race_c",
    "resident_status_c",
    "bmi",
    "bmi_risk",
    *DUMMIES,
    *C.SYMPTOMS,
    "no_sym",
    "tot_bill",
]

PATIENT_YEAR_COLUMNS = [
    "id_",
    "patient_id",
    "no_enc",
    "symptom_5",
    *C.HISTORY_CLEAN,
    "no_med_hist",
    "age_at_yr",
    "age_grp",
    "gender_c",
    "race_c",
    "resident_status_c",
    "avg_bmi",
    "bmi_risk",
    *DUMMIES,
    "readm",
    "tot_bill_yr",
]

_PATIENT_DUMMIES = ["indian", "chinese", "malay", "other", "sg", "pr", "foreigner", "not_sg"]


def _clinical_match(admissions: DataFrame, clinical: DataFrame) -> DataFrame:
    """Left join admissions to cleaned clinical rows on patient and admission day."""
    clin = clinical.withColumnRenamed("date_of_admission", "c_date")
    cond = (admissions["patient_id"] == clin["id"]) & (admissions["date_of_admission"] == clin["c_date"])
    return admissions.join(clin, cond, "left")


def _patient_match(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join to the patient dimension on patient_id; the join strategy is left to AQE."""
    return facts.join(patients.withColumnRenamed("patient_id", "d_patient_id"), F.col("patient_id") == F.col("d_patient_id"), "left")


def exploration_frame(tables: RawTables, extended: bool = False, billed_as: tuple[str, str] | None = None) -> DataFrame:
    """Exploration mart (40 columns); ``extended`` adds encounter, readmission, cost per day and labels.

    ``billed_as`` names two more columns for the patient id and day that the bills give, whether documented or not.
    """
    totals = encounters.admission_totals(tables.bill_id, tables.bill_amount)
    clinical = cleaning.clinical_admission_clean(tables.clinical_data)
    patients = cleaning.patient_dimension(tables.demographics)
    joined = _patient_match(_clinical_match(totals, clinical), patients)
    age = C.calendar_age(F.col("date_of_admission"), F.col("date_of_birth"))
    cols = {
        "id_": F.col("id_"),
        "patient_id": F.col("id").alias("patient_id"),
        "age_at_adm": age.alias("age_at_adm"),
        "age_grp": C.age_group(age).alias("age_grp"),
        "medical_history_2_c": F.coalesce(F.col("medical_history_2_c"), F.lit(0)).alias("medical_history_2_c"),
        "medical_history_5_c": F.coalesce(F.col("medical_history_5_c"), F.lit(0)).alias("medical_history_5_c"),
        "bmi_risk_c": C.bmi_band_code(F.col("bmi")).alias("bmi_risk_c"),
    }
    out = [cols.get(c, F.col(c)) for c in EXPLORATION_COLUMNS]
    if billed_as:
        out += [F.col(key).alias(name) for key, name in zip(encounters.ADMISSION_KEYS, billed_as)]
    if not extended:
        return joined.select(*out)
    flags = encounters.readmission_flags(totals.select("id_", "patient_id", "date_of_admission")).select(
        F.col("id_").alias("r_id"), "enc_no", "readm30day"
    )
    # Admissions without a billing patient id or date match no readmission row.
    keyed = F.col("patient_id").isNotNull() & F.col("date_of_admission").isNotNull()
    extra = [
        "enc_no",
        F.when(keyed, F.col("readm30day")).alias("readm30day"),
        C.cost_per_day(F.col("tot_bill"), F.col("los"), power=2).alias("avg_max_bill"),
        C.bmi_band_label(C.bmi_band_code(F.col("bmi"))).alias("bmi_risk"),
        "gender_str",
        "resident_status_str",
        "race_str",
    ]
    withflags = joined.join(flags, F.col("id_") == F.col("r_id"), "left")
    return withflags.select(*out, *extra)


def modelling_frame(tables: RawTables) -> DataFrame:
    """Modelling mart (33 columns): billing patient id, flags, age group, codes, BMI band, dummies."""
    totals = encounters.admission_totals(tables.bill_id, tables.bill_amount)
    clinical = cleaning.clinical_admission_clean(tables.clinical_data)
    patients = cleaning.patient_dimension(tables.demographics)
    joined = _patient_match(_clinical_match(totals, clinical), patients)
    age = C.calendar_age(F.col("date_of_admission"), F.col("date_of_birth"))
    cols = {
        "patient_id": F.col("patient_id"),
        "age_at_adm": age.alias("age_at_adm"),
        "age_grp": C.age_group(age).alias("age_grp"),
        "bmi_risk": C.bmi_band_code(F.col("bmi")).alias("bmi_risk"),
        "bmi_high": C.threshold_flag(F.col("bmi"), 27.5).alias("bmi_high"),
    }
    for d in _PATIENT_DUMMIES:
        cols[d] = F.coalesce(F.col(d), F.lit(0)).alias(d)
    return joined.select(*[cols.get(c, F.col(c)) for c in MODELLING_COLUMNS])


def patient_year_frame(tables: RawTables) -> DataFrame:
    """Patient-year mart (30 columns): encounters, yearly flags, mean-based BMI and yearly cost."""
    years = encounters.yearly_totals(tables.bill_id, tables.bill_amount)
    summary = cleaning.yearly_clinical_summary(tables.clinical_data).withColumnRenamed("yr", "c_yr")
    patients = cleaning.patient_dimension(tables.demographics)
    cond = (years["patient_id"] == summary["id"]) & (years["yr"] == summary["c_yr"])
    joined = _patient_match(years.join(summary, cond, "left"), patients)
    age = (F.col("yr") - F.year("date_of_birth")).cast("int")
    cols = {
        "no_med_hist": C.flag_count([F.col(c) for c in C.HISTORY_CLEAN]).alias("no_med_hist"),
        "age_at_yr": age.alias("age_at_yr"),
        "age_grp": C.age_group(age).alias("age_grp"),
        "bmi_risk": C.bmi_band_code(F.col("avg_bmi")).alias("bmi_risk"),
        "bmi_high": C.threshold_flag(F.col("avg_bmi"), 27.5).alias("bmi_high"),
        "readm": C.threshold_flag(F.col("no_enc"), 1).alias("readm"),
    }
    for d in _PATIENT_DUMMIES:
        cols[d] = F.coalesce(F.col(d), F.lit(0)).alias(d)
    return joined.select(*[cols.get(c, F.col(c)) for c in PATIENT_YEAR_COLUMNS])
