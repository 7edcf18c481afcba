"""Cleaning of patient and clinical records into coded, analysis-ready rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.functions import columns as C


def patient_dimension(demographics: DataFrame) -> DataFrame:
    """One coded row per patient: gender, race and residency codes, standard labels and dummies.

    Values compare exactly as stored, so stray spaces or case make a value
    unknown (NULL code, all-zero dummies).
    """
    gender_c = C.recode_category(F.col("gender"), C.GENDER_CODES)
    race_c = C.recode_category(F.col("race"), C.RACE_CODES)
    res_c = C.recode_category(F.col("resident_status"), C.RESIDENT_CODES)
    coded = demographics.select(
        "patient_id",
        gender_c.alias("gender_c"),
        race_c.alias("race_c"),
        res_c.alias("resident_status_c"),
        C.standardize_label(F.col("gender"), C.GENDER_CODES).alias("gender_str"),
        C.standardize_label(F.col("race"), C.RACE_CODES).alias("race_str"),
        C.standardize_label(F.col("resident_status"), C.RESIDENT_CODES).alias("resident_status_str"),
        "date_of_birth",
        "resident_status",
    )
    dummies = [C.one_hot(F.col("race_c"), code).alias(name) for name, code in C.RACE_DUMMIES]
    dummies += [C.one_hot(F.col("resident_status_c"), code).alias(name) for name, code in C.RESIDENT_DUMMIES]
    citizen = C.RESIDENT_CODES[0][0]
    not_sg = C.complement_flag(F.col("resident_status"), citizen).alias("not_sg")
    return coded.select(
        "patient_id",
        "gender_c",
        "race_c",
        "resident_status_c",
        "gender_str",
        "race_str",
        "resident_status_str",
        "date_of_birth",
        *dummies,
        not_sg,
    )


CLINICAL_CLEAN_COLUMNS = [
    "id",
    "date_of_admission",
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
    "bmi_risk",
    "bmi_risk_c",
]


def clean_history_flags() -> list:
    """The seven history flags with histories 2, 5 imputed and 3 normalised."""
    return [
        F.col("medical_history_1").cast("int").alias("medical_history_1"),
        C.impute_constant(F.col("medical_history_2")).alias("medical_history_2_c"),
        C.normalize_flag(F.col("medical_history_3")).alias("medical_history_3_c"),
        F.col("medical_history_4").cast("int").alias("medical_history_4"),
        C.impute_constant(F.col("medical_history_5")).alias("medical_history_5_c"),
        F.col("medical_history_6").cast("int").alias("medical_history_6"),
        F.col("medical_history_7").cast("int").alias("medical_history_7"),
    ]


def clinical_admission_clean(clinical: DataFrame) -> DataFrame:
    """One cleaned row per documented admission: flags, counts, stay, calendar parts and BMI."""
    base = clinical.select(
        "id",
        "date_of_admission",
        C.length_of_stay(F.col("date_of_admission"), F.col("date_of_discharge")).alias("los"),
        F.month("date_of_admission").cast("int").alias("mth_adm"),
        F.quarter("date_of_admission").cast("int").alias("qrt_adm"),
        F.year("date_of_admission").cast("int").alias("yr_adm"),
        *clean_history_flags(),
        *[F.col(c).cast("int").alias(c) for c in C.MEDICATIONS],
        *[F.col(c).cast("int").alias(c) for c in C.SYMPTOMS],
        *C.LABS,
        "weight",
        "height",
        C.body_mass_index(F.col("weight"), F.col("height")).alias("bmi"),
    )
    return base.select(
        *base.columns,
        C.flag_count([F.col(c) for c in C.HISTORY_CLEAN]).alias("no_med_hist"),
        C.flag_count([F.col(c) for c in C.MEDICATIONS]).alias("no_meds"),
        C.flag_count([F.col(c) for c in C.SYMPTOMS]).alias("no_sym"),
        C.bmi_band_code(F.col("bmi")).alias("bmi_risk_c"),
    ).select(*CLINICAL_CLEAN_COLUMNS[:-2], C.bmi_band_label(F.col("bmi_risk_c")).alias("bmi_risk"), "bmi_risk_c")


YEARLY_FLAGS = ["medical_history_1", "medical_history_4", "medical_history_6", "medical_history_7"]


def yearly_clinical_summary(clinical: DataFrame) -> DataFrame:
    """Per patient and admission year: ever-present flags, symptom 5 and BMI of mean weight and height.

    History 3 takes the largest text in byte order before recoding, so a year
    holding both '1' and 'No' yields 0.
    """
    agg = clinical.groupBy("id", F.year("date_of_admission").cast("int").alias("yr")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("symptom_5").cast("int").alias("symptom_5"),
        *[F.max(c).cast("int").alias(c) for c in YEARLY_FLAGS],
        F.max("medical_history_2").alias("mh2"),
        F.max("medical_history_3").alias("mh3"),
        F.max("medical_history_5").alias("mh5"),
        F.avg("weight").alias("avg_weight"),
        F.avg("height").alias("avg_height"),
    )
    return agg.select(
        "id",
        "yr",
        "n_rows",
        "symptom_5",
        "medical_history_1",
        C.impute_constant(F.col("mh2")).alias("medical_history_2_c"),
        C.normalize_flag(F.col("mh3")).alias("medical_history_3_c"),
        "medical_history_4",
        C.impute_constant(F.col("mh5")).alias("medical_history_5_c"),
        "medical_history_6",
        "medical_history_7",
        C.body_mass_index(F.col("avg_weight"), F.col("avg_height")).alias("avg_bmi"),
    )
