"""Runnable jobs on the course of care: beds, ward changes, returns and combinations of conditions.

Like the jobs of ``carecost.jobs``, each takes a Spark session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.functions import columns as C
from carecost.operators import billing, cleaning, encounters, patterns, returns, wards
from carecost.plans import marts, storage
from carecost.sources.tables import load_detail, load_tables

# Written by the billing system where the admission day is not known.
PLACEHOLDER_DATE = "1900-01-01"


def ward_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """How many patients lie in each ward class in every clock hour, on average and at the peak, to plan beds."""
    return wards.occupancy(load_detail(spark, folder, "ward_stay").filter(billing.usable_stay()))


def ward_transfer_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Whether admissions that change ward class cost more than others of equal length."""
    t = load_tables(spark, folder)
    stay = cleaning.clinical_admission_clean(t.clinical_data).select(F.col("id").alias("patient_id"), "date_of_admission", "los")
    changes = wards.class_changes(load_detail(spark, folder, "ward_stay"))
    totals = encounters.admission_totals(t.bill_id, t.bill_amount)
    return wards.extra_cost_of_changes(totals.join(stay, encounters.ADMISSION_KEYS).join(changes, encounters.ADMISSION_KEYS))


def readmission_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients not yet back after each day since their first admission, compared between age groups.

    The walk-in id and the placeholder date are left out.
    """
    t = load_tables(spark, folder)
    dated = F.col("date_of_admission") != F.lit(PLACEHOLDER_DATE).cast("date")
    admissions = t.bill_id.filter(billing.is_person(F.col("patient_id")) & dated).select(*encounters.ADMISSION_KEYS).distinct()
    births = cleaning.patient_dimension(t.demographics).select("patient_id", "date_of_birth")
    followed = returns.first_returns(admissions).join(births, "patient_id", "left")
    age = C.calendar_age(F.col("first"), F.col("date_of_birth"))
    return returns.compare_survival(followed.select(C.age_group(age).alias("age_grp"), "days", "returned"), "age_grp")


def condition_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of histories, medications and symptoms that 5% of admissions share, and what these cost."""
    mart = marts.exploration_frame(load_tables(spark, folder)).filter(F.col("patient_id").isNotNull())
    conditions = [*C.HISTORY_CLEAN, *C.MEDICATIONS, *C.SYMPTOMS]
    return patterns.common_patterns(storage.reuse(mart.select(*conditions, "tot_bill")), conditions, "tot_bill")
