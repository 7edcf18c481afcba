"""Bills to admissions, patient-years, encounter numbers and readmissions.

An admission is a (patient_id, date_of_admission) pair of the bill table.
Bills are priced by a left join to their amounts and aggregated *before*
any further join, which fixes the grain and keeps hot patients (such as a
catch-all walk-in id holding many bills) from fanning out: partial
aggregation combines their bills map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import round_half_up

ADMISSION_KEYS = ["patient_id", "date_of_admission"]


def join_bill_amounts(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Attach each bill's amount, keeping unpriced bills; amounts naming no bill drop out."""
    return bills.join(amounts, "bill_id", "left")


def admission_sums(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per admission: largest bill id as ``id_`` and the exact unrounded amount sum.

    NULL patient ids or dates form groups of their own; the sum is NULL when
    no bill of the admission carries a non-NULL amount.
    """
    return (
        join_bill_amounts(bills, amounts)
        .groupBy(*ADMISSION_KEYS)
        .agg(F.max("bill_id").alias("id_"), F.sum("amount").alias("raw_total"))
    )


def admission_totals(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Total bill per admission, rounded once after summing, with the largest bill id as ``id_``."""
    return rounded_totals(admission_sums(bills, amounts))


def rounded_totals(sums: DataFrame) -> DataFrame:
    """Admissions with their unrounded sum rounded to cents."""
    return sums.select("id_", *ADMISSION_KEYS, round_half_up(F.col("raw_total")).alias("tot_bill"))


def yearly_totals(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per patient and admission year: largest bill id, distinct admission days and rounded raw sum.

    Built on the unrounded admission sums, so the yearly total is the rounded
    sum of raw amounts, not a sum of rounded admission totals.
    """
    return yearly_sums(admission_sums(bills, amounts))


def yearly_sums(sums: DataFrame) -> DataFrame:
    """Unrounded admission sums added up per patient and year."""
    return (
        sums.groupBy("patient_id", F.year("date_of_admission").alias("yr"))
        .agg(
            F.max("id_").alias("id_"),
            F.count("date_of_admission").cast("int").alias("no_enc"),
            F.sum("raw_total").alias("raw_total"),
        )
        .select("id_", "patient_id", F.col("yr").cast("int"), "no_enc", round_half_up(F.col("raw_total")).alias("tot_bill_yr"))
    )


def _patient_window():
    # Per-patient admission order. A patient has at most one admission per
    # calendar day, so a window partition is bounded by the days in the data.
    return Window.partitionBy("patient_id").orderBy(F.col("date_of_admission").asc_nulls_last(), F.col("id_"))


def encounter_numbers(admissions: DataFrame) -> DataFrame:
    """Number each patient's admissions from 1 by admission date (NULL date last)."""
    return admissions.select(
        "id_", *ADMISSION_KEYS, F.row_number().over(_patient_window()).cast("int").alias("enc_no")
    )


def readmission_flags(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Encounter number and a 1/0 flag for admissions starting under ``days`` after the previous one.

    The gap is measured admission to admission. First admissions, gaps of
    ``days`` or more, NULL dates and NULL patient ids give 0.
    """
    w = _patient_window()
    prev = F.lag("date_of_admission").over(w)
    gap = F.datediff(F.col("date_of_admission"), prev)
    flag = F.when(F.col("patient_id").isNotNull() & (gap < days), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return admissions.select(
        "id_", *ADMISSION_KEYS, F.row_number().over(w).cast("int").alias("enc_no"), flag.alias("readm30day")
    )


def readmission_episodes(flags: DataFrame, totals: DataFrame) -> DataFrame:
    """Chain admissions into episodes: a flag of 0 opens one, a flag of 1 continues the previous.

    ``flags`` carries ``readm30day`` per ``id_``; ``totals`` carries ``tot_bill``.
    Rows with a NULL patient id or date are left out.
    """
    rows = (
        flags.filter(F.col("patient_id").isNotNull() & F.col("date_of_admission").isNotNull())
        .join(totals.select("id_", "tot_bill"), "id_", "left")
    )
    w = Window.partitionBy("patient_id").orderBy("date_of_admission").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("episode_no", F.sum(F.lit(1) - F.col("readm30day")).over(w))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min_by("id_", "date_of_admission").alias("episode_id"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
        F.count(F.lit(1)).cast("int").alias("n_admissions"),
        F.sum("tot_bill").cast("decimal(18,2)").alias("episode_bill"),
    ).select("episode_id", "patient_id", "first_admission", "last_admission", "n_admissions", "episode_bill")


def unpriced_bills(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Bills with no amount row ('no_amount_row') or only NULL amounts ('null_amount')."""
    per_bill = amounts.groupBy("bill_id").agg(F.count("amount").alias("n_priced"))
    return (
        bills.join(per_bill, "bill_id", "left")
        .filter(F.col("n_priced").isNull() | (F.col("n_priced") == 0))
        .select(
            "bill_id",
            "patient_id",
            "date_of_admission",
            F.when(F.col("n_priced").isNull(), F.lit("no_amount_row")).otherwise(F.lit("null_amount")).alias("reason"),
        )
    )


def orphan_bill_amounts(bills: DataFrame, amounts: DataFrame) -> DataFrame:
    """Amount rows whose bill id appears nowhere in the bill table."""
    return amounts.join(bills.select("bill_id"), "bill_id", "left_anti").select("bill_id", "amount")


def admissions_without_clinical(totals: DataFrame, clinical: DataFrame) -> DataFrame:
    """Admissions with no clinical row of the same patient and day (NULL keys never match)."""
    keys = clinical.select(F.col("id").alias("patient_id"), "date_of_admission")
    return totals.join(keys, ADMISSION_KEYS, "left_anti").select("id_", *ADMISSION_KEYS, "tot_bill")


def admissions_without_patient(totals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Admissions whose patient id has no demographics row (NULL ids never match)."""
    return totals.join(demographics.select("patient_id"), "patient_id", "left_anti").select(
        "id_", *ADMISSION_KEYS, "tot_bill"
    )
