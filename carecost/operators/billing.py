"""Costs by what was billed, before subsidy, per ward day and per patient, and repair of mistyped patient ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import round_half_up
from carecost.operators.encounters import ADMISSION_KEYS, join_bill_amounts
from carecost.plans import storage

# Bills of people who were never registered are booked on this id.
WALK_IN_ID = "PT9990000000"
# Parts that rows of the walk-in id are dealt into for a join, more than any cluster has tasks at once.
SPREAD = 1 << 20


def is_person(patient_id: Column) -> Column:
    """True for a known patient id other than the walk-in id."""
    return patient_id.isNotNull() & (patient_id != WALK_IN_ID)


def cost_before_subsidy(bills: DataFrame, amounts: DataFrame, details: DataFrame) -> DataFrame:
    """Billed and full cost per admission whose priced bills all name a subsidy of 0 to below 100 percent."""
    known = F.coalesce(F.col("subsidy_pct").between(0, 99), F.lit(False))
    full = F.try_divide(F.col("amount").cast("double") * 100.0, F.lit(100) - F.col("subsidy_pct"))
    priced = join_bill_amounts(bills, amounts).filter(F.col("amount").isNotNull()).join(details, "bill_id", "left")
    return (
        priced.groupBy(*ADMISSION_KEYS)
        .agg(F.min(known).alias("all_known"), F.sum("amount").cast("double").alias("billed"), F.sum(full).alias("full"))
        .filter("all_known")
        .drop("all_known")
    )


def category_costs(bills: DataFrame, amounts: DataFrame, details: DataFrame) -> DataFrame:
    """Bills and their unrounded cost per admission and bill category; bills without a category are 'unknown'."""
    category = F.coalesce(F.lower(F.trim("category")), F.lit("unknown")).alias("category")
    return (
        join_bill_amounts(bills, amounts)
        .join(details, "bill_id", "left")
        .groupBy(*ADMISSION_KEYS, category)
        .agg(F.count(F.lit(1)).alias("n_bills"), F.sum("amount").alias("cost"))
    )


def usable_stay() -> Column:
    """True for a ward stay with a ward class that ended after it began."""
    return F.coalesce(F.col("ward_class").isNotNull() & (F.col("moved_out") > F.col("moved_in")), F.lit(False))


def ward_costs(totals: DataFrame, stays: DataFrame) -> DataFrame:
    """Each admission's total shared among its ward classes in proportion to the bed days spent there.

    A day is 24 hours and fractions count. One row per ward class.
    """
    days = F.timestamp_diff("MICROSECOND", F.col("moved_in"), F.col("moved_out")) / F.lit(86_400_000_000.0)
    per_class = stays.groupBy(*ADMISSION_KEYS, F.upper(F.trim("ward_class")).alias("ward_class")).agg(F.sum(days).alias("days"))
    billed = totals.filter(F.col("tot_bill").isNotNull()).select(*ADMISSION_KEYS, F.col("tot_bill").cast("double").alias("total"))
    admission = Window.partitionBy(*ADMISSION_KEYS)
    share = F.col("total") * F.col("days") / F.sum("days").over(admission)
    return (
        per_class.join(billed, ADMISSION_KEYS)
        .withColumn("share", share)
        .groupBy("ward_class")
        .agg(F.count(F.lit(1)).alias("n_admissions"), F.sum("days").alias("bed_days"), F.sum("share").alias("cost"))
        .withColumn("cost_per_bed_day", F.col("cost") / F.col("bed_days"))
    )


def patient_tenths(patients: DataFrame) -> DataFrame:
    """Rank patients by ``cost`` from the highest (ties by id) and number their tenths from 1.

    Patients are dealt into ranges of the ranking, so no task ranks all of them. The ranges are
    written before they are counted, since a second run of the split could cut them elsewhere.
    """
    order = [F.col("cost").desc(), F.col("patient_id").asc()]
    ranges = storage.reuse(patients.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    along = Window.partitionBy(F.lit(0)).orderBy("range")  # one row per range
    starts = sizes.select(
        "range",
        (F.sum("size").over(along) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy(F.lit(0))).alias("n"),
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(starts), "range").withColumn("rank", rank)
    return ranked.withColumn("tenth", F.expr("CAST((10 * rank + n - 1) DIV n AS INT)")).drop("range", "before", "n", "rank")


def repair_patient_ids(bills: DataFrame, registered: DataFrame) -> DataFrame:
    """Bills with mistyped patient ids given back to the registered patient.

    An unregistered id is repaired if exactly one registered id equals it apart from case and
    surrounding spaces. The walk-in id stays. ``delivered_patient_id`` keeps the id as it came; it is NULL on other bills.
    """
    plain = F.upper(F.trim("patient_id")).alias("plain_id")
    ids = registered.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    unique = ids.groupBy(plain).agg(F.min("patient_id").alias("registered_id"), F.count(F.lit(1)).alias("n")).filter("n = 1")
    mistyped = bills.select("patient_id").distinct().join(ids, "patient_id", "left_anti")
    repairs = mistyped.withColumn("plain_id", plain).join(unique, "plain_id").select("patient_id", "registered_id")
    # The walk-in id is never repaired. Its many bills, like those without an id, match no part and spread over all tasks.
    part = F.when(is_person(F.col("patient_id")), 0).otherwise(1 + F.pmod(F.xxhash64("bill_id"), F.lit(SPREAD)))
    repairs = repairs.withColumn("part", F.lit(0).cast("long"))
    return bills.withColumn("part", part).join(repairs, ["patient_id", "part"], "left").select(
        "bill_id",
        F.coalesce("registered_id", "patient_id").alias("patient_id"),
        "date_of_admission",
        F.when(F.col("registered_id").isNotNull(), F.col("patient_id")).alias("delivered_patient_id"),
    )


def repaired_totals(repaired: DataFrame, amounts: DataFrame) -> DataFrame:
    """Admissions that gained repaired bills, with their total before and after."""
    gained = F.col("delivered_patient_id").isNotNull()
    return (
        join_bill_amounts(repaired, amounts)
        .groupBy(*ADMISSION_KEYS)
        .agg(
            F.count_if(gained).alias("n_repaired"),
            round_half_up(F.sum(F.when(~gained, F.col("amount")))).alias("tot_bill_before"),
            round_half_up(F.sum("amount")).alias("tot_bill_after"),
        )
        .filter("n_repaired > 0")
    )
