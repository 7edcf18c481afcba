"""Daily summaries of admissions that can be merged into any period without going back to the bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the distinct-count sketch: 2^15 registers estimate within about 0.6%.
PATIENT_REGISTERS = 15
#: Size of the quantile sketch: ranks are within about 0.4% of the rows.
BILL_ACCURACY = 1000


def daily_summaries(totals: DataFrame) -> DataFrame:
    """One row per admission day: admissions, priced admissions, a sketch of the patients and one of the bills."""
    return totals.filter(F.col("date_of_admission").isNotNull()).groupBy(F.col("date_of_admission").alias("day")).agg(
        F.count(F.lit(1)).alias("n_admissions"),
        F.count("tot_bill").alias("n_priced"),
        F.hll_sketch_agg("patient_id", PATIENT_REGISTERS).alias("patients"),
        F.kll_sketch_agg_double(F.col("tot_bill").cast("double"), BILL_ACCURACY).alias("bills"),
    )


def summarise_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Admissions, approximate patients, median and 95th percentile bill of each period from ``first_day`` to ``last_day``.

    Periods may overlap and have any length; those without an admission give no row.
    """
    days = periods.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(daily, "day").groupBy("first_day", "last_day").agg(
        F.sum("n_admissions").alias("n_admissions"),
        F.sum("n_priced").alias("n_priced"),
        F.hll_union_agg("patients").alias("patients"),
        F.kll_merge_agg_double(F.when(F.col("n_priced") > 0, F.col("bills"))).alias("bills"),
    )

    def bill_at(rank: float):
        return F.when(F.col("n_priced") > 0, F.kll_sketch_get_quantile_double("bills", F.lit(rank)))

    return merged.select(
        "first_day",
        "last_day",
        "n_admissions",
        F.hll_sketch_estimate("patients").cast("double").alias("approx_patients"),
        bill_at(0.5).alias("median_bill"),
        bill_at(0.95).alias("p95_bill"),
    )
