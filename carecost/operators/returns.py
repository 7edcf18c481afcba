"""How long patients stay away: shares not yet back after each day, with patients who never returned counted as censored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions import distributions as D


def first_returns(admissions: DataFrame) -> DataFrame:
    """Per patient: the first admission day, the days followed from it, and whether they end with a return.

    ``admissions`` has one row per ``patient_id`` and ``date_of_admission``. A patient who never returned is followed up to
    the latest admission day of all patients.
    """
    in_order = Window.partitionBy("patient_id").orderBy("date_of_admission")
    firsts = admissions.withColumn("place", F.row_number().over(in_order)).where("place <= 2")
    patients = firsts.groupBy("patient_id").agg(
        F.min("date_of_admission").alias("first"), F.max("date_of_admission").alias("second"), (F.count(F.lit(1)) > 1).alias("returned")
    )
    end = admissions.agg(F.max("date_of_admission").alias("end"))
    until = F.when(F.col("returned"), F.col("second")).otherwise(F.col("end"))
    return patients.join(F.broadcast(end)).select("patient_id", "first", F.datediff(until, "first").alias("days"), "returned")  # one row


def compare_survival(followed: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier share not yet back for the groups 0 and 1, and the log-rank test that both return alike.

    ``followed`` has ``group``, ``days`` and ``returned``. Its rows are counted per day, so everything after that has one row per day.
    """
    members = {g: F.col(group) == g for g in (0, 1)}
    counts = [F.count_if(m).alias(f"followed_{g}") for g, m in members.items()]
    counts += [F.count_if(m & F.col("returned")).alias(f"back_{g}") for g, m in members.items()]
    days = followed.groupBy("days").agg(*counts)
    # One row per day of the calendar.
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("days"))
    days = days.withColumns({f"risk_{g}": F.sum(f"followed_{g}").over(later) for g in members})
    everyone, back = F.col("risk_0") + F.col("risk_1"), F.col("back_0") + F.col("back_1")
    share = F.try_divide(F.col("risk_1"), everyone)
    variance = back * share * (1 - share) * F.coalesce(F.try_divide(everyone - back, everyone - 1), F.lit(0.0))
    test = days.agg(F.sum(F.col("back_1") - back * share).alias("excess"), F.sum(variance).alias("variance"))
    statistic = F.when(F.col("variance") > 0, F.col("excess") * F.col("excess") / F.col("variance"))
    test = test.select(D.pvalue_chi2(statistic, F.lit(1.0)).alias("p_value"))

    def of_group(g: int) -> Column:
        return F.struct(F.lit(g).alias(group), F.col(f"risk_{g}").alias("at_risk"), F.col(f"back_{g}").alias("n_returned"))

    rows = days.select("days", F.inline(F.array(*[of_group(g) for g in members]))).where("n_returned > 0")
    so_far = Window.partitionBy(group).orderBy("days")
    not_back = F.product(1 - F.col("n_returned") / F.col("at_risk")).over(so_far)
    return rows.withColumn("not_back", not_back).join(F.broadcast(test)).select(  # one row
        group, F.col("days").alias("day"), "at_risk", "n_returned", "not_back", "p_value"
    )
