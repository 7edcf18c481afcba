"""Ward movements: beds taken per hour, and the extra cost of admissions that change ward class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.functions.columns import log_cost
from carecost.operators.encounters import ADMISSION_KEYS

Z_95 = 1.959964
HOUR_MICROS = 3_600_000_000


def ward_class() -> Column:
    """Ward class without differences in case and outer spaces."""
    return F.upper(F.trim("ward_class"))


def _clock_hour(at: Column) -> Column:
    """Hours from 1970-01-01 00:00 to the clock hour of a local time, whatever the session's time zone."""
    return F.unix_date(F.to_date(at)).cast("long") * 24 + F.hour(at)


def _micros_into_hour(at: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), at)
    return F.minute(at).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")


def occupancy(stays: DataFrame) -> DataFrame:
    """Mean and peak number of beds taken per ward class and clock hour; a bed is free again at ``moved_out``.

    Stays become arrivals and departures, which are netted per moment. Each hour sums its own changes, and
    the beds taken when it begins come from the hours before it. What is summed over a whole class has one row per clock
    hour with a change, so it grows with the calendar and not with the stays.
    """
    moves = F.explode(F.array(F.struct(F.col("moved_in").alias("at"), F.lit(1).alias("change")), F.struct(F.col("moved_out").alias("at"), F.lit(-1).alias("change"))))
    changes = (
        stays.select(ward_class().alias("ward_class"), moves.alias("move"))
        .select("ward_class", _clock_hour(F.col("move.at")).alias("clock"), _micros_into_hour(F.col("move.at")).alias("into"), "move.change")
        .groupBy("ward_class", "clock", "into")
        .agg(F.sum("change").alias("change"))
    )
    within = Window.partitionBy("ward_class", "clock").orderBy("into")
    hours = (
        changes.withColumn("gained", F.sum("change").over(within))
        .groupBy("ward_class", "clock")
        .agg(
            F.sum("change").alias("net"),
            F.sum(F.col("change") * (F.lit(HOUR_MICROS) - F.col("into"))).alias("gained_time"),
            F.max("gained").alias("most_gained"),
            F.min("into").alias("first_change"),
        )
    )
    along = Window.partitionBy("ward_class").orderBy("clock")
    left = F.sum("net").over(along)
    hours = hours.withColumns({"left": left, "taken": left - F.col("net"), "next": F.lead("clock").over(along)})
    # The beds taken before the hour are one of its moments unless something changes as it begins.
    at_start = F.when(F.col("first_change") > 0, F.col("taken"))
    changed = hours.select(
        "ward_class",
        "clock",
        (F.col("taken") + F.col("gained_time") / F.lit(float(HOUR_MICROS))).alias("mean_patients"),
        F.greatest(F.col("taken") + F.col("most_gained"), at_start).alias("peak_patients"),
    )
    unchanged = hours.where((F.col("left") > 0) & (F.col("next") > F.col("clock") + 1)).select(
        "ward_class",
        F.explode(F.sequence(F.col("clock") + 1, F.col("next") - 1)).alias("clock"),
        F.col("left").cast("double").alias("mean_patients"),
        F.col("left").alias("peak_patients"),
    )
    return changed.unionByName(unchanged).where("peak_patients > 0").select(
        "ward_class",
        F.date_from_unix_date(F.floor(F.col("clock") / 24).cast("int")).alias("day"),
        F.pmod("clock", F.lit(24)).cast("int").alias("hour"),
        "mean_patients",
        "peak_patients",
    )


def class_changes(stays: DataFrame) -> DataFrame:
    """Whether each admission changed ward class; admissions whose stays do not tell are left out."""
    classes = F.count_distinct(ward_class())
    return (
        stays.groupBy(*ADMISSION_KEYS)
        .agg(classes.alias("classes"), F.count_if(F.col("ward_class").isNull()).alias("unknown"))
        .where("classes > 1 OR (classes = 1 AND unknown = 0)")
        .select(*ADMISSION_KEYS, (F.col("classes") > 1).alias("changed"))
    )


def first_classes(stays: DataFrame) -> DataFrame:
    """Ward class to which each admission came first; admissions where it is not known are left out."""
    first = F.min_by(F.struct(ward_class().alias("ward_class")), "moved_in")
    return stays.groupBy(*ADMISSION_KEYS).agg(first.alias("first")).select(*ADMISSION_KEYS, "first.ward_class").where("ward_class IS NOT NULL")


def explain_gap(admissions: DataFrame, group: str) -> DataFrame:
    """Split each group's gap in mean billed cost to group 0 into subsidy, choice of ward class, and neither.

    ``admissions`` has the group, ``ward_class``, and the ``billed`` and ``full`` cost. Group 0's cost is reweighted to the ward
    classes of the other group. The parts are NULL where that group uses a class that group 0 never does.
    """
    sums = [F.count(F.lit(1)).alias("n"), F.sum("billed").alias("billed"), F.sum("full").alias("full")]
    cells = admissions.groupBy(group, "ward_class").agg(*sums)  # one row per group and ward class
    base = cells.where(F.col(group) == 0)
    per_class = base.select("ward_class", (F.col("billed") / F.col("n")).alias("base_billed"), (F.col("full") / F.col("n")).alias("base_full"))
    overall = base.agg((F.sum("billed") / F.sum("n")).alias("base_mean")).where("base_mean IS NOT NULL")
    levels = cells.where(F.col(group) > 0).join(per_class, "ward_class", "left").groupBy(group).agg(
        F.sum("n").alias("n_admissions"),
        (F.sum("billed") / F.sum("n")).alias("mean_billed"),
        (F.sum("full") / F.sum("n")).alias("mean_full"),
        F.when(F.count_if(F.col("base_billed").isNull()) == 0, F.sum(F.col("n") * F.col("base_billed")) / F.sum("n")).alias("like_billed"),
        (F.sum(F.col("n") * F.col("base_full")) / F.sum("n")).alias("like_full"),
    )
    gap, ward = F.col("mean_billed") - F.col("base_mean"), F.col("like_billed") - F.col("base_mean")
    other = F.when(F.col("like_billed").isNotNull(), F.col("mean_full") - F.col("like_full"))
    return levels.join(F.broadcast(overall)).select(  # one row
        group, "n_admissions", gap.alias("gap"), (gap - ward - other).alias("subsidy_part"), ward.alias("ward_part"), other.alias("other_part")
    )


def extra_cost_of_changes(admissions: DataFrame) -> DataFrame:
    """Extra cost in percent, with its 95% interval, of admissions that changed ward class against others of equal stay.

    ``admissions`` has ``tot_bill``, ``los`` and ``changed``. Log costs are compared within each stay length with two or more
    admissions of both kinds; the row ``all`` weighs these differences by the admissions that changed.
    """
    cost, changed = log_cost(F.col("tot_bill")), F.col("changed")
    kinds = {"changed": changed, "unchanged": ~changed}
    sums = [
        total.alias(f"{name}_{kind}")
        for kind, chosen in kinds.items()
        for name, total in {"n": F.count_if(chosen), "mean": F.avg(F.when(chosen, cost)), "var": F.var_samp(F.when(chosen, cost))}.items()
    ]
    matched = admissions.where("tot_bill > 0 AND los >= 0").groupBy("los").agg(*sums).where("n_changed > 1 AND n_unchanged > 1")
    matched = matched.select(
        F.col("los").cast("string").alias("scope"),
        "n_changed",
        "n_unchanged",
        (F.col("mean_changed") - F.col("mean_unchanged")).alias("d"),
        (F.col("var_changed") / F.col("n_changed") + F.col("var_unchanged") / F.col("n_unchanged")).alias("v"),
    )
    weight = F.col("n_changed")
    overall = matched.agg(
        F.sum("n_changed").alias("n_changed"),
        F.sum("n_unchanged").alias("n_unchanged"),
        F.try_divide(F.sum(weight * F.col("d")), F.sum(weight)).alias("d"),
        F.try_divide(F.sum(weight * weight * F.col("v")), F.pow(F.sum(weight), 2)).alias("v"),
    )
    overall = overall.where("n_changed > 0").select(F.lit("all").alias("scope"), "n_changed", "n_unchanged", "d", "v")

    def percent(shift: float) -> Column:
        return F.lit(100.0) * F.expm1(F.col("d") + F.lit(shift) * F.sqrt("v"))

    return matched.unionByName(overall).select(
        "scope", "n_changed", "n_unchanged", percent(0.0).alias("extra_pct"), percent(-Z_95).alias("ci_lower"), percent(Z_95).alias("ci_upper")
    )
