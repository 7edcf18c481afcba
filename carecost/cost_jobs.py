"""Runnable jobs on where cost arises: bill categories, subsidy, wards, patients and years.

Like the jobs of ``carecost.jobs``, each takes a Spark session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.functions import columns as C
from carecost.operators import billing, cleaning, effects, encounters, models, prediction, profile, sketches, wards
from carecost.plans import marts, storage
from carecost.sources.tables import load_detail, load_tables

QUARTILES = {0.25: "q1", 0.5: "median", 0.75: "q3"}


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per year of age with a smoothed density curve; ages without admissions are included."""
    ages = profile.whole_number_density(marts.exploration_frame(load_tables(spark, folder)), "age_at_adm")
    return ages.withColumnRenamed("n", "n_admissions")


def clinical_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of log cost per level of histories, symptoms and BMI band.

    Histories are summarised over all admissions (stratum -1) and within each age group, symptoms within
    each age group, and the BMI band over all admissions.
    """
    mart = marts.modelling_frame(load_tables(spark, folder)).withColumn("v", C.log_cost(F.col("tot_bill")))
    levels = profile.unpivot_factors(mart, [*C.HISTORY_CLEAN, *C.SYMPTOMS, "bmi_risk"], ["age_grp", "v"])
    strata = (
        F.when(F.col("factor") == "bmi_risk", F.array(F.lit(-1)))
        .when(F.col("factor").isin(C.SYMPTOMS), F.array("age_grp"))
        .otherwise(F.array(F.lit(-1), F.col("age_grp")))
    )
    rows = levels.filter(F.col("level").isNotNull()).select("factor", F.explode(strata).alias("stratum"), "level", "v")
    return profile.box_summary(rows, ["factor", "stratum", "level"], "v")


def cost_per_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of cost per day of stay, and per squared day, for each number of medical histories."""
    mart = marts.exploration_frame(load_tables(spark, folder)).filter("los > 0 AND no_med_hist IS NOT NULL AND tot_bill IS NOT NULL")
    measures = {"avg_bill": 1, "avg_max_bill": 2}
    wide = mart.select("no_med_hist", *[C.cost_per_day(F.col("tot_bill"), F.col("los"), power=p).alias(m) for m, p in measures.items()])
    keys = ["measure", "no_med_hist"]
    counts = profile.value_counts(wide.unpivot(["no_med_hist"], list(measures), "measure", "v"), keys, "v")
    moments = profile.counted_moments(counts, keys, "v")
    quartiles = profile.quantile_columns_of_counts(counts, keys, "v", QUARTILES)
    return moments.join(quartiles.drop("n"), keys).select(*keys, "n", "mean", "min", "q1", "median", "q3", "max")


def _costs_by_residency(spark: SparkSession, folder: str) -> DataFrame:
    """Billed and full cost per admission with the patient's resident status, where all of these are known."""
    t = load_tables(spark, folder)
    costs = billing.cost_before_subsidy(t.bill_id, t.bill_amount, load_detail(spark, folder, "bill_detail"))
    status = cleaning.patient_dimension(t.demographics).select("patient_id", "resident_status_c")
    return costs.join(status.filter(F.col("resident_status_c").isNotNull()), "patient_id")


def resident_gap_explained(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the cost gap to resident status 0 comes from subsidy, from the choice of ward class, and from neither."""
    first = wards.first_classes(load_detail(spark, folder, "ward_stay"))
    return wards.explain_gap(_costs_by_residency(spark, folder).join(first, encounters.ADMISSION_KEYS), "resident_status_c")


def cost_before_subsidy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean admission cost by resident status, as billed and before subsidy, against status 0.

    If residents pay less only because of subsidy, the gap in the full cost disappears.
    """
    means = (
        _costs_by_residency(spark, folder)
        .groupBy("resident_status_c")
        .agg(F.count(F.lit(1)).alias("n_admissions"), F.avg("billed").alias("mean_billed"), F.avg("full").alias("mean_full"))
    )

    def gap(mean: str):
        base = F.max(F.when(F.col("resident_status_c") == 0, F.col(mean))).over(Window.partitionBy(F.lit(0)))  # one row per status
        return F.when(base > 0, F.try_divide(100.0 * (F.col(mean) - base), base))

    return means.select("*", gap("mean_billed").alias("billed_gap_pct"), gap("mean_full").alias("full_gap_pct"))


def cost_by_bill_category(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per kind of charge at each level of gender, residency, race and age group."""
    t = load_tables(spark, folder)
    factors = ["gender_c", "resident_status_c", "race_c", "age_grp"]
    codes = storage.reuse(marts.exploration_frame(t).select("id_", *factors))
    charges = billing.category_costs(t.bill_id, t.bill_amount, load_detail(spark, folder, "bill_detail")).alias("c")
    ids = encounters.admission_totals(t.bill_id, t.bill_amount).alias("a")
    same = F.col("c.patient_id").eqNullSafe(F.col("a.patient_id")) & F.col("c.date_of_admission").eqNullSafe(F.col("a.date_of_admission"))
    coded = charges.join(ids, same).select("id_", "category", "n_bills", "cost").join(codes, "id_")
    keys = ["factor", "level"]
    cost = F.coalesce(C.round_half_up(F.sum("cost"), precision=20), F.lit(0).cast("decimal(20,2)"))
    sums = (
        profile.unpivot_factors(coded, factors, ["category", "n_bills", "cost"])
        .filter(F.col("level").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.sum("n_bills").alias("n_bills"), cost.alias("cost"))
    )
    admissions = profile.unpivot_factors(codes, factors, []).groupBy(*keys).agg(F.count(F.lit(1)).alias("admissions"))
    amount = F.col("cost").cast("double")
    of_level = F.sum(amount).over(Window.partitionBy(*keys))  # one row per category
    return sums.join(admissions, keys).select(
        *keys,
        "category",
        "n_bills",
        "cost",
        (amount / F.col("admissions")).alias("mean_cost"),
        F.try_divide(100.0 * amount, of_level).alias("share_pct"),
    )


def ward_bed_day_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What a day in bed costs per ward class.

    Stays without a ward class or a later end are written to the table ``unusable_ward_stays``.
    """
    t = load_tables(spark, folder)
    stays = load_detail(spark, folder, "ward_stay")
    storage.replace_table(spark, stays.filter(~billing.usable_stay()), "unusable_ward_stays")
    return billing.ward_costs(encounters.admission_totals(t.bill_id, t.bill_amount), stays.filter(billing.usable_stay()))


def patient_cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How much of all cost each tenth of patients causes, the costliest first."""
    t = load_tables(spark, folder)
    patients = (
        encounters.admission_totals(t.bill_id, t.bill_amount)
        .filter(billing.is_person(F.col("patient_id")))
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("admissions"), F.sum("tot_bill").alias("cost"))
        .filter(F.col("cost").isNotNull())
    )
    tenths = billing.patient_tenths(patients).groupBy("tenth").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("admissions").alias("n_admissions"), F.sum("cost").cast("decimal(20,2)").alias("total_cost")
    )
    all_tenths = Window.partitionBy(F.lit(0))  # ten rows
    cost = F.col("total_cost").cast("double")
    total = F.sum("total_cost").over(all_tenths).cast("double")
    so_far = F.sum("total_cost").over(all_tenths.orderBy("tenth")).cast("double")
    return tenths.select("*", F.try_divide(100.0 * cost, total).alias("share_pct"), F.try_divide(100.0 * so_far, total).alias("cum_share_pct"))


def yearly_cost_growth(spark: SparkSession, folder: str) -> DataFrame:
    """How a patient's yearly cost changes to the next year with an admission, per age group in the earlier year.

    The placeholder year 1900 and the walk-in id are left out, and so are pairs with an unpriced year.
    """
    t = load_tables(spark, folder)
    years = encounters.yearly_totals(t.bill_id, t.bill_amount).filter(billing.is_person(F.col("patient_id")) & (F.col("yr") != 1900))
    following = F.lead("tot_bill_yr").over(Window.partitionBy("patient_id").orderBy("yr"))
    change = following.cast("double") - F.col("tot_bill_yr").cast("double")
    births = cleaning.patient_dimension(t.demographics).select("patient_id", "date_of_birth")
    pairs = (
        years.select("patient_id", "yr", F.col("tot_bill_yr").cast("double").alias("earlier"), change.alias("change"))
        .filter(F.col("change").isNotNull())
        .join(births, "patient_id", "left")
        .select(
            "patient_id",
            C.age_group(F.col("yr") - F.year("date_of_birth")).alias("age_grp"),
            "change",
            F.when(F.col("earlier") > 0, F.try_divide(100.0 * F.col("change"), F.col("earlier"))).alias("growth_pct"),
        )
    )
    pairs = storage.reuse(pairs)
    means = pairs.groupBy("age_grp").agg(
        F.count_distinct("patient_id").alias("n_patients"), F.count(F.lit(1)).alias("n_changes"), F.avg("change").alias("mean_change")
    )
    changes = profile.quantile_columns(pairs, ["age_grp"], "change", {p: f"{name}_change" for p, name in QUARTILES.items()})
    growth = profile.quantile_columns(pairs, ["age_grp"], "growth_pct", {0.5: "median_growth_pct"})
    return means.join(changes.drop("n"), "age_grp").join(growth.drop("n"), "age_grp", "left")


def patient_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Admission totals that change when bills with a mistyped patient id go back to the registered patient.

    The bills with repaired ids are written to the table ``repaired_bill_id``, which has the columns of
    ``bill_id`` and can take its place in the marts.
    """
    t = load_tables(spark, folder)
    repaired = storage.replace_table(spark, billing.repair_patient_ids(t.bill_id, t.demographics), "repaired_bill_id")
    return billing.repaired_totals(repaired, t.bill_amount)


def _returns(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions with complete predictors, their day, and whether the patient returned within 30 days (1 or 0)."""
    t = load_tables(spark, folder)
    flags = encounters.readmission_flags(encounters.admission_totals(t.bill_id, t.bill_amount))
    following = F.lead("readm30day", 1, 0).over(Window.partitionBy("patient_id").orderBy("enc_no"))
    returned = flags.select("id_", "date_of_admission", following.alias("returned"))
    rows = marts.modelling_frame(t).filter(~F.col("patient_id").eqNullSafe(F.lit(billing.WALK_IN_ID))).dropna(subset=models.PREDICTORS)
    return rows.select("id_", "patient_id", *models.PREDICTORS).join(returned, "id_")


def readmission_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratios of a return within 30 days for the 14 predictors of the log-cost model."""
    return prediction.odds_ratios(spark, _returns(spark, folder), "returned")


def readmission_risk_list(spark: SparkSession, folder: str) -> DataFrame:
    """The latest year's admissions with the estimated chance of a return within 30 days, to choose patients for follow-up.

    The fit uses admissions whose outcome was known when that year began. The list is written to the
    table ``readmission_risk_list``.
    """
    rows = storage.reuse(_returns(spark, folder))
    year = F.year("date_of_admission")
    start = F.make_date(F.lit(rows.agg(F.max(year)).first()[0]), F.lit(1), F.lit(1))
    known = rows.filter(F.datediff(start, "date_of_admission") >= 30)
    scored = prediction.estimated_risk(known, rows.filter(F.col("date_of_admission") >= start), "returned")
    return storage.replace_table(spark, scored.select("id_", "patient_id", "date_of_admission", "risk"), "readmission_risk_list")


def cost_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the log-cost model predicts each year's admissions when fitted to all earlier years."""
    t = load_tables(spark, folder)
    years = encounters.admission_totals(t.bill_id, t.bill_amount).select("id_", F.year("date_of_admission").alias("yr"))
    design = models.design_matrix(marts.modelling_frame(t)).join(years.filter(F.col("yr").isNotNull()), "id_")
    return prediction.backtest(spark, storage.reuse(design))


def patient_clustered_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Which cost drivers stay significant once a patient's repeated admissions no longer count as independent.

    Admissions of the walk-in id belong to different people, so each counts on its own.
    """
    design = storage.reuse(models.design_matrix(marts.modelling_frame(load_tables(spark, folder)), keep=["patient_id"]))
    person = billing.is_person(F.col("patient_id"))
    return effects.clustered_errors(spark, design, [F.when(person, F.col("patient_id")), F.when(~F.coalesce(person, F.lit(False)), F.col("id_"))])


def cost_quantile_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Percent effects of the 14 predictors on the median cost and on the cost that one admission in ten exceeds."""
    return effects.quantile_effects(spark, models.design_matrix(marts.modelling_frame(load_tables(spark, folder))))


def cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, patients and cost for every combination of gender, residency, race and age group, with all subtotals."""
    mart = marts.exploration_frame(load_tables(spark, folder))
    factors = {"gender": "gender_c", "resident_status": "resident_status_c", "race": "race_c", "age_grp": "age_grp"}
    return profile.factor_cube(mart.withColumnsRenamed({c: name for name, c in factors.items()}), list(factors), "patient_id", "tot_bill")


def period_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate patients and bill percentiles of the twelve months up to each month with an admission.

    The daily summaries are stored as the table ``daily_admission_summaries``, from which ``sketches.summarise_periods``
    answers any other period too.
    """
    t = load_tables(spark, folder)
    summaries = sketches.daily_summaries(encounters.admission_totals(t.bill_id, t.bill_amount))
    daily = storage.replace_table(spark, summaries, "daily_admission_summaries")
    months = daily.select(F.last_day("day").alias("last_day")).distinct()
    periods = months.select(F.add_months(F.trunc("last_day", "month"), -11).alias("first_day"), "last_day")
    return sketches.summarise_periods(daily, periods).withColumnRenamed("last_day", "period_end").drop("first_day")
