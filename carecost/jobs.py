"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the raw tables with declared schemas, drops exact repeats
and returns a DataFrame. Jobs that publish a table write it under the
session's shared checkpoint folder and return the table as written.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.functions import columns as C
from carecost.operators import cleaning, encounters, inference, models, profile
from carecost.plans import marts, storage
from carecost.sources.tables import load_tables


# ---------------------------------------------------------------- admissions


def admission_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total bill per admission with the largest bill id as the admission id."""
    t = load_tables(spark, folder)
    return encounters.admission_totals(t.bill_id, t.bill_amount)


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and admission year: encounters, total bill and largest bill id."""
    t = load_tables(spark, folder)
    return encounters.yearly_totals(t.bill_id, t.bill_amount)


def encounter_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's billed admissions numbered from 1 in date order."""
    t = load_tables(spark, folder)
    return encounters.encounter_numbers(encounters.admission_totals(t.bill_id, t.bill_amount))


def readmissions_30day(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions starting under 30 days after the same patient's previous admission."""
    t = load_tables(spark, folder)
    return encounters.readmission_flags(encounters.admission_totals(t.bill_id, t.bill_amount))


def readmission_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions chained into episodes linked by 30-day readmissions."""
    t = load_tables(spark, folder)
    totals = encounters.admission_totals(t.bill_id, t.bill_amount)
    return encounters.readmission_episodes(encounters.readmission_flags(totals), totals)


def patient_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One coded row per patient."""
    return cleaning.patient_dimension(load_tables(spark, folder).demographics)


def clinical_admission_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per documented admission."""
    return cleaning.clinical_admission_clean(load_tables(spark, folder).clinical_data)


def yearly_clinical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and year: ever-present flags and BMI of mean weight and height."""
    return cleaning.yearly_clinical_summary(load_tables(spark, folder).clinical_data)


def unpriced_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of bills with no usable amount."""
    t = load_tables(spark, folder)
    return storage.replace_table(spark, encounters.unpriced_bills(t.bill_id, t.bill_amount), "unpriced_bills")


def orphan_bill_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of amount rows whose bill does not exist."""
    t = load_tables(spark, folder)
    return storage.replace_table(spark, encounters.orphan_bill_amounts(t.bill_id, t.bill_amount), "orphan_bill_amounts")


def admissions_without_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Billed admissions that have no clinical record."""
    t = load_tables(spark, folder)
    totals = encounters.admission_totals(t.bill_id, t.bill_amount)
    return encounters.admissions_without_clinical(totals, t.clinical_data)


def admissions_without_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Billed admissions whose patient has no demographics record."""
    t = load_tables(spark, folder)
    totals = encounters.admission_totals(t.bill_id, t.bill_amount)
    return encounters.admissions_without_patient(totals, t.demographics)


# --------------------------------------------------------------------- marts


def exploration_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish the exploration mart (one row per billed admission)."""
    mart = marts.exploration_frame(load_tables(spark, folder))
    return storage.replace_checked(spark, mart, "exploration_mart", lambda written: _check_unique(written, "id_"))


def exploration_mart_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the exploration mart with encounter, readmission, cost-per-day and label columns."""
    mart = marts.exploration_frame(load_tables(spark, folder), extended=True)
    return storage.replace_table(spark, mart, "exploration_mart_extended")


def modelling_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the modelling mart."""
    return storage.replace_table(spark, marts.modelling_frame(load_tables(spark, folder)), "modelling_mart")


def patient_year_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the patient-year mart."""
    return storage.replace_table(spark, marts.patient_year_frame(load_tables(spark, folder)), "patient_year_mart")


def _check_unique(df: DataFrame, key: str) -> None:
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{key} is not unique in the result")


# ------------------------------------------------------------- shared inputs

EXPLORATION = "exploration_mart"
MODELLING = "modelling_mart"
PATIENT_YEAR = "patient_year_mart"


# Marts published by a running study, by data folder. While a study runs, its
# steps read the written mart instead of rebuilding it from the raw tables.
_PUBLISHED: dict[str, dict[str, DataFrame]] = {}


def _exploration(spark: SparkSession, folder: str) -> DataFrame:
    published = _PUBLISHED.get(folder, {}).get(EXPLORATION)
    return published if published is not None else marts.exploration_frame(load_tables(spark, folder))


def _modelling(spark: SparkSession, folder: str) -> DataFrame:
    published = _PUBLISHED.get(folder, {}).get(MODELLING)
    return published if published is not None else marts.modelling_frame(load_tables(spark, folder))


def _patient_year(spark: SparkSession, folder: str) -> DataFrame:
    published = _PUBLISHED.get(folder, {}).get(PATIENT_YEAR)
    return published if published is not None else marts.patient_year_frame(load_tables(spark, folder))


def _with_log(df: DataFrame, cost: str = "tot_bill") -> DataFrame:
    return df.withColumn("log_bill", C.log_cost(F.col(cost)))


DEMOGRAPHIC_FACTORS = ["gender_c", "resident_status_c", "race_c", "age_grp"]
SYMPTOM_FACTORS = [*C.SYMPTOMS]


# ------------------------------------------------------------------ profiles


def resident_cost_minimum_slice(spark: SparkSession, folder: str) -> DataFrame:
    """How mean admission cost differs by resident status (patients, admissions, mean cost)."""
    t = load_tables(spark, folder)
    totals = encounters.admission_totals(t.bill_id, t.bill_amount)
    codes = cleaning.patient_dimension(t.demographics).select(F.col("patient_id").alias("d_pid"), "resident_status_c")
    joined = totals.join(codes, F.col("patient_id") == F.col("d_pid"), "left").filter(F.col("resident_status_c").isNotNull())
    return joined.groupBy("resident_status_c").agg(
        F.count_distinct("patient_id").alias("n_patients"),
        F.count(F.lit(1)).alias("n_admissions"),
        F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"),
    )


def demographic_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per level of gender, residency, race and age group: distinct patients, rows and mean cost."""
    p = profile.factor_profile(_exploration(spark, folder), DEMOGRAPHIC_FACTORS, "tot_bill")
    return p.select("factor", "level", F.col("n_entities").alias("n_patients"), "n_rows", F.col("mean_value").alias("mean_tot_bill"))


def clinical_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per level of history flags, history count and symptoms: distinct patients or admissions and mean cost."""
    factors = ["no_med_hist", *C.HISTORY_CLEAN, "no_sym", *SYMPTOM_FACTORS]
    entity_of = {f: "id_" for f in ["no_sym", *SYMPTOM_FACTORS]}
    p = profile.factor_profile(_modelling(spark, folder), factors, "tot_bill", entity_of=entity_of)
    return p.select("factor", "level", "n_entities", "n_rows", F.col("mean_value").alias("mean_tot_bill"))


def stratified_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical cost profile within each age group, plus yearly encounters by age group."""

    def strat(df: DataFrame, source: str, factors: list[str], cost: str) -> DataFrame:
        long = profile.unpivot_factors(df.withColumn("__lb", C.log_cost(F.col(cost))), factors, ["age_grp", cost, "__lb"])
        return long.filter(F.col("level").isNotNull()).groupBy("age_grp", "factor", "level").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.col(cost).cast("double")).alias("mean_tot_bill"),
            F.avg("__lb").alias("mean_log_bill"),
        ).select(F.lit(source).alias("source"), "age_grp", "factor", "level", "n_rows", "mean_tot_bill", "mean_log_bill")

    adm = strat(_modelling(spark, folder), "admission", [*C.HISTORY_CLEAN, *SYMPTOM_FACTORS], "tot_bill")
    py = strat(_patient_year(spark, folder), "patient_year", ["no_enc"], "tot_bill_yr")
    return adm.unionByName(py)


def cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of all admission cost from admissions with history 1 or history 6."""
    m = _modelling(spark, folder)
    flags = ["medical_history_1", "medical_history_6"]
    aggs = [F.sum(F.col("tot_bill").cast("double")).alias("__tot")]
    for f in flags:
        aggs += [
            F.count(F.when(F.col(f) == 1, F.lit(1))).alias(f"n_{f}"),
            F.sum(F.when(F.col(f) == 1, F.col("tot_bill").cast("double"))).alias(f"s_{f}"),
        ]
    row = m.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("flag"),
            F.col(f"n_{f}").cast("long").alias("flagged_rows"),
            F.when(F.col("__tot") != 0, F.lit(100.0) * F.coalesce(F.col(f"s_{f}"), F.lit(0.0)) / F.col("__tot")).alias("share_pct"),
        )
        for f in flags
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def readmission_rate_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per level of gender, residency, race and age group: admissions, 30-day readmissions, their
    share in percent, and the mean cost of readmissions against the other admissions.

    Readmissions that cost more than first visits point at follow-up care as a cost driver.
    """
    m = marts.exploration_frame(load_tables(spark, folder), extended=True)
    long = profile.unpivot_factors(m, DEMOGRAPHIC_FACTORS, ["readm30day", "tot_bill"]).filter(F.col("level").isNotNull())
    readm = F.coalesce(F.col("readm30day"), F.lit(0)) == 1
    cost = F.col("tot_bill").cast("double")
    n_readm = F.count(F.when(readm, F.lit(1)))
    return long.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n_admissions"),
        n_readm.alias("n_readmissions"),
        (F.lit(100.0) * n_readm / F.count(F.lit(1))).alias("readmission_pct"),
        F.avg(F.when(readm, cost)).alias("mean_cost_readmission"),
        F.avg(F.when(~readm, cost)).alias("mean_cost_other"),
    )


def level_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of rows per level of the demographic factors and the BMI band."""
    return profile.level_frequency(_modelling(spark, folder), [*DEMOGRAPHIC_FACTORS, "bmi_risk"])


def global_means(spark: SparkSession, folder: str) -> DataFrame:
    """Overall mean admission cost and mean BMI of the modelling mart."""
    return _modelling(spark, folder).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"),
        F.avg(F.col("bmi").cast("double")).alias("mean_bmi"),
    )


def cohort_cost_summary(spark: SparkSession, folder: str, cohort: dict | None = None) -> DataFrame:
    """Mean cost of a cohort given by equality filters (default: older Foreign admissions with history 1)."""
    cohort = cohort or {"age_grp": 1, "foreigner": 1, "medical_history_1": 1}
    m = _modelling(spark, folder)
    cond = F.lit(True)
    for col, val in cohort.items():
        cond = cond & (F.col(col) == F.lit(val))
    return m.filter(cond).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"),
        F.avg(C.log_cost(F.col("tot_bill"))).alias("mean_log_bill"),
    )


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Admission cost by the five-band age grouping."""
    m = _exploration(spark, folder)
    return m.groupBy(C.age_band(F.col("age_at_adm")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"),
        F.avg(C.log_cost(F.col("tot_bill"))).alias("mean_log_bill"),
    )


def monthly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, readmissions and cost per admission month (clinical calendar parts)."""
    m = marts.exploration_frame(load_tables(spark, folder), extended=True)
    return (
        m.filter(F.col("yr_adm").isNotNull() & F.col("mth_adm").isNotNull())
        .groupBy("yr_adm", "mth_adm")
        .agg(
            F.count(F.lit(1)).alias("n_admissions"),
            F.count(F.when(F.col("readm30day") == 1, F.lit(1))).alias("n_readmissions"),
            F.coalesce(F.sum("tot_bill"), F.lit(0)).cast("decimal(20,2)").alias("total_bill"),
            F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"),
            F.avg(F.col("los").cast("double")).alias("mean_los"),
        )
    )


def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of patients and admissions in the exploration mart."""
    return _exploration(spark, folder).agg(
        F.count_distinct("patient_id").alias("n_patients"), F.count(F.lit(1)).alias("n_admissions")
    )


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five admissions of the modelling mart by admission id."""
    return _modelling(spark, folder).orderBy("id_").limit(5)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-NULL count of every exploration-mart column."""
    return profile.column_info(_exploration(spark, folder))


def mart_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row in each mart, as a join fan-out check."""
    t = load_tables(spark, folder)
    parts = []
    for name, frame in [
        (EXPLORATION, marts.exploration_frame(t)),
        (MODELLING, marts.modelling_frame(t)),
        (PATIENT_YEAR, marts.patient_year_frame(t)),
    ]:
        parts.append(profile.duplicate_count(frame).select(F.lit(name).alias("mart"), "row_count", "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric exploration-mart column and log cost."""
    m = _with_log(_exploration(spark, folder))
    cols = [c for c in m.columns if c != "patient_id"]
    return profile.describe(m, cols)


def distribution_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Freedman-Diaconis histograms of cost, log cost and BMI."""
    e = profile.histogram(_with_log(_exploration(spark, folder)), ["tot_bill", "log_bill"])
    b = profile.histogram(_modelling(spark, folder), ["bmi"])
    return e.unionByName(b)


def cost_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density curves of cost and log cost."""
    return profile.kernel_density(_with_log(_exploration(spark, folder)), ["tot_bill", "log_bill"])


def _box_input(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    e = profile.unpivot_factors(_with_log(_exploration(spark, folder)), DEMOGRAPHIC_FACTORS, ["log_bill"]).select(
        "factor", F.lit(-1).alias("stratum"), "level", F.col("log_bill").alias("v")
    )
    py = _patient_year(spark, folder).select(
        F.lit("no_enc").alias("factor"),
        F.col("age_grp").alias("stratum"),
        F.col("no_enc").alias("level"),
        C.log_cost(F.col("tot_bill_yr")).alias("v"),
    )
    return e.filter(F.col("level").isNotNull()), py.filter(F.col("level").isNotNull() & F.col("stratum").isNotNull())


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of log cost per demographic level and per encounter count within age group."""
    e, py = _box_input(spark, folder)
    return profile.box_summary(e.unionByName(py), ["factor", "stratum", "level"], "v")


def approx_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per demographic level with approximate quartiles, for very large marts."""
    e, _ = _box_input(spark, folder)
    return profile.box_summary(e, ["factor", "stratum", "level"], "v", approx=True)


def group_points(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible capped set of admissions per demographic level for point plots."""
    return profile.group_points(_with_log(_exploration(spark, folder)), DEMOGRAPHIC_FACTORS, "id_", "log_bill", cap=500)


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct billed patients overall and per admission year (HyperLogLog++)."""
    bills = load_tables(spark, folder).bill_id
    scoped = bills.select(
        "patient_id",
        F.explode(F.array(F.lit("all"), F.year("date_of_admission").cast("string"))).alias("scope"),
    ).filter(F.col("scope").isNotNull())
    return scoped.groupBy("scope").agg(F.approx_count_distinct("patient_id", 0.005).cast("double").alias("approx_patients"))


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of admission cost overall and per admission year."""
    t = load_tables(spark, folder)
    totals = encounters.admission_totals(t.bill_id, t.bill_amount).filter(F.col("tot_bill").isNotNull())
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    scoped = totals.select(
        F.col("tot_bill").cast("double").alias("v"),
        F.explode(F.array(F.lit("all"), F.year("date_of_admission").cast("string"))).alias("scope"),
    ).filter(F.col("scope").isNotNull())
    agg = scoped.groupBy("scope").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", probs, 10000).alias("qs"))
    return agg.select(
        "scope", "n", F.posexplode("qs").alias("i", "value")
    ).select("scope", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "n", "value")


# --------------------------------------------------------------- correlation

_MEASURES = ["los", "yr_adm", "age_at_adm", "no_med_hist", "no_meds", "no_sym", "bmi", *C.LABS, "log_bill"]


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend lines of cost on stay, year, history and symptom counts, and of BMI on cost."""
    e = inference.pair_moments(_exploration(spark, folder), [("los", "tot_bill"), ("yr_adm", "tot_bill")]).withColumn("source", F.lit(EXPLORATION))
    m = inference.pair_moments(
        _modelling(spark, folder), [("no_med_hist", "tot_bill"), ("no_sym", "tot_bill"), ("tot_bill", "bmi")]
    ).withColumn("source", F.lit(MODELLING))
    return inference.trend_line(e.unionByName(m)).select("x", "y", "source", "n", "slope", "intercept")


def trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """95% confidence bands around the trend of cost on stay and of BMI on cost."""
    a = inference.trend_band(_exploration(spark, folder), "los", "tot_bill")
    b = inference.trend_band(_modelling(spark, folder), "tot_bill", "bmi")
    return a.unionByName(b)


def bootstrap_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap 95% bands around the trend of cost on stay and of BMI on cost (1000 resamples)."""
    a = inference.bootstrap_band(_exploration(spark, folder), "los", "tot_bill", key="id_")
    b = inference.bootstrap_band(_modelling(spark, folder), "tot_bill", "bmi", key="id_")
    return a.unionByName(b)


def pearson_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r and two-sided p of cost against stay, year, history count, symptom count and BMI."""
    e = inference.pair_moments(_exploration(spark, folder), [("los", "tot_bill"), ("yr_adm", "tot_bill")]).withColumn("source", F.lit(EXPLORATION))
    m = inference.pair_moments(
        _modelling(spark, folder), [("no_med_hist", "tot_bill"), ("no_sym", "tot_bill"), ("bmi", "tot_bill")]
    ).withColumn("source", F.lit(MODELLING))
    return inference.pearson_test(e.unionByName(m)).select("x", "source", "n", "r", "t", "p_value")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations among ten admission measures and log cost."""
    return inference.correlation_matrix(_with_log(_exploration(spark, folder)), _MEASURES)


def correlation_matrix_square(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix laid out square."""
    return inference.square_matrix(correlation_matrix(spark, folder), "x", "y", "r", _MEASURES).select("x", *_MEASURES)


def shapiro_wilk_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk normality of cost and of log cost."""
    return inference.shapiro_wilk(_with_log(_exploration(spark, folder)), ["tot_bill", "log_bill"])


# ---------------------------------------------------------------------- ANOVA

_BINARY = [0, 1]
_ANOVA_COLUMNS = "test, source, factor, stratum, k, n, df_between, df_within, f_stat, p_value"


def _anova(df: DataFrame, source: str, specs, stratum_col: str | None = None) -> DataFrame:
    res = inference.anova_tests(df, "log_bill", specs, stratum_col)
    return res.withColumn("source", F.lit(source)).select(*[c.strip() for c in _ANOVA_COLUMNS.split(",")])


def anova_oneway(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVAs of log cost across hand-listed levels of demographic, encounter and history-count factors."""
    e = _anova(
        _with_log(_exploration(spark, folder)),
        EXPLORATION,
        [
            ("gender_c", "gender_c", -1, [0, 1]),
            ("resident_status_c", "resident_status_c", -1, [0, 1, 2]),
            ("race_c", "race_c", -1, [1, 2, 3, 4]),
            ("age_grp", "age_grp", -1, [0, 1]),
        ],
    )
    m = _anova(_with_log(_modelling(spark, folder)), MODELLING, [("no_med_hist", "no_med_hist", -1, [0, 1, 2, 3, 4, 5])])
    p = _anova(_with_log(_patient_year(spark, folder), "tot_bill_yr"), PATIENT_YEAR, [("no_enc", "no_enc", -1, [1, 2, 3])])
    return e.unionByName(m).unionByName(p)


def anova_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Two-level ANOVA of log cost for each history flag and symptom."""
    specs = [("screen", f, -1, _BINARY) for f in [*C.HISTORY_CLEAN, *SYMPTOM_FACTORS]]
    return _anova(_with_log(_modelling(spark, folder)), MODELLING, specs)


def anova_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA of log cost within each age group for encounters, history flags, symptoms and BMI band."""
    specs = []
    for s in (0, 1):
        specs += [("stratified", f, s, _BINARY) for f in [*C.HISTORY_CLEAN, *SYMPTOM_FACTORS]]
        specs.append(("stratified", "bmi_risk", s, [1, 2, 3, 4]))
    m = _anova(_with_log(_modelling(spark, folder)), MODELLING, specs, "age_grp")
    py_specs = [("stratified", "no_enc", 0, [1, 2]), ("stratified", "no_enc", 1, [1, 2, 3])]
    p = _anova(_with_log(_patient_year(spark, folder), "tot_bill_yr"), PATIENT_YEAR, py_specs, "age_grp")
    return m.unionByName(p)


def significant_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per ANOVA: whether equal mean log cost is rejected at the 1% level."""
    allv = anova_oneway(spark, folder).unionByName(anova_screen(spark, folder)).unionByName(anova_stratified(spark, folder))
    return allv.select("test", "factor", "stratum", "f_stat", "p_value", (F.col("p_value") < 0.01).alias("reject"))


def _tukey_input(spark: SparkSession, folder: str) -> DataFrame:
    e = inference.long_values(_with_log(_exploration(spark, folder)), ["race_c"], "log_bill")
    m = inference.long_values(_with_log(_modelling(spark, folder)), ["no_sym", "bmi_risk"], "log_bill")
    return e.unionByName(m)


def tukey_hsd(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey-Kramer pairwise comparisons of mean log cost across race, symptom count and BMI band."""
    return inference.tukey_hsd(_tukey_input(spark, folder))


def tukey_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One simultaneous 95% interval per level of mean log cost."""
    return inference.tukey_intervals(_tukey_input(spark, folder))


# ---------------------------------------------------------------- chi-square

EXPLORE_SET = ["gender_c", "resident_status_c", "race_c", *C.HISTORY_CLEAN, *C.MEDICATIONS, *SYMPTOM_FACTORS]
PATIENT_YEAR_SET = [
    "medical_history_1",
    "medical_history_6",
    "medical_history_7",
    "medical_history_2_c",
    "medical_history_3_c",
    "medical_history_4",
    "medical_history_5_c",
    "bmi_high",
    "age_grp",
    "readm",
    "resident_status_c",
    "race_c",
    "symptom_5",
]
MODELLING_SET = [c for c in PATIENT_YEAR_SET if c != "readm"] + ["symptom_4", "symptom_3", "symptom_2", "symptom_1"]


def chi2_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-selection chi-square and p-value for every ordered column pair of three column sets."""
    parts = [
        ("explore", _exploration(spark, folder), EXPLORE_SET),
        ("patient_year", _patient_year(spark, folder), PATIENT_YEAR_SET),
        ("modelling", _modelling(spark, folder), MODELLING_SET),
    ]
    out = None
    for name, frame, cols in parts:
        res = inference.chi2_feature_scores(frame, cols).select(
            F.lit(name).alias("column_set"), "feature", "class_col", "n", "chi2", "p_value"
        )
        out = res if out is None else out.unionByName(res)
    return out


def chi2_matrix_square(spark: SparkSession, folder: str) -> DataFrame:
    """Exploration-set chi-square p-values laid out square (diagonal 0)."""
    long = inference.chi2_feature_scores(_exploration(spark, folder), EXPLORE_SET)
    names = spark.createDataFrame([(c,) for c in EXPLORE_SET], "feature string")
    sq = inference.square_matrix(long, "feature", "class_col", "p_value", EXPLORE_SET)
    full = names.join(sq, "feature", "left")
    return full.select("feature", *[F.when(F.col("feature") == c, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in EXPLORE_SET])


def chi2_independence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square tests of independence for every unordered pair of the exploration set."""
    return inference.chi2_independence(_exploration(spark, folder), EXPLORE_SET)


# -------------------------------------------------------------------- models

_TREE_SCREEN_EXCLUDE = {"id_", "patient_id", "tot_bill", "age_grp"}
SCREEN_FEATURES = [c for c in marts.EXPLORATION_COLUMNS if c not in _TREE_SCREEN_EXCLUDE]

# Least share of the rows in a leaf of the screening tree: at most 20,000 leaves, whatever the mart's size.
SCREEN_LEAF_SHARE = 1 / 20_000


def _design(spark: SparkSession, folder: str) -> DataFrame:
    return models.design_matrix(_modelling(spark, folder))


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows of the log-cost model: constant, the 14 predictors and log cost."""
    return _design(spark, folder)


def _fit(spark: SparkSession, folder: str):
    design = storage.reuse(_design(spark, folder))
    return design, models.fit_least_squares(design)


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred and centred variance inflation factors of the 14 predictors."""
    return models.variance_inflation(spark, _design(spark, folder))


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of log cost with standard errors, t, p and 95% intervals."""
    _, fit = _fit(spark, folder)
    return models.coefficient_table(spark, fit)


def ols_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit statistics of the log-cost model."""
    _, fit = _fit(spark, folder)
    return models.fit_summary(spark, fit)


def ols_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual diagnostics of the log-cost model."""
    design, fit = _fit(spark, folder)
    return models.diagnostics(spark, design, fit)


def ols_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted log cost, residual and expected cost per design row."""
    design, fit = _fit(spark, folder)
    return models.residuals(design, fit)


def percent_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each predictor's percent effect on admission cost."""
    _, fit = _fit(spark, folder)
    return models.percent_effects(models.coefficient_table(spark, fit))


def cost_driver_effects(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end: raw tables to the published modelling mart, the coefficient table and percent effects."""
    mart = modelling_mart(spark, folder)
    design = models.design_matrix(mart)
    fit = models.fit_least_squares(design)
    coefs = storage.replace_table(spark, models.coefficient_table(spark, fit), "ols_coefficients")
    return models.percent_effects(coefs).select(
        "feature", F.lit(fit.n).cast("long").alias("n"), "coef", "effect_pct", "effect_pct_rounded", "p_value"
    )


def _screen_rows(spark: SparkSession, folder: str) -> DataFrame:
    m = _exploration(spark, folder)
    ok = F.col("tot_bill") > 0
    for f in SCREEN_FEATURES:
        ok = ok & F.col(f).isNotNull()
    return m.filter(ok).select(
        "id_", *[F.col(f).cast("double").alias(f) for f in SCREEN_FEATURES], C.log_cost(F.col("tot_bill")).alias("log_bill")
    )


def _model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return models.design_matrix(_modelling(spark, folder), keep=[F.col("tot_bill").cast("double").alias("tot_bill")])


def _screen_tree(spark: SparkSession, folder: str):
    rows = storage.reuse(_screen_rows(spark, folder))
    model = models.fit_tree(rows, SCREEN_FEATURES, "log_bill", max_depth=30, least_share=SCREEN_LEAF_SHARE)
    return rows, model


def _model_tree(spark: SparkSession, folder: str):
    rows = storage.reuse(_model_rows(spark, folder))
    model = models.fit_tree(rows, models.PREDICTORS, "tot_bill", max_depth=14, binary=True)
    return rows, model


def regression_tree_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest squared-error tree of log cost on the 36 exploration features; the model is saved."""
    rows, model = _screen_tree(spark, folder)
    models.save_model(model, storage.table_location(spark, "regression_tree_screen_model"))
    return models.score_tree(model, rows, SCREEN_FEATURES).select("id_", "leaf", "prediction")


def regression_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-14 squared-error tree of raw cost on the 14 binary predictors; the model is saved."""
    rows, model = _model_tree(spark, folder)
    models.save_model(model, storage.table_location(spark, "regression_tree_model_model"))
    scored = models.score_tree(model, rows, models.PREDICTORS)
    return scored.select("id_", models.cell_code(models.PREDICTORS).alias("cell"), "prediction")


def tree_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Training R-squared of both trees."""
    rows, model = _screen_tree(spark, folder)
    a = models.r2_of(models.score_tree(model, rows, SCREEN_FEATURES), "log_bill", "screen")
    rows2, model2 = _model_tree(spark, folder)
    b = models.r2_of(models.score_tree(model2, rows2, models.PREDICTORS), "tot_bill", "model")
    return a.unionByName(b)


def tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised impurity-decrease importance of each feature in both trees, ranked."""
    _, model = _screen_tree(spark, folder)
    _, model2 = _model_tree(spark, folder)
    a = models.tree_importances(spark, model, SCREEN_FEATURES, "screen")
    b = models.tree_importances(spark, model2, models.PREDICTORS, "model")
    return a.unionByName(b)


def tree_top_features(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The 15 most important features of the screening tree."""
    _, model = _screen_tree(spark, folder)
    imp = models.tree_importances(spark, model, SCREEN_FEATURES, "screen")
    return imp.filter(F.col("rank") <= k).select("rank", "feature", "importance")


def tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf segments of the model tree: rule, size, mean and variance of cost."""
    rows, model = _model_tree(spark, folder)
    path = models.save_model(model, storage.table_location(spark, "regression_tree_model_model"))
    scored = models.score_tree(model, rows, models.PREDICTORS)
    stats = scored.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.avg("tot_bill").alias("mean"), F.var_pop("tot_bill").alias("variance")
    )
    rules = models.leaf_rules(spark, path, models.PREDICTORS)
    return stats.join(rules, "leaf", "left").select("leaf", "rule", "n", "mean", "variance")


# ---------------------------------------------------------- end-to-end jobs


def readmission_cost_by_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Does yearly cost differ with the number of admissions in a year, overall and within age groups."""
    mart = patient_year_mart(spark, folder)
    specs = [("enc", "no_enc", -1, [1, 2, 3]), ("enc", "no_enc", 0, [1, 2]), ("enc", "no_enc", 1, [1, 2, 3])]
    res = inference.anova_tests(_with_log(mart, "tot_bill_yr"), "log_bill", specs, "age_grp")
    return res.select("stratum", "k", "n", "f_stat", "p_value", (F.col("p_value") < 0.01).alias("reject"))


def raw_load_validation(spark: SparkSession, folder: str, fail_on_conflict: bool = True) -> DataFrame:
    """Row counts, exact repeats, missing keys and conflicting keys of the four raw tables.

    Raises when a key carries two different rows and ``fail_on_conflict`` is set.
    """
    from carecost.sources.tables import KEYS, SCHEMAS, read_raw

    parts = []
    for name in SCHEMAS:
        raw = read_raw(spark, folder, name)
        keys = KEYS[name]
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
        key_null = F.lit(False)
        for k in keys:
            key_null = key_null | F.col(k).isNull()
        counts = groups.agg(
            F.sum("__n").alias("row_count"),
            (F.sum("__n") - F.count(F.lit(1))).alias("repeated_rows"),
            F.sum(F.when(key_null, F.col("__n")).otherwise(0)).alias("null_key_rows"),
        )
        conflicts = groups.filter(~key_null).groupBy(*keys).count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("conflicting_keys"))
        parts.append(
            counts.join(conflicts, how="left").select(
                F.lit(name).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
                F.coalesce("null_key_rows", F.lit(0)).cast("long").alias("null_key_rows"),
                F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rows = report.collect()
    bad = [r["table_name"] for r in rows if r["conflicting_keys"] > 0]
    if bad and fail_on_conflict:
        raise ValueError(f"keys carry conflicting rows in: {', '.join(bad)}")
    return spark.createDataFrame(rows, report.schema)


# ------------------------------------------------------------------ studies


@contextmanager
def _publishing(spark: SparkSession, folder: str, builders: dict[str, Callable[[SparkSession, str], DataFrame]]):
    """Publish the named marts once; steps run inside read the written tables."""
    written = {name: build(spark, folder) for name, build in builders.items()}
    _PUBLISHED[folder] = written
    try:
        yield written
    finally:
        _PUBLISHED.pop(folder, None)


def _run_study(spark: SparkSession, folder: str, study: str, builders: dict, steps: dict) -> DataFrame:
    """Publish the marts, run each step, write each step's result table and report what was written."""
    report = []
    with _publishing(spark, folder, builders) as written:
        for name, df in written.items():
            report.append((name, name, df.count(), storage.latest_version(spark, storage.table_location(spark, name))))
        for step, job in steps.items():
            table = f"{study}/{step}"
            result = storage.replace_table(spark, job(spark, folder), table)
            report.append((step, table, result.count(), storage.latest_version(spark, storage.table_location(spark, table))))
    return spark.createDataFrame(report, "step string, result_table string, rows long, location string")


def exploration_study(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration workflow as one job: build the exploration mart, profile it, test
    normality and group differences, and screen drivers with correlations, chi-square
    and a regression tree. Every step's result is written as a table; the job returns
    one row per step with the table written and its row count.
    """
    steps = {
        "mart_describe": mart_describe,
        "distribution_histograms": distribution_histograms,
        "demographic_cost_profile": demographic_cost_profile,
        "box_summary": box_summary,
        "shapiro_wilk_cost": shapiro_wilk_cost,
        "pearson_tests": pearson_tests,
        "anova_oneway": anova_oneway,
        "anova_screen": anova_screen,
        "significant_factors": significant_factors,
        "tukey_hsd": tukey_hsd,
        "correlation_matrix": correlation_matrix,
        "chi2_feature_matrix": chi2_feature_matrix,
        "chi2_independence_matrix": chi2_independence_matrix,
        "tree_top_features": tree_top_features,
    }
    builders = {EXPLORATION: exploration_mart, MODELLING: modelling_mart, PATIENT_YEAR: patient_year_mart}
    return _run_study(spark, folder, "exploration_study", builders, steps)


def modelling_study(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling workflow as one job: build the modelling and patient-year marts,
    run the stratified tests, check collinearity, fit the log-cost model, derive
    percent effects and cross-check with a regression tree. Every step's result is
    written as a table; the job returns one row per step with its table and row count.
    """
    steps = {
        "stratified_cost_profile": stratified_cost_profile,
        "anova_stratified": anova_stratified,
        "variance_inflation": variance_inflation,
        "ols_coefficients": ols_coefficients,
        "ols_fit_summary": ols_fit_summary,
        "ols_diagnostics": ols_diagnostics,
        "percent_effects": percent_effects,
        "regression_tree_model": regression_tree_model,
        "tree_segments": tree_segments,
    }
    builders = {MODELLING: modelling_mart, PATIENT_YEAR: patient_year_mart, EXPLORATION: exploration_mart}
    return _run_study(spark, folder, "modelling_study", builders, steps)


# ---------------------------------------------------- further profiles, own SQL


def bmi_encounter_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients and mean cost per BMI band, and per number of admissions in a year over all ages."""
    bands = profile.factor_profile(_modelling(spark, folder), ["bmi_risk"], "tot_bill")
    years = profile.factor_profile(_patient_year(spark, folder), ["no_enc"], "tot_bill_yr")
    both = bands.unionByName(years)
    return both.select("factor", "level", F.col("n_entities").alias("n_patients"), "n_rows", F.col("mean_value").alias("mean_cost"))


def length_of_stay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and quartiles of stay length beside mean cost, per age group and BMI band.

    Admissions without a known stay are left out; same-day stays count as 0 days.
    """
    keys = ["age_grp", "bmi_risk_c"]
    stays = _exploration(spark, folder).filter(F.col("los").isNotNull()).select(*keys, "los", "tot_bill")
    means = stays.groupBy(*keys).agg(F.avg("los").alias("mean_los"), F.avg(F.col("tot_bill").cast("double")).alias("mean_tot_bill"))
    quartiles = profile.quantile_columns(stays, keys, "los", {0.25: "q1_los", 0.5: "median_los", 0.75: "q3_los"})
    return quartiles.join(means, keys).select(*keys, "n", "mean_los", "q1_los", "median_los", "q3_los", "mean_tot_bill")


def run_statement(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Result of the caller's own SELECT over the raw tables and the three marts.

    The tables are offered as temporary views under their own names (``demographics``, ``clinical_data``, ``bill_id``,
    ``bill_amount``, ``exploration_mart``, ``modelling_mart``, ``patient_year_mart``) and replace views of these names.
    """
    for name in ("demographics", "clinical_data", "bill_id", "bill_amount"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(name)
    _exploration(spark, folder).createOrReplaceTempView("exploration_mart")
    _modelling(spark, folder).createOrReplaceTempView("modelling_mart")
    _patient_year(spark, folder).createOrReplaceTempView("patient_year_mart")
    return spark.sql(statement)


UNCODED_RACES = """
SELECT d.race, COUNT(DISTINCT m.id_) AS n_admissions
FROM modelling_mart m JOIN demographics d ON m.patient_id = d.patient_id
WHERE m.race_c IS NULL
GROUP BY d.race
"""


def uncoded_races(spark: SparkSession, folder: str) -> DataFrame:
    """Race spellings that the marts cannot code, and the admissions each affects."""
    return run_statement(spark, folder, UNCODED_RACES)
