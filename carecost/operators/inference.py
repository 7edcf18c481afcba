"""Hypothesis tests as grouped aggregates plus one p-value column.

Spark reduces the rows to sufficient statistics (counts, means, centred sums
of squares); p-values and critical values are computed on that small result
by the Arrow UDFs in ``carecost.functions.distributions``. Many tests share a
single scan: factors are unpivoted and the test key is part of the grouping.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecost.functions import distributions as D
from carecost.functions.distributions import norm_ppf, norm_ppf_many, norm_sf
from carecost.operators.profile import counted_moments, ranges_of_counts, value_counts
from carecost.plans import storage

# The Shapiro-Wilk UDFs below are shipped by value with their helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ------------------------------------------------------------------ Pearson


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pairwise-complete n, means and centred sums (Sxx, Syy, Sxy) per (x, y).

    Each row is spread into one (pair, x, y) entry per pair and the moments come
    from one aggregate grouped by pair: six functions per group instead of six
    per pair keep the aggregate narrow enough for generated code, and partial
    aggregation leaves one row per pair and task to shuffle.
    """
    pairs = list(pairs)
    entries = F.array(
        *[F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) for i, (x, y) in enumerate(pairs)]
    )
    long = df.select(F.explode(entries).alias("e")).select("e.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = long.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    names = df.sparkSession.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)], "pair int, x string, y string")
    return names.join(sums, "pair", "left").select(
        "x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_x", "mean_y", "sxx", "syy", "sxy"
    )


def correlation_column(n="n", sxx="sxx", syy="syy", sxy="sxy"):
    """r = Sxy / sqrt(Sxx Syy); NULL when n < 2 or a variance is 0."""
    ok = (F.col(n) >= 2) & (F.col(sxx) > 0) & (F.col(syy) > 0)
    r = F.col(sxy) / F.sqrt(F.col(sxx) * F.col(syy))
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pearson_test(moments: DataFrame) -> DataFrame:
    """Add r, t and the two-sided p-value to a pair-moment table."""
    with_r = moments.withColumn("r", correlation_column())
    defined = F.col("r").isNotNull() & (F.col("n") >= 3)
    one = F.abs(F.col("r")) >= 1.0
    t = F.when(defined & ~one, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    t = F.when(defined & one, F.when(F.col("r") > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))).otherwise(t)
    p = F.when(defined & one, F.lit(0.0)).when(defined, D.pvalue_t2(F.col("t"), (F.col("n") - 2).cast("double")))
    return with_r.withColumn("t", t).withColumn("p_value", p)


def trend_line(moments: DataFrame) -> DataFrame:
    """Least-squares slope and intercept from pair moments; NULL when n < 2 or Sxx = 0."""
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return moments.withColumn("slope", slope).withColumn("intercept", F.when(ok, F.col("mean_y") - F.col("slope") * F.col("mean_x")))


def trend_band(df: DataFrame, x: str, y: str, points: int = 100, level: float = 0.975) -> DataFrame:
    """Confidence band of the least-squares line of ``y`` on ``x`` over a grid from min to max of x."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    both = df.filter(xc.isNotNull() & yc.isNotNull())
    m = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mean_x"),
        F.avg(yc).alias("mean_y"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_syy(yc, xc).alias("syy"),
        F.min(xc).alias("xmin"),
        F.max(xc).alias("xmax"),
    ).filter((F.col("n") >= 3) & (F.col("sxx") > 0))
    m = m.withColumn("slope", F.col("sxy") / F.col("sxx")).withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
    m = m.withColumn("sse", F.greatest(F.lit(0.0), F.col("syy") - F.col("slope") * F.col("sxy")))
    m = m.withColumn("tq", D.quantile_t(F.lit(level), (F.col("n") - 2).cast("double")))
    grid = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    gx = F.col("xmin") + F.col("point") * (F.col("xmax") - F.col("xmin")) / F.lit(points - 1)
    grid = grid.withColumn("x", gx).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    half = F.col("tq") * F.sqrt(
        F.col("sse") / (F.col("n") - 2) * (F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("mean_x"), 2) / F.col("sxx"))
    )
    return grid.select(
        F.lit(x).alias("x_name"),
        F.lit(y).alias("y_name"),
        "point",
        "x",
        "fit",
        (F.col("fit") - half).alias("lower"),
        (F.col("fit") + half).alias("upper"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, diagonal included (symmetric by construction)."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    m = pair_moments(df, pairs).withColumn("r", correlation_column())
    m = m.withColumn("r", F.when((F.col("x") == F.col("y")) & F.col("r").isNotNull(), F.lit(1.0)).otherwise(F.col("r")))
    # Each computed pair also fills its mirror cell, from the same single aggregate.
    both = F.array(
        F.struct(F.col("x").alias("x"), F.col("y").alias("y")),
        F.struct(F.col("y").alias("x"), F.col("x").alias("y")),
    )
    cells = F.when(F.col("x") == F.col("y"), F.slice(both, 1, 1)).otherwise(both)
    return m.select(F.explode(cells).alias("c"), "n", "r").select("c.x", "c.y", "n", "r")


def square_matrix(long: DataFrame, row: str, col: str, value: str, order: Sequence[str], diagonal: float | None = None) -> DataFrame:
    """Lay a long (row, col, value) table out square: one row per ``row``, one column per name in ``order``."""
    aggs = []
    for name in order:
        cell = F.first(F.when(F.col(col) == name, F.col(value)), ignorenulls=True)
        if diagonal is not None:
            cell = F.when(F.col(row) == name, F.lit(diagonal)).otherwise(cell)
        aggs.append(cell.cast("double").alias(name))
    return long.groupBy(row).agg(*aggs)


# -------------------------------------------------------------------- ANOVA


def level_moments(df: DataFrame, keys: Sequence[str], level: str, value: str) -> DataFrame:
    """Per key and level: n, mean and within-level sum of squares of ``value``."""
    v = F.col(value).cast("double")
    return (
        df.filter(F.col(level).isNotNull() & v.isNotNull())
        .groupBy(*keys, level)
        .agg(F.count(F.lit(1)).alias("n_i"), F.avg(v).alias("m_i"), (F.var_pop(v) * F.count(F.lit(1))).alias("ss_i"))
    )


def anova_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-way equal-variance ANOVA per key from level moments.

    F = (SSB/(k-1)) / (SSW/(N-k)); NULL when k < 2, N <= k or SSW = 0.
    """
    w = Window.partitionBy(*keys)
    grand = F.sum(F.col("n_i") * F.col("m_i")).over(w) / F.sum("n_i").over(w)
    per = moments.withColumn("__grand", grand)
    agg = per.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum("n_i").cast("long").alias("n"),
        F.sum(F.col("n_i") * F.pow(F.col("m_i") - F.col("__grand"), 2)).alias("ssb"),
        F.sum("ss_i").alias("ssw"),
    )
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k"))))
    return agg.select(
        *keys,
        "k",
        "n",
        (F.col("k") - 1).cast("int").alias("df_between"),
        (F.col("n") - F.col("k")).try_cast("int").alias("df_within"),
        f.alias("f_stat"),
    ).withColumn(
        "p_value",
        F.when(F.col("f_stat").isNotNull(), D.pvalue_f(F.col("f_stat"), F.col("df_between").cast("double"), (F.col("n") - F.col("k")).cast("double"))),
    )


def anova_tests(df: DataFrame, value: str, specs: Sequence[tuple[str, str, int, Sequence[int] | None]], stratum_col: str | None = None) -> DataFrame:
    """Many one-way ANOVAs of ``value`` in one scan.

    ``specs`` holds (test, factor, stratum, levels): stratum -1 uses all rows,
    otherwise rows whose ``stratum_col`` equals it; ``levels`` restricts the
    factor's levels (None keeps all). Output: test, factor, stratum, k, n,
    df_between, df_within, f_stat, p_value.
    """
    factors = sorted({s[1] for s in specs})
    cols = [F.col(value).cast("double").alias("__y"), *[F.col(f).cast("int").alias(f) for f in factors]]
    if stratum_col:
        cols.append(F.col(stratum_col).cast("int").alias("__s"))
    base = df.select(*cols)
    rows = []
    for test, factor, stratum, levels in specs:
        rows.append(
            F.struct(
                F.lit(test).alias("test"),
                F.lit(factor).alias("factor"),
                F.lit(stratum).cast("int").alias("stratum"),
                F.col(factor).alias("level"),
                F.lit(None if levels is None else list(levels)).cast("array<int>").alias("levels"),
            )
        )
    exploded = base.select("__y", *(["__s"] if stratum_col else []), F.explode(F.array(*rows)).alias("t")).select("__y", *(["__s"] if stratum_col else []), "t.*")
    keep = F.col("levels").isNull() | F.array_contains(F.col("levels"), F.col("level"))
    if stratum_col:
        keep = keep & ((F.col("stratum") == -1) | (F.col("stratum") == F.col("__s")))
    moments = level_moments(exploded.filter(keep), ["test", "factor", "stratum"], "level", "__y")
    return anova_from_moments(moments, ["test", "factor", "stratum"])


# -------------------------------------------------------------------- Tukey


def long_values(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """Long form (factor, level, y) of integer factor levels and a double value."""
    return df.select(F.col(value).cast("double").alias("y"), *[F.col(f).cast("int").alias(f) for f in factors]).unpivot(
        ["y"], list(factors), "factor", "level"
    )


def tukey_hsd(long: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparisons for every pair of levels of each factor.

    ``long`` holds (factor, level, y); rows with a NULL level or value are
    dropped. Level moments come from one grouped aggregate; the level pairs
    are formed on that small per-level table.
    """
    stats = _tukey_stats(level_moments(long, ["factor"], "level", "y"), alpha)
    a, b = stats.alias("a"), stats.alias("b")
    pairs = a.join(b, (F.col("a.factor") == F.col("b.factor")) & (F.col("a.level") < F.col("b.level")))
    diff = F.col("b.m_i") - F.col("a.m_i")
    se = F.sqrt(F.col("a.mse") / 2 * (F.lit(1.0) / F.col("a.n_i") + F.lit(1.0) / F.col("b.n_i")))
    out = pairs.select(
        F.col("a.factor").alias("factor"),
        F.col("a.level").cast("int").alias("group1"),
        F.col("b.level").cast("int").alias("group2"),
        diff.alias("meandiff"),
        se.alias("__se"),
        F.col("a.q_crit").alias("__q"),
        F.col("a.k").alias("__k"),
        F.col("a.df").alias("__df"),
    )
    p = D.pvalue_tukey(F.abs(F.col("meandiff")) / F.col("__se"), F.col("__k").cast("double"), F.col("__df").cast("double"))
    out = out.withColumn("p_adj", p)
    return out.select(
        "factor",
        "group1",
        "group2",
        "meandiff",
        "p_adj",
        (F.col("meandiff") - F.col("__q") * F.col("__se")).alias("lower"),
        (F.col("meandiff") + F.col("__q") * F.col("__se")).alias("upper"),
        (F.col("p_adj") < alpha).alias("reject"),
    )


def tukey_intervals(long: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One simultaneous comparison interval per level (Hochberg and Tamhane), from (factor, level, y)."""
    stats = _tukey_stats(level_moments(long, ["factor"], "level", "y"), alpha)
    a, b = stats.alias("a"), stats.alias("b")
    pairs = a.join(b, (F.col("a.factor") == F.col("b.factor")) & (F.col("a.level") != F.col("b.level"))).select(
        F.col("a.factor").alias("factor"),
        F.col("a.level").alias("level"),
        F.col("b.level").alias("other"),
        F.sqrt(F.col("a.mse") / F.col("a.n_i") + F.col("a.mse") / F.col("b.n_i")).alias("d"),
    )
    per_level = pairs.groupBy("factor", "level").agg(F.sum("d").alias("sum_i"))
    total = pairs.filter(F.col("level") < F.col("other")).groupBy("factor").agg(F.sum("d").alias("sum_all"), F.max("d").alias("d12"))
    j = stats.join(per_level, ["factor", "level"], "left").join(total, "factor", "left")
    scale = F.col("q_crit") / F.lit(math.sqrt(2.0))
    k = F.col("k")
    half = F.when(k > 2, scale * ((k - 1) * F.col("sum_i") - F.col("sum_all")) / ((k - 1) * (k - 2))).when(
        k == 2, scale * F.col("d12") / 2
    )
    return j.select(
        "factor",
        F.col("level").cast("int").alias("level"),
        F.col("n_i").cast("long").alias("n"),
        F.col("m_i").alias("mean"),
        half.alias("half_width"),
        (F.col("m_i") - half).alias("lower"),
        (F.col("m_i") + half).alias("upper"),
    )


def _tukey_stats(moments: DataFrame, alpha: float) -> DataFrame:
    # One row per factor level, read several times below: written once so the
    # input plan runs once.
    moments = storage.reuse(moments)
    w = Window.partitionBy("factor")
    stats = moments.select(
        "factor",
        "level",
        "n_i",
        "m_i",
        F.count(F.lit(1)).over(w).alias("k"),
        F.sum("n_i").over(w).alias("N"),
        F.sum("ss_i").over(w).alias("ssw"),
    )
    stats = stats.withColumn("df", F.col("N") - F.col("k")).withColumn("mse", F.col("ssw") / F.col("df"))
    crit = stats.select("factor", "k", "df").distinct().withColumn(
        "q_crit", D.quantile_tukey(F.lit(1.0 - alpha), F.col("k").cast("double"), F.col("df").cast("double"))
    )
    return stats.join(crit.select("factor", "q_crit"), "factor")


# --------------------------------------------------------------- chi-square


def _combo_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns with their row counts (map-side combined)."""
    return df.select(*[F.col(c).cast("int").alias(c) for c in columns]).groupBy(*columns).agg(F.count(F.lit(1)).alias("__w"))


def chi2_feature_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Feature-selection chi-square for every ordered (feature, class) pair of distinct columns.

    Within the rows where both are non-NULL, O_c is the feature's sum in class
    level c and E_c = n_c / N * total; chi2 = sum (O_c - E_c)^2 / E_c on
    (levels - 1) degrees of freedom. NULL when some E_c is 0 or one level.
    """
    combos = _combo_counts(df, columns)
    cls = combos.unpivot(["__w", *columns], list(columns), "class_col", "class_level").filter(F.col("class_level").isNotNull())
    aggs = []
    for f in columns:
        nonnull = F.col(f).isNotNull()
        aggs += [
            F.sum(F.when(nonnull, F.col("__w"))).alias(f"n__{f}"),
            F.sum(F.when(nonnull, F.col(f) * F.col("__w"))).alias(f"o__{f}"),
        ]
    per_class = cls.groupBy("class_col", "class_level").agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col(f"n__{f}").alias("n_c"), F.col(f"o__{f}").cast("double").alias("o_c"))
        for f in columns
    ]
    long = per_class.select("class_col", "class_level", F.explode(F.array(*structs)).alias("s")).select(
        "class_col", "class_level", "s.*"
    ).filter((F.col("feature") != F.col("class_col")) & F.col("n_c").isNotNull() & (F.col("n_c") > 0))
    w = Window.partitionBy("feature", "class_col")
    tot_n = F.sum("n_c").over(w)
    tot_o = F.sum("o_c").over(w)
    e = (F.col("n_c") / tot_n) * tot_o
    terms = long.select("feature", "class_col", "n_c", "o_c", e.alias("e_c"))
    res = terms.groupBy("feature", "class_col").agg(
        F.sum("n_c").cast("long").alias("n"),
        F.count(F.lit(1)).alias("levels"),
        F.min("e_c").alias("min_e"),
        F.sum(F.when(F.col("e_c") != 0, F.pow(F.col("o_c") - F.col("e_c"), 2) / F.col("e_c"))).alias("chi2"),
    )
    ok = (F.col("levels") >= 2) & (F.col("min_e") != 0)
    chi2 = F.when(ok, F.col("chi2"))
    return res.select("feature", "class_col", "n", chi2.alias("chi2"), F.col("levels")).withColumn(
        "p_value", F.when(F.col("chi2").isNotNull(), D.pvalue_chi2(F.col("chi2"), (F.col("levels") - 1).cast("double")))
    ).drop("levels")


def chi2_independence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson chi-square test of independence for each unordered column pair (no continuity correction)."""
    combos = _combo_counts(df, columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    structs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("la"), F.col(b).alias("lb"))
        for a, b in pairs
    ]
    cells = (
        combos.select("__w", F.explode(F.array(*structs)).alias("s"))
        .select("__w", "s.*")
        .filter(F.col("la").isNotNull() & F.col("lb").isNotNull())
        .groupBy("col_a", "col_b", "la", "lb")
        .agg(F.sum("__w").alias("o"))
    )
    wp = Window.partitionBy("col_a", "col_b")
    wa = Window.partitionBy("col_a", "col_b", "la")
    wb = Window.partitionBy("col_a", "col_b", "lb")
    t = cells.select(
        "col_a",
        "col_b",
        "la",
        "lb",
        "o",
        F.sum("o").over(wa).alias("ra"),
        F.sum("o").over(wb).alias("cb"),
        F.sum("o").over(wp).alias("N"),
    )
    e = F.col("ra") * F.col("cb") / F.col("N")
    agg = t.groupBy("col_a", "col_b").agg(
        F.first("N").cast("long").alias("n"),
        F.count_distinct("la").alias("ka"),
        F.count_distinct("lb").alias("kb"),
        F.sum(F.pow(F.col("o") - e, 2) / e).alias("partial"),
        F.sum(e).alias("e_present"),
    )
    # Cells with zero observations still carry expected counts: add their (0 - E)^2 / E = E.
    chi2 = F.col("partial") + (F.col("n") - F.col("e_present"))
    dof = ((F.col("ka") - 1) * (F.col("kb") - 1)).cast("int")
    res = agg.select("col_a", "col_b", "n", F.when(dof > 0, chi2).alias("chi2"), dof.alias("dof"))
    return res.withColumn("p_value", F.when(F.col("dof") > 0, D.pvalue_chi2(F.col("chi2"), F.col("dof").cast("double"))))


# -------------------------------------------------------------- Shapiro-Wilk

# Royston (1992) polynomial coefficients in u = n^(-1/2) for the two outermost
# weights, and the normal approximations of ln(1 - W).
_SW_AN = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_SW_AN1 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_SW_SMALL_GAMMA = [-2.273, 0.459]
_SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -6.714e-4]
_SW_SMALL_LOGSD = [1.3822, -0.77857, 0.062767, -0.0020322]
_SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
_SW_LARGE_LOGSD = [-0.4803, -0.082676, 0.0030302]

_CHUNK = 4096
_RANKS_AT_A_TIME = 1 << 18


def _poly(coef: Sequence[float], x: float) -> float:
    return sum(c * x**i for i, c in enumerate(coef))


def _normal_score(i: float, n: float) -> float:
    return norm_ppf((i - 0.375) / (n + 0.25))


@F.pandas_udf(T.StructType([T.StructField("sm", T.DoubleType()), T.StructField("smm", T.DoubleType())]))
def _score_sums(start, count, n, value):
    """For each rank chunk: sum of normal scores times the value, and sum of squared scores."""
    import numpy as np
    import pandas as pd

    count = count.to_numpy("int64")
    sm, smm = np.zeros(len(count)), np.zeros(len(count))
    # Many short chunks are scored at once, but no more ranks than fit a small array.
    portion = np.cumsum(count) // _RANKS_AT_A_TIME
    for own in np.split(np.arange(len(count)), np.flatnonzero(np.diff(portion)) + 1):
        size = count[own]
        before = np.cumsum(size) - size
        ranks = np.arange(1.0, size.sum() + 1) + np.repeat(start.to_numpy("float64")[own] - before, size)
        m = norm_ppf_many((ranks - 0.375) / (np.repeat(n.to_numpy("float64")[own], size) + 0.25))
        sm[own], smm[own] = np.add.reduceat(m, before), np.add.reduceat(m * m, before)
    return pd.DataFrame({"sm": sm * value.to_numpy("float64"), "smm": smm})


def shapiro_wilk(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Shapiro-Wilk W and p-value per variable, using all values.

    Ranks come from ``ranges_of_counts`` (value-range buckets, no single-task
    sort). Each distinct value's run of ranks is split into chunks of at most
    4096 ranks so a heavily repeated value spreads over many tasks.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in variables]).unpivot([], list(variables), "variable", "x")
    vc = value_counts(long, ["variable"], "x")
    ranges = ranges_of_counts(vc, ["variable"], "x")
    chunks = ranges.select(
        "variable",
        "x",
        "n",
        "first_rank",
        "last_rank",
        F.explode(F.sequence(F.col("first_rank"), F.col("last_rank"), F.lit(_CHUNK).cast("long"))).alias("cs"),
    ).select("variable", "x", "n", "cs", (F.least(F.col("cs") + _CHUNK - 1, F.col("last_rank")) - F.col("cs") + 1).alias("cc"))
    sums = chunks.select("variable", "x", "n", "cs", "cc", _score_sums("cs", "cc", "n", "x").alias("s"))
    # Order statistics x_(1), x_(2), x_(n-1), x_(n) (0-based ranks 0, 1, n-2, n-1).
    edge = ranges.select(
        "variable",
        "n",
        *[
            F.when((F.col("first_rank") <= r) & (F.col("last_rank") >= r), F.col("x")).alias(name)
            for name, r in [("x1", F.lit(0)), ("x2", F.lit(1)), ("xn1", F.col("n") - 2), ("xn", F.col("n") - 1)]
        ],
    )
    edges = edge.groupBy("variable").agg(*[F.max(c).alias(c) for c in ["x1", "x2", "xn1", "xn"]])
    totals = sums.groupBy("variable").agg(F.sum("s.sm").alias("sum_mx"), F.sum("s.smm").alias("sum_mm"))
    moments = counted_moments(vc, ["variable"], "x").select("variable", "n", F.col("m2").alias("sst"))
    joined = moments.join(totals, "variable").join(edges, "variable")
    out = joined.select("variable", "n", "sst", "sum_mx", "sum_mm", "x1", "x2", "xn1", "xn").withColumn(
        "wp", _sw_finish("n", "sst", "sum_mx", "sum_mm", "x1", "x2", "xn1", "xn")
    )
    names = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    res = names.join(out, "variable", "left")
    return res.select(
        "variable",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("wp.w").alias("w"),
        F.col("wp.p").alias("p_value"),
        (F.coalesce(F.col("n"), F.lit(0)) <= 5000).alias("p_in_range"),
    )


def _sw_weights_and_p(n, sst, sum_mx, sum_mm, x1, x2, xn1, xn):
    if n is None or n < 4 or sst is None or sst <= 0:
        return None, None
    n = int(n)
    u = 1.0 / math.sqrt(n)
    mn = _normal_score(n, n)
    norm = math.sqrt(sum_mm)
    an = mn / norm + _poly(_SW_AN, u)
    if n > 5:
        mn1 = _normal_score(n - 1, n)
        an1 = mn1 / norm + _poly(_SW_AN1, u)
        phi = (sum_mm - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)
        inner = sum_mx - mn * xn + mn * x1 - mn1 * xn1 + mn1 * x2
        num = inner / math.sqrt(phi) + an * (xn - x1) + an1 * (xn1 - x2)
    else:
        phi = (sum_mm - 2 * mn * mn) / (1 - 2 * an * an)
        inner = sum_mx - mn * xn + mn * x1
        num = inner / math.sqrt(phi) + an * (xn - x1)
    w = min(1.0, num * num / sst)
    if w >= 1.0:
        return w, 1.0
    if n >= 12:
        ln = math.log(n)
        mu = _poly(_SW_LARGE_MEAN, ln)
        sd = math.exp(_poly(_SW_LARGE_LOGSD, ln))
        z = (math.log(1 - w) - mu) / sd
    else:
        gamma = _poly(_SW_SMALL_GAMMA, n)
        mu = _poly(_SW_SMALL_MEAN, n)
        sd = math.exp(_poly(_SW_SMALL_LOGSD, n))
        y = -math.log(gamma - math.log(1 - w))
        z = (y - mu) / sd
    return w, norm_sf(z)


@F.pandas_udf(T.StructType([T.StructField("w", T.DoubleType()), T.StructField("p", T.DoubleType())]))
def _sw_finish(n, sst, sum_mx, sum_mm, x1, x2, xn1, xn):
    import pandas as pd

    ws, ps = [], []
    for row in zip(n, sst, sum_mx, sum_mm, x1, x2, xn1, xn):
        vals = [None if pd.isna(v) else float(v) for v in row]
        w, p = _sw_weights_and_p(*vals)
        ws.append(w)
        ps.append(p)
    return pd.DataFrame({"w": pd.Series(ws, dtype="float64"), "p": pd.Series(ps, dtype="float64")})


# ----------------------------------------------------------- bootstrap band


def _poisson_one(u):
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF (13 steps cover 1 - 1e-10)."""
    cdf, term, expr = 0.0, math.exp(-1.0), None
    for k in range(13):
        cdf += term
        term /= k + 1
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(13)).cast("double")


def bootstrap_band(df: DataFrame, x: str, y: str, key: str, replicates: int = 1000, points: int = 100, seed: int = 222, level: float = 0.95, blocks: int = 4096) -> DataFrame:
    """Percentile band of the least-squares line of ``y`` on ``x`` over bootstrap resamples.

    Rows are dealt by a hash of their key into ``blocks`` random blocks, whose
    moments are summed in one pass. Each block then gets a Poisson(1) weight per
    replicate, drawn from a hash of (block, replicate, seed), so resamples are
    reproducible and their work does not grow with the rows. The band comes from
    the replicate fits at 100 grid points.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.filter(xc.isNotNull() & yc.isNotNull()).select(F.col(key).alias("__k"), xc.alias("__x"), yc.alias("__y"))
    full = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("__x").alias("mx"),
        F.avg("__y").alias("my"),
        F.regr_sxx("__y", "__x").alias("sxx"),
        F.regr_sxy("__y", "__x").alias("sxy"),
        F.min("__x").alias("xmin"),
        F.max("__x").alias("xmax"),
    ).first()
    if full["n"] is None or full["n"] < 3 or not full["sxx"]:
        schema = "x_name string, y_name string, point int, x double, fit double, lower double, upper double, replicates int"
        return df.sparkSession.createDataFrame([], schema)
    mx, my = float(full["mx"]), float(full["my"])
    slope = full["sxy"] / full["sxx"]
    intercept = my - slope * mx
    u = (F.xxhash64(F.col("block"), F.col("b"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    dx, dy = F.col("__x") - F.lit(mx), F.col("__y") - F.lit(my)
    block = F.pmod(F.xxhash64(F.col("__k"), F.lit(seed)), F.lit(blocks)).alias("block")
    parts = {"sw": F.lit(1.0), "sx": dx, "sy": dy, "sxx": dx * dx, "sxy": dx * dy}
    moments = rows.groupBy(block).agg(*[F.sum(part).alias(name) for name, part in parts.items()])
    reps = moments.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    reps = reps.withColumn("w", _poisson_one(u))
    sums = reps.groupBy("b").agg(*[F.sum(F.col("w") * F.col(name)).alias(name) for name in parts])
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    bs = (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    fits = sums.filter(den > 0).select("b", "sw", "sx", "sy", bs.alias("bs"))
    fits = fits.select("b", "bs", ((F.col("sy") - F.col("bs") * F.col("sx")) / F.col("sw")).alias("ba"))
    xmin, xmax = float(full["xmin"]), float(full["xmax"])
    grid_x = F.lit(xmin) + F.col("point") * F.lit((xmax - xmin) / (points - 1))
    at = fits.select("b", "bs", "ba", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("x", grid_x)
    at = at.withColumn("f", F.lit(my) + F.col("ba") + F.col("bs") * (F.col("x") - F.lit(mx)))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    band = at.groupBy("point", "x").agg(F.percentile("f", [lo, hi]).alias("q"), F.count(F.lit(1)).cast("int").alias("replicates"))
    return band.select(
        F.lit(x).alias("x_name"),
        F.lit(y).alias("y_name"),
        F.col("point").cast("int").alias("point"),
        "x",
        (F.lit(intercept) + F.lit(slope) * F.col("x")).alias("fit"),
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
        "replicates",
    )
