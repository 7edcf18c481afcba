"""Profiling operators: group profiles, exact quantiles, histograms, densities, box plots.

Plots are re-aimed as the tables a plot is drawn from. Every operator is a
few grouped aggregates; factors are unpivoted so that one scan and one
shuffle serve all of them.

Exact quantiles never sort a whole group in one task. ``value_counts``
collapses repeated values and materialises them once; the ranking then cuts
each group into value ranges at approximate quantiles, counts the ranges,
and only ranks values inside the few ranges that hold the wanted positions.
Moments, histograms and box-plot tails are read from the same counts, so an
operator runs its input plan once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.plans import storage

# Value-range buckets per group for exact ranking: sized so a bucket holds about
# this many distinct values, within the bounds below. More buckets spread a
# large group over more tasks; each distinct value is compared with every cut.
VALUES_PER_BUCKET = 50_000
MIN_BUCKETS = 8
MAX_BUCKETS = 512


def unpivot_factors(df: DataFrame, factors: Sequence[str], keep: Sequence[str], name: str = "factor", level: str = "level") -> DataFrame:
    """Long form (keep..., factor, level) with integer levels; one row per input row and factor."""
    cast = df.select(*keep, *[F.col(f).cast("int").alias(f) for f in factors])
    return cast.unpivot(list(keep), list(factors), name, level)


def factor_profile(df: DataFrame, factors: Sequence[str], value: str, entity_of: dict[str, str] | None = None, entity: str = "patient_id") -> DataFrame:
    """Per factor and non-NULL level: distinct entities, rows and mean of ``value``.

    ``entity_of`` maps a factor to the column whose distinct values it counts;
    other factors count ``entity``.
    """
    entity_of = entity_of or {}
    ent_cols = sorted({entity, *entity_of.values()})
    long = unpivot_factors(df, factors, [value, *ent_cols]).filter(F.col("level").isNotNull())
    ent_expr = F.col(entity)
    for f, col in entity_of.items():
        ent_expr = F.when(F.col("factor") == f, F.col(col).cast("string")).otherwise(ent_expr.cast("string"))
    return long.groupBy("factor", "level").agg(
        F.count_distinct(ent_expr).alias("n_entities"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col(value).cast("double")).alias("mean_value"),
    )


def factor_cube(df: DataFrame, factors: Sequence[str], entity: str, value: str) -> DataFrame:
    """Rows, entities and cost for every combination of factor levels and for all subtotals, marked ``all``.

    Rows are first reduced to one per entity and combination, so the subtotals repeat that smaller table.
    """
    levels = [F.coalesce(F.col(f).cast("string"), F.lit("unknown")).alias(f) for f in factors]
    members = df.groupBy(*levels, entity).agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("priced"), F.sum(value).alias("total"))
    total = F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(20,2)")
    cube = members.cube(*factors).agg(
        F.sum("n").alias("n_admissions"),
        F.count_distinct(entity).alias("n_patients"),
        total.alias("total_bill"),
        F.try_divide(F.sum("total").cast("double"), F.sum("priced")).alias("mean_tot_bill"),
    )
    return cube.select(*[F.coalesce(F.col(f), F.lit("all")).alias(f) for f in factors], "n_admissions", "n_patients", "total_bill", "mean_tot_bill")


def level_frequency(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Rows and percent of rows per non-NULL level of each factor."""
    counts = unpivot_factors(df, factors, []).filter(F.col("level").isNotNull()).groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("factor")
    return counts.select("factor", "level", "n_rows", (F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(w)).alias("pct"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows and rows repeating an earlier row over all columns (NULLs equal)."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(F.sum("count").alias("row_count"), (F.sum("count") - F.count(F.lit(1))).alias("duplicate_rows")).select(
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def column_info(df: DataFrame, type_names: dict[str, str] | None = None) -> DataFrame:
    """Position, name, type name and non-NULL count of every column, in one aggregate."""
    type_names = type_names or {}
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, c, type_names.get(c, t)) for i, (c, t) in enumerate(df.dtypes)],
        "position int, column_name string, data_type string",
    )
    long = counts.unpivot(["__rows"], df.columns, "column_name", "non_null")
    return meta.join(long, "column_name").select(
        "position", "column_name", "data_type", F.col("non_null").cast("long"), F.col("__rows").cast("long").alias("row_count")
    )


# ------------------------------------------------------------ order statistics


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values of each group with their multiplicity ``__c``, materialised once.

    Every later pass of an order statistic or a moment reads these rows, so the
    input plan runs once, and repeated values (flags, codes, rounded amounts)
    collapse to one row before any ranking.
    """
    vc = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    return storage.reuse(vc)


def one_per_group(stats: DataFrame) -> DataFrame:
    """Send per-group statistics to the rows instead of shuffling the rows by group.

    Groups are variables and levels of coded factors, so their number is fixed by the marts' columns
    and codes and does not grow with the rows. A group that holds most rows stays spread over all tasks.
    """
    return F.broadcast(stats)


def counted_moments(vc: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, mean, min, max and centred sum of squares ``m2`` per group, from value counts.

    The mean is taken first and the squares are centred on it (two passes over
    the counts), which keeps the variance accurate for large, offset values.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    first = vc.groupBy(*keys).agg(
        F.sum("__c").alias("n"), (F.sum(F.col("__c") * v) / F.sum("__c")).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    second = (
        vc.join(one_per_group(first.select(*keys, F.col("mean").alias("__mean"))), keys)
        .groupBy(*keys)
        .agg(F.sum(F.col("__c") * (v - F.col("__mean")) * (v - F.col("__mean"))).alias("m2"))
    )
    return first.join(second, keys)


def bucket_count(vc: DataFrame, keys: Sequence[str]) -> int:
    """Buckets for the largest group of value counts: about VALUES_PER_BUCKET distinct values each."""
    largest = vc.groupBy(*keys).agg(F.count(F.lit(1)).alias("__d")).agg(F.max("__d")).first()[0] or 0
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(largest / VALUES_PER_BUCKET))))


def _bucketed(vc: DataFrame, keys: Sequence[str], value: str, buckets: int | None) -> DataFrame:
    """Assign each distinct value a value-range bucket cut at approximate quantiles of its group."""
    buckets = buckets or bucket_count(vc, keys)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = vc.groupBy(*keys).agg(F.percentile_approx(F.col(value), probs, 10 * buckets).alias("__cuts"))
    # Every step-th cut is compared first, and then only the cuts that follow the last one below the value.
    step = math.isqrt(buckets)
    cuts = cuts.withColumn("__steps", F.array(*[F.col("__cuts")[i] for i in range(0, len(probs), step)]))
    joined = vc.join(one_per_group(cuts), list(keys), "inner")

    def below(array: Column) -> Column:
        return F.size(F.filter(array, lambda c: c < F.col(value)))

    stepped = joined.withColumn("__start", (below(F.col("__steps")) - 1) * step)
    near = F.slice("__cuts", F.col("__start") + 1, F.lit(step))
    return stepped.select(*keys, value, "__c", F.when(F.col("__start") < 0, F.lit(0)).otherwise(F.col("__start") + below(near)).alias("__b"))


def rank_ranges(df: DataFrame, keys: Sequence[str], value: str, buckets: int | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Distinct values of each group with the 0-based rank range they occupy in sorted order.

    Output: keys..., value, first_rank, last_rank, n (the group's non-NULL count).
    With ``wanted`` (keys..., __rank), only ranges containing a wanted rank are ranked.
    """
    return ranges_of_counts(value_counts(df, keys, value), keys, value, buckets, wanted)


def ranges_of_counts(vc: DataFrame, keys: Sequence[str], value: str, buckets: int | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """``rank_ranges`` over value counts from ``value_counts``."""
    keys = list(keys)
    if not keys:
        raise ValueError("rank_ranges needs at least one group key")
    vc = _bucketed(vc, keys, value, buckets)
    per_bucket = vc.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    w = Window.partitionBy(*keys).orderBy("__b")
    wall = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "__b",
        "__bc",
        (F.sum("__bc").over(w) - F.col("__bc")).alias("__off"),
        F.sum("__bc").over(wall).alias("n"),
    )
    if wanted is not None:
        need = offsets.join(wanted, keys, "inner")
        need = need.filter((F.col("__rank") >= F.col("__off")) & (F.col("__rank") < F.col("__off") + F.col("__bc")))
        offsets = need.select(*keys, "__b", "__off", "n").distinct()
    inside = vc.join(offsets, [*keys, "__b"], "inner")
    wb = Window.partitionBy(*keys, "__b").orderBy(value)
    cum = F.sum("__c").over(wb.rowsBetween(Window.unboundedPreceding, 0))
    return inside.select(
        *keys,
        value,
        (F.col("__off") + cum - F.col("__c")).alias("first_rank"),
        (F.col("__off") + cum - 1).alias("last_rank"),
        "n",
    )


def group_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Non-NULL count of ``value`` per group."""
    base = df.filter(F.col(value).isNotNull())
    return base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) if keys else base.agg(F.count(F.lit(1)).alias("n"))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], buckets: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position (n-1)p.

    Output: keys..., p, n, q. Only groups with at least one value appear.
    """
    keys = list(keys)
    if not keys:
        one = quantiles(df.withColumn("__all", F.lit(0)), ["__all"], value, probs, buckets)
        return one.drop("__all")
    return quantiles_of_counts(value_counts(df, keys, value), keys, value, probs, buckets)


def quantiles_of_counts(vc: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], buckets: int | None = None) -> DataFrame:
    """``quantiles`` over value counts from ``value_counts``."""
    keys = list(keys)
    counts = vc.groupBy(*keys).agg(F.sum("__c").alias("n"))
    plist = F.array(*[F.lit(float(p)) for p in probs])
    targets = counts.select(*keys, "n", F.explode(plist).alias("p")).select(
        *keys, "p", "n", ((F.col("n") - 1) * F.col("p")).alias("__pos")
    )
    targets = targets.select(*keys, "p", "n", "__pos", F.floor("__pos").cast("long").alias("__lo"), F.ceil("__pos").cast("long").alias("__hi"))
    wanted = targets.select(*keys, F.col("__lo").alias("__rank")).union(targets.select(*keys, F.col("__hi").alias("__rank"))).distinct()
    ranges = ranges_of_counts(vc, keys, value, buckets, wanted).drop("n")

    def at(rank_col: str, alias: str) -> DataFrame:
        r = ranges.alias("r")
        t = targets.alias("t")
        cond = [F.col(f"t.{k}") == F.col(f"r.{k}") for k in keys]
        cond += [F.col(f"t.{rank_col}") >= F.col("r.first_rank"), F.col(f"t.{rank_col}") <= F.col("r.last_rank")]
        return t.join(r, cond, "inner").select(*[F.col(f"t.{k}") for k in keys], F.col("t.p"), F.col(f"r.{value}").cast("double").alias(alias))

    lo = at("__lo", "__vlo")
    hi = at("__hi", "__vhi")
    out = targets.join(lo, [*keys, "p"]).join(hi, [*keys, "p"])
    q = F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))
    return out.select(*keys, "p", "n", q.alias("q"))


def quantile_columns_of_counts(vc: DataFrame, keys: Sequence[str], value: str, names: dict[float, str], buckets: int | None = None) -> DataFrame:
    """Exact quantiles from value counts, one column per probability."""
    return _pivot_quantiles(quantiles_of_counts(vc, keys, value, list(names), buckets), keys, names)


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str, names: dict[float, str], buckets: int | None = None) -> DataFrame:
    """Exact quantiles laid out one column per probability (``names`` maps p to a column name)."""
    return _pivot_quantiles(quantiles(df, keys, value, list(names), buckets), keys, names)


def _pivot_quantiles(q: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(nm) for p, nm in names.items()]
    return q.groupBy(*keys, "n").agg(*aggs)


# -------------------------------------------------------------- descriptions


def describe(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column (non-NULL values)."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "v")
    vc = value_counts(long, ["column_name"], "v")
    moments = counted_moments(vc, ["column_name"], "v")
    qs = quantile_columns_of_counts(vc, ["column_name"], "v", {0.25: "q1", 0.5: "median", 0.75: "q3"}, buckets)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(qs.drop("n"), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "mean",
            F.when(F.col("n") >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("sd"),
            "min",
            "q1",
            "median",
            "q3",
            "max",
        )
    )


def histogram(df: DataFrame, variables: Sequence[str], max_bins: int = 50, buckets: int | None = None) -> DataFrame:
    """Freedman-Diaconis histograms, one per variable column, empty bins included.

    Width 2 IQR N^(-1/3); bins = min(max_bins, ceil(range / width)), or
    floor(sqrt(N)) when the IQR is 0, at least 1. Bins are closed below and
    open above, the last closed at both ends.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in variables]).unpivot([], list(variables), "variable", "v")
    vc = value_counts(long, ["variable"], "v")
    stats = vc.groupBy("variable").agg(F.sum("__c").alias("__total"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    qs = quantile_columns_of_counts(vc, ["variable"], "v", {0.25: "q1", 0.75: "q3"}, buckets)
    iqr = F.col("q3") - F.col("q1")
    width = F.lit(2.0) * iqr * F.pow(F.col("__total").cast("double"), F.lit(-1.0 / 3.0))
    fd_bins = F.least(F.lit(max_bins).cast("double"), F.ceil(F.try_divide(F.col("vmax") - F.col("vmin"), width)).cast("double"))
    bins = F.greatest(
        F.lit(1), F.when(iqr == 0, F.floor(F.sqrt(F.col("__total").cast("double")))).otherwise(F.coalesce(fd_bins, F.lit(1.0))).cast("int")
    )
    spec = stats.join(qs.drop("n"), "variable").select("variable", "__total", "vmin", "vmax", bins.alias("bins"))
    span = F.col("vmax") - F.col("vmin")
    idx = F.when(span == 0, F.col("bins")).otherwise(
        F.least(F.floor((F.col("v") - F.col("vmin")) / span * F.col("bins")).cast("int") + 1, F.col("bins"))
    )
    # One spec row per variable column: a bound known when the plan is built.
    counts = vc.join(F.broadcast(spec.select("variable", "vmin", "vmax", "bins")), "variable").groupBy("variable", idx.alias("bin")).agg(
        F.sum("__c").alias("cnt")
    )
    grid = spec.select("variable", "__total", "vmin", "vmax", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    lower = F.col("vmin") + (F.col("bin") - 1) * span / F.col("bins")
    upper = F.when(F.col("bin") == F.col("bins"), F.col("vmax")).otherwise(F.col("vmin") + F.col("bin") * span / F.col("bins"))
    out = grid.join(counts, ["variable", "bin"], "left").select(
        "variable", "bin", lower.alias("lower"), upper.alias("upper"), F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("n"), "__total"
    )
    density = F.when(F.col("upper") > F.col("lower"), F.col("n") / (F.col("__total") * (F.col("upper") - F.col("lower"))))
    return out.select("variable", "bin", "lower", "upper", "n", density.alias("density"))


def kernel_density(df: DataFrame, variables: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density on a 100-point grid, bandwidth sd * N^(-1/5), grid 3h past each end.

    Values are first collapsed to (value, count); each grid point sums the
    kernel over the distinct values, a pre-aggregated product of two small-side
    tables per variable (grid points times distinct values).
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in variables]).unpivot([], list(variables), "variable", "v")
    vc = value_counts(long, ["variable"], "v")
    stats = counted_moments(vc, ["variable"], "v").select(
        "variable", F.col("n").alias("__total"), F.sqrt(F.col("m2") / (F.col("n") - 1)).alias("sd"), F.col("min").alias("vmin"), F.col("max").alias("vmax")
    )
    stats = stats.filter((F.col("__total") >= 2) & (F.col("sd") > 0))
    h = F.col("sd") * F.pow(F.col("__total").cast("double"), F.lit(-0.2))
    spec = stats.select("variable", "__total", h.alias("h"), "vmin", "vmax")
    lo = F.col("vmin") - 3 * F.col("h")
    hi = F.col("vmax") + 3 * F.col("h")
    grid = spec.select(
        "variable", "__total", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), lo.alias("lo"), hi.alias("hi")
    ).select("variable", "__total", "h", "point", (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"))
    # The grid is bounded (points per variable), so it is broadcast to the value counts.
    pairs = vc.withColumnRenamed("__c", "c").join(F.broadcast(grid), "variable")
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = pairs.groupBy("variable", "point", "x", "__total", "h").agg(F.sum(kern).alias("k"))
    return dens.select("variable", "point", "x", (F.col("k") / (F.col("__total") * F.col("h"))).alias("density"), F.col("h").alias("bandwidth"))


def whole_number_density(df: DataFrame, value: str) -> DataFrame:
    """Rows, share of rows and Gaussian kernel density at each whole number from the smallest to the largest value.

    For values such as ages, whose range does not grow with the rows. The bandwidth is sd * N^(-1/5); the density is
    NULL for a single row or equal values. Output: value, n, share_pct, density.
    """
    vc = value_counts(df.select(F.lit(value).alias("variable"), F.col(value).cast("int").alias("v")), ["variable"], "v")
    moments = counted_moments(vc, ["variable"], "v")
    sd = F.when(F.col("n") >= 2, F.sqrt(F.try_divide(F.col("m2"), F.col("n") - 1)))
    h = F.when(sd > 0, sd * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    points = moments.select(
        "variable", F.col("n").alias("total"), h.alias("h"), F.explode(F.sequence(F.col("min").cast("int"), F.col("max").cast("int"))).alias("x")
    )
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("__c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return (
        points.join(F.broadcast(vc), "variable")  # one row per whole number
        .groupBy("x", "total", "h")
        .agg(F.sum(F.when(F.col("x") == F.col("v"), F.col("__c")).otherwise(0)).alias("n"), F.sum(kernel).alias("k"))
        .select(
            F.col("x").alias(value), "n", (100.0 * F.col("n") / F.col("total")).alias("share_pct"), (F.col("k") / (F.col("total") * F.col("h"))).alias("density")
        )
    )


def box_summary(df: DataFrame, keys: Sequence[str], value: str, approx: bool = False, accuracy: int = 10000, buckets: int | None = None) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier count per group.

    ``approx`` uses ``percentile_approx`` quartiles (actual values of the
    group); whiskers and outliers are then exact for those quartiles.
    """
    keys = list(keys)
    base = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    if approx:
        qs = base.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("__q")
        ).select(*keys, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
        rows = base.withColumn("__c", F.lit(1))
    else:
        rows = value_counts(base, keys, "v")
        qs = quantile_columns_of_counts(rows, keys, "v", {0.25: "q1", 0.5: "median", 0.75: "q3"}, buckets)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    joined = rows.join(one_per_group(fences.select(*keys, "lf", "uf")), keys)
    tails = joined.groupBy(*keys).agg(
        F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("lf")) | (F.col("v") > F.col("uf")), F.col("__c")).otherwise(0)).cast("long").alias("n_outliers"),
    )
    return fences.join(tails, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def group_points(df: DataFrame, factors: Sequence[str], key: str, value: str, cap: int = 500) -> DataFrame:
    """Per factor and level, the ``cap`` rows with the smallest MD5 of ``key`` (decimal text).

    The rank filter is planned as a per-partition top-k before the shuffle,
    so a large level never travels whole to one task.
    """
    long = unpivot_factors(df.filter(F.col(value).isNotNull()), factors, [key, value]).filter(F.col("level").isNotNull())
    rk = F.md5(F.col(key).cast("string"))
    w = Window.partitionBy("factor", "level").orderBy(rk, F.col(key))
    return long.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= cap).select(
        "factor", "level", key, F.col(value).cast("double").alias(value)
    )
