"""Explanatory models: design matrix, collinearity, least squares, regression trees.

Least squares runs as one distributed aggregate of cross-products (the Gram
matrix X'X and X'y, a few hundred sums whatever the row count); only that
small matrix reaches the driver, where a 15 x 15 system is solved. A second
pass computes residual sums exactly. Trees use MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.functions import distributions as D
from carecost.functions.columns import log_cost

# The 14 chosen predictors, in model order; chinese and sg are the omitted baselines.
PREDICTORS = [
    "medical_history_1",
    "medical_history_6",
    "bmi_high",
    "age_grp",
    "foreigner",
    "pr",
    "malay",
    "indian",
    "other",
    "symptom_5",
    "symptom_4",
    "symptom_3",
    "symptom_2",
    "symptom_1",
]


def design_matrix(mart: DataFrame, features: Sequence[str] = PREDICTORS, cost: str = "tot_bill", key: str = "id_", keep: Sequence = ()) -> DataFrame:
    """Rows with positive cost and complete predictors: key, const, predictors as double, log cost, columns to ``keep``."""
    complete = F.col(cost) > 0
    for f in features:
        complete = complete & F.col(f).isNotNull()
    return mart.filter(complete).select(
        key, F.lit(1.0).alias("const"), *[F.col(f).cast("double").alias(f) for f in features], log_cost(F.col(cost)).alias("log_bill"), *keep
    )


@dataclass
class LeastSquaresFit:
    """Result of an ordinary least-squares fit."""

    terms: list[str]
    n: int
    coef: np.ndarray | None
    xtx: np.ndarray
    sse: float | None
    sst: float | None

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def defined(self) -> bool:
        return self.coef is not None and self.n > self.p and self.sse is not None


def gram(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray]:
    """Row count and the matrix of sums of products of ``columns`` (one aggregate)."""
    k = len(columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"g_{i}_{j}"))
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else float(v)
    return int(row["n"]), g


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray | None:
    if xtx.size == 0 or np.linalg.matrix_rank(xtx) < xtx.shape[0]:
        return None
    return np.linalg.solve(xtx, xty)


def fit_least_squares(design: DataFrame, features: Sequence[str] = PREDICTORS, target: str = "log_bill") -> LeastSquaresFit:
    """OLS of ``target`` on const and ``features`` from the Gram matrix; exact residual sums in a second pass."""
    terms = ["const", *features]
    n, g = gram(design, [*terms, target])
    p = len(terms)
    xtx, xty = g[:p, :p], g[:p, p]
    coef = solve_normal_equations(xtx, xty) if n > 0 else None
    sse = sst = None
    if coef is not None:
        fitted = sum((F.lit(float(b)) * F.col(t) for b, t in zip(coef, terms)), F.lit(0.0))
        resid = F.col(target) - fitted
        row = design.agg(F.sum(resid * resid).alias("sse"), (F.var_pop(target) * F.count(F.lit(1))).alias("sst")).first()
        sse, sst = row["sse"], row["sst"]
    return LeastSquaresFit(terms=terms, n=n, coef=coef, xtx=xtx, sse=sse, sst=sst)


def coefficient_table(spark: SparkSession, fit: LeastSquaresFit) -> DataFrame:
    """term, coef, std_err, t, p_value, ci_lower, ci_upper (all NULL when the fit is undefined)."""
    rows = []
    if fit.defined:
        df_resid = fit.n - fit.p
        sigma2 = fit.sse / df_resid
        inv = np.linalg.inv(fit.xtx)
        tq = D.t_ppf(0.975, df_resid)
        for i, term in enumerate(fit.terms):
            b = float(fit.coef[i])
            se = math.sqrt(max(0.0, sigma2 * inv[i, i]))
            t = b / se if se > 0 else None
            p = D.t_sf2(t, df_resid) if t is not None else None
            rows.append((term, b, se, t, p, b - tq * se, b + tq * se))
    else:
        rows = [(term, None, None, None, None, None, None) for term in fit.terms]
    schema = "term string, coef double, std_err double, t double, p_value double, ci_lower double, ci_upper double"
    return spark.createDataFrame(rows, schema)


def fit_summary(spark: SparkSession, fit: LeastSquaresFit) -> DataFrame:
    """n, degrees of freedom, R2, adjusted R2, F and its p, log-likelihood, AIC, BIC."""
    k = fit.p - 1
    n = fit.n
    df_resid = n - fit.p
    vals = [None] * 7
    if fit.defined and fit.sst and fit.sst > 0:
        r2 = 1 - fit.sse / fit.sst
        adj = 1 - (1 - r2) * (n - 1) / df_resid
        f = (r2 / k) / ((1 - r2) / df_resid) if r2 < 1 else math.inf
        fp = D.f_sf(f, k, df_resid) if math.isfinite(f) else 0.0
        ll = -n / 2 * (math.log(2 * math.pi) + math.log(fit.sse / n) + 1) if fit.sse > 0 else None
        aic = -2 * ll + 2 * fit.p if ll is not None else None
        bic = -2 * ll + fit.p * math.log(n) if ll is not None else None
        vals = [r2, adj, f, fp, ll, aic, bic]
    schema = (
        "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, f_stat double, f_pvalue double, "
        "log_likelihood double, aic double, bic double"
    )
    return spark.createDataFrame([(n, k, df_resid, *vals)], schema)


def residuals(design: DataFrame, fit: LeastSquaresFit, key: str = "id_", target: str = "log_bill") -> DataFrame:
    """Per design row: target, fitted value, residual and expected cost exp(fitted); no rows when undefined."""
    if not fit.defined:
        return design.filter(F.lit(False)).select(
            key, F.col(target), F.lit(0.0).alias("fitted"), F.lit(0.0).alias("residual"), F.lit(0.0).alias("expected_cost")
        )
    fitted = sum((F.lit(float(b)) * F.col(t) for b, t in zip(fit.coef, fit.terms)), F.lit(0.0))
    return design.select(key, target, fitted.alias("fitted")).select(
        key, target, "fitted", (F.col(target) - F.col("fitted")).alias("residual"), F.exp("fitted").alias("expected_cost")
    )


def ordered_square_diff_sum(df: DataFrame, order_col: str, value: str, buckets: int = 256) -> float:
    """Sum of (v_t - v_(t-1))^2 over consecutive rows in ``order_col`` order, without a global sort.

    Rows are cut into ``order_col`` ranges at approximate quantiles (at most
    ``buckets`` cut points reach the driver); each range is ordered on its
    own, and the pairs that straddle two ranges come from a table of range
    ends, one row per range.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 10 * buckets).alias("c")).first()["c"] or []
    cut_arr = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    b = df.select(order_col, value, F.size(F.filter(cut_arr, lambda c: c < F.col(order_col))).alias("__b"))
    w = Window.partitionBy("__b").orderBy(order_col)
    inner = b.select(F.pow(F.col(value) - F.lag(value).over(w), 2).alias("d")).agg(F.sum("d")).first()[0] or 0.0
    ends = b.groupBy("__b").agg(F.min_by(value, order_col).alias("first_v"), F.max_by(value, order_col).alias("last_v"))
    we = Window.partitionBy(F.lit(0)).orderBy("__b")
    cross = ends.select(F.pow(F.col("first_v") - F.lag("last_v").over(we), 2).alias("d")).agg(F.sum("d")).first()[0] or 0.0
    return float(inner) + float(cross)


def _skew_z(b2: float, n: int) -> float:
    y = b2 * math.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = 1.0 if y == 0 else y
    return delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))


def _kurt_z(b2: float, n: int) -> float:
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / (sb1 * sb1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    if denom == 0:
        return math.nan
    term2 = math.copysign(abs((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0), denom)
    return (term1 - term2) / math.sqrt(2 / (9.0 * a))


def diagnostics(spark: SparkSession, design: DataFrame, fit: LeastSquaresFit, key: str = "id_") -> DataFrame:
    """Residual skew, kurtosis, omnibus, Jarque-Bera, Durbin-Watson (``key`` order) and condition number."""
    schema = (
        "n bigint, skew double, kurtosis double, omnibus double, omnibus_pvalue double, jarque_bera double, "
        "jb_pvalue double, durbin_watson double, condition_number double"
    )
    eig = np.linalg.eigvalsh(fit.xtx) if fit.xtx.size else np.array([])
    cond = math.sqrt(eig.max() / eig.min()) if eig.size and eig.min() > 0 else None
    if not fit.defined or fit.n < 8:
        return spark.createDataFrame([(fit.n, None, None, None, None, None, None, None, cond)], schema)
    res = residuals(design, fit, key)
    mom = res.agg(F.skewness("residual").alias("s"), F.kurtosis("residual").alias("k"), F.sum(F.col("residual") ** 2).alias("ss")).first()
    ssd = ordered_square_diff_sum(res, key, "residual")
    n = fit.n
    skew = mom["s"]
    kurt = None if mom["k"] is None else mom["k"] + 3.0
    jb = n / 6.0 * (skew**2 + (kurt - 3) ** 2 / 4.0) if skew is not None and kurt is not None else None
    omni = _skew_z(skew, n) ** 2 + _kurt_z(kurt, n) ** 2 if skew is not None and kurt is not None else None
    dw = ssd / mom["ss"] if mom["ss"] else None
    row = (
        n,
        skew,
        kurt,
        omni,
        math.exp(-omni / 2) if omni is not None else None,
        jb,
        math.exp(-jb / 2) if jb is not None else None,
        dw,
        cond,
    )
    return spark.createDataFrame([row], schema)


def variance_inflation(spark: SparkSession, design: DataFrame, features: Sequence[str] = PREDICTORS) -> DataFrame:
    """Uncentred VIF (G_jj * inv(G)_jj with G = X'X, no constant), rounded half-to-even, and centred VIF."""
    n, g = gram(design, ["const", *features])
    k = len(features)
    x = g[1:, 1:]
    unc = [None] * k
    if n > 0 and np.linalg.matrix_rank(x) == k:
        inv = np.linalg.inv(x)
        unc = [float(x[j, j] * inv[j, j]) for j in range(k)]
    cen = [None] * k
    if n > 1:
        means = g[0, 1:] / n
        cov = x / n - np.outer(means, means)
        sd = np.sqrt(np.clip(np.diag(cov), 0, None))
        if np.all(sd > 0):
            corr = cov / np.outer(sd, sd)
            if np.linalg.matrix_rank(corr) == k:
                cen = [float(v) for v in np.diag(np.linalg.inv(corr))]
    rows = [
        (j + 1, f, unc[j], None if unc[j] is None else int(round(unc[j])), cen[j]) for j, f in enumerate(features)
    ]
    return spark.createDataFrame(rows, "position int, feature string, vif double, vif_rounded bigint, vif_centered double")


def percent_effects(coefs: DataFrame) -> DataFrame:
    """Each predictor's percent effect 100 * (exp(coef) - 1), rounded to 2 places half away from zero."""
    eff = F.lit(100.0) * F.expm1(F.col("coef"))
    return coefs.filter(F.col("term") != "const").select(
        F.col("term").alias("feature"),
        "coef",
        eff.alias("effect_pct"),
        F.round(eff.cast("decimal(38,18)"), 2).cast("decimal(10,2)").alias("effect_pct_rounded"),
        "p_value",
    )


# -------------------------------------------------------------------- trees


def _assembled(rows: DataFrame, features: Sequence[str], binary: bool) -> DataFrame:
    """Rows with the vector column ``features``; binary ones are declared as such, so that trees treat them as categories."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    if not binary:
        return assembled
    attributes = {"binary": [{"idx": i, "name": f} for i, f in enumerate(features)]}
    declared = F.col("features").alias("features", metadata={"ml_attr": {"attrs": attributes, "num_attrs": len(features)}})
    return assembled.withColumn("features", declared)


def fit_tree(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    max_depth: int,
    seed: int = 222,
    max_bins: int = 32,
    least_share: float = 0.0,
    binary: bool = False,
) -> DecisionTreeRegressionModel:
    """Squared-error regression tree (MLlib) that splits whenever the error falls.

    No leaf holds less than ``least_share`` of the rows, which bounds the number of leaves at any size. Set ``binary`` when
    all features are 0 or 1: other features are split where a sample of the rows suggests it, which can miss a rare flag.
    """
    assembled = _assembled(rows, features, binary)
    tree = DecisionTreeRegressor(
        featuresCol="features",
        labelCol=target,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=1,
        minWeightFractionPerNode=least_share,
        minInfoGain=0.0,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        leafCol="leaf",
    )
    return tree.fit(assembled)


def score_tree(model: DecisionTreeRegressionModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with their leaf index (int) and prediction."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    return model.transform(assembled).drop("features").withColumn("leaf", F.col("leaf").cast("int"))


def tree_importances(spark: SparkSession, model: DecisionTreeRegressionModel, features: Sequence[str], tree: str) -> DataFrame:
    """Normalised impurity-decrease importance per feature, ranked (ties by name)."""
    imp = model.featureImportances.toArray()
    df = spark.createDataFrame([(tree, f, float(imp[i])) for i, f in enumerate(features)], "tree string, feature string, importance double")
    w = Window.partitionBy("tree").orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def r2_of(scored: DataFrame, target: str, tree: str) -> DataFrame:
    """Training R-squared of a scored tree."""
    y = F.col(target).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(y - F.col("prediction"), 2)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    ).select(F.lit(tree).alias("tree"), "n", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def leaf_rules(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Leaf index and rule text of a saved tree, read from the saved node table.

    A binary feature is compared with the categories on its left side, others with a threshold.
    Node ids are numbered in pre-order and leaves are indexed in the same
    left-first order, so a leaf's index is its rank among leaves by node id.
    The path to each leaf is built by joining children to parents, one tree
    level per step.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("fi"), F.col("split.leftCategoriesOrThreshold").alias("thr"), "split.numCategories"
    )
    name = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("fi") + 1)
    listed = F.concat(F.lit("("), F.array_join(F.col("thr").cast("array<string>"), ", "), F.lit(")"))

    def side(child: str, compared: str, within: str) -> Column:
        continuous = F.concat(name, F.lit(f" {compared} "), F.col("thr")[0].cast("string"))
        cond = F.when(F.col("numCategories") < 0, continuous).otherwise(F.concat(name, F.lit(f" {within} "), listed))
        return F.struct(F.col(child).alias("child"), cond.alias("cond"))

    sides = F.array(side("leftChild", "<=", "IN"), side("rightChild", ">", "NOT IN"))
    edges = nodes.filter(F.col("leftChild") >= 0).select(F.col("id").alias("parent"), F.inline(sides))
    paths = nodes.filter(F.col("id") == 0).select(F.col("id").alias("node"), F.array().cast("array<string>").alias("conds"))
    frontier = paths
    depth = 0
    while True:
        nxt = frontier.join(edges, frontier["node"] == edges["parent"]).select(
            F.col("child").alias("node"), F.concat("conds", F.array("cond")).alias("conds")
        )
        depth += 1
        if depth > 64 or nxt.limit(1).count() == 0:
            break
        paths = paths.unionByName(nxt)
        frontier = nxt
    leaves = nodes.filter(F.col("leftChild") < 0).select(F.col("id").alias("node"))
    w = Window.partitionBy(F.lit(0)).orderBy("node")
    ruled = leaves.join(paths, "node").select(
        (F.row_number().over(w) - 1).cast("int").alias("leaf"),
        F.when(F.size("conds") == 0, F.lit("all rows")).otherwise(F.array_join("conds", " AND ")).alias("rule"),
    )
    return ruled


def save_model(model: DecisionTreeRegressionModel, location: str) -> str:
    """Save a fitted tree to a new version folder under ``location``; return its path."""
    import time
    import uuid

    path = f"{location.rstrip('/')}/version={int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    return path



def cell_code(features: Sequence[str]):
    """The predictors' 0/1 values as one string in predictor order."""
    return F.concat(*[F.col(f).cast("int").cast("string") for f in features])
