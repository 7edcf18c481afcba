"""Models that predict: odds of readmission and a backtest of the log-cost model over the years.

Both reduce the rows on Spark to a table that does not grow with them (distinct combinations of
binary predictors, or one small matrix per year) and solve that on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.functions import distributions as D
from carecost.operators.models import PREDICTORS, solve_normal_equations

Z_95 = 1.959964


def fit_logistic(x: np.ndarray, n: np.ndarray, hits: np.ndarray, steps: int = 25) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients and their standard errors from grouped rows, by Newton's method.

    ``x`` holds one combination of predictors per row, ``n`` its rows and ``hits`` those with the outcome.
    None when the likelihood has no single finite maximum: on such data every step moves some coefficient
    by about 1 or the information matrix is singular, while on other data a few steps are enough.
    """
    if not len(x) or np.linalg.matrix_rank(x) < x.shape[1]:
        return None

    def log_likelihood(b: np.ndarray) -> float:
        eta = x @ b
        return float(hits @ eta - n @ np.logaddexp(0.0, eta))

    b = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-(x @ b)))
        information = x.T @ (x * (n * p * (1 - p))[:, None])
        if np.linalg.matrix_rank(information) < len(b):
            return None
        step = np.linalg.solve(information, x.T @ (hits - n * p))
        if np.max(np.abs(step)) < 1e-9:
            return b, np.sqrt(np.diag(np.linalg.inv(information)))
        now = log_likelihood(b)
        while log_likelihood(b + step) < now - 1e-9 * abs(now):
            step = step / 2
        b = b + step
    return None


def _fit_rows(rows: DataFrame, outcome: str, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
    """Rows and outcomes per distinct combination of binary predictors, and the logistic fit to them."""
    cells = rows.groupBy(*features).agg(F.count(F.lit(1)).alias("__n"), F.sum(outcome).alias("__hits")).collect()
    x = np.array([[1.0, *[float(c[f]) for f in features]] for c in cells])
    n = np.array([float(c["__n"]) for c in cells])
    hits = np.array([float(c["__hits"]) for c in cells])
    return n, hits, fit_logistic(x, n, hits)


def estimated_risk(known: DataFrame, scored: DataFrame, outcome: str, features: Sequence[str] = PREDICTORS) -> DataFrame:
    """Rows of ``scored`` with the chance of the outcome (``risk``) by a fit to ``known``; NULL where no fit exists."""
    _, _, fit = _fit_rows(known, outcome, features)
    if fit is None:
        return scored.withColumn("risk", F.lit(None).cast("double"))
    terms = [F.lit(float(fit[0][0])), *[F.lit(float(b)) * F.col(f) for b, f in zip(fit[0][1:], features, strict=True)]]
    return scored.withColumn("risk", F.lit(1.0) / (F.lit(1.0) + F.exp(-sum(terms[1:], terms[0]))))


def odds_ratios(spark: SparkSession, rows: DataFrame, outcome: str, features: Sequence[str] = PREDICTORS) -> DataFrame:
    """Odds ratio, 95% interval and p-value of each binary predictor of a 0/1 outcome."""
    n, hits, fit = _fit_rows(rows, outcome, features)
    out = []
    for i, feature in enumerate(features, start=1):
        values = [None] * 4
        if fit is not None:
            b, s = float(fit[0][i]), float(fit[1][i])
            values = [math.exp(b), math.exp(b - Z_95 * s), math.exp(b + Z_95 * s), 2 * D.norm_sf(abs(b / s))]
        out.append((feature, int(n.sum()), int(hits.sum()), *values))
    schema = "feature string, n bigint, n_returned bigint, odds_ratio double, ci_lower double, ci_upper double, p_value double"
    return spark.createDataFrame(out, schema)


def backtest(spark: SparkSession, design: DataFrame, features: Sequence[str] = PREDICTORS, target: str = "log_bill") -> DataFrame:
    """Error of least squares on each year's rows when fitted to all earlier years.

    ``design`` carries ``yr``, const, the features and the target. Years with fewer earlier rows than one more
    than the coefficients are left out. One matrix of cross-products per year reaches the driver.
    """
    terms = ["const", *features]
    columns = [*terms, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = [F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"g_{i}_{j}") for i, j in pairs]
    years = sorted(design.groupBy("yr").agg(F.count(F.lit(1)).alias("n"), *sums).collect(), key=lambda r: r["yr"])
    earlier, total, fits = 0, np.zeros((len(columns), len(columns))), []
    for row in years:
        if earlier > len(terms):
            coef = solve_normal_equations(total[:-1, :-1], total[:-1, -1])
            fits.append((row["yr"], earlier, float(total[0, -1] / earlier), None if coef is None else [float(b) for b in coef]))
        earlier += row["n"]
        for i, j in pairs:
            total[i, j] += row[f"g_{i}_{j}"]
            total[j, i] = total[i, j]
    fitted = spark.createDataFrame(fits, "yr int, n_train bigint, train_mean double, coef array<double>")
    miss = F.col(target) - sum((F.col("coef")[i] * F.col(t) for i, t in enumerate(terms)), F.lit(0.0))
    spread = F.col(target) - F.col("train_mean")
    return (
        design.join(F.broadcast(fitted), "yr")  # one row per year
        .withColumns({"miss": miss, "spread": spread})
        .groupBy("yr", "n_train")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg("miss").alias("bias"),
            F.sqrt(F.avg(F.col("miss") * F.col("miss"))).alias("rmse"),
            (F.lit(1.0) - F.try_divide(F.sum(F.col("miss") * F.col("miss")), F.sum(F.col("spread") * F.col("spread")))).alias("r2"),
        )
    )
