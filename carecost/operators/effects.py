"""Cost drivers under weaker assumptions: errors clustered by patient, and effects on quantiles of cost."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.functions import distributions as D
from carecost.operators import models
from carecost.plans.storage import reuse


def clustered_errors(spark: SparkSession, design: DataFrame, clusters: Sequence[Column], features: Sequence[str] = models.PREDICTORS, target: str = "log_bill") -> DataFrame:
    """Least-squares coefficients with standard errors that let the rows of one cluster depend on each other.

    Each cluster's scores are summed on Spark, where partial sums keep a large cluster from filling one task. Only
    matrices with one row per term reach the driver.
    """
    fit = models.fit_least_squares(design, features, target)
    plain = {r.term: (r.coef, r.std_err) for r in models.coefficient_table(spark, fit).collect()}
    coef = fit.coef if fit.defined else np.zeros(fit.p)
    residual = F.col(target) - sum((F.lit(float(b)) * F.col(t) for b, t in zip(coef, fit.terms, strict=True)), F.lit(0.0))
    keys = [c.alias(f"__cluster{i}") for i, c in enumerate(clusters)]
    scores = design.groupBy(*keys).agg(*[F.sum(F.col(t) * residual).alias(t) for t in fit.terms])
    count, middle = models.gram(scores, fit.terms)
    rows = []
    for i, term in enumerate(fit.terms):
        values = [None] * 5
        if fit.defined and count > 1:
            inverse = np.linalg.inv(fit.xtx)
            scale = count / (count - 1) * (fit.n - 1) / (fit.n - fit.p)
            error = math.sqrt(max(0.0, (inverse @ middle @ inverse)[i, i] * scale))
            t = float(coef[i]) / error if error else None
            reach = D.t_ppf(0.975, count - 1) * error
            values = [error, t, None if t is None else D.t_sf2(t, count - 1), float(coef[i]) - reach, float(coef[i]) + reach]
        rows.append((term, count, *plain[term], *values))
    schema = "term string, n_clusters bigint, coef double, std_err double, clustered_std_err double, t double, p_value double, ci_lower double, ci_upper double"
    return spark.createDataFrame(rows, schema)


#: Damping and length of the steps that are tried side by side in each pass.
STEPS = ((1e-6, 1.0), (1e-6, 0.25), (1e-3, 1.0), (1e-3, 0.25), (1e-2, 1.0), (0.1, 1.0), (1.0, 1.0), (10.0, 1.0))
#: Rows with equal predictors and a target this close together are merged; their mean stands for them.
MERGED = 0.002


@dataclass
class QuantileFit:
    """Coefficients of one quantile, improved pass by pass.

    The loss has a kink at 0, which is rounded off within ``width``. Newton steps minimise the rounded loss, and the width
    shrinks each time they gain nothing more.
    """

    q: float
    coef: np.ndarray
    width: float
    least_width: float = 0.002
    done: bool = False
    slope: np.ndarray | None = None
    bend: np.ndarray | None = None
    loss: float = field(default=math.inf)

    def candidates(self, scale: np.ndarray) -> list[np.ndarray]:
        """Where to look next: first at the present place, then along damped Newton steps."""
        if self.slope is None:
            return [self.coef]
        return [self.coef + length * np.linalg.solve(self.bend + damping * scale, self.slope) for damping, length in STEPS]

    def take(self, places: list[np.ndarray], found: list[tuple[float, np.ndarray, np.ndarray]]) -> None:
        """Move to the best of the places, or narrow the rounding if that gains next to nothing."""
        best = min(range(len(places)), key=lambda i: found[i][0])
        gain = self.loss - found[best][0]
        if gain > 0:
            self.coef, (self.loss, self.slope, self.bend) = places[best], found[best]
        if gain < 3e-6 * abs(self.loss):
            self.done = self.width <= self.least_width
            self.width, self.slope, self.loss = max(self.width / 4, self.least_width), None, math.inf


def _loss_sums(terms: Sequence[str], places: np.ndarray, q: np.ndarray, width: np.ndarray):
    """Per task and place: rounded loss, its slope and its curvature, summed over the rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(places), 1 + len(terms) + len(terms) ** 2))
        for batch in batches:
            x = np.column_stack([batch.column(t).to_numpy() for t in terms])
            n = batch.column("n").to_numpy()[:, None].astype(float)
            miss = batch.column("target").to_numpy()[:, None] - x @ places.T
            near = np.abs(miss) < width
            rounded = np.where(near, miss**2 / (4 * width) + width / 4, np.abs(miss) / 2) + (q - 0.5) * miss
            pull = np.clip(miss / (2 * width), -0.5, 0.5) + q - 0.5
            total[:, 0] += (n * rounded).sum(axis=0)
            total[:, 1 : 1 + len(terms)] += (n * pull).T @ x
            for i in range(len(places)):
                close = x[near[:, i]]
                total[i, 1 + len(terms) :] += ((close * n[near[:, i]]).T @ close).ravel() / (2 * width[i])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return sums


def quantile_coefficients(design: DataFrame, terms: Sequence[str], quantiles: Sequence[float], target: str = "log_bill") -> dict[float, np.ndarray]:
    """Coefficients whose quantile loss is the least but for a few parts in 100,000, for each of the quantiles.

    Every pass over the rows tries several steps for all quantiles at once and brings back their sums only. The rows are
    merged first, so that with few distinct predictors the passes do not grow with the data.
    """
    merged = design.groupBy(*terms, F.floor(F.col(target) / MERGED).alias("__range")).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("target"))
    merged = reuse(merged.select(*terms, "n", "target"))
    row = merged.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("target")).alias("total"), F.stddev("target").alias("spread")).first()
    squares = merged.agg(*[F.sum(F.col("n") * F.col(t) * F.col(t)).alias(t) for t in terms]).first()
    scale = np.diag([squares[t] / row.n + 1e-12 for t in terms])
    start = np.array([row.total / row.n if t == "const" else 0.0 for t in terms])
    fits = [QuantileFit(q, start, max(row.spread or 0.0, 0.002)) for q in quantiles]
    while waiting := [f for f in fits if not f.done]:
        tried = [f.candidates(scale) for f in waiting]
        owners = [f for f, places in zip(waiting, tried, strict=True) for _ in places]
        work = _loss_sums(terms, np.array([p for places in tried for p in places]), np.array([f.q for f in owners]), np.array([f.width for f in owners]))
        sums = merged.mapInArrow(work, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        total = np.array([r.value for r in sorted(sums)]).reshape(len(owners), -1) / row.n
        found = [(float(r[0]), r[1 : 1 + len(terms)], r[1 + len(terms) :].reshape(len(terms), -1)) for r in total]
        for fit, places in zip(waiting, tried, strict=True):
            fit.take(places, found[: len(places)])
            found = found[len(places) :]
    return {f.q: f.coef for f in fits}


def quantile_effects(spark: SparkSession, design: DataFrame, quantiles: Sequence[float] = (0.5, 0.9), features: Sequence[str] = models.PREDICTORS, target: str = "log_bill") -> DataFrame:
    """Effect of each feature on quantiles of the target, with the mean loss over all rows; no rows without data."""
    terms = ["const", *features]
    schema = "q double, term string, n bigint, loss double, coef double, effect_pct double"
    design = reuse(design.select(*terms, target))
    if design.isEmpty():
        return spark.createDataFrame([], schema)
    coefs, losses = quantile_coefficients(design, terms, quantiles, target), []
    for i, (q, coef) in enumerate(coefs.items()):
        miss = F.col(target) - sum((F.lit(float(b)) * F.col(t) for b, t in zip(coef, terms, strict=True)), F.lit(0.0))
        losses.append(F.avg(F.greatest(F.lit(q) * miss, F.lit(q - 1) * miss)).alias(f"loss{i}"))
    found = design.agg(F.count(F.lit(1)).alias("n"), *losses).first()
    rows = [
        (q, term, found.n, found[f"loss{i}"], float(b), None if term == "const" else 100 * math.expm1(b))
        for i, (q, coef) in enumerate(coefs.items())
        for term, b in zip(terms, coef, strict=True)
    ]
    return spark.createDataFrame(rows, schema)
