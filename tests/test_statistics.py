"""Statistical operators checked against brute-force NumPy on small hand-built rows.

The rows include NULL values, NULL levels, repeated values, single-row groups
and groups whose values span many rank buckets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from carecost.operators import inference, models, profile


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


# ------------------------------------------------------------ distributions


def _integrate(pdf, lo, hi, steps=400_000):
    x = np.linspace(lo, hi, steps)
    return float(np.trapezoid(pdf(x), x))


# ---------------------------------------------------------------- quantiles

VALUES = {
    "a": [5.0, 1.0, 3.0, 3.0, 3.0, 9.0, 2.0, None, 7.5, 3.0],
    "b": [4.0],
    "c": [float(v % 17) for v in range(300)],
    "d": [None, None],
}


def _group_frame(spark):
    rows = [(g, v) for g, vs in VALUES.items() for v in vs]
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_quantiles_match_numpy_linear(spark):
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = _by(profile.quantiles(_group_frame(spark), ["g"], "v", probs, buckets=4).collect(), "g", "p")
    for g, vs in VALUES.items():
        clean = np.array([v for v in vs if v is not None])
        if clean.size == 0:
            assert not any(k[0] == g for k in got)
            continue
        for p in probs:
            r = got[(g, p)]
            assert r["n"] == clean.size
            assert r["q"] == pytest.approx(float(np.percentile(clean, 100 * p)), abs=1e-12)


def test_box_summary_matches_brute_force(spark):
    got = _by(profile.box_summary(_group_frame(spark), ["g"], "v", buckets=4).collect(), "g")
    for g, vs in VALUES.items():
        clean = np.array([v for v in vs if v is not None])
        if clean.size == 0:
            assert (g,) not in got
            continue
        q1, med, q3 = np.percentile(clean, [25, 50, 75])
        lf, uf = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[(g,)]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["lower_whisker"] == clean[clean >= lf].min()
        assert r["upper_whisker"] == clean[clean <= uf].max()
        assert r["n_outliers"] == int(((clean < lf) | (clean > uf)).sum())


def test_describe_matches_numpy(spark):
    rows = [(float(i), None if i % 3 == 0 else float(i * i % 11), 7.0) for i in range(40)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = _by(profile.describe(df, ["x", "y", "z"], buckets=4).collect(), "column_name")
    for ci, col in enumerate(["x", "y", "z"]):
        vals = np.array([r[ci] for r in rows if r[ci] is not None])
        r = got[(col,)]
        assert r["n"] == vals.size
        assert r["mean"] == pytest.approx(vals.mean())
        assert r["sd"] == pytest.approx(vals.std(ddof=1), abs=1e-12)
        assert (r["min"], r["max"]) == (vals.min(), vals.max())
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))


def test_histogram_counts_every_value_once(spark):
    vals = [float(v) for v in np.random.default_rng(3).lognormal(2.0, 0.7, 500)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    bins = profile.histogram(df, ["v"]).orderBy("bin").collect()
    clean = np.array([v for v in vals if v is not None])
    assert sum(b["n"] for b in bins) == clean.size
    edges = [bins[0]["lower"]] + [b["upper"] for b in bins]
    counts, _ = np.histogram(clean, bins=np.array(edges))
    assert [b["n"] for b in bins] == list(counts)
    q1, q3 = np.percentile(clean, [25, 75])
    width = 2 * (q3 - q1) * clean.size ** (-1 / 3)
    assert len(bins) == min(50, math.ceil((clean.max() - clean.min()) / width))


# ---------------------------------------------------------------- Pearson


def test_correlation_matrix_is_pairwise_complete(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=60)
    y = 2 * x + rng.normal(size=60)
    z = rng.normal(size=60)
    rows = [(float(a), None if i % 5 == 0 else float(b), None if i % 7 == 0 else float(c)) for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = _by(inference.correlation_matrix(df, ["x", "y", "z"]).collect(), "x", "y")
    assert len(got) == 9
    for a in range(3):
        for b in range(3):
            pa = np.array([r[a] if r[a] is not None and r[b] is not None else np.nan for r in rows], dtype=float)
            pb = np.array([r[b] if r[a] is not None and r[b] is not None else np.nan for r in rows], dtype=float)
            keep = ~np.isnan(pa)
            expect = np.corrcoef(pa[keep], pb[keep])[0, 1]
            r = got[("xyz"[a], "xyz"[b])]
            assert r["n"] == keep.sum()
            assert r["r"] == pytest.approx(1.0 if a == b else expect, abs=1e-12)


# ------------------------------------------------------------------ ANOVA


# ------------------------------------------------------------- chi-square


def test_chi2_independence_matches_contingency_table(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b), None if i % 9 == 0 else int(c)) for i, (a, b, c) in enumerate(zip(rng.integers(0, 2, 120), rng.integers(0, 3, 120), rng.integers(0, 2, 120)))]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = _by(inference.chi2_independence(df, ["a", "b", "c"]).collect(), "col_a", "col_b")
    for ia, ib, na, nb in [(0, 1, "a", "b"), (0, 2, "a", "c"), (1, 2, "b", "c")]:
        pairs = [(r[ia], r[ib]) for r in rows if r[ia] is not None and r[ib] is not None]
        la, lb = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
        table = np.array([[sum(1 for p in pairs if p == (x, y)) for y in lb] for x in la], dtype=float)
        e = np.outer(table.sum(1), table.sum(0)) / table.sum()
        chi2 = float(((table - e) ** 2 / e).sum())
        r = got[(na, nb)]
        assert r["n"] == len(pairs)
        assert r["dof"] == (len(la) - 1) * (len(lb) - 1)
        assert r["chi2"] == pytest.approx(chi2)


def test_chi2_feature_scores_match_definition(spark):
    rows = [(i % 2, (i // 2) % 3, None if i % 10 == 0 else (i * 7) % 2) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = _by(inference.chi2_feature_scores(df, ["a", "b", "c"]).collect(), "feature", "class_col")
    names = ["a", "b", "c"]
    for fi, f in enumerate(names):
        for ci, c in enumerate(names):
            if f == c:
                continue
            both = [(r[fi], r[ci]) for r in rows if r[fi] is not None and r[ci] is not None]
            total = sum(v for v, _ in both)
            levels = sorted({cl for _, cl in both})
            obs = np.array([sum(v for v, cl in both if cl == lv) for lv in levels], dtype=float)
            exp_ = np.array([sum(1 for _, cl in both if cl == lv) for lv in levels]) / len(both) * total
            r = got[(f, c)]
            assert r["n"] == len(both)
            if (exp_ == 0).any():
                assert r["chi2"] is None
            else:
                assert r["chi2"] == pytest.approx(float(((obs - exp_) ** 2 / exp_).sum()))


# ----------------------------------------------------------- Shapiro-Wilk


@pytest.mark.parametrize("buckets", [2, 3, 8, 17, 100])
def test_values_fall_between_the_cuts_around_them(spark, buckets):
    values = spark.range(400).selectExpr("id % 2 AS g", "CAST(pow(id % 150, 2) AS double) AS v", "1L AS __c")
    cuts = values.groupBy("g").agg(F.percentile_approx("v", [i / buckets for i in range(1, buckets)], 10 * buckets).alias("cuts")).collect()
    cuts = {r["g"]: r["cuts"] for r in cuts}
    found = profile._bucketed(values, ["g"], "v", buckets)
    assert all(r["__b"] == sum(c < r["v"] for c in cuts[r["g"]]) for r in found.collect())


# ------------------------------------------------------------ least squares


def _design(spark, n=80):
    rng = np.random.default_rng(9)
    x = rng.integers(0, 2, size=(n, 3)).astype(float)
    x[:, 2] = np.where(rng.random(n) < 0.8, x[:, 0], x[:, 2])
    y = 1.0 + x @ np.array([0.5, -0.2, 0.3]) + rng.normal(scale=0.1, size=n)
    rows = [(i, 1.0, *map(float, x[i]), float(y[i])) for i in range(n)]
    return x, y, spark.createDataFrame(rows, "id_ long, const double, f1 double, f2 double, f3 double, log_bill double")


def test_least_squares_matches_numpy(spark):
    x, y, design = _design(spark)
    fit = models.fit_least_squares(design, ["f1", "f2", "f3"])
    xc = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(xc, y, rcond=None)
    resid = y - xc @ beta
    sigma2 = resid @ resid / (len(y) - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(xc.T @ xc)))
    table = _by(models.coefficient_table(spark, fit).collect(), "term")
    for i, term in enumerate(["const", "f1", "f2", "f3"]):
        assert table[(term,)]["coef"] == pytest.approx(beta[i], abs=1e-10)
        assert table[(term,)]["std_err"] == pytest.approx(se[i], rel=1e-8)


def test_centred_vif_is_one_over_one_minus_r2(spark):
    x, _, design = _design(spark)
    got = _by(models.variance_inflation(spark, design, ["f1", "f2", "f3"]).collect(), "feature")
    for j, name in enumerate(["f1", "f2", "f3"]):
        others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        res = x[:, j] - others @ beta
        r2 = 1 - (res @ res) / ((x[:, j] - x[:, j].mean()) @ (x[:, j] - x[:, j].mean()))
        assert got[(name,)]["vif_centered"] == pytest.approx(1 / (1 - r2), rel=1e-8)
        uncentred = x.T @ x
        assert got[(name,)]["vif"] == pytest.approx(uncentred[j, j] * np.linalg.inv(uncentred)[j, j], rel=1e-8)


def test_bootstrap_band_is_reproducible_and_covers_the_fit(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(v), float(2 * v + rng.normal())) for i, v in enumerate(rng.uniform(0, 10, 200))]
    df = spark.createDataFrame(rows, "k long, x double, y double")
    a = inference.bootstrap_band(df, "x", "y", key="k", replicates=200, points=11).orderBy("point").collect()
    b = inference.bootstrap_band(df.repartition(5), "x", "y", key="k", replicates=200, points=11).orderBy("point").collect()
    for ra, rb in zip(a, b):
        assert ra["point"] == rb["point"]
        assert (ra["x"], ra["fit"], ra["lower"], ra["upper"]) == pytest.approx((rb["x"], rb["fit"], rb["lower"], rb["upper"]), rel=1e-9)
    assert len(a) == 11
    for r in a:
        assert r["replicates"] == 200
        assert r["lower"] <= r["fit"] <= r["upper"]
