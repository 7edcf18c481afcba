"""Published statistics against direct NumPy calculations over the marts of a small folder."""

from __future__ import annotations

import numpy as np
import pytest

from carecost import jobs
from carecost.operators import models
from carecost.operators.models import PREDICTORS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _numbers(df):
    out = df.toPandas()
    kept = [c for c in out.columns if c not in ("patient_id", "bmi_risk_str")]
    return out[kept].apply(lambda column: column.astype(float))


@pytest.fixture(scope="module")
def marts(spark, folder):
    found = {"exploration_mart": _numbers(jobs.exploration_mart(spark, folder)), "modelling_mart": _numbers(jobs.modelling_mart(spark, folder))}
    for mart in found.values():
        mart["log_bill"] = np.log(mart.tot_bill.where(mart.tot_bill > 0))
    return found


@pytest.fixture(scope="module")
def design(spark, folder):
    rows = jobs.design_matrix(spark, folder).toPandas().sort_values("id_")
    x, y = rows[["const", *PREDICTORS]].to_numpy(), rows.log_bill.to_numpy()
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    return rows, x, y, coef


def test_cost_density(spark, folder, marts):
    for name, curve in jobs.cost_density(spark, folder).toPandas().groupby("variable"):
        values = marts["exploration_mart"][name].dropna().to_numpy()
        width = values.std(ddof=1) * len(values) ** -0.2
        curve = curve.sort_values("point")
        grid = np.linspace(values.min() - 3 * width, values.max() + 3 * width, 100)
        density = np.exp(-0.5 * ((grid[:, None] - values) / width) ** 2).sum(axis=1) / (len(values) * width * np.sqrt(2 * np.pi))
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert curve.density.to_numpy() == pytest.approx(density, rel=1e-9, abs=1e-15)


def test_stratified_cost_profile(spark, folder, marts):
    found = jobs.stratified_cost_profile(spark, folder).toPandas()
    found = found[found.source == "admission"]
    mart = marts["modelling_mart"]
    assert len(found) > 40
    for r in found.itertuples():
        own = mart[(mart.age_grp == r.age_grp) & (mart[r.factor] == r.level)]
        assert r.n_rows == len(own)
        assert (r.mean_tot_bill, r.mean_log_bill) == (pytest.approx(own.tot_bill.mean()), pytest.approx(own.log_bill.mean()))


def test_square_correlations_and_column_info(spark, folder, marts):
    square = jobs.correlation_matrix_square(spark, folder).toPandas().set_index("x")
    want = marts["exploration_mart"][list(square.columns)].corr()
    assert square.loc[list(square.columns)].to_numpy(dtype=float) == pytest.approx(want.to_numpy())
    raw = jobs.exploration_mart(spark, folder)
    counts, types = raw.toPandas().count(), dict(raw.dtypes)
    found = jobs.column_info(spark, folder).orderBy("position").collect()
    assert [(r.column_name, r.data_type, r.non_null) for r in found] == [(c, types[c], counts[c]) for c in raw.columns]


def test_fit_summary_and_diagnostics(spark, folder, design):
    rows, x, y, coef = design
    n, k = len(y), len(PREDICTORS)
    miss = y - x @ coef
    sse, r2 = (miss**2).sum(), 1 - (miss**2).sum() / ((y - y.mean()) ** 2).sum()
    likelihood = -n / 2 * (np.log(2 * np.pi * sse / n) + 1)
    s = jobs.ols_fit_summary(spark, folder).first()
    assert (s.n, s.df_model, s.df_resid) == (n, k, n - k - 1)
    assert (s.r2, s.adj_r2) == pytest.approx((r2, 1 - (1 - r2) * (n - 1) / (n - k - 1)))
    assert s.f_stat == pytest.approx(r2 / k / ((1 - r2) / (n - k - 1)))
    assert (s.log_likelihood, s.aic, s.bic) == pytest.approx((likelihood, 2 * k + 2 - 2 * likelihood, (k + 1) * np.log(n) - 2 * likelihood))
    d = jobs.ols_diagnostics(spark, folder).first()
    skew, kurtosis = (miss**3).mean() / (miss**2).mean() ** 1.5, (miss**4).mean() / (miss**2).mean() ** 2
    assert (d.skew, d.kurtosis, d.jarque_bera) == pytest.approx((skew, kurtosis, n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)))
    assert d.durbin_watson == pytest.approx((np.diff(miss) ** 2).sum() / sse)
    assert d.condition_number == pytest.approx(np.linalg.cond(x))


def test_effects_and_residuals(spark, folder, design):
    rows, x, y, coef = design
    effects = 100 * (np.exp(coef[1:]) - 1)
    for job in (jobs.percent_effects, jobs.cost_driver_effects):
        found = job(spark, folder).toPandas().set_index("feature").loc[PREDICTORS]
        assert found.coef.to_numpy() == pytest.approx(coef[1:]) and found.effect_pct.to_numpy() == pytest.approx(effects)
        assert found.effect_pct_rounded.astype(float).to_numpy() == pytest.approx(effects, abs=0.00501)
    residuals = jobs.ols_residuals(spark, folder).toPandas().sort_values("id_")
    assert residuals.residual.to_numpy() == pytest.approx(y - x @ coef, abs=1e-9)
    assert residuals.expected_cost.to_numpy() == pytest.approx(np.exp(x @ coef))


def test_tree_importances_are_shares_of_the_explained_variance(spark):
    rows = spark.range(400).selectExpr("double(id % 2) AS a", "double(id div 2 % 2) AS b", "double(id div 4 % 2) AS c")
    tree = models.fit_tree(rows.selectExpr("*", "3 * a + c AS y"), ["a", "b", "c"], "y", max_depth=3, binary=True)
    found = models.tree_importances(spark, tree, ["a", "b", "c"], "t").orderBy("rank").collect()
    assert [(r.feature, r["rank"]) for r in found] == [("a", 1), ("c", 2), ("b", 3)]
    assert [r.importance for r in found] == pytest.approx([0.9, 0.1, 0.0])


def test_approximate_counts_and_quantiles(spark, folder):
    totals = jobs.admission_totals(spark, folder).toPandas()
    years = totals.date_of_admission.map(lambda day: str(day.year) if day else None)
    for r in jobs.approx_distinct_patients(spark, folder).collect():
        own = totals if r.scope == "all" else totals[years == r.scope]
        assert r.approx_patients == pytest.approx(own.patient_id.nunique(), rel=0.05)
    for r in jobs.approx_cost_quantiles(spark, folder).collect():
        own = totals if r.scope == "all" else totals[years == r.scope]
        bills = np.sort(own.tot_bill.dropna().astype(float))
        low, high = np.searchsorted(bills, float(r.value)), np.searchsorted(bills, float(r.value), side="right")
        assert r.n == len(bills) and low - 0.01 * len(bills) - 1 <= r.p * len(bills) <= high + 0.01 * len(bills) + 1
