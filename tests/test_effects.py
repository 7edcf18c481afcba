"""Clustered errors, quantile effects and mergeable sketches against direct calculations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost import cost_jobs, jobs
from carecost.operators import effects, sketches
from carecost.operators.models import PREDICTORS
from carecost.plans import storage


def test_one_cluster_has_no_clustered_errors(spark):
    rows = [(i, 1.0, float(i % 3), float(i * i % 7)) for i in range(20)]
    design = spark.createDataFrame(rows, "id_ long, const double, x double, y double")
    found = effects.clustered_errors(spark, design, [F.lit(1)], ["x"], "y").collect()
    assert all(r.std_err is not None and r.clustered_std_err is None and r.p_value is None for r in found)


def _loss(miss, q):
    return np.where(miss >= 0, q * miss, (q - 1) * miss).mean()


def _least_loss(x, y, q):
    """Least quantile loss by many reweighted least-squares steps."""
    coef, least = np.linalg.lstsq(x, y, rcond=None)[0], np.inf
    for _ in range(3000):
        miss = y - x @ coef
        least = min(least, _loss(miss, q))
        weighted = x / (1e-7 + np.abs(miss))[:, None]
        coef = np.linalg.lstsq(weighted.T @ x, weighted.T @ y + (2 * q - 1) * x.sum(axis=0), rcond=None)[0]
    return least


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantile_effects_have_the_least_loss(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = cost_jobs.cost_quantile_effects(spark, path).toPandas()
    rows = jobs.design_matrix(spark, path).toPandas()
    x, y = rows[["const", *PREDICTORS]].to_numpy(), rows.log_bill.to_numpy()
    for q, own in got.groupby("q"):
        assert list(own.term) == ["const", *PREDICTORS] and set(own.n) == {len(y)}
        loss = _loss(y - x @ own.coef.to_numpy(), q)
        assert own.loss.to_numpy() == pytest.approx([loss] * 15)
        assert loss <= _least_loss(x, y, q) * 1.0001
        assert own.effect_pct.to_numpy()[1:] == pytest.approx(100 * np.expm1(own.coef.to_numpy()[1:]))


def test_quantiles_of_groups_without_further_terms(spark):
    rows = [(1.0, float(i % 2), float(i % 2) * 10 + i // 2) for i in range(202)]
    frame = spark.createDataFrame([*rows, *rows], "const double, x double, y double")
    found = {(r.q, r.term): r.coef for r in effects.quantile_effects(spark, frame, (0.25, 0.5), ["x"], "y").collect()}
    assert found == {(0.25, "const"): pytest.approx(25, abs=0.1), (0.25, "x"): pytest.approx(10, abs=0.1), (0.5, "const"): pytest.approx(50, abs=0.1), (0.5, "x"): pytest.approx(10, abs=0.1)}
    assert effects.quantile_effects(spark, frame.limit(0), (0.5,), ["x"], "y").count() == 0


def _check_period(row, admissions):
    bills = np.sort(admissions.tot_bill.dropna().astype(float))
    assert row.n_admissions == len(admissions)
    assert row.approx_patients == pytest.approx(admissions.patient_id.nunique(), rel=0.03)
    for p, found in ((0.5, row.median_bill), (0.95, row.p95_bill)):
        if not len(bills):
            assert found is None
            continue
        first, last = np.searchsorted(bills, found) + 1, np.searchsorted(bills, found, side="right")
        reach = max(1, 0.01 * len(bills))
        assert last >= first and first - reach <= p * len(bills) <= last + reach


def test_periods_are_answered_from_stored_summaries(spark, data_root):
    path = f"{data_root}/sf0.01"
    found = cost_jobs.period_sketches(spark, path).collect()
    totals = jobs.admission_totals(spark, path).toPandas().dropna(subset="date_of_admission")
    for row in found:
        start = (row.period_end.replace(day=1) - dt.timedelta(330)).replace(day=1)
        _check_period(row, totals[(totals.date_of_admission >= start) & (totals.date_of_admission <= row.period_end)])
    daily = storage.read_table(spark, storage.table_location(spark, "daily_admission_summaries"))
    asked = spark.sql("SELECT DATE '2012-02-10' AS first_day, DATE '2014-06-03' AS last_day UNION ALL SELECT DATE '1950-01-01', DATE '1950-02-01'")
    (row,) = sketches.summarise_periods(daily, asked).collect()
    _check_period(row, totals[(totals.date_of_admission >= dt.date(2012, 2, 10)) & (totals.date_of_admission <= dt.date(2014, 6, 3))])


def test_unpriced_periods_have_no_percentiles(spark):
    rows = [("a", None), ("b", None), (None, None)]
    totals = spark.createDataFrame(rows, "patient_id string, tot_bill decimal(18,2)").withColumn("date_of_admission", F.to_date(F.lit("2014-05-05")))
    periods = spark.sql("SELECT DATE '2014-05-01' AS first_day, DATE '2014-05-31' AS last_day")
    (row,) = sketches.summarise_periods(sketches.daily_summaries(totals), periods).collect()
    assert (row.n_admissions, round(row.approx_patients), row.median_bill, row.p95_bill) == (3, 2, None, None)
