"""Jobs on where cost arises agree with SQL statements or with direct NumPy fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from carecost import cost_jobs, jobs
from carecost.operators import prediction
from carecost.operators.models import PREDICTORS
from carecost.plans import cost_sql as S

from frames import assert_same_rows, duckdb_over

CASES = {
    "age_distribution": (cost_jobs.age_distribution, S.AGE_DISTRIBUTION_SQL),
    "clinical_box_summary": (cost_jobs.clinical_box_summary, S.CLINICAL_BOX_SUMMARY_SQL),
    "cost_per_day_profile": (cost_jobs.cost_per_day_profile, S.COST_PER_DAY_PROFILE_SQL),
    "cost_before_subsidy": (cost_jobs.cost_before_subsidy, S.COST_BEFORE_SUBSIDY_SQL),
    "cost_by_bill_category": (cost_jobs.cost_by_bill_category, S.COST_BY_BILL_CATEGORY_SQL),
    "ward_bed_day_cost": (cost_jobs.ward_bed_day_cost, S.WARD_BED_DAY_COST_SQL),
    "patient_cost_concentration": (cost_jobs.patient_cost_concentration, S.PATIENT_COST_CONCENTRATION_SQL),
    "yearly_cost_growth": (cost_jobs.yearly_cost_growth, S.YEARLY_COST_GROWTH_SQL),
    "resident_gap_explained": (cost_jobs.resident_gap_explained, S.RESIDENT_GAP_EXPLAINED_SQL),
    "cost_cube": (cost_jobs.cost_cube, S.COST_CUBE_SQL),
    "patient_id_repair": (cost_jobs.patient_id_repair, S.PATIENT_ID_REPAIR_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    actual = job(spark, path).toPandas()
    expected = duckdb_over(path).execute(sql).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)


def test_logistic_fit_of_one_binary_predictor_is_the_odds_ratio_of_the_table():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    coef, err = prediction.fit_logistic(x, np.array([100.0, 50.0]), np.array([20.0, 25.0]))
    assert np.exp(coef[1]) == pytest.approx((25 / 25) / (20 / 80))
    assert err[1] == pytest.approx(np.sqrt(1 / 25 + 1 / 25 + 1 / 20 + 1 / 80))


def test_logistic_fit_without_a_finite_maximum_is_undefined():
    x = np.array([[1.0, 0.0], [1.0, 1.0]])
    assert prediction.fit_logistic(x, np.array([100.0, 50.0]), np.array([20.0, 50.0])) is None
    assert prediction.fit_logistic(x[:1], np.array([100.0]), np.array([20.0])) is None
    assert prediction.fit_logistic(np.array([]), np.array([]), np.array([])) is None


def test_readmission_drivers_match_a_fit_over_single_rows(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = cost_jobs.readmission_drivers(spark, path).toPandas()
    admissions = jobs.readmissions_30day(spark, path).toPandas().sort_values(["patient_id", "enc_no"])
    admissions["returned"] = admissions.groupby("patient_id").readm30day.shift(-1).fillna(0)
    mart = jobs.modelling_mart(spark, path).select("id_", "patient_id", *PREDICTORS).toPandas()
    rows = mart[mart.patient_id != "PT9990000000"].dropna(subset=PREDICTORS).merge(admissions[["id_", "returned"]], on="id_")
    x = np.column_stack([np.ones(len(rows)), rows[PREDICTORS].to_numpy(dtype=float)])
    y = rows.returned.to_numpy()
    b = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ b))
        covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        b = b + covariance @ x.T @ (y - p)
    assert list(got.feature) == PREDICTORS
    assert set(got.n) == {len(rows)} and set(got.n_returned) == {int(y.sum())}
    assert np.allclose(got.odds_ratio, np.exp(b[1:]), rtol=1e-6)
    assert np.allclose(got.ci_upper, np.exp(b[1:] + 1.959964 * np.sqrt(np.diag(covariance))[1:]), rtol=1e-6)


def test_risk_list_scores_the_latest_year_by_earlier_ones(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = cost_jobs.readmission_risk_list(spark, path).toPandas()
    admissions = jobs.readmissions_30day(spark, path).toPandas().sort_values(["patient_id", "enc_no"])
    admissions["returned"] = admissions.groupby("patient_id").readm30day.shift(-1).fillna(0)
    mart = jobs.modelling_mart(spark, path).select("id_", *PREDICTORS).toPandas().dropna()
    rows = mart.merge(admissions[admissions.patient_id != "PT9990000000"].dropna(subset="date_of_admission"), on="id_")
    year = max(day.year for day in rows.date_of_admission)
    known = rows[rows.date_of_admission <= dt.date(year - 1, 12, 2)]
    x, y = np.column_stack([np.ones(len(known)), known[PREDICTORS]]).astype(float), known.returned.to_numpy()
    coef, _ = prediction.fit_logistic(x, np.ones(len(x)), y)
    scored = rows[rows.date_of_admission >= dt.date(year, 1, 1)].set_index("id_").loc[got.id_]
    assert len(scored) == len(got) == sum(day.year == year for day in rows.date_of_admission)
    assert got.risk.to_numpy() == pytest.approx(1 / (1 + np.exp(-coef[0] - scored[PREDICTORS].to_numpy(dtype=float) @ coef[1:])))


def test_risk_without_a_fit_is_unknown(spark):
    rows = spark.createDataFrame([(1, 0), (0, 0)], "f int, returned int")
    assert [r.risk for r in prediction.estimated_risk(rows.limit(0), rows, "returned", ["f"]).collect()] == [None, None]


def test_backtest_matches_a_direct_fit(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = cost_jobs.cost_model_backtest(spark, path).toPandas().set_index("yr")
    years = jobs.admission_totals(spark, path).selectExpr("id_", "year(date_of_admission) AS yr").dropna()
    rows = jobs.design_matrix(spark, path).join(years, "id_").toPandas()
    assert len(got) > 0
    for yr, row in got.iterrows():
        train, test = rows[rows.yr < yr], rows[rows.yr == yr]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        x = train[["const", *PREDICTORS]].to_numpy()
        if np.linalg.matrix_rank(x) < x.shape[1]:
            assert np.isnan(row.bias) and np.isnan(row.r2)
            continue
        coef = np.linalg.lstsq(x, train.log_bill, rcond=None)[0]
        miss = test.log_bill - test[["const", *PREDICTORS]].to_numpy() @ coef
        assert row.bias == pytest.approx(miss.mean(), abs=1e-8)
        assert row.rmse == pytest.approx(np.sqrt((miss**2).mean()))
        assert row.r2 == pytest.approx(1 - (miss**2).sum() / ((test.log_bill - train.log_bill.mean()) ** 2).sum())
