"""Cost and stay profiles, and the caller's own SQL, recomputed with pandas from the marts' rows."""

from __future__ import annotations

import numpy as np
import pytest

from carecost import jobs
from carecost.operators import inference, profile


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_length_of_stay_profile(spark, folder):
    mart = jobs.exploration_mart(spark, folder).select("age_grp", "bmi_risk_c", "los", "tot_bill").toPandas().dropna(subset=["los"])
    got = jobs.length_of_stay_profile(spark, folder).toPandas().set_index(["age_grp", "bmi_risk_c"])
    groups = mart.groupby(["age_grp", "bmi_risk_c"])
    assert len(got) == groups.ngroups
    for key, rows in groups:
        own, days = got.loc[key], rows.los.astype(float)
        assert own.n == len(rows)
        assert own.mean_los == pytest.approx(days.mean())
        assert [own.q1_los, own.median_los, own.q3_los] == pytest.approx(list(np.quantile(days, [0.25, 0.5, 0.75])))
        if rows.tot_bill.notna().any():
            assert own.mean_tot_bill == pytest.approx(rows.tot_bill.dropna().astype(float).mean())


def test_bmi_encounter_cost_profile(spark, folder):
    got = {(r.factor, r.level): r for r in jobs.bmi_encounter_cost_profile(spark, folder).collect()}
    for mart, factor, cost in ((jobs.modelling_mart, "bmi_risk", "tot_bill"), (jobs.patient_year_mart, "no_enc", "tot_bill_yr")):
        rows = mart(spark, folder).select("patient_id", factor, cost).toPandas().dropna(subset=[factor])
        for level, own in rows.groupby(factor):
            found = got.pop((factor, int(level)))
            assert (found.n_patients, found.n_rows) == (own.patient_id.nunique(), len(own))
            if own[cost].notna().any():
                assert found.mean_cost == pytest.approx(own[cost].dropna().astype(float).mean())
    assert not got


def test_own_statement_sees_raw_tables_and_marts(spark, folder):
    count = jobs.run_statement(spark, folder, "SELECT COUNT(*) AS n FROM bill_id").first().n
    assert count == spark.read.parquet(f"{folder}/bill_id.parquet").count()
    patients = jobs.patient_dimension(spark, folder)
    assert jobs.uncoded_races(spark, folder).count() <= patients.count()


def test_group_statistics_do_not_shuffle_rows_by_group(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS g", "CAST(id AS double) AS v", "1L AS __c")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        bucketed = profile._bucketed(rows, ["g"], "v", 8)
        plan = bucketed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_anova_beyond_the_range_of_an_int(spark):
    levels = [("cost", 2_000_000_000, 1.0, 1.0e9), ("cost", 2_000_000_000, 1.00001, 1.0e9)]
    moments = spark.createDataFrame(levels, "factor string, n_i long, m_i double, ss_i double")
    row = inference.anova_from_moments(moments, ["factor"]).first()
    assert row.df_within is None
    assert 0 < row.p_value < 1


def test_a_job_opens_only_the_tables_it_uses(spark, data_root, tmp_path):
    for name in ("bill_id", "bill_amount"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_root}/sf0.001/{name}.parquet")
    assert jobs.admission_totals(spark, str(tmp_path)).count() == jobs.admission_totals(spark, f"{data_root}/sf0.001").count()
