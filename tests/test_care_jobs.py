"""Jobs on the course of care agree with SQL statements, hand-worked examples or enumeration."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost import care_jobs, jobs
from carecost.functions import columns as C
from carecost.operators import patterns, returns, wards
from carecost.plans import care_sql as S

from frames import assert_same_rows, duckdb_over

CASES = {
    "ward_occupancy": (care_jobs.ward_occupancy, S.WARD_OCCUPANCY_SQL),
    "ward_transfer_cost": (care_jobs.ward_transfer_cost, S.WARD_TRANSFER_COST_SQL),
    "readmission_survival": (lambda spark, path: care_jobs.readmission_survival(spark, path).drop("p_value"), S.READMISSION_SURVIVAL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path).toPandas(), duckdb_over(path).execute(sql).df())


def test_condition_patterns_match_enumeration(spark, data_root):
    path = f"{data_root}/odd"
    found = care_jobs.condition_patterns(spark, path).collect()
    conditions = [*C.HISTORY_CLEAN, *C.MEDICATIONS, *C.SYMPTOMS]
    mart = jobs.exploration_mart(spark, path).where("patient_id IS NOT NULL").select(*conditions, F.col("tot_bill").cast("double")).toPandas()
    present, bill = mart[conditions].to_numpy() == 1, mart.tot_bill.to_numpy()
    want, level = {}, [(i,) for i in range(len(conditions))]
    while level:
        frequent = [own for own in level if 100 * present[:, own].all(axis=1).sum() >= 5 * len(mart)]
        want |= {own: present[:, own].all(axis=1) for own in frequent if len(own) > 1}
        level = [(*own, i) for own in frequent for i in range(own[-1] + 1, len(conditions))]
    rows = {",".join(conditions[i] for i in own): rows for own, rows in want.items()}
    assert {r.conditions for r in found} == set(rows)
    for r in found:
        own = rows[r.conditions]
        assert (r.n_conditions, r.n_admissions) == (r.conditions.count(",") + 1, own.sum())
        assert r.share_pct == pytest.approx(100 * own.mean())
        assert (r.mean_tot_bill, r.mean_tot_bill_others) == pytest.approx((np.nanmean(bill[own]), np.nanmean(bill[~own])))


@pytest.fixture
def summer_time(spark):
    """A session in a zone that skips an hour in March."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_beds_are_counted_by_the_clock(spark, summer_time):
    stays = spark.sql(
        """SELECT * FROM VALUES
        (TIMESTAMP_NTZ '2015-03-08 01:30:00', TIMESTAMP_NTZ '2015-03-08 05:00:00', 'a '),
        (TIMESTAMP_NTZ '2015-03-08 02:00:00', TIMESTAMP_NTZ '2015-03-08 02:15:00', 'A'),
        (TIMESTAMP_NTZ '2015-03-08 02:15:00', TIMESTAMP_NTZ '2015-03-08 02:45:00.5', 'A'),
        (TIMESTAMP_NTZ '1969-12-31 23:45:00', TIMESTAMP_NTZ '1970-01-01 00:15:00', 'B1')
        AS t(moved_in, moved_out, ward_class)"""
    )
    found = sorted(map(tuple, wards.occupancy(stays).collect()))
    day = dt.date(2015, 3, 8)
    assert found == [
        ("A", day, 1, 0.5, 1),
        ("A", day, 2, pytest.approx(1.75 + 0.5 / 3600), 2),
        ("A", day, 3, 1.0, 1),
        ("A", day, 4, 1.0, 1),
        ("B1", dt.date(1969, 12, 31), 23, 0.25, 1),
        ("B1", dt.date(1970, 1, 1), 0, 0.25, 1),
    ]


def test_patients_are_followed_to_their_return_or_the_end(spark):
    rows = [("a", "2014-01-01"), ("a", "2014-01-11"), ("a", "2014-01-12"), ("b", "2014-01-05"), ("c", "2014-02-01")]
    admissions = spark.createDataFrame(rows, "patient_id string, day string").select("patient_id", F.to_date("day").alias("date_of_admission"))
    found = {r.patient_id: (r.days, r.returned) for r in returns.first_returns(admissions).collect()}
    assert found == {"a": (10, True), "b": (27, False), "c": (0, False)}


def test_equal_admissions_reach_pattern_mining_in_few_portions(spark, monkeypatch):
    monkeypatch.setattr(patterns, "PORTION", 10)
    combinations = spark.createDataFrame([(0b00, 3), (0b01, 25), (0b11, 10)], "present long, n long")
    rows = patterns.transactions(combinations, 2)
    assert Counter(tuple(r["items"]) for r in rows.collect()) == {(): 3, (0,): 25, (0, 1): 10}
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
