"""Readmission alerts of the stream equal those of all stays at once, whatever the order, repeats and restarts."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from carecost.plans.care_sql import READMISSION_ALERTS_SQL
from carecost.streaming import alerts
from carecost.streaming.alerts import new_alerts, readmission_alerts

from frames import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = duckdb_over(path).execute(READMISSION_ALERTS_SQL).df()
    for _ in range(2):  # a second run finds no new stays and changes nothing
        assert_same_rows(readmission_alerts(spark, path).toPandas(), expected)


def test_late_stays_and_a_stop_half_way_lose_no_alert(spark, data_root, tmp_path):
    stays, source = tmp_path / "ward_stay.parquet", duckdb.connect()
    stays.mkdir()
    source.execute(f"CREATE TABLE s AS SELECT *, hash(patient_id, moved_in) % 4 AS part FROM '{data_root}/sf0.001/ward_stay.parquet'")

    def write(part: int) -> None:
        source.execute(f"COPY (SELECT * EXCLUDE part FROM s WHERE part = {part} ORDER BY moved_in DESC) TO '{stays}/part-{part}.parquet' (FORMAT parquet)")

    write(0)
    write(1)
    early = readmission_alerts(spark, str(tmp_path)).count()
    (stays / "part-2.parquet").write_bytes(b"cut off while it was written")
    with pytest.raises(StreamingQueryException):
        readmission_alerts(spark, str(tmp_path))
    write(2)
    write(3)
    found = readmission_alerts(spark, str(tmp_path)).toPandas()
    assert 0 < early < len(found)
    assert_same_rows(found, duckdb_over(f"{data_root}/sf0.001").execute(READMISSION_ALERTS_SQL).df())


def test_patients_of_one_group_do_not_mix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "GROUPS", 1)
    for part, day in enumerate(("2020-01-01", "2020-01-11")):
        # Made-up stays: every patient has one in the first delivery, and every tenth comes back in the second.
        stays = spark.range(0, 50, 10 if part else 1).selectExpr("concat('P', id) AS patient_id", f"date_add(DATE'{day}', CAST(id AS int)) AS date_of_admission")
        stays = stays.selectExpr("*", "CAST(date_of_admission AS timestamp_ntz) AS moved_in", "CAST(NULL AS timestamp_ntz) AS moved_out", "'A' AS ward_class")
        stays.write.mode("append").parquet(f"{tmp_path}/ward_stay.parquet")
        found = {(r.patient_id, r.days_since) for r in readmission_alerts(spark, str(tmp_path)).collect()}
        assert found == ({(f"P{i}", 10) for i in range(0, 50, 10)} if part else set())


def test_a_late_admission_shortens_the_gap_after_it():
    assert new_alerts(set(), {100, 120, 150}, 30) == [(120, 20)]
    assert new_alerts({100, 120, 150}, {110, 121}, 30) == [(110, 10), (120, 10), (121, 1), (150, 29)]
    assert new_alerts({100, 120}, set(), 30) == []
