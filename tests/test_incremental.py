"""Streaming jobs, the stored-mart merge and the dimension upsert agree with the batch jobs.

Each is also re-run to show that a second pass over the same input changes nothing.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from carecost import jobs
from carecost.plans import storage
from carecost.plans.merge import StoredExplorationMart, StoredPatientDimension
from carecost.sources.tables import SCHEMAS, read_raw

from frames import assert_same_rows


def _halves(spark, folder):
    """Two loads that together hold every raw row; some rows (and repeats) land in both."""
    first, second = {}, {}
    for name in SCHEMAS:
        rows = read_raw(spark, folder, name)
        h = F.xxhash64(*[F.col(c) for c in rows.columns]) % 3
        first[name] = rows.filter(h != 0)
        second[name] = rows.filter(h != 1)
    return first, second


def test_merged_mart_equals_rebuilt_mart(spark, data_root):
    folder = f"{data_root}/odd"
    first, second = _halves(spark, folder)
    stored = StoredExplorationMart(spark, f"{storage.shared_dir(spark)}/merge-{uuid.uuid4().hex}")
    stored.merge("one", first)
    merged = stored.merge("two", second)
    expected = jobs.exploration_mart(spark, folder).toPandas()
    assert_same_rows(merged.select(*expected.columns).toPandas(), expected)
    replayed = stored.merge("two", second)
    assert_same_rows(replayed.select(*expected.columns).toPandas(), expected)


def test_repeated_load_writes_nothing_and_changed_load_is_merged(spark, data_root):
    first, second = _halves(spark, f"{data_root}/sf0.001")
    stored = StoredExplorationMart(spark, f"{storage.shared_dir(spark)}/repeat-{uuid.uuid4().hex}", buckets=4)
    stored.merge("one", first)
    version = storage.latest_version(spark, stored.mart_path)
    stored.merge("one", {name: rows.repartition(3) for name, rows in first.items()})
    assert storage.latest_version(spark, stored.mart_path) == version
    bill = first["bill_id"].filter("patient_id is not null").limit(1).withColumn("bill_id", F.lit(10**15))
    late = {"bill_id": bill}
    assert stored.merge("two", late).filter(F.col("id_") == 10**15).count() == 1
    assert storage.latest_version(spark, stored.mart_path) != version


def _stops_before_commit(df, location, partition_by):
    """A write whose job ends after its files are there and before its commit marker is."""
    unmarked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unmarked.partitionBy(*partition_by).parquet(f"{location}/version=999999999999999_stopped")
    raise RuntimeError("stopped")


def test_stopped_merges_change_nothing_and_can_be_repeated(spark, data_root, monkeypatch):
    folder = f"{data_root}/odd"
    first, second = _halves(spark, folder)
    root = f"{storage.shared_dir(spark)}/stopped-{uuid.uuid4().hex}"
    mart, patients = StoredExplorationMart(spark, f"{root}/mart", buckets=4), StoredPatientDimension(spark, f"{root}/patients", buckets=4)
    before = mart.merge("one", first).toPandas(), patients.upsert(first["demographics"]).toPandas()
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_table", _stops_before_commit)
        for step in (lambda: mart.merge("two", second), lambda: patients.upsert(second["demographics"])):
            with pytest.raises(RuntimeError, match="stopped"):
                step()
    assert_same_rows(mart.current().toPandas(), before[0])
    assert_same_rows(patients.current().toPandas(), before[1])
    for found, job in ((mart.merge("two", second), jobs.exploration_mart), (patients.upsert(second["demographics"]), jobs.patient_dimension)):
        expected = job(spark, folder).toPandas()
        assert_same_rows(found.select(*expected.columns).toPandas(), expected)


def test_upserted_dimension_equals_rebuilt_dimension(spark, data_root):
    folder = f"{data_root}/odd"
    rows = read_raw(spark, folder, "demographics")
    part = F.pmod(F.xxhash64("patient_id"), F.lit(4))
    stored = StoredPatientDimension(spark, f"{storage.shared_dir(spark)}/dim-{uuid.uuid4().hex}")
    for b in range(4):
        stored.upsert(rows.filter(part == b))
    result = stored.upsert(rows.filter(part == 3))
    expected = jobs.patient_dimension(spark, folder).toPandas()
    assert_same_rows(result.select(*expected.columns).toPandas(), expected)


def test_table_versions_are_read_newest_committed_first(spark):
    location = f"{storage.shared_dir(spark)}/versions-{uuid.uuid4().hex}"
    storage.write_table(spark.range(3), location)
    storage.write_table(spark.range(5), location)
    assert storage.read_table(spark, location).count() == 5


def test_job_tables_never_go_to_one_machine_of_a_cluster():
    assert storage.default_dir("local[4]", "file:/tmp/warehouse/") == "file:/tmp/warehouse/_carecost_checkpoints"
    assert storage.default_dir("yarn", "hdfs://names/warehouse") == "hdfs://names/warehouse/_carecost_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.default_dir("spark://host:7077", "file:/tmp/warehouse")
