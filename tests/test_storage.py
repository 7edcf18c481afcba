"""Job tables are committed only when their rows pass the check."""

from __future__ import annotations

import uuid

import pytest

from carecost import jobs
from carecost.plans import storage
from carecost.sources.tables import dedupe


def test_tables_that_fail_their_check_are_never_read(spark):
    name = f"checked-{uuid.uuid4().hex}"
    location = storage.table_location(spark, name)

    def unique(written):
        jobs._check_unique(written, "id")

    assert storage.replace_checked(spark, spark.range(5), name, unique).count() == 5
    with pytest.raises(ValueError, match="id is not unique"):
        storage.replace_checked(spark, spark.range(7).selectExpr("id div 2 as id"), name, unique)
    assert storage.read_table(spark, location).count() == 5
    storage.replace_checked(spark, spark.range(9), name, unique)
    assert storage.read_table(spark, location).count() == 9


def test_removing_repeats_keeps_the_sessions_partitions(spark):
    bills = spark.range(100).selectExpr("id % 50 AS bill_id", "'P1' AS patient_id", "DATE'2020-01-01' AS date_of_admission")
    rows = dedupe(bills, "bill_id")
    assert rows.count() == 50
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeats_are_removed_by_the_sort_that_the_next_join_needs(spark, capsys):
    """Rows that share a key but differ otherwise stay; hash tables of whole rows would take most of a task's memory."""
    bills = spark.createDataFrame([(1, "P1"), (1, "P1"), (1, None), (1, None), (None, "P2"), (None, "P2"), (2, "P1")], "bill_id long, patient_id string")
    rows = dedupe(bills, "bill_id")
    assert sorted(map(str, rows.collect())) == sorted(map(str, bills.distinct().collect()))
    rows.explain()
    assert "HashAggregate" not in capsys.readouterr().out
