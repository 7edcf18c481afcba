"""Laws that the regression trees keep on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecost import jobs
from carecost.operators import models


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_model_tree_predicts_cell_means(spark, folder):
    cost = jobs.modelling_mart(spark, folder).select("id_", F.col("tot_bill").cast("double").alias("cost"))
    found = jobs.regression_tree_model(spark, folder).join(cost, "id_").toPandas()
    means = found.groupby("cell")["cost"].transform("mean")
    assert found["prediction"].to_numpy() == pytest.approx(means.to_numpy())


def test_segments_partition_the_design_rows(spark, folder):
    rows = jobs.design_matrix(spark, folder).persist()
    for leaf in jobs.tree_segments(spark, folder).orderBy(F.desc("n")).limit(3).collect():
        assert rows.where(leaf.rule).count() == leaf.n
    assert jobs.tree_segments(spark, folder).agg(F.sum("n")).first()[0] == rows.count()


def test_least_share_bounds_the_leaves(spark):
    rows = spark.range(400).select(F.col("id").cast("double").alias("x"), (F.col("id") % 37).cast("double").alias("y"))
    tree = models.fit_tree(rows, ["x"], "y", max_depth=10, least_share=0.1)
    leaves = models.score_tree(tree, rows, ["x"]).groupBy("leaf").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.max("prediction").alias("given"))
    found = leaves.collect()
    assert 1 < len(found) <= 10 and min(r.n for r in found) >= 40
    assert all(r.given == pytest.approx(r["mean"]) for r in found)


def test_a_rare_flag_gets_its_own_cells(spark):
    row = F.col("id")
    flags = {"common": (row % 2).cast("double"), "rare": row.isin(7, 1000, 250_001).cast("double")}
    rows = spark.range(300_000).select(*[f.alias(name) for name, f in flags.items()])
    rows = rows.withColumn("y", F.col("common") + 1000 * F.col("rare"))
    tree = models.fit_tree(rows, list(flags), "y", max_depth=2, binary=True)
    found = models.score_tree(tree, rows.distinct(), list(flags)).collect()
    assert {(r.common, r.rare): r.prediction for r in found} == pytest.approx({(0, 0): 0, (1, 0): 1, (0, 1): 1000, (1, 1): 1001})
