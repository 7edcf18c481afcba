"""Combinations of conditions that many admissions share, and what these admissions cost."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.plans.storage import reuse

PATTERNS_AT_A_TIME = 1024
#: Equal rows go to FP-growth in portions of this size, so a combination that most rows have spreads over many tasks.
PORTION = 100_000


def _pattern_sums(patterns: np.ndarray):
    """Per task: rows, priced rows and cost of the combinations that contain each pattern."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(patterns), 3))
        for batch in batches:
            present = batch.column("present").to_numpy()[:, None]
            values = np.column_stack([batch.column(c).to_numpy() for c in ("n", "priced", "cost")])
            for start in range(0, len(patterns), PATTERNS_AT_A_TIME):
                own = patterns[start : start + PATTERNS_AT_A_TIME]
                total[start : start + len(own)] += (present & own == own).T.astype(float) @ values
        yield pa.RecordBatch.from_arrays([pa.array(patterns), *map(pa.array, total.T)], ["pattern", "n", "priced", "cost"])

    return sums


def transactions(combinations: DataFrame, n_conditions: int) -> DataFrame:
    """One row of ``items``, the numbers of the present conditions, for each row that ``combinations`` counts.

    Equal rows come from few portions. FP-growth sums up each task's rows in trees that it sends to one task per condition,
    and so these trees follow the number of distinct combinations and not that of the rows.
    """
    held = [F.when(F.col("present").bitwiseAND(F.lit(1 << i)) != 0, F.lit(i)) for i in range(n_conditions)]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(PORTION).cast("long"))).alias("start")
    tasks = int(combinations.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # else few bytes of portions go to one task
    portions = combinations.select("present", "n", starts).repartition(tasks, "present", "start")
    size = F.least(F.lit(PORTION), F.col("n") - F.col("start")).cast("int")
    return portions.select(F.array_compact(F.array(*held)).alias("items"), F.explode(F.array_repeat(F.lit(0), size))).select("items")


def common_patterns(rows: DataFrame, conditions: Sequence[str], value: str, least_percent: int = 5) -> DataFrame:
    """Sets of two or more conditions that are present together in at least ``least_percent`` of the rows.

    A condition is present where its column is 1. Up to 62 conditions can be told apart. Frequent sets come from FP-growth.
    Their cost comes from the rows reduced to one per distinct combination, which each task compares with all frequent sets.
    """
    bits = {c: 1 << i for i, c in enumerate(conditions)}
    present = sum((F.when(F.col(c) == 1, F.lit(bit)).otherwise(F.lit(0)).cast("long") for c, bit in bits.items()), F.lit(0).cast("long"))
    combinations = rows.groupBy(present.alias("present")).agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("priced"), F.coalesce(F.sum(F.col(value).cast("double")), F.lit(0.0)).alias("cost")
    )
    combinations = reuse(combinations)
    total = combinations.agg(F.sum("n").alias("n"), F.sum("priced").alias("priced"), F.sum("cost").alias("cost")).first()
    # A little less support than asked for, so that rounding loses no set; the exact counts decide below.
    model = FPGrowth(itemsCol="items", minSupport=least_percent / 100 * (1 - 1e-9)).fit(transactions(combinations, len(conditions)))
    frequent = model.freqItemsets.where(F.size("items") > 1).select("items").collect()
    patterns = np.array([sum(1 << i for i in r["items"]) for r in frequent], np.int64)
    sums = combinations.mapInArrow(_pattern_sums(patterns), "pattern long, n double, priced double, cost double")
    sums = sums.groupBy("pattern").agg(*[F.sum(c).alias(c) for c in ("n", "priced", "cost")])
    held = [F.when(F.col("pattern").bitwiseAND(F.lit(bit)) != 0, F.lit(c)) for c, bit in bits.items()]
    return sums.where(F.col("n") * 100 >= F.lit(least_percent * (total.n or 0))).select(
        F.array_join(F.array(*held), ",").alias("conditions"),
        F.bit_count("pattern").cast("int").alias("n_conditions"),
        F.col("n").cast("long").alias("n_admissions"),
        (F.lit(100.0) * F.col("n") / F.lit(total.n)).alias("share_pct"),
        F.try_divide("cost", "priced").alias(f"mean_{value}"),
        F.try_divide(F.lit(total.cost) - F.col("cost"), F.lit(total.priced) - F.col("priced")).alias(f"mean_{value}_others"),
    )
