"""Connected components of a graph of links between long ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.llm.common import stage


#: Links that one task handles; a small graph needs few tasks, however many partitions the session has.
LINKS_A_TASK = 100_000


def _large_star(links: DataFrame, tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written down first: both sides of the join are then shuffled as they are, and a node with very many
    # neighbours can be split between tasks.
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    lowest = stage(lowest.coalesce(tasks))
    return both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest one."""
    lowest = stage(links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node").coalesce(tasks))
    moved = links.join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a > b")


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every ``node`` that has a link and is not itself the smallest.

    ``links`` has the long columns ``a`` and ``b``. The number of rounds grows with the logarithm of the longest chain.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, tasks = state, state[0] // LINKS_A_TASK + 1
        links = stage(_large_star(links, tasks).distinct().coalesce(tasks))
        links = stage(_small_star(links, tasks).distinct().coalesce(tasks))
