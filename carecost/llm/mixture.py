"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over its share of the input. A
document's number of copies is the inverse Poisson distribution at a number that a hash of the document gives, so it
is the same in every run and needs no knowledge of other documents. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import carrying_others, partitions, stage

#: Below this mean, the chance of no copy is a normal floating-point number.
LARGEST_MEAN = 500.0
SALTS = 32


def poisson(mean: Column, *seeds: Column) -> Column:
    """Inverse Poisson distribution at a hash of the seeds; large means are drawn in equal parts and added."""
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    part = mean / parts

    def draw(turn: Column) -> Column:
        chance = (F.pmod(F.xxhash64(*seeds, turn), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        last = F.ceil(part + 12 * F.sqrt(part) + 20).cast("int")
        start = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.lit(0).alias("n"))

        def step(state: Column, count: Column) -> Column:
            p = state.p * part / count
            passed = state.below < chance
            return F.struct(p.alias("p"), (state.below + p).alias("below"), (state.n + passed.cast("int")).alias("n"))

        return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state.n)

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda total, n: total + n)


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """Mean copies per document of each source, as ``rate_source`` and ``rate``.

    Sizes are counted in bytes of text. ``targets`` gives weights by source, 0 for those left out; without it, a source
    weighs its size to the power of ``temperature``, which lifts small sources. The output is as large as the input.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double") + 1)
    sizes = docs.groupBy("source").agg(size.alias("size"))
    if targets is None:
        weight = F.pow("size", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, own in targets.items():
            weight = F.when(F.col("source") == source, F.lit(float(own))).otherwise(weight)
    sizes = stage(sizes.withColumn("weight", weight))
    size, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit(size or 1.0) / F.col("size")
    return sizes.select(F.col("source").alias("rate_source"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, targets: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 7
) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in a random global order.

    Adds ``copy`` (from 1) and ``rate``. Documents without a source form a source of their own; repeated rows
    draw alike. A document whose draw is 0 does not appear: the rates, not single documents, are kept. Columns of the two
    names are replaced. An empty table gives no rows.
    """
    return carrying_others(docs, ["doc_id", "text", "source"], ["copy", "rate"], lambda rows: _mixed(rows, targets, temperature, seed))


def _mixed(docs: DataFrame, targets: dict[str, float] | None, temperature: float, seed: int) -> DataFrame:
    rates = repetition_rates(docs, targets, temperature)
    # A source may hold a third of all rows, so it meets its rate in many tasks.
    rates = rates.withColumn("rate_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = docs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    rated = salted.join(rates, F.col("source").eqNullSafe(F.col("rate_source")) & (F.col("salt") == F.col("rate_salt")))
    copies = rated.withColumn("_copies", poisson(F.col("rate"), F.lit(seed), F.col("doc_id"))).where("_copies > 0")
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    copies = copies.withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "copy"))
    count = partitions(docs.sparkSession)
    mixed = copies.repartitionById(count, F.pmod("_order", F.lit(count)).cast("int")).sortWithinPartitions("_order")
    return mixed.select(*docs.columns, "copy", "rate")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that each source weighs the square root of its size."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
