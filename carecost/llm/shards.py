"""Balanced shards by label propagation: linked documents move together under the shards' quotas.

Documents start in shards by hash. In each round those that are not yet with their group ask for the shard where most of
their links are, and a join brings them the answer. A shard takes whole groups, the largest first, as long as its quota
has room; places of documents that are still to move count as free, since these leave in the same round. Who was
turned away asks for the next best shard. A shard that turned a group away never has room for it later, so
the rounds end. The groups that are left then fit in no shard: there are fewer of them than shards, and they are cut. Documents
without links fill the shards up, so that the counts differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import carrying_others, numbered, read_table, stage

SHARDS = 24
#: Rows of one group that go to one task.
PART = 100_000
#: Groups this many times smaller than one that was turned away wait, so that they take no room that it can use.
WAITING = 8

GROUP = ["group_key", "chunk"]


def accepted_groups(requests: dict[tuple[int, int], int], filled: list[int], quotas: list[int]) -> dict[tuple[int, int], tuple[int, int]]:
    """How many groups each shard takes of each size, and the first slot they get; adds their rows to ``filled``.

    ``requests`` counts the groups that ask, by size and shard.
    """
    taken, least = {}, 0
    for (size, shard), count in sorted(requests.items(), reverse=True):
        if size < least:
            break
        fits = min(count, (quotas[shard] - filled[shard]) // size)
        taken[size, shard] = fits, filled[shard]
        filled[shard] += fits * size
        if fits < count:
            least = max(least, size // WAITING)
    return taken


def _wishes(docs: DataFrame, shards: int) -> DataFrame:
    """Each group's size and all shards, those with most of its documents first."""
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("start")
    held = docs.where("group_key is not null").groupBy(*GROUP, start).agg(F.count("*").alias("n"))
    held = held.groupBy(*GROUP).agg(F.sum("n").alias("size"), F.map_from_entries(F.collect_list(F.struct("start", "n"))).alias("links"))

    def wish(shard: Column) -> Column:
        links = F.coalesce(F.try_element_at("links", shard), F.lit(0))
        return F.struct((-links).alias("links"), F.xxhash64(*GROUP, shard).alias("tie"), shard.alias("shard"))

    ranked = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), wish))
    return held.where("size > 1").select(*GROUP, "size", F.transform(ranked, lambda w: w.shard).alias("wishes"))


def _propagated(groups: DataFrame, quotas: list[int]) -> tuple[DataFrame, list[int]]:
    """Shard and first slot of each group, and the rows that each shard then has.

    Groups that fit in no shard have no shard; they stand in one line, and ``first`` is their place there.
    """
    spark, filled, settled = groups.sparkSession, [0] * len(quotas), []
    while True:
        room = F.array(*[F.lit(quota - rows).cast("long") for quota, rows in zip(quotas, filled, strict=True)])
        open_shards = F.filter("wishes", lambda shard: F.get(room, shard) >= F.col("size"))
        asking = groups.withColumn("shard", F.get(open_shards, F.lit(0)))
        # One row for each size and shard: their number grows with the square root of the rows at most.
        counts = asking.where("shard is not null").groupBy("size", "shard").count().collect()
        if not counts:
            break
        taken = accepted_groups({(r["size"], r["shard"]): r["count"] for r in counts}, filled, quotas)
        rows = [(size, shard, fits, first) for (size, shard), (fits, first) in taken.items()]
        answers = spark.createDataFrame(rows, "size long, shard int, fits long, begin long")
        ranked = numbered(asking.where("shard is not null"), ["size", "shard"], GROUP, "rank").join(answers, ["size", "shard"], "left")
        moved = F.coalesce(F.col("rank") < F.col("fits"), F.lit(False)).alias("moved")
        ranked = stage(ranked.select(*GROUP, "size", "wishes", "shard", (F.col("begin") + F.col("rank") * F.col("size")).alias("first"), moved))
        settled.append(ranked.where("moved").select(*GROUP, "size", "shard", "first"))
        groups = stage(ranked.where("not moved").select(*groups.columns).unionByName(asking.where("shard is null").select(*groups.columns)))
    # Each is larger than any room, and together they fit in all rooms: fewer than there are shards.
    cut = groups.select(*GROUP, "size").collect()
    places = accumulate((r["size"] for r in cut), initial=0)
    schema = groups.select(*GROUP, "size", F.lit(None).cast("int").alias("shard"), F.col("size").alias("first")).schema
    found = spark.createDataFrame([(*r, None, place) for r, place in zip(cut, places, strict=False)], schema)
    for more in settled:
        found = found.unionByName(more)
    return found, filled


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0) to documents.

    ``docs`` has ``doc_id`` and ``group_key``; rows of one key are linked, a null key links nothing. Shards differ
    by one row at most. A group larger than a shard fills whole shards; of the others, fewer than ``shards`` are cut.
    Repeated rows each take a slot; an empty table gives no rows.
    """
    return carrying_others(docs, ["doc_id", "group_key"], ["shard", "slot"], lambda rows: _sharded(rows, shards))


def _sharded(docs: DataFrame, shards: int) -> DataFrame:
    columns = docs.columns
    docs = stage(numbered(docs, ["group_key"], ["doc_id"], "rank"))
    total = docs.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    largest = max(1, total // shards)
    docs = docs.withColumn("chunk", F.expr(f"rank div {largest}")).withColumn("rank", F.col("rank") % largest)
    found, filled = _propagated(stage(_wishes(docs, shards)), quotas)

    # A group with very many rows is joined in parts, and so are the rows without a key.
    parts = found.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {PART}"))))
    placed = docs.withColumn("part", F.expr(f"rank div {PART}")).join(parts, [*GROUP, "part"], "left")
    line = found.where("shard is null").agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    linked = placed.where("first is not null").select(*columns, "shard", (F.col("first") + F.col("rank")).alias("place"))
    single = numbered(placed.where("first is null").select(*columns), [], ["group_key", "doc_id"], "place")
    waiting = single.select(*columns, F.lit(None).cast("int").alias("shard"), (F.col("place") + line).alias("place"))

    # The line fills the shards one after the other, those with most room first.
    rooms = sorted(((quota - rows, shard) for shard, (quota, rows) in enumerate(zip(quotas, filled, strict=True))), reverse=True)
    begins = accumulate((room for room, _ in rooms), initial=0)
    runs = []
    for (_, shard), begin in zip(rooms, begins, strict=False):
        first = F.lit(filled[shard] - begin).cast("long")
        runs.append(F.struct(F.lit(begin).cast("long").alias("begin"), F.lit(shard).alias("shard"), first.alias("shift")))
    run = F.element_at(F.filter(F.array(*runs), lambda r: r.begin <= F.col("place")), -1)
    rows = linked.unionByName(waiting).withColumn("run", F.when(F.col("shard").isNull(), run))
    slot = F.col("place") + F.coalesce("run.shift", F.lit(0))
    return rows.select(*columns, F.coalesce("shard", "run.shard").alias("shard"), slot.alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards whose counts differ by one at most, copies of a text in one shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("group_key"),
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
