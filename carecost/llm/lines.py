"""Removal of lines that several documents share.

Distinct lines that at least two documents hold are dealt into shards by hash. Each shard is a minimal perfect hash
over its lines that leads to compact arrays: a fingerprint of the line, its number of documents and the smallest
id among them. Documents probe the arrays with packed batches of line hashes, one message per document and shard, so
lines are never joined with lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carecost.llm.common import carrying_others, partitions, read_table, slices, stage
from carecost.llm.perfect_hash import PerfectHash

WHITE = b" \t\n\x0b\x0c\r"
SHORTEST = 10
LINES_A_SHARD = 1 << 18
FIRST_ID = -(2**63)


def line_hashes(text: str | None, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's lines that are long enough to count, and two 64-bit hashes of each one's key.

    The key is the line without ASCII white space at both ends and with A-Z lower-cased.
    """
    numbers, digests = [], []
    for number, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
        key = line.strip(WHITE).lower()
        if len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest):
            numbers.append(number)
            digests.append(xxhash.xxh3_128_digest(key))
    return np.array(numbers, np.int64), np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrow lists of whole numbers, one per array."""
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([*arrays, np.zeros(0, np.int64)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [line_hashes(text) for text in batch.column("text").to_pylist()]
        columns = [_lists([n for n, _ in found]), _lists([h[:, 0] for _, h in found]), _lists([h[:, 1] for _, h in found])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("order_id"), batch.column("text_key"), *columns], ["order_id", "text_key", "numbers", "keys", "prints"]
        )


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard from rows that are sorted by shard."""
    names = ["shard", "places", "prints", "firsts", "counts"]

    def built(shard: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        key, fingerprint, first, count = np.concatenate(parts, axis=1)
        # Lines that agree in the key alone share a place; the fingerprint tells the one that is kept there.
        order = np.lexsort((fingerprint, key))
        single = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        order = order[single]
        table = PerfectHash(key[order].view(np.uint64))
        places = np.empty(len(order), np.int64)
        places[table.places(key[order].view(np.uint64))] = order
        arrays = [table.to_bytes(), *[x[places].tobytes() for x in (fingerprint, first, count)]]
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *[pa.array([a], pa.binary()) for a in arrays]], names)

    current, parts = None, []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        columns = np.stack([batch.column(c).to_numpy() for c in ("key", "print", "first", "count")])
        starts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(shards)], strict=True):
            if parts and shards[start] != current:
                yield built(current, parts)
                parts = []
            current = int(shards[start])
            parts.append(columns[:, start:end])
    if parts:
        yield built(current, parts)


def repeated_line_index(hashed: DataFrame) -> tuple[DataFrame, int]:
    """Shards over the lines that at least two documents hold, and their number."""
    lines = hashed.select("order_id", F.explode(F.arrays_zip("keys", "prints")).alias("line"))
    found = lines.groupBy(F.col("line.keys").alias("key"), F.col("line.prints").alias("print")).agg(
        F.min("order_id").alias("first"), F.max("order_id").alias("last"), F.count("*").alias("count")
    )
    found = stage(found.where("first < last").drop("last"))
    shards = found.count() // LINES_A_SHARD + 1
    dealt = found.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    dealt = dealt.repartitionById(min(shards, 10 * partitions(hashed.sparkSession)), F.col("shard")).sortWithinPartitions("shard")
    schema = "shard int, places binary, prints binary, firsts binary, counts binary"
    return stage(dealt.mapInArrow(_build, schema)), shards


def _questions(shards: int):
    """Split each document's hashes into one message per shard."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            columns = [batch.column(c).to_pylist() for c in ("order_id", "text_key")]
            lists = [batch.column(c) for c in ("numbers", "keys", "prints")]
            for i, (order_id, text_key) in enumerate(zip(*columns, strict=True)):
                numbers, keys, prints = (x[i].values.to_numpy() for x in lists)
                owners = keys % shards
                for shard in np.unique(owners):
                    own = owners == shard
                    rows.append((int(shard), order_id, text_key, *[x[own].tobytes() for x in (numbers, keys, prints)]))
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                arrays = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["shard", "order_id", "text_key", "numbers", "keys", "prints"])

    return split


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop per document; a shard's arrays come before the questions to it."""
    index = None
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            if row["places"] is not None:
                arrays = [np.frombuffer(row[c], np.int64) for c in ("prints", "firsts", "counts")]
                index = (row["shard"], PerfectHash.from_bytes(row["places"]), *arrays)
            elif index and index[0] == row["shard"]:
                numbers, keys, prints = (np.frombuffer(row[c], np.int64) for c in ("numbers", "keys", "prints"))
                _, table, known, firsts, counts = index
                places = table.places(keys.view(np.uint64))
                dropped = (places >= 0) & (known[places] == prints) & (firsts[places] != row["order_id"]) & (counts[places] > 1)
                if dropped.any():
                    rows.append((row["order_id"], row["text_key"], numbers[dropped]))
        if rows:
            ids, keys, numbers = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), _lists(list(numbers))], ["order_id", "text_key", "numbers"]
            )


def lines_to_drop(hashed: DataFrame) -> DataFrame:
    """Numbers of the lines to drop, one row per document that has some."""
    index, shards = repeated_line_index(hashed)
    # Each shard is copied so often that all tasks have one; a line in most documents then asks many tasks.
    copies = max(1, partitions(hashed.sparkSession) // shards)
    message = "shard int, order_id long, text_key long, numbers binary, keys binary, prints binary"
    questions = hashed.mapInArrow(_questions(shards), message)
    questions = questions.withColumn("copy", F.pmod(F.xxhash64("order_id", "text_key"), F.lit(copies)).cast("int"))
    shelves = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    asked = shelves.unionByName(questions, allowMissingColumns=True)
    asked = asked.repartitionById(shards * copies, F.col("shard") * copies + F.col("copy")).sortWithinPartitions("shard", "copy", F.col("places").isNull())
    found = asked.mapInArrow(_answers, "order_id long, text_key long, numbers array<long>")
    return found.groupBy("order_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("_dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep a line that several documents share only in the document with the smallest id.

    Lines are compared without white space at both ends and without regard to the case of A-Z; those under ten
    code points always stay. ``text`` becomes the kept lines, joined by newlines; ``n_lines`` (before) and ``n_dropped``
    are added and replace columns of that name. A null text counts as one empty line. A null id counts
    as the smallest; rows that share an id are one document, so they do not make a line repeated. An empty table gives no rows.
    """
    return carrying_others(docs, ["doc_id", "text"], ["n_lines", "n_dropped"], _without_repeated)


def _without_repeated(docs: DataFrame) -> DataFrame:
    columns = docs.columns
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID))
    keyed = docs.select(*columns, order.alias("order_id"), F.xxhash64("text").alias("text_key"))
    schema = "order_id long, text_key long, numbers array<long>, keys array<long>, prints array<long>"
    hashed = stage(keyed.select("order_id", "text_key", "text").mapInArrow(_hashed, schema))
    dropped = stage(lines_to_drop(hashed))
    marked = keyed.join(dropped, ["order_id", "text_key"], "left").select(*columns, "_dropped")
    fields = [StructField("text", docs.schema["text"].dataType) if f.name == "text" else f for f in docs.select(*columns).schema]
    fields += [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, lines, counts = batch.column("text").to_pylist(), [], []
            for i, numbers in enumerate(batch.column("_dropped").to_pylist()):
                own = texts[i] or ""
                lines.append(own.count("\n") + 1)
                counts.append(len(numbers or ()))
                if numbers:
                    gone = set(numbers)
                    own = "\n".join(line for number, line in enumerate(own.split("\n")) if number not in gone)
                texts[i] = own
            out = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*out, pa.array(lines, pa.int64()), pa.array(counts, pa.int64())], [*columns, "n_lines", "n_dropped"])

    return marked.mapInArrow(rebuild, StructType(fields))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after repeated ones are dropped, with a digest of what is kept."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
