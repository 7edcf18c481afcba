"""Document fingerprints from prefix polynomial hashes.

A text's code points c0, c1, ... give prefix sums of c[i] * base**i modulo a prime. The difference of
two prefixes, shifted back by the power of its start, is the hash of that span, so any two spans are
compared in constant time and the longest common extension of two positions is found by binary search.
A fingerprint holds the text's length, its whole hash and the smallest of its window hashes; the
share of small window hashes that two fingerprints have in common estimates how much text they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import mix, partitions, read_table, slices

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
WINDOW = 16
KEPT = 64


@cache
def _power_table(prime: int, base: int, log_size: int) -> np.ndarray:
    powers, step = np.ones(1, np.uint64), base
    for _ in range(log_size):
        powers = np.concatenate([powers, powers * np.uint64(step) % np.uint64(prime)])
        step = step * step % prime
    return powers


def _powers(prime: int, size: int, inverse: bool = False) -> np.ndarray:
    base = pow(BASE, -1, prime) if inverse else BASE
    return _power_table(prime, base, max(16, (size - 1).bit_length()))[:size]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PrefixHashes:
    """Prefix hashes of one text; spans are given by start and length in code points."""

    def __init__(self, codes: np.ndarray, primes: tuple[int, ...] = PRIMES):
        self.size, self.primes = len(codes), primes
        values = codes.astype(np.uint64) + np.uint64(1)
        self.prefixes = []
        for prime in primes:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(values * _powers(prime, self.size) % np.uint64(prime), out=sums[1:])
            self.prefixes.append(sums % np.uint64(prime))

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """Hash of one span, equal for equal spans of any two texts."""
        return tuple(
            (int(sums[start + length]) - int(sums[start])) * pow(BASE, -start, prime) % prime
            for prime, sums in zip(self.primes, self.prefixes, strict=True)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common text that begins at the two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def windows(self, length: int) -> np.ndarray:
        """First-prime hashes of all spans of ``length``, and of shorter ones at both ends."""
        prime = np.uint64(self.primes[0])
        pad = length - 1
        sums = np.concatenate([np.zeros(pad, np.uint64), self.prefixes[0], np.full(pad, self.prefixes[0][-1])])
        count = self.size + pad
        spans = (sums[length : length + count] + prime - sums[:count]) % prime
        shift = _powers(self.primes[0], self.size + pad, inverse=True)
        return spans * shift % prime


class Fingerprint:
    """Length, whole hash and smallest window hashes of a text."""

    def __init__(self, text: str):
        self.hashes = PrefixHashes(code_points(text))
        self.size = self.hashes.size
        self.whole = self.hashes.span(0, self.size)
        small = np.zeros(0, np.uint64)
        if self.size:
            mixed = mix(self.hashes.windows(WINDOW)) >> np.uint64(32)
            few = np.partition(mixed, 4 * KEPT)[: 4 * KEPT] if len(mixed) > 4 * KEPT else mixed
            small = np.unique(few)
            if len(small) < KEPT:
                small = np.unique(mixed)
        self.smallest = small[:KEPT].astype(">u4")

    def __str__(self) -> str:
        return f"{self.size:x}-{self.whole[0]:08x}{self.whole[1]:08x}-{self.smallest.tobytes().hex()}"


def likeness(one: Fingerprint, other: Fingerprint) -> float:
    """Estimated share of the two texts' windows that both have: 1 for equal texts, 0 for unrelated ones."""
    if (one.size, one.whole) == (other.size, other.whole):
        return 1.0
    if not one.size or not other.size:
        return 0.0
    smallest = np.union1d(one.smallest, other.smallest)[:KEPT]
    both = np.isin(smallest, one.smallest, assume_unique=True) & np.isin(smallest, other.smallest, assume_unique=True)
    return float(both.mean())


def in_blocks_with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt into ranges of ``doc_id``; the first one of each range also closes the range before.

    Adds ``block`` and ``closes``. Rows are sorted inside each partition, a block's closing row last. The
    first document of all closes the last block. Only one id per block passes through the driver.
    """
    spark = docs.sparkSession
    count = partitions(spark)
    docs = docs.withColumn("order_id", F.coalesce(F.col("doc_id"), F.lit(-(2**63))))
    ids = docs.select(F.col("order_id").cast("double").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count))) if count > 1 else []
    places = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    dealt = docs.withColumn("block", F.size(F.filter(places, lambda cut: cut <= F.col("order_id"))))
    firsts = sorted((r.block, r.first) for r in dealt.groupBy("block").agg(F.min("order_id").alias("first")).collect())
    closing = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    edges = spark.createDataFrame(closing, "first long, before int")
    # One row per block, so its size is bounded by the number of partitions.
    dealt = dealt.join(F.broadcast(edges), F.col("order_id") == F.col("first"), "left")
    own = F.struct(F.col("block").alias("block"), F.lit(False).alias("closes"))
    guest = F.struct(F.col("before").alias("block"), F.lit(True).alias("closes"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (
        dealt.withColumn("place", F.explode(places))
        .select("doc_id", "text", "place.block", "place.closes")
        .repartitionById(count, F.col("block"))
        .sortWithinPartitions("block", "closes", "doc_id", "text")
    )


EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_start long"
)


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in EDITED_SCHEMA.split(", ")]
    waiting, closed = None, None
    for batch in slices(batches):
        out = []
        for row in batch.to_pylist():
            if row["closes"] and closed == row["block"]:
                continue
            text = row["text"] or ""
            own = Fingerprint(text)
            if waiting:
                doc_id, before, print_before = waiting
                quarter = len(before) // 4
                edited = before[: len(before) - quarter] + text[:quarter]
                changed = Fingerprint(edited)
                sha = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                near = likeness(print_before, changed), likeness(print_before, own)
                shared = print_before.hashes.common_extension(0, changed.hashes, 0)
                out.append((doc_id, len(before), sha, str(print_before), str(changed), *near, shared))
            waiting = None if row["closes"] else (row["doc_id"], text, own)
            closed = row["block"] if row["closes"] else None
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out, strict=True)], names)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited text and the next document, and compare them.

    The edited text has its last quarter replaced by the beginning of the next document in order of
    ``doc_id``. A null text counts as empty. Null ids come first; rows that share an id are ordered by text.
    ``common_start`` is the length of the common beginning of a text and its edited text. An empty table
    gives no rows; columns other than ``doc_id`` and ``text`` are not used.
    """
    return in_blocks_with_next(docs.select("doc_id", "text")).mapInArrow(_edited_rows, EDITED_SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each beside those of its edited text and its next document."""
    return edited_fingerprints(read_table(spark, folder, "documents", "doc_id", "text"))
