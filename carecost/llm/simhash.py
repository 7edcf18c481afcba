"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in two bits at most.

Generalised pigeonhole search: the bits are dealt into parts, correlated ones together. Two fingerprints that differ in two
bits must come close in some part, whichever way the allowed difference is divided among the parts. Each fingerprint
divides it so that its parts, probed that far, are estimated to hold the fewest candidates; those are then compared
in full. Fingerprints in crowds, where no part is selective, are probed as a single part of all 64 bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import partitions, read_table, slices, stage
from carecost.llm.components import connected

SHINGLE = 3
SEED = 42
BITS = np.arange(64, dtype=np.uint64)
#: Most bits in which linked fingerprints differ.
DISTANCE = 2
#: Bits of each part. More parts would be less selective, fewer would need more probes.
PARTS = (22, 21, 21)
#: Probing all 64 bits meets half-way: it asks for the fingerprint and its neighbours at one bit, and finds as many at most.
CROWDED = 2 * (1 + 64)
#: A value of a part is frequent when it occurs this many times as often as an average one.
FREQUENT = 16
#: Bytes of a text that are split into words at a time.
RUN = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _words(text: bytes | None) -> Iterator[list[bytes]]:
    """Lower-cased words in runs that share ``SHINGLE - 1`` words, so that each shingle lies in one run."""
    text, start, last = (text or b"").lower(), 0, []
    while start < len(text):
        space = SPACE.search(text, start + RUN)
        stop = space.start() if space else len(text)
        words = last + text[start:stop].split()
        start = stop
        if len(words) < SHINGLE and start < len(text):
            last = words
            continue
        yield words
        last = words[1 - SHINGLE :]


def simhash(text: bytes | None) -> int:
    """Fingerprint whose bits are set where over half of the text's three-word shingles have them set in their hash."""
    total, ones = 0, np.zeros(64, np.int64)
    for words in _words(text):
        if total and len(words) < SHINGLE:
            break
        if not words:
            continue
        joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends, width = np.cumsum(sizes), min(SHINGLE, len(words))
        spans = map(slice, (ends - sizes)[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64)
        total += len(hashes)
        for start in range(0, len(hashes), 4096):
            part = hashes[start : start + 4096].astype("<u8").view(np.uint8)
            ones += np.unpackbits(part.reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.fromiter(map(simhash, batch.column("text").to_pylist()), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])


def correlated_parts(agreement: np.ndarray) -> list[np.ndarray]:
    """Deal the bits into parts, each grown from the bit that is most correlated with those not yet dealt."""
    strength = np.abs(agreement - np.diag(np.diag(agreement)))
    free, parts = np.ones(64, bool), []
    for size in PARTS:
        own = [int(np.argmax(np.where(free, strength[:, free].sum(axis=1), -1)))]
        free[own] = False
        while len(own) < size:
            own.append(int(np.argmax(np.where(free, strength[:, own].sum(axis=1), -1))))
            free[own] = False
        parts.append(np.array(own, np.uint64))
    return parts


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much more often each pair of bits is equal than different."""
    total = np.zeros((64, 64), np.int64)
    for batch in slices(batches, 4096):
        prints = batch.column("print").to_numpy().view(np.uint64)
        signs = ((prints[:, None] >> BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
        total += (signs.T @ signs).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())], ["place", "n"])


class Probing:
    """Decides how far each part of a fingerprint is probed, and lists the keys to probe."""

    def __init__(self, parts: list[np.ndarray], count: int):
        self.parts, self.count = parts, count
        self.values, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """For every part, the number of the part followed by the fingerprint's bits in it."""
        out = np.zeros((len(prints), len(self.parts)), np.int64)
        for part, bits in enumerate(self.parts):
            own = np.zeros(len(prints), np.uint64)
            for place, bit in enumerate(bits):
                own |= (prints >> bit & np.uint64(1)) << np.uint64(place)
            out[:, part] = own.astype(np.int64) | part << 32
        return out

    def average(self, part: int) -> float:
        return self.count / 2 ** len(self.parts[part])

    def neighbours(self, keys: np.ndarray, part: int) -> np.ndarray:
        """The keys themselves and those that differ in one bit."""
        flips = np.append(0, 1 << np.arange(len(self.parts[part]), dtype=np.int64))
        return keys[:, None] ^ flips

    def expected(self, keys: np.ndarray, part: int) -> np.ndarray:
        """Fingerprints with each key: counted for frequent ones, the average for others."""
        places = np.searchsorted(self.values, keys)
        known = np.append(self.values, -1)[places] == keys
        return np.where(known, np.append(self.sizes, 0)[places], self.average(part))

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Probes plus expected candidates of each part when it is not probed, probed as it is, or also at one bit."""
        out = np.zeros((*keys.shape, 3))
        for part in range(keys.shape[1]):
            near = self.neighbours(keys[:, part], part)
            found = self.expected(near, part) + 1
            out[:, part, 1], out[:, part, 2] = found[:, 0], found.sum(axis=1)
        return out

    def allocate(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cheapest way to give ``DISTANCE + 1`` steps to the parts, and its cost.

        A part with s steps is probed up to s - 1 differing bits. If every part differed in as many bits as it has steps,
        the fingerprints would differ in more than ``DISTANCE`` bits, so one part is always probed far enough.
        """
        rows, parts, choices = costs.shape
        best = np.full((rows, DISTANCE + 2), np.inf)
        best[:, 0] = 0
        taken = np.zeros((parts, rows, DISTANCE + 2), np.int64)
        for part in range(parts):
            after = np.full_like(best, np.inf)
            for steps in range(choices):
                total = best[:, : DISTANCE + 2 - steps] + costs[:, part, steps, None]
                better = total < after[:, steps:]
                after[:, steps:] = np.where(better, total, after[:, steps:])
                taken[part][:, steps:] = np.where(better, steps, taken[part][:, steps:])
            best = after
        left, steps = np.full(rows, DISTANCE + 1), np.zeros((rows, parts), np.int64)
        for part in reversed(range(parts)):
            steps[:, part] = taken[part][np.arange(rows), left]
            left = left - steps[:, part]
        return steps, best[:, -1]


def _part_keys(probing: Probing):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            found = probing.keys(batch.column("print").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel())], ["key"])

    return keys


def _probes(probing: Probing):
    """Rows to find (kind 0), rows that ask (kind 1) and the half-way points of crowded fingerprints (kind 2)."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            prints = batch.column("print").to_numpy()
            keys = probing.keys(prints.view(np.uint64))
            costs = probing.costs(keys)
            steps, cost = probing.allocate(costs)
            crowded, out = cost > CROWDED, []
            for part in range(keys.shape[1]):
                # A key with more fingerprints than a probe may cost is never asked for.
                listed = np.flatnonzero(costs[:, part, 1] <= CROWDED)
                out.append((0, listed, keys[listed, part]))
                alone = np.flatnonzero(~crowded & (steps[:, part] == 1))
                out.append((1, alone, keys[alone, part]))
                wide = np.flatnonzero(~crowded & (steps[:, part] == 2))
                near = probing.neighbours(keys[wide, part], part)
                out.append((1, np.repeat(wide, near.shape[1]), near.ravel()))
            rows = np.flatnonzero(crowded)
            half_way = prints[rows, None].view(np.uint64) ^ np.append(np.uint64(0), np.uint64(1) << BITS)
            out.append((2, np.repeat(rows, 65), half_way.ravel().view(np.int64)))
            rows = np.concatenate([r for _, r, _ in out])
            kinds = np.concatenate([np.full(len(r), kind, np.int8) for kind, r, _ in out])
            asked = np.concatenate([k for _, _, k in out])
            reps = batch.column("rep").to_numpy()[rows]
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(asked), pa.array(prints[rows]), pa.array(reps)], ["kind", "key", "print", "rep"])

    return probe


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ``rep`` of distinct fingerprints that join all those at most two bits apart.

    Each fingerprint is compared with ``CROWDED`` others at most, or a few times the average number per key where that is more.
    """
    count = prints.count()
    pairs = prints.mapInArrow(_agreement, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    agreement = np.zeros(64 * 64)
    agreement[[r.place for r in pairs]] = [r.n for r in pairs]
    probing = Probing(correlated_parts(agreement.reshape(64, 64)), count)
    # Fewer than one in sixteen values can be this frequent, however many fingerprints there are.
    least = FREQUENT * max(1.0, probing.average(1))
    frequent = prints.mapInArrow(_part_keys(probing), "key long").groupBy("key").count().where(F.col("count") > least).orderBy("key").collect()
    probing.values = np.array([r.key for r in frequent], np.int64)
    probing.sizes = np.array([r["count"] for r in frequent], np.int64)
    probes = stage(prints.mapInArrow(_probes(probing), "kind byte, key long, print long, rep long"))
    listed = probes.where("kind = 0").select("key", F.col("print").alias("other"), F.col("rep").alias("b"))
    asking = probes.where("kind = 1").select("key", "print", F.col("rep").alias("a"))
    close = (F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= DISTANCE)
    found = asking.join(listed, "key").where(close).select("a", "b")
    # At most 65 fingerprints share a half-way point, and any two of them are two bits apart or less.
    crowds = probes.where("kind = 2").groupBy("key").agg(F.min("rep").alias("a"), F.collect_list("rep").alias("reps"))
    return found.unionByName(crowds.where(F.size("reps") > 1).select("a", F.explode("reps").alias("b")).where("a != b"))


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in two bits at most, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the smallest ``doc_id`` that can be
    reached, itself included); further columns are ignored. Words are split at ASCII white space, with A-Z lower-cased, and
    repeated shingles count each time. A text with fewer than three words is one shingle. Null texts and texts
    without words have the fingerprint zero and are linked like any other. Texts of any length are read whole. Rows that
    share an id are linked only through their texts; rows without an id get no component. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = stage(texts.mapInArrow(_fingerprints, "doc_id long, print long"))
    # Copies of one text may be a large part of all rows, so they are dealt into shares that are joined side by side.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(partitions(docs.sparkSession))).cast("int")
    shares = stage(found.where("doc_id is not null").groupBy("print", share.alias("share")).agg(F.min("doc_id").alias("low")))
    prints = stage(shares.groupBy("print").agg(F.min("low").alias("rep")))
    # One document id may stand for several fingerprints if rows share it; the graph then joins them through that id.
    joined = connected(close_links(prints))
    named = prints.join(joined, F.col("rep") == F.col("node"), "left").select("print", F.coalesce("component", "rep").alias("component_id"))
    named = shares.select("print", "share").join(named, "print")
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return found.withColumn("share", share).join(named, ["print", "share"], "left").select(
        "doc_id", hexadecimal, F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprint."""
    return simhash_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
