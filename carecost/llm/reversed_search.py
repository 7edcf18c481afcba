"""Ranked lexical search with documents and queries in swapped roles.

The query items are few and known beforehand, so they are indexed: each of their terms lists the items that hold it.
This index is sent to all tasks. The documents stream past it, each one's term counts add up its scores for all items
at once, and a task keeps only the best few documents of each item. A last step merges these lists.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.llm.common import read_table, slices

#: Item text, in characters, that one index holds; more items take further passes over the documents.
INDEXED_CHARACTERS = 4_000_000
#: Bytes of a text that are split into terms at a time.
RUN = 1 << 20
#: ASCII signs and control characters become spaces, A-Z become a-z; digits, letters and all other bytes stay.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_runs(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a text in order: runs of digits, letters and characters beyond ASCII, with only A-Z lower-cased."""
    text, start = (text or b"").translate(PLAIN), 0
    while start < len(text):
        stop = text.find(b" ", start + RUN)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


class ItemIndex:
    """Which items hold each term, and how often."""

    def __init__(self, items: dict[int | None, list[bytes | None]]):
        self.ids = list(items)
        counts = [Counter(t for text in texts for run in term_runs(text) for t in run) for texts in items.values()]
        self.places = {term: place for place, term in enumerate(sorted(set().union(*counts)))}
        found = sorted((self.places[term], item, n) for item, own in enumerate(counts) for term, n in own.items())
        terms, self.items, self.times = np.array(found, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(terms, np.arange(len(self.places) + 1))
        self.weights = np.zeros(len(self.places), np.int64)

    def weigh(self, documents: int, holders: dict[int, int]) -> None:
        """Give each term a weight that falls with the number of documents that hold it."""
        for place, n in holders.items():
            self.weights[place] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))

    def count(self, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of a text's terms, and the places and counts of those that items hold."""
        total, known = 0, Counter()
        for run in term_runs(text):
            total += len(run)
            known.update(map(self.places.get, run))
        known.pop(None, None)
        return total, np.fromiter(known.keys(), np.int64, len(known)), np.fromiter(known.values(), np.int64, len(known))

    def scores(self, places: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
        """Score of a document for every item; ``length`` is 100 for a document of average length."""
        gains = self.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
        sizes = self.starts[places + 1] - self.starts[places]
        postings = np.repeat(self.starts[places + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        out = np.zeros(len(self.ids), np.int64)
        np.add.at(out, self.items[postings], self.times[postings] * np.repeat(gains, sizes))
        return out


class BestDocuments:
    """The ``k`` best documents of every item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.empty((0, 3), np.int64)
        self.waiting: list[np.ndarray] = []

    def offer(self, doc_id: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        self.waiting.append(np.column_stack([items, np.full(len(items), doc_id), scores[items]]))

    def settle(self) -> np.ndarray:
        """Rows of (item, document, score) that stay; equal scores prefer the smaller document id."""
        rows = np.concatenate([self.rows, *self.waiting])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows, self.waiting = rows[rank < self.k], []
        last = self.rows[rank[rank < self.k] == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]
        return self.rows


def _count_holders(index):
    """Per task: documents with terms (place -1), all their terms (place -2), and the documents that hold each item term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(index.value.places) + 2, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total, places, _ = index.value.count(text)
                holders[places] += 1
                holders[-2:] += total, total > 0
        places = np.flatnonzero(holders)
        names = np.where(places < len(holders) - 2, places, places - len(holders))
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(holders[places])], ["place", "n"])

    return count


def _rank(index, documents: int, terms: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(index.value.ids), k)
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                total, places, counts = index.value.count(text)
                if len(places):
                    best.offer(doc_id, index.value.scores(places, counts, 25 + 75 * total * documents // terms))
            best.settle()
        items, docs, scores = best.rows.T
        ids = pa.array(index.value.ids, pa.int64()).take(pa.array(items))
        yield pa.RecordBatch.from_arrays([ids, pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    return rank


def search_reversed(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item, by the terms that they share.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; further columns are ignored. A shared term
    counts more the fewer documents hold it and the shorter the document is; repeats in a document count less and less.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal scores are ranked by smaller ``doc_id``.

    Items with one id, or without any, are taken together as one item, and repeated rows of it count once. Documents without
    an id take no part; those that share an id are ranked one by one. Null texts and texts without a term match
    nothing, texts of any length are read whole, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    items = items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEXED_CHARACTERS + 1
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        found = found.unionByName(_search_block(docs, items.where(_in_block(F.col("item_id"), block, blocks)), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _in_block(item_id: Column, block: int, blocks: int) -> Column:
    return F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Best documents per task for the items of one index."""
    spark, texts = docs.sparkSession, defaultdict(list)
    for row in items.distinct().collect():
        texts[row.item_id].append(bytes(row.text))
    index = ItemIndex(texts)
    counted = docs.mapInArrow(_count_holders(spark.sparkContext.broadcast(index)), "place long, n long")
    holders = {r.place: r.n for r in counted.groupBy("place").agg(F.sum("n").alias("n")).collect()}
    documents, terms = holders.pop(-1, 0), holders.pop(-2, 1)
    index.weigh(documents, holders)
    return docs.mapInArrow(_rank(spark.sparkContext.broadcast(index), documents, terms, k), "item_id long, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best documents for every benchmark item."""
    return search_reversed(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "item_id", "text"))
