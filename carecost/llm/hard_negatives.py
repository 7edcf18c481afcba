"""Hard negatives for training embeddings: vectors with another label that score almost as high as a true match.

Vectors are cut into segments, and each segment's mean and deviation are stored. For two vectors, the product of the means
plus or minus the product of the deviations bounds what a segment adds to their inner product. Pairs whose bounds
cannot reach the wanted scores are dropped, the rest are bounded again by shorter segments, and what is left is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecost.llm.common import partitions, slices, stage
from carecost.llm.nearest import usable, whole_parts

#: Number of segments of a vector at each level of the filter.
LEVELS = (4, 16)
ANCHORS_A_BLOCK = 256
VECTORS_A_BLOCK = 4096
LONGEST = np.iinfo(np.int64)


@dataclass(frozen=True)
class Mining:
    """How many matches and negatives an anchor gets, and how a negative scores, in percent of the match."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90

    def band(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of a negative for each score of a match, without leaving 64 bits."""
        hundreds, rest = scores // 100, scores % 100
        return hundreds * self.least_percent - (-rest * self.least_percent // 100), hundreds * self.most_percent + rest * self.most_percent // 100


def segment_summaries(matrix: np.ndarray) -> np.ndarray:
    """Mean and deviation of every segment at every level, scaled so that their products add up to inner products."""
    parts = []
    for count in LEVELS:
        segments = matrix.reshape(len(matrix), count, -1).astype(np.float64)
        scale = np.sqrt(segments.shape[2])
        parts += [segments.mean(axis=2) * scale, segments.std(axis=2) * scale]
    return np.concatenate(parts, axis=1)


def score_bounds(left: np.ndarray, right: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of all inner products between two sets of summarised vectors."""
    start, count = 2 * sum(LEVELS[:level]), LEVELS[level]
    means, deviations = (slice(start + i * count, start + (i + 1) * count) for i in (0, 1))
    middle, spread = left[:, means] @ right[:, means].T, left[:, deviations] @ right[:, deviations].T
    return middle - spread, middle + spread


class Scorer:
    """Exact scores of the pairs in two blocks that can lie within each anchor's range."""

    def __init__(self, width: int, bound: float):
        self.width, self.slack = width, bound * 1e-9 + 1
        self.kind = np.float64 if bound < 2**53 else np.int64 if bound < 2**62 else object

    def pairs(self, anchors: dict, vectors: dict, wanted: np.ndarray, least: np.ndarray, most: np.ndarray):
        """Rows, columns and scores of the wanted pairs whose score may lie between ``least`` and ``most``."""
        columns = np.arange(wanted.shape[1])
        for level in range(len(LEVELS)):
            lower, upper = score_bounds(anchors["summary"], vectors["summary"][columns], level)
            wanted = wanted & (upper + self.slack >= least[:, None]) & (lower - self.slack <= most[:, None])
            left = wanted.any(axis=0)
            columns, wanted = columns[left], wanted[:, left]
        rows = np.flatnonzero(wanted.any(axis=1))
        scores = anchors["matrix"][rows].astype(self.kind) @ vectors["matrix"][columns].astype(self.kind).T
        if self.kind is object:
            scores = np.clip(scores, LONGEST.min, LONGEST.max)
        chosen, places = np.nonzero(wanted[rows])
        return rows[chosen], columns[places], scores[chosen, places].astype(np.int64)


class Best:
    """The ``k`` highest scores of each list so far, ties by smaller id."""

    def __init__(self, lists: int, k: int):
        self.k, self.least, self.rows = k, np.full(lists, LONGEST.min), np.empty((0, 3), np.int64)

    def add(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.least[lists]
        rows = np.concatenate([self.rows, np.column_stack([lists, ids, scores])[high]])
        rows = rows[np.lexsort((rows[:, 1], ~rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]


def _packed(df: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors with their segment summaries; all columns but the vector hold whole numbers."""
    numbers = [c for c in df.columns if c != "vector"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            matrix, vectors = np.zeros((batch.num_rows, width), np.int64), batch.column("vector")
            matrix[np.arange(width) < np.asarray(vectors.value_lengths())[:, None]] = vectors.flatten().to_numpy()
            columns = [np.asarray(batch.column(c).to_pylist(), np.int64) for c in numbers]
            blobs = [x.tobytes() for x in (*columns, matrix, segment_summaries(matrix))]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in blobs], [*numbers, "matrix", "summary"])

    return df.mapInArrow(pack, ", ".join(f"{c} binary" for c in [*numbers, "matrix", "summary"]))


def _meeting(anchors: DataFrame, blocks: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work`` on each block of anchors beside all blocks of vectors, dealt over the session's partitions.

    ``work(anchors)`` returns an object that takes blocks of vectors with ``see`` and ends with the columns of ``found``.
    A merge join passes one block of anchors after the other along the vectors of its partition.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    salts = partitions(blocks.sparkSession)
    left = anchors.select(F.struct(*anchors.columns).alias("anchors"), F.xxhash64("vec_id").alias("block"))
    left = left.withColumn("meet", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    right = blocks.select(F.struct(*blocks.columns).alias("vectors"), F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("meet"))

    def arrays(row: dict) -> dict:
        return {c: np.frombuffer(x, np.float64 if c == "summary" else np.int64) for c, x in row.items()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, current = None, None
        for batch in slices(batches, 1):
            if current is None or batch.column("block")[0].as_py() != block:
                if current is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in current.found()], names)
                block, current = batch.column("block")[0].as_py(), work(arrays(batch.column("anchors")[0].as_py()))
            current.see(arrays(batch.column("vectors")[0].as_py()))
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in current.found()], names)

    return left.join(right.hint("merge"), "meet").select("block", "anchors", "vectors").mapInArrow(meet, schema)


def _shaped(block: dict) -> dict:
    count = len(block["vec_id"])
    return block | {c: block[c].reshape(count, -1) for c in ("matrix", "summary")}


class _Matches:
    """Best vectors of an anchor's own label."""

    def __init__(self, anchors: dict, scorer: Scorer, mining: Mining):
        self.anchors, self.scorer = _shaped(anchors), scorer
        self.best = Best(len(anchors["vec_id"]), mining.positives)

    def see(self, vectors: dict) -> None:
        ids = self.anchors["vec_id"]
        wanted = (self.anchors["label"][:, None] == vectors["label"]) & (ids[:, None] != vectors["vec_id"])
        most = np.full(len(ids), LONGEST.max)
        rows, columns, scores = self.scorer.pairs(self.anchors, _shaped(vectors), wanted, self.best.least, most)
        self.best.add(rows, vectors["vec_id"][columns], scores)

    def found(self) -> tuple:
        rows, ids, scores = self.best.rows.T
        return self.anchors["vec_id"][rows], ids, scores


class _Negatives:
    """Best vectors of other labels within the band below each match of an anchor."""

    def __init__(self, anchors: dict, scorer: Scorer, mining: Mining):
        self.anchors, self.scorer = _shaped(anchors), scorer
        # One column per match; unused ones have an empty band.
        scores = np.column_stack([anchors[f"score{i}"] for i in range(mining.positives)])
        given = np.arange(mining.positives) < anchors["matches"][:, None]
        least, most = mining.band(scores)
        self.least, self.most = np.where(given, least, LONGEST.max), np.where(given, most, LONGEST.min)
        self.best = Best(scores.size, mining.negatives)

    def see(self, vectors: dict) -> None:
        open_bands = self.least <= self.most
        floors = np.where(open_bands, np.maximum(self.least, self.best.least.reshape(self.least.shape)), LONGEST.max)
        wanted = (self.anchors["label"][:, None] != vectors["label"]) & open_bands.any(axis=1)[:, None]
        most = np.where(open_bands, self.most, LONGEST.min).max(axis=1)
        rows, columns, scores = self.scorer.pairs(self.anchors, _shaped(vectors), wanted, floors.min(axis=1), most)
        for match in range(self.least.shape[1]):
            inside = (scores >= floors[rows, match]) & (scores <= self.most[rows, match])
            self.best.add(rows[inside] * self.least.shape[1] + match, vectors["vec_id"][columns[inside]], scores[inside])

    def found(self) -> tuple:
        (lists, ids, scores), width = self.best.rows.T, self.least.shape[1]
        return self.anchors["vec_id"][lists // width], lists % width, ids, scores


def mine_hard_negatives(table: DataFrame, is_anchor: Column, mining: Mining | None = None, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best matches, the best vectors with another label that score somewhat below the match.

    ``table`` has ``vec_id``, ``label`` and ``embedding``; further columns are ignored unless ``is_anchor`` reads them. Each
    component is multiplied by ``scale`` and rounded down, and scores are inner products of these whole numbers. An anchor's
    matches are the highest-scoring other vectors of its label. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``; equal scores are ranked by smaller id.

    Rows take no part if their id, label or vector is null or a component is null or not finite. Exact repeats count once. An
    anchor id with several different rows stands for the smallest of them by label, then vector; an anchor is never compared
    with rows of its own id for matches. Shorter vectors count as ending in zeros. Scores beyond 64 bits count as the
    largest or smallest such number. A table without anchors or without matches gives no rows.
    """
    mining = mining or Mining()
    chosen = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = whole_parts(F.col("embedding"), scale).alias("vector")
    rows = stage(chosen.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole, is_anchor.alias("is_anchor")).distinct())
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, bound = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    width = -(-max(longest or 0, 1) // LEVELS[-1]) * LEVELS[-1]
    scorer = Scorer(width, bound or 0.0)
    blocks = stage(_packed(rows.drop("is_anchor"), width, VECTORS_A_BLOCK))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = stage(anchors.select("vec_id", "row.*"))

    packed = stage(_packed(anchors, width, ANCHORS_A_BLOCK))
    matches = _meeting(packed, blocks, lambda a: _Matches(a, scorer, mining), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = matches.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < mining.positives)
    matches = stage(matches)

    scores = [F.coalesce(F.max(F.when(F.col("place") == i, F.col("positive_score"))), F.lit(0)).alias(f"score{i}") for i in range(mining.positives)]
    matched = matches.groupBy("anchor_id").agg(F.count("*").alias("matches"), *scores)
    matched = anchors.join(matched, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    packed = stage(_packed(matched, width, ANCHORS_A_BLOCK))
    negatives = _meeting(packed, blocks, lambda a: _Negatives(a, scorer, mining), "anchor_id long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    negatives = negatives.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mining.negatives)
    return negatives.join(matches, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
