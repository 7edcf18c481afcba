"""Scores of documents by a byte model that learns from the corpus with context-tree weighting.

Texts are dealt into blocks. Each block counts its own words and byte windows and sends them, packed into arrays, to
shards that add up the counts of the whole corpus and weigh the contexts. Every block gets back just the
entries that it asked for, so no task ever holds the whole model, which grows with the corpus. All tasks share only
what is known of contexts of up to two bytes, which is at most 65,536 numbers of each kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import group_borders, hash_words, mix, partitions, read_table, slices, split_words, stage
from carecost.llm.context_trees import (
    BITS,
    MiddleContexts,
    ShortContexts,
    estimate,
    own_weight,
    shorter,
    summed,
    weigh_long_contexts,
    weigh_short_contexts,
)

DEPTH = 5
#: Longer contexts are weighed in the shard of their nearest bytes; there are at most 65,536 contexts of this length.
MIDDLE = 2
END = b"\n"
#: What blocks ask for: words, windows of full depth, and these cut to contexts of the middle length.
WORDS, WINDOWS, CUT_WINDOWS = 0, 1, 2


def window_codes(words: list[bytes], depth: int) -> np.ndarray:
    """Codes of all windows of a text: its words with single spaces, then the end; the text follows only ends."""
    text = np.frombuffer(END * depth + b" ".join(words) + END, np.uint8).astype(np.uint64)
    size = len(text) - depth
    codes = np.zeros(size, np.uint64)
    for back in range(1, depth + 1):
        codes = (codes << np.uint64(8)) | text[depth - back : depth - back + size]
    return (codes << np.uint64(8)) | text[depth:]


class _Counts:
    """Counts by key that are summed whenever much has been added."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, keys: np.ndarray, counted: bool) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.parts.append((keys, counts if counted else np.zeros_like(counts)))
        self.size += len(keys)
        if self.size > 4_000_000:
            self.parts = [self.total()]
            self.size = -len(self.parts[0][0])

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))


def _lists(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values))


def _shard_of(kind: int, keys: np.ndarray, depth: int, shards: int) -> np.ndarray:
    """Windows are dealt by their nearest three bytes, so that all longer contexts of these meet; cut ones by their context."""
    left_out = {WORDS: 0, WINDOWS: depth - MIDDLE, CUT_WINDOWS: 1}[kind]
    return mix(keys >> np.uint64(BITS * left_out)) % np.uint64(shards)


def _block_counts(depth: int, shards: int):
    """Counts of each block, one message per kind and shard."""

    def messages(block: int, counts: list[_Counts]) -> Iterator[pa.RecordBatch]:
        words, windows = (own.total() for own in counts)
        cut = summed(shorter(windows[0], depth, MIDDLE), windows[1])
        for kind, (keys, totals) in enumerate((words, windows, cut)):
            shard = _shard_of(kind, keys, depth, shards)
            order = np.argsort(shard, kind="stable")
            keys, totals, shard = keys[order].view(np.int64), totals[order], shard[order].astype(np.int32)
            borders = group_borders(shard)
            same = [np.full(len(borders) - 1, x, np.int32) for x in (kind, block)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[borders[:-1]]), *map(pa.array, same), _lists(keys, borders), _lists(totals, borders)],
                ["shard", "kind", "block", "keys", "counts"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, []
        for batch in slices(batches):
            blocks, learned = batch.column("block").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
            words = [split_words(text) for text in batch.column("text").to_pylist()]
            for start, end in zip(borders := group_borders(blocks).tolist(), borders[1:], strict=False):
                if current != blocks[start]:
                    if counts:
                        yield from messages(current, counts)
                    current, counts = int(blocks[start]), [_Counts(), _Counts()]
                for own in (True, False):
                    texts = [words[i] for i in range(start, end) if learned[i] == own]
                    if texts:
                        counts[WORDS].add(np.concatenate([hash_words([*text, END]) for text in texts]), own)
                        counts[WINDOWS].add(np.concatenate([window_codes(text, depth) for text in texts]), own)
        if counts:
            yield from messages(current, counts)

    return count


REPLIES = "kind int, block int, keys array<long>, answers array<double>"
#: What shards report for the whole corpus instead of one block: token counts, windows with contexts shorter than the
#: middle length, and for contexts of that length the evidence of their own estimate and of the longer contexts.
TOKENS, SHORT_WINDOWS, EVIDENCE, EVIDENCE_BELOW = 3, 4, 5, 6


def _shard_answers(depth: int):
    """Add up the counts of a shard over all blocks and answer each block's message."""

    def answered(kind: int, messages: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, counts = summed(np.concatenate([k for _, k, _ in messages]), np.concatenate([c for _, _, c in messages]))
        if kind == WORDS:
            answers = counts.astype(float)
            reports = [(TOKENS, np.zeros(1, np.uint64), np.array([counts.sum()])), (TOKENS, np.ones(1, np.uint64), np.array([(counts > 0).sum()]))]
        elif kind == WINDOWS:
            answers, parents, below = weigh_long_contexts(keys, counts, depth, MIDDLE + 1)
            reports = [(EVIDENCE_BELOW, parents, below)]
        else:
            here = estimate(keys, counts)
            answers = np.where(here.seen[here.owner], here.predicted, -1)
            reports = [(EVIDENCE, here.contexts, here.evidence), (SHORT_WINDOWS, *summed(shorter(keys, MIDDLE, MIDDLE - 1), counts))]
        rows = [(kind, block, own, answers[np.searchsorted(keys, own)]) for block, own, _ in messages]
        rows += [(what, -1, own, values.astype(float)) for what, own, values in reports]
        for what, block, own, values in rows:
            ends = np.array([0, len(own)])
            columns = [pa.array([what], pa.int32()), pa.array([block], pa.int32()), _lists(own.view(np.int64), ends), _lists(values, ends)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "block", "keys", "answers"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, messages = None, []
        for batch in batches:
            shards, kinds, blocks = (batch.column(c).to_numpy() for c in ("shard", "kind", "block"))
            for i in range(batch.num_rows):
                if current != (shards[i], kinds[i]):
                    if messages:
                        yield from answered(current[1], messages)
                    current, messages = (shards[i], kinds[i]), []
                keys, counts = (batch.column(c)[i].values.to_numpy() for c in ("keys", "counts"))
                messages.append((int(blocks[i]), keys.view(np.uint64).copy(), counts.copy()))
        if messages:
            yield from answered(current[1], messages)

    return answer


class _Table:
    """Values by 64-bit key for many look-ups of known keys.

    A slot holds 32 bits of the key beside the value as a 32-bit float, so a look-up reads memory once. Keys that lose
    their slot to another go to a further, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(14, int(3 * len(keys)).bit_length()))
        slots, marks = self._hash(keys)
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.uint64)
        self.slots[slots] = marks | values.astype(np.float32).view(np.uint32)
        lost = (self.slots[slots] ^ marks) >> np.uint64(32) != 0
        self.further = _Table(keys[lost], values[lost]) if lost.any() else None

    def _hash(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys * np.uint64(0x9E3779B97F4A7C15)
        return keys >> self.shift, (keys << np.uint64(24)) & np.uint64(0xFFFFFFFF00000000) | np.uint64(1 << 32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots, marks = self._hash(keys)
        found = self.slots[slots]
        values = found.astype(np.uint32).view(np.float32)
        if self.further is not None:
            missed = np.flatnonzero((found ^ marks) >> np.uint64(32))
            values[missed] = self.further[keys[missed]]
        return values


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scoring(depth: int, middle: MiddleContexts, short: ShortContexts, tokens: int, distinct: int):
    """Score a block's texts with the answers to its messages, which come first."""
    names = [part.split()[0] for part in SCORES.split(", ")]

    def look_ups(parts: list[list[tuple[np.ndarray, np.ndarray]]]) -> list[_Table]:
        counted, windows, cut = ([np.concatenate(x) for x in zip(*own, strict=True)] for own in parts)
        order = np.argsort(cut[0])
        chances = middle.mixed(windows[0], depth, windows[1], cut[0][order], cut[1][order])
        return [_Table(counted[0], np.log10(counted[1] + 1)), _Table(windows[0], np.log10(short.probability(windows[0], depth, chances)))]

    def scored(rows: pa.RecordBatch, tables: list[_Table]) -> pa.RecordBatch:
        words = [split_words(text) for text in rows.column("text").to_pylist()]
        windows = [window_codes(own, depth) for own in words]
        tokens_each, bytes_each = np.array([len(own) + 1 for own in words]), np.array(list(map(len, windows)))
        counts = tables[WORDS][hash_words([word for own in words for word in (*own, END)])].astype(float)
        starts = np.cumsum(tokens_each) - tokens_each
        known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
        base = np.add.reduceat(counts, starts) - tokens_each * np.log10(tokens + distinct + 1)
        chances = tables[WINDOWS][np.concatenate(windows)].astype(float)
        total = np.add.reduceat(chances, np.cumsum(bytes_each) - bytes_each)
        same = np.full(len(words), tokens)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("held_out"), *map(pa.array, (tokens_each, known, same, base, total))], names
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tables = None, [[], [], []], []
        for batch in slices(batches):
            blocks, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
            borders = group_borders(blocks.astype(np.int64) * 2 + (kinds > CUT_WINDOWS)).tolist()
            for start, end in zip(borders, borders[1:], strict=False):
                if current != blocks[start]:
                    current, parts, tables = blocks[start], [[], [], []], []
                if kinds[start] > CUT_WINDOWS:
                    if not tables:
                        tables = look_ups(parts)
                        parts = [[], [], []]
                    yield scored(batch.slice(start, end - start), tables)
                    continue
                for i in range(start, end):
                    keys, answers = (batch.column(c)[i].values.to_numpy() for c in ("keys", "answers"))
                    parts[kinds[i]].append((keys.view(np.uint64).copy(), answers.copy()))

    return score


def _shared_contexts(answers: DataFrame) -> tuple[MiddleContexts, ShortContexts, int, int]:
    """Weights of the contexts that all tasks share, and the numbers of training tokens and of distinct ones."""
    reports = answers.where(F.col("kind") > CUT_WINDOWS).select("kind", F.explode(F.arrays_zip("keys", "answers")).alias("one"))
    # At most 65,536 rows of each kind: windows of two bytes, or contexts of two.
    reports = reports.groupBy("kind", F.col("one.keys").alias("key")).agg(F.sum("one.answers").alias("value")).toPandas()
    by_kind = {kind: summed(own["key"].to_numpy().astype(np.uint64), own["value"].to_numpy()) for kind, own in reports.groupby("kind")}
    nothing = np.zeros(0, np.uint64), np.zeros(0)
    contexts, evidence = by_kind.get(EVIDENCE, nothing)
    # Every context of the middle length has longer ones, so both kinds list the same contexts.
    share, subtree = own_weight(evidence, by_kind.get(EVIDENCE_BELOW, nothing)[1])
    short = weigh_short_contexts(*by_kind.get(SHORT_WINDOWS, nothing), MIDDLE - 1, contexts >> np.uint64(BITS), subtree)
    totals = dict(zip(*by_kind.get(TOKENS, nothing), strict=True))
    return MiddleContexts(MIDDLE, contexts, share), short, int(totals.get(0, 0)), int(totals.get(1, 0))


def score_documents(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Log10 probability of each whole text under a model that learns from the documents that are not held out.

    Words are split at ASCII white space, with A-Z lower-cased; a text is its words and an end. ``score`` is
    the byte model's, ``base_score`` that of single words by their smoothed frequency; ``n_tokens`` counts words and the
    end, ``n_known`` those in training texts, ``train_tokens`` all in training texts. A null text counts as empty. Repeated
    rows are scored alike. Without training texts all bytes are equally likely. An empty table gives no rows, and texts of
    any length are scored whole. Other columns than ``doc_id``, ``text`` and those of ``held_out`` are not read.
    """
    count = partitions(docs.sparkSession)
    blocks = max(1, count // 2)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    dealt = docs.select("text", (~F.col("held_out")).alias("learned"), "block").repartitionById(blocks, F.col("block")).sortWithinPartitions("block")
    messages = dealt.mapInArrow(_block_counts(depth, count), "shard int, kind int, block int, keys array<long>, counts array<long>")
    messages = messages.repartitionById(count, F.col("shard")).sortWithinPartitions("shard", "kind")
    answers = stage(messages.mapInArrow(_shard_answers(depth), REPLIES))
    scoring = _scoring(depth, *_shared_contexts(answers))
    asked = answers.where(F.col("kind") <= CUT_WINDOWS).unionByName(docs.withColumn("kind", F.lit(TOKENS)), allowMissingColumns=True)
    return asked.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "kind").mapInArrow(scoring, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents", "doc_id", "text"), held_out)
