"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so it is made from a table that has one row per
length, however large the corpus. Linear grouping: long pieces are sorted into groups of equal cardinality and
rounded up to the longest one of their group; the few sizes that remain are combined into configurations that fill a
sequence as far as possible; the actual pieces then take the places, and short pieces fill what is left by best fit.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from carecost.llm.common import carrying_others, numbered, read_table, slices, stage
from carecost.llm.tokens import tokenizer

CAPACITY = 1024
END = 2
GROUPS = 2048
#: Pieces shorter than this share of a sequence are packed last.
SHORT = 1 / 8

Bins = tuple[int, list[int]]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of each text and the end id, cut into pieces that fit a sequence.

    Adds ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit numbers) and drops ``text``.
    Only texts longer than a sequence are cut; all their pieces but the first are full. A null text counts as empty.
    """
    added = ("piece", "start", "length", "ids")
    kept = [c for c in docs.columns if c not in ("text", *added)]
    kinds = [IntegerType(), LongType(), LongType(), BinaryType()]
    fields = [*docs.select(*kept).schema.fields, *[StructField(n, k) for n, k in zip(added, kinds, strict=True)]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        for batch in slices(batches, 64):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = np.append(encode(text or ""), np.uint32(end)).astype("<u4")
                cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(own[start:stop].tobytes())
            if rows:
                carried = batch.select(kept).take(pa.array(rows)) if kept else None
                columns = [carried.column(c) for c in kept]
                columns += [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added])

    return docs.select(*kept, "text").mapInArrow(cut, StructType(fields))


def equal_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Lengths, longest first, in groups of equal cardinality: rounded length, then (length, count) pairs."""
    size = -(-sum(counts.values()) // groups)
    out, room = [], 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not room:
                out.append((length, []))
                room = size
            taken = min(count, room)
            out[-1][1].append((length, taken))
            count, room = count - taken, room - taken
    return out


def fullest(sizes: list[int], available: list[int], room: int) -> dict[int, int]:
    """How many of each available size fill ``room`` as far as possible."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for i, size in enumerate(sizes):
        for _ in range(min(available[i], room // size)):
            steps.append((i, reached))
            reached |= (reached << size) & mask
    total, used = reached.bit_length() - 1, {}
    for i, before in reversed(steps):
        if not before >> total & 1:
            used[i] = used.get(i, 0) + 1
            total -= sizes[i]
    return used


def pack_long(counts: dict[int, int], capacity: int, groups: int) -> list[Bins]:
    """Sequences of long pieces as (number of such sequences, lengths in each)."""
    grouped = equal_groups(counts, groups)
    sizes, queues = [size for size, _ in grouped], [members[::-1] for _, members in grouped]
    available = [sum(n for _, n in members) for _, members in grouped]
    packed: list[Bins] = []
    for first in range(len(sizes)):
        while available[first]:
            available[first] -= 1
            used = fullest(sizes, available, capacity - sizes[first])
            available[first] += 1
            used[first] = used.get(first, 0) + 1
            times = min(available[i] // n for i, n in used.items())
            runs: list[Bins] = [(times, [])]
            for i, n in used.items():
                available[i] -= n * times
                for _ in range(n):
                    runs = _substitute(runs, queues[i])
            packed += runs
    return packed


def _substitute(runs: list[Bins], queue: list[tuple[int, int]]) -> list[Bins]:
    """Add one actual piece from a group's queue to every sequence."""
    out = []
    for times, lengths in runs:
        while times:
            length, count = queue.pop()
            taken = min(times, count)
            if count > taken:
                queue.append((length, count - taken))
            out.append((taken, [*lengths, length]))
            times -= taken
    return out


def fill_short(packed: list[Bins], counts: dict[int, int], capacity: int) -> list[Bins]:
    """Put short pieces, longest first, where they leave the least room; open new sequences for the rest."""
    by_room: dict[int, list[Bins]] = {}
    for times, lengths in packed:
        by_room.setdefault(capacity - sum(lengths), []).append((times, lengths))
    rooms = sorted(by_room)

    def put(room: int, run: Bins) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append(run)

    for length, count in sorted(counts.items(), reverse=True):
        while count:
            place = bisect_left(rooms, length)
            if place == len(rooms):
                put(capacity, (-(-count // (capacity // length)), []))
                continue
            room = rooms[place]
            times, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[place]
            # The tightest sequence stays the tightest until no further piece of this length fits.
            each = min(room // length, count)
            taken = min(times, count // each)
            put(room - each * length, (taken, [*lengths, *[length] * each]))
            if times > taken:
                put(room, (times - taken, lengths))
            count -= taken * each
    return [run for runs in by_room.values() for run in runs if run[1]]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> dict[int, np.ndarray]:
    """Where the pieces of each length go: rows of (first rank, first sequence, offset), ranks ascending.

    The piece of rank r goes to sequence ``first sequence + r - first rank`` of the last row that begins at or before r.
    """
    limit = capacity * SHORT
    packed = pack_long({k: n for k, n in counts.items() if k >= limit}, capacity, groups)
    packed = fill_short(packed, {k: n for k, n in counts.items() if k < limit}, capacity)
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    ranks, sequence = dict.fromkeys(counts, 0), 0
    for times, lengths in packed:
        offset = 0
        for length in lengths:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64).reshape(-1, 3) for length, rows in places.items()}


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Rows of one sequence follow each other without gaps from offset 0. ``order`` names columns that tell rows
    apart; equal rows each take a place of their own. An empty table gives no rows.
    """
    return carrying_others(pieces, list(dict.fromkeys(["length", *order])), ["sequence_id", "offset"], lambda rows: _packed(rows, order, capacity))


def _packed(pieces: DataFrame, order: list[str], capacity: int) -> DataFrame:
    pieces = stage(pieces)
    plan = packing_plan({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    ranked = numbered(pieces, ["length"], order, "_rank")
    columns = pieces.columns
    fields = [*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                rows = plan[int(length)]
                rows = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1]
                sequences[own], offsets[own] = rows[:, 1] + ranks[own] - rows[:, 0], rows[:, 2]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], pa.array(sequences), pa.array(offsets)], [*columns, "sequence_id", "offset"]
            )

    return ranked.select(*columns, "_rank").mapInArrow(place, StructType(fields))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token pieces, packed into sequences of 1024 tokens; ids are given by their checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents", "doc_id", "text"), path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece", "ids_crc32"])
