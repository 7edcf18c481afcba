"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its shingles (runs of five words). Documents with equal sets form one class. Class
representatives are branched through independent trees: the children of a node are its documents with the same
minwise token, so similar sets stay together and others part. Nodes that are small are compared exhaustively by
sketch; nodes that stay large to the end hold sets that share all tokens of the path and are taken as alike. What
this finds are clusters of candidates; the full sets of each cluster then confirm its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import group_borders, hash_words, mix, partitions, read_table, slices, split_words, stage, whole_groups
from carecost.llm.components import connected

SHINGLE = 5
TOKENS = 64
#: Counters of shingles; their number is fixed, so they fit in every task.
COUNTERS = 1 << 18
MULTIPLIERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass(frozen=True)
class Search:
    """How the join branches.

    A pair at the threshold meets in a small node of one tree with a chance of about 0.8, so ten trees miss one in
    ten million. ``percent`` is the least similarity: 100 times the common shingles over all shingles.
    """

    percent: int = 85
    trees: int = 10
    depth: int = 3
    branches: int = 2
    small_node: int = 512
    block: int = 256

    def sketch_matches(self) -> int:
        """Equal minwise tokens that a pair at the threshold has but for one case in a hundred million."""
        share = self.percent / 100
        return int(TOKENS * share - 5.6 * (TOKENS * share * (1 - share)) ** 0.5)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words; of all words, if there are fewer."""
    words = hash_words(split_words(text))
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD1342543DE82EF95) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(mix(out)))


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 orders of all shingles, the first one in the set, cut to 32 bits."""
    lowest = np.full(TOKENS, np.uint64(2**64 - 1))
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096]
        lowest = np.minimum(lowest, (part[None, :] * MULTIPLIERS[:, None]).min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, keys, sketches = [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            sketches.append(minwise_tokens(found).tobytes() if len(found) else None)
        keys = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
        )


def _branching(search: Search, level: int):
    """Children of each (node, set) row: one per tree at the first level, then one per branch."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            tokens = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, TOKENS)
            nodes = batch.column("node").to_numpy().view(np.uint64)
            children = []
            for turn in range(search.branches if level else search.trees):
                # Nodes of one tree use other tokens at each level; trees differ in their first token.
                place = mix(nodes + np.uint64(turn)) % np.uint64(TOKENS - search.trees) + np.uint64(search.trees) if level else np.full(len(nodes), turn)
                chosen = tokens[np.arange(len(nodes)), place.astype(np.int64)].astype(np.uint64)
                children.append(mix(mix(nodes + np.uint64(turn + 1)) ^ (chosen * np.uint64(0x9E3779B97F4A7C15))))
            sets = np.tile(batch.column("rep").to_numpy(), len(children))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(children).view(np.int64)), pa.array(sets)], ["node", "rep"])

    return branch


def _linked_to_first(alike, count: int) -> Iterator[tuple[int, int]]:
    """Links that join each connected group of ``count`` items; ``alike(item, others)`` tells which are similar."""
    waiting = np.arange(count)
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            item = reached.pop()
            near = alike(item, waiting)
            for other in waiting[near]:
                yield int(item), int(other)
            reached += waiting[near].tolist()
            waiting = waiting[~near]


def _compare_sketches(least: int):
    """Links within each small node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "node"):
            tokens = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, TOKENS)
            sets, out = batch.column("rep").to_numpy(), []
            borders = group_borders(batch.column("node").to_numpy()).tolist()
            for start, end in zip(borders, borders[1:], strict=False):
                own = tokens[start:end]
                links = _linked_to_first(lambda i, others, own=own: (own[others] == own[i]).sum(axis=1) >= least, end - start)
                out += [(sets[start + i], sets[start + j]) for i, j in links]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b"])

    return compare


def candidate_links(classes: DataFrame, search: Search) -> DataFrame:
    """Links that hold all similar sets together in clusters; ``classes`` has ``rep`` and ``sketch``."""
    count = partitions(classes.sparkSession)
    found, parents = [], classes.withColumn("node", F.lit(0).cast("long"))
    for level in range(search.depth):
        children = stage(parents.mapInArrow(_branching(search, level), "node long, rep long").distinct())
        sizes = children.groupBy("node").agg(F.count("*").alias("members"), F.min("rep").alias("low")).where("members > 1")
        sizes = stage(sizes.withColumnRenamed("node", "shared"))
        shared = stage(children.join(sizes, F.col("node") == F.col("shared")).drop("shared"))
        small = shared.where(F.col("members") <= search.small_node).select("node", "rep").join(classes, "rep")
        small = small.select("node", "rep", "sketch").repartition(count, "node").sortWithinPartitions("node")
        found.append(stage(small.mapInArrow(_compare_sketches(search.sketch_matches()), "a long, b long")))
        large = shared.where(F.col("members") > search.small_node)
        if level == search.depth - 1:
            found.append(large.select(F.col("rep").alias("a"), F.col("low").alias("b")))
        elif large.isEmpty():
            break
        parents = large.select("node", "rep").join(classes, "rep")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


class _Sets:
    """Full shingle sets of one block; one at a time is compared with the first ``home`` of them."""

    def __init__(self, sets: list[np.ndarray], home: int, percent: int):
        self.sizes, self.percent = np.array(list(map(len, sets))), percent
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)
        self.home, self.home_shingles = home, self.shingles[: self.sizes[:home].sum()]

    def similar(self, item: int) -> np.ndarray:
        own = self.shingles[self.starts[item] : self.starts[item] + self.sizes[item]]
        self.marked[own] = True
        common = np.add.reduceat(self.marked[self.home_shingles], self.starts[: self.home], dtype=np.int64)
        self.marked[own] = False
        return 100 * common >= self.percent * (self.sizes[: self.home] + self.sizes[item] - common)


def _joining_links(sets: _Sets, guests: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links of the guests to other components, one for each component that a link joins to another."""
    for guest in guests:
        similar = sets.similar(guest)
        while len(others := np.flatnonzero(similar & (labels[: sets.home] != labels[guest]))):
            yield int(guest), int(others[0])
            labels[labels == labels[others[0]]] = labels[guest]


def _confirm(percent: int):
    """Links within each block, checked on full sets; a guest is compared with sets of other components only."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "place"):
            ids, labels = batch.column("rep").to_numpy(), batch.column("label").to_numpy()
            guests, data = batch.column("guest").to_numpy(zero_copy_only=False), batch.column("shingles")
            borders, out = group_borders(batch.column("place").to_numpy()).tolist(), []
            for start, end in zip(borders, borders[1:], strict=False):
                if end - start < 2:
                    continue
                own_labels, own_guests = labels[start:end], np.flatnonzero(guests[start:end])
                home = end - start - len(own_guests)
                if not home:
                    continue
                sets = _Sets([np.frombuffer(x.as_buffer(), np.uint64) for x in data[start:end]], home, percent)
                if len(own_guests):
                    links = _joining_links(sets, own_guests, own_labels.copy())
                else:
                    links = _linked_to_first(lambda i, others, sets=sets: sets.similar(i)[others], end - start)
                out += [(ids[start + i], ids[start + j]) for i, j in links]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["a", "b"])

    return confirm


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        for data in batch.column("shingles"):
            counts += np.bincount(_counters(np.frombuffer(data.as_buffer(), np.uint64)), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """The rarest shingles of each set: so many that two similar sets share one of them."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chosen = []
            for data in batch.column("shingles"):
                own = np.frombuffer(data.as_buffer(), np.uint64)
                order = np.lexsort((own, counts[_counters(own)]))
                # A similar set has at least this percentage of the shingles, so it cannot miss all of the others and one more.
                chosen.append(own[order[: len(own) * (100 - percent) // 100 + 1]])
            rows = np.repeat(np.arange(batch.num_rows), list(map(len, chosen)))
            columns = [batch.column(c).take(pa.array(rows)) for c in ("rep", "cluster", "home", "apart")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(chosen).view(np.int64))], ["rep", "cluster", "home", "apart", "shingle"])

    return rarest


def block_visits(sets: DataFrame, percent: int) -> DataFrame:
    """The blocks (``rep``, ``cluster``, ``block``) where sets that are ``apart`` may find a similar one.

    Two similar sets share one of their rarest shingles, in whatever order rarity puts them, so counters that
    shingles share are good enough. Texts of one template differ in these shingles and visit few blocks.
    """
    counted = sets.select("shingles").mapInArrow(_shingle_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"]] = counted["n"]
    rare = sets.select("rep", "cluster", "home", "apart", "shingles")
    rare = stage(rare.mapInArrow(_rarest(counts, percent), "rep long, cluster long, home int, apart boolean, shingle long"))
    blocks = rare.select("cluster", "shingle", F.col("home").alias("block")).distinct()
    return rare.where("apart").join(blocks, ["cluster", "shingle"]).where("block != home").select("rep", "cluster", "block").distinct()


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = pa.array([shingles(text).tobytes() for text in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("rep", "cluster", "blocks")], sets], ["rep", "cluster", "blocks", "shingles"])


def confirmed_components(docs: DataFrame, clusters: DataFrame, search: Search) -> DataFrame:
    """Components of each cluster by full sets; ``clusters`` has ``node`` and ``component``.

    A cluster is dealt into blocks that are compared side by side. Those of a large cluster share some of its sets,
    which joins what belongs together; sets that are still apart from the cluster's largest component then
    visit the blocks that share a rare shingle with them, so every similar pair is compared or already joined.
    """
    count = partitions(docs.sparkSession)
    members = clusters.select(F.col("node").alias("rep"), F.col("component").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("rep"), "cluster").distinct())
    sizes = stage(members.groupBy("cluster").agg(F.ceil(F.count("*") / search.block).cast("int").alias("blocks")).withColumnRenamed("cluster", "of"))
    members = stage(members.join(sizes, F.col("cluster") == F.col("of")).drop("of"))
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("rep")).select("rep", "cluster", "blocks", "text")
    # Another row with the same id may have no words.
    sets = stage(texts.mapInArrow(_full_sets, "rep long, cluster long, blocks int, shingles binary").where(F.octet_length("shingles") > 0))
    home = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")

    def links(rows: DataFrame) -> DataFrame:
        placed = rows.withColumn("place", F.xxhash64("cluster", "block")).select("place", "rep", "label", "guest", "shingles")
        placed = placed.repartition(count, "place").sortWithinPartitions("place", "guest")
        return stage(placed.mapInArrow(_confirm(search.percent), "a long, b long"))

    # About four sets of a large cluster, chosen by hash, are in all its blocks.
    everywhere = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("rep", F.lit(1)), F.col("blocks") * search.block) < 4)
    places = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(home))
    first = links(sets.select("*", F.explode(places).alias("block"), F.lit(0).cast("long").alias("label"), F.lit(False).alias("guest")))
    joined = connected(first)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return joined
    label = F.coalesce("component", "rep").alias("label")
    labels = stage(large.join(joined, F.col("rep") == F.col("node"), "left").select("rep", "cluster", label))
    shares = labels.groupBy("cluster", "label").agg(F.count("*").alias("n"))
    largest = stage(shares.groupBy(F.col("cluster").alias("of")).agg(F.max(F.struct("n", "label")).label.alias("main")))
    labels = stage(labels.join(largest, F.col("cluster") == F.col("of")).select(F.col("rep").alias("id"), "label", (F.col("label") != F.col("main")).alias("apart")))
    if labels.where("apart").isEmpty():
        return joined
    known = stage(sets.where("blocks > 1").join(labels, F.col("rep") == F.col("id")).drop("id"))
    open_clusters = known.where("apart").select("cluster").distinct()
    known = known.join(open_clusters, "cluster", "left_semi").withColumn("home", home)
    visits = stage(block_visits(known, search.percent))
    visited = visits.select("cluster", F.col("block").alias("home")).distinct()
    at_home = known.join(visited, ["cluster", "home"], "left_semi")
    at_home = at_home.select("rep", "cluster", "shingles", "label", F.col("home").alias("block"), F.lit(False).alias("guest"))
    visits = known.select("rep", "shingles", "label").join(visits, "rep")
    visits = visits.select("rep", "cluster", "shingles", "label", "block", F.lit(True).alias("guest"))
    return connected(first.unionByName(links(at_home.unionByName(visits))))


def near_duplicates(docs: DataFrame, search: Search | None = None) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that can be reached) and ``kept``
    (whether that is the document itself). Words are split at ASCII white space, with A-Z lower-cased; a text with fewer words
    is one shingle, and one without words, like a null text, is linked with nothing. Rows that share an
    id are one document. Rows without an id are kept and linked with nothing.
    """
    search = search or Search()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    sketched = stage(docs.mapInArrow(_sketched, schema))
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = stage(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))
    sets = classes.select("rep", "sketch").dropDuplicates(["rep"])
    clusters = connected(candidate_links(sets, search))
    joined = confirmed_components(docs, clusters, search)
    named = classes.join(joined, F.col("rep") == F.col("node"), "left")
    named = stage(named.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("component", "rep").alias("found")))
    alike = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.coalesce("found", "doc_id")
    return sketched.join(named, alike, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
