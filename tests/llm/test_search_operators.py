"""Lexical search, hard negatives and SimHash groups against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carecost.llm import reversed_search, simhash
from carecost.llm.hard_negatives import Mining, mine_hard_negatives
from carecost.llm.reversed_search import search_reversed
from carecost.llm.simhash import simhash_duplicates

WORDS = "river stone Light über 水 x9 walks green-door over under morning it's".split()
ODD = [None, "", "  \n\t ", "one", "One two", "?!", "a" * 3000, "river " * 2000, "river " * 2000]


def _texts(count: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(count)]
    return [*texts, *ODD, texts[0], texts[0]]


@pytest.fixture
def short_runs(monkeypatch):
    """Split even short texts into many runs."""
    monkeypatch.setattr(reversed_search, "RUN", 7)
    monkeypatch.setattr(simhash, "RUN", 7)


def _best_documents(docs, items, k):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(term.findall((text or "").translate(lower)))

    counts = {doc_id: terms(text) for doc_id, text in docs}
    documents, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holders = Counter(t for own in counts.values() for t in own)
    for item_id, text in items:
        scores = []
        for doc_id, own in counts.items():
            length = 25 + 75 * own.total() * documents // total
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                for t, n in terms(text).items()
                if t in own
            )
            scores += [(-score, doc_id)] if score else []
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


def test_reversed_search_matches_scoring_of_all_pairs(spark, short_runs, monkeypatch):
    docs, items = list(enumerate(_texts(150, 1))), list(enumerate(_texts(12, 2)))
    doc_frame = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, place int").repartition(4)
    item_frame = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    want = sorted(_best_documents(docs, items, 4))
    assert sorted(map(tuple, search_reversed(doc_frame, item_frame, 4).collect())) == want
    monkeypatch.setattr(reversed_search, "INDEXED_CHARACTERS", 9000)
    assert sorted(map(tuple, search_reversed(doc_frame, item_frame, 4).collect())) == want
    assert search_reversed(doc_frame.limit(0), item_frame).count() == 0
    assert search_reversed(doc_frame, item_frame.limit(0)).count() == 0


def _negatives(rows, mining):
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        scores = sorted((-int(np.dot(vector, other)), vec_id, own) for vec_id, own, other in rows if vec_id != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][: mining.positives]:
            inside = [(vec_id, s) for s, vec_id, own in scores if own != label and -30 * score <= -100 * s <= -90 * score]
            for rank, (vec_id, s) in enumerate(inside[: mining.negatives], 1):
                yield anchor, positive, rank, vec_id, -score, -s


def test_hard_negatives_match_scoring_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 20))
    rows = [(i, int(i % 4), np.floor(8 * (centres[i % 4] * (i % 3) + draw.normal(size=20))).tolist()) for i in range(200)]
    rows += [(200 + i, i, rows[0][2]) for i in range(4)] + [(205, 9, [0.0] * 20), (210, 0, [0.0] * 20)]
    # Rows that take no part: without a label, a vector or an id, or with a component that is no finite number.
    odd = [(300, None, rows[0][2]), (305, 1, None), (310, 1, [float("nan")] * 20), (None, 1, rows[0][2]), (315, 1, [None, 1.0]), (320, 1, [float("inf")])]
    frame = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, rows[3]]], "vec_id long, label int, embedding array<double>, matches int").repartition(5)
    for mining in (Mining(), Mining(positives=2, negatives=3)):
        found = mine_hard_negatives(frame, F.col("vec_id") % 5 == 0, mining, scale=1).collect()
        assert sorted(map(tuple, found)) == sorted(_negatives(rows, mining))
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_hard_negatives_of_huge_components(spark):
    rows = [(0, 0, [1e9, 0.0]), (1, 0, [1e9, 1.0]), (2, 1, [5e8, 0.0]), (3, 1, [1e300, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = mine_hard_negatives(frame, F.col("vec_id") == 0, scale=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 10**18, 5 * 10**17)]


def _fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in enumerate(prints):
        for j in range(i):
            if (own ^ prints[j]).bit_count() <= 2:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(i) for i in range(len(prints))]


def test_simhash_groups_match_all_pairs(spark, short_runs):
    draw = random.Random(4)
    texts = _texts(80, 5)
    for _ in range(120):
        words = (draw.choice(texts[:80]) + " and so on until the evening" * 4).split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = list(map(_fingerprint, texts))
    frame = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], "doc_id long, text string, share int, print string").repartition(3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(frame).collect()}
    assert found == {i: (f"{own:016x}", component) for i, (own, component) in enumerate(zip(prints, _components(prints), strict=True))}
    assert simhash_duplicates(frame.limit(0)).count() == 0
    assert [r.component_id for r in simhash_duplicates(frame.limit(3).withColumn("doc_id", F.lit(None).cast("long"))).collect()] == [None] * 3


@pytest.mark.parametrize("crowded", [3, 25, 130])
def test_close_fingerprints_are_joined_in_crowds(spark, monkeypatch, crowded):
    """Fingerprints around few centres share whole parts, so that some parts, or all, are too frequent to probe."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw, prints = random.Random(crowded), set()
    for centre in [draw.getrandbits(64) for _ in range(3)]:
        for _ in range(150):
            flips = draw.sample(range(64), draw.choice([1, 2, 3, 4, 9]))
            prints.add(centre ^ sum(1 << bit for bit in flips))
    prints |= {draw.getrandbits(42) | 7 << 42 for _ in range(200)}
    prints = sorted(prints)
    signed = [(i, own - (own >> 63 << 64)) for i, own in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(signed, "rep long, print long"))
    found = {r.node: r.component for r in simhash.connected(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == _components(prints)
