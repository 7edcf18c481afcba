"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows include nulls, empty and repeated texts, ties and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from math import exp, lgamma, log, log10, pi, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost.llm.components import connected
from carecost.llm.context_trees import summed, weigh_long_contexts, weigh_short_contexts
from carecost.llm.fingerprints import Fingerprint, PrefixHashes, code_points, edited_fingerprints, likeness
from carecost.llm.language_model import score_documents, window_codes
from carecost.llm.languages import Training, identify_languages, training_sample
from carecost.llm.lines import drop_repeated_lines
from carecost.llm.main_text import extract_main_text
from carecost.llm.mixture import mix_sources
from carecost.llm.near_duplicates import Search, block_visits, near_duplicates
from carecost.llm.nearest import exact_top
from carecost.llm.packing import pack, packing_plan, token_pieces
from carecost.llm.perfect_hash import PerfectHash
from carecost.llm.shards import accepted_groups, balanced_shards
from corpus_pipeline import keep_known_languages

SCHEMA = "doc_id long, text string, lang string, source string, score double, copy int"
VOCABULARY = {
    "en": "the of and to with house river morning walked under green light over every stone".split(),
    "fr": "le la et de avec maison rivière matin marchait sous vert lumière sur chaque pierre".split(),
}


def _texts(count: int = 120, seed: int = 3) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        lang = draw.choice(["en", "fr"])
        words = [draw.choice(VOCABULARY[lang]) + draw.choice(["", "s", "x"]) for _ in range(draw.randint(30, 90))]
        if rows and i % 4 == 0:
            lang, words = rows[-1][2], rows[-1][1].split(" ")
            for _ in range(i % 3):
                words[draw.randrange(len(words))] = "changed"
        words[10] += "\n  A line that Many share  \n"
        rows.append((i, " ".join(words), lang, draw.choice("aaab"), 0.0, 1))
    odd = [None, "", "Word", "\n\n", "x" * 5000, "123 456", "Word", "One text. <|endoftext|>  <|endoftext|>Another"]
    return rows + [(count + i, text, None, None, None, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _no_rows(docs):
    return docs.where("doc_id < -1")


def _groups_by_all_pairs(texts):
    """What near_duplicates should return for (id, text) pairs."""
    sets = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {doc_id: doc_id for doc_id in sets}

    def root(node):
        return node if parent[node] == node else root(parent[node])

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: (len(own), root(doc_id), root(doc_id) == doc_id) for doc_id, own in sets.items()}


def _groups(docs, search=None):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, search).collect()}


def test_near_duplicates_match_all_pairs(docs, rows):
    want = _groups_by_all_pairs([row[:2] for row in rows])
    for search in (Search(), Search(small_node=4, block=4)):
        assert _groups(docs, search) == want
    assert near_duplicates(_no_rows(docs)).count() == 0


def test_texts_of_one_template_are_told_apart(spark):
    draw = random.Random(8)
    texts = []
    for i in range(160):
        words = [f"word{k}" for k in range(300)] if i % 5 else texts[draw.randrange(i)][1].split() if i else ["first"]
        for place in draw.sample(range(len(words) // 10), min(len(words) // 10, 6 if i % 5 else 1)):
            words[place * 10 + 5] = f"own{i}"
        texts.append((i, " ".join(words)))
    want = _groups_by_all_pairs(texts)
    assert 100 < sum(kept for *_, kept in want.values()) < 150
    assert _groups(spark.createDataFrame(texts, "doc_id long, text string"), Search(block=8)) == want


def test_sets_visit_only_blocks_with_a_shared_rare_shingle(spark):
    # 100 shingles each, 70 of them in all sets; sets 3 and 44 share 95.
    sets = {i: [*range(70), *range(1000 * (i + 1), 1000 * (i + 1) + 30)] for i in range(50)}
    sets[44] = sets[3][:95] + sets[44][95:]
    rows = [(i, 0, i % 10, True, np.array(own, np.uint64).tobytes()) for i, own in sets.items()]
    frame = spark.createDataFrame(rows, "rep long, cluster long, home int, apart boolean, shingles binary")
    assert {tuple(r) for r in block_visits(frame, 85).collect()} == {(3, 0, 4), (44, 0, 3)}


def test_connected_finds_the_end_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected(links).collect()} == dict.fromkeys(range(1, 41), 0) | {95: 90, 100: 90}


def test_languages_on_held_out_texts(docs):
    found = identify_languages(docs, F.col("doc_id") % 3 != 1, training=Training(texts=60, landmarks=20)).collect()
    held_out = [r for r in found if r.doc_id % 3 == 1 and r.lang]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert all((r.lang_pred, r.score) == ("und", 0) for r in found if not any(c.isalpha() for c in r.text or ""))
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_training_sample_counts_copies_once(spark):
    rows = [(f"one of {i} texts", "en") for i in range(300)] + [(f"copie {i % 3}", "fr") for i in range(900)] + [("12", "fr")] * 50
    texts, languages = training_sample(spark.createDataFrame(rows, "text string, lang string"), 40)
    assert Counter(languages) == {"en": 37, "fr": 3}
    assert len(set(texts)) == 40


def test_only_known_languages_stay(spark, docs):
    # Made up for the test: a text in a language without labels, and letter noise.
    strange = [(900, "Сегодня утром мы шли вдоль реки " * 9, None), (901, "xq zvkj wqpf jjx kzzq vbbq " * 9, None)]
    labelled = docs.where("lang is not null").select("doc_id", "text", "lang")
    unlabelled = labelled.where("doc_id < 40").selectExpr("doc_id + 1000", "text", "null")
    mixed = labelled.union(unlabelled).union(spark.createDataFrame(strange, labelled.schema))
    found = {r.doc_id for r in keep_known_languages(spark, mixed, "").collect()}
    assert found == {*range(120), *range(1000, 1040)}
    without = keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert {r.doc_id for r in without} == {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}


def test_prefix_hashes_compare_spans():
    one, other = PrefixHashes(code_points("abcXYZabcd")), PrefixHashes(code_points("zzabcXYZ!"))
    assert one.span(0, 3) == one.span(6, 3) == other.span(2, 3) != one.span(1, 3)
    assert one.common_extension(0, other, 2) == 6
    assert likeness(Fingerprint("same text"), Fingerprint("same text")) == 1
    assert likeness(Fingerprint(""), Fingerprint("some")) == 0


def test_edited_fingerprints_follow_the_next_document(docs, rows):
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    found = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].common_start >= len(text) - quarter
    assert edited_fingerprints(_no_rows(docs)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64))
    table = PerfectHash.from_bytes(PerfectHash(keys).to_bytes())
    assert sorted(table.places(keys).tolist()) == list(range(len(keys)))


def test_repeated_lines_stay_in_the_first_document(docs, rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\r\x0b\x0c").lower()].add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\r\x0b\x0c").lower() for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or min(holders[key]) == doc_id]
        want[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()} == want
    assert drop_repeated_lines(_no_rows(docs)).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    keys = [i % 7 if i < 60 else 1000 + i for i in range(203)] + [None] * 4 + [99] * 90
    frame = spark.createDataFrame(list(enumerate(keys)), "doc_id long, group_key long")
    found = balanced_shards(frame, 6).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(keys) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert balanced_shards(frame.where("doc_id < 0"), 6).count() == 0


@pytest.mark.parametrize(("size", "most_cut"), [(2, 3), (50, 4)])
def test_shards_keep_groups_when_every_row_is_linked(spark, size, most_cut):
    frame = spark.range(3000).selectExpr("id as doc_id", f"id % {3000 // size} as group_key")
    found = balanced_shards(frame, 7).collect()
    shards = defaultdict(set)
    for row in found:
        shards[row.group_key].add(row.shard)
    assert len({(r.shard, r.slot) for r in found}) == 3000
    assert set(Counter(r.shard for r in found).values()) == {428, 429}
    assert sum(len(own) > 1 for own in shards.values()) <= most_cut


def test_few_groups_of_mixed_sizes_are_cut(spark):
    draw = random.Random(5)
    sizes = [700, 300, 90, 80, 70] + [draw.choice([2, 2, 3, 5, 9, 20, 41]) for _ in range(150)]
    keys = [key for key, size in enumerate(sizes) for _ in range(size)]
    frame = spark.createDataFrame(list(enumerate(keys)), "doc_id long, group_key long")
    found = balanced_shards(frame, 8).collect()
    counts = Counter(r.shard for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and len({(r.shard, r.slot) for r in found}) == len(keys)
    shards = defaultdict(set)
    for row in found:
        shards[row.group_key].add(row.shard)
    most = len(keys) // 8
    assert sum(len(own) > 1 for key, own in shards.items() if sizes[key] <= most) < 8
    assert len(shards[0]) <= -(-700 // most) + 1


def test_shards_take_the_largest_groups_first():
    filled = [0, 90]
    requests = {(40, 0): 3, (8, 1): 2, (4, 0): 9, (40, 1): 1}
    # The smallest ones wait, since larger ones were turned away.
    assert accepted_groups(requests, filled, [100, 100]) == {(40, 1): (0, 90), (40, 0): (2, 0), (8, 1): (1, 90)}
    assert filled == [80, 98]


def test_window_probabilities_add_up_to_one():
    text = window_codes([b"abracadabra", b"abra"], 4)
    context = text[5] >> np.uint64(8) << np.uint64(8)
    asked = np.concatenate([text, context + np.arange(256, dtype=np.uint64)])
    codes, counts = summed(asked, np.r_[np.ones(len(text), int), np.zeros(256, int)])
    longer, parents, below = weigh_long_contexts(codes, counts, 4, 3)
    cut = (codes >> np.uint64(24) << np.uint64(8)) | (codes & np.uint64(255))
    short = weigh_short_contexts(*summed(cut, counts), 2, parents, below)
    chances = short.probability(codes, 4, longer)
    assert chances[codes >> np.uint64(8) == context >> np.uint64(8)].sum() == pytest.approx(1)


def test_scores_count_words_of_training_texts(docs, rows):
    found = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 == 0).collect()}
    words = {doc_id: [*(text or "").lower().split(), "\n"] for doc_id, text, *_ in rows}
    counts = Counter(word for doc_id, own in words.items() if doc_id % 5 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    for doc_id, own in words.items():
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel=1e-5)
        assert row.score < 0


def _context_tree_score(training: list[bytes], text: bytes, depth: int) -> float:
    """Log10 probability of a text by context-tree weighting, written out node by node."""

    def windows(own):
        padded = b"\n" * depth + own + b"\n"
        return [(padded[i - depth : i], format(padded[i], "08b")) for i in range(depth, len(padded))]

    counts, longer = defaultdict(Counter), defaultdict(set)
    for context, bits in (window for own in training for window in windows(own)):
        for size in range(depth + 1):
            counts[context[depth - size :]].update(bits[:level] for level in range(9))
            if size:
                longer[context[depth - size + 1 :]].add(context[depth - size :])

    def evidence(context):
        nodes = counts[context]
        inner = [(nodes[node + "0"], nodes[node + "1"]) for node in list(nodes) if len(node) < 8]
        return sum(lgamma(a + 0.5) + lgamma(b + 0.5) - log(pi) - lgamma(a + b + 1) for a, b in inner)

    @cache
    def weighted(context):
        if len(context) == depth:
            return evidence(context)
        return np.logaddexp(evidence(context), sum(map(weighted, longer[context]))) - log(2)

    total = 0.0
    for context, bits in windows(text):
        chance = None
        for size in range(depth, -1, -1):
            here = context[depth - size :]
            if size and here not in longer[here[1:]]:
                continue
            nodes = counts[here]
            own = prod((nodes[bits[: level + 1]] + 0.5) / (nodes[bits[:level]] + 1) for level in range(8))
            share = 1 if chance is None else exp(evidence(here) - log(2) - weighted(here))
            chance = own if chance is None else share * own + (1 - share) * chance
        total += log10(chance)
    return total


def test_scores_equal_context_trees_written_out(spark):
    texts = ["abracadabra abra", "a cab  and\na bar", "Abra", "", None, "xyz é abracad", "a cab and a bar", "\x00 ÿ"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    plain = [b" ".join((text or "").encode().lower().split()) for text in texts]
    for held_out in ([5, 6, 7], range(8)):
        training = [own for i, own in enumerate(plain) if i not in held_out]
        for row in score_documents(frame, F.col("doc_id").isin(*held_out), depth=4).collect():
            assert row.score == pytest.approx(_context_tree_score(training, plain[row.doc_id], 4), rel=1e-5)


def test_main_text_of_odd_pages(spark):
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>five</article><footer>Us</footer>"
    pages = [(1, "u", f"<html><body>{page}</body></html>"), (2, None, None), (3, "u", ""), (4, "u", "<script>x</script>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(frame).collect()} == {1: "A & B One two three four five", 2: "", 3: "", 4: ""}


def test_top_matches_are_exact(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, draw.integers(-300, 300, 4).tolist()) for i in range(60)] + [(100 + i, [9, 9, 9, 9]) for i in range(9)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = defaultdict(list)
    for row in exact_top(frame, F.col("vec_id") % 10 == 0, 3).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    for query, own in vectors:
        scores = sorted((-int(np.dot(own, other)), vec_id) for vec_id, other in vectors if vec_id != query)
        if query % 10 == 0:
            assert found[query] == [(vec_id, -score) for score, vec_id in scores[:3]]
    assert exact_top(frame.where("vec_id < 2"), F.col("vec_id") == 0, 5).count() == 1


def test_copies_of_queries_are_not_broadcast(spark):
    frame = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, vector array<long>")
    found = exact_top(frame, F.col("vec_id") < 3, 2)
    assert found.count() == 6
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_mixture_reaches_target_shares(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "big" if i % 10 else "small") for i in range(6000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()
    shares = {r.source: r["count"] / 6000 for r in mixed}
    assert shares == {"big": pytest.approx(0.5, abs=0.04), "small": pytest.approx(0.5, abs=0.04)}
    assert mix_sources(docs.where("doc_id < 0")).count() == 0


def test_packed_sequences_are_gapless(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    pieces = token_pieces(docs, path, capacity=64)
    found = pack(pieces, ["doc_id", "piece", "ids"], 64).collect()
    texts, sequences = defaultdict(dict), defaultdict(dict)
    for row in found:
        texts[row.doc_id][row.piece] = np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id][row.offset] = row.length
    for doc_id, text, *_ in rows:
        joined = [i for _, ids in sorted(texts[doc_id].items()) for i in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own.items()):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_plan_is_close_to_the_bound():
    counts = {length: 50 + length % 7 for length in range(1, 1024)}
    plan = packing_plan(counts)
    used = 1 + max(int(places[-1][1] + counts[length] - places[-1][0] - 1) for length, places in plan.items())
    assert used <= 1.01 * sum(length * n for length, n in counts.items()) / 1024 + 1
