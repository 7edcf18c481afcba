"""Corpus operators on rows that are easy to get wrong; all texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecost.llm.language_model import score_documents
from carecost.llm.languages import identify_languages
from carecost.llm.lines import drop_repeated_lines
from carecost.llm.main_text import extract_main_text
from carecost.llm.mixture import mix_sources
from carecost.llm.near_duplicates import near_duplicates
from carecost.llm.nearest import exact_top
from carecost.llm.packing import pack, token_pieces
from carecost.llm.shards import balanced_shards

#: Names that the operators use inside.
INNER = "order_id text_key _dropped rate_source rate_salt salt _copies _order _members _key _rank _bucket _group _dealt _start others row c0".split()
LONG = "one two three four five six seven eight nine ten"


@pytest.fixture
def clashing(spark):
    rows = [(i, f"{LONG}\nline {i}", "web", i % 2, 1) for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, group_key int, length int")
    return frame.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in INNER])


def _kept_apart(found, ids):
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == ids
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in INNER)
    return rows


def test_columns_named_like_inner_ones_are_carried_along(clashing):
    ids = list(range(20))
    assert sum(r.n_dropped for r in _kept_apart(drop_repeated_lines(clashing), ids)) == 19
    assert set(Counter(r.shard for r in _kept_apart(balanced_shards(clashing, 4), ids)).values()) == {5}
    assert {r.offset for r in _kept_apart(pack(clashing, ["doc_id"], 20), ids)} == set(range(20))
    mixed = mix_sources(clashing)
    assert mixed.columns == [*clashing.columns, "copy", "rate"]
    assert all(r[name] == f"{name}{r.doc_id}" for r in mixed.collect() for name in INNER)


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, LONG), (1, None), (1, ""), (2, LONG + " eleven"), (2, None), (3, LONG), (4, "other")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 7
    assert {r.component_id for r in found if r.n_shingles and r.doc_id in (1, 2, 3)} == {1}


def test_number_signs_are_no_letters(spark):
    signs = [(i, text, None) for i, text in enumerate(["½", "²", "③", "Ⅷ", "12", "_"])]
    words = [(10 + i, text, lang) for i, (text, lang) in enumerate([("the house", "en"), ("la maison", "fr")] * 4)]
    frame = spark.createDataFrame([*signs, *words], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(frame, F.lit(True)).collect()}
    assert {found[i] for i in range(6)} == {"und"}
    assert {found[i] for i in range(10, 18)} == {"en", "fr"}


def test_scores_of_large_vectors_do_not_overflow(spark):
    rows = [(0, [10**10, 1]), (1, [10**10, 0]), (2, [5, 7]), (3, [-(10**10), 0]), (4, [10**8, 0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top(frame, F.col("vec_id") == 0, 4).collect()}
    assert found == {(0, 1): (1, 2**61), (0, 2): (4, 10**18), (0, 3): (2, 5 * 10**10 + 7), (0, 4): (3, -(2**61))}


def test_long_white_space_is_encoded(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "start" + "\n" * 700_000 + " end"
    pieces = token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).orderBy("piece").collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
    assert ids == [*tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]


def test_packing_shuffles_the_ids_once(spark):
    rows = [(i, i % 5 + 1, bytes(8)) for i in range(50)]
    pieces = spark.createDataFrame(rows, "doc_id long, length int, ids binary")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packed = pack(pieces, ["doc_id"], 8)
        plan = packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # The rows themselves, and the sizes of their groups on the way to, into and from the running sum.
    assert plan.count("Exchange hashpartitioning") == 4


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert identify_languages(docs, F.lit(True)).count() == 0
    assert score_documents(docs, F.lit(False)).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
