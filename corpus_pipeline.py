"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as the
next stage's documents. All stages but the last return the columns that came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecost.llm.common import stage
from carecost.llm.languages import UNDETERMINED, Training, fit_sample, holds_letter, least_score, name_languages
from carecost.llm.lines import drop_repeated_lines
from carecost.llm.mixture import mix_sources
from carecost.llm.near_duplicates import Search, near_duplicates
from carecost.llm.packing import pack, token_pieces

#: Share of texts in known languages that score too low to be told from other languages and noise.
UNSURE = 0.005


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a recognisable one go.

    A language is recognised when the given label agrees, or when the score is one that texts of known languages reach.
    Without any labelled text no language can be told, and all documents with letters stay as undetermined.
    """
    columns = docs.columns
    model = fit_sample(docs, Training())
    if not model.languages:
        return docs.where(holds_letter("text")).withColumn("lang", F.lit(UNDETERMINED)).select(columns)
    agrees = F.col("lang").eqNullSafe(F.col("lang_pred"))
    recognised = (F.col("lang_pred") != UNDETERMINED) & (agrees | (F.col("score") >= least_score(docs, UNSURE)))
    return name_languages(docs, model).where(recognised).withColumn("lang", F.col("lang_pred")).select(columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, Search(percent=80))
    dropped = stage(groups.where(~F.col("kept")).select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that each source weighs the square root of its size, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    pieces = token_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(pieces, ["doc_id", "piece", "ids"])


STAGES = [
    ("language", keep_known_languages),
    ("lines", keep_first_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
