"""Language identification with a string kernel.

Two texts are alike as far as they contain the same byte n-grams of one to three bytes (a blended
spectrum of presences, scaled to 1 for a text with itself). Nyström landmarks stand for the whole kernel,
and kernel ridge regression learns one language against the rest. Scoring a batch of texts takes two matrix
products: presences by landmarks, then kernel values by coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from carecost.llm.common import read_table, slices

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 3


@dataclass(frozen=True)
class Training:
    """Bounds and strengths of the fit: labelled texts read, landmarks kept, ridge penalty."""

    texts: int = 1200
    landmarks: int = 128
    ridge: float = 0.1


class KernelModel(NamedTuple):
    """Languages, presences of the landmarks (landmarks by buckets) and coefficients (landmarks by languages)."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def presences(texts: list[str]) -> np.ndarray:
    """One row per text, 1 where the text has an n-gram of that hash bucket, scaled to unit length."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(out, texts, strict=True):
        grams = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
        codes = np.zeros(len(grams), np.uint32)
        for size in range(1, LONGEST_GRAM + 1):
            codes = (codes[: len(grams) - size + 1] << np.uint32(8)) | grams[size - 1 :]
            row[((codes + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(17)] = 1
        row /= np.sqrt(row.sum())
    return out


def fit(texts: list[str], languages: list[str], training: Training) -> KernelModel:
    """Fit one-versus-rest ridge regression on the Nyström features of the texts."""
    names = sorted(set(languages))
    targets = np.array([[1.0 if own == name else -1.0 for name in names] for own in languages])
    # Landmarks take turns between languages, so that a rare language has some too.
    turn = {name: 0 for name in names}
    ranks = []
    for own in languages:
        ranks.append(turn[own])
        turn[own] += 1
    chosen = np.lexsort((np.arange(len(texts)), ranks))[: training.landmarks]
    landmarks = presences([texts[i] for i in chosen])
    kernel = np.concatenate([presences(texts[i : i + 128]) @ landmarks.T for i in range(0, len(texts), 128)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ to_features
    # Each language weighs the same, however many of its texts the sample has.
    weights = np.array([len(texts) / (len(names) * turn[own]) for own in languages])[:, None]
    system = features.T @ (features * weights) + training.ridge * np.eye(features.shape[1])
    solved = np.linalg.solve(system, features.T @ (targets * weights))
    return KernelModel(names, landmarks, (to_features @ solved).astype(np.float32))


def holds_letter(text: str) -> Column:
    """Whether a text column holds a letter."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict(model: KernelModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text; a text without letters is undetermined with score 0."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [i for i, text in enumerate(texts) if has_letter(text)]
    if known and model.languages:
        margins = presences([texts[i] for i in known]) @ model.landmarks.T @ model.coefficients
        best = margins.argmax(axis=1)
        for i, place, margin in zip(known, best, margins.max(axis=1), strict=True):
            names[i], scores[i] = model.languages[place], float(min(1.0, max(0.0, (1 + margin) / 2)))
    return names, scores


def training_sample(labelled: DataFrame, texts: int) -> tuple[list[str], list[str]]:
    """``texts`` different labelled texts, as many of each language as there are, chosen by a hash of the text.

    Copies of a text count once. Each language has one text at least, and all texts are taken when there are fewer.
    """
    labelled = labelled.where(holds_letter("text")).select("text", "lang", F.xxhash64("text").alias("code"))
    counts = {r.lang: r["count"] for r in labelled.select("lang", "code").distinct().groupBy("lang").count().collect()}
    if not counts:
        return [], []
    quotas, left, wanted = {}, texts, len(counts)
    for lang, count in sorted(counts.items(), key=lambda item: (item[1], item[0])):
        quotas[lang] = min(count, max(1, left // wanted))
        left, wanted = left - quotas[lang], wanted - 1
    # The draw is by chance, so it takes some more than the quota; the lowest draws stay.
    shares = {lang: (quota + 5 * quota**0.5 + 20) / counts[lang] for lang, quota in quotas.items()}
    limits = F.create_map(*[F.lit(x) for item in shares.items() for x in item])
    draw = F.pmod("code", F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = labelled.where(draw < limits[F.col("lang")]).distinct().collect()
    chosen = []
    for row in sorted(drawn, key=lambda row: (row.code % (1 << 30), row.text)):
        if quotas[row.lang] and has_letter(row.text):
            quotas[row.lang] -= 1
            chosen.append((row.lang, row.text))
    chosen.sort()
    return [text for _, text in chosen], [lang for lang, _ in chosen]


def identify_languages(
    docs: DataFrame, labelled: Column, keep: list[str] | None = None, training: Training | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, predicted from whole texts alone.

    The model learns from a sample of the rows where ``labelled`` holds and text and ``lang`` are given;
    ``Training`` bounds the sample. Null texts, and texts without a letter, get ``und`` with score 0, as do
    all texts when no labelled row exists. ``keep`` names the columns to return beside the two, all by default;
    existing columns of the two names are replaced. Repeated rows are predicted alike, texts of any length are read whole,
    and an empty table gives no rows.
    """
    return name_languages(docs, fit_sample(docs.where(labelled), training or Training()), keep)


def name_languages(docs: DataFrame, model: KernelModel, keep: list[str] | None = None) -> DataFrame:
    """Add a fitted model's ``lang_pred`` and ``score`` to documents, as ``identify_languages`` does."""
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    fields = [*docs.select(*kept).schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = predict(model, batch.column("text").to_pylist())
            columns = [*[batch.column(c) for c in kept], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    return docs.select(*{"text": None} | dict.fromkeys(kept)).mapInArrow(classify, StructType(fields))


def fit_sample(labelled: DataFrame, training: Training) -> KernelModel:
    """Fit on the bounded sample; a model without languages when there are no labelled texts."""
    usable = F.col("text").isNotNull() & F.col("lang").isNotNull()
    texts, languages = training_sample(labelled.where(usable), training.texts)
    if not texts:
        return KernelModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))
    return fit(texts, languages, training)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that a model must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def least_score(docs: DataFrame, share: float) -> float:
    """The score that all but ``share`` of the rightly recognised texts reach, on labelled documents not learned from."""
    model = fit_sample(docs.where(~held_out(3, 1)), Training())
    tried = name_languages(docs.where(held_out(3, 1) & F.col("lang").isNotNull()), model, keep=["lang"])
    found = tried.where(F.col("lang") == F.col("lang_pred")).agg(F.percentile_approx("score", share).alias("least")).first()
    return found.least or 0.0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang").withColumn("held_out", held_out(3, 1))
    return identify_languages(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])
