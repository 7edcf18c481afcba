"""Helpers that the corpus operators share: text normalisation, stored stages, row numbering."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.plans.storage import shared_dir


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of one Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return a reader of the files.

    Later passes read the files, so a lost executor costs a re-read and not the plan above it.
    """
    path = f"{shared_dir(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carrying_others(docs: DataFrame, used: Sequence[str], added: Sequence[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``operator`` on the ``used`` columns; all others travel in one struct, where their names cannot clash with its own.

    Returns the columns of ``docs`` and the ``added`` ones, which replace columns of their names.
    """
    columns = [c for c in docs.columns if c not in added]
    places = {c: f"c{i}" for i, c in enumerate(columns) if c not in used}
    others = [F.col(f"`{c}`").alias(place) for c, place in places.items()]
    result = operator(docs.select(*used, F.struct(F.lit(True).alias("row"), *others).alias("others")))
    return result.select(*[F.col(f"others.{places[c]}").alias(c) if c in places else c for c in columns], *added)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the user sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that a task holds few texts as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that no group of equal keys crosses a border."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        keys = batch.column(key)
        if not len(keys):
            continue
        changes = np.flatnonzero(keys.to_numpy(zero_copy_only=False)[1:] != keys.to_numpy(zero_copy_only=False)[:-1])
        last = int(changes[-1]) + 1 if len(changes) else 0
        if last:
            yield batch.slice(0, last)
        rest = batch.slice(last)
    if rest is not None:
        yield rest


def group_borders(keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z lower-cased; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group is dealt into hash buckets that are numbered side by side and then shifted by the sizes
    of the buckets before them, so a group that holds most rows still spreads over many tasks.
    The columns of ``order`` should tell rows apart; equal rows are numbered in any order.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(partitions(df.sparkSession))).cast("int").alias("_bucket")
    # A struct is never null itself, so the join below is a plain one that keeps the rows where the numbering put them.
    dealt = df.withColumn("_dealt", F.struct(*group, bucket))
    sizes = dealt.groupBy("_dealt").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*[f"_dealt.{c}" for c in group]).orderBy("_dealt._bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_dealt", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_dealt").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(starts, "_dealt").select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))
