"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block. Tasks report how many scores fall into the
highest bins of each query's histogram; the sums locate the bin of the k-th score, and the next round splits that
bin until it holds a single value. A last round keeps the scores from there up and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.llm.common import partitions, read_table, slices, stage

BINS = 4096
QUERIES_A_BLOCK = 512
VECTORS_A_BLOCK = 4096
#: Scores beyond this count as this, so that differences of scores stay within 64 bits.
LARGEST = 2**61


def whole_parts(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is given and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def _packed(df: DataFrame, width: int, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` rows: ids, components (shorter vectors end in zeros), and ``floor`` per row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            matrix = np.zeros((batch.num_rows, width), np.int64)
            vectors = batch.column("vector")
            lengths = np.asarray(vectors.value_lengths())
            filled = np.arange(width) < lengths[:, None]
            matrix[filled] = vectors.flatten().to_numpy()
            ids, floors = (np.asarray(batch.column(c).to_numpy(zero_copy_only=False), np.int64) for c in ("vec_id", "floor"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes()], pa.binary()) for x in (ids, matrix, floors)], ["ids", "matrix", "floors"]
            )

    return df.select("vec_id", "vector", "floor").mapInArrow(pack, "ids binary, matrix binary, floors binary")


def _scored(pairs: DataFrame, width: int, bound: int, report, schema: str) -> DataFrame:
    """Run ``report(query ids, floors, vector ids, scores)`` on every pair of blocks; it returns columns."""
    kind = np.float64 if bound < 2**53 else np.int64 if bound < LARGEST else object

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in slices(batches, 1):
            row = {c: np.frombuffer(batch.column(c)[0].as_py(), np.int64) for c in batch.schema.names}
            queries, vectors = (row[c].reshape(-1, width).astype(kind) for c in ("query_matrix", "matrix"))
            scores = queries @ vectors.T
            scores = (np.clip(scores, -LARGEST, LARGEST) if kind is object else scores).astype(np.int64)
            own = row["query_ids"][:, None] == row["ids"]
            columns = report(row["query_ids"], row["query_floors"], row["ids"], np.where(own, np.iinfo(np.int64).min, scores), ~own)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return pairs.mapInArrow(score, schema)


def exact_top(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (whole numbers, no nulls); rows without an id take no part and
    shorter vectors count as ending in zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores are ranked by smaller id, and a query with fewer than ``k`` others gets them all. A query is never
    compared with rows of its own id. Scores beyond 2^61 count as that. Without queries the result is empty.
    """
    spark = vectors.sparkSession
    vectors = stage(vectors.where("vec_id is not null").select("vec_id", "vector", is_query.alias("is_query")))
    largest = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    width, bound, count = vectors.agg(F.max(F.size("vector")), F.max(largest), F.count("*")).first()
    width, bound = max(width or 0, 1), int(min((bound or 0) * (1 + 1e-9), LARGEST)) + 1
    queries = stage(vectors.where("is_query").select(F.col("vec_id"), "vector").distinct())
    salts, asking = min(partitions(spark), count // VECTORS_A_BLOCK + 1), queries.count() // (8 * QUERIES_A_BLOCK) + 1
    blocks = stage(_packed(vectors.withColumn("floor", F.lit(0).cast("long")), width, VECTORS_A_BLOCK))
    blocks = blocks.withColumn("meet", F.pmod(F.xxhash64("ids"), F.lit(salts))).drop("floors")

    def against_all(floors: DataFrame | None) -> DataFrame:
        """Every block of queries beside every block of vectors."""
        known = queries.withColumn("floor", F.lit(-bound).cast("long"))
        if floors is not None:
            known = queries.join(floors, F.col("vec_id") == F.col("query_id")).select("vec_id", "vector", "floor")
        # Each task of the join meets all queries, block by block, with its own share of the vectors.
        asked = stage(_packed(known.coalesce(asking), width, QUERIES_A_BLOCK)).toDF("query_ids", "query_matrix", "query_floors")
        # The copies of the queries together outgrow any one process, though their files look small, so they are not broadcast.
        return asked.withColumn("meet", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).join(blocks.hint("merge"), "meet").drop("meet")

    floors, step = None, 2 * bound + 1
    while step > 1:
        step = -(-step // BINS)

        def highest_bins(queries, lowest, _, scores, taken, step=step):
            """Counts of each query's highest bins, down to the bin that holds this block's k-th score."""
            bins = np.where(taken & (scores >= lowest[:, None]), (scores - lowest[:, None]) // step, -1)
            bins = np.minimum(bins, BINS)  # all scores above the range that is searched
            kth = np.partition(bins, -k, axis=1)[:, -k] if bins.shape[1] >= k else np.zeros(len(bins), np.int64)
            rows, places = np.nonzero((bins >= np.maximum(kth, 0)[:, None]) & (bins >= 0))
            found, counts = np.unique(rows * (BINS + 1) + bins[rows, places], return_counts=True)
            return queries[found // (BINS + 1)], found % (BINS + 1), counts

        counted = _scored(against_all(floors), width, bound, highest_bins, "query_id long, bin long, n long")
        counted = counted.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counted.withColumn("reached", F.sum("n").over(from_top)).groupBy("query_id")
        # With fewer than k scores in all, the lowest one is the last that counts.
        kth = F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("bin"))), F.min("bin")).alias("kth")
        before = queries.select(F.col("vec_id").alias("query_id"), F.lit(-bound).cast("long").alias("floor")) if floors is None else floors
        floors = stage(reached.agg(kth).join(before, "query_id").select("query_id", (F.col("floor") + F.col("kth") * step).alias("floor")))

    def best(queries, lowest, ids, scores, taken):
        rows, places = np.nonzero(taken & (scores >= lowest[:, None]))
        order = np.lexsort((ids[places], -scores[rows, places], rows))
        rows, places = rows[order], places[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, places = rows[rank < k], places[rank < k]
        return queries[rows], ids[places], scores[rows, places]

    found = _scored(against_all(floors), width, bound, best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one."""
    table = read_table(spark, folder, "embeddings", "vec_id", "embedding").where(usable(F.col("embedding")))
    vectors = table.select(F.col("vec_id").cast("long"), whole_parts(F.col("embedding"), 256).alias("vector"))
    return exact_top(vectors, F.col("vec_id") % 50 == 0)
