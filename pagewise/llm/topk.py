"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block, but scores never leave
their task. Tasks send histograms of scores instead; summed up, they show in which bin
each query's k-th best score lies, and the next round divides only that bin. Once the
k-th scores are known exactly, a last pass keeps what reaches them and breaks ties by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.tables import read, saved

BINS = 4096
QUERIES_A_BLOCK = 512
VECTORS_A_BLOCK = 4096
BLOCK = "ids binary, vectors binary, length int, low binary, wanted binary"


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (id, vector, low, wanted) as blocks of at most ``size`` vectors of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                for i in range(0, len(part), size):
                    piece = part.slice(i, size)
                    columns = [piece["id"], piece["vector"].flatten(), piece["low"], piece["wanted"]]
                    ids, vectors, low, wanted = (pa.array([c.to_numpy().astype("<i8").tobytes()]) for c in columns)
                    yield pa.RecordBatch.from_arrays([ids, vectors, pa.array([length], pa.int32()), low, wanted], ["ids", "vectors", "length", "low", "wanted"])

    return rows.select("id", "vector", "low", "wanted").mapInArrow(pack, BLOCK)


def _scored(pairs: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(scores, query ids, low, wanted, vector ids) of each pair of blocks; a row's own score is minus infinity."""
    for batch in pairs:
        for row in batch.to_pylist():
            ids, own, low, wanted = (np.frombuffer(row[c], "<i8") for c in ("q_ids", "ids", "q_low", "q_wanted"))
            left, right = (np.frombuffer(row[c], "<i8").reshape(-1, row["length"]) for c in ("q_vectors", "vectors"))
            # sums below 2**53 are exact in floating point, whose products are much faster
            small = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * row["length"] < 2**53
            scores = left.astype(float) @ right.T.astype(float) if small else (left @ right.T).astype(float)
            scores[ids[:, None] == own[None, :]] = -np.inf
            yield scores, ids, low, wanted, own


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` best vectors by inner product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``id`` (long) and ``vector`` (array of long); scores must stay
    below 2**53: vectors so long that they could pass it raise an error. Vectors that are null or hold a null take no part, nor do rows without id.
    A query meets vectors of its own length, except rows with its own id. It gets fewer than
    ``k`` rows if there are fewer vectors. Equal scores rank by smaller id. A repeated
    query id counts once, with the smallest of its vectors; repeated vectors each count.
    """
    valid = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = vectors.filter(valid).select("id", "vector", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("wanted"))
    blocks = saved(_packed(vectors, VECTORS_A_BLOCK).drop("low", "wanted"), "vector-blocks")
    queries = queries.filter(valid).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    total, own = queries.agg(F.count("*"), F.max(norm)).first()
    bound = math.ceil(longest * (own or 0.0)) + 1  # no score lies further from 0
    state = queries.withColumns({"low": F.lit(-bound).cast("long"), "wanted": F.lit(k).cast("long")})
    if bound >= 2**53:
        raise ValueError("scores can reach 2**53, beyond which they are not exact; scale the vectors down")
    width = 2 * bound + 1

    def pairs(state: DataFrame) -> DataFrame:
        asked = _packed(state.repartition(max(1, math.ceil(total / QUERIES_A_BLOCK)), "id"), QUERIES_A_BLOCK)
        asked = asked.select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "length", "low", "wanted")])
        return blocks.join(asked, F.col("length") == F.col("q_length") + F.lit(0) * F.length("ids"))

    while width > 1:
        step = math.ceil(width / BINS)

        def count(batches: Iterator[pa.RecordBatch], width: int = width, step: int = step) -> Iterator[pa.RecordBatch]:
            for scores, ids, low, _, _ in _scored(batches):
                place = scores - low[:, None]
                place[(place < 0) | (place >= width)] = -1
                # a bin below the k-th best score of this block cannot hold the k-th best of all
                least = np.partition(place, -k, axis=1)[:, -k] if place.shape[1] > k else np.zeros(len(ids))
                query, at = np.nonzero(place >= np.maximum(np.floor(least / step) * step, 0)[:, None])
                key, n = np.unique(query * BINS + (place[query, at] // step).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids[key // BINS]), pa.array(key % BINS), pa.array(n.astype(np.int64))], ["q", "bin", "n"])

        bins = pairs(state).mapInArrow(count, "q bigint, bin bigint, n bigint").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        downward = Window.partitionBy("q").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        above = bins.withColumn("above", F.coalesce(F.sum("n").over(downward), F.lit(0)))
        found = above.join(state.select("id", "wanted"), F.col("q") == F.col("id")).filter("above < wanted").groupBy("q").agg(F.max_by(F.struct("bin", "above"), "above").alias("at"))
        # with fewer vectors than k the lowest bin that holds any is taken, and all of them reach it
        state = state.join(found, F.col("id") == F.col("q"), "left").select(
            "id", "vector", (F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * step).alias("low"), (F.col("wanted") - F.coalesce(F.col("at.above"), F.lit(0))).alias("wanted")
        ).checkpoint()
        width = step

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for scores, ids, low, _, own in _scored(batches):
            query, at = np.nonzero(scores >= low[:, None])
            found = scores[query, at]
            order = np.lexsort((own[at], -found, query))
            query, at, found = query[order], at[order], found[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[best]]), pa.array(own[at[best]]), pa.array(found[best].astype(np.int64))], ["query_id", "vec_id", "score"])

    ranked = pairs(state).mapInArrow(keep, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100, among all others."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter("id % 100 = 0"), vectors)
