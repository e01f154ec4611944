"""Exact top-k search by inner product with multi-resolution segment statistics.

Vectors are cut into a few long and then into more, shorter segments. For two
segments of m components with means a, b and deviations s, t the squared
distance is at least m * ((a - b)**2 + (s - t)**2), which bounds the inner
product from above by m * (a * b + s * t). A candidate whose bound stays below
the k-th best score found so far is out, first by the coarse bound, then by the
fine one; only survivors are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored
from railwatch.llm.vectors import matrix, usable_vectors

SEGMENTS = (4, 16)
BLOCK_ROWS = 8192
NEAREST = 20


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment; their inner products bound those of the vectors."""
    size = vectors.shape[1]
    starts = np.unique(np.arange(min(segments, size)) * size // min(segments, size))
    lengths = np.diff(np.append(starts, size))
    mean = np.add.reduceat(vectors, starts, axis=1) / lengths
    square = np.add.reduceat(vectors**2, starts, axis=1) / lengths
    return np.concatenate([mean, np.sqrt(np.maximum(square - mean**2, 0))], axis=1) * np.sqrt(np.tile(lengths, 2))


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Query and candidate positions of each query's ``k`` highest inner products, ties to smaller ids."""
    coarse, fine = ([segment_statistics(x, s) for x in (queries, candidates)] for s in SEGMENTS)
    slack = 1e-9 * (1 + np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1])
    found_queries, found = [], []
    for i, query in enumerate(queries):
        bound = coarse[1] @ coarse[0][i]
        bound[ids == query_ids[i]] = -np.inf
        alive = np.flatnonzero(bound > -np.inf)
        if len(alive) > 4 * k:
            likely = np.argpartition(-bound, 4 * k)[: 4 * k]
            least = np.partition(candidates[likely] @ query, -k)[-k] - slack
            alive = np.flatnonzero(bound >= least)
            alive = alive[fine[1][alive] @ fine[0][i] >= least]
        score = candidates[alive] @ query
        best = alive[np.lexsort((ids[alive], -score))[:k]]
        found_queries.append(np.full(len(best), i))
        found.append(best)
    return np.concatenate(found_queries), np.concatenate(found)


def search(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id and score.

    Both tables have vec_id and ``vector`` (doubles; whole numbers give exact
    scores up to 2**53). A query is compared with all vectors of its length but
    those with its own id. Both sides are dealt into blocks and every pair of
    blocks is one task's work, so memory does not grow with the tables; only
    the best ``k`` of each block are merged.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(n)).cast("int")
    keys = ["size", "block", "query_block"]
    left = queries.select("*", F.size("vector").alias("size"), dealt(query_blocks, "query").alias("query_block"), every(blocks).alias("block"))
    right = vectors.select("*", F.size("vector").alias("size"), dealt(blocks, "vector").alias("block"), every(query_blocks).alias("query_block"))
    schema = pa.schema([("query_id", pa.int64()), ("query_hash", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def best(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked) or not len(known):
            return schema.empty_table()
        q, c = matrix(asked["vector"]), matrix(known["vector"])
        query_ids, ids = asked["vec_id"].to_numpy(), known["vec_id"].to_numpy()
        i, j = best_in_block(q, query_ids, c, ids, k)
        score = np.einsum("ij,ij->i", q[i], c[j])
        return pa.table([query_ids[i], asked["query_hash"].to_numpy()[i], ids[j], score], schema=schema)

    left = left.withColumn("query_hash", F.xxhash64("vector"))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, "query_id long, query_hash long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th vector of ``folder``, the 20 others of highest integer inner product."""
    whole = F.transform("vector", lambda x: F.floor(x * 64).cast("double"))
    vectors = stored(usable_vectors(read(spark, folder, "embeddings")).withColumn("vector", whole), "vectors")
    found = search(vectors, vectors.where("vec_id % 20 = 0"))
    return found.withColumn("score", F.col("score").cast("long"))
