"""Exact nearest neighbours by inner product, with columnar branch and bound.

Vectors lie dimension by dimension. A query's products are summed one block of dimensions at a
time; the norms of what is left of both vectors bound how far each sum can still move, and
candidates that cannot reach the k-th best any more are dropped before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.llm.common import read_table

SCALE = 256
CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048
DIMENSIONS = 16


def best_matches(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, ids: np.ndarray,
                 k: int, width: int = DIMENSIONS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the k best candidates of each query, best first, ties to smaller ids.

    own and ids name the queries and candidates; a candidate of the query's own id is left out.
    """
    cuts = range(0, queries.shape[1], width)
    columns = [np.ascontiguousarray(candidates[:, c:c + width].T) for c in cuts]

    def rest(rows: np.ndarray) -> np.ndarray:
        """Norm of what follows each block of dimensions."""
        squares = np.array([(rows[:, c:c + width] ** 2).sum(axis=1) for c in cuts])
        return np.sqrt(np.maximum(squares[::-1].cumsum(axis=0)[::-1] - squares, 0))

    query_rest, rest_of = rest(queries), rest(candidates)
    found = []
    for first in range(0, len(queries), 128):
        sums = queries[first:first + 128, :width] @ columns[0]
        for i, score in enumerate(sums, first):
            row = np.flatnonzero(ids != own[i])
            score = score[row]
            for b, column in enumerate(columns):
                if b:
                    score = score + queries[i, b * width:(b + 1) * width] @ column[:, row]
                if len(row) > k:
                    slack = query_rest[b, i] * rest_of[b, row] * (1 + 1e-9)
                    least = np.partition(score - slack, -k)[-k]
                    alive = score + slack >= least
                    row, score = row[alive], score[alive]
            order = np.lexsort((ids[row], -score))[:k]
            found.append((row[order], score[order]))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other vectors of every query, ranked from 1.

    Components x become floor(scale * x) and the score is their integer inner product, exact while
    it stays below 2^53; equal scores rank by smaller vec_id. Vectors that are null or empty, or hold
    null or non-finite components, and rows without vec_id take no part; vectors of different
    lengths are not compared. A repeated row is one more candidate, but asks only once.

    Queries and candidates meet in blocks of fixed size, each pair of blocks in a task of its own.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null "
                    "and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.where("vec_id is not null and embedding is not null").where(usable).select(
        F.col("vec_id").cast("long"), is_query.alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    asked = rows.where("asks").dropDuplicates(["vec_id"])
    parts = max(1, -(-rows.count() // CANDIDATE_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def block_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    length = F.size("v").alias("length")
    candidates = rows.select("vec_id", "v", length, block_of(parts).alias("part"), every(blocks).alias("block"))
    queries = asked.select("vec_id", "v", length, block_of(blocks).alias("block"), every(parts).alias("part"))
    keys = ["length", "part", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        (own, q), (ids, x) = (
            (t["vec_id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
            for t in (left, right))
        found = best_matches(q, x, own, ids, k)
        return pa.table([pa.array(np.repeat(own, [len(r) for r, _ in found])),
                         pa.array(np.concatenate([ids[r] for r, _ in found])),
                         pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], names)

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector, among all vectors."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


__all__ = ["best_matches", "nearest", "nearest_vectors"]
