"""Exact top-k search by inner product, one impact class at a time.

Vectors are indexed in blocks. A block's numbers are its postings, and they
are sorted into a few segments by falling size, so that each segment holds a
like share of the block's impact. A query is scored segment by segment, the
largest impacts first. After each segment a bound on what is left tells which
vectors can still be among the best k; once these are few, the rest of the
segments is skipped and the possible members alone are scored exactly. Nothing
is ever given up without that proof.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage
from shopfloor.llm.vectors import as_matrix, usable_vectors

K = 20
SCALE = 64
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
SEGMENTS = 3
FEW = 0.02              # share of possible members from which on they are scored exactly
ROUNDING = 1e-9
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def impact_segments(vectors: np.ndarray, n: int = SEGMENTS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cut numbers into ``n`` segments by falling size.

    Each comes as (the segment's numbers, length of what all later segments
    hold of each vector).
    """
    size = np.abs(vectors)
    order = np.sort(size, axis=None)[::-1].astype(float)
    impact = np.cumsum(order**2)
    cuts = [order[min(np.searchsorted(impact, impact[-1] * i / n), len(order) - 1)] for i in range(1, n)]
    out, upper = [], np.inf
    for lower in [*cuts, -1.0]:
        segment = np.where((size < upper) & (size >= lower), vectors, 0).astype(float)
        rest = np.where(size < min(lower, upper), vectors, 0).astype(float)
        out.append((segment, np.sqrt((rest**2).sum(axis=1))))
        upper = min(lower, upper)
    return out


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's best k vectors of a block; ties go to smaller ids."""
    sought = queries.astype(float)
    length = np.sqrt((sought**2).sum(axis=1))
    slack = ROUNDING * length[:, None] * np.sqrt((vectors.astype(float)**2).sum(axis=1))
    scores = np.zeros((len(queries), len(vectors)))
    own = query_ids[:, None] == ids
    wanted = min(k, len(vectors))
    for segment, rest in impact_segments(vectors):
        scores += sought @ segment.T
        open_ = length[:, None] * rest + slack
        least = np.where(own, -np.inf, scores - open_)
        kth = np.partition(least, len(vectors) - wanted, axis=1)[:, len(vectors) - wanted]
        possible = (scores + open_ >= kth[:, None]) & ~own
        if possible.mean() <= FEW:
            break
    q, v = np.nonzero(possible)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 50_000]], vectors[v[i:i + 50_000]])
                            for i in range(0, max(len(q), 1), 50_000)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], exact[place < k]


def _search(k: int):
    """Task function: a block of queries and a block of vectors to the best k of each query."""

    def task(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return FOUND.empty_table()
        query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
        q, v, score = block_top_k(as_matrix(queries.column("impacts")), query_ids, as_matrix(vectors.column("impacts")), ids, k)
        return pa.table([query_ids[q], ids[v], score], schema=FOUND)

    return task


def top_k(table: DataFrame, is_query: Column, k: int = K, scale: float = SCALE) -> DataFrame:
    """For every row that ``is_query`` picks by vec_id, the ``k`` best other vectors.

    Numbers x count as floor(scale * x), the score is their inner product (it
    must fit 64 bits), and ties go to the smaller vec_id. Returns (query_id,
    rank, vec_id, score) with ranks from 1; fewer rows if there are fewer
    vectors. Vectors that are NULL or empty or hold a NULL or non-finite
    number take no part, rows that repeat a vec_id count as one, and only
    vectors of equal length are compared.
    """
    impacts = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x).cast("long")).alias("impacts")
    vectors = stage(usable_vectors(table).select("vec_id", F.size("embedding").alias("dim"), impacts), "impacts")
    n = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    of_vectors, of_queries = -(-n[0] // BLOCK_VECTORS) or 1, -(-n[1] // BLOCK_QUERIES) or 1

    def dealt(own: str, blocks: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    queries = vectors.where(is_query).select("*", *dealt("of_queries", of_queries, "of_vectors", of_vectors))
    blocks = vectors.select("*", *dealt("of_vectors", of_vectors, "of_queries", of_queries))
    keys = ["dim", "of_queries", "of_vectors"]
    found = queries.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best inner products with all embeddings for every twentieth of them."""
    return top_k(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
