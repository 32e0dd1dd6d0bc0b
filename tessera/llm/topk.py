"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps one sorted list per dimension.  The queries of a group
walk the lists together, each from the end that its sign favours; vectors that any of them meets are
scored for the whole group by one matrix product.  A query leaves the group as soon as the bound for
vectors not met yet (the sum of query component times list value at the current depth) is below its
k-th best score.  The best of each block are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, stored
from tessera.operators.products import highest_per_row

BLOCK = 8192
QUERY_BLOCK = 4096
GROUP = 256  # queries that walk the lists together
RESULT = "query_id long, vec_id long, score long"


def matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Lists of integers as rows of a matrix, padded with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dims), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def threshold_search(
    vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the ``k`` best rows of ``vectors`` for every query but its own id.

    ``ids`` must rise.  ``lists[:, d]`` orders the rows by falling value in dimension ``d``.  The depth
    doubles from step to step, so the search reads at most twice as deep as needed.  Ties go to smaller
    ids, so a query only stops once its bound is strictly below its k-th score.
    """
    n, dims = vectors.shape
    scores = np.full((len(queries), n), -np.inf)
    met, active = np.zeros(n, bool), np.arange(len(queries))
    depth, start = min(n, 2 * k), 0
    while len(active):
        asked = queries[active]
        near = [lists[start:depth, (asked > 0).any(axis=0)].ravel(), lists[n - depth : n - start, (asked < 0).any(axis=0)].ravel()]
        new = np.zeros(n, bool)
        new[np.concatenate(near)] = True
        new = np.flatnonzero(new & ~met if depth < n else ~met)
        met[new] = True
        scores[np.ix_(active, new)] = np.where(own[active, None] == ids[new], -np.inf, asked @ vectors[new].T)
        if depth == n:
            break
        falling, rising = (vectors[lists[end], np.arange(dims)] for end in (depth - 1, n - depth))
        bound = np.maximum(asked, 0) @ falling + np.minimum(asked, 0) @ rising
        # The k-th best score is above the bound if at least k scores are.
        active = active[(scores[active] > bound[:, None]).sum(axis=1) < k]
        start, depth = depth, min(n, 2 * depth)
    row, column = highest_per_row(scores, k)
    return own[row], ids[column], scores[row, column].astype(np.int64)


def _search_block(k: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] * 3]
        if len(queries) and len(block):
            block = block.sort_by("vec_id")
            dims = max(t.column("vector").combine_chunks().value_lengths().to_numpy().max() for t in (queries, block))
            vectors, asked = (matrix(t.column("vector"), dims).astype(np.float64) for t in (block, queries))
            ids, own = (t.column("vec_id").to_numpy() for t in (block, queries))
            lists = np.argsort(-vectors, axis=0, kind="stable")
            for start in range(0, len(own), GROUP):
                some = slice(start, start + GROUP)
                out.append(threshold_search(vectors, ids, lists, asked[some], own[some], k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id long`` and ``vector array<long>``; shorter vectors are padded with
    zeros.  A vector is no candidate for a query of the same id.  Rows with a null id or vector are
    left out; an id that repeats is taken once, with its smallest vector.  Every query block meets
    every vector block in a task of its own, so memory depends on the block sizes only.
    """
    once = lambda df: df.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors, queries = stored(once(vectors), "topk-vectors"), once(queries)
    n_blocks = max(1, -(-vectors.count() // block))
    n_query_blocks = max(1, -(-queries.count() // query_block))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("query_part", deal(n_query_blocks, 1)).withColumn("part", every(n_blocks))
    right = vectors.withColumn("part", deal(n_blocks, 2)).withColumn("query_part", every(n_query_blocks))
    found = (
        left.groupBy("part", "query_part")
        .cogroup(right.groupBy("part", "query_part"))
        .applyInArrow(_search_block(k), RESULT)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scaled(embedding: Column, factor: int = 64) -> Column:
    """Integer components ``floor(factor * x)``; null where a component is null or not finite."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * factor)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    rows = read_text_table(spark, tables_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.filter(F.col("vec_id") % 20 == 0), 20)
