"""Best inner products between two tables of vectors, leaving out given pairs."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.topk import top_k_per_group


# Runs in Python workers, which need not have this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIP = 1 << 21  # products held at a time


def highest_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest entries of every row, highest first; the first of equal ones wins.

    Entries of minus infinity don't count.  Columns are taken in groups: the ``k``-th best group maximum
    is no higher than the ``k``-th best entry, so only the few entries above it are sorted.
    """
    width = max(1, scores.shape[1] // (16 * k))
    groups = scores.shape[1] // width
    grouped = scores[:, : groups * width].reshape(len(scores), groups, width)
    tops = grouped.max(axis=2, initial=-np.inf)
    least = np.partition(tops, groups - k, axis=1)[:, groups - k, None] if groups > k else np.full((len(scores), 1), -np.inf)
    near, group = np.nonzero((tops >= least) & (tops > -np.inf))
    some, rest = grouped[near, group], scores[:, groups * width :]
    at, place = np.nonzero((some >= least[near]) & (some > -np.inf))
    row, column = np.nonzero((rest >= least) & (rest > -np.inf))
    row, column = np.append(near[at], row), np.append(group[at] * width + place, column + groups * width)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def best_products(left: DataFrame, right: DataFrame, without: DataFrame, k: int, block_size: int = 4096) -> DataFrame:
    """The ``k`` rows of ``right`` with the highest inner product for every row of ``left``, exactly.

    Both tables hold ``id, features``, with unique ids and vectors of one length.  ``without``
    (``left_id, right_id``) lists pairs that may not come out.  Ties go to smaller ids.  Returns
    ``left_id, right_id, score, rank``; a row of ``left`` without any partner has no row.

    Rows are dealt into blocks of ``block_size``, those of ``right`` into blocks 16 times as large, and each
    pair of blocks is multiplied in a task of its own.  A task gets only the excluded pairs of its two
    blocks and keeps ``k`` partners per row.
    """
    n_left, n_right = (max(1, -(-side.count() // size)) for side, size in ((left, block_size), (right, 16 * block_size)))
    deal = lambda column, n: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    excluded = without.select(
        "left_id", "right_id", F.lit(None).cast("array<double>").alias("features"),
        deal("left_id", n_left).alias("row"), deal("right_id", n_right).alias("column"), F.lit(True).alias("excluded"),
    )
    rows = (
        left.select(F.col("id").cast("long").alias("left_id"), "features")
        .withColumn("row", deal("left_id", n_left))
        .withColumn("column", every(n_right))
    )
    columns = (
        right.select(F.lit(0).cast("long").alias("left_id"), F.col("id").cast("long").alias("right_id"), F.col("features").cast("array<double>"))
        .withColumn("row", every(n_left))
        .withColumn("column", deal("right_id", n_right))
        .withColumn("excluded", F.lit(False))
        .union(excluded)
    )

    def multiply(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        found = []
        excluded, columns = columns[columns.excluded], columns[~columns.excluded]
        if len(rows) and len(columns):
            rows, columns = rows.sort_values("left_id"), columns.sort_values("right_id")
            own, ids = rows.left_id.to_numpy(), columns.right_id.to_numpy()
            factors = np.stack(columns.features).astype(np.float64).T
            excluded = excluded[excluded.left_id.isin(own) & excluded.right_id.isin(ids)].sort_values("left_id")
            row, column = np.searchsorted(own, excluded.left_id), np.searchsorted(ids, excluded.right_id)
            strip = max(1, STRIP // len(ids))
            for start in range(0, len(rows), strip):
                scores = np.stack(rows.features.iloc[start : start + strip]).astype(np.float64) @ factors
                out = slice(*np.searchsorted(row, (start, start + strip)))
                scores[row[out] - start, column[out]] = -np.inf
                best, at = highest_per_row(scores, k)
                found.append(pd.DataFrame({"left_id": own[start + best], "right_id": ids[at], "score": scores[best, at]}))
        return pd.concat(found) if found else pd.DataFrame({"left_id": [], "right_id": [], "score": []})

    pairs = rows.groupBy("row", "column").cogroup(columns.groupBy("row", "column"))
    scored = pairs.applyInPandas(multiply, "left_id long, right_id long, score double")
    return top_k_per_group(scored, ["left_id"], [F.desc("score"), F.asc("right_id")], k)
