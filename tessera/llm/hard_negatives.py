"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors are compared with all rows in tiles.  A tile's inner products come from one matrix product
by Strassen's recursion: seven half-sized products instead of eight, combined by additions of
64-bit integers, so every score is exact.  Each tile keeps only a short ranking per anchor, and the
rankings of all tiles are merged, so no task ever sees all scores of an anchor.

Positives come first, from tiles within one label.  They decide the window of scores in which an
anchor's hard negatives lie; tiles over all rows then keep the best of every window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table, stored
from tessera.llm.topk import matrix, scaled
from tessera.operators.topk import top_k_per_group

LEAF = 32  # sides up to this length are multiplied directly
ROWS, ANCHORS = 8192, 32768  # rows and anchors that meet in one task
STRIP = 256  # anchors multiplied at a time
NONE = np.iinfo(np.int64).min
EXACT = float(1 << 53)  # double precision holds every integer below


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of small integer matrices, in double precision where no sum can leave its exact range."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices; odd sides are padded with zeros."""
    (n, d), m = a.shape, b.shape[1]
    if min(n, d, m) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, n % 2), (0, d % 2)))
    b = np.pad(b, ((0, d % 2), (0, m % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k] = both + left - upper + strassen(a12 - a22, b21 + b22)
    out[:i, k:] = right + upper
    out[i:, :k] = lower + left
    out[i:, k:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return out[:n, :m]


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest entries of every row; the first of equal ones comes first.

    Entries of ``NONE`` don't count.  ``scores`` is used up.
    """
    rows = np.arange(len(scores))
    found = []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        found.append((rows, at, scores[rows, at]))
        scores[rows, at] = NONE
    row, column, score = (np.concatenate(part) for part in zip((rows[:0], rows[:0], scores[:0, 0] if scores.size else rows[:0]), *found))
    kept = score != NONE
    return row[kept], column[kept], score[kept]


def _by_tile(anchors: DataFrame, rows: DataFrame, by: list[str], rank: Callable[..., list[np.ndarray]], schema: str) -> DataFrame:
    """Let anchors meet all rows that agree in the columns ``by``, in tiles, and collect what ``rank`` keeps.

    ``rank(scores, anchors, ids, labels)`` gets the scores of some anchors (a table) and the tile's
    rows, which come in the order of their ids.  Anchors and rows are dealt into groups of bounded
    size, so a label that holds a third of all rows is spread over many tasks.
    """
    count = lambda df, size, name: df.groupBy(*by).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    both = count(anchors, ANCHORS, "_parts"), count(rows, ROWS, "_blocks")
    plan = both[0].join(both[1], by) if by else both[0].crossJoin(both[1])  # without `by`, one row each
    plan = plan.filter("_parts > 0 and _blocks > 0")
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    meet = lambda df: (df.join(plan, by) if by else df.crossJoin(F.broadcast(plan)))
    left = meet(anchors).withColumn("_part", deal("_parts")).withColumn("_block", every("_blocks")).drop("_parts", "_blocks")
    right = meet(rows).withColumn("_block", deal("_blocks")).withColumn("_part", every("_parts")).drop("_parts", "_blocks")
    names = [f.split()[0] for f in schema.split(", ")]

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64) for _ in names]]
        if len(some) and len(others):
            others = others.sort_by("vec_id")
            lists = [t.column("vector").combine_chunks().value_lengths().to_numpy() for t in (some, others)]
            dims = int(max(lengths.max() for lengths in lists))
            held = matrix(others.column("vector"), dims).T
            ids, labels = (others.column(c).to_numpy() for c in ("vec_id", "label"))
            for start in range(0, len(some), STRIP):
                strip = some.slice(start, STRIP)
                out.append(rank(strassen(matrix(strip.column("vector"), dims), held), strip, ids, labels))
        return pa.table({name: np.concatenate(part) for name, part in zip(names, zip(*out))})

    keys = [*by, "_part", "_block"]
    left, right = (df.select(*[F.col(c).alias(c) for c in df.columns]) for df in (left, right))  # they share a table
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id long, label long, vector array<long>``; ``anchors`` holds the ``vec_id`` of
    the rows to mine for.  An anchor's positives are its best ``positives`` other rows of the same
    label.  For each positive, the best ``negatives`` rows of other labels are returned whose score is
    between ``low`` and ``high`` percent of the positive's; all, if there are fewer.  Higher scores come
    first, ties go to smaller ids.

    Scores are exact as long as they fit into 64 bits.  Rows with a null id, label or vector take no
    part, an id that repeats counts once (with its smallest label and vector), shorter vectors are
    padded with zeros, and further columns are ignored.
    """
    once = vectors.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
    once = once.filter("vec_id is not null and row.label is not null and row.vector is not null").groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = stored(once.select("vec_id", "row.label", "row.vector"), "negatives-rows")
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    def same_label(scores: np.ndarray, some: pa.Table, ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        own = some.column("vec_id").to_numpy()
        scores[own[:, None] == ids] = NONE
        row, column, score = highest(scores, positives)
        return [own[row], ids[column], score]

    found = _by_tile(asked, rows, ["label"], same_label, "anchor_id long, positive_id long, score long")
    best = top_k_per_group(found, ["anchor_id"], [F.desc("score"), F.asc("positive_id")], positives, None)
    lists = best.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positives"), F.collect_list("score").alias("scores"))
    asked = stored(asked.join(lists, asked.vec_id == lists.anchor_id).drop("anchor_id"), "negatives-anchors")

    def in_window(scores: np.ndarray, some: pa.Table, ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        own, mark = some.column("vec_id").to_numpy(), some.column("label").to_numpy()
        others = mark[:, None] != labels
        names, limits = (matrix(some.column(c), positives) for c in ("positives", "scores"))
        held = some.column("positives").combine_chunks().value_lengths().to_numpy()
        out = []
        for i in range(positives):
            limit = limits[:, i, None]
            # As integers: at least low/100 and at most high/100 of the positive's score.
            allowed = others & (scores >= -(-low * limit // 100)) & (scores <= high * limit // 100) & (held[:, None] > i)
            row, column, score = highest(np.where(allowed, scores, NONE), negatives)
            out.append((own[row], names[row, i], ids[column], limits[row, i], score))
        return [np.concatenate(part) for part in zip(*out)]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _by_tile(asked, rows, [], in_window, schema)
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 50, among all others.

    A seventh of the rows is moved to the next label first: wrongly labelled rows are where hard negatives matter.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_text_table(spark, tables_dir, "embeddings").select("vec_id", moved.alias("label"), scaled(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(rows, rows.filter(F.col("vec_id") % 50 == 0))
