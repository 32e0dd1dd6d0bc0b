"""Exact cosine similarity between items of a sparse (item, dim, value) matrix, top k per item.

Items are dealt into groups, and every two groups, and every group by itself, are summed up in a task
of their own.  Each dim sends a task its entries of the two groups in one row.  So an entry travels at
most as often as there are groups, which is about the square root of the number of blocks of items, and
a dim that lacks one of the groups sends nothing: the volume never depends on the number of pairs of
items.

Each task adds up dot products and common dims of its pairs of items and returns the pairs with
enough in common.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.operators.topk import top_k_per_group

# The block function runs in Python workers.  Shipping this module's functions by value means
# executors need numpy and pyarrow, but not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pair_sums(least: int):
    """Dot products and numbers of common dims of the pairs of items of two groups, or of one.

    A row has a dim's entries.  The first ``first`` of them are of one group and pair with all the
    others; where that is 0, there is one group, and every entry pairs with those before it.
    """

    def add_up(rows: pa.Table) -> pa.Table:
        items, values, first = (rows.column(c).combine_chunks() for c in ("items", "values", "first"))
        coded = items.flatten().dictionary_encode()
        names, item = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        sizes = items.value_lengths().to_numpy()
        start = np.repeat(np.cumsum(sizes, dtype=np.int32) - sizes, sizes)
        before, first = np.arange(len(start), dtype=np.int32) - start, np.repeat(first.to_numpy(), sizes)
        before = np.where(first == 0, before, np.where(before < first, 0, first))
        values, place = values.flatten().to_numpy(), np.flatnonzero(before)
        place = place[np.argsort(item[place], kind="stable")]
        cuts = np.flatnonzero(np.diff(item[place], prepend=-1, append=-1))
        out = [(names[:0], names[:0], values[:0], names[:0])]
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = place[a:b]
            n = before[own]
            ends = np.cumsum(n)
            at = np.repeat(start[own] - ends + n, n) + np.arange(ends[-1])
            other = item[at]
            common = np.bincount(other)
            dots = np.bincount(other, values[at] * np.repeat(values[own], n))
            kept = np.flatnonzero(common >= least)
            out.append((np.full(len(kept), names[item[own[0]]]), names[kept], dots[kept], common[kept]))
        return pa.table(dict(zip(("a", "b", "dot", "n"), map(np.concatenate, zip(*out)))))

    return add_up


def entries_of_two_groups(vectors: DataFrame, groups: int, dim_blocks: int) -> DataFrame:
    """Every dim's entries for each two groups of items, and for each group alone, if they hold two items at least.

    ``first`` is the number of leading entries of the first group; it is 0 for a group alone.  So any two
    items of a dim meet once.
    """
    lists = (
        vectors.filter(F.col("item").isNotNull())
        .withColumn("group", F.pmod(F.xxhash64("item"), F.lit(groups)).cast("int"))
        .repartition("dim")
        .groupBy("dim")
        .agg(F.sort_array(F.collect_list(F.struct("group", "item", "value"))).alias("entries"))
        .withColumn("lists", F.expr("transform(array_distinct(entries.group), g -> filter(entries, e -> e.group = g))"))
    )
    return (
        lists.select("dim", "lists", F.posexplode("lists").alias("at", "x"))
        .select("dim", "x", F.explode(F.slice("lists", F.col("at") + 1, F.size("lists"))).alias("y"))
        .withColumns({"group_x": F.col("x")[0]["group"], "group_y": F.col("y")[0]["group"]})
        .withColumn("first", F.when(F.col("group_x") == F.col("group_y"), 0).otherwise(F.size("x")))
        .withColumn("entries", F.when(F.col("first") == 0, F.col("x")).otherwise(F.concat("x", "y")))
        .filter(F.size("entries") > 1)
        .withColumn("part", F.pmod(F.xxhash64("dim"), F.lit(dim_blocks)))
        .select("group_x", "group_y", "part", F.col("entries.item").alias("items"), F.col("entries.value").alias("values"), "first")
    )


def cosine_top_k(
    vectors: DataFrame,
    item: str,
    dim: str,
    value: str,
    k: int = 5,
    min_common: int = 5,
    item_block_size: int = 1024,
    dim_block_size: int = 1 << 22,
    sizes: tuple[int, int] | None = None,
    fan_in: int = 16,
) -> DataFrame:
    """For each item, the ``k`` other items with the highest cosine similarity among those
    sharing at least ``min_common`` dims; ties by ascending other id.

    ``vectors`` holds one row per (item, dim).  Norms use every dim of an item, not only the
    shared ones.  Output: item, rank, other_<item>, similarity, n_common.  ``sizes`` (distinct
    items, distinct dims) only sets the numbers of groups and parts; estimates are fine, and without them the
    vectors are counted with HyperLogLog first.  More than ``dim_block_size`` dims are added up in
    parts, at most ``fan_in`` of them.  Items with fewer than ``min_common`` rows have no partner, so
    callers save work by leaving them out.
    """
    vectors = stored(vectors.select(F.col(item).cast("long").alias("item"), F.col(dim).alias("dim"), F.col(value).cast("double").alias("value")), "vectors")
    if sizes is None:
        sizes = tuple(vectors.agg(F.approx_count_distinct("item"), F.approx_count_distinct("dim")).first())
    item_blocks = max(1, math.ceil(sizes[0] / item_block_size))
    groups = math.ceil(math.sqrt(item_blocks))
    dim_blocks = min(fan_in, max(1, math.ceil(sizes[1] / dim_block_size)))

    held = stored(vectors.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")), "norms")
    sent = entries_of_two_groups(vectors, groups, dim_blocks)
    sums = sent.groupBy("group_x", "group_y", "part").applyInArrow(_pair_sums(min_common if dim_blocks == 1 else 1), "a long, b long, dot double, n long")
    if dim_blocks > 1:
        sums = sums.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("n").alias("n")).filter(F.col("n") >= min_common)

    norm = lambda side: held.select(F.col("item").alias(side), F.col("norm").alias(f"norm_{side}"))
    length = F.col("norm_a") * F.col("norm_b")
    similarity = F.when(length > 0, F.col("dot") / length)
    pairs = sums.join(norm("a"), "a").join(norm("b"), "b").withColumn("similarity", F.when(~F.isnan(similarity), similarity))
    other = f"other_{item}"
    both = F.explode(F.array(F.struct(F.col("a").alias(item), F.col("b").alias(other)), F.struct(F.col("b").alias(item), F.col("a").alias(other))))
    candidates = pairs.select(both.alias("pair"), "similarity", F.col("n").alias("n_common")).select("pair.*", "similarity", "n_common")
    return top_k_per_group(
        candidates, [item], [F.desc_nulls_last("similarity"), F.asc(other)], k
    ).select(item, F.col("rank").cast("int"), other, "similarity", "n_common")
