"""Top-k rows per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, by ``order`` (which must break every tie).

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before the shuffle,
    so each map task forwards at most k rows per group: a group holding a third of the data
    never reaches one task whole.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as ``TakeOrderedAndProject``: a per-task
    top-k followed by a merge of k rows per task, never a full sort)."""
    return df.orderBy(*order).limit(k)
