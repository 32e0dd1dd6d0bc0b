"""Stored tables that grow by parts: every input writes a part of its own, and readers combine the parts.

A part is an ordinary partition folder, ``<path>/source=<name>/part=<number>``.  An input that is
processed twice (a file loaded again, a micro-batch repeated after a stop) overwrites its part with
the same rows, so it changes nothing.  Sums, counts and the latest row per key are taken by Spark when
the table is read; no part is ever read in order to write another one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_part(rows: DataFrame, path: str, source: str, number: int = 0, partition_by: Sequence[str] = ()) -> None:
    """Write or replace one part."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/source={source}/part={number}")


def each_batch(path: str, shape: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores ``shape(batch)`` as the batch's part.

    The source is the streaming query's id, which lives in its checkpoint, so a query with a new
    checkpoint adds its own parts.
    """

    def write(batch: DataFrame, number: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_part(shape(batch), path, query, number, partition_by)

    return write


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("source", "part")


def totals(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of all other columns by key."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def one_per_key(parts: DataFrame, keys: Sequence[str], time: str, latest: bool) -> DataFrame:
    """Of every key the row with the latest (or the first) ``time``."""
    others = F.struct(*[c for c in parts.columns if c not in keys])
    chosen = (F.max_by if latest else F.min_by)(others, time).alias("_row")
    return parts.groupBy(*keys).agg(chosen).select(*keys, "_row.*").select(*parts.columns)
