"""Dense 1..n ranking over a whole DataFrame without gathering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import work_dir

_ROW_BITS = 33  # monotonically_increasing_id() = partition id << 33 | row index in partition


def global_row_number(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order``, which must break every tie.

    ``row_number()`` over an unpartitioned window moves every row into a single task.  Here the
    rows are range-partitioned on the order (a sampled, distributed sort) and sorted within
    each range; a row's position inside its range comes from ``monotonically_increasing_id``
    and is shifted by the sizes of the ranges before it.  Only one count per range (at most
    ``partitions`` rows) is ever combined in one place, and there is a single shuffle.

    The numbered rows are stored first and everything else is taken from the stored copy: ranges
    are sampled, so a second evaluation of the plan could cut them elsewhere.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << _ROW_BITS) - 1
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), _ROW_BITS))
        .withColumn("_row", F.col("_id").bitwiseAND(F.lit(mask)) + 1)
    )
    path = work_dir(df.sparkSession, "ranked")
    numbered.write.parquet(path)
    numbered = df.sparkSession.read.schema(numbered.schema).parquet(path)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_row")).cast("int"))
        .drop("_id", "_part", "_row", "_offset")
    )
