"""Writers: result tables, delimited files and ordered text reports.

Writers refuse to replace an existing target unless asked to (``mode="overwrite"``); the jobs
always write to fresh folders of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write a result as Parquet and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_sorted_text(
    lines: DataFrame,
    path: str,
    order: Sequence[Column | str],
    single_file: bool = True,
    mode: str = "errorifexists",
) -> str:
    """Write the one string column of ``lines`` as text, ordered by ``order``.

    Rows are dealt into ranges of the order.  With ``single_file`` one task sorts and writes range
    after range; without it every range is sorted and written by a task of its own, as a part file.
    """
    ordered = lines.orderBy(*order)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select(lines.columns[0]).write.mode(mode).text(path)
    return path


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a text report back as one string column."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", header: bool = False, mode: str = "errorifexists"
) -> str:
    """Columns joined by ``sep``, no quoting of the values, one part file per partition."""
    df.write.mode(mode).option("sep", sep).option("header", header).option(
        "quote", ""
    ).option("escape", "").csv(path)
    return path


def write_key_value_text(df: DataFrame, key: str, value: Column, path: str) -> str:
    """``key<TAB>value`` lines, sorted by key into one file."""
    lines = df.select(F.concat_ws("\t", F.col(key).cast("string"), value).alias("line"), key)
    return write_sorted_text(lines.select("line", key), path, [key])


def console_stream(df: DataFrame, rows: int = 20):
    """A stream writer printing each micro-batch (for watching a pipeline, not for storage)."""
    return df.writeStream.format("console").option("numRows", rows).option("truncate", False)
