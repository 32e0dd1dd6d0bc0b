"""Load the text files of the rating and review analyses into the table folder that all jobs read.

    python -m tessera.jobs.loading /data/tables movies=movies.txt ratings=ratings_1.txt,ratings_2.txt ...

Files are UTF-8 without a heading and without quotes, one row per line.  Fields are taken by
position; an empty field is null, and fields after the last column are ignored.
"""

from __future__ import annotations

import argparse
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.config import build_session
from tessera.functions.text import strip_blanks
from tessera.sources.sinks import write_table
from tessera.sources.tables import schema_of, table_path

SEPARATORS = {"movies": ",", "users": ",", "occupations": ",", "ratings": ",", "hotel_reviews": ";", "stopwords": None}


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """``value`` split into the table's columns, with ``_usable``: every number could be read, and a rating has one.

    ``file_no`` isn't in the files; it is taken from ``lines``.
    """
    sep = SEPARATORS[table]
    parts = F.split("value", re.escape(sep), -1) if sep else F.array("value")
    columns, usable = [], F.lit(True)
    for at, field in enumerate(schema_of(table).fields):
        if field.name == "file_no":
            columns.append(F.col("file_no"))
            continue
        text = F.get(F.col("_parts"), at)
        text = F.nullif(strip_blanks(text) if sep == "," else text, F.lit(""))
        if not isinstance(field.dataType, StringType):
            usable &= text.isNull() | text.try_cast(field.dataType).isNotNull()
        if field.name == "rating":
            usable &= text.isNotNull()
        columns.append(text.try_cast(field.dataType).alias(field.name))
    return lines.withColumn("_parts", parts).select("value", *columns, usable.alias("_usable"))


def load_text_files(
    spark: SparkSession, files: Mapping[str, Sequence[str]], tables_dir: str, on_error: str = "set aside"
) -> None:
    """Write one table per entry of ``files`` (table name to its text files) into ``tables_dir``.

    Lines with an unreadable number, and ratings without a rating, go to ``<table>_unusable.parquet``;
    with ``on_error="fail"`` the first such line fails the job.  Heading lines of reviews are
    dropped, repeated lines stay.  Rows of several files are told apart by ``file_no``, from 1.
    """
    if on_error not in ("set aside", "fail"):
        raise ValueError("on_error must be 'set aside' or 'fail'")
    for table, paths in files.items():
        texts = [spark.read.text(path).withColumn("file_no", F.lit(n)) for n, path in enumerate(paths, 1)]
        rows = parse_lines(reduce(DataFrame.union, texts), table)
        if table == "hotel_reviews":
            rows = rows.filter(~F.col("id").eqNullSafe(F.lit("id")))
        if on_error == "fail":
            message = F.concat(F.lit(f"unusable line for {table}: "), F.col("value"))
            rows = rows.filter(F.when(F.col("_usable"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
        seen = Observation()
        counted = rows.observe(seen, F.count_if(~F.col("_usable")).alias("unusable"))
        write_table(counted.filter("_usable").drop("value", "_usable"), table_path(tables_dir, table))
        if on_error != "fail":
            # Most files have no such line, and then they need not be read again.
            aside = counted.filter(~F.col("_usable")) if seen.get["unusable"] else counted.limit(0)
            write_table(aside.select("value"), table_path(tables_dir, f"{table}_unusable"))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """Per column: rows of the table, non-null values, and distinct non-null values (exact).

    Values are counted per column before anything else, so one frequent value stays small.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    none = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, table.columns))).alias("column_name"))
    counts = (
        table.select(F.explode(cells).alias("c"))
        .groupBy("c.column_name", "c.value")
        .agg(F.count(F.lit(1)).alias("n"))
        .union(none.select("column_name", F.lit(None).cast("string"), F.lit(0).cast("long")))  # for empty tables
    )
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_filled"),
        F.count("value").alias("n_distinct"),
    ).select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_filled", "n_distinct")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.jobs.loading")
    parser.add_argument("tables_dir", help="folder to write <table>.parquet into")
    parser.add_argument("files", nargs="+", help="table=file[,file...], e.g. ratings=ratings_1.txt,ratings_2.txt")
    parser.add_argument("--fail", action="store_true", help="fail on the first unusable line instead of setting it aside")
    args = parser.parse_args(argv)
    files = {table: paths.split(",") for table, _, paths in (entry.partition("=") for entry in args.files)}
    load_text_files(build_session(), files, args.tables_dir, "fail" if args.fail else "set aside")


if __name__ == "__main__":
    main()
