"""Readers for delimited text inputs: positional rating files, review files, word lists.

All of them are distributed scans with declared schemas, so no inference pass runs (except in
``read_inferred``, whose purpose is inference).  Quotes are not special by default, matching
files written without quoting; pass ``quote='"'`` for quoted files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import strip_blanks

RATING_FIELDS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIE_FIELDS = "movie_id bigint, title string, genres string"
USER_FIELDS = "user_id bigint, gender string, age int, occupation_id bigint"
OCCUPATION_FIELDS = "occupation_id bigint, occupation string"
REVIEW_FIELDS = "id string, review string, aspect string, category string, sentiment string"


def read_positional(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    sep: str = ",",
    min_fields: int | None = None,
    on_error: str = "drop",
    last_takes_rest: bool = False,
) -> DataFrame:
    """Read headerless lines whose fields are taken by position.

    Lines with fewer than ``min_fields`` fields (default: all declared fields) are dropped;
    extra fields are ignored; fields are trimmed of spaces, tabs, CR and LF.  A field that
    does not parse becomes null with ``on_error='drop'`` (the row is then dropped if the field
    was required), or fails the job with ``on_error='fail'``.  ``last_takes_rest`` keeps every
    remaining separator inside the last field (a title may contain the separator).
    """
    fields = StructType.fromDDL(schema).fields
    need = min_fields or len(fields)
    limit = len(fields) if last_takes_rest else -1
    lines = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    parts = lines.select(F.split("value", re.escape(sep), limit).alias("p"))
    parts = parts.filter(F.size("p") >= need)
    columns = []
    for i, field in enumerate(fields):
        raw = strip_blanks(F.get(F.col("p"), i))
        if on_error == "fail":
            value = raw.cast(field.dataType)
        elif on_error == "drop":
            value = raw.try_cast(field.dataType)
        else:
            raise ValueError("on_error must be 'drop' or 'fail'")
        columns.append(value.alias(field.name))
    out = parts.select(*columns)
    if on_error == "drop":
        required = [f.name for f in fields[:need]]
        out = out.dropna(subset=required)
    return out


def read_rating_files(spark: SparkSession, paths: Sequence[str], on_error: str = "drop") -> DataFrame:
    """Several rating files as one table, each row tagged with its file's number (1-based)."""
    frames = [
        read_positional(spark, p, RATING_FIELDS, min_fields=3, on_error=on_error).withColumn(
            "file_no", F.lit(i + 1)
        )
        for i, p in enumerate(paths)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_declared(
    spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = ";", quote: str = ""
) -> DataFrame:
    """Delimited file with a declared schema: missing or unparseable fields become null."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", quote)
        .option("mode", "PERMISSIVE")
        .option("header", False)
        .csv(path)
    )


def read_reviews(spark: SparkSession, path: str | Sequence[str], sep: str = ";", quote: str = "") -> DataFrame:
    """Review rows; header lines stay in as rows with id 'id' and are removed by the analyses."""
    return read_declared(spark, path, REVIEW_FIELDS, sep=sep, quote=quote)


def read_word_list(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """First tab-separated field of each line, unchanged (not trimmed, not lower-cased)."""
    lines = spark.read.text(path)
    return lines.select(F.split("value", "\t", 2)[0].alias("word"))


def read_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ";") -> DataFrame:
    """Delimited file with a header row; column types are inferred by a scan of the data."""
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
