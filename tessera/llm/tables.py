"""Reading the text tables, and storing intermediate tables where every executor can reach them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import work_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SEPARATORS = r"[\x20\x09-\x0D]+"


def short_batches(spark: SparkSession, rows: int = 3000) -> None:
    """Limit the rows Spark hands to Python at a time: texts are long, and so is a batch of many."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage.

    What was shuffled for it is deleted at once, not when the session next collects garbage.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Add a number that tells rows apart and stays the same in every job that reads the table.

    Rows read from files are numbered within their file, from a start drawn by its name, so it doesn't
    matter how files are split over tasks.  Other rows are numbered once, in a stored copy.  Rows of
    files may be filtered and projected before, but not multiplied.
    """
    start = F.xxhash64("_metadata.file_path").bitwiseAND(F.lit((1 << 62) - 1))
    try:
        return docs.withColumn(name, start + F.col("_metadata.row_index"))
    except AnalysisException:  # not read from files
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds`` (a null id falls into fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null or blank text."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, SEPARATORS))).cast("long")
