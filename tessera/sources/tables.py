"""Typed access to the input tables, stored as ``<folder>/<name>.parquet``.

Each table is read with its Parquet schema and then projected onto the declared column types
below.  The projection is a no-op cast when the types already agree, so Catalyst still prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DETECTION = "struct<cls:int,conf:double,x1:double,y1:double,x2:double,y2:double>"

# Declared schema of every input table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, file_no int",
    "movies": "movie_id bigint, title string, genres string",
    "users": "user_id bigint, gender string, age int, occupation_id bigint, zip_code string",
    "occupations": "occupation_id bigint, occupation string",
    "hotel_reviews": "id string, review string, aspect string, category string, sentiment string",
    "stopwords": "word string",
    "aspect_reviews": "review_id bigint, review string, aspect string",
    "shop_customers": (
        "customer_trx_id string, subscriber_id string, subscribe_date date, first_order_date date, "
        "customer_postal_code string, customer_city string, customer_country string, "
        "customer_country_code string, age int, gender string"
    ),
    "shop_orders": (
        "order_id string, customer_trx_id string, order_status string, "
        "order_purchase_timestamp timestamp, order_approved_at timestamp, "
        "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
        "order_estimated_delivery_date timestamp"
    ),
    "order_lines": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double"
    ),
    "shop_products": (
        "product_id string, product_category_name string, product_weight_gr int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score string, review_comment_title_en string, "
        "review_comment_message_en string, review_creation_date string, "
        "review_answer_timestamp timestamp"
    ),
    "camera_frames": (
        "frame_id bigint, camera_id string, captured_at timestamp, received_at timestamp, "
        f"image binary, detections array<{DETECTION}>"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of table ``name``."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet files."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    The file stream source only accepts folders and globs; a one-character class on the last
    character turns a plain path into a glob without widening what it matches.
    """
    path = path.rstrip("/")
    if any(c in path for c in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files of table ``name`` (one file, a folder, or a glob) as a stream.

    Files added to a folder are picked up in later micro-batches; the declared schema is
    required because a stream cannot infer one.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).ratings`` reads ``folder/ratings.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
