"""Incremental jobs over a folder of input tables: each takes (spark, tables_dir).

Each run gets its own folder under the checkpoint root holding the stream checkpoint and the
stored table; the table as stored at the end of the run is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import work_dir
from tessera.sources.tables import Tables, read_table_stream, table_path
from tessera.streaming import jobs as streams


def rating_stream_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "rating_stream")
    ratings = read_table_stream(spark, table_path(tables_dir, "ratings"), "ratings")
    streams.run_to_end(streams.movie_stats_stream(ratings, f"{root}/table"), f"{root}/checkpoint")
    return streams.movie_stats(spark, f"{root}/table", Tables(spark, tables_dir).movies)


def review_word_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "word_stream")
    reviews = read_table_stream(spark, table_path(tables_dir, "hotel_reviews"), "hotel_reviews")
    streams.run_to_end(streams.word_count_stream(reviews, f"{root}/table"), f"{root}/checkpoint")
    return streams.word_counts(spark, f"{root}/table")


def orders_month_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "orders_stream")
    orders = read_table_stream(spark, table_path(tables_dir, "shop_orders"), "shop_orders")
    streams.run_to_end(streams.orders_month_stream(orders, f"{root}/table"), f"{root}/checkpoint")
    return streams.orders_by_month(spark, f"{root}/table")


def _stored_people(spark: SparkSession, tables_dir: str, latest: bool) -> DataFrame:
    root = work_dir(spark, "detections")
    frames = read_table_stream(spark, table_path(tables_dir, "camera_frames"), "camera_frames")
    streams.run_to_end(streams.store_people_stream(frames, f"{root}/table"), f"{root}/checkpoint")
    return streams.stored_people(spark, f"{root}/table", latest)


def store_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per frame as first stored, with the time of storage."""
    return _stored_people(spark, tables_dir, latest=False).select("frame_id", "camera_id", "count", "boxes", "stored_at")


def upsert_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per frame as last stored: a new result of a frame replaces the one before."""
    return _stored_people(spark, tables_dir, latest=True).select("frame_id", "camera_id", "count", "boxes")


def incremental_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add rating file 1, then file 2, to the stored sums per movie; adding file 2 again changes nothing."""
    path = work_dir(spark, "movie_sums")
    ratings = Tables(spark, tables_dir).ratings
    for file_no in (1, 2, 2):
        streams.merge_rating_file(ratings.filter(F.col("file_no") == file_no), path, f"file-{file_no}")
    return streams.movie_sums(spark, path)
