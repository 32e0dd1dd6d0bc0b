"""Review-text jobs over a folder of input tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.config import work_dir
from tessera.plans import reviews as plans
from tessera.sources.sinks import write_table
from tessera.sources.tables import Tables


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.review_tokens(t.hotel_reviews, t.stopwords)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.top_words(Tables(spark, tables_dir).hotel_reviews, k=5)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.word_counts(Tables(spark, tables_dir).hotel_reviews)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.category_counts(Tables(spark, tables_dir).hotel_reviews)


def aspect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.aspect_counts(Tables(spark, tables_dir).hotel_reviews)


def aspect_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.aspect_sentiment_counts(Tables(spark, tables_dir).hotel_reviews)


def category_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.category_sentiment_counts(Tables(spark, tables_dir).hotel_reviews)


def top_aspect_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.top_aspect_by_sentiment(Tables(spark, tables_dir).hotel_reviews)


def top_keywords_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.top_keywords_by_sentiment(t.hotel_reviews, t.stopwords, k=5)


def top_words_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.top_words_by_sentiment(Tables(spark, tables_dir).hotel_reviews, k=5)


def top_words_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.top_words_by_aspect(t.hotel_reviews, t.stopwords, k=5)


def review_length_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.review_length_by_sentiment(Tables(spark, tables_dir).hotel_reviews)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.approx_distinct_words(Tables(spark, tables_dir).hotel_reviews)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.approx_top_words(Tables(spark, tables_dir).hotel_reviews)


def ingest_hotel_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "hotel_reviews")
    write_table(plans.clean_reviews(Tables(spark, tables_dir).hotel_reviews), out)
    return spark.read.parquet(out)


def typical_phrases_by_aspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.typical_phrases(t.aspect_reviews, t.stopwords)
