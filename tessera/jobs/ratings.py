"""Rating jobs over a folder of input tables: each takes (spark, tables_dir), returns a DataFrame.

Jobs that own a stored product (a validated table, a report file) write it under the session's
checkpoint root and return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import ensure_checkpoint_dir, work_dir
from tessera.operators.rank import global_row_number
from tessera.plans import ratings as plans
from tessera.plans import related, reports
from tessera.sources.sinks import read_lines, write_sorted_text, write_table
from tessera.sources.tables import Tables


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "movie_rating_stats")
    write_table(plans.movie_rating_stats(t.ratings, t.movies), out)
    return spark.read.parquet(out)


def best_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.best_movie(t.ratings, t.movies, min_ratings=5)


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.genre_rating_stats(t.ratings, t.movies)


def gender_rating_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.gender_rating_pivot(t.ratings, t.users, t.movies)


def gender_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.gender_rating_stats(t.ratings, t.users, t.movies, file_no=1)


def age_rating_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.age_rating_pivot(t.ratings, t.users, t.movies)


def age_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.age_rating_stats(t.ratings, t.users, t.movies, file_no=1)


def occupation_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.occupation_rating_stats(t.ratings, t.users, t.occupations, file_no=1)


def yearly_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.yearly_rating_stats(Tables(spark, tables_dir).ratings)


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.top_movies_per_genre(t.ratings, t.movies, k=5, min_ratings=5)


def genre_year_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.genre_year_rating_stats(t.ratings, t.movies)


def gender_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.gender_genre_rating_stats(t.ratings, t.users, t.movies)


def occupation_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.occupation_genre_rating_stats(t.ratings, t.users, t.occupations, t.movies)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.similar_movies(t.ratings, t.movies, k=5, min_common=5)


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.user_rating_stats(Tables(spark, tables_dir).ratings)


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.movie_rating_histogram(Tables(spark, tables_dir).ratings)


def approx_movie_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.approx_movie_rating_quantiles(Tables(spark, tables_dir).ratings)


def user_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.user_age_bands(Tables(spark, tables_dir).users)


def ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "movies")
    write_table(plans.clean_movies(Tables(spark, tables_dir).movies), out)
    return spark.read.parquet(out)


def ingest_ratings(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Validated ratings table; rows without a rating go to a quarantine table beside it.

    The table is partitioned by rating file, so analyses of one file read only its folder.
    """
    usable, quarantined = plans.split_ratings(Tables(spark, tables_dir).ratings, on_error)
    out = work_dir(spark, "ratings")
    write_table(quarantined, f"{out}/quarantine")
    write_table(usable, f"{out}/ratings", partition_by=["file_no"])
    return spark.read.parquet(f"{out}/ratings").select("user_id", "movie_id", "rating", "ts", "file_no")


def _report(spark: SparkSession, name: str, lines: DataFrame, order) -> DataFrame:
    out = work_dir(spark, name)
    write_sorted_text(lines, out, order)
    return read_lines(spark, out)


def movie_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = reports.movie_rating_lines(plans.movie_rating_stats(t.ratings, t.movies))
    return _report(spark, "movie_rating_report", lines, [F.col("movie_id")])


def genre_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = reports.genre_rating_lines(plans.genre_rating_stats(t.ratings, t.movies))
    return _report(spark, "genre_rating_report", lines, [F.col("genre")])


def gender_pivot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = reports.gender_pivot_lines(plans.gender_rating_pivot(t.ratings, t.users, t.movies))
    return _report(spark, "gender_pivot_report", lines, [F.col("title")])


def age_pivot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = reports.age_pivot_lines(plans.age_rating_pivot(t.ratings, t.users, t.movies))
    return _report(spark, "age_pivot_report", lines, [F.col("title")])


def best_movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-rated movie with at least 50 ratings, as a text file of two lines."""
    t = Tables(spark, tables_dir)
    lines = reports.best_movie_lines(plans.best_movie(t.ratings, t.movies, min_ratings=50), 50)
    out = work_dir(spark, "best_movie_report")
    write_table(lines, f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    write_sorted_text(stored.select("line", "line_no"), f"{out}/text", ["line_no"])
    return stored


def rating_breakdown_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ratings by movie and gender, movie and age group, occupation, and year: one text file each."""
    t = Tables(spark, tables_dir)
    lines = reports.rating_breakdown_lines(
        plans.gender_rating_stats(t.ratings, t.users, t.movies),
        plans.age_rating_stats(t.ratings, t.users, t.movies),
        plans.occupation_rating_stats(t.ratings, t.users, t.occupations),
        plans.yearly_rating_stats(t.ratings),
    )
    placed = global_row_number(lines, [F.col(c) for c in ("report", "title", "gender", "line")], "place")
    before = placed.groupBy("report").agg((F.min("place") - 1).alias("before"))
    numbered = placed.join(before, "report").select("report", (F.col("place") - F.col("before")).cast("long").alias("line_no"), "line")
    out = work_dir(spark, "rating_breakdown_reports")
    write_table(numbered, f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    for report in ("gender", "age_group", "occupation", "year"):
        write_sorted_text(stored.filter(F.col("report") == report).select("line", "line_no"), f"{out}/{report}", ["line_no"])
    return stored


def rating_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.rating_drift_by_year(t.ratings, t.movies)


def genre_age_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plans.genre_age_band_stats(t.ratings, t.users, t.movies)


def movies_liked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return related.movies_liked_together(Tables(spark, tables_dir).ratings)
