"""Text report lines for the rating and order analyses (formatted on executors)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bands import BAND4_LABELS
from tessera.functions.rounding import java_2f, python_2f, python_short
from tessera.plans.ratings import (
    AGE_PIVOT_COLUMNS,
    AGE_RATING_PIVOT_SQL,
    GENDER_RATING_PIVOT_SQL,
    GENRE_RATING_STATS_SQL,
)


def movie_rating_lines(stats: DataFrame) -> DataFrame:
    """``<movie_id> | <title> | <avg> | <n>``, the mean rounded the Python way; keeps movie_id
    for ordering."""
    line = F.concat_ws(
        " | ",
        F.col("movie_id").cast("string"),
        F.coalesce(F.col("title"), F.lit("")),
        python_2f("avg_rating"),
        F.col("n_ratings").cast("string"),
    )
    return stats.select(line.alias("line"), "movie_id")


def best_movie_lines(best: DataFrame, min_ratings: int) -> DataFrame:
    """Two lines, ``line_no, line``: a heading, and the one movie of ``best`` or that there is none."""
    nobody = F.lit(f"No movie has >= {min_ratings} ratings")
    winner = movie_rating_lines(best).agg(F.coalesce(F.max("line"), nobody).alias("winner"))
    both = F.array(F.lit(f"Best movie (>={min_ratings} ratings):"), F.col("winner"))
    return winner.select(F.posexplode(both).alias("at", "line")).select((F.col("at") + 1).alias("line_no"), "line")


def pipe_line(columns: list[str], mean: str = "avg_rating") -> Column:
    """``a | b | ...`` with the mean column printed in Python's short form (3.5, 3.17)."""
    return F.concat_ws(" | ", *[python_short(c) if c == mean else F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def rating_breakdown_lines(by_gender: DataFrame, by_age: DataFrame, by_occupation: DataFrame, by_year: DataFrame) -> DataFrame:
    """``report, title, gender, line`` of four reports; ordered by all four columns, each is in its order.

    The gender report is sorted by title and gender; the others, whose ``title`` and ``gender``
    are empty here, by the whole line.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    lines = by_gender.select(
        F.lit("gender").alias("report"), text("title").alias("title"), text("gender").alias("gender"),
        pipe_line(["title", "gender", "avg_rating"]).alias("line"),
    )
    parts = [
        ("age_group", by_age, ["movie_id", "title", "age_group", "avg_rating"]),
        ("occupation", by_occupation, ["occupation", "avg_rating", "n_ratings"]),
        ("year", by_year, ["year", "avg_rating", "n_ratings"]),
    ]
    for name, stats, columns in parts:
        lines = lines.union(stats.select(F.lit(name), F.lit(""), F.lit(""), pipe_line(columns)))
    return lines


def shop_report_lines(
    entities: DataFrame, countries: DataFrame, months: DataFrame, mean: DataFrame, scores: DataFrame, revenue: DataFrame
) -> DataFrame:
    """``place, section, line_no, line`` of the shop summary; ``place`` is the section's place in the file.

    Every section is small: a row per country, month, score or product category.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("None"))
    entry = lambda label, value: F.concat(label, F.lit(": "), value)
    labels = [("Tong so don hang", "total_orders"), ("Tong so khach hang", "total_customers"), ("Tong so nguoi ban", "total_sellers")]
    totals = F.array(*[F.struct(F.lit(-i).cast("double").alias("size"), entry(F.lit(label), name(c)).alias("line")) for i, (label, c) in enumerate(labels)])
    first = F.lit(float("inf"))
    # size: sections run from the largest to the smallest; name: decides between equal sizes
    sections = [
        ("totals", entities.select(F.explode(totals).alias("t")).select("t.size", F.lit(""), "t.line")),
        ("countries", countries.select(F.col("total_orders").cast("double"), name("country"), entry(name("country"), name("total_orders")))),
        ("months", orders_by_month_lines(months).select((F.col("month") - F.col("year") * 100).cast("double"), F.lit(""), "line")),
        ("scores", mean.select(first, F.lit(""), entry(F.lit("Diem trung binh"), python_2f("avg_score")))),
        ("scores", scores.select(-F.col("review_score").cast("double"), F.lit(""), entry(name("review_score"), name("n_reviews")))),
        ("revenue", revenue.select("total_revenue", name("category"), entry(name("category"), F.coalesce(F.col("total_revenue").cast("decimal(38,2)").cast("string"), F.lit("None"))))),
    ]
    order = list(dict.fromkeys(section for section, _ in sections))
    lines = None
    for section, rows in sections:
        rows = rows.toDF("size", "name", "line").select(F.lit(order.index(section)).alias("place"), F.lit(section).alias("section"), "*")
        lines = rows if lines is None else lines.union(rows)
    within = Window.partitionBy("place", "section").orderBy(F.desc_nulls_last("size"), "name")
    return lines.select("place", "section", F.row_number().over(within).alias("line_no"), "line")


def genre_rating_lines(stats: DataFrame) -> DataFrame:
    """``<genre>\\tAvg: <avg>, Count: <n>``, the mean rounded the Java way."""
    value = F.concat(F.lit("Avg: "), java_2f("avg_rating"), F.lit(", Count: "), F.col("n_ratings").cast("string"))
    return stats.select(F.concat(F.col("genre"), F.lit("\t"), value).alias("line"), "genre")


def gender_pivot_lines(pivot: DataFrame) -> DataFrame:
    """``<title>\\tMale: <m>, Female: <f>``, Java rounding; a missing side prints 0.00."""
    value = F.concat(F.lit("Male: "), java_2f("male_avg"), F.lit(", Female: "), java_2f("female_avg"))
    return pivot.select(F.concat(F.coalesce("title", F.lit("")), F.lit("\t"), value).alias("line"), "title")


def age_pivot_lines(pivot: DataFrame) -> DataFrame:
    """``<title>\\t0-18: <v> 18-35: <v> 35-50: <v> 50+: <v> `` with NA for an empty band."""
    parts = []
    for label, column in zip(BAND4_LABELS, AGE_PIVOT_COLUMNS):
        parts += [F.lit(f"{label}: "), F.coalesce(java_2f(column), F.lit("NA")), F.lit(" ")]
    return pivot.select(F.concat(F.coalesce("title", F.lit("")), F.lit("\t"), *parts).alias("line"), "title")


def orders_by_month_lines(counts: DataFrame) -> DataFrame:
    """Year, month and count left-justified in 10, 10 and 15 characters (35 per line).

    ``%-Ns`` pads without truncating, unlike ``rpad``.  Rows with a null year are left out.
    """
    line = F.format_string(
        "%-10s%-10s%-15s",
        F.col("year").cast("string"),
        F.col("month").cast("string"),
        F.col("total_orders").cast("string"),
    )
    return counts.filter(F.col("year").isNotNull()).select(line.alias("line"), "year", "month")


# Reference SQL (DuckDB).  DuckDB's printf rounds the exact binary value half to even, which is
# the Python rule of the movie report.
MOVIE_RATING_REPORT_SQL = """
SELECT printf('%d | %s | %.2f | %d', r.movie_id,
              CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE coalesce(m.title, '') END,
              avg(r.rating), count(*)) AS line
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.movie_id, m.title
"""

ORDERS_BY_MONTH_REPORT_SQL = """
SELECT printf('%-10s%-10s%-15s', CAST(year(make_timestamp(epoch_us(order_purchase_timestamp))) AS VARCHAR),
              CAST(month(make_timestamp(epoch_us(order_purchase_timestamp))) AS VARCHAR),
              CAST(count(order_id) AS VARCHAR)) AS line
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY year(make_timestamp(epoch_us(order_purchase_timestamp))),
         month(make_timestamp(epoch_us(order_purchase_timestamp)))
"""

# The Java rule in DuckDB: the shortest text of the double, read as an exact decimal, rounded
# half up to two places.
_JAVA_2F = "CAST(round(CAST(CAST({} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(38,2))::VARCHAR"

GENRE_RATING_REPORT_SQL = f"""
SELECT genre || chr(9) || 'Avg: ' || {_JAVA_2F.format('avg_rating')} || ', Count: ' || CAST(n_ratings AS VARCHAR)
       AS line
FROM ({GENRE_RATING_STATS_SQL})
"""

GENDER_PIVOT_REPORT_SQL = f"""
SELECT coalesce(title, '') || chr(9) || 'Male: ' || {_JAVA_2F.format('male_avg')}
       || ', Female: ' || {_JAVA_2F.format('female_avg')} AS line
FROM ({GENDER_RATING_PIVOT_SQL})
"""

AGE_PIVOT_REPORT_SQL = "SELECT coalesce(title, '') || chr(9) || " + " || ".join(
    f"'{label}: ' || coalesce({_JAVA_2F.format(column)}, 'NA') || ' '"
    for label, column in zip(BAND4_LABELS, AGE_PIVOT_COLUMNS)
) + f" AS line FROM ({AGE_RATING_PIVOT_SQL})"
