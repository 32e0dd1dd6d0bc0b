"""Movie-rating analyses: means and counts by movie, genre, gender, age band, occupation, year.

Shape shared by every function here: drop null ratings, join the user attributes the analysis
needs (shuffle on user_id; AQE splits a skewed user), aggregate partial sums and counts per
movie (map-side, so a movie holding a tenth of the ratings never sits in one task), and only
then join the movie dimension, which meets at most one row per movie.  Means are finished as
sum / count, which is exact for half-star ratings in any order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bands import BAND4_LABELS, band4, band6
from tessera.functions.text import split_pieces, strip_blanks
from tessera.functions.time import local_date_of_epoch_seconds
from tessera.operators.similarity import cosine_top_k
from tessera.operators.topk import top_k, top_k_per_group

UNKNOWN_TITLE = "Unknown"


def valid_ratings(ratings: DataFrame, file_no: int | None = None) -> DataFrame:
    """Ratings with a rating value, optionally from one rating file only."""
    rows = ratings.filter(F.col("rating").isNotNull())
    if file_no is not None:
        rows = rows.filter(F.col("file_no") == file_no)
    return rows


def _sum_count(value: str = "rating") -> list[Column]:
    return [F.sum(value).alias("_s"), F.count(value).alias("_n")]


def _mean(s: str = "_s", n: str = "_n") -> Column:
    return F.try_divide(F.sum(s), F.sum(n))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): the genres text split on '|', pieces unchanged, empty pieces dropped."""
    return movies.select("movie_id", F.explode(split_pieces("genres")).alias("genre"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per movie id over all given ratings; unknown ids are titled 'Unknown'."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )
    titles = movies.select("movie_id", "title", F.lit(True).alias("_known"))
    return per_movie.join(titles, "movie_id", "left").select(
        "movie_id",
        F.when(F.col("_known"), F.col("title")).otherwise(F.lit(UNKNOWN_TITLE)).alias("title"),
        "avg_rating",
        "n_ratings",
    )


def best_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The highest mean among movies with at least ``min_ratings`` ratings; ties to the lowest id.
    No row when no movie qualifies."""
    stats = movie_rating_stats(ratings, movies).filter(F.col("n_ratings") >= min_ratings)
    return top_k(stats, [F.desc("avg_rating"), F.asc("movie_id")], 1)


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre; a rating counts once for every genre of its movie, so the
    mean is weighted by ratings, not by movies.  Ratings of unknown movies drop."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(*_sum_count())
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(_mean().alias("avg_rating"), F.sum("_n").alias("n_ratings"))
    )


def _rated_by_known_users(ratings: DataFrame, users: DataFrame, attrs: list[str], file_no=None):
    return valid_ratings(ratings, file_no).select("user_id", "movie_id", "rating").join(
        users.select("user_id", *attrs), "user_id"
    )


def _fixed_pivot(values: list[tuple[str, Column]]) -> list[Column]:
    """Partial sum and count for each pivot value: one pass, one shuffle (``pivot`` takes two)."""
    cols = []
    for name, cond in values:
        cols.append(F.sum(F.when(cond, F.col("rating"))).alias(f"_s_{name}"))
        cols.append(F.count(F.when(cond, F.col("rating"))).alias(f"_n_{name}"))
    return cols


def gender_rating_pivot(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title, mean rating of 'M' users and of 'F' users; a side without ratings is 0.0.
    Other gender codes create the row but enter neither mean; ids sharing a title merge."""
    rows = _rated_by_known_users(ratings, users, ["gender"])
    sides = [("m", F.col("gender") == "M"), ("f", F.col("gender") == "F")]
    per_movie = rows.groupBy("movie_id").agg(*_fixed_pivot(sides))
    return (
        per_movie.join(movies.select("movie_id", "title"), "movie_id")
        .groupBy("title")
        .agg(
            F.coalesce(_mean("_s_m", "_n_m"), F.lit(0.0)).alias("male_avg"),
            F.coalesce(_mean("_s_f", "_n_f"), F.lit(0.0)).alias("female_avg"),
        )
    )


AGE_PIVOT_COLUMNS = ["avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus"]


def age_rating_pivot(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title, mean rating in the four age bands; an empty band is null.  Users with a null
    age still create the row but enter no band."""
    rows = _rated_by_known_users(ratings, users, ["age"]).withColumn("_band", band4("age"))
    bands = [(str(i), F.col("_band") == label) for i, label in enumerate(BAND4_LABELS)]
    per_movie = rows.groupBy("movie_id").agg(*_fixed_pivot(bands))
    return (
        per_movie.join(movies.select("movie_id", "title"), "movie_id")
        .groupBy("title")
        .agg(*[_mean(f"_s_{i}", f"_n_{i}").alias(c) for i, c in enumerate(AGE_PIVOT_COLUMNS)])
    )


def gender_rating_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, file_no: int | None = 1
) -> DataFrame:
    """Mean per (movie id, gender value) over one rating file; null gender is its own group."""
    rows = _rated_by_known_users(ratings, users, ["gender"], file_no)
    per_pair = rows.groupBy("movie_id", "gender").agg(F.avg("rating").alias("avg_rating"))
    return per_pair.join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "gender", "avg_rating"
    )


def age_rating_stats(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, file_no: int | None = 1
) -> DataFrame:
    """Mean per (movie id, six-way age group) over one rating file; null ages drop."""
    rows = _rated_by_known_users(
        ratings, users.filter(F.col("age").isNotNull()), ["age"], file_no
    ).withColumn("age_group", band6("age"))
    per_pair = rows.groupBy("movie_id", "age_group").agg(F.avg("rating").alias("avg_rating"))
    return per_pair.join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "age_group", "avg_rating"
    )


def occupation_rating_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, file_no: int | None = 1
) -> DataFrame:
    """Mean and count per occupation id, named afterwards; two ids sharing a name stay apart.
    Unknown users and users without a known occupation drop; movies need not be known."""
    rows = _rated_by_known_users(
        ratings, users.filter(F.col("occupation_id").isNotNull()), ["occupation_id"], file_no
    )
    per_id = rows.groupBy("occupation_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )
    names = occupations.select("occupation_id", "occupation")
    return per_id.join(names, "occupation_id").select(
        "occupation_id", "occupation", "avg_rating", "n_ratings"
    )


def rating_year(ts: str = "ts", tz: str = "UTC") -> Column:
    """Calendar year of an epoch-seconds rating time in ``tz``, whatever the session time zone."""
    return F.year(local_date_of_epoch_seconds(ts, tz))


def yearly_rating_stats(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Mean and count per calendar year (in ``tz``) of the rating time; rows without a time drop."""
    return (
        valid_ratings(ratings)
        .filter(F.col("ts").isNotNull())
        .groupBy(rating_year(tz=tz).alias("year"))
        .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_ratings: int = 5
) -> DataFrame:
    """For each genre, the ``k`` best-rated known movies with at least ``min_ratings`` ratings,
    ranked by mean (ties by lowest id)."""
    stats = (
        valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
        .filter(F.col("n_ratings") >= min_ratings)
    )
    known = stats.join(movies.select("movie_id", "title", "genres"), "movie_id")
    per_genre = known.select(
        "movie_id", "title", "avg_rating", "n_ratings", F.explode(split_pieces("genres")).alias("genre")
    )
    return top_k_per_group(
        per_genre, ["genre"], [F.desc("avg_rating"), F.asc("movie_id")], k
    ).select("genre", F.col("rank").cast("int"), "movie_id", "title", "avg_rating", "n_ratings")


def _genre_stats_by(per_movie: DataFrame, movies: DataFrame, keys: list[str]) -> DataFrame:
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre", *keys)
        .agg(_mean().alias("avg_rating"), F.sum("_n").alias("n_ratings"))
    )


def genre_year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (genre, UTC year of rating); rows without a time drop."""
    per_movie = (
        valid_ratings(ratings)
        .filter(F.col("ts").isNotNull())
        .groupBy("movie_id", rating_year().alias("year"))
        .agg(*_sum_count())
    )
    return _genre_stats_by(per_movie, movies, ["year"]).select(
        "genre", "year", "avg_rating", "n_ratings"
    )


def gender_genre_rating_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (genre, gender value); unknown users and movies drop."""
    per_movie = (
        _rated_by_known_users(ratings, users, ["gender"])
        .groupBy("movie_id", "gender")
        .agg(*_sum_count())
    )
    return _genre_stats_by(per_movie, movies, ["gender"]).select(
        "genre", "gender", "avg_rating", "n_ratings"
    )


def occupation_genre_rating_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Mean and count per (occupation id, genre), named by occupation."""
    per_movie = (
        _rated_by_known_users(
            ratings, users.filter(F.col("occupation_id").isNotNull()), ["occupation_id"]
        )
        .groupBy("movie_id", "occupation_id")
        .agg(*_sum_count())
    )
    names = occupations.select("occupation_id", "occupation")
    return (
        _genre_stats_by(per_movie.join(names, "occupation_id"), movies, ["occupation_id", "occupation"])
        .select("occupation_id", "occupation", "genre", "avg_rating", "n_ratings")
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, mean, distinct movies, first and last rating time.

    Aggregated per (user, movie) first and then per user, so the distinct movie count is a
    plain count of the first level's rows: two hash aggregations with map-side combining
    instead of a distinct aggregate that expands every row.
    """
    per_pair = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.count("rating").alias("_n"),
        F.sum("rating").alias("_s"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Row count of each rating value per movie, unknown movies and odd values included."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def approx_movie_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact count, and median and 90th percentile from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1 / accuracy),
    merged map-side, and always returns an actual value of the group.
    """
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.percentile_approx("rating", 0.9, accuracy).alias("p90_rating"),
    )


def user_age_bands(users: DataFrame) -> DataFrame:
    """Each user's four-way and six-way age band."""
    return users.select("user_id", "age", band4("age").alias("band4"), band6("age").alias("band6"))


def clean_movies(movies: DataFrame) -> DataFrame:
    """The movie dimension: trimmed titles and genres as a list (empty for null or empty text)."""
    return movies.select(
        "movie_id", strip_blanks("title").alias("title"), split_pieces("genres").alias("genres")
    )


def split_ratings(ratings: DataFrame, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined): a row is unusable when its rating is null.

    With ``on_error='fail'`` the usable table raises on the first unusable row instead.
    """
    cols = ["user_id", "movie_id", "rating", "ts", "file_no"]
    usable = ratings.filter(F.col("rating").isNotNull()).select(*cols)
    quarantined = ratings.filter(F.col("rating").isNull()).select(*cols)
    if on_error == "fail":
        usable = ratings.select(
            *[c for c in cols if c != "rating"],
            F.when(
                F.col("rating").isNull(), F.raise_error(F.lit("rating row without a rating"))
            ).otherwise(F.col("rating")).alias("rating"),
        ).select(*cols)
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return usable, quarantined


def similar_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_common: int = 5, **blocks
) -> DataFrame:
    """For each known movie, the ``k`` most similar known movies by cosine similarity of their
    user rating vectors (a user's entry is their mean rating of the movie), among movies
    sharing at least ``min_common`` users; ranked 1..k, ties by ascending other id."""
    rated = valid_ratings(ratings).join(movies.select("movie_id"), "movie_id", "left_semi")
    # A movie with fewer ratings than that shares too few users with any other.
    enough = rated.groupBy("movie_id").count().filter(F.col("count") >= min_common).select("movie_id")
    rated = rated.join(enough, "movie_id", "left_semi")
    vectors = rated.groupBy("movie_id", "user_id").agg(F.avg("rating").alias("x"))
    return cosine_top_k(vectors, "movie_id", "user_id", "x", k=k, min_common=min_common, **blocks)


def rating_drift_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per known movie and UTC year of rating: mean, count, and the change of the mean from the
    movie's previous year with ratings (null for its first year).

    The window runs over per-(movie, year) aggregates, so a movie contributes one row per year
    to it however many ratings it has.
    """
    per_year = (
        valid_ratings(ratings)
        .filter(F.col("ts").isNotNull())
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .groupBy("movie_id", rating_year().alias("year"))
        .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
    )
    previous = F.lag("avg_rating").over(Window.partitionBy("movie_id").orderBy("year"))
    return per_year.withColumn("change", F.col("avg_rating") - previous)


def genre_age_band_stats(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (genre, six-way age band) over both rating files, to compare tastes
    across ages.  Unknown users and movies drop, and so do users without an age."""
    per_movie = (
        _rated_by_known_users(ratings, users.filter(F.col("age").isNotNull()), ["age"])
        .groupBy("movie_id", band6("age").alias("age_group"))
        .agg(*_sum_count())
    )
    return _genre_stats_by(per_movie, movies, ["age_group"]).select(
        "genre", "age_group", "avg_rating", "n_ratings"
    )


# Reference SQL (DuckDB dialect) stating what each analysis returns, over tables registered as
# views under their own names.  Tests compare the DataFrame results with these.

_GENRES_SQL = "(SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)"
_UTC_YEAR_SQL = "CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER)"

MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id,
       CASE WHEN m.movie_id IS NULL THEN 'Unknown' ELSE m.title END AS title,
       avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.movie_id, m.title
"""

BEST_MOVIE_SQL = f"""
SELECT * FROM ({MOVIE_RATING_STATS_SQL}) s
WHERE n_ratings >= 5
ORDER BY avg_rating DESC, movie_id
LIMIT 1
"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN {_GENRES_SQL} g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL AND g.genre <> ''
GROUP BY g.genre
"""

GENDER_RATING_PIVOT_SQL = """
SELECT m.title,
       coalesce(avg(CASE WHEN u.gender = 'M' THEN r.rating END), 0.0) AS male_avg,
       coalesce(avg(CASE WHEN u.gender = 'F' THEN r.rating END), 0.0) AS female_avg
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY m.title
"""

AGE_RATING_PIVOT_SQL = """
SELECT m.title,
       avg(CASE WHEN u.age <= 18 THEN r.rating END) AS avg_0_18,
       avg(CASE WHEN u.age > 18 AND u.age <= 35 THEN r.rating END) AS avg_18_35,
       avg(CASE WHEN u.age > 35 AND u.age <= 50 THEN r.rating END) AS avg_35_50,
       avg(CASE WHEN u.age > 50 THEN r.rating END) AS avg_50_plus
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY m.title
"""

GENDER_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, u.gender, avg(r.rating) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL AND r.file_no = 1
GROUP BY r.movie_id, m.title, u.gender
"""

AGE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title,
       CASE WHEN u.age < 18 THEN 'Under 18' WHEN u.age <= 25 THEN '18-25'
            WHEN u.age <= 35 THEN '26-35' WHEN u.age <= 45 THEN '36-45'
            WHEN u.age <= 55 THEN '46-55' ELSE '56+' END AS age_group,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN users u ON r.user_id = u.user_id JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL AND r.file_no = 1 AND u.age IS NOT NULL
GROUP BY ALL
"""

OCCUPATION_RATING_STATS_SQL = """
SELECT o.occupation_id, o.occupation, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
     JOIN occupations o ON u.occupation_id = o.occupation_id
WHERE r.rating IS NOT NULL AND r.file_no = 1
GROUP BY o.occupation_id, o.occupation
"""

YEARLY_RATING_STATS_SQL = f"""
SELECT {_UTC_YEAR_SQL} AS year, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY 1
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH stats AS (
  SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL
  GROUP BY r.movie_id, m.title
  HAVING count(*) >= 5
), ranked AS (
  SELECT g.genre, s.*,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS rn
  FROM stats s JOIN {_GENRES_SQL} g ON s.movie_id = g.movie_id
  WHERE g.genre <> ''
)
SELECT genre, CAST(rn AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings
FROM ranked WHERE rn <= 5
"""

GENRE_YEAR_RATING_STATS_SQL = f"""
SELECT g.genre, {_UTC_YEAR_SQL} AS year, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN {_GENRES_SQL} g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2
"""

GENDER_GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, u.gender, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN {_GENRES_SQL} g ON r.movie_id = g.movie_id
     JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2
"""

OCCUPATION_GENRE_RATING_STATS_SQL = f"""
SELECT o.occupation_id, o.occupation, g.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN {_GENRES_SQL} g ON r.movie_id = g.movie_id
     JOIN users u ON r.user_id = u.user_id
     JOIN occupations o ON u.occupation_id = o.occupation_id
WHERE r.rating IS NOT NULL AND g.genre <> ''
GROUP BY 1, 2, 3
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL
GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id, rating
"""

USER_AGE_BANDS_SQL = """
SELECT user_id, age,
       CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
            WHEN age <= 50 THEN '35-50' WHEN age IS NOT NULL THEN '50+' END AS band4,
       CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
            WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55'
            WHEN age IS NOT NULL THEN '56+' END AS band6
FROM users
"""

CLEAN_MOVIES_SQL = """
SELECT movie_id, trim(title, E' \\t\\r\\n') AS title,
       coalesce(list_filter(string_split(genres, '|'), lambda x: x <> ''), []::VARCHAR[]) AS genres
FROM movies
"""

USABLE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, file_no FROM ratings WHERE rating IS NOT NULL
"""

MOVIE_SUMS_SQL = """
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS sum_rating,
       sum(rating) / count(*) AS avg_rating
FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id
"""

SIMILAR_MOVIES_SQL = """
WITH v AS (
  SELECT r.movie_id, r.user_id, avg(r.rating) AS x
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL GROUP BY 1, 2
), n AS (SELECT movie_id, sqrt(sum(x * x)) AS norm FROM v GROUP BY 1),
p AS (
  SELECT a.movie_id AS m1, b.movie_id AS m2, sum(a.x * b.x) AS dot, count(*) AS n_common
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 5
), s AS (
  SELECT m1, m2, dot / (n1.norm * n2.norm) AS similarity, n_common
  FROM p JOIN n n1 ON p.m1 = n1.movie_id JOIN n n2 ON p.m2 = n2.movie_id
)
SELECT m1 AS movie_id, CAST(rn AS INTEGER) AS rank, m2 AS other_movie_id, similarity, n_common
FROM (SELECT *, row_number() OVER (PARTITION BY m1 ORDER BY similarity DESC, m2) AS rn FROM s)
WHERE rn <= 5
"""

RATING_DRIFT_BY_YEAR_SQL = f"""
WITH y AS (
  SELECT r.movie_id, {_UTC_YEAR_SQL} AS year, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, avg_rating - lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY year) AS change FROM y
"""

GENRE_AGE_BAND_STATS_SQL = f"""
SELECT g.genre,
       CASE WHEN u.age < 18 THEN 'Under 18' WHEN u.age <= 25 THEN '18-25'
            WHEN u.age <= 35 THEN '26-35' WHEN u.age <= 45 THEN '36-45'
            WHEN u.age <= 55 THEN '46-55' ELSE '56+' END AS age_group,
       avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN {_GENRES_SQL} g ON r.movie_id = g.movie_id
     JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND g.genre <> '' AND u.age IS NOT NULL
GROUP BY 1, 2
"""
