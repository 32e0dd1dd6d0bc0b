import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import Row

from tessera.jobs import ratings as jobs
from tessera.operators.similarity import cosine_top_k, entries_of_two_groups
from tessera.plans import ratings as plans
from tessera.plans import reports

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.movie_rating_stats, plans.MOVIE_RATING_STATS_SQL),
    (jobs.best_movie, plans.BEST_MOVIE_SQL),
    (jobs.genre_rating_stats, plans.GENRE_RATING_STATS_SQL),
    (jobs.gender_rating_pivot, plans.GENDER_RATING_PIVOT_SQL),
    (jobs.gender_rating_stats, plans.GENDER_RATING_STATS_SQL),
    (jobs.age_rating_pivot, plans.AGE_RATING_PIVOT_SQL),
    (jobs.age_rating_stats, plans.AGE_RATING_STATS_SQL),
    (jobs.occupation_rating_stats, plans.OCCUPATION_RATING_STATS_SQL),
    (jobs.yearly_rating_stats, plans.YEARLY_RATING_STATS_SQL),
    (jobs.top_movies_per_genre, plans.TOP_MOVIES_PER_GENRE_SQL),
    (jobs.genre_year_rating_stats, plans.GENRE_YEAR_RATING_STATS_SQL),
    (jobs.gender_genre_rating_stats, plans.GENDER_GENRE_RATING_STATS_SQL),
    (jobs.occupation_genre_rating_stats, plans.OCCUPATION_GENRE_RATING_STATS_SQL),
    (jobs.user_rating_stats, plans.USER_RATING_STATS_SQL),
    (jobs.movie_rating_histogram, plans.MOVIE_RATING_HISTOGRAM_SQL),
    (jobs.user_age_bands, plans.USER_AGE_BANDS_SQL),
    (jobs.ingest_movies, plans.CLEAN_MOVIES_SQL),
    (jobs.ingest_ratings, plans.USABLE_RATINGS_SQL),
    (jobs.movie_rating_report, reports.MOVIE_RATING_REPORT_SQL),
    (jobs.similar_movies, plans.SIMILAR_MOVIES_SQL),
    (jobs.rating_drift_by_year, plans.RATING_DRIFT_BY_YEAR_SQL),
    (jobs.genre_age_band_stats, plans.GENRE_AGE_BAND_STATS_SQL),
    (jobs.genre_rating_report, reports.GENRE_RATING_REPORT_SQL),
    (jobs.gender_pivot_report, reports.GENDER_PIVOT_REPORT_SQL),
    (jobs.age_pivot_report, reports.AGE_PIVOT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))


def _ratings(spark, rows):
    return spark.createDataFrame(
        [Row(user_id=u, movie_id=m, rating=r, ts=t, file_no=f) for u, m, r, t, f in rows],
        "user_id bigint, movie_id bigint, rating double, ts bigint, file_no int",
    )


def _movies(spark, rows):
    return spark.createDataFrame(rows, "movie_id bigint, title string, genres string")


def _users(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, gender string, age int, occupation_id bigint, zip_code string"
    )


def test_genre_mean_is_weighted_by_ratings(spark):
    ratings = _ratings(spark, [(1, 1, 5.0, 0, 1), (2, 1, 5.0, 0, 1), (3, 1, 5.0, 0, 2), (4, 2, 1.0, 0, 2)])
    movies = _movies(spark, [(1, "A (2000)", "Drama"), (2, "B (2001)", "Drama||"), (3, "C", None)])
    got = plans.genre_rating_stats(ratings, movies).collect()
    assert [(r.genre, r.avg_rating, r.n_ratings) for r in got] == [("Drama", 4.0, 4)]


def test_pivots_fill_missing_sides(spark):
    ratings = _ratings(spark, [(1, 1, 4.0, 0, 1), (2, 2, 3.0, 0, 1), (3, 3, 2.0, 0, 1)])
    movies = _movies(spark, [(1, "Same", "Drama"), (2, "Same", "Drama"), (3, "Other", "War")])
    users = _users(spark, [(1, "F", 30, 1, ""), (2, "M", 18, 1, ""), (3, "X", None, 1, "")])
    gender = {r.title: (r.male_avg, r.female_avg) for r in plans.gender_rating_pivot(ratings, users, movies).collect()}
    assert gender == {"Same": (3.0, 4.0), "Other": (0.0, 0.0)}
    age = {r.title: tuple(r)[1:] for r in plans.age_rating_pivot(ratings, users, movies).collect()}
    assert age == {"Same": (3.0, 4.0, None, None), "Other": (None, None, None, None)}


def test_age_band_edges(spark):
    users = _users(spark, [(i, "F", a, 1, "") for i, a in enumerate([17, 18, 19, 25, 26, 35, 36, 45, 50, 51, 55, 56, None])])
    got = [(r.age, r.band4, r.band6) for r in plans.user_age_bands(users).orderBy("user_id").collect()]
    assert got == [
        (17, "0-18", "Under 18"), (18, "0-18", "18-25"), (19, "18-35", "18-25"), (25, "18-35", "18-25"),
        (26, "18-35", "26-35"), (35, "18-35", "26-35"), (36, "35-50", "36-45"), (45, "35-50", "36-45"),
        (50, "35-50", "46-55"), (51, "50+", "46-55"), (55, "50+", "46-55"), (56, "50+", "56+"),
        (None, None, None),
    ]


def test_best_movie_ties_threshold_and_no_winner(spark):
    movies = _movies(spark, [(1, "A", "x"), (2, "B", "x"), (3, "C", "x")])
    rows = [(u, 2, 4.0, 0, 1) for u in range(5)] + [(u, 1, 4.0, 0, 1) for u in range(5)]
    rows += [(u, 3, 5.0, 0, 1) for u in range(4)]
    best = plans.best_movie(_ratings(spark, rows), movies).collect()
    assert [(b.movie_id, b.n_ratings) for b in best] == [(1, 5)]
    assert plans.best_movie(_ratings(spark, rows[-4:]), movies).count() == 0


def test_unknown_movie_titles_and_repeated_rows(spark):
    ratings = _ratings(spark, [(1, 7, 4.0, 0, 1), (1, 7, 4.0, 0, 1), (1, 99, 2.0, 0, 2), (1, 7, None, 0, 2)])
    movies = _movies(spark, [(7, "Seven", "Drama")])
    got = {r.movie_id: (r.title, r.avg_rating, r.n_ratings) for r in plans.movie_rating_stats(ratings, movies).collect()}
    assert got == {7: ("Seven", 4.0, 2), 99: ("Unknown", 2.0, 1)}


def test_year_is_utc_whatever_the_session_zone(spark):
    ratings = _ratings(spark, [(1, 1, 3.0, 1577833200, 1), (1, 1, 3.0, None, 1)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        got = [(r.year, r.n_ratings) for r in plans.yearly_rating_stats(ratings).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2019, 1)]


def test_split_ratings_quarantines_and_can_fail(spark):
    ratings = _ratings(spark, [(1, 1, 3.0, 0, 1), (1, 1, None, 0, 1)])
    usable, bad = plans.split_ratings(ratings)
    assert (usable.count(), bad.count()) == (1, 1)
    failing, _ = plans.split_ratings(ratings, on_error="fail")
    with pytest.raises(Exception):
        failing.collect()


def test_many_item_blocks_do_not_multiply_the_work(spark):
    # 1,500 blocks of about one movie each would make a million pairs of blocks.
    rows = [(u, u % 300 * 5 + m, 3.0 + m / 2, 0, 1) for u in range(1500) for m in range(5)]
    movies = _movies(spark, [(m, f"M{m}", "x") for m in range(1500)])
    got = plans.similar_movies(_ratings(spark, rows), movies, k=4, item_block_size=1).collect()
    assert len(got) == 1500 * 4
    assert all(r.movie_id // 5 == r.other_movie_id // 5 and r.n_common == 5 and abs(r.similarity - 1) < 1e-12 for r in got)


def test_similarity_tiles_agree_with_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = [(int(u), int(m), float(rng.integers(0, 11)) / 2, 0, 1) for u in range(40) for m in range(12) if rng.random() < 0.6]
    rows += [(u, 0, 4.0, 0, 2) for u in range(40)]  # movie 0 is rated by everyone, twice by some
    ratings = _ratings(spark, rows)
    movies = _movies(spark, [(m, f"M{m}", "x") for m in range(12)])
    tiled = plans.similar_movies(ratings, movies, item_block_size=3, dim_block_size=7, fan_in=2).collect()
    whole = plans.similar_movies(ratings, movies, item_block_size=1000, dim_block_size=1000).collect()

    sums = {}
    for u, m, r, _, _ in rows:
        sums.setdefault((m, u), []).append(r)
    vec = {}
    for (m, u), rs in sums.items():
        vec.setdefault(m, {})[u] = sum(rs) / len(rs)
    norm = {m: sum(x * x for x in v.values()) ** 0.5 for m, v in vec.items()}
    want = []
    for a in vec:
        cands = []
        for b in vec:
            common = set(vec[a]) & set(vec[b])
            if a != b and len(common) >= 5:
                cands.append((-(sum(vec[a][u] * vec[b][u] for u in common) / (norm[a] * norm[b])), b, len(common)))
        for rank, (s, b, n) in enumerate(sorted(cands)[:5], start=1):
            want.append((a, rank, b, -s, n))
    for got in (tiled, whole):
        rows_got = sorted((r.movie_id, r["rank"], r.other_movie_id, r.similarity, r.n_common) for r in got)
        assert [(a, k, b, n) for a, k, b, _, n in rows_got] == [(a, k, b, n) for a, k, b, _, n in sorted(want)]
        assert all(abs(x[3] - y[3]) < 1e-12 for x, y in zip(rows_got, sorted(want)))


def test_any_two_movies_of_a_user_meet_once_and_entries_travel_once_a_group(spark):
    entries = [(m, u, 1.0) for u in range(20) for m in range(60) if (u + m) % 3] + [(1, None, 2.0), (2, None, 2.0), (None, 1, 2.0), (5, 99, 1.0)]
    sent = entries_of_two_groups(spark.createDataFrame(entries, "item long, dim long, value double"), 4, 1).collect()
    assert sum(len(r["items"]) for r in sent) <= 4 * len(entries)
    met = Counter()
    for r in sent:
        pairs = itertools.product(r["items"][: r.first], r["items"][r.first :]) if r.first else itertools.combinations(r["items"], 2)
        met.update(tuple(sorted(pair)) for pair in pairs)
    users = {}
    for m, u, _ in entries:
        if m is not None:
            users.setdefault(u, []).append(m)
    assert met == Counter(pair for own in users.values() for pair in itertools.combinations(sorted(own), 2))


def test_similarity_with_null_ids(spark):
    # The null dim is a dim like others, a null item is none.
    rows = [(i, d, 1.0 + d) for i in (1, 2, 3) for d in (1, 2)] + [(1, None, 5.0), (2, None, 5.0), (None, 1, 5.0), (None, 2, 5.0)]
    vectors = spark.createDataFrame(rows, "item long, dim long, value double")
    got = cosine_top_k(vectors, "item", "dim", "value", min_common=2, item_block_size=1).collect()
    assert sorted((r.item, r["rank"], r.other_item, r.n_common) for r in got) == [(1, 1, 2, 3), (1, 2, 3, 2), (2, 1, 1, 3), (2, 2, 3, 2), (3, 1, 1, 2), (3, 2, 2, 2)]


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, sf_dir):
    import math

    got = {r.movie_id: r for r in jobs.approx_movie_rating_quantiles(spark, sf_dir).collect()}
    values = {}
    for r in jobs.Tables(spark, sf_dir).ratings.filter("rating IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(got) == set(values)
    for movie, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[movie]
        assert row.n_ratings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.median_rating), (0.9, row.p90_rating)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, "must be an actual rating of the movie"
            target = q * n
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_best_movie_lines_name_the_winner_or_say_that_there_is_none(spark):
    best = spark.createDataFrame([(7, None, 2.675, 60)], "movie_id long, title string, avg_rating double, n_ratings long")
    lines = lambda df: [(r.line_no, r.line) for r in reports.best_movie_lines(df, 50).orderBy("line_no").collect()]
    assert lines(best) == [(1, "Best movie (>=50 ratings):"), (2, "7 |  | 2.67 | 60")]
    assert lines(best.limit(0))[1] == (2, "No movie has >= 50 ratings")


def test_rating_breakdown_reports_are_numbered_in_their_order(spark, sf_dir):
    rows = jobs.rating_breakdown_reports(spark, sf_dir).orderBy("report", "line_no").collect()
    found = {}
    for r in rows:
        found.setdefault(r.report, []).append((r.line_no, r.line))
    assert sorted(found) == ["age_group", "gender", "occupation", "year"]
    for report, lines in found.items():
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        if report != "gender":
            assert [line for _, line in lines] == sorted(line for _, line in lines)
    titles = [tuple(line.split(" | ")[:2]) for _, line in found["gender"]]
    assert titles == sorted(titles)
    year = jobs.yearly_rating_stats(spark, sf_dir).orderBy("year").first()
    assert found["year"][0][1] == f"{year.year} | {round(year.avg_rating, 2)} | {year.n_ratings}"
