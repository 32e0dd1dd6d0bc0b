import contextlib
import io

import pytest

from tessera.jobs import commerce, frames, ratings, reviews

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    ratings.movie_rating_stats, ratings.genre_rating_stats, ratings.gender_rating_pivot, ratings.age_rating_pivot,
    ratings.top_movies_per_genre, ratings.user_rating_stats, ratings.yearly_rating_stats,
    reviews.review_tokens, reviews.word_counts, reviews.top_keywords_by_sentiment, reviews.approx_distinct_words,
    commerce.entity_counts, commerce.revenue_by_category, commerce.seller_revenue_ranking,
    commerce.review_score_by_category, frames.people_per_frame, frames.people_per_camera_minute,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_analyses_stay_in_the_jvm(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_year_range_reaches_the_scan(spark, sf_dir):
    plan = _plan(commerce.revenue_by_category(spark, sf_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan and "LessThan(order_purchase_timestamp" in plan


def test_people_analyses_never_read_images(spark, sf_dir):
    for job in (frames.people_per_frame, frames.people_per_camera_minute, frames.peak_people_by_camera):
        schemas = [line for line in _plan(job(spark, sf_dir)).splitlines() if "ReadSchema" in line]
        assert schemas and not any("image" in line for line in schemas)


def test_top_k_limits_rows_before_the_shuffle(spark, sf_dir):
    plan = _plan(reviews.top_keywords_by_sentiment(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_file_analyses_push_the_file_filter(spark, sf_dir):
    plan = _plan(ratings.gender_rating_stats(spark, sf_dir))
    assert "EqualTo(file_no,1)" in plan
