import os

import pytest

from tessera.jobs import reviews as jobs
from tessera.plans import reviews as plans

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.review_tokens, plans.REVIEW_TOKENS_SQL),
    (jobs.word_counts, plans.WORD_COUNTS_SQL),
    (jobs.top_words, plans.TOP_WORDS_SQL),
    (jobs.category_counts, plans.CATEGORY_COUNTS_SQL),
    (jobs.aspect_counts, plans.ASPECT_COUNTS_SQL),
    (jobs.aspect_sentiment_counts, plans.ASPECT_SENTIMENT_COUNTS_SQL),
    (jobs.category_sentiment_counts, plans.CATEGORY_SENTIMENT_COUNTS_SQL),
    (jobs.top_aspect_by_sentiment, plans.TOP_ASPECT_BY_SENTIMENT_SQL),
    (jobs.top_words_by_sentiment, plans.TOP_WORDS_BY_SENTIMENT_SQL),
    (jobs.top_keywords_by_sentiment, plans.TOP_KEYWORDS_BY_SENTIMENT_SQL),
    (jobs.top_words_by_aspect, plans.TOP_WORDS_BY_ASPECT_SQL),
    (jobs.review_length_by_sentiment, plans.REVIEW_LENGTH_BY_SENTIMENT_SQL),
    (jobs.ingest_hotel_reviews, plans.CLEAN_REVIEWS_SQL),
    (jobs.typical_phrases_by_aspect, plans.TYPICAL_PHRASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))


def _reviews(spark, rows):
    """Review rows built by the tests below; the texts are made up for the tests."""
    return spark.createDataFrame(rows, "id string, review string, aspect string, category string, sentiment string")


def test_tokenizer_keeps_punctuation_inside_tokens(spark):
    # Made-up review text, including a header line kept as a row and a null review.
    reviews = _reviews(spark, [("1", 'Phòng ĐẸP, (sạch) ok!\tnữa "x"*y', "GENERAL", "HOTEL", "positive"),
                               ("id", "review", "aspect", "category", "sentiment"), ("2", None, None, None, None)])
    words = [r.word for r in plans.review_words(reviews).collect()]
    assert words == ["phòng", "đẹp", "sạch", "ok!\tnữa", "x", "y"]


def test_stop_words_match_exactly(spark):
    reviews = _reviews(spark, [("1", "và tôi khách sạn Và", "GENERAL", "HOTEL", "positive")])
    stop = spark.createDataFrame([("và",), ("và",), ("Tôi",), ("khách sạn",)], "word string")
    # Rows come in no particular order: the join may shuffle them.
    assert sorted(r.word for r in plans.review_tokens(reviews, stop).collect()) == sorted(["tôi", "khách", "sạn"])


def test_shifted_rows_count_in_categories_not_aspects(spark):
    reviews = _reviews(spark, [("1", "a", "GENERAL", "GENERAL", "positive"), ("2", "b", "quality", "HOTEL", "Positive")])
    assert sorted(tuple(r) for r in plans.category_counts(reviews).collect()) == [("GENERAL", 1), ("HOTEL", 1)]
    assert [tuple(r) for r in plans.aspect_counts(reviews).collect()] == [("GENERAL", 1)]
    assert [tuple(r) for r in plans.top_aspect_by_sentiment(reviews).collect()] == [("POSITIVE_MAX", "GENERAL", 1)]


def test_length_counts_missing_text_as_zero_tokens(spark):
    reviews = _reviews(spark, [("1", "a b", None, None, "x"), ("2", None, None, None, "x"), ("3", "", None, None, "x")])
    got = plans.review_length_by_sentiment(reviews).collect()
    assert [(r.sentiment, r.n_reviews, r.avg_tokens) for r in got] == [("x", 3, 2 / 3)]


def test_approximate_words_meet_their_bounds(spark, sf_dir):
    reviews = jobs.Tables(spark, sf_dir).hotel_reviews
    exact = {r.word: r.freq for r in plans.word_counts(reviews).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_freq for r in plans.approx_top_words(reviews).collect()}
    assert {w for w, f in exact.items() if f >= 0.005 * total} <= set(got)
    assert all(exact[w] >= 0.004 * total and abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)

    truth = {}
    for r in plans.review_words(reviews, ["sentiment"]).collect():
        truth.setdefault(r.sentiment, set()).add(r.word)
    est = {r.sentiment: r.est_words for r in plans.approx_distinct_words(reviews).collect()}
    for sentiment, value in est.items():
        n = len(truth.get(sentiment, ()))
        assert abs(value - n) <= 0.05 * n


def test_phrases_skip_stop_words_and_prefer_their_own_aspect(spark):
    rows = [("COMFORT", "Soft bed, soft bed"), ("COMFORT", "the soft bed, the soft bed"), ("PRICES", "cheap room soft bed"), ("PRICES", None), ("PRICES", "cheap"), ("other", "soft bed")]
    reviews = spark.createDataFrame([(i, text, aspect) for i, (aspect, text) in enumerate(rows)], "review_id long, review string, aspect string")
    got = plans.typical_phrases(reviews, spark.createDataFrame([("the",), ("the",)], "word string")).collect()
    assert sorted((r.aspect, r["rank"], r.phrase, r.cnt) for r in got) == [
        ("COMFORT", 1, "soft bed", 4), ("COMFORT", 2, "bed soft", 1), ("PRICES", 1, "cheap room", 1), ("PRICES", 2, "room soft", 1),
    ]
