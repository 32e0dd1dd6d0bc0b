"""Hotel-review text analyses: tokens, stop words, word counts, and top words and aspects by
sentiment.

Tokens are produced by one JVM expression (``regexp_extract_all`` over the lower-cased text)
and exploded in place, so no Python touches the text.  Counting is a ``groupBy`` with map-side
partial aggregation, which collapses a very common token (or a sentiment holding most rows)
before the shuffle.  The stop list is a fixed lookup list: it is broadcast after a size check
and removed with a left-anti join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import token_count, tokens
from tessera.operators.topk import top_k, top_k_per_group

# The ten allowed aspect labels (case-sensitive).
ASPECTS = [
    "GENERAL", "QUALITY", "PRICES", "CLEANLINESS", "COMFORT",
    "LOCATION", "FACILITIES", "STYLE&OPTIONS", "DESIGN&FEATURES", "MISCELLANEOUS",
]

# The two labels the sentiment analyses compare.
POSITIVE, NEGATIVE = "positive", "negative"


def review_rows(reviews: DataFrame) -> DataFrame:
    """Reviews without the header lines kept as rows (``id = 'id'``)."""
    return reviews.filter(F.col("id") != "id")


def clean_reviews(reviews: DataFrame, allowed: Sequence[str] = ASPECTS) -> DataFrame:
    """All review rows but header lines, with ``aspect_allowed`` (false for a null aspect)."""
    return review_rows(reviews).select(
        "id", "review", "aspect", "category", "sentiment",
        F.coalesce(F.col("aspect").isin(list(allowed)), F.lit(False)).alias("aspect_allowed"),
    )


def review_words(reviews: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns of its review."""
    return review_rows(reviews).select(*keep, F.explode(tokens("review")).alias("word"))


def remove_stopwords(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop word (exact match: no trimming or case folding)."""
    stop = stopwords.select("word").distinct()
    return words.join(stop, "word", "left_anti")


def review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(id, word) per occurrence of a non-stop-word token."""
    return remove_stopwords(review_words(reviews, ["id"]), stopwords).select("id", "word")


def word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every token over all rows, stop words kept."""
    return review_words(reviews, []).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def top_words(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent tokens, ties by ascending word."""
    return top_k(word_counts(reviews), [F.desc("freq"), F.asc("word")], k)


def typical_phrases(
    reviews: DataFrame, stopwords: DataFrame, k: int = 10, allowed: Sequence[str] = ASPECTS
) -> DataFrame:
    """The ``k`` two-word phrases most typical of each allowed aspect: aspect, rank, phrase, cnt, score.

    A phrase is two successive tokens, neither a stop word.  ``score`` is the log-likelihood ratio of its
    counts in the aspect and elsewhere; only phrases more frequent in the aspect are listed.  Phrases
    are counted per aspect before anything is joined, so stop words are looked up once per phrase.
    """
    rows = reviews.filter(F.col("aspect").isin(list(allowed))).select("aspect", tokens("review").alias("words"))
    pair = lambda word, i: F.struct(word.alias("first"), F.get("words", i + 1).alias("second"))
    pairs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), pair)
    counted = rows.select("aspect", F.explode(pairs).alias("p")).groupBy("aspect", "p.first", "p.second").agg(F.count(F.lit(1)).alias("cnt"))
    stop = stopwords.select("word").distinct()
    for side in ("first", "second"):
        counted = counted.join(stop.withColumnRenamed("word", side), side, "left_anti")
    by_aspect = counted.groupBy("aspect").agg(F.sum("cnt").alias("_aspect"))
    by_phrase = counted.groupBy("first", "second").agg(F.sum("cnt").alias("_phrase"))
    everything = by_aspect.agg(F.sum("_aspect")).scalar()
    joined = counted.join(by_phrase, ["first", "second"]).join(by_aspect, "aspect").withColumn("_all", everything)

    a, phrase, aspect, total = (F.col(c).cast("double") for c in ("cnt", "_phrase", "_aspect", "_all"))
    part = lambda seen, row, column: F.when(seen > 0, seen * F.ln(seen * total / (row * column))).otherwise(F.lit(0.0))
    score = 2 * (
        part(a, phrase, aspect)
        + part(phrase - a, phrase, total - aspect)
        + part(aspect - a, total - phrase, aspect)
        + part(total - phrase - aspect + a, total - phrase, total - aspect)
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    more = wide("cnt") * (wide("_all") - wide("_aspect")) > (wide("_phrase") - wide("cnt")) * wide("_aspect")
    rows = joined.filter(more).select("aspect", F.concat_ws(" ", "first", "second").alias("phrase"), "cnt", score.alias("score"))
    return top_k_per_group(rows, ["aspect"], [F.desc("score"), F.asc("phrase")], k).select("aspect", "rank", "phrase", "cnt", "score")


def category_counts(reviews: DataFrame) -> DataFrame:
    """Rows per exact category value (null is one group), without any aspect filter."""
    return review_rows(reviews).groupBy(F.col("category")).agg(F.count(F.lit(1)).alias("total"))


def allowed_aspect_rows(reviews: DataFrame, allowed: Sequence[str] = ASPECTS) -> DataFrame:
    return review_rows(reviews).filter(F.col("aspect").isin(list(allowed)))


def aspect_counts(reviews: DataFrame, allowed: Sequence[str] = ASPECTS) -> DataFrame:
    """Rows per allowed aspect; aspects without rows are absent."""
    return allowed_aspect_rows(reviews, allowed).groupBy("aspect").agg(F.count(F.lit(1)).alias("total"))


def aspect_sentiment_counts(reviews: DataFrame, allowed: Sequence[str] = ASPECTS) -> DataFrame:
    """Rows per (allowed aspect, exact sentiment value); null sentiment is its own group."""
    return allowed_aspect_rows(reviews, allowed).groupBy("aspect", "sentiment").agg(
        F.count(F.lit(1)).alias("total")
    )


def category_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Rows per (category, sentiment) exact values; null is its own group in either column."""
    return review_rows(reviews).groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("total"))


def top_aspect_by_sentiment(
    reviews: DataFrame,
    allowed: Sequence[str] = ASPECTS,
    sentiments: Sequence[str] = (NEGATIVE, POSITIVE),
) -> DataFrame:
    """For each sentiment, the allowed aspect with most rows (ties to the smaller name),
    labelled ``<SENTIMENT>_MAX``."""
    counts = (
        allowed_aspect_rows(reviews, allowed)
        .filter(F.col("sentiment").isin(list(sentiments)))
        .groupBy("sentiment", "aspect")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    best = top_k_per_group(counts, ["sentiment"], [F.desc("total"), F.asc("aspect")], 1, None)
    return best.select(
        F.concat(F.upper("sentiment"), F.lit("_MAX")).alias("type"), "aspect", "total"
    )


def _top_words_by(words: DataFrame, group: str, k: int, count_col: str = "cnt") -> DataFrame:
    counts = words.groupBy(group, "word").agg(F.count(F.lit(1)).alias(count_col))
    return top_k_per_group(counts, [group], [F.desc(count_col), F.asc("word")], k, None).select(
        group, "word", count_col
    )


def top_words_by_sentiment(
    reviews: DataFrame, k: int = 5, sentiments: Sequence[str] = (POSITIVE, NEGATIVE)
) -> DataFrame:
    """Per sentiment, the ``k`` most frequent tokens, stop words kept."""
    words = review_words(reviews.filter(F.col("sentiment").isin(list(sentiments))), ["sentiment"])
    return _top_words_by(words, "sentiment", k)


def top_keywords_by_sentiment(
    reviews: DataFrame,
    stopwords: DataFrame,
    k: int = 5,
    sentiments: Sequence[str] = (POSITIVE, NEGATIVE),
) -> DataFrame:
    """Per sentiment, the ``k`` most frequent non-stop-word tokens."""
    words = review_words(reviews.filter(F.col("sentiment").isin(list(sentiments))), ["sentiment"])
    return _top_words_by(remove_stopwords(words, stopwords), "sentiment", k)


def top_words_by_aspect(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5, allowed: Sequence[str] = ASPECTS
) -> DataFrame:
    """Per allowed aspect, the ``k`` most frequent non-stop-word tokens (any sentiment)."""
    words = review_words(reviews.filter(F.col("aspect").isin(list(allowed))), ["aspect"])
    return _top_words_by(remove_stopwords(words, stopwords), "aspect", k)


def review_length_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Rows and mean tokens per row for each sentiment value (null or empty text is 0 tokens)."""
    return review_rows(reviews).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(token_count("review")).alias("avg_tokens"),
    )


def approx_distinct_words(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated vocabulary size per sentiment value with a HyperLogLog++ sketch.

    Sketches merge map-side, so memory per group is fixed whatever the vocabulary.  Rows are
    exploded with ``explode_outer`` so a sentiment whose rows have no tokens still shows 0.
    """
    words = review_rows(reviews).select("sentiment", F.explode_outer(tokens("review")).alias("word"))
    return words.groupBy("sentiment").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("est_words")
    )


def approx_top_words(reviews: DataFrame, support: float = 0.005) -> DataFrame:
    """Every token holding at least ``support`` of all token occurrences, with its count.

    The total number of occurrences is one number, computed first by a distributed sum of
    per-row token counts.  The per-token counts come from the same partial-then-final
    aggregation as ``word_counts`` (the map side collapses frequent tokens before the
    shuffle), so the reported counts are exact, well inside any error bound.
    """
    total = review_rows(reviews).agg(F.sum(token_count("review")).alias("n")).first()["n"] or 0
    return (
        word_counts(reviews)
        .filter(F.col("freq") >= F.lit(total * support))
        .select("word", F.col("freq").cast("double").alias("est_freq"))
    )


# Reference SQL (DuckDB dialect) over tables registered as views under their own names.

_ROWS_SQL = "(SELECT * FROM hotel_reviews WHERE id <> 'id')"
_WORDS_SQL = (
    "(SELECT id, aspect, sentiment, "
    "unnest(regexp_extract_all(lower(review), '[^ \",()*]+')) AS word FROM hotel_reviews "
    "WHERE id <> 'id')"
)
_ALLOWED_SQL = "('" + "', '".join(ASPECTS) + "')"

REVIEW_TOKENS_SQL = f"""
SELECT w.id, w.word FROM {_WORDS_SQL} w
WHERE w.word NOT IN (SELECT word FROM stopwords)
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS freq FROM {_WORDS_SQL} w GROUP BY word"

TOP_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY freq DESC, word LIMIT 5"

CATEGORY_COUNTS_SQL = f"SELECT category, count(*) AS total FROM {_ROWS_SQL} r GROUP BY category"

ASPECT_COUNTS_SQL = f"""
SELECT aspect, count(*) AS total FROM {_ROWS_SQL} r
WHERE aspect IN {_ALLOWED_SQL} GROUP BY aspect
"""

ASPECT_SENTIMENT_COUNTS_SQL = f"""
SELECT aspect, sentiment, count(*) AS total FROM {_ROWS_SQL} r
WHERE aspect IN {_ALLOWED_SQL} GROUP BY aspect, sentiment
"""

CATEGORY_SENTIMENT_COUNTS_SQL = f"""
SELECT category, sentiment, count(*) AS total FROM {_ROWS_SQL} r GROUP BY category, sentiment
"""

TOP_ASPECT_BY_SENTIMENT_SQL = f"""
WITH c AS (
  SELECT sentiment, aspect, count(*) AS total FROM {_ROWS_SQL} r
  WHERE aspect IN {_ALLOWED_SQL} AND sentiment IN ('negative', 'positive')
  GROUP BY sentiment, aspect
)
SELECT upper(sentiment) || '_MAX' AS type, aspect, total FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY total DESC, aspect) AS rn FROM c
) WHERE rn = 1
"""

_TOP_BY_SQL = """
SELECT {group}, word, cnt FROM (
  SELECT {group}, word, cnt,
         row_number() OVER (PARTITION BY {group} ORDER BY cnt DESC, word) AS rn
  FROM (SELECT {group}, word, count(*) AS cnt FROM {words} w WHERE {where} GROUP BY {group}, word)
) WHERE rn <= 5
"""

TOP_WORDS_BY_SENTIMENT_SQL = _TOP_BY_SQL.format(
    group="sentiment", words=_WORDS_SQL, where="sentiment IN ('positive', 'negative')"
)

TOP_KEYWORDS_BY_SENTIMENT_SQL = _TOP_BY_SQL.format(
    group="sentiment",
    words=_WORDS_SQL,
    where="sentiment IN ('positive', 'negative') AND word NOT IN (SELECT word FROM stopwords)",
)

TOP_WORDS_BY_ASPECT_SQL = _TOP_BY_SQL.format(
    group="aspect",
    words=_WORDS_SQL,
    where=f"aspect IN {_ALLOWED_SQL} AND word NOT IN (SELECT word FROM stopwords)",
)

REVIEW_LENGTH_BY_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS n_reviews,
       avg(coalesce(len(regexp_extract_all(lower(review), '[^ ",()*]+')), 0)) AS avg_tokens
FROM {_ROWS_SQL} r GROUP BY sentiment
"""

CLEAN_REVIEWS_SQL = f"""
SELECT id, review, aspect, category, sentiment,
       coalesce(aspect IN {_ALLOWED_SQL}, false) AS aspect_allowed
FROM {_ROWS_SQL} r
"""

TYPICAL_PHRASES_SQL = f"""
WITH rows AS (
  SELECT row_number() OVER () AS n, aspect, regexp_extract_all(lower(review), '[^ ",()*]+') AS words
  FROM aspect_reviews WHERE aspect IN {_ALLOWED_SQL}
), pairs AS (
  SELECT aspect, words[i] AS first, words[i + 1] AS second FROM (SELECT *, unnest(range(1, len(words))) AS i FROM rows)
), counted AS (
  SELECT aspect, first || ' ' || second AS phrase, count(*)::DOUBLE AS a FROM pairs
  WHERE first NOT IN (SELECT word FROM stopwords) AND second NOT IN (SELECT word FROM stopwords)
  GROUP BY aspect, phrase
), totals AS (
  SELECT aspect, phrase, a, sum(a) OVER (PARTITION BY phrase) - a AS b, sum(a) OVER (PARTITION BY aspect) AS ta,
         sum(a) OVER () - sum(a) OVER (PARTITION BY aspect) AS tb
  FROM counted
), scored AS (
  SELECT aspect, phrase, a::BIGINT AS cnt,
         2 * (a * ln(a * (ta + tb) / ((a + b) * ta)) + CASE WHEN b > 0 THEN b * ln(b * (ta + tb) / ((a + b) * tb)) ELSE 0 END
              + CASE WHEN ta > a THEN (ta - a) * ln((ta - a) * (ta + tb) / ((ta + tb - a - b) * ta)) ELSE 0 END
              + CASE WHEN tb > b THEN (tb - b) * ln((tb - b) * (ta + tb) / ((ta + tb - a - b) * tb)) ELSE 0 END) AS score
  FROM totals WHERE a * tb > b * ta
)
SELECT aspect, row_number() OVER (PARTITION BY aspect ORDER BY round(score, 9) DESC, phrase)::INT AS rank, phrase, cnt, score
FROM scored QUALIFY rank <= 10
"""
