"""Text quality learned from preferences: a Bradley-Terry model over pairs of documents.

Every pair holds a text of label 1 and one of label 0.  The chance that the first is preferred is
the logistic function of the difference of their scores, and scores are linear in the texts'
features, so the weights follow from the logistic loss on feature differences.  The weights are
fitted to a sample; the threshold between good and poor is a quantile of all labelled texts' scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.linear import fit_linear, sample_per_label
from tessera.llm.tables import fold_of, read_text_table, stored
from tessera.llm.textarrays import gram_counts, pieces

BINS = 4096
SAMPLE_PER_LABEL = 1000
PAIRS = 20_000


def text_features(text: pa.Array) -> np.ndarray:
    """Hashed three-byte sequences, how evenly they are spread, and the length, per text."""
    counts = gram_counts(text, BINS, fold_case=False)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    share = counts / total
    spread = -(share * np.log2(np.maximum(share, 1e-12))).sum(axis=1, keepdims=True)
    extra = [spread / 12, (counts > 0).sum(axis=1, keepdims=True) / total, share.max(axis=1, keepdims=True)]
    return np.hstack([np.sqrt(share), *extra, np.log1p(total) / 12]).astype(np.float32)


class QualityModel:
    """Linear scores with a threshold; ``score`` maps them to 0..1 so that 0.5 is the threshold."""

    def __init__(self, x: np.ndarray, label: np.ndarray, pairs: int = PAIRS):
        self.weights, self.threshold, self.scale = np.zeros(BINS + 4, np.float32), 0.0, 1.0
        good, poor = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
        if not len(good) or not len(poor):
            return
        draw = np.random.default_rng(11)
        better, worse = draw.choice(good, pairs), draw.choice(poor, pairs)
        batch = 4000  # pairs per fit; the weights are the mean of the fits, which bounds the memory
        fits = [
            fit_linear(x[better[i : i + batch]] - x[worse[i : i + batch]], np.ones(len(better[i : i + batch])), "logistic")
            for i in range(0, pairs, batch)
        ]
        self.weights = np.mean(fits, axis=0).astype(np.float32)

    def set_threshold(self, scores: DataFrame, poor: int) -> None:
        """Put the threshold where ``poor`` of the ``raw`` scores of labelled texts are below it."""
        last = value_at(scores, "raw", poor - 1)
        reached = F.col("raw") <= last
        up_to, above, spread = scores.agg(F.count_if(reached), F.min(F.when(~reached, F.col("raw"))), F.stddev_pop("raw")).first()
        self.threshold = last if up_to > poor or above is None else (last + above) / 2
        self.scale = 4 / max(spread, 1e-9)

    def raw(self, text: Column) -> Column:
        """The linear score, before threshold and scale."""
        weights = self.weights

        @arrow_udf("double")
        def raw(text: pa.Array) -> pa.Array:
            found = [text_features(text[a:b]) @ weights for a, b in pieces(text)]
            return pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

        return raw(text)

    def score(self, text: Column) -> Column:
        """How likely the text is of label 1, from 0 to 1; null counts as the empty text."""
        return self.of_raw(self.raw(text))

    def of_raw(self, raw: Column) -> Column:
        """The score that belongs to a linear score."""
        margin = self.scale * (raw - self.threshold)
        return 1 / (1 + F.exp(-F.greatest(F.least(margin, F.lit(60.0)), F.lit(-60.0))))


def value_at(rows: DataFrame, column: str, place: int, bins: int = 1000) -> float:
    """The value at ``place`` (from 0) of the sorted column, found by counting in ever narrower bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        bin_of = F.floor((F.col(column) - low) / ((high - low) / bins))
        counted = rows.filter(F.col(column).between(low, high)).groupBy(bin_of.alias("bin"))
        for r in sorted(counted.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()):
            if place < r["n"]:
                low, high = r["low"], r["high"]
                break
            place -= r["n"]
    return low


def _fit(sample: DataFrame) -> QualityModel:
    """Weights from the ``_text`` and ``_label`` of a sample."""

    @arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        rows = (row for a, b in pieces(text) for row in text_features(text[a:b]))
        return pa.array([row.tobytes() for row in rows], pa.binary())

    got = sorted(sample.select("_label", features("_text").alias("x")).collect(), key=lambda r: (r["_label"], r["x"]))
    x = np.array([np.frombuffer(r["x"], np.float32) for r in got], dtype=np.float32).reshape(-1, BINS + 4)
    return QualityModel(x, np.array([r["_label"] for r in got]))


def train(docs: DataFrame, text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit the weights to about ``per_label`` texts of each label 0 and 1; other labels and nulls are ignored.

    Rows are sampled by ``doc_id``, or by their place in the table if there is none, so copies of a
    text are sampled one by one.  If a label is missing altogether, every text scores 0.5.
    """
    key = F.col("doc_id") if "doc_id" in docs.columns else F.monotonically_increasing_id()
    rows = docs.select(F.col(label).cast("int").alias("_mark"), F.coalesce(text, F.lit("")).alias("_text"), key.alias("_key"))
    rows = rows.filter(F.col("_mark").isin(0, 1))
    model = _fit(sample_per_label(rows, F.col("_mark"), F.col("_key"), per_label))
    counts = {r["_mark"]: r["count"] for r in rows.groupBy("_mark").count().collect()}
    if counts.get(0) and counts.get(1):
        model.set_threshold(stored(rows.select(model.raw(F.col("_text")).alias("raw")), "quality-scores"), counts[0])
    return model


def fit_preferences(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[QualityModel, DataFrame]:
    """The weights learned from ``labels`` (``doc_id``, ``quality``), and the labels 0 and 1 that have a text.

    Only the sampled labels, about ``per_label`` of each kind, are sent to where the texts are read.
    """
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("_mark")).filter(F.col("_mark").isin(0, 1))
    marks = stored(marks.join(docs.select("doc_id").distinct(), "doc_id"), "quality-labels")
    chosen = sample_per_label(marks, F.col("_mark"), F.col("doc_id"), per_label).select("doc_id", "_label")
    model = _fit(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).join(F.broadcast(chosen), "doc_id"))
    return model, marks


def score_documents(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``quality``) and score all ``docs``: their columns without ``text``, and ``score``.

    Labels meet the documents' ids and scores, never their texts.  ``doc_id`` must be unique in
    ``labels``.  An existing ``score`` is replaced.
    """
    model, marks = fit_preferences(docs, labels, per_label)
    kept = [c for c in docs.columns if c not in ("text", "score")]
    raw = stored(docs.select(*kept, model.raw(F.col("text")).alias("raw")), "quality-scores")
    labelled = stored(raw.select("doc_id", "raw").join(marks, "doc_id").select("raw", "_mark"), "quality-labelled")
    poor, good = labelled.agg(F.count_if(F.col("_mark") == 0), F.count_if(F.col("_mark") == 1)).first()
    if poor and good:
        model.set_threshold(labelled, poor)
    return raw.select(*kept, model.of_raw(F.col("raw")).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out of the training."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text", (fold_of("doc_id", 3) == 1).alias("held_out"))
    labels = read_text_table(spark, tables_dir, "labels").filter(fold_of("doc_id", 3) != 1)
    return score_documents(docs, labels).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
