"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed three-byte sequences of
the whole text.  The machines are trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.linear import fit_linear, sample_per_label
from tessera.llm.tables import fold_of, read_text_table
from tessera.llm.textarrays import gram_counts, pieces

BINS = 4096
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}


def family_of(language: str) -> str:
    """Family of a language code; a language of no listed family is one by itself."""
    return next((f for f, members in FAMILIES.items() if language.lower().split("-")[0] in members), language)


def _unit_rows(text: pa.Array) -> np.ndarray:
    x = np.sqrt(gram_counts(text, BINS))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Duel:
    """One-versus-one machines between a few classes; most wins, then the larger margins, decide."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        names = np.array(self.classes, dtype=object)
        chosen = [(np.isin(labels, [names[a], names[b]]), names[a]) for a, b in self.pairs]
        fits = [fit_linear(x[rows], np.where(labels[rows] == first, 1.0, -1.0), "hinge") for rows, first in chosen]
        self.weights = np.array(fits, dtype=np.float32).reshape(len(self.pairs), x.shape[1])

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class index per row and a confidence between 0.5 and 1."""
        margins = x @ self.weights.T
        votes = np.zeros((len(x), len(self.classes)))
        closest = np.full((len(x), len(self.classes)), np.inf)
        for column, (a, b) in enumerate(self.pairs):
            m = margins[:, column]
            for side, value in ((a, m), (b, -m)):
                votes[:, side] += (value > 0) + 1e-3 * np.clip(value, -9, 9)
                closest[:, side] = np.minimum(closest[:, side], value)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.clip(closest[np.arange(len(x)), best], 0, 9)))


class LanguageModel:
    """Predicts from text alone; see ``train``."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        families = np.array([family_of(v) for v in labels], dtype=object)
        self.family = Duel(x, families) if len(x) else None
        self.within = {f: Duel(x[families == f], labels[families == f]) for f in sorted(set(families))}

    def classify(self, text: pa.Array) -> tuple[list[str], np.ndarray]:
        x = _unit_rows(text)
        names, score = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        if self.family:
            chosen, sure = self.family.decide(x)
            for index, family in enumerate(self.family.classes):
                rows = np.flatnonzero(chosen == index)
                duel = self.within[family]
                language, surer = duel.decide(x[rows])
                names[rows] = np.array(duel.classes, dtype=object)[language]
                score[rows] = sure[rows] * surer
        return list(names), score

    def predict(self, text: Column) -> Column:
        """``struct<lang_pred, score>``; ``und`` and 0 where the text is null or has no letter."""
        model = self

        @arrow_udf("struct<lang_pred:string,score:double>")
        def predict(text: pa.Array) -> pa.Array:
            names, scores = [], []
            for start, stop in pieces(text):
                some, sure = model.classify(text[start:stop])
                names += some
                scores.append(sure)
            score = np.concatenate([*scores, np.zeros(0)])
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

        predict = predict.asNondeterministic()  # else a filter on the language has every text classified twice
        nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def train(docs: DataFrame, text: str = "text", label: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the labels found in ``docs`` from about ``per_language`` texts of each.

    Texts are sampled by ``doc_id``, so copies of a text are drawn one by one.  Null labels and texts are
    not learned from.  Without any labelled text every prediction is ``und``.
    """

    @arrow_udf("binary")
    def features(text: pa.Array) -> pa.Array:
        rows = (row for a, b in pieces(text) for row in _unit_rows(text[a:b]))
        return pa.array([row.astype(np.float16).tobytes() for row in rows], pa.binary())

    rows = docs.select(F.col(label).alias("_name"), F.col(text).alias("_text"), "doc_id").filter(F.col("_text").isNotNull())
    sample = sample_per_label(rows, F.col("_name"), F.col("doc_id"), per_language)
    got = sample.select("_label", features("_text").alias("x")).collect()
    got.sort(key=lambda r: (r["_label"], r["x"]))
    labels = np.array([r["_label"] for r in got], dtype=object)
    x = np.frombuffer(b"".join(r["x"] for r in got), np.float16).reshape(-1, BINS)
    del got
    return LanguageModel(x.astype(np.float32), labels)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace or add the columns ``lang_pred`` and ``score``."""
    found = docs.withColumn("_language", model.predict(F.col("text")))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score")}).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of the training."""
    docs = read_text_table(spark, tables_dir, "documents").withColumn("held_out", fold_of("doc_id", 4) == 2)
    model = train(docs.filter(~F.col("held_out")))
    return with_language(docs.select("doc_id", "text", "held_out"), model).drop("text")
