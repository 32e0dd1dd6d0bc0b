"""A training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
input tables.  Its result is stored as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, mixing, near_duplicates, repeats
from tessera.llm.tables import read_text_table, short_batches, stored, with_row_key


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, with ``lang`` set to it.

    Rejected are texts that are null or have no letter.  Languages are learned from the given labels.
    """
    short_batches(spark)
    found = docs.withColumn("_language", language.train(docs).predict(F.col("text"))["lang_pred"])
    known = found.filter(F.col("_language") != language.UNKNOWN)
    return known.select(*[F.col("_language").alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has already; documents left without a word go."""
    edited = repeats.without_repeats(docs)
    left = edited.filter((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.select(*[length.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near-duplicates.

    Rows are told apart by their place in the files, so rows that share an id but not their text
    all stay.  So do rows without an id.
    """
    rows = with_row_key(docs, "_row")
    named = rows.filter("doc_id is not null")
    groups = near_duplicates.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(named.select("_row", F.col("doc_id").alias("_id")), "_row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("_id", "_row"))["_row"].alias("_row")).select("_row")
    return named.join(kept, "_row", "left_semi").select(*docs.columns).union(docs.filter("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample whole documents so that sources take part by the weights 1, 2, 3, repeating.

    Texts preferred by the table ``labels`` are taken first.  Texts without words go; rows that repeat are
    drawn one by one.
    """
    return mixing.mixed_documents(docs, (1, 2, 3), mixing.preference_weight(docs, read_text_table(spark, sf_dir, "labels")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and whether they decode to exactly its text."""
    tokenizer = bpe.prepare(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    original = docs.withColumn("_sha", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    encoded = tokenizer.encode(original, ("doc_id", "lang", "source", "_sha"))
    exact = F.sha2("decoded", 256) == F.col("_sha")
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact")
    )


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeats),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
