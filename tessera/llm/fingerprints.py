"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

A text is cut into paragraphs: they end at a full stop or a line end, or after 200 characters.
Sixteen consecutive paragraphs form a section.  Paragraphs are hashed, a section's hash covers
the hashes of its paragraphs, and the root covers those of the sections.  Equal roots mean equal
texts; where roots differ, the differing sections and then paragraphs show what was edited.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table

PARAGRAPH = r"[^.\n]{0,200}[.\n]|[^.\n]{1,200}"
SECTION_SIZE = 16
RANGES = 256


def paragraph_hashes(text: Column) -> Column:
    """One 64-bit hash per paragraph, in order; empty for a null or empty text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p))


def section_hashes(paragraphs: Column) -> Column:
    """One SHA-256 per section of ``SECTION_SIZE`` paragraph hashes."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(paragraphs), F.lit(1)), F.lit(SECTION_SIZE))
    return F.transform(
        starts, lambda i: F.sha2(F.array_join(F.slice(paragraphs, i, SECTION_SIZE).cast("array<string>"), ","), 256)
    )


def root_hash(sections: Column) -> Column:
    return F.sha2(F.array_join(sections, ","), 256)


def likeness(left: Column, right: Column) -> Column:
    """Shared share of two texts' distinct paragraph hashes, from 0 to 1; two empty texts are alike."""
    common = F.size(F.array_intersect(left, right))
    union = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right)) - common
    return F.when(union == 0, F.lit(1.0)).otherwise(common / union)


def differing(left: Column, right: Column) -> Column:
    """Positions (from 0) at which two hash lists differ: edited sections, or paragraphs."""
    marks = F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b))
    indexed = F.transform(marks, lambda changed, i: F.when(changed, i))
    return F.filter(indexed, lambda i: i.isNotNull())


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``paragraph_hashes``, ``section_hashes`` and ``fingerprint`` (the root) to every row.

    Existing columns of these names are replaced.  Null counts as the empty text; repeated rows
    keep one result each.
    """
    return (
        docs.withColumn("paragraph_hashes", paragraph_hashes(F.col(text)))
        .withColumn("section_hashes", section_hashes(F.col("paragraph_hashes")))
        .withColumn("fingerprint", root_hash(F.col("section_hashes")))
    )


def with_next_text(docs: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``doc_id, text, next_text``: each text beside that of the next ``doc_id``; the last gets the first.

    Null texts count as empty, null ids come first, and rows with equal ids follow the order of
    their texts.  The ids are cut at approximate quantiles into at most ``ranges`` ranges, so no
    task sorts more than its range.  Only the last row of a range needs a text from elsewhere:
    the first of the next range that has rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", steps, 10 * ranges)).first()[0] or []))
    table = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    place = F.size(F.filter(table, lambda cut: cut < F.col("doc_id")))
    ranged = rows.withColumn("_range", F.coalesce(place, F.lit(0)))

    every, whole = Window.orderBy("_range"), Window.partitionBy()
    heads = ranged.groupBy("_range").agg(
        F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("_head")
    )  # at most `ranges` rows
    owner = heads.select(
        "_head",
        F.coalesce(F.lag("_range").over(every), F.max("_range").over(whole)).alias("_range"),
    )
    wraps = (
        rows.join(F.broadcast(owner), F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("_head"))
        .groupBy("_range")
        .agg(F.min("text").alias("_wrap"))
    )
    order = Window.partitionBy("_range").orderBy("doc_id", "text")
    return (
        ranged.withColumn("_next", F.lead("text").over(order))
        .join(wraps, "_range")
        .select("doc_id", "text", F.coalesce("_next", "_wrap").alias("next_text"))
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    The last ``floor(n_chars / 2)`` characters give way to the first as many of the next text.
    ``near_edited`` and ``near_next`` compare a text with its edited copy and with the next text;
    ``edited_sections`` lists the sections in which the copy differs.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    rows = with_next_text(docs).withColumn("edited", edited)
    own = fingerprint(rows).withColumnsRenamed(
        {"paragraph_hashes": "_own", "section_hashes": "_sections", "fingerprint": "_root"}
    )
    both = fingerprint(own, "edited")
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("_root").alias("fingerprint"),
        F.col("fingerprint").alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("paragraph_hashes")).alias("near_edited"),
        likeness(F.col("_own"), paragraph_hashes(F.col("next_text"))).alias("near_next"),
        differing(F.col("_sections"), F.col("section_hashes")).alias("edited_sections"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_edits(read_text_table(spark, tables_dir, "documents"))
