"""Mixing sources to target weights by weighted sampling without replacement.

Every source receives a budget of words.  Budgets of more than the source holds are met by
complete epochs (every document once per epoch) and then by a fraction of one more epoch:
documents are ordered by Efraimidis-Spirakis keys, ``-ln(u) / quality``, and taken in that
order as long as they fit into what is left of the budget.  Documents are taken whole.  What then
remains goes to the one further document whose size comes nearest to it, if that is nearer than none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import quality
from tessera.llm.tables import read_text_table, stored, with_row_key, word_count

SLICES = 4096
MAX_EPOCHS = 3


def preference_weight(docs: DataFrame, labels: DataFrame) -> Column:
    """Weight of a row by its ``text``: how strongly it is preferred to others, learned from ``labels``.

    The weight is the worth of the Bradley-Terry model, so a text that wins two of three
    comparisons against another weighs twice as much.  Without labels all texts weigh the same.
    """
    raw = quality.fit_preferences(docs, labels)[0].raw(F.coalesce("text", F.lit("")))
    return F.exp(F.greatest(F.least(raw, F.lit(10.0)), F.lit(-10.0)))


def share_out(sizes: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets per source: ``source, source_size, target``.

    Sources take the given weights in order of their name (by code point, null last), repeating.
    Together they receive as many words as all sources hold.  No target exceeds ``max_epochs``
    times its source; the excess goes to the others by weight.  Sorted by size per weight, the
    sources that hit the limit come first, so one cumulative sum finds them.  One row per source
    is combined in one place, never one row per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_n", F.row_number().over(by_name) - 1).withColumn("_w", weight)
    by_limit = Window.orderBy(F.col("source_size") / F.col("_w"), "_n")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    room = F.sum("source_size").over(everything) - max_epochs * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rest = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    # Level at which the others would be filled if exactly the sources before this one were full.
    level = ranked.withColumn("_level", room / rest).withColumn(
        "_full", F.col("_level") * F.col("_w") > max_epochs * F.col("source_size")
    )
    fill = F.min(F.when(~F.col("_full"), F.struct(F.col("source_size") / F.col("_w"), "_n", "_level"))).over(everything)
    target = F.when(F.col("_full"), max_epochs * F.col("source_size").cast("double")).otherwise(
        fill["_level"] * F.col("_w")
    )
    return level.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def with_slices(rows: DataFrame, slices: int = SLICES) -> DataFrame:
    """Add ``_slice``: rows in the order of ``_key``, cut into slices of about equal numbers of rows.

    The cuts are quantiles of all keys, so whatever the weights are, no slice of any source
    holds much more than its share of the whole table.
    """
    places = [i / slices for i in range(1, slices)]
    cuts = rows.agg(F.percentile_approx("_key", places, 4 * slices)).first()[0]
    if not cuts:
        return rows.withColumn("_slice", F.lit(0))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    return Bucketizer(splits=splits, inputCol="_key", outputCol="_slice").transform(rows).withColumn("_slice", F.col("_slice").cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    quality: Column | None = None,
    seed: int = 17,
    max_epochs: int = MAX_EPOCHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decide how many words each document contributes to the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored but for those to
    ``keep``.  ``quality`` is a positive weight per row (default: all the same); weights that are null,
    not a number or not positive count as the smallest one.  Returns one row per input row:
    ``doc_id, source, size, source_size, target, taken``.  ``taken`` is a multiple of ``size``.  Null and
    blank texts have size 0 and take nothing; repeated rows are drawn separately; ties of the key are
    broken by id and text; an empty table gives an empty result.

    Running totals within a source never gather it in one task: rows are cut into slices by their
    keys, totals per slice are added up first, and rows are then summed only within their slice.
    """
    weigh = F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    digest = F.xxhash64("text", F.lit(seed))
    # doc_id and text make the draw repeatable; the same row drawn twice lands in the same slice.
    unit = (F.shiftrightunsigned(F.xxhash64("doc_id", digest), 11) + 0.5) / float(1 << 53)
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        (-F.log(unit) / F.greatest(F.coalesce(weigh, F.lit(0.0)), F.lit(1e-6))).alias("_key"),
        digest.alias("_digest"),
        *keep,
    )
    rows = with_slices(stored(rows, "mix-keys"))
    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    targets = share_out(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    plan = (
        starts.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", F.col("_slice").alias("_at"), "_start", "source_size", "target")
    )
    within = (
        Window.partitionBy("source", "_slice")
        .orderBy("_key", "doc_id", "_digest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = rows.withColumn("_in_slice", F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    placed = stored(
        summed.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
        .withColumn("_epochs", epochs)
        .withColumn("_left", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumn("_end", F.col("_start") + F.col("_in_slice") + F.col("size"))
        .withColumn("_fits", F.col("_end") <= F.col("_left"))
        .drop("_source", "_at", "_start", "_key", "_digest"),
        "mix-places",
    )
    last = _last_documents(placed).alias("l")
    chosen = (
        F.col("p.source").eqNullSafe(F.col("l.source"))
        & (F.col("p._slice") == F.col("l._slice"))
        & (F.col("p._in_slice") == F.col("l._in_slice"))
        & (F.col("p.size") > 0)
    )
    times = F.col("_epochs") + (F.col("_fits") | F.col("l._slice").isNotNull()).cast("int")
    taken = F.least(times, F.lit(max_epochs)) * F.col("size")
    return placed.alias("p").join(last, chosen, "left").select(
        "doc_id", "p.source", "size", "source_size", "target", taken.cast("long").alias("taken"), *keep
    )


def _last_documents(placed: DataFrame) -> DataFrame:
    """Per source, the place (``_slice, _in_slice``) of the document that best fills the rest of its budget."""
    by_slice = placed.groupBy("source", "_slice").agg(
        F.max("_left").alias("_left"), F.coalesce(F.max(F.when(F.col("_fits"), F.col("_end"))), F.lit(0)).alias("_end")
    )
    source = Window.partitionBy("source")  # one row per slice, never one per document
    rest = by_slice.select(F.col("source").alias("_source"), F.col("_slice").alias("_at"), (F.max("_left").over(source) - F.max("_end").over(source)).alias("_rest"))
    away = F.abs(F.col("_rest") - F.col("size"))
    open_ = placed.filter(~F.col("_fits") & (F.col("size") > 0)).join(
        rest, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at"))
    )
    nearest = open_.filter(away < F.col("_rest")).groupBy("source").agg(F.min(F.struct(away.alias("away"), "_slice", "_in_slice")).alias("best"))
    return nearest.select("source", "best._slice", "best._in_slice")


def mixed_documents(docs: DataFrame, weights: Sequence[float], quality: Column | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    Texts without words are not part of a mix and are left out.
    """
    rows = with_row_key(docs, "_row")
    taken = mix_sources(rows, weights, quality, seed, keep=["_row"]).filter("taken > 0")
    copies = taken.select("_row", F.sequence(F.lit(1), (F.col("taken") / F.greatest("size", F.lit(1))).cast("int")).alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode("_copies")).select(*docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating; texts preferred by the labels come first."""
    docs = read_text_table(spark, tables_dir, "documents")
    weight = preference_weight(docs, read_text_table(spark, tables_dir, "labels"))
    return mix_sources(docs, (1, 2, 3), weight).select("doc_id", "size", "source_size", "target", "taken", "source")
