"""How far the sources of a corpus diverge in the words they use, language by language.

Terms are runs of letters; only A-Z is lower-cased.  A language keeps the terms that occur in enough
of its documents.  The kept terms of all languages are sorted and become a minimal acyclic
transducer (see ``transducer``).  All texts are then streamed through it: a term's path gives its
ordinal, so counts per source need no strings, and ordinals settle ties in the order of the terms.

Shares are smoothed and held as whole billionths, so all results are exact integers.  Two shares
``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import transducer
from tessera.llm.packing import map_text
from tessera.llm.tables import read_text_table, stored
from tessera.llm.textarrays import mix64, pieces, span_hashes, text_bytes
from tessera.llm.transducer import Transducer
from tessera.operators.rank import global_row_number
from tessera.operators.topk import top_k_per_group

SHARE = 1_000_000_000
SHARD_BYTES = 16 << 20  # terms in one transducer, in bytes: it has at most as many states
RUN = 1024  # neighbouring terms that are never parted
CELLS = 400_000  # sources times terms compared in one task

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def term_spans(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all rows, and the start, stop and row of every term in them."""
    raw, at = text_bytes(text)
    raw = _LOWER[raw]
    inside = _LETTER[raw]
    # A term also starts and stops where its row does.
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return raw, starts, stops, np.searchsorted(at, starts, "right") - 1


def _grouped(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place of one row of every distinct combination of values, and how often each occurs."""
    order = np.lexsort(columns)
    changed = np.zeros(len(order), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= np.diff(column[order]) != 0
    first = np.flatnonzero(changed)
    return order[first], np.diff(np.append(first, len(order)))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def term_documents(docs: DataFrame) -> DataFrame:
    """``lang, term, n``: in how many documents of a language each term occurs."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        code, names = _codes(batch.column(1))
        out = []
        for start, stop in pieces(batch.column(0)):
            raw, starts, stops, row = term_spans(batch.column(0)[start:stop])
            hashes = mix64(span_hashes(raw.astype(np.uint64) + np.uint64(1), starts, stops))
            once, _ = _grouped([row, hashes])  # one occurrence per document
            first, n = _grouped([code[row[once] + start], hashes[once]])
            first = once[first]
            data = raw.tobytes()
            terms = [data[a:b].decode() for a, b in zip(starts[first], stops[first])]
            out.append(pa.table({"lang": names.take(pa.array(code[row[first] + start])), "term": pa.array(terms, pa.string()), "n": pa.array(n, pa.int64())}))
        return pa.concat_tables(out).combine_chunks().to_batches()[0] if sum(map(len, out)) else _empty("lang string, term string, n long")

    sent = map_text(docs.select("text", "lang"), "lang string, term string, n long", count)
    return sent.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def _empty(schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_pylist([], pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]))


def vocabulary(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct ``term`` values with their ``ordinal``, and their transducers.

    Transducers are rows of ``shard, first, keys, targets, skips, ends``.

    Terms are sorted over all tasks and cut into shards of about ``SHARD_BYTES``, so that a task can
    hold a transducer however many terms there are.  ``first`` is the ordinal of a shard's first term.
    """
    ranked = global_row_number(terms.select("term").distinct(), [F.asc("term")], "place")
    ranked = ranked.select("term", (F.col("place") - 1).cast("long").alias("ordinal")).withColumn("run", F.floor(F.col("ordinal") / RUN))
    runs = ranked.groupBy("run").agg(F.sum(F.octet_length("term")).alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("run")) - F.col("bytes")  # one row for each 1024 terms
    shards = runs.select("run", F.floor(before / SHARD_BYTES).alias("shard"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        parts = transducer.build(sorted(term.encode() for term in rows.term)).to_bytes()
        return pd.DataFrame([[rows.shard.iloc[0], rows.ordinal.min(), *parts]], columns=["shard", "first", "keys", "targets", "skips", "ends"])

    schema = "shard long, first long, keys binary, targets binary, skips binary, ends binary"
    built = ranked.join(shards, "run").select("shard", "ordinal", "term").groupBy("shard").applyInPandas(build, schema)
    return ranked.select("term", "ordinal"), stored(built, "divergence-vocabulary")


def recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``group, ordinal, n``: occurrences per ``group`` of texts, found by streaming them through the vocabulary.

    One pass per shard, so what is broadcast at a time doesn't grow with the vocabulary.
    """
    spark = docs.sparkSession

    def passing(shard: int) -> DataFrame:
        row = shards.filter(F.col("shard") == shard).first()
        held = spark.sparkContext.broadcast((row["first"], [bytes(row[c]) for c in ("keys", "targets", "skips", "ends")]))

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            first, parts = held.value
            words = Transducer.from_bytes(parts)
            code, groups = _codes(batch.column(1))
            found = [np.zeros(0, np.int64)]
            for start, stop in pieces(batch.column(0)):
                raw, starts, stops, row = term_spans(batch.column(0)[start:stop])
                ordinal = words.ordinals(raw, starts, stops)
                known = ordinal >= 0
                found.append(code[row[known] + start] * np.int64(1 << 40) + ordinal[known])
            both, n = np.unique(np.concatenate(found), return_counts=True)
            columns = [groups.take(pa.array(both >> 40)), pa.array((both & ((1 << 40) - 1)) + first), pa.array(n)]
            return pa.record_batch(columns, names=["group", "ordinal", "n"])

        sent = map_text(docs.select("text", "group"), "group long, ordinal long, n long", count)
        counted = stored(sent.groupBy("group", "ordinal").agg(F.sum("n").alias("n")), "divergence-counts")
        held.destroy()
        return counted

    numbers = [r["shard"] for r in shards.select("shard").collect()]
    if not numbers:
        return spark.createDataFrame([], "group long, ordinal long, n long")
    return reduce(DataFrame.union, map(passing, sorted(numbers)))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for any counts."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SHARE).cast("decimal(10,0)") * wide(n + 2), wide(total + 2 * terms)) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has one row for every other source of the language; ``value`` sums up how far the two
    differ over all kept terms.  Part ``term`` has the ``top`` terms that the source uses more than its
    language does.  Ranks follow falling values; ties go to the smaller item in the order of UTF-8.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as ''.  Repeated rows count each
    time, and other columns are ignored.  A language without a kept term has pairs of value 0 only.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = stored(term_documents(docs).filter(F.col("n") >= min_docs).select("lang", "term"), "divergence-terms")
    places, shards = vocabulary(kept)
    ordinals = stored(kept.join(places, "term"), "divergence-ordinals")
    group = F.xxhash64("lang", "source").alias("group")  # counting by a number is cheaper than by two names
    groups = docs.select("lang", "source").distinct()
    counts = recount(docs.select("text", group), shards).join(groups.select("lang", "source", group), "group").drop("group")
    counts = stored(counts.join(ordinals.select("lang", "ordinal"), ["lang", "ordinal"]), "divergence-kept")

    terms = ordinals.groupBy("lang").agg(F.count("*").alias("terms"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    groups = stored(
        groups.join(own, ["lang", "source"], "left").join(terms, "lang", "left").select("lang", "source", zero("total"), zero("terms")),
        "divergence-sources",
    )
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "ordinal", share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    )
    overall = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    sizes = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    overall = overall.join(sizes, "lang").select("lang", "ordinal", share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    more = shares.join(overall, ["lang", "ordinal"]).filter("p > q").withColumn("value", difference(F.col("p"), F.col("q")))
    best = top_k_per_group(more, ["lang", "source"], [F.desc("value"), F.asc("ordinal")], top)
    typical = best.join(ordinals, ["lang", "ordinal"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(shares, groups).withColumn("rank", F.row_number().over(order))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(typical)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    Neighbouring terms are compared together, in tables of ``CELLS`` cells; a source without a term
    has its smallest share there.
    """
    numbered = groups.withColumn("low", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0))
    width = F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.count("*"))).cast("long")
    widths = groups.groupBy("lang").agg(width.alias("width"))
    placed = shares.join(widths, "lang").withColumn("tile", F.call_function("div", F.col("ordinal"), F.col("width")))
    tiles = placed.select("lang", "tile").distinct()
    every = tiles.join(numbered, "lang").select("lang", "tile", "source", F.lit(None).cast("long").alias("ordinal"), F.col("low").alias("p"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        empty = rows.ordinal.isna()
        names = np.sort(rows.source[empty].to_numpy())
        used = rows[~empty]
        ordinals, column = np.unique(used.ordinal.to_numpy(np.int64), return_inverse=True)
        low = rows[empty].set_index("source").p.loc[names].to_numpy()
        table = np.repeat(low[:, None], len(ordinals), axis=1)
        table[np.searchsorted(names, used.source.to_numpy()), column] = used.p
        out = []
        for i, own in enumerate(table):
            value = ((table - own) ** 2 // (table + own)).sum(axis=1)
            out.append(pd.DataFrame({"lang": rows.lang.iloc[0], "source": names[i], "item": names, "value": value}))
        return pd.concat(out)

    both = placed.select("lang", "tile", "source", "ordinal", "p").union(every)
    values = both.groupBy("lang", "tile").applyInPandas(compare, "lang string, source string, item string, value long")
    found = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    return names.join(found, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_divergence(read_text_table(spark, tables_dir, "documents"))
