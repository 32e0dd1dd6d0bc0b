"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Texts are cut into words by the tokenizer's split pattern.  Each distinct word is encoded once:
Spark's higher-order functions fold over its bytes and merge, step by step, the neighbouring
pieces whose joint piece has the lowest rank; the ranks are a literal map in the plan.  Texts are
then encoded by looking their words up.  The lookup holds the most frequent words, at most
``DICTIONARY`` of up to 64 bytes; any other word is merged by the same rule where it occurs.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.llm.packing import map_text
from tessera.llm.tables import read_text_table, stored
from tessera.llm.textarrays import pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
DICTIONARY = 300_000
LONGEST_ENTRY = 64  # bytes; longer words are rare and merged where they occur
SLOTS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by piece, from lines of a base64 piece and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: a list of small maps, found by the piece's CRC-32.

    Pieces are strings with one character per byte (ISO 8859-1).  One large map would be searched
    from the start at every lookup.
    """
    slots: list[dict[str, int]] = [{} for _ in range(SLOTS)]
    for piece, rank in ranks.items():
        name = piece.decode("latin-1")
        slots[zlib.crc32(name.encode()) % SLOTS][name] = rank
    return F.from_json(F.lit(json.dumps(slots, ensure_ascii=False)), "array<map<string,int>>")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def merged_ids(word: Column, ranks: Column) -> Column:
    """Token ids of one word (a string of one character per byte)."""
    rank = lambda table, piece: F.try_element_at(F.get(table, (F.crc32(piece) % SLOTS).cast("int")), piece)

    def merge(table: Column, parts: Column) -> Column:
        """Join the two neighbours with the lowest joint rank, the first such pair, if any has a rank."""
        joint = F.zip_with(parts, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda a, b: rank(table, F.concat(a, b)))

        def join(found: Column) -> Column:
            at = F.array_position(found, F.array_min(found)).cast("int")
            rest = F.slice(parts, at + 2, F.size(parts))
            both = F.concat(F.get(parts, at - 1), F.get(parts, at))
            return F.when(F.array_min(found).isNull(), parts).otherwise(F.concat(F.slice(parts, 1, at - 1), F.array(both), rest))

        return let(joint, join)

    def encode(table: Column) -> Column:
        turns = F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1)))
        parts = F.aggregate(turns, F.split(word, ""), lambda parts, _: merge(table, parts))
        return F.transform(parts, lambda piece: rank(table, piece))

    return let(ranks, encode)


def merge_pieces(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: like ``merged_ids``, with a heap so that very long words stay fast."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    ends = list(range(1, n + 1))  # a piece runs from its start to ends[start]; 0 marks a merged one
    before = list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= n or ranks.get(word[i : ends[middle]]) != rank:
            continue  # one of the two pieces has been merged since
        ends[i], ends[middle] = ends[middle], 0
        if ends[i] < n:
            before[ends[i]] = i
            if (r := ranks.get(word[i : ends[ends[i]]])) is not None:
                heapq.heappush(heap, (r, i))
        if i and (r := ranks.get(word[before[i] : ends[i]])) is not None:
            heapq.heappush(heap, (r, before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : ends[i]]])
        i = ends[i]
    return ids


class Lookup(dict):
    """Packed ids by word; a word that is missing is merged, and kept while there is room."""

    def __init__(self, entries: dict[str, bytes], ranks: dict[bytes, int], room: int = 100_000):
        super().__init__(entries)
        self.ranks, self.limit = ranks, len(entries) + room

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_pieces(word.encode(), self.ranks), "<u4").tobytes()
        if len(self) < self.limit and len(word) <= LONGEST_ENTRY:
            self[word] = ids
        return ids


class Shipped:
    """What tasks need, in a compact form; each worker unpacks it once.

    A worker lets go of the unpacked tables together with the broadcast that they came from.
    """

    def __init__(self, ranks: dict[bytes, int], words: list[str], ids: bytes, sizes: np.ndarray):
        self.ranks, self.words, self.ids, self.sizes = ranks, words, ids, sizes

    @cached_property
    def tables(self) -> tuple[Lookup, list[bytes]]:
        """The word lookup, and every piece by its id."""
        cuts = np.append(0, np.cumsum(self.sizes) * 4).tolist()
        entries = {w: self.ids[a:b] for w, a, b in zip(self.words, cuts, cuts[1:])}
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            by_id[rank] = piece
        return Lookup(entries, self.ranks), by_id


def decode_ids(ids: bytes, by_id: list[bytes]) -> bytes:
    """Concatenated pieces of packed token ids."""
    return b"".join(map(by_id.__getitem__, memoryview(ids).cast("I")))


class Tokenizer:
    """Encodes and decodes columns; see ``prepare``."""

    def __init__(self, spark: SparkSession, shipped: Shipped):
        self.shipped = spark.sparkContext.broadcast(shipped)

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` of every row, its token ids, and the bytes these ids decode to.

        ``ids`` holds four bytes a token, lowest byte first.  A null text is an empty one.
        """
        shipped, split = self.shipped, regex.compile(PATTERN).findall

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup, by_id = shipped.value.tables
            for batch in batches:
                text = batch.column(0)
                for start, stop in pieces(text):  # small results, whatever the size of a batch
                    ids = [b"".join(map(lookup.__getitem__, split(t.as_py() or ""))) for t in text[start:stop]]
                    decoded = pa.array([decode_ids(i, by_id) for i in ids], pa.binary())
                    columns = [c.slice(start, stop - start) for c in batch.columns[1:]]
                    yield pa.record_batch([*columns, pa.array(ids, pa.binary()), decoded], names=[*keep, "ids", "decoded"])

        schema = StructType([*docs.select(*keep).schema, StructField("ids", BinaryType()), StructField("decoded", BinaryType())])
        return docs.select(F.col("text").alias("_text"), *keep).mapInArrow(run, schema)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that packed token ids stand for; empty for null."""
        shipped = self.shipped

        @arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            by_id = shipped.value.tables[1]
            return pa.array([decode_ids(i.as_py() or b"", by_id) for i in ids], pa.binary())

        return decode(ids)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each match of the split pattern occurs in all texts."""
    split = regex.compile(PATTERN).findall

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[str] = Counter()
        for text in batch.column(0):
            found.update(split(text.as_py() or ""))
        return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return map_text(docs.select("text"), "word string, n long", count).groupBy("word").agg(F.sum("n").alias("n"))


def prepare(docs: DataFrame, rank_file: str, dictionary: int = DICTIONARY) -> Tokenizer:
    """A tokenizer whose lookup holds the most frequent words of ``docs``, at most ``dictionary``.

    It encodes any text, whether its words occur in ``docs`` or not.
    """
    spark, ranks = docs.sparkSession, read_ranks(rank_file)
    counts = stored(word_counts(docs).filter(F.octet_length("word") <= LONGEST_ENTRY), "bpe-words")
    level = F.floor(F.log(F.col("n")) * 50)  # counts in steps of about 2 %
    held, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > dictionary:
            break
        least = row["level"]
    frequent = counts.filter(level >= least) if least is not None else counts.limit(0)
    one_byte_chars = F.decode(F.encode("word", "UTF-8"), "ISO-8859-1")
    slices = spark.sparkContext.defaultParallelism
    # The driver keeps a description of every job; this one would spell out all ranks.
    described = spark.conf.get("spark.sql.maxPlanStringLength")
    spark.conf.set("spark.sql.maxPlanStringLength", "10000")
    try:
        entries = frequent.repartition(slices).select("word", merged_ids(one_byte_chars, rank_map(ranks)).alias("ids")).toArrow()
    finally:
        spark.conf.set("spark.sql.maxPlanStringLength", described)
    ids = entries.column("ids").combine_chunks()
    sizes = np.array([len(i) for i in ids], dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
    packed = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    return Tokenizer(spark, Shipped(ranks, entries.column("word").to_pylist(), packed, sizes))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every row; a null text is an empty one."""
    done = prepare(docs, rank_file).encode(docs)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    done = encode_documents(read_text_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE))
    return done.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
