"""Token ids of a whole corpus in Arrow files that training jobs can map into memory.

Documents are joined in the order of their ids, each closed by an end id, and cut into sequences of
equal length.  A file holds batches with three columns:

* ``tokens``: a fixed-size list of ids, so the n-th sequence lies at a known place in the file
* ``mask``: a fixed-size list of bits, false where the last sequence of a file is filled up
* ``documents``: id and position of the documents that start in the sequence

Files are written and read through the Spark data source ``token_files``.  Every task writes a file
under a name of its own, and a list of the files that count is written once all tasks are done, so a
repeated or lost task leaves no trace in the data.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from tokenizers import Tokenizer

from tessera.config import work_dir
from tessera.llm.packing import map_text
from tessera.llm.tables import read_text_table
from tessera.llm.textarrays import pieces, span_hashes, text_bytes

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 2
LENGTH = 2048
BATCH = 256  # sequences
LISTING = "files.json"
BATCHED = 10_000  # pieces of text encoded at a time
REMEMBERED = 1_000_000

# Bytes that no letter holds, and bytes that no white space begins with.
_LETTER, _OTHER, _SOLID = (np.zeros(257, dtype=bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER[:128] = ~_LETTER[:128]
_SOLID[33:127] = _SOLID[195:245] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or URI; ``file:/x`` and ``file:///x`` mean the same."""
    path = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def sequence_schema(length: int, kind: pa.DataType) -> pa.Schema:
    document = pa.struct([("doc_id", pa.int64()), ("at", pa.int32())])
    return pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(document))])


@dataclass
class Written(WriterCommitMessage):
    """A task's file and the number of ids in it."""

    part: int
    name: str
    ids: int


@dataclass
class FilePart(InputPartition):
    name: str
    start: int  # ids in the files before it


class _Sequences:
    """Collects documents and gives them out as batches of sequences."""

    def __init__(self, schema: pa.Schema, length: int):
        self.schema, self.length = schema, length
        self.kind = schema.field("tokens").type.value_type.to_pandas_dtype()
        self.ids = np.zeros(0, self.kind)
        self.doc_ids: list[int | None] = []
        self.places: list[int] = []

    def add(self, doc_ids: pa.Array, ids: pa.Array) -> None:
        texts = [np.frombuffer(v, "<u4").astype(self.kind) for v in ids.to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.doc_ids += doc_ids.to_pylist()
        self.places += (len(self.ids) + np.cumsum(sizes) - sizes).tolist()
        self.ids = np.concatenate([self.ids, *texts])

    def take(self, everything: bool) -> Iterator[pa.RecordBatch]:
        while len(self.ids) >= BATCH * self.length or everything and len(self.ids):
            n = min(BATCH, -(-len(self.ids) // self.length))
            used = min(n * self.length, len(self.ids))
            tokens = np.zeros(n * self.length, self.kind)
            tokens[:used] = self.ids[:used]
            starting = int(np.searchsorted(self.places, used))
            places = np.array(self.places[:starting], np.int64)
            offsets = np.searchsorted(places, np.arange(n + 1) * self.length).astype(np.int32)
            names = pa.array(self.doc_ids[:starting], pa.int64())
            documents = pa.StructArray.from_arrays([names, pa.array((places % self.length).astype(np.int32))], ["doc_id", "at"])
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < used), self.length),
                pa.ListArray.from_arrays(pa.array(offsets), documents),
            ]
            yield pa.record_batch(columns, schema=self.schema)
            self.ids, self.doc_ids = self.ids[used:], self.doc_ids[starting:]
            self.places = [place - used for place in self.places[starting:]]


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, length: int, vocabulary: int):
        self.path, self.length = path, length
        self.kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        part, total = TaskContext.get().partitionId(), 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        schema = sequence_schema(self.length, self.kind)
        held = _Sequences(schema, self.length)
        with system.open_output_stream(f"{folder}/{name}") as sink, pa.ipc.new_file(sink, schema) as out:
            for rows in itertools.chain(iterator, [None]):
                if rows is not None:
                    held.add(rows.column(0), rows.column(1))
                for batch in held.take(rows is None):
                    out.write_batch(batch)
                    total += int(np.count_nonzero(batch.column(1).flatten()))
        return Written(part, name, total)

    def commit(self, messages: list[Written | None]) -> None:
        files = sorted((m.part, m.name, m.ids) for m in messages if m is not None and m.ids)
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{LISTING}") as sink:
            sink.write(json.dumps([{"name": name, "ids": ids} for _, name, ids in files]).encode())


def file_parts(path: str) -> list[FilePart]:
    """The files that count, in order, with the number of ids before each."""
    system, folder = _open(path)
    with system.open_input_stream(f"{folder}/{LISTING}") as source:
        files = json.loads(source.read())
    starts = itertools.accumulate((f["ids"] for f in files), initial=0)
    return [FilePart(f["name"], start) for f, start in zip(files, starts)]


class SequenceFile:
    """Random access to the sequences of one file; ids and masks are views of the mapped file."""

    def __init__(self, path: str):
        system, place = _open(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.file.get_batch, range(self.file.num_record_batches))

    def __getitem__(self, n: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.file.get_batch(n // BATCH)  # all batches but the last are full
        return batch.column(0)[n % BATCH].values.to_numpy(), batch.column(1)[n % BATCH].values


class _Reader(DataSourceReader):
    """Rows of whole documents: ``doc_id, start, ids``."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[FilePart]:
        return file_parts(self.path) or [FilePart("", 0)]

    def read(self, partition: FilePart) -> Iterator[tuple[int | None, int, bytes]]:
        if not partition.name:
            return
        doc_id, start, parts, at = None, -1, [], partition.start
        for batch in SequenceFile(f"{self.path}/{partition.name}").batches():
            ids = batch.column(0).flatten().to_numpy()[: np.count_nonzero(batch.column(1).flatten())]
            lists = batch.column(2)
            length = batch.schema.field("tokens").type.list_size
            places = np.repeat(np.arange(len(batch)), lists.value_lengths()) * length + lists.flatten().field("at").to_numpy()
            parts.append(ids[: places[0]] if len(places) else ids)
            for name, place, stop in zip(lists.flatten().field("doc_id").to_pylist(), places, [*places[1:], len(ids)]):
                if start >= 0:
                    yield doc_id, start, np.concatenate(parts).astype("<u4").tobytes()
                doc_id, start, parts = name, at + int(place), [ids[place:stop]]
            at += len(ids)
        if start >= 0:
            yield doc_id, start, np.concatenate(parts).astype("<u4").tobytes()


class TokenFiles(DataSource):
    """The data source ``token_files``; options: ``path``, and for writing ``length`` and ``vocabulary``."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"], int(self.options["length"]), int(self.options["vocabulary"]))


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Where in UTF-8 text byte-level BPE starts a new word for sure, whatever stands before or after.

    That is so before a space that something else follows, and where ASCII letters end.
    """
    starts = np.zeros(len(raw), dtype=bool)
    starts[:-1] = (raw[:-1] == 32) & _SOLID[raw[1:]]
    starts[1:] |= _LETTER[raw[:-1]] & _OTHER[raw[1:]]
    return starts


class Encoder:
    """Encodes texts with the tokenizers library, each distinct piece of text once.

    Pieces are known by a 64-bit hash.  ``known`` holds the sorted hashes, ``place`` and ``size`` where
    in ``ids`` their ids are; all are dropped when there are more than ``REMEMBERED``.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.place, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, words: Iterator[str]) -> None:
        found = [self.ids]
        sizes = []
        while some := list(itertools.islice(words, BATCHED)):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes += map(len, ids)
            found.append(np.fromiter(itertools.chain.from_iterable(ids), "<u4"))
        size = np.array(sizes, np.int64)
        place = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(found)
        hashes, place, size = np.append(self.known, hashes), np.append(self.place, place), np.append(self.size, size)
        order = np.argsort(hashes)
        self.known, self.place, self.size = hashes[order], place[order], size[order]

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start (one more entry at the end)."""
        raw, at = text_bytes(text)
        if not len(raw):
            return self.ids[:0], at
        begins = word_starts(raw)
        begins[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(raw))
        hashes, first, code = np.unique(
            span_hashes(raw.astype(np.uint64) + np.uint64(1), starts, stops), return_index=True, return_inverse=True
        )
        if len(self.known) > REMEMBERED:
            self.forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        data = raw.tobytes()
        self.learn(hashes[new], (data[a:b].decode() for a, b in zip(starts[first[new]], stops[first[new]])))
        entry = np.searchsorted(self.known, hashes)[code]
        size = self.size[entry]
        end = np.cumsum(size)
        return self.ids[np.repeat(self.place[entry] - end + size, size) + np.arange(end[-1])], np.append(0, end)[np.searchsorted(starts, at)]


@functools.lru_cache(maxsize=1)
def encoder_of(description: str) -> Encoder:
    """The encoder of a Python worker, which keeps what it knows from task to task."""
    return Encoder(description)


def encode(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: the ids of every text, followed by ``end_id``, as little-endian 32-bit integers.

    Null texts count as empty ones.  Names of special tokens inside a text are ordinary text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, out = encoder_of(described.value), []
        for start, stop in pieces(batch.column(0)):
            ids, at = encoder.encode(batch.column(0)[start:stop])
            out += [np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
        return pa.record_batch([batch.column(1), pa.array(out, pa.binary())], names=["doc_id", "ids"])

    return map_text(docs.select("text", F.col("doc_id").cast("long")), "doc_id long, ids binary", run)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) in the order of ``doc_id``, null first.

    Every row counts, repeated ones too; rows that share an id stand in an order fixed by their texts.
    Further columns are ignored.  ``path`` must be a new folder that all executors can reach.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    by = [F.asc("doc_id"), F.xxhash64("text").asc()]
    ordered = docs.select("doc_id", "text").repartitionByRange(*by).sortWithinPartitions(*by)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = Tokenizer.from_str(file.read()).get_vocab_size()
    options = {"length": str(length), "vocabulary": str(max(vocabulary, end_id + 1))}
    encode(ordered, tokenizer_file, end_id).write.format("token_files").options(**options).mode("append").save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files; ``start`` counts the ids of all before it."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as they stand in the files."""
    path = work_dir(spark, "token-files")
    docs = read_text_table(spark, tables_dir, "documents")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
