"""Removing lines and passages that repeat across documents.

Every text line of five words or more is hashed; shorter lines are hashed together with their
neighbours, so every repeated run of whole lines with five words or more is found.

Passages inside lines are found by winnowing.  Every run of 38 consecutive words is hashed,
wherever it starts.  Of every 13 neighbouring hashes the smallest is a fingerprint, so two texts
that share 50 words or more are sure to share a fingerprint.  A hash's first place (smallest ``doc_id``, then position)
stays; at all later places its words are deleted.  Where a run of overlapping fingerprints begins
and ends, the words next to it are compared with those next to the first place, and go as long as
they agree.  That finds the whole passage, as it reaches at most 12 words further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.packing import by_bucket, map_text, pack, unpack
from tessera.llm.tables import read_text_table, stored, with_row_key
from tessera.llm.textarrays import mix64, pieces, running_hashes, span_hashes, text_bytes, words

RUN, WINDOW = 38, 13
LINE_WORDS = 5
BUCKET_CHARS = 4_000_000


def fingerprints(text: pa.Array, run: int = RUN, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and word position of every fingerprint.  Rows below ``run + window - 1`` words have none."""
    hashes, rows, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, stop in pieces(text):
        found = words(text[start:stop])
        if len(found.hashes) < run + window - 1:
            continue
        row = np.repeat(np.arange(stop - start), np.diff(found.offsets))
        lines = mix64(running_hashes(found.hashes, run))
        windows = len(lines) - window + 1
        least = lines[:windows].copy()
        place = np.arange(windows)
        for step in range(1, window):  # the last of equal minima is taken
            here = lines[step : step + windows]
            lower = here <= least
            least[lower] = here[lower]
            place[lower] = np.flatnonzero(lower) + step
        chosen = np.unique(place[row[:windows] == row[run + window - 2 :]])
        hashes.append(lines[chosen])
        rows.append(row[chosen] + start)
        places.append(chosen - found.offsets[row[chosen]])
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(places)


def line_hashes(text: pa.Array, least: int = LINE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, word position and number of words of the shortest runs of whole lines with ``least`` words.

    There is one run from the start of every line on, and one back from the end of every line.
    """
    out = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for start, stop in pieces(text):
        part = text[start:stop]
        found, (raw, at) = words(part), text_bytes(part)
        n = len(found.hashes)
        if not n:
            continue
        row = np.repeat(np.arange(stop - start), np.diff(found.offsets))
        line = np.searchsorted(np.flatnonzero(raw == 10), found.starts + at[row])
        first = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        edges, row = np.append(first, n), row[first]
        onward = edges[np.minimum(np.searchsorted(edges, first + least), len(edges) - 1)]
        back = edges[np.maximum(np.searchsorted(edges, edges[1:] - least, "right") - 1, 0)]
        begin, end = np.concatenate([first, back]), np.concatenate([onward, edges[1:]])
        row = np.concatenate([row, row])
        whole = (end - begin >= least) & (begin >= found.offsets[row]) & (end <= found.offsets[row + 1])
        _, once = np.unique(begin[whole] * (n + 1) + end[whole], return_index=True)
        begin, end, row = begin[whole][once], end[whole][once], row[whole][once]
        hashes = mix64(mix64(span_hashes(found.hashes, begin, end)))  # mixed twice: apart from those of running words
        out.append((hashes, row + start, begin - found.offsets[row], end - begin))
    return tuple(np.concatenate(column) for column in zip(*out))


def _later_places(docs: DataFrame, buckets: int) -> DataFrame:
    """``row, place, hash, first`` of every line hash and fingerprint that occurs earlier in the table.

    For fingerprints, the first place of each is there as well, marked as ``first``.

    A place is the word position times 2^32, plus twice the number of words, plus 1 for lines.

    Repeats within a chunk of text are settled there, so each chunk sends every fingerprint once
    and a passage that stands in every document is no burden for the task that compares it.
    """

    def send(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, rows, places = fingerprints(batch.column(0))
        line, line_rows, line_places, sizes = line_hashes(batch.column(0))
        hashes, rows = np.concatenate([hashes, line]), np.concatenate([rows, line_rows])
        places = np.concatenate([(places << 32) + 2 * RUN, (line_places << 32) + 2 * sizes + 1])
        row_ids = batch.column(1).to_numpy()
        doc_ids = batch.column(2).fill_null(-(1 << 63)).to_numpy()
        hashes = (hashes >> np.uint64(1)).astype(np.int64)
        order = np.lexsort((places, row_ids[rows], doc_ids[rows], hashes, hashes % buckets))
        hashes, rows, places = hashes[order], rows[order], places[order]
        again = np.diff(hashes, prepend=-1) == 0
        copied = np.append(again[1:], False)
        out = []
        for repeated in (False, True):
            part = np.flatnonzero(again == repeated)
            for bucket, some, values in by_bucket(hashes[part], buckets):
                chosen = part[some]
                out.append(
                    {
                        "bucket": bucket if not repeated else int((bucket + row_ids[0]) % buckets),
                        "home": bucket,
                        "repeated": repeated,
                        "copied": None if repeated else copied[chosen].tobytes(),
                        "hashes": pack(values),
                        "rows": row_ids[rows[chosen]].tobytes(),
                        "docs": None if repeated else doc_ids[rows[chosen]].tobytes(),
                        "places": places[chosen].tobytes(),
                    }
                )
        kinds = [("bucket", pa.int64()), ("home", pa.int64()), ("repeated", pa.bool_()), *[(c, pa.binary()) for c in ("copied", "hashes", "rows", "docs", "places")]]
        return pa.RecordBatch.from_pylist(out, pa.schema(kinds))

    def compare(sent: pd.DataFrame) -> pd.DataFrame:
        join = lambda frame, column, kind: np.concatenate([np.zeros(0, kind), *[np.frombuffer(v, kind) for v in frame[column]]])
        whole = lambda frame: np.concatenate([np.zeros(0, np.int64), *[unpack(v) * buckets + b for v, b in zip(frame.hashes, frame.home)]])
        new, old = sent[~sent.repeated], sent[sent.repeated]
        hashes, copied = whole(new), join(new, "copied", "?")
        rows, docs, places = join(new, "rows", "<i8"), join(new, "docs", "<i8"), join(new, "places", "<i8")
        order = np.lexsort((places, rows, docs, hashes))
        again = np.diff(hashes[order], prepend=-1) == 0
        later, first = order[again], np.flatnonzero(~again)
        if len(first):
            some = np.logical_or.reduceat(copied[order] | again, first)
            first = order[first[some]]
            first = first[places[first] & 1 == 0]
        old_rows = join(old, "rows", "<i8")
        return pd.DataFrame(
            {
                "row": np.concatenate([rows[later], old_rows, rows[first]]),
                "place": np.concatenate([places[later], join(old, "places", "<i8"), places[first]]),
                "hash": np.concatenate([hashes[later], whole(old), hashes[first]]),
                "first": np.repeat([False, True], [len(later) + len(old_rows), len(first)]),
            }
        )

    schema = "bucket long, home long, repeated boolean, copied binary, hashes binary, rows binary, docs binary, places binary"
    sent = map_text(docs.select("text", "row", "doc_id"), schema, send)
    return sent.groupBy("bucket").applyInPandas(compare, "row long, place long, hash long, first boolean")


def _neighbours(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row, at, begins, ends, before, after`` where runs of overlapping fingerprints begin or end.

    ``before`` and ``after`` hold the hashes of the words next to the fingerprint's first place.
    """
    fingerprint = found.filter(F.col("place") % 2 == 0).withColumn("at", F.shiftright("place", 32))
    in_order = Window.partitionBy("row").orderBy("at")
    apart = lambda gap: F.coalesce(gap > RUN, F.lit(True))
    edges = (
        fingerprint.filter(~F.col("first"))
        .withColumn("begins", apart(F.col("at") - F.lag("at").over(in_order)))
        .withColumn("ends", apart(F.lead("at").over(in_order) - F.col("at")))
        .filter("begins or ends")
        .select("row", "at", "hash", "begins", "ends")
    )
    firsts = fingerprint.filter("first").join(edges.select("hash").distinct(), "hash", "left_semi")
    wanted = firsts.groupBy("row").agg(F.collect_list("at").alias("places"), F.collect_list("hash").alias("hashes"))

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, places, hashes in zip(frame.text, frame.places, frame.hashes):
                own = words(pa.array([text], pa.large_string())).hashes
                before = [own[max(at - WINDOW + 1, 0) : at].tobytes() for at in places]
                after = [own[at + RUN : at + RUN + WINDOW - 1].tobytes() for at in places]
                yield pd.DataFrame({"hash": hashes, "before": before, "after": after})

    texts = docs.select("row", "text").join(wanted, "row").select("text", "places", "hashes")
    return edges.join(texts.mapInPandas(look, "hash long, before binary, after binary"), "hash").drop("hash")


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values are equal from the start on."""
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def covered(n: int, places: np.ndarray) -> np.ndarray:
    """Which of ``n`` words are in one of the ``places``."""
    steps = np.zeros(n + 1, np.int64)
    start = places >> 32
    np.add.at(steps, start, 1)
    np.add.at(steps, start + ((places & 0xFFFFFFFF) >> 1), -1)
    return np.cumsum(steps[:n]) > 0


def cut_runs(text: str, places: np.ndarray, neighbours: list[dict]) -> tuple[str, int]:
    """``text`` without the words at ``places`` and those next to them that repeat too, and how many words went."""
    column = pa.array([text], pa.large_string())
    raw, found = text_bytes(column)[0], words(column)
    n = len(found.starts)
    gone = covered(n, places)
    for side in neighbours:
        at, end = side["at"], side["at"] + RUN
        if side["begins"]:
            gone[at - agreeing(found.hashes[:at][::-1], np.frombuffer(side["before"], np.uint64)[::-1]) : at] = True
        if side["ends"]:
            gone[end : end + agreeing(found.hashes[end:], np.frombuffer(side["after"], np.uint64))] = True
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(raw[at : found.starts[a]] if b < n else raw[at : found.ends[a - 1] if a else 0])
        at = found.starts[b] if b < n else len(raw)
    kept.append(raw[at:])
    return np.concatenate(kept).tobytes().decode(), int(gone.sum())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of shared lines and passages deleted from ``text``, plus ``removed_words``.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay as they are, except that an existing
    ``removed_words`` is replaced.  Null texts stay null; texts under five words are never changed.
    Of repeated rows one stays whole.  Rows are told apart by ``with_row_key``.
    """
    numbered = with_row_key(docs, "_row")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = numbered.select("text", F.col("_row").alias("row"), F.col("doc_id").cast("long"))
    found = stored(_later_places(texts, max(1, chars // BUCKET_CHARS)), "repeated-places")
    sides = _neighbours(texts, found).groupBy("row").agg(F.collect_list(F.struct("at", "begins", "ends", "before", "after")).alias("_sides"))
    places = found.filter(~F.col("first")).groupBy("row").agg(F.collect_list("place").alias("_places")).join(sides, "row", "left")

    @arrow_udf("struct<text:string,removed:long>")
    def cut(text: pa.Array, places: pa.Array, sides: pa.Array) -> pa.Array:
        # Rows without a repeated place arrive as nulls, so their texts aren't moved.
        done = [
            cut_runs(t.as_py(), np.array(p.as_py()), s.as_py() or []) if t.is_valid else (None, 0) for t, p, s in zip(text, places, sides)
        ]
        return pa.StructArray.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["text", "removed"]
        )

    joined = numbered.join(places.withColumnRenamed("row", "_row"), "_row", "left")
    untouched = F.struct(F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("removed"))
    repeated = F.when(F.col("_places").isNotNull(), F.col("text"))
    edited = joined.withColumn("_cut", F.when(F.col("_places").isNull(), untouched).otherwise(cut(repeated, "_places", "_sides")))
    keep = [c for c in docs.columns if c != "removed_words"]
    return edited.select(
        *[F.col("_cut.text").alias(c) if c == "text" else F.col(c) for c in keep], F.col("_cut.removed").alias("removed_words")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_repeats(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"))
