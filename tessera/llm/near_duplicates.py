"""Near-duplicate documents by b-bit MinHash.

A text's set holds its distinct word shingles.  192 minima per set are hashed in 38 bands of five;
texts that share a band are candidates.  Of each minimum only two bits are kept, packed into six
integers, and the share of equal pairs of bits, corrected for chance collisions, estimates the
similarity of candidates.  Likely pairs are then confirmed on the full sets.

A pair of similarity 0.8 shares no band with a chance of about 3 in 10 million.

Groups of copies can be huge, so pairs within a group are never listed.  Equal sets count as one
node.  In every band each node is compared with one leader; confirmed links join nodes into
components, and this repeats with other leaders.  Only nodes that then stand outside a
component they share a band with are compared with all of that band's other members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected
from tessera.llm.tables import read_text_table, stored
from tessera.llm.textarrays import Words, mix64, pieces, words

MINIMA, BAND_ROWS = 192, 5
BANDS = MINIMA // BAND_ROWS
SLACK = 0.16  # about 4.5 standard errors of the estimate at a similarity of 0.8
PLANES = [f"bits{i}" for i in range(2 * MINIMA // 64)]
STAR_ROUNDS = 2
COMPARED = 500  # sets in a block of a component, when single sets are compared with all of it

_draw = np.random.default_rng(2)
_FACTORS = _draw.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_PLACES = _draw.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of every row's runs of ``size`` words.

    A row with fewer words has one shingle, the whole row; a row without words has none.
    """
    for a, b in zip(found.offsets[:-1], found.offsets[1:]):
        run = min(size, b - a)
        total = np.full(max(b - a - run + 1, 0) if run else 0, run, dtype=np.uint64)
        for i in range(run):
            total += found.hashes[a + i : a + i + len(total)] * _PLACES[i]
        yield np.unique(mix64(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every hash function over a set."""
    low = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(low, ((values[i : i + 4096, None] ^ _SHIFTS) * _FACTORS).min(axis=0), out=low)
    return low


def sketch(shingles: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Identity of the set, its packed low bits, and its band keys."""
    low = minima(shingles)
    mixed = low ^ (low >> np.uint32(15))
    planes = np.concatenate([np.packbits((mixed >> np.uint32(bit)).astype(np.uint8) & 1) for bit in (0, 1)])
    rows = low[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    keys = mix64((rows * _PLACES[:BAND_ROWS]).sum(axis=1) + _PLACES[BAND_ROWS : BAND_ROWS + 1] * np.arange(BANDS, dtype=np.uint64))
    identity = mix64(shingles.sum(keepdims=True) ^ np.bitwise_xor.reduce(mix64(shingles), keepdims=True))
    return int(identity.view(np.int64)[0]), planes.view(np.int64), keys.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text = batch.column(0), batch.column(1)
            for start, stop in pieces(text):
                counts, names, planes, keys = [], [], [], []
                for shingles in shingle_sets(words(text[start:stop]), size):
                    counts.append(len(shingles))
                    name, bits, bands = sketch(shingles) if len(shingles) else (None, np.zeros(len(PLANES), np.int64), [])
                    names.append(name)
                    planes.append(bits)
                    keys.append(bands)
                columns = [ids[start:stop], pa.array(counts, pa.int64()), pa.array(names, pa.int64())]
                columns += [pa.array(column) for column in np.array(planes).T.copy()] + [pa.array(keys, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "node", *PLANES, "bands"])

    bits = ", ".join(f"{c} long" for c in PLANES)
    schema = f"doc_id long, n_shingles long, node long, {bits}, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0)
            for start, stop in pieces(text):
                sets = [s for s in shingle_sets(words(text[start:stop]), size) if len(s)]
                names = pa.array([sketch(s)[0] for s in sets], pa.int64())
                held = [s.view(np.int64) for s in sets]
                yield pa.record_batch([names, pa.array(held, pa.list_(pa.int64()))], names=["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def _likely(left: str, right: str, threshold: float) -> Column:
    """Whether packed bits and set sizes allow a similarity of ``threshold``."""
    half = len(PLANES) // 2
    differs = lambda i: F.col(f"{left}.{PLANES[i]}").bitwiseXOR(F.col(f"{right}.{PLANES[i]}"))
    unequal = sum((F.bit_count(differs(i).bitwiseOR(differs(i + half))) for i in range(half)), F.lit(0))
    similarity = (1 - unequal / MINIMA - 0.25) / 0.75  # two random pairs of bits agree in a quarter of cases
    sizes = [F.col(f"{side}.n_shingles") for side in (left, right)]
    return (similarity >= threshold - SLACK) & (F.least(*sizes) >= threshold * F.greatest(*sizes))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets reach the similarity."""
    full = (
        pairs.select("a", "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    )
    common = F.size(F.array_intersect("left", "right"))
    return full.filter(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``percent`` in a hundred.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the smallest ``doc_id``
    reachable over links.  Texts that are null or have no words are linked with nothing.  Rows
    that repeat an id keep one result each.
    """
    threshold = percent / 100
    sketches = stored(_sketches(docs, size), "near-sketches")
    nodes = sketches.filter("node is not null")
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    members = stored(keyed.join(shared.select("key"), "key").distinct(), "near-members")
    bits = nodes.select("node", "n_shingles", *PLANES).dropDuplicates(["node"])
    candidates = members.select("node").distinct()
    bits = stored(bits.join(candidates, "node"), "near-bits")
    owners = nodes.join(candidates, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(owners.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = stored(_full_sets(texts, size), "near-sets")

    components = bits.select("node", F.col("node").alias("component"))
    for turn in range(STAR_ROUNDS + 1):
        placed = members.join(components, "node")
        spread = placed.groupBy("key").agg(
            F.min(F.struct(F.xxhash64("node", "key", F.lit(turn)).alias("rank"), "node", "component")).alias("lead"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        mixed = spread.filter("low < high").select("key", "lead.node", "lead.component")
        if turn < STAR_ROUNDS:
            pairs = placed.alias("m").join(mixed.alias("l"), "key").filter("m.component <> l.component")
            pairs = pairs.select(F.least("m.node", "l.node").alias("a"), F.greatest("m.node", "l.node").alias("b")).distinct()
            likely = (
                pairs.join(bits.alias("x"), F.col("a") == F.col("x.node"))
                .join(bits.alias("y"), F.col("b") == F.col("y.node"))
                .filter(_likely("x", "y", threshold))
                .select("a", "b")
            )
            found = _confirmed(likely, sets, percent)
        else:
            found = _outsiders(placed, mixed, bits, sets, percent)
        # Only links between components are new; they join whole components.
        names = [components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in")) for side in ("a", "b")]
        between = found.join(names[0], "a").join(names[1], "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
        joined = connected(between.distinct(), "near-components").withColumnRenamed("component", "to")
        components = components.join(joined.withColumnRenamed("node", "component"), "component", "left")
        components = stored(components.select("node", F.coalesce("to", "component").alias("component")), "near-placed")

    placed = sketches.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    smallest = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    named = placed.join(smallest, "component", "left").withColumn("component_id", F.coalesce("first", "doc_id"))
    return named.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def _outsiders(placed: DataFrame, mixed: DataFrame, bits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a band, found by comparing everything that is left there.

    Nodes outside a band's largest component are compared with each other as pairs, and with the
    largest component in blocks, which list no pairs.
    """
    inside = placed.join(mixed.select("key"), "key")
    sizes = inside.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = stored(inside.join(largest, "key").filter("component <> largest"), "near-outsiders")
    rated = outside.join(bits, "node")
    pair = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    pairs = (
        rated.alias("x")
        .join(rated.alias("y"), pair & _likely("x", "y", percent / 100))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    asked = outside.select("node", F.col("largest").alias("component")).distinct()
    return _confirmed(pairs, sets, percent).union(
        _links_to_components(asked, placed.select("node", "component").distinct(), sets, percent)
    )


def _links_to_components(asked: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each ``node, component`` of ``asked``, links from the node to members of that component.

    Nodes and members are dealt into blocks, and each pair of blocks is compared in a task of its
    own.  The members of a component are linked already, so one link per block is enough.
    """

    def compare(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        links = []
        if len(asked) and len(members):
            sizes = members.shingles.map(len).to_numpy()
            values, owner = np.concatenate(members.shingles.to_list()), np.repeat(np.arange(len(members)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            for node, own in zip(asked.node, asked.shingles):
                first = np.searchsorted(values, own)
                hits = np.searchsorted(values, own, "right") - first
                at = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
                common = np.bincount(owner[at], minlength=len(members))
                linked = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
                if len(linked):
                    links.append((node, members.node[linked[0]]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    count = lambda df, name: df.groupBy("component").agg(F.ceil(F.count("*") / COMPARED).cast("int").alias(name))
    plan = count(asked, "parts").join(count(members, "blocks"), "component")
    deal = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(plan, "component").join(sets, "node").withColumn("part", deal("parts")).withColumn("block", every("blocks"))
    right = members.join(plan, "component").join(sets, "node").withColumn("block", deal("blocks")).withColumn("part", every("parts"))
    by = ["component", "part", "block"]
    columns = [*by, "node", "shingles"]
    fresh = lambda df: df.select(*[F.col(c).alias(c) for c in columns])  # both sides hold the same columns of `sets`
    both = fresh(left).groupBy(*by).cogroup(fresh(right).groupBy(*by))
    return both.applyInPandas(compare, "a long, b long")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over shingles of four words."""
    return near_duplicates(read_text_table(spark, tables_dir, "documents"), size=4)
