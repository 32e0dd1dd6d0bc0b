"""A Katz backoff language model over words, trained and evaluated on the whole corpus.

Texts are sequences of lower-cased words followed by one end token.  A word's chance given the
word before it comes from discounted pair counts where the pair was seen, and otherwise from the
word's own discounted count times the backoff weight of the word before.  Discounts follow Good
and Turing; the backoff weights make the chances after every word add up to exactly 1.

Every word has counts of its own, both as a word and as the word before.  Words of at least one in
100,000 tokens are at most 100,000, so every task can hold their counts, and their pairs are dealt
over buckets by both words.  The number of rarer words grows with the corpus: their counts stay
distributed, and their pairs are dealt by the second word alone.  A bucket then holds all pairs
that end in a rare word, whose counts add up to the word's own.

Pairs are packed into sorted arrays.  Texts send their pairs, packed the same way, to the buckets
to be scored; only pairs not seen in training have to look up the backoff weight of a rare word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.packing import map_text, pack, squeeze, unpack, unsqueeze
from tessera.llm.tables import fold_of, read_text_table, stored, with_row_key
from tessera.llm.textarrays import mix64, pieces, words

FREQUENT = 100_000
BUCKET_TOKENS = 600_000
CHUNK_BYTES = 6 << 20
END = 0x1F83D9ABFB41BD6B  # stands for the end token among the word hashes
LARGEST_DISCOUNTED = 5


def good_turing(counts_of_counts: dict[int, int]) -> np.ndarray:
    """How much to take off a count of 0, 1, ... 5; larger counts lose as much as 5 does.

    Katz's discounts where the counts of counts allow them, else the fixed discount n1 / (n1 + 2 n2).
    Every discount is positive, so something is always left for words not seen.
    """
    n = [0.0, *(float(counts_of_counts.get(r, 0)) for r in range(1, LARGEST_DISCOUNTED + 2))]
    fixed = min(max(n[1] / (n[1] + 2 * n[2]), 0.1), 0.9) if n[1] else 0.5
    tail = (LARGEST_DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    off = np.zeros(LARGEST_DISCOUNTED + 1)
    for r in range(1, LARGEST_DISCOUNTED + 1):
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 1.0
        off[r] = r * (1 - kept) if 0 < kept < 1 else fixed
    return off


def take_off(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, LARGEST_DISCOUNTED).astype(np.int64)]


class Frequent(NamedTuple):
    """Frequent tokens (sorted hashes) with their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Place of every token in the list, ``len(hashes)`` for rarer ones."""
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at, len(self.hashes))


class Chances(NamedTuple):
    """Chance of a word by its count alone; ``unseen`` is what all words not seen share."""

    discounts: np.ndarray
    total: int
    unseen: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, (counts - take_off(self.discounts, counts)) / self.total, self.unseen)


def tokens_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all rows, each row closed by ``END``, and the row of every token."""
    hashes, rows = [], []
    for start, stop in pieces(text):
        found = words(text[start:stop])
        hashes.append(np.insert(found.hashes, found.offsets[1:], np.uint64(END)))
        rows.append(np.repeat(np.arange(start, stop), np.diff(found.offsets) + 1))
    return np.concatenate(hashes), np.concatenate(rows)


def pairs_of(frequent: Frequent, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every token's number and that of the token before it.

    Frequent tokens are numbered by their place in the list, the start of a text comes after them,
    and rarer tokens have 63 bits of their hash.
    """
    listed = len(frequent.hashes)
    own = frequent.of(tokens)
    own = np.where(own < listed, own, np.maximum((tokens >> np.uint64(1)).astype(np.int64), listed + 1))
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = listed
    return before, own


def pair_hashes(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return own.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + before.view(np.uint64)


def deal(before: np.ndarray, own: np.ndarray, listed: int, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the pairs by bucket, second and first word, and the slice of every bucket in it."""
    key = np.where(own < listed, pair_hashes(before, own), own.view(np.uint64))
    bucket = (mix64(key) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((before, own, bucket))
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    return order, [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:])]


def to_planes(values: np.ndarray) -> bytes:
    """Values byte plane by byte plane, which compresses well where most are small."""
    return squeeze(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def to_steps(sorted_values: np.ndarray) -> bytes:
    return squeeze(pack(sorted_values))


def from_steps(data: bytes) -> np.ndarray:
    return unpack(unsqueeze(data))


def from_planes(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(unsqueeze(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


class Bucket:
    """Training pairs of one bucket, sorted by second word, with the chance of each second word."""

    def __init__(self, own: bytes, before: bytes, counts: bytes, frequent: Frequent, chances: Chances):
        self.own, self.before, self.counts = from_steps(own), from_planes(before, "<i8"), from_planes(counts, "<i8")
        self.frequent, self.chances = frequent, chances
        first = np.flatnonzero(np.diff(self.own, prepend=-1))
        self.words = self.own[first]
        self.word_counts = np.add.reduceat(self.counts, first)

    def chance(self, own: np.ndarray) -> np.ndarray:
        """Chance of words that belong to this bucket, regardless of the word before."""
        listed = len(self.frequent.hashes)
        place = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
        rare = np.where(self.words[place] == own, self.word_counts[place], 0)
        return self.chances.of(np.where(own < listed, self.frequent.counts[np.minimum(own, listed - 1)], rare))


class KatzModel:
    """Counts of a training corpus; see ``train`` and ``score``."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        texts = docs.select("text")

        def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, n = np.unique(tokens_of(batch.column(0))[0], return_counts=True)
            return pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(n)], names=["token", "n"])

        counted = map_text(texts, "token long, n long", count_tokens).groupBy("token").agg(F.sum("n").alias("n"))
        self.vocabulary = stored(counted, "katz-vocabulary")
        total = self.vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.train_tokens, self.distinct = total
        self.word_discounts = good_turing(self._counts_of_counts(self.vocabulary))
        # Chance left for words never seen: all that the discounts took off the words' counts.
        taken = self.vocabulary.agg(F.coalesce(F.sum(self._off()), F.lit(1.0))).first()[0]
        self.chances = Chances(self.word_discounts, max(self.train_tokens, 1), taken / max(self.train_tokens, 1))
        self.frequent = self._frequent()
        self.buckets = max(1, round(self.train_tokens / BUCKET_TOKENS))
        self.pairs = self._count_pairs(texts)
        sums = self.pairs.select(F.explode("sizes").alias("r", "n")).groupBy("r").agg(F.sum("n").alias("n")).collect()
        self.pair_discounts = good_turing({r["r"]: r["n"] for r in sums})
        self.contexts = self._contexts()
        self.context_total, self.left_over = self._frequent_contexts()

    def _off(self) -> Column:
        """What the discount takes off the count ``n`` of a word."""
        return F.element_at(F.array(*[F.lit(float(d)) for d in self.word_discounts[1:]]), F.least("n", F.lit(LARGEST_DISCOUNTED)).cast("int"))

    @staticmethod
    def _counts_of_counts(counts: DataFrame) -> dict[int, int]:
        rows = counts.filter(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").count().collect()
        return {r["n"]: r["count"] for r in rows}

    def _frequent(self) -> Frequent:
        """Words of at least one in ``FREQUENT`` tokens, and the end token."""
        end = int(np.uint64(END).view(np.int64))
        often = self.vocabulary.filter((F.col("n") >= self.train_tokens / FREQUENT) | (F.col("token") == end)).toPandas()
        if not len(often):
            often = pd.DataFrame({"token": [end], "n": [0]})
        hashes, counts = often.token.to_numpy(np.int64).view(np.uint64), often.n.to_numpy(np.int64)
        order = np.argsort(hashes)
        return Frequent(hashes[order], counts[order])

    def _count_pairs(self, texts: DataFrame) -> DataFrame:
        """Packed pair counts: ``bucket, own, before, counts, sizes`` (how often each small count occurs)."""
        frequent, buckets = self.spark.sparkContext.broadcast(self.frequent), self.buckets

        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            before, own = pairs_of(frequent.value, *tokens_of(batch.column(0)))
            _, first, n = np.unique(pair_hashes(before, own), return_index=True, return_counts=True)
            before, own = before[first], own[first]
            order, parts = deal(before, own, len(frequent.value.hashes), buckets)
            before, own, n = before[order], own[order], n[order].astype("<u4")
            out = [{"bucket": b, "own": to_steps(own[p]), "before": to_planes(before[p]), "counts": to_planes(n[p])} for b, p in parts]
            return pa.RecordBatch.from_pylist(out, pa.schema([("bucket", pa.int64()), *[(c, pa.binary()) for c in ("own", "before", "counts")]]))

        def merge(rows: pd.DataFrame) -> pd.DataFrame:
            own = np.concatenate([from_steps(v) for v in rows.own])
            before = np.concatenate([from_planes(v, "<i8") for v in rows.before])
            counts = np.concatenate([from_planes(v, "<u4") for v in rows.counts])
            order = np.lexsort((before, own))
            own, before = own[order], before[order]
            first = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(before, prepend=-1) != 0))
            counts = np.add.reduceat(counts[order].astype(np.int64), first)
            small, n = np.unique(counts[counts <= LARGEST_DISCOUNTED + 1], return_counts=True)
            sizes = dict(zip(small.tolist(), n.tolist()))
            held = {"own": to_steps(own[first]), "before": to_planes(before[first]), "counts": to_planes(counts), "sizes": sizes}
            return pd.DataFrame([{"bucket": rows.bucket.iloc[0], **held}])

        sent = map_text(texts, "bucket long, own binary, before binary, counts binary", count, CHUNK_BYTES)
        schema = "bucket long, own binary, before binary, counts binary, sizes map<long,long>"
        pairs = stored(sent.groupBy("bucket").applyInPandas(merge, schema), "katz-pairs")
        frequent.destroy()
        return pairs

    def _contexts(self) -> DataFrame:
        """``before, left_over`` of every word before: log10 of its backoff weight times its count.

        That is what the discounts took off its pairs, over the chance of the words never seen after it.
        """
        spark, discounts = self.spark, self.pair_discounts
        tables = spark.sparkContext.broadcast((self.frequent, self.chances))

        def per_bucket(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for own, before, counts in zip(frame.own, frame.before, frame.counts):
                    held = Bucket(own, before, counts, *tables.value)
                    names, at = np.unique(held.before, return_inverse=True)
                    off = np.bincount(at, take_off(discounts, held.counts), len(names))
                    yield pd.DataFrame({"before": names, "off": off, "seen": np.bincount(at, held.chance(held.own), len(names))})

        rows = self.pairs.select("own", "before", "counts").mapInPandas(per_bucket, "before long, off double, seen double")
        sums = rows.groupBy("before").agg(F.sum("off").alias("off"), F.sum("seen").alias("seen"))
        left = F.greatest(1 - F.col("seen"), F.lit(self.chances.unseen))
        contexts = stored(sums.select("before", F.log10(F.col("off") / left).alias("left_over")), "katz-contexts")
        tables.destroy()
        return contexts

    def _frequent_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Count and ``left_over`` of the frequent words and, last, of the start of a text."""
        listed = len(self.frequent.hashes)
        end = self.frequent.counts[self.frequent.hashes == np.uint64(END)]  # one for every text
        left_over = np.zeros(listed + 1)
        found = self.contexts.filter(F.col("before") <= listed).toPandas()
        left_over[found.before] = found.left_over
        return np.maximum(np.append(self.frequent.counts, end), 1), left_over

    def _pair_scores(self, docs: DataFrame) -> DataFrame:
        """``row, log_pairs, unseen``: sum of the log10 chances of a row's words, each given the word before.

        Missing in it are the counts of rare words before, and the ``left_over`` of those in ``unseen``.
        """
        spark, buckets, discounts = self.spark, self.buckets, self.pair_discounts
        tables = spark.sparkContext.broadcast((self.frequent, self.chances))
        contexts = spark.sparkContext.broadcast((np.log10(self.context_total), self.left_over))
        nothing = (to_steps(np.zeros(1, np.int64)), to_planes(np.full(1, -1)), to_planes(np.zeros(1, np.int64)))

        def send(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, rows = tokens_of(batch.column(0))
            before, own = pairs_of(tables.value[0], tokens, rows)
            order, parts = deal(before, own, len(tables.value[0].hashes), buckets)
            before, own, rows = before[order], own[order], rows[order]
            keys = batch.column(1).to_numpy()
            out = []
            for bucket, part in parts:
                used, local = np.unique(rows[part], return_inverse=True)
                at = to_planes(local.astype("<u4"))
                out.append({"bucket": bucket, "chunk": int(keys[0]), "own": to_steps(own[part]), "before": to_planes(before[part]), "at": at, "keys": to_steps(keys[used])})
            kinds = [("bucket", pa.int64()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in ("own", "before", "at", "keys")]]
            return pa.RecordBatch.from_pylist(out, pa.schema(kinds))

        def score(sent: pd.DataFrame, trained: pd.DataFrame) -> pd.DataFrame:
            log_total, left_over = contexts.value
            held = Bucket(*(trained[["own", "before", "counts"]].iloc[0] if len(trained) else nothing), *tables.value)
            known = pair_hashes(held.before, held.own)
            order = np.argsort(known)
            known, counts = known[order], held.counts[order]
            out = []
            for own, before, at in zip(sent.own, sent.before, sent["at"]):
                own, before, at = from_steps(own), from_planes(before, "<i8"), from_planes(at, "<u4")
                values = pair_hashes(before, own)
                place = np.minimum(np.searchsorted(known, values), len(known) - 1)
                n = np.where(known[place] == values, counts[place], 0)
                listed = before < len(log_total)
                chance = np.log10(np.maximum(n - take_off(discounts, n), 1e-12))
                new = n == 0
                chance[new] = np.log10(held.chance(own[new]))
                chance[new & listed] += left_over[before[new & listed]]
                chance[listed] -= log_total[before[listed]]
                rare = new & ~listed
                out.append((np.bincount(at, chance).tobytes(), to_planes(at[rare]), to_planes(before[rare])))
            scored = pd.DataFrame(out, columns=["log_pairs", "at", "before"])
            return pd.concat([sent[["chunk", "keys"]].reset_index(drop=True), scored], axis=1)

        def add_up(parts: pd.DataFrame) -> pd.DataFrame:
            """Scores of the rows of one chunk of text, from all buckets."""
            keys = [from_steps(k) for k in parts["keys"]]
            rows, place = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(place, np.concatenate([np.frombuffer(v) for v in parts.log_pairs]))
            of = np.searchsorted(rows, np.concatenate([k[from_planes(at, "<u4")] for k, at in zip(keys, parts["at"])]))
            before = np.concatenate([from_planes(v, "<i8") for v in parts.before])[np.argsort(of, kind="stable")]
            unseen = np.split(before, np.cumsum(np.bincount(of, minlength=len(rows)))[:-1])
            return pd.DataFrame({"row": rows, "log_pairs": sums, "unseen": unseen})

        sent = map_text(docs.select("text", "row"), "bucket long, chunk long, own binary, before binary, at binary, keys binary", send, CHUNK_BYTES)
        scored = sent.groupBy("bucket").cogroup(self.pairs.select("bucket", "own", "before", "counts").groupBy("bucket"))
        found = scored.applyInPandas(score, "chunk long, keys binary, log_pairs binary, at binary, before binary")
        scores = found.groupBy("chunk").applyInPandas(add_up, "row long, log_pairs double, unseen array<long>")
        scores = stored(scores, "katz-scores")
        tables.destroy()
        contexts.destroy()
        return scores

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

        Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens, tokens seen
        in training, training tokens, the log10 chance under add-one word counts, and under this
        model.  A null text is an empty one: it has only the end token.  Repeated rows are scored
        separately; they are told apart by ``with_row_key``.
        """
        words_held, total, distinct = self.spark.sparkContext.broadcast(self.frequent), self.train_tokens, self.distinct
        rows = with_row_key(docs.select("text", F.col("doc_id").cast("long")), "row").select("text", "row", "doc_id")

        def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
            tokens, at = tokens_of(batch.column(0))
            own = words_held.value.of(tokens)
            frequent = own < len(words_held.value.hashes)
            n = words_held.value.counts[own[frequent]]
            base = np.bincount(at[frequent], np.log10((n + 1) / (total + distinct + 1)), len(batch))
            rare = tokens[~frequent].view(np.int64)
            cuts = np.append(0, np.cumsum(np.bincount(at[~frequent], minlength=len(batch)))).astype(np.int32)
            columns = [
                batch.column(1), batch.column(2), pa.array(np.bincount(at, minlength=len(batch))),
                pa.array(np.bincount(at[frequent], n > 0, len(batch)).astype(np.int64)), pa.array(base),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare)),
            ]
            return pa.record_batch(columns, names=["row", "doc_id", "n_tokens", "n_often", "base_often", "rare"])

        schema = "row long, doc_id long, n_tokens long, n_often long, base_often double, rare array<long>"
        pairs = self._pair_scores(rows)  # first, as it needs most room on disk
        looked = stored(map_text(rows, schema, look_up, CHUNK_BYTES), "katz-rows")
        singles = (
            looked.select("row", F.explode("rare").alias("token"))
            .join(self.vocabulary, "token", "left")
            .groupBy("row")
            .agg(
                F.count("n").alias("n_rare"),
                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / float(total + distinct + 1))).alias("base_rare"),
                F.sum(F.log10("n")).alias("log_counts"),
            )
        )
        unseen = pairs.select("row", F.explode("unseen").alias("before")).join(self.contexts, "before")
        backed_off = unseen.groupBy("row").agg(F.sum("left_over").alias("left_over"))
        joined = looked.drop("rare").join(singles, "row", "left").join(pairs.drop("unseen"), "row", "left").join(backed_off, "row", "left")
        zero = lambda c: F.coalesce(c, F.lit(0))
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_often") + zero("n_rare")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base_often") + zero("base_rare")).alias("base_score"),
            (F.col("log_pairs") + zero("left_over") - zero("log_counts")).alias("score"),
        )


def train(docs: DataFrame) -> KatzModel:
    """Count the words and word pairs of all texts of ``docs``."""
    return KatzModel(docs)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document under a model of six sevenths of them; the rest is held out."""
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    model = train(docs.filter(~held_out))
    return model.score(docs).withColumn("held_out", fold_of("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
