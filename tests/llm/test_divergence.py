"""The divergence audit against a brute-force version.  All texts are made up by the tests."""

import random
import re
from collections import Counter

import numpy as np

from tessera.llm import divergence, transducer

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, lang string, source string, term string, n long"
ODD = [None, "", " 12 3-4 ", "x" * 5000, "Ünï ççç 日本語 \U0001f600!", "Éa É ÀB", "don't STOP"]


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, least, top=10):
    docs = [(terms_of(t), lang or "", source or "") for t, lang, source in rows]
    out = set()
    for lang in {d[1] for d in docs}:
        own = [d for d in docs if d[1] == lang]
        spread = Counter(w for words, *_ in own for w in set(words))
        kept = sorted((w for w in spread if spread[w] >= least), key=str.encode)
        count = lambda group: Counter(w for words, _, s in own if group in (None, s) for w in words)

        def shares(group):
            n = count(group)
            total = sum(n[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (n[w] + 2) // total for w in kept}, n

        f = lambda p, q: (p - q) ** 2 // (p + q)
        sources = {d[2] for d in own}
        q, _ = shares(None)
        for source in sources:
            p, n = shares(source)
            pairs = [(-sum(f(p[w], o) for w, o in shares(other)[0].items()), other.encode()) for other in sources - {source}]
            words = [(-f(p[w], q[w]), w.encode()) for w in kept if n[w] and p[w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_transducer_gives_places_in_the_sorted_list_and_shares_states():
    draw = random.Random(1)
    terms = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(900)} | {"y" * 3000, "y" * 2999}
    terms = sorted(t.encode() for t in terms)
    held = transducer.Transducer.from_bytes(transducer.build(terms).to_bytes())
    asked = [*terms, b"zz", b"ab" * 20, "ÿ".encode(), b"y"]
    stops = np.cumsum([len(t) for t in asked])
    got = held.ordinals(np.frombuffer(b"".join(asked), np.uint8), stops - [len(t) for t in asked], stops)
    assert got[:-4].tolist() == list(range(len(terms)))
    assert got[-4:].tolist() == [terms.index(t) if t in terms else -1 for t in asked[-4:]]
    ways = transducer.build(sorted(a + b + b"ing" for a in (b"do", b"go", b"se") for b in (b"", b"x")))
    assert len(ways.ends) <= 10  # 26 bytes of endings, held once
    assert transducer.build([]).ordinals(np.zeros(3, np.uint8), np.array([0]), np.array([3])).tolist() == [-1]


def test_audit_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 150)  # several transducers
    monkeypatch.setattr(divergence, "RUN", 8)
    monkeypatch.setattr(divergence, "CELLS", 60)
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 4))) for _ in range(90)]
    rows = []
    for i in range(240):
        lang, source = draw.choice(["en", "en", "fr", None]), draw.choice(["s1", "s2", "S", "é", None])
        some = words[:60] if source == "s1" else words
        rows.append((" ".join(draw.choices(some, k=draw.randint(0, 40))).title(), lang, source))
    rows += [(t, "en", "s1") for t in ODD * 3] + [("alone here", "xx", "s9"), ("alone", "xx", "s8"), ("one", "yy", "s1")]
    table = spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], DOCS)
    got = [tuple(r) for r in divergence.source_divergence(table, min_docs=3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 3)


def test_tables_without_kept_terms(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(1, "a b", "en", "s", "", 1), (2, None, "en", "t", "", 1)], DOCS)
    assert sorted(map(tuple, divergence.source_divergence(rows).collect())) == [("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1)]
