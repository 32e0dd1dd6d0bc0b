"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All rows are made up by the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tessera.llm import bpe, fingerprints, katz, language, mixing, near_duplicates, pages, quality, repeats, topk
from tessera.llm.components import connected

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, score double, size long"


def words_of(text):
    return SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sentence(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(n))


def table(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names operators also use for results."""
    rows = [(i, t, (langs or [None])[i % len(langs or [None])], (sources or ["s"])[i % len(sources or ["s"])], 1.0, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \t\n", "one", "two words", "Ünï ççç 日本語 \U0001f600", "1 2 3 !!", "same text here", "same text here", "x" * 5000, "a b " * 3000]


def test_top_k_is_exact_with_ties(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (300, 6)).tolist()
    rows = spark.createDataFrame([*enumerate(vectors), (900, None)], "vec_id long, vector array<long>")
    got = topk.top_k(rows, rows.filter("vec_id % 7 = 0"), 5, block=64, query_block=16).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    v = np.array(vectors)
    for q in range(0, 300, 7):
        assert found[q] == sorted((-int(v[i] @ v[q]), i) for i in range(300) if i != q)[:5]


def test_encoding_equals_the_public_library_and_decodes_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    texts = [*ODD, "I'll say  it's   fine\n\n now", "<|endoftext|> here"]
    for dictionary in (1000, 0):  # with words looked up, and with every word merged where it occurs
        tokenizer = bpe.prepare(table(spark, texts), path, dictionary)
        rows = tokenizer.encode(table(spark, texts)).withColumn("again", tokenizer.decode(bpe.F.col("ids"))).collect()
        for r in rows:
            text = texts[r["doc_id"]] or ""
            assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
            assert bytes(r["decoded"]).decode() == bytes(r["again"]).decode() == text


def test_language_and_quality_on_held_out_texts(spark):
    draw = random.Random(2)
    kinds = {"en": "thewinso", "de": "derchung", "fr": "lequeaux", "es": "losmentc"}
    texts = [sentence(draw, 40, kinds[c]) for _ in range(60) for c in kinds]
    model = language.train(table(spark, texts, list(kinds)))
    new = [sentence(draw, 40, kinds[c]) for _ in range(20) for c in kinds]
    got = {r["doc_id"]: r for r in language.with_language(table(spark, [*new, *ODD]), model).collect()}
    assert np.mean([got[i]["lang_pred"] == [*kinds][i % 4] for i in range(80)]) > 0.95
    assert [got[80 + i]["lang_pred"] for i in (0, 1, 2, 6)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.train(table(spark, []))
    assert {r["lang_pred"] for r in language.with_language(table(spark, ["abc"]), nothing).collect()} == {"und"}

    marked = [(sentence(draw, 50) if i % 3 else "!!$$ " * 40 + sentence(draw, 9), int(i % 3 > 0)) for i in range(240)]
    judge = quality.train(spark.createDataFrame(marked[:160], "text string, quality int"))
    rows = spark.createDataFrame(marked[160:], "text string, quality int").select("quality", judge.score(quality.F.col("text")).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == bool(r["quality"]) for r in rows]) > 0.95
    assert table(spark, ODD).select(judge.score(quality.F.col("text")).alias("s")).filter("s between 0 and 1").count() == len(ODD)


def test_quality_threshold_follows_all_labelled_texts(spark):
    draw = random.Random(12)
    copied = sentence(draw, 30)
    texts = [(copied if i % 3 == 0 else sentence(draw, 30, "abcdefgh" if i % 4 else "efghijkl"), int(i % 4 > 0)) for i in range(900)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    model = quality.train(rows, per_label=60)
    scores = sorted(r["s"] for r in rows.select(model.raw(quality.F.col("text")).alias("s")).collect())
    poor = sum(not mark for _, mark in texts)
    assert model.threshold == pytest.approx((scores[poor - 1] + scores[poor]) / 2, abs=1e-6)
    sample = quality.sample_per_label(rows, quality.F.col("quality"), quality.F.col("doc_id"), 60)
    assert 0 < sample.filter(quality.F.col("text") == copied).count() < 80
    numbers = spark.createDataFrame([(float(v),) for v in [3, 1, 1, 1, 1e9, -5, 2.5]], "v double")
    assert [quality.value_at(numbers, "v", i) for i in range(7)] == [-5, 1, 1, 1, 2.5, 3, 1e9]


def test_documents_are_scored_by_labels_of_another_table(spark):
    draw = random.Random(16)
    texts = [sentence(draw, 40) if i % 3 else "!!$$ " * 30 + sentence(draw, 9) for i in range(300)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(5000, 1), (1, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_documents(table(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(0 <= score <= 1 for score in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(1, 300, 2)]) > 0.95
    assert {r["score"] for r in quality.score_documents(table(spark, ["a"]), labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(table(spark, []), labels).count() == 0


def test_fingerprints(spark):
    draw = random.Random(3)
    texts = [". ".join(sentence(draw, 8) for _ in range(40)), *ODD]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        following = texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == __import__("hashlib").sha256(edited.encode()).hexdigest()
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (edited == text)
    assert rows[8]["fingerprint"] == rows[9]["fingerprint"] != rows[7]["fingerprint"]
    assert rows[0]["edited_sections"][0] > 0  # the first half is unchanged
    assert fingerprints.fingerprint_edits(table(spark, [])).count() == 0


def test_later_copies_of_passages_go(spark):
    draw = random.Random(4)
    shared = sentence(draw, 55)
    whole = [sentence(draw, 80) for _ in range(6)]
    texts = [f"{whole[0]}\n{shared}", f"{shared}\n{whole[1]}", f"{whole[2]} {shared} {whole[3]}", whole[4], whole[4], *ODD]
    got = {r["doc_id"]: r for r in repeats.without_repeats(table(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[3]["text"] == texts[3]
    assert got[1]["text"] == whole[1] and got[4]["text"] == ""
    assert whole[2][:200] in got[2]["text"] and whole[3][-200:] in got[2]["text"] and shared[100:200] not in got[2]["text"]
    assert [got[5 + i]["text"] for i in range(9)] == ODD[:9]
    assert repeats.without_repeats(table(spark, [])).count() == 0


def test_passages_go_up_to_the_last_word_that_agrees(spark):
    draw = random.Random(15)
    shared = sentence(draw, 50)
    own = [sentence(draw, n, "uvwxyz") for n in (70, 60, 5, 4, 40, 3, 50, 6)]
    # The passage stands within lines, a few words from their ends.
    texts = [f"{a} {shared} {b}" for a, b in zip(own[::2], own[1::2])]
    got = {r["doc_id"]: r for r in repeats.without_repeats(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(4)] == [texts[0], *(f"{a} {b}" for a, b in zip(own[2::2], own[3::2]))]
    assert [got[i]["removed_words"] for i in range(4)] == [0, 50, 50, 50]


def test_later_copies_of_lines_go(spark):
    draw = random.Random(14)
    own = [sentence(draw, 9) for _ in range(8)]
    line, short = sentence(draw, 7), [sentence(draw, 2) for _ in range(4)]
    texts = [
        "\n".join([own[0], line, own[1], *short, own[2]]),
        "\n".join([own[3], line, own[4]]),
        "\n".join([line, own[5], *short]),
        "\n".join([own[6], short[0], own[7] + " " + line]),  # too short, and not a whole line
    ]
    got = {r["doc_id"]: r for r in repeats.without_repeats(table(spark, texts)).collect()}
    assert [got[i]["text"].split("\n") for i in (0, 3)] == [texts[i].split("\n") for i in (0, 3)]
    assert got[1]["text"].split("\n") == [own[3], own[4]] and got[2]["text"].split() == own[5].split()
    assert [got[i]["removed_words"] for i in range(4)] == [0, 7, 15, 0]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    base = sentence(draw, 120).split()
    texts = []
    for i in range(260):  # one group of copies with ever more edits, whose members are linked in chains
        copy = base.copy()
        for _ in range(draw.randint(0, 9)):
            copy[draw.randrange(len(copy))] = sentence(draw, 1)
        texts.append(" ".join(copy) if i % 4 else sentence(draw, 60))
    texts += [texts[1]] * 40 + ODD
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for t in texts]
    first = list(range(len(texts)))

    def find(i):
        while first[i] != i:
            i = first[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                first[b] = a
    got = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == [(i, len(sets[i]), find(i)) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_rows_that_share_an_id_but_not_their_text_stay(spark, tmp_path):
    draw = random.Random(13)
    a, b, c = (sentence(draw, 60) for _ in range(3))
    rows = [(5, a), (5, b), (3, b), (7, c), (7, c), (None, a), (8, ""), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "rows"))
    left = corpus_pipeline.remove_near_duplicates(spark, spark.read.parquet(str(tmp_path / "rows")), "").collect()
    assert Counter(map(tuple, left)) == Counter([(5, a), (3, b), (7, c), (None, a), (8, ""), (9, None)])


def test_components_of_chains_stars_and_single_links(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 400)]
    pairs = [(i, i + 5000) for i in range(2000, 2100)]
    links = spark.createDataFrame([*chain, *star, *pairs, (7, 7), (3, 2)], "a long, b long")
    groups = {}
    for row in connected(links).collect():
        groups.setdefault(row.component, set()).add(row.node)
    expected = [set(range(301)), set(range(1000, 1400)), *({a, b} for a, b in pairs)]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))
    assert all(name in nodes for name, nodes in groups.items())
    assert connected(links.limit(0)).count() == 0


def test_katz_equals_brute_force_and_chances_add_up(spark):
    draw = random.Random(6)
    # Over 100,000 tokens, so that words seen once are rare ones.
    texts = [*(sentence(draw, 30, "ab") for _ in range(60)), *(sentence(draw, 20, "abcd") for _ in range(60)), "zz " * 130_000, *ODD]
    new = [*texts, "never seen before", "zz never zz", *(sentence(draw, 20, "abc") for _ in range(20))]
    lists = [[*words_of(t), None] for t in texts]
    counts = Counter(w for t in lists for w in t)
    pairs = Counter(p for t in lists for p in zip(["", *t], t))
    total, contexts, after = sum(counts.values()), Counter(), {}
    for (before, own), n in pairs.items():
        contexts[before] += n
        after.setdefault(before, []).append(own)
    word_off, pair_off = (katz.good_turing(Counter(c.values())) for c in (counts, pairs))
    off = lambda discounts, n: discounts[min(n, 5)]
    unseen = sum(off(word_off, n) for n in counts.values()) / total
    share = lambda w: (counts[w] - off(word_off, counts[w])) / total if w in counts else unseen
    assert sum(map(share, counts)) + unseen == pytest.approx(1)
    weight = {
        b: sum(off(pair_off, pairs[b, w]) for w in ws) / contexts[b] / (1 - sum(map(share, ws))) for b, ws in after.items()
    }

    def chance(before, own):
        n = pairs.get((before, own), 0)
        return (n - off(pair_off, n)) / contexts[before] if n else weight.get(before, 1) * share(own)

    for before in [*list(after)[:20], *list(after)[-20:]]:
        assert sum(chance(before, w) for w in [*counts, "neverseen"]) == pytest.approx(1)
    rows = katz.train(table(spark, texts)).score(table(spark, new)).collect()
    assert len(rows) == len(new)
    for r in rows:
        tokens = [*words_of(new[r["doc_id"]]), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip(["", *tokens], tokens)))
    nothing = katz.train(table(spark, [])).score(table(spark, ["one two"])).collect()
    assert [(r["n_known"], r["score"]) for r in nothing] == [(0, 0)]


def filled(sizes, weights, limit=3):
    """Targets by source, sharing the excess of full sources again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        more = {s for s in order if target[s] > limit * sizes[s] + 1e-6}
        if not more:
            return target
        full |= more


def test_mix_takes_whole_documents_near_its_targets(spark):
    draw = random.Random(7)
    texts = [*(sentence(draw, draw.randint(1, 90)) for _ in range(406)), *ODD]
    docs = table(spark, texts, sources=["a", "b", "c", "d", "a", "b", "a", None])
    docs = docs.union(docs.filter("doc_id < 20"))  # repeated rows
    weight = mixing.F.when(mixing.F.col("doc_id") % 5 > 0, mixing.F.lit(0.02)).otherwise(1.0)
    rows = mixing.mix_sources(docs, (1, 2, 9), weight).collect()
    again = mixing.mix_sources(docs.repartition(3), (1, 2, 9), weight).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in rows) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert sorted(r["size"] for r in rows) == sorted(len(words_of(r["text"])) for r in docs.collect())
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    target = filled(sizes, (1, 2, 9))
    assert any(target[s] == 3 * sizes[s] for s in sizes) and any(target[s] < sizes[s] for s in sizes)
    for source in sizes:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target[source]) and own[0]["source_size"] == sizes[source]
        assert abs(sum(r["taken"] for r in own) - target[source]) <= (0.01 * target[source] if len(own) > 50 else 45)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)
    cut = [r for r in rows if target[r["source"]] < sizes[r["source"]] and r["size"]]
    share = lambda heavy: np.mean([r["taken"] > 0 for r in cut if (r["doc_id"] % 5 == 0) == heavy])
    assert share(True) > 2 * share(False)
    mixed = Counter((r["doc_id"], r["text"]) for r in mixing.mixed_documents(docs, (1, 2, 9), weight).collect())
    taken = Counter()
    for r in rows:
        taken[r["doc_id"], texts[r["doc_id"]]] += r["taken"] // max(r["size"], 1)
    assert mixed == +taken
    assert mixing.mix_sources(table(spark, []), (1, 2)).count() == 0


def test_slices_of_the_mix_hold_equal_numbers_of_rows_whatever_the_weights(spark):
    keys = spark.range(20_000).select((-mixing.F.log((mixing.F.col("id") + 0.5) / 20_000) / mixing.F.when(mixing.F.col("id") % 9 > 0, 0.01).otherwise(1.0)).alias("_key"))
    counts = [r["count"] for r in mixing.with_slices(keys, 50).groupBy("_slice").count().collect()]
    assert len(counts) == 50 and max(counts) < 600


def test_preferred_texts_weigh_more(spark):
    draw = random.Random(5)
    texts = [sentence(draw, 40, "abcd" if i % 2 else "wxyz") for i in range(200)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150)], "doc_id long, quality int")
    weighed = docs.select("doc_id", mixing.preference_weight(docs, labels).alias("w")).filter("doc_id >= 150").collect()
    assert min(r["w"] for r in weighed if r["doc_id"] % 2) > max(r["w"] for r in weighed if not r["doc_id"] % 2)
    alike = docs.select(mixing.preference_weight(docs, labels.limit(0)).alias("w")).distinct().collect()
    assert [r["w"] for r in alike] == [1.0]


def test_tags_end_where_browsers_end_them():
    html = """<p class="x"">one</p><img alt=John's>two<a title="a > b" href='>'>three</a><b data-x = ">">four</b>"""
    assert pages.MARKUP.sub(" ", html).split() == ["one", "two", "three", "four"]


def test_article_text_of_made_up_pages(spark):
    draw = random.Random(8)
    text = lambda n: sentence(draw, n).capitalize() + "."
    inner = [[text(30) for _ in range(4)] for _ in range(40)]
    html = [
        f"<html><head><title>{p[0]}</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=x>home</a></li></ul></nav>"
        f"<div class='cookie notice'>{text(9)}</div><article><h1>{p[0]} &amp; more</h1><p>{p[1]}<p><b>{p[2]}</b>\n {p[3]}</article>"
        f"<section class=comments><div class=comment><p>{text(20)}</p></div></section><footer>{text(5)}</footer></body></html>"
        for p in inner
    ]
    model = pages.train(html[:20], layouts=800)
    rows = spark.createDataFrame([*enumerate(html[20:]), (90, None), (91, ""), (92, "<p>")], "page_id long, html string")
    got = {r["page_id"]: r["t"] for r in rows.select("page_id", pages.main_text(pages.F.col("html"), model).alias("t")).collect()}
    want = {i: f"{p[0]} & more {p[1]} {p[2]} {p[3]}" for i, p in enumerate(inner[20:])}
    assert np.mean([got[i] == want[i] for i in want]) >= 0.9
    assert (got[90], got[91], got[92]) == ("", "", "")


def test_queries_that_walk_the_lists_together_equal_brute_force():
    draw = np.random.default_rng(8)
    vectors, queries = draw.integers(-9, 10, (500, 6)).astype(float), draw.integers(-9, 10, (20, 6)).astype(float)
    queries[0] = 0
    ids, lists = np.arange(500) * 3, np.argsort(-vectors, axis=0, kind="stable")
    own, found, scores = topk.threshold_search(vectors, ids, lists, queries, ids[:20], 7)
    want = []
    for i, products in enumerate(queries @ vectors.T):
        want += [(ids[i], ids[j], products[j]) for j in [j for j in np.argsort(-products, kind="stable") if j != i][:7]]
    assert list(zip(own, found, scores)) == want
