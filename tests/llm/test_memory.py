"""What text operators hold in memory and on disk while they work."""

import tracemalloc

import pyarrow as pa

from tessera.llm import language
from tessera.llm.tables import DROP_SHUFFLES, stored
from tessera.llm.textarrays import pieces, words


def test_hashing_words_takes_little_memory():
    text = pa.array(["some words of a text " * 50] * 8000)
    tracemalloc.start()
    found = sum(len(words(text[a:b]).hashes) for a, b in pieces(text))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 8000 * 250
    assert peak < 50e6


def test_a_filter_on_the_language_classifies_texts_once(spark, capsys):
    docs = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate([("a b", "en"), ("ä ö", "de")] * 5)], "doc_id long, text string, lang string")
    found = docs.withColumn("found", language.train(docs).predict(docs.text)["lang_pred"]).filter("found != 'und'")
    assert found.count() == 10
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before = spark.conf.get(DROP_SHUFFLES, "false")
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}

    held = shuffled()
    table = stored(spark.range(1000).groupBy("id").count(), "counted")
    assert not shuffled() - held
    assert table.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES, "false") == before
