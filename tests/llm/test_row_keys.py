"""Results must not depend on how files are split over tasks.  All texts are made up by the test."""

import random

import corpus_pipeline
from tessera.llm import katz, repeats


def test_results_stay_when_files_are_split_differently_during_a_run(spark, tmp_path):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    shared = text(60)
    rows = [(i, f"{text(30)}\n{shared}" if i % 2 else text(90), i) for i in range(400)]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, row long").coalesce(1).write.option("parquet.block.size", 4096).parquet(path)
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)

    def changing(start):
        """Plan with whole files, then run with files split into many parts."""
        docs = spark.read.parquet(path)
        result = start(docs)
        spark.conf.set(split, "8k")
        try:
            assert docs.rdd.getNumPartitions() > 3
            return result.collect()
        finally:
            spark.conf.set(split, before)

    left = changing(repeats.without_repeats)
    assert sum(r["removed_words"] for r in left) == 199 * 60
    assert len(changing(lambda docs: corpus_pipeline.remove_near_duplicates(spark, docs, ""))) == 400
    assert all(r["score"] < 0 for r in changing(lambda docs: katz.train(docs).score(docs)))
