import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import reviews as review_plans
from tessera.sources import delimited, sinks
from tessera.sources.frames import read_frame_files, topic_options


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="sources-", dir="/tmp")


def _write(path, text):
    """Write a small input file; every file content in this module is made up for the tests,
    damaged lines included."""
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_positional_rating_files_guard_short_and_bad_lines(spark, scratch):
    first = _write(os.path.join(scratch, "ratings_1.txt"), "1, 7, 4.0, 1590000000\n1,7,4.0\n1,2\n1,2,x\n\n")
    second = _write(os.path.join(scratch, "ratings_2.txt"), "2,7,3.5,1590000001,extra\n")
    rows = delimited.read_rating_files(spark, [first, second]).orderBy("file_no", "ts").collect()
    assert [tuple(r) for r in rows] == [(1, 7, 4.0, None, 1), (1, 7, 4.0, 1590000000, 1), (2, 7, 3.5, 1590000001, 2)]
    with pytest.raises(Exception):
        delimited.read_rating_files(spark, [first], on_error="fail").collect()


def test_review_file_without_quoting_shifts_fields_like_the_source(spark, scratch):
    path = _write(
        os.path.join(scratch, "reviews.csv"),
        'id;review;aspect;category;sentiment\n1;"a;b";GENERAL;HOTEL;positive\n2;Phòng đẹp;QUALITY;ROOMS;negative\n',
    )
    reviews = delimited.read_reviews(spark, path)
    assert {tuple(r) for r in review_plans.category_counts(reviews).collect()} == {("GENERAL", 1), ("ROOMS", 1)}
    assert [tuple(r) for r in review_plans.aspect_counts(reviews).collect()] == [("QUALITY", 1)]


def test_word_list_keeps_words_as_written(spark, scratch):
    path = _write(os.path.join(scratch, "stop.txt"), "và\textra\nTôi\nkhách sạn\nrất \n")
    assert [r.word for r in delimited.read_word_list(spark, path).collect()] == ["và", "Tôi", "khách sạn", "rất "]


def test_delimited_and_sorted_text_sinks_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, n int")
    out = sinks.write_delimited(df, os.path.join(scratch, "tsv"), sep="\t")
    back = delimited.read_declared(spark, out, "k string, n int", sep="\t")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 2), ("c", 3)]
    report = sinks.write_key_value_text(df, "k", F.col("n").cast("string"), os.path.join(scratch, "kv"))
    parts = [p for p in os.listdir(report) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(report, parts[0]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["a\t1", "b\t2", "c\t3"]


def test_inferred_reader_types_columns(spark, scratch):
    path = _write(os.path.join(scratch, "orders.csv"), "Order_ID;Price;When\nx;1.5;2024-01-02 03:04:05\ny;2;2024-02-03 04:05:06\n")
    assert delimited.read_inferred(spark, path).dtypes == [("Order_ID", "string"), ("Price", "double"), ("When", "timestamp")]


def test_frame_files_and_topic_options(spark, scratch):
    folder = os.path.join(scratch, "frames")
    os.makedirs(folder)
    for i in (3, 4):
        with open(os.path.join(folder, f"{i}.jpg"), "wb") as f:
            f.write(b"\xff\xd8" + bytes([i]))
    rows = sorted((r.frame_id, bytes(r.image)) for r in read_frame_files(spark, folder).collect())
    assert rows == [(3, b"\xff\xd8\x03"), (4, b"\xff\xd8\x04")]
    assert topic_options("broker:9092", "frames")["subscribe"] == "frames"


def test_console_sink_shows_every_row(spark, tmp_path):
    from tessera.sources.sinks import console_stream
    from tessera.streaming.jobs import run_to_end

    spark.createDataFrame([("shown",), ("too",)], "line string").write.parquet(str(tmp_path / "in"))
    query = run_to_end(console_stream(spark.readStream.schema("line string").parquet(str(tmp_path / "in"))), str(tmp_path / "checkpoint"))
    progress = query.recentProgress[0]
    assert "ConsoleTable" in progress["sink"]["description"] and progress["numInputRows"] == 2
