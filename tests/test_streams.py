import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.jobs import streams as jobs
from tessera.plans import commerce, frames, ratings, reviews
from tessera.sources.parts import one_per_key, read_parts, write_part
from tessera.sources.tables import Tables, read_table_stream
from tessera.streaming import jobs as streams

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.rating_stream_movie_stats, ratings.MOVIE_RATING_STATS_SQL),
    (jobs.review_word_stream_counts, reviews.WORD_COUNTS_SQL),
    (jobs.orders_month_stream, commerce.ORDERS_BY_MONTH_SQL),
    (jobs.upsert_detections, frames.PEOPLE_PER_FRAME_SQL),
    (jobs.incremental_movie_stats, ratings.MOVIE_SUMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_table_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))


def test_stored_detections_match_people_per_frame(spark, data_root):
    tables = os.path.join(data_root, "odd")
    stored = jobs.store_detections(spark, tables)
    assert stored.filter(F.col("stored_at").isNull()).count() == 0
    got = rows_of_spark(stored.select("frame_id", "camera_id", "count", "boxes"))
    assert_same_rows(got, rows_of_duck(duck(tables), frames.PEOPLE_PER_FRAME_SQL))


def _arrival_writer(df, folder, parts):
    """Split a table into ``parts`` arrival files in row order; returns a writer per part."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_p", F.ntile(parts).over(Window.orderBy("_i")) - 1)

    def write(p):
        ordered.filter(F.col("_p") == p).drop("_i", "_p").coalesce(1).write.parquet(os.path.join(folder, f"part-{p:03d}"))

    return write


def test_restart_neither_loses_nor_double_counts(spark, sf_dir):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = os.path.join(scratch, "source")
    table, checkpoint = (os.path.join(scratch, d) for d in ("table", "checkpoint"))
    t = Tables(spark, sf_dir)
    arrive = _arrival_writer(t.ratings, source, 3)

    def run():
        stream = read_table_stream(spark, source + "/*", "ratings")
        streams.run_to_end(streams.movie_stats_stream(stream, table), checkpoint)
        return set(read_parts(spark, table).inputFiles())

    arrive(0)
    arrive(1)
    first = run()
    assert run() == first  # nothing new: the stored table must not change
    arrive(2)
    run()
    want = ratings.movie_rating_stats(t.ratings, t.movies)
    assert_same_rows(rows_of_spark(streams.movie_stats(spark, table, t.movies)), rows_of_spark(want))


def test_a_part_written_again_changes_nothing_and_the_latest_row_counts(spark):
    path = tempfile.mkdtemp(prefix="parts-", dir="/tmp") + "/t"
    rows = lambda *values: spark.createDataFrame(values, "k int, v string, at int")
    for _ in range(2):
        write_part(rows((1, "a", 1), (None, "null key", 1)), path, "first")
    write_part(rows((None, "again", 2), (2, "b", 2)), path, "second")
    assert read_parts(spark, path).count() == 4
    latest = one_per_key(read_parts(spark, path), ["k"], "at", latest=True).select("k", "v")
    assert sorted(rows_of_spark(latest), key=str) == sorted([(1, "a"), (None, "again"), (2, "b")], key=str)


FRAME_SCHEMA = (
    "frame_id bigint, camera_id string, captured_at timestamp, received_at timestamp, image binary, "
    "detections array<struct<cls:int,conf:double,x1:double,y1:double,x2:double,y2:double>>"
)


def test_window_stream_counts_late_frames_once(spark):
    base = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    person = [(0, 0.9, 1.0, 1.0, 2.0, 2.0)]

    def frame(i, cam, minute, late_minutes=0, people=person):
        cap = base + timedelta(minutes=minute, seconds=5)
        return (i, cam, cap, cap + timedelta(minutes=late_minutes), b"\xff\xd8", people)

    arrivals = [
        [frame(1, "a", 0), frame(2, "a", 0, people=person * 2), frame(3, "b", 1)],
        [frame(4, "a", 30), frame(2, "a", 0, people=person * 2), frame(5, "a", 1, late_minutes=55)],
        [frame(6, "b", 59, people=[]), frame(7, "b", 60, people=None)],
    ]
    # End-of-stream marker made up for the test: a frame far past every window closes them all.
    closer = [frame(99, "zz-end", 24 * 60)]
    scratch = tempfile.mkdtemp(prefix="windows-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))
    for i, rows in enumerate(arrivals + [closer]):
        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
        stream = read_table_stream(spark, source + "/*", "camera_frames")
        streams.run_to_end(streams.minute_windows_stream(stream, sink), checkpoint)
    got = rows_of_spark(spark.read.parquet(sink))
    everything = spark.createDataFrame([r for rows in arrivals for r in rows], FRAME_SCHEMA)
    assert_same_rows(got, rows_of_spark(frames.people_per_camera_minute(everything)))


def test_store_detections_survives_restart_without_duplicates(spark):
    t = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    person = [(0, 0.9, 1.0, 1.0, 2.0, 2.0)]
    files = [[(1, "a", t, t, b"x", person), (2, "a", t, t, None, None)], [(1, "a", t, t, b"x", person), (3, "b", t, t, b"y", [])]]
    scratch = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    source, checkpoint = (os.path.join(scratch, d) for d in ("source", "checkpoint"))
    table = os.path.join(scratch, "table")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
        stream = read_table_stream(spark, source + "/*", "camera_frames")
        streams.run_to_end(streams.store_people_stream(stream, table), checkpoint)
    assert sorted((r.frame_id, r["count"]) for r in streams.stored_people(spark, table).collect()) == [(1, 1), (3, 0)]


def test_storing_frames_of_one_day_leaves_other_days_alone_and_drops_late_replays(spark):
    first = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    later = first + timedelta(days=40)
    person = [(0, 0.9, 1.0, 1.0, 2.0, 2.0)]
    scratch = tempfile.mkdtemp(prefix="days-", dir="/tmp")
    source, checkpoint = (os.path.join(scratch, d) for d in ("source", "checkpoint"))
    table = os.path.join(scratch, "table")
    stored = lambda: streams.stored_people(spark, table)

    def arrive(name, rows):
        spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))
        stream = read_table_stream(spark, source + "/*", "camera_frames")
        streams.run_to_end(streams.store_people_stream(stream, table), checkpoint)
        return set(read_parts(spark, table).inputFiles())

    before = arrive("a", [(1, "a", first, first, b"x", person), (4, "a", None, first, b"x", [])])
    after = arrive("b", [(2, "a", later, later, b"x", person)])
    assert before < after
    stored_at = {r.frame_id: r.stored_at for r in stored().collect()}
    arrive("c", [(1, "a", first, later, b"x", person), (4, "a", None, later, b"x", []), (3, "a", first, later, b"x", [])])
    got = {r.frame_id: r.stored_at for r in stored().collect()}
    assert stored().count() == 4 and set(got) == {1, 2, 3, 4}
    assert all(got[i] == stored_at[i] for i in (1, 2, 4))
    one_day = stored().filter(F.col("captured_on") == later.date())
    assert [r.frame_id for r in one_day.collect()] == [2]
    assert "PartitionFilters: [isnotnull(captured_on" in one_day._jdf.queryExecution().toString()


def test_storage_stage_reads_result_messages_once(spark):
    from tessera.plans.frames import result_messages

    t = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    person = [(0, 0.9, 1.0, 1.0, 2.0, 2.0)]
    frames_rows = spark.createDataFrame([(1, "a", t, t, b"x", person), (2, "a", t, t, b"y", [])], FRAME_SCHEMA)
    messages = result_messages(frames.people_per_frame(frames_rows))
    scratch = tempfile.mkdtemp(prefix="results-", dir="/tmp")
    topic, sink, checkpoint = (os.path.join(scratch, d) for d in ("topic", "sink", "checkpoint"))
    for i in range(2):  # the second file re-delivers the same messages
        messages.coalesce(1).write.json(os.path.join(topic, f"part-{i}"))
        stream = spark.readStream.schema("key string, value string").json(topic + "/*")
        streams.run_to_end(streams.store_result_messages_stream(stream, sink), checkpoint)
    got = sorted((r.frame_id, r["count"], [tuple(b) for b in r.boxes]) for r in streams.stored_results(spark, sink).collect())
    assert got == [(1, 1, [(1, 1, 2, 2)]), (2, 0, [])]


def _count_detector():
    """Test detector: a readable image's third byte is its number of people (made up for the test)."""

    def detect(images):
        out = []
        for img in images:
            if not img or img[:2] != b"\xff\xd8":
                out.append(None)
            else:
                out.append([{"cls": 0, "conf": 1.0, "x1": 1.5, "y1": 2.5, "x2": 3.5, "y2": 4.5}] * img[2])
        return out

    return detect


def test_chain_from_frames_topic_to_storage(spark):
    from tessera.plans.frames import result_messages

    scratch = tempfile.mkdtemp(prefix="chain-", dir="/tmp")
    frames_topic, results_topic, sink = (os.path.join(scratch, d) for d in ("frames", "results", "sink"))
    messages = spark.createDataFrame(
        [("1", '{"image": "/9gC"}'), ("2", '{"image": "/9gA"}'), ("3", '{"image": "AAAA"}'), ("1", '{"image": "/9gC"}')],
        "key string, value string",
    )  # frame 1 has two people, frame 2 none, frame 3 is not a JPEG; the last row re-delivers frame 1
    messages.coalesce(1).write.json(os.path.join(frames_topic, "part-0"))
    incoming = spark.readStream.schema("key string, value string").json(frames_topic + "/*")
    processed = result_messages(streams.detected_people(incoming, _count_detector))
    streams.run_to_end(processed.writeStream.format("json").option("path", results_topic), os.path.join(scratch, "c1"))
    results = spark.readStream.schema("key string, value string").json(results_topic)
    streams.run_to_end(streams.store_result_messages_stream(results, sink), os.path.join(scratch, "c2"))
    got = sorted((r.frame_id, r["count"], [tuple(b) for b in r.boxes]) for r in streams.stored_results(spark, sink).collect())
    assert got == [(1, 2, [(1, 2, 3, 4), (1, 2, 3, 4)]), (2, 0, [])]


def test_a_new_checkpoint_adds_its_batches_and_a_stop_before_the_checkpoint_commit_is_harmless(spark):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows = "review string, id string, aspect string, category string, sentiment string"
    source = os.path.join(scratch, "source")
    spark.createDataFrame([("good room good", "1", "a", "b", "c")], rows).write.parquet(source)
    table, checkpoint = (os.path.join(scratch, d) for d in ("table", "checkpoint"))

    def run(checkpoint):
        reviews_stream = spark.readStream.schema(rows).parquet(source)
        streams.run_to_end(streams.word_count_stream(reviews_stream, table), checkpoint)
        return {r.word: r.freq for r in streams.word_counts(spark, table).collect()}

    assert run(checkpoint) == {"good": 2, "room": 1}
    # As after a stop between the table's commit and the checkpoint's: the batch runs again.
    for name in os.listdir(os.path.join(checkpoint, "commits")):
        os.remove(os.path.join(checkpoint, "commits", name))
    assert run(checkpoint) == {"good": 2, "room": 1}
    spark.createDataFrame([("good view", "2", "a", "b", "c")], rows).write.mode("append").parquet(source)
    assert run(checkpoint) == {"good": 3, "room": 1, "view": 1}
    # Another checkpoint stands for another query, which adds what it reads.
    assert run(os.path.join(scratch, "other")) == {"good": 6, "room": 2, "view": 2}


def _frames(spark, rows):
    """Made-up frames from (frame_id, camera, captured minute, minutes until received, people or None)."""
    base = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    at = lambda minutes: base + timedelta(minutes=minutes)
    people = lambda n: None if n is None else [(0, 0.9, 1.0, 1.0, 2.0, 2.0)] * n + [(7, 0.9, 1.0, 1.0, 2.0, 2.0)]
    return spark.createDataFrame([(i, c, at(m), at(m + late), b"x", people(n)) for i, c, m, late, n in rows], FRAME_SCHEMA)


def _minutes(value):
    return None if value is None else round((value - datetime(2025, 6, 2, 10, 0)).total_seconds() / 60, 6)


def _run_by_file(spark, files, start):
    """Stop and restart the stream for every arrival file; the last one holds only a frame that closes everything."""
    scratch = tempfile.mkdtemp(prefix="frames-", dir="/tmp")
    source, sink, checkpoint = (os.path.join(scratch, d) for d in ("source", "sink", "checkpoint"))
    for i, rows in enumerate([*files, [(999, "zz-end", 5000, 0, 1)]]):
        _frames(spark, rows).coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
        streams.run_to_end(start(read_table_stream(spark, source + "/*", "camera_frames"), sink), checkpoint)
    return spark.read.parquet(sink).filter("camera_id <> 'zz-end'")


ARRIVALS = [
    [(1, "a", 0, 0, 1), (2, "a", 29.9999, 0, 3), (3, "b", 0, 0, 2), (4, "b", 30, 0, 1), (5, "c", 1, 0, 0)],
    [(6, "a", 90, 0, 1), (2, "a", 29.9999, 0, 3), (7, "a", 75, 0, None), (8, "b", 100, 0, 1), (9, "b", 145, 0, 1)],
    [(10, "a", 59, 55, 2), (11, "a", 88, 30, 2), (12, "b", 122, 59, 1), (6, "a", 90, 0, 1)],  # late, and delivered again
]


@pytest.mark.parametrize("files", [ARRIVALS, [sum(ARRIVALS, [])]], ids=["three runs", "one run"])
def test_presence_periods_merge_as_late_frames_arrive(spark, files):
    got = _run_by_file(spark, files, streams.presence_stream).collect()
    assert sorted((r.camera_id, _minutes(r.started_at), _minutes(r.ended_at), r.n_frames, r.max_people) for r in got) == [
        ("a", 0, 90, 5, 3),  # frames 10 and 11 joined two periods
        ("b", 0, 0, 1, 2), ("b", 30, 30, 1, 1),  # exactly 30 minutes apart
        ("b", 100, 145, 3, 1),
    ]


@pytest.mark.parametrize("split", [1, 3])
def test_silences_shrink_as_late_frames_arrive(spark, split):
    rows = [
        (1, "a", 0, 0, 1), (2, "b", 5, 0, None), (3, "a", 15, 0, 0), (4, "b", 60, 0, 1),
        (5, "a", 61, 0, 1), (6, "b", 30, 45, 1), (7, "a", 30, 61, 1), (8, "b", 80, 0, 1), (1, "a", 0, 0, 1), (9, "c", 70, 0, 1),
        (10, "b", 85, 0, 1), (11, "c", 66, 20, 1),
    ]
    size = len(rows) // split
    files = [rows[i : i + size] for i in range(0, len(rows), size)]
    periods = _run_by_file(spark, files, streams.camera_activity_stream)
    got = [(r.camera_id, _minutes(r.silent_from), _minutes(r.back_at)) for r in streams.silences(periods).collect()]
    # Frame 7 came too late to count; frame 6 splits a silence; camera c stopped exactly 15 minutes before the last frame.
    assert sorted(got, key=str) == [("a", 15, 61), ("a", 61, None), ("b", 30, 60), ("b", 5, 30), ("b", 60, 80)]


@pytest.mark.parametrize("ahead", ["captures", "results", "none"])
def test_frames_without_a_result_in_time(spark, ahead):
    base = datetime(2025, 6, 2, 10, 0, tzinfo=timezone.utc)
    at = lambda minutes: base + timedelta(minutes=minutes)
    captures = [(i, "a", at(10 * i)) for i in range(8)] + [(3, "a", at(30))]
    # In time, exactly in time, late, late and in time, twice; frames 5 and 6 have no result.
    results = [(0, at(1)), (1, at(15)), (2, at(26)), (3, at(36)), (3, at(34)), (4, at(41)), (4, at(41)), (7, at(70))]
    parts = {"captures": [captures[:4], captures[4:], []], "results": [results[:4], results[4:], []]}
    if ahead != "none":
        parts[ahead] = [sum(parts[ahead], []), [], []]
    parts["captures"].append([(99, "zz-end", at(5000))])
    parts["results"].append([(99, at(5000))])
    schemas = {"captures": "frame_id long, camera_id string, captured_at timestamp", "results": "frame_id long, received_at timestamp"}
    scratch = tempfile.mkdtemp(prefix="answers-", dir="/tmp")
    for i in range(4):
        for name, schema in schemas.items():
            spark.createDataFrame(parts[name][i], schema).coalesce(1).write.parquet(f"{scratch}/{name}/part-{i}")
        both = [spark.readStream.schema(schema).parquet(f"{scratch}/{name}/*") for name, schema in schemas.items()]
        streams.run_to_end(streams.unanswered_frames_stream(*both, f"{scratch}/sink"), f"{scratch}/checkpoint")
    assert sorted(r.frame_id for r in spark.read.parquet(f"{scratch}/sink").collect()) == [2, 5, 6]
