import base64
import json
import os
from datetime import datetime, timezone

import pytest

from tessera.jobs import frames as jobs
from tessera.plans import frames as plans

from .oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.people_per_frame, plans.PEOPLE_PER_FRAME_SQL),
    (jobs.people_per_camera_minute, plans.PEOPLE_PER_CAMERA_MINUTE_SQL),
    (jobs.peak_people_by_camera, plans.PEAK_PEOPLE_BY_CAMERA_SQL),
    (jobs.dedupe_frames, plans.DEDUPE_FRAMES_SQL),
    (jobs.ingest_camera_frames, plans.FRAME_TABLE_SQL),
    (jobs.frame_messages, plans.FRAME_MESSAGES_SQL),
    (jobs.detections_per_class, plans.DETECTIONS_PER_CLASS_SQL),
    (jobs.camera_uptime, plans.CAMERA_UPTIME_SQL),
    (jobs.late_frame_share, plans.LATE_FRAME_SHARE_SQL),
]

FRAME_SCHEMA = (
    "frame_id bigint, camera_id string, captured_at timestamp, received_at timestamp, image binary, "
    "detections array<struct<cls:int,conf:double,x1:double,y1:double,x2:double,y2:double>>"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_duck(duck(tables), sql))


def _frames(spark):
    t = datetime(2025, 6, 2, 10, 0, 30, tzinfo=timezone.utc)
    person = (0, 0.9, 1.9, 2.1, 30.7, 40.5)
    edge = (0, 0.8, -0.7, 3.0, 10.0, 20.0)
    chair = (2, 0.7, 5.0, 5.0, 6.0, 6.0)
    return spark.createDataFrame(
        [
            (1, "a", t, t, b"\xff\xd8x", [chair]),
            (2, "a", t, t, b"\xff\xd8y", [person, chair, edge]),
            (2, "a", t, t, b"\xff\xd8y", [person, chair, edge]),
            (3, "b", t, t, None, None),
            (4, "b", t, t, b"", []),
        ],
        FRAME_SCHEMA,
    )


def test_people_boxes_are_truncated_and_ordered(spark):
    got = {r.frame_id: (r["count"], [tuple(b) for b in r.boxes]) for r in plans.people_per_frame(_frames(spark)).collect()}
    assert got == {1: (0, []), 2: (2, [(1, 2, 30, 40), (0, 3, 10, 20)]), 4: (0, [])}


def test_minute_summary_and_peak(spark):
    minutes = {(r.camera_id, r.n_frames, r.total_people, r.max_people) for r in plans.people_per_camera_minute(_frames(spark)).collect()}
    assert minutes == {("a", 2, 2, 2), ("b", 1, 0, 0)}
    peak = {r.camera_id: (r.frame_id, r["count"]) for r in plans.peak_people_by_camera(_frames(spark)).collect()}
    assert peak == {"a": (2, 2), "b": (4, 0)}


def test_messages_round_trip_and_bad_payloads_are_unreadable(spark):
    frames = _frames(spark)
    messages = plans.frame_messages(frames)
    values = {r.key: json.loads(r.value)["image"] for r in messages.collect()}
    assert values["4"] == "" and base64.b64decode(values["2"]) == b"\xff\xd8y" and "3" not in values
    # Made-up damaged messages for the test: not JSON, and not base64.
    bad = spark.createDataFrame([("7", "not json"), ("8", '{"image": "***"}')], "key string, value string")
    # A message read from a topic without a key, named by topic, partition and offset.
    keyless = spark.createDataFrame([("frames-0-17", '{"image": "/9h5"}')], "key string, value string")
    decoded = plans.decode_messages(messages.unionByName(bad).unionByName(keyless))
    back = {r.frame_id: r.image for r in decoded.collect()}
    assert back[2] == bytearray(b"\xff\xd8y") and back[7] is None and back[8] is None
    assert len(back) == 6 and None not in back


def test_distributed_detector_runs_once_per_task(spark):
    def make_detector():
        def detect(images):
            return [None if not img or img[:2] != b"\xff\xd8" else [{"cls": 0, "conf": 1.0, "x1": 0.0, "y1": 0.0, "x2": float(len(img)), "y2": 1.0}] for img in images]
        return detect

    rows = plans.detect_objects(_frames(spark), make_detector, batch_rows=2).collect()
    got = {r.frame_id: r.detections for r in rows}
    assert len(rows) == 5 and got[3] is None and got[4] is None and got[2][0]["x2"] == 3.0


def test_uptime_gaps_cross_minutes_and_skip_unreadable_frames(spark):
    from datetime import timedelta

    t0 = datetime(2025, 6, 2, 10, 0, 10, tzinfo=timezone.utc)
    seen = [(0, 0.9, 1.0, 1.0, 2.0, 2.0)]
    rows = [
        (1, "a", t0, t0, b"x", seen),
        (2, "a", t0 + timedelta(seconds=20), t0, b"x", seen),
        (2, "a", t0 + timedelta(seconds=20), t0, b"x", seen),  # replay
        (3, "a", t0 + timedelta(minutes=3), t0, b"x", []),
        (4, "a", t0 + timedelta(minutes=4), t0, None, None),  # unreadable, not counted
        (5, "b", t0 + timedelta(days=1), t0, b"x", seen),
    ]
    got = {(r.camera_id, str(r.day)): (r.active_minutes, r.n_frames, r.longest_gap_seconds)
           for r in plans.camera_uptime(spark.createDataFrame(rows, FRAME_SCHEMA)).collect()}
    assert got == {("a", "2025-06-02"): (2, 3, 160.0), ("b", "2025-06-03"): (1, 1, None)}



def test_result_messages_round_trip_through_the_detections_topic(spark):
    results = plans.people_per_frame(_frames(spark))
    messages = plans.result_messages(results)
    back = plans.parse_result_messages(messages)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(results.select("frame_id", "count", "boxes")))
    # A made-up damaged message: it keeps its identity and yields nulls instead of failing.
    bad = plans.parse_result_messages(spark.createDataFrame([("9", "{oops")], "key string, value string")).collect()
    assert [(r.frame_id, r["count"], r.boxes) for r in bad] == [(9, None, None)]
