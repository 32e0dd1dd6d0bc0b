"""Camera-frame analyses: messages, distributed detection, people counts per frame and camera.

Per-frame work (filtering person boxes, truncating corners, counting) is a set of array
expressions evaluated in place, with no shuffle.  Replayed frames are identical rows with the
same ``frame_id``, so a whole-row ``distinct`` removes them.  It runs after the image bytes
have been projected away (the shuffle moves a few dozen bytes per frame, not the JPEG), and
unlike ``dropDuplicates`` on the id it stays a hash aggregation with map-side combining:
strings and arrays are fine as grouping keys but not as ``first()`` buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.frames import BOX, PERSON_CLASS, people_boxes, people_count
from tessera.functions.time import seconds_between, utc_minute_start
from tessera.sources.tables import DETECTION

PEOPLE_COLUMNS = ["frame_id", "camera_id", "count", "boxes"]


def readable(frames: DataFrame) -> DataFrame:
    """Frames the detector could read (non-null detections)."""
    return frames.filter(F.col("detections").isNotNull())


def people_results(frames: DataFrame, class_id: int = PERSON_CLASS) -> DataFrame:
    """One row per distinct readable frame: frame_id, camera_id, captured_at, count, boxes."""
    return (
        readable(frames)
        .select(
            "frame_id", "camera_id", "captured_at",
            people_count("detections", class_id).alias("count"),
            people_boxes("detections", class_id).alias("boxes"),
        )
        .distinct()
    )


def people_per_frame(frames: DataFrame, class_id: int = PERSON_CLASS) -> DataFrame:
    """Number of people and their integer boxes per distinct readable frame."""
    return people_results(frames, class_id).select(*PEOPLE_COLUMNS)


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per frame id, all columns unchanged (null images and detections kept).

    Rows sharing a frame id are identical copies.  Repeated ids are found from the id column
    alone; frames that came once pass straight through, so only replayed images are grouped.
    """
    repeated = frames.groupBy("frame_id").count().filter("count > 1").select(F.col("frame_id").alias("_id"))
    same = F.col("frame_id").eqNullSafe(F.col("_id"))
    once = frames.join(repeated, same, "left_anti")
    return once.union(frames.join(repeated, same, "left_semi").dropDuplicates(["frame_id"]))


def frame_table(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(frames, quarantine): distinct readable frames with object count and delivery lag, and
    the distinct frames the detector could not read."""
    slim = frames.select(
        "frame_id", "camera_id", "captured_at", "received_at",
        F.size("detections").alias("n_objects"), F.col("detections").isNull().alias("_unreadable"),
    ).distinct()
    good = slim.filter(~F.col("_unreadable")).select(
        "frame_id", "camera_id", "captured_at", "received_at", "n_objects",
        seconds_between("captured_at", "received_at").alias("lag_seconds"),
    )
    bad = slim.filter(F.col("_unreadable")).select("frame_id", "camera_id", "captured_at", "received_at")
    return good, bad


def people_per_camera_minute(frames: DataFrame, class_id: int = PERSON_CLASS) -> DataFrame:
    """Per camera and UTC capture minute: frames, total people and peak people."""
    return summarize_minutes(people_results(frames, class_id))


def summarize_minutes(results: DataFrame) -> DataFrame:
    """Per (camera_id, minute_start) totals over per-frame people results."""
    return results.groupBy("camera_id", utc_minute_start("captured_at").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("count").cast("long").alias("total_people"),
        F.max("count").alias("max_people"),
    )


def peak_people_by_camera(frames: DataFrame, class_id: int = PERSON_CLASS) -> DataFrame:
    """Per camera, the frame with most people; ties to the earliest capture, then lowest id.

    The minimum of (-count, captured_at, frame_id) is an ordinary mergeable aggregate, so a
    camera sending a tenth of all frames is reduced map-side like any other.
    """
    best = people_results(frames, class_id).groupBy("camera_id").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), "captured_at", "frame_id")).alias("b")
    )
    return best.select(
        "camera_id", F.col("b.frame_id").alias("frame_id"), F.col("b.captured_at").alias("captured_at"),
        (-F.col("b.neg")).alias("count"),
    )


def frame_messages(frames: DataFrame) -> DataFrame:
    """One (key, value) message per frame with an image: key is the frame id in decimal,
    value is ``{"image": <base64 of the bytes>}`` with no line breaks."""
    encoded = F.regexp_replace(F.base64("image"), "[\\r\\n]", "")
    return frames.filter(F.col("image").isNotNull()).select(
        F.col("frame_id").cast("string").alias("key"),
        F.to_json(F.struct(encoded.alias("image"))).alias("value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """(frame_id, image) from frame messages; a value that is not JSON or not base64 gives a
    null image, which the detector reports as unreadable instead of failing the job.

    A decimal key is the frame id.  Any other key (such as ``<topic>-<partition>-<offset>``
    for a message sent without one) becomes a stable 64-bit hash of itself, so every message
    keeps an identity and replays of it de-duplicate.
    """
    key = F.col("key").cast("string")
    payload = F.from_json(F.col("value").cast("string"), "image string")
    return messages.select(
        F.coalesce(key.try_cast("long"), F.xxhash64(key)).alias("frame_id"),
        F.try_to_binary(payload["image"], F.lit("base64")).alias("image"),
    )


RESULT_PAYLOAD = f"count int, boxes array<{BOX}>"


def result_messages(results: DataFrame) -> DataFrame:
    """Per-frame people results as (key, value) messages for the detections topic: the key is
    the frame id in decimal, the value ``{"count": n, "boxes": [{"x1": .., ...}, ...]}``."""
    return results.select(
        F.col("frame_id").cast("string").alias("key"),
        F.to_json(F.struct("count", "boxes")).alias("value"),
    )


def parse_result_messages(messages: DataFrame) -> DataFrame:
    """(frame_id, count, boxes) back from detections-topic messages, for the storage stage.
    A value that is not a valid result gives null count and boxes rather than a failure."""
    payload = F.from_json(F.col("value").cast("string"), RESULT_PAYLOAD)
    key = F.col("key").cast("string")
    return messages.select(
        F.coalesce(key.try_cast("long"), F.xxhash64(key)).alias("frame_id"),
        payload["count"].alias("count"),
        payload["boxes"].alias("boxes"),
    )


DETECTIONS_SCHEMA = f"frame_id bigint, detections array<{DETECTION}>"

# A detector maps a list of encoded images to one result per image: a list of detections
# (dicts with cls, conf, x1, y1, x2, y2) or None when the image cannot be decoded.
Detector = Callable[[list[bytes | None]], list[list[dict] | None]]


def detect_objects(
    frames: DataFrame, make_detector: Callable[[], Detector], batch_rows: int = 64
) -> DataFrame:
    """Apply a caller-supplied detector to every frame image, in Arrow batches.

    ``make_detector`` runs once per task (so model weights load once per partition, not per
    frame) and the detector sees ``batch_rows`` images at a time.  Only frame_id and image
    cross into Python; the result is (frame_id, detections) with null detections for images
    the detector cannot read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for batch in batches:
            for start in range(0, len(batch), batch_rows):
                chunk = batch.iloc[start : start + batch_rows]
                images = [None if v is None else bytes(v) for v in chunk["image"]]
                yield pd.DataFrame({"frame_id": chunk["frame_id"].to_numpy(), "detections": detector(images)})

    return frames.select("frame_id", "image").mapInPandas(run, DETECTIONS_SCHEMA)


def detections_per_class(frames: DataFrame) -> DataFrame:
    """Per camera, UTC capture hour and detector class: objects detected over distinct
    readable frames, frames with at least one such object, and their mean confidence."""
    frames_once = readable(frames).select("frame_id", "camera_id", "captured_at", "detections").distinct()
    objects = frames_once.select(
        "frame_id", "camera_id",
        F.timestamp_micros(
            F.unix_micros("captured_at") - F.pmod(F.unix_micros("captured_at"), F.lit(3_600_000_000))
        ).alias("hour_start"),
        F.explode("detections").alias("d"),
    )
    return objects.groupBy("camera_id", "hour_start", F.col("d.cls").alias("cls")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_distinct("frame_id").alias("n_frames"),
        F.avg("d.conf").alias("avg_conf"),
    )


def camera_uptime(frames: DataFrame) -> DataFrame:
    """Per camera and UTC capture day: minutes with at least one readable frame, readable
    frames, and the longest gap in seconds between consecutive readable frames (null with a
    single frame).

    Gaps are found in two levels so that no window holds more than one camera-minute of frames
    or one camera-day of minutes: first within each minute, then between the last frame of an
    active minute and the first frame of the next active minute.
    """
    frames_once = readable(frames).select("frame_id", "camera_id", "captured_at").distinct()
    micros = F.unix_micros("captured_at")
    timed = frames_once.select(
        "camera_id", micros.alias("t"), utc_minute_start("captured_at").alias("minute_start"),
        F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("day"),
    )
    in_minute = Window.partitionBy("camera_id", "minute_start").orderBy("t")
    minutes = (
        timed.withColumn("_gap", F.col("t") - F.lag("t").over(in_minute))
        .groupBy("camera_id", "day", "minute_start")
        .agg(F.min("t").alias("_first"), F.max("t").alias("_last"), F.count(F.lit(1)).alias("_n"),
             F.max("_gap").alias("_inner"))
    )
    in_day = Window.partitionBy("camera_id", "day").orderBy("minute_start")
    between = F.col("_first") - F.lag("_last").over(in_day)
    return (
        minutes.withColumn("_between", between)
        .groupBy("camera_id", "day")
        .agg(
            F.count(F.lit(1)).alias("active_minutes"),
            F.sum("_n").alias("n_frames"),
            (F.greatest(F.max("_inner"), F.max("_between")) / 1_000_000.0).alias("longest_gap_seconds"),
        )
    )


def late_frame_share(frames: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per camera and UTC capture hour: distinct frames (readable or not), how many arrived more
    than ``late_after_seconds`` after capture, and that share, to watch delivery delays."""
    once = frames.select("frame_id", "camera_id", "captured_at", "received_at").distinct()
    micros = F.unix_micros("captured_at")
    late = seconds_between("captured_at", "received_at") > late_after_seconds
    return (
        once.select(
            "camera_id",
            F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour_start"),
            late.cast("int").alias("_late"),
        )
        .groupBy("camera_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.sum("_late").cast("long").alias("n_late"),
            F.avg("_late").alias("late_share"),
        )
    )


# Reference SQL (DuckDB dialect) over tables registered as views under their own names.

_PEOPLE = "list_filter(detections, lambda d: d.cls = 0)"
_BOXES = (
    f"list_transform({_PEOPLE}, lambda d: {{'x1': CAST(trunc(d.x1) AS INTEGER), "
    "'y1': CAST(trunc(d.y1) AS INTEGER), 'x2': CAST(trunc(d.x2) AS INTEGER), "
    "'y2': CAST(trunc(d.y2) AS INTEGER)})"
)

PEOPLE_PER_FRAME_SQL = f"""
SELECT DISTINCT frame_id, camera_id, CAST(len({_PEOPLE}) AS INTEGER) AS count, {_BOXES} AS boxes
FROM camera_frames WHERE detections IS NOT NULL
"""

PEOPLE_PER_CAMERA_MINUTE_SQL = f"""
WITH f AS (
  SELECT DISTINCT frame_id, camera_id, captured_at, len({_PEOPLE}) AS cnt
  FROM camera_frames WHERE detections IS NOT NULL
)
SELECT camera_id,
       make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 60000000) AS minute_start,
       count(*) AS n_frames, CAST(sum(cnt) AS BIGINT) AS total_people,
       CAST(max(cnt) AS INTEGER) AS max_people
FROM f GROUP BY 1, 2
"""

PEAK_PEOPLE_BY_CAMERA_SQL = f"""
WITH f AS (
  SELECT DISTINCT frame_id, camera_id, captured_at, CAST(len({_PEOPLE}) AS INTEGER) AS cnt
  FROM camera_frames WHERE detections IS NOT NULL
)
SELECT camera_id, frame_id, captured_at, cnt AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY cnt DESC, captured_at, frame_id) AS rn
  FROM f
) WHERE rn = 1
"""

DEDUPE_FRAMES_SQL = "SELECT DISTINCT * FROM camera_frames"

FRAME_TABLE_SQL = """
SELECT DISTINCT frame_id, camera_id, captured_at, received_at,
       CAST(len(detections) AS INTEGER) AS n_objects,
       (epoch_us(received_at) - epoch_us(captured_at)) / 1000000.0 AS lag_seconds
FROM camera_frames WHERE detections IS NOT NULL
"""

FRAME_MESSAGES_SQL = """
SELECT CAST(frame_id AS VARCHAR) AS key, json_object('image', to_base64(image))::VARCHAR AS value
FROM camera_frames WHERE image IS NOT NULL
"""

DETECTIONS_PER_CLASS_SQL = """
WITH f AS (SELECT DISTINCT frame_id, camera_id, captured_at, detections FROM camera_frames
           WHERE detections IS NOT NULL),
o AS (SELECT frame_id, camera_id, captured_at, unnest(detections) AS d FROM f)
SELECT camera_id, make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 3600000000) AS hour_start,
       d.cls AS cls, count(*) AS n_objects, count(DISTINCT frame_id) AS n_frames, avg(d.conf) AS avg_conf
FROM o GROUP BY 1, 2, 3
"""

CAMERA_UPTIME_SQL = """
WITH f AS (
  SELECT DISTINCT frame_id, camera_id, epoch_us(captured_at) AS t FROM camera_frames
  WHERE detections IS NOT NULL
), g AS (
  SELECT camera_id, CAST(make_timestamp(t - t % 86400000000) AS DATE) AS day, t,
         t - t % 60000000 AS minute,
         t - lag(t) OVER (PARTITION BY camera_id, CAST(make_timestamp(t - t % 86400000000) AS DATE) ORDER BY t)
           AS gap
  FROM f
)
SELECT camera_id, day, count(DISTINCT minute) AS active_minutes, count(*) AS n_frames,
       max(gap) / 1000000.0 AS longest_gap_seconds
FROM g GROUP BY 1, 2
"""

LATE_FRAME_SHARE_SQL = """
WITH f AS (SELECT DISTINCT frame_id, camera_id, captured_at, received_at FROM camera_frames)
SELECT camera_id,
       make_timestamp(epoch_us(captured_at) - epoch_us(captured_at) % 3600000000) AS hour_start,
       count(*) AS n_frames,
       CAST(sum(CASE WHEN (epoch_us(received_at) - epoch_us(captured_at)) / 1000000.0 > 60 THEN 1 ELSE 0 END) AS BIGINT)
         AS n_late,
       avg(CASE WHEN (epoch_us(received_at) - epoch_us(captured_at)) / 1000000.0 > 60 THEN 1 ELSE 0 END) AS late_share
FROM f GROUP BY 1, 2
"""
