"""Incremental jobs with Structured Streaming.

Every query keeps a checkpoint, so a stop and restart resumes from the last committed offsets and
state.  Running totals (per movie, per word, per month) need no state: each micro-batch stores its own
sums as a part of the table, and readers add the parts up (see ``tessera.sources.parts``).  Results that
wait for late rows use event time and watermarks, and go to Parquet file sinks, which commit each
batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tessera.functions.frames import PERSON_CLASS, people_boxes, people_count
from tessera.functions.text import tokens
from tessera.functions.time import utc_month, utc_year
from tessera.plans.frames import (
    Detector,
    decode_messages,
    detect_objects,
    parse_result_messages,
    readable,
    result_messages,
)
from tessera.plans.ratings import UNKNOWN_TITLE
from tessera.plans.reviews import review_rows
from tessera.sources.frames import write_topic
from tessera.sources.parts import each_batch, one_per_key, read_parts, totals, write_part


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (the batch-like way to drive a stream)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _rating_sums(ratings: DataFrame) -> DataFrame:
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"))


def movie_stats_stream(ratings: DataFrame, path: str) -> DataStreamWriter:
    """Store the rating sum and count per movie of every micro-batch."""
    return ratings.writeStream.foreachBatch(each_batch(path, _rating_sums))


def merge_rating_file(ratings: DataFrame, path: str, name: str) -> None:
    """Add the rating sums and counts of one file, known by ``name``; loading it again adds nothing."""
    write_part(_rating_sums(ratings), path, name)


def movie_sums(spark: SparkSession, path: str) -> DataFrame:
    """Per movie, over all stored parts: ratings, their sum and their mean."""
    return totals(read_parts(spark, path), ["movie_id"]).withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))


def movie_stats(spark: SparkSession, path: str, movies: DataFrame) -> DataFrame:
    """The running statistics with titles; movies that aren't listed are titled as unknown."""
    titles = movies.select("movie_id", "title", F.lit(True).alias("_known"))
    title = F.when(F.col("_known"), F.col("title")).otherwise(F.lit(UNKNOWN_TITLE)).alias("title")
    return movie_sums(spark, path).join(titles, "movie_id", "left").select("movie_id", title, "avg_rating", "n_ratings")


def word_count_stream(reviews: DataFrame, path: str) -> DataStreamWriter:
    """Store the occurrences of every review token in each micro-batch."""

    def count(batch: DataFrame) -> DataFrame:
        words = review_rows(batch).select(F.explode(tokens("review")).alias("word"))
        return words.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))

    return reviews.writeStream.foreachBatch(each_batch(path, count))


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    return totals(read_parts(spark, path), ["word"])


def orders_month_stream(orders: DataFrame, path: str) -> DataStreamWriter:
    """Store the order rows per UTC purchase (year, month) of each micro-batch; null times form one key."""
    ts = F.col("order_purchase_timestamp")

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_year(ts).alias("year"), utc_month(ts).alias("month")).agg(F.count("order_id").alias("total_orders"))

    return orders.writeStream.foreachBatch(each_batch(path, count))


def orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    return totals(read_parts(spark, path), ["year", "month"])


def _people(frames: DataFrame, class_id: int) -> DataFrame:
    return frames.select(
        "frame_id", "camera_id", "captured_at",
        people_count("detections", class_id).alias("count"),
        people_boxes("detections", class_id).alias("boxes"),
    )


def store_people_stream(frames: DataFrame, path: str, class_id: int = PERSON_CLASS) -> DataStreamWriter:
    """Store the people in every readable frame, in folders by the UTC day of capture.

    The stream remembers no frames.  Re-delivered ones, however late, land in the folder of the same
    day, where ``stored_people`` finds them.
    """

    def shape(batch: DataFrame) -> DataFrame:
        day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / 86_400_000_000).cast("int"))
        people = _people(readable(batch), class_id).withColumn("captured_on", day).drop("captured_at")
        return people.dropDuplicates(["frame_id"]).withColumn("stored_at", F.current_timestamp())

    return frames.writeStream.foreachBatch(each_batch(path, shape, ["captured_on"]))


def stored_people(spark: SparkSession, path: str, latest: bool = False) -> DataFrame:
    """One row per frame: the first one stored, or the latest if results may be corrected later.

    Filters on ``captured_on`` are pushed down, so only the folders of those days are read.
    """
    return one_per_key(read_parts(spark, path), ["captured_on", "frame_id"], "stored_at", latest)


def minute_windows_stream(
    frames: DataFrame, sink: str, lateness: str = "2 hours", class_id: int = PERSON_CLASS
) -> DataStreamWriter:
    """Per camera and capture minute: frames, total and peak people, by event time.

    The watermark trails the newest capture time by ``lateness``; a frame arriving later
    than that after capture would be dropped, so it must exceed the longest delivery delay.
    Replays are de-duplicated within the same watermark, and a minute is written once the
    watermark passes its end (append mode), so the sink only ever holds closed windows.
    """
    rows = readable(frames.withWatermark("captured_at", lateness)).dropDuplicatesWithinWatermark(["frame_id"])
    windows = _people(rows, class_id).groupBy("camera_id", F.window("captured_at", "1 minute")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("count").cast("long").alias("total_people"),
        F.max("count").alias("max_people"),
    )
    closed = windows.select(
        "camera_id", F.col("window.start").alias("minute_start"), "n_frames", "total_people", "max_people"
    )
    return closed.writeStream.format("parquet").option("path", sink).outputMode("append")


def detected_people(
    messages: DataFrame, make_detector: Callable[[], Detector], class_id: int = PERSON_CLASS
) -> DataFrame:
    """Per-frame people results (frame_id, count, boxes) from a stream of frame messages.

    Messages are decoded (bad JSON or base64 gives an unreadable frame, not a failure),
    caller's detector runs in Arrow batches inside each task, and people are counted with
    the same expressions as the batch analyses.  Unreadable frames give no result.  A frame that is
    delivered again gives its result again; the table that stores the results settles that.
    """
    decoded = decode_messages(messages).filter(F.col("frame_id").isNotNull())
    detected = detect_objects(decoded, make_detector)
    return readable(detected).select(
        "frame_id",
        people_count("detections", class_id).alias("count"),
        people_boxes("detections", class_id).alias("boxes"),
    )


def _stamped(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["frame_id"]).withColumn("stored_at", F.current_timestamp())


def stored_results(spark: SparkSession, path: str) -> DataFrame:
    """The first result stored for every frame."""
    return one_per_key(read_parts(spark, path), ["frame_id"], "stored_at", latest=False)


def people_counting_stream(
    messages: DataFrame, make_detector: Callable[[], Detector], path: str, class_id: int = PERSON_CLASS
) -> DataStreamWriter:
    """From frame messages to stored people results with a storage time, in one query."""
    return detected_people(messages, make_detector, class_id).writeStream.foreachBatch(each_batch(path, _stamped))


def publish_people_stream(
    messages: DataFrame, make_detector: Callable[[], Detector], servers: str, topic: str, checkpoint: str
):
    """The processing stage of the chained pipeline: detect people in frame messages and
    publish one result message per frame to the detections topic (at least once; the storage
    stage drops re-deliveries by frame id)."""
    return write_topic(result_messages(detected_people(messages, make_detector)), servers, topic, checkpoint)


def store_result_messages_stream(messages: DataFrame, path: str) -> DataStreamWriter:
    """The storage stage of the chained pipeline: per-frame results read from the detections
    topic are parsed, stamped with the storage time and stored; ``stored_results`` reads them."""
    results = parse_result_messages(messages).filter(F.col("count").isNotNull())
    return results.writeStream.foreachBatch(each_batch(path, _stamped))


def activity_periods(frames: DataFrame, gap: str, lateness: str, class_id: int = PERSON_CLASS) -> DataFrame:
    """Periods per camera in which frames follow each other within ``gap`` (``gap`` itself included).

    Columns: ``camera_id, started_at, ended_at, n_frames, max_people``.  The watermark trails the newest
    capture by ``lateness``, which must exceed the longest delivery delay; a late frame extends a period
    or joins two.  A period comes out once, when no frame can change it any more.
    """
    timed = frames.withWatermark("captured_at", lateness).dropDuplicatesWithinWatermark(["frame_id"])
    counted = timed.select("camera_id", "captured_at", people_count("detections", class_id).alias("count"))
    periods = counted.groupBy("camera_id", F.session_window("captured_at", gap)).agg(
        F.min("captured_at").alias("started_at"),
        F.max("captured_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_frames"),
        F.max("count").alias("max_people"),
    )
    return periods.drop("session_window")


def presence_stream(frames: DataFrame, sink: str, lateness: str = "2 hours", class_id: int = PERSON_CLASS) -> DataStreamWriter:
    """Periods of people's presence: frames with people, each less than 30 minutes after the one before."""
    present = frames.filter(F.exists("detections", lambda d: d["cls"] == class_id))
    periods = activity_periods(present, "29 minutes 59 seconds 999999 microseconds", lateness, class_id)
    return periods.writeStream.format("parquet").option("path", sink).outputMode("append")


def camera_activity_stream(frames: DataFrame, sink: str, lateness: str = "2 hours", ignored: str = "1 hour") -> DataStreamWriter:
    """Periods in which a camera sent a frame at least every 15 minutes; ``silences`` reads them.

    Frames received more than ``ignored`` after their capture don't count.
    """
    in_time = frames.filter(F.col("received_at") <= F.col("captured_at") + F.expr(f"INTERVAL {ignored}"))
    periods = activity_periods(in_time, "15 minutes", lateness).drop("n_frames", "max_people")
    return periods.writeStream.format("parquet").option("path", sink).outputMode("append")


def silences(periods: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """``camera_id, silent_from, back_at`` between a camera's periods, and after its last one.

    A camera that stopped is silent if another one was active more than ``gap`` later; then ``back_at`` is null.
    """
    latest = periods.agg(F.max("ended_at").alias("ended_at")).scalar()
    back = F.lead("started_at").over(Window.partitionBy("camera_id").orderBy("started_at"))
    return periods.select("camera_id", F.col("ended_at").alias("silent_from"), back.alias("back_at")).filter(
        F.col("back_at").isNotNull() | (latest > F.col("silent_from") + F.expr(f"INTERVAL {gap}"))
    )


def unanswered_frames_stream(
    captures: DataFrame, results: DataFrame, sink: str, limit: str = "5 minutes", lateness: str = "1 hour"
) -> DataStreamWriter:
    """Frames for which no detector result came within ``limit`` of the capture.

    ``captures`` has ``frame_id, camera_id, captured_at`` and ``results`` has ``frame_id, received_at``.
    Each stream may be out of order by ``lateness``; either may run ahead of the other, as Spark's
    watermark follows the slower one.  A result stamped more than ``lateness`` before the capture is no
    answer to it, so results are forgotten after a while, too.
    """
    asked = captures.withWatermark("captured_at", lateness).dropDuplicatesWithinWatermark(["frame_id"])
    given = results.select(F.col("frame_id").alias("answered_id"), "received_at").withWatermark("received_at", lateness)
    in_time = F.expr(
        f"answered_id = frame_id AND received_at <= captured_at + INTERVAL {limit} AND received_at >= captured_at - INTERVAL {lateness}"
    )
    missing = asked.join(given, in_time, "left_outer").filter(F.col("answered_id").isNull())
    return missing.select("frame_id", "camera_id", "captured_at").writeStream.format("parquet").option("path", sink).outputMode("append")
