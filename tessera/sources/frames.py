"""Frame sources: image files in a folder, and message topics.

Frames stored as files (one JPEG per frame, named ``<frame_id>.jpg``) are read with Spark's
``binaryFile`` source, in batch or as a stream of newly arriving files.  Message topics use
the Kafka source and sink, which need the ``spark-sql-kafka`` package on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _frames_from_files(files: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1)
    return files.select(
        name.try_cast("long").alias("frame_id"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("image"),
    )


def read_frame_files(spark: SparkSession, folder: str, pattern: str = "*.jpg") -> DataFrame:
    """(frame_id, received_at, image) for each image file of a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return _frames_from_files(files)


def read_frame_files_stream(spark: SparkSession, folder: str, pattern: str = "*.jpg") -> DataFrame:
    """The same, as a stream: each new file in the folder becomes one frame."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .load(folder)
    )
    return _frames_from_files(files)


def topic_options(servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of a Kafka source reading ``topic`` from the start of what the broker keeps.

    A query that asks for offsets the broker has dropped fails, as Spark does by default.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A topic as a stream of (key, value) strings plus its partition and offset.

    A message without a key gets ``<topic>-<partition>-<offset>`` as its key, which names it
    uniquely and stays the same when the message is read again.
    """
    raw = spark.readStream.format("kafka").options(**topic_options(servers, topic, starting_offsets)).load()
    key = F.coalesce(
        F.col("key").cast("string"),
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")),
    )
    return raw.select(key.alias("key"), F.col("value").cast("string").alias("value"), "partition", "offset")


def topic_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Stream (key, value) messages to a topic; delivery is at least once, so consumers must
    treat the key as the identity of a message (the stored tables upsert by it)."""
    return (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .options(**topic_sink_options(servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )
