"""Camera-frame jobs over a folder of input tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.config import work_dir
from tessera.plans import frames as plans
from tessera.sources.sinks import write_table
from tessera.sources.tables import Tables


def people_per_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.people_per_frame(Tables(spark, tables_dir).camera_frames)


def people_per_camera_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.people_per_camera_minute(Tables(spark, tables_dir).camera_frames)


def peak_people_by_camera(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.peak_people_by_camera(Tables(spark, tables_dir).camera_frames)


def dedupe_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "frames_dedup")
    write_table(plans.dedupe_frames(Tables(spark, tables_dir).camera_frames), out)
    return spark.read.parquet(out)


def ingest_camera_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames table of distinct readable frames; unreadable ones go to a quarantine table."""
    good, bad = plans.frame_table(Tables(spark, tables_dir).camera_frames)
    out = work_dir(spark, "frames")
    write_table(bad, f"{out}/quarantine")
    write_table(good, f"{out}/frames")
    return spark.read.parquet(f"{out}/frames")


def frame_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frame messages published to a folder sink (one JSON line per message)."""
    out = work_dir(spark, "frame_messages")
    plans.frame_messages(Tables(spark, tables_dir).camera_frames).write.json(out)
    return spark.read.schema("key string, value string").json(out)


def detections_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.detections_per_class(Tables(spark, tables_dir).camera_frames)


def camera_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.camera_uptime(Tables(spark, tables_dir).camera_frames)


def late_frame_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plans.late_frame_share(Tables(spark, tables_dir).camera_frames)
