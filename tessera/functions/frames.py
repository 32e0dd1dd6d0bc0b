"""Per-frame people extraction from a detector's output array (no shuffle, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector class id of a person.
PERSON_CLASS = 0

BOX = "struct<x1:int,y1:int,x2:int,y2:int>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def people_boxes(detections: Column | str, class_id: int = PERSON_CLASS) -> Column:
    """Boxes of the detections of ``class_id``, in their original order, corners truncated
    toward zero (1.9 -> 1, -0.7 -> 0).  Null detections stay null; an empty list gives []."""
    people = F.filter(_col(detections), lambda d: d["cls"] == class_id)
    return F.transform(
        people,
        lambda d: F.struct(
            d["x1"].cast("int").alias("x1"),
            d["y1"].cast("int").alias("y1"),
            d["x2"].cast("int").alias("x2"),
            d["y2"].cast("int").alias("y2"),
        ),
    )


def people_count(detections: Column | str, class_id: int = PERSON_CLASS) -> Column:
    """Number of detections of ``class_id``; null when detections is null."""
    column = _col(detections)
    # Explicit null guard: size(null) is -1 when ANSI mode is off.
    return F.when(column.isNotNull(), F.size(F.filter(column, lambda d: d["cls"] == class_id)))
