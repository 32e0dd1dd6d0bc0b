"""User age bands used by the rating analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-way bands: (inclusive upper age, label); above the last bound is '50+'.
BANDS4 = [(18, "0-18"), (35, "18-35"), (50, "35-50")]
BAND4_LAST = "50+"
BAND4_LABELS = ["0-18", "18-35", "35-50", "50+"]

# Six-way bands: (inclusive upper age, label); above the last bound is '56+'.
BANDS6 = [(17, "Under 18"), (25, "18-25"), (35, "26-35"), (45, "36-45"), (55, "46-55")]
BAND6_LAST = "56+"
BAND6_LABELS = ["Under 18", "18-25", "26-35", "36-45", "46-55", "56+"]


def _band(age: Column, bounds: list[tuple[int, str]], last: str) -> Column:
    expr = None
    for upper, label in bounds:
        expr = F.when(age <= upper, label) if expr is None else expr.when(age <= upper, label)
    # A null age matches no branch and stays null, so it never lands in the open-ended band.
    return expr.when(age.isNotNull(), last)


def band4(age: Column | str) -> Column:
    """``0-18`` (age <= 18), ``18-35``, ``35-50``, ``50+``; null for a null age."""
    return _band(F.col(age) if isinstance(age, str) else age, BANDS4, BAND4_LAST)


def band6(age: Column | str) -> Column:
    """``Under 18`` (< 18), ``18-25``, ``26-35``, ``36-45``, ``46-55``, ``56+``; null for a null age."""
    return _band(F.col(age) if isinstance(age, str) else age, BANDS6, BAND6_LAST)
