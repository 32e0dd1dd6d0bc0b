"""Cleaning of free-text review scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_score(raw: Column | str, low: int = 1, high: int = 5) -> Column:
    """The first run of ASCII digits as an int, kept only if it fits 32 bits and lies in [low, high].

    ``'5 stars'`` -> 5, ``'4.7'`` -> 4, ``'-3'`` -> 3, ``' 4 '`` -> 4, ``'03/01/2024'`` -> 3;
    ``'10'``, ``'0'``, ``'abc'``, ``'99999999999'``, empty and null give null.  ``try_cast``
    keeps this lenient under ANSI mode, where a plain cast of bad text fails the job.
    """
    column = F.col(raw) if isinstance(raw, str) else raw
    value = F.regexp_extract(column, "[0-9]+", 0).try_cast("int")
    return F.when(value.between(low, high), value)
