"""Review text: lower-casing and tokenizing, as column expressions (JVM-side, codegen'd)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, double quote, comma, '(', ')' and '*'.
# Everything else (full stops, '!', ';', tabs, newlines, emoji) stays inside a token.
TOKEN_DELIMITERS = ' ",()*'


def token_pattern(delimiters: str = TOKEN_DELIMITERS) -> str:
    """Regular expression matching one token: a maximal run of non-delimiter characters."""
    escaped = "".join("\\" + c if c in "\\]^-[" else c for c in delimiters)
    return f"[^{escaped}]+"


def tokens(text: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Array of the lower-cased tokens of ``text``; null text gives null, which explodes to nothing."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(column), F.lit(token_pattern(delimiters)), 0)


def token_count(text: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Number of tokens, 0 for null or empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), F.size(tokens(column, delimiters))).otherwise(F.lit(0))


def split_pieces(text: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator and drop empty pieces; null gives an empty array."""
    column = F.col(text) if isinstance(text, str) else text
    pieces = F.split(column, re.escape(sep))
    return F.coalesce(F.filter(pieces, lambda p: p != F.lit("")), F.array().cast("array<string>"))


def strip_blanks(text: Column | str) -> Column:
    """Remove surrounding spaces, tabs, CR and LF (plain ``trim`` only removes spaces)."""
    column = F.col(text) if isinstance(text, str) else text
    return F.btrim(column, F.lit(" \t\r\n"))
