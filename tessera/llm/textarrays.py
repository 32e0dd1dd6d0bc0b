"""Vectorised reading of Arrow text columns: word hashes and byte n-gram counts without a loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19  # some 50 times as much memory is needed while the words of a piece are hashed
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive rows: row ``i`` owns words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray  # 64-bit hash of each word, A-Z lower-cased
    offsets: np.ndarray
    starts: np.ndarray  # byte position of each word within its row's text
    ends: np.ndarray


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows one after another, and where each row starts (one more entry at the end)."""
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def pieces(text: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text; a longer row is a piece of its own."""
    _, at = text_bytes(text)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(1 << max(n - 1, 1).bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held[:n]


def words(text: pa.Array) -> Words:
    """Find and hash the words (runs of bytes other than ASCII white space) of every row."""
    raw, at = text_bytes(text)
    n = len(raw)
    solid = ~_SPACE[raw]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]
    first[edge] = solid[edge]
    last[edge - 1] = solid[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=total[1:])
    hashes = mix64((total[ends] - total[starts]) * _power(_INVERSE, n)[starts] if n else total[:0])
    offsets = np.searchsorted(starts, at)
    base = np.repeat(at[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - base, ends - base)


def gram_counts(text: pa.Array, bins: int, fold_case: bool = True) -> np.ndarray:
    """Counts of hashed three-byte sequences per row, as an array of rows by ``bins``."""
    raw, at = text_bytes(text)
    raw = (_LOWER[raw] if fold_case else raw).astype(np.uint32)
    code = raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16) if len(raw) > 2 else raw[:0]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(33 - bins.bit_length())
    out = np.zeros((len(at) - 1, bins), dtype=np.float32)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        if b - a > 2:
            out[i] = np.bincount(code[a : b - 2], minlength=bins)
    return out


def span_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash for every run of neighbouring values from a start to a stop; mix it before comparing by size."""
    n = len(hashes)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _power(_BASE, n), out=total[1:])
    return (total[stops] - total[starts]) * _power(_INVERSE, n)[starts]


def running_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring values; mix it before comparing by size."""
    n = len(hashes)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * _power(_BASE, n), out=total[1:])
    return (total[size:] - total[:-size]) * _power(_INVERSE, n)[: n - size + 1]
