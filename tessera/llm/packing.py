"""Sorted integers packed into binary columns, so that large key sets cost a few bytes a key to move."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.textarrays import pieces

CHUNK_BYTES = 12 << 20


def pack(sorted_values: np.ndarray) -> bytes:
    """Rising integers as differences, byte plane by byte plane, which shuffles and files compress well.

    The first byte says how many planes the largest difference needs; then comes the first value.
    """
    steps = np.diff(sorted_values).astype("<u8")
    planes = max(1, -(-int(steps.max(initial=0)).bit_length() // 8))
    first = np.asarray(sorted_values[:1]).astype("<i8").tobytes()
    return bytes([planes]) + first + steps.view(np.uint8).reshape(-1, 8)[:, :planes].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    if len(data) == 1:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(data, np.uint8, offset=9).reshape(data[0], -1)
    steps = np.zeros((planes.shape[1] + 1, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8, offset=1)
    steps[1:, : data[0]] = planes.T
    return np.cumsum(steps.view("<i8")[:, 0])


def squeeze(data: bytes) -> bytes:
    """Compress harder than shuffles do, which pays for large columns of packed numbers."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def by_bucket(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice, np.ndarray]]:
    """``codes`` must be sorted by bucket (code modulo ``buckets``), then value."""
    bucket = codes % buckets
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(bucket[a]), slice(a, b), codes[a:b] // buckets


def map_text(docs: DataFrame, schema: str, handle: Callable[[pa.RecordBatch], pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Run ``handle(batch)`` on slices of about ``chunk_bytes`` of text; the text is column 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pieces(batch.column(0), chunk_bytes):
                yield handle(batch.slice(start, stop - start))

    return docs.mapInArrow(run, schema)
