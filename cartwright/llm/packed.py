"""Numpy arrays in binary columns, for exchanges with one row per task and bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + sizes[i] - 1`` of all stretches in a row."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def dealt_out(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``bucket`` with the indices of its rows."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    for low, high in zip(edges, [*edges[1:], len(bucket)], strict=True):
        yield int(ordered[low]), order[low:high]


_CODEC = pa.Codec("zstd", 3)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all first bytes of its values before all second bytes and so on."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return len(values).to_bytes(8, "little") + (_CODEC.compress(raw, asbytes=True) if raw else b"")


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All arrays of a column in a row."""
    size, parts = np.dtype(kind).itemsize, [np.zeros(0, kind)]
    for value in column:
        packed = value.as_py()
        if n := int.from_bytes(packed[:8], "little"):
            raw = np.frombuffer(_CODEC.decompress(packed[8:], n * size), np.uint8)
            parts.append(np.ascontiguousarray(raw.reshape(size, n).T).view(kind).ravel())
    return np.concatenate(parts)


def batch_of(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
