"""Whole-column text work in numpy: slices of Arrow text, words, rolling hashes.

Spark hands each task Arrow batches.  The functions here work on the bytes of
many texts at once, so no loop runs per character or per word in Python.
Batches are cut into slices of about ``SLICE_BYTES`` to bound memory; a text is
never cut, so a longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Slice:
    """Some texts: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of text ``i``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; a null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    all_bytes = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return all_bytes[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], id_name: str, text_name: str, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of Arrow batches, in slices of about ``most`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(id_name).to_numpy(zero_copy_only=False)
        data, offsets = column_bytes(batch.column(text_name))
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
            yield Slice(ids[first:last], data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def batch_slices(batch: pa.RecordBatch, text_name: str, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of one batch, with row numbers as ids, so that ids of any type and nulls can be taken from the batch."""
    numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(text_name)], ["row", "text"])
    return slices([numbered], "row", "text", most)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.ones(1, np.uint64)
        for b in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(base, 1 << b, 1 << 64))])
        out.append(p)
    return out[0], out[1]


class Rolling:
    """Hashes of any stretch of ``data`` in constant time, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(max(20, int(len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on, without the final mixing."""
        n = len(self._sums) - width
        return (self._sums[width:] - self._sums[:n]) * self._down[:n] if n > 0 else np.zeros(0, np.uint64)


# Separators of words: space, tab, newline, vertical tab, form feed, carriage return.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def words(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text index of every word ``[^\\x20\\x09-\\x0D]+``."""
    inside = _IN_WORD[s.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = s.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(s.data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, s.owner(first)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def grams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words inside one text, and the index of its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total = total * np.uint64(_MULTIPLIER) + hashes[j : j + count]
    at = np.flatnonzero(owner[:count] == owner[n - 1 :])
    return mix(total[at]), at


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """``best`` of every ``width`` neighbouring values, in about log2(width) passes."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = best(out[:-step], out[step:])
        done += step
    return out
