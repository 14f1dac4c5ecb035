"""Benchmark items found in documents, whole and with small edits.

An item of m bytes that occurs with at most k edits shares at least
``m + 1 - q * (k + 1)`` of its q-grams with that place, all on diagonals (place in
the document less place in the item) that differ by k at most.  So shared q-grams
are counted in bands of diagonals, each band overlapping the next by half, and
only bands that reach the bound go to a banded alignment, which decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwright.llm.tables import written
from cartwright.llm.vectors import Slice, batch_slices, lower_ascii
from cartwright.operators.joins import maybe_broadcast

# Long q-grams are rare, but an item of less than 50 bytes can lose all of them to a tenth of edits; shorter ones then remain.
Q = 8
SHORT_Q = 5
SHORT_BYTES = 50
EDIT_SHARE = 0.1
PAIRS_AT_ONCE = 1 << 21
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def fold(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1; lengths stay."""
    out = lower_ascii(data)
    if len(data) > 1:
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][accented] += 32
    return out


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes (8 at most) from each position on, as one number."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8 - q, np.uint8)])
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64).ravel()
    return eight & np.uint64((1 << 8 * q) - 1)


@dataclass
class Items:
    """Benchmark items prepared for search by their q-grams of ``q`` bytes."""

    ids: list
    texts: list[np.ndarray]
    q: int = Q

    def __post_init__(self) -> None:
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (EDIT_SHARE * lengths).astype(np.int64)
        self.bounds = np.maximum(lengths + 1 - self.q * (self.edits + 1), 1)
        # No occurrence, with the q-grams of its band, is longer than this.
        self.reach = int((lengths + 4 * (self.edits + 1)).max(initial=0)) + self.q
        self.width = 2 * (self.edits + 1)
        per_item = [_grams(t, self.q) for t in self.texts]
        grams = np.concatenate([*per_item, np.zeros(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(per_item)), [len(g) for g in per_item])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in per_item), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(self.grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)] = True


def align(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into a stretch of ``region``, and that stretch's end.

    The stretch may start anywhere.  Cell (i, j) stands for i bytes of the item and
    ``i + j - most`` bytes of the region, so ``most`` edits stay inside the band.
    Beyond ``most`` edits the result is ``most + 1``.
    """
    width = len(region) - len(item) + 2 * most + 1
    if width <= 0:
        return most + 1, 0
    steps = np.arange(width)
    row = np.where(steps >= most, 0, most + 1)
    padded = np.concatenate([np.full(most, -1, np.int16), region.astype(np.int16), np.full(most + 1, -1, np.int16)])
    for i, byte in enumerate(item):
        new = row + (padded[i : i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return most + 1, 0
    # Cells beyond the region's end stand for bytes of the item that have no partner.
    best = int(np.argmin(row))
    return int(row[best]), min(len(region), len(item) + best - most)


def _shortened(data: np.ndarray, offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Texts with runs of one byte cut to ``most``, their offsets, and where each byte left was (None: nothing cut)."""
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = data[1:] != data[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    sizes = np.diff(edges)
    long = np.flatnonzero(sizes > most)
    if not len(long):
        return data, offsets, None
    keep = np.ones(len(data), bool)
    for first, size in zip(edges[long], sizes[long], strict=True):
        keep[first + most // 2 : first + size - (most - most // 2)] = False
    left = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], left[offsets], np.flatnonzero(keep)


def _windows(at: np.ndarray, count: np.ndarray, reach: int):
    """Stretches of hits with about ``PAIRS_AT_ONCE`` pairs each; any ``reach`` bytes lie whole in one of them."""
    total, first = np.cumsum(count), 0
    while first < len(at):
        full = np.searchsorted(total, total[first] + PAIRS_AT_ONCE)
        last = max(int(full), int(np.searchsorted(at, at[first] + 2 * reach)))
        yield slice(first, last)
        if last >= len(at):
            return
        first = int(np.searchsorted(at, at[last] - reach))


def find(s: Slice, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text index, item index, first byte, end, edits) of the occurrences in a slice.

    Inside a run of one character that is longer than any item, only places near its ends are listed.
    """
    if not len(items.grams) or len(s.data) < items.q:
        return []
    data, offsets, origin = _shortened(fold(s.data), s.offsets, 2 * items.reach)
    out = _find(Slice(s.ids, data, offsets), items)
    if origin is None:
        return out
    moved = []
    for t, i, start, end, edits in out:
        first = int(origin[start + offsets[t]] - s.offsets[t]) if end > start else start
        moved.append((t, i, first, first + end - start, edits))
    return moved


def _find(s: Slice, items: Items) -> list[tuple[int, int, int, int, int]]:
    data = s.data
    grams = _grams(data, items.q)
    at = np.flatnonzero(items.filter[(grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)])
    slot = np.minimum(np.searchsorted(items.grams, grams[at]), len(items.grams) - 1)
    same = items.grams[slot] == grams[at]
    at, slot = at[same], slot[same]
    owner = s.owner(at)
    inside = at + items.q <= s.offsets[owner + 1]
    at, slot, owner = at[inside], slot[inside], owner[inside]
    found = {place for w in _windows(at, items.count[slot], items.reach) for place in _bands(s, items, at[w], slot[w], owner[w])}
    return _aligned(s, items, sorted(found))


def _bands(s: Slice, items: Items, at: np.ndarray, slot: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int]]:
    """(text index, item index, first diagonal) of the bands in which a text and an item share enough q-grams."""
    low, count = items.first[slot], items.count[slot]
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    item, place, text = items.item[entry], items.place[entry], np.repeat(owner, count)
    # Few pairs of a text and an item share enough q-grams at all.
    pair = text * len(items.ids) + item
    _, which, shared = np.unique(pair, return_inverse=True, return_counts=True)
    likely = shared[which] >= items.bounds[item]
    item, place, text, pair = item[likely], place[likely], text[likely], pair[likely]
    diagonal = np.repeat(at, count)[likely] - place

    half = items.edits[item] + 1
    base = len(s.data) + int(max(map(len, items.texts)))
    found = []
    for shift in (0, 1):
        band = (diagonal + base + shift * half) // items.width[item]
        key = pair * (2 * base + 2) + band
        # A q-gram of the item counts once, however often the text repeats it.
        order = np.lexsort((place, key))
        ordered = key[order]
        new = np.ones(len(key), bool)
        new[1:] = (ordered[1:] != ordered[:-1]) | (place[order][1:] != place[order][:-1])
        rows = order[new]
        _, first, shared = np.unique(key[rows], return_index=True, return_counts=True)
        rows = rows[first][shared >= items.bounds[item[rows[first]]]]
        starts = band[rows] * items.width[item[rows]] - base - shift * half[rows]
        found += zip(text[rows].tolist(), item[rows].tolist(), starts.tolist(), strict=True)

    return found


def _aligned(s: Slice, items: Items, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The bands that hold their item with few enough edits, with its exact place."""
    data, out = s.data, []
    for t, i, start in found:
        most, wanted = int(items.edits[i]), items.texts[i]
        low_end, high_end = int(s.offsets[t]), int(s.offsets[t + 1])
        if out and out[-1][:2] == (t, i) and start < out[-1][3] + low_end - len(wanted) // 2:
            continue  # the neighbouring band holds the same place
        left, right = max(low_end, start - most), min(high_end, start + 2 * (most + 1) + len(wanted) + most)
        edits, end = align(wanted, data[left:right], most)
        if edits > most:
            continue
        back = data[left : left + end][::-1]
        _, size = align(wanted[::-1], back[: len(wanted) + most], most)
        out.append((t, i, left + end - size - low_end, left + end - low_end, edits))
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each place where a document holds a benchmark item: ids, byte range and edits.

    Case is ignored.  An item may differ by a tenth of its length in edits.  Items under
    ``SHORT_Q`` bytes are no more than a word and match nothing, as do null texts.  The items travel to the tasks in blocks of at most ``BLOCK_BYTES``, with
    one pass over the documents for each block.
    """
    schema = T.StructType(
        [T.StructField("doc", documents.schema[id_column].dataType), T.StructField("item", benchmark.schema[item_id].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "end", "edits")]
    )
    usable = benchmark.where(F.octet_length(text) >= SHORT_Q).select(F.col(item_id).alias("i"), F.col(text).cast("binary").alias("t")).distinct()
    total = usable.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_BYTES if total > BLOCK_BYTES else 1

    def search(block: int) -> DataFrame:
        rows = usable.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        ids, texts = [r["i"] for r in rows], [fold(np.frombuffer(bytes(r["t"]), np.uint8)) for r in rows]

        def run(batches):
            short = [k for k, t in enumerate(texts) if len(t) < SHORT_BYTES]
            long = [k for k, t in enumerate(texts) if len(t) >= SHORT_BYTES]
            groups = [(Items([ids[k] for k in some], [texts[k] for k in some], q), some) for some, q in ((long, Q), (short, SHORT_Q)) if some]
            for batch, s in ((b, s) for b in batches for s in batch_slices(b, "text")):
                if hits := [(t, some[i], *rest) for items, some in groups for t, i, *rest in find(s, items)]:
                    t, i, *rest = zip(*hits, strict=True)
                    columns = [batch.column("doc").take(pa.array(s.ids[list(t)])), pa.array([ids[k] for k in i]), *(pa.array(c, pa.int64()) for c in rest)]
                    yield pa.RecordBatch.from_arrays([c.cast(f) for c, f in zip(columns, types, strict=True)], schema.names)

        return documents.select(F.col(id_column).alias("doc"), F.col(text).alias("text")).mapInArrow(run, schema)

    types = to_arrow_schema(schema).types
    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found.withColumnsRenamed({"doc": id_column, "item": item_id})


def drop_leaked(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark item, with their columns unchanged."""
    leaked = written(find_leaks(documents, benchmark, id_column, text=text).select(id_column).distinct(), "leaked")
    return documents.join(maybe_broadcast(leaked), id_column, "left_anti").select(*documents.columns)
