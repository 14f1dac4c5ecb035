"""Passages that an earlier document already has, found in suffix order and removed.

A byte goes when some string of ``width`` bytes that covers it also starts in a
document with a smaller id.  In suffix order, all suffixes that begin with the same
``width`` bytes are neighbours, so the longest previous factor of a position
reaches ``width`` exactly when a neighbour before or after it, within that stretch,
has a smaller id.

A suffix array of the whole corpus would not fit one machine.  Each string of
``width`` bytes is therefore dealt by its anchor, the smallest hash among its
substrings of ``ANCHOR`` bytes: equal strings have equal anchors.  The steps:

1. Count in which documents each anchor occurs.  Most occur in one, and the text
   around them can hold no repeat.
2. Send only stretches around shared anchors to the bucket of their anchor.  An
   anchor with very many different surroundings is split: each of its strings goes
   to a bucket by its own hash.  Copies inside one block are settled on the spot.
3. Sort the suffixes of each bucket and mark the later copies.
4. Cut the marked bytes out of the texts.

Between the steps Spark moves numpy arrays packed into binary columns, a row for
each pair of block and bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwright.llm.packed import batch_of, dealt_out, pack, ragged, unpack
from cartwright.llm.tables import free_name
from cartwright.llm.vectors import Rolling, Slice, mix, slices, sliding

ANCHOR = 20
BLOCK_BYTES = 8 << 20
BUCKETS_PER_BLOCK = 1
SLICE = 1 << 19
PART = 1 << 17
HOT_BLOCKS = 256
LAST = (1 << 63) - 1


def suffix_owners(data: np.ndarray, starts: np.ndarray, documents: np.ndarray, width: int) -> np.ndarray:
    """For each suffix, the smallest document among those that begin with the same ``width`` bytes."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).view(">u8")[:, 0]
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    # Eight bytes at a time.  Most suffixes differ early, so only those still equal to a neighbour are sorted further.
    for offset in [*range(0, width - 7, 8), width - 8]:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        group, mine = np.cumsum(new[tied]), order[tied]
        word = words[starts[mine] + offset].astype(np.uint64)
        within = np.lexsort((word, group))
        order[tied], word = mine[within], word[within]
        new[tied[1:]] |= word[1:] != word[:-1]
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(documents[order], first)
    owners = np.empty_like(documents)
    owners[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return owners


def stretches(s: Slice, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``width`` bytes with one anchor: anchor, first string, number, text index."""
    n = len(s.data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    size = min(ANCHOR, width)
    anchors = sliding(mix(Rolling(s.data).every(size)), width - size + 1)[:n] & ~np.uint64(1)
    inside = np.ones(len(s.data) + width, bool)
    ends = s.offsets[1:]
    for back in range(1, width):
        inside[ends[ends >= back] - back] = False
    inside = inside[:n]
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    edges = s.offsets[1:-1]
    new[edges[edges < n]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    good = inside[first]
    first, size = first[good], size[good]
    return anchors[first], first, size, s.owner(first)


def _anchor_requests(blocks: int, width: int):
    """Pack each anchor once per block it occurs in; the last bit says that several of its documents have it."""

    def packed(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        anchor, block, document = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        order = np.lexsort((document, anchor, block))
        anchor, block, document = anchor[order], block[order], document[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchor)) - 1
        several = document[first] != document[last] if len(first) else np.zeros(0, bool)
        anchor, block = anchor[first] | several.astype(np.uint64), block[first].astype(np.uint32)
        bucket = (mix(anchor & ~np.uint64(1)) % np.uint64(BUCKETS_PER_BLOCK * blocks)).astype(np.int64)
        rows = [(b, pack(anchor[i]), pack(block[i])) for b, i in dealt_out(bucket)]
        return batch_of(rows, ["bucket", "anchors", "blocks"], [pa.int32(), pa.binary(), pa.binary()])

    def run(batches):
        found, held = [], 0
        for batch in batches:
            block = batch.column("block").to_numpy()
            order = batch.column("order").to_numpy()
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], ["i", "text"])
            for s in slices([rows], "i", "text", SLICE):
                anchors, _, _, owner = stretches(s, width)
                found.append((anchors, block[s.ids[owner]], order[s.ids[owner]]))
                held += len(s.data)
                if held >= BLOCK_BYTES:
                    yield packed(found)
                    held = 0
        if found:
            yield packed(found)

    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors other documents have; the last bit marks anchors in very many blocks."""
    packed, block = unpack(table["anchors"], np.uint64), unpack(table["blocks"], np.uint32)
    order = np.argsort(packed, kind="stable")
    packed, block = packed[order], block[order]
    anchor = packed & ~np.uint64(1)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(first, len(anchor)))
    several = np.bitwise_or.reduceat(packed & np.uint64(1), first) > 0
    shared = np.repeat((count > 1) | several, count)
    answer = (anchor | np.repeat(count >= HOT_BLOCKS, count).astype(np.uint64))[shared]
    rows = [(b, pack(answer[i])) for b, i in dealt_out(block[shared].astype(np.int64))]
    return pa.Table.from_batches([batch_of(rows, ["block", "anchors"], [pa.int32(), pa.binary()])])


_PIECES = "bucket int, block int, orders binary, keys binary, starts binary, strings binary, bytes binary"
_MARKS = "block int, orders binary, keys binary, starts binary, strings binary"


def _shared_pieces(blocks: int, width: int):
    """The text around shared anchors, dealt by anchor; for anchors in very many blocks, string by string."""
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
    names = [f.split()[0] for f in _PIECES.split(", ")]

    def run(documents: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(unpack(answers["anchors"], np.uint64))
        if not len(known) or not documents.num_rows:
            return pa.Table.from_batches([batch_of([], names, types)])
        orders, keys = documents["order"].to_numpy(), documents["key"].to_numpy().astype(np.int32)
        at_row, found = 0, []
        for batch in documents.select(["text"]).to_batches():
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(at_row, at_row + batch.num_rows)), batch.column("text")], ["i", "text"])
            at_row += batch.num_rows
            for s in slices([rows], "i", "text", SLICE):
                anchor, first, size, owner = stretches(s, width)
                slot = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
                shared = (known[slot] & ~np.uint64(1)) == anchor
                anchor, first, size, owner = anchor[shared], first[shared], size[shared], owner[shared]
                hot = (known[slot[shared]] & np.uint64(1)) > 0
                rolling = Rolling(s.data)
                single, of = ragged(first[hot], size[hot]), np.repeat(owner[hot], size[hot])
                first, owner = np.concatenate([first[~hot], single]), np.concatenate([owner[~hot], of])
                size = np.concatenate([size[~hot], np.ones(len(single), np.int64)])
                content = rolling.between(first, first + size + width - 1)
                bucket = mix(np.concatenate([anchor[~hot], content[len(first) - len(single) :]])) % np.uint64(BUCKETS_PER_BLOCK * blocks)
                data = s.data[ragged(first, size + width - 1)]
                found.append((content, bucket.astype(np.int64), s.ids[owner], first - s.offsets[owner], size, data))
        content, bucket, row, start, size, data = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        # Equal stretches of this block: only those of the smallest document need an answer.
        order = orders[row]
        _, which = np.unique(content, return_inverse=True)
        least = np.full(which.max(initial=-1) + 1, LAST)
        np.minimum.at(least, which, order)
        settled = order > least[which]
        length = size + width - 1
        begin = np.cumsum(length) - length
        signed = np.where(settled, -size, size).astype(np.int32)
        out = []
        for b, i in dealt_out(bucket):
            asked = i[~settled[i]]
            text = data[ragged(begin[asked], length[asked])]
            out.append((b, int(documents["block"][0].as_py()), *map(pack, (order[i], keys[row[i]], start[i], signed[i], text))))
        return pa.Table.from_batches([batch_of(out, names, types)])

    return run


def _parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring items whose sizes add up to about ``PART``; a larger item is a range of its own."""
    total, low = np.cumsum(sizes), 0
    while low < len(sizes):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + PART, side="right")))
        yield low, high
        low = high


def _owners_in_parts(data: np.ndarray, begin: np.ndarray, size: np.ndarray, document: np.ndarray, width: int) -> np.ndarray:
    """:func:`suffix_owners` of the suffixes of all stretches, sorted in parts to bound memory.

    Suffixes that begin with the same ``width`` bytes have the same hash and so meet in one part.
    """
    count = 1 + int(size.sum()) // PART
    part, piece = np.zeros(size.sum(), np.uint16), np.repeat(np.arange(len(size), dtype=np.int32), size)
    first = np.cumsum(size) - size
    for i, j in _parts(size):
        spans = ragged(begin[i:j], size[i:j] + width - 1)
        inner = np.cumsum(size[i:j] + width - 1) - (size[i:j] + width - 1)
        hashes = mix(Rolling(data[spans]).every(width)[ragged(inner, size[i:j])])
        part[first[i] : first[j - 1] + size[j - 1]] = hashes % np.uint64(count)
    owners = np.zeros(len(part), np.int64)
    for p in range(count):
        mine = np.flatnonzero(part == p)
        if len(mine):
            own = piece[mine]
            owners[mine] = suffix_owners(data, begin[own] + mine - first[own], document[own], width)
    return owners


def _later_copies(width: int):
    """Mark the strings of a bucket that a smaller document has too."""

    def run(table: pa.Table) -> pa.Table:
        order, key = unpack(table["orders"], np.int64), unpack(table["keys"], np.int32)
        start, size = unpack(table["starts"], np.int64), unpack(table["strings"], np.int32).astype(np.int64)
        data = unpack(table["bytes"], np.uint8)
        block = np.repeat(table["block"].to_numpy(), [int.from_bytes(x.as_py()[:8], "little") for x in table["orders"]])
        settled = size < 0
        done = [a[settled] for a in (block, order, key, start, -size)]
        block, order, key, start, size = (a[~settled] for a in (block, order, key, start, size))
        length = size + width - 1
        begin = np.cumsum(length) - length
        # Equal stretches share their suffixes, so only one of each kind is sorted, with its smallest document.
        content = np.concatenate([np.zeros(0, np.uint64), *(
            Rolling(data[begin[i] : begin[j - 1] + length[j - 1]]).between(begin[i:j] - begin[i], begin[i:j] - begin[i] + length[i:j])
            for i, j in _parts(length)
        )])
        _, one, which = np.unique(content, return_index=True, return_inverse=True)
        least = np.full(len(one), LAST)
        np.minimum.at(least, which, order)
        at = np.cumsum(size[one]) - size[one]
        owners = _owners_in_parts(data, begin[one], size[one], least, width)
        later = np.zeros(size.sum(), bool)
        first = np.cumsum(size) - size
        for i, j in _parts(size):
            later[first[i] : first[j - 1] + size[j - 1]] = owners[ragged(at[which[i:j]], size[i:j])] < np.repeat(order[i:j], size[i:j])
        # Runs of marked strings, cut where one stretch ends.
        edge = np.zeros(len(later), bool)
        edge[np.cumsum(size) - size] = True
        opens = np.flatnonzero(later & (edge | ~np.append(False, later[:-1])))
        closes = np.flatnonzero(later & np.append(edge[1:] | ~later[1:], True)) + 1
        piece = np.searchsorted(np.cumsum(size), opens, side="right")
        place = start[piece] + opens - (np.cumsum(size) - size)[piece]
        marks = [block[piece], order[piece], key[piece], place, closes - opens]
        block, order, key, place, count = (np.concatenate(pair) for pair in zip(marks, done, strict=True))
        rows = [(b, *map(pack, (order[i], key[i], place[i], count[i].astype(np.int32)))) for b, i in dealt_out(block)]
        return pa.Table.from_batches([batch_of(rows, ["block", "orders", "keys", "starts", "strings"], [pa.int32(), *[pa.binary()] * 4])])

    return run


def remove_repeats(documents: DataFrame, width: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``documents``, with ``kept`` (the bytes that stay) and ``removed`` (byte ranges).

    Ids are whole numbers; a null id counts as the largest.  Rows with the same id are
    one document as far as repeats go, so they take nothing from each other.  A null text
    counts as empty.  ``width`` is at least 8.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // BLOCK_BYTES)
    others = [c for c in documents.columns if c != text]
    prepared = documents.select(
        F.struct(*others).alias("row"), F.col(text).alias("text"), F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("order")
    ).withColumn("key", F.xxhash64("order", "text"))
    prepared = prepared.withColumn("block", F.pmod("key", F.lit(blocks)).cast("int"))

    requests = prepared.select("text", "order", "block").mapInArrow(_anchor_requests(blocks, width), "bucket int, anchors binary, blocks binary")
    answers = requests.groupBy("bucket").applyInArrow(_shared_anchors, "block int, anchors binary")
    # Spark shuffles the texts once and reads that shuffle for both uses of ``dealt``.
    dealt = prepared.repartition(blocks, "block")
    pieces = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_shared_pieces(blocks, width), _PIECES)
    marks = pieces.groupBy("bucket").applyInArrow(_later_copies(width), _MARKS)

    kept, removed = free_name(documents, "kept"), free_name(documents, "removed")
    schema = T.StructType(
        [prepared.schema["row"], prepared.schema["text"], T.StructField(kept, T.BinaryType()), T.StructField(removed, T.ArrayType(T.StructType.fromDDL("start long, end long")))]
    )
    types = to_arrow_schema(schema).types

    def cut(rows: pa.Table, marked: pa.Table) -> pa.Table:
        order, start = unpack(marked["orders"], np.int64), unpack(marked["starts"], np.int64)
        key, size = unpack(marked["keys"], np.int32), unpack(marked["strings"], np.int32)
        marks_of = {(int(order[i[0]]), int(key[i[0]])): i for _, i in dealt_out(mix(order) ^ mix(key))}
        texts, spans = [], []
        names = zip(rows["order"].to_pylist(), rows["key"].to_numpy().astype(np.int32).tolist(), strict=True)
        for name, value in zip(names, rows["text"], strict=True):
            data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
            mine = marks_of.get(name)
            if mine is None:
                texts.append(data.tobytes())
                spans.append([])
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start[mine], 1)
            np.add.at(change, start[mine] + size[mine] + width - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            texts.append(data[~gone].tobytes())
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        columns = [rows["row"], rows["text"], pa.array(texts, types[2]), pa.array(spans, types[3])]
        return pa.table(columns, names=schema.names)

    result = dealt.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(cut, schema)
    return result.select(*(result["text"].alias(c) if c == text else result["row"][c].alias(c) for c in documents.columns), kept, removed)


def without_repeats(documents: DataFrame, width: int = 50, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from the texts; a text of which nothing is left goes.

    A character that a cut would split goes whole, and with it any replacement
    character (U+FFFD) that a text with cuts had before.
    """
    found = remove_repeats(documents, width, id_column, text)
    kept, removed = found.columns[-2:]
    whole = F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = found.where((F.octet_length(kept) > 0) | (F.size(removed) == 0))
    return cut.withColumn(text, F.when(F.size(removed) == 0, F.col(text)).otherwise(whole)).select(*documents.columns)
