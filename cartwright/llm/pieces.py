"""SentencePiece encoding as the shortest path through a weighted transducer.

The transducer is compiled from a SentencePiece model: the normaliser (a space in
front, spaces as word marks), one arc per piece, and one arc per single byte for
what no piece covers.  Composed with a text it is a lattice over byte positions,
and the encoding is the path of least total weight (the tropical semiring).

Two properties make this fast for whole columns.  Between two bytes that stand
side by side in no piece every path must break, so texts fall into short chunks
with independent best paths.  And the chunks of many texts are relaxed together,
position by position, in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from cartwright.llm.tables import free_name
from cartwright.llm.vectors import Rolling, Slice, slices

_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_BPE = 2
LONG_CHUNK = 128
_TABLE_BITS = 20


@dataclass
class Transducer:
    """Arcs over bytes: ``pieces[id]`` are the bytes that piece ``id`` writes, at ``weights[id]``."""

    pieces: list[bytes]
    weights: np.ndarray
    prefix: bool

    def __post_init__(self) -> None:
        usable = [i for i, p in enumerate(self.pieces) if p and np.isfinite(self.weights[i])]
        by_bytes: dict[bytes, int] = {}
        for i in sorted(usable, key=lambda i: self.weights[i]):
            by_bytes.setdefault(self.pieces[i], i)
        self.by_bytes = by_bytes
        self.lengths = sorted({len(p) for p in by_bytes})
        joined = np.frombuffer(b"".join(by_bytes), np.uint8)
        ends = np.cumsum([len(p) for p in by_bytes])
        starts = ends - [len(p) for p in by_bytes]
        hashes = Rolling(joined).between(starts, ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array(list(by_bytes.values()))[order]
        # The leading bits of a hash lead to its first slot; few slots share them.
        leading = (self.hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        self.slots = np.full(1 << _TABLE_BITS, -1, np.int32)
        self.slots[leading[::-1]] = np.arange(len(leading), dtype=np.int32)[::-1]
        self.chain = int(np.bincount(leading).max(initial=0))
        self.joins = np.zeros(1 << 16, bool)
        for p in by_bytes:
            b = np.frombuffer(p, np.uint8).astype(np.int64)
            self.joins[b[:-1] * 256 + b[1:]] = True
        self.sizes = np.array([len(p) for p in self.pieces])
        self.written = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.begins = np.cumsum(self.sizes) - self.sizes


def compile_model(model: bytes) -> Transducer:
    """The transducer of a SentencePiece model with byte fallback and an identity normaliser.

    Unigram scores are log-probabilities, so the weight is the score negated.  The
    scores of a BPE model are merge ranks; a piece of rank r gets weight log(r + 2),
    which is its cost under Zipf's law.  A fallback byte costs more than any piece.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only the identity normaliser is supported")
    if not proto.trainer_spec.byte_fallback:
        raise ValueError("the model needs byte fallback")
    bpe = proto.trainer_spec.model_type == _BPE
    pieces, weights = [], []
    for p in proto.pieces:
        if p.type == _BYTE:
            pieces.append(bytes([int(p.piece[3:5], 16)]))
            weights.append(-1.0)
        elif p.type in (_NORMAL, _USER_DEFINED):
            pieces.append(p.piece.replace("▁", " ").encode())
            weights.append(float(np.log(2 - p.score)) if bpe else -p.score)
        else:
            pieces.append(b"")
            weights.append(np.inf)
    weight = np.array(weights)
    fallback = np.array([p.type == _BYTE for p in proto.pieces])
    weight[fallback] = weight[~fallback & np.isfinite(weight)].max() + 10
    return Transducer(pieces, weight, proto.normalizer_spec.add_dummy_prefix)


def normalise(s: Slice, prefix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts with a space before each text that is not empty."""
    if not prefix:
        return s.data, s.offsets
    some = s.lengths > 0
    data = np.insert(s.data, s.offsets[:-1][some], 0x20)
    return data, s.offsets + np.concatenate([[0], np.cumsum(some)])


def _arcs(t: Transducer, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Chunk, first byte in it, length and piece of every arc that fits inside its chunk."""
    rolling = Rolling(data)
    sizes = ends - starts
    chunk = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    inner = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
    found = []
    for length in t.lengths:
        fits = inner + length <= sizes[chunk]
        chunk, inner = chunk[fits], inner[fits]
        if not len(chunk):
            break
        place = starts[chunk] + inner
        h = rolling.between(place, place + length)
        slot = t.slots[(h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
        some = np.flatnonzero(slot >= 0)
        h, slot = h[some], slot[some]
        for k in range(t.chain):
            at = np.minimum(slot + k, len(t.hashes) - 1)
            hit = t.hashes[at] == h
            piece = t.ids[at[hit]]
            arc = some[hit]
            found.append((chunk[arc], inner[arc], np.full(len(arc), length, np.int32), piece))
            some, h, slot = some[~hit], h[~hit], slot[~hit]
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def _relax(t: Transducer, starts: np.ndarray, arcs: list[np.ndarray], n: int) -> np.ndarray:
    """For each position, the last piece of the best path from its chunk's start.

    The end of one chunk is the start of the next, so chunk ``c`` has its positions
    ``c`` places further on.
    """
    chunk, inner, length, piece = arcs
    cost, last = np.full(n + len(starts) + 1, np.inf), np.full(n + len(starts) + 1, -1)
    cost[starts + np.arange(len(starts))] = 0
    key = ((inner + length) * 64 + length).astype(np.uint16)
    order = np.argsort(key, kind="stable")
    key = key[order]
    source = (starts[chunk] + chunk + inner)[order]
    piece = piece[order]
    weight = t.weights[piece]
    edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
    for low, high in zip(edges, edges[1:], strict=False):
        a = source[low:high]
        b = a + int(key[low]) % 64
        new = cost[a] + weight[low:high]
        better = new < cost[b]
        b = b[better]
        cost[b] = new[better]
        last[b] = piece[low:high][better]
    return last


def _long_path(t: Transducer, chunk: bytes) -> list[int]:
    """The same search for one long chunk, byte by byte."""
    cost, last = [0.0] + [np.inf] * len(chunk), [-1] * (len(chunk) + 1)
    weights = t.weights
    for end in range(1, len(chunk) + 1):
        for length in t.lengths:
            if length > end:
                break
            piece = t.by_bytes.get(chunk[end - length : end])
            if piece is not None and (new := cost[end - length] + weights[piece]) < cost[end]:
                cost[end], last[end] = new, piece
    path, at = [], len(chunk)
    while at:
        path.append(last[at])
        at -= len(t.pieces[last[at]])
    return path[::-1]


def encode_slice(t: Transducer, s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of them in each text."""
    data, offsets = normalise(s, t.prefix)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(s.ids), np.int64)
    breaks = np.ones(len(data), bool)
    breaks[1:] = ~t.joins[data[:-1].astype(np.int64) * 256 + data[1:]]
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(breaks)
    ends = np.append(starts[1:], len(data))
    _, one, which = np.unique(Rolling(data).between(starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(one)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    one, which = one[order], rank[which]
    u_starts, u_ends = starts[one], ends[one]

    long = u_ends - u_starts > LONG_CHUNK
    short = np.flatnonzero(~long)
    a, b = u_starts[short], u_ends[short]
    count = np.zeros(len(one), np.int64)
    steps = []
    if len(a):
        last = _relax(t, a, _arcs(t, data, a, b), len(data))
        chunk, at, stop = short, b + np.arange(len(a)), a + np.arange(len(a))
        while len(chunk):
            piece = last[at]
            steps.append((chunk, piece))
            count[chunk] += 1
            at = at - t.sizes[piece]
            going = at > stop
            chunk, at, stop = chunk[going], at[going], stop[going]
    paths = {k: _long_path(t, data[u_starts[k] : u_ends[k]].tobytes()) for k in np.flatnonzero(long)}
    for k, path in paths.items():
        count[k] = len(path)
    begin = np.cumsum(count) - count
    tokens = np.zeros(int(count.sum()), np.int32)
    for back, (chunk, piece) in enumerate(steps, 1):
        tokens[begin[chunk] + count[chunk] - back] = piece
    for k, path in paths.items():
        tokens[begin[k] : begin[k] + count[k]] = path

    each = count[which]
    gather = np.repeat(begin[which] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return tokens[gather], np.bincount(owner, weights=each, minlength=len(s.ids)).astype(np.int64)


def decode_ids(t: Transducer, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and their offsets: pieces joined, without the space in front."""
    sizes = t.sizes[tokens]
    total = int(sizes.sum())
    data = t.written[np.repeat(t.begins[tokens] - (np.cumsum(sizes) - sizes), sizes) + np.arange(total)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    if t.prefix:
        some = np.diff(ends) > 0
        data = np.delete(data, ends[:-1][some])
        ends = ends - np.concatenate([[0], np.cumsum(some)])
    return data, ends


def encode(documents: DataFrame, model: bytes, text: str = "text", tokens: str = "tokens", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with their texts as arrays of piece ids in the column ``tokens``.

    ``keep`` names the columns to return beside it (all by default).  A null text counts
    as empty and has no tokens.  Every slice is decoded again at once; if a text did not
    come back byte for byte, the job would fail.
    """
    keep = list(documents.columns if keep is None else keep)
    name = free_name(documents.select(*keep), tokens)
    source = free_name(documents, "text_in")
    schema = T.StructType([documents.schema[c] for c in keep] + [T.StructField(name, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches):
        t = compile_model(model)
        for batch in batches:
            first = 0
            rows = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(source)], ["i", "text"])
            for s in slices([rows], "i", "text"):
                ids, counts = encode_slice(t, s)
                data, _ = decode_ids(t, ids, counts)
                if not np.array_equal(data, s.data):
                    raise ValueError("a text does not decode to itself")
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
                others = [batch.column(c).slice(first, len(s.ids)) for c in keep]
                first += len(s.ids)
                yield pa.RecordBatch.from_arrays([*others, lists], [*keep, name])

    return documents.select(*keep, documents[text].alias(source)).mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """The column ``tokens`` turned back into texts; a null array gives a null text."""
    keep = [c for c in encoded.columns if c != tokens]
    name = free_name(encoded.select(*keep), text)
    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField(name, T.StringType())])

    def run(batches):
        t = compile_model(model)
        for batch in batches:
            lists = batch.column(tokens)
            counts = np.array([0 if x is None else x for x in pc.list_value_length(lists).to_pylist()], np.int64)
            data, ends = decode_ids(t, lists.flatten().to_numpy(), counts)
            raw = data.tobytes()
            texts = [None if null else raw[a:b].decode("utf-8", "replace") for a, b, null in zip(ends, ends[1:], lists.is_null().to_pylist(), strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, name])

    return encoded.mapInArrow(run, schema)
