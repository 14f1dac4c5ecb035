"""Documents whose word shingles overlap, joined exactly by the pigeonhole principle.

Two sets of sizes r and s with Jaccard similarity of at least 0.8 differ in at most
(r + s) / 9 elements.  Hashes cut the universe of shingles into more segments than
that, so similar sets agree on whole segments.  The number of segments depends on
the size band of the smaller set.  A document indexes the content of each segment and
probes only as many segments as the bound asks for: the ones that are rarest around
it, so common passages and empty segments cost little.  Very small sets have one
segment; they differ in one element at most, which the sets with one element
deleted find.  Every candidate pair is then verified on whole sets.

Pairs are not listed within large groups of copies.  Each group that shares a
segment first links its members to one of them; only pairs that are still in
different components are compared in a second step.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.packed import batch_of, dealt_out, pack, ragged, unpack
from cartwright.llm.tables import written
from cartwright.llm.vectors import Rolling, Slice, batch_slices, grams, lower_ascii, mix, slices, words
from cartwright.operators.graph import components
from cartwright.operators.joins import maybe_broadcast

WORDS = 5
TINY = 7
ALL = 1 << 40
BUCKET_BYTES = 8 << 20
BROADCAST_BYTES = 32 << 20
PARITY_WORDS = 16


def _bands(most: int = 1 << 40) -> np.ndarray:
    edges = [1, TINY + 1]
    while edges[-1] < most:
        edges.append(edges[-1] * 3 // 2)
    return np.array(edges)


# Band b holds the sizes EDGES[b] to EDGES[b + 1] - 1.
EDGES = _bands()
SEGMENTS = np.maximum(8, np.ceil(1.25 * ((EDGES[1:] - 1) // 4 + 1))).astype(np.int64)
SEGMENTS[0] = 1


def shingles(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text of a slice, as hashes ordered by text and hash, with the text's index.

    A text of fewer words than a shingle has one, made of all its words.
    """
    first, end, owner = words(s)
    hashes = Rolling(lower_ascii(s.data)).between(first, end)
    found, at = grams(hashes, owner, WORDS)
    count = np.bincount(owner, minlength=len(s.ids))
    short = np.flatnonzero((count > 0) & (count < WORDS))
    begin = np.cumsum(count) - count
    whole = np.zeros(len(short), np.uint64)
    for j in range(WORDS - 1):
        some = count[short] > j
        whole[some] = mix(whole[some] * np.uint64(31) + hashes[begin[short[some]] + j])
    text, found = np.concatenate([owner[at], short]), np.concatenate([found, whole])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]


def _segment_keys(
    tokens: np.ndarray, common: np.ndarray, begin: np.ndarray, size: np.ndarray, band: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content hash and cost of each segment of each set, in a row, and the number of segments of each set.

    The cost is the number of sets at hand with the same content and, among equals, the
    least of the counts ``common`` of its elements; an empty segment costs most.
    """
    segments = SEGMENTS[band]
    base = np.cumsum(segments) - segments
    owner = np.repeat(np.arange(len(size)), size)
    at = ragged(begin, size)
    mine = tokens[at]
    # Tokens are ordered by hash, so ranges of hashes keep the segments in order.
    slot = base[owner] + ((mine >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mine))])
    edges = np.searchsorted(slot, np.arange(segments.sum() + 1))
    content = sums[edges[1:]] - sums[edges[:-1]]
    place = np.arange(segments.sum()) - np.repeat(base, segments) + np.repeat(band, segments) * (1 << 32)
    filled = edges[1:] > edges[:-1]
    keys = mix(content + mix(place))
    cost = np.full(len(content), ALL)
    if filled.any():
        _, which, alike = np.unique(keys[filled], return_inverse=True, return_counts=True)
        cost[filled] = (alike[which] << 20) + np.minimum(np.minimum.reduceat(common[at], edges[:-1][filled]), (1 << 20) - 1)
    return keys, cost, segments


def _cheapest(cost: np.ndarray, segments: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Flags for the ``wanted[i]`` cheapest segments of each set."""
    owner = np.repeat(np.arange(len(segments)), segments)
    order = np.lexsort((cost, owner))
    rank = np.empty(len(cost), np.int64)
    rank[order] = np.arange(len(cost)) - np.repeat(np.cumsum(segments) - segments, segments)
    return rank < wanted[owner]


def signatures(tokens: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all sets, their text index, and their kind: 1 probes, 2 can be found, 3 both."""
    size = np.bincount(text, minlength=n)
    begin = np.cumsum(size) - size
    _, which, count = np.unique(tokens, return_inverse=True, return_counts=True)
    common = count[which]
    band = np.searchsorted(EDGES, size, side="right") - 1
    out = []
    # Its own band finds a set, and the set probes it for partners that are not larger.
    own = np.flatnonzero(size > TINY)
    keys, cost, segments = _segment_keys(tokens, common, begin[own], size[own], band[own])
    out.append((keys, np.repeat(own, segments), 2 + _cheapest(cost, segments, 2 * size[own] // 9 + 1)))
    # The set only probes the band below, if partners there can be large enough.
    low = own[(size[own] * 4 <= 5 * (EDGES[band[own]] - 1)) & (band[own] > 1)]
    keys, cost, segments = _segment_keys(tokens, common, begin[low], size[low], band[low] - 1)
    probes = _cheapest(cost, segments, (size[low] + EDGES[band[low]] - 1) // 9 + 1)
    out.append((keys[probes], np.repeat(low, segments)[probes], np.ones(int(probes.sum()), np.int64)))
    # Tiny sets: whole and, as probes, with one element deleted.
    tiny = np.flatnonzero((size > 0) & (size <= TINY + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
    whole = sums[begin[tiny] + size[tiny]] - sums[begin[tiny]]
    deleted = np.repeat(whole, size[tiny]) - mix(tokens[ragged(begin[tiny], size[tiny])])
    out.append((mix(whole), tiny, np.where(size[tiny] <= TINY, 3, 1)))
    out.append((mix(deleted), np.repeat(tiny, size[tiny]), np.ones(len(deleted), np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _requests(buckets: int):
    """Pack keys by bucket, with the ids and sizes of their documents."""

    def packed(found: list[tuple]) -> pa.RecordBatch:
        key, order, size, kind = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        rows = [(b, *map(pack, (key[i], order[i], size[i], kind[i]))) for b, i in dealt_out((key % np.uint64(buckets)).astype(np.int64))]
        return batch_of(rows, ["bucket", "keys", "orders", "sizes", "kinds"], [pa.int32(), *[pa.binary()] * 4])

    def run(batches):
        found, held = [], 0
        for s in slices(batches, "id", "text"):
            tokens, text = shingles(s)
            key, owner, kind = signatures(tokens, text, len(s.ids))
            size = np.bincount(text, minlength=len(s.ids)).astype(np.int32)
            found.append((key, s.ids[owner], size[owner], kind.astype(np.uint8)))
            held += len(s.data)
            if held >= BUCKET_BYTES:
                yield packed(found)
                held = 0
        if found:
            yield packed(found)

    return run


_MEMBERS = "flock long, id long, size int, probes boolean, found boolean"


def _flocks(table: pa.Table) -> pa.Table:
    """Documents that share a key, as one flock for all keys that the same documents share."""
    key, order = unpack(table["keys"], np.uint64), unpack(table["orders"], np.int64)
    size, kind = unpack(table["sizes"], np.int32), unpack(table["kinds"], np.uint8)
    at = np.lexsort((order, key))
    key, order, size, kind = key[at], order[at], size[at], kind[at]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    useful = np.zeros(0, bool)
    if len(key):
        kinds = np.bitwise_or.reduceat(kind, first)
        useful = (count > 1) & (kinds == 3) & (order[first] != order[first + count - 1])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mix(order) + kind))])
    name = mix(sums[first + count] - sums[first])[useful]
    _, one = np.unique(name, return_index=True)
    first, count, name = first[useful][one], count[useful][one], name[one]
    i = ragged(first, count)
    columns = [np.repeat(name, count).view(np.int64), order[i], size[i], (kind[i] & 1) > 0, (kind[i] & 2) > 0]
    return pa.table([pa.array(c) for c in columns], names=[f.split()[0] for f in _MEMBERS.split(", ")])


def _contents(tokens: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens))])
    last = np.cumsum(size)
    return mix(sums[last] - sums[last - size]).view(np.int64)


def _parities(tokens: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """For each set, a bit per cell that says whether the cell has an odd number of its elements.

    Sets that differ in k elements differ in at most k of these bits.
    """
    cell = (tokens >> np.uint64(32)) % np.uint64(64 * PARITY_WORDS)
    bits = np.zeros((n, PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(bits, (text, (cell >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (cell & np.uint64(63)))
    return bits.view(np.int64)


def _sketches(batches):
    """Size, hash and parities of each set, and how many of its elements fall into each of some cells, modulo 256.

    There is a cell for every two to four elements, and always a power of two.
    """
    for s in slices(batches, "id", "text"):
        tokens, text = shingles(s)
        size = np.bincount(text, minlength=len(s.ids))
        cells = 1 << np.clip(np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64) - 1, 5, 20)
        ends = np.concatenate([[0], np.cumsum(cells)])
        places = ends[text] + (tokens & (cells[text] - 1).astype(np.uint64)).astype(np.int64)
        counts = np.bincount(places, minlength=ends[-1]).astype(np.uint8)
        column = pa.Array.from_buffers(pa.binary(), len(s.ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(counts)])
        odd = pa.FixedSizeListArray.from_arrays(_parities(tokens, text, len(s.ids)).ravel(), PARITY_WORDS).cast(pa.list_(pa.int64()))
        columns = [pa.array(s.ids), pa.array(size), column, pa.array(_contents(tokens, size)), odd]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "cells", "content", "odd"])


def _possible(batches):
    """Pairs with a lower bound ``apart`` of their difference, where nine times that is at most ``most``."""
    for batch in batches:
        apart = np.zeros(batch.num_rows, np.int64)
        for k, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
            x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
            if len(x) != len(y):
                few = min(len(x), len(y))
                x, y = (v.reshape(-1, few).sum(0, dtype=np.uint8) for v in (x, y))
            apart[k] = np.minimum(x - y, y - x).sum(dtype=np.int64)
        near = 9 * apart <= batch.column("most").to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(apart)], ["a", "b", "apart"]).filter(pa.array(near))


def _elements(buckets: int):
    """Pack the elements of all sets by bucket, half of each hash, with the hashes of their sets."""

    def packed(found: list[tuple]) -> pa.RecordBatch:
        token, content = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        half = (token >> np.uint64(32)).astype(np.uint32)
        rows = [(b, pack(half[i]), pack(content[i])) for b, i in dealt_out((token % np.uint64(buckets)).astype(np.int64))]
        return batch_of(rows, ["bucket", "tokens", "contents"], [pa.int32(), pa.binary(), pa.binary()])

    def run(batches):
        found, held = [], 0
        for s in slices(batches, "id", "text"):
            tokens, text = shingles(s)
            found.append((tokens, _contents(tokens, np.bincount(text, minlength=len(s.ids)))[text]))
            held += len(s.data)
            if held >= BUCKET_BYTES:
                yield packed(found)
                held = 0
        if found:
            yield packed(found)

    return run


def _alone(table: pa.Table) -> pa.Table:
    """How many elements of a bucket each set has that no other set has."""
    token, content = unpack(table["tokens"], np.uint32), unpack(table["contents"], np.int64)
    at = np.lexsort((content, token))
    token, content = token[at], content[at]
    first = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(token)) - 1 if len(token) else first
    name, count = np.unique(content[first[content[first] == content[last]]], return_counts=True)
    return pa.table({"content": name, "alone": count.astype(np.int64)})


def _sets(batches):
    """Each document's shingles as 64-bit numbers in ascending order."""
    for s in slices(batches, "id", "text"):
        tokens, text = shingles(s)
        ends = 8 * np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(s.ids)))])
        column = pa.Array.from_buffers(pa.binary(), len(s.ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)])
        yield pa.RecordBatch.from_arrays([pa.array(s.ids), column], ["id", "tokens"])


def _similar(batches):
    """The pairs with 100 * intersection >= 80 * union."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            both = int((both[1:] == both[:-1]).sum())
            keep.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _near(pairs: DataFrame, sketches: DataFrame, most: str = "m + n") -> DataFrame:
    """The pairs (a, b) whose sketches differ by at most a ninth of ``most``, with that difference ``apart``.

    By default, these are the pairs that may be similar; m and n are the sizes of their sets.
    """
    both = pairs.join(sketches.toDF("a", "m", "x"), "a").join(sketches.toDF("b", "n", "y"), "b")
    some = both.select("a", "b", F.expr(most).cast("long").alias("most"), "x", "y")
    return written(some.mapInArrow(_possible, "a long, b long, apart long"), "similar-near")


def _reaching(placed: DataFrame, close: DataFrame) -> DataFrame:
    """Probing members of clusters with each close cluster that can hold a set similar to them.

    Bits that all parities of a cluster have and the member's lacks, or that only the
    member's has, tell the member apart from every set of the cluster.  Parities folded
    to a quarter are enough here and cost less to carry.
    """
    quarter = PARITY_WORDS // 4
    folds = range(quarter)
    folded = [reduce(Column.bitwiseXOR, (F.col("odd")[k] for k in range(i, PARITY_WORDS, quarter))).alias(f"odd_{i}") for i in folds]
    placed = placed.select("*", *folded)
    others = placed.where("found").groupBy("flock", F.col("centre").alias("other_centre")).agg(
        F.max("size").alias("largest"), *(F.bit_and(f"odd_{i}").alias(f"all_{i}") for i in folds), *(F.bit_or(f"odd_{i}").alias(f"some_{i}") for i in folds)
    )
    nearest = lambda i: F.col(f"odd_{i}").bitwiseOR(F.col(f"all_{i}")).bitwiseAND(F.col(f"some_{i}"))
    unlike = sum(F.bit_count(F.col(f"odd_{i}").bitwiseXOR(nearest(i))) for i in folds)
    near = (9 * F.col("apart") <= F.col("reach") + F.col("other_reach")) & (9 * unlike <= F.col("size") + F.col("largest"))
    return placed.where("probes").join(close.join(others, ["flock", "other_centre"]), ["flock", "centre"]).where(near).select(
        "flock", "other_centre", F.col("id").alias("a"), "size", "reach", "most", "odd", "apart"
    )


def _crossing(named: DataFrame, sketches: DataFrame, parities: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share a flock and can be similar.

    The difference of sketches is a metric.  Members of a component with sketches of one
    width form a cluster around its smallest id, and each has a reach: its distance from
    that centre and a ninth of its size.  Two members are similar only if their reaches
    add up to the distance of the centres, so far clusters need no pairs of members.
    All distances here are multiplied by nine.

    ``most`` is four times the size of the largest set that can be similar to a member,
    given how many of its elements other sets have at all.

    Copies of one text with different edits can lie just too far apart, each from all
    others.  Their parities differ in too many bits, so the join of members drops them.
    """
    centres = named.groupBy("component", "width").agg(F.min("id").alias("centre"))
    placed = named.join(maybe_broadcast(centres), ["component", "width"])
    outer = placed.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    radius = _near(outer, sketches, str(ALL)).select(F.col("a").alias("id"), "apart")
    reach = F.col("size") + 9 * F.coalesce("apart", F.lit(0))
    placed = written(placed.join(maybe_broadcast(radius), "id", "left").withColumn("reach", reach).drop("apart"), "similar-placed")

    one = placed.groupBy("flock", "component", "centre").agg(
        F.max("reach").alias("reach"), F.max("most").alias("most"), F.min("size").alias("low"), F.max("size").alias("high"), F.max("probes").alias("probes"), F.max("found").alias("found")
    )
    other = one.select("flock", *(F.col(c).alias(f"other_{c}") for c in one.columns if c != "flock"))
    fits = (F.col("low") * 4 <= F.col("other_high") * 5) & (F.col("other_low") <= F.col("high"))
    fits = fits & (F.col("other_low") * 4 <= F.col("most")) & (F.col("low") * 4 <= F.col("other_most"))
    meets = F.col("probes") & F.col("other_found") & (F.col("component") != F.col("other_component"))
    clusters = one.join(other, "flock").where(meets & fits).select("flock", "centre", "other_centre", "reach", "other_reach")
    clusters = written(clusters, "similar-clusters")
    a, b = F.least("centre", "other_centre").alias("a"), F.greatest("centre", "other_centre").alias("b")
    pairs = clusters.groupBy(a, b).agg(F.max(F.col("reach") + F.col("other_reach")).alias("most"))
    close = _near(pairs, sketches, "most")
    close = clusters.select("flock", "centre", "other_centre", "other_reach", a, b).join(maybe_broadcast(close), ["a", "b"]).drop("a", "b")

    meeting = close.select(F.explode(F.array("centre", "other_centre")).alias("centre")).distinct()
    placed = placed.join(maybe_broadcast(meeting), "centre", "left_semi")
    placed = placed.join(parities.join(maybe_broadcast(placed.select("id").distinct()), "id", "left_semi"), "id")
    found = placed.where("found").select(
        "flock", F.col("centre").alias("other_centre"), F.col("id").alias("b"), F.col("size").alias("other_size"), F.col("reach").alias("b_reach"), F.col("most").alias("other_most"), F.col("odd").alias("other_odd")
    )
    fits = (F.col("size") * 4 <= F.col("other_size") * 5) & (F.col("size") >= F.col("other_size"))
    fits = fits & (F.col("other_size") * 4 <= F.col("most")) & (F.col("size") * 4 <= F.col("other_most"))
    fits = fits & (9 * F.col("apart") <= F.col("reach") + F.col("b_reach"))
    differ = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(PARITY_WORDS))
    both = _reaching(placed, close).join(found, ["flock", "other_centre"]).where(fits & (9 * differ <= F.col("size") + F.col("other_size")))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = rows.join(maybe_broadcast(wanted), "id", "left_semi").mapInArrow(_sets, "id long, tokens binary")
    both = pairs.select("a", "b").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return written(both.select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long"), "similar-links")


def _count_shingles(batches):
    for batch in batches:
        counts = [np.bincount(shingles(s)[1], minlength=len(s.ids)) for s in batch_slices(batch, "text")]
        column = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), column], ["id", "n_shingles"])


def similarity_links(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Links (a, b), enough to connect exactly the documents that chains of similar pairs connect.

    Ids are whole numbers; rows with a null id or without words have no links, and rows
    that share an id count as one document.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // BUCKET_BYTES)
    requests = rows.mapInArrow(_requests(buckets), "bucket int, keys binary, orders binary, sizes binary, kinds binary")
    members = written(requests.groupBy("bucket").applyInArrow(_flocks, _MEMBERS).distinct(), "similar-flocks")
    wanted = members.select("id").distinct()
    sketches = written(rows.join(maybe_broadcast(wanted), "id", "left_semi").mapInArrow(_sketches, "id long, n long, cells binary, content long, odd array<long>"), "similar-sketches")

    # Sketches of a small corpus go to all tasks, so that candidate pairs need no shuffle.
    sketch_bytes = sketches.agg(F.sum(F.octet_length("cells"))).first()[0] or 0
    contents = sketches.select("id", F.col("n").alias("size"), "content", F.octet_length("cells").alias("width"))
    copies = contents.groupBy("content").agg(F.min("id").alias("same"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    contents = written(contents.join(maybe_broadcast(copies), "content", "left").withColumn("same", F.coalesce("same", "id")), "similar-contents")
    parities = sketches.select("id", "odd")
    sketches = sketches.drop("content", "odd")
    sketches = F.broadcast(sketches) if sketch_bytes <= BROADCAST_BYTES else sketches

    # First step: link each flock to its first probing member, or to its first found one.
    fits = F.greatest("size", "other_size") * 4 <= F.least("size", "other_size") * 5
    centre = members.groupBy("flock").agg(
        F.min(F.when(F.col("probes") & F.col("found"), F.struct("id", "size"))).alias("c"), F.min(F.struct("id", "size")).alias("d")
    ).select("flock", F.coalesce("c", "d").alias("c")).select("flock", F.col("c.id").alias("other"), F.col("c.size").alias("other_size"))
    star = members.join(centre, "flock").where((F.col("id") != F.col("other")) & fits)
    pairs = star.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    # One link holds a document in its group, so only its nearest candidate is verified here.
    nearest = _near(pairs, sketches).groupBy("b").agg(F.min(F.struct("apart", "a")).alias("best"))
    tried = written(nearest.select(F.col("best.a").alias("a"), "b"), "similar-tried")
    links = _verified(tried, rows).unionByName(contents.where("id <> same").select(F.col("same").alias("a"), F.col("id").alias("b")))

    # Second step: in flocks that are still apart, compare what probes with what it can find.
    labels = written(components(links), "similar-labels")
    named = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = named.groupBy("flock").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("flock")
    # Documents with equal sets are similar to the same others, so one of them stands for all.
    alike = named.join(apart, "flock", "left_semi").join(contents, ["id", "size"]).groupBy("flock", "component", "same", "content", "width", "size")
    named = written(alike.agg(F.max("probes").alias("probes"), F.max("found").alias("found")).withColumnRenamed("same", "id"), "similar-apart")
    texts = rows.join(maybe_broadcast(named.select("id").distinct()), "id", "left_semi")
    elements = texts.mapInArrow(_elements(buckets), "bucket int, tokens binary, contents binary")
    alone = elements.groupBy("bucket").applyInArrow(_alone, "content long, alone long").groupBy("content").agg(F.sum("alone").alias("alone"))
    # Similar sets have at least four ninths of the sum of their sizes in common, and no partner is below 4 / 5 of a set's size.
    most = 9 * (F.col("size") - F.coalesce("alone", F.lit(0))) - 4 * F.col("size")
    named = named.join(maybe_broadcast(written(alone, "similar-alone")), "content", "left").withColumn("most", most).where("5 * most >= 16 * size").drop("content", "alone")
    more = _crossing(written(named, "similar-named"), sketches, parities).join(tried, ["a", "b"], "left_anti")
    return links.unionByName(_verified(_near(more, sketches), rows))


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, size of its shingle set (``n_shingles``) and ``component_id``, the smallest id it is linked with."""
    groups = components(similarity_links(documents, id_column, text)).withColumnRenamed("node", "id")
    counts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_count_shingles, "id long, n_shingles long")
    return written(counts, "similar-counts").join(groups, "id", "left").select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those that are linked with a smaller id; rows with one id stay or go together."""
    groups = components(similarity_links(documents, id_column, text))
    later = groups.where("node <> component").select(F.col("node").cast(documents.schema[id_column].dataType).alias(id_column))
    return documents.join(maybe_broadcast(later), id_column, "left_anti").select(*documents.columns)
