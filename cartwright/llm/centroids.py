"""K-means in exact integers, with the nearest centroid found from coarse to fine.

Vectors go through a Walsh-Hadamard transform, whose coefficients are sums and
differences of components.  It keeps squared distances but for a factor of the
dimension, and the first coefficients carry the coarse shape.  Differences are
added up from these on.  A sum so far never exceeds the full one, so a centroid
whose sum is already greater than another's full distance is strictly worse and is
dropped; the rest go on to the last coefficient.  All arithmetic is on integers, so
results do not depend on how the rows are split into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import written

SIZE = 64
SCALE = 64
LEVELS = [(0, 4), (4, 16), (16, 64)]
# Beyond this, 64-bit sums of squared coefficient differences could overflow.
LARGEST = 1 << 23
BLOCK = 4096


def _butterfly(rows: np.ndarray) -> np.ndarray:
    out, half = rows, 1
    while half < SIZE:
        pairs = out.reshape(len(rows), SIZE // (2 * half), 2, half)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(rows), SIZE)
        half *= 2
    return out


# Coefficients by their number of sign changes: few changes are coarse.
_COARSE_FIRST = np.argsort((np.diff(_butterfly(np.eye(SIZE, dtype=np.int64)), axis=1) != 0).sum(1), kind="stable")
_BACK = np.argsort(_COARSE_FIRST)


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows, coarse ones first."""
    return _butterfly(rows)[:, _COARSE_FIRST]


def inverse(coefficients: np.ndarray) -> np.ndarray:
    """The integer rows that :func:`transform` made ``coefficients`` of."""
    return _butterfly(coefficients[:, _BACK]) // SIZE


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller one of equals) and the squared distance.

    Both arguments are coefficients from :func:`transform`.
    """
    row, number = (i.ravel() for i in np.indices((len(rows), len(centroids))))
    so_far = np.zeros(len(row), np.int64)

    def leaders() -> np.ndarray:
        start = np.searchsorted(row, np.arange(len(rows)))
        least = np.flatnonzero(so_far == np.minimum.reduceat(so_far, start)[row])
        return least[np.unique(row[least], return_index=True)[1]]

    for low, high in LEVELS:
        so_far = so_far + ((rows[row, low:high] - centroids[number, low:high]) ** 2).sum(1)
        if high < SIZE:
            full = ((rows - centroids[number[leaders()]]) ** 2).sum(1)
            left = so_far <= full[row]
            row, number, so_far = row[left], number[left], so_far[left]
    best = leaders()
    return number[best], so_far[best] // SIZE


def _grid(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and coefficients of the vectors that can be measured."""

    def run(batches):
        for batch in batches:
            column = batch.column(1)
            offsets = column.offsets.to_numpy()
            values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.flatnonzero((np.diff(offsets) == SIZE) & column.is_valid().to_numpy(zero_copy_only=False))
            rows = values[offsets[whole][:, None] + np.arange(SIZE)]
            with np.errstate(over="ignore", invalid="ignore"):
                rows = np.floor(rows * SCALE)
                fine = (np.abs(rows) < LARGEST).all(1)
            coefficients = transform(rows[fine].astype(np.int64))
            lists = pa.ListArray.from_arrays(np.arange(len(coefficients) + 1, dtype=np.int32) * SIZE, coefficients.ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(whole[fine])), lists], ["vec_id", "coefficients"])

    kind = vectors.schema[vec_id].dataType.simpleString()
    return vectors.select(vectors[vec_id], vectors[vector]).mapInArrow(run, f"vec_id {kind}, coefficients array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part.column("coefficients").flatten().to_numpy().reshape(-1, SIZE).astype(np.int64)


def _means(grid: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each centroid's mean vector; a centroid without vectors stays."""
    moved = transform(centroids)

    def run(batches):
        count, total = np.zeros(len(moved), np.int64), np.zeros((len(moved), SIZE), np.int64)
        for _, rows in _blocks(batches):
            number, _ = nearest(rows, moved)
            for c in np.unique(number):
                count[c] += (number == c).sum()
                total[c] += rows[number == c].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(moved))), pa.array(count), pa.array(list(total))], ["cluster", "n", "total"])

    parts = grid.mapInArrow(run, "cluster long, n long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(SIZE))).alias("total"))
    out = centroids.copy()
    for r in sums.where("n > 0").collect():
        out[r.cluster] = inverse(np.array([r.total]))[0] // r.n
    return out


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of k-means.

    Components ``x`` become ``floor(64 * x)``.  The first centroids are the ``k``
    vectors whose ids have the smallest SHA-256 with ``seed``.  Columns: ``vec_id``,
    ``cluster``, the squared ``distance``, its sum over the cluster and over all
    vectors (``cluster_inertia``, ``inertia``) and ``centroid_sha256``.

    Left out are vectors that are null, do not have 64 components, or have one that is
    null, not finite, or ``2 ** 17`` or more in size, whose distances 64 bits do not
    hold.  Repeated rows are vectors of their own.  A vector without an id gets a
    cluster but is no first centroid.  With fewer than ``k`` vectors there are fewer
    clusters, and without any vector that has an id there are no rows.

    The driver holds the ``k`` centroids and one sum for each, whatever the number of
    vectors; tasks add their vectors up before anything is shuffled.
    """
    grid = written(_grid(vectors, vec_id, vector), "vector-coefficients")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = grid.where("vec_id IS NOT NULL").orderBy(drawn, "coefficients").limit(k).collect()
    centroids = inverse(np.array([r.coefficients for r in first], np.int64).reshape(-1, SIZE))
    if first:
        for _ in range(rounds):
            centroids = _means(grid, centroids)
    moved = transform(centroids)

    def run(batches):
        for batch, rows in _blocks(batches):
            number, distance = nearest(rows, moved)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = grid.schema["vec_id"].dataType.simpleString()
    assigned = written((grid if first else grid.limit(0)).mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = vectors.sparkSession.createDataFrame(
        [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
