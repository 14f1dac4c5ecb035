"""Exact k-means against plain integer arithmetic over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from cartwright.llm import centroids, queries
from tests.conftest import data_root


def plain(rows, k=16, rounds=3, seed=1):
    """{vec_id: (cluster, distance)} and the centroids, by comparing every vector with every centroid."""
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    drawn = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    means = [v for _, v in drawn[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        own = [min((far(v, m), c) for c, m in enumerate(means)) for _, v in kept]
        if last:
            return sorted((str(i), c, d) for (i, _), (d, c) in zip(kept, own, strict=True)), means
        for c in range(len(means)):
            if group := [v for (_, v), (_, at) in zip(kept, own, strict=True) if at == c]:
                means[c] = [sum(x) // len(group) for x in zip(*group, strict=True)]


def check(df, rows, **options):
    want, means = plain(rows, **options)
    got = df.collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) and r.inertia == sum(d for *_, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/embeddings.parquet").select("vec_id", "embedding").collect()]
    check(queries.vector_clusters(spark, d), rows)


def test_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in draw.integers(-2, 3, 64) / 64] for _ in range(12)]
    bad = [None, [], vectors[0][:63], [*vectors[0], 0.0], [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]]]
    rows = [*enumerate(vectors * 3), (0, vectors[0]), (None, vectors[1]), *((100 + k, v) for k, v in enumerate(bad))]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id int, embedding array<double>, coefficients string").repartition(3)
    check(centroids.cluster_vectors(df, k=5), rows, k=5)
    check(centroids.cluster_vectors(df.where("vec_id < 3"), k=16), [r for r in rows if r[0] is not None and r[0] < 3], k=16)
    assert centroids.cluster_vectors(df.limit(0)).count() == 0


def test_transform_keeps_distances_and_ties():
    draw = np.random.default_rng(4)
    rows, means = draw.integers(-3, 3, (200, 64)), draw.integers(-3, 3, (9, 64))
    means[7] = means[2]
    assert (centroids.inverse(centroids.transform(rows)) == rows).all()
    number, distance = centroids.nearest(centroids.transform(rows), centroids.transform(means))
    full = ((rows[:, None] - means) ** 2).sum(2)
    assert (number == full.argmin(1)).all() and (distance == full.min(1)).all()
