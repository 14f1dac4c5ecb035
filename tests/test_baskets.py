"""Basket jobs against plain-Python versions over small made-up baskets."""

import itertools
from collections import Counter

import pytest

from cartwright.operators import baskets as ops

# Made-up carts: c5 holds one product twice, c6 a product bought alone,
# c7 only a null product.
LINES = [
    ("c1", "a"), ("c1", "b"), ("c1", "c"),
    ("c2", "a"), ("c2", "b"),
    ("c3", "a"), ("c3", "b"), ("c3", "d"),
    ("c4", "a"), ("c4", "c"), ("c4", "b"),
    ("c5", "e"), ("c5", "e"), ("c5", "f"),
    ("c6", "g"),
    ("c7", None),
]


def _baskets():
    b = {}
    for cart, p in LINES:
        b.setdefault(cart, set())
        if p is not None:
            b[cart].add(p)
    return b


@pytest.fixture()
def items(spark):
    df = spark.createDataFrame(LINES, "cardId STRING, productId STRING")
    return ops.basket_items(df)


def test_pairs(items):
    want = Counter()
    for s in _baskets().values():
        for a, b in itertools.combinations(sorted(s), 2):
            want[(a, b)] += 1
    got = {(r.product_a, r.product_b): r.carts for r in ops.copurchase_pairs(items).collect()}
    assert got == dict(want)


def test_components(spark, items):
    nodes = items.select("productId").distinct()
    got = {r.productId: (r.component, r.size) for r in ops.connected_components(nodes, ops.copurchase_pairs(items)).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "e": ("e", 2), "f": ("e", 2), "g": ("g", 1),
    }


def test_pagerank_fixed_point(spark, items):
    nodes = items.select("productId").distinct()
    pairs = ops.copurchase_pairs(items)
    got = {r.productId: r.score for r in ops.pagerank(nodes, pairs).collect()}
    names = sorted(got)
    n = len(names)
    w = Counter()
    for r in pairs.collect():
        w[(r.product_a, r.product_b)] += r.carts
        w[(r.product_b, r.product_a)] += r.carts
    out = Counter()
    for (u, _), c in w.items():
        out[u] += c
    r = {v: 1.0 / n for v in names}
    for _ in range(1000):
        dangling = sum(r[u] for u in names if out[u] == 0)
        r = {
            v: 0.15 / n + 0.85 * (sum(r[u] * w[(u, v)] / out[u] for u in names if w[(u, v)]) + dangling / n)
            for v in names
        }
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in names:
        assert abs(got[v] - r[v]) <= 1e-4 * r[v]


def test_itemsets_and_rules(spark, items):
    baskets = _baskets()
    n = len(baskets)
    sets = ops.frequent_itemsets(items, n, min_support=0.0, max_size=3).collect()
    got = {tuple(r["items"]): r.baskets for r in sets}
    want = {}
    universe = sorted({p for s in baskets.values() for p in s})
    for k in (1, 2, 3):
        for combo in itertools.combinations(universe, k):
            c = sum(1 for s in baskets.values() if set(combo) <= s)
            if c >= 3:
                want[combo] = c
    assert got == want
    rules = ops.association_rules(spark.createDataFrame(sets), n, 0.0).collect()
    for r in rules:
        s = tuple(sorted([*r.antecedent, r.consequent]))
        assert r.confidence == pytest.approx(want[s] / want[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence / (want[(r.consequent,)] / n))
    assert len(rules) == sum(len(s) for s in want if len(s) >= 2)
