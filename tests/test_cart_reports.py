"""Cart-topic reports against plain-Python versions over the real and odd tables."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cartwright.plans import cart_reports, carts
from tests.brute import decode_cart

FOLDERS = ["sf001", "odd"]


def _records(data_dir):
    """Distinct records: (partition, offset) -> row dict with the decoded cart."""
    out = {}
    for r in pq.read_table(f"{data_dir}/cart_messages.parquet").to_pylist():
        ok, cart = decode_cart(r["value"])
        out[(r["partition"], r["offset"])] = dict(r, ok=ok, cart=cart)
    return out


def _unique(records):
    best = {}
    for r in records.values():
        if not r["ok"] or r["cart"]["cardId"] is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        cid = r["cart"]["cardId"]
        if cid not in best or key < best[cid][0]:
            best[cid] = (key, r)
    return {cid: r for cid, (_, r) in best.items()}


def _close(a, b):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_carts(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = _unique(_records(d))
    got = {r.cardId: r for r in carts.unique_carts(spark, d).collect()}
    assert set(got) == set(want)
    for cid, r in want.items():
        g, c = got[cid], r["cart"]
        assert (g.userId, g.issuedTimestamp, g.deliveredOn, g.partition, g.offset) == (
            c["userId"], c["issuedTimestamp"], c["deliveredOn"], r["partition"], r["offset"])
        assert g.n_lines == len(c["orders"]) and g.units == sum(o["amount"] for o in c["orders"])
        assert _close(g.cart_value, sum(o["amount"] * o["price"] for o in c["orders"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_summary_baskets_gaps(spark, request, folder):
    d = request.getfixturevalue(folder)
    uniq = _unique(_records(d))
    per_user = defaultdict(list)
    sizes = Counter()
    for cid, r in uniq.items():
        per_user[r["cart"]["userId"]].append((r["cart"]["issuedTimestamp"], cid, r["cart"]))
        sizes[len(r["cart"]["orders"])] += 1
    got = {r.userId: r for r in cart_reports.user_cart_summary(spark, d).collect()}
    assert set(got) == set(per_user)
    for u, cs in per_user.items():
        assert got[u].carts == len(cs)
        assert got[u].lines == sum(len(c["orders"]) for _, _, c in cs)
        assert (got[u].first_issued, got[u].last_issued) == (min(t for t, _, _ in cs), max(t for t, _, _ in cs))
    hist = {r.n_lines: (r.carts, r.share) for r in cart_reports.basket_size_histogram(spark, d).collect()}
    assert {k: v[0] for k, v in hist.items()} == dict(sizes)
    gaps = {r.cardId: (r.seq, r.prev_cardId, r.gap_days) for r in cart_reports.repeat_purchase_gaps(spark, d).collect()}
    for u, cs in per_user.items():
        if u is None:
            continue
        cs.sort(key=lambda t: (t[0], t[1]))
        for i, (t, cid, _) in enumerate(cs):
            prev = cs[i - 1] if i else None
            assert gaps[cid] == (i + 1, prev[1] if prev else None, (t - prev[0]) // 86400 if prev else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_carts_and_key_mismatch(spark, request, folder):
    d = request.getfixturevalue(folder)
    late, mismatch = {}, {}
    for (p, o), r in _records(d).items():
        if not r["ok"]:
            continue
        c = r["cart"]
        arrival = int(r["timestamp"].timestamp()) // 86400 * 86400
        lag = (arrival - c["issuedTimestamp"]) // 86400
        kind = "late" if lag > 6 else "early" if lag < -6 else "same_day" if lag == 0 else None
        if kind:
            late[(p, o)] = (c["cardId"], c["issuedTimestamp"], arrival, lag, kind)
        k = r["key"]
        if k is None or c["cardId"] is None or k != c["cardId"]:
            mismatch[(p, o)] = (k, c["cardId"], k is not None and c["cardId"] is not None and k.lower() == c["cardId"].lower())
    got = {(r.partition, r.offset): (r.cardId, r.issuedTimestamp, r.arrival_day, r.lag_days, r.kind)
           for r in cart_reports.late_cart_report(spark, d).collect()}
    assert got == late
    got = {(r.partition, r.offset): (r.key, r.cardId, r.case_only) for r in cart_reports.cart_key_mismatch(spark, d).collect()}
    assert got == mismatch


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_partition_stats(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = {}
    for table in ("cart_messages", "shipping_messages"):
        rows = pq.read_table(f"{d}/{table}.parquet").to_pylist()
        by_part = defaultdict(dict)
        count = Counter()
        for r in rows:
            by_part[(r["topic"], r["partition"])][r["offset"]] = r
            count[(r["topic"], r["partition"])] += 1
        for key, recs in by_part.items():
            offs = sorted(recs)
            back = sum(1 for a, b in zip(offs, offs[1:]) if recs[b]["timestamp"] < recs[a]["timestamp"])
            want[key] = (len(offs), offs[0], offs[-1], offs[-1] - offs[0] + 1 - len(offs), count[key] - len(offs),
                         sum(1 for o in offs if recs[o]["key"] is None), sum(1 for o in offs if recs[o]["value"] is None),
                         back)
    got = {(r.topic, r.partition): (r.records, r.min_offset, r.max_offset, r.missing, r.copies, r.null_keys,
                                    r.null_values, r.backwards)
           for r in cart_reports.topic_partition_stats(spark, d).collect()}
    assert got == want


def test_estimates_within_bounds(spark, sf001):
    d = sf001
    uniq = _unique(_records(d))
    users = defaultdict(set)
    values = defaultdict(list)
    for r in uniq.values():
        c = r["cart"]
        values[c["issuedTimestamp"]].append(sum(o["amount"] * o["price"] for o in c["orders"]))
        for o in c["orders"]:
            if c["userId"] is not None:
                users[o["productCategory"]].add(c["userId"])
    for r in cart_reports.approx_distinct_users_by_category(spark, d).collect():
        exact = len(users.get(r.productCategory, ()))
        assert abs(r.users - exact) <= 0.05 * exact
    for r in cart_reports.approx_cart_value_quantiles(spark, d).collect():
        vs = values[r.issuedTimestamp]
        assert r.carts == len(vs)
        for q, ans in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(math.isclose(ans, v, rel_tol=1e-12) for v in vs)
            rank = sum(1 for v in vs if v <= ans * (1 + 1e-12))
            assert abs(rank - q * len(vs)) <= 0.01 * len(vs) + 1


def test_heavy_hitters_and_sample(spark, sf001):
    d = sf001
    lines = Counter()
    for r in _records(d).values():
        if r["ok"]:
            for o in r["cart"]["orders"]:
                if o["productId"] is not None:
                    lines[o["productId"]] += 1
    total = sum(lines.values())
    got = {r.productId: r.lines for r in cart_reports.heavy_hitter_products(spark, d).collect()}
    assert {p for p, n in lines.items() if n >= 0.01 * total} <= set(got)
    assert all(lines[p] >= 0.009 * total and abs(n - lines[p]) <= 0.001 * total for p, n in got.items())
    a = cart_reports.stratified_cart_sample(spark, d, fraction=0.2, seed="7").collect()
    b = cart_reports.stratified_cart_sample(spark, d, fraction=0.2, seed="7").collect()
    assert sorted(a) == sorted(b)
    uniq = _unique(_records(d))
    strata = Counter(r["cart"]["orders"][0]["productCategory"] for r in uniq.values() if r["cart"]["orders"])
    got = Counter(r.stratum for r in a)
    for s, n in strata.items():
        assert abs(got[s] - 0.2 * n) <= 3 * math.sqrt(0.2 * n) + 1


def test_gaps_across_chunks(spark):
    # Made-up carts of one user spread over several days and cardId prefixes.
    rows = [("u", "ab2", 0), ("u", "aa1", 0), ("u", "zz9", 86400), ("u", "009", 3 * 86400), ("v", "x", 5)]
    df = spark.createDataFrame(rows, "userId STRING, cardId STRING, issuedTimestamp BIGINT")
    got = {r.cardId: (r.seq, r.prev_cardId, r.gap_days) for r in cart_reports.purchase_gaps(df).collect()}
    assert got == {
        "aa1": (1, None, None), "ab2": (2, "aa1", 0), "zz9": (3, "ab2", 1), "009": (4, "zz9", 2), "x": (1, None, None),
    }


def test_exact_stratum_sizes_with_null_and_hot_strata(spark):
    from cartwright.operators.sampling import stratified_sample

    # Made-up strata: one hot, one small, one null, one too small to sample.
    rows = [("hot", f"h{i}") for i in range(20000)] + [("small", f"s{i}") for i in range(130)]
    rows += [(None, f"n{i}") for i in range(333)] + [("tiny", "t0")]
    df = spark.createDataFrame(rows, "stratum STRING, cardId STRING")
    got = stratified_sample(df, "stratum", "cardId", 0.01, "9", buckets=16)
    sizes = Counter(r.stratum for r in got.collect())
    assert sizes == Counter({"hot": 200, "small": 1, None: 3})
    again = stratified_sample(df.repartition(7), "stratum", "cardId", 0.01, "9", buckets=16)
    assert sorted(got.collect(), key=str) == sorted(again.collect(), key=str)


def test_late_carts_at_the_ends_of_64_bits(spark):
    import datetime as dt

    from cartwright.plans.cart_reports import late_carts

    stamp = dt.datetime(2026, 5, 1, 12)
    rows = [(0, k, stamp, f"c{k}", t) for k, t in enumerate([-(2**63), 2**63 - 1])]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, cardId string, issuedTimestamp long")
    assert {r.cardId: r.kind for r in late_carts(df).collect()} == {"c0": "late", "c1": "early"}
