"""Reports that join carts, shipping, catalog and status, against plain Python."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cartwright.plans import baskets, cart_reports, carts, shipping
from tests.brute import decode_cart, decode_shipping

FOLDERS = ["sf001", "odd"]
STATUSES = ["CREATED", "PACKED", "SHIPPED", "IN_TRANSIT", "DELIVERED", "RETURNED", "CANCELLED"]


class Model:
    """The tables of one folder, decoded and reduced in plain Python."""

    def __init__(self, d):
        self.cart_rows = pq.read_table(f"{d}/cart_messages.parquet").to_pylist()
        self.ship_rows = pq.read_table(f"{d}/shipping_messages.parquet").to_pylist()
        self.carts = {}
        for r in self.cart_rows:
            ok, c = decode_cart(r["value"])
            self.carts[(r["partition"], r["offset"])] = dict(r, ok=ok, cart=c)
        self.ships = {}
        for r in self.ship_rows:
            ok, a = decode_shipping(r["value"])
            self.ships[(r["partition"], r["offset"])] = dict(r, ok=ok, addr=a)
        best = {}
        for r in self.carts.values():
            if r["ok"] and r["cart"]["cardId"] is not None:
                k = (r["timestamp"], r["partition"], r["offset"])
                cid = r["cart"]["cardId"]
                if cid not in best or k < best[cid][0]:
                    best[cid] = (k, r)
        self.unique = {cid: r for cid, (_, r) in best.items()}
        latest = {}
        for r in self.ships.values():
            if r["ok"] and r["addr"]["cartId"] is not None:
                k = (r["timestamp"], r["partition"], r["offset"])
                cid = r["addr"]["cartId"]
                if cid not in latest or k > latest[cid][0]:
                    latest[cid] = (k, r)
        self.latest = {cid: r["addr"] for cid, (_, r) in latest.items()}
        cat = pq.read_table(f"{d}/product_catalog.parquet").to_pylist()
        current = {}
        for r in sorted(cat, key=lambda r: r["catalog_id"]):
            a = dict(r["attributes"])
            if a.get("id") is None:
                continue
            p = (a.get("price") or "").strip(" ")
            ok = p and p.replace(".", "", 1).isdigit() and p.isascii() and not p.startswith(".") and not p.endswith(".")
            current[a["id"]] = float(p) if ok else None
        self.catalog = current
        self.geo = pq.read_table(f"{d}/geo_regions.parquet").to_pylist()
        events = defaultdict(set)
        for r in pq.read_table(f"{d}/shipping_status.parquet").to_pylist():
            s, c = r["status"], r["changeDate"]
            if s is None or c is None:
                continue
            s = s.strip(" ").upper().replace(" ", "_")
            c = c // 1000 if c > 100_000_000_000 else c
            events[r["orderId"]].add((s, c))
        self.timeline = {}
        self.current = {}
        for o, evs in events.items():
            self.timeline[o] = {s: min((c for st, c in evs if st == s), default=None) for s in STATUSES}
            rank = lambda s: STATUSES.index(s) + 1 if s in STATUSES else 0
            self.current[o] = max(evs, key=lambda e: (e[1], rank(e[0]), e[0].encode()))[0]

    def lines(self):
        for cid, r in self.unique.items():
            for o in r["cart"]["orders"]:
                yield cid, r["cart"], o


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = request.getfixturevalue(request.param)
    return d, Model(d)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def test_backfill_lines_and_dedup(spark, case):
    d, m = case
    want = Counter()
    lines = {}
    for (p, off), r in m.carts.items():
        if r["ok"]:
            c = r["cart"]
            for i, o in enumerate(c["orders"]):
                want[(o["productId"], o["productCategory"], round(o["amount"] * o["price"], 6), c["issuedTimestamp"])] += 1
                lines[(p, off, i)] = (c["cardId"], o["orderId"], o["amount"])
    got = Counter((r.productId, r.productCategory, round(r.totalAmount, 6), r.issueTimeStamp)
                  for r in carts.cart_sales_backfill(spark, d).collect())
    assert got == want
    got = {(r.partition, r.offset, r.line_index): (r.cardId, r.orderId, r.amount)
           for r in carts.cart_lines_table(spark, d).collect()}
    assert got == lines
    msgs = defaultdict(list)
    for r in m.carts.values():
        msgs[(r["key"], r["value"])].append((r["timestamp"], r["partition"], r["offset"]))
    want = {kv: (min(recs)[1], min(recs)[2], len(recs)) for kv, recs in msgs.items()}
    got = {(r.key, r.value): (r.partition, r.offset, r.copies) for r in carts.cart_message_dedup(spark, d).collect()}
    assert got == want


def test_failures_and_orphans(spark, case):
    d, m = case
    want = defaultdict(lambda: [0, 0, 0])
    for recs in (m.carts, m.ships):
        for r in recs.values():
            w = want[(r["topic"], r["partition"])]
            w[0] += 1
            if not r["ok"]:
                w[1] += 1
                w[2] += r["value"] is None or r["value"].strip(" ") == ""
    got = {(r.topic, r.partition): [r.records, r.undecodable, r.null_or_empty]
           for r in cart_reports.decode_failure_summary(spark, d).collect()}
    assert got == dict(want)
    card_ids = {r["cart"]["cardId"] for r in m.carts.values() if r["ok"]}
    orphans = {k for k, r in m.ships.items() if r["ok"] and (r["addr"]["cartId"] is None or r["addr"]["cartId"] not in card_ids)}
    assert {(r.partition, r.offset) for r in shipping.orphan_shipping_messages(spark, d).collect()} == orphans
    shipped = {r["addr"]["cartId"] for r in m.ships.values() if r["ok"]}
    assert {r.cardId for r in shipping.carts_without_shipping(spark, d).collect()} == set(m.unique) - shipped


def test_join_rollup_cube(spark, case):
    d, m = case
    got = {r.cardId: (r.has_address, r.state) for r in shipping.cart_shipping_join(spark, d).collect()}
    assert got == {cid: (cid in m.latest, m.latest[cid]["state"] if cid in m.latest else None) for cid in m.unique}
    states = {}
    for g in m.geo:
        for s in g["cities"]:
            states[s[0].strip(" ").lower()] = (g["country"], s[0])
    roll = defaultdict(lambda: [0, 0.0])
    for cid, r in m.unique.items():
        if cid not in m.latest:
            continue
        st = m.latest[cid]["state"]
        country, name = states.get(st.strip(" ").lower(), (None, None)) if st is not None else (None, None)
        v = sum(o["amount"] * o["price"] for o in r["cart"]["orders"])
        for key in (("state", country, name), ("country", country, None), ("total", None, None)):
            roll[key][0] += 1
            roll[key][1] += v
    got = {(r.level, r.country, r.state): (r.carts, r.revenue) for r in shipping.sales_rollup_geo(spark, d).collect()}
    assert set(got) == set(roll)
    assert all(got[k][0] == v[0] and _close(got[k][1], v[1]) for k, v in roll.items())
    cube = defaultdict(lambda: [0, 0.0])
    for cid, c, o in m.lines():
        st = m.latest[cid]["state"].strip(" ").upper() if cid in m.latest and m.latest[cid]["state"] is not None else None
        for key in ((o["productCategory"], st, False, False), (o["productCategory"], None, False, True),
                    (None, st, True, False), (None, None, True, True)):
            cube[key][0] += 1
            cube[key][1] += o["amount"] * o["price"]
    got = {(r.productCategory, r.state, r.g_category, r.g_state): (r.lines, r.revenue)
           for r in shipping.category_state_cube(spark, d).collect()}
    assert set(got) == set(cube)
    assert all(got[k][0] == v[0] and _close(got[k][1], v[1]) for k, v in cube.items())


def test_validation_and_catalog_audits(spark, case):
    d, m = case
    known_states = {}
    for g in m.geo:
        for s, cities in g["cities"]:
            known_states.setdefault(s.strip(" ").lower(), set()).update(
                c.strip(" ").lower() for c in cities if c is not None)
    got = {(r.partition, r.offset): (r.zip_ok, r.city_placeholder, r.state_known, r.city_known, r.long_address)
           for r in shipping.shipping_address_validation(spark, d).collect()}
    for k, r in m.ships.items():
        if not r["ok"]:
            continue
        a = r["addr"]
        z, city, st, addr = a["zipCode"], a["city"], a["state"], a["address"]
        norm_state = st.strip(" ").lower() if st is not None else None
        want = (
            z is not None and len(z) == 5 and all(ch in "0123456789" for ch in z),
            city == "city",
            norm_state in known_states,
            city is not None and norm_state in known_states and city.strip(" ").lower() in known_states[norm_state],
            addr is not None and len(addr) > 200,
        )
        assert got[k] == want, (k, a)
    missing = Counter(o["productId"] for _, _, o in m.lines() if o["productId"] not in m.catalog)
    got = {r.productId: r.lines for r in cart_reports.cart_products_not_in_catalog(spark, d).collect()}
    assert got == dict(missing)
    audit = Counter()
    for cid, c, o in m.lines():
        cp = m.catalog.get(o["productId"])
        if o["productId"] in m.catalog and cp is not None and abs(o["price"] - cp) > 0.005:
            audit[(cid, o["orderId"])] += 1
    got = Counter((r.cardId, r.orderId) for r in cart_reports.price_mismatch_audit(spark, d).collect())
    assert got == audit


def test_delivery_rates(spark, case):
    d, m = case
    lead = defaultdict(list)
    ontime = defaultdict(lambda: [0, 0])
    ret = defaultdict(lambda: [0, 0])
    canc = defaultdict(lambda: [0, 0])
    for cid, c, o in m.lines():
        t = m.timeline.get(o["orderId"])
        if o["orderId"] in m.current:
            canc[o["productCategory"]][0] += 1
            canc[o["productCategory"]][1] += m.current[o["orderId"]] == "CANCELLED"
        if not t or t["DELIVERED"] is None:
            continue
        lead[o["productCategory"]].append((t["DELIVERED"] - c["issuedTimestamp"]) / 86400)
        ontime[o["productCategory"]][0] += 1
        ontime[o["productCategory"]][1] += t["DELIVERED"] < c["deliveredOn"] + 86400
        if o["productId"] is not None:
            ret[o["productId"]][0] += 1
            ret[o["productId"]][1] += t["RETURNED"] is not None and t["RETURNED"] >= t["DELIVERED"]
    got = {r.productCategory: (r.delivered, r.avg_days, r.min_days, r.max_days)
           for r in shipping.delivery_lead_time_by_category(spark, d).collect()}
    assert set(got) == set(lead)
    for k, v in lead.items():
        assert got[k][0] == len(v) and _close(got[k][1], sum(v) / len(v)) and _close(got[k][2], min(v)) and _close(got[k][3], max(v))
    assert {r.productCategory: [r.delivered, r.on_time] for r in shipping.on_time_delivery_rate(spark, d).collect()} == dict(ontime)
    assert {r.productId: [r.delivered, r.returned] for r in shipping.return_rate_by_product(spark, d).collect()} == dict(ret)
    assert {r.productCategory: [r.tracked, r.cancelled] for r in shipping.cancellation_rate_by_category(spark, d).collect()} == dict(canc)


def test_copurchase_pairs_on_real_carts(spark, case):
    d, m = case
    want = Counter()
    for cid, r in m.unique.items():
        ps = sorted({o["productId"] for o in r["cart"]["orders"] if o["productId"] is not None}, key=lambda s: s.encode())
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                want[(ps[i], ps[j])] += 1
    got = {(r.product_a, r.product_b): r.carts for r in baskets.product_copurchase_pairs(spark, d).collect()}
    assert got == dict(want)


def test_cart_shipping_lag(spark, case):
    d, m = case
    first_ship = {}
    for r in m.ships.values():
        if r["ok"] and r["addr"]["cartId"] is not None:
            c = r["addr"]["cartId"]
            first_ship[c] = min(first_ship.get(c, r["timestamp"]), r["timestamp"])
    want = {cid: (first_ship[cid] - r["timestamp"]).total_seconds() for cid, r in m.unique.items() if cid in first_ship}
    got = {r.cardId: r.lag_seconds for r in shipping.cart_shipping_lag(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) < 1e-6 for k, v in want.items())
