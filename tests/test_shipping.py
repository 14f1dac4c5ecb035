"""Shipping decode and address jobs against plain-Python versions."""

import pyarrow.parquet as pq
import pytest

from cartwright.plans import shipping
from tests.brute import decode_shipping


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shipping_decode_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/shipping_messages.parquet").to_pylist()
    want = {(r["partition"], r["offset"]): decode_shipping(r["value"]) for r in rows}
    got = shipping.shipping_address_decode(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        ok, addr = want[(r.partition, r.offset)]
        assert r.decodable is ok
        if ok:
            assert (r.cartId, r.address, r.city, r.zipCode, r.state) == (
                addr["cartId"], addr["address"], addr["city"], addr["zipCode"], addr["state"])


def test_bare_number_zip(spark):
    # Made-up shipping values: a bare number zip, a fractional one, a numeric cart id.
    df = spark.createDataFrame(
        [("shipping-topic", 0, 1, '{"cartId":"c","zipCode":4210}'),
         ("shipping-topic", 0, 2, '{"cartId":"c","zipCode":42.5}'),
         ("shipping-topic", 0, 3, '{"cartId":7}')],
        "topic STRING, partition INT, offset BIGINT, value STRING",
    )
    from cartwright.functions.json_codec import decode_shipping as dec
    got = {r.offset: (r.decodable, r.zipCode) for r in dec(df).collect()}
    assert got == {1: (True, "4210"), 2: (False, None), 3: (False, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_and_history_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/shipping_messages.parquet").to_pylist()
    seen = {}
    for r in rows:
        ok, addr = decode_shipping(r["value"])
        if ok and addr["cartId"] is not None:
            seen[(r["partition"], r["offset"])] = (r["timestamp"], r["partition"], r["offset"], addr)
    per_cart = {}
    for rec in seen.values():
        per_cart.setdefault(rec[3]["cartId"], []).append(rec)
    fields = ("address", "city", "zipCode", "state")
    latest = {}
    history = []
    for cart, recs in per_cart.items():
        recs.sort(key=lambda t: (t[0], t[1], t[2]))
        latest[cart] = tuple(recs[-1][3][f] for f in fields)
        versions = []
        for ts, _, _, addr in recs:
            vals = tuple(addr[f] for f in fields)
            if not versions or versions[-1][0] != vals:
                versions.append((vals, ts))
        for i, (vals, ts) in enumerate(versions):
            nxt = versions[i + 1][1] if i + 1 < len(versions) else None
            history.append((cart, i + 1, *vals, ts, nxt, i + 1 == len(versions)))
    got_latest = {r.cartId: (r.address, r.city, r.zipCode, r.state) for r in shipping.shipping_address_latest(spark, data_dir).collect()}
    assert got_latest == latest

    def norm(t):
        return tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None and hasattr(x, "year") else x for x in t)

    got_hist = sorted(norm((r.cartId, r.version, r.address, r.city, r.zipCode, r.state, r.valid_from, r.valid_to, r.is_current))
                      for r in shipping.shipping_address_history(spark, data_dir).collect())
    assert len(got_hist) == len(history)
    assert [g[:6] + (g[8],) for g in got_hist] == sorted(h[:6] + (h[8],) for h in history)
