"""Fulfilment jobs against plain Python over whole tables."""

import uuid
from collections import Counter

import pytest

from cartwright.operators.carts import unique_cart_lines
from cartwright.plans import fulfilment, shipping


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["odd", "sf001"])
def tables(spark, request):
    """The folder, its unique cart lines, current statuses and first times per order id."""
    d = request.getfixturevalue(request.param)
    lines = unique_cart_lines(spark.read.parquet(f"{d}/cart_messages.parquet")).collect()
    current = {r.orderId: r for r in shipping.shipping_status_current(spark, d).collect()}
    times = {r.orderId: r for r in shipping.order_status_timeline(spark, d).collect()}
    return d, lines, current, times


def test_fulfilment(spark, tables):
    d, lines, current, times = tables
    places = {r.cartId: r for r in shipping.shipping_address_latest(spark, d).collect()}
    countries = {}
    for r in sorted(spark.read.parquet(f"{d}/geo_regions.parquet").collect(), key=lambda r: -r.region_id):
        countries |= {state.strip(" ").lower(): r.country for state in r.cities}
    want = Counter()
    for c in lines:
        place, now, first = places.get(c.cardId), current.get(c.orderId), times.get(c.orderId)
        state = place and place.state
        want[
            c.cardId, c.line_index, c.userId, c.issuedTimestamp, c.deliveredOn, c.orderId, c.productId, c.productCategory, c.price, c.amount, c.amount * c.price,
            place and place.city, place and place.zipCode, state, countries.get(state.strip(" ").lower()) if state else None,
            now and now.status, now and now.changeDate, first and first.delivered_at,
        ] += 1
    assert _ms(fulfilment.order_line_fulfilment(spark, d)) == want


def test_reroutes(spark, tables):
    d, lines, current, times = tables
    versions = {}
    for v in shipping.address_history_merge(spark, d).orderBy("cartId", "version").collect():
        versions.setdefault(v.cartId, []).append((v.valid_from.timestamp(), (v.address, v.city, v.zipCode, v.state)))
    want = Counter()
    for c in lines:
        if c.orderId in current and current[c.orderId].status in ("SHIPPED", "IN_TRANSIT"):
            t = times[c.orderId]
            sent = t.in_transit_at if t.shipped_at is None else t.shipped_at
            before = [a for at, a in versions.get(c.cardId, []) if at <= sent]
            if before and before[-1] != versions[c.cardId][-1][1]:
                want[c.cardId, c.line_index, c.orderId, sent, *before[-1], *versions[c.cardId][-1][1]] += 1
    assert _ms(fulfilment.parcel_reroute_list(spark, d)) == want


def test_ledger(spark, tables):
    d, lines, _, times = tables
    want = Counter()
    for c in lines:
        t = times.get(c.orderId)
        if t and t.delivered_at is not None:
            revenue = c.amount * c.price
            for booking, at, value in (("delivery", t.delivered_at, revenue), ("return", t.returned_at, -revenue)):
                if at is not None:
                    want[c.cardId, c.line_index, booking, c.orderId, c.productId, c.productCategory, at, value] += 1
    bookings = fulfilment.revenue_ledger(spark, d)
    assert _ms(bookings) == want
    ledger = "ledger_" + uuid.uuid4().hex[:8]
    for run, some in enumerate([bookings.where("booking = 'delivery'"), bookings, bookings]):
        fulfilment.book_revenue(some, ledger, run)
        fulfilment.book_revenue(some, ledger, run)
    assert _ms(spark.table(ledger)) == want
