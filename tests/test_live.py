"""Live views keep records that arrive long after newer ones, and drop copies that do."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from cartwright.schemas import CART_TOPIC, SHIPPING_TOPIC
from cartwright.streaming import by_day

DAY = datetime(2026, 5, 1, 10, tzinfo=timezone.utc)


def _cart(n, offset, **after):
    """A made-up cart record of one line worth 2.0."""
    order = {"orderId": f"o{n}", "productId": "p", "productCategory": "c", "price": 1.0, "amount": 2}
    cart = {"cardId": f"c{n}", "userId": "u", "issuedTimestamp": 1, "deliveredOn": 2, "orders": [order]}
    return (f"c{n}", json.dumps(cart), CART_TOPIC, 0, offset, DAY + timedelta(**after))


def _address(n, offset, **after):
    """A made-up shipping record."""
    address = {"cartId": f"c{n}", "address": "a", "city": "b", "zipCode": "1", "state": "s"}
    return (f"c{n}", json.dumps(address), SHIPPING_TOPIC, 0, offset, DAY + timedelta(**after))


def test_a_join_reads_only_the_days_in_reach(spark, scratch_dir):
    records = spark.createDataFrame([(n, DAY + timedelta(days=n)) for n in range(10)], "n INT, time TIMESTAMP")
    by_day.keep_days(records, f"{scratch_dir}/log", 0)
    days = by_day.days_within(records.where("n = 4"), "10 hours")
    found = by_day.read_days(spark, f"{scratch_dir}/log", "n INT, time TIMESTAMP", days, 0)
    assert sorted(r.n for r in found.collect()) == [3, 4, 5] and len(found.inputFiles()) == 3
    assert by_day.read_days(spark, f"{scratch_dir}/log", "n INT, time TIMESTAMP", days, -1).isEmpty()
