"""From published carts to landed sales, through the quarantine and back."""

import json
import re
import uuid
from collections import Counter

import pytest

from cartwright.plans import carts, redrive
from cartwright.schemas import CART_TOPIC, MESSAGE
from cartwright.sources.sales_table import create_sales_table, scan_sales
from tests.brute import decode_cart


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def table(spark, scratch_dir):
    name = "sales_" + uuid.uuid4().hex[:8]
    create_sales_table(spark, name, f"{scratch_dir}/table")
    return name


def _rewritten(record):
    """A parsed cart whose numbers are written as they should be, where that is all that is wrong."""

    def whole(v):
        if isinstance(v, float) and v == v and abs(v) < 1e300:
            return int(v)
        return int(v) if isinstance(v, str) and re.fullmatch(r"\s*-?\d+\s*", v, re.ASCII) else v

    def price(v):
        return float(v) if isinstance(v, str) and re.fullmatch(r"\s*-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v, re.ASCII) else v

    if isinstance(record, dict):
        record |= {k: whole(record[k]) for k in ("issuedTimestamp", "deliveredOn") if k in record}
        for o in record["orders"] if isinstance(record.get("orders"), list) else []:
            if isinstance(o, dict):
                o |= {"amount": whole(o.get("amount")), "price": price(o.get("price"))}
    return record


def recoverable(rows):
    """Expected sales of (partition, offset, value) records that decode only by the looser rules."""
    out = Counter()
    for partition, offset, value in set(rows):
        if value is None or decode_cart(value)[0]:
            continue
        try:
            text = json.dumps(_rewritten(json.JSONDecoder().raw_decode(value.strip())[0]))
        except ValueError:
            continue
        ok, cart = decode_cart(text)
        for i, o in enumerate(cart["orders"] if ok else []):
            out[partition, offset, i, o["productId"], o["productCategory"], o["amount"] * o["price"], cart["issuedTimestamp"]] += 1
    return out


# Made-up carts with numbers in odd forms.
ODD_NUMBERS = [
    '{"cardId": "a", "issuedTimestamp": "86400", "orders": [{"productId": "p", "price": "2.50", "amount": 2.9}, {"price": 1, "amount": " 3 "}]}',
    '{"issuedTimestamp": 86400.7, "deliveredOn": "-5", "orders": [{"price": " .5 ", "amount": "2"}]}',
    '{"orders": [{"price": 1, "amount": 3000000000}]}', '{"orders": [{"price": 1, "amount": "3000000000"}]}',
    '{"orders": [{"price": 1, "amount": "2.9"}]}', '{"orders": [{"price": "1,099", "amount": 1}]}', '{"orders": [{"price": "NaN", "amount": 1}]}',
    '{"orders": [{"price": true, "amount": 1}]}', '{"orders": [{"price": 1, "amount": ""}]}', '{"orders": [null], "issuedTimestamp": "1"}',
    '{"orders": [], "issuedTimestamp": "1"}', '{"cardId": 7, "orders": [{"price": 1, "amount": "1"}]}', '{"orders": [{"amount": "1"', "", None,
    '{"orders": [{"price": 1, "amount": 1}]}',
]


def test_redrive(spark, odd, scratch_dir, table):
    rows = [(None, v, CART_TOPIC, 99, n, None) for n, v in enumerate(ODD_NUMBERS)] * 2
    made_up = spark.createDataFrame(rows, MESSAGE)
    messages = spark.read.parquet(f"{odd}/cart_messages.parquet").select(*MESSAGE.names).unionByName(made_up)
    quarantine = f"{scratch_dir}/quarantine"
    carts.land_backfill(messages, table, quarantine, "w")
    before, held = scan_sales(spark, table).count(), redrive.read_quarantine(spark, quarantine).count()
    want = recoverable([(r.partition, r.offset, r.value) for r in messages.collect()])
    assert sum(k[0] == 99 for k in want) == 3
    for _ in range(2):
        redrive.redrive_quarantine(spark, quarantine, table)
        assert _ms(redrive.recovered_sales(spark, quarantine)) == want
        assert scan_sales(spark, table).count() == before + sum(want.values())
    # The cart without lines has left too.
    assert redrive.read_quarantine(spark, quarantine).count() == held - len({k[:2] for k in want}) - 1


def test_gaps_are_filled_once(spark, odd, scratch_dir, table):
    messages = spark.read.parquet(f"{odd}/cart_messages.parquet")
    carts.land_backfill(messages.where("offset % 3 > 0"), table, f"{scratch_dir}/quarantine", "w")
    want = _ms(carts.cart_sales_backfill(spark, odd))
    missing = want - _ms(scan_sales(spark, table))
    assert missing and _ms(carts.fill_sales_gaps(messages, table)) == missing
    assert _ms(scan_sales(spark, table)) == want
    assert carts.fill_sales_gaps(messages, table).count() == 0
