import pyarrow.parquet as pq
import pytest

from cartwright.plans import carts as plans
from tests.brute import decode_cart

# Made-up message values covering each decode rule.
CASES = [
    ('{"cardId":"a","userId":"u","issuedTimestamp":5,"deliveredOn":9,"orders":[{"orderId":"o","productId":"p","productCategory":"c","price":2.5,"amount":2}]}', True),
    ('{"cardId":"a","orders":[]}', True),
    ('{"cardId":"a","orders":[null]}', False),
    ('{"cardId":"a"}', False),
    ('{"cardId":"a","orders":null}', False),
    ("", False),
    (None, False),
    ("null", False),
    ('[{"cardId":"a","orders":[]}]', False),
    ('{"cardId":"a","orders":[{"amount":3000000000}]}', False),
    ("{'cardId':'a','orders':[]}", False),
    ('{"cardId":"a","orders":[{"amount":"2"}]}', False),
    ('{"cardId":"a","orders":[{"amount":2.9}]}', False),
    ('{"cardId":"a","orders":[]} {"trailer":1}', True),
    ('  {"cardId":"a",\n "orders":[]}\n', True),
    ('{"cardId":"a","orders":[{"orderId":"o","price":1,"amount":2}', False),
    ('{"cardId":5,"orders":[]}', False),
    ('{"CardId":"a","orders":[],"extra":[1,2]}', True),
    ('{"cardId":"a","orders":[{"productId":{"x":1}}]}', False),
    ('{"cardId":"a","orders":[{"price":NaN}]}', False),
    ('{"cardId":"a","orders":[{"price":7,"amount":null}]}', True),
    ('{"cardId":"Talv\\u00e9","orders":[{"productId":"Talvé"}]}', True),
]


def test_decode_cases(spark):
    df = spark.createDataFrame(
        [("cart-topic", 0, i, v) for i, (v, _) in enumerate(CASES)],
        "topic STRING, partition INT, offset BIGINT, value STRING",
    )
    got = {r["offset"]: r for r in plans.decode_carts_table(df).collect()}
    assert len(got) == len(CASES)
    for i, (v, want) in enumerate(CASES):
        r = got[i]
        assert r["decodable"] is want, v
        ok, cart = decode_cart(v)
        assert ok is want, v
        if want:
            assert r["cardId"] == cart["cardId"]
            assert [o.asDict() for o in r["orders"]] == cart["orders"]
            assert r["issuedTimestamp"] == cart["issuedTimestamp"]
        else:
            assert r["cardId"] is None and r["orders"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/cart_messages.parquet").to_pylist()
    want = {}
    for r in rows:
        want[(r["partition"], r["offset"])] = decode_cart(r["value"])
    got = plans.cart_json_decode(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        ok, cart = want[(r["partition"], r["offset"])]
        assert r["decodable"] is ok
        if ok:
            assert (r["cardId"], r["userId"], r["issuedTimestamp"], r["deliveredOn"]) == (
                cart["cardId"], cart["userId"], cart["issuedTimestamp"], cart["deliveredOn"])
            assert [o.asDict() for o in r["orders"]] == cart["orders"]


def test_strict_mode_fails_on_first_bad_record(spark):
    # Made-up records: one good cart and one broken value.
    df = spark.createDataFrame(
        [("cart-topic", 0, 1, '{"cardId":"a","orders":[]}'), ("cart-topic", 0, 2, "{broken")],
        "topic STRING, partition INT, offset BIGINT, value STRING",
    )
    with pytest.raises(Exception, match="undecodable cart record"):
        plans.decode_carts_table(df, strict=True).collect()
    ok = df.where("offset = 1")
    assert plans.decode_carts_table(ok, strict=True).count() == 1


def test_reject_unknown_fields(spark):
    from cartwright.functions.json_codec import decode_carts

    # Made-up values with unknown, wrongly cased and line-level extra fields.
    values = [
        '{"cardId":"a","orders":[{"productId":"p","amount":1}]}',
        '{"cardId":"a","channel":"web","orders":[]}',
        '{"CardId":"a","orders":[]}',
        '{"cardId":"a","orders":[{"productId":"p","giftWrap":true}]}',
        '{"cardId":"a","orders":[]} {"trailer":1}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset BIGINT, value STRING")
    lenient = {r.offset: r.decodable for r in decode_carts(df, keep=["offset"]).collect()}
    strict = {r.offset: r.decodable for r in decode_carts(df, keep=["offset"], reject_unknown=True).collect()}
    assert lenient == {0: True, 1: True, 2: True, 3: True, 4: True}
    assert strict == {0: True, 1: False, 2: False, 3: False, 4: True}


def test_encode_then_decode_round_trip(spark):
    from cartwright import schemas
    from cartwright.functions.json_codec import decode_carts, encode_records
    from cartwright.operators.carts import message_value

    # Made-up carts, one with nulls and an empty order list.
    carts = spark.createDataFrame(
        [("c1", "u1", 86400, 345600, [("o1", "p", "k", 2.5, 3), ("o2", None, None, 0.0, 0)]),
         ("c2", None, 0, 0, [])],
        schemas.CART,
    )
    values = message_value(encode_records(carts, schemas.CART))
    assert values.columns == ["value"]
    first = values.first().value
    assert first.startswith('{"cardId":"c1","userId":"u1","issuedTimestamp":86400,"deliveredOn":345600,"orders":')
    back = decode_carts(values, keep=[])
    assert [tuple(r[1:]) for r in back.collect()] == [tuple(r) for r in carts.collect()]


def test_strict_mode_without_position_columns(spark):
    from cartwright.functions.json_codec import decode_carts

    # A made-up broken value with no partition or offset columns.
    df = spark.createDataFrame([("{broken",)], "value STRING")
    with pytest.raises(Exception, match="undecodable cart record"):
        decode_carts(df, keep=[], strict=True).collect()
