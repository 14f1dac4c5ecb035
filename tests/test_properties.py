"""Property tests: decoding undoes encoding for any cart."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwright import schemas
from cartwright.functions.json_codec import decode_carts, encode_records

# Generated carts are made up: arbitrary text (quotes, backslashes, control
# characters, any script), extreme numbers and nulls.
text = st.one_of(st.none(), st.text(max_size=12))
order = st.tuples(
    text,
    text,
    text,
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
)
cart = st.tuples(
    text,
    text,
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.lists(order, max_size=5),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cart, min_size=1, max_size=40))
def test_decode_undoes_encode(spark, carts):
    df = spark.createDataFrame(carts, schemas.CART)
    values = encode_records(df, schemas.CART)
    back = decode_carts(values, keep=[]).collect()
    assert all(r.decodable for r in back)
    got = sorted((repr(tuple(r[1:])) for r in back))
    want = sorted(repr(tuple(r)) for r in df.collect())
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=30).filter(lambda ws: sum(ws) > 0),
    st.lists(st.integers(min_value=0, max_value=2**60), min_size=1, max_size=60),
)
def test_weighted_draw_matches_binary_search(spark, weights, draws):
    import bisect

    from cartwright.operators.weights import cumulative_weights, weighted_assign

    dim = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "member INT, weight INT")
    ranges = cumulative_weights(dim, ["member"], "weight")
    facts = spark.createDataFrame([(i, u) for i, u in enumerate(draws)], "fact INT, u BIGINT")
    got = {r.fact: r.member for r in weighted_assign(facts, "u", ranges, ["member"]).collect()}
    his, acc = [], 0
    for w in weights:
        acc += w
        his.append(acc)
    want = {i: bisect.bisect_right(his, u % acc) for i, u in enumerate(draws)}
    assert got == want
