"""Catalog typing and geography flattening."""

from pyspark.sql import functions as F

from cartwright.operators.catalog import catalog_current, geo_flatten, parse_price


def test_price_parsing(spark):
    texts = [" 479 ", "1,099", "n/a", "12.50", "5.", ".5", "", None, "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.p for r in df.select(parse_price(F.col("t")).alias("p")).collect()]
    assert got == [479.0, None, None, 12.5, None, None, None, None, 7.0]


def test_latest_listing_wins(spark):
    # Made-up catalog rows: a relisted product, a wrongly cased price key, a row without id.
    raw = spark.createDataFrame(
        [(1, {"id": "P", "category": "c", "price": "10"}, 5),
         (2, {"id": "P", "category": "c", "price": "12"}, 6),
         (3, {"id": "p", "Price": "9"}, 1),
         (4, {"category": "c"}, 1)],
        "catalog_id BIGINT, attributes MAP<STRING,STRING>, weight INT",
    )
    got = {r.productId: (r.catalog_id, r.price) for r in catalog_current(raw).collect()}
    assert got == {"P": (2, 12.0), "p": (3, None)}


def test_geo_flatten(spark):
    # Made-up geography: a state with no cities and a city without weight.
    geo = spark.createDataFrame(
        [(1, "X", {"A": ["x", "y"], "B": ["z"], "E": []}, {"x": 3, "z": 5})],
        "region_id BIGINT, country STRING, cities MAP<STRING, ARRAY<STRING>>, city_weight MAP<STRING, INT>",
    )
    got = sorted((r.state, r.city, r.weight) for r in geo_flatten(geo).collect())
    assert got == [("A", "x", 3), ("A", "y", None), ("B", "z", 5)]


def test_price_with_trailing_newline_is_unparsable(spark):
    df = spark.createDataFrame([("479\n",), ("479",)], "t STRING")
    assert [r.p for r in df.select(parse_price(F.col("t")).alias("p")).collect()] == [None, 479.0]
