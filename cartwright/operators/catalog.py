"""The product catalog and the geography dimension.

The raw catalog stores each product as a string map with keys ``id``,
``category`` and ``price`` (text); a product's display name may be listed
again later with another price, and the latest listing wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A usable price: digits, optionally a decimal point followed by digits.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def parse_price(text: F.Column) -> F.Column:
    """Price text to a double: trimmed of spaces, digits with an optional
    fraction; anything else (``1,099``, ``n/a``, absent) gives null."""
    t = F.trim(text)
    return F.when(t.rlike(PRICE_PATTERN), t.cast("double"))


def catalog_typed(raw: DataFrame) -> DataFrame:
    """Typed rows: catalog_id, productId, productCategory, price, weight.

    Map keys match exactly (``Price`` is not ``price``); other keys are
    ignored.
    """
    a = F.col("attributes")
    return raw.select(
        "catalog_id",
        a.getItem("id").alias("productId"),
        a.getItem("category").alias("productCategory"),
        parse_price(a.getItem("price")).alias("price"),
        F.col("weight"),
    )


def catalog_rejects(raw: DataFrame) -> DataFrame:
    """Catalog rows with an absent id, category or price, or an unparsable
    price, with the reason."""
    a = F.col("attributes")
    reason = (
        F.when(a.getItem("id").isNull(), "missing id")
        .when(a.getItem("category").isNull(), "missing category")
        .when(a.getItem("price").isNull(), "missing price")
        .when(parse_price(a.getItem("price")).isNull(), "unparsable price")
    )
    return raw.select("catalog_id", "attributes", reason.alias("reason")).where("reason IS NOT NULL")


def catalog_current(raw: DataFrame) -> DataFrame:
    """One entry per non-null productId: the listing with the largest catalog_id."""
    t = catalog_typed(raw).where("productId IS NOT NULL")
    latest = t.groupBy("productId").agg(
        F.max(F.struct("catalog_id", "productCategory", "price", "weight")).alias("r")
    )
    return latest.select("productId", "r.catalog_id", "r.productCategory", "r.price", "r.weight")


def geo_flatten(geo: DataFrame) -> DataFrame:
    """One row per (state, city list element) with the city's weight.

    Repeated elements repeat rows, a null element gives a null city, an empty
    list gives nothing; the weight is looked up by exact city name.
    """
    states = geo.select(
        "region_id", "country", "city_weight", F.explode("cities").alias("state", "city_list")
    )
    cities = states.select(
        "region_id", "country", "state", "city_weight", F.explode("city_list").alias("city")
    )
    return cities.select(
        "region_id",
        "country",
        "state",
        "city",
        F.when(F.col("city").isNotNull(), F.try_element_at("city_weight", F.col("city"))).cast("int").alias("weight"),
    )
