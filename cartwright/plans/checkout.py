"""Jobs over the shop's checkout tables: enrich, assemble, draw, publish.

Checkout headers (``checkouts``) and lines (``checkout_lines``) may hold
exact repeated rows; a header is identified by cart_id and a line by
order_id, so each is de-duplicated on its id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.functions.days import with_issue_and_delivery
from cartwright.functions.draws import hash_draw
from cartwright.functions.json_codec import encode_json
from cartwright.operators import catalog as cat
from cartwright.operators.joins import maybe_broadcast
from cartwright.operators.weights import cumulative_weights as running_weights
from cartwright.operators.weights import weighted_assign
from cartwright.sources.tables import read_table


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per cart_id.  Repeated header rows are exact copies, so a
    whole-row ``distinct`` (a hash aggregation) is the same as keeping one
    row per id, without the sort a per-key ``first`` would need."""
    return read_table(spark, data_dir, "checkouts").distinct()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per order_id; repeated line rows are exact copies."""
    return read_table(spark, data_dir, "checkout_lines").distinct()


def _current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_current(read_table(spark, data_dir, "product_catalog"))


# ---------------------------------------------------------------- catalog


def catalog_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog rows with a parsed price."""
    return cat.catalog_typed(read_table(spark, data_dir, "product_catalog"))


def catalog_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current catalog entry per product display name."""
    return _current_catalog(spark, data_dir)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that lack an id, category or usable price."""
    return cat.catalog_rejects(read_table(spark, data_dir, "product_catalog"))


def geo_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per state and city of every region, with the city's weight."""
    return cat.geo_flatten(read_table(spark, data_dir, "geo_regions"))


# ---------------------------------------------------------------- enrich and assemble


def enrich_lines(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Stamp each line with its product's category and unit price.

    Inner join on the exact display name; lines with a null or unknown
    product drop out.  The catalog side is broadcast when provably small, so
    the hot product needs no shuffle at all.
    """
    c = current.select(
        F.col("productId"), "productCategory", "price"
    )
    j = lines.join(maybe_broadcast(c), lines["product_id"] == c["productId"], "inner")
    return j.select(
        "order_id",
        "cart_id",
        "line_no",
        "productId",
        "productCategory",
        "price",
        "amount",
        (F.col("amount").cast("double") * F.col("price")).alias("totalAmount"),
    )


def order_lines_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout lines with category, catalog price and line total."""
    return enrich_lines(_lines(spark, data_dir), _current_catalog(spark, data_dir))


def assemble_carts(headers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Nest enriched lines under their header: one typed cart per checkout.

    Lines are grouped per cart (a cart is small and bounded) and sorted by
    line_no then order_id; the header join is on cart_id, on which both
    sides are already partitioned by their de-duplication.
    """
    nested = enriched.groupBy("cart_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "line_no",
                    F.col("order_id").alias("orderId"),
                    "productId",
                    "productCategory",
                    "price",
                    F.coalesce(F.col("amount"), F.lit(0)).alias("amount"),
                )
            )
        ).alias("lines")
    )
    h = with_issue_and_delivery(headers, "checkout_at")
    carts = h.join(nested, "cart_id", "inner")
    orders = F.transform(
        "lines",
        lambda o: F.struct(
            o["orderId"].alias("orderId"),
            o["productId"].alias("productId"),
            o["productCategory"].alias("productCategory"),
            o["price"].alias("price"),
            o["amount"].alias("amount"),
        ),
    )
    return carts.select(
        F.col("cart_id").alias("cardId"),
        F.col("user_id").alias("userId"),
        "issuedTimestamp",
        "deliveredOn",
        orders.alias("orders"),
    )


def cart_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed cart per checkout that has at least one catalog-matched line."""
    return assemble_carts(_headers(spark, data_dir), order_lines_enrich(spark, data_dir))


def issue_and_delivery_days(
    spark: SparkSession, data_dir: str, shift_days: int = 0, lead_days: int = 3
) -> DataFrame:
    """Issue day (shifted, floored to UTC midnight) and delivery day per cart."""
    h = _headers(spark, data_dir).select("cart_id", "checkout_at")
    return with_issue_and_delivery(h, "checkout_at", shift_days, lead_days).select(
        "cart_id", "issuedTimestamp", "deliveredOn"
    )


# ---------------------------------------------------------------- weighted draws


def cumulative_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weight range [lo, hi) of every catalog row, by catalog_id."""
    raw = read_table(spark, data_dir, "product_catalog").select("catalog_id", "weight")
    return running_weights(raw, ["catalog_id"], "weight").select("catalog_id", "w", "lo", "hi", "total")


def weighted_product_assign(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """Draw one catalog product per checkout line, in proportion to weight."""
    typed = cat.catalog_typed(read_table(spark, data_dir, "product_catalog"))
    ranges = running_weights(typed, ["catalog_id"], "weight")
    facts = _lines(spark, data_dir).select("order_id").withColumn("_draw", hash_draw(seed, F.col("order_id")))
    return weighted_assign(facts, "_draw", ranges, ["catalog_id", "productId"]).select(
        "order_id", "catalog_id", "productId"
    )


def weighted_city_assign(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """Draw one city per checkout cart, in proportion to city weight."""
    members = (
        cat.geo_flatten(read_table(spark, data_dir, "geo_regions"))
        .where("city IS NOT NULL AND weight > 0")
        .dropDuplicates(["region_id", "state", "city"])
    )
    ranges = running_weights(members, ["region_id", "state", "city"], "weight")
    facts = _headers(spark, data_dir).select("cart_id").withColumn("_draw", hash_draw(seed, F.col("cart_id")))
    return weighted_assign(facts, "_draw", ranges, ["region_id", "country", "state", "city"]).select(
        "cart_id", "region_id", "country", "state", "city"
    )


# ---------------------------------------------------------------- quality of the checkout tables


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose product is in no current catalog entry, with a near match."""
    lines = _lines(spark, data_dir)
    current = _current_catalog(spark, data_dir).select("productId")
    unmatched = lines.join(
        maybe_broadcast(current), lines["product_id"] == current["productId"], "left_anti"
    )
    near = current.groupBy(F.lower(F.trim("productId")).alias("_norm")).agg(
        F.min("productId").alias("near_match")
    )
    return (
        unmatched.withColumn("_norm", F.lower(F.trim("product_id")))
        .join(maybe_broadcast(near), "_norm", "left")
        .select("order_id", "cart_id", "product_id", "near_match")
    )


def orphan_checkout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose cart_id is missing from the checkout headers."""
    heads = read_table(spark, data_dir, "checkouts").select("cart_id")
    return _lines(spark, data_dir).join(heads, "cart_id", "left_anti").select(
        "order_id", "cart_id", "line_no", "product_id", "amount"
    )


def checkouts_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers that have no line at all."""
    line_carts = read_table(spark, data_dir, "checkout_lines").select("cart_id")
    return _headers(spark, data_dir).join(line_carts, "cart_id", "left_anti").select(
        "cart_id", "user_id", "checkout_at"
    )


def checkout_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout revenue, units and carts per country and state."""
    lines = order_lines_enrich(spark, data_dir).where("totalAmount IS NOT NULL")
    heads = _headers(spark, data_dir).select("cart_id", "region_id", "state")
    regions = read_table(spark, data_dir, "geo_regions").select("region_id", "country")
    j = lines.join(heads, "cart_id").join(maybe_broadcast(regions), "region_id", "left")
    return j.groupBy("country", "state").agg(
        F.count_distinct("cart_id").alias("carts"),
        F.sum("amount").cast("bigint").alias("units"),
        F.sum("totalAmount").alias("revenue"),
    )


# ---------------------------------------------------------------- publishing


def checkout_messages(headers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Keyed cart JSON messages (key, value, topic) for the cart topic."""
    carts = assemble_carts(headers, enriched)
    return carts.select(
        F.col("cardId").alias("key"),
        encode_json(F.struct(*[F.col(c) for c in ("cardId", "userId", "issuedTimestamp", "deliveredOn", "orders")])).alias("value"),
        F.lit(schemas.CART_TOPIC).alias("topic"),
    )


def checkout_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed cart message per checkout with catalog-priced lines."""
    return checkout_messages(_headers(spark, data_dir), order_lines_enrich(spark, data_dir))


def shipping_messages(headers: DataFrame) -> DataFrame:
    """Keyed shipping address JSON messages for the shipping topic.

    The real city is written (never a placeholder) and the zip code stays
    text, so leading zeros survive.
    """
    address = F.struct(
        F.col("cart_id").alias("cartId"),
        F.col("street").alias("address"),
        F.col("city").alias("city"),
        F.col("zip_code").cast("string").alias("zipCode"),
        F.col("state").alias("state"),
    )
    return headers.select(
        F.col("cart_id").alias("key"),
        encode_json(address).alias("value"),
        F.lit(schemas.SHIPPING_TOPIC).alias("topic"),
    )


def shipping_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed shipping address message per checkout cart."""
    return shipping_messages(_headers(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered under their own names.
CATALOG_TYPED_SQL = """
SELECT catalog_id, attributes['id'] AS productId, attributes['category'] AS productCategory,
       CASE WHEN regexp_full_match(trim(attributes['price'], ' '), '[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(attributes['price'], ' ') AS DOUBLE) END AS price,
       weight
FROM product_catalog
"""

CATALOG_CURRENT_SQL = f"""
SELECT productId, catalog_id, productCategory, price, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY productId ORDER BY catalog_id DESC) AS rn
  FROM ({CATALOG_TYPED_SQL}) WHERE productId IS NOT NULL)
WHERE rn = 1
"""

CATALOG_REJECTS_SQL = """
SELECT catalog_id, attributes, reason FROM (
  SELECT catalog_id, attributes,
         CASE WHEN attributes['id'] IS NULL THEN 'missing id'
              WHEN attributes['category'] IS NULL THEN 'missing category'
              WHEN attributes['price'] IS NULL THEN 'missing price'
              WHEN NOT regexp_full_match(trim(attributes['price'], ' '), '[0-9]+(\\.[0-9]+)?') THEN 'unparsable price'
         END AS reason
  FROM product_catalog)
WHERE reason IS NOT NULL
"""

GEO_HIERARCHY_FLATTEN_SQL = """
SELECT region_id, country, state, city,
       CASE WHEN city IS NOT NULL THEN city_weight[city] END AS weight
FROM (SELECT region_id, country, city_weight, s.key AS state, unnest(s.value) AS city
      FROM (SELECT region_id, country, city_weight, unnest(map_entries(cities)) AS s FROM geo_regions))
"""

ORDER_LINES_ENRICH_SQL = f"""
SELECT l.order_id, l.cart_id, l.line_no, c.productId, c.productCategory, c.price, l.amount,
       l.amount * c.price AS totalAmount
FROM (SELECT DISTINCT * FROM checkout_lines) l
JOIN ({CATALOG_CURRENT_SQL}) c ON l.product_id = c.productId
"""

ISSUE_AND_DELIVERY_DAYS_SQL = """
SELECT cart_id, issued AS issuedTimestamp, issued + 259200 AS deliveredOn FROM (
  SELECT cart_id, CAST(floor(floor(epoch(checkout_at)) / 86400) * 86400 AS BIGINT) AS issued
  FROM (SELECT DISTINCT * FROM checkouts))
"""

CUMULATIVE_WEIGHTS_SQL = """
SELECT catalog_id, w, hi - w AS lo, hi, total FROM (
  SELECT catalog_id, w,
         CAST(sum(w) OVER (ORDER BY catalog_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hi,
         CAST(sum(w) OVER () AS BIGINT) AS total
  FROM (SELECT catalog_id, CAST(coalesce(weight, 0) AS BIGINT) AS w FROM product_catalog))
"""

WEIGHTED_PRODUCT_ASSIGN_SQL = f"""
WITH r AS (
  SELECT t.catalog_id, t.productId, cw.lo, cw.hi, cw.total
  FROM ({CUMULATIVE_WEIGHTS_SQL}) cw JOIN ({CATALOG_TYPED_SQL}) t USING (catalog_id)),
d AS (
  SELECT order_id, ('0x' || substr(md5('42:' || order_id), 1, 15))::BIGINT AS h
  FROM (SELECT DISTINCT order_id FROM checkout_lines))
SELECT d.order_id, r.catalog_id, r.productId
FROM d JOIN r ON r.lo <= d.h % r.total AND d.h % r.total < r.hi
"""

WEIGHTED_CITY_ASSIGN_SQL = f"""
WITH m AS (
  SELECT DISTINCT region_id, country, state, city, CAST(weight AS BIGINT) AS w
  FROM ({GEO_HIERARCHY_FLATTEN_SQL}) WHERE city IS NOT NULL AND weight > 0),
r AS (
  SELECT *, sum(w) OVER (ORDER BY region_id, state COLLATE "binary", city COLLATE "binary"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
         sum(w) OVER () AS total FROM m),
d AS (
  SELECT cart_id, ('0x' || substr(md5('42:' || cart_id), 1, 15))::BIGINT AS h
  FROM (SELECT DISTINCT cart_id FROM checkouts))
SELECT d.cart_id, r.region_id, r.country, r.state, r.city
FROM d JOIN r ON r.hi - r.w <= d.h % r.total AND d.h % r.total < r.hi
"""

UNKNOWN_PRODUCT_LINES_SQL = f"""
WITH c AS ({CATALOG_CURRENT_SQL}),
l AS (SELECT DISTINCT order_id, cart_id, product_id FROM checkout_lines)
SELECT l.order_id, l.cart_id, l.product_id,
       (SELECT min(c.productId COLLATE "binary") FROM c
        WHERE lower(trim(c.productId, ' ')) = lower(trim(l.product_id, ' '))) AS near_match
FROM l WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT productId FROM c)
"""

ORPHAN_CHECKOUT_LINES_SQL = """
SELECT DISTINCT order_id, cart_id, line_no, product_id, amount FROM checkout_lines
WHERE cart_id NOT IN (SELECT cart_id FROM checkouts)
"""

CHECKOUTS_WITHOUT_LINES_SQL = """
SELECT DISTINCT cart_id, user_id, checkout_at FROM checkouts
WHERE cart_id NOT IN (SELECT cart_id FROM checkout_lines)
"""

CHECKOUT_REVENUE_BY_REGION_SQL = f"""
SELECT g.country, h.state, count(DISTINCT e.cart_id) AS carts,
       CAST(sum(e.amount) AS BIGINT) AS units, sum(e.totalAmount) AS revenue
FROM ({ORDER_LINES_ENRICH_SQL}) e
JOIN (SELECT DISTINCT * FROM checkouts) h ON e.cart_id = h.cart_id
LEFT JOIN geo_regions g ON h.region_id = g.region_id
WHERE e.totalAmount IS NOT NULL
GROUP BY g.country, h.state
"""
