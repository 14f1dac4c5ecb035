"""Jobs over the shipping topic and the shipping status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.days import days_between, whole_days_between
from cartwright.functions.json_codec import decode_shipping
from cartwright.operators import shipping as ops
from cartwright.functions.json_codec import decodable_carts
from cartwright.operators.carts import unique_carts, unique_cart_lines
from cartwright.operators.joins import maybe_broadcast
from cartwright.operators.catalog import geo_flatten
from cartwright.schemas import SECONDS_PER_DAY
from cartwright.sources.batch_log import read_batches, write_batch
from cartwright.sources.tables import read_table


def _shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipping_messages")


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decoded_addresses(_shipping(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_addresses(_addresses(spark, data_dir))


def shipping_address_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct shipping record with ``decodable`` and its typed address."""
    d = decode_shipping(_shipping(spark, data_dir), keep=["topic", "partition", "offset"])
    return d.dropDuplicates(["topic", "partition", "offset"]).drop("topic")


def shipping_address_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest decoded address of every cart."""
    return _latest(spark, data_dir)


def shipping_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cart's address versions with validity intervals."""
    return ops.address_history(_addresses(spark, data_dir))


def shipping_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current normalised status of every order line."""
    return ops.current_status(read_table(spark, data_dir, "shipping_status"))


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time each order line reached each status."""
    return ops.status_timeline(read_table(spark, data_dir, "shipping_status"))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that reached each status, in lifecycle order.

    The timeline is reduced to one row of seven counts, then unpivoted, so a
    status no line reached still shows 0.
    """
    t = order_status_timeline(spark, data_dir)
    counts = t.agg(*[F.count(f"{s.lower()}_at").alias(s) for s in ops.STATUSES])
    stacked = ", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(ops.STATUSES))
    return counts.select(F.expr(f"stack({len(ops.STATUSES)}, {stacked}) AS (step, status, orders)")).select(
        F.col("step").cast("int"), "status", F.col("orders").cast("bigint")
    )


def orphan_shipping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping addresses naming a cart absent from the cart topic."""
    a = _addresses(spark, data_dir)
    cart_ids = (
        decodable_carts(read_table(spark, data_dir, "cart_messages"), keep=[])
        .where("cardId IS NOT NULL")
        .select(F.col("cardId").alias("cartId"))
        .distinct()
    )
    return a.join(cart_ids, "cartId", "left_anti").select("partition", "offset", "cartId", "timestamp")


def carts_without_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts that never got a decodable shipping address."""
    carts = unique_carts(read_table(spark, data_dir, "cart_messages"))
    shipped = _addresses(spark, data_dir).select(F.col("cartId").alias("cardId")).where("cardId IS NOT NULL")
    return carts.join(shipped, "cardId", "left_anti").select("cardId", "userId", "issuedTimestamp")


def _state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known state names, trimmed and lower-cased, with their country."""
    geo = read_table(spark, data_dir, "geo_regions").select(
        "country", F.explode(F.map_keys("cities")).alias("state")
    )
    return geo.select(F.lower(F.trim("state")).alias("_state"), "country")


def shipping_address_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for a usable zip code, a placeholder city, known state and city."""
    a = _addresses(spark, data_dir)
    states = _state_names(spark, data_dir).select("_state").distinct()
    places = (
        geo_flatten(read_table(spark, data_dir, "geo_regions"))
        .where("city IS NOT NULL")
        .select(F.lower(F.trim("state")).alias("_state"), F.lower(F.trim("city")).alias("_city"))
        .distinct()
        .withColumn("_city_known", F.lit(True))
    )
    s = states.withColumn("_state_known", F.lit(True))
    j = (
        a.withColumn("_state", F.lower(F.trim("state")))
        .withColumn("_city", F.lower(F.trim("city")))
        .join(maybe_broadcast(s), "_state", "left")
        .join(maybe_broadcast(places), ["_state", "_city"], "left")
    )
    return j.select(
        "partition",
        "offset",
        "cartId",
        F.coalesce(F.col("zipCode").rlike(r"^[0-9]{5}\z"), F.lit(False)).alias("zip_ok"),
        F.coalesce(F.col("city") == "city", F.lit(False)).alias("city_placeholder"),
        F.coalesce(F.col("_state_known"), F.lit(False)).alias("state_known"),
        F.coalesce(F.col("_city_known"), F.lit(False)).alias("city_known"),
        F.coalesce(F.length("address") > 200, F.lit(False)).alias("long_address"),
    )


def cart_shipping_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unique cart with its latest shipping address, if any."""
    carts = unique_carts(read_table(spark, data_dir, "cart_messages"))
    latest = _latest(spark, data_dir).withColumnRenamed("cartId", "cardId").withColumn("_has", F.lit(True))
    j = carts.join(latest, "cardId", "left")
    return j.select(
        "cardId",
        "userId",
        "issuedTimestamp",
        "cart_value",
        *ops.ADDRESS_FIELDS,
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_address"),
    )


def sales_rollup_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart revenue by country and state of the latest address, with subtotals."""
    carts = unique_carts(read_table(spark, data_dir, "cart_messages"))
    latest = _latest(spark, data_dir).select(F.col("cartId").alias("cardId"), "state")
    names = read_table(spark, data_dir, "geo_regions").select(
        "country", F.explode(F.map_keys("cities")).alias("geo_state")
    ).withColumn("_state", F.lower(F.trim("geo_state")))
    j = (
        carts.join(latest, "cardId")
        .withColumn("_state", F.lower(F.trim("state")))
        .join(maybe_broadcast(names), "_state", "left")
    )
    r = j.rollup("country", "geo_state").agg(
        F.count(F.lit(1)).alias("carts"),
        F.sum("cart_value").alias("revenue"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "country").otherwise("total")
    return r.select(level.alias("level"), "country", F.col("geo_state").alias("state"), "carts", "revenue")


def category_state_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue cubed over product category and shipping state."""
    lines = unique_cart_lines(read_table(spark, data_dir, "cart_messages"))
    latest = _latest(spark, data_dir).select(
        F.col("cartId").alias("cardId"), F.upper(F.trim("state")).alias("state")
    )
    j = lines.join(latest, "cardId", "left")
    c = j.cube("productCategory", "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("totalAmount").alias("revenue"),
        F.grouping("productCategory").alias("_gc"),
        F.grouping("state").alias("_gs"),
    )
    return c.select(
        "productCategory",
        "state",
        (F.col("_gc") == 1).alias("g_category"),
        (F.col("_gs") == 1).alias("g_state"),
        "lines",
        "revenue",
    )


# ---------------------------------------------------------------- lines with delivery status


def _lines_with_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = unique_cart_lines(read_table(spark, data_dir, "cart_messages"))
    timeline = order_status_timeline(spark, data_dir)
    return lines.join(timeline, "orderId")


def delivery_lead_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from cart issue to first delivery, per category."""
    j = _lines_with_timeline(spark, data_dir).where("delivered_at IS NOT NULL")
    days = days_between(F.col("issuedTimestamp"), F.col("delivered_at"))
    return j.groupBy("productCategory").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def on_time_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered lines that arrived by the promised day, per category."""
    j = _lines_with_timeline(spark, data_dir).where("delivered_at IS NOT NULL")
    # A promised day whose end 64 bits do not hold is never missed.
    on_time = F.coalesce(F.col("delivered_at") < F.try_add(F.col("deliveredOn"), F.lit(SECONDS_PER_DAY)), F.lit(True))
    return (
        j.groupBy("productCategory")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count(F.when(on_time, 1)).alias("on_time"))
        .withColumn("rate", F.col("on_time") / F.col("delivered"))
    )


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered lines later returned, per product."""
    j = _lines_with_timeline(spark, data_dir).where("delivered_at IS NOT NULL AND productId IS NOT NULL")
    returned = F.col("returned_at").isNotNull() & (F.col("returned_at") >= F.col("delivered_at"))
    return (
        j.groupBy("productId")
        .agg(F.count(F.lit(1)).alias("delivered"), F.count(F.when(returned, 1)).alias("returned"))
        .withColumn("rate", F.col("returned") / F.col("delivered"))
    )


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tracked lines whose current status is CANCELLED, per category."""
    lines = unique_cart_lines(read_table(spark, data_dir, "cart_messages"))
    current = shipping_status_current(spark, data_dir)
    j = lines.join(current, "orderId")
    return (
        j.groupBy("productCategory")
        .agg(
            F.count(F.lit(1)).alias("tracked"),
            F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("cancelled"),
        )
        .withColumn("rate", F.col("cancelled") / F.col("tracked"))
    )


# Reference SQL (DuckDB dialect) for the status jobs, over ``shipping_status``.
_USABLE_EVENTS_SQL = """
SELECT DISTINCT orderId, status, changeDate FROM (
  SELECT orderId,
         replace(upper(trim(status, ' ')), ' ', '_') AS status,
         CASE WHEN changeDate > 100000000000 THEN changeDate // 1000 ELSE changeDate END AS changeDate
  FROM shipping_status)
WHERE status IS NOT NULL AND changeDate IS NOT NULL
"""

SHIPPING_STATUS_CURRENT_SQL = f"""
SELECT orderId, status, changeDate FROM (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY changeDate DESC,
      coalesce(list_position(['CREATED','PACKED','SHIPPED','IN_TRANSIT','DELIVERED','RETURNED','CANCELLED'],
                             status), 0) DESC,
      status COLLATE "binary" DESC) AS rn
  FROM ({_USABLE_EVENTS_SQL}))
WHERE rn = 1
"""

ORDER_STATUS_TIMELINE_SQL = f"""
SELECT orderId,
  min(changeDate) FILTER (WHERE status = 'CREATED') AS created_at,
  min(changeDate) FILTER (WHERE status = 'PACKED') AS packed_at,
  min(changeDate) FILTER (WHERE status = 'SHIPPED') AS shipped_at,
  min(changeDate) FILTER (WHERE status = 'IN_TRANSIT') AS in_transit_at,
  min(changeDate) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
  min(changeDate) FILTER (WHERE status = 'RETURNED') AS returned_at,
  min(changeDate) FILTER (WHERE status = 'CANCELLED') AS cancelled_at,
  count(*) AS n_events
FROM ({_USABLE_EVENTS_SQL}) GROUP BY orderId
"""

STATUS_FUNNEL_SQL = f"""
WITH t AS ({ORDER_STATUS_TIMELINE_SQL})
SELECT CAST(step AS INTEGER) AS step, status, CAST(orders AS BIGINT) AS orders FROM (
  SELECT 1 AS step, 'CREATED' AS status, count(created_at) AS orders FROM t UNION ALL
  SELECT 2, 'PACKED', count(packed_at) FROM t UNION ALL
  SELECT 3, 'SHIPPED', count(shipped_at) FROM t UNION ALL
  SELECT 4, 'IN_TRANSIT', count(in_transit_at) FROM t UNION ALL
  SELECT 5, 'DELIVERED', count(delivered_at) FROM t UNION ALL
  SELECT 6, 'RETURNED', count(returned_at) FROM t UNION ALL
  SELECT 7, 'CANCELLED', count(cancelled_at) FROM t)
"""


# ---------------------------------------------------------------- incremental history


def merge_address_history(messages: DataFrame, records_log: str, history_log: str, batch_id: int) -> None:
    """Merge new shipping records into the address history table.

    The decodable records of ``messages`` are added to a record log; the
    history of every cart they touch is rebuilt from that cart's full record
    log and written as batch ``batch_id`` of the history log, so the
    previous current version is closed (or split, for a record that arrives
    out of order).  Carts not touched keep their rows.  Merging the same
    batch again rewrites the same rows.
    """
    spark = messages.sparkSession
    fresh = ops.decoded_addresses(messages).where("cartId IS NOT NULL").persist()
    try:
        write_batch(fresh, records_log, batch_id)
        touched = fresh.select("cartId").distinct()
        records = (
            read_batches(spark, records_log)
            .where(F.col("batch_id") <= batch_id)
            .drop("batch_id")
            .join(touched, "cartId", "left_semi")
            .distinct()
        )
        write_batch(ops.address_history(records), history_log, batch_id)
    finally:
        fresh.unpersist()


def read_address_history(spark: SparkSession, history_log: str, before: int | None = None) -> DataFrame:
    """The history table: each cart's versions from the newest batch that rebuilt it.

    With ``before``, as it was before that batch.
    """
    rows = read_batches(spark, history_log)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("cartId").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["cartId", "batch_id"]).drop("batch_id")


def import_address_history(history: DataFrame, history_log: str) -> None:
    """Begin the log of a history that exists as a table of versions; repeated rows count once."""
    none = history.sparkSession.createDataFrame([], "cartId string, timestamp timestamp, partition int, offset long, address string, city string, zipCode string, state string")
    write_batch(ops.merge_history(history, none), history_log, 0)


def extend_address_history(messages: DataFrame, history_log: str, batch_id: int) -> None:
    """Merge shipping records into a history whose own records are gone.

    For histories that began with :func:`import_address_history`; ``batch_id`` is 1 or
    more.  Only carts that the records name are written; merging the same records
    again, as this batch or another, changes nothing.
    """
    addresses = ops.decoded_addresses(messages).where("cartId IS NOT NULL").persist()
    try:
        history = read_address_history(messages.sparkSession, history_log, before=batch_id)
        touched = history.join(addresses.select("cartId").distinct(), "cartId", "left_semi")
        write_batch(ops.merge_history(touched, addresses), history_log, batch_id)
    finally:
        addresses.unpersist()


def address_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``address_history`` with all shipping messages merged in."""
    return ops.merge_history(read_table(spark, data_dir, "address_history"), _addresses(spark, data_dir))


# 2026-07-01 00:00 UTC
AS_OF = 1782864000


def overdue_order_lines(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Tracked order lines still open at ``as_of`` (epoch seconds) although their promised day is over.

    Status events after ``as_of`` do not count.  A delivery day of 0 promises nothing.
    """
    lines = unique_cart_lines(read_table(spark, data_dir, "cart_messages"))
    late = lines.where((F.col("deliveredOn") != 0) & (F.col("deliveredOn") <= as_of - SECONDS_PER_DAY))
    events = read_table(spark, data_dir, "shipping_status")
    then = ops.current_status(events.where(ops.normalise_change_date(F.col("changeDate")) <= as_of))
    still_open = then.where("status NOT IN ('DELIVERED', 'RETURNED', 'CANCELLED')").select("orderId", "status")
    return late.join(still_open, "orderId").select(
        "cardId", "line_index", "orderId", "userId", "productId", "deliveredOn", "status",
        whole_days_between(F.col("deliveredOn"), F.lit(as_of).cast("bigint")).alias("days_overdue"),
    )


def cart_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each cart's first cart message and its first shipping message.

    The two messages of a checkout are sent separately, so the gap measures
    how far the feeds drift apart; a negative lag means the address arrived
    first.  One row per cart of the unique carts that also has a decodable
    shipping record: cardId, cart_time, ship_time, lag_seconds.
    """
    carts = unique_carts(read_table(spark, data_dir, "cart_messages"), with_time=True).select(
        "cardId", F.col("timestamp").alias("cart_time")
    )
    first_ship = (
        _addresses(spark, data_dir)
        .where("cartId IS NOT NULL")
        .groupBy(F.col("cartId").alias("cardId"))
        .agg(F.min("timestamp").alias("ship_time"))
    )
    j = carts.join(first_ship, "cardId")
    lag = (F.unix_micros("ship_time") - F.unix_micros("cart_time")) / 1_000_000.0
    return j.select("cardId", "cart_time", "ship_time", lag.alias("lag_seconds"))
