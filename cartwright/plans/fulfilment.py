"""Order lines with where they went and how far they got, and the accounts drawn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.operators import shipping as ops
from cartwright.operators.carts import unique_cart_lines
from cartwright.operators.joins import maybe_broadcast
from cartwright.plans.shipping import address_history_merge, order_status_timeline, shipping_address_latest, shipping_status_current
from cartwright.sources.plain_table import append_once
from cartwright.sources.tables import read_table

LEDGER_KEY = ["cardId", "line_index", "booking"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_cart_lines(read_table(spark, data_dir, "cart_messages"))


def _countries(regions: DataFrame) -> DataFrame:
    """The country of every state name, trimmed and in lower case; the region listed first counts."""
    states = regions.select("region_id", "country", F.explode(F.map_keys("cities")).alias("state"))
    first = states.groupBy(F.lower(F.trim("state")).alias("_state")).agg(F.min(F.struct("region_id", "country")).alias("r"))
    return first.select("_state", "r.country")


def order_line_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart line with its customer, revenue, shipping place and delivery state.

    Lines without an address, a known state or status events stay, with nulls.
    """
    places = shipping_address_latest(spark, data_dir).select(F.col("cartId").alias("cardId"), "city", "zipCode", "state")
    places = places.withColumn("_state", F.lower(F.trim("state")))
    places = places.join(maybe_broadcast(_countries(read_table(spark, data_dir, "geo_regions"))), "_state", "left").drop("_state")
    current = shipping_status_current(spark, data_dir).withColumnRenamed("changeDate", "status_at")
    tracked = current.join(order_status_timeline(spark, data_dir).select("orderId", "delivered_at"), "orderId")
    return _lines(spark, data_dir).join(places, "cardId", "left").join(tracked, "orderId", "left").select(
        "cardId", "line_index", "userId", "issuedTimestamp", "deliveredOn", "orderId", "productId", "productCategory", "price", "amount",
        F.col("totalAmount").alias("revenue"), "city", "zipCode", "state", "country", "status", "status_at", "delivered_at",
    )


def parcel_reroute_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels under way to an address that their cart has changed since."""
    under_way = shipping_status_current(spark, data_dir).where("status IN ('SHIPPED', 'IN_TRANSIT')").select("orderId")
    sent = order_status_timeline(spark, data_dir).select("orderId", F.coalesce("shipped_at", "in_transit_at").alias("sent_at"))
    parcels = _lines(spark, data_dir).select("cardId", "line_index", "orderId").join(under_way.join(sent, "orderId"), "orderId")

    def first_second(time: str) -> Column:
        """The first whole second at or after a time, so that whole seconds can be compared without overflow."""
        return F.unix_seconds(time) + F.when(F.unix_micros(time) % 1_000_000 != 0, 1).otherwise(0)

    versions = address_history_merge(spark, data_dir).withColumnRenamed("cartId", "cardId")
    named = lambda prefix: [F.col(c).alias(f"{prefix}_{c}") for c in ops.ADDRESS_FIELDS]
    old = versions.select("cardId", first_second("valid_from").alias("begin"), first_second("valid_to").alias("end"), *named("old"))
    new = versions.where("is_current").select("cardId", *named("new"))
    went = (F.col("begin") <= F.col("sent_at")) & (F.col("end").isNull() | (F.col("sent_at") < F.col("end")))
    same = F.lit(True)
    for c in ops.ADDRESS_FIELDS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    found = parcels.join(old, "cardId").where(went).join(new, "cardId").where(~same)
    return found.select("cardId", "line_index", "orderId", "sent_at", *(f"{v}_{c}" for v in ("old", "new") for c in ops.ADDRESS_FIELDS))


def revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue booked when a line is delivered, and taken back when it is returned.

    A line without a known delivery books nothing.  The times of both do not have to be in order.
    """
    times = order_status_timeline(spark, data_dir).where("delivered_at IS NOT NULL").select("orderId", "delivered_at", "returned_at")
    booking = lambda name, at, revenue: F.struct(F.lit(name).alias("booking"), F.col(at).alias("booked_at"), revenue.alias("revenue"))
    revenue = F.col("totalAmount")
    both = F.array(booking("delivery", "delivered_at", revenue), booking("return", "returned_at", -revenue))
    booked = _lines(spark, data_dir).join(times, "orderId").select("cardId", "line_index", "orderId", "productId", "productCategory", F.inline(both))
    return booked.where("booked_at IS NOT NULL").select(*LEDGER_KEY, "orderId", "productId", "productCategory", "booked_at", "revenue")


def book_revenue(bookings: DataFrame, table: str, run: int) -> None:
    """Append to the ledger ``table`` the ``bookings`` that it lacks.

    ``run`` numbers the runs.  Repeating one, after a crash or with the same
    events, books nothing twice.  The table is created if absent.
    """
    spark = bookings.sparkSession
    if not spark.catalog.tableExists(table):
        bookings.limit(0).write.saveAsTable(table)
    spark.catalog.refreshTable(table)
    known = spark.table(table).select(*LEDGER_KEY)
    append_once(bookings.join(known, LEDGER_KEY, "left_anti"), table, "ledger", run)
