"""Operators over cart topic records: decode, de-duplicate, flatten, pick.

A topic record is identified by (topic, partition, offset); a dump may hold
exact copies of a record, which count once.  A resend of the same cart at a
new offset is a separate record.

Decoding is narrow (no shuffle).  Record de-duplication is done *after*
decoding and projecting to the fields a job needs, so the one shuffle it
costs moves compact typed rows rather than raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.json_codec import decodable_carts, decode_carts

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_FIELDS = ["topic", "partition", "offset", "key", "timestamp"]
CART_FIELDS = ["cardId", "userId", "issuedTimestamp", "deliveredOn", "orders"]


def message_value(messages: DataFrame) -> DataFrame:
    """Only the payload of topic records: ``value`` as text, without key,
    position or broker time."""
    return messages.select(F.col("value").cast("string").alias("value"))


def decoded_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with ``decodable`` and the typed cart; copies not removed."""
    return decode_carts(messages, keep=keep if keep is not None else MESSAGE_FIELDS)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: exact copies of a record count once.

    ``df`` holds the record key (topic, partition, offset) and values that
    depend only on the record, so copies are equal rows.  ``distinct`` then
    plans as a hash aggregation over whole rows (with map-side combine),
    where de-duplicating on the key alone would need a sort-based ``first``
    for array columns.
    """
    return df.distinct()


def line_total(amount: F.Column, price: F.Column) -> F.Column:
    """Money of one order line: quantity times unit price, an unrounded double."""
    return amount.cast("double") * price


def sales_lines(messages: DataFrame) -> DataFrame:
    """Product sales rows of the decodable records, one per order line.

    Columns productId, productCategory, totalAmount, issueTimeStamp.  Values
    are kept exactly as decoded; an empty cart gives no row and equal rows
    stay separate sales.  Undecodable records give nothing.
    """
    lines = (
        decodable_carts(messages, keep=RECORD_KEY)
        .select(
            *RECORD_KEY,
            F.col("issuedTimestamp").alias("issueTimeStamp"),
            F.transform(
                "orders",
                lambda o: F.struct(
                    o["productId"].alias("productId"),
                    o["productCategory"].alias("productCategory"),
                    line_total(o["amount"], o["price"]).alias("totalAmount"),
                ),
            ).alias("lines"),
        )
    )
    return (
        distinct_records(lines)
        .select(F.inline("lines"), "issueTimeStamp")
        .select("productId", "productCategory", "totalAmount", "issueTimeStamp")
    )


def flat_lines(decoded: DataFrame, carry: list[str]) -> DataFrame:
    """One row per order line with ``line_index`` and the ``carry`` columns.

    ``posexplode`` keeps every element, repeated ones included, and numbers
    them in message order; an empty ``orders`` gives no row.
    """
    return decoded.select(*carry, F.posexplode("orders").alias("line_index", "o")).select(
        *carry,
        F.col("line_index").cast("int").alias("line_index"),
        "o.orderId",
        "o.productId",
        "o.productCategory",
        "o.price",
        "o.amount",
        line_total(F.col("o.amount"), F.col("o.price")).alias("totalAmount"),
    )


def unique_carts(messages: DataFrame, with_orders: bool = False, with_time: bool = False) -> DataFrame:
    """Each cart once: the earliest decodable record of every non-null cardId.

    "Earliest" is the smallest (broker timestamp, partition, offset).  One
    grouped aggregation picks it; because exact copies of a record are equal
    in every column, this also removes copies without a separate shuffle.
    Partial aggregation runs before the shuffle, so a cart resent many times
    is combined map-side.  With ``with_orders`` the chosen record's orders
    (the unique cart lines) are kept in column ``orders``, together with its
    broker ``timestamp``; ``with_time`` keeps only the timestamp.
    """
    d = decodable_carts(messages, keep=["partition", "offset", "timestamp"]).where("cardId IS NOT NULL")
    payload = [
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
        F.col("userId"),
        F.col("issuedTimestamp"),
        F.col("deliveredOn"),
        F.size("orders").alias("n_lines"),
        F.aggregate("orders", F.lit(0).cast("bigint"), lambda acc, o: acc + o["amount"]).alias("units"),
        F.aggregate(
            "orders", F.lit(0.0), lambda acc, o: acc + line_total(o["amount"], o["price"])
        ).alias("cart_value"),
    ]
    if with_orders:
        payload.append(F.col("orders"))
    picked = d.groupBy("cardId").agg(F.min(F.struct(*payload)).alias("r"))
    cols = [
        "cardId",
        "r.userId",
        "r.issuedTimestamp",
        "r.deliveredOn",
        "r.partition",
        "r.offset",
        F.col("r.n_lines").cast("int").alias("n_lines"),
        "r.units",
        "r.cart_value",
    ]
    if with_orders:
        cols += ["r.timestamp", "r.orders"]
    elif with_time:
        cols += ["r.timestamp"]
    return picked.select(*cols)


def unique_cart_lines(messages: DataFrame) -> DataFrame:
    """The order lines of the records chosen by :func:`unique_carts`.

    Columns: cardId, userId, issuedTimestamp, deliveredOn, line_index,
    orderId, productId, productCategory, price, amount, totalAmount.
    """
    carts = unique_carts(messages, with_orders=True)
    return flat_lines(carts, ["cardId", "userId", "issuedTimestamp", "deliveredOn"])
