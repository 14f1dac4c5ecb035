"""Record types of the checkout pipeline, declared once.

The spellings are the wire format: a cart's id field is ``cardId`` while a
shipping address calls it ``cartId``, and the cart's ``issuedTimestamp``
becomes ``issueTimeStamp`` in the sales table.  Times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("productId", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

CART = T.StructType(
    [
        T.StructField("cardId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("issuedTimestamp", T.LongType()),
        T.StructField("deliveredOn", T.LongType()),
        T.StructField("orders", T.ArrayType(ORDER)),
    ]
)

SHIPPING_ADDRESS = T.StructType(
    [
        T.StructField("cartId", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipCode", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

SHIPPING_STATUS = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changeDate", T.LongType()),
    ]
)

PRODUCT_SALE = T.StructType(
    [
        T.StructField("productId", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("totalAmount", T.DoubleType()),
        T.StructField("issueTimeStamp", T.LongType()),
    ]
)

# A dumped topic record: what a Kafka source yields once key and value are
# cast to strings.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

CART_TOPIC = "cart-topic"
SHIPPING_TOPIC = "shipping-topic"

SECONDS_PER_DAY = 86400
DELIVERY_LEAD_DAYS = 3


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as Spark DDL, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
