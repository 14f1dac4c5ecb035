"""Checkout jobs: publish, decode back, flatten back."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwright.plans import carts as cart_plans
from cartwright.plans import checkout


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_carts_decode_back(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs = checkout.checkout_publish(spark, data_dir)
    as_topic = msgs.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value")
    decoded = cart_plans.decode_carts_table(as_topic)
    assert decoded.where("NOT decodable").count() == 0
    assembled = checkout.cart_assemble(spark, data_dir)
    back = Counter((r.cardId, r.userId, r.issuedTimestamp, r.deliveredOn, tuple(map(tuple, r.orders)))
                   for r in decoded.collect())
    # A null catalog price is published as JSON null, which decodes as 0.
    want = Counter((r.cardId, r.userId, r.issuedTimestamp or 0, r.deliveredOn or 0,
                    tuple((o.orderId, o.productId, o.productCategory, o.price if o.price is not None else 0.0, o.amount)
                          for o in r.orders)) for r in assembled.collect())
    assert back == want


def test_flatten_undoes_assemble(spark, sf001):
    assembled = checkout.cart_assemble(spark, sf001)
    flat = assembled.select("cardId", F.inline("orders"))
    enriched = checkout.order_lines_enrich(spark, sf001)
    headers = spark.read.parquet(f"{sf001}/checkouts.parquet").select("cart_id").distinct()
    expected = enriched.join(headers, "cart_id").select(
        F.col("cart_id").alias("cardId"), F.col("order_id").alias("orderId"), "productId",
        "productCategory", "price", F.coalesce("amount", F.lit(0)).alias("amount"))
    assert Counter(tuple(r) for r in flat.collect()) == Counter(tuple(r) for r in expected.collect())


def test_shipping_messages_keep_zip_text(spark):
    # A made-up checkout header with a zip code that starts with zeros.
    heads = spark.createDataFrame(
        [("c1", "1 Main St", "Town", "00042", "ST")],
        "cart_id STRING, street STRING, city STRING, zip_code STRING, state STRING",
    )
    v = checkout.shipping_messages(heads).first().value
    assert v == '{"cartId":"c1","address":"1 Main St","city":"Town","zipCode":"00042","state":"ST"}'
