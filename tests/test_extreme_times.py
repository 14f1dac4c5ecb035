"""Every batch job survives carts, sales and events at both ends of the 64-bit range."""

import json
import os
import shutil

import pytest

from pyspark.sql import functions as F

from cartwright.__main__ import batch_jobs

ENDS = [-(2**63), -(2**63) + 1, 2**63 - 1]


@pytest.fixture(scope="module")
def extreme(spark, sf0001, tmp_path_factory):
    """The tables of sf0.001 with made-up carts, sales and status events at the ends of time."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    for table in os.listdir(sf0001):
        if table not in ("cart_messages.parquet", "product_sale.parquet", "shipping_status.parquet"):
            shutil.copy(f"{sf0001}/{table}", folder)
    rows = {"cart_messages": [], "product_sale": [], "shipping_status": []}
    for n, t in enumerate(ENDS * 2):
        order = {"orderId": f"extreme{n}", "productId": "p", "productCategory": "c", "price": 1.5, "amount": 2}
        cart = {"cardId": f"extreme{n}", "userId": "u", "issuedTimestamp": t, "deliveredOn": ENDS[(n + n // 3) % 3], "orders": [order]}
        rows["cart_messages"].append((f"extreme{n}", json.dumps(cart), "cart-topic", 0, 10**12 + n))
        rows["product_sale"].append(("p", "c", 1.5, t))
        rows["shipping_status"] += [(f"extreme{n}", "DELIVERED", -(2**63)), (f"extreme{n}", "RETURNED", 2**63 - 1)]
    for table, extra in rows.items():
        df = spark.read.parquet(f"{sf0001}/{table}.parquet")
        made_up = spark.createDataFrame(extra, df.select(df.columns[: len(extra[0])]).schema)
        if table == "cart_messages":
            made_up = made_up.withColumn("timestamp", F.lit("2026-05-01T00:00:00Z").cast("timestamp"))
        df.unionByName(made_up).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", sorted(batch_jobs()))
def test_job_survives(spark, extreme, job):
    batch_jobs()[job](spark, extreme).collect()
