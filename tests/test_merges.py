"""Batch landing and incremental merges give the same tables as one full run."""

import os
import uuid
from collections import Counter

from cartwright.plans import carts
from cartwright.sources.sales_table import scan_sales


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


def test_land_backfill_is_idempotent(spark, sf001, scratch_dir):
    msgs = spark.read.parquet(f"{sf001}/cart_messages.parquet")
    table = "sales_bf_" + uuid.uuid4().hex[:8]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    from cartwright.sources.sales_table import create_sales_table

    create_sales_table(spark, table, os.path.join(scratch_dir, "t"))
    q = os.path.join(scratch_dir, "q")
    carts.land_backfill(msgs, table, q, "bf1")
    carts.land_backfill(msgs, table, q, "bf1")
    assert _ms(scan_sales(spark, table)) == _ms(carts.cart_sales_backfill(spark, sf001))
    bad = spark.read.parquet(q)
    want = carts.cart_json_decode(spark, sf001).where("NOT decodable").count()
    assert bad.count() == want
