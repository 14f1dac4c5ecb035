"""Jobs over the cart topic: decode, sales rows, line table, clean carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_codec import decodable_carts, decode_carts
from cartwright.operators import carts as ops
from cartwright.operators.sales import category_sales_count
from cartwright.sources.batch_log import write_batch
from cartwright.sources.sales_table import append_sales, create_sales_table, scan_sales
from cartwright.sources.scratch import scratch_folder
from cartwright.sources.tables import read_table


def cart_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cart record with ``decodable`` and its typed cart."""
    return decode_carts_table(read_table(spark, data_dir, "cart_messages"))


def decode_carts_table(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode result of a cart topic dump, one row per distinct record.

    With ``strict`` the first undecodable record fails the whole run.
    """
    d = decode_carts(messages, keep=ops.RECORD_KEY, strict=strict)
    return ops.distinct_records(d).drop("topic")


def cart_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales rows of the whole cart topic dump in one batch run."""
    return ops.sales_lines(read_table(spark, data_dir, "cart_messages"))


def cart_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level table of every decodable record, with message fields."""
    return cart_lines(read_table(spark, data_dir, "cart_messages"))


def cart_lines(messages: DataFrame) -> DataFrame:
    d = decodable_carts(messages, keep=ops.RECORD_KEY)
    return ops.flat_lines(
        ops.distinct_records(d),
        ["partition", "offset", "cardId", "userId", "issuedTimestamp", "deliveredOn"],
    ).select(
        "partition",
        "offset",
        "line_index",
        "cardId",
        "userId",
        "issuedTimestamp",
        "deliveredOn",
        "orderId",
        "productId",
        "productCategory",
        "price",
        "amount",
        "totalAmount",
    )


def unique_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per cart id with its line count, units and value."""
    return ops.unique_carts(read_table(spark, data_dir, "cart_messages"))


def backfill_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category sales counts straight from the raw cart topic dump.

    Decode, flatten to sales rows and count lines with a product per
    category, without landing the rows first.
    """
    return category_sales_count(cart_sales_backfill(spark, data_dir))


def cart_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cart topic without resent copies: first record per (key, value)."""
    return message_dedup(read_table(spark, data_dir, "cart_messages"))


def message_dedup(messages: DataFrame) -> DataFrame:
    """First record of every distinct (key, value), with its number of records.

    Equal key and value (nulls equal, compared byte for byte) make one
    message; the kept record has the smallest (timestamp, partition, offset).
    Exact copies of a record are removed first by a whole-row ``distinct``,
    which hashes on every column and so spreads even a heavily resent
    message over many tasks.  The per-message pick and count are then
    combinable aggregates, folded map-side before the shuffle by message.
    """
    records = messages.select("key", "value", "partition", "offset", "timestamp").distinct()
    g = records.groupBy("key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(
        "first.partition",
        "first.offset",
        "key",
        "value",
        "first.timestamp",
        "copies",
    )


def land_backfill(messages: DataFrame, table: str, quarantine: str, writer_id: str) -> None:
    """Backfill the sales table from a whole topic dump in one batch run.

    Creates ``table`` if it is absent (existing rows stay), lands one sales
    row per order line of every decodable record as batch 0 of
    ``writer_id``, and writes undecodable records (partition, offset, value)
    under ``quarantine``.  Running it again with the same ``writer_id``
    adds no row twice.
    """
    spark = messages.sparkSession
    create_sales_table(spark, table)
    append_sales(ops.sales_lines(messages), table, writer_id, 0)
    d = decode_carts(messages, keep=[*ops.RECORD_KEY, "value"])
    bad = ops.distinct_records(d.where("NOT decodable").select(*ops.RECORD_KEY, "value"))
    write_batch(bad, f"{quarantine.rstrip('/')}/writer_id={writer_id}", 0)


def missing_sales(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Sales rows of a topic dump that the table rows ``landed`` lack.

    Sales have no key, so rows are counted: one that the dump gives three times
    and the table holds once is missing twice.  Equal rows are counted before they
    are exchanged, so a very common one meets in no single task.
    """
    return ops.sales_lines(messages).exceptAll(landed)


def fill_sales_gaps(messages: DataFrame, table: str) -> DataFrame:
    """Append the sales that ``table`` lacks and return them.

    For tables whose ingest skipped what arrived while it was down.  A second run
    finds nothing missing.  No other job may land the same records meanwhile.
    """
    spark = messages.sparkSession
    folder = scratch_folder(spark, "missing-sales")
    missing_sales(messages, scan_sales(spark, table)).write.parquet(folder)
    missing = spark.read.parquet(folder)
    append_sales(missing, table, folder.rpartition("-")[2], 0)
    return missing
