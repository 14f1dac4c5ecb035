"""Reports over the cart topic: users, baskets, timing, feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.days import floor_day, whole_days_between
from cartwright.operators.sampling import stratified_sample
from cartwright.functions.json_codec import decodable_carts, decode_carts, decode_shipping
from cartwright.operators import carts as ops
from cartwright.operators.catalog import catalog_current
from cartwright.operators.joins import maybe_broadcast
from cartwright.schemas import SECONDS_PER_DAY
from cartwright.sources.tables import read_table

# Offsets per chunk when ordering a topic partition in pieces.
OFFSET_CHUNK = 1 << 20


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_messages")


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_carts(_messages(spark, data_dir))


def _unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_cart_lines(_messages(spark, data_dir))


def _distinct_decoded(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Decodable cart records, copies once, with message and chosen cart fields."""
    d = decodable_carts(_messages(spark, data_dir), keep=ops.MESSAGE_FIELDS)
    return ops.distinct_records(d.select(*ops.MESSAGE_FIELDS, *fields))


def user_cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, lines, units, spend and first/last issue per user.

    Grouping by user is skewed (one user holds a large share of carts);
    partial aggregation folds each user's carts map-side before the shuffle.
    """
    return _unique(spark, data_dir).groupBy("userId").agg(
        F.count(F.lit(1)).alias("carts"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("cart_value").alias("spend"),
        F.min("issuedTimestamp").alias("first_issued"),
        F.max("issuedTimestamp").alias("last_issued"),
    )


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts by number of order lines, with their share of all carts."""
    h = _unique(spark, data_dir).groupBy("n_lines").agg(F.count(F.lit(1)).alias("carts")).persist()
    total = h.agg(F.sum("carts")).first()[0] or 0
    return h.select("n_lines", "carts", (F.col("carts") / F.lit(total)).alias("share"))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each user's previous cart."""
    c = _unique(spark, data_dir).where("userId IS NOT NULL").select("userId", "cardId", "issuedTimestamp")
    return purchase_gaps(c)


def purchase_gaps(carts: DataFrame) -> DataFrame:
    """Position and predecessor of every cart in its user's (issue day, cardId) order.

    One user may own a large share of all carts, so a user's carts are not
    ordered in one task.  They are cut into chunks that follow the order,
    (issue day, first two characters of cardId), and ordered within each
    chunk.  A small table with one row per (user, chunk) then gives each
    chunk the number of carts before it and the user's last cart before it,
    which completes ``seq`` and the predecessor of each chunk's first cart.
    """
    chunk = ["userId", "_day", "_prefix"]
    c = carts.withColumn("_day", F.col("issuedTimestamp")).withColumn("_prefix", F.substring("cardId", 1, 2))
    within = Window.partitionBy(*chunk).orderBy("issuedTimestamp", "cardId")
    c = (
        c.withColumn("_rn", F.row_number().over(within))
        .withColumn("_prev_card", F.lag("cardId").over(within))
        .withColumn("_prev_ts", F.lag("issuedTimestamp").over(within))
    )
    chunks = c.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("issuedTimestamp", "cardId")).alias("_last")
    )
    across = Window.partitionBy("userId").orderBy("_day", "_prefix")
    chunks = chunks.select(
        *chunk,
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("_last").over(across).alias("_prev_last"),
    )
    j = c.join(chunks, chunk)
    prev_ts = F.coalesce("_prev_ts", "_prev_last.issuedTimestamp")
    return j.select(
        "userId",
        "cardId",
        (F.col("_before") + F.col("_rn")).cast("int").alias("seq"),
        F.coalesce("_prev_card", "_prev_last.cardId").alias("prev_cardId"),
        whole_days_between(prev_ts, F.col("issuedTimestamp")).alias("gap_days"),
    )


def late_carts(records: DataFrame) -> DataFrame:
    """Records whose issue day is more than 6 days from arrival, or the same day.

    ``records`` holds decodable, distinct cart records with partition,
    offset, timestamp, cardId and issuedTimestamp.
    """
    arrival = floor_day(F.unix_seconds("timestamp"))
    # Both sides become days before the subtraction, which seconds near the ends of 64 bits would overflow.
    issued_up = F.expr(f"issuedTimestamp div {SECONDS_PER_DAY} + IF(issuedTimestamp % {SECONDS_PER_DAY} > 0, 1, 0)")
    lag_days = F.expr(f"arrival_day div {SECONDS_PER_DAY}") - issued_up
    r = records.withColumn("arrival_day", arrival).withColumn("lag_days", lag_days)
    kind = (
        F.when(F.col("lag_days") > 6, "late")
        .when(F.col("lag_days") < -6, "early")
        .when(F.col("lag_days") == 0, "same_day")
    )
    return r.withColumn("kind", kind).where("kind IS NOT NULL").select(
        "partition", "offset", "cardId", "issuedTimestamp", "arrival_day", "lag_days", "kind"
    )


def late_cart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts issued too far from (or on) their arrival day."""
    return late_carts(_distinct_decoded(spark, data_dir, ["cardId", "issuedTimestamp"]))


def cart_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose message key is missing or differs from the cart id."""
    r = _distinct_decoded(spark, data_dir, ["cardId"])
    bad = F.col("key").isNull() | F.col("cardId").isNull() | (F.col("key") != F.col("cardId"))
    return r.where(bad).select(
        "partition",
        "offset",
        "key",
        "cardId",
        F.coalesce(F.lower("key") == F.lower("cardId"), F.lit(False)).alias("case_only"),
    )


def cart_products_not_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique cart lines per product name missing from the current catalog."""
    lines = _unique_lines(spark, data_dir).select("productId")
    current = catalog_current(read_table(spark, data_dir, "product_catalog")).select(
        F.col("productId").alias("_cat")
    )
    missing = lines.join(maybe_broadcast(current), lines["productId"] == current["_cat"], "left_anti")
    per_name = missing.groupBy("productId").agg(F.count(F.lit(1)).alias("lines"))
    near = current.groupBy(F.lower(F.trim("_cat")).alias("_norm")).agg(F.min("_cat").alias("near_match"))
    return (
        per_name.withColumn("_norm", F.lower(F.trim("productId")))
        .join(maybe_broadcast(near), "_norm", "left")
        .select("productId", "lines", "near_match")
    )


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique cart lines priced more than 0.005 away from the catalog price."""
    lines = _unique_lines(spark, data_dir)
    current = (
        catalog_current(read_table(spark, data_dir, "product_catalog"))
        .where("price IS NOT NULL")
        .select("productId", F.col("price").alias("catalog_price"))
    )
    j = lines.join(maybe_broadcast(current), "productId")
    diff = F.col("price") - F.col("catalog_price")
    return j.where(F.abs(diff) > 0.005).select(
        "cardId", "orderId", "productId", "price", "catalog_price", diff.alias("diff")
    )


def decode_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable records per topic and partition, as a feed quality gauge."""
    keep = ["topic", "partition", "offset", "value"]
    empty = (F.col("value").isNull() | (F.trim("value") == "")).alias("_empty")
    carts = decode_carts(_messages(spark, data_dir), keep=keep).select(*ops.RECORD_KEY, "decodable", empty)
    ships = decode_shipping(read_table(spark, data_dir, "shipping_messages"), keep=keep).select(
        *ops.RECORD_KEY, "decodable", empty
    )
    # Only the record key and two flags cross the de-duplication shuffle.
    recs = ops.distinct_records(carts.unionByName(ships))
    g = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("decodable"), 1)).alias("undecodable"),
        F.count(F.when(~F.col("decodable") & F.col("_empty"), 1)).alias("null_or_empty"),
    )
    return g.withColumn("rate", F.col("undecodable") / F.col("records"))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, offset range, gaps, copies and time range per topic partition.

    ``backwards`` compares each record with its predecessor in offset order.
    A topic partition can be arbitrarily long, so it is not ordered in one
    task: offsets are cut into fixed chunks, the predecessor is found by a
    window within each chunk, and the first record of a chunk looks up the
    last record of the previous non-empty chunk in a small per-chunk table.
    """
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    both = _messages(spark, data_dir).select(*cols).unionByName(
        read_table(spark, data_dir, "shipping_messages").select(*cols)
    )
    per_record = both.groupBy(*ops.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.col("key").isNull().cast("int")).alias("_null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("_null_value"),
    ).withColumn("_chunk", F.expr(f"offset div {OFFSET_CHUNK}"))
    part = ["topic", "partition"]
    within = Window.partitionBy(*part, "_chunk").orderBy("offset")
    per_record = per_record.withColumn("_prev", F.lag("timestamp").over(within))
    chunks = per_record.groupBy(*part, "_chunk").agg(F.max(F.struct("offset", "timestamp")).alias("_last"))
    across = Window.partitionBy(*part).orderBy("_chunk")
    chunk_prev = chunks.select(*part, "_chunk", F.lag("_last.timestamp").over(across).alias("_chunk_prev"))
    flagged = per_record.join(maybe_broadcast(chunk_prev), [*part, "_chunk"]).withColumn(
        "_back",
        F.coalesce(
            (F.col("timestamp") < F.coalesce(F.col("_prev"), F.col("_chunk_prev"))).cast("int"), F.lit(0)
        ),
    )
    g = flagged.groupBy(*part).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.sum("_null_key").cast("bigint").alias("null_keys"),
        F.sum("_null_value").cast("bigint").alias("null_values"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum("_back").cast("bigint").alias("backwards"),
    )
    return g.select(
        "topic",
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "copies",
        "null_keys",
        "null_values",
        "first_time",
        "last_time",
        "backwards",
    )


# ---------------------------------------------------------------- estimates and samples


def approx_distinct_users_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per category (HyperLogLog++, about 1% error).

    The sketch is merged map-side, so neither a hot category nor a hot user
    concentrates rows in one task.
    """
    lines = _unique_lines(spark, data_dir)
    return lines.groupBy("productCategory").agg(
        F.approx_count_distinct("userId", rsd=0.01).alias("users")
    )


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of cart value per issue day.

    ``percentile_approx`` keeps a mergeable quantile summary per day with a
    rank error of 1/accuracy, and every answer is a value that occurs.
    """
    c = _unique(spark, data_dir)
    q = F.percentile_approx("cart_value", [0.5, 0.9, 0.99], 10000)
    return c.groupBy("issuedTimestamp").agg(F.count(F.lit(1)).alias("carts"), q.alias("_q")).select(
        "issuedTimestamp",
        "carts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all sales lines, with their counts.

    Counting per product is one aggregation with map-side combine, so the
    counts are exact; the cut-off compares each count with the share of the
    total line count.
    """
    lines = ops.sales_lines(_messages(spark, data_dir)).where("productId IS NOT NULL")
    per_product = lines.groupBy("productId").agg(F.count(F.lit(1)).alias("lines")).persist()
    total = per_product.agg(F.sum("lines")).first()[0] or 0
    return per_product.where(F.col("lines") >= F.lit(total * share)).select("productId", "lines")


def stratified_cart_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: str = "42"
) -> DataFrame:
    """A repeatable sample of ``fraction`` of carts in every stratum.

    The stratum is the category of the cart's first line; carts without
    lines are left out.  Each stratum of n carts contributes exactly
    round(fraction * n) carts, those with the smallest hash draws of
    (seed, cardId), so the same seed gives the same sample however the data
    is partitioned.
    """
    c = ops.unique_carts(_messages(spark, data_dir), with_orders=True).where("n_lines > 0")
    s = c.select(
        "cardId",
        F.get(F.col("orders"), 0)["productCategory"].alias("stratum"),
        "userId",
        "cart_value",
    )
    return stratified_sample(s, "stratum", "cardId", fraction, seed).select("cardId", "stratum", "userId", "cart_value")


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per category in one-hour windows of broker time.

    The batch twin of the hourly stream: the sales rows of every distinct
    decodable record, tagged with the record's broker timestamp, counted in
    tumbling UTC hours.  Handy for backfilling or checking the stream.
    """
    d = decodable_carts(_messages(spark, data_dir), keep=[*ops.RECORD_KEY, "timestamp"])
    rec = ops.distinct_records(d.select(*ops.RECORD_KEY, "timestamp", "orders"))
    lines = rec.select("timestamp", F.inline("orders")).select(
        "timestamp", "productCategory", ops.line_total(F.col("amount"), F.col("price")).alias("totalAmount")
    )
    agg = lines.groupBy(F.window("timestamp", "1 hour"), "productCategory").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("totalAmount").alias("revenue")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "productCategory",
        "lines",
        "revenue",
    )
