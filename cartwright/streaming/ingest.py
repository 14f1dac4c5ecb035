"""The cart ingest: topic stream -> decoded carts -> product sales table.

Every micro-batch decodes its cart records, appends one sales row per order
line to the sales table and writes undecodable records to a quarantine.
Decoding is narrow; what is shuffled is one compact row of sales per record, to find
copies within the batch.

Exactly-once on restart: the checkpoint tracks source progress, and the sales
table takes each batch of a writer once (see ``sources.plain_table``), so a batch
replayed after a crash adds only what its first attempt left out.  This holds for
plain tables that other tools write to as well.  ``writer_id`` is stored beside the
checkpoint, so a new checkpoint on an existing table never collides with older batches.

Exact copies of a record (same topic, partition, offset) count once, however
much later a copy comes, and no record is dropped for arriving late.  The positions
taken so far are kept beside the checkpoint, one bit for each (see ``seen``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartwright.functions.json_codec import decode_carts
from cartwright.operators.carts import RECORD_KEY, line_total
from cartwright.sources.batch_log import write_batch
from cartwright.sources.files import remove
from cartwright.sources.sales_table import append_sales, create_sales_table
from cartwright.streaming.seen import earlier_positions, remember, unseen

DEFAULT_TRIGGER = "15 seconds"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with its state on local disk, unless the session names a state store.

    Spark's default store holds all state in executor memory, which record keys
    kept for good would outgrow.
    """
    if spark.conf.get(STATE_PROVIDER, None):
        return writer.start()
    spark.conf.set(STATE_PROVIDER, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_PROVIDER)


def writer_id_for(spark: SparkSession, checkpoint: str) -> str:
    """A writer id unique to this checkpoint, created on the first start."""
    marker = f"{checkpoint.rstrip('/')}/writer_id"
    try:
        row = spark.read.text(marker).first()
    except Exception:
        row = None
    if row is not None:
        return row[0]
    wid = uuid.uuid4().hex
    spark.createDataFrame([(wid,)], "value STRING").coalesce(1).write.mode("errorifexists").text(marker)
    return wid


def distinct_in_stream(messages: DataFrame, delay: str | None = None, key: list[str] = RECORD_KEY) -> DataFrame:
    """Pass one record per ``key`` (by default topic, partition and offset).

    Keys are kept for good, so a copy is dropped however much later it comes.
    With ``delay``, a key is released that long after its record arrived and a
    later copy passes again; this bounds the state of feeds whose copies are
    known to follow soon.  Arrival (the micro-batch time) only moves forward,
    so no record is dropped as late either way.
    """
    if "offset" in key:
        # A record without a position is a copy of none: it goes by a random one of its own.
        random_offset = -1 - (F.rand() * 2**62).cast("long")
        kept = _distinct(messages.withColumn("offset", F.coalesce("offset", random_offset)), delay, key)
        return kept.withColumn("offset", F.when(F.col("offset") >= 0, F.col("offset")))
    return _distinct(messages, delay, key)


def _distinct(messages: DataFrame, delay: str | None, key: list[str]) -> DataFrame:
    if delay is None:
        return messages.dropDuplicates(key)
    return (
        messages.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", delay)
        .dropDuplicatesWithinWatermark(key)
        .drop("_arrival")
    )


def _once(records: DataFrame) -> DataFrame:
    """Copies of a record within a batch count once; rows without an offset are copies of none."""
    own = F.when(F.col("offset").isNull(), F.monotonically_increasing_id())
    return records.withColumn("own", own).distinct().drop("own")


def sales_of_batch(decoded: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Sales rows of decoded records: one per order line, values as decoded.

    Copies are removed here, where a record is down to its sales.
    """
    line = lambda o: F.struct(
        o["productId"].alias("productId"), o["productCategory"].alias("productCategory"), line_total(o["amount"], o["price"]).alias("totalAmount")
    )
    records = decoded.where("decodable").select(*RECORD_KEY, F.col("issuedTimestamp").alias("issueTimeStamp"), F.transform("orders", line).alias("lines"))
    return unseen(_once(records), earlier).select(F.inline("lines"), "issueTimeStamp")


def quarantine_of_batch(decoded: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Undecodable records with where they came from and their raw value."""
    return unseen(_once(decoded.where("NOT decodable").select(*RECORD_KEY, "value")), earlier)


def start_sales_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    quarantine: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    dedup_delay: str | None = None,
    start_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a cart message stream into the sales table ``table``.

    ``messages`` is a streaming DataFrame of topic records (see
    ``sources.topics.read_topic_stream``).  The table is created if absent;
    existing rows are kept.  ``available_now`` processes what is there and
    stops, which suits backfills and tests; otherwise a batch runs every
    ``trigger``.  With ``start_time``, each topic partition is processed
    from its first record stamped at or after that time (see
    :func:`from_start_offsets`).

    Copies of a record count once however late they come, at one bit per record
    (see ``seen``).  With ``dedup_delay``, record keys are Spark's streaming state
    instead and released that long after their record arrived, or never if it is
    ``"forever"``; checkpoints that began so must go on so.
    """
    spark = messages.sparkSession
    create_sales_table(spark, table)
    writer = writer_id_for(spark, checkpoint)

    seen = f"{checkpoint.rstrip('/')}/seen"
    staged: list[str] = []

    def land(batch: DataFrame, batch_id: int) -> None:
        # The batches before this one are in the checkpoint and cannot come again.
        while staged:
            remove(spark, staged.pop())
        # The batch feeds several writes; cache it so the source is read once per batch.
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            records = batch
            if start_time is not None:
                marks = f"{checkpoint.rstrip('/')}/start_offsets"
                records = from_start_offsets(batch, batch_id, start_time, marks)
            # Decoded once and cached: both outputs filter on ``decodable``
            # above the cache, so the value is never parsed twice.
            decoded = decode_carts(records, keep=[*RECORD_KEY, "value"]).persist()
            try:
                earlier = earlier_positions(records, seen, batch_id) if dedup_delay is None else None
                if folder := append_sales(sales_of_batch(decoded, earlier), table, writer, batch_id):
                    staged.append(folder)
                write_batch(quarantine_of_batch(decoded, earlier), f"{quarantine.rstrip('/')}/writer_id={writer}", batch_id)
                if dedup_delay is None:
                    remember(records, seen, batch_id)
            finally:
                decoded.unpersist()
        finally:
            batch.unpersist()

    if dedup_delay is not None:
        messages = distinct_in_stream(messages, None if dedup_delay == "forever" else dedup_delay)
    w = (
        messages.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .queryName(f"sales_ingest_{table}")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return start_stream(spark, w)


def from_start_offsets(
    batch: DataFrame, batch_id: int, start_time: str, marks_path: str
) -> DataFrame:
    """Keep, per topic partition, the records from the first one stamped at or
    after ``start_time`` onwards, whatever the later stamps.

    ``start_time`` is ISO-8601 text with its zone, e.g. ``2026-05-16T00:00:00Z``.

    Records of a partition arrive in offset order, so a partition's start
    offset is fixed by the first batch holding a record at or after
    ``start_time``.  Start offsets live in a small table beside the
    checkpoint, one row per partition and written per batch; a replayed
    batch recomputes the same rows, and a restart keeps the cut.  The table
    has one row per topic partition, so it is joined by broadcast.
    """
    spark = batch.sparkSession
    cut = F.lit(start_time).cast("timestamp")
    try:
        known = (
            spark.read.parquet(marks_path)
            .where(F.col("batch_id") < batch_id)
            .groupBy("topic", "partition")
            .agg(F.min("start_offset").alias("start_offset"))
        )
    except AnalysisException as e:
        # Nothing was written yet, or only batches without records.  Any other fault fails the batch.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        known = spark.createDataFrame([], "topic STRING, partition INT, start_offset BIGINT")
    fresh = (
        batch.where(F.col("timestamp") >= cut)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
        .join(F.broadcast(known.select("topic", "partition")), ["topic", "partition"], "left_anti")
    )
    write_batch(fresh, marks_path, batch_id)
    marks = known.unionByName(fresh)
    return batch.join(F.broadcast(marks), ["topic", "partition"]).where(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")
