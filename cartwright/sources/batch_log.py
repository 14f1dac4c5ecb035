"""Replay-safe micro-batch output: one partition per batch, rewritten on replay.

A stream that writes through ``foreachBatch`` may run a batch again after a
failure.  Writing each batch into its own ``batch_id`` partition with
dynamic partition overwrite makes the write idempotent: the replay replaces
what the first attempt left, so nothing is lost or doubled.  Keyed tables
(latest status, latest address) are kept as such a log of per-batch rows and
read back with a reduction per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, file_format: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` under ``path``; a rerun replaces it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .format(file_format)
        .save(path)
    )


SNAPSHOTS = "_snapshots"


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the log under ``path``: the newest snapshot, if any, and
    every batch written after it.

    Snapshots live in a ``_snapshots`` sub-folder, which the batch listing
    skips as a hidden folder.
    """
    r = spark.read
    if schema:
        r = r.schema(schema)
    batches = r.parquet(path)
    snapshots = _snapshots(spark, path)
    if snapshots is None:
        return batches
    upto = snapshots.agg(F.max("upto")).first()[0]
    base = snapshots.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(batches.where(F.col(BATCH_COLUMN) > upto))


def _snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{SNAPSHOTS}")
    except Exception:
        return None


def compact(spark: SparkSession, path: str, reduce, before: int | None = None) -> int | None:
    """Fold the log into a snapshot: ``reduce`` of all rows read so far.

    With ``before``, only batches with smaller ids are folded, for logs whose newest
    batch may still be repeated.

    ``reduce`` maps log rows to one row per key with the same columns (a
    newest-wins reduction, so folding it again changes nothing).  The
    snapshot is written as ``upto=<newest batch id>``; rewriting it is
    idempotent, and readers switch to it once it is complete.  Returns the
    batch id it covers, or None for an empty log.
    """
    rows = read_batches(spark, path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    upto = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    folded = reduce(rows.drop(BATCH_COLUMN)).withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint"))
    folded.withColumn("upto", F.lit(upto).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("upto").parquet(f"{path.rstrip('/')}/{SNAPSHOTS}")
    return upto
