"""Records of a stream kept by broker day, for joins of records published close in time.

Each batch has its own part of a day's folder, so a repeated batch replaces what it
wrote.  A join lists and reads only the days that its new records can reach, however
long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.files import exists

_FOLDERS = "day BIGINT, batch_id BIGINT"


def _day(time: F.Column) -> F.Column:
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("bigint")


def keep_days(records: DataFrame, log: str, batch_id: int) -> None:
    """Add the records of a batch to ``log`` by their column ``time``, which is never null."""
    placed = records.withColumn("day", _day(F.col("time"))).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # Few files for each day, and several tasks for a day with many records.
    dealt = placed.hint("rebalance", "day")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(log)


def days_within(records: DataFrame, within: str) -> set[int]:
    """The days that lie ``within`` an interval of the ``time`` of any record."""
    # Calendar days and months differ in length, so twice the interval is sure to cover it either way.
    reach = F.expr(f"INTERVAL {within}")
    spans = records.select(_day(F.col("time") - reach - reach).alias("low"), _day(F.col("time") + reach + reach).alias("high")).distinct()
    return {r.day for r in spans.select(F.explode(F.sequence("low", "high")).alias("day")).distinct().collect()}


def read_days(spark: SparkSession, log: str, schema: str, days: set[int], upto: int) -> DataFrame:
    """Records of these days from the batches up to ``upto``, with their ``batch_id``."""
    paths = [path for d in sorted(days) if exists(spark, path := f"{log}/day={d}")]
    schema = f"{schema}, {_FOLDERS}"
    if not paths:
        return spark.createDataFrame([], schema).drop("day")
    return spark.read.schema(schema).option("basePath", log).parquet(*paths).where(F.col("batch_id") <= upto).drop("day")
