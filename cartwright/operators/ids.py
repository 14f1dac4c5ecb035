"""Dense integer ids for string keys, assigned without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.joins import maybe_broadcast


def dense_ids(keys: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``key`` 0, 1, 2, ... as ``id_col``.

    Each partition of the distinct keys numbers its own rows; a small table
    of per-partition counts (one row per partition) gives each partition's
    starting offset.  Every step is distributed, and the numbering is the
    same on recomputation because the distinct keys are hash-partitioned and
    ordered within each partition.
    """
    d = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_part", F.spark_partition_id())
    local = d.withColumn("_n", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = counts.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    return local.join(maybe_broadcast(starts, 100_000), "_part").select(
        key, (F.col("_start") + F.col("_n")).cast("int").alias(id_col)
    )
