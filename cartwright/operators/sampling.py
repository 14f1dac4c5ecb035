"""Repeatable stratified sampling with an exact size per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.draws import unit_draw

# Hash buckets per stratum used to locate each stratum's cut.
DRAW_BUCKETS = 4096


def stratified_sample(
    df: DataFrame, stratum: str, key: str, fraction: float, seed: str, buckets: int = DRAW_BUCKETS
) -> DataFrame:
    """Keep, in every stratum of n rows, the round(fraction * n) rows with the
    smallest draws of (seed, key).

    The draw orders each stratum like a random permutation, so the result
    is a simple random sample without replacement that depends only on the
    seed and the keys.  To find each stratum's cut without ordering a whole
    stratum in one task, draws are counted per (stratum, draw bucket); a
    running count over those small bucket tables locates the bucket holding
    the cut and how many of its rows are needed; only that one bucket per
    stratum is ordered.
    """
    d = df.withColumn("_u", unit_draw(seed, F.col(key))).withColumn(
        "_bucket", F.floor(F.col("_u") * buckets).cast("int")
    )
    counts = d.groupBy(F.col(stratum).alias("_s"), "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = counts.groupBy(F.col("_s").alias("_s2")).agg(F.sum("_cnt").alias("_n"))
    running = Window.partitionBy("_s").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        counts.join(sizes, F.col("_s").eqNullSafe(F.col("_s2")))
        .withColumn("_k", F.round(F.col("_n") * fraction).cast("bigint"))
        .withColumn("_upto", F.sum("_cnt").over(running))
        .withColumn("_before", F.col("_upto") - F.col("_cnt"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_upto")))
        .select("_s", F.col("_bucket").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need"))
    )
    # One row per stratum that keeps anything: small enough to ship to every task.
    keyed = d.join(F.broadcast(cuts), F.col(stratum).eqNullSafe(F.col("_s"))).drop("_s")
    below = keyed.where(F.col("_bucket") < F.col("_cut"))
    edge = keyed.where(F.col("_bucket") == F.col("_cut"))
    order = Window.partitionBy(stratum).orderBy("_u", key)
    at_cut = edge.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= F.col("_need")).drop("_rn")
    return below.unionByName(at_cut).drop("_u", "_bucket", "_cut", "_need")
