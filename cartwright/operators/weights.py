"""Weighted draws: running weight ranges and a bucketed range join.

Each dimension member gets a half-open range [lo, hi) of running weight
totals, in a fixed member order.  A fact row's draw ``u`` in [0, total)
selects the member whose range contains it, so a member is picked with
probability proportional to its weight and a weight of 0 is never picked.

``lo <= u < hi`` written as a join condition plans as a nested loop over all
members.  Instead the draw axis is cut into equal buckets, each member is
listed under every bucket its range touches, and the join is an equi-join
on the bucket followed by the inequality: every fact row meets about two
candidate members instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.joins import is_small, maybe_broadcast
from cartwright.sources.scratch import checkpoint_root


# Dimensions up to this many members get their running sum in one task.
SINGLE_TASK_MEMBERS = 2_000_000


def cumulative_weights(
    dim: DataFrame, order_cols: list[str], weight_col: str, single_task_members: int = SINGLE_TASK_MEMBERS
) -> DataFrame:
    """Add ``w``, ``lo``, ``hi`` and ``total`` (BIGINT) to every member.

    A null weight counts as 0; a negative weight fails the job.  A dimension
    of up to ``single_task_members`` members is summed by one ordered window.
    A larger one is range-partitioned on the order columns: each range sums
    its own members, and a small table with one row per range gives each
    range the total of the ranges before it.
    """
    w = F.coalesce(F.col(weight_col).cast("bigint"), F.lit(0).cast("bigint"))
    checked = dim.withColumn(
        "w", F.when(w < 0, F.raise_error(F.lit("negative weight in weighted dimension"))).otherwise(w).cast("bigint")
    )
    if is_small(checked, single_task_members):
        running = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            checked.withColumn("hi", F.sum("w").over(running))
            .withColumn("lo", F.col("hi") - F.col("w"))
            .withColumn("total", F.sum("w").over(Window.partitionBy()))
        )
    parts = max(2, checked.sparkSession.sparkContext.defaultParallelism)
    checkpoint_root(checked.sparkSession)
    # The ranges are read twice below.  Written once, they cannot be cut at other bounds the second time.
    ranged = checked.repartitionByRange(parts, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("w").over(within))
    sums = local.groupBy("_range").agg(F.sum("w").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_range",
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("bigint").alias("_offset"),
        F.sum("_sum").over(Window.partitionBy()).cast("bigint").alias("total"),
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn("hi", F.col("_offset") + F.col("_local"))
        .withColumn("lo", F.col("hi") - F.col("w"))
        .drop("_range", "_local", "_offset")
    )


def weighted_assign(
    facts: DataFrame,
    draw_col: str,
    ranges: DataFrame,
    member_cols: list[str],
) -> DataFrame:
    """Join every fact row to the member whose [lo, hi) holds its draw.

    ``facts[draw_col]`` is a non-negative integer; it is reduced modulo the
    total weight here.  ``ranges`` comes from :func:`cumulative_weights`.  A
    total of 0 fails the job.  Every fact row finds exactly one member.
    """
    members = ranges.where("w > 0")
    stats = members.agg(F.count(F.lit(1)).alias("n"), F.max("total").alias("total")).first()
    n, total = stats["n"], stats["total"]
    if not total:
        raise ValueError("total weight is 0: nothing can be drawn")
    width = max(1, -(-total // max(n, 1)))
    buckets = members.select(
        *member_cols,
        "lo",
        "hi",
        F.explode(F.expr(f"sequence(lo div {width}, (hi - 1) div {width})")).alias("_bucket"),
    )
    u = F.pmod(F.col(draw_col), F.lit(total))
    drawn = facts.withColumn("_u", u).withColumn("_bucket", F.expr(f"_u div {width}"))
    joined = drawn.join(maybe_broadcast(buckets), "_bucket").where((F.col("lo") <= F.col("_u")) & (F.col("_u") < F.col("hi")))
    return joined.drop("_bucket", "lo", "hi")
