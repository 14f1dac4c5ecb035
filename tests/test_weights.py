"""Weighted draws: running ranges and the bucketed range join."""

import pytest
from pyspark.sql import functions as F

from cartwright.operators.weights import cumulative_weights, weighted_assign


def _dim(spark, rows):
    return spark.createDataFrame(rows, "member STRING, ord INT, weight INT")


def test_ranges_and_draws(spark):
    ranges = cumulative_weights(_dim(spark, [("a", 1, 0), ("b", 2, 2), ("c", 3, 3)]), ["ord"], "weight")
    got = {r.member: (r.lo, r.hi, r.total) for r in ranges.collect()}
    assert got == {"a": (0, 0, 5), "b": (0, 2, 5), "c": (2, 5, 5)}
    facts = spark.createDataFrame([(u,) for u in range(10)], "u BIGINT")
    drawn = {r.u: r.member for r in weighted_assign(facts, "u", ranges, ["member"]).collect()}
    assert drawn == {u: ("b" if u % 5 < 2 else "c") for u in range(10)}


def test_null_weight_counts_zero_and_negative_fails(spark):
    ranges = cumulative_weights(_dim(spark, [("a", 1, None), ("b", 2, 4)]), ["ord"], "weight")
    assert {r.member: (r.lo, r.hi) for r in ranges.collect()} == {"a": (0, 0), "b": (0, 4)}
    with pytest.raises(Exception, match="negative weight"):
        cumulative_weights(_dim(spark, [("a", 1, -1)]), ["ord"], "weight").collect()


def test_zero_total_fails(spark):
    ranges = cumulative_weights(_dim(spark, [("a", 1, 0)]), ["ord"], "weight")
    facts = spark.createDataFrame([(1,)], "u BIGINT")
    with pytest.raises(ValueError):
        weighted_assign(facts, "u", ranges, ["member"])


def test_same_rows_under_any_partitioning(spark):
    dim = _dim(spark, [(f"m{i}", i, (i * 7) % 11) for i in range(200)])
    ranges = cumulative_weights(dim, ["ord"], "weight")
    facts = spark.range(5000).select(F.xxhash64("id").alias("u"), "id")
    a = {(r.id, r.member) for r in weighted_assign(facts.repartition(1), "u", ranges, ["member"]).collect()}
    b = {(r.id, r.member) for r in weighted_assign(facts.repartition(7), "u", ranges, ["member"]).collect()}
    assert a == b and len(a) == 5000


def test_ranged_running_sum_equals_single_task(spark):
    dim = _dim(spark, [(f"m{i}", (i * 37) % 1000, (i * 13) % 17) for i in range(1000)])
    one = {r.member: (r.lo, r.hi, r.total) for r in cumulative_weights(dim, ["ord"], "weight").collect()}
    ranged = cumulative_weights(dim, ["ord"], "weight", single_task_members=10)
    got = {r.member: (r.lo, r.hi, r.total) for r in ranged.collect()}
    assert got == one


def test_range_sums_agree_with_one_ordered_sum(spark):
    """Many members with a text column that the ranges do not need."""
    from pyspark.sql import functions as F

    from cartwright.operators.weights import cumulative_weights

    dim = spark.range(300_000).select("id", (F.col("id") % 7).alias("weight"), F.repeat(F.col("id").cast("string"), 5).alias("note"))
    one = cumulative_weights(dim, ["id"], "weight").select("id", "lo", "hi", "total")
    many = cumulative_weights(dim, ["id"], "weight", single_task_members=1000).select("id", "lo", "hi", "total")
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0
