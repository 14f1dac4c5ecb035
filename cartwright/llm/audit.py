"""What each text filter of a chain removes, for every order of the filters.

A document is reduced to a mask of the filters that it fails.  Orders of the
filters are numbered lexicographically (their Lehmer rank).  Which filter takes a
document at which step depends only on the filters up to that step, and all orders
that begin alike are neighbours in rank.  So each mask adds its count at the first
rank of such an interval and takes it back after the last one, and running sums
over the ranks give every order's figures at once.  No order is run by itself, and
after the count per mask nothing grows with the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.tables import written

LETTERS = "ABCDE"


def removal_changes(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, rank, change): where running sums over ranks begin and cease to count a mask as removed."""
    changes: Counter = Counter()
    for step in range(1, n + 1):
        for prefix in permutations(range(n), step):
            smaller = [sum(g < f for g in range(n) if g not in prefix[:i]) for i, f in enumerate(prefix)]
            rank = sum(s * factorial(n - 1 - i) for i, s in enumerate(smaller))
            for mask in range(1 << n):
                if mask >> prefix[-1] & 1 and not any(mask >> f & 1 for f in prefix[:-1]):
                    changes[mask, step, rank] += 1
                    changes[mask, step, rank + factorial(n - step)] -= 1
    return [(*key, change) for key, change in sorted(changes.items()) if change]


def audit_orders(documents: DataFrame, part: str, fails: Sequence[str], good: str, toxic: str, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``fails`` names a boolean column for each letter; ``good`` and ``toxic`` are
    boolean too, and null counts as false in all of them.  Columns: ``part``,
    ``filter_order``, ``step``; ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails the step's filter but went earlier), ``unique_fails``
    (fails no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, what
    the filter removes summed over all orders.  Without documents there are no rows.
    """
    n, spark = len(letters), documents.sparkSession
    orders = ["".join(order) for order in permutations(letters)]
    flag = lambda c: F.coalesce(documents[c], F.lit(False)).cast("int")
    mask = sum((flag(c) * (1 << i) for i, c in enumerate(fails)), F.lit(0))
    masks = written(
        documents.groupBy(documents[part].alias("part"), mask.alias("mask")).agg(
            F.count(F.lit(1)).alias("removed"), F.sum(flag(good)).alias("good_lost"), F.sum(flag(toxic)).alias("toxic_lost")
        ),
        "filter-masks",
    )
    sums = ["removed", "good_lost", "toxic_lost"]
    changes = spark.createDataFrame(removal_changes(n), "mask int, step int, rank int, change int")
    begun = masks.join(F.broadcast(changes), "mask").select("part", "step", "rank", *((F.col(c) * F.col("change")).alias(c) for c in sums))
    every = (
        masks.select("part").distinct()
        .select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
        .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in sums))
    )
    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    steps = (
        begun.unionByName(every).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in sums))
        .select("part", "step", "rank", *(F.sum(c).over(up_to_rank).alias(c) for c in sums))
        .where(F.col("rank") < len(orders))
        .withColumn("filter_order", F.element_at(F.lit(orders), F.col("rank") + 1))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    )
    of_filter = lambda condition: F.map_from_arrays(
        F.lit(list(letters)), F.array(*(F.sum(F.when(condition(1 << i), F.col("removed")).otherwise(0)) for i in range(n)))
    )
    totals = masks.groupBy("part").agg(
        F.sum("removed").alias("documents"),
        of_filter(lambda bit: F.col("mask").bitwiseAND(bit) != 0).alias("failing"),
        of_filter(lambda bit: F.col("mask") == bit).alias("only"),
    )
    up_to_step = Window.partitionBy("part", "rank").orderBy("step")
    gone = F.sum("removed").over(up_to_step)
    return steps.join(totals, "part").select(
        "part", "filter_order", "step",
        (F.col("documents") - gone).alias("kept"),
        "removed",
        (F.col("failing")[F.col("filter")] - F.col("removed")).alias("redundant"),
        F.col("only")[F.col("filter")].alias("unique_fails"),
        "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_failures(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, and whether the whole text fails each of five filters.

    ``short``: under 100 words.  ``repetitive``: under 80 different words in 100.
    ``shouting``: over a tenth of the characters are A-Z.  ``symbols``: holds one of
    ``#$%&*|``.  ``copy``: a smaller id has the same text.  A null text counts as
    empty, rows that share an id and a text are not copies of each other, and a row
    without an id is no copy.

    Texts are compared by their SHA-256.  The smallest id of each text is joined back
    by text and id together, so that a text with very many copies does not meet in one task.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    words = documents.select(
        documents[doc_id].alias("doc_id"), *keep, whole.alias("text"), F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("words")
    )
    capitals = F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))
    judged = written(
        words.select(
            "doc_id", *keep,
            (F.size("words") < 100).alias("short"),
            (100 * F.size(F.array_distinct("words")).cast("long") < 80 * F.size("words").cast("long")).alias("repetitive"),
            (100 * capitals.cast("long") > 10 * F.char_length("text").cast("long")).alias("shouting"),
            F.col("text").rlike("[#$%&*|]").alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("text_key"),
        ),
        "filter-failures",
    )
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return judged.join(first, ["text_key", "doc_id"], "left").select(
        "doc_id", *keep, "short", "repetitive", "shouting", "symbols", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("copy")
    )
