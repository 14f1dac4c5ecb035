"""Learned views: invariants that hold whatever the fitted parameters."""

from cartwright.operators.carts import unique_cart_lines
from cartwright.operators.ids import dense_ids


def test_dense_ids_are_a_permutation(spark):
    # Made-up keys with repeats and a null.
    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)] + [(None,)], "k STRING").repartition(5)
    ids = dense_ids(df, "k", "id").collect()
    assert sorted(r.id for r in ids) == list(range(37))
    assert len({r.k for r in ids}) == 37
