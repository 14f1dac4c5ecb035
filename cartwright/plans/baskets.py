"""Basket analysis over the unique cart lines: pairs, graph, itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import baskets as ops
from cartwright.operators.carts import unique_carts, flat_lines
from cartwright.sources.scratch import checkpoint_root
from cartwright.sources.tables import read_table


def _carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_carts(read_table(spark, data_dir, "cart_messages"), with_orders=True)


def _items(carts: DataFrame) -> DataFrame:
    return ops.basket_items(flat_lines(carts, ["cardId"]))


def product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts holding both products, for every pair of products bought together."""
    return ops.copurchase_pairs(_items(_carts(spark, data_dir)))


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    items = _items(_carts(spark, data_dir)).persist()
    nodes = items.select("productId").distinct()
    return nodes, ops.copurchase_pairs(items)


def product_copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-purchase graph, labelled by smallest id."""
    nodes, pairs = _graph(spark, data_dir)
    return ops.connected_components(nodes, pairs)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of products over the weighted co-purchase graph."""
    nodes, pairs = _graph(spark, data_dir)
    return ops.pagerank(nodes, pairs)


def _itemsets(spark: SparkSession, data_dir: str, min_support: float, max_size: int) -> tuple[DataFrame, int]:
    checkpoint_root(spark)
    carts = _carts(spark, data_dir).where("n_lines > 0").persist()
    n_baskets = carts.count()
    return ops.frequent_itemsets(_items(carts), n_baskets, min_support, max_size), n_baskets


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002, max_size: int = 4
) -> DataFrame:
    """Product sets bought together in at least the given share of carts."""
    return _itemsets(spark, data_dir, min_support, max_size)[0]


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.002,
    max_size: int = 4,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Association rules with confidence and lift from the frequent sets."""
    sets, n = _itemsets(spark, data_dir, min_support, max_size)
    # The rules read the itemsets three times; materialise them once.
    return ops.association_rules(sets.checkpoint(), n, min_confidence)
