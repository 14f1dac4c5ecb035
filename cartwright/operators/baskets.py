"""Basket analysis: co-purchase pairs, product graph, frequent itemsets.

A basket is the set of distinct non-null product ids of one cart.  Pairs
are generated inside each cart (bounded by the cart's size) and counted with
partial aggregation; the iterative graph and itemset algorithms run as
DataFrame joins and aggregations, cutting their lineage with ``checkpoint``
into the session's checkpoint folder every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.graph import components
from cartwright.operators.joins import BROADCAST_MAX_ROWS, is_small, maybe_broadcast

# Rounds between lineage cuts in iterative jobs.  Planning time grows with
# the lineage, so cutting every round is cheapest for graph-sized inputs.
CHECKPOINT_EVERY = 1


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (cardId, productId) of order lines with a product."""
    return lines.where("productId IS NOT NULL").select("cardId", "productId").distinct()


def copurchase_pairs(items: DataFrame) -> DataFrame:
    """Carts holding both products, for every pair bought together.

    A self-join on the cart id within the (cart, product) set; ``a < b`` in
    binary string order keeps each unordered pair once.  Work per cart is
    bounded by its own size, and the pair counts are combined map-side.
    """
    a = items.select("cardId", F.col("productId").alias("product_a"))
    b = items.select("cardId", F.col("productId").alias("product_b"))
    pairs = a.join(b, "cardId").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("carts"))


def _undirected(pairs: DataFrame) -> DataFrame:
    fwd = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"), "carts")
    back = pairs.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"), "carts")
    return fwd.unionByName(back)


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    return df.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else df


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``nodes`` has column ``productId``; the result has productId, component and size.
    """
    linked = components(pairs.select("product_a", "product_b")).select(F.col("node").alias("productId"), F.col("component").alias("label"))
    labels = nodes.join(linked, "productId", "left").select(F.col("productId").alias("node"), F.coalesce("label", "productId").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("productId"), F.col("label").alias("component"), "size"
    )


def pagerank(
    nodes: DataFrame, pairs: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 500
) -> DataFrame:
    """Weighted PageRank over the undirected co-purchase graph.

    Each pair is an edge both ways with weight ``carts``; a node passes its
    score to neighbours in proportion to edge weight, and nodes without
    edges spread theirs evenly over all nodes.  Rounds run until no score
    changes by more than ``tol`` times the average score; the remaining
    error is then below ``tol * d / (1 - d)`` of the average, well inside
    1e-4 of the smallest possible score ``(1 - d) / N``.
    """
    n = nodes.count()
    edges = _undirected(pairs)
    out_weight = edges.groupBy("src").agg(F.sum("carts").alias("w_out"))
    share = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("carts") / F.col("w_out")).alias("p")).persist()
    )
    has_edges = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("linked"))
    ranks = nodes.select(F.col("productId").alias("node")).join(has_edges, "node", "left").select(
        "node", F.coalesce("linked", F.lit(False)).alias("linked"), F.lit(1.0 / n).alias("score")
    )
    ranks = ranks.checkpoint()
    # One score per node, joined to every edge: broadcast when the node set is small.
    ship = F.broadcast if n <= BROADCAST_MAX_ROWS else (lambda df: df)
    dangling = ranks.where("NOT linked").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        flow = (
            ship(ranks.select(F.col("node").alias("src"), "score"))
            .join(share, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        new = ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node",
            "linked",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
            ).alias("score"),
            F.col("score").alias("old"),
        )
        # Each round's scores are written out, so lineage never grows.
        new = new.checkpoint()
        stats = new.agg(
            F.max(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("linked"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("old")
        dangling = stats["dangling"]
        if stats["delta"] is None or stats["delta"] < tol / n:
            break
    else:
        raise RuntimeError(f"scores still move after {max_rounds} rounds; allow more or a larger tol")
    share.unpersist()
    return ranks.select(F.col("node").alias("productId"), "score")


def frequent_itemsets(items: DataFrame, n_baskets: int, min_support: float, max_size: int) -> DataFrame:
    """All product sets of 1..``max_size`` items in at least
    ``max(3, min_support * n_baskets)`` baskets (Apriori, level by level).

    Each basket is reduced to the sorted array of its frequent items (a
    basket is bounded by its cart's size).  A level-k occurrence is a basket
    row with one of its frequent k-sets and the position of the set's last
    item; it extends to (k+1)-sets by exploding the basket's later
    positions, without a join.  Each level costs one counting shuffle and a
    semi-join with that level's frequent sets.  Columns: items (sorted
    array), size, baskets, support.
    """
    threshold = max(3.0, min_support * n_baskets)
    counts1 = (
        items.groupBy("productId").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= threshold)
    ).persist()
    frequent = maybe_broadcast(counts1.select("productId"))
    baskets = (
        items.join(frequent, "productId")
        .groupBy("cardId")
        .agg(F.sort_array(F.collect_list("productId")).alias("basket"))
        .where(F.size("basket") >= 2)
    )
    levels = [counts1.select(F.array("productId").alias("items"), "baskets")]
    occ = baskets.select("basket", F.posexplode("basket").alias("last", "item")).select(
        "basket", F.array("item").alias("items"), "last"
    )
    for k in range(2, max_size + 1):
        later = F.when(
            F.col("last") + 1 <= F.size("basket") - 1, F.sequence(F.col("last") + 1, F.size("basket") - 1)
        ).otherwise(F.array().cast("array<int>"))
        ext = occ.select("basket", "items", F.explode(later).alias("last")).select(
            "basket", F.concat("items", F.array(F.col("basket")[F.col("last")])).alias("items"), "last"
        )
        ext = _cut(ext, k).persist()
        counts = (
            ext.groupBy("items").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= threshold)
        ).persist()
        if counts.limit(1).count() == 0:
            break
        levels.append(counts)
        occ = ext.join(maybe_broadcast(counts.select("items")), "items")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        "items",
        F.size("items").alias("size"),
        "baskets",
        (F.col("baskets") / F.lit(float(n_baskets))).alias("support"),
    )


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules A -> c from frequent sets S = A + {c} with |S| >= 2.

    confidence = baskets(S) / baskets(A); lift = confidence / support({c}).
    Every subset of a frequent set is frequent, so A and {c} are found among
    the itemsets by equi-joins on the sorted item arrays.
    """
    big = itemsets.where("size >= 2").select(
        "items", F.col("baskets").alias("s_baskets"), F.explode("items").alias("consequent")
    )
    rules = big.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("a_baskets"))
    single = itemsets.where("size = 1").select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("c_support")
    )
    j = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("s_baskets") / F.col("a_baskets")
    return j.select(
        "antecedent",
        "consequent",
        (F.col("s_baskets") / F.lit(float(n_baskets))).alias("support"),
        conf.alias("confidence"),
        (conf / F.col("c_support")).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)
