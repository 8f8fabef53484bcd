"""Co-purchase graph analytics: connected components and weighted PageRank.

Both are iterative DataFrame jobs. Each round is a join of the edge list
with the current node values and a grouped aggregate; node values are cut
from their lineage with a reliable checkpoint in the shared checkpoint
folder every round (components) or every few rounds (PageRank), so plans
stay small and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import cut_lineage, shuffled


def undirected(edges: DataFrame, a: str = "product_a", b: str = "product_b", weight: str | None = None) -> DataFrame:
    """Both directions of each edge as (src, dst[, w])."""
    extra = [F.col(weight).cast("double").alias("w")] if weight else []
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    back = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(edges: DataFrame, a: str = "product_a", b: str = "product_b") -> DataFrame:
    """(node, component) with component = the least node id reachable.

    In each round a node offers the least label among its neighbours to
    itself and to the node that its own label names, and then labels jump to
    the label of their label. Whole trees move at once, so even a long chain
    with unfavourable ids is done in a few dozen rounds. Rounds go on until no
    label changes. Labels never pass through the driver.
    """
    arcs = cut_lineage(undirected(edges, a, b).distinct())
    labels = cut_lineage(arcs.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        near = arcs.join(shuffled(labels.select(F.col("node").alias("dst"), F.col("label").alias("near"))), "dst").groupBy(
            F.col("src").alias("node")).agg(F.min("near").alias("near"))
        offers = labels.join(shuffled(near), "node").select("node", "label", F.least("label", "near").alias("near"))
        hooked = offers.select(F.inline(F.array(
            F.struct(F.col("node"), F.col("near").alias("label"), F.col("label").alias("old")),
            F.struct(F.col("label").alias("node"), F.col("near").alias("label"), F.lit(None).cast("long").alias("old")))))
        hooked = hooked.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        above = hooked.select(F.col("node").alias("label"), F.col("label").alias("above"))
        jumped = cut_lineage(hooked.join(shuffled(above), "label").select("node", F.least("label", "above").alias("label"), "old"))
        labels = jumped.select("node", "label")
        if jumped.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def product_communities(affinity: DataFrame, min_lift: float = 1.5) -> DataFrame:
    """Products linked by strong co-purchase (rounded lift >= ``min_lift``),
    grouped into connected components named by their least product id."""
    strong = affinity.where(F.col("lift") >= min_lift).select("product_a", "product_b")
    comps = connected_components(strong)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").cast("long").alias("product_id"), F.col("component").cast("long").alias("component_id"),
        "component_size")


def weighted_pagerank(edges: DataFrame, weight: str, damping: float = 0.85, tol: float = 1e-6,
                      rounds_at_once: int = 5) -> DataFrame:
    """(node, score) solving r(q) = (1 - d) / N + d * sum_p r(p) w(p,q) / W(p).

    Power iteration, stored after every few rounds, until no score has changed
    by more than ``tol`` of itself since the last stored ones. Every node has an
    edge, so no rank leaks from dangling nodes.
    """
    arcs = undirected(edges, weight=weight)
    out_weight = arcs.groupBy("src").agg(F.sum("w").alias("_W"))
    transitions = cut_lineage(arcs.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("_W")).alias("p")))
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / n
    stored = cut_lineage(nodes.select("node", F.lit(1.0 / n).alias("score")))
    while True:
        ranks = stored
        for _ in range(rounds_at_once):
            # Every node has an arc, so every node receives a score.
            ranks = transitions.join(ranks.select(F.col("node").alias("src"), "score"), "src").groupBy(
                F.col("dst").alias("node")).agg(
                (F.lit(teleport) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
        ranks = cut_lineage(ranks)
        changed = ranks.join(stored.withColumnRenamed("score", "old"), "node").where(
            F.abs(F.col("score") - F.col("old")) > F.col("score") * tol)
        stored = ranks
        if changed.isEmpty():
            return stored


def product_pagerank(affinity: DataFrame) -> DataFrame:
    """Weighted PageRank of products in the co-purchase graph (weight = co-purchases)."""
    ranks = weighted_pagerank(affinity.select("product_a", "product_b", "co_purchases"), "co_purchases")
    return ranks.select(F.col("node").cast("long").alias("product_id"), F.col("score").cast("double"))
