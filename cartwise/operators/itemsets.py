"""Frequent product sets of any size, and association rules over them.

Mining uses Spark ML's FP-Growth, a distributed (parallel FP-growth) miner:
the item counting, conditional-tree building and mining are partitioned
across the cluster by item. Rules are derived with DataFrame joins from the
exact support counts, not from rounded fractions.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.affinity import BASKET, basket_items
from cartwise.session import cut_lineage


def default_min_support(n_baskets: int, floor: int = 10, share: float = 0.001) -> int:
    return max(floor, math.ceil(share * n_baskets))


def frequent_itemsets(tx: DataFrame, min_support: int | None = None) -> tuple[DataFrame, int]:
    """All product sets in at least ``min_support`` baskets, and the basket count."""
    items = cut_lineage(basket_items(tx).select(*BASKET, "product_id"))
    n = items.select(*BASKET).distinct().count()
    if min_support is None:
        min_support = default_min_support(n)
    # A set with a rarer product cannot be frequent, so even a huge basket becomes a short array.
    frequent = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_support)
    sets = cut_lineage(items.join(frequent, "product_id", "left_semi").groupBy(*BASKET).agg(
        F.collect_set("product_id").alias("items")))
    kept = sets.count()
    if kept == 0:
        return sets.select(F.col("items").cast("array<bigint>"), F.lit(0).cast("long").alias("size"),
                           F.lit(0).cast("long").alias("support_count")), n
    # FP-Growth takes a fraction; go half a basket below and filter exactly.
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / kept, minConfidence=1.0).fit(sets)
    found = model.freqItemsets.where(F.col("freq") >= min_support)
    return found.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                        F.size("items").cast("long").alias("size"),
                        F.col("freq").cast("long").alias("support_count")), n


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y for every frequent set S = X + {y} of size >= 2 with
    confidence support(S) / support(X) >= ``min_confidence``."""
    big = itemsets.where(F.col("size") >= 2)
    split = big.select(F.col("items").alias("_s"), "support_count", F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_except("_s", F.array(F.col("consequent"))))
    parents = itemsets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("_sx"))
    singles = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                        F.col("support_count").alias("_sy"))
    rules = split.join(parents, "antecedent").join(singles, "consequent")
    confidence = F.col("support_count").cast("double") / F.col("_sx").cast("double")
    return rules.select(
        "antecedent", F.col("consequent").cast("long"), "support_count", confidence.alias("confidence"),
        (confidence / (F.col("_sy").cast("double") / F.lit(float(n_baskets)))).alias("lift"),
    ).where(F.col("confidence") >= min_confidence)
