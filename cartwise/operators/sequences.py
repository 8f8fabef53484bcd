"""Products that many buyers purchase one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import cut_lineage

UNLIMITED = 2**31 - 1


def purchase_sequences(lines: DataFrame, min_buyers: int | None = None) -> DataFrame:
    """Every sequence of two or more products that at least ``min_buyers`` customers
    bought in this order, each on a later day than the one before.

    Other purchases may lie between, and a product may recur. ``min_buyers`` is by
    default a fiftieth of all customers, and 10 at least. ``follow_share`` is the share
    of those who bought all products but the last that went on to buy that one.
    """
    bought = cut_lineage(lines.select("customer_id", "basket_date", "product_id").distinct())
    if min_buyers is None:
        min_buyers = max(10, -(-bought.select("customer_id").distinct().count() // 50))
    # A sequence is held by no more buyers than each of its products.
    frequent = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") >= min_buyers)
    days = bought.join(frequent.select("product_id"), "product_id").groupBy("customer_id", "basket_date").agg(
        F.sort_array(F.collect_list("product_id")).alias("products"))
    histories = cut_lineage(days.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("basket_date", "products"))).getField("products").alias("sequence")))
    customers = histories.count()
    if not customers:
        return lines.sparkSession.createDataFrame([], "products array<bigint>, length bigint, buyers bigint, follow_share double")
    found = PrefixSpan(minSupport=(min_buyers - 0.5) / customers, maxPatternLength=UNLIMITED).findFrequentSequentialPatterns(histories)
    # Patterns with several products on one day are left out.
    held = cut_lineage(found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("buyers")))
    before = held.select(F.col("products").alias("before"), F.col("buyers").alias("n_before"))
    return held.where(F.size("products") > 1).withColumn("before", F.slice("products", 1, F.size("products") - 1)).join(before, "before").select(
        "products", F.size("products").cast("long").alias("length"), "buyers", (F.col("buyers") / F.col("n_before")).alias("follow_share"))
