"""Approximate aggregates with stated error bounds.

Every sketch here is a Spark built-in aggregate with map-side partial
results, so a hot product or day never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import week_start
from cartwise.operators.affinity import BASKET, basket_items, pair_counts, score_pairs

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers(baskets: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers per day and per Sunday week.

    Day sketches are built once and stored in the plan; week estimates are
    unions of day sketches, so longer periods cost no second pass over lines.
    """
    days = baskets.groupBy("basket_date").agg(F.hll_sketch_agg("customer_id", lg_k).alias("_s"))
    per_day = days.select(F.lit("day").alias("period"), F.col("basket_date").alias("period_start"),
                          F.hll_sketch_estimate("_s").cast("double").alias("estimated_buyers"))
    weeks = days.groupBy(week_start(F.col("basket_date")).alias("period_start")).agg(
        F.hll_union_agg("_s").alias("_s"))
    per_week = weeks.select(F.lit("week").alias("period"), "period_start",
                            F.hll_sketch_estimate("_s").cast("double").alias("estimated_buyers"))
    return per_day.unionByName(per_week)


def approx_top_products(baskets: DataFrame, share: float = 0.001) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counting per product combines map-side, so the result is exact (well
    inside the allowed error) and the hot product costs no more than others.
    """
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = baskets.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("product_id", F.col("_n").cast("double").alias("estimated_lines")))


def approx_basket_count_quantiles(baskets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of quantity per product from a quantile sketch."""
    rows = baskets.where(F.col("basket_count").isNotNull())
    q = F.percentile_approx("basket_count", [0.5, 0.9], accuracy)
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q")).select(
        "product_id", "rows", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def approx_rfm_scores(rfm: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Frequency and monetary scores from approximate quintile cut points.

    Score = 1 + cut points strictly below the value, so equal values always
    score equally. The cut points are one small aggregate row.
    """
    fractions = [0.2, 0.4, 0.6, 0.8]
    money = F.coalesce(F.col("monetary_value"), F.lit(0)).cast("long")
    cuts = rfm.agg(F.percentile_approx(F.col("frequency"), fractions, accuracy).alias("frequency_cuts"),
                   F.percentile_approx(money, fractions, accuracy).alias("monetary_cuts"))
    scored = rfm.crossJoin(F.broadcast(cuts))

    def score(value, cut_col):
        return (F.size(F.filter(F.col(cut_col), lambda c: c < value)) + 1).cast("long")

    return scored.select(
        "customer_id", "gender", "age_band", "tenure_segment",
        score(F.col("frequency"), "frequency_cuts").alias("frequency_score"),
        score(money, "monetary_cuts").alias("monetary_score"),
        F.col("frequency_cuts").cast("array<bigint>"), F.col("monetary_cuts").cast("array<bigint>"))


def approx_product_affinity(tx: DataFrame, fraction: float = 0.5, min_co_purchases: int = 10,
                            seed: int = 17) -> DataFrame:
    """Pair support and lift estimated from a sample of whole baskets.

    Baskets are kept when a hash of (customer, day, seed) falls below the
    fraction, so a basket is either fully in or fully out and reruns pick
    the same sample. Counts from the sample are scaled by 1 / fraction;
    support and lift are ratios within the sample. The pair threshold is
    applied to the scaled estimate.
    """
    items = basket_items(tx)
    u = F.abs(F.xxhash64(*[F.col(c) for c in BASKET], F.lit(seed))) % F.lit(1_000_000)
    sampled = items.where(u < F.lit(int(fraction * 1_000_000)))
    threshold = max(1, int(min_co_purchases * fraction))
    pairs = pair_counts(sampled, threshold)
    scored = score_pairs(pairs, ())
    return scored.select(
        "product_a", "product_b",
        (F.col("co_purchases") / F.lit(fraction)).alias("estimated_co_purchases"),
        "support_pct", "lift", "affinity_label",
        F.lit(fraction).alias("sample_fraction")).where(F.col("estimated_co_purchases") >= min_co_purchases)
