"""Customer marts: RFM base and segments, demographics, profile breakdowns."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE, rnd
from cartwise.operators.ranking import Order, global_ntiles
from cartwise.session import cut_lineage

RFM_KEY = ("customer_id", "gender", "age_band", "tenure_segment")

# RFM segment labels in rule order; the first matching rule wins.
SEGMENTS = ("Champion", "Loyal Customer", "Promising", "Potential Loyalist",
            "At Risk", "Lost", "Needs Attention")

DIMENSIONS = ("gender", "age_band", "tenure_segment")


def rfm_base(tx: DataFrame, snapshot_date: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Recency, frequency and monetary value per buyer and profile combination.

    Grouping keys include the profile columns, so a buyer with two differing
    profile rows gets two rows; null keys form their own groups.
    """
    lines = tx.groupBy(*RFM_KEY, "product_id", "basket_date").agg(F.sum("basket_count").alias("items"))
    # A line tells of a product and of a day. The product's entry also carries the sums.
    def fact(of_product: bool, value: Column) -> Column:
        return F.struct(F.lit(of_product).alias("of_product"), value.cast("long").alias("value"),
                        F.lit(1 if of_product else None).cast("long").alias("lines"),
                        (F.col("items") if of_product else F.lit(None)).cast("long").alias("items"))

    facts = lines.select(*RFM_KEY, F.inline(F.array(fact(True, F.col("product_id")), fact(False, F.unix_date("basket_date")))))
    once = facts.groupBy(*RFM_KEY, "of_product", "value").agg(F.sum("lines").alias("lines"), F.sum("items").alias("items"))
    bought_on = F.when(~F.col("of_product"), F.col("value").cast("int"))
    agg = once.groupBy(*RFM_KEY).agg(
        F.date_from_unix_date(F.max(bought_on)).alias("last_purchase_date"),
        F.date_from_unix_date(F.min(bought_on)).alias("first_purchase_date"),
        F.count(bought_on).alias("frequency"),
        F.sum("items").alias("monetary_value"),
        F.count(F.when(F.col("of_product"), F.col("value"))).alias("unique_products_purchased"),
        F.sum("lines").alias("total_transactions"),
    )
    return agg.select(
        *RFM_KEY,
        F.datediff(F.lit(snapshot_date), F.col("last_purchase_date")).cast("long").alias("recency_days"),
        F.col("frequency").cast("long"),
        F.col("monetary_value").cast("long"),
        "first_purchase_date", "last_purchase_date",
        F.col("unique_products_purchased").cast("long"),
        F.col("total_transactions").cast("long"),
    )


def segment_label(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), SEGMENTS[0])
            .when(f >= 4, SEGMENTS[1])
            .when((r >= 4) & (f <= 2), SEGMENTS[2])
            .when((r >= 3) & (f >= 3), SEGMENTS[3])
            .when((r <= 2) & (f >= 3), SEGMENTS[4])
            .when(r == 1, SEGMENTS[5])
            .otherwise(SEGMENTS[6]))


def customer_segments(rfm: DataFrame, materialize: bool = False) -> DataFrame:
    """Quintile R, F and M scores, their mean and one of seven labels.

    Scores are exact ``ntile(5)`` positions with ties broken by the row key,
    computed without a single-partition window. Equal customers can thus get
    different scores; ``approx_rfm_scores`` is the tie-respecting variant.
    Scoring reads its input twice (boundaries, then scores); with
    ``materialize`` the input is checkpointed first instead of recomputed.
    """
    if materialize:
        rfm = cut_lineage(rfm)
    metrics = [(Order("recency_days", ascending=False, nulls_first=False), "recency_score"),
               (Order("frequency"), "frequency_score"),
               (Order("monetary_value", nulls_first=True), "monetary_score")]
    scored = global_ntiles(rfm, 5, metrics, list(RFM_KEY))
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return scored.select(
        "customer_id", "gender", "age_band", "tenure_segment",
        "first_purchase_date", "last_purchase_date", "recency_days", "frequency",
        "monetary_value", "unique_products_purchased", "total_transactions",
        "recency_score", "frequency_score", "monetary_score",
        rnd((r + f + m).cast("double") / F.lit(3.0), 1).alias("rfm_combined_score"),
        segment_label(r, f, m).alias("rfm_segment"),
    )


def _not_erased(tx: DataFrame) -> DataFrame:
    # A null flag (no profile) also fails this test, as in the mart's rule.
    return tx.where(F.col("is_gdpr_deleted") == F.lit(False))


def _per_customer(tx: DataFrame) -> DataFrame:
    """Distinct lines, items and counted rows of each customer and profile
    combination, without erased customers. A customer's lines differ in product or
    date; the line key tells the same, but is longer."""
    line = ["product_id", "basket_date"] if "product_id" in tx.columns else ["basket_id"]
    return _not_erased(tx).groupBy(*DIMENSIONS, "customer_id").agg(
        F.count_distinct(*line).alias("lines"), F.sum("basket_count").alias("items"),
        F.count("basket_count").alias("counted"))


def _per_group(customers: DataFrame, *keys: Column | str) -> DataFrame:
    """Customers, distinct lines, items and counted rows by ``keys``.

    Every profile of a customer is on all of its lines, so a customer with two
    profiles in one group has there the lines of either, not of both.
    """
    once = customers.groupBy(*keys, "customer_id").agg(F.max("lines").alias("lines"), F.sum("items").alias("items"), F.sum("counted").alias("counted"))
    return once.groupBy(*[name for name in once.columns if name not in ("customer_id", "lines", "items", "counted")]).agg(
        F.count("*").alias("customer_count"), F.sum("lines").alias("total_transactions"), F.sum("items").alias("total_items"),
        F.sum("counted").alias("counted"))


def customer_demographics(tx: DataFrame) -> DataFrame:
    """Six metrics by gender, by age band and by tenure segment, in long form.

    Lines are first summed up per customer and listed once per product, so only
    these few rows are repeated for the three dimensions.
    """
    def long(rows: DataFrame, ids: list[str]) -> DataFrame:
        return rows.unpivot(ids, list(DIMENSIONS), "dimension", "segment_value").withColumn(
            "segment_value", F.coalesce("segment_value", F.lit("Unknown")))

    keys = ["dimension", "segment_value"]
    people = _per_group(long(_per_customer(tx), ["customer_id", "lines", "items", "counted"]), *keys)
    products = long(_not_erased(tx).select(*DIMENSIONS, "product_id").distinct(), ["product_id"]).groupBy(*keys).agg(
        F.count_distinct("product_id").alias("unique_products"))
    items = F.col("total_items").cast("double")
    return people.join(products, keys).select(
        *keys, "customer_count", "total_transactions", "total_items",
        rnd(F.try_divide(items, F.col("counted").cast("double")), 2).alias("avg_basket_size"),
        rnd(F.try_divide(items, F.col("customer_count").cast("double")), 2).alias("avg_items_per_customer"), "unique_products")


def demographics_grouping_sets(tx: DataFrame) -> DataFrame:
    """Metrics for all eight subsets of (gender, age band, tenure segment)."""
    # Each subset is a number with one bit for each dimension that is kept.
    subsets = _per_customer(tx).withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))
    kept = {name: F.shiftright("subset", n).bitwiseAND(1) for n, name in enumerate(DIMENSIONS)}
    subsets = subsets.withColumns({name: F.when(bit == 1, F.col(name)) for name, bit in kept.items()})
    return _per_group(subsets, "subset", *DIMENSIONS).select(
        *DIMENSIONS, F.bit_count("subset").cast("long").alias("grouping_level"), "customer_count", "total_transactions", "total_items")


def segment_distribution(segments: DataFrame) -> DataFrame:
    return segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rnd(F.avg("recency_days"), 1).alias("avg_recency_days"),
        rnd(F.avg("frequency"), 1).alias("avg_frequency"),
        rnd(F.avg("monetary_value"), 1).alias("avg_monetary"),
    )


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Profile rows and percentage per gender; the total is a one-row aggregate."""
    counts = customers.groupBy("gender").agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
    total = customers.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "gender", "customer_count",
        rnd(F.col("customer_count") * F.lit(100.0) / F.col("_total"), 1).alias("pct"))


def age_distribution(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("customer_age").isNotNull()).groupBy("age_band").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rnd(F.avg("tenure_days"), 0).alias("avg_tenure_days"),
    )


def rfm_segment_transitions(tx: DataFrame, first: datetime.date = datetime.date(2019, 3, 16),
                            second: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Movement between segments from one snapshot to a later one.

    Each snapshot re-scores only lines on or before it, with recency measured
    from it. Keys absent at the first snapshot come from ``New``.
    """
    def at(snapshot: datetime.date) -> DataFrame:
        seg = customer_segments(rfm_base(tx.where(F.col("basket_date") <= F.lit(snapshot)), snapshot),
                                materialize=True)
        return seg.select(*RFM_KEY, "rfm_segment")

    before = at(first).withColumnRenamed("rfm_segment", "from_segment")
    after = at(second).withColumnRenamed("rfm_segment", "to_segment")
    cond = [after[k].eqNullSafe(before[k]) for k in RFM_KEY]
    moved = after.join(before, cond, "left").select(
        F.coalesce(before["from_segment"], F.lit("New")).alias("from_segment"), after["to_segment"])
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
