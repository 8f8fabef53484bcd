"""What is known of each buyer at a moment: overdue buyers, and tables to train on."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE
from cartwise.operators.incremental import keyed_lines, merge_latest_by_period

SNAPSHOTS = tuple(datetime.date(2019, month, 1) for month in range(1, 6))


def customer_churn_flags(lines: DataFrame, snapshot: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Whether each buyer has been away for longer than its mean gap between purchase
    days, counting days up to ``snapshot``; null for a buyer with a single one."""
    days = lines.where(F.col("basket_date") <= F.lit(snapshot)).select("customer_id", "basket_date").distinct()
    # Gaps between consecutive days add up to the time from the first to the last.
    seen = days.groupBy("customer_id").agg(F.min("basket_date").alias("first"), F.max("basket_date").alias("last"), F.count("*").alias("n"))
    away = F.datediff(F.lit(snapshot), "last").cast("long")
    gap = F.when(F.col("n") > 1, F.datediff("last", "first") / (F.col("n") - 1))
    return seen.select("customer_id", F.col("last").alias("last_purchase_date"), away.alias("days_since_last"),
                       gap.alias("usual_gap_days"), (away > gap).alias("is_overdue"))


def customer_training_table(raw: DataFrame, snapshots: tuple[datetime.date, ...] = SNAPSHOTS, horizon: int = 31) -> DataFrame:
    """Each buyer's history as it was known at the start of each of ``snapshots``, and
    whether it bought in the ``horizon`` days from then on.

    A line counts for a snapshot if it had arrived by then, with the count that was
    the latest at the time. Only ``bought_next`` looks ahead.
    """
    keyed = keyed_lines(raw)
    moments = F.array(*(F.lit(day) for day in snapshots))
    arrived = F.floor(F.unix_micros("received_at") / 86_400_000_000)  # days since 1970 in UTC
    since = F.size(F.filter(moments, lambda day: F.unix_date(day) <= arrived))
    # Lines are merged once for all snapshots. One that is known at a snapshot stays known.
    merged = merge_latest_by_period(keyed, since, len(snapshots))
    at = F.array(*[F.when(F.col("after")[n].isNotNull() & (F.col("basket_date") < F.lit(day)), F.struct(
        F.lit(day).alias("snapshot"), F.col("after")[n]["basket_count"].alias("basket_count"))) for n, day in enumerate(snapshots)])
    lines = merged.select("customer_id", "product_id", "basket_date", F.filter(at, lambda known: known.isNotNull()).alias("known"))
    known = lines.select("customer_id", "basket_date", F.inline("known"))
    ago = F.datediff("snapshot", "basket_date")
    days = known.groupBy("snapshot", "customer_id", "basket_date").agg(
        F.count("*").alias("n"), F.sum("basket_count").alias("items")).groupBy("snapshot", "customer_id").agg(
        F.sum("n").alias("lines"), F.count("*").alias("purchase_days"), F.count(F.when(ago <= 30, 1)).alias("recent_days"),
        F.sum("items").alias("items"), F.min(ago).cast("long").alias("days_since_last"))
    first = lines.where(F.size("known") > 0).groupBy("customer_id", "product_id").agg(F.min(F.col("known")[0]["snapshot"]).alias("first"))
    products = first.select("customer_id", F.explode(F.filter(moments, lambda day: day >= F.col("first"))).alias("snapshot")).groupBy(
        "snapshot", "customer_id").agg(F.count("*").alias("products"))
    ahead = F.filter(moments, lambda day: (day <= F.col("basket_date")) & (F.col("basket_date") < F.date_add(day, horizon)))
    bought = keyed.select("customer_id", F.explode(ahead).alias("snapshot")).distinct().withColumn("bought_next", F.lit(True))
    return days.join(products, ["snapshot", "customer_id"]).join(bought, ["snapshot", "customer_id"], "left").select(
        "snapshot", "customer_id", "lines", "purchase_days", "recent_days", "products", "items", "days_since_last",
        F.coalesce("bought_next", F.lit(False)).alias("bought_next"))
