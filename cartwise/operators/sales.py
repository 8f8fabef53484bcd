"""Sales marts over purchase lines: daily, weekly, monthly and per-basket.

Time-series windows here see one row per day, week or month, so an
unpartitioned window over them is bounded by the calendar, not the data.
Per-customer facts (first purchase day) come from aggregations with
map-side partial results rather than per-customer windows, so a buyer with a
third of all lines never forms one sorted window partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE, day_name, rnd, week_start
from cartwise.operators.enrich import date_spine


def _first_day_rows(tx: DataFrame) -> DataFrame:
    """Per date: rows of customers whose earliest date it is."""
    per_day = tx.groupBy("customer_id", "basket_date").agg(F.count(F.lit(1)).alias("_rows"))
    first = per_day.groupBy("customer_id").agg(
        F.min("basket_date").alias("basket_date"),
        F.min_by("_rows", "basket_date").alias("_rows"))
    return first.groupBy("basket_date").agg(F.sum("_rows").cast("long").alias("new_customers_estimate"))


def daily_base(tx: DataFrame) -> DataFrame:
    """Per-date aggregates of ``sales_daily`` that depend only on that date's rows."""
    return tx.groupBy("basket_date").agg(
        F.count_distinct("customer_id", "product_id").cast("long").alias("total_transactions"),
        F.count_distinct("customer_id").cast("long").alias("unique_customers"),
        F.count_distinct("product_id").cast("long").alias("unique_products"),
        F.sum("basket_count").cast("long").alias("total_items_sold"),
        F.avg("basket_count").alias("avg_count"),
    )


def finish_daily(base: DataFrame, new_customers: DataFrame, window_rows: int = 7) -> DataFrame:
    """Add the first-purchase estimate, rolling mean and running totals to
    per-date aggregates. Sees one row per date."""
    d = F.col("basket_date")
    daily = base.join(new_customers, "basket_date", "left")
    by_date = Window.orderBy("basket_date")
    rolling = by_date.rowsBetween(-(window_rows - 1), 0)
    running = by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "basket_date", day_name(d).alias("day_name"), F.dayofweek(d).cast("long").alias("day_of_week"),
        "total_transactions", "unique_customers", "unique_products", "total_items_sold",
        rnd(F.col("avg_count"), 2).alias("avg_basket_size"),
        rnd(F.try_divide(F.col("total_items_sold").cast("double"),
                         F.nullif(F.col("unique_customers"), F.lit(0)).cast("double")), 2).alias("avg_items_per_customer"),
        F.coalesce(F.col("new_customers_estimate"), F.lit(0)).cast("long").alias("new_customers_estimate"),
        F.avg("total_transactions").over(rolling).cast("double").alias("rolling_7d_transactions"),
        F.sum("total_items_sold").over(running).cast("long").alias("cumulative_items_sold"),
        F.sum("unique_customers").over(running).cast("long").alias("cumulative_customers"),
    )


def new_customers_by_date(first: DataFrame) -> DataFrame:
    """From (customer_id, first_date, first_rows): rows on first dates per date."""
    return first.groupBy(F.col("first_date").alias("basket_date")).agg(
        F.sum("first_rows").cast("long").alias("new_customers_estimate"))


def sales_daily(tx: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily metrics, a first-purchase estimate, a rolling mean over the last
    ``window_rows`` dated rows and running totals."""
    return finish_daily(daily_base(tx), _first_day_rows(tx), window_rows)


def _busiest_day(tx: DataFrame, keys: list[str]) -> DataFrame:
    """Day name with the most rows per group; ties to the alphabetically least.

    Counted per (group, day) first, so the pick runs over at most seven rows
    per group instead of a sort-based mode over all lines.
    """
    per_day = tx.groupBy(*keys, "day_name").agg(F.count(F.lit(1)).alias("_n"))
    best = per_day.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col("day_name"))).alias("_b"))
    return best.select(*keys, F.col("_b.day_name").alias("busiest_day"))


def sales_weekly(tx: DataFrame) -> DataFrame:
    """Weekly metrics (Sunday weeks), the busiest weekday and the change from
    the previous week that has sales."""
    keys = ["purchase_year", "purchase_week"]
    weekly = tx.groupBy(*keys).agg(
        F.min("basket_date").alias("week_start_date"),
        F.max("basket_date").alias("week_end_date"),
        F.count_distinct("customer_id", "product_id", "basket_date").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products_sold"),
        F.sum("basket_count").alias("total_items_sold"),
        F.avg("basket_count").alias("_avg"),
    ).join(_busiest_day(tx, keys), keys, "left")
    prev = F.lag("total_transactions").over(Window.orderBy(*keys))
    weekly = weekly.withColumn("prev_week_transactions", prev.cast("long"))
    cur, pw = F.col("total_transactions").cast("double"), F.col("prev_week_transactions").cast("double")
    return weekly.select(
        F.col("purchase_year").cast("long"), F.col("purchase_week").cast("long"),
        "week_start_date", "week_end_date",
        F.col("total_transactions").cast("long"), F.col("unique_customers").cast("long"),
        F.col("unique_products_sold").cast("long"), F.col("total_items_sold").cast("long"),
        rnd(F.col("_avg"), 2).alias("avg_basket_size"), "busiest_day", "prev_week_transactions",
        rnd(F.try_divide(cur - pw, F.nullif(pw, F.lit(0.0))) * F.lit(100.0), 1).alias("wow_transactions_pct_change"),
    )


def sales_monthly(baskets: DataFrame) -> DataFrame:
    """Monthly metrics with the change from the calendar month just before
    (null when that month has no sales)."""
    d = F.col("basket_date")
    monthly = baskets.groupBy(F.year(d).cast("long").alias("purchase_year"),
                              F.month(d).cast("long").alias("purchase_month")).agg(
        F.count_distinct("customer_id", "product_id", "basket_date").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.sum("basket_count").alias("total_items_sold"),
        F.avg("basket_count").alias("_avg"),
    ).withColumn("_m", F.col("purchase_year") * 12 + F.col("purchase_month"))
    # One row per month: the window is bounded by the calendar.
    by_month = Window.orderBy("_m")
    joined = monthly.withColumn("_prev", F.when(F.lag("_m").over(by_month) == F.col("_m") - 1,
                                                F.lag("total_transactions").over(by_month)))
    cur, pm = F.col("total_transactions").cast("double"), F.col("_prev").cast("double")
    return joined.select(
        "purchase_year", "purchase_month",
        F.col("total_transactions").cast("long"), F.col("unique_customers").cast("long"),
        F.col("unique_products").cast("long"), F.col("total_items_sold").cast("long"),
        rnd(F.col("_avg"), 2).alias("avg_basket_size"),
        F.col("_prev").cast("long").alias("prev_month_transactions"),
        rnd(F.try_divide(cur - pm, pm) * F.lit(100.0), 1).alias("mom_pct_change"),
    )


def sales_daily_gap_filled(baskets: DataFrame, start: datetime.date = datetime.date(2018, 11, 20),
                           end: datetime.date = datetime.date(2019, 6, 20)) -> DataFrame:
    """Every day of [start, end) with zeros on days without sales and a true
    seven-calendar-day rolling mean."""
    spark = baskets.sparkSession
    d = F.col("basket_date")
    in_range = baskets.where((d >= F.lit(start)) & (d < F.lit(end)))
    daily = in_range.groupBy(d.alias("calendar_date")).agg(
        F.count_distinct("customer_id", "product_id", "basket_date").alias("t"),
        F.count_distinct("customer_id").alias("u"),
        F.sum("basket_count").alias("i"))
    days = date_spine(spark, start, end).join(daily, "calendar_date", "left")
    days = days.select("calendar_date",
                       F.coalesce("t", F.lit(0)).cast("long").alias("total_transactions"),
                       F.coalesce("u", F.lit(0)).cast("long").alias("unique_customers"),
                       F.coalesce("i", F.lit(0)).cast("long").alias("total_items_sold"))
    by_day = Window.orderBy("calendar_date")
    return days.select(
        "*",
        F.avg("total_transactions").over(by_day.rowsBetween(-6, 0)).alias("rolling_7d_transactions"),
        F.sum("total_items_sold").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("cumulative_items_sold"),
    )


def new_vs_returning_daily(baskets: DataFrame) -> DataFrame:
    """Distinct first-time and returning buyers per day, and buyers to date."""
    days = baskets.select("customer_id", "basket_date").distinct()
    first = days.groupBy("customer_id").agg(F.min("basket_date").alias("_first"))
    tagged = days.join(first, "customer_id")
    per_day = tagged.groupBy("basket_date").agg(
        F.count_if(F.col("basket_date") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("basket_date") > F.col("_first")).alias("returning_customers"))
    running = Window.orderBy("basket_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "basket_date", F.col("new_customers").cast("long"), F.col("returning_customers").cast("long"),
        F.sum("new_customers").over(running).cast("long").alias("cumulative_customers"))


def profile_coverage_daily(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines per day with and without a customer profile, and erased lines.

    Profiles are first reduced to one row per customer, so duplicate profiles
    never multiply lines.
    """
    per_customer = customers.groupBy("customer_id").agg(
        F.max(F.col("is_gdpr_deleted").cast("int")).alias("_erased"), F.lit(1).alias("_has"))
    joined = baskets.select("customer_id", "basket_date").join(per_customer, "customer_id", "left")
    agg = joined.groupBy("basket_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_has").isNotNull()).alias("with_profile"),
        F.count_if(F.col("_erased") == 1).alias("erased_lines"))
    return agg.select(
        "basket_date", F.col("lines").cast("long"), F.col("with_profile").cast("long"),
        (F.col("lines") - F.col("with_profile")).cast("long").alias("without_profile"),
        F.col("erased_lines").cast("long"),
        rnd(F.col("with_profile") * F.lit(100.0) / F.col("lines"), 2).alias("coverage_pct"))


def customer_cohort_retention(baskets: DataFrame, cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Weekly first-purchase cohorts and the share active in each later week."""
    weeks = baskets.where(F.col("basket_date") <= F.lit(cutoff)).select(
        "customer_id", week_start(F.col("basket_date")).alias("week")).distinct()
    cohort = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "customer_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("long").alias("weeks_since"))
    counts = active.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_since", F.col("cohort_size").cast("long"),
        F.col("active_customers").cast("long"),
        rnd(F.col("active_customers") * F.lit(100.0) / F.col("cohort_size"), 1).alias("retention_pct"))


def repeat_purchase_intervals(baskets: DataFrame, cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Purchase days per buyer and the gaps between consecutive ones.

    The gap to the previous date uses a window per customer over distinct
    dates only (one row per customer-day), not over lines.
    """
    days = baskets.where(F.col("basket_date") <= F.lit(cutoff)).select("customer_id", "basket_date").distinct()
    gap = F.datediff("basket_date", F.lag("basket_date").over(
        Window.partitionBy("customer_id").orderBy("basket_date")))
    per = days.withColumn("_gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("basket_date").alias("first_date"),
        F.max("basket_date").alias("last_date"),
        F.max("_gap").alias("max_gap_days"))
    mean_gap = F.when(F.col("purchase_days") > 1,
                      F.datediff("last_date", "first_date").cast("double") / (F.col("purchase_days") - 1).cast("double"))
    return per.select("customer_id", F.col("purchase_days").cast("long"), "first_date", "last_date",
                      mean_gap.alias("mean_gap_days"), F.col("max_gap_days").cast("long"))


def basket_summary(baskets: DataFrame) -> DataFrame:
    """One row per basket (customer and day): lines, products, items, rows."""
    return baskets.groupBy("customer_id", "basket_date").agg(
        F.count_distinct("customer_id", "product_id", "basket_date").cast("long").alias("lines"),
        F.count_distinct("product_id").cast("long").alias("products"),
        F.sum("basket_count").cast("long").alias("items"),
        F.count(F.lit(1)).cast("long").alias("rows"))


def basket_size_distribution(summary: DataFrame) -> DataFrame:
    """Baskets per number of distinct products, their share, and the pair rows
    such baskets generate in a co-purchase self-join."""
    counts = summary.groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))
    total = summary.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("products").cast("long"), F.col("baskets").cast("long"),
        rnd(F.col("baskets") * F.lit(100.0) / F.col("_total"), 2).alias("share_pct"),
        (F.col("baskets") * F.col("products") * (F.col("products") - 1) / 2).cast("long").alias("pairs"))


def dataset_overview(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: clean line and profile counts and the purchase date range."""
    b = baskets.agg(F.count(F.lit(1)).cast("long").alias("basket_rows"),
                    F.min("basket_date").alias("date_min"), F.max("basket_date").alias("date_max"))
    c = customers.agg(F.count(F.lit(1)).cast("long").alias("customer_rows"))
    return b.crossJoin(c).select("basket_rows", "customer_rows", "date_min", "date_max")


