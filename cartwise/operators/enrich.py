"""Purchase lines with calendar fields and the buyer's cleaned profile."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE, day_name, sunday_week

PROFILE_COLUMNS = ("gender", "customer_age", "age_band", "tenure_days",
                   "tenure_segment", "is_gdpr_deleted")


def with_calendar(df: DataFrame, date_col: str = "basket_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "purchase_year": F.year(d).cast("long"),
        "purchase_month": F.month(d).cast("long"),
        "purchase_week": sunday_week(d),
        "day_of_week": F.dayofweek(d).cast("long"),
        "day_name": day_name(d),
    })


def enrich_transactions(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join clean lines to clean profiles on ``customer_id``.

    A line matching k profile rows yields k rows; a line with no profile keeps
    null demographics and ``has_customer_profile = false``. The join is left
    to adaptive execution: it becomes a broadcast only when the profile side
    measures small at run time, and a hot buyer's partition is split by the
    skew-join rule otherwise.
    """
    profiles = customers.select("customer_id", *PROFILE_COLUMNS,
                                F.lit(True).alias("_matched"))
    joined = baskets.select("basket_id", "customer_id", "product_id", "basket_date",
                            "basket_count").join(profiles, "customer_id", "left")
    joined = with_calendar(joined)
    return joined.select(
        "basket_id", "customer_id", "product_id", "basket_date",
        "purchase_year", "purchase_month", "purchase_week", "day_of_week", "day_name",
        "basket_count", "gender", "customer_age", "age_band", "tenure_days",
        "tenure_segment", "is_gdpr_deleted",
        F.coalesce(F.col("_matched"), F.lit(False)).alias("has_customer_profile"),
    )


def date_spine(spark: SparkSession, start: datetime.date | None, end: datetime.date | None) -> DataFrame:
    """One row per day in the half-open range [start, end); empty when end <= start."""
    if start is None or end is None or end <= start:
        return spark.range(0).select(F.lit(None).cast("date").alias("calendar_date")).limit(0)
    n_days = (end - start).days
    return spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date"))


def date_spine_over(baskets_raw: DataFrame, start: datetime.date | None = None,
                    end: datetime.date | None = None, cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Date spine whose missing bounds come from the data: start defaults to the
    earliest basket date, end to the day after the latest date on or before
    the cutoff. Bounds are computed as a one-row aggregate, not collected."""
    spark = baskets_raw.sparkSession
    d = F.col("basket_date")
    bounds = baskets_raw.agg(
        F.min(d).alias("lo"),
        F.max(F.when(d <= F.lit(cutoff), d)).alias("hi"),
    ).select(
        (F.lit(start) if start is not None else F.col("lo")).cast("date").alias("lo"),
        (F.lit(end) if end is not None else F.date_add(F.col("hi"), 1)).cast("date").alias("hi"),
    )
    # sequence() includes its end and runs backwards when start > end, so the
    # end is pulled in by one day and empty ranges are filtered first.
    days = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("hi") > F.col("lo")))
    return days.select(F.explode(F.sequence(F.col("lo"), F.date_sub(F.col("hi"), 1))).alias("calendar_date"))
