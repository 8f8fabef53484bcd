"""Exact numbers of distinct buyers for any period, from one small set per day.

The buyers of a day are stored as bitmaps over their ids. Bitmaps of several days
combine exactly, which counts per day do not, so no period needs the purchase
lines again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE

DAY = datetime.timedelta(days=1)
Period = tuple[datetime.date, datetime.date]


def month_periods(first: datetime.date = datetime.date(2018, 11, 1), last: datetime.date = CUTOFF_DATE) -> list[Period]:
    """All periods from the first day of a month to the last day of the same or a later one."""
    starts = [first.replace(day=1)]
    while starts[-1] <= last:
        starts.append((starts[-1] + 31 * DAY).replace(day=1))
    return [(start, end - DAY) for n, start in enumerate(starts) for end in starts[n + 1:]]


def buyers_by_day(lines: DataFrame) -> DataFrame:
    """basket_date, bucket and buyers: a bitmap for each range of ids that has buyers on that day."""
    return lines.groupBy("basket_date", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("buyers"))


def distinct_buyers(days: DataFrame, periods: list[Period]) -> DataFrame:
    """Distinct buyers of each different period (first and last day, both included)
    from what ``buyers_by_day`` gave; 0 for a period without buyers or days.

    Days between two bounds of periods are combined first, so that overlapping
    periods share that work.
    """
    spark = days.sparkSession
    wanted = sorted(set(periods))
    real = [(start, end) for start, end in wanted if start <= end]
    bounds = sorted({start for start, _ in real} | {end + DAY for _, end in real})
    asked = spark.createDataFrame(wanted, "period_start date, period_end date")
    if not real:
        return asked.withColumn("buyers", F.lit(0).cast("long"))
    # A stretch is named by the number of bounds that are not after its days.
    stretch = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("basket_date")))
    stretches = days.groupBy(stretch.alias("stretch"), "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    parts = spark.createDataFrame([(start, end, n) for start, end in real for n, bound in enumerate(bounds, 1) if start <= bound <= end],
                                  "period_start date, period_end date, stretch int")
    counts = (stretches.join(parts, "stretch").groupBy("period_start", "period_end", "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
              .groupBy("period_start", "period_end").agg(F.sum(F.bitmap_count("buyers")).alias("buyers")))
    return asked.join(counts, ["period_start", "period_end"], "left").select(
        "period_start", "period_end", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))
