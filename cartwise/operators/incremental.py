"""Incremental maintenance: merge arriving basket deliveries by line key, and
keep the daily sales mart equal to a full rebuild as late rows arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import line_key

LINE_KEY = ("customer_id", "product_id", "basket_date")
LOADED_COLUMNS = (*LINE_KEY, "basket_count", "received_at", "batch_file")


def with_line_key(lines: DataFrame) -> DataFrame:
    """Lines with their ``basket_id`` in front."""
    return lines.select(line_key(*(F.col(name) for name in LINE_KEY)).alias("basket_id"), *lines.columns)


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Raw rows with a complete line key, with their ``basket_id``."""
    kept = raw.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                     & F.col("basket_date").isNotNull())
    return with_line_key(kept.select(*LOADED_COLUMNS))


def _arrival() -> Column:
    """Sorts the rows of a line by their arrival; the greatest is the one that holds."""
    return F.struct(F.col("received_at").alias("r"), F.col("batch_file").alias("f"),
                    F.col("basket_count").isNotNull().alias("h"), F.col("basket_count").alias("n"))


def merge_latest(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge lines with a complete key into the table: per line key the row that arrived
    last wins (greatest received_at, then batch_file, then count, nulls
    lowest). A maximum over a total order: replays change nothing."""
    both = table.select(*LOADED_COLUMNS).unionByName(batch.select(*LOADED_COLUMNS))
    return both.groupBy(*LINE_KEY).agg(F.max(_arrival()).alias("_w")).select(
        *LINE_KEY, F.col("_w.n").alias("basket_count"), F.col("_w.r").alias("received_at"), F.col("_w.f").alias("batch_file"))


def merge_latest_by_period(lines: DataFrame, period: Column, periods: int) -> DataFrame:
    """What ``merge_latest`` would hold after each of ``periods`` periods, in one pass.

    ``period`` is the number, from 0, of the period in which a row arrived. One row per
    line key; ``after`` has an entry for each period: the ``basket_count`` that held
    then, as a struct, or null while the line had not arrived.
    """
    found = lines.where(period < periods).groupBy(*LINE_KEY).agg(
        *[F.max(F.when(period == n, _arrival())).alias(f"_{n}") for n in range(periods)])
    # greatest() skips nulls, but needs two columns.
    held = [F.greatest("_0", *[f"_{k}" for k in range(n + 1)]) for n in range(periods)]
    return found.select(*LINE_KEY, F.array(*[F.when(row.isNotNull(), F.struct(row["n"].alias("basket_count"))) for row in held]).alias("after"))


def first_purchases(lines: DataFrame) -> DataFrame:
    """Per customer: earliest basket date and the rows on it. Results over
    separate lines can be joined up with ``merge_first_purchases``."""
    per_day = lines.groupBy("customer_id", "basket_date").agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("customer_id").agg(
        F.min("basket_date").alias("first_date"), F.min_by("_rows", "basket_date").alias("first_rows"))


def merge_first_purchases(parts: DataFrame) -> DataFrame:
    """One row per customer from first purchases over separate lines."""
    by_date = parts.groupBy("customer_id", "first_date").agg(F.sum("first_rows").cast("long").alias("first_rows"))
    return by_date.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"), F.min_by("first_rows", "first_date").alias("first_rows"))
