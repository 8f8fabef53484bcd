"""Hourly sales by arrival time, in which an hour is final after a stated lateness.

Two queries follow each other. The first splits arriving lines: those for hours
that were final before go to a side table, and those for hours that are still open
afterwards are passed on. Hours that become final are added up from their lines at
once, so a long backlog never has to be remembered. The second query adds up open
hours with a watermark of the same lateness, so Spark forgets the buyers and lines
of an hour as soon as it is final. It can't drop a line that was passed on, as it
never knows of later arrivals than the first query did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.sources import store
from cartwise.streaming.sinks import KeyedTable, run_update

HOUR = 3_600_000_000  # in microseconds
LINE = "customer_id bigint, product_id bigint, basket_date date, basket_count bigint, received_at timestamp"
NAMES = [column.split()[0] for column in LINE.split(", ")]
HOURS = "window_start timestamp, window_end timestamp, lines bigint, buyers bigint, items bigint"


def _hour_end() -> Column:
    return (F.floor(F.unix_micros("received_at") / HOUR) + 1) * HOUR


class _Split:
    """Stores lines of hours that stay open, lines of hours that were final, and totals of
    hours that become final, for each micro-batch once. The commit record keeps the latest
    arrival so far."""

    def __init__(self, root: str, lateness_hours: int):
        self.root, self.lateness = root, lateness_hours * HOUR

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = store.latest(spark, self.root, "split")
        last, seen = map(int, found[2].split()) if found else (-1, 0)
        if batch_id <= last:
            return
        lines = batch.select(NAMES)
        newest = max(lines.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0, seen)
        final_at = _hour_end() + self.lateness
        was_final = (final_at <= seen) if seen else F.lit(False)
        for name, rows in (("open", lines.where(final_at > newest)), ("late", lines.where(was_final)),
                           ("final", _totals(self._with_open(lines, seen).where(~was_final & (final_at <= newest))))):
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        store.commit(spark, self.root, "split", f"batch={batch_id}", None, note=f"{batch_id} {newest}")

    def _with_open(self, lines: DataFrame, seen: int) -> DataFrame:
        """``lines`` and those of earlier micro-batches that can belong to an hour still open at ``seen``."""
        newest = F.split("note", " ")[1].cast("long")
        recent = store.commits(lines.sparkSession, self.root, "split").where(newest > seen - self.lateness - HOUR).select("version").distinct().collect()
        if not recent:
            return lines
        return lines.unionByName(lines.sparkSession.read.schema(LINE).parquet(*[f"{self.root}/open/{row['version']}" for row in recent]))


def _totals(lines: DataFrame) -> DataFrame:
    """Distinct lines and buyers, and items, of each hour."""
    each = lines.groupBy(_hour_end().alias("end"), "customer_id", "product_id", "basket_date").agg(F.sum("basket_count").alias("items"))
    buyers = each.groupBy("end", "customer_id").agg(F.count("*").alias("lines"), F.sum("items").alias("items"))
    return buyers.groupBy("end").agg(F.sum("lines").alias("lines"), F.count("*").alias("buyers"), F.sum("items").alias("items")).select(
        F.timestamp_micros(F.col("end") - HOUR).alias("window_start"), F.timestamp_micros("end").alias("window_end"), "lines", "buyers", "items")


def late_lines(spark, root: str) -> DataFrame:
    """The side table: lines that arrived for an hour that was final."""
    return spark.read.schema(LINE).parquet(f"{root}/late/batch=*")


def stream_hourly_sales(lines: DataFrame, root: str, lateness_hours: int = 2) -> DataFrame:
    """Distinct lines and buyers, and items, of each UTC hour of ``received_at``.

    An hour is final once a line was read that arrived ``lateness_hours`` after its
    end or later. Lines without a customer, product or date are ignored. A restart
    goes on after the last micro-batch of each query.
    """
    spark, root = lines.sparkSession, root.rstrip("/")
    complete = lines.where("customer_id is not null and product_id is not null and basket_date is not null")
    query = (complete.writeStream.foreachBatch(_Split(root, lateness_hours)).option("checkpointLocation", f"{root}/_checkpoints/split")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not store.latest(spark, root, "split"):
        return spark.createDataFrame([], HOURS)
    table = KeyedTable(root, "hours", ["window_start", "window_end"])
    run_update(_count_hours(spark.readStream.schema(LINE).parquet(f"{root}/open/batch=*"), lateness_hours), table, f"{root}/_checkpoints/hours")
    final, hours = spark.read.schema(HOURS).parquet(f"{root}/final/batch=*"), table.current(spark)
    # The second query has seen only those lines of a final hour that came while it was open.
    return final if hours is None else hours.join(final, "window_start", "left_anti").unionByName(final)


def _count_hours(lines: DataFrame, lateness_hours: int) -> DataFrame:
    hours = lines.withWatermark("received_at", f"{lateness_hours} hours").withColumn("hour", F.window("received_at", "1 hour"))
    none = F.lit(None).cast("long")
    # Each distinct line and buyer of an hour counts when it comes first.
    first_line = hours.dropDuplicates(["hour", "customer_id", "product_id", "basket_date"]).select(
        "hour", F.lit(1).cast("long").alias("lines"), none.alias("buyers"), none.alias("items"))
    first_buyer = hours.dropDuplicates(["hour", "customer_id"]).select(
        "hour", none.alias("lines"), F.lit(1).cast("long").alias("buyers"), none.alias("items"))
    every = hours.select("hour", none.alias("lines"), none.alias("buyers"), F.col("basket_count").alias("items"))
    return first_line.unionByName(first_buyer).unionByName(every).groupBy("hour").agg(
        *(F.sum(name).alias(name) for name in ("lines", "buyers", "items"))).select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "lines", "buyers", "items")
