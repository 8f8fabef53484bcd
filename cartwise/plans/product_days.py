"""A stored mart of product sales per purchase day, of which a delivery rewrites
only the days it has lines for.

Lines and mart lie in folders by purchase day, one set for each delivery. A
delivery adds its lines, reads all lines of the days it touches, and writes these
days anew. One commit record then makes both visible; until then, and after a stop,
readers see the days as they were. The current mart takes each day from the latest
delivery that wrote it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import utc_date
from cartwise.operators.incremental import keyed_lines, merge_latest
from cartwise.sources import store

NAME = "product_days"
COLUMNS = ("basket_date", "product_id", "buyers", "items", "last_batch")


def _read(spark: SparkSession, root: str, part: str, versions: list[str]) -> DataFrame:
    return spark.read.option("basePath", f"{root.rstrip('/')}/{part}").parquet(*(store.data_path(root, part, v) for v in versions))


def _write(df: DataFrame, root: str, part: str, version: str) -> None:
    df.hint("rebalance", "basket_date").write.partitionBy("basket_date").parquet(store.data_path(root, part, version))


def summarise_days(lines: DataFrame) -> DataFrame:
    """Buyers and items per purchase day and product, from lines as they arrived."""
    latest = merge_latest(lines.limit(0), lines)
    products = latest.groupBy("basket_date", "product_id").agg(
        F.count("*").alias("buyers"), F.sum("basket_count").alias("items"), F.max("received_at").alias("received"))
    last = products.groupBy("basket_date").agg(utc_date(F.max("received")).alias("last_batch"))
    return products.join(last, "basket_date").select(*COLUMNS)


def apply_delivery(batch: DataFrame, root: str, label: str) -> None:
    """Add the lines of a delivery and replace the days they belong to."""
    spark = batch.sparkSession
    version = store.new_version()
    _write(batch, root, "lines", version)
    versions = [row["version"] for row in store.commits(spark, root, NAME).select("version").collect()] + [version]
    touched = [row[0] for row in _read(spark, root, "lines", [version]).select("basket_date").distinct().collect()]
    # Named days reach the scan, which opens only their folders.
    _write(summarise_days(_read(spark, root, "lines", versions).where(F.col("basket_date").isin(touched)).drop("v")), root, "days", version)
    store.commit(spark, root, NAME, version, None, note=label)


def current_days(spark: SparkSession, root: str) -> DataFrame | None:
    versions = [row["version"] for row in store.commits(spark, root, NAME).select("version").collect()]
    if not versions:
        return None
    days = _read(spark, root, "days", versions)
    newest = days.select("basket_date", "v").distinct().groupBy("basket_date").agg(F.max("v").alias("v"))
    return days.join(newest, ["basket_date", "v"]).select(*COLUMNS)


def refresh_product_days(raw: DataFrame, root: str, one_by_one: int = 7) -> DataFrame:
    """Bring the mart up to date with all rows of ``raw`` and return it.

    Rows arrive in deliveries, one for each UTC day of ``received_at``. The first
    run takes all but the last ``one_by_one`` of them at once; later runs start with
    the last delivery they know, which may have grown. Applying a delivery
    again changes nothing, as only the latest row of a line counts.
    """
    spark = raw.sparkSession
    lines = keyed_lines(raw).withColumn("_arrived", utc_date(F.col("received_at")))
    arrivals: list[datetime.date] = [row[0] for row in lines.select("_arrived").distinct().orderBy("_arrived").collect()]
    found = store.latest(spark, root, NAME)
    if found:
        start, until = None, [day for day in arrivals if day.isoformat() >= found[2]]
        start = until[0] - datetime.timedelta(days=1) if until else None
    else:
        start, until = None, arrivals[-one_by_one - 1:]
    for day in until:
        arrived = F.col("_arrived") <= F.lit(day)
        batch = lines.where(arrived if start is None else arrived & (F.col("_arrived") > F.lit(start))).drop("_arrived")
        apply_delivery(batch, root, day.isoformat())
        start = day
    mart = current_days(spark, root)
    return mart if mart is not None else summarise_days(lines.drop("_arrived"))
