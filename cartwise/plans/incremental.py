"""Batch-by-batch jobs that store their state and can be stopped and rerun.

Every job follows the same recovery rule. State written for a batch becomes
visible only through one commit record carrying the batch label; a restart
reads the last committed label and continues with that batch, as more rows may
have arrived for it. A batch
that was running when the job stopped left only uncommitted files, which no
reader sees and which the rerun replaces. Merges are maxima over a total
order, so applying a batch twice also changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators import incremental as inc
from cartwise.operators import profiles
from cartwise.operators.cleaning import clean_baskets
from cartwise.operators.enrich import enrich_transactions
from cartwise.operators.sales import daily_base, finish_daily, new_customers_by_date
from cartwise.sources import store


# Raised by hand when stored state or stream checkpoints of older code no longer fit.
STATE_VERSION = "v3"


def slug(path: str) -> str:
    """Short stable name for a data folder and state version, so state of
    different inputs or versions never mixes."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12] + "-" + STATE_VERSION


def arrival_batches(raw: DataFrame, time_col: str, period: str = "month") -> list[str]:
    """Sorted batch labels (arrival periods). One label per period present:
    bounded by the calendar, not by the data."""
    label = F.date_format(F.col(time_col), "yyyy-MM" if period == "month" else "yyyy-MM-dd")
    return [r[0] for r in raw.select(label.alias("b")).where(F.col("b").isNotNull())
            .distinct().orderBy("b").collect()]


def _label(col: str, period: str = "month"):
    return F.date_format(F.col(col), "yyyy-MM" if period == "month" else "yyyy-MM-dd")


def _resume(spark, root: str, name: str):
    found = store.latest(spark, root, name)
    return (found[0], found[2]) if found else (None, None)


# Basket table -----------------------------------------------------------------

SOLD = "customer_id bigint, product_id bigint, basket_date date, basket_count bigint"
LINES = f"{SOLD}, received_at timestamp, batch_file string"


def _month(date: str) -> Column:
    return F.date_format(F.col(date), "yyyy-MM")


def load_baskets_incrementally(raw: DataFrame, root: str, period: str = "month") -> DataFrame:
    """Merge deliveries, one arrival period at a time, into the clean line table.

    The table lies in folders by purchase month. A delivery rewrites the months that it
    has lines for, and its version lists where each month's lines are now. ``basket_id``
    follows from the line key and is added when the table is read.
    """
    spark = raw.sparkSession
    keyed = inc.keyed_lines(raw).where(F.col("received_at").isNotNull())
    version, done = _resume(spark, root, "basket_table")
    places = {} if version is None else {
        row["month"]: row["version"] for row in store.read_part(spark, root, "basket_table", version, "months").collect()}

    def stored(months) -> DataFrame:
        paths = [f"{store.data_path(root, 'basket_table', places[month])}/lines/month={month}" for month in months if month in places]
        return spark.read.schema(LINES).parquet(*paths) if paths else spark.createDataFrame([], LINES)

    arrivals: dict[str, list[str]] = {}
    for row in keyed.select(_label("received_at", period).alias("label"), _month("basket_date").alias("month")).distinct().collect():
        arrivals.setdefault(row["label"], []).append(row["month"])
    for label, touched in sorted(arrivals.items()):
        if done is not None and label < done:
            continue
        batch = keyed.where(_label("received_at", period) == label)
        version = store.new_version()
        inc.merge_latest(stored(touched), batch).withColumn("month", _month("basket_date")).write.partitionBy("month").parquet(
            f"{store.data_path(root, 'basket_table', version)}/lines")
        places |= dict.fromkeys(touched, version)
        store.write_part(spark.createDataFrame(list(places.items()), "month string, version string").coalesce(1),
                         root, "basket_table", version, "months")
        store.commit(spark, root, "basket_table", version, None, note=label)
        done = label
    return inc.with_line_key(stored(places)).drop("batch_file")


# Daily sales with late rows ----------------------------------------------------

def refresh_sales_daily(raw: DataFrame, customers: DataFrame, root: str, period: str = "month") -> DataFrame:
    """Keep ``sales_daily`` equal to a rebuild over all rows received so far.

    Per batch: the batch's clean lines are appended (by label) to a lines
    store in folders by purchase month, which hold few files each; only the
    dates the batch touches are re-aggregated from that store (the scan opens
    the folders of their months alone); first-purchase state is merged per
    customer; the windows are then recomputed over the one-row-per-date table.
    Mart, per-date aggregates and first-purchase state are committed together.
    """
    spark = raw.sparkSession
    lines_root = f"{root.rstrip('/')}/lines"
    version, done = _resume(spark, root, "sales_daily_state")
    labels = arrival_batches(raw, "received_at", period)
    for label in labels:
        if done is not None and label < done:
            continue
        clean_baskets(raw.where(_label("received_at", period) == label)).select(*inc.LINE_KEY, "basket_count", _month("basket_date").alias("month")) \
            .write.mode("overwrite").partitionBy("month").parquet(f"{lines_root}/batch={label}")
        lines = inc.with_line_key(spark.read.schema(f"{SOLD}, batch string, month string").parquet(lines_root))
        batch = lines.where(F.col("batch") == label)
        months = [row["month"] for row in batch.select("month").distinct().collect()]
        all_lines = lines.where((F.col("batch") <= label) & F.col("month").isin(months))
        touched = batch.select("basket_date").distinct()
        batch_tx = enrich_transactions(batch, customers)
        fresh = daily_base(enrich_transactions(all_lines.join(touched, "basket_date", "left_semi"), customers))
        # Kept by batch, so that a batch that is read again replaces what it gave before.
        first = inc.first_purchases(batch_tx).withColumn("batch", F.lit(label))
        if version is None:
            base = fresh
        else:
            old_base = store.read_part(spark, root, "sales_daily_state", version, "base")
            old_first = store.read_part(spark, root, "sales_daily_state", version, "first")
            base = old_base.join(touched, "basket_date", "left_anti").unionByName(fresh)
            first = old_first.where(F.col("batch") != label).unionByName(first)
        version = store.new_version()
        base = store.write_part(base, root, "sales_daily_state", version, "base")
        first = store.write_part(first, root, "sales_daily_state", version, "first")
        store.write_part(finish_daily(base, new_customers_by_date(inc.merge_first_purchases(first))),
                         root, "sales_daily_state", version, "mart")
        store.commit(spark, root, "sales_daily_state", version, None, note=label)
        done = label
    if version is None:
        empty = enrich_transactions(clean_baskets(raw.limit(0)), customers)
        return finish_daily(daily_base(empty), new_customers_by_date(inc.first_purchases(empty)))
    return store.read_part(spark, root, "sales_daily_state", version, "mart")


# Customer profiles --------------------------------------------------------------

def change_batches(changes: DataFrame, n_batches: int = 4) -> list[tuple[int | None, int | None]]:
    """Arrival batches of the change feed as change_id ranges (lo, hi]."""
    fractions = [i / n_batches for i in range(1, n_batches)]
    cuts = changes.agg(F.percentile_approx("change_id", fractions, 10000).alias("c")).collect()[0]["c"] or []
    bounds = [None] + sorted(set(cuts)) + [None]
    return list(zip(bounds[:-1], bounds[1:]))


def apply_profile_changes(profile_rows: DataFrame, changes: DataFrame, root: str, n_batches: int = 4) -> DataFrame:
    """Start from the export and merge the change feed batch by batch (in
    change_id order, as it arrives) into the stored customer table."""
    spark = profile_rows.sparkSession
    version, done = _resume(spark, root, "customers")
    if version is None:
        version, _ = store.publish(profiles.initial_state(profile_rows), root, "customers", note="export")
        done = "export"
    # The latest change applied is read again: merging a change twice changes nothing.
    waiting = changes if done == "export" else changes.where(F.col("change_id") >= int(done))
    for lo, hi in change_batches(waiting, n_batches):
        batch = waiting
        if lo is not None:
            batch = batch.where(F.col("change_id") > lo)
        if hi is not None:
            batch = batch.where(F.col("change_id") <= hi)
        last = batch.agg(F.max("change_id")).first()[0]
        if last is None or str(last) == done:
            continue
        state = spark.read.parquet(store.data_path(root, "customers", version))
        done = str(last)
        version, _ = store.publish(profiles.merge_changes(state, batch), root, "customers", note=done)
    return profiles.current_profiles(spark.read.parquet(store.data_path(root, "customers", version)))


def store_profile_history(profile_rows: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Rebuild and store the version history; old versions get closed as
    later changes arrive because validity comes from the next kept version."""
    spark = profile_rows.sparkSession
    version, _ = store.publish(profiles.customer_profile_history(profile_rows, changes), root, "history")
    return spark.read.parquet(store.data_path(root, "history", version))
