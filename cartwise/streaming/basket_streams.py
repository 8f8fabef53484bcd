"""Streaming jobs over arriving purchase lines and profile changes.

Each function takes a streaming DataFrame and a state folder, runs its
queries over everything available (``availableNow``), and returns the stored
result. Checkpoints live in the state folder, so a later call resumes where
the last one stopped.

Exact distinct counts are not a streaming aggregate, so they are built from
native stateful deduplication: the first row of each distinct key emits a 1,
other rows emit nulls, and one aggregation sums the union of those streams.
Results therefore depend only on the rows, never on batching or arrival
order.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE, line_key
from cartwise.operators import profiles
from cartwise.sources import store
from cartwise.streaming.sinks import BatchLog, KeyedTable, run_append, run_update

LATE_AFTER_DAYS = 7
SESSION_GAP_DAYS = 7
MINIMUM_COUNT = 2
SESSION = ["session_start", "session_end", "purchase_days", "lines", "items"]


def _keys_present() -> Column:
    return F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("basket_date").isNotNull()


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_midnight_micros(basket_date: Column) -> Column:
    """00:00 UTC of a date as microseconds since the epoch, whatever the
    session time zone."""
    return F.unix_date(basket_date).cast("long") * F.lit(MICROS_PER_DAY)


def is_late(received_at: Column, basket_date: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Received at or after 00:00 UTC of the purchase day plus ``days``."""
    return F.unix_micros(received_at) >= utc_midnight_micros(basket_date) + F.lit(days * MICROS_PER_DAY)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def _ck(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{name}"


def _result(table: KeyedTable, spark, empty: DataFrame) -> DataFrame:
    current = table.current(spark)
    return current if current is not None else empty


def _ones(df: DataFrame, keys: list[str], out: str, group: list[str], zeros: list[str]) -> DataFrame:
    """One row per distinct ``keys`` with ``out`` = 1 and null ``zeros``."""
    return df.dropDuplicates(keys).select(*group, F.lit(1).cast("long").alias(out),
                                          *[F.lit(None).cast("long").alias(z) for z in zeros])


# Clean lines --------------------------------------------------------------------

def stream_clean_baskets(lines: DataFrame, root: str) -> DataFrame:
    """Append each purchase line to a stored table when it is first read: null-key
    rows go to a quarantine sink, and rows equal in (customer, product, date,
    count) to an earlier one are dropped.

    Files must be read in the order in which their lines arrived. Within a
    micro-batch the earliest arrival is kept, whatever the order there.
    """
    spark = lines.sparkSession
    run_append(lines.where(~_keys_present()), f"{root}/quarantine", _ck(root, "clean_quarantine"))
    keys = ["customer_id", "product_id", "basket_date", "basket_count"]
    # The time is the same for a whole micro-batch, so it tells new lines from known ones.
    seen = lines.where(_keys_present()).withColumn("read_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min("received_at").alias("received_at"), F.min("read_at").alias("first_read"), F.max("read_at").alias("last_read"))
    table = BatchLog(root, "clean_lines")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        key = line_key(F.col("customer_id"), F.col("product_id"), F.col("basket_date")).alias("basket_id")
        table(batch.where("first_read = last_read").select(key, *keys, "received_at"), batch_id)

    run_update(seen, append_new, _ck(root, "clean_lines"))
    kept = table.rows(spark)
    return kept.drop("batch") if kept is not None else spark.createDataFrame(
        [], "basket_id string, customer_id bigint, product_id bigint, basket_date date, basket_count bigint, received_at timestamp")


# Daily sales with a late-row side output ------------------------------------------

def stream_late_arrivals(lines: DataFrame, root: str) -> DataFrame:
    """Append lines arriving a week or more after their purchase day."""
    spark = lines.sparkSession
    late = lines.where(_keys_present() & is_late(F.col("received_at"), F.col("basket_date"))).select(
        "customer_id", "product_id", "basket_date", "basket_count", "received_at", "batch_file",
        F.floor((F.unix_micros("received_at") - utc_midnight_micros(F.col("basket_date"))) / F.lit(MICROS_PER_DAY)).cast("long")
        .alias("lateness_days"))
    path = f"{root}/late_rows"
    run_append(late, path, _ck(root, "late_rows"))
    return spark.read.schema(late.schema).parquet(path)


def stream_sales_daily(lines: DataFrame, root: str) -> DataFrame:
    """Per purchase day: on-time distinct lines and buyers, items, and late rows.
    Late rows also go to the late-arrival side table."""
    spark = lines.sparkSession
    stream_late_arrivals(lines, root)
    rows = lines.where(_keys_present()).withColumn("_late", is_late(F.col("received_at"), F.col("basket_date")))
    on_time = rows.where(~F.col("_late"))
    parts = ["t", "u", "i", "l"]
    t = _ones(on_time, ["basket_date", "customer_id", "product_id"], "t", ["basket_date"], ["u", "i", "l"])
    u = _ones(on_time, ["basket_date", "customer_id"], "u", ["basket_date"], ["t", "i", "l"])
    il = rows.select("basket_date", F.lit(None).cast("long").alias("t"), F.lit(None).cast("long").alias("u"),
                     F.when(~F.col("_late"), F.col("basket_count")).alias("i"),
                     F.col("_late").cast("long").alias("l"))
    agg = t.unionByName(u).unionByName(il).groupBy("basket_date").agg(*[F.sum(p).alias(p) for p in parts])
    table = KeyedTable(root, "sales_daily", ["basket_date"])
    run_update(agg, table, _ck(root, "sales_daily"))
    out = _result(table, spark, spark.createDataFrame([], "basket_date date, t bigint, u bigint, i bigint, l bigint"))
    return out.select("basket_date", F.coalesce("t", F.lit(0)).cast("long").alias("total_transactions"),
                      F.coalesce("u", F.lit(0)).cast("long").alias("unique_customers"),
                      F.col("i").cast("long").alias("total_items_sold"),
                      F.coalesce("l", F.lit(0)).cast("long").alias("late_rows"))


# Per-product and per-customer state ------------------------------------------------

def stream_product_totals(lines: DataFrame, root: str) -> DataFrame:
    """Running lines, items, distinct buyers and last arrival per product."""
    spark = lines.sparkSession
    rows = lines.where(F.col("product_id").isNotNull())
    base = rows.select("product_id", F.lit(1).cast("long").alias("lines"), F.col("basket_count").alias("items"),
                       F.lit(None).cast("long").alias("buyers"), F.col("received_at").alias("last_received_at"))
    buyers = rows.where(F.col("customer_id").isNotNull()).dropDuplicates(["product_id", "customer_id"]).select(
        "product_id", F.lit(None).cast("long").alias("lines"), F.lit(None).cast("long").alias("items"),
        F.lit(1).cast("long").alias("buyers"), F.lit(None).cast("timestamp").alias("last_received_at"))
    agg = base.unionByName(buyers).groupBy("product_id").agg(
        F.sum("lines").alias("lines"), F.sum("items").alias("items"), F.sum("buyers").alias("buyers"),
        F.max("last_received_at").alias("last_received_at"))
    table = KeyedTable(root, "product_totals", ["product_id"])
    run_update(agg, table, _ck(root, "product_totals"))
    out = _result(table, spark, spark.createDataFrame(
        [], "product_id bigint, lines bigint, items bigint, buyers bigint, last_received_at timestamp"))
    return out.select("product_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.col("items").cast("long"), F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
                      "last_received_at")


def stream_customer_first_seen(lines: DataFrame, root: str) -> DataFrame:
    """Each buyer once, when first seen (an append-only event log), and a
    table of first arrival and least purchase date kept current as later
    rows arrive. Each micro-batch is summed up per buyer before it meets the
    stored table, so no state is looked up for single rows."""
    spark = lines.sparkSession
    rows = lines.where(F.col("customer_id").isNotNull() & F.col("basket_date").isNotNull())
    seen, table = BatchLog(root, "new_buyers"), KeyedTable(root, "first_seen", ["customer_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        # Summed up per file first: the least of times needs no sorting, the least of structs does.
        by_file = batch.groupBy("customer_id", "batch_file").agg(F.min("received_at").alias("received_at"), F.min("basket_date").alias("basket_date"))
        arrived = by_file.select("customer_id", F.struct("received_at", "batch_file").alias("first"), "basket_date", F.lit(False).alias("known"))
        known = table.current(spark)
        if known is not None:
            arrived = arrived.unionByName(known.select(
                "customer_id", F.struct(F.col("first_received_at").alias("received_at"), F.col("first_batch_file").alias("batch_file")).alias("first"),
                F.col("first_basket_date").alias("basket_date"), F.lit(True).alias("known")))
        buyers = arrived.groupBy("customer_id").agg(
            F.min("first").alias("first"), F.min("basket_date").alias("first_basket_date"),
            F.max("known").alias("known"), F.min("known").alias("absent")).where(~F.col("absent"))
        # New buyers are stored first: once the table holds them, they are no longer new.
        seen(buyers.where(~F.col("known")).select("customer_id", "first.*"), batch_id)
        table(buyers.select("customer_id", F.col("first.received_at").alias("first_received_at"),
                            F.col("first.batch_file").alias("first_batch_file"), "first_basket_date"), batch_id)

    run_update(rows.select("customer_id", "basket_date", "received_at", "batch_file"), update, _ck(root, "first_seen"))
    return _result(table, spark, spark.createDataFrame(
        [], "customer_id bigint, first_received_at timestamp, first_batch_file string, first_basket_date date"))


# Monitoring ------------------------------------------------------------------------------

def stream_quality_counts(lines: DataFrame, root: str, cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Per delivery file: rows failing each basket check, and repeated rows.

    A row is a repeat unless it is the earliest (received_at, batch_file) row
    of its (customer, product, date, count) value, so per file
    repeats = rows - values first seen in that file. Each micro-batch stores the
    earliest row of each of its values. The report is stored anew after each run,
    as a later file can hold an earlier row.
    """
    spark = lines.sparkSession
    c = F.col("basket_count")
    per_file = lines.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~_keys_present()).cast("long")).alias("null_key_rows"),
        F.sum(c.isNull().cast("long")).alias("null_count_rows"),
        F.sum((c < MINIMUM_COUNT).cast("long")).alias("below_minimum_rows"),
        F.sum((F.col("basket_date") > F.lit(cutoff)).cast("long")).alias("future_date_rows"))
    files = KeyedTable(root, "file_counts", ["batch_file"])
    run_update(per_file, files, _ck(root, "file_counts"))
    keys = ["customer_id", "product_id", "basket_date", "basket_count"]
    log = BatchLog(root, "first_rows")

    def keep_firsts(batch: DataFrame, batch_id: int) -> None:
        log(batch.groupBy(*keys).agg(F.min(F.struct("received_at", "batch_file")).alias("first")), batch_id)

    run_update(lines.select(*keys, "received_at", "batch_file"), keep_firsts, _ck(root, "first_rows"))
    counts = _result(files, spark, spark.createDataFrame(
        [], "batch_file string, rows bigint, null_key_rows bigint, null_count_rows bigint, "
            "below_minimum_rows bigint, future_date_rows bigint"))
    stored = log.rows(spark)
    first_rows = stored.groupBy(*keys).agg(F.min("first").alias("first")) if stored is not None else spark.createDataFrame(
        [], "first struct<batch_file: string>")
    firsts_per_file = first_rows.groupBy(F.col("first.batch_file").alias("batch_file")).agg(F.count(F.lit(1)).alias("_firsts"))
    report = counts.join(firsts_per_file, "batch_file", "left").select(
        "batch_file", F.col("rows").cast("long"),
        *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
          for x in ("null_key_rows", "null_count_rows", "below_minimum_rows", "future_date_rows")],
        (F.col("rows") - F.coalesce("_firsts", F.lit(0))).cast("long").alias("repeat_rows"))
    store.publish(report, root, "file_report")
    return store.read_current(spark, root, "file_report")


def stream_arrivals_hourly(lines: DataFrame, root: str) -> DataFrame:
    """Rows, delivery files and buyers received per UTC hour, and late rows."""
    spark = lines.sparkSession
    rows = lines.withColumn("window_start", utc_hour(F.col("received_at")))
    zeros = ["rows", "files", "buyers", "late_rows"]
    base = rows.select("window_start", F.lit(1).cast("long").alias("rows"), F.lit(None).cast("long").alias("files"),
                       F.lit(None).cast("long").alias("buyers"),
                       F.coalesce(is_late(F.col("received_at"), F.col("basket_date")), F.lit(False)).cast("long")
                       .alias("late_rows"))
    files = _ones(rows, ["window_start", "batch_file"], "files", ["window_start"], [z for z in zeros if z != "files"])
    buyers = _ones(rows.where(F.col("customer_id").isNotNull()), ["window_start", "customer_id"], "buyers",
                   ["window_start"], [z for z in zeros if z != "buyers"])
    agg = base.unionByName(files).unionByName(buyers).groupBy("window_start").agg(*[F.sum(z).alias(z) for z in zeros])
    table = KeyedTable(root, "arrivals_hourly", ["window_start"])
    run_update(agg, table, _ck(root, "arrivals_hourly"))
    out = _result(table, spark, spark.createDataFrame(
        [], "window_start timestamp, rows bigint, files bigint, buyers bigint, late_rows bigint"))
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      *[F.coalesce(F.col(z), F.lit(0)).cast("long").alias(z) for z in zeros])


def stream_sliding_week_sales(lines: DataFrame, root: str, days: int = 7) -> DataFrame:
    """Windows [d, d + 7 days) for every day d: distinct lines, buyers, items.

    Each micro-batch is stored, and the windows that its days can touch are counted
    anew from the stored lines of these days and the six around them.
    """
    spark = lines.sparkSession
    keys = ["basket_date", "customer_id", "product_id"]
    log, table = BatchLog(root, "window_lines"), KeyedTable(root, "sliding_week", ["window_start"])

    def update(batch: DataFrame, batch_id: int) -> None:
        log(batch.groupBy(*keys).agg(F.sum("basket_count").alias("items")), batch_id)
        first, last = log.batch(spark, batch_id).agg(F.min("basket_date"), F.max("basket_date")).first()
        if first is not None:
            start, reach = F.date_sub(F.lit(first), days - 1), F.date_add(F.lit(last), days - 1)
            near = log.rows(spark).where(F.col("basket_date").between(start, reach))
            table(sliding_windows(near, days).where(F.col("window_start").between(start, F.lit(last))), batch_id)

    run_update(lines.where(_keys_present()).select(*keys, "basket_count"), update, _ck(root, "sliding_week"))
    out = _result(table, spark, spark.createDataFrame(
        [], "window_start date, lines bigint, buyers bigint, items bigint"))
    return out.select("window_start", F.date_add("window_start", days).alias("window_end"),
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"), F.col("items").cast("long"))


def sliding_windows(lines: DataFrame, days: int) -> DataFrame:
    """Totals of each window of ``days`` days from (basket_date, customer_id,
    product_id, items), which may repeat.

    A buyer's day counts the buyer in the windows that hold it and no earlier day
    of that buyer. Only totals per day are repeated for each window.
    """
    distinct = lines.groupBy("basket_date", "customer_id", "product_id").agg(F.sum("items").alias("items"))
    buyer_days = distinct.groupBy("customer_id", "basket_date").agg(F.count("*").alias("lines"), F.sum("items").alias("items"))
    previous = F.lag("basket_date").over(Window.partitionBy("customer_id").orderBy("basket_date"))
    new = F.least(F.coalesce(F.datediff("basket_date", previous), F.lit(days)), F.lit(days))
    by_day = buyer_days.withColumn("new", new).groupBy("basket_date", "new").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("buyers"), F.sum("items").alias("items"))
    back = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    return by_day.withColumn("back", back).groupBy(F.date_sub("basket_date", F.col("back")).alias("window_start")).agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("back") < F.col("new"), F.col("buyers")).otherwise(0)).alias("buyers"),
        F.sum("items").alias("items"))


def stream_purchase_sessions(lines: DataFrame, root: str, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Shopping spells per buyer: runs of purchase days at most ``gap_days``
    apart. Each micro-batch is stored with one row per line, and the spells of
    the buyers in it are found anew from all their stored lines, so a late row
    that bridges two spells merges them."""
    spark = lines.sparkSession
    keys = ["customer_id", "basket_date", "product_id"]
    log, sessions = BatchLog(root, "session_lines"), KeyedTable(root, "sessions", ["customer_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        log(batch.groupBy(*keys).agg(F.sum("basket_count").alias("items")), batch_id)
        new = log.batch(spark, batch_id)
        earlier = log.rows(spark).where(F.col("batch") < batch_id).drop("batch").join(new.select("customer_id"), "customer_id", "left_semi")
        distinct = new.unionByName(earlier).groupBy(*keys).agg(F.sum("items").alias("items"))
        spells = sessions_from_days(distinct.groupBy("customer_id", "basket_date").agg(
            F.count("*").alias("lines"), F.sum("items").alias("items")), gap_days)
        # A buyer's spells are few: they are more than a week apart.
        sessions(spells.groupBy("customer_id").agg(F.collect_list(F.struct(*SESSION)).alias("sessions")), batch_id)

    run_update(lines.where(_keys_present()).select(*keys, "basket_count"), update, _ck(root, "sessions"))
    stored = sessions.current(spark)
    return stored.select("customer_id", F.inline("sessions")) if stored is not None else spark.createDataFrame(
        [], "customer_id bigint, session_start date, session_end date, purchase_days bigint, lines bigint, items bigint")


def sessions_from_days(days: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Gaps and islands over one row per (buyer, day). The window sees one
    buyer's purchase days, which the calendar bounds."""
    by_day = Window.partitionBy("customer_id").orderBy("basket_date")
    new_session = F.coalesce(F.datediff("basket_date", F.lag("basket_date").over(by_day)) > gap_days, F.lit(True))
    numbered = days.withColumn("_s", F.sum(new_session.cast("int")).over(
        by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "_s").agg(
        F.min("basket_date").alias("session_start"), F.max("basket_date").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("purchase_days"),
        F.sum("lines").cast("long").alias("lines"), F.sum("items").cast("long").alias("items")).drop("_s")


# Profiles ----------------------------------------------------------------------------------

def stream_profile_upserts(initial_profiles: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Merge each batch of the change stream into the stored customer table,
    which starts as the export. Batches are committed with their id, so a
    replayed batch is skipped."""
    spark = initial_profiles.sparkSession
    name = "customers"
    if store.latest(spark, root, name) is None:
        store.publish(profiles.initial_state(initial_profiles), root, name, note="-1")

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = store.latest(spark, root, name)
        if int(found[2]) >= batch_id:
            return
        state = spark.read.parquet(store.data_path(root, name, found[0]))
        store.publish(profiles.merge_changes(state, batch), root, name, note=str(batch_id))

    q = (changes.writeStream.foreachBatch(merge).option("checkpointLocation", _ck(root, "profile_upserts"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return profiles.current_profiles(store.read_current(spark, root, name))
