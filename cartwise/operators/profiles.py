"""Customer profile state from the export and the change feed.

The current table keeps, per customer, the change with the greatest
(changed_at, change_id), or the export row when there is none. Merging is a
per-customer maximum over a total order, so it is idempotent and does not
depend on the order in which changes arrive. Both reductions are plain
aggregations with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import utc_date
from cartwise.operators.cleaning import profile_fields

VALUES = ("sex", "customer_age", "tenure")
STATE_COLUMNS = ("customer_id", "sex", "customer_age", "tenure", "updated_at", "change_id")


def export_rows(profiles: DataFrame) -> DataFrame:
    """One export row per customer: the least by sex (code points, null first),
    then age, then tenure, nulls first."""
    least = F.min(F.struct(
        F.col("sex").isNotNull().alias("a"), F.col("sex").alias("sex"),
        F.col("customer_age").isNotNull().alias("b"), F.col("customer_age").alias("customer_age"),
        F.col("tenure").isNotNull().alias("c"), F.col("tenure").alias("tenure")))
    return (profiles.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(least.alias("_r")).select("customer_id", "_r.sex", "_r.customer_age", "_r.tenure"))


def initial_state(profiles: DataFrame) -> DataFrame:
    """Stored customer table before any change: export rows, no update time."""
    return export_rows(profiles).select(
        "customer_id", *VALUES, F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("long").alias("change_id"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the stored table by customer_id.

    Candidates are ranked by (is a change, changed_at, change_id); the
    greatest wins. Replays and out-of-order arrivals give the same table.
    """
    incoming = changes.select("customer_id", *VALUES, F.col("changed_at").alias("updated_at"), "change_id")
    both = state.select(*STATE_COLUMNS).unionByName(incoming)
    best = F.max(F.struct(
        F.col("change_id").isNotNull().alias("k"), F.col("updated_at").alias("t"),
        F.col("change_id").alias("i"), *[F.col(v).alias(v) for v in VALUES]))
    return both.groupBy("customer_id").agg(best.alias("_b")).select(
        "customer_id", "_b.sex", "_b.customer_age", "_b.tenure",
        F.col("_b.t").alias("updated_at"), F.col("_b.i").alias("change_id"))


def current_profiles(state: DataFrame) -> DataFrame:
    return state.select("customer_id", *VALUES, "updated_at")


def upsert_customer_profiles(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The current customer table after applying every change."""
    return current_profiles(merge_changes(initial_state(profiles), changes))


def customer_profile_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct consecutive version of each profile with validity times.

    A candidate equal to the one before it (nulls equal) adds no version; a
    dropped candidate always equals the last kept version, so comparing with
    the immediate predecessor is enough. Windows are per customer over its
    own versions only.
    """
    export = export_rows(profiles).select(
        "customer_id", *VALUES, F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("_cid"))
    changed = changes.select("customer_id", *VALUES, F.lit(1).alias("_kind"),
                             F.col("changed_at").alias("valid_from"), F.col("change_id").alias("_cid"))
    cands = export.unionByName(changed)
    order = Window.partitionBy("customer_id").orderBy("_kind", "valid_from", "_cid")
    same = None
    for v in VALUES:
        eq = F.col(v).eqNullSafe(F.lag(v).over(order))
        same = eq if same is None else same & eq
    flagged = cands.withColumn("_keep", (F.row_number().over(order) == 1) | ~same)
    kept = flagged.where(F.col("_keep")).drop("_keep")
    order_kept = Window.partitionBy("customer_id").orderBy("_kind", "valid_from", "_cid")
    nxt = F.lead("valid_from").over(order_kept)
    is_last = F.lead("_kind").over(order_kept).isNull()
    return kept.select(
        "customer_id", F.row_number().over(order_kept).cast("long").alias("version"), *VALUES,
        "valid_from", nxt.alias("valid_to"), is_last.alias("is_current"))


def enrich_with_valid_profile(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Clean lines with the buyer's profile as it was on the purchase day.

    ``history`` holds the versions of ``customer_profile_history``. A version is
    valid from its UTC day until the day of the next one, so of several versions of
    one day only the last counts, and every line meets at most one. Lines from
    before the first version, and of buyers without any, keep null attributes.
    """
    following = Window.partitionBy("customer_id").orderBy("version")
    versions = (history.withColumn("_from", utc_date(F.col("valid_from")))
                .withColumn("_until", F.lead("_from").over(following))
                .where(F.col("_from").isNull() | F.col("_until").isNull() | (F.col("_from") < F.col("_until")))
                .select(F.col("customer_id").alias("_owner"), F.col("version").alias("profile_version"), "_from", "_until", *profile_fields()))
    day = F.col("basket_date")
    valid = ((F.col("customer_id") == F.col("_owner")) & (F.col("_from").isNull() | (F.col("_from") <= day))
             & (F.col("_until").isNull() | (day < F.col("_until"))))
    return lines.drop("_loaded_at").join(versions, valid, "left").drop("_owner", "_from", "_until")
