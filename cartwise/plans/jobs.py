"""One entry point per query: ``job(spark, data_dir) -> DataFrame``.

Each reads the raw tables of ``data_dir`` (one Parquet dataset per table) and
returns the query's result lazily, except for jobs whose purpose is to store
tables: those write under the session's shared work folder (see
``cartwise.session.work_dir``) and return a summary or the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import (affinity, approx, buyer_counts, customers, forecasts, graph, histories, itemsets, learn, products,
                                profiles, quality, sales, sequences)
from cartwise.operators.enrich import date_spine_over
from cartwise.operators.validation import validate_baskets as _validate
from cartwise.plans import build, comparison, erasure, incremental, product_days, warehouse
from cartwise.sources import store, uploads
from cartwise.plans.inputs import Inputs
from cartwise.session import cut_lineage, work_dir
from cartwise.sources.tables import BASKET_LINES, PROFILE_CHANGES
from cartwise.streaming import basket_streams as streams
from cartwise.streaming.hourly_sales import stream_hourly_sales
from cartwise.streaming.sinks import read_stream


def clean_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).baskets


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).customers


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).tx


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_base(Inputs(spark, data_dir).even_tx)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(customers.rfm_base(Inputs(spark, data_dir).even_tx), materialize=True)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_distribution(customer_segments(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_demographics(Inputs(spark, data_dir).even_tx)


def demographics_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.demographics_grouping_sets(Inputs(spark, data_dir).even_tx)


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_transitions(Inputs(spark, data_dir).even_tx)


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.gender_distribution(Inputs(spark, data_dir).customers)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.age_distribution(Inputs(spark, data_dir).customers)


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_daily(Inputs(spark, data_dir).tx)


def sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_weekly(Inputs(spark, data_dir).tx)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_monthly(Inputs(spark, data_dir).baskets)


def sales_daily_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_daily_gap_filled(Inputs(spark, data_dir).baskets)


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.new_vs_returning_daily(Inputs(spark, data_dir).baskets)


def profile_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sales.profile_coverage_daily(i.baskets, i.customers)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_cohort_retention(Inputs(spark, data_dir).baskets)


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.repeat_purchase_intervals(Inputs(spark, data_dir).baskets)


def distinct_buyers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the buyers of each day, and count those of every period of whole months from that."""
    root = work_dir(spark, "buyers_by_day", incremental.slug(data_dir))
    store.publish(buyer_counts.buyers_by_day(Inputs(spark, data_dir).baskets), root, "days")
    return buyer_counts.distinct_buyers(store.read_current(spark, root, "days"), buyer_counts.month_periods())


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.customer_churn_flags(Inputs(spark, data_dir).baskets)


def customer_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.customer_training_table(Inputs(spark, data_dir).basket_lines)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.purchase_sequences(Inputs(spark, data_dir).baskets)


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_summary(Inputs(spark, data_dir).baskets)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_distribution(sales.basket_summary(Inputs(spark, data_dir).baskets))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sales.dataset_overview(i.baskets, i.customers)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_spine_over(Inputs(spark, data_dir).basket_lines)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_performance(Inputs(spark, data_dir).even_tx, materialize=True)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products(product_performance(spark, data_dir))


def product_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_weekly_sales(Inputs(spark, data_dir).baskets)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_affinity(Inputs(spark, data_dir).tx)


def product_affinity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_affinity_monthly(Inputs(spark, data_dir).baskets)


def product_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_top_partners(product_affinity(spark, data_dir))


# Data checks -----------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(Inputs(spark, data_dir).basket_lines, "customer_id")


def check_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Inputs(spark, data_dir).customer_profiles, "customer_id")


def check_unique_basket_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(Inputs(spark, data_dir).baskets, "basket_id")


def check_accepted_values_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(Inputs(spark, data_dir).customer_profiles, "sex",
                                         quality.RAW_SEX_CODES)


def check_accepted_values_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(Inputs(spark, data_dir).customers, "gender",
                                         quality.ACCEPTED_VALUES[("clean_customers", "gender")])


def check_accepted_values_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(customer_segments(spark, data_dir), "rfm_segment",
                                         quality.ACCEPTED_VALUES[("customer_segments", "rfm_segment")])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.check_relationships(i.baskets, "customer_id", i.customers, "customer_id")


def check_positive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_positive(Inputs(spark, data_dir).customer_profiles, "customer_age")


def check_minimum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_minimum_count(Inputs(spark, data_dir).baskets)


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_no_future_dates(Inputs(spark, data_dir).baskets)


def suite_tables(i: Inputs) -> dict[str, DataFrame]:
    """Every table the default check suite looks at. Tables with a row for each
    line are read where they are checked; only small results are stored."""
    rfm = cut_lineage(customers.rfm_base(i.even_tx))
    return {
        "basket_lines": i.basket_lines, "customer_profiles": i.customer_profiles,
        "clean_baskets": i.baskets, "clean_customers": i.customers, "enrich_transactions": i.tx,
        "rfm_base": rfm, "sales_daily": cut_lineage(sales.sales_daily(i.tx)), "sales_weekly": sales.sales_weekly(i.tx),
        "customer_segments": cut_lineage(customers.customer_segments(rfm)),
        "product_performance": cut_lineage(products.product_performance(i.even_tx, materialize=True)),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(suite_tables(Inputs(spark, data_dir)))


# Stored builds -----------------------------------------------------------------

def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return build.build_marts(i.basket_lines, i.customer_profiles, work_dir(spark, "marts"))


def build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return build.build_and_test(i.basket_lines, i.customer_profiles, work_dir(spark, "checked_marts"))


def compare_mart_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrivals since a moment changed in each column of the six marts."""
    i = Inputs(spark, data_dir)
    return comparison.compare_mart_builds(i.basket_lines, i.customer_profiles)


def warehouse_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded files into named raw tables; build all views and marts from these."""
    return warehouse.build_warehouse(Inputs(spark, data_dir).raw("upload_lines"), "warehouse_" + incremental.slug(data_dir).replace("-", "_"),
                                     work_dir(spark, "warehouse", incremental.slug(data_dir)))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchases, with new ids for customers who asked to be erased."""
    i = Inputs(spark, data_dir)
    return erasure.erase_customers({name: i.raw(name) for name in (*erasure.PURCHASES, *erasure.PROFILES)}, work_dir(spark, "erased"))


# Loads with a quarantine -------------------------------------------------------

def _store_split(parsed: DataFrame, root: str) -> DataFrame:
    """Store parsed lines once, then accepted rows and the quarantine from that
    stored copy, under one commit; return the stored parse."""
    version = store.new_version()
    stored = store.write_part(parsed, root, "upload", version, "lines")
    store.write_part(uploads.accepted_rows(stored), root, "upload", version, "accepted")
    store.write_part(uploads.quarantined_rows(stored), root, "upload", version, "quarantine")
    store.commit(parsed.sparkSession, root, "upload", version, None)
    return stored.drop("line")


def load_basket_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded basket files; store accepted rows and quarantined lines."""
    parsed = uploads.parse_basket_upload(Inputs(spark, data_dir).raw("upload_lines"))
    return _store_split(parsed, work_dir(spark, "uploads", "baskets"))


def load_customer_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded customer files; store accepted rows and quarantined lines."""
    parsed = uploads.parse_customer_upload(Inputs(spark, data_dir).raw("upload_lines"))
    return _store_split(parsed, work_dir(spark, "uploads", "customers"))


def validate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every raw line with its reject reason; store accepted and quarantined rows."""
    checked = _validate(Inputs(spark, data_dir).basket_lines)
    root = work_dir(spark, "validated_baskets")
    version = store.new_version()
    stored = store.write_part(checked, root, "baskets", version, "checked")
    store.write_part(stored.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                     root, "baskets", version, "accepted")
    store.write_part(stored.where(F.col("reject_reason").isNotNull()), root, "baskets", version, "quarantine")
    store.commit(spark, root, "baskets", version, None)
    return stored


# Profile state and incremental loads ----------------------------------------------

def upsert_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return incremental.apply_profile_changes(i.customer_profiles, i.raw("profile_changes"),
                                             work_dir(spark, "profiles", incremental.slug(data_dir)))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return incremental.store_profile_history(i.customer_profiles, i.raw("profile_changes"),
                                             work_dir(spark, "profile_history", incremental.slug(data_dir)))


def enrich_with_valid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with the buyer's profile as of the purchase day."""
    i = Inputs(spark, data_dir)
    return profiles.enrich_with_valid_profile(i.baskets, profiles.customer_profile_history(i.customer_profiles, i.raw("profile_changes")))


def refresh_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_days.refresh_product_days(Inputs(spark, data_dir).basket_lines,
                                             work_dir(spark, "product_days", incremental.slug(data_dir)))


def incremental_basket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.load_baskets_incrementally(
        Inputs(spark, data_dir).basket_lines, work_dir(spark, "basket_table", incremental.slug(data_dir)))


def refresh_sales_daily_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return incremental.refresh_sales_daily(i.basket_lines, i.customers,
                                           work_dir(spark, "sales_daily_refresh", incremental.slug(data_dir)))


# Streams ---------------------------------------------------------------------------

def _basket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "basket_lines*.parquet", BASKET_LINES)


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_dir(spark, "streams", incremental.slug(data_dir), name)


def stream_clean_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_clean_baskets(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "clean"))


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_sales_daily(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "sales_daily"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_late_arrivals(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "late"))


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_product_totals(_basket_stream(spark, data_dir),
                                         _stream_root(spark, data_dir, "product_totals"))


def stream_customer_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_customer_first_seen(_basket_stream(spark, data_dir),
                                              _stream_root(spark, data_dir, "first_seen"))


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_quality_counts(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "quality"))


def stream_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_arrivals_hourly(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "arrivals"))


def stream_hourly_sales_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_hourly_sales(_basket_stream(spark, data_dir), _stream_root(spark, data_dir, "hourly_sales"))


def stream_sliding_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_sliding_week_sales(_basket_stream(spark, data_dir),
                                             _stream_root(spark, data_dir, "sliding_week"))


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_purchase_sessions(_basket_stream(spark, data_dir),
                                            _stream_root(spark, data_dir, "sessions"))


def stream_profile_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_stream(spark, data_dir, "profile_changes*.parquet", PROFILE_CHANGES)
    return streams.stream_profile_upserts(Inputs(spark, data_dir).customer_profiles, changes,
                                          _stream_root(spark, data_dir, "profile_upserts"))


# Approximate aggregates ----------------------------------------------------------

def approx_distinct_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers(Inputs(spark, data_dir).baskets)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(Inputs(spark, data_dir).baskets)


def approx_basket_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_basket_count_quantiles(Inputs(spark, data_dir).baskets)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_scores(customers.rfm_base(Inputs(spark, data_dir).even_tx))


def approx_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_product_affinity(Inputs(spark, data_dir).tx)


# Itemsets, graph and learned models ------------------------------------------------

def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.frequent_itemsets(Inputs(spark, data_dir).tx)[0]


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    found, n = itemsets.frequent_itemsets(Inputs(spark, data_dir).tx)
    # The rules look the sets up three times; they are mined once.
    return itemsets.association_rules(cut_lineage(found), n)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.product_communities(product_affinity(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.product_pagerank(product_affinity(spark, data_dir))


def customer_kmeans_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.customer_kmeans(customers.rfm_base(Inputs(spark, data_dir).even_tx))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return learn.product_recommendations(Inputs(spark, data_dir).baskets)


def customer_return_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.return_probability(Inputs(spark, data_dir).baskets)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.demand_forecast(Inputs(spark, data_dir).baskets)
