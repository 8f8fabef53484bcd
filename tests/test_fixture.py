"""Small hand-built inputs with known results for the marts and staging rules."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from cartwise.operators import cleaning, customers, enrich, sales
from cartwise.sources.tables import BASKET_LINES, CUSTOMER_PROFILES

D = dt.date
T0 = dt.datetime(2019, 6, 20, 2, 0)

PROFILES = [
    (1, "Male", 18.0, 30), (2, " female ", 24.5, 31), (3, "kvkktalepsilindi", 40.0, 60),
    (4, "KVKKTALEPSILINDI", 2022.0, 61), (5, "UNKNOWN", -34.0, 90), (6, None, None, 91),
    (7, "MALE", 100.0, None), (None, "Male", 30.0, 10),
]
LINES = [
    (1, 10, D(2019, 5, 25), 2), (1, 20, D(2019, 5, 25), 3), (2, 10, D(2019, 5, 26), 4),
    (2, 20, D(2019, 5, 26), 2), (3, 10, D(2019, 5, 26), 5), (1, 30, D(2019, 6, 18), 2),
    (98, 30, D(2019, 6, 19), 2), (99, 30, D(2019, 6, 19), 6), (None, 10, D(2019, 6, 19), 2),
]


@pytest.fixture(scope="module")
def tables(spark):
    raw_c = spark.createDataFrame(PROFILES, CUSTOMER_PROFILES)
    raw_b = spark.createDataFrame([(*r, T0, "incoming/basket_details_20190620.csv") for r in LINES], BASKET_LINES)
    b, c = cleaning.clean_baskets(raw_b), cleaning.clean_customers(raw_c)
    return {"baskets": b, "customers": c, "tx": enrich.enrich_transactions(b, c)}


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_clean_customers_rules(tables):
    got = by_key(tables["customers"], "customer_id")
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    expect = {
        1: ("Male", False, 18, "18-24", "New (≤30 days)"),
        2: ("Female", False, 25, "Unknown", "Growing (31-60 days)"),
        3: ("GDPR_Deleted", True, 40, "35-44", "Growing (31-60 days)"),
        4: ("Unknown", False, None, "65+", "Established (61-90 days)"),
        5: ("Unknown", False, None, "Unknown", "Established (61-90 days)"),
        6: ("Unknown", False, None, "Unknown", "Loyal (90+ days)"),
        7: ("Male", False, 100, "65+", "Loyal (90+ days)"),
    }
    for k, (g, erased, age, band, seg) in expect.items():
        r = got[k]
        assert (r.gender, r.is_gdpr_deleted, r.customer_age, r.age_band, r.tenure_segment) == (g, erased, age, band, seg)


def test_unicode_white_space_is_trimmed(spark):
    # Padding made up for the test: tab, no-break space, em space, line break.
    raw = spark.createDataFrame([(1, "\tMale", 30.0, 5), (2, "Female ", 30.0, 5),
                                 (3, "Male ", 30.0, 5), (4, "\nfemale\r\n", 30.0, 5),
                                 (5, " kvkktalepsilindi ", 30.0, 5), (6, "M", 30.0, 5), (7, "", 30.0, 5)],
                                CUSTOMER_PROFILES)
    got = {r.customer_id: (r.gender, r.is_gdpr_deleted) for r in cleaning.clean_customers(raw).collect()}
    assert got == {1: ("Male", False), 2: ("Female", False), 3: ("Male", False), 4: ("Female", False),
                   5: ("GDPR_Deleted", True), 6: ("Unknown", False), 7: ("Unknown", False)}


def test_basket_key_and_null_keys(tables):
    rows = tables["baskets"].collect()
    assert len(rows) == 8
    first = [r for r in rows if (r.customer_id, r.product_id) == (1, 10)][0]
    assert first.basket_id == hashlib.md5(b"1-10-2019-05-25").hexdigest()


def test_calendar_weeks(spark):
    df = spark.createDataFrame([(D(2018, 12, 31),), (D(2019, 1, 1),), (D(2019, 5, 26),), (D(2019, 5, 25),)], "basket_date date")
    got = {r.basket_date: (r.purchase_week, r.day_of_week, r.day_name) for r in enrich.with_calendar(df).collect()}
    assert got[D(2018, 12, 31)][0] == 52
    assert got[D(2019, 1, 1)][0] == 0
    assert got[D(2019, 5, 26)] == (21, 1, "Sunday")
    assert got[D(2019, 5, 25)] == (20, 7, "Saturday")


def test_sales_daily_fixture(tables):
    got = by_key(sales.sales_daily(tables["tx"]), "basket_date")
    expect = {
        D(2019, 5, 25): (2, 1, 5, 2.5, 2, 2.0, 5, 1),
        D(2019, 5, 26): (3, 2, 11, 3.67, 3, 2.5, 16, 3),
        D(2019, 6, 18): (1, 1, 2, 2.0, 0, 2.0, 18, 4),
        D(2019, 6, 19): (2, 2, 8, 4.0, 2, 2.0, 26, 6),
    }
    for d, e in expect.items():
        r = got[d]
        assert (r.total_transactions, r.unique_customers, r.total_items_sold, r.avg_basket_size,
                r.new_customers_estimate, r.rolling_7d_transactions, r.cumulative_items_sold,
                r.cumulative_customers) == e


def test_sales_weekly_fixture(tables):
    got = by_key(sales.sales_weekly(tables["tx"]), "purchase_week")
    assert (got[20].total_transactions, got[20].busiest_day, got[20].prev_week_transactions) == (2, "Saturday", None)
    assert (got[21].total_transactions, got[21].busiest_day, got[21].wow_transactions_pct_change) == (3, "Sunday", 50.0)
    assert (got[24].total_transactions, got[24].prev_week_transactions, got[24].wow_transactions_pct_change) == (3, 3, 0.0)


def test_customer_segments_fixture(tables):
    seg = by_key(customers.customer_segments(customers.rfm_base(tables["tx"])), "customer_id")
    expect = {1: (1, 2, 7, 3, 5, 5, 4.3, "Loyal Customer"), 2: (24, 1, 6, 1, 1, 3, 1.7, "Lost"),
              3: (24, 1, 5, 2, 2, 2, 2.0, "Needs Attention"), 98: (0, 1, 2, 4, 3, 1, 2.7, "Potential Loyalist"),
              99: (0, 1, 6, 5, 4, 4, 4.3, "Champion")}
    for k, e in expect.items():
        r = seg[k]
        assert (r.recency_days, r.frequency, r.monetary_value, r.recency_score, r.frequency_score,
                r.monetary_score, r.rfm_combined_score, r.rfm_segment) == e


def test_demographics_totals_agree(tables):
    demo = customers.customer_demographics(tables["tx"])
    totals = {r.dimension: r.t for r in demo.groupBy("dimension").agg(F.sum("total_items").alias("t")).collect()}
    assert totals == {"gender": 13, "age_band": 13, "tenure_segment": 13}
    assert demo.count() == 6


def test_date_spine_is_half_open(spark):
    assert enrich.date_spine(spark, D(2019, 5, 20), D(2019, 6, 19)).count() == 30
    assert enrich.date_spine(spark, D(2019, 5, 20), D(2019, 5, 20)).count() == 0
    assert enrich.date_spine(spark, D(2019, 5, 21), D(2019, 5, 20)).count() == 0
    leap = [r.calendar_date for r in enrich.date_spine(spark, D(2020, 2, 28), D(2020, 3, 2)).collect()]
    assert leap == [D(2020, 2, 28), D(2020, 2, 29), D(2020, 3, 1)]


def test_rounding_is_half_away_from_zero_on_the_double(spark):
    from cartwise.functions.columns import rnd
    df = spark.createDataFrame([(23 / 40,), (2.5,), (-2.5,), (0.125,)], "x double")
    got = [r.y for r in df.select(rnd(F.col("x"), 2).alias("y")).collect()]
    assert got == [0.57, 2.5, -2.5, 0.13]
    assert [r.y for r in df.select(rnd(F.col("x"), 0).alias("y")).collect()] == [1.0, 3.0, -3.0, 0.0]
