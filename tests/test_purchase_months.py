"""Tables kept up with arriving lines: a delivery rewrites the purchase months it has lines for."""

from __future__ import annotations

import datetime as dt

from cartwise.operators.cleaning import clean_customers
from cartwise.plans import incremental
from cartwise.sources.tables import BASKET_LINES, CUSTOMER_PROFILES

UTC = dt.timezone.utc


def line(customer, day, count, arrived):
    """A purchase line made up for the test."""
    return customer, 10, day, count, dt.datetime(*arrived, tzinfo=UTC), "f"


APRIL, MAY = dt.date(2019, 4, 3), dt.date(2019, 5, 4)
FIRST = [line(1, APRIL, 2, (2019, 5, 5)), line(1, MAY, 3, (2019, 5, 5)), line(2, MAY, None, (2019, 5, 6))]
LATER = [line(1, MAY, 7, (2019, 6, 1)), line(3, MAY, 4, (2019, 6, 1)), line(None, APRIL, 4, (2019, 6, 1))]


def test_other_months_stay_as_they_are(spark, tmp_path):
    root = str(tmp_path)
    incremental.load_baskets_incrementally(spark.createDataFrame(FIRST, BASKET_LINES), root)
    table = incremental.load_baskets_incrementally(spark.createDataFrame(FIRST + LATER, BASKET_LINES), root)
    assert {(r.customer_id, r.basket_date, r.basket_count) for r in table.collect()} == {
        (1, APRIL, 2), (1, MAY, 7), (2, MAY, None), (3, MAY, 4)}
    april = list(tmp_path.glob("basket_table/*/lines/month=2019-04"))
    # The first run's delivery is read again by the second, and the later one leaves April alone.
    assert len(april) == 2 and len(list(tmp_path.glob("basket_table/*/lines/month=2019-05"))) == 3


def test_days_of_a_month_share_their_files(spark, tmp_path):
    days = [line(1, dt.date(2019, 5, day), day, (2019, 5, 30)) for day in range(1, 21)]
    profiles = clean_customers(spark.createDataFrame([(1, "MALE", 30.0, 5)], CUSTOMER_PROFILES))
    mart = incremental.refresh_sales_daily(spark.createDataFrame(days, BASKET_LINES).coalesce(1), profiles, str(tmp_path))
    assert {r.basket_date.day: r.total_items_sold for r in mart.collect()} == {day: day for day in range(1, 21)}
    assert len(list(tmp_path.glob("lines/**/*.parquet"))) == 1
