"""Forecasts against what then happened, and that they never look ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwise.operators.cleaning import clean_baskets
from cartwise.operators.forecasts import SNAPSHOT, demand_forecast, return_probability
from cartwise.sources.tables import read_table
from helpers import data_root

AHEAD = f"basket_date > date '{SNAPSHOT}' and basket_date <= date '{SNAPSHOT + dt.timedelta(31)}'"


def lines_of(spark, folder):
    return clean_baskets(read_table(spark, f"{data_root()}/{folder}", "basket_lines"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_return_probability_beats_the_mean(spark, folder):
    lines = lines_of(spark, folder)
    came = lines.groupBy("customer_id").agg(F.max(F.expr(AHEAD).cast("int")).alias("came"))
    found = return_probability(lines).join(came, "customer_id")
    n, customers, error, constant, least, most = found.agg(
        F.count("return_probability"), F.count_distinct("customer_id"), F.avg((F.col("came") - F.col("return_probability")) ** 2), F.var_pop("came"),
        F.min("return_probability"), F.max("return_probability")).first()
    assert n == customers == lines.where(F.col("basket_date") <= F.lit(SNAPSHOT)).select("customer_id").distinct().count()
    assert error <= 0.92 * constant and 0 <= least <= most <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_demand_forecast_beats_last_month(spark, folder):
    lines = lines_of(spark, folder)
    sold = lines.groupBy("product_id").agg(F.count_distinct(F.when(F.expr(AHEAD), F.col("basket_id"))).alias("actual"))
    n, error, naive, total, actual, least = demand_forecast(lines).join(sold, "product_id").agg(
        F.count("forecast_lines"), F.sum(F.abs(F.col("forecast_lines") - F.col("actual"))), F.sum(F.abs(F.col("recent_lines") - F.col("actual"))),
        F.sum("forecast_lines"), F.sum("actual"), F.min("forecast_lines")).first()
    assert n == lines.where(F.col("basket_date") <= F.lit(SNAPSHOT)).select("product_id").distinct().count()
    assert error <= 0.95 * naive and abs(total - actual) <= 0.2 * actual and least >= 0


def test_later_lines_change_nothing(spark):
    lines = lines_of(spark, "sf0.001")
    past = lines.where(F.col("basket_date") <= F.lit(SNAPSHOT))
    for model, value in ((return_probability, "return_probability"), (demand_forecast, "forecast_lines")):
        whole, cut = (sorted((row[0], round(row[value], 6)) for row in model(df).collect()) for df in (lines, past))
        assert whole == cut


def test_short_histories(spark):
    # Purchases made up for the test: all within the last month, or none.
    lines = spark.createDataFrame([(f"b{n}", n % 3, n % 2, SNAPSHOT - dt.timedelta(n)) for n in range(6)],
                                  "basket_id string, customer_id long, product_id long, basket_date date")
    assert {row["return_probability"] for row in return_probability(lines).collect()} == {0.5}
    assert {tuple(row) for row in demand_forecast(lines).collect()} == {(0, 3, 3.0), (1, 3, 3.0)}
    assert return_probability(lines.limit(0)).isEmpty() and demand_forecast(lines.limit(0)).isEmpty()
