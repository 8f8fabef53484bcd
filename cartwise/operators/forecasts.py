"""Models that look a month ahead: which buyers return, and what products will sell.

Both learn from the month before the snapshot: they take what was known when it
began, and what then happened. Nothing after the snapshot is read.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.session import cut_lineage

SNAPSHOT = datetime.date(2019, 5, 19)
HORIZON = 31  # days

HABITS = ("recency", "age", "days", "days_30", "days_90", "rhythm")
DEMAND = ("recent_lines", "usual_lines", "group_lines")


def _between(after: datetime.date, until: datetime.date) -> Column:
    return (F.col("basket_date") > F.lit(after)) & (F.col("basket_date") <= F.lit(until))


def buying_habits(purchase_days: DataFrame, as_of: datetime.date) -> DataFrame:
    """How long ago, how long and how often each customer has bought up to ``as_of``,
    from its different purchase days (customer_id, basket_date)."""
    ago = F.datediff(F.lit(as_of), F.col("basket_date"))
    seen = purchase_days.where(F.col("basket_date") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.min(ago).alias("last"), F.max(ago).alias("first"), F.count("*").alias("n"),
        *(F.count(F.when(ago < days, 1)).alias(f"n_{days}") for days in (30, 90)))
    gap = (F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1))
    logs = {"recency": F.col("last"), "age": F.col("first"), "days": F.col("n"), "days_30": F.col("n_30"), "days_90": F.col("n_90")}
    return seen.select("customer_id", *(F.log1p(value.cast("double")).alias(name) for name, value in logs.items()),
                       (F.col("last") / (gap + 1)).alias("rhythm"))


def return_probability(lines: DataFrame, snapshot: datetime.date = SNAPSHOT, horizon: int = HORIZON) -> DataFrame:
    """The chance of each customer with a purchase up to ``snapshot`` to buy again
    within ``horizon`` days after it, by logistic regression on buying habits."""
    earlier = snapshot - datetime.timedelta(days=horizon)
    days = cut_lineage(lines.where(F.col("basket_date") <= F.lit(snapshot)).select("customer_id", "basket_date").distinct())
    came_back = days.where(_between(earlier, snapshot)).select("customer_id", F.lit(1.0).alias("came_back")).distinct()
    known = buying_habits(days, earlier).join(came_back, "customer_id", "left").fillna(0.0, ["came_back"])
    gather = VectorAssembler(inputCols=list(HABITS), outputCol="features")
    now = buying_habits(days, snapshot)
    total, back = known.agg(F.count("*"), F.sum("came_back")).first()
    if not back or back == total:  # nothing to tell customers apart by
        return now.select("customer_id", F.lit(((back or 0) + 1) / (total + 2)).alias("return_probability"))
    model = LogisticRegression(labelCol="came_back", regParam=1e-3).fit(gather.transform(known))
    return model.transform(gather.transform(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("return_probability"))


def sales_history(sold: DataFrame, as_of: datetime.date, horizon: int) -> DataFrame:
    """Per product with lines up to ``as_of``: lines in the last ``horizon`` days, the
    usual number in as many days, and the mean of that over products with a
    similar number of lines. ``sold`` has one row per product and day."""
    past = sold.where(F.col("basket_date") <= F.lit(as_of))
    length = past.agg(F.min("basket_date").alias("start")).select(
        (F.greatest(F.datediff(F.lit(as_of), "start") + 1, F.lit(horizon)) / horizon).alias("periods"))
    recent = F.when(_between(as_of - datetime.timedelta(days=horizon), as_of), F.col("lines")).otherwise(0)
    products = past.groupBy("product_id").agg(F.sum(recent).alias("recent_lines"), F.sum("lines").alias("all_lines")).join(
        F.broadcast(length)).withColumn("usual_lines", F.col("all_lines") / F.col("periods")).withColumn(
        "band", F.floor(F.log2("all_lines")))
    bands = products.groupBy("band").agg(F.avg("usual_lines").alias("group_lines"))
    return products.join(bands, "band").select("product_id", *DEMAND)


def demand_forecast(lines: DataFrame, snapshot: datetime.date = SNAPSHOT, horizon: int = HORIZON) -> DataFrame:
    """Expected lines of each product in the ``horizon`` days after ``snapshot``.

    Few lines say little about a product, so its own numbers and the mean of
    similar products are weighed. The weights are those that would have been best
    a month earlier.
    """
    earlier = snapshot - datetime.timedelta(days=horizon)
    sold = cut_lineage(lines.where(F.col("basket_date") <= F.lit(snapshot)).groupBy("product_id", "basket_date").agg(
        F.count_distinct("basket_id").alias("lines")))
    then = sold.where(_between(earlier, snapshot)).groupBy("product_id").agg(F.sum("lines").cast("double").alias("actual"))
    known = sales_history(sold, earlier, horizon).join(then, "product_id", "left").fillna(0.0, ["actual"])
    now = sales_history(sold, snapshot, horizon)
    if known.isEmpty():  # no sales before the last month
        return now.select("product_id", F.col("recent_lines").cast("long"), F.col("recent_lines").cast("double").alias("forecast_lines"))
    gather = VectorAssembler(inputCols=list(DEMAND), outputCol="features")
    model = LinearRegression(labelCol="actual", fitIntercept=False, regParam=1e-3).fit(gather.transform(known))
    return model.transform(gather.transform(now)).select(
        "product_id", F.col("recent_lines").cast("long"), F.greatest("prediction", F.lit(0.0)).alias("forecast_lines"))
