"""Split raw purchase lines into accepted rows and a quarantine with reasons."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import CUTOFF_DATE

MINIMUM_COUNT = 2


def validate_baskets(raw: DataFrame, minimum: int = MINIMUM_COUNT,
                     cutoff: datetime.date = CUTOFF_DATE) -> DataFrame:
    """Every raw line with ``reject_reason``: the first failed rule, or null
    when the line passes the not-null, minimum-count and no-future-date checks."""
    reason = (F.when(F.col("customer_id").isNull(), "null_customer_id")
              .when(F.col("product_id").isNull(), "null_product_id")
              .when(F.col("basket_date").isNull(), "null_basket_date")
              .when(F.col("basket_count").isNull(), "null_basket_count")
              .when(F.col("basket_count") < minimum, "count_below_minimum")
              .when(F.col("basket_date") > F.lit(cutoff), "future_date"))
    return raw.select("customer_id", "product_id", "basket_date", "basket_count", "received_at",
                      "batch_file", reason.alias("reject_reason"))
