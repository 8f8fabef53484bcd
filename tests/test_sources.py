"""Reading headed CSV with a fixed schema, publishing views, and mart order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T
from cartwise.sources.tables import read_csv


def test_read_csv_with_fixed_schema(spark, tmp_path):
    # A small basket file made up for the test, with a malformed count.
    path = tmp_path / "basket_details.csv"
    path.write_text("customer_id,product_id,basket_date,basket_count\n1,10,2019-05-25,2\n2,20,2019-05-26,x\n")
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("product_id", T.LongType()),
                           T.StructField("basket_date", T.DateType()), T.StructField("basket_count", T.LongType())])
    rows = read_csv(spark, str(path), schema).orderBy("customer_id").collect()
    assert [(r.customer_id, r.product_id, r.basket_date, r.basket_count) for r in rows] == [
        (1, 10, dt.date(2019, 5, 25), 2), (2, 20, dt.date(2019, 5, 26), None)]
    inferred = read_csv(spark, str(path))
    assert inferred.columns == ["customer_id", "product_id", "basket_date", "basket_count"]
