"""Erased customers vanish from all tables, and nothing else changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.plans import erasure
from cartwise.sources import store
from cartwise.sources.tables import read_table
from helpers import data_root


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_erased_customers_get_new_ids(spark, tmp_path, folder):
    tables = {name: read_table(spark, f"{data_root()}/{folder}", name) for name in (*erasure.PURCHASES, *erasure.PROFILES)}
    if folder == "sf0.001":  # made up for the test: a frequent buyer asks in a late change, with white space around the marker
        hot = tables["basket_lines"].groupBy("customer_id").count().where("customer_id is not null").orderBy(F.desc("count")).first()[0]
        tables["profile_changes"] = tables["profile_changes"].withColumn(
            "sex", F.when(F.col("change_id") == tables["profile_changes"].agg(F.min("change_id")).first()[0], " kvkktalepsilindi\n").otherwise(F.col("sex"))).withColumn(
            "customer_id", F.when(F.col("sex").startswith(" "), hot).otherwise(F.col("customer_id")))
    erased = {row[0] for row in erasure.erased_customers(tables).collect()}
    everyone = {row[0] for table in tables.values() for row in table.select("customer_id").distinct().collect()}
    assert erased and (folder == "odd" or hot in erased)
    result = erasure.erase_customers(tables, str(tmp_path))
    version = store.latest(spark, str(tmp_path), "erased")[0]
    after = {name: store.read_part(spark, str(tmp_path), "erased", version, name) for name in tables}
    for name, before in tables.items():
        ids = {row[0] for row in after[name].select("customer_id").distinct().collect()}
        assert not ids & erased and len(ids - everyone) == len(erased & {row[0] for row in before.select("customer_id").distinct().collect()})
        unchanged = [c for c in before.columns if c != "customer_id" and (name in erasure.PURCHASES or c in ("change_id", "changed_at"))]
        assert before.select(unchanged).exceptAll(after[name].select(unchanged)).isEmpty() and before.count() == after[name].count()
    for name in erasure.PURCHASES:
        kept = ["customer_id", "product_id", "basket_date", "basket_count"]
        others = [df.where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(list(erased | (ids_of(after) - everyone)))).select(kept)
                  for df in (tables[name], result.where(F.col("source") == name))]
        assert others[0].exceptAll(others[1]).isEmpty() and others[1].exceptAll(others[0]).isEmpty()
        baskets = [df.select("customer_id", "basket_date").distinct().count() for df in (tables[name], after[name])]
        assert baskets[0] == baskets[1]
    fresh = list(ids_of(after) - everyone)
    for name in erasure.PROFILES:
        stripped = after[name].where(F.col("customer_id").isin(fresh))
        assert {tuple(row) for row in stripped.select("sex", "customer_age", "tenure").distinct().collect()} <= {("kvkktalepsilindi", None, None)}
    assert ids_of({0: erasure.erase_customers(tables, str(tmp_path))}).isdisjoint(fresh)  # a new run, new ids


def ids_of(tables):
    return {row[0] for table in tables.values() for row in table.select("customer_id").distinct().collect()}
