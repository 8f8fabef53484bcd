"""Carry out erasure requests in all tables that name customers.

Each erased customer gets a new id, the same in every table, so that sales figures
stay as they are. New ids are digests of old ones under a random key. The key lives
in memory for one run and is never written, so neither id can be computed from the
other afterwards; a task that is run again still gives the same ids.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import utrim
from cartwise.operators.cleaning import ERASURE_MARKER
from cartwise.sources import store

PURCHASES = ("basket_lines", "online_lines")
PROFILES = ("customer_profiles", "profile_changes")


def erased_customers(tables: dict[str, DataFrame]) -> DataFrame:
    """customer_id of everyone with an erasure request in the export or the change
    feed. Later changes don't take a request back."""
    asked = [tables[name].where(utrim(F.col("sex")) == ERASURE_MARKER).select("customer_id") for name in PROFILES]
    return reduce(DataFrame.unionByName, asked).where("customer_id is not null").distinct()


def _renamed(erased: DataFrame, key: bytes) -> DataFrame:
    """customer_id and new_id. The key travels with the function, so it appears in no plan or log."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column("customer_id").to_pylist()
            new = [int.from_bytes(hashlib.blake2b(str(x).encode(), key=key, digest_size=8).digest(), "big") >> 1 for x in old]
            yield pa.RecordBatch.from_arrays([batch.column("customer_id"), pa.array(new, pa.int64())], ["customer_id", "new_id"])

    return erased.mapInArrow(rename, "customer_id long, new_id long")


def new_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """customer_id and new_id of erased customers; new ids differ from each other
    and from every id in the tables."""
    erased = erased_customers(tables)
    everyone = reduce(DataFrame.unionByName, [df.select(F.col("customer_id").alias("new_id")) for df in tables.values()])
    while True:
        ids = _renamed(erased, secrets.token_bytes(32))
        twice = ids.groupBy("new_id").count().where("count > 1").select("new_id")
        if twice.unionByName(ids.select("new_id").join(everyone, "new_id", "left_semi")).isEmpty():
            return ids


def erase_customers(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Store all four tables without the erased customers' ids and attributes, under one
    commit, and return the purchases of both shops (source and the columns they share).

    ``tables`` holds basket_lines, online_lines, customer_profiles and
    profile_changes. Every row stays. Profiles and changes of erased customers keep
    only the new id and the erasure marker.
    """
    ids = new_ids(tables)
    spark, version = ids.sparkSession, store.new_version()
    stored = {}
    for name, table in tables.items():
        changed = table.join(ids, "customer_id", "left").withColumn("customer_id", F.coalesce("new_id", "customer_id"))
        if name in PROFILES:
            gone = F.col("new_id").isNotNull() | F.coalesce(utrim(F.col("sex")) == ERASURE_MARKER, F.lit(False))
            changed = changed.withColumn("sex", F.when(gone, ERASURE_MARKER).otherwise(F.col("sex"))).withColumns(
                {value: F.when(~gone, F.col(value)) for value in ("customer_age", "tenure")})
        stored[name] = store.write_part(changed.select(table.columns), target, "erased", version, name)
    store.commit(spark, target, "erased", version, None)
    return reduce(DataFrame.unionByName, [stored[name].select(
        F.lit(name).alias("source"), "customer_id", "product_id", "basket_date", "basket_count") for name in PURCHASES])
