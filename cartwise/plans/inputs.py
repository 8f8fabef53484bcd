"""Lazy access to the raw tables of one data folder and their cleaned forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.cleaning import clean_baskets, clean_customers
from cartwise.operators.enrich import enrich_transactions
from cartwise.session import in_even_parts
from cartwise.sources.tables import read_table


class Inputs:
    """Raw and staged DataFrames over ``data_dir``; nothing runs until an action."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def basket_lines(self) -> DataFrame:
        return self.raw("basket_lines")

    @cached_property
    def customer_profiles(self) -> DataFrame:
        return self.raw("customer_profiles")

    @cached_property
    def baskets(self) -> DataFrame:
        return clean_baskets(self.basket_lines)

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.customer_profiles)

    @cached_property
    def tx(self) -> DataFrame:
        return enrich_transactions(self.baskets, self.customers)

    @cached_property
    def even_tx(self) -> DataFrame:
        """The enriched lines, for sums that keep an entry for each line in memory."""
        return in_even_parts(self.tx, self.basket_lines.count(), "customer_id", "product_id")
