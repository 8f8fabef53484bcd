"""Rows that arrive after a first run, and tables stored as folders of part files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from cartwise.operators.graph import connected_components
from cartwise.plans import incremental, jobs
from cartwise.plans.inputs import Inputs
from cartwise.sources import store
from helpers import data_root


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def lines(spark):
    """Purchase lines, and those of them that arrive first: the rest arrives in
    the same last month."""
    raw = Inputs(spark, f"{data_root()}/sf0.001").basket_lines.where("received_at < '2019-03-01'")
    return raw, raw.where("received_at < '2019-02-15'")


def test_later_rows_of_a_month_are_loaded(lines, tmp_path):
    everything, early = lines
    incremental.load_baskets_incrementally(early, str(tmp_path / "a"))
    later = incremental.load_baskets_incrementally(everything, str(tmp_path / "a"))
    assert same(later, incremental.load_baskets_incrementally(everything, str(tmp_path / "b")))


def test_later_rows_of_a_month_reach_daily_sales(spark, lines, tmp_path):
    everything, early = lines
    customers = Inputs(spark, f"{data_root()}/sf0.001").customers
    incremental.refresh_sales_daily(early, customers, str(tmp_path / "a"))
    later = incremental.refresh_sales_daily(everything, customers, str(tmp_path / "a")).drop("_loaded_at")
    fresh = incremental.refresh_sales_daily(everything, customers, str(tmp_path / "b")).drop("_loaded_at")
    assert same(later, fresh)


def test_later_profile_changes_are_applied(spark, tmp_path):
    inputs = Inputs(spark, f"{data_root()}/sf0.01")
    changes = inputs.raw("profile_changes")
    middle = changes.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    incremental.apply_profile_changes(inputs.customer_profiles, changes.where(F.col("change_id") <= middle), str(tmp_path / "a"))
    later = incremental.apply_profile_changes(inputs.customer_profiles, changes, str(tmp_path / "a"))
    assert same(later, incremental.apply_profile_changes(inputs.customer_profiles, changes, str(tmp_path / "b")))
    assert int(store.latest(spark, str(tmp_path / "a"), "customers")[2]) == changes.agg(F.max("change_id")).first()[0]


def test_streams_read_folders_of_part_files(spark, tmp_path):
    source, folder = f"{data_root()}/sf0.001", tmp_path / "tables"
    raw = spark.read.parquet(f"{source}/basket_lines.parquet")
    raw.where("received_at < '2019-03-01'").repartition(3).write.parquet(f"{folder}/basket_lines.parquet")
    first = jobs.stream_product_totals(spark, str(folder)).count()
    raw.where("received_at >= '2019-03-01'").coalesce(1).write.parquet(str(tmp_path / "late"))
    part = next((tmp_path / "late").glob("part-*.parquet"))
    shutil.copy(part, folder / "basket_lines.parquet" / part.name)
    assert 0 < first
    assert same(jobs.stream_product_totals(spark, str(folder)), jobs.stream_product_totals(spark, source))


def test_long_chain_with_unfavourable_ids(spark):
    chain = [0, *range(600, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain[:-1], chain[1:])), "product_a long, product_b long")
    found = connected_components(edges)
    assert found.count() == 601 and found.where("component <> 0").isEmpty()


def test_no_arrivals(spark, tmp_path):
    nothing = spark.createDataFrame([(1, 1, dt.date(2019, 1, 1), 2, dt.datetime(2019, 1, 2), "a")],
                                    "customer_id long, product_id long, basket_date date, basket_count long, "
                                    "received_at timestamp, batch_file string").limit(0)
    assert incremental.load_baskets_incrementally(nothing, str(tmp_path)).isEmpty()
