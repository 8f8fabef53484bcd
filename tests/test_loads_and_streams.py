"""Loads with quarantine, the versioned store, restartable batch jobs and
streams fed in several micro-batches."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import cartwise
from cartwise.operators import profiles
from cartwise.operators.validation import validate_baskets
from cartwise.plans import incremental, jobs
from cartwise.plans.inputs import Inputs
from cartwise.sources import store, uploads
from cartwise.sources.tables import BASKET_LINES, UPLOAD_LINES
from cartwise.streaming import basket_streams as streams
from cartwise.streaming.sinks import KeyedTable, read_stream
from helpers import assert_same_rows, data_root, duck

SQL = {p.stem: p.read_text() for p in Path(cartwise.__file__).parent.rglob("*.sql")}


def test_basket_upload_parsing(spark):
    # Upload lines made up for the test, one per dirt case.
    f = "uploads/site0001/basket_details_20190602.csv"
    lines = [
        (f, 1, "﻿customer_id,product_id,basket_date,basket_count\r"),
        (f, 2, "1,10,2019-06-02,3\r"),
        (f, 3, '"2", 20 ,"2019-06-02", 3 '),
        (f, 4, "   "),
        (f, 5, "customer_id,product_id,basket_date,basket_count"),
        (f, 6, "3,30,2019/06/02,2"),
        (f, 7, "4,40,2019-02-30,2"),
        (f, 8, "5,50,2019-6-2,2"),
        (f, 9, "6,60,2019-06-02,3.0"),
        (f, 10, "7,70,2019-06-02,NA"),
        (f, 11, "8,80,2019-06-02,"),
        (f, 12, "C9,90,2019-06-02,2"),
        (f, 13, "10,100,2019-06-02"),
        (f, 14, "11,110,2019-06-02,2,9"),
        (f, 15, "99999999999999999999,1,2019-06-02,2"),
        (f, 15, "99999999999999999999,1,2019-06-02,2"),
        (f, 16, "x" * 2000),
        (f, 17, '"12,5",120,2019-06-02,2'),
        ("uploads/site0001/customer_details.csv", 2, "1,Male,30,5"),
    ]
    parsed = uploads.parse_basket_upload(spark.createDataFrame(lines, UPLOAD_LINES))
    got = {r.line_no: r for r in parsed.collect()}
    assert set(got) == {2, 3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17}
    assert not got[2].rejected and (got[2].customer_id, got[2].basket_count) == (1, 3)
    assert not got[3].rejected and (got[3].customer_id, got[3].product_id, got[3].basket_count) == (2, 20, 3)
    assert not got[11].rejected and got[11].basket_count is None
    for bad in (6, 7, 8, 9, 10, 12, 13, 14, 15, 16, 17):
        assert got[bad].rejected and got[bad].customer_id is None, bad


def test_customer_upload_parsing(spark):
    # Customer file lines made up for the test.
    f = "uploads/site0002/customer_details.csv"
    lines = [
        (f, 1, "customer_id,sex,customer_age,tenure\r"),
        (f, 2, "1, male ,24.5,10\r"),
        (f, 3, '2,"",30,5'),
        (f, 4, "3,,30,5"),
        (f, 5, '4,"Female",-3,'),
        (f, 6, "5,Male,abc,5"),
        (f, 7, "6,Male,30"),
    ]
    got = {r.line_no: r for r in uploads.parse_customer_upload(spark.createDataFrame(lines, UPLOAD_LINES)).collect()}
    assert (got[2].sex, got[2].customer_age, got[2].tenure, got[2].rejected) == (" male ", 24.5, 10, False)
    assert got[3].sex == "" and got[4].sex is None
    assert (got[5].sex, got[5].customer_age, got[5].tenure) == ("Female", -3.0, None)
    assert got[6].rejected and got[7].rejected


def test_validation_accepts_exactly_the_passing_rows(spark):
    raw = Inputs(spark, f"{data_root()}/odd").basket_lines
    checked = validate_baskets(raw)
    assert checked.count() == raw.count()
    accepted = checked.where("reject_reason IS NULL")
    assert accepted.where("customer_id IS NULL OR basket_count < 2 OR basket_date > DATE'2019-06-19'").count() == 0


def test_store_never_shows_a_half_written_version(spark, tmp_path):
    root = str(tmp_path / "store")
    df = spark.range(5)
    version, rows = store.publish(df, root, "t")
    assert rows == 5
    # A write that stopped before its commit leaves files no reader sees.
    spark.range(100).write.parquet(store.data_path(root, "t", store.new_version()))
    assert store.read_current(spark, root, "t").count() == 5
    store.publish(spark.range(7), root, "t")
    assert store.read_current(spark, root, "t").count() == 7


def test_incremental_load_restarts_cleanly(spark, tmp_path):
    data_dir = f"{data_root()}/sf0.001"
    raw = Inputs(spark, data_dir).basket_lines
    root = str(tmp_path / "lines")
    first = incremental.load_baskets_incrementally(raw, root, period="month")
    again = incremental.load_baskets_incrementally(raw, root, period="month")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    daily = incremental.load_baskets_incrementally(raw, str(tmp_path / "daily"), period="day")
    assert daily.exceptAll(first).count() == 0 and first.exceptAll(daily).count() == 0
    assert_same_rows(first, duck(data_dir), SQL["incremental_basket_load"])


def test_profile_merge_is_idempotent(spark):
    i = Inputs(spark, f"{data_root()}/odd")
    changes = i.raw("profile_changes")
    once = profiles.merge_changes(profiles.initial_state(i.customer_profiles), changes)
    twice = profiles.merge_changes(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """The sf0.001 tables cut into arrival-ordered files, as a landing folder."""
    folder = tmp_path_factory.mktemp("landing")
    src = f"{data_root()}/sf0.001"
    lines = pq.read_table(f"{src}/basket_lines.parquet")
    lines = lines.take(pc.sort_indices(lines, sort_keys=[("received_at", "ascending")]))
    step = max(1, lines.num_rows // 5 + 1)
    for k in range(0, lines.num_rows, step):
        pq.write_table(lines.slice(k, step), folder / f"basket_lines_{k:08d}.parquet")
    changes = pq.read_table(f"{src}/profile_changes.parquet")
    half = changes.num_rows // 2
    pq.write_table(changes.slice(0, half), folder / "profile_changes_0.parquet")
    pq.write_table(changes.slice(half), folder / "profile_changes_1.parquet")
    return str(folder), src


STREAMS = ["stream_clean_baskets", "stream_sales_daily", "stream_late_arrivals", "stream_product_totals",
           "stream_customer_first_seen", "stream_quality_counts", "stream_arrivals_hourly",
           "stream_sliding_week_sales", "stream_purchase_sessions"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_in_batches_equals_batch_result(spark, landing, tmp_path, name):
    folder, src = landing
    root = str(tmp_path / name)
    run = getattr(streams, name)
    result = run(read_stream(spark, folder, "basket_lines*.parquet", BASKET_LINES, max_files_per_trigger=1), root)
    assert_same_rows(result, duck(src), SQL[name])
    rerun = run(read_stream(spark, folder, "basket_lines*.parquet", BASKET_LINES, max_files_per_trigger=1), root)
    assert_same_rows(rerun, duck(src), SQL[name])


def test_streams_store_what_they_return(spark, landing, tmp_path):
    folder, src = landing
    lines = read_stream(spark, folder, "basket_lines*.parquet", BASKET_LINES, max_files_per_trigger=1)
    root = str(tmp_path)
    for _ in range(2):  # the second run finds nothing new
        streams.stream_clean_baskets(lines, root)
        streams.stream_purchase_sessions(lines, root)
        streams.stream_quality_counts(lines, root)
    kept = spark.read.parquet(f"{root}/clean_lines").drop("batch")
    assert_same_rows(kept, duck(src), SQL["stream_clean_baskets"])
    sessions = KeyedTable(root, "sessions", ["customer_id"]).current(spark).selectExpr("customer_id", "inline(sessions)")
    assert_same_rows(sessions, duck(src), SQL["stream_purchase_sessions"])
    assert_same_rows(store.read_current(spark, root, "file_report"), duck(src), SQL["stream_quality_counts"])


def test_keyed_table_folds_its_log(spark, tmp_path):
    table, state = KeyedTable(str(tmp_path), "t", ["k"]), {}
    for n in range(12):
        rows = [(k if k else None, n) for k in range(n % 4, n % 4 + 3)]
        state.update(rows)
        batch = spark.createDataFrame(rows, "k long, v long")
        table(batch, n)
        table(batch.withColumn("v", F.lit(-1).cast("long")), n)  # a replay changes nothing
        assert dict(map(tuple, table.current(spark).collect())) == state
    until, size = table._folded(spark)
    assert until > 6 and size == len(state)
    assert table.rows(spark, after=until) is None or table.rows(spark, after=until).count() < 2 * size


def test_date_spine_defaults(spark):
    out = jobs.date_spine(spark, f"{data_root()}/sf0.001")
    dates = [r.calendar_date for r in out.collect()]
    assert dates and max(dates) <= dt.date(2019, 6, 19)
