"""Sums over many purchase lines are dealt out by the number of lines."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwise import session
from cartwise.plans import jobs
from cartwise.plans.inputs import Inputs


@pytest.fixture
def folder(tmp_path):
    # Invented lines: one buyer has half of them, some come twice, some lack a count.
    rows = [(1 if n % 2 else n % 37, n % 23, dt.date(2019, 1, 1 + n % 19), None if n % 11 == 0 else n % 5) for n in range(2000)]
    names = ("customer_id", "product_id", "basket_date", "basket_count")
    lines = {name: [row[n] for row in rows] for n, name in enumerate(names)}
    lines["received_at"] = [dt.datetime(2019, 2, 1, tzinfo=dt.timezone.utc)] * len(rows)
    lines["batch_file"] = ["lines.csv"] * len(rows)
    pq.write_table(pa.table(lines), tmp_path / "basket_lines.parquet")
    pq.write_table(pa.table({"customer_id": [1, 1, 2, 4], "sex": ["Male", "Male", "Female", None],
                             "customer_age": [30.0, 30.0, 41.0, 70.0], "tenure": [10, 10, 50, 99]}),
                   tmp_path / "customer_profiles.parquet")
    return str(tmp_path)


def test_many_lines_go_to_more_tasks(spark, folder, monkeypatch):
    assert Inputs(spark, folder).even_tx.rdd.getNumPartitions() < 20
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    assert Inputs(spark, folder).even_tx.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("name", ["rfm_base", "customer_demographics", "demographics_grouping_sets", "product_performance"])
def test_dealt_lines_give_the_same_sums(spark, folder, monkeypatch, name):
    def rows():
        return sorted(map(repr, getattr(jobs, name)(spark, folder).collect()))

    whole = rows()
    monkeypatch.setattr(session, "ROWS_A_TASK", 100)
    assert whole and rows() == whole
