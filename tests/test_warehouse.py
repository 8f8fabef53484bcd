"""Named tables: what they hold, and that a stopped run leaves them as they were."""

from __future__ import annotations

import pytest

from cartwise.operators.cleaning import clean_baskets, clean_customers
from cartwise.operators.enrich import enrich_transactions
from cartwise.operators.customers import rfm_base
from cartwise.plans.warehouse import build_warehouse, load_raw_tables
from cartwise.sources import catalog, store
from cartwise.sources.tables import read_table
from helpers import data_root


def rows_of(df):
    return sorted((str(row.asDict(recursive=True)) for row in df.collect()))


def test_without_uploads_all_relations_are_empty_but_there(spark, tmp_path):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert {row["rows"] for row in build_warehouse(lines, "empty_shop", str(tmp_path)).collect()} == {0}


def test_stopped_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch):
    target = str(tmp_path)
    assert catalog.replace_table(spark.range(5), "stops", "numbers", target) == 5
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) id")
    with pytest.raises(Exception):
        catalog.replace_table(broken, "stops", "numbers", target)
    assert catalog.read_named(spark, "stops", "numbers").count() == 5

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "commit", stop)  # after the data, before the name changes
    with pytest.raises(KeyboardInterrupt):
        catalog.replace_table(spark.range(7), "stops", "numbers", target)
    monkeypatch.undo()
    assert catalog.read_named(spark, "stops", "numbers").count() == 5
    catalog.replace_table(spark.range(7), "stops", "numbers", target)
    assert catalog.read_named(spark, "stops", "numbers").count() == 7
    catalog.replace_table(spark.range(3).selectExpr("id", "'x' note"), "stops", "numbers", target)
    assert catalog.read_named(spark, "stops", "numbers").columns == ["id", "note"]


def test_loading_again_gives_the_same(spark, tmp_path):
    lines = read_table(spark, f"{data_root()}/odd", "upload_lines")
    assert load_raw_tables(lines, "again", str(tmp_path)) == load_raw_tables(lines, "again", str(tmp_path))
