"""Jobs that follow arriving lines: only touched days are rewritten, finished
hours are forgotten, and restarts change nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwise.plans import product_days
from cartwise.sources import store
from cartwise.sources.tables import BASKET_LINES
from cartwise.streaming.hourly_sales import late_lines, stream_hourly_sales
from cartwise.streaming.sinks import read_stream

UTC = dt.timezone.utc


def line(customer, product, day, count, at):
    """A purchase line made up for the test; ``at`` is (day, hour) of its arrival in May 2019."""
    return customer, product, dt.date(2019, 5, day), count, dt.datetime(2019, 5, at[0], at[1], 30, tzinfo=UTC), "f"


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def test_only_touched_days_are_rewritten(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = [line(1, 10, 1, 2, (2, 1)), line(2, 10, 1, None, (2, 1)), line(1, 11, 2, 4, (3, 1)), line(3, 10, 3, 5, (4, 1)), line(None, 10, 3, 5, (4, 1))]
    raw = spark.createDataFrame(first, BASKET_LINES)
    day = lambda n: dt.date(2019, 5, n)
    before = [(day(1), 10, 2, 2, day(2)), (day(2), 11, 1, 4, day(3)), (day(3), 10, 1, 5, day(4))]
    assert rows_of(product_days.refresh_product_days(raw, root, one_by_one=1)) == before
    # A correction for the first day arrives, with a new line of it.
    more = spark.createDataFrame([*first, line(1, 10, 1, 7, (6, 1)), line(4, 12, 1, None, (6, 1))], BASKET_LINES)
    after = [(day(1), 10, 2, 7, day(6)), (day(1), 12, 1, None, day(6)), *before[1:]]

    def stop(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        product_days.refresh_product_days(more.where("received_at > '2019-05-05'"), root)
    monkeypatch.undo()
    assert rows_of(product_days.current_days(spark, root)) == before
    known = {row["version"] for row in store.commits(spark, root, product_days.NAME).collect()}
    key = lambda rows: sorted(rows, key=str)
    assert key(tuple(r) for r in product_days.refresh_product_days(more, root).collect()) == key(after)
    version = next(row["version"] for row in store.commits(spark, root, product_days.NAME).collect() if row["note"] == "2019-05-06")
    assert version not in known
    written = spark.read.parquet(store.data_path(root, "days", version)).select("basket_date").distinct().collect()
    assert [row[0] for row in written] == [day(1)]
    assert key(tuple(r) for r in product_days.refresh_product_days(more, root).collect()) == key(after)


def test_hours_become_final(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "state")

    def arrive(name, rows):
        spark.createDataFrame(rows, BASKET_LINES).coalesce(1).write.parquet(str(source / f"basket_lines_{name}.parquet"))
        return {row["window_start"].hour: (row["lines"], row["buyers"], row["items"]) for row in stream_hourly_sales(
            read_stream(spark, str(source), "basket_lines*.parquet", BASKET_LINES), root).collect()}

    def remembered():
        return sum(spark.read.format("statestore").option("operatorId", n).load(f"{root}/_checkpoints/hours").count() for n in range(3))

    same = line(1, 10, 1, 2, (2, 1))
    assert arrive("a", [same, same, line(1, 11, 1, None, (2, 1)), line(2, 10, 1, 3, (2, 2)), line(None, 1, 1, 1, (2, 9))]) == {1: (2, 1, 4), 2: (1, 1, 3)}
    before = remembered()
    # Hour 1 is still open when a line of hour 3 was read, and final after one of hour 4.
    assert arrive("b", [line(3, 10, 1, 1, (2, 1)), line(3, 10, 1, 1, (2, 3))]) == {1: (3, 2, 5), 2: (1, 1, 3), 3: (1, 1, 1)}
    assert late_lines(spark, root).isEmpty()
    assert arrive("c", [line(3, 10, 1, 1, (2, 4))])[1] == (3, 2, 5)
    assert arrive("d", [line(9, 10, 1, 1, (2, 1)), line(9, 10, 1, 1, (2, 2))]) == {1: (3, 2, 5), 2: (2, 2, 4), 3: (1, 1, 1), 4: (1, 1, 1)}
    assert [row["customer_id"] for row in late_lines(spark, root).collect()] == [9]
    # After a much later line, buyers and lines of all earlier hours are forgotten.
    assert len(arrive("e", [line(5, 10, 1, 1, (2, 20))])) == 5
    assert remembered() < before


def test_a_backlog_is_not_remembered(spark, tmp_path):
    """Hours that are final at the end of a micro-batch are counted without state."""
    source, root = str(tmp_path / "in"), str(tmp_path / "state")
    rows = [line(n % 7 if hour else 1, n, 1, 2, (2, hour)) for hour in range(20) for n in range(30)]
    spark.createDataFrame([*rows, *rows], BASKET_LINES).coalesce(1).write.parquet(f"{source}/basket_lines_a.parquet")
    found = rows_of(stream_hourly_sales(read_stream(spark, source, "basket_lines*.parquet", BASKET_LINES), root))
    assert [row[2:] for row in found] == [(30, 1, 120), *[(30, 7, 120)] * 19]
    # The last three hours are open: 30 lines and 7 buyers each, and one row of totals.
    known = [spark.read.format("statestore").option("operatorId", n).load(f"{root}/_checkpoints/hours").count() for n in range(3)]
    assert sum(known) == 3 * (30 + 7 + 1)
