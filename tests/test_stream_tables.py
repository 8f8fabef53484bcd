"""Streams that keep tables of buyers current without a state for each line."""

from __future__ import annotations

import datetime as dt

from cartwise.sources.tables import BASKET_LINES
from cartwise.streaming import basket_streams as streams
from cartwise.streaming.sinks import BatchLog, read_stream

UTC = dt.timezone.utc


def line(customer, product, day, count, arrived):
    """A purchase line made up for the test; it arrives on a day of June 2019."""
    return customer, product, dt.date(2019, 5, day), count, dt.datetime(2019, 6, arrived, tzinfo=UTC), f"f{arrived}"


DELIVERIES = ([line(1, 10, 1, 2, 3), line(1, 10, 1, 2, 3), line(1, 11, 14, 1, 4), line(2, 10, 5, None, 4)],
              [line(1, 10, 8, 5, 2), line(1, 10, 1, 1, 5), line(3, 10, 9, 4, 5), line(None, 10, 9, 4, 5)])


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, BASKET_LINES).coalesce(1).write.parquet(f"{folder}/basket_lines_{name}.parquet")
    return read_stream(spark, str(folder), "basket_lines*.parquet", BASKET_LINES)


def stateful_folders(root):
    return list(root.glob("**/_checkpoints/*/state"))


def test_new_buyers_are_told_once(spark, tmp_path):
    root = tmp_path / "state"
    for name, rows in zip("ab", DELIVERIES):
        found = streams.stream_customer_first_seen(deliver(spark, tmp_path / "in", name, rows), str(root))
    assert {(r.customer_id, r.first_batch_file, r.first_basket_date.day) for r in found.collect()} == {
        (1, "f2", 1), (2, "f4", 5), (3, "f5", 9)}
    told = BatchLog(str(root), "new_buyers").rows(spark).collect()
    assert sorted((r.customer_id, r.batch_file, r.batch) for r in told) == [(1, "f3", 0), (2, "f4", 0), (3, "f5", 1)]
    assert not stateful_folders(root)


def test_a_late_line_joins_two_spells(spark, tmp_path):
    root = tmp_path / "state"

    def spells(found):
        return {(r.customer_id, r.session_start.day, r.session_end.day, r.purchase_days, r.lines, r.items) for r in found.collect()}

    first, second = (lambda n=n: streams.stream_purchase_sessions(deliver(spark, tmp_path / "in", "ab"[n], DELIVERIES[n]), str(root)) for n in (0, 1))
    assert spells(first()) == {(1, 1, 1, 1, 1, 4), (1, 14, 14, 1, 1, 1), (2, 5, 5, 1, 1, None)}
    assert spells(second()) == {(1, 1, 14, 3, 3, 11), (2, 5, 5, 1, 1, None), (3, 9, 9, 1, 1, 4)}
    assert not stateful_folders(root)
