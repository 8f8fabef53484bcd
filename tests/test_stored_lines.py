"""Jobs that keep purchase lines in stored tables instead of in a stream's state."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from cartwise.sources.tables import BASKET_LINES
from cartwise.streaming.basket_streams import stream_quality_counts, stream_sliding_week_sales
from cartwise.streaming.sinks import read_stream

NOON = datetime(2019, 5, 20, 12)
# Made-up deliveries: the second has a late row between the days of the first, and a repeat.
FILES = [
    [(1, 7, date(2019, 5, 1), 2, NOON, "a"), (1, 8, date(2019, 5, 6), None, NOON, "a"), (2, 7, date(2019, 5, 6), 5, NOON, "a")],
    [(1, 7, date(2019, 5, 4), 3, NOON, "b"), (2, 7, date(2019, 5, 6), 5, datetime(2019, 5, 19), "b"), (None, 7, date(2019, 5, 6), 5, NOON, "b")],
]


def deliveries(spark, folder):
    for n, rows in enumerate(FILES):
        spark.createDataFrame(rows, BASKET_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/basket_lines{n}.parquet")
    return read_stream(spark, str(folder), "basket_lines*.parquet", BASKET_LINES, max_files_per_trigger=1)


def test_sliding_windows_over_two_deliveries(spark, tmp_path):
    found = stream_sliding_week_sales(deliveries(spark, tmp_path / "in"), f"{tmp_path}/state").collect()
    rows = [row for rows in FILES for row in rows if row[0]]
    expected = set()
    for start in {date.fromordinal(row[2].toordinal() - n) for row in rows for n in range(7)}:
        inside = [row for row in rows if 0 <= (row[2] - start).days < 7]
        items = [row[3] for row in inside if row[3] is not None]
        expected.add((start, date.fromordinal(start.toordinal() + 7), len({row[:3] for row in inside}),
                      len({row[0] for row in inside}), sum(items) if items else None))
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert not Path(f"{tmp_path}/state/_checkpoints/sliding_week/state").exists()


def test_repeats_over_two_deliveries(spark, tmp_path):
    found = stream_quality_counts(deliveries(spark, tmp_path / "in"), f"{tmp_path}/state").collect()
    # The row of file b arrived first, so the equal one of file a is the repeat.
    assert {row["batch_file"]: (row["rows"], row["null_key_rows"], row["repeat_rows"]) for row in found} == {"a": (3, 0, 1), "b": (3, 1, 0)}
    assert not Path(f"{tmp_path}/state/_checkpoints/first_rows/state").exists()
