"""Buyers' histories at several snapshots."""

from __future__ import annotations

import datetime as dt

from cartwise.operators.histories import SNAPSHOTS, customer_training_table
from cartwise.sources.tables import BASKET_LINES

UTC = dt.timezone.utc


def test_lines_are_merged_once_for_all_snapshots(spark):
    def arrived(month, day, count, product=10):
        return 1, product, dt.date(2019, 1, 5), count, dt.datetime(2019, month, day, tzinfo=UTC), "f"

    # The count is corrected twice; a second product arrives with the last correction.
    raw = spark.createDataFrame([arrived(1, 6, 2), arrived(2, 10, 5), arrived(4, 2, None), arrived(4, 2, 3, 11)], BASKET_LINES)
    found = {row["snapshot"].month: (row["lines"], row["products"], row["items"]) for row in customer_training_table(raw).collect()}
    assert found == {2: (1, 1, 2), 3: (1, 1, 5), 4: (1, 1, 5), 5: (2, 2, 3)}

    def shuffles(snapshots):
        return customer_training_table(raw, snapshots)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(SNAPSHOTS) == shuffles(SNAPSHOTS[:1])
