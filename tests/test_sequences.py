"""Purchase sequences against a plain search through all of them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from cartwise.operators.sequences import purchase_sequences


def holds(history, sequence):
    at = 0
    for bought in history:
        if at < len(sequence) and sequence[at] in bought:
            at += 1
    return at == len(sequence)


def test_equals_plain_search(spark):
    # Purchases made up for the test: few products, so that many sequences are frequent.
    chance = np.random.default_rng(6)
    rows = sorted({(c, int(chance.integers(12)), int(min(chance.integers(9), chance.integers(9)))) for c in range(60) for _ in range(chance.integers(1, 14))})
    histories = defaultdict(lambda: defaultdict(set))
    for customer, day, product in rows:
        histories[customer][day].add(product)
    histories = [[days[day] for day in sorted(days)] for days in histories.values()]
    counts, ahead = {}, [(p,) for p in range(9)]
    while ahead:
        held = {s: sum(holds(history, s) for history in histories) for s in ahead}
        counts |= {s: n for s, n in held.items() if n >= 12}
        ahead = [(*s, p) for s in held if s in counts for p in range(9)]
    wanted = {s: (len(s), n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1}
    assert max(map(len, wanted)) > 2
    lines = spark.createDataFrame([(c, p, dt.date(2019, 1, 1) + dt.timedelta(day)) for c, day, p in rows + rows[:40]],
                                  "customer_id long, product_id long, basket_date date")
    found = purchase_sequences(lines, min_buyers=12).collect()
    assert {tuple(row["products"]): (row["length"], row["buyers"], row["follow_share"]) for row in found} == wanted and len(found) == len(wanted)
    assert purchase_sequences(lines.limit(0)).isEmpty() and purchase_sequences(lines, min_buyers=61).isEmpty()
