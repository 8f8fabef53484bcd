"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import numpy as np

from cartwise.llm import hard_negatives
from cartwise.llm.hard_negatives import mine_hard_negatives


def compare_all(rows, anchors):
    ids, labels = (np.array([row[n] for row in rows]) for n in (0, 2))
    vectors = np.floor(256 * np.array([row[1] for row in rows]))
    out = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = (vectors @ vectors[at]).astype(int)
        order = [n for n in np.lexsort((ids, -scores)) if n != at]
        for near in [n for n in order if labels[n] == labels[at]][:5]:
            hard = [n for n in order if labels[n] != labels[at] and 30 * scores[near] <= 100 * scores[n] <= 90 * scores[near]]
            out += [(ids[at], ids[near], rank, ids[n], scores[near], scores[n]) for rank, n in enumerate(hard[:10], 1)]
    return sorted(out)


def test_equals_comparison_of_all_rows(spark, monkeypatch):
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(12, 6))
    rows = [(n, (centres[n % 12] * chance.uniform(0.5, 1.5) + chance.normal(size=6) * 0.2).round(3).tolist(), int(n % 12 // 3)) for n in range(900)]
    rows += [(1000 + n, rows[5][1], n % 4) for n in range(150)]  # one very frequent vector
    rows += [(2000, [0.0] * 6, 1)]
    odd = [(3000, None, 1), (3001, [1.0, None] * 3, 1), (3002, [float("nan")] * 6, 2), (3003, [0.1] * 6, None), (3004, [], 1), (3005, [9.0], 2), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame([(*row, 7) for row in rows + odd], "vec_id long, embedding array<double>, label int, score int")
    anchors = table.where("vec_id % 50 = 0 or vec_id > 2000")
    wanted = compare_all(rows, [row[0] for row in rows if row[0] % 50 == 0])
    # Small leaves give a deep tree; small blocks split the frequent vector.
    for sizes in ({}, {"LEAF": 20, "BLOCK": 30, "ASKED": 10}):
        for name, size in sizes.items():
            monkeypatch.setattr(hard_negatives, name, size)
        assert sorted(tuple(row) for row in mine_hard_negatives(table, anchors).collect()) == wanted
    assert mine_hard_negatives(table.limit(0), anchors).isEmpty() and mine_hard_negatives(table, anchors.limit(0)).isEmpty()
    points = hard_negatives.whole_numbers(table, 256)
    nodes, _ = hard_negatives.build_tree(points)
    at = np.array(rows[0][1]) * 256
    opened = list(hard_negatives.qualifying(nodes[0], at[None], np.array([0.95 * at @ at]), np.array([1.05 * at @ at]), np.arange(1)))
    assert 0 < len(opened) < sum(node.points is None for node in nodes) / 2
