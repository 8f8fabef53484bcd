"""Removal of repeated passages against a plain search for every run of words."""

from __future__ import annotations

import numpy as np

from cartwise.llm import repeated_passages
from cartwise.llm.repeated_passages import remove_repeated_passages


def plain_removal(rows, window):
    first = {}
    for name, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            first[run] = min(name if name is not None else 1 << 60, first.get(run, 1 << 60))
    out = []
    for name, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - window + 1):
            if name is not None and first[tuple(words[at:at + window])] < name:
                gone.update(range(at, at + window))
        out.append((name, b" ".join(word for at, word in enumerate(words) if at not in gone).decode(), len(words), len(gone)))
    return sorted(out, key=str)


def found_rows(table, **options):
    found = remove_repeated_passages(table, **options)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    return sorted((tuple(row) for row in found.collect()), key=str)


def test_equals_plain_search(spark, monkeypatch):
    # Made-up texts: shared passages of all lengths, copies, one word over and over, and odd rows.
    chance = np.random.default_rng(8)
    passages = [[f"p{n}.{chance.integers(4)}" for _ in range(length)] for n, length in enumerate((8, 9, 10, 11, 25, 60))]
    rows = []
    for name in range(150):
        words = []
        for _ in range(chance.integers(0, 5)):
            passage = passages[chance.integers(len(passages))]
            start = chance.integers(0, 4)
            words += [f"own{name}"] * int(chance.integers(0, 4)) + passage[start:]
        rows.append((name, "\t\n ".join(words)))
    rows += [(200, "again " * 3000), (199, "again " * 40), (201, None), (202, ""), (203, "É é " * 9), (204, "É É " * 9),
             (None, " ".join(passages[5])), (3, rows[9][1]), (3, rows[9][1]), (300, rows[9][1])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, version string").repartition(6)
    wanted = plain_removal(rows, 10)
    assert sum(row[3] for row in wanted) > 1000
    assert found_rows(table, window=10, phrase=4) == wanted
    # Very frequent phrases are split over several automata and tasks.
    monkeypatch.setattr(repeated_passages, "PASSAGES", 7)
    monkeypatch.setattr(repeated_passages, "STRETCHES", 20)
    monkeypatch.setattr(repeated_passages, "LONGEST", 16)
    assert found_rows(table, window=10, phrase=4) == wanted
    assert remove_repeated_passages(table.limit(0)).isEmpty()
