"""Tables with columns named like those that the corpus operators use or add."""

from __future__ import annotations

import hashlib
from cartwise.llm.exact_dedup import mark_copies

NAMES = ["first", "edge", "kept", "digest", "scored_text", "quality_score", "read_text", "lang_pred", "home", "shard",
         "ring_at", "ring_row", "copies", "copy", "size", "carried", "sort_text", "with space"]


def crowded(spark, rows):
    """Rows of (doc_id, text, source) and, under every name of NAMES, the id as text."""
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", *[f"cast(doc_id as string) as `{name}`" for name in NAMES])


def test_copies_over_many_batches(spark):
    """Groups that end within a batch, fill it, or go on through several partitions."""
    rows = [(n, f"Text {'abcdefgh'[min(n % 40, 7)]}", "a") for n in range(600)] + [(7, "text h", "a"), (None, "text h", "a"), (None, "lone", "a")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        for keep, best in (("largest", max), ("smallest", min)):
            found = mark_copies(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5),
                                ["doc_id", "text"], keep).collect()
            groups = {}
            for doc_id, text, _ in rows:
                groups.setdefault(text.lower(), []).append(doc_id)
            assert len(found) == len(rows)
            for text, ids in groups.items():
                own = [row for row in found if row["text"].lower() == text]
                keep_id = best((n for n in ids if n is not None), default=None)
                assert {(row["keep_id"], row["group_size"], row["text_sha256"]) for row in own} == {
                    (keep_id, len(ids), hashlib.sha256(text.encode()).hexdigest())}
                assert [row["doc_id"] for row in own if row["kept"]] == [keep_id]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
