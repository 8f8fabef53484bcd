"""Find exact copies of texts by sorting the texts.

Sampled splitters deal the texts to partitions by content, each partition sorts
its part on disk if need be, and equal texts become neighbours that are compared
in full. A task holds one batch of rows at a time: a text that fills more than one
batch is joined up afterwards from the first and last run of each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.common import ascii_lower, carried, stored, text_or_empty, unpacked

MARKS = [T.StructField("first_id", T.LongType()), T.StructField("run_size", T.LongType()),
         T.StructField("digest", T.StringType()), T.StructField("first", T.BooleanType()),
         T.StructField("edge", T.LongType())]


def mark_copies(docs: DataFrame, carry: list[str], keep: str = "smallest") -> DataFrame:
    """Return the columns ``carry`` of every row of ``docs`` with keep_id,
    group_size, kept and text_sha256 (of the normalised text), which replace
    columns of these names.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty. Of equal texts the row with the smallest (or largest)
    doc_id stays; a null id stays only if the group has no other. Of rows that
    repeat both text and id, exactly one stays.
    """
    largest = keep == "largest"
    by_id = F.col("sort_id").desc_nulls_last() if largest else F.col("sort_id").asc_nulls_last()
    text = F.col("sort_text")
    rows = docs.select(carried(carry), F.col("doc_id").cast("long").alias("sort_id"),
                       ascii_lower(text_or_empty()).alias("sort_text"))
    # Splitters are sampled from a short key, so that gathering them stays cheap for long texts;
    # the hash and the id keep many copies of one text, or texts that begin alike, divisible.
    rows = (rows.withColumns({"sort_head": F.substring(text, 1, 16), "sort_hash": F.xxhash64(text)})
            .repartitionByRange("sort_head", "sort_hash", by_id)
            .sortWithinPartitions("sort_head", "sort_hash", "sort_text", by_id)
            .drop("sort_head", "sort_hash")
            .withColumn("sort_row", F.monotonically_increasing_id()))
    marked = stored(rows.mapInArrow(_mark_runs, T.StructType([rows.schema["carried"], *MARKS])), "copies")

    # At most two rows for each batch; stored, so that Spark knows their size when it plans the join.
    edges = stored(marked.where("first and edge is not null").groupBy("digest").agg(
        (F.max if largest else F.min)(F.struct("first_id", "edge") if largest else F.struct(
            F.col("first_id").isNull().alias("none"), "first_id", "edge")).alias("best"),
        F.sum("run_size").alias("all_rows")), "edges")
    return unpacked(
        marked.join(edges, "digest", "left"), carry, keep_id=F.coalesce("best.first_id", "first_id"),
        group_size=F.coalesce("all_rows", "run_size"),
        kept=F.col("first") & (F.col("edge").isNull() | (F.col("edge") == F.col("best.edge"))), text_sha256=F.col("digest"))


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal neighbours. The first and the last run of a batch get
    the number of their first row in ``edge``, as they may go on in another one."""
    for rows in batches:
        if not len(rows):
            continue
        texts = rows.column("sort_text")
        changes = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
        sizes = np.diff([*starts, len(rows)])
        runs = np.repeat(np.arange(len(starts)), sizes)
        digests = pa.array([hashlib.sha256(texts[at].as_py().encode()).hexdigest() for at in starts.tolist()], pa.string())
        first = np.zeros(len(rows), bool)
        first[starts] = True
        inner = (runs > 0) & (runs < runs[-1])
        yield pa.RecordBatch.from_arrays(
            [rows.column("carried"), rows.column("sort_id").take(pa.array(starts[runs])), pa.array(sizes[runs]),
             digests.take(pa.array(runs)), pa.array(first), pa.array(rows.column("sort_row").to_numpy()[starts[runs]], mask=inner)],
            ["carried", *[field.name for field in MARKS]])
