"""Token ids of a corpus in ORC files.

Documents lie in ascending id order, one row each. ORC stores the ids with
integer run-length encoding and keeps minima and maxima for stripes and row
groups and a Bloom filter of the document ids, so a reader that looks for a few
documents skips the other stripes, and Spark reads stripes in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import text_or_empty
from cartwise.llm.tokens import encoder

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and
    write the ids to ``path``. A null text counts as empty, rows with a null id
    come first, rows that repeat an id stay next to each other."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, before = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [words.encode(text) + end for text in part.column("text").to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                ends = before + np.cumsum(counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ends - counts), pa.array(counts), lists],
                    ["doc_id", "start_in_file", "n_tokens", "ids"])
                before = int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, start_in_file long, n_tokens long, ids array<int>")
     .write.format("orc").options(**ORC_OPTIONS).save(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each
    document. A filter on doc_id reaches the stripe statistics and Bloom filters."""
    rows = spark.read.schema("doc_id long, start_in_file long, n_tokens long, ids array<int>").orc(path)
    rows = rows.withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                     F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file")
    starts = files.select("file", (F.sum("n").over(earlier) - F.col("n")).alias("file_start"))
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian
    unsigned 32-bit integers."""
    import zlib

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            at = lists.offsets.to_numpy()
            crc = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
