"""Pack documents into training sequences of a fixed length.

Sum-of-squares packing: of all open sequences, and a new one, a piece goes
where the sum over gap sizes of the squared number of open sequences with that
gap becomes smallest. Gaps of all sizes then stay available, and nearly all
sequences fill up. Only the sizes of pieces decide, so a task needs no texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import stored, text_or_empty
from cartwise.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces that one task packs: enough that its last, half-empty sequences do not count.
GROUP = 8192


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Token spans of at most ``length`` ids of every document (doc_id, text),
    each with the end id. A null text counts as empty and gives one span with
    the end id alone. Each row of ``docs`` gives its own spans."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py()) + end
                rows += [(doc, n, at // 4, len(part) // 4, zlib.crc32(part))
                         for n, at in enumerate(range(0, len(ids), 4 * length))
                         for part in [ids[at:at + 4 * length]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(cut, PIECES)


def sum_of_squares(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each size, placed in the given order."""
    open_with = [[] for _ in range(length + 1)]  # sequences by gap
    count = np.zeros(length + 1, np.int64)
    sequence, offset, used = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for n, size in enumerate(sizes.tolist()):
        # Half the change of the sum when a gap g shrinks to g - size; full sequences do not count.
        change = count[:length + 1 - size] - count[size:] + 1
        change[0] -= 1
        change[count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        fresh = count[length - size] if size < length else -1
        if count[gap] and change[gap - size] <= fresh:
            at = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, at, used = length, used, used + 1
        sequence[n], offset[n] = at, length - gap
        if gap > size:
            open_with[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, length: int, group: int = GROUP) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (columns of PIECES), each at
    most ``length`` long. Pieces are dealt to groups of about ``group`` by a
    hash; offsets in a sequence have no gaps. Repeated rows are packed each."""
    pieces = stored(pieces, "pieces")
    groups = max(1, round(pieces.count() / group))

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_numpy(), length)
        return (table.drop_columns("part").append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("part").applyInArrow(fill, PIECES + ", sequence_id long, offset long"))
