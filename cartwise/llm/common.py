"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import shuffled, work_dir

FEW = 500_000  # ids that may be copied to every executor
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that driver and executors share."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def carried(names: list[str]) -> Column:
    """The columns ``names`` of a table as one column, ``carried``, so that helper
    columns may have any name."""
    return F.struct(*[F.col(f"`{name}`") for name in names]).alias("carried")


def unpacked(df: DataFrame, names: list[str], **results: Column) -> DataFrame:
    """The columns ``names`` that ``df`` carries, and ``results``. A carried column
    with the name of a result makes way for it."""
    free = [name for name in names if name.lower() not in results]
    return df.select(*[F.col("carried")[name].alias(name) for name in free],
                     *[column.alias(name) for name, column in results.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is
    computed once and survives lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_ids(ids: DataFrame, name: str) -> DataFrame:
    """Store ids that a join will look up in a table of texts.

    Spark knows the size of a stored table and need not shuffle the texts for a
    short one. That size is a compressed one, by which Spark would also copy long
    lists through the driver.
    """
    ids = stored(ids, name)
    return ids if ids.count() <= FEW else shuffled(ids)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values of a string column without nulls, and the offsets
    at which the values start and end; nothing is copied."""
    column = column.cast(pa.string())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int32)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in one fold of a split that only its id decides."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def bring_together(held: DataFrame, asked: DataFrame, key: str, mark: list[str], most_held: int, most_asked: int,
                   weight: Column | None = None) -> DataFrame:
    """Let rows of ``asked`` meet all rows of ``held`` with the same ``key``, in
    parts of a bounded size.

    Both have the same columns; those in ``mark`` tell rows apart. A part holds rows
    of ``held`` with a total ``weight`` (1 each by default) of about ``most_held``,
    and then, in the same partition, about ``most_asked`` rows of ``asked``. Keys
    with more are split on either side, and the rows of the other side repeated.
    Columns: key, part, share, asked, and the others.
    """
    columns = [name for name in held.columns if name != key]
    parts = held.groupBy(key).agg(F.greatest(F.lit(1), F.ceil(F.sum(F.lit(1) if weight is None else weight) / most_held)).cast("int").alias("parts"))
    shares = asked.groupBy(key).agg(F.ceil(F.count("*") / most_asked).cast("int").alias("shares"))
    deal = stored(parts.join(shares, key), "deal")

    def dealt(rows: DataFrame, own: str, counts: str, other: str, repeats: str, is_asked: bool) -> DataFrame:
        return rows.join(deal, key).withColumn(own, F.pmod(F.xxhash64(*mark), F.col(counts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(repeats) - 1))).select(
            key, "part", "share", F.lit(is_asked).alias("asked"), *columns)

    both = dealt(held, "part", "parts", "share", "shares", False).unionByName(dealt(asked, "share", "shares", "part", "parts", True))
    return both.repartition(key, "part", "share").sortWithinPartitions(key, "part", "share", "asked")
