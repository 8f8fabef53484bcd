"""Deal documents to shards on a hash ring with bounded loads.

Every shard has many points on a ring of 64-bit hashes, and a document belongs
to the next point clockwise from the hash of its id. A shard keeps its own
documents up to its bound; those beyond it continue clockwise to the next shard
with room. With ``slack`` 1 all shards end within one row of each other; with
more slack fewer documents move when the number of shards changes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import carried, stored, unpacked


def ring(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of all points in ring order."""
    # Points depend on their shard alone, so another shard leaves those of the others in place.
    shard = F.floor(F.col("id") / points)
    rows = spark.range(shards * points).select(
        F.xxhash64(F.lit("point"), shard, F.col("id") % points).alias("at"), shard.alias("shard")).collect()
    return sorted((row["at"], row["shard"]) for row in rows)


def deal(counts: list[int], owners: list[int], limits: list[int]) -> list[tuple[int, int]]:
    """(rows, shard) for runs of rows in ring order. Arc ``i`` holds
    ``counts[i]`` rows and belongs to shard ``owners[i]``."""
    room, kept = list(limits), []
    for count, owner in zip(counts, owners):
        kept.append(min(count, room[owner]))
        room[owner] -= kept[-1]
    runs = []
    for arc, count in enumerate(counts):
        runs.append((kept[arc], owners[arc]))
        left, at = count - kept[arc], arc
        while left:
            at = (at + 1) % len(owners)
            moved = min(left, room[owners[at]])
            room[owners[at]] -= moved
            left -= moved
            runs.append((moved, owners[at]))
    return [run for run in runs if run[0]]


def shard_rows(rows: DataFrame, shards: int, points: int = 128, slack: float = 1.0) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to ``rows``,
    which have a column doc_id; columns of these names are replaced. Rows that repeat an id, or have none, are dealt
    one by one. Only one count for each point and partition is gathered."""
    at, owners = map(list, zip(*ring(rows.sparkSession, shards, points)))
    owners.append(owners[0])  # past the last point the ring begins again

    @F.pandas_udf("int")
    def arc(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, position))

    # monotonically_increasing_id counts the sorted rows of a partition in its lower 33 bits.
    placed = stored(
        rows.select("doc_id", carried(rows.columns), F.xxhash64("doc_id").alias("ring_at")).withColumn("ring_arc", arc("ring_at"))
        .repartitionByRange("ring_at", "doc_id").sortWithinPartitions("ring_at", "doc_id")
        .withColumn("ring_row", F.monotonically_increasing_id())
        .withColumn("ring_part", F.shiftright("ring_row", 33)), "ring")
    found = dict(placed.groupBy("ring_arc").count().collect())
    counts = [found.get(n, 0) for n in range(len(owners))]
    total = sum(counts)
    limits = [total // shards + (n < total % shards) if slack <= 1 else math.ceil(slack * total / shards)
              for n in range(shards)]

    starts, slots, homes, filled, start = [], [], [], [0] * shards, 0
    for size, shard in deal(counts, owners, limits):
        starts.append(start)
        slots.append(filled[shard])
        homes.append(shard)
        start += size
        filled[shard] += size

    @F.pandas_udf("shard int, slot long")
    def home(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, rank, side="right") - 1
        return pd.DataFrame({"shard": np.take(homes, run), "slot": np.take(slots, run) + rank - np.take(starts, run)})

    parts = placed.groupBy("ring_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("ring_part")) - F.col("n")
    # One row for each partition: small enough for every executor.
    ranked = placed.join(F.broadcast(parts.select("ring_part", before.alias("ring_before"))), "ring_part")
    rank = F.col("ring_before") + F.col("ring_row").bitwiseAND((1 << 33) - 1)
    return unpacked(ranked.withColumn("home", home(rank)), rows.columns, shard=F.col("home.shard"), slot=F.col("home.slot"))
