"""Stream sources and sinks with restart safety.

* ``read_stream`` reads files landing in a folder as a stream.
* ``BatchLog`` is a ``foreachBatch`` sink that appends every batch exactly once.
* ``KeyedTable`` is one for update-mode aggregations: readers take the latest
  row per key, and the log is folded as it grows.
* Filters append to Spark's file sink, which is exactly-once by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.sources import store


def read_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a table as they land: a file that matches ``file_glob`` or a
    folder of that name with any number of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


class BatchLog:
    """Stored table to which each micro-batch is appended exactly once.

    A batch is written under its id, and then the id is committed. A batch
    replayed after a restart finds its id committed and is skipped; an
    uncommitted partial write is overwritten by the replay.
    """

    def __init__(self, root: str, name: str):
        self.root, self.name = root.rstrip("/"), name

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{self.name}/{kind}={batch_id}"

    def _commits(self, spark: SparkSession, kind: str) -> DataFrame:
        return store.commits(spark, self.root, self.name).where(F.col("version").startswith(f"{kind}=")).select(
            F.col("note").cast("long").alias("batch"), "rows")

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        path = self._path(kind, batch_id)
        df.write.mode("overwrite").parquet(path)
        rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
        store.commit(df.sparkSession, self.root, self.name, f"{kind}={batch_id}", rows, note=str(batch_id))

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self._path("batch", batch_id))

    def rows(self, spark: SparkSession, after: int = -1) -> DataFrame | None:
        """Rows of all committed batches later than ``after``, with the id as ``batch``."""
        found = [row["batch"] for row in self._commits(spark, "batch").where(F.col("batch") > after).select("batch").distinct().collect()]
        if not found:
            return None
        log = spark.read.option("basePath", f"{self.root}/{self.name}").parquet(*[self._path("batch", n) for n in sorted(found)])
        return log.withColumn("batch", F.col("batch").cast("long"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._commits(batch.sparkSession, "batch").where(F.col("batch") >= batch_id).isEmpty():
            self._write(batch, "batch", batch_id)


class KeyedTable(BatchLog):
    """Stored table keyed by ``keys`` (nulls equal), fed by update-mode batches.

    Each micro-batch holds the new values of the keys it changed, and the
    current table is, per key, the row of the latest batch. Once the batches
    since the last fold hold as many rows as the folded table, the current
    table is stored as a new one. So a read covers about twice the table at
    most, however long the stream runs, and folding costs no more than a few
    times what the batches themselves do.
    """

    def __init__(self, root: str, name: str, keys: list[str]):
        super().__init__(root, name)
        self.keys = list(keys)

    def _folded(self, spark: SparkSession) -> tuple[int, int]:
        """Last batch in the folded table, and its number of rows."""
        last = self._commits(spark, "folded").agg(F.max(F.struct("batch", "rows")).alias("last")).first()["last"]
        return (last["batch"], last["rows"]) if last else (-1, 0)

    def current(self, spark: SparkSession) -> DataFrame | None:
        until, _ = self._folded(spark)
        folded = spark.read.parquet(self._path("folded", until)) if until >= 0 else None
        log = self.rows(spark, after=until)
        if log is None:
            return folded
        if folded is not None:
            log = log.unionByName(folded.withColumn("batch", F.lit(until).cast("long")))
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct("batch", *values)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        until, size = self._folded(spark)
        since = self._commits(spark, "batch").where(F.col("batch") > until).agg(F.count("*").alias("n"), F.sum("rows").alias("rows")).first()
        if since["n"] > 1 and since["rows"] >= size:
            self._write(self.current(spark), "folded", batch_id)


def run_update(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run an update-mode query over everything available, then stop."""
    q = (df.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_append(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append rows to a Parquet file sink over everything available, then stop."""
    q = (df.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
