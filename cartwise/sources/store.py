"""Whole-table replacement that a stopped run can never leave half written.

Each write goes to a fresh version folder. Only after the data is fully
written is a one-row commit record appended to the store's commit log; a
reader follows the latest commit of a name. A run stopped mid-write leaves
an uncommitted folder that no reader sees, and the previous version stays
current. Both steps are ordinary DataFrame writes, so the store works on any
file system Spark can write to.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("note", T.StringType()),
])


def _commit_log(root: str, name: str) -> str:
    """Commit records of one table: a lookup reads only that table's records."""
    return f"{root.rstrip('/')}/_commits/{name}"


def new_version() -> str:
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def data_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def commit(spark: SparkSession, root: str, name: str, version: str, rows: int | None,
           note: str | None = None) -> None:
    record = spark.createDataFrame(
        [(name, version, datetime.datetime.now(datetime.timezone.utc), rows, note)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_commit_log(root, name))


def commits(spark: SparkSession, root: str, name: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commit_log(root, name))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest(spark: SparkSession, root: str, name: str) -> tuple[str, int | None, str | None] | None:
    """(version, rows, note) of the current commit of ``name``, or None."""
    rows = (commits(spark, root, name)
            .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
    if not rows:
        return None
    return rows[0]["version"], rows[0]["rows"], rows[0]["note"]


def publish(df: DataFrame, root: str, name: str, note: str | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version of ``name`` and make it current."""
    spark = df.sparkSession
    version = new_version()
    path = data_path(root, name, version)
    df.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    commit(spark, root, name, version, rows, note)
    return version, rows


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    found = latest(spark, root, name)
    if found is None:
        return None
    return spark.read.parquet(data_path(root, name, found[0]))


def write_part(df: DataFrame, root: str, name: str, version: str, part: str) -> DataFrame:
    """Write one table of a not yet committed version and return it read back,
    so later parts are computed from stored data instead of recomputed."""
    path = f"{data_path(root, name, version)}/{part}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_part(spark: SparkSession, root: str, name: str, version: str, part: str) -> DataFrame:
    return spark.read.parquet(f"{data_path(root, name, version)}/{part}")
