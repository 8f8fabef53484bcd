"""Tables with a name in Spark's catalog, replaced whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources import store


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def replace_table(df: DataFrame, database: str, name: str, target: str) -> int:
    """Make ``df`` the contents of the named table, stored under ``target``; return its rows.

    The data is written in full before the name points to it, in a single change of
    the catalog, so readers see the old contents or the new ones. If the columns
    changed, the name is dropped and created again; after a stop in between,
    the next run creates it.
    """
    spark = df.sparkSession
    version, rows = store.publish(df, target, name)
    path, full = store.data_path(target, name, version), _quoted(database, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    if spark.catalog.tableExists(full):
        columns = [(field.name, field.dataType) for field in spark.table(full).schema]
        if columns == [(field.name, field.dataType) for field in df.schema]:
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{place}'")
            spark.catalog.refreshTable(full)
            return rows
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source="parquet", schema=df.schema)
    return rows


def read_named(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table by its name in the catalog."""
    return spark.table(_quoted(database, name))
