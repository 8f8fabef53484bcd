"""Raw table schemas and readers.

Tables land as one Parquet dataset per name under a data folder. Every field
is nullable: dirty rows must reach the cleaning and checking steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASKET_LINES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("basket_date", T.DateType()),
    T.StructField("basket_count", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_file", T.StringType()),
])

CUSTOMER_PROFILES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("customer_age", T.DoubleType()),
    T.StructField("tenure", T.LongType()),
])

PROFILE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("customer_age", T.DoubleType()),
    T.StructField("tenure", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])

ONLINE_LINES = T.StructType(BASKET_LINES.fields[:4])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "basket_lines": BASKET_LINES,
    "customer_profiles": CUSTOMER_PROFILES,
    "profile_changes": PROFILE_CHANGES,
    "online_lines": ONLINE_LINES,
    "upload_lines": UPLOAD_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table; known tables are conformed to their schema.

    The cast is a no-op when the stored types already match, so column
    pruning and filter pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files with a fixed schema; infer only when none is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "PERMISSIVE").csv(path)
