"""Archive web pages, storing equal payloads once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.warc import WarcSource


def archive_records(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Records for pages (page_id, url, html), ready to be written as ``warc``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest page_id is a response and the others revisit it. A null html is an
    empty payload. Pages without an id get a random record id and are responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    first = (rows.where((F.col("payload_bytes") >= least) & F.col("page_id").isNotNull())
             .groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # Only digests that occur more than once are joined, and Spark splits a digest with very many pages.
    rows = rows.join(first, F.col("digest") == F.col("of"), "left")
    revisit = F.col("page_id") < F.col("original")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">"))
    return rows.select(
        name.alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("original"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"), "payload_bytes",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))


def write_archive(pages: DataFrame, path: str, least: int = 1000) -> None:
    pages.sparkSession.dataSource.register(WarcSource)
    archive_records(pages, least).write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive. Turns on, for the session, that Spark hands filters
    to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def page_number(name: str) -> Column:
    """The page_id in a record id; null for other ids."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
