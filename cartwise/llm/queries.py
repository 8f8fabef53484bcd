"""Corpus jobs over the tables of a data folder, one function for each.

Each takes the session and the folder, applies its operator to the whole table
and returns what was stored or decided for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.common import held_out, new_folder, text_or_empty
from cartwise.llm.exact_dedup import mark_copies
from cartwise.llm.language import fit_languages, identify_languages
from cartwise.llm.mixing import count_words, mix
from cartwise.llm.near_duplicates import group_near_duplicates
from cartwise.llm.neighbours import nearest_neighbours
from cartwise.llm.packing import cut_documents, pack
from cartwise.llm.pages import page_number, read_archive, write_archive
from cartwise.llm.quality import fit_quality, score_quality
from cartwise.llm.repeated_passages import remove_repeated_passages
from cartwise.llm.sharding import shard_rows
from cartwise.llm.token_files import read_tokens, token_digests, write_tokens
from cartwise.llm.tokens import tokenizer_path

KEEP_SCORE = 0.3
SEQUENCE = 2048
WEIGHTS = [5, 2, 1]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids to ORC files and read them back: where
    each document starts, its number of ids and their checksum."""
    path = new_folder(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_digests(read_tokens(spark, path))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and read them back: payload size and
    digest, and which page a revisit refers to."""
    path = new_folder(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    records = read_archive(spark, path)
    digest = F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", ""))
    return records.select(page_number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                          "record_type", page_number("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs.join(labels, "doc_id")), carry=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token span of every document lies in packed sequences."""
    pieces = cut_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), 0, SEQUENCE)
    return pack(pieces, SEQUENCE)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight shards with equal numbers of rows."""
    raw = F.col("text").cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(raw), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return shard_rows(rows, 8).withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"), 3, 1)))
    return identify_languages(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A to Z."""
    return mark_copies(table(spark, folder, "documents"), ["doc_id"], keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    sizes = table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(count_words(F.col("text")), F.lit(0)).alias("size"))
    return mix(sizes, WEIGHTS).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return group_near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without runs of 50 words that an earlier one holds."""
    return remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
