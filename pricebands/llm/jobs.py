"""One job per corpus operator, each over a whole table of one folder.

Every job takes (spark, folder) and returns a DataFrame. Where texts, ids or
spans would make a result large, the job returns digests of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.llm import (byte_pairs, decontaminate, line_dedup, near_duplicates, passages,
                            personal_data, quality, sharding, token_files, url_rules,
                            vector_join)
from pricebands.llm.scratch import Scratch

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
BLOCKED_GLOBS = ("*.*cheap-pills*.**",)
END_ID = 2
SHARDS = 8


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its least doc_id."""
    return near_duplicates.near_duplicate_classes(
        documents(spark, folder), Scratch(spark, "near_duplicates"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share passages with others, and the passages they'd lose."""
    return passages.repeated_passages(documents(spark, folder), Scratch(spark, "passages"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.overlaps(documents(spark, folder),
                                  spark.read.parquet(f"{folder}/benchmark.parquet"),
                                  Scratch(spark, "leaks"))


def byte_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again, as digests of ids and bytes."""
    coded = byte_pairs.encode(documents(spark, folder).select("doc_id", "text"),
                              tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded="decoded",
                              packed_ids=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's place and checksum in written token files, read back from them."""
    files = f"{Scratch(spark, 'token_files').folder}/files"
    token_files.write_token_files(documents(spark, folder), files,
                                  tokenizer_file("word_bpe_49k.json"), END_ID)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [one.as_buffer() for one in batch.column("token_ids")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "start": batch.column("start"),
                "n_tokens": pa.array([one.size // 4 for one in ids], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(one) for one in ids], pa.int64())})

    return token_files.read_token_files(spark, files).mapInArrow(
        checked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def url_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.filter_urls(pages, URL_RULES, BLOCKED_GLOBS).drop("url")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(
        documents(spark, folder).select("doc_id", "text"), Scratch(spark, "personal_data"))
    kinds = personal_data.KINDS

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda one: one["kind"] == kinds.index(kind)))

    return found.select(
        "doc_id", *[count(kind).cast("bigint").alias(f"n_{kind}") for kind in kinds[:4]],
        F.sha2(personal_data.joined(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.joined(F.col("spans")).alias("spans"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether rules and host let it pass."""
    measured = quality.measure(documents(spark, folder)).select(
        "doc_id", "source", *quality.MEASURES)
    return quality.judge(Scratch(spark, "quality").keep(measured)).drop("source")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by every document, and a digest of what is kept."""
    docs = documents(spark, folder).select("doc_id", "text")
    index = line_dedup.LineIndex(Scratch(spark, "line_dedup"))
    index.insert(docs)
    return index.deduplicate(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    docs = documents(spark, folder).select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(docs, Scratch(spark, "sharding"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector."""
    return vector_join.similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"),
                                       Scratch(spark, "similar_vectors"))
