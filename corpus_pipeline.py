"""A text corpus from raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and works on what the one before it
kept. Stages are written as Parquet in between, so a lost executor or a failed
stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.llm import byte_pairs, decontaminate, line_dedup, near_duplicates, quality
from pricebands.llm.jobs import documents, tokenizer_file
from pricebands.llm.scratch import Scratch


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    measured = Scratch(spark, "quality").keep(quality.measure(docs))
    return quality.judge(measured).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    index = line_dedup.LineIndex(Scratch(spark, "line_dedup"))
    index.insert(docs)
    return index.deduplicate(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs, Scratch(spark, "near_duplicates"))
    return near_duplicates.one_of_each(docs, classes)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    scratch = Scratch(spark, "leaks")
    # Leaks are few. Once written, their size is known, so they are sent to the texts.
    leaks = scratch.keep(decontaminate.overlaps(docs, benchmark, scratch))
    return decontaminate.decontaminated(docs, leaks)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left; fails if they do not decode to its text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode(docs, ranks, decoded="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumn("token_ids", F.when(same, F.col("token_ids")).otherwise(
        F.raise_error(F.lit("token ids do not decode to their text")))).drop("text", "_decoded")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of one folder."""
    docs = documents(spark, folder)
    written = Scratch(spark, "pipeline")
    for _, stage in STAGES:
        docs = written.keep(stage(spark, docs, folder))
    return docs
