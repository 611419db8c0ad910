"""Repeated passages found by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash of
the last 32 bytes begins with five zero bits. Chunk borders thus follow the
content: an insertion moves them along but changes only the chunks it touches.
Chunks whose digest occurs in several documents are repeated, and neighbouring
ones form a passage. Passages shorter than `min_bytes` are left alone, as short
phrases recur by chance.

The document with the least id keeps a chunk; in the others it is redundant.
Null and empty texts have no chunks. Repeats inside one document don't count.
Rows that share an id count as one document; rows without an id are not
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.llm.pieces import text_bytes
from pricebands.llm.scratch import Scratch

WINDOW = 32
BORDER = np.uint32(0xF8000000)
# A fixed random number for every byte value.
GEAR = np.random.Generator(np.random.PCG64(32)).integers(0, 1 << 32, 256, np.uint32)


def borders(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks begin or end, in the joined bytes of texts that begin at starts."""
    rolled = GEAR[content]
    reach = 1
    while reach < WINDOW:  # doubles the bytes that each hash covers
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    cut = np.zeros(len(content) + 1, bool)
    cut[1:] = (rolled & BORDER) == 0
    # A hash that reaches back into another text says nothing.
    for start in starts[:-1]:
        cut[start:start + WINDOW] = False
    cut[starts] = True
    return np.flatnonzero(cut)


def chunks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, start, end, digest) of every chunk; positions in UTF-8 bytes."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, starts = text_bytes(batch.column(1))
            at = borders(content, starts)
            data = memoryview(content.tobytes())
            digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(
                at[:-1].tolist(), at[1:].tolist())), np.uint64, max(len(at) - 1, 0))
            # The last of several texts that begin here is the one with bytes.
            owner = np.searchsorted(starts, at[:-1], side="right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)),
                pa.array((at[:-1] - starts[owner]).astype(np.int32)),
                pa.array((at[1:] - starts[owner]).astype(np.int32)),
                pa.array(digests.view(np.int64))], ["doc_id", "start", "end", "digest"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .where("doc_id is not null")
            .mapInArrow(found, "doc_id bigint, start int, end int, digest bigint"))


def repeated_passages(docs: DataFrame, scratch: Scratch, min_bytes: int = 48,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, shared, redundant) of every document with repeated passages.

    Both are arrays of (start, end) in UTF-8 bytes: shared passages occur in
    another document too, redundant ones also in a document with a lesser id.
    """
    every = chunks(docs, text, doc_id)
    repeated = scratch.keep(every.groupBy("digest")
                            .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                            .where("keeper != last").select("digest", "keeper"))
    hits = every.join(repeated, "digest").select(
        "doc_id", F.struct("start", "end", (F.col("doc_id") != F.col("keeper")).alias("redundant"))
        .alias("chunk"))

    def joined(parts: Column) -> Column:
        """Neighbouring chunks as passages, without the short ones."""
        begins = F.filter(parts, lambda part, k: ~(
            F.get(parts, k - 1)["end"] == part["start"]).eqNullSafe(True))
        ends = F.filter(parts, lambda part, k: ~(
            F.get(parts, k + 1)["start"] == part["end"]).eqNullSafe(True))
        spans = F.arrays_zip(F.transform(begins, lambda part: part["start"]).alias("start"),
                             F.transform(ends, lambda part: part["end"]).alias("end"))
        return F.filter(spans, lambda span: span["end"] - span["start"] >= min_bytes)

    grouped = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("chunk")).alias("parts"))
    extra = grouped.withColumn("extra", F.filter("parts", lambda part: part["redundant"]))
    return (extra.select("doc_id", joined(F.col("parts")).alias("shared"),
                         joined(F.col("extra")).alias("redundant"))
            .where(F.size("shared") > 0))


def cut_passages(docs: DataFrame, passages: DataFrame, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """docs with redundant passages cut from their texts."""
    spans = passages.where(F.size("redundant") > 0).select(
        F.col("doc_id").alias("_cut_id"), F.col("redundant").alias("_cut"))

    @F.pandas_udf("string")
    def without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        def kept(content, gone):
            if gone is None or content is None:
                return content
            data, at, parts = content.encode(), 0, []
            for span in gone:
                parts.append(data[at:span["start"]])
                at = span["end"]
            # A chunk border may split a character; its rest goes too.
            return b"".join([*parts, data[at:]]).decode(errors="ignore")

        return texts.combine(cuts, kept)

    return (docs.join(spans, docs[doc_id] == F.col("_cut_id"), "left")
            .withColumn(text, without(F.col(text), F.col("_cut"))).drop("_cut_id", "_cut"))
