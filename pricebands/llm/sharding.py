"""Shards balanced in bytes, tokens and rows at once.

Equal texts form a group that stays together. A group goes to the shard whose
free capacity has the largest dot product with the group's size, each of the
three measures taken as a share of its total. Larger groups are placed first.

Only groups above a thousandth of a shard, of which there can't be many, are
placed in one go. The others are dealt into buckets, and each bucket fills its
own part of the capacity that is left, in parallel. A group that is larger than
a whole shard would break the balance wherever it went, so its rows are dealt
into pieces of about a quarter of a shard.

Null texts count as empty. Repeated rows belong to one group. Extra columns
stay, and those named like a result are replaced.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch

MEASURES = ["bytes", "tokens", "rows"]
LARGE = 1 / 1000
BUCKET_GROUPS = 1000
# Rows that are numbered by one task.
NUMBERED_ROWS = 100_000


def place(sizes: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """A shard for each group. sizes: groups x measures; capacity: shards x measures."""
    free = capacity.copy()
    shards = np.empty(len(sizes), np.int32)
    for k in np.argsort(-sizes.max(axis=1), kind="stable"):
        shards[k] = at = (free @ sizes[k]).argmax()
        free[at] -= sizes[k]
    return shards


def assign_shards(docs: DataFrame, scratch: Scratch, n_shards: int, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """All columns of docs but the text, with size, shard and slot.

    size is the text's UTF-8 bytes plus 1; slot numbers a shard's rows from 0.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = scratch.keep(docs.select(
        *[f"`{name}`" for name in docs.columns if name not in (text, "size", "shard", "slot")],
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        (F.length(F.regexp_replace(content, r"[^ \n]+", "")) + 1).alias("_tokens"),
        F.unhex(F.md5(content.cast("binary"))).alias("_content")))
    totals = rows.agg(F.sum("size"), F.sum("_tokens"), F.count(F.lit(1))).first()
    sums = (F.sum("size"), F.sum("_tokens"), F.count(F.lit(1)))
    # Sizes as shares of one shard.
    shares = [(one * n_shards / F.lit(total or 1)).alias(name)
              for one, total, name in zip(sums, totals, MEASURES)]
    largest = F.greatest(*MEASURES)

    # At most n_shards groups per measure are larger than a shard.
    split = rows.groupBy("_content").agg(*shares).where(largest > 1).select(
        F.col("_content").alias("_split"), F.ceil(largest * 4).alias("_pieces"))
    rows = scratch.keep(rows.join(split, F.col("_content") == F.col("_split"), "left").withColumn(
        "_piece", F.pmod(F.xxhash64(doc_id), F.coalesce("_pieces", F.lit(1))).cast("int"))
        .drop("_split", "_pieces"))
    groups = scratch.keep(rows.groupBy("_content", "_piece").agg(*shares))

    large = groups.where(largest > LARGE).toPandas()
    sizes = large[MEASURES].to_numpy(float)
    capacity = np.ones((n_shards, len(MEASURES)))
    large["_shard"] = place(sizes, capacity)
    np.subtract.at(capacity, large["_shard"].to_numpy(), sizes)
    left = np.maximum(capacity, 0)
    left /= np.maximum(left.sum(axis=0), 1e-12)

    def fill(bucket: pd.DataFrame) -> pd.DataFrame:
        own = bucket[MEASURES].to_numpy(float)
        return bucket[["_content", "_piece"]].assign(_shard=place(own, left * own.sum(axis=0)))

    schema = "_content binary, _piece int, _shard int"
    small = groups.where(largest <= LARGE)
    n_buckets = small.count() // BUCKET_GROUPS + 1
    filled = (small.groupBy(F.pmod(F.xxhash64("_content", "_piece"), F.lit(n_buckets)))
              .applyInPandas(fill, schema))
    ahead = scratch.spark.createDataFrame(large[["_content", "_piece", "_shard"]], schema)
    placed = scratch.keep(filled.unionAll(ahead))

    # Rows are numbered within small parts of a shard, and each part begins
    # where the ones before it end.
    n_parts = totals[2] // NUMBERED_ROWS + 32
    dealt = scratch.keep(rows.join(placed, ["_content", "_piece"]).withColumn(
        "_part", F.pmod(F.xxhash64(doc_id, "_content"), F.lit(n_parts))))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = scratch.keep(dealt.groupBy("_shard", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin")))
    within = Window.partitionBy("_shard", "_part").orderBy(doc_id, "_content")
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(begins, ["_shard", "_part"])
            .withColumn("shard", F.col("_shard"))
            .withColumn("slot", (F.col("_begin") + F.col("_row") - 1).cast("bigint"))
            .drop("_shard", "_part", "_row", "_begin", "_content", "_piece", "_tokens"))
