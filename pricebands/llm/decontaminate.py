"""Benchmark decontamination with spaced seeds.

A spaced seed hashes up to three tokens at fixed distances and ignores those in
between, so replaced tokens do not hide a copied passage. Seeds of the benchmark
and the corpus meet in a join on the hash. Each hit fixes an alignment of one
item with one document, and the tokens of both are compared along it.

The more tokens of an item may be replaced, the farther its seeds reach: of m
tokens in place, some three lie within (n - 1) / ((m - 1) / 2) of each other. So
every leak of an item of up to 63 tokens is hit. In longer items, a hit is sure
where a stretch of 63 tokens has 20 in place.

Tokens are runs of letters or digits in lower case. Null and empty texts match
nothing. Items of one or two tokens match wherever these stand. Rows that share
an id count as one document.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch
from pricebands.llm.text import let

# Farthest distance of a seed's last token from its first.
REACH = 6
# The distances of the tokens that count from the first one.
SEEDS = [(0, *others) for n in range(3) for others in combinations(range(1, REACH + 1), n)]
# Most rows of benchmark seeds that are sent to every executor (24 bytes each).
BROADCAST_ROWS = 2_000_000


def token_hashes(text: Column) -> Column:
    tokens = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(tokens, lambda token: token != ""),
                       lambda token: F.xxhash64(token))


def _seed_hash(number: int) -> Column:
    """The hash of one seed laid on `tokens` from `at` on."""
    return F.xxhash64(F.lit(number), *[F.get("tokens", F.col("at") + k) for k in SEEDS[number]])


def _starts(texts: DataFrame, *columns: str) -> DataFrame:
    """The columns and `tokens`, once for every token's place `at`."""
    return texts.where(F.size("tokens") > 0).select(
        *columns, "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - 1)).alias("at"))


def _item_seeds(items: DataFrame, enough: Column) -> DataFrame:
    """(seed, seed_hash, item_id, item_at) that find items with `enough` tokens in place."""
    counted = F.least(enough, F.lit(3))
    gaps = F.floor((F.col("enough") - 1) / (F.col("counted") - 1))
    reach = F.when(F.col("counted") > 1, F.floor((F.size("tokens") - 1) / gaps)).otherwise(0)
    sized = items.withColumns({"enough": enough, "counted": counted}).withColumn("reach", reach)
    hashes = [F.when((F.col("counted") == len(seed)) & (F.col("reach") >= seed[-1])
                     & (F.col("at") + seed[-1] < F.size("tokens")),
                     F.struct(F.lit(number).alias("seed"), _seed_hash(number).alias("seed_hash")))
              for number, seed in enumerate(SEEDS)]
    return (_starts(sized, "item_id", "counted", "reach")
            .select("item_id", F.col("at").alias("item_at"), F.explode(F.array(*hashes)).alias("one"))
            .where("one is not null").select("one.*", "item_id", "item_at"))


def overlaps(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, min_share: float = 0.8,
             enough_tokens: int = 20, text: str = "text", doc_id: str = "doc_id",
             item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, n_matched, n_item_tokens, first_token) of each leak.

    A document leaks an item if, on one alignment, it has `min_share` of the
    item's tokens in place, or `enough_tokens` of them for long items that
    were copied in part. Of several alignments the best one is returned.
    """
    items = scratch.keep(benchmark.select(F.col(item_id).alias("item_id"),
                                          token_hashes(F.col(item_text)).alias("tokens")))

    def enough(n_tokens: Column) -> Column:
        return F.least(F.ceil(n_tokens * min_share), F.lit(enough_tokens))

    seeds = scratch.keep(_item_seeds(items, enough(F.size("tokens"))))
    counts = {row.seed: row["count"] for row in seeds.groupBy("seed").count().collect()}
    seeds = seeds.drop("seed")
    texts = docs.select(F.col(doc_id).alias("doc_id"), token_hashes(F.col(text)).alias("tokens"))
    hashes = F.array(*[_seed_hash(number) for number in sorted(counts)]).cast("array<bigint>")
    # Corpus seeds outnumber the text's bytes, so they are matched where they
    # are made. Only a benchmark too large to send around makes them move.
    hits = _starts(texts, "doc_id").select("doc_id", "at", F.explode(hashes).alias("seed_hash")).join(
        F.broadcast(seeds) if sum(counts.values()) <= BROADCAST_ROWS else seeds, "seed_hash")
    aligned = scratch.keep(hits.select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    def in_place(tokens: Column, item: Column, shift: Column) -> Column:
        same = F.filter(F.transform(item, lambda token, k: F.when(k + shift >= 0, token == F.get(
            tokens, k + shift))), lambda equal: equal)
        return F.size(same)

    sides = (aligned.join(items.withColumnRenamed("tokens", "item"), "item_id")
             .join(texts.withColumnRenamed("doc_id", "_doc_id"),
                   F.col("doc_id").eqNullSafe(F.col("_doc_id"))))
    scored = sides.select(
        "doc_id", "item_id", "shift", F.size("item").alias("n_item_tokens"),
        let(F.col("tokens"), lambda tokens: in_place(tokens, F.col("item"), F.col("shift")))
        .alias("n_matched"))
    return (scored.where(F.col("n_matched") >= enough(F.col("n_item_tokens")))
            .groupBy("doc_id", "item_id")
            .agg(F.max("n_matched").alias("n_matched"),
                 F.max("n_item_tokens").alias("n_item_tokens"),
                 F.max_by("shift", F.struct("n_matched", "shift")).alias("first_token")))


def decontaminated(docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """docs without the documents named by leaks."""
    leaked = leaks.select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, docs[doc_id].eqNullSafe(F.col("_leaked_id")), "left_anti")
