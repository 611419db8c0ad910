"""Near-duplicate documents by ProbMinHash signatures.

A text is the multiset of its runs of five words. ProbMinHash gives each
distinct run a Poisson process whose rate is the run's weight; every arrival
falls on one register, and a register keeps the run that arrives first. Two
texts agree on a register with the probability Jaccard similarity of their
weighted runs. A run stops once its next arrival is later than every
register's first, so long texts cost little more than hashing them.

Registers are joined into bands, texts that share a band's bucket are
candidates, and candidates are verified on their exact sets of runs. A bucket is
never expanded into all its pairs: its members meet two leaders. One is the member
that meets the most texts over all its buckets, such as the original of many copies.
The other is chosen at random, in each bucket anew. A sketch of one bit a register
travels with each member and rules out most pairs before any text is moved. Members
of a bucket that are still apart then are dealt anew by longer bands of new registers.
Those tell texts apart that share much, but too little, so similar ones meet in small
buckets. In every step, two texts at the threshold share a bucket with a probability of
99 % or more.

Last comes an exact join of all members of first buckets that still hold several
classes. So no link between texts that share a first bucket is left to chance. Similar
texts share one of their first few runs in any order common to all, so only
texts that do are compared. Runs that one class keeps to itself come first in that order,
then rare ones.

Case is ignored. Texts with the same words are one text with one signature.
Null and blank texts have no words and are alone in their class, as are
documents without an id. Rows that share an id share a class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.llm.components import components
from pricebands.llm.scratch import Scratch
from pricebands.llm.text import let, run_hashes, words

RUN_WORDS = 5
BANDS, ROWS = 26, 5
# Bands and rows for texts that a step left apart.
FINER = ((28, 8), (65, 12))
# Registers in a sketch, and the standard deviations by which similar texts may fall short.
SKETCH_BITS, SLACK = 128, 3.5
# Texts with a run in common that others are compared with in one group.
BLOCK = 500
DEALT = "bands array<bigint>, sketch array<bigint>"
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first at each of up to 2048 registers."""
    first = np.full(registers, np.inf)
    owner = np.zeros(registers, np.uint64)
    clock = np.zeros(len(elements))
    drawn = 0
    enough = 2 * registers * np.log(registers)
    while len(elements):
        draws = max(1, int(enough / len(elements)))
        random = scramble(elements[:, None] + GOLDEN * np.arange(
            drawn + 1, drawn + draws + 1, dtype=np.uint64))
        drawn += draws
        # The upper 53 bits time an arrival, the lower 11 choose its register.
        gaps = -np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
        times = clock[:, None] + np.cumsum(gaps / weights[:, None], axis=1)
        places = ((random & np.uint64(2047)) * np.uint64(registers)) >> np.uint64(11)
        sooner = np.flatnonzero(times.ravel() < first[places.ravel()])
        sooner = sooner[np.argsort(-times.ravel()[sooner], kind="stable")]
        first[places.ravel()[sooner]] = times.ravel()[sooner]
        owner[places.ravel()[sooner]] = elements[sooner // draws]
        going = times[:, -1] < first.max()
        elements, weights, clock = elements[going], weights[going], times[going, -1]
    return owner


def dealt(runs: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """One bucket key per band, and the sketch; both null for texts without words."""
    def keys(hashes):
        if hashes is None or not len(hashes):
            return None, None
        elements, counts = np.unique(np.asarray(hashes, np.int64).view(np.uint64),
                                     return_counts=True)
        # Other rows, other registers: each step deals the texts independently.
        owners = signature(scramble(elements ^ np.uint64(rows)), counts.astype(float), bands * rows)
        key = np.arange(bands, dtype=np.uint64)
        for column in owners.reshape(bands, rows).T:
            key = scramble(key * GOLDEN + column)
        bits = np.packbits((owners[:SKETCH_BITS] & np.uint64(1)).astype(bool))
        return key.view(np.int64), bits.view(np.int64)

    @F.pandas_udf(DEALT)
    def of_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keys(hashes) for hashes in batch], columns=["bands", "sketch"])

    return of_batch(runs)


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether two sketches agree as often as those of similar texts do.

    Bits of a register agree if its runs do, and half the time if they don't.
    """
    expected = SKETCH_BITS * (1 + similarity) / 2
    deviation = (SKETCH_BITS * (1 - similarity ** 2) / 4) ** 0.5
    differing = sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64))
    return differing <= SKETCH_BITS - expected + SLACK * deviation


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets of five-word runs are similar enough."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), F.col("runs").alias(f"runs_{name}"),
                            F.col("n_runs").alias(f"n_{name}"))

    total = F.col("n_a") + F.col("n_b")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
            .where(shared * (1 + similarity) >= similarity * total).select(pairs.columns))


def near_duplicate_classes(docs: DataFrame, scratch: Scratch, similarity: float = 0.8,
                           text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, class_id, same_text_id) for every row of docs.

    class_id is the least id among the documents linked by similar texts,
    same_text_id the least id among those with the very same words.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.lower(F.col(text)).alias("text"))
    hashed = docs.select("doc_id", F.explode(F.array(let(words(F.col("text")), lambda tokens: (
        F.struct(F.unhex(F.md5(F.array_join(tokens, " "))).alias("content"),
                 run_hashes(tokens, RUN_WORDS).alias("runs")))))).alias("hashed"))
    signed = scratch.keep(hashed.select("doc_id", "hashed.content",
                                        dealt(F.col("hashed.runs")).alias("dealt"))
                          .select("doc_id", "content", "dealt.*"))
    full = signed.where("bands is not null and doc_id is not null")
    groups = scratch.keep(full.groupBy("content").agg(F.min("doc_id").alias("node")))

    one_each = full.join(groups, (full.content == groups.content) & (full.doc_id == groups.node),
                         "left_semi").dropDuplicates(["doc_id", "content"])
    crowded = _crowded(one_each.withColumnRenamed("doc_id", "node"), scratch)
    # The candidates grow with the corpus, so their texts are found by a shuffle.
    named = crowded.select("node").distinct().hint("merge")
    runs = docs.join(named, docs.doc_id == named.node).select(
        "node", run_hashes(words(F.col("text")), RUN_WORDS).alias("runs"))
    texts = scratch.keep(runs.select("node", "runs", F.size(F.array_distinct("runs")).alias("n_runs")))

    pairs = _with_leaders(crowded, similarity, scratch)
    closest = pairs.groupBy("node").agg(F.max_by("other", F.struct("n_shared", "other"))
                                        .alias("other"))
    classes = components(scratch.keep(_verified(_ordered(closest), texts, similarity)), scratch)
    classes = _further(pairs, classes, texts, similarity, scratch)
    dealt_anew = crowded
    for finer in FINER:
        # Up to three members of a bucket have all met.
        apart = _apart(dealt_anew.where("n_members > 3"), classes).select("node")
        dealt_anew = _crowded(texts.join(apart, "node").select(
            "node", dealt(F.col("runs"), *finer).alias("dealt")).select("node", "dealt.*"), scratch)
        if dealt_anew.isEmpty():
            break
        pairs = _with_leaders(dealt_anew, similarity, scratch)
        classes = _further(pairs, classes, texts, similarity, scratch)
    rest = _sharing_runs(_apart(crowded, classes), texts, similarity, scratch)
    classes = _further(rest, classes, texts, similarity, scratch)

    known = scratch.keep(groups.join(classes, "node", "left").select(
        "content", F.col("node").alias("same_text_id"),
        F.coalesce("component", "node").alias("class_id")))
    return signed.select("doc_id", F.when(F.col("bands").isNotNull() & F.col("doc_id").isNotNull(),
                                          F.col("content")).alias("content")).join(
        known, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("same_text_id", "doc_id").alias("same_text_id"))


def _crowded(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(bucket, node, sketch, n_members) for every text of each bucket that holds several."""
    texts = scratch.keep(texts.select("node", "bands", "sketch"))
    shared = (texts.select(F.explode("bands").alias("bucket")).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n_members")).where("n_members > 1"))
    return scratch.keep(texts.select("node", "sketch", F.explode("bands").alias("bucket"))
                        .join(shared, "bucket"))


def _with_leaders(crowded: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """(node, other, n_shared): members and the two leaders of their buckets with like sketches.

    One leader is the member that meets the most texts over all its buckets. The
    other is the least by node ^ bucket, an order of its own for every bucket, or
    the greatest where the least leads already. In buckets of up to three
    members, leaders are part of every pair.
    """
    order = F.col("node").bitwiseXOR(F.col("bucket"))
    met = crowded.groupBy("node").agg(F.sum("n_members").alias("n_met"))
    member = F.struct("node", "sketch")
    leaders = (
        crowded.join(met, "node").groupBy("bucket").agg(
            F.max_by(member, F.struct("n_met", order)).alias("high"),
            F.min_by(member, order).alias("least"), F.max_by(member, order).alias("greatest"))
        .select("bucket", "high", F.when(F.col("least.node") == F.col("high.node"), F.col("greatest"))
                .otherwise(F.col("least")).alias("low")))
    return scratch.keep(
        crowded.join(leaders, "bucket")
        .select("node", "sketch", F.explode(F.array("low", "high")).alias("leader"))
        .where(F.col("node") != F.col("leader.node"))
        .where(_alike(F.col("sketch"), F.col("leader.sketch"), similarity))
        .groupBy("node", F.col("leader.node").alias("other"))
        .agg(F.count(F.lit(1)).alias("n_shared")))


def _further(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float,
             scratch: Scratch) -> DataFrame:
    """classes, joined where texts of different ones are similar."""
    links = scratch.keep(_verified(_across(_ordered(pairs), classes), texts, similarity))
    if links.isEmpty():
        return classes
    joined = components(links.select(F.col("here").alias("a"), F.col("there").alias("b")).distinct(),
                        scratch)
    moved = joined.select(F.col("node").alias("_from"), F.col("component").alias("_to"))
    return scratch.keep(
        classes.join(moved, F.col("component") == F.col("_from"), "left")
        .select("node", F.coalesce("_to", "component").alias("component"))
        .unionAll(joined.join(classes, "node", "left_anti").select("node", "component")))


def _apart(crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component) of all members of buckets that hold several classes."""
    placed = crowded.join(classes, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("least"),
                                          F.max("component").alias("greatest"))
             .where("least != greatest").select("bucket"))
    return placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct()


def _sharing_runs(members: DataFrame, texts: DataFrame, similarity: float,
                  scratch: Scratch) -> DataFrame:
    """(node, other): members of different classes, with every pair of similar ones.

    All runs have one order. From the first run that two similar texts share, both
    have at least as many runs left as they must share. Of a run's holders, those in its
    largest class need not meet each other, and the others meet all holders, who
    are cut into blocks, so a frequent run is spread over many tasks.
    """
    members = scratch.keep(members)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n_class"))
    held = (texts.join(members.join(sizes, "component"), "node")
            .select("node", "component", "n_class", "n_runs",
                    F.explode(F.array_distinct("runs")).alias("run")))
    # Runs of one class only come first. They lead to no pair, but count as passed.
    common = (held.groupBy("run").agg(
        F.count(F.lit(1)).alias("n_holders"), F.min("component").alias("least"),
        F.max("component").alias("greatest"),
        F.max_by("component", F.struct("n_class", "component")).alias("largest"))
        .where("least != greatest").select("run", "n_holders", "largest"))
    ordered = (held.join(common, "run").groupBy("node", "component", "n_runs")
               .agg(F.sort_array(F.collect_list(F.struct("n_holders", "run", "largest"))).alias("runs")))
    first = scratch.keep(
        ordered.select("node", "component", "n_runs", F.size("runs").alias("n_common"),
                       F.posexplode("runs").alias("place", "held"))
        .select("node", "component", "n_runs", "held.*", (F.col("n_common") - F.col("place")).alias("n_left"))
        .where(F.col("n_left") * (1 + similarity) >= similarity * (F.col("n_runs") + F.col("n_left"))))
    blocks = F.ceil(F.col("n_holders") / BLOCK)
    others = first.select(
        "run", F.pmod(F.xxhash64("node"), blocks).alias("block"), F.col("node").alias("other"),
        F.col("component").alias("component_other"), F.col("n_runs").alias("n_other"),
        F.col("n_left").alias("left_other"))
    return (first.where("component != largest")
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .join(others, ["run", "block"])
            .where("component != component_other and (component_other = largest or node < other)")
            .where(F.least("n_left", "left_other") * (1 + similarity)
                   >= similarity * (F.col("n_runs") + F.col("n_other")))
            .select("node", "other").distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "other").alias("a"),
                        F.greatest("node", "other").alias("b")).distinct()


def _across(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) that lie in different classes, with these as here and there."""
    def place(name: str, component: str) -> DataFrame:
        return classes.select(F.col("node").alias(name), F.col("component").alias(component))

    return (pairs.join(place("a", "here"), "a", "left").join(place("b", "there"), "b", "left")
            .select("a", "b", F.coalesce("here", "a").alias("here"),
                    F.coalesce("there", "b").alias("there")).where("here != there"))


def one_of_each(docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """docs without the documents that are not the first of their class."""
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_copy_id")).distinct()
    return docs.join(copies, docs[doc_id] == F.col("_copy_id"), "left_anti")
