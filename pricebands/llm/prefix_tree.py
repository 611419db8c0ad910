"""The tree of shared beginnings of conversations.

A node is a sequence of turns that one or more conversations begin with. Every
turn gets a signature of the conversation up to it: the sums of hashes of each
turn with its depth, 128 bits in all. Identical conversations are one weighted
sequence with a list of the conversations that end there. Sequences that are the
beginning of others are told from leaves by an anti-join, and the weighted
sequences are then aggregated by their prefixes.

The text that a node's subtree stores once instead of many times needs no walk
through the tree. A sequence is weighed by the characters from a node to its end,
less those that it is the first to store, which are always its last ones.

Conversations are cut into chunks by turn number, so one that holds a large share
of all turns is still sorted and summed by many tasks.

Turns without a number come first, and turns of one number are ordered by role
and a digest of their text. Null roles and texts are empty. Rows without a
conversation id are left out. Repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch

CHUNK_TURNS = 1000
# Conversation ids per row when lists of them are digested.
LIST_IDS = 10_000
# A node with more than a thousandth of all nodes as children is looked up apart.
WIDE = 1000
SUMS = [f"sum{k}" for k in range(4)]


def _node(depth: Column, sums: list[Column]) -> Column:
    depth = depth.cast("bigint")
    return F.struct(F.xxhash64(depth, *sums).alias("x"), F.xxhash64(F.lit(1), depth, *sums).alias("y"))


def _earlier(rows: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Sums over all chunks of a conversation before each chunk, for all but the first."""
    before = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv", "chunk").agg(*[F.sum(column).alias(name)
                                                 for name, column in sums.items()])
    return (totals.select("conv", "chunk", *[F.sum(name).over(before).alias(f"before_{name}")
                                             for name in sums])
            .where(F.col(f"before_{next(iter(sums))}").isNotNull()))


def _signed(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per turn: its depth, node, parent node, characters, and those up to it."""
    turns = scratch.keep(turns)
    inside = Window.partitionBy("conv", "chunk").orderBy("turn", "role", "digest")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.row_number().over(inside) + F.coalesce("before_n", F.lit(0))
    digest = [F.xxhash64("depth", "role", "digest"), F.xxhash64("digest", "role", "depth")]
    halves = [half for one in digest for half in (one.bitwiseAND(0xFFFFFFFF),
                                                  F.shiftrightunsigned(one, 32))]
    own = {**dict(zip(SUMS, halves)), "upto": F.col("chars")}
    rows = (turns.join(_earlier(turns, {"n": F.lit(1)}), ["conv", "chunk"], "left")
            .withColumn("depth", depth)
            .withColumns({f"own_{name}": column for name, column in own.items()})
            .withColumns({name: F.sum(f"own_{name}").over(so_far) for name in own}))
    rows = scratch.keep(rows.drop("turn", "role", "digest", "before_n"))
    before = _earlier(rows, {name: F.col(f"own_{name}") for name in own})
    total = {name: F.col(name) + F.coalesce(f"before_{name}", F.lit(0)) for name in own}
    return scratch.keep(rows.join(before, ["conv", "chunk"], "left").select(
        "conv", "depth", _node(F.col("depth"), [total[name] for name in SUMS]).alias("node"),
        _node(F.col("depth") - 1, [total[name] - F.col(f"own_{name}") for name in SUMS]).alias("parent"),
        "chars", total["upto"].alias("upto")))


def _list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv): the ids in order, joined by commas.

    A list of any length is read in rows of bounded size, as one digest.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if node == (x, y):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield packed(done)
        if node:
            yield packed([(*node, digest.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    lists = ends.groupBy("node.x", "node.y", F.floor(F.col("conv") / LIST_IDS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    return (lists.repartition("x", "y").sortWithinPartitions("x", "y", "part").select("x", "y", "ids")
            .mapInArrow(digested, "x bigint, y bigint, ends_sha256 string")
            .select(F.struct("x", "y").alias("node"), "ends_sha256"))


def prefix_tree(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None,
                conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per node, from the root without turns (depth 0) down.

    conversations may name further conversations, which have no turns. Columns:
    conv_id, the least conversation that begins with the node; depth;
    parent_conv_id, that of the parent; n_convs, how many begin with it;
    n_children; n_leaves, the childless nodes below it or itself; saved_tokens, the
    characters saved by storing each turn of the subtree once; ends_sha256, a
    digest of the ids of the conversations that end there.
    """
    role_of, text_of = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    number = F.col(turn).cast("bigint")
    signed = _signed(turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("bigint").alias("conv"), number.alias("turn"),
        F.coalesce(F.floor(number / CHUNK_TURNS), F.lit(-1 << 62)).alias("chunk"),
        role_of.alias("role"), F.unhex(F.md5(text_of)).alias("digest"),
        F.char_length(text_of).cast("bigint").alias("chars")), scratch)

    root = _node(F.lit(0), [F.lit(0).cast("bigint")] * 4)
    finals = signed.groupBy("conv").agg(F.max(F.struct("depth", "node", "upto")).alias("last"))
    if conversations is not None:
        finals = finals.unionAll(conversations.where(F.col(conv_id).isNotNull()).select(
            F.col(conv_id).cast("bigint"), F.struct(F.lit(0).alias("depth"), root.alias("node"),
                                                    F.lit(0).cast("bigint").alias("upto")))
        ).groupBy("conv").agg(F.max("last").alias("last"))
    finals = scratch.keep(finals.select("conv", "last.*"))
    sequences = finals.groupBy("node").agg(F.min("conv").alias("conv"), F.max("upto").alias("whole"),
                                           F.count(F.lit(1)).alias("weight"))

    firsts = sequences.select("conv", "whole", "weight", F.col("node").alias("last"))
    path = signed.join(firsts, "conv").select(
        "node", "parent", "depth", "chars", "conv", "weight",
        (F.col("whole") - F.col("upto") + F.col("chars")).alias("rest"),
        (F.col("node") == F.col("last")).alias("ends"))
    path = scratch.keep(path.unionAll(firsts.select(
        root, F.lit(None), F.lit(0), F.lit(0), "conv", "weight", "whole", F.col("last") == root)))
    inner = path.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = path.where("ends").select("node", "conv").join(inner, "node", "left_anti")
    nodes = scratch.keep(path.join(leaves.select("conv", F.lit(1).alias("leaf")), "conv", "left")
                         .groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("chars").alias("chars"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("all_chars")))

    # What a sequence is the first to store: the turns of the nodes named after it.
    stored = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("chars").alias("stored"))
    once = path.join(stored, "conv").groupBy("node").agg(
        F.sum(F.least("rest", "stored")).alias("once"))
    children = (nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    tree = scratch.keep(
        nodes.join(once, "node", "left").join(children, "node", "left")
        .join(_list_digests(finals.select("node", "conv")), "node", "left").select(
            "node", "parent", "conv_id", "depth", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (F.col("all_chars") - F.coalesce("once", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    return _with_parents(tree).select(
        "conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")


def _with_parents(tree: DataFrame) -> DataFrame:
    """tree with the conv_id of each node's parent.

    At most WIDE nodes have more than a WIDE-th of all nodes as children. They are
    sent to all tasks, so their children need not meet in one.
    """
    is_wide = F.col("n_children") * WIDE > tree.count()
    of = tree.where("n_children > 0")
    wide = of.where(is_wide).select(F.col("node").alias("parent"), F.col("conv_id").alias("wide_id"))
    others = of.where(~is_wide).select(F.col("node").alias("_key"), F.col("conv_id").alias("other_id"))
    # A child of a wide node is given its own key, which spreads such children.
    known = tree.join(F.broadcast(wide), "parent", "left").withColumn(
        "_parent", F.when(F.col("wide_id").isNull(), F.col("parent")).otherwise(F.col("node")))
    return known.join(others, F.col("_parent") == F.col("_key"), "left").withColumn(
        "parent_conv_id", F.coalesce("wide_id", "other_id"))
