"""Incremental line deduplication that can be undone.

A line's key is its text without blanks at both ends and with A-Z in lower
case. An exact table keeps a reference for every long key of every document;
deleting documents adds the opposite references, so counts go back to what they
were. Keys that enough documents hold are active, and lose all their lines but
those of the largest doc_id.

Cuckoo filters, one per shard of keys, hold the fingerprints of active keys.
They tell at once that most lines are not active, so that only texts with a
probable hit are shuffled and checked against the exact table. When keys become
active or stop being so, their fingerprints are inserted or deleted in place.

Null and empty texts are one empty line. Rows that share an id count as one
document, as do rows without an id, which lose every active line that a
document with an id holds. Extra columns stay; `n_lines`, `n_dropped` are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.llm.pieces import slices
from pricebands.llm.scratch import Scratch

BLANKS = b" \t\n\x0b\f\r"
SLOTS = 4
MOST_MOVES = 500
# Most bytes of filters that are sent to every executor; beyond it, every long
# line is checked against the exact table instead.
BROADCAST_BYTES = 64 << 20


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 16-byte digest of the line's key, or None if the key is short."""
    if len(line) < min_chars:
        return None
    key = line.strip(BLANKS).lower()  # lowers A-Z only, as these are bytes
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def values(column: pa.Array) -> Iterator:
    """A column's values one by one, as a list of long texts takes much memory."""
    return (value.as_py() for value in column)


class CuckooFilter:
    """A set of keys as 16-bit fingerprints, each in one of two buckets.

    Keys are pairs of 64-bit halves. A filter that runs full answers yes to
    everything, which costs time but no correctness.
    """

    def __init__(self, table: np.ndarray):
        self.table = table  # buckets x SLOTS; 0 is a free slot

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / SLOTS / 0.8))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last = np.uint64(len(self.table) - 1)
        prints = (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = keys[:, 0] & last
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        return (prints.astype(np.uint64) * np.uint64(0x5BD1E995)) & np.uint64(len(self.table) - 1)

    def _put(self, at: np.uint64, held: np.uint16) -> bool:
        free = np.flatnonzero(self.table[at] == 0)
        if len(free):
            self.table[at, free[0]] = held
        return len(free) > 0

    def insert(self, keys: np.ndarray) -> None:
        random = np.random.default_rng(0)
        for held, first, second in zip(*self._places(keys)):
            if self._put(first, held) or self._put(second, held):
                continue
            at = first
            for _ in range(MOST_MOVES):  # a resident makes room and goes to its other bucket
                slot = random.integers(SLOTS)
                held, self.table[at, slot] = self.table[at, slot], held
                at = at ^ self._jump(held)
                if self._put(at, held):
                    break
            else:
                self.table = np.zeros((0, SLOTS), np.uint16)
                return

    def delete(self, keys: np.ndarray) -> None:
        if not len(self.table):
            return
        for held, first, second in zip(*self._places(keys)):
            for at in (first, second):
                found = np.flatnonzero(self.table[at] == held)
                if len(found):
                    self.table[at, found[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.table):
            return np.ones(len(keys), bool)
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]).any(axis=1)
                | (self.table[second] == prints[:, None]).any(axis=1))


def halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def probable_keys(texts: pa.Array, held: dict[int, CuckooFilter] | None, shards: int,
                  min_chars: int) -> pa.Array:
    """The keys of each text's lines that the filters may hold; all long keys without filters.

    Texts are read one by one and keys are probed by slices, so a large batch takes little memory.
    """
    found = []
    for part in slices(texts):
        keys, ends = [], [0]
        for content in values(part):
            own = {line_key(line, min_chars) for line in (content or "").encode().split(b"\n")}
            own.discard(None)
            keys += own
            ends.append(len(keys))
        hit = np.ones(len(keys), bool)
        if held is not None and keys:
            pairs = halves(keys)
            shard = (pairs[:, 0] & np.uint64(255)) % np.uint64(shards)
            for number in np.unique(shard):
                mine = shard == number
                hit[mine] = held[number].contains(pairs[mine]) if number in held else False
        starts = np.concatenate([[0], np.cumsum(hit)])[ends]
        found.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(
            [keys[at] for at in np.flatnonzero(hit)], pa.binary())))
    return pa.concat_arrays(found)


class LineIndex:
    """References from lines to documents, with filters of the active keys."""

    def __init__(self, scratch: Scratch, min_chars: int = 40, min_docs: int = 5, shards: int = 64):
        # A key's first byte names its shard, so there are 256 at most.
        self.scratch, self.spark = scratch, scratch.spark
        self.min_chars, self.min_docs, self.shards = min_chars, min_docs, shards
        self.references: DataFrame | None = None  # key, doc_id, change
        self.active = self.spark.createDataFrame([], "key binary, keeper bigint")
        self.filters = self.spark.createDataFrame([], "shard int, slots binary")

    def insert(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> None:
        """Add the lines of new documents."""
        self._change(docs, 1, text, doc_id)

    def delete(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> None:
        """Take back the lines of documents that were inserted with these texts."""
        self._change(docs, -1, text, doc_id)

    def _change(self, docs: DataFrame, change: int, text: str, doc_id: str) -> None:
        min_chars = self.min_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = [], []
                for name, content in zip(*map(values, batch.columns)):
                    own = {line_key(line, min_chars) for line in (content or "").encode().split(b"\n")}
                    own.discard(None)
                    found += own
                    ids += [name] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()),
                                                  pa.array(ids, pa.int64())], ["key", "doc_id"])

        own = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
        added = self.scratch.keep(own.mapInArrow(keys, "key binary, doc_id bigint")
                                  .withColumn("change", F.lit(change)))
        self.references = added if self.references is None else self.references.unionAll(added)
        held = self.references
        if held is not added:
            held = held.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0")
        counted = held.groupBy("key").agg(
            F.count_distinct(F.coalesce("doc_id", F.lit(-1 << 63))).alias("n_docs"),
            F.max("doc_id").alias("keeper"))
        before, self.active = self.active, self.scratch.keep(
            counted.where(F.col("n_docs") >= self.min_docs).select("key", "keeper"))
        self._update_filters(before)

    def _update_filters(self, before: DataFrame) -> None:
        """Insert the keys that became active, delete those that stopped being so."""
        shards = self.shards
        changes = (self.active.select("key", F.lit(True).alias("now"))
                   .join(before.select("key", F.lit(True).alias("old")), "key", "full")
                   .where("now is null or old is null")
                   .select((F.conv(F.hex(F.substring("key", 1, 1)), 16, 10) % shards).cast("int")
                           .alias("shard"),
                           "key", F.coalesce("now", F.lit(False)).alias("enters")))

        def updated(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            enters = halves(list(new.key[new.enters]))
            held = (CuckooFilter(np.frombuffer(old.slots[0], np.uint16).reshape(-1, SLOTS).copy())
                    if len(old) else CuckooFilter.sized(2 * len(enters)))
            held.delete(halves(list(new.key[~new.enters])))
            if len(held.table):
                held.insert(enters)
            return pd.DataFrame({"shard": [key[0]], "slots": [held.table.tobytes()]})

        self.filters = self.scratch.keep(
            self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(updated, "shard int, slots binary"))

    def deduplicate(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """docs without the lines that another document keeps, with n_lines and n_dropped."""
        docs = docs.drop("n_lines", "n_dropped")
        size = self.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        sent = ({row.shard: bytes(row.slots) for row in self.filters.collect()}
                if size <= BROADCAST_BYTES else None)
        filters, shards, min_chars = self.spark.sparkContext.broadcast(sent), self.shards, self.min_chars

        @F.arrow_udf("array<binary>")
        def probable(texts: pa.Array) -> pa.Array:
            """The keys of a text's lines that the filters may hold."""
            held = filters.value and {shard: CuckooFilter(np.frombuffer(
                slots, np.uint16).reshape(-1, SLOTS)) for shard, slots in filters.value.items()}
            return probable_keys(texts, held, shards, min_chars)

        probed = docs.withColumn("_keys", probable(F.col(text)))
        held = (probed.select(F.col(doc_id).alias("_drop_id"), F.explode("_keys").alias("key"))
                .join(self.active, "key")
                .where(F.col("keeper").isNotNull() & ~F.col("_drop_id").eqNullSafe(F.col("keeper"))))
        # The texts with hits grow with the corpus and meet their keys by a shuffle.
        drops = self.scratch.keep(held.groupBy("_drop_id").agg(
            F.collect_set("key").alias("_drops"))).hint("merge")
        hit = probed.where(F.size("_keys") > 0).join(
            drops, F.col(doc_id).eqNullSafe(F.col("_drop_id")), "left").drop("_drop_id", "_keys")
        missed = (probed.where(F.size("_keys") == 0).drop("_keys")
                  .withColumn("n_lines", F.size(F.split(F.coalesce(text, F.lit("")), "\n"))
                              .cast("bigint"))
                  .withColumn("n_dropped", F.lit(0).cast("bigint")))
        schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()),
                               T.StructField("n_dropped", T.LongType())])

        def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for part in slices(batch.column(text)):
                    yield rewritten_slice(batch.slice(done, len(part)))
                    done += len(part)

        def rewritten_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, n_lines, n_dropped = [], [], []
            for content, drop in zip(values(batch.column(text)), values(batch.column("_drops"))):
                lines, gone = (content or "").split("\n"), set(drop or ())
                kept = [line for line in lines
                        if not gone or line_key(line.encode(), min_chars) not in gone]
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                texts.append(content if len(kept) == len(lines) else "\n".join(kept))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "_drops"}
            columns |= {text: pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                        "n_dropped": pa.array(n_dropped, pa.int64())}
            return pa.RecordBatch.from_pydict({f.name: columns[f.name] for f in schema.fields})

        return hit.mapInArrow(rewritten, schema).unionByName(missed)
