"""Byte-level byte-pair encoding and decoding with given merge ranks.

Encoding merges the neighbouring pair of least rank, leftmost first, until no
pair is in the vocabulary. The pairs wait in one bucket per rank, and a bitmap
of three levels marks the buckets in use: the lowest set bit on each level
leads to the next rank. A merge leaves its neighbours' old entries in the
queue, and they are skipped when their turn comes. A run of a million letters
without a space therefore takes time in proportion to its length.

Null texts are empty and have no ids. Special tokens are ordinary text. Rows
are encoded one by one, so repeated rows, null ids and extra columns pass
through; existing columns named like the new one are replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricebands.llm.pieces import Lexicon, distinct_pieces, gather, packed, shared_lexicon, slices

# How texts are cut before merging; no merge crosses these matches.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """A bucket of positions per rank, and a bitmap of the ranks in use.

    A bit of `low` stands for a rank, one of `middle` for 64 ranks with a bit
    set, and one of the top word for 64 of those.
    """

    def __init__(self, size: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * (size // 64 + 1)
        self.middle = [0] * (size // 4096 + 1)


def merge(word: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The ids of one word. The queue must be empty and is left empty."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after = list(range(1, size + 1))  # where the next part begins
    before = list(range(-1, size - 1))
    waiting = [-1] * size  # rank of the pair that begins here
    buckets, low, middle, top = queue.buckets, queue.low, queue.middle, 0
    pairs = zip(range(size - 1), range(2, size + 1))
    while True:
        for start, end in pairs:
            waiting[start] = rank = ranks.get(word[start:end], -1)
            if rank in buckets:
                heappush(buckets[rank], start)
            elif rank >= 0:
                buckets[rank] = [start]
                low[rank >> 6] |= 1 << (rank & 63)
                middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                top |= 1 << (rank >> 12)
        if not top:
            break
        block = (top & -top).bit_length() - 1
        bits = middle[block]
        block = (block << 6) + (bits & -bits).bit_length() - 1
        bits = low[block]
        rank = (block << 6) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            low[block] = bits = bits & bits - 1
            if not bits:
                middle[block >> 6] = bits = middle[block >> 6] & middle[block >> 6] - 1
                if not bits:
                    top &= top - 1
        pairs = []
        if waiting[at] != rank:
            continue  # one of its parts has been merged since
        gone = after[at]
        after[at] = end = after[gone]
        waiting[at] = waiting[gone] = -1
        if end < size:
            before[end] = at
            pairs.append((at, after[end]))
        if at:
            pairs.append((before[at], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at:after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Encodes pieces of text word by word."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        ranks, queue = self.ranks, self.queue
        return [packed([token for word in self.split(piece.decode())
                        for token in merge(word.encode(), ranks, queue)]) for piece in pieces]

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.Array:
        """The ids of each text as a list."""
        lists = []
        for part in slices(texts):
            codes, starts, pieces = distinct_pieces(part)
            flat, offsets = lexicon.ids(pieces, self.packed_ids)
            ids, begins = gather(flat, offsets, codes)
            lists.append(pa.LargeListArray.from_arrays(begins[starts], ids))
        return pa.concat_arrays(lists).cast(pa.list_(pa.int32()))


class Decoder:
    """The bytes of all tokens in one array."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.offsets = np.zeros(len(tokens) + 1, np.int64)
        np.cumsum([len(token) for token in tokens], out=self.offsets[1:])
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, column: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        codes, starts = list_values(column)
        content, begins = gather(self.flat, self.offsets, codes)
        return pa.Array.from_buffers(pa.large_binary(), len(column), [
            None, pa.py_buffer(begins[starts]), pa.py_buffer(content)]).cast(pa.binary())


def _with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [name for name in batch.schema.names if name not in columns]
    return pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], *columns.values()],
                                      [*kept, *columns])


def _schema(docs: DataFrame, columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([*[f for f in docs.schema.fields if f.name not in columns],
                         *[T.StructField(name, kind) for name, kind in columns.items()]])


def encode(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None, packed_ids: bool = False) -> DataFrame:
    """docs with the ids of each whole text as an integer array.

    With packed_ids, they are bytes instead, little-endian 32-bit integers. decoded
    names a column for the bytes that the ids stand for, decoded in the same pass.

    The ranks are read here and sent to the executors once, as are the ids of
    frequent words. docs is read twice, first to find these words.
    """
    context = docs.sparkSession.sparkContext
    ranks = read_ranks(ranks_file)
    encoder = context.broadcast(Encoder(ranks))
    lexicon = context.broadcast(
        shared_lexicon(docs, text, lambda pieces: encoder.value.packed_ids(pieces)))
    decoder = context.broadcast(Decoder(ranks)) if decoded else None
    columns = {ids: T.BinaryType() if packed_ids else T.ArrayType(T.IntegerType()),
               **({decoded: T.BinaryType()} if decoded else {})}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(text)):
                rows = batch.slice(done, len(part))
                done += len(part)
                found = encoder.value.encode(part, lexicon.value)
                new = {ids: as_bytes(found) if packed_ids else found}
                if decoded:
                    new[decoded] = decoder.value.decode(found)
                yield _with_columns(rows, new)

    return docs.mapInArrow(encoded, _schema(docs, columns))


def decode(docs: DataFrame, ranks_file: str, ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """docs with the bytes that each array of ids stands for."""
    decoder = docs.sparkSession.sparkContext.broadcast(Decoder(read_ranks(ranks_file)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_columns(batch, {decoded: decoder.value.decode(batch.column(ids))})

    return docs.mapInArrow(read, _schema(docs, {decoded: T.BinaryType()}))


def as_bytes(column: pa.Array) -> pa.Array:
    """Lists of ids as little-endian 32-bit integers."""
    values, starts = list_values(column)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [
        None, pa.py_buffer(4 * starts), pa.py_buffer(values.astype("<i4"))]).cast(pa.binary())


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and where each row begins; null is empty."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.zeros(len(column) + 1, np.int64)
    np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), out=starts[1:])
    return values, starts
