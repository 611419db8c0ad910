"""Texts cut into pieces that repeat, so that each distinct piece is encoded once.

Words follow a steep frequency curve. The pieces that a corpus repeats are counted
and encoded once, spread over all tasks, and every task gets the most frequent of
them as flat arrays. The pieces of a batch are found and looked up with array
operations, and only those that are not among them are encoded in place.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch

# Most pieces that all tasks are sent, which take about 50 bytes each.
SHARED_PIECES = 500_000
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x0A]] = True
# Bytes that surely begin a character that is not white space. 0xC2 and
# 0xE1-0xE3 begin the white space outside ASCII, among others.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = True
SOLID[0xC3:0xF5] = True
SOLID[[0xE1, 0xE2, 0xE3]] = False
ALPHANUMERIC = np.array([chr(byte).isalnum() and byte < 128 for byte in range(256)])
STOPS = np.zeros(256, bool)
STOPS[[ord("."), ord(",")]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Neighbouring texts of at most so many bytes together, or one longer text.

    Work on a slice takes several times its size in memory.
    """
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while True:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield column.slice(start, end - start)
        if end >= len(column):
            return
        start = end


def distinct_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all pieces, where each text's codes begin, and the pieces.

    A piece begins at a text's start, at each space or line feed before a
    character that is not white space, and at a full stop or comma after a
    letter or digit.
    """
    content, starts = text_bytes(column)
    cut = np.zeros(len(content) + 1, bool)
    if len(content) > 1:
        cut[:-2] = SPACES[content[:-1]] & SOLID[content[1:]]
        cut[1:-1] |= ALPHANUMERIC[content[:-1]] & STOPS[content[1:]]
    cut[starts] = True
    at = np.flatnonzero(cut)
    if at[-1] != len(content):
        at = np.append(at, len(content))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [
        None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(content))])
    coded = pieces.dictionary_encode()
    return (coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(at, starts),
            coded.dictionary)


def gather(flat: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """flat[offsets[c]:offsets[c + 1]] for every code c, joined, and where each begins."""
    lengths = np.diff(offsets)[codes]
    begins = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=begins[1:])
    index = np.arange(begins[-1]) + np.repeat(offsets[:-1][codes] - begins[:-1], lengths)
    return flat[index], begins


def packed(ids: list[int]) -> bytes:
    """Ids as 32-bit integers, which take a fraction of a list's memory."""
    return array("i", ids).tobytes()


def unpacked(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all packed parts in one array, and where each part begins."""
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(one) for one in parts], out=offsets[1:])
    return np.frombuffer(b"".join(parts), np.int32), offsets // 4


class Lexicon:
    """Pieces and their ids in flat arrays."""

    def __init__(self, pieces: pa.Array, ids: list[bytes]):
        self.pieces = pieces
        self.flat, self.offsets = unpacked(ids)

    def ids(self, pieces: pa.Array,
            encode: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces in one array, and where each piece's begin.

        encode gives the packed ids of pieces that the lexicon lacks.
        """
        # The smaller side is hashed, which is done anew in each call.
        found = pc.index_in(self.pieces, pieces)
        at = np.full(len(pieces), -1, np.int64)
        at[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        new = np.flatnonzero(at < 0)
        flat, offsets = unpacked(encode(pieces.take(pa.array(new)).to_pylist()))
        at[new] = len(self.pieces) + np.arange(len(new))
        return gather(np.concatenate([self.flat, flat]),
                      np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]]), at)


def shared_lexicon(docs: DataFrame, text: str,
                   encode: Callable[[list[bytes]], list[bytes]]) -> Lexicon:
    """The most frequent of the pieces that occur more than once in docs, encoded.

    All texts are counted. A piece that is left out costs time, never a result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                codes, _, pieces = distinct_pieces(part)
                yield pa.RecordBatch.from_arrays(
                    [pieces.cast(pa.binary()), pa.array(np.bincount(codes, minlength=len(pieces)))],
                    ["piece", "n"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(encode(batch.column(0).to_pylist()), pa.binary())],
                ["piece", "ids"])

    scratch = Scratch(docs.sparkSession, "pieces")
    counts = scratch.keep(docs.select(text).mapInArrow(counted, "piece binary, n bigint")
                          .groupBy("piece").agg(F.sum("n").alias("n")).where("n > 1"))
    # Pieces by frequency, in steps of a ninth: a few hundred rows.
    step = F.floor(6 * F.log2("n"))
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    room, least = SHARED_PIECES, None
    for row in steps:
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    if least is None:
        return Lexicon(pa.array([], pa.large_binary()), [])
    known = counts.where(step >= least).select("piece").mapInArrow(
        encoded, "piece binary, ids binary").toArrow()
    return Lexicon(known.column("piece").combine_chunks().cast(pa.large_binary()),
                   known.column("ids").to_pylist())
