"""Token ids of a corpus in wavelet matrices that can be searched in place.

A wavelet matrix keeps one bit plane per bit of an id. Each plane orders the
ids by the bits above it, so counting set bits leads from a position on one
plane to its position on the next. One file therefore answers which id stands
at a position, how often an id occurs in a range, and where its k-th occurrence
is, without being unpacked.

Files are Parquet, one per partition, so they lie in any store that Spark can
write to. Each row is a segment: the ids of neighbouring documents, at most
SEGMENT_TOKENS of them unless one document is longer. Documents come in
ascending doc_id order, null ids first and equal ids by text.

Null texts are empty and hold only the end id. Extra columns are not stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricebands.llm.pieces import Lexicon, distinct_pieces, gather, packed, shared_lexicon, slices

SEGMENT_TOKENS = 1 << 22
BLOCK_BYTES = 64
# Pieces per call of the tokenizer, whose results take a kilobyte each.
AT_ONCE = 1_000
SEGMENT = """part int, segment int, part_start bigint, doc_ids array<bigint>, doc_ends array<bigint>,
    n_tokens bigint, planes array<binary>, ranks array<binary>"""


class WaveletMatrix:
    """A sequence of ids as bit planes, the highest bit first."""

    def __init__(self, size: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.size, self.planes, self.ranks = size, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks = [], []
        for level in reversed(range(bits)):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            blocks = np.zeros(len(plane) // BLOCK_BYTES + 2, np.uint32)
            np.cumsum(np.add.reduceat(np.bitwise_count(plane), np.arange(
                0, len(plane), BLOCK_BYTES), dtype=np.uint32) if len(plane) else [],
                out=blocks[1:1 + -(-len(plane) // BLOCK_BYTES)])
            blocks[1 + -(-len(plane) // BLOCK_BYTES):] = ones.sum()
            planes.append(plane)
            ranks.append(blocks)
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before a position."""
        block = at // (8 * BLOCK_BYTES)
        first, last = block * BLOCK_BYTES, at // 8
        plane = self.planes[level]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[first:last]).sum())
        return count + (int(plane[last]) & (1 << at % 8) - 1).bit_count() if at % 8 else count

    def _step(self, level: int, at: int, bit: int) -> int:
        """Where the ids before `at` that have this bit end on the next plane."""
        ones = self._ones(level, at)
        return self.size - int(self.ranks[level][-1]) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> at % 8 & 1
            found = found << 1 | bit
            at = self._step(level, at, bit)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            bit = token >> len(self.planes) - 1 - level & 1
            start, end = self._step(level, start, bit), self._step(level, end, bit)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in a range of positions."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """The position of an id's k-th occurrence, counted from 0; -1 if it has fewer."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            return -1
        at = first + k
        for level in reversed(range(len(self.planes))):
            zeros = self.size - int(self.ranks[level][-1])
            bit = at >= zeros
            wanted = at - zeros if bit else at
            low, high = 0, self.size  # the last position with `wanted` such bits before it
            while low < high:
                middle = (low + high + 1) // 2
                ones = self._ones(level, middle)
                if (ones if bit else middle - ones) <= wanted:
                    low = middle
                else:
                    high = middle - 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        found = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            before = np.empty_like(found)
            before[np.flatnonzero(~ones)] = found[:zeros]
            before[np.flatnonzero(ones)] = found[zeros:] | np.uint32(1 << level)
            found = before
        return found


class WordEncoder:
    """Encodes batches of texts; for tokenizers that drop white space.

    Their words don't depend on each other, so each distinct one is encoded once.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        # Some vocabularies mark the ids that end a word.
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if mark and token.endswith(mark)]] = True

    def packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece; special tokens are ordinary text."""
        # Spark keeps every core busy. The tokenizer's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer.encode_special_tokens = True  # not kept when the encoder is sent
        found = []
        for start in range(0, len(pieces), AT_ONCE):
            texts = [piece.decode() for piece in pieces[start:start + AT_ONCE]]
            words = [at for at, text in enumerate(texts) if text.strip().isalpha()]
            joined = self._joined_words([texts[at] for at in words])
            ids = dict(zip(words, joined)) if joined else {}
            others = [at for at in range(len(texts)) if at not in ids]
            ids.update(zip(others, (packed(one.ids) for one in self.tokenizer.encode_batch_fast(
                [texts[at] for at in others], add_special_tokens=False))))
            found += [ids[at] for at in range(len(texts))]
        return found

    def _joined_words(self, words: list[str]) -> list[bytes] | None:
        """The packed ids of each word, encoded as one text, which takes half the time.

        None if the tokenizer finds another number of words, as it may cut some of them.
        """
        one = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0]
        ids = packed(one.ids)
        ends = 4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, np.int32)]) + 4
        if len(ends) != len(words):
            return None
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> Iterator[np.ndarray]:
        """The ids of each text with the end id."""
        for part in slices(texts):
            codes, starts, pieces = distinct_pieces(part)
            flat, offsets = lexicon.ids(pieces, self.packed_ids)
            ids, begins = gather(flat, offsets, codes)
            ends = begins[starts]
            ids = np.insert(ids, ends[1:], self.end_id)
            starts = ends + np.arange(len(ends))
            yield from (ids[a:b] for a, b in zip(starts, starts[1:]))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every whole text and write the segments to a new folder.

    docs is read twice, first to find the frequent words.
    """
    word_encoder = WordEncoder(tokenizer_file, end_id)
    bits = max(word_encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
    encoder = docs.sparkSession.sparkContext.broadcast(word_encoder)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        shared_lexicon(docs, text, lambda pieces: encoder.value.packed_ids(pieces)))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        names, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(parts).astype(np.uint16 if bits <= 16 else np.uint32)
            matrix = WaveletMatrix.build(ids, bits)
            ends = np.cumsum([len(one) for one in parts])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()),
                "part_start": [start], "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "doc_ends": pa.array([ends], pa.list_(pa.int64())), "n_tokens": [len(ids)],
                "planes": [[plane.tobytes() for plane in matrix.planes]],
                "ranks": [[ranks.tobytes() for ranks in matrix.ranks]]})

        for batch in batches:
            encoded = encoder.value.encode(batch.column(1), lexicon.value)
            for name, one in zip(batch.column(0).to_pylist(), encoded):
                if parts and size + len(one) > SEGMENT_TOKENS:
                    yield packed()
                    names, parts, number, start, size = [], [], number + 1, start + size, 0
                names.append(name)
                parts.append(one)
                size += len(one)
        if parts:
            yield packed()

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENT).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in written files.

    start counts the ids of all documents before it. token_ids is binary,
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    # One row per partition: the ids in all partitions before it.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select(F.col("part").alias("_part"), F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                planes = [np.frombuffer(plane.as_buffer(), np.uint8) for plane in segment["planes"]]
                ranks = [np.frombuffer(one.as_buffer(), np.uint32) for one in segment["ranks"]]
                ids = WaveletMatrix(segment["n_tokens"].as_py(), planes, ranks).ids()
                ends = segment["doc_ends"].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.append(starts, ends[-1]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [segment["doc_ids"].values, pa.array(starts + segment["first"].as_py()),
                     tokens.cast(pa.binary())], ["doc_id", "start", "token_ids"])

    return (segments.join(before, F.col("part") == F.col("_part"))
            .select((F.col("before") + F.col("part_start")).alias("first"), "n_tokens", "doc_ids",
                    "doc_ends", "planes", "ranks")
            .mapInArrow(documents, "doc_id bigint, start bigint, token_ids binary"))
