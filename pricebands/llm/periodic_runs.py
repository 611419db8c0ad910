"""Stretches of a text that repeat with a period, found by block convolution.

A run is a stretch of words with smallest period q, at least two periods and
`least` words long, that no neighbouring word extends. The words of many texts
are searched together, as one long sequence of numbers. If a run's period lies
between 2b and 4b, one of the blocks of b words that start at multiples of b
comes again, one period later, within the run. So for every power of two b, each
block is moved along the words 2b to 4b after it. The sum of squared differences
comes from a number-theoretic transform, in whole numbers modulo a prime. Where
it is zero, the distance is a seed: the words are compared and the stretch is
extended to both sides. Periods under 32 are compared directly.

A block within a run of a short period comes again at many distances. Only the
distances at which the ends of two such runs meet can be the period of a longer
run, so the others are left out, and a million equal words take no longer than
others.

Null and blank texts have no words and no runs. Rows are searched one by one, so
repeated rows, null ids and extra columns pass through; existing columns named
like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricebands.llm.pieces import slices, text_bytes

LEAST_WORDS = 12
# Periods below this are compared directly; the least block has half of it.
DIRECT = 32
PRIME, ROOT = 5 * 2 ** 25 + 1, 3
# Numbers that are transformed at once.
AT_ONCE = 1 << 16
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False)
                                 for name in ("start", "length", "period")]), False)


def reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime; a division by a constant is quicker than a remainder."""
    multiple = x // np.uint64(PRIME)
    multiple *= np.uint64(PRIME)
    return np.subtract(x, multiple, out=multiple)


@cache
def powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of this order, as a column."""
    step = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    found = np.ones(1, np.uint64)
    while len(found) < size // 2:
        found = np.concatenate([found, reduced(found * np.uint64(pow(step, len(found), PRIME)))])
    return found[:, None]


def transform(columns: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, in bit-reversed order."""
    size, most = len(columns), 1
    while size > 1:
        upper, lower = columns.reshape(-1, 2, size // 2, columns.shape[1]).swapaxes(0, 1)
        turned = reduced((upper + np.uint64(most * PRIME) - lower) * powers(size, False))
        upper += lower
        lower[...] = turned
        most *= 2  # values stay below this many times the prime
        if most > 128:
            columns, most = reduced(columns), 1
        size //= 2
    return reduced(columns)


def restore(columns: np.ndarray) -> np.ndarray:
    """Undoes transform, but for a factor of the columns' length."""
    size = 2
    while size <= len(columns):
        upper, lower = columns.reshape(-1, 2, size // 2, columns.shape[1]).swapaxes(0, 1)
        turned = reduced(lower * powers(size, True))
        lower[...] = upper + np.uint64(PRIME) - turned
        upper += turned
        size *= 2
    return reduced(columns)


def recurrences(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that come again 2 to 4 blocks later.

    values lie below the prime. A block that differs passes with a probability
    of one in the prime; one that comes again is never missed.
    """
    n_blocks = len(values) // block
    padded = np.zeros((n_blocks + 6) * block, np.uint64)
    padded[:len(values)] = values
    squares = np.concatenate([[0], np.cumsum(reduced(padded * padded), dtype=np.uint64)])
    squares = np.append(reduced(squares[block:] - squares[:-block]), np.zeros(block - 1, np.uint64))
    grid, squares = padded.reshape(-1, block).T, squares.reshape(-1, block).T
    width = max(1, AT_ONCE // (2 * block))
    starts, distances = [], []
    for first in range(0, n_blocks, width):
        last = min(first + width, n_blocks)
        blocks = np.zeros((2 * block, last - first), np.uint64)
        blocks[:block] = grid[::-1, first:last]
        windows = np.concatenate([grid[:, first + 2:last + 3], grid[:, first + 3:last + 4]])
        blocks, windows = transform(blocks), transform(windows)
        for gap in (2, 3):
            products = restore(reduced(blocks * windows[:, gap - 2:gap - 2 + last - first]))
            both = squares[0, first:last] + squares[:, first + gap:last + gap]
            at, which = np.nonzero(reduced(both * np.uint64(2 * block))
                                   == reduced(products[block - 1:2 * block - 1] * np.uint64(2)))
            starts.append((first + which) * block)
            distances.append(gap * block + at)
    return np.concatenate(starts), np.concatenate(distances)


class Runs:
    """The runs found so far in a sequence, and which of them covers each place."""

    def __init__(self, words: np.ndarray, least: int):
        self.words, self.least = words, least
        self.found: dict[tuple[int, int], int] = {}
        self.start = np.full(len(words), -1)
        self.end = np.full(len(words), -1)
        self.period = np.zeros(len(words), np.int64)

    def add(self, start: int, same: int, period: int) -> None:
        """Note that `same` words from start on are equal to those a period later."""
        end = start + same + period
        # A shorter period of the same stretch was found before.
        if same >= max(period, self.least - period) and (start, end) not in self.found:
            self.found[start, end] = period
            self.start[start:end], self.end[start:end] = start, end
            self.period[start:end] = period

    def compare(self, period: int) -> None:
        """Add all stretches of one period."""
        unequal = np.flatnonzero(self.words[period:] != self.words[:-period])
        unequal = np.concatenate([[-1], unequal, [max(len(self.words) - period, 0)]])
        same = np.diff(unequal) - 1
        for at in np.flatnonzero(same >= max(period, self.least - period)):
            self.add(int(unequal[at]) + 1, int(same[at]), period)

    def useful(self, starts: np.ndarray, distances: np.ndarray, block: int) -> np.ndarray:
        """Which recurrences may belong to a run that is not known yet."""
        later = starts + distances

        def inside(at: np.ndarray) -> np.ndarray:
            return (self.end[at] >= at + block) & (2 * self.period[at] <= block)

        known = inside(starts) & inside(later)
        meet = ((self.end[later] - self.end[starts] == distances)
                | (self.start[later] - self.start[starts] == distances)
                | (self.start[later] <= self.end[starts])) & (self.start[later] != self.start[starts])
        return ~known | meet

    def _same(self, at: int, distance: int, step: int) -> int:
        """How many words from `at` on, in steps of 1 or -1, equal those at a distance."""
        count, chunk = 0, 32
        while True:
            near = self.words[at:at + chunk] if step > 0 else self.words[max(at + 1 - chunk, 0):at + 1]
            if step > 0:
                far = self.words[at + distance:at + distance + chunk]
                near = near[:len(far)]
            else:
                far = self.words[max(at + 1 - chunk, 0) + distance:at + 1 + distance]
            unequal = (near != far)[::step]
            if unequal.any():
                return count + int(unequal.argmax())
            count += len(unequal)
            if len(unequal) < chunk:
                return count
            at += step * chunk
            chunk *= 2

    def extend(self, starts: np.ndarray, distances: np.ndarray) -> None:
        """Add the stretches around recurrences."""
        done, last = 0, -1
        order = np.lexsort([starts, distances])
        for start, distance in zip(starts[order].tolist(), distances[order].tolist()):
            if distance == last and start < done:
                continue
            after = self._same(start, distance, 1)
            before = self._same(start - 1, distance, -1) if start else 0
            self.add(start - before, before + after, distance)
            done, last = start + max(after, 1), distance


def find_runs(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    words numbers the words of all texts in one array, and text k has the words
    from texts[k] to texts[k + 1]. Starts count from the beginning of the array.
    """
    lengths = np.diff(texts)
    # A word has a number of its own in every text, so no run leaves its text.
    own = words + np.repeat(np.arange(len(lengths)) * (int(words.max(initial=0)) + 1), lengths)
    runs = Runs(own, least)
    for period in range(1, min(DIRECT, len(own))):
        runs.compare(period)
    block = DIRECT // 2
    while len(own) and lengths.max() >= 4 * block:
        places = np.flatnonzero(np.repeat(lengths >= 4 * block, lengths))
        starts, distances = recurrences((own[places] % PRIME).astype(np.uint64), block)
        inside = starts + distances + block <= len(places)
        starts, distances = starts[inside], distances[inside]
        inside = places[starts + distances] - places[starts] == distances
        starts, distances = places[starts[inside]], distances[inside]
        useful = runs.useful(starts, distances, block)
        runs.extend(starts[useful], distances[useful])
        block *= 2
    rows = np.array([(start, end - start, period) for (start, end), period in runs.found.items()],
                    np.int64).reshape(-1, 3)
    return rows[np.lexsort([rows[:, 2], rows[:, 0]])]


def search(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repeats."""
    content, begins = text_bytes(texts)
    solid = ~BLANK[content]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = begins[begins < len(content)]
    opens[inner] = solid[inner]
    at = np.flatnonzero(opens)
    first = np.searchsorted(at, begins)  # each text's first word
    offsets = np.append(np.cumsum(solid)[at] - 1, np.count_nonzero(solid))
    letters = content[solid]
    column = pa.Array.from_buffers(pa.large_binary(), len(at), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    words = column.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(words, first, least)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    # Every word is followed by a space, but for the last one kept of a text.
    spaced = np.insert(letters, offsets[1:], 0x20)
    sizes = np.diff(offsets) + 1
    places = np.flatnonzero(kept)
    ends = np.searchsorted(places, first)
    final = places[ends[1:][ends[1:] > ends[:-1]] - 1]
    wanted = np.repeat(kept, sizes)
    wanted[np.cumsum(sizes)[final] - 1] = False
    left = np.where(kept, sizes, 0)
    left[final] -= 1
    stops = np.concatenate([[0], np.cumsum(left)])[first]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(spaced[wanted])])

    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    structs = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
        fields=[pa.field(name, pa.int64(), False) for name in ("start", "length", "period")])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs), collapsed


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, text: str = "text",
                  runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """docs with the runs of each whole text and the text without their repeats.

    runs lists (start, length, period) in words from 0, by start and period. A
    word is left out of collapsed if it lies in a run after the run's first
    period; the others are joined by one space.
    """
    new = (runs, collapsed)
    schema = T.StructType([*[f for f in docs.schema.fields if f.name not in new],
                           T.StructField(runs, RUNS), T.StructField(collapsed, T.StringType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column(text)):
                rows = batch.slice(done, len(part))
                done += len(part)
                found, rest = search(part, least)
                names = [name for name in batch.schema.names if name not in new]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(name) for name in names], found, rest.cast(pa.string())],
                    [*names, *new])

    return docs.mapInArrow(searched, schema)
