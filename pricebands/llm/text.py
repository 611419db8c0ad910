"""Column expressions on words, shared by the operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank texts."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return (F.when(trimmed != "", F.split(trimmed, BLANK_RUN))
            .otherwise(F.array().cast("array<string>")))


def run_hashes(tokens: Column, size: int) -> Column:
    """64-bit hashes of all runs of `size` neighbouring tokens, in order.

    Fewer tokens than `size` give one hash of them all, no tokens give none.
    """
    def hashed(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        return (F.when(F.size(hashes) >= size, runs)
                .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
                .otherwise(F.array().cast("array<bigint>")))

    return let(F.transform(tokens, lambda token: F.xxhash64(token)), hashed)
