"""URL filters: all wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL, a dot followed by host and path.
`*` stands for any run of characters but slashes, `**` for any run at all. The
globs' characters are laid out as bits of a few machine words. One shift and one
mask per character of the URL then advance every glob, and the URLs of a batch
advance together.

The most specific host rule (the longest) decides; without one, a URL that
matches a blocked glob is blocked and any other is allowed. Null URLs and those
without `://` have an empty host and path and are allowed. Repeated rows, null
ids and extra columns pass through; columns named like a result are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.llm.pieces import text_bytes

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class GlobSet:
    """Globs compiled to masks; bit k of a state means that glob character k is matched."""

    def __init__(self, globs: Sequence[str]):
        states: list[tuple[int | None, str]] = []  # the byte that leads here, the run allowed here
        self.begins, self.ends = [], []
        for glob in globs:
            self.begins.append(len(states))
            states.append((None, ""))
            for part in re.findall(r"\*+|[^*]+", glob):
                if part[0] == "*":
                    states[-1] = (states[-1][0], part[:2])
                else:
                    states += [(byte, "") for byte in part.encode()]
            self.ends.append(len(states) - 1)
        self.words = len(states) // 64 + 1
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for k, (byte, run) in enumerate(states):
            bit = np.uint64(1 << k % 64)
            if byte is not None:
                self.enter[byte, k // 64] |= bit
            if run:
                self.stay[:, k // 64] |= bit
            if run == "*":
                self.stay[ord("/"), k // 64] &= ~bit
        self.start = np.zeros(self.words, np.uint64)
        for k in self.begins:
            self.start[k // 64] |= np.uint64(1 << k % 64)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """A row per text, a column per glob: whether it matches the whole text."""
        content, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, ordered = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for step in range(ordered[0] if len(order) else 0):
            going = np.searchsorted(-ordered, -step)  # texts longer than step come first
            byte = content[begins[:going] + step]
            old = state[:going]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:going] = moved & self.enter[byte] | old & self.stay[byte]
        found = np.empty((len(order), len(self.ends)), bool)
        for column, k in enumerate(self.ends):
            found[order, column] = state[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)
        return found


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]],
                blocked_globs: Sequence[str] = (), url: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict of each URL.

    rules are (verdict, host and path), such as ("block", "example.com/en/"):
    the host and its subdomains, and paths that start like the rule's.
    """
    names = ("host", "path", "rule", "verdict")
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    globs = [f"*.{rule}**" for _, rule in ordered] + list(blocked_globs)
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    located = (pages.drop(*names)
               .withColumn("host", F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")),
                                               UPPER, LOWER))
               .withColumn("path", F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))))
    schema = T.StructType([*located.schema.fields, T.StructField("rule", T.StringType()),
                           T.StructField("verdict", T.StringType())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobSet(globs)
        texts = np.array([rule for _, rule in ordered] + [None], object)
        verdicts = np.array([verdict for verdict, _ in ordered] + ["allow", "block"], object)
        for batch in batches:
            canonical = pa.array([f".{host}{path}" for host, path in zip(
                batch.column("host").to_pylist(), batch.column("path").to_pylist())], pa.string())
            found = automaton.matches(canonical)
            by_rule, by_glob = found[:, :len(ordered)], found[:, len(ordered):]
            first = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ordered else 0,
                             len(ordered))
            verdict = np.where((first == len(ordered)) & by_glob.any(axis=1), len(ordered) + 1, first)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts[first], pa.string()),
                 pa.array(verdicts[verdict], pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return located.mapInArrow(judged, schema)
