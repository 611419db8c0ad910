"""Periodic runs, conversation trees and linked vectors against plain-Python versions.

All texts, conversations and vectors are made up.
"""

from __future__ import annotations

import random

import plain
import pytest
from pyspark.sql import functions as F

from pricebands.llm import prefix_tree, vector_join
from pricebands.llm.periodic_runs import periodic_runs
from pricebands.llm.prefix_tree import prefix_tree as tree_of
from pricebands.llm.scratch import Scratch


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


def repeating(seed: int, size: int, letters: int) -> list[str]:
    """Words with a few stretches that repeat with a period."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(letters)}" for _ in range(size)]
    for _ in range(4):
        start, period = rng.randrange(size), rng.randint(1, size // 3)
        for k in range(start, min(size, start + rng.randint(2, 5) * period)):
            words[k] = words[start + (k - start) % period]
    return words


def test_runs_of_repeating_odd_and_long_texts(spark):
    texts = [None, "", " \n\t", "one", "la " * 11, "la\n" * 12, "é ü\t" * 500, "x" * 2_000_000,
             "la " * 300_000, " ".join(f"w{k}" for k in range(50_000)) + " end" * 12,
             "b" + " a b" * 9 + " b a" * 9,
             *[" ".join(repeating(k, 40 + 60 * k, 2 + 5 * (k % 4))) for k in range(16)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn(
        "runs", F.lit("replaced"))
    found = {row.doc_id: row for row in periodic_runs(docs.unionAll(docs)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = plain.WORD.findall(text or "")
        runs = [tuple(run) for run in found[k].runs]
        if len(words) > 10_000:
            assert runs == [(0 if k == 8 else 50_000, 300_000 if k == 8 else 12, 1)]
            continue
        assert runs == plain.periodic_runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[k].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_runs_of_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("chunk_turns, list_ids", [(1000, 10_000), (2, 3)])
def test_conversation_tree(spark, scratch, monkeypatch, chunk_turns, list_ids):
    monkeypatch.setattr(prefix_tree, "CHUNK_TURNS", chunk_turns)
    monkeypatch.setattr(prefix_tree, "LIST_IDS", list_ids)
    rng = random.Random(1)
    made = {k: [("user" if d % 2 else "", f"turn {rng.randrange(2)}") for d in range(rng.randrange(9))]
            for k in range(-5, 60)}
    rows = [(k, None if d == 0 else d, role or None, text, "clash")
            for k, turns in made.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "clash")],
                                  "conv_id bigint, turn bigint, role string, text string, node string")
    ids = spark.createDataFrame([(k,) for k in made], "conv_id bigint")
    assert (sorted(map(tuple, tree_of(turns, scratch, ids).collect()), key=str)
            == sorted(plain.prefix_tree(made), key=str))


def test_tree_without_conversations(spark, scratch):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert tree_of(none, scratch).count() == 0


def test_linked_vectors(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_join, "TILE_ROWS", 8)
    monkeypatch.setattr(vector_join, "INTERVAL_BYTES", 512)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    vectors = [[x + rng.gauss(0, 0.25) for x in centres[k % 12]] for k in range(150)]
    vectors += [centres[0]] * 20 + [[2 * x for x in centres[0]], [1.0, 2.0], [1.0, 2.1], [], None,
                                    [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn(
        "content", F.lit("clash"))
    found = vector_join.similar_vectors(df, scratch)
    assert sorted(map(tuple, found.collect())) == plain.vector_links(rows)


def test_vectors_without_ids_or_rows(spark, scratch):
    df = spark.createDataFrame([(None, [1.0]), (None, [1.0]), (3, [1.0]), (3, [1.0])],
                               "vec_id bigint, embedding array<float>")
    found = vector_join.similar_vectors(df, scratch).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 1, 3, True)] * 2 + [(None, 0, None, True)] * 2
    assert vector_join.similar_vectors(df.where("false"), scratch).count() == 0
