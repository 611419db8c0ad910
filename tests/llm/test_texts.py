"""The text operators against plain-Python versions. All rows are made up."""

from __future__ import annotations

import os
import tracemalloc
from itertools import combinations

import numpy as np
import plain
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricebands.llm import (byte_pairs, decontaminate, jobs, line_dedup, near_duplicates, passages,
                            personal_data, quality, sharding, token_files, url_rules)
from pricebands.llm.scratch import Scratch

SHARED = "this long line stands in many of the documents of this table"
PROSE = " ".join(f"word{k}" for k in range(60))
ODD_TEXTS = [
    None, "", " \n\t", "one", "a b c d", PROSE, PROSE, PROSE.replace("word30", "other"),
    PROSE.upper(), "la la la la la la la la la la la la", "été déjà vu\u00a0là Ünïcode 日本語 " * 4,
    "don't  stop\n\n  we'll go\r\n<|endoftext|> \u2003x e\u0301.", "a" * 3000, "ab" * 1500, "1" * 3000,
    *[f"{SHARED if k % 2 else '  ' + SHARED.upper() + ' '}\nown line {k}" for k in range(6)],
    # Invented addresses and numbers.
    "x@y.zz_b@c.dd.ee@f.gg 1.2.3.4.5.6.7.8 256.1.1.1 4111 1111 1111 1111 4111-1111-1111-1112 "
    "+1 (555) 010-9999 +12", "é@a.b é a@b.c,d@e 007.8.9.10",
]
SCHEMA = "doc_id bigint, text string, source string, shard string, tokens int, node string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 5 else f"host{k % 2}", "x", k, None)
            for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def scratch(spark):
    return Scratch(spark, "test")


def by_id(df, *columns):
    return {row.doc_id: tuple(row[name] for name in columns) for row in df.collect()}


def test_quality_measures(docs):
    found = by_id(quality.measure(docs), *quality.MEASURES)
    assert found == {k: plain.quality(text) for k, text in enumerate(ODD_TEXTS)}


def test_bad_host_rejects_its_good_documents_and_small_hosts_are_spared(spark, scratch):
    good, bad = PROSE, "too short"
    rows = ([("good", good)] * 60 + [("bad", bad)] * 50 + [("bad", good)] * 5
            + [("tiny", bad), ("tiny", good)] + [(None, good)] * 3)
    df = spark.createDataFrame(rows, "source string, text string")
    kept = quality.judge(scratch.keep(quality.measure(df))).where("kept")
    assert {row.source: row["count"] for row in kept.groupBy("source").count().collect()} == {
        "good": 60, "tiny": 1, None: 3}


def test_personal_data_spans(docs, scratch):
    found = by_id(personal_data.find_personal_data(docs, scratch).withColumn(
        "joined", personal_data.joined(F.col("base_spans"))), "joined")
    assert found == {k: (",".join(f"{kind}:{start}:{end}" for start, kind, end in
                                  plain.personal_data(text)),) for k, text in enumerate(ODD_TEXTS)}


def test_term_beside_one_address_is_sanitised_everywhere(spark, scratch):
    texts = [f"w{k}a w{k}b Quimby w{k}c info@quimby.example z{k}a z{k}b the" for k in range(6)]
    texts += ["nobody but quimby, came"] + [f"the plain text {k}" for k in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(df, scratch)
    cut = by_id(found.select("doc_id", personal_data.sanitised(F.col("text"), F.col("spans"))
                             .alias("cut")), "cut")
    assert cut[6] == ("nobody but <term>, came",)
    assert cut[0] == ("w0a w0b <term> w0c <email> z0a z0b the",)
    assert cut[7] == ("the plain text 0",)


def test_line_dedup_and_its_undoing(docs, scratch):
    index = line_dedup.LineIndex(scratch)
    index.insert(docs)
    held = dict(enumerate(ODD_TEXTS))
    found = by_id(index.deduplicate(docs), "n_lines", "n_dropped", "text")
    wanted = plain.line_dedup(held)
    assert {k: (a, b, c or "") for k, (a, b, c) in found.items()} == wanted
    assert sum(dropped for _, dropped, _ in wanted.values()) == 5
    gone = docs.where("doc_id in (15, 16)")
    index.delete(gone)  # four documents with the line are left
    assert all(row.n_dropped == 0 for row in index.deduplicate(docs).collect())
    index.insert(gone)
    assert by_id(index.deduplicate(docs), "n_lines", "n_dropped", "text") == found


def test_probing_lines_holds_few_texts_at_once():
    line = "made up for this test, с буквами из двух байтов "
    texts = pa.array([f"{line}{k}\n" * 50 for k in range(5000)] + [None, "", "short"])
    tracemalloc.start()
    keys = line_dedup.probable_keys(texts, None, 64, 40)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys.value_lengths().to_pylist() == [1] * 5000 + [0] * 3
    assert keys[7].as_py() == [line_dedup.line_key(f"{line}7".encode(), 40)]
    assert peak < 4 << 20  # all texts take over 20 MB


def test_cuckoo_filter_holds_what_was_inserted_and_not_deleted():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (3000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter.sized(2000)
    held.insert(keys[:2000])
    assert held.contains(keys[:2000]).all() and held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert held.contains(keys[1000:2000]).all() and held.contains(keys[:1000]).mean() < 0.01
    full = line_dedup.CuckooFilter.sized(10)
    full.insert(keys)
    assert full.contains(keys).all()


def test_near_duplicates(docs, scratch):
    found = by_id(near_duplicates.near_duplicate_classes(docs, scratch), "class_id")
    assert found == {k: (v,) for k, v in plain.near_duplicates(dict(enumerate(ODD_TEXTS))).items()}


def test_copies_that_resemble_only_their_original_share_its_class(spark, scratch):
    random = np.random.default_rng(6)
    original = [f"word{k}" for k in range(200)]
    texts = [" ".join(original)]
    for copy in range(1000):
        changed = list(original)
        for place in (random.integers(0, 38, 4) + [5, 53, 101, 149]):
            changed[place] = f"own{copy}at{place}"
        texts.append(" ".join(changed))
    df = spark.createDataFrame([(1000 - k, text) for k, text in enumerate(texts)],
                               "doc_id bigint, text string")
    classes = near_duplicates.near_duplicate_classes(df, scratch)
    assert classes.where("class_id = 0").count() == 1001


def test_copies_among_texts_that_share_much_but_too_little(spark, scratch):
    common = " ".join(f"common{k}" for k in range(150))
    texts = {k: f"{common} {' '.join(f'own{k}at{j}' for j in range(30))}" for k in range(80)}
    texts |= {100 + k: texts[k].replace(f"own{k}at20", "changed") for k in range(0, 80, 9)}
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = by_id(near_duplicates.near_duplicate_classes(df, scratch), "class_id")
    assert found == {k: (v,) for k, v in plain.near_duplicates(texts).items()}
    assert len(set(found.values())) == 80


def pairs_among_like_texts() -> dict[int, str]:
    """Texts k and 100 + k share 83 % of their runs, those of different pairs 78 %."""
    common = [f"common{k}" for k in range(150)]
    texts = {}
    for k in range(100):
        own = [f"own{k}at{j}" for j in range(20)]
        texts[k] = " ".join(common + own)
        texts[100 + k] = " ".join(common + [f"new{w}" if j in (5, 10, 15) else w for j, w in enumerate(own)])
    return texts


def test_members_that_meet_no_leader_are_compared_with_each_other(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FINER", ())
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    texts = pairs_among_like_texts()
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = by_id(near_duplicates.near_duplicate_classes(df, scratch), "class_id")
    assert found == {k: (k % 100,) for k in texts}


def test_pairs_that_longer_bands_part_are_linked_all_the_same(spark, scratch, monkeypatch):
    # One band of 128 registers: none of the texts share it.
    monkeypatch.setattr(near_duplicates, "FINER", ((1, 128),))
    texts = pairs_among_like_texts()
    df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = by_id(near_duplicates.near_duplicate_classes(df, scratch), "class_id")
    assert found == {k: (k % 100,) for k in texts}


def test_signature_estimates_probability_jaccard():
    random = np.random.default_rng(2)
    elements = random.integers(0, 1 << 63, 300).astype(np.uint64)
    a, b = (near_duplicates.signature(part, np.ones(len(part)), 2048)
            for part in (elements[:250], elements[50:]))
    assert abs((a == b).mean() - 200 / 300) < 0.03
    heavy = near_duplicates.signature(elements[:2], np.array([3.0, 1.0]), 2048)
    assert abs((heavy == elements[0]).mean() - 0.75) < 0.03


def test_benchmark_leak_survives_replaced_words(spark, scratch):
    item = [f"term{k}" for k in range(30)]
    changed = ["new" if k in (7, 19) else word for k, word in enumerate(item)]
    df = spark.createDataFrame([
        (1, f"some text before {' '.join(item)} and after"), (2, f"x {' '.join(changed)}"),
        (3, " ".join(item[:9])), (4, None), (5, ""), (6, PROSE)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "short one"), (7, None)],
                                      "item_id bigint, text string")
    leaks = decontaminate.overlaps(df, benchmark, scratch)
    assert by_id(leaks, "item_id", "n_matched", "first_token") == {1: (9, 30, 3), 2: (9, 28, 1)}
    assert set(by_id(decontaminate.decontaminated(df, leaks))) == {3, 4, 5, 6}


def test_leaks_are_found_wherever_tokens_were_replaced(spark, scratch):
    random = np.random.default_rng(7)
    texts, wanted = [], {}
    for size, n_replaced in ((1, 0), (2, 0), (5, 1), (10, 2), (15, 3), (59, 39)):
        places = (combinations(range(size), n_replaced) if size < 59 else
                  [random.permutation(size)[:n_replaced] for _ in range(300)])
        for gone in places:
            wanted[len(texts)] = (size, size - n_replaced)
            texts.append("before " + " ".join(
                "new" if k in gone else f"item{size}term{k}" for k in range(size)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(
        [(size, " ".join(f"item{size}term{k}" for k in range(size))) for size in (1, 2, 5, 10, 15, 59)],
        "item_id bigint, text string")
    assert by_id(decontaminate.overlaps(df, benchmark, scratch), "item_id", "n_matched") == wanted


def test_repeated_passage_is_found_and_cut(spark, scratch):
    random = np.random.default_rng(3)

    def prose(n):
        return " ".join(f"{word:x}" for word in random.integers(1 << 20, 1 << 24, n))

    passage = prose(80)
    texts = [f"{prose(50)} {passage} {prose(40)}", f"{prose(33)} {passage}", prose(100), "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = scratch.keep(passages.repeated_passages(df, scratch))
    assert set(by_id(found)) == {0, 1}
    cut = by_id(passages.cut_passages(df, found), "text")
    assert [cut[k][0] for k in (0, 2, 3, 4)] == [texts[k] for k in (0, 2, 3, 4)]
    assert len(cut[1][0]) < len(texts[1]) - len(passage) * 0.6 and cut[1][0][:200] == texts[1][:200]


def test_byte_pairs_match_the_reference_library(docs):
    file = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(file))
    found = by_id(byte_pairs.decode(byte_pairs.encode(docs, file), file), "token_ids", "decoded")
    for k, text in enumerate(ODD_TEXTS):
        assert list(found[k][0]) == known.encode_ordinary(text or "")
        assert bytes(found[k][1]).decode() == (text or "")


def test_pipeline_refuses_ids_that_do_not_give_the_text_back(spark, docs, monkeypatch):
    kept = corpus_pipeline.encode_texts(spark, docs, "")
    assert "text" not in kept.columns and len(kept.collect()) == len(ODD_TEXTS)
    encode = byte_pairs.encode
    monkeypatch.setattr(byte_pairs, "encode", lambda df, ranks, decoded: byte_pairs.decode(
        encode(df, ranks).withColumn("token_ids", F.reverse("token_ids")), ranks, decoded=decoded))
    with pytest.raises(Exception, match="do not decode"):
        corpus_pipeline.encode_texts(spark, docs, "").collect()


def test_token_files_round_trip(spark, docs, scratch):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    known.encode_special_tokens = True
    token_files.write_token_files(docs, f"{scratch.folder}/ids", file, 2)
    found = by_id(token_files.read_token_files(spark, f"{scratch.folder}/ids"), "start", "token_ids")
    start = 0
    for k, text in enumerate(ODD_TEXTS):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[k][0] == start and np.frombuffer(found[k][1], "<u4").tolist() == ids
        start += len(ids)


def test_plain_words_share_a_result_of_the_tokenizer():
    encoder = token_files.WordEncoder(jobs.tokenizer_file("word_bpe_49k.json"), 2)
    known, results = encoder.tokenizer, []
    known.encode_special_tokens = True

    class Counted:
        def encode_batch_fast(self, texts, **options):
            found = known.encode_batch_fast(texts, **options)
            results.extend(found)
            return found

    encoder.tokenizer = Counted()
    words = [" word" + "".join(chr(97 + int(digit)) for digit in str(k)) for k in range(3000)]
    words += [" Été", "ﬁn", " it's", " a&b", "12", "", " x\ny", "ǅ", "e\u0301", "<|endoftext|>"]
    found = encoder.packed_ids([word.encode() for word in words])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [
        known.encode(word, add_special_tokens=False).ids for word in words]
    assert len(results) < 20


def test_wavelet_matrix_answers_in_place():
    ids = np.random.default_rng(4).integers(0, 50, 9000).astype(np.uint16)
    matrix = token_files.WaveletMatrix.build(ids, 6)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(k) for k in (0, 511, 512, 8999)] == ids[[0, 511, 512, 8999]].tolist()
    assert matrix.count(7) == (ids == 7).sum() and matrix.count(7, 100, 5000) == (ids[100:5000] == 7).sum()
    places = np.flatnonzero(ids == 7)
    assert [matrix.select(7, k) for k in (0, 5, len(places) - 1)] == places[[0, 5, -1]].tolist()
    assert matrix.select(7, len(places)) == -1 and matrix.count(63) == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://Www.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://a.net/es/x#t", "a.net", "/es/x", "net/es/", "block"),
    ("http://a.org/b.net/es/x", "a.org", "/b.net/es/x", None, "allow"),
    ("http://x.cheap-pills.org/a", "x.cheap-pills.org", "/a", None, "block"),
    ("http://notcom/", "notcom", "/", None, "allow"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(1, url, "clash")], "page_id bigint, url string, host string")
    row = url_rules.filter_urls(df, jobs.URL_RULES, jobs.BLOCKED_GLOBS).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_shards_are_balanced_and_keep_equal_texts_together(spark, scratch):
    random = np.random.default_rng(5)
    texts = ["same text in a third of all rows"] * 500 + [
        "w " * int(n) for n in random.integers(1, 400, 1000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sharding.assign_shards(df, scratch, 4).toPandas()
    size = found.groupby("shard")["size"].sum()
    assert size.max() < 1.03 * size.min() and len(found) == len(texts)
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    of = found.set_index("doc_id").shard
    for text in set(texts[500:]):
        assert len({of[k] for k, other in enumerate(texts) if other == text}) == 1


@pytest.mark.parametrize("operator", [
    lambda df, s: quality.judge(s.keep(quality.measure(df))),
    lambda df, s: near_duplicates.near_duplicate_classes(df, s),
    lambda df, s: passages.repeated_passages(df, s),
    lambda df, s: decontaminate.overlaps(df, df, s, item_id="doc_id"),
    lambda df, s: byte_pairs.encode(df, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    lambda df, s: url_rules.filter_urls(df, jobs.URL_RULES, url="text"),
    lambda df, s: personal_data.find_personal_data(df, s),
    lambda df, s: sharding.assign_shards(df, s, 4),
])
def test_empty_table(docs, scratch, operator):
    assert operator(docs.where("doc_id < 0"), scratch).count() == 0


def test_texts_stay_where_they_are_when_leaks_are_dropped(spark, tmp_path):
    # Made up for the test.
    item = "how many apples are left if seven of twenty are eaten"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, f"asked: {item}?"), (2, "nothing of the kind"), (None, None)],
                                 "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {row.doc_id for row in kept.collect()} == {2, None}
