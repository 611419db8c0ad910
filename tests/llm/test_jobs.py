"""The jobs' digests against plain versions, on a small made-up table."""

from __future__ import annotations

import numpy as np
import plain
import pytest
import tiktoken
from tokenizers import Tokenizer

from pricebands.llm import byte_pairs, jobs

TEXTS = [None, "", "one two  two\n", "Ünïcode 日本語 <|endoftext|> don't", "word " * 3,
         " ".join(f"w{k % 70_000}" for k in range(600_000))]  # several MB


@pytest.fixture(params=[TEXTS, []], ids=["texts", "empty"])
def folder(request, spark, tmp_path):
    rows = [(k, text, "x") for k, text in enumerate(request.param)]
    spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string").write.parquet(
        str(tmp_path / "documents.parquet"))
    return str(tmp_path), request.param


def test_digests_of_byte_pairs(spark, folder):
    path, texts = folder
    file = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(file))
    want = []
    for k, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        want.append((k, len(ids), plain.sha256(np.array(ids, "<u4").tobytes()), plain.sha256(text or "")))
    found = jobs.byte_pairs_job(spark, path)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect())) == want


def test_checksums_of_token_files(spark, folder):
    path, texts = folder
    known = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))
    known.encode_special_tokens = True
    want, start = [], 0
    for k, text in enumerate(texts):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, jobs.END_ID]
        want.append((k, start, len(ids), plain.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files_job(spark, path).collect())) == want
