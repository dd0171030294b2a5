"""Encoding, decoding and counting, against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from thermoload.llm import bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR must name the folder of vocabulary files")
HARD = ["it's  a\ttest \n\n  x ", "a" * 3000, "<|endoftext|> <|ENDOFTEXT|>.", "don't 12,345. É! x. ,", " lead", "trail  "]


def test_ids_equal_the_library_and_round_trip(spark, docs, texts):
    ranks = bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    more = spark.createDataFrame([(-i - 1, t, None, None, None) for i, t in enumerate(HARD)], docs.schema)
    rows = bpe.decode(bpe.encode(docs.unionByName(more), ranks), ranks).collect()
    assert len(rows) == len(texts) + len(HARD)
    at_once = bpe.encode(docs.unionByName(more), ranks, decoded="decoded").collect()
    assert sorted(map(str, at_once)) == sorted(map(str, rows))
    for row in rows:
        text = (HARD[-row.doc_id - 1] if row.doc_id < 0 else texts[row.doc_id // 3]) or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_every_token_and_long_runs_have_the_ids_of_the_library(name):
    ranks = bpe.read_ranks(f"{FOLDER}/{name}.tiktoken")
    codec = bpe.Codec(ranks, bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.vocabulary, special_tokens={})
    rng = random.Random(5)
    texts = [token.decode() for token in codec.vocabulary if not token.decode(errors="replace").count("\ufffd")]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "a" * 100_000, "ab" * 500, "=" * 9_999]
    texts += ["".join(rng.choices(["the", "ing", "on", "a", "qu", "est"], k=5_000)), "\u6c34\u706b\u98a8" * 3_000]
    texts += ["".join(rng.choices("aab", k=rng.randint(2, 40))) for _ in range(3_000)]
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(packed, np.int32).tolist() == library.encode_ordinary(text), text[:50]


def test_merges_of_lower_rank_come_first_after_each_contraction():
    """A vocabulary in which a merged token at once takes part in a merge of lower rank."""
    tokens = [bytes([i]) for i in range(256)] + [b"aba", b"abab", b"ab", b"bc", b"cab", b"xyz", b"bb"]
    table = {token: i for i, token in enumerate(tokens)}
    codec = bpe.Codec(b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in table.items()), bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rng = random.Random(6)
    texts = ["xyz", "xyzx", "abab", "ababab", *("".join(rng.choices("abcxyz", k=rng.randint(1, 12))) for _ in range(5_000))]
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(packed, np.int32).tolist() == library.encode_ordinary(text), text


def test_counts_equal_the_library(spark, docs, texts):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    more = spark.createDataFrame([(-i - 1, t, None, None, None) for i, t in enumerate(HARD)], docs.schema)
    for row in token_counts.count_tokens(docs.unionByName(more), definition).collect():
        text = (HARD[-row.doc_id - 1] if row.doc_id < 0 else texts[row.doc_id // 3]) or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text
        assert row.n_bytes == len(text.encode())


def test_no_documents(no_docs):
    ranks = bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).count() == 0


def test_decoding_splits_long_inputs():
    assert list(bpe._runs(np.array([0, 0, 1, 3]))) == [(0, 2), (2, 3), (3, 4)]
