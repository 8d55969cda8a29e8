"""Encoding against the tiktoken library, and decoding as an exact round trip."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from pitwall.llm import byte_bpe, subwords

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return subwords.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(make_docs, odd_rows, ranks, library):
    draw = random.Random(3)
    rows = odd_rows + [(100 + i, "".join(draw.choice(" \n\t'strevmld19é x!,́") for _ in range(draw.randint(0, 40)))) for i in range(2000)]
    docs = make_docs(rows)
    known = byte_bpe.learn_frequent(docs, ranks)
    assert known
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, known), ranks).collect()
    want = sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((r.doc_id, list(r.ids), bytes(r.decoded)) for r in got) == want


def test_merges_in_spark(spark, ranks, library):
    words = ["", " the", "information", "é", " 日本語", "aaaaaaaaaaaaaaaa", "!", " unbelievably"]
    got = spark.createDataFrame([(w,) for w in [*words, None]], "w string").select("w", byte_bpe.merge_pieces(F.col("w"), ranks).alias("ids")).collect()
    assert {r.w: r.ids and list(r.ids) for r in got} == {w: library.encode_ordinary(w) or [] for w in words} | {None: None}


def test_empty_table(make_docs, ranks):
    docs = make_docs([])
    assert byte_bpe.learn_frequent(docs, ranks) == {}
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).count() == 0
