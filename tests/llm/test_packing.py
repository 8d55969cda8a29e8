"""Packing: every id in exactly one place, no gaps, little padding."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import packing, subwords


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_places(rows, size):
    at = defaultdict(list)
    for r in rows:
        at[r.sequence_id].append((r.offset, r.length))
    for spans in at.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= size
    return len(at)


def test_documents(make_docs, odd_rows, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    pieces = packing.cut_pieces(make_docs(odd_rows), subwords.tokenizer_file(vocabulary), 64)
    rows = packing.place_pieces(pieces, 64).collect()
    check_places(rows, 64)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    want = defaultdict(list)
    for doc_id, text in odd_rows:
        want[doc_id] += library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert {k: Counter(v) for k, v in got.items()} == {k: Counter(v) for k, v in want.items()}
    assert all(got[k] == want[k] for k in want if k != 8)


def test_little_padding(spark):
    draw = random.Random(5)
    lengths = [min(2048, int(draw.expovariate(1 / 500)) + 1) for _ in range(4000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    sequences = check_places(packing.place_pieces(pieces, 2048).collect(), 2048)
    assert sum(lengths) / (2048 * sequences) > 0.97


def test_empty_table(make_docs, vocabulary):
    pieces = packing.cut_pieces(make_docs([]), subwords.tokenizer_file(vocabulary), 64)
    assert packing.place_pieces(pieces, 64).count() == 0
