"""Token counts from overlapping chunks, against the library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from pitwall.llm import token_counts


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_chunks_of_any_size(model):
    """Made-up texts without words, of few letters, of long runs and of letters outside the vocabulary."""
    whole = SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    alphabets = ["ab", "the and ", "xyz   ", "a", " ", "é▁ ﬁ日本語", "ｆ\U0001f642 \n\t\x00", "etaoin shrdlu."]
    for alphabet in alphabets:
        for length in (0, 1, 40, 700):
            text = "".join(draw.choice(alphabet) for _ in range(length))
            for chunk, overlap in ((16, 8), (50, 20), (64, 1)):
                assert token_counts.count_long(model, text, chunk, overlap) == len(whole.encode(text)), (text, chunk)
    mixed = "some words first " + "x" * 500 + " and some between " * 20 + "=" * 333
    assert token_counts.count_long(model, mixed, 64, 16) == len(whole.encode(mixed))


def test_documents(make_docs, odd_rows, model, monkeypatch):
    whole = SentencePieceProcessor(model_proto=model)
    rows = odd_rows + [(20, "<s> is ordinary text</s>"), (21, "word " * 9000), (None, "a" * 40_000), (20, "another text")]
    got = token_counts.count_tokens(make_docs(rows), model).collect()
    want = [(i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(make_docs([]), model).count() == 0


def test_other_models_are_refused():
    with pytest.raises(Exception):
        token_counts.load_model(b"no model")
