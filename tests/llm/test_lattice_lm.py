"""Text probabilities, against plain counting and a listing of all segmentations."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import lattice_lm

SCORES = {bytes([b]): math.log(0.001) for b in range(256)} | {p: math.log(w) for p, w in {
    b" a": 0.1, b"ab": 0.05, b" ab": 0.04, b"abc": 0.02, b"bc": 0.03, b"it's": 0.01}.items()}


def all_ways(word: bytes) -> float:
    if not word:
        return 1.0
    return sum(math.exp(SCORES[word[:n]]) * all_ways(word[n:]) for n in range(1, len(word) + 1) if word[:n] in SCORES)


def test_segmentations():
    words = [b"abc", b"a", b"abcabcab", "é".encode(), b"zz"]
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(w) for w in words])
    got = lattice_lm.Lattice(SCORES).log_probability(data, np.cumsum(lengths) - lengths, lengths)
    assert got == pytest.approx([math.log(all_ways(b" " + w)) for w in words])


def listed(word: bytes) -> list[list[bytes]]:
    return [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in SCORES for rest in listed(word[n:])] if word else [[]]


def test_expected_subwords():
    words = [b"abc", b"a", b"abcab"]
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    lattice = lattice_lm.Lattice(SCORES)
    got = lattice.expected_counts(data, np.cumsum(lengths) - lengths, lengths)
    want = Counter()
    for word in words:
        for way in listed(b" " + word):
            for piece in way:
                want[piece] += math.exp(sum(SCORES[p] for p in way)) / all_ways(b" " + word)
    names = dict(zip(lattice.names.tolist(), got.tolist()))
    assert [names[int(n)] for n in lattice.in_order] == pytest.approx([want[p] for p in SCORES])


def test_counts_and_scores(make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", 5)
    rows = [r for r in odd_rows if len(r[1] or "") < 100] + [(20, "abc ab it's"), (21, "ABC abc we'll"), (21, "ABC abc we'll")]
    docs = make_docs(rows).selectExpr("*", "doc_id % 3 != 0 as training")
    got = sorted(lattice_lm.score_texts(docs, SCORES, fit=False).collect(), key=lambda r: (r.doc_id, r.score))

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for i, text in rows if i % 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    new = (sum(1 for t, n in counts.items() if n == 1 and t) + 1) / (total + 2)
    assert len(got) == len(rows)
    for r, (i, text) in zip(got, sorted(rows, key=lambda r: r[0])):
        words = tokens(text)
        assert (r.doc_id, r.training, r.n_tokens, r.n_known, r.train_tokens) == (i, i % 3 != 0, len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert r.score == pytest.approx(sum(math.log10((1 - new) * counts[w] / total + (new * all_ways(b" " + w.encode()) if w else 0)) for w in words))


def test_empty_table(make_docs):
    assert lattice_lm.score_texts(make_docs([]).selectExpr("*", "true as training"), SCORES).count() == 0


def test_fitted_scores_follow_the_words(spark):
    words = [("abcabc",), ("abc",), ("xabc",)] * 40
    fitted = lattice_lm.fit_scores(spark.createDataFrame(words, "word string"), SCORES)
    assert fitted[b"abc"] > fitted[b"bc"] > fitted[b"it's"]
    assert sum(map(math.exp, fitted.values())) == pytest.approx(1)
    assert sum(math.log(all_ways(b" " + w.encode())) for w, in words) < sum(
        lattice_lm.Lattice(fitted).log_probability(np.frombuffer(w.encode(), np.uint8), np.array([0]), np.array([len(w)]))[0] for w, in words)
