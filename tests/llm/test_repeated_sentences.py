"""Repeated passages, against a dictionary of all runs of sentences of any length."""

from __future__ import annotations

import random
import re

from pitwall.llm import repeated_sentences
from tests.llm.conftest import invented_text


def expected(rows, span, min_words):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        sentences = [s.lower().split() for line in text.split("\n") for s in re.split(r"(?<=[.!?])\s+", line) if s.split()]
        gone = set()
        for i in range(len(sentences) - span + 1):
            for end in range(i + span, len(sentences) + 1):
                run = tuple(tuple(s) for s in sentences[i:end])
                if sum(map(len, run)) >= min_words:
                    gone |= set(range(i, end)) if run in seen else set()
                    seen.add(run)
        left = [w for i, s in enumerate(sentences) if i not in gone for w in s]
        out.append((doc_id, left, len(sentences), sorted(gone)))
    return out


def test_shared_passages(make_docs):
    draw = random.Random(2)
    stock = [invented_text(i, draw.randint(3, 12)).capitalize() + draw.choice(".!?\n") for i in range(60)]
    rows = []
    for i in range(300):
        at = draw.randint(0, 55)
        rows.append((i, " ".join([invented_text(900 + i, 9) + "."] * draw.randint(0, 2) + stock[at:at + draw.randint(0, 5)] + [invented_text(i + 5000, 5)])))
    got = repeated_sentences.remove_repeated_sentences(make_docs(rows).repartition(4), 3, 12).collect()
    assert sorted((r.doc_id, r.text.lower().split(), r.n_sentences, list(r.removed)) for r in got) == expected(rows, 3, 12)


def removed(docs):
    rows = repeated_sentences.remove_repeated_sentences(docs).collect()
    return sorted(((r.doc_id, list(r.removed)) for r in rows), key=str)


def test_passages_of_short_sentences_go_whole(make_docs):
    lines = [invented_text(i, 1 + i % 3) for i in range(30)]
    verse, end = "\n".join(lines), f"{invented_text(50, 20)}.\nYes.\nNo."
    rows = [(1, verse), (2, f"{invented_text(60, 9)}\n{verse}\n{invented_text(61, 9)}"), (3, "\n".join(lines[:4])),
            (4, end), (5, f"{end} {invented_text(62, 9)}")]
    assert removed(make_docs(rows)) == [(1, []), (2, list(range(1, 31))), (3, []), (4, []), (5, [0, 1, 2])]


def test_text_without_spaces(make_docs):
    # Made-up lines: strings of letters in the order of the alphabet, not real sentences.
    for first, letters in ((0x4E00, 20), (0x0E01, 40)):
        lines = ["".join(chr(first + (7 * i + j) % 46) for j in range(letters)) for i in range(3)]
        rows = [(1, "\n".join(lines)), (2, "\n".join(lines[:2])), (3, "\n".join(line[:4] for line in lines)), (4, "\n".join(line[:4] for line in lines))]
        assert removed(make_docs(rows)) == [(1, []), (2, [0, 1]), (3, []), (4, [])]


def test_texts_under_one_id_and_without_id(make_docs):
    passage = f"{invented_text(1, 9)}. {invented_text(2, 9)}."
    rows = [(1, passage), (2, f"{invented_text(3, 9)}. {passage}"), (2, f"{invented_text(4, 9)}. {invented_text(5, 9)}. {invented_text(6, 9)}."),
            (None, f"{invented_text(7, 9)}. {invented_text(8, 9)}. {passage}"), (None, invented_text(9, 30))]
    assert removed(make_docs(rows)) == sorted([(1, []), (2, [1, 2]), (2, []), (None, [2, 3]), (None, [])], key=str)


def test_odd_rows(make_docs, odd_rows):
    got = repeated_sentences.remove_repeated_sentences(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in odd_rows}
    assert repeated_sentences.remove_repeated_sentences(make_docs([])).count() == 0
