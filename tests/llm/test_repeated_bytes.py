"""Repeated strings, against a dictionary of every window of the length that counts."""

from __future__ import annotations

import random

from pitwall.llm import repeated_bytes
from tests.llm.conftest import invented_text


def expected(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g),
                    sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))))
    return out


def found(docs, length):
    rows = repeated_bytes.remove_repeats(docs, length).collect()
    for r in rows:
        data = (r.text or "").encode()
        assert len(data) - sum(s.end - s.start for s in r.removed) == len(r.kept)
    return sorted((r.doc_id, bytes(r.kept), len(r.removed)) for r in rows)


def test_odd_rows(make_docs, odd_rows):
    unique = dict(odd_rows)
    assert found(make_docs(list(unique.items())), 100) == expected(unique.items(), 100)


def test_shared_passages(make_docs):
    draw = random.Random(11)
    passages = [invented_text(100 + i, 30) for i in range(6)] + ["ab" * 80, "é" * 90]
    rows = []
    for i in range(400):
        parts = [invented_text(1000 + i, draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            parts += [passage[draw.randint(0, 20):len(passage) - draw.randint(0, 20)], invented_text(5000 + draw.randint(0, 50), 8)]
        rows.append((i, draw.choice(["", " "]).join(parts)))
    draw.shuffle(rows)
    for length in (100, 37):
        assert found(make_docs(rows).repartition(5), length) == expected(rows, length)


def test_repeated_row_keeps_its_text(make_docs):
    text = invented_text(3, 50)
    assert found(make_docs([(4, text), (4, text)]), 100) == [(4, text.encode(), 0)] * 2


def test_texts_under_one_id_lose_only_their_own_repeats(make_docs):
    passage = invented_text(4, 40)
    long, short = invented_text(5, 300), invented_text(6, 10)
    rows = [(1, passage), (2, long + passage), (2, short), (None, short[::-1] + passage), (None, long[::-1])]
    got = repeated_bytes.remove_repeats(make_docs(rows), 100).collect()
    assert sorted(bytes(r.kept).decode() for r in got) == sorted([passage, long, short, short[::-1], long[::-1]])


def test_empty_table(make_docs):
    assert found(make_docs([]), 100) == []
