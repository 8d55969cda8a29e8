"""Exact copies, against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pitwall.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


def test_odd_rows(make_docs, odd_rows):
    got = exact_dedup.find_exact_copies(make_docs(odd_rows)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(odd_rows)
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_frequent_text_beside_rare_ones(make_docs):
    rows = [(i, "the same line" if i % 3 == 0 else f"line {i // 2}") for i in range(3000)]
    got = exact_dedup.find_exact_copies(make_docs(rows).repartition(5)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)


def test_empty_table(make_docs):
    assert exact_dedup.find_exact_copies(make_docs([])).count() == 0
