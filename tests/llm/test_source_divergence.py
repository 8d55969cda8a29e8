"""Differences between sources, against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pitwall.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, word long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, min_docs, top):
    docs = [((lang or "", source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for _, text, lang, source in rows]
    seen, count = defaultdict(Counter), defaultdict(Counter)
    for (lang, source), words in docs:
        seen[lang].update(set(words))
        count[lang, source].update(words)
        count[lang].update(words)
    out = []
    for lang, source in {group for group, _ in docs}:
        kept = sorted(t for t, n in seen[lang].items() if n >= min_docs)

        def shares(key):
            total = sum(count[key][t] for t in kept) + 5 * len(kept)
            return [1 + 1_000_000_000 * (count[key][t] + 5) // total for t in kept]

        p, q = shares((lang, source)), shares(lang)
        pairs = [(-sum(abs(a - b) for a, b in zip(p, shares((lang, other)))), other)
                 for other in {s for (l, s), _ in docs if l == lang and s != source}]
        terms = [(b - a, t) for a, b, t in zip(p, q, kept) if a > b and count[lang, source][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def run(spark, rows, min_docs, top):
    table = spark.createDataFrame([(*row, 3, "x", 4) for row in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in source_divergence.audit(table, min_docs, top).collect())


def test_against_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CHUNK_BYTES", 5000)
    draw = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)] + ["Été", "ÉTÉ", "日本", "The"]
    rows = [(i, " ".join(words[int(draw.paretovariate(0.6)) % len(words)] for _ in range(draw.randint(0, 80))),
             draw.choice(["en", "en", "en", "de", None]), draw.choice(["a", "a", "a", "b", "c", "Zé", None])) for i in range(400)]
    rows += [(900, None, "en", "silent"), (901, "12 _-!", "en", "signs"), (902, "rare words only", "fr", "a"), (903, None, "fr", "b"), (1, rows[1][1], "en", "a")]
    got = run(spark, rows, 5, 10)
    assert got == plain_audit(rows, 5, 10)
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_single_source_and_empty_table(spark):
    assert run(spark, [(1, "one one two", "en", "a")], 1, 5) == []
    assert run(spark, [], 1, 5) == []
