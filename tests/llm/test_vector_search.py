"""Nearest vectors, against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import vector_search


def test_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 7)
    monkeypatch.setattr(vector_search, "SLICE_QUERIES", 3)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (1000, 16)).round(2)
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2001, [float("nan")] * 16, "x"), (2050, [None] * 16, "x"), (2100, [float("inf")] * 16, None), (50, rows[50][1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    table = table.select("vec_id", vector_search.whole_numbers(F.col("embedding"), 256).alias("vector"), "score")
    got = vector_search.nearest(table.filter("vec_id % 50 = 0"), table, 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 1000, 50):
        best = sorted((-int(whole[q] @ whole[v]), v) for v in range(1000) if v != q)[:5]
        want += [(q, i + 1, v, -s) for i, (s, v) in enumerate(best)]
    assert sorted(tuple(r) for r in got) == want


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, vector array<long>")
    assert sorted(tuple(r) for r in vector_search.nearest(table, table, 5).collect()) == [(0, 1, 1, 3), (1, 1, 0, 3)]
    assert vector_search.nearest(table.limit(1), table.limit(0), 5).count() == 0


def test_small_impacts_are_skipped_on_proof():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (400, 8))
    vectors[:20] *= 1000
    segments, others, read = vector_search.index_by_impact(vectors), np.ones((1, 400), bool), []

    def watched():
        for segment in segments:
            read.append(len(segment[0]))
            yield segment

    [(row, members)] = vector_search.possible_members(vectors[:1], watched(), others, 5)
    products = vectors @ vectors[0]
    assert row == 0 and set(np.argsort(-products, kind="stable")[:5]) <= set(members) and len(members) <= vector_search.FEW * 5
    assert len(read) < len(segments)
    assert sum(len(segment[0]) for segment in segments) == np.count_nonzero(vectors)


def test_zeros_and_ties_keep_the_smallest_ids():
    vectors, ids = np.zeros((300, 4), np.int64), np.arange(300)
    got = vector_search.best_of_block(vectors[:2], ids[:2], vectors, ids, 3).to_pydict()
    assert got == {"query_id": [0] * 3 + [1] * 3, "vec_id": [1, 2, 3, 0, 2, 3], "score": [0] * 6}
