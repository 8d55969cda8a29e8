"""Vector codes, against plain Lloyd rounds over all pairs of parts and entries."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.llm import vector_codes

SCHEMA = "vec_id long, vector array<long>, label int, code string, error string, row string"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks, one part position after the other."""
    codes, errors, books = [], 0, []
    for points in np.split(vectors, parts, axis=1):
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            away = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            chosen = away.argmin(axis=1)
            if turn < rounds:
                for entry in set(chosen.tolist()):
                    book[entry] = points[chosen == entry].sum(axis=0) // (chosen == entry).sum()
        codes.append(chosen)
        errors = errors + away.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


@pytest.mark.parametrize("n, spread", [(3000, 60), (500, 2), (40, 9), (1, 5)])
def test_against_all_distances(spark, monkeypatch, n, spread):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", 700)
    vectors = np.random.default_rng(n).normal(0, spread, (n, 12)).round().astype(int)
    vectors[n // 2:n // 2 + 30] = vectors[0]
    rows = [(i, v.tolist(), i % 3, "x", "y", None) for i, v in enumerate(vectors)]
    odd = [(7, None, 1, None, None, None), (-5, [], 1, None, None, None), (n + 9, [1, 2], None, None, None, None)]
    got, books = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 4, 64, 2, ["label"])
    codes, errors, want = plain_codes(vectors, 4, 64, 2)
    assert (books == want).all()
    assert sorted((r.vec_id, r.label, r.code, r.error) for r in got.collect()) == [
        (i, i % 3, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))]


def test_repeated_rows_and_empty_table(spark):
    row = (1, [4, -4], None, None, None, None)
    got, books = vector_codes.compress(spark.createDataFrame([row, row], SCHEMA), 2, 8, 1, ["label"])
    assert [tuple(r) for r in got.collect()] == [(1, None, [0, 0], 0)] * 2 and books.shape == (2, 2, 1)
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA), 2, 8, 1)[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([row], SCHEMA), 3, 8, 1)


def test_most_pairs_are_pruned():
    """Parts in tight groups go to their entries by whole nodes, without distances of their own."""
    rng = np.random.default_rng(2)
    centres = rng.integers(-5000, 5000, (16, 4))
    points = (centres[rng.integers(0, 16, 4096)] + rng.integers(-3, 4, (4096, 4)))[None]
    tree = vector_codes.Tree(points, vector_codes.tree_order(points, 8))
    chosen, sums, counts = vector_codes.nearest_entries(tree, centres[None])
    assert counts.sum() == 4096 and (sums.sum(axis=1) == points.sum(axis=1)).all()
    want = ((points[0][:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (chosen.ravel() == want[tree.order.ravel()]).all()
