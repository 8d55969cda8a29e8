"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors of whole numbers are indexed in blocks of bounded size. A block keeps its components other
than zero as postings (vector, place, value), in segments by the size of their impact. Segments are
added to the scores from the largest impact down. What is not added yet can change a score by no
more than the product of two lengths. A vector leaves a query once even that could not bring it
among the best, and a query is finished when few possible members are left. Later segments are read
only for queries that are not finished and vectors that may still matter to one of them. The possible
members are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, queries that a task runs against a block, and those that it scores at once.
BLOCK_VECTORS, GROUP_QUERIES, SLICE_QUERIES = 16_384, 65_536, 512
#: A query is finished when it has no more possible members than this many times k.
FEW = 8


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null or has a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def index_by_impact(vectors: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Posting segments from the largest impact down: vector, place and value, and the length of what is left of each vector."""
    impact = np.frexp(np.abs(vectors).astype(np.float64))[1]
    segments = []
    for level in np.unique(impact[vectors != 0])[::-1]:
        vector, place = np.nonzero((impact == level) & (vectors != 0))
        left = np.linalg.norm(np.where(impact < level, vectors, 0).astype(np.float64), axis=1)
        segments.append((vector, place, vectors[vector, place].astype(np.float64), left))
    return segments


def possible_members(queries: np.ndarray, segments: list[tuple[np.ndarray, ...]], others: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's number, with the numbers of all vectors that may be among its ``k`` best.

    ``others`` marks the vectors that a query is compared with, by query and vector.
    """
    rows, columns, may = np.arange(others.shape[0]), np.arange(others.shape[1]), others.copy()
    queries, scores = queries.astype(np.float64), np.zeros(others.shape)
    length = np.linalg.norm(queries, axis=1)
    for vector, place, value, left in segments:
        segment = np.zeros((others.shape[1], queries.shape[1]))
        needed = np.isin(vector, columns) if len(columns) < len(segment) else slice(None)
        segment[vector[needed], place[needed]] = value[needed]
        scores += queries[rows] @ segment[columns].T
        size = np.abs(scores).max(initial=0)
        # The last two terms cover the rounding of the sums.
        change = np.outer(length[rows], left[columns]) * (1 + 1e-9) + 1e-9 * size + 1e-6
        if change.max(initial=0) * 4 > size:
            continue
        if len(columns) > k:
            least = np.partition(np.where(may, scores - change, -np.inf), len(columns) - k, axis=1)[:, len(columns) - k]
            may &= scores + change >= least[:, None]
        finished = may.sum(axis=1) <= FEW * k
        yield from ((row, columns[members]) for row, members in zip(rows[finished], may[finished]))
        rows, may, scores = rows[~finished], may[~finished], scores[~finished]
        used = may.any(axis=0)
        columns, may, scores = columns[used], may[:, used], scores[:, used]
        if not len(rows):
            return
    yield from ((row, columns[members]) for row, members in zip(rows, may))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, with exact scores."""
    segments, found = index_by_impact(vectors), []
    for at in range(0, len(queries) if len(ids) else 0, SLICE_QUERIES):
        part = slice(at, at + SLICE_QUERIES)
        for row, members in possible_members(queries[part], segments, query_ids[part, None] != ids, k):
            scores = vectors[members] @ queries[at + row]
            best = np.lexsort((ids[members], -scores))[:k]
            found.append((np.full(len(best), query_ids[at + row]), ids[members[best]], scores[best]))
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, from all vectors but the query's own id.

    Both tables hold ``vec_id`` and ``vector`` (array of long); null vectors take no part, and a vector with
    fewer components counts as filled up with zeros. Returns ``query_id``, ``rank`` (from 1; ties go to the smaller
    ``vec_id``), ``vec_id`` and ``score``. Repeated rows count once; queries without any other vector give no row.
    """
    queries, vectors = (df.select("vec_id", "vector").filter("vec_id is not null and vector is not null") for df in (queries, vectors))
    blocks, groups = (max(1, ceil(df.count() / size)) for df, size in ((vectors, BLOCK_VECTORS), (queries, GROUP_QUERIES)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, arrays = [], []
        width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (left, right)), default=0)
        for table in (left, right):
            sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
            full = np.zeros((len(table), width), np.int64)
            full[np.arange(width) < sizes[:, None]] = table["vector"].combine_chunks().flatten().to_numpy()
            unique, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
            ids.append(unique)
            arrays.append(full[first])
        return best_of_block(arrays[0], ids[0], arrays[1], ids[1], k)

    cells = (dealt(queries, "group", groups, "block", blocks).groupBy("block", "group")
             .cogroup(dealt(vectors, "block", blocks, "group", groups).groupBy("block", "group"))
             .applyInArrow(score, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return cells.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
