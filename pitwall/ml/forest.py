"""Isolation forest fitting and calibration on Spark.

Fitting follows Liu, Ting and Zhou, *Isolation Forest* (ICDM 2008):

* each tree is grown on ``psi = min(sample_size, n)`` training rows drawn
  without replacement;
* every node splits on a random feature at a threshold drawn uniformly between
  that node's minimum and maximum of the feature (a constant feature is skipped),
  until the depth limit ``ceil(log2 psi)`` or a single row;
* a leaf keeps its depth and row count, so a row's path length is
  ``depth + c(leaf size)``.

At scale the sample is drawn by hashing, not by collecting: a first hash of the
row key keeps a bounded *pool* (a few times ``psi * n_trees`` rows), and a second
hash per tree ranks the pool so each tree takes its ``psi`` smallest. Trees then
grow in parallel, one ``applyInPandas`` group of ``psi`` rows per tree, each with
its own seeded generator. Hashes and generators depend only on the seed, the tree
number and the row key, so the forest is the same under any partitioning.

Calibration sets the offset so that a given share (contamination) of training
rows scores below zero: the offset is that percentile of the raw scores, taken
exactly through a distributed sort, or approximately with a stated rank error.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.ml.trees import ANOMALY, TreeEnsemble, pack, single_score_udf
from pitwall.operators.ordering import cut_lineage
from pitwall.schemas import FEATURES, MODEL_TREES

#: Rows that the pool of all samples aims to hold, for each row that a tree takes.
POOL_FACTOR = 4
#: Values that a percentile may sort on the driver, and the accuracy of the sketch that narrows a column down to them.
SORT_AT_MOST, SKETCH_ACCURACY = 100_000, 10_000


def _uniform(h: F.Column) -> F.Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53)))


def forest_sample(rows: DataFrame, key: str, n_trees: int, psi: int, seed: int, pool_factor: int = POOL_FACTOR) -> DataFrame:
    """Rows of each tree's sample, as ``(tree_id, <rows' columns>)``.

    The pool is a random share of the rows, drawn by hash, that holds about ``pool_factor * psi * n_trees`` of
    them, or all if there are fewer. Tree t takes the ``psi`` pool rows with the smallest hash of ``(seed, t, key)``.
    """
    n = rows.count()
    target = pool_factor * psi * n_trees
    share = min(1.0, target / max(n, 1))
    while True:
        pool = rows.where(_uniform(F.xxhash64(F.lit(seed), F.lit(-1), F.col(key))) < F.lit(share))
        pool_n = pool.count() if share < 1.0 else n
        if pool_n >= min(psi, n) or share >= 1.0:
            break
        share = min(1.0, share * 4)
    # The pool holds at most about ``target`` rows whatever the input size, so
    # giving each pool row one hash per tree yields a bounded table.
    pairs = (pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"))
             .withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key))))
    rank = Window.partitionBy("tree_id").orderBy("_h", key)
    return (pairs.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= psi)
            .drop("_r"))


def grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[dict]:
    """Grow one isolation tree; nodes are numbered in preorder from 0."""
    nodes: list[dict] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        node = {"node_id": node_id, "depth": depth, "feature": None, "threshold": None,
                "left_child": None, "right_child": None, "leaf_size": int(len(idx))}
        nodes.append(node)
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = [f for f in range(X.shape[1]) if hi[f] > lo[f]]
        if not candidates:
            return node_id
        f = candidates[int(rng.integers(len(candidates)))]
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        node.update(feature=FEATURES[f], threshold=thr, leaf_size=None)
        node["left_child"] = build(idx[go_left], depth + 1)
        node["right_child"] = build(idx[~go_left], depth + 1)
        return node_id

    build(np.arange(len(X)), 0)
    return nodes


def _grower(seed: int, max_depth: int, key: str):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_h", key]).reset_index(drop=True)
        tree_id = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng([seed, tree_id])
        X = pdf[FEATURES].to_numpy(dtype="float64")
        out = pd.DataFrame(grow_tree(X, rng, max_depth))
        out.insert(0, "tree_id", tree_id)
        out.insert(0, "model", ANOMALY)
        out["leaf_value"] = np.nan
        for col in ("left_child", "right_child"):
            out[col] = out[col].astype("Int32")
        out["leaf_size"] = out["leaf_size"].astype("Int64")
        out["threshold"] = out["threshold"].astype("float64")
        return out[[f.name for f in MODEL_TREES.fields]]
    return grow


def fit_forest_nodes(training: DataFrame, key: str = "sample_id", n_trees: int = 100, sample_size: int = 256,
                     seed: int = 42, pool_factor: int = POOL_FACTOR) -> tuple[DataFrame, int]:
    """Grow the forest; returns its node table and the per-tree sample size. ``pool_factor``: see ``forest_sample``."""
    rows = training.select(key, *[F.col(f).cast("double").alias(f) for f in FEATURES])
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows")
    psi = min(sample_size, n)
    max_depth = max(int(math.ceil(math.log2(psi))), 0) if psi > 1 else 0
    sample = forest_sample(rows, key, n_trees, psi, seed, pool_factor)
    nodes = (sample.groupBy("tree_id")
             .applyInPandas(_grower(seed, max_depth, key), MODEL_TREES))
    return nodes, psi


def collect_forest(nodes: DataFrame, psi: int, score_offset: float = 0.0, version: int = 1) -> TreeEnsemble:
    """Pack a fitted node table (bounded: n_trees * 2 * psi nodes at most)."""
    pdf = nodes.toPandas()
    return pack(ANOMALY, version, FEATURES, pdf, sample_size=psi, score_offset=score_offset)


def raw_scores(rows: DataFrame, forest: TreeEnsemble, features: list) -> DataFrame:
    """Rows with ``_s``: the forest's uncalibrated score; lower is more anomalous."""
    score = single_score_udf(rows.sparkSession, forest, raw=True)
    return rows.withColumn("_s", score(*features))


def value_at(values: DataFrame, col: str, place: int) -> float:
    """The value at a place (from 0) in ascending order, without sorting the column.

    Two cuts close to the place come from a mergeable sketch; counting the values below and at each cut tells on
    which side the place lies. Only the values strictly between them are looked at again, so their number falls
    to a few ten-thousandths each time, until few enough are left to be sorted.
    """
    size = values.count()
    v = F.col(col)
    while size > SORT_AT_MOST:
        near = [min(1.0, max(0.0, place / size + step / SKETCH_ACCURACY)) for step in (-2, 2)]
        low, high = values.agg(F.percentile_approx(col, near, SKETCH_ACCURACY)).first()[0]
        below, upto, below_high, upto_high = values.agg(*(F.count_if(c) for c in (v < low, v <= low, v < high, v <= high))).first()
        if below <= place < upto:
            return low
        if below_high <= place < upto_high:
            return high
        # The sketch is a promise about most cuts only, so the place may also lie outside of them.
        kept, start, size = ((v < low, 0, below) if place < below else (v > high, upto_high, size - upto_high) if place >= upto_high
                             else ((v > low) & (v < high), upto, below_high - upto))
        values, place = values.where(kept), place - start
    return sorted(row[0] for row in values.select(col).collect())[place]


def exact_percentile(values: DataFrame, col: str, q: float) -> float | None:
    """The q-quantile of a column, interpolating linearly at position q(n-1); nulls do not count.

    The column is stored once and then read a few times; see ``value_at``.
    """
    values = cut_lineage(values.select(F.col(col).cast("double").alias(col)).where(F.col(col).isNotNull()))
    n = values.count()
    if n == 0:
        return None
    place = q * (n - 1)
    low = value_at(values, col, int(place))
    if place == int(place):
        return low
    # The next value is the same one if it occurs often enough, else the smallest above it.
    upto, above = values.agg(F.count_if(F.col(col) <= low), F.min(F.when(F.col(col) > low, F.col(col)))).first()
    high = low if upto > int(place) + 1 else above
    return float(low + (place - int(place)) * (high - low))


def approx_percentile(values: DataFrame, col: str, q: float, rank_error: float = 0.001) -> float | None:
    """A q-quantile within ``rank_error`` of the requested rank (mergeable sketch)."""
    accuracy = int(math.ceil(10.0 / rank_error))
    row = values.agg(F.percentile_approx(col, q, accuracy).alias("v")).collect()[0]
    return None if row.v is None else float(row.v)


def calibrate(rows: DataFrame, forest: TreeEnsemble, features: list, contamination: float = 0.05,
              approximate: bool = False) -> float:
    """Offset so that ``contamination`` of the rows score below zero."""
    scored = raw_scores(rows, forest, features).select("_s")
    if approximate:
        return approx_percentile(scored, "_s", contamination)
    return exact_percentile(scored, "_s", contamination)


__all__ = ["fit_forest_nodes", "collect_forest", "raw_scores", "calibrate", "exact_percentile",
           "approx_percentile", "grow_tree", "forest_sample"]
