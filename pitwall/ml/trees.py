"""Tree-ensemble models stored as node tables, and their vectorised scoring.

Both models are kept in the same two tables:

* ``model_trees`` -- one row per node: ``model, tree_id, node_id, feature,
  threshold, left_child, right_child, depth, leaf_size, leaf_value``. A row goes
  to ``left_child`` when its feature value is at most ``threshold``.
* ``model_registry`` -- one row per model version with the feature order, the
  tree count, the forest's sample size and calibration offset, and the boosted
  model's base value.

A model is a fixed-size object (it does not grow with the data), so it is
collected once, checked against a size bound, packed into numpy arrays and
broadcast. Scoring is an Arrow-batched pandas UDF that walks every tree for a
whole batch of rows at once, one tree level per numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import FEATURES

EULER_GAMMA = 0.5772156649
#: Refuse to broadcast a model with more nodes than this.
MAX_MODEL_NODES = 5_000_000
#: Pairs of row and tree that are walked together.
PAIRS_AT_ONCE = 100_000

ANOMALY = "anomaly"
WEAR = "wear"


def average_path_length(n):
    """c(n): mean path length of an unsuccessful search in a binary tree of n rows."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


@dataclass
class TreeEnsemble:
    """A packed tree ensemble: flat node arrays plus each tree's root index."""

    model: str
    version: int
    features: list
    feature: np.ndarray      # feature index per node, -1 at a leaf
    threshold: np.ndarray
    left: np.ndarray         # flat index of the left child, -1 at a leaf
    right: np.ndarray
    leaf_term: np.ndarray    # per-leaf contribution (path length or leaf value)
    roots: np.ndarray
    max_depth: int
    sample_size: int | None
    score_offset: float | None
    base_value: float | None

    @property
    def n_trees(self) -> int:
        return int(len(self.roots))

    def raw_sum(self, X: np.ndarray) -> np.ndarray:
        """Sum over trees of the leaf term reached by each row of X.

        All trees advance together: ``node`` holds one current node per (row,
        tree), and each numpy step moves every pair down one level. At most
        ``PAIRS_AT_ONCE`` pairs are walked at a time, so the memory this takes
        depends neither on the number of rows nor on that of trees.
        """
        n = X.shape[0]
        if n == 0 or self.n_trees == 0:
            return np.zeros(n, dtype="float64")
        block = max(1, PAIRS_AT_ONCE // self.n_trees)
        return np.concatenate([self._walk(X[at:at + block]) for at in range(0, n, block)])

    def _walk(self, X: np.ndarray) -> np.ndarray:
        n = X.shape[0]
        node = np.repeat(self.roots[None, :], n, axis=0)
        rows = np.arange(n)[:, None]
        for _ in range(len(self.feature) + 1):
            feat = self.feature[node]
            inner = feat >= 0
            if not inner.any():
                break
            value = X[rows, np.where(inner, feat, 0)]
            step = np.where(value <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, step, node)
        return self.leaf_term[node].sum(axis=1)

    def raw_anomaly(self, X: np.ndarray) -> np.ndarray:
        """s = -2^(-mean path length / c(sample size)); lower is more anomalous."""
        mean_h = self.raw_sum(X) / max(self.n_trees, 1)
        c = float(average_path_length([self.sample_size])[0])
        return -np.power(2.0, -mean_h / c)

    def predict(self, X: np.ndarray) -> np.ndarray:
        if self.model == ANOMALY:
            return self.raw_anomaly(X) - self.score_offset
        return self.base_value + self.raw_sum(X)


def pack(model: str, version: int, features: list, nodes: pd.DataFrame, sample_size=None,
         score_offset=None, base_value=None) -> TreeEnsemble:
    """Pack one model's node rows into flat arrays.

    A node splits only when it names a known feature, has a threshold and both
    of its children exist; any other node ends the walk and acts as a leaf at
    its depth (a missing leaf size counts as 0 rows, a missing leaf value as 0).
    Repeated node rows are copies and count once.
    """
    nodes = (nodes.drop_duplicates(subset=["tree_id", "node_id"])
             .sort_values(["tree_id", "node_id"]).reset_index(drop=True))
    flat = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes.tree_id, nodes.node_id))}
    index = {name: i for i, name in enumerate(features)}
    count = len(nodes)
    feature = np.full(count, -1, dtype="int64")
    left = np.full(count, -1, dtype="int64")
    right = np.full(count, -1, dtype="int64")
    for i, (t, f, thr, lc, rc) in enumerate(zip(nodes.tree_id, nodes["feature"], nodes["threshold"],
                                                 nodes["left_child"], nodes["right_child"])):
        if f is None or f not in index or pd.isna(thr) or pd.isna(lc) or pd.isna(rc):
            continue
        lk, rk = (int(t), int(lc)), (int(t), int(rc))
        if lk not in flat or rk not in flat:
            continue
        feature[i], left[i], right[i] = index[f], flat[lk], flat[rk]
    is_leaf = feature < 0
    if model == ANOMALY:
        size = pd.to_numeric(nodes["leaf_size"], errors="coerce").fillna(0).to_numpy(dtype="float64")
        term = nodes["depth"].to_numpy(dtype="float64") + average_path_length(size)
    else:
        term = pd.to_numeric(nodes["leaf_value"], errors="coerce").fillna(0.0).to_numpy(dtype="float64")
    roots = np.array([flat[(int(t), 0)] for t in sorted(nodes.tree_id.unique()) if (int(t), 0) in flat],
                     dtype="int64")
    return TreeEnsemble(model=model, version=int(version), features=list(features), feature=feature,
                        threshold=pd.to_numeric(nodes["threshold"], errors="coerce").fillna(0.0)
                        .to_numpy(dtype="float64"),
                        left=left, right=right,
                        leaf_term=np.where(is_leaf, term, 0.0), roots=roots,
                        max_depth=int(nodes["depth"].max()) if count else 0,
                        sample_size=None if sample_size is None or pd.isna(sample_size) else int(sample_size),
                        score_offset=None if score_offset is None or pd.isna(score_offset) else float(score_offset),
                        base_value=None if base_value is None or pd.isna(base_value) else float(base_value))


@dataclass
class ModelPair:
    """The anomaly forest and the wear model, as scored together."""

    anomaly: TreeEnsemble
    wear: TreeEnsemble


def load_models(trees: DataFrame, registry: DataFrame) -> ModelPair | None:
    """Both models (highest registry versions), or None when either is missing.

    One read of the registry and one bounded read of the node table: the node
    read stops after ``MAX_MODEL_NODES + 1`` rows, so an oversized model is
    refused without collecting it.
    """
    entries = {}
    for row in registry.where(F.col("model").isin(ANOMALY, WEAR)).collect():
        entry = row.asDict()
        best = entries.get(entry["model"])
        if best is None or entry["version"] > best["version"]:
            entries[entry["model"]] = entry
    if set(entries) != {ANOMALY, WEAR}:
        return None
    cols = ["model", "tree_id", "node_id", "feature", "threshold", "left_child", "right_child",
            "depth", "leaf_size", "leaf_value"]
    nodes = trees.where(F.col("model").isin(ANOMALY, WEAR))
    if "version" in trees.columns:
        nodes = nodes.where(((F.col("model") == ANOMALY) & (F.col("version") == entries[ANOMALY]["version"]))
                            | ((F.col("model") == WEAR) & (F.col("version") == entries[WEAR]["version"])))
    pdf = nodes.select(*cols).limit(MAX_MODEL_NODES + 1).toPandas()
    if len(pdf) > MAX_MODEL_NODES:
        raise ValueError(f"models have more than {MAX_MODEL_NODES} nodes, above the broadcast bound")
    packed = {}
    for name, entry in entries.items():
        part = pdf[pdf["model"] == name]
        if part.empty:
            return None
        packed[name] = pack(name, entry["version"], list(entry["features"]), part,
                            sample_size=entry.get("sample_size"), score_offset=entry.get("score_offset"),
                            base_value=entry.get("base_value"))
    return ModelPair(packed[ANOMALY], packed[WEAR])


SCORE_TYPE = T.StructType([T.StructField("anomaly_score", T.DoubleType()),
                           T.StructField("tire_health", T.DoubleType())])


def _matrix(cols, features) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols]) \
        if cols else np.zeros((0, len(features)))


def score_udf(spark: SparkSession, models: ModelPair):
    """A pandas UDF (speed, rpm, temperature, rain) -> struct of both scores.

    A row whose features are not all finite gets 0.0 for both scores.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf(SCORE_TYPE)
    def score(speed: pd.Series, rpm: pd.Series, temperature: pd.Series, rain: pd.Series) -> pd.DataFrame:
        pair = shared.value
        X = _matrix([speed, rpm, temperature, rain], FEATURES)
        ok = np.isfinite(X).all(axis=1)
        anomaly = np.zeros(len(X))
        wear = np.zeros(len(X))
        if ok.any():
            Xo = X[ok]
            anomaly[ok] = pair.anomaly.predict(_reorder(Xo, pair.anomaly.features))
            wear[ok] = pair.wear.predict(_reorder(Xo, pair.wear.features))
        return pd.DataFrame({"anomaly_score": anomaly, "tire_health": wear})

    return score


def single_score_udf(spark: SparkSession, model: TreeEnsemble, raw: bool = False):
    """A pandas UDF scoring the four features with one model.

    With ``raw`` an anomaly forest returns its uncalibrated score s. Rows with
    non-finite features get 0.0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(speed: pd.Series, rpm: pd.Series, temperature: pd.Series, rain: pd.Series) -> pd.Series:
        m = shared.value
        X = _matrix([speed, rpm, temperature, rain], FEATURES)
        ok = np.isfinite(X).all(axis=1)
        out = np.zeros(len(X))
        if ok.any():
            Xo = _reorder(X[ok], m.features)
            out[ok] = m.raw_anomaly(Xo) if raw else m.predict(Xo)
        return pd.Series(out)

    return score


def _reorder(X: np.ndarray, features: list) -> np.ndarray:
    if list(features) == FEATURES:
        return X
    return X[:, [FEATURES.index(f) for f in features]]
