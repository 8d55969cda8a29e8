"""Saving and loading models in the job's own format.

A model folder holds two Parquet tables with the schemas of ``model_trees`` and
``model_registry``: ``trees/`` (one row per node) and ``registry/`` (one row per
model version). No pickles are involved, so any Spark job can read a model.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.trees import ANOMALY, WEAR
from pitwall.schemas import FEATURES, MODEL_REGISTRY, MODEL_TREES
from pitwall.sources.batch_log import entry_names
from pitwall.sources.tables import read_if_any

VERSION = "version-"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def save_models(trees: DataFrame, registry: DataFrame, path: str) -> None:
    """Write a node table and its registry rows under ``path``."""
    _typed(trees, MODEL_TREES).write.mode("overwrite").parquet(os.path.join(path, "trees"))
    _typed(registry, MODEL_REGISTRY).write.mode("overwrite").parquet(os.path.join(path, "registry"))


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    """The node table and registry saved under ``path``, or None when absent."""
    trees, registry = (read_if_any(spark, os.path.join(path, name)) for name in ("trees", "registry"))
    if trees is None or registry is None:
        return None
    return _typed(trees, MODEL_TREES), _typed(registry, MODEL_REGISTRY)


def save_version(trees: DataFrame, registry: DataFrame, path: str, version: int) -> None:
    """Save models as one version among others under ``path``."""
    save_models(trees, registry, os.path.join(path, f"{VERSION}{version}"))


def newest_version(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame] | None:
    """The models of the highest version under ``path``, or None when there is none. One left half written does not count."""
    numbers = sorted(int(name.removeprefix(VERSION)) for name in entry_names(spark, path) if name.startswith(VERSION))
    for number in reversed(numbers):
        folder = os.path.join(path, f"{VERSION}{number}")
        if "_SUCCESS" in entry_names(spark, os.path.join(folder, "registry")):
            return load_models(spark, folder)
    return None


def both_present(trees: DataFrame, registry: DataFrame) -> bool:
    """True when both models have a registry entry and at least one node."""
    have_reg = {r.model for r in registry.select("model").distinct().collect()}
    have_nodes = {r.model for r in trees.select("model").distinct().collect()}
    return {ANOMALY, WEAR} <= have_reg and {ANOMALY, WEAR} <= have_nodes


def registry_rows(spark: SparkSession, n_anomaly_trees: int, sample_size: int, score_offset: float,
                  n_wear_trees: int, base_value: float, version: int = 1) -> DataFrame:
    """Registry entries for a freshly trained pair of models."""
    now = datetime.now(timezone.utc)
    rows = [(ANOMALY, version, FEATURES, n_anomaly_trees, sample_size, float(score_offset), None, now),
            (WEAR, version, FEATURES, n_wear_trees, None, None, float(base_value), now)]
    return spark.createDataFrame(rows, MODEL_REGISTRY)
