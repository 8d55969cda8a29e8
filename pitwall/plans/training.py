"""Training both models, and loading them with a retrain fallback.

The caller supplies the training rows (``wear_samples``). Rows count once per
sample id, so a sample repeated under a new id counts twice. Both fits and the
calibration run as Spark jobs; only the fitted models (bounded in size) are
collected to be broadcast for scoring.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml import model_store
from pitwall.ml.forest import calibrate, collect_forest, fit_forest_nodes
from pitwall.ml.scoring import feature_columns
from pitwall.ml.trees import ModelPair, load_models
from pitwall.ml.wear import export_gbt, fit_gbt
from pitwall.operators.ordering import cut_lineage
from pitwall.schemas import FEATURES

#: Forest settings: trees, rows per tree, share of training rows scored below 0.
FOREST_TREES = 100
FOREST_SAMPLE = 256
CONTAMINATION = 0.05
#: Boosted-tree settings: rounds and depth.
WEAR_TREES = 50
WEAR_DEPTH = 3
SEED = 42


def training_rows(samples: DataFrame) -> DataFrame:
    """Samples with all four features present."""
    cond = None
    for f in FEATURES:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return samples.where(cond)


@dataclass
class TrainedModels:
    trees: DataFrame
    registry: DataFrame
    pair: ModelPair


def fit_forest(rows: DataFrame, key: str = "sample_id", seed: int = SEED,
               n_trees: int = FOREST_TREES, sample_size: int = FOREST_SAMPLE,
               contamination: float = CONTAMINATION, approximate: bool = False):
    """Fit and calibrate the forest; returns (node table, packed forest)."""
    nodes, psi = fit_forest_nodes(rows, key=key, n_trees=n_trees, sample_size=sample_size, seed=seed)
    nodes = cut_lineage(nodes)
    forest = collect_forest(nodes, psi)
    own = [F.col(f).cast("double") for f in FEATURES]
    forest.score_offset = calibrate(rows, forest, own, contamination, approximate=approximate)
    return nodes, forest


def fit_wear(rows: DataFrame, work_path: str, seed: int = SEED, n_trees: int = WEAR_TREES,
             max_depth: int = WEAR_DEPTH):
    """Fit the boosted wear model on rows with a label; returns (node table, packed model)."""
    labelled = rows.where(F.col("tire_wear").isNotNull())
    model = fit_gbt(labelled, n_trees=n_trees, max_depth=max_depth, seed=seed)
    nodes = cut_lineage(export_gbt(model, work_path))
    from pitwall.ml.trees import WEAR, pack
    packed = pack(WEAR, 1, FEATURES, nodes.toPandas(), base_value=0.0)
    return nodes, packed


def train_models(spark: SparkSession, samples: DataFrame, model_dir: str, seed: int = SEED) -> TrainedModels:
    """Fit both models on the samples, save them under ``model_dir`` and register them."""
    rows = cut_lineage(training_rows(samples))
    forest_nodes, forest = fit_forest(rows, seed=seed)
    wear_nodes, wear = fit_wear(rows, os.path.join(model_dir, "mllib_wear"), seed=seed)
    trees = forest_nodes.unionByName(wear_nodes)
    registry = model_store.registry_rows(spark, forest.n_trees, forest.sample_size, forest.score_offset,
                                         wear.n_trees, 0.0)
    model_store.save_models(trees, registry, model_dir)
    saved = model_store.load_models(spark, model_dir)
    return TrainedModels(saved[0], saved[1], ModelPair(forest, wear))


def load_or_train(spark: SparkSession, trees: DataFrame | None, registry: DataFrame | None,
                  samples: DataFrame, model_dir: str) -> tuple[ModelPair, bool]:
    """Both models from the given tables, or as saved in ``model_dir``; when either is missing, train and save both.

    Returns the models and whether they were trained.
    """
    for found in ((trees, registry), model_store.load_models(spark, model_dir)):
        if found and None not in found and model_store.both_present(*found):
            pair = load_models(*found)
            if pair is not None:
                return pair, False
    trained = train_models(spark, samples, model_dir)
    return trained.pair, True


def score_own_rpm(rows: DataFrame, pair: ModelPair, key: str = "sample_id") -> DataFrame:
    """Score rows with their own rpm (as during training)."""
    from pitwall.ml.trees import score_udf
    score = score_udf(rows.sparkSession, pair)
    return rows.select(key, score(*feature_columns(rows, measured_rpm=True)).alias("_s")).select(
        key, F.col("_s.anomaly_score").alias("anomaly_score"), F.col("_s.tire_health").alias("tire_health"))
