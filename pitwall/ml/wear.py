"""The tire-wear model: boosted regression trees fitted with MLlib.

MLlib's ``GBTRegressor`` fits the ensemble across the cluster (binned split
search over distributed histograms). The fitted model is then exported into the
job's node-table format, so scoring, saving and loading treat it exactly like
the stored wear model: prediction = base value + sum of the weighted leaf values
reached, a row going left when its feature is at most the threshold (MLlib's
rule for continuous splits).
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.trees import WEAR
from pitwall.schemas import FEATURES, MODEL_TREES

#: Wear label used to make training data: 0.3 * speed + 0.2 * temperature + 50 * rain.
LABEL_WEIGHTS = {"speed": 0.3, "temperature": 0.2, "rain_intensity": 50.0}
#: Training rows in a partition while the trees are fitted.
PARTITION_ROWS = 250_000


def wear_label(df: DataFrame, noise: str | None = None) -> DataFrame:
    """Rows with ``wear_label`` from the formula, plus an optional noise column."""
    label = sum((F.col(c) * F.lit(w) for c, w in LABEL_WEIGHTS.items()), F.lit(0.0))
    if noise:
        label = label + F.col(noise)
    return df.withColumn("wear_label", label)


def fit_gbt(training: DataFrame, label: str = "tire_wear", n_trees: int = 50, max_depth: int = 3,
            step_size: float = 0.15, max_bins: int = 256, seed: int = 42):
    """Fit MLlib boosted trees on the four features in order.

    On large tables MLlib draws the rows that it takes split points from partition by partition. Rows are
    therefore dealt out and sorted by their own values, so the table's partitioning does not change the model.
    """
    rows = training.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], F.col(label).cast("double").alias("_label"))
    partitions = rows.count() // PARTITION_ROWS + 1
    rows = rows.repartition(partitions, *rows.columns).sortWithinPartitions(*rows.columns)
    data = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="error").transform(rows)
    gbt = GBTRegressor(featuresCol="_features", labelCol="_label", maxIter=n_trees, maxDepth=max_depth,
                       stepSize=step_size, maxBins=max_bins, seed=seed, lossType="squared")
    return gbt.fit(data)


def _depths(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("node_id").reset_index(drop=True)
    depth = {0: 0}
    for node, left, right in zip(pdf.node_id, pdf.left_child, pdf.right_child):
        if left >= 0:
            depth[int(left)] = depth[int(node)] + 1
            depth[int(right)] = depth[int(node)] + 1
    pdf["depth"] = [depth[int(n)] for n in pdf.node_id]
    leaf = pdf.left_child < 0
    out = pd.DataFrame({
        "model": WEAR,
        "tree_id": pdf.tree_id.astype("int32"),
        "node_id": pdf.node_id.astype("int32"),
        "feature": [None if lf else FEATURES[int(f)] for f, lf in zip(pdf.feature_index, leaf)],
        "threshold": np.where(leaf, np.nan, pdf.threshold),
        "left_child": pd.array([None if lf else int(c) for c, lf in zip(pdf.left_child, leaf)], dtype="Int32"),
        "right_child": pd.array([None if lf else int(c) for c, lf in zip(pdf.right_child, leaf)], dtype="Int32"),
        "depth": pdf.depth.astype("int32"),
        "leaf_size": pd.array([int(c) if lf else None for c, lf in zip(pdf.raw_count, leaf)], dtype="Int64"),
        "leaf_value": np.where(leaf, pdf.weight * pdf.prediction, np.nan),
    })
    return out


def export_gbt(model, path: str) -> DataFrame:
    """Save an MLlib GBT model under ``path`` and return it as a node table.

    Leaf values carry the tree weights, so the base value of the export is 0.
    """
    model.write().overwrite().save(path)
    spark = SparkSession.active()
    data = spark.read.parquet(os.path.join(path, "data"))
    weights = spark.read.parquet(os.path.join(path, "treesMetadata")).select(
        F.col("_1").alias("tree_id"), F.col("_3").alias("weight"))
    nodes = data.select(
        F.col("treeID").alias("tree_id"), F.col("nodeData.id").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.rawCount").alias("raw_count"),
        F.col("nodeData.leftChild").alias("left_child"), F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    ).join(F.broadcast(weights), "tree_id")
    return nodes.groupBy("tree_id").applyInPandas(_depths, MODEL_TREES)
