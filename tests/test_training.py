"""Model fitting laws: forest calibration, outliers, determinism, wear accuracy, save/load."""

from __future__ import annotations

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.ml import model_store
from pitwall.ml import forest
from pitwall.ml.forest import approx_percentile, exact_percentile, grow_tree
from pitwall.ml.model_store import load_models as load_saved_models
from pitwall.ml.trees import ANOMALY, load_models, pack
from pitwall.ml.wear import fit_gbt, wear_label
from pitwall.plans import jobs, training
from pitwall.schemas import FEATURES
from pitwall.sources.tables import read_table


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return read_table(spark, sf001, "wear_samples")


def test_forest_laws_and_determinism(spark, samples):
    rows = training.training_rows(samples)
    nodes, forest = training.fit_forest(rows)
    scores = training.score_own_rpm(rows, training.ModelPair(forest, forest)).toPandas()
    share = (scores.anomaly_score < 0).mean()
    assert 0.04 <= share <= 0.06
    pdf = rows.toPandas().merge(scores, on="sample_id")
    outside = (pdf.speed < 250) | (pdf.speed > 340)
    if outside.any():
        assert pdf[outside].anomaly_score.mean() < pdf[~outside].anomaly_score.mean()
    _, again = training.fit_forest(rows.repartition(7, "rpm"))
    assert np.array_equal(forest.threshold, again.threshold)
    assert forest.score_offset == again.score_offset
    assert nodes.groupBy("tree_id").count().count() == 100
    assert nodes.agg(F.max("depth")).collect()[0][0] <= 8


def test_grow_tree_isolates_every_row():
    X = np.random.default_rng(0).uniform(size=(16, 4))
    nodes = grow_tree(X, np.random.default_rng(1), max_depth=10)
    leaves = [n for n in nodes if n["feature"] is None]
    assert sum(n["leaf_size"] for n in leaves) == 16
    assert all(n["leaf_size"] == 1 for n in leaves)


def test_wear_model_accuracy(spark, sf001):
    stats = jobs.wear_model_eval(spark, sf001).collect()[0]
    assert stats.n_train >= 700 and stats.n_test >= 150
    assert 9.0 <= stats.rmse <= 12.5
    fitted = jobs.tire_model_fit(spark, sf001).toPandas()
    labelled = read_table(spark, sf001, "wear_samples").toPandas().merge(fitted, on="sample_id")
    fit_rows = labelled[(labelled.sample_id % 5 != 0) & labelled.tire_wear.notna()]
    assert abs(fit_rows.tire_health.mean() - fit_rows.tire_wear.mean()) < 1.0


def test_wear_fit_ignores_partitioning(spark):
    # Made-up rows, more than MLlib reads whole to find split points.
    part = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(100_003)) / 100_003).alias(f) for i, f in enumerate(FEATURES)]
    rows = wear_label(spark.range(80_000).select("id", *part), noise="rpm")
    fits = [fit_gbt(rows.repartition(n, "id"), "wear_label", n_trees=2) for n in (3, 8)]
    assert fits[0].toDebugString.split("\n")[1:] == fits[1].toDebugString.split("\n")[1:]


def test_percentiles(spark):
    values = spark.range(1, 10001).select(F.col("id").cast("double").alias("v"), F.col("id").alias("k"))
    exact = exact_percentile(values, "v", 0.05)
    assert exact == pytest.approx(1 + 0.05 * 9999)
    approx = approx_percentile(values, "v", 0.05, rank_error=0.001)
    assert 0.049 * 10000 <= approx <= 0.051 * 10000 + 1


@pytest.mark.parametrize("repeated", [0, 700, 5000])
def test_exact_percentile_narrows_down(spark, monkeypatch, repeated):
    """Also among many equal values, at both ends and between two values."""
    monkeypatch.setattr(forest, "SORT_AT_MOST", 40)
    monkeypatch.setattr(forest, "SKETCH_ACCURACY", 50)
    numbers = np.concatenate([np.random.default_rng(1).normal(size=3000), np.full(repeated, 0.25)])
    values = spark.createDataFrame([(float(x),) for x in numbers] + [(None,)], "v double")
    for q in (0.0, 0.05, 0.6, 0.98, 1.0):
        assert exact_percentile(values, "v", q) == pytest.approx(np.quantile(numbers, q), abs=1e-12)
    assert exact_percentile(values.limit(0), "v", 0.5) is None


def test_unreadable_models_are_no_missing_models(spark, out_dir):
    assert load_saved_models(spark, out_dir) is None
    for name in ("trees", "registry"):
        os.makedirs(os.path.join(out_dir, name))
        with open(os.path.join(out_dir, name, "part-0.parquet"), "w") as file:
            file.write("no table")  # made-up damage
    with pytest.raises(Exception, match="(?i)parquet"):
        load_saved_models(spark, out_dir)


def test_first_run_trains_once(spark, sf001, out_dir, monkeypatch):
    """The second run finds the models that the first one saved, and appends nothing."""
    first = jobs.first_run(spark, sf001, out_dir, echo=False).count()
    monkeypatch.setattr(training, "train_models", lambda *_: pytest.fail("trained again"))
    assert jobs.first_run(spark, sf001, out_dir, echo=False).count() == first > 0


def test_model_save_load_scores_identically(spark, sf001, out_dir):
    trees = read_table(spark, sf001, "model_trees")
    registry = read_table(spark, sf001, "model_registry")
    model_store.save_models(trees, registry, out_dir)
    loaded = model_store.load_models(spark, out_dir)
    a, b = load_models(trees, registry), load_models(*loaded)
    X = np.random.default_rng(3).uniform([50, 13000, 20, 0], [500, 13000, 40, 1], (500, 4))
    assert np.array_equal(a.anomaly.predict(X), b.anomaly.predict(X))
    assert np.array_equal(a.wear.predict(X), b.wear.predict(X))
    assert model_store.load_models(spark, os.path.join(out_dir, "absent")) is None


def test_train_then_load_or_train(spark, samples, out_dir):
    trained = training.train_models(spark, samples, out_dir)
    assert model_store.both_present(trained.trees, trained.registry)
    pair, retrained = training.load_or_train(spark, trained.trees, trained.registry, samples, out_dir)
    assert not retrained and pair.anomaly.n_trees == 100 and pair.wear.n_trees == 50
    empty = trained.trees.where(F.lit(False))
    _, retrained = training.load_or_train(spark, empty, trained.registry, samples,
                                          os.path.join(out_dir, "again"))
    assert retrained
    assert math.isfinite(trained.pair.anomaly.score_offset)


def test_scoring_takes_bounded_memory():
    """Batches of many rows are scored block by block, with the same result as row by row."""
    nodes = pd.DataFrame([(t, n, "speed" if n == 0 else None, float(t), 1 if n == 0 else None, 2 if n == 0 else None, min(n, 1), n)
                          for t in range(100) for n in range(3)],
                         columns=["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "depth", "leaf_size"])
    forest = pack(ANOMALY, 1, FEATURES, nodes, sample_size=256)
    X = np.random.default_rng(1).uniform(0, 100, (20_000, len(FEATURES)))
    tracemalloc.start()
    try:
        scores = forest.raw_anomaly(X)
        assert tracemalloc.get_traced_memory()[1] < 16e6
    finally:
        tracemalloc.stop()
    assert np.array_equal(scores[::997], [forest.raw_anomaly(row[None])[0] for row in X[::997]])
