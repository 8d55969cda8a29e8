"""Alert cuts, drift and model renewal against plain Python, on values made up for the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.ml import model_store
from pitwall.ml.trees import load_models
from pitwall.plans import jobs, tuning
from pitwall.schemas import FEATURES
from pitwall.sources.tables import read_table


def test_each_cut_counts_alerts_and_hits(spark):
    rows = [(200.0, -0.08), (300.0, -0.06), (341.0, -0.05), (340.0, 0.2), (250.0, -0.011), (249.0, 0.05)]
    got = {int(r.cut * 100): tuple(r)[1:] for r in tuning.grade_alerts(spark.createDataFrame(rows, "speed double, anomaly_score double")).collect()}
    assert list(got) == list(range(-10, 6))
    for cut, (alerts, hits, abnormal, precision, recall) in got.items():
        below = [speed for speed, score in rows if score < cut / 100]
        odd = [speed for speed in below if speed < 250 or speed > 340]
        assert (alerts, hits, abnormal) == (len(below), len(odd), 3)
        assert precision == (len(odd) / len(below) if below else None) and recall == len(odd) / 3
    empty = tuning.grade_alerts(spark.createDataFrame([], "speed double, anomaly_score double")).collect()
    assert len(empty) == 16 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None)}


def test_the_cut_in_use_gives_the_alerts_that_are_sent(spark, sf001):
    in_use = tuning.alert_quality(spark, sf001).where("cut = -0.05").first()
    assert in_use.alerts == jobs.alerts(spark, sf001).count()


def plain_drift(train: list, live: list) -> tuple:
    train, live = ([x for x in values if x is not None and math.isfinite(x)] for values in (train, live))
    if not train or not live:
        return len(train), len(live), None, None
    cuts = [min(v for v in train if sum(x <= v for x in train) * 10 >= k * len(train)) for k in range(1, 10)]
    psi = 0.0
    for b in range(10):
        e, a = (max(0.0001, sum(sum(c < x for c in cuts) == b for x in values) / len(values)) for values in (train, live))
        psi += (a - e) * math.log(a / e)
    return len(train), len(live), psi, sum(x < min(train) or x > max(train) for x in live) / len(live)


def test_drift_of_each_feature(spark):
    rng = np.random.default_rng(3)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    # A third of one feature is a single value, one has gaps, and one has no training values.
    train = [(float(rng.integers(0, 40)), 7.0 if i % 3 else float(i), None, float("nan") if i % 5 == 0 else rng.random()) for i in range(123)]
    live = [(float(rng.integers(-5, 30)), float(i), 1.0, None if i % 4 == 0 else rng.random() * 2) for i in range(77)]
    got = {r.feature: tuple(r)[1:] for r in tuning.measure_drift(spark.createDataFrame(train, schema).repartition(3), spark.createDataFrame(live, schema)).collect()}
    assert set(got) == set(FEATURES)
    for i, name in enumerate(FEATURES):
        assert got[name] == pytest.approx(plain_drift([r[i] for r in train], [r[i] for r in live]))


def test_a_better_wear_model_goes_into_service_once(spark, sf001, out_dir):
    trees, registry = (read_table(spark, sf001, name) for name in ("model_trees", "model_registry"))
    samples = read_table(spark, sf001, "wear_samples").withColumn("tire_wear", F.col("speed") * 2)  # the present model cannot know this rule
    before = load_models(trees, registry).wear.version
    first = tuning.renew_wear(trees, registry, samples, out_dir).first()
    assert first.promoted and first.new_rmse < first.present_rmse and first.version == before + 1
    again = tuning.renew_wear(trees, registry, samples, out_dir).first()
    assert not again.promoted and again.version == first.version and again.present_rmse == pytest.approx(first.new_rmse)
    in_service = load_models(*model_store.newest_version(spark, out_dir))
    assert in_service.wear.version == first.version and in_service.anomaly.score_offset == load_models(trees, registry).anomaly.score_offset
    kept = load_models(*model_store.load_models(spark, os.path.join(out_dir, f"version-{before}")))
    assert tuning.wear_error(samples.where("sample_id % 5 = 0").dropna(), kept.wear) == pytest.approx(first.present_rmse)


def test_no_model_is_trained_without_samples(spark, sf001, out_dir):
    trees, registry, samples = (read_table(spark, sf001, name) for name in ("model_trees", "model_registry", "wear_samples"))
    got = tuning.renew_wear(trees, registry, samples.limit(0), out_dir).first()
    assert (got.n_train, got.n_test, got.present_rmse, got.new_rmse, got.promoted) == (0, 0, None, None, False)
