"""The whole batch job on a small hand-worked input, with small fixed models."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pitwall.ml.trees import load_models
from pitwall.operators import enrich, parse, views
from pitwall.plans import telemetry_job
from pitwall.schemas import FEED, MODEL_REGISTRY, MODEL_TREES
from pitwall.sources.store import ProcessedStore
from pitwall.sources.topics import Topic

INGEST = datetime(2026, 3, 2, tzinfo=timezone.utc)

# Two-tree forest (sample size 256, offset -0.55) and two-stump wear model
# (base 119.5), small enough to score by hand.
FOREST = [
    (0, 0, "speed", 240.0, 1, 2, 0, None), (0, 1, None, None, None, None, 1, 1),
    (0, 2, "speed", 345.0, 3, 4, 1, None), (0, 3, None, None, None, None, 2, 254),
    (0, 4, None, None, None, None, 2, 1),
    (1, 0, "rain_intensity", 0.9, 1, 4, 0, None), (1, 1, "speed", 400.0, 2, 3, 1, None),
    (1, 2, None, None, None, None, 2, 230), (1, 3, None, None, None, None, 2, 2),
    (1, 4, None, None, None, None, 1, 24),
]
WEAR = [
    (0, 0, "speed", 295.0, 1, 2, 0, -6.75), (0, 1, None, None, None, None, 1, -6.75),
    (0, 2, None, None, None, None, 1, 6.75),
    (1, 0, "rain_intensity", 0.5, 1, 2, 0, None), (1, 1, None, None, None, None, 1, -12.5),
    (1, 2, None, None, None, None, 1, 12.5),
]

# Telemetry and weather messages made up for the test: (timestamp, driver, speed)
# and (timestamp, body).
TELEMETRY = [(1000, "HAM", 300), (2000, "VER", 280), (3000, "HAM", 320), (4000, "LEC", 480),
             (6000, "HAM", 100), (8000, "VER", 290), (9500, "LEC", 260)]
WEATHER = [
    '{"track":"Monza","timestamp":2000,"temperature":30.0,"rain_intensity":0.5}',
    '{"track":"Monza","timestamp":5000,"rain_intensity":0.75}',
    '{"track":"Monza","timestamp":7000,"temperature":"warm","rain_intensity":"wet"',
    '{"track":"Monza","timestamp":9000,"temperature":22.0,"rain_intensity":0.25}',
]

EXPECTED = {  # id: (temperature, rain, rolling mean, anomaly score, tire health, alert)
    1: (25.0, 0.0, 300.0, 0.1099, 113.75, False),
    2: (30.0, 0.5, 280.0, 0.1099, 100.25, False),
    3: (30.0, 0.5, 310.0, 0.1099, 113.75, False),
    4: (30.0, 0.5, 480.0, -0.2944, 113.75, True),
    5: (25.0, 0.75, 240.0, -0.0935, 125.25, True),
    6: (25.0, 0.75, 285.0, 0.1099, 125.25, False),
    7: (22.0, 0.25, 370.0, 0.1099, 100.25, False),
}


@pytest.fixture()
def models(spark):
    forest = [("anomaly", t, n, f, thr, lc, rc, d, size, None) for t, n, f, thr, lc, rc, d, size in FOREST]
    wear = [("wear", t, n, f, thr, lc, rc, d, None, value if f is None else None)
            for t, n, f, thr, lc, rc, d, value in WEAR]
    trees = spark.createDataFrame(forest + wear, MODEL_TREES)
    feats = ["speed", "rpm", "temperature", "rain_intensity"]
    registry = spark.createDataFrame([("anomaly", 1, feats, 2, 256, -0.55, None, INGEST),
                                      ("wear", 1, feats, 2, None, None, 119.5, INGEST)], MODEL_REGISTRY)
    return load_models(trees, registry)


def feeds(spark, telemetry=TELEMETRY):
    tel = [(0, i, d, json.dumps({"driver_id": d, "track": "Monza", "timestamp": ts, "speed": sp}), INGEST)
           for i, (ts, d, sp) in enumerate(telemetry)]
    wx = [(0, i, None, body, INGEST) for i, body in enumerate(WEATHER)]
    return spark.createDataFrame(tel, FEED), spark.createDataFrame(wx, FEED)


#: Messages that the job must reject, made up for the test; a copy of one counts once.
INVALID = ['{"driver_id": "HAM"}']


def test_hand_worked_job(spark, models, out_dir):
    tel, wx = feeds(spark)
    tel = tel.union(spark.createDataFrame([(1, 0, None, INVALID[0], INGEST)] * 2, FEED))
    outputs = telemetry_job.JobOutputs(
        store=ProcessedStore(spark, os.path.join(out_dir, "table")),
        dead_letter_topic=Topic("dlq", os.path.join(out_dir, "dlq")),
        alert_topic=Topic("alerts", os.path.join(out_dir, "alerts")), echo=False)
    rows = {r.id: r for r in telemetry_job.run_batch(spark, tel, wx, models, outputs).collect()}
    assert set(rows) == set(EXPECTED)
    for i, (temp, rain, mean, score, wear, _) in EXPECTED.items():
        r = rows[i]
        assert (r.temperature, r.rain_intensity, r.rolling_avg_speed) == (temp, rain, mean)
        assert r.anomaly_score == pytest.approx(score, abs=5e-5)
        assert r.tire_health == pytest.approx(wear)
        assert r.lap == 0
    letters = [json.loads(m.value) for m in outputs.dead_letter_topic.read(spark).collect()]
    assert letters == [{"_error": True, "raw": text} for text in INVALID]
    alerts = [json.loads(m.value) for m in outputs.alert_topic.read(spark).collect()]
    assert sorted(a["speed"] for a in alerts) == [100, 480]
    assert all(set(a) == set(telemetry_job.ALERT_MESSAGE) for a in alerts)
    # A replay of the same batch leaves the table unchanged.
    telemetry_job.run_batch(spark, tel, wx, models, outputs)
    assert outputs.store.read().count() == 7


def test_original_weather_rule_gives_defaults(spark):
    tel, wx = feeds(spark)
    out = enrich.with_weather(parse.parse_telemetry(tel), parse.weather_by_telemetry_rule(wx))
    assert {(r.temperature, r.rain_intensity) for r in out.collect()} == {(25.0, 0.0)}


def test_replay_cut_comes_before_driver_filter(spark, models):
    tel, wx = feeds(spark)
    scored = telemetry_job.score_readings(enrich.enriched_readings(parse.parse_telemetry(tel),
                                                                   parse.parse_weather(wx)), models)
    table = telemetry_job.processed_rows(scored)
    view = views.replay_view(table, ["HAM"], n=10, fetch=4)
    assert [r.id for r in view.collect()] == [5]
    assert sorted(r.id for r in views.driver_filter(table, ["HAM"]).collect()) == [1, 3, 5]
    full = views.replay_view(table, ["HAM", "VER", "LEC"], n=10, fetch=7)
    assert [r.id for r in views.recent_anomalies(full).collect()] == [5, 4]
    latest = views.latest_reading(full).collect()[0]
    assert (latest.tire_health, latest.temperature, latest.rain_intensity) == (100.25, 22.0, 0.25)
    assert views.driver_filter(table, []).count() == 0


def test_alert_cut_is_strict(spark):
    df = spark.createDataFrame([(1, -0.05), (2, -0.0500001), (3, None)], "id long, anomaly_score double")
    assert [r.id for r in df.where(views.is_anomalous(F.col("anomaly_score"))).collect()] == [2]
