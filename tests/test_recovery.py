"""Repair of rejected telemetry and the live board, against plain Python."""

from __future__ import annotations

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from pitwall.operators import parse
from pitwall.plans import jobs, recovery
from pitwall.sources.replay import land_feed
from pitwall.sources.store import ProcessedStore
from pitwall.sources.tables import read_feed
from pitwall.sources.topics import Topic
from pitwall.streaming import jobs as stream_jobs

#: Rejected messages made up for the test: message key, text, and the driver and speed that can be recovered.
LETTERS = [
    ("A", '[{"driver_id": "B", "speed": 300}]', ("B", 300.0)), ("A", ' [ {"speed": "3e2"} ] ', ("A", 300.0)),
    (None, '{"driver_id": null, "speed": "12.5"}', (None, 12.5)), (None, '{"speed": 300}', None), ("A", '{"speed": "300 "}', None),
    ("A", '{"speed": "0300"}', None), ("A", '{"speed": "1e999"}', None), ("A", '{"speed": 1, "_error": null}', None),
    ("A", '[{"speed": 1}, {"speed": 2}]', None), ("A", '[[{"speed": 1}]]', None), ("A", '[{"speed": 1}', None), ("A", '[]', None),
    ("A", '[{"speed": 1}],[{"speed": 2}]', None), ("A", '{"driver_id": "B"}', None), ("A", None, None), ("A", '"300"', None),
]


def test_repairs_take_no_guessing(spark):
    rows = [(0, i, key, raw) for i, (key, raw, _) in enumerate(LETTERS)] * 2 + [(1, 0, "A", '{"driver_id": "A", "speed": 1}')]
    feed = spark.createDataFrame(rows, "feed_partition int, feed_offset long, msg_key string, raw string").withColumn("ingest_ts", F.lit("2026-03-02").cast("timestamp"))
    got = {r.feed_offset: r for r in parse.repair_telemetry(feed).collect()}
    assert len(got) == len(LETTERS)
    for i, (_, raw, want) in enumerate(LETTERS):
        assert got[i].recovered == (want is not None), raw
        assert (got[i].driver_id, got[i].speed) == (want or (None, None)), raw


def plain_repair(key: str | None, raw: str | None) -> bool:
    try:
        body = json.loads(raw or "")
    except ValueError:
        return False
    if isinstance(body, list) and len(body) == 1:
        body = body[0]
    if not isinstance(body, dict) or "_error" in body or ("driver_id" not in body and key is None):
        return False
    speed = body.get("speed")
    if isinstance(speed, str):
        speed = float(speed) if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", speed) else None
    return isinstance(speed, (int, float)) and not isinstance(speed, bool) and math.isfinite(speed)


def test_recovered_readings_are_stored_once(spark, sf001, out_dir):
    rows = recovery.recover_dead_letters(spark, sf001, out_dir).toPandas()
    letters = jobs.dead_letters(spark, sf001).select("feed_partition", "feed_offset")
    feed = read_feed(spark, sf001, "telemetry_feed").join(letters, ["feed_partition", "feed_offset"]).toPandas()
    want = {(r.feed_partition, r.feed_offset) for r in feed.itertuples() if plain_repair(r.msg_key, r.raw)}
    recovered = rows[rows.recovered]
    assert len(rows) == letters.count() and want and set(zip(recovered.feed_partition, recovered.feed_offset)) == want

    readings = jobs.telemetry(spark, sf001).select("driver_id", "ts", "feed_partition", "feed_offset", "speed").toPandas()
    for r in recovered.head(20).itertuples():
        def upto(table):
            same = table.driver_id.isna() if r.driver_id is None else table.driver_id == r.driver_id
            place = list(zip(table.ts, table.feed_partition, table.feed_offset))
            return [speed for speed, own, at in zip(table.speed, same, place) if own and at <= (r.ts, r.feed_partition, r.feed_offset)]
        speeds = upto(readings) + upto(recovered)
        assert r.rolling_avg_speed == pytest.approx(sum(speeds) / len(speeds))

    def outputs():
        store = ProcessedStore(spark, os.path.join(out_dir, "telemetry_processed"))
        return (store.read().count(), *(spark.read.parquet(os.path.join(out_dir, name)).count() for name in ("alerts_topic", "dlq_topic")))

    first = outputs()
    assert first == (len(recovered), (recovered.anomaly_score < -0.05).sum(), len(rows) - len(recovered))
    assert recovery.recover_dead_letters(spark, sf001, out_dir).count() == len(rows) and outputs() == first
    assert Topic("dlq_topic", os.path.join(out_dir, "dlq_topic")).read(spark).where("get_json_object(value, '$._error') = 'true'").count() == first[2]


def test_board_holds_the_latest_of_every_driver(spark, sf001, out_dir):
    got = {r.driver_id: r for r in stream_jobs.live_driver_board(spark, sf001).collect()}
    readings, stops = jobs.telemetry(spark, sf001).toPandas(), jobs.parse_pitstops(spark, sf001).toPandas()
    for table, seen in ((readings, "last_seen"), (stops, "last_stop")):
        latest = {}
        for r in table.itertuples():
            key = r.driver_id if isinstance(r.driver_id, str) else None
            latest[key] = max(latest.get(key, ()), (r.ts, r.feed_partition, r.feed_offset))
        assert {key: r[seen] for key, r in got.items() if r[seen]} == {key: at[0].to_pydatetime() for key, at in latest.items()}
    assert sum(r.stops for r in got.values()) == len(stops)
    scored = {(r.driver_id, r.ts): r for r in recovery.telemetry_job.enrich_and_score(
        read_feed(spark, sf001, "telemetry_feed"), read_feed(spark, sf001, "weather_feed"), jobs.given_models(spark, sf001)).collect()}
    for key, line in got.items():
        if line.last_seen:
            same = scored[key, line.last_seen]
            assert (line.temperature, line.rain_intensity, line.anomaly_score, line.tire_health) == pytest.approx(
                (same.temperature, same.rain_intensity, same.anomaly_score, same.tire_health))

    # The same messages in several micro-batches give the same board.
    for name in ("telemetry_feed", "pitstop_feed"):
        land_feed(read_feed(spark, sf001, name), os.path.join(out_dir, f"{name}.parquet"), 3)
    for name in ("weather_feed", "model_trees", "model_registry"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(out_dir, f"{name}.parquet"))
    assert {r.driver_id: r for r in stream_jobs.live_driver_board(spark, out_dir, max_files=1).collect()} == got
