"""Race summaries on hand-worked values made up for the test."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from pitwall.ml.scoring import rescore_table
from pitwall.plans import jobs, repair
from pitwall.schemas import PROCESSED

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_repair(spark, sf001):
    def row(id, temperature, rain, event_time, speed=300.0):
        return (id, "A", speed, temperature, rain, 300.0, 0, event_time, 0.0, 0.0, None, None)

    rows = spark.createDataFrame([row(1, 25.0, 0.0, 500), row(2, 25.0, 0.0, 900), row(3, 25.0, 0.0, 2000, 301.0), row(4, None, 0.0, 2000),
                                  row(5, 25.0, 0.0, None, 302.0), row(6, 25.0, 0.0, 9000, 303.0)], PROCESSED)
    weather = spark.createDataFrame([(0, 1, 1000, 30.0, 0.5), (0, 2, 1000, 31.0, None), (0, 3, 8000, None, 0.25)],
                                    "feed_partition int, feed_offset long, timestamp long, temperature double, rain_intensity double")
    models = jobs.given_models(spark, sf001)
    fixed = repair.repair_rows(rows, weather, models)
    got = {r.id: (r.event_time, r.temperature, r.rain_intensity) for r in fixed.collect()}
    assert got == {1: (500, 25.0, 0.0), 3: (2000, 31.0, 0.0), 4: (2000, None, 0.0), 5: (None, 25.0, 0.0), 6: (9000, 25.0, 0.25)}
    assert sorted(map(str, fixed.collect())) == sorted(map(str, rescore_table(fixed, models).collect()))
