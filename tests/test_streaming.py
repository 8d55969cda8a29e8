"""Streamed jobs equal their batch definitions in arrival order, across restarts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pitwall.plans import jobs
from pitwall.sources.replay import land_feed
from pitwall.sources.tables import read_table, table_path
from pitwall.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    """The sf0.01 feeds with the telemetry feed landed as four files in arrival order."""
    src = os.path.join(data_root, "sf0.01")
    folder = str(tmp_path_factory.mktemp("landed"))
    land_feed(read_table(spark, src, "telemetry_feed"), table_path(folder, "telemetry_feed"), 4)
    for name in ("weather_feed", "pitstop_feed", "processed_readings", "model_trees", "model_registry",
                 "wear_samples"):
        read_table(spark, src, name).write.parquet(table_path(folder, name))
    return folder


def test_restart_gives_the_same_rows(spark, landed, out_dir):
    restarted = stream_jobs.stream_checkpoint_restart(spark, landed, os.path.join(out_dir, "r")).toPandas()
    straight = stream_jobs.stream_running_avg(spark, landed, os.path.join(out_dir, "s")).toPandas()
    key = ["feed_partition", "feed_offset"]
    a = restarted.sort_values(key).reset_index(drop=True)
    b = straight.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.rolling_avg_speed - b.rolling_avg_speed).abs().max() < 1e-9


def test_every_task_lands_its_share_of_a_slice(spark, sf001, tmp_path):
    """Slices follow each other in time, and none is written by a single task."""
    folder = str(tmp_path / "in")
    read_table(spark, sf001, "telemetry_feed").repartition(4).write.parquet(table_path(folder, "telemetry_feed"))
    landed, before, last = tmp_path / "out" / "landed", set(), None
    for _ in stream_jobs._sliced_feed(spark, folder, str(tmp_path / "out"), 3):
        files = {str(f) for f in landed.glob("*.parquet")}
        first, end = spark.read.parquet(*(files - before)).agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
        assert len(files - before) > 1
        assert last is None or first > last
        before, last = files, end
    assert spark.read.parquet(str(landed)).count() == read_table(spark, sf001, "telemetry_feed").count()


def test_replayed_batch_appends_nothing(spark, landed, out_dir):
    """The first micro-batch runs twice, and every reading is still stored once."""
    table = stream_jobs.stream_table_append(spark, landed, out_dir)
    n = jobs.parse_telemetry(spark, landed).count()
    assert table.count() == n
    assert table.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first() == (1, n, n)


def test_streamed_weather_of_the_own_track(spark, landed, out_dir):
    got = stream_jobs.stream_weather_asof_by_track(spark, landed, out_dir, max_files=1)
    want = jobs.weather_asof_by_track(spark, landed)
    assert got.count() == want.count()
    assert got.select(want.columns).exceptAll(want).isEmpty()


def test_stream_views(spark, sf001, out_dir):
    recent = stream_jobs.stream_recent_rows(spark, sf001, os.path.join(out_dir, "recent"))
    assert sorted(r.id for r in recent.collect()) == sorted(r.id for r in jobs.recent_rows(spark, sf001).collect())
    pits = stream_jobs.stream_pitstops(spark, sf001, os.path.join(out_dir, "pits"))
    assert pits.count() == jobs.parse_pitstops(spark, sf001).count()
    letters = stream_jobs.stream_dead_letters(spark, sf001, os.path.join(out_dir, "dlq"))
    assert letters.select(F.count("*")).collect()[0][0] == jobs.dead_letters(spark, sf001).count()
