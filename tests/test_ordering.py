"""Row ids, running means and the as-of join against brute force, under skew."""

from __future__ import annotations

import gc
import os
import random
import time
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators import enrich, ordering
from pitwall.operators.ordering import asof_latest, number_rows, running_mean

BASE = datetime(2026, 3, 2)


def readings(spark, n=3000, seed=7):
    """Made-up readings: one hot driver with a third of the rows, a null driver, tied times."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = rng.random()
        driver = "HOT" if r < 0.34 else (None if r < 0.38 else f"D{rng.randrange(12)}")
        if r > 0.97:
            driver = " HOT"                      # spacing makes another driver
        ts = BASE + timedelta(seconds=rng.randrange(n // 3))   # many exact ties
        rows.append((i % 3, i, driver, "T1" if r < 0.5 else ("T2" if r < 0.9 else None), ts,
                     float(rng.randrange(200, 400)) + rng.random()))
    return spark.createDataFrame(rows, "feed_partition int, feed_offset long, driver_id string, track string, "
                                       "ts timestamp, speed double")


def weather(spark, n=400, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = BASE + timedelta(seconds=rng.randrange(1000))
        temp = None if rng.random() < 0.1 else 20.0 + rng.random() * 15
        rows.append((0, i, "T1" if rng.random() < 0.6 else "T2", ts, temp, rng.random()))
    return spark.createDataFrame(rows, "feed_partition int, feed_offset long, track string, ts timestamp, "
                                       "temperature double, rain_intensity double")


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    """Cut every partition into several chunks."""
    monkeypatch.setattr(ordering, "CHUNK_BITS", 6)


def test_chunks_have_a_largest_size_and_keep_the_order(spark):
    numbered = number_rows(spark.range(1000).select(F.col("id").alias("n")), ["n"], partitions=2)
    chunks = numbered.groupBy(ordering.CHUNK).agg(F.count("*"), F.min("id"), F.max("id")).orderBy(ordering.CHUNK).collect()
    assert all(n <= 64 and last - first == n - 1 for _, n, first, last in chunks)
    assert [c[2] for c in chunks] == sorted(c[2] for c in chunks)
    assert numbered.where("id != n + 1").isEmpty()


def test_checkpoints_go_when_their_rows_are_no_longer_used(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    rows = ordering.cut_lineage(spark.range(10))
    assert rows.count() == 10 and set(os.listdir(folder)) - before
    added = set(os.listdir(folder)) - before
    del rows
    for _ in range(60):
        gc.collect()
        spark._jvm.System.gc()
        if not added & set(os.listdir(folder)):
            return
        time.sleep(0.5)
    pytest.fail(f"left over: {added}")


@pytest.mark.parametrize("partitions", [1, 7, 31])
def test_ids_and_running_mean(spark, partitions):
    df = readings(spark)
    numbered = number_rows(df, enrich.PROCESSING_ORDER, partitions=partitions)
    got = running_mean(numbered, ["driver_id"], "speed", "avg").toPandas()
    pdf = df.toPandas().sort_values(enrich.PROCESSING_ORDER, kind="mergesort").reset_index(drop=True)
    pdf["id"] = range(1, len(pdf) + 1)
    pdf["key"] = pdf["driver_id"].fillna("\0null")
    pdf["avg"] = pdf.groupby("key")["speed"].transform(lambda s: s.cumsum() / range(1, len(s) + 1))
    merged = pdf.merge(got, on=["feed_partition", "feed_offset"], suffixes=("", "_got"))
    assert len(merged) == len(pdf) == len(got)
    assert (merged["id"] == merged["id_got"]).all()
    assert (merged["avg"] - merged["avg_got"]).abs().max() < 1e-9


def brute_asof(left: pd.DataFrame, right: pd.DataFrame, by=None):
    out = {}
    for row in left.itertuples():
        cand = right[right.ts <= row.ts]
        if by:
            cand = cand[(cand[by] == getattr(row, by)) & cand[by].notna()] if getattr(row, by) is not None else cand[0:0]
        if len(cand) == 0:
            out[row.feed_offset] = (25.0, 0.0)
            continue
        best = cand.sort_values(["ts", "feed_offset"]).iloc[-1]
        temp = 25.0 if pd.isna(best.temperature) else best.temperature
        out[row.feed_offset] = (temp, best.rain_intensity)
    return out


@pytest.mark.parametrize("by", [None, "track"])
def test_asof_matches_brute_force(spark, by):
    left = readings(spark, n=1200)
    right = weather(spark)
    got = enrich.with_weather(left, right, by=by, partitions=9).toPandas()
    want = brute_asof(left.toPandas(), right.toPandas(), by)
    assert len(got) == len(want)
    for row in got.itertuples():
        assert (row.temperature, row.rain_intensity) == pytest.approx(want[row.feed_offset]), row


def test_asof_keeps_row_count_for_any_chunking(spark):
    left = readings(spark, n=500)
    right = weather(spark, n=50)
    for parts in (1, 3, 64):
        out = asof_latest(left, right, ["temperature"], partitions=parts)
        assert out.count() == 500


def test_weather_tie_and_null_do_not_fall_back(spark):
    left = spark.createDataFrame([(0, 1, BASE + timedelta(seconds=2)), (0, 2, BASE + timedelta(seconds=6)),
                                  (0, 3, BASE)], "feed_partition int, feed_offset long, ts timestamp")
    right = spark.createDataFrame([(0, 0, "T", BASE + timedelta(seconds=2), 30.0, 0.5),
                                   (0, 1, "T", BASE + timedelta(seconds=5), None, 0.75)],
                                  "feed_partition int, feed_offset long, track string, ts timestamp, "
                                  "temperature double, rain_intensity double")
    got = {r.feed_offset: (r.temperature, r.rain_intensity)
           for r in enrich.with_weather(left, right).collect()}
    assert got == {1: (30.0, 0.5), 2: (25.0, 0.75), 3: (25.0, 0.0)}


def test_running_state_matches_last_mean(spark, sf001):
    from pitwall.plans import jobs
    state = {r.driver_id: r for r in jobs.running_avg_state(spark, sf001).collect()}
    running = jobs.running_avg_speed(spark, sf001)
    last = (running.join(enrich.with_row_ids(jobs.telemetry(spark, sf001)).select("feed_partition", "feed_offset", "id"),
                         ["feed_partition", "feed_offset"])
            .groupBy("driver_id").agg(F.max_by("rolling_avg_speed", "id").alias("m")).collect())
    for r in last:
        assert state[r.driver_id].mean_speed == pytest.approx(r.m, rel=1e-12)
