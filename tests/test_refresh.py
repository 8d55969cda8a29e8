"""Views and result tables that are refreshed on a timer."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest

from pitwall.operators import views
from pitwall.plans import dashboard, jobs
from pitwall.schemas import PROCESSED
from pitwall.sources.replay import land_feed
from pitwall.sources.tables import read_table, table_path
from pitwall.streaming import jobs as stream_jobs
from pitwall.streaming import pipeline
from pitwall.streaming.sources import table_stream


def test_newest_rows_filter_the_scan(spark, sf001):
    """The smallest of the newest ids reaches the scan, and ids may be fewer than asked for."""
    table = jobs.processed_table(spark, sf001)
    recent = views.recent_rows(table, 500)
    want = sorted((r.id for r in table.select("id").collect()), reverse=True)
    assert [r.id for r in recent.collect()] == want[:500]
    assert f"GreaterThanOrEqual(id,{want[499]})" in recent._jdf.queryExecution().executedPlan().toString()
    assert views.recent_rows(table.limit(3), 500).count() == 3


def test_views_come_two_seconds_apart(spark, sf001):
    reads = []

    def read():
        reads.append(time.monotonic())
        return jobs.processed_table(spark, sf001)

    shown = [view.count() for view in dashboard.refresh_views(read, jobs.given_models(spark, sf001), refreshes=3)]
    assert shown == [views.replay_view(jobs.processed_table(spark, sf001)).count()] * 3
    assert all(b - a >= 1.99 for a, b in zip(reads, reads[1:]))
    with pytest.raises(ValueError):
        next(dashboard.refresh_views(read, None, interval=0.5))


def test_recent_rows_are_refreshed_while_rows_arrive(spark, sf001, out_dir):
    table = jobs.processed_table(spark, sf001)
    folder = os.path.join(out_dir, "rows")
    for part in table.randomSplit([1.0, 1.0, 1.0], 7):
        part.coalesce(1).write.mode("append").parquet(folder)
    query, kept = stream_jobs.start_recent_rows(spark, table_stream(spark, folder, PROCESSED, max_files_per_trigger=1), out_dir)
    pipeline.catch_up(query)
    starts = [datetime.fromisoformat(p["timestamp"]) for p in query.recentProgress if p["numInputRows"]]
    assert len(starts) == 3 and (starts[-1] - starts[0]).total_seconds() >= 2
    want = [r.id for r in jobs.recent_rows(spark, sf001).collect()]
    assert sorted((r.id for r in kept.read().collect()), reverse=True) == want


def test_live_dashboard(spark, sf001, tmp_path):
    """Micro-batches and refreshes leave the same panels as one look at the stored table."""
    folder = str(tmp_path / "feeds")
    land_feed(read_table(spark, sf001, "telemetry_feed"), table_path(folder, "telemetry_feed"), 3)
    for name in ("weather_feed", "model_trees", "model_registry"):
        read_table(spark, sf001, name).write.parquet(table_path(folder, name))
    out = str(tmp_path / "out")
    rows = stream_jobs.live_dashboard(spark, folder, out, every=1, max_files=1).toPandas().sort_values("id", ascending=False)
    stored = stream_jobs.ProcessedStore(spark, os.path.join(out, "telemetry_processed")).read()
    want = views.replay_view(stored).toPandas().sort_values("id", ascending=False)
    assert rows["id"].tolist() == want["id"].tolist() and len(rows)
    assert rows["in_table"].tolist() == [i < 20 for i in range(len(rows))]
    assert rows["is_latest"].tolist() == [i == 0 for i in range(len(rows))]
    assert rows[rows.in_anomalies]["id"].tolist() == want[want.anomaly_score < -0.05]["id"].tolist()[:10]
    panels = os.path.join(out, "panels")
    assert set(os.listdir(panels)) == {"rows", *dashboard.panels(stored)}
    assert spark.read.parquet(os.path.join(panels, "latest_rows", "version-2")).count() == 20
