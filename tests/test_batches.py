"""What streams keep between micro-batches: messages seen, commit markers and weather."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pitwall.operators import enrich
from pitwall.sources.batch_log import BatchLog
from pitwall.sources.store import ProcessedStore
from pitwall.streaming import seen, weather

START = datetime(2026, 3, 2)


def messages(spark, keys):
    return spark.createDataFrame([(p, n, "x") for p, n in keys], "feed_partition int, feed_offset long, raw string")


def test_log_reads_few_folders_after_many_batches(spark, out_dir):
    log = BatchLog(spark, out_dir, "n long", fold_every=3)
    assert log.before() is None
    for batch in range(14):
        log.write(batch, spark.createDataFrame([(batch,)], "n long"))
        assert len(log.folders()) <= 1 + 3
    assert sorted(r.n for r in log.before().collect()) == list(range(14))
    assert sorted(r.n for r in log.before(13).collect()) == list(range(13))
    # Merged folders go one snapshot later; those of another run stay.
    assert len(os.listdir(out_dir)) < 10
    again = BatchLog(spark, out_dir, "n long", fold_every=3)
    again.write(13, spark.createDataFrame([(99,)], "n long"))
    assert sorted(r.n for r in again.before().collect()) == [*range(13), 99]


def test_unfinished_snapshot_is_ignored(spark, out_dir):
    log = BatchLog(spark, out_dir, "n long", fold_every=1)
    log.write(0, spark.createDataFrame([(0,)], "n long"))
    os.makedirs(os.path.join(out_dir, "upto-0", "_temporary"))
    assert log.before(1).count() == 1


def test_damaged_log_raises(spark, out_dir):
    """A log that cannot be read is an error, not an empty log."""
    log = BatchLog(spark, out_dir, "n long")
    os.makedirs(os.path.join(out_dir, "batch-0"))
    with open(os.path.join(out_dir, "batch-0", "part-0.parquet"), "w") as file:
        file.write("no table")  # made-up damage
    with pytest.raises(Exception, match="(?i)parquet"):
        log.before().count()


def test_each_message_comes_once(spark, out_dir, monkeypatch):
    """Late originals stay, copies go at any distance, and a complete feed leaves one run a partition."""
    monkeypatch.setattr(seen, "SPAN_BITS", 4)
    draw = random.Random(1)
    keys = [(p, n) for p in range(2) for n in range(300)]
    late = set(draw.sample(keys, 40))
    order = [k for k in keys if k not in late] + sorted(late)
    batches = [order[i::5] + draw.sample(order, 30) for i in range(5)]
    log, got = seen.SeenMessages(spark, out_dir), []
    for i, batch in enumerate(batches):
        for _ in range(2 if i == 3 else 1):  # the fourth batch runs again after a stop
            fresh = [(r.feed_partition, r.feed_offset) for r in log.unseen(messages(spark, batch), i).collect()]
            log.note(messages(spark, batch), i)
        got += fresh
    assert sorted(got) == keys
    assert sorted(tuple(r) for r in log.log.before().collect()) == [(0, 0, 299), (1, 0, 299)]
    assert log.unseen(messages(spark, [(0, 5), (7, 5)]), 9).count() == 1


def test_store_reads_as_few_markers_after_many_batches(spark, out_dir):
    row = spark.createDataFrame([(1, "KZR")], "id long, driver_id string")
    columns = [F.lit(None).cast(kind).alias(name) for name, kind in
               [("speed", "double"), ("temperature", "double"), ("rain_intensity", "double"), ("rolling_avg_speed", "double"), ("lap", "int"),
                ("event_time", "long"), ("anomaly_score", "double"), ("tire_health", "double"), ("lat", "double"), ("lon", "double")]]
    store = ProcessedStore(spark, out_dir)
    store.commits.fold_every = 2
    for batch in range(0, 14, 2):
        assert store.append(row.select("*", *columns), batch)
    assert len(store.commits.folders()) <= 3
    assert not store.append(row.select("*", *columns), 2)
    with pytest.raises(ValueError):
        store.append(row.select("*", *columns), 3)
    assert sorted(r.id for r in store.read().collect()) == list(range(1, 8))
    assert [r.id for r in store.newest(2).collect()] == [7, 6]


@pytest.mark.parametrize("by", [None, "track"])
def test_weather_of_few_days_is_enough(spark, out_dir, by):
    draw = random.Random(4)

    def moment():
        return START + timedelta(minutes=draw.randint(0, 9 * 24 * 60))

    rows = [(0, i, draw.choice(["T1", "T2", None]), i, moment(), draw.choice([None, float(i)]), 0.5) for i in range(120)]
    readings = spark.createDataFrame([(1, i, draw.choice(["T1", "T2", "T3", None]), START + timedelta(days=draw.choice([0, 3, 8]), minutes=i)) for i in range(200)],
                                     "feed_partition int, feed_offset long, track string, ts timestamp")
    history = weather.WeatherHistory(spark, out_dir)
    assert history.attach(readings, by).select("temperature").distinct().collect() == [(enrich.DEFAULT_TEMPERATURE,)]
    for i in range(3):
        history.add(spark.createDataFrame(rows[i::3], weather.SCHEMA), i)
    history.add(spark.createDataFrame(rows[2::3], weather.SCHEMA), 2)
    want = enrich.with_weather(readings, spark.createDataFrame(rows, weather.SCHEMA), by=by)
    assert history.attach(readings, by).exceptAll(want).isEmpty()
    files = history.around(readings).inputFiles()
    assert {f.split("day=")[1][:10] for f in files if "day=" in f} <= {"2026-03-02", "2026-03-05", "2026-03-10"}
