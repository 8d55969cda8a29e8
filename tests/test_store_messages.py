"""Message encoding round trips, the topic sink, and the processed-table store."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from pitwall.plans import jobs, telemetry_job
from pitwall.schemas import PROCESSED, PROCESSED_COLUMNS
from pitwall.sources.store import ProcessedStore, read_lookup_table, write_lookup_table
from pitwall.sources.topics import Topic, broker_rows, decode_messages, encode_messages


def rows_of(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted(tuple(norm(v) for v in r) for r in df.select(*PROCESSED_COLUMNS).collect())


def odd_rows(spark):
    # Rows made up for the test: nulls, NaN, odd driver spacing and non-ASCII text.
    data = [(1, "KZR", 300.5, None, 0.0, 299.0, 0, 1772409720821, -0.1, 110.0, None, None),
            (2, None, float("nan"), 25.0, None, None, None, None, None, None, 41.2, 12.8),
            (3, " kzr ", 1e308, -0.0, 1.0, 2.675, 0, 0, 0.0, 0.0, -90.0, 180.0),
            (4, "émoji \U0001F3CE", 250.0, 20.0, 0.5, 250.0, 0, 1, 0.1, 0.2, 0.0, 0.0)]
    return spark.createDataFrame(data, PROCESSED)


def test_message_roundtrip_odd_rows(spark):
    table = odd_rows(spark)
    messages = encode_messages(table)
    decoded = decode_messages(messages, PROCESSED)
    assert rows_of(decoded) == rows_of(table)
    by_id = {r.id: r for r in messages.collect()}
    assert by_id[2].key is None and json.loads(by_id[2].value)["driver_id"] is None
    assert by_id[3].key == " kzr "
    assert set(json.loads(by_id[1].value)) == set(PROCESSED_COLUMNS)


def test_message_roundtrip_whole_table(spark, sf001):
    table = jobs.processed_table(spark, sf001)
    assert rows_of(jobs.message_roundtrip(spark, sf001)) == rows_of(table)


def test_topic_folder_sink(spark, out_dir):
    table = odd_rows(spark)
    topic = Topic("telemetry_processed", os.path.join(out_dir, "topic"))
    written = encode_messages(table, id_col=None)
    topic.write(written)
    def pairs(df):
        return sorted((r.key or "", r.key is None, r.value) for r in df.collect())
    assert pairs(topic.read(spark)) == pairs(written)


def test_lookup_layout_roundtrip(spark, sf001, out_dir):
    table = jobs.processed_table(spark, sf001)
    path = os.path.join(out_dir, "table")
    write_lookup_table(table, path, partitions=5)
    back = read_lookup_table(spark, path)
    assert rows_of(back) == rows_of(table)
    plan = back.where((F.col("driver_id") == "KZR") & (F.col("event_time") > 0))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "driver_id" in plan


def test_append_continues_ids_and_skips_replays(spark, out_dir):
    base = odd_rows(spark)
    store = ProcessedStore(spark, os.path.join(out_dir, "store"), base=base)
    new = odd_rows(spark).withColumn("id", F.col("id"))
    assert store.append(new, batch=7)
    assert not store.append(new, batch=7)
    table = store.read()
    assert table.count() == 8
    assert sorted(r.id for r in table.collect()) == list(range(1, 9))
    assert store.append(new.limit(2).withColumn("id", F.lit(1)).union(
        new.limit(1).withColumn("id", F.lit(2))), batch=8)
    assert store.max_id() == 10


def test_newest_reads_latest_batches(spark, out_dir):
    base = odd_rows(spark)
    store = ProcessedStore(spark, os.path.join(out_dir, "store"), base=base)
    for batch in range(3):
        store.append(odd_rows(spark), batch=batch)
    assert [r.id for r in store.newest(3).collect()] == [16, 15, 14]
    assert [r.id for r in store.newest(6).collect()] == [16, 15, 14, 13, 12, 11]
    assert sorted(r.id for r in store.newest(100).collect()) == list(range(1, 17))


def test_messages_sent_again_keep_their_ids(spark):
    """The rows given to the broker's writer; ids do not depend on the run that sends them."""
    letters = spark.createDataFrame([(0, 7, True, "x"), (1, 7, True, None)], "feed_partition int, feed_offset long, _error boolean, raw string")
    first, again = (broker_rows(telemetry_job.dead_letter_messages(rows)).collect() for rows in (letters, letters.orderBy("feed_partition")))
    assert sorted(bytes(r.headers[0].value) for r in first) == [b"0-7", b"1-7"]
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert broker_rows(encode_messages(odd_rows(spark))).columns == ["key", "value"]


def test_kafka_topic_needs_no_folder(out_dir):
    live = Topic("alerts", bootstrap_servers="broker:9092")
    assert live.of_batch(3) is live
    assert Topic("alerts", out_dir).of_batch(3).path.endswith("batch=3")
