"""The telemetry job as Structured Streaming queries.

Three queries share one checkpoint folder:

* **weather** -- parses the weather feed and adds readings to a weather
  history, which later micro-batches read for the as-of lookup;
* **dead letters** -- routes invalid telemetry to the dead-letter topic;
* **telemetry** -- parses valid telemetry and hands every micro-batch to
  ``foreachBatch``: continue each driver's running mean from the kept totals,
  attach the latest weather, score, send alerts, append to the processed table
  exactly once, echo the stored rows.

Each query drops the messages that it has had before (``seen``). Readings are
processed in arrival order ``(ingest_ts, feed_partition, feed_offset)``; ids
continue across micro-batches. Every sink in ``foreachBatch`` is keyed by the
micro-batch id, so a batch replayed after a restart rewrites the same output or
is skipped, never appended twice. What a micro-batch reads from earlier ones
does not grow with their number.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitwall.ml.scoring import with_scores
from pitwall.ml.trees import ModelPair
from pitwall.operators import parse
from pitwall.plans import telemetry_job
from pitwall.sources.batch_log import VersionedTable
from pitwall.sources.store import ProcessedStore
from pitwall.sources.topics import Topic
from pitwall.streaming.seen import each_message_once
from pitwall.streaming.state import batch_running_means, totals_path
from pitwall.streaming.weather import WeatherHistory

#: Parsers of the streamed feeds; rows carry their ingest time and repeated messages are gone already.
readings_of = partial(parse.parse_telemetry, distinct=False, arrival=True)
dead_letters_of = partial(parse.dead_letters, distinct=False, arrival=True)
weather_of = partial(parse.parse_weather, distinct=False, arrival=True)
pitstops_of = partial(parse.parse_pitstops, distinct=False, arrival=True)


def start_feed(spark: SparkSession, feed: DataFrame, checkpoint: str, trigger: dict, parsed, write):
    """Start a query that hands the parsed rows of each new message of a feed to ``write(rows, batch_id)``, once."""
    return (feed.writeStream.foreachBatch(each_message_once(spark, f"{checkpoint}-seen", parsed, write))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


@dataclass
class StreamOutputs:
    """Where the streamed job writes; every path lives under ``root``."""

    root: str
    models: ModelPair | None = None
    echo: bool = False
    dead_letter_topic: Topic | None = None
    alert_topic: Topic | None = None

    @property
    def weather_history(self) -> str:
        return os.path.join(self.root, "weather_history")

    @property
    def store_path(self) -> str:
        return os.path.join(self.root, "telemetry_processed")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def telemetry_batch_writer(spark: SparkSession, out: StreamOutputs):
    """The ``foreachBatch`` function of the telemetry query."""
    store = ProcessedStore(spark, out.store_path)

    totals = VersionedTable(spark, totals_path(out.root))
    history = WeatherHistory(spark, out.weather_history)

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        rows = batch.persist()
        numbered = None
        try:
            if rows.isEmpty():
                return
            means, after = batch_running_means(rows, totals.read(before=batch_id))
            enriched = history.attach(means)
            numbered = (with_scores(enriched, out.models).withColumnRenamed("_arrival", "id")).persist()
            numbered.write.mode("overwrite").parquet(os.path.join(out.root, "scored_rows", f"batch={batch_id}"))
            if out.alert_topic is not None:
                alert_rows = telemetry_job.alerts(numbered)
                out.alert_topic.of_batch(batch_id).write(telemetry_job.alert_messages(alert_rows), mode="overwrite")
                alert_rows.write.mode("overwrite").parquet(
                    os.path.join(out.root, "alert_rows", f"batch={batch_id}"))
            # The totals go first: the store's commit marker is the batch's last write.
            totals.write(batch_id, after)
            store.append(telemetry_job.processed_rows(numbered, event_time="insert"), batch_id)
            if out.echo:
                telemetry_job.echo(store.batch_rows(batch_id))
        finally:
            rows.unpersist()
            if numbered is not None:
                numbered.unpersist()

    return write


def dead_letter_batch_writer(out: StreamOutputs):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("feed_partition", "feed_offset", "_error", "raw").persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        rows.write.mode("overwrite").parquet(os.path.join(out.root, "dead_letter_rows", f"batch={batch_id}"))
        if out.dead_letter_topic is not None:
            out.dead_letter_topic.of_batch(batch_id).write(telemetry_job.dead_letter_messages(rows), mode="overwrite")
        rows.unpersist()
    return write


def start_weather(spark: SparkSession, weather_feed: DataFrame, out: StreamOutputs, trigger: dict):
    """Start the query that keeps the weather history."""
    history = WeatherHistory(spark, out.weather_history)
    return start_feed(spark, weather_feed, out.checkpoint("weather"), trigger, weather_of, history.add)


def start_dead_letters(spark: SparkSession, telemetry_feed: DataFrame, out: StreamOutputs, trigger: dict):
    """Start the query that routes invalid telemetry to the dead-letter topic."""
    return start_feed(spark, telemetry_feed, out.checkpoint("dead_letters"), trigger, dead_letters_of, dead_letter_batch_writer(out))


def start_telemetry(spark: SparkSession, telemetry_feed: DataFrame, out: StreamOutputs, trigger: dict, write=None):
    """Start the scoring query; ``write`` handles each micro-batch, by default with ``telemetry_batch_writer``."""
    return start_feed(spark, telemetry_feed, out.checkpoint("telemetry"), trigger, readings_of, write or telemetry_batch_writer(spark, out))


def drain(query) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def catch_up(*queries) -> None:
    """Let timed queries process all messages that are there, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def run_job(spark: SparkSession, telemetry_feed: DataFrame, weather_feed: DataFrame, out: StreamOutputs,
            trigger: dict | None = None) -> list:
    """Run the whole streamed job; with ``availableNow`` it drains weather first.

    Returns the started queries (already finished for ``availableNow``).
    """
    trigger = trigger or {"availableNow": True}
    weather_q = start_weather(spark, weather_feed, out, trigger)
    if trigger.get("availableNow"):
        drain(weather_q)
    dlq_q = start_dead_letters(spark, telemetry_feed, out, trigger)
    tel_q = start_telemetry(spark, telemetry_feed, out, trigger)
    if trigger.get("availableNow"):
        drain(dlq_q)
        drain(tel_q)
    return [weather_q, dlq_q, tel_q]
