"""The telemetry job over stored feeds.

parse + validate -> dead letters
                 -> latest weather (as-of) -> running mean per driver -> score
                    -> alerts (score below the cut) -> processed table (append) -> echo

Each step is an operator from ``pitwall.operators`` or ``pitwall.ml``; this module
only composes them and routes the outputs. The scored readings feed three sinks,
so they are materialised once (``cut_lineage``) instead of being recomputed per sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.scoring import with_scores
from pitwall.ml.trees import ModelPair
from pitwall.operators.enrich import enriched_readings
from pitwall.operators.ordering import cut_lineage
from pitwall.operators.parse import parse_telemetry, parse_weather, split_telemetry
from pitwall.operators.views import is_anomalous
from pitwall.schemas import PROCESSED_COLUMNS
from pitwall.sources.store import ProcessedStore
from pitwall.sources.topics import MESSAGE_ID, Topic, json_message

ALERT_COLUMNS = ["feed_partition", "feed_offset", "driver_id", "track", "timestamp", "speed", "rpm",
                 "lat", "lon", "temperature", "rain_intensity", "rolling_avg_speed", "anomaly_score",
                 "tire_health"]
ALERT_MESSAGE = [c for c in ALERT_COLUMNS if c not in ("feed_partition", "feed_offset")]


def score_readings(enriched: DataFrame, models: ModelPair) -> DataFrame:
    """Enriched readings with ``anomaly_score`` and ``tire_health``."""
    return with_scores(enriched, models)


def processed_rows(scored: DataFrame, event_time: str = "event") -> DataFrame:
    """Scored readings shaped as rows of the processed table.

    Track, timestamp and rpm are dropped; ``lap`` is 0. ``event_time`` is the
    reading's own time in epoch ms (``"event"``) or the insert time (``"insert"``).
    """
    if event_time == "insert":
        when = F.unix_millis(F.current_timestamp())
    else:
        when = F.unix_millis(F.col("ts"))
    return scored.select(
        F.col("id").cast("long"), "driver_id", "speed", "temperature", "rain_intensity",
        "rolling_avg_speed", F.lit(0).cast("int").alias("lap"), when.cast("long").alias("event_time"),
        "anomaly_score", "tire_health", "lat", "lon").select(*PROCESSED_COLUMNS)


def alerts(scored: DataFrame) -> DataFrame:
    """Every scored reading strictly below the alert cut; no de-duplication."""
    return scored.where(is_anomalous(F.col("anomaly_score"))).select(*ALERT_COLUMNS)


def source_id() -> Column:
    """Messages are named after the telemetry message they come from, so one that is sent again has the same id."""
    return F.concat_ws("-", "feed_partition", "feed_offset").alias(MESSAGE_ID)


def alert_messages(alert_rows: DataFrame) -> DataFrame:
    """Alerts as unkeyed JSON messages carrying the declared fields, nulls kept."""
    return alert_rows.select(F.lit(None).cast("string").alias("key"), json_message(ALERT_MESSAGE).alias("value"), source_id())


def dead_letter_messages(letters: DataFrame) -> DataFrame:
    """Dead letters as unkeyed ``{"_error": true, "raw": ...}`` messages."""
    return letters.select(F.lit(None).cast("string").alias("key"), json_message(["_error", "raw"]).alias("value"), source_id())


def _print_batch(batches):
    for pdf in batches:
        if len(pdf):
            print(pdf.to_string(index=False, header=False))
        yield pdf.iloc[0:0]


def echo(rows: DataFrame) -> None:
    """Print every row to the console of the task that holds it.

    Printing happens on the executors, partition by partition, so nothing is
    pulled through the Spark driver.
    """
    rows.mapInPandas(_print_batch, rows.schema).write.format("noop").mode("overwrite").save()


@dataclass
class JobOutputs:
    """Where the job sends its results."""

    store: ProcessedStore
    dead_letter_topic: Topic
    alert_topic: Topic
    echo: bool = True


def run_batch(spark: SparkSession, telemetry_feed: DataFrame, weather_feed: DataFrame,
              models: ModelPair, outputs: JobOutputs, batch: int = 0,
              event_time: str = "insert", partitions: int | None = None) -> DataFrame:
    """Run the whole job over stored feeds and return the appended processed rows.

    Ids continue after the store's largest id. A batch already committed is not
    appended again and its stored rows are returned.
    """
    if outputs.store.is_committed(batch):
        return outputs.store.batch_rows(batch)
    # Messages are kept by batch, so a run repeated after a stop replaces what the stopped one sent.
    telemetry, letters = split_telemetry(telemetry_feed)
    outputs.dead_letter_topic.of_batch(batch).write(dead_letter_messages(letters), mode="overwrite")
    weather = parse_weather(weather_feed, distinct=False)
    enriched = enriched_readings(telemetry, weather, partitions, distinct=True)
    scored = cut_lineage(score_readings(enriched, models))
    outputs.alert_topic.of_batch(batch).write(alert_messages(alerts(scored)), mode="overwrite")
    rows = processed_rows(scored, event_time=event_time)
    outputs.store.append(rows, batch, order=None, partitions=partitions)
    stored = outputs.store.batch_rows(batch)
    if outputs.echo:
        echo(stored)
    return stored


def enrich_and_score(telemetry_feed: DataFrame, weather_feed: DataFrame, models: ModelPair,
                     partitions: int | None = None) -> DataFrame:
    """Parsed, enriched and scored readings (no sinks)."""
    telemetry = parse_telemetry(telemetry_feed, distinct=False)
    weather = parse_weather(weather_feed, distinct=False)
    return score_readings(enriched_readings(telemetry, weather, partitions, distinct=True), models)


__all__ = ["score_readings", "processed_rows", "alerts", "alert_messages", "dead_letter_messages",
           "echo", "JobOutputs", "run_batch", "enrich_and_score"]
