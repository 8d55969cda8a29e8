"""Process rejected telemetry after all, where a message can be repaired without guessing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.trees import ModelPair
from pitwall.operators import enrich
from pitwall.operators.ordering import CHUNK, cut_lineage
from pitwall.operators.parse import MESSAGE_KEY, TELEMETRY_COLUMNS, parse_telemetry, parse_weather, repair_telemetry
from pitwall.plans import telemetry_job
from pitwall.plans.jobs import given_models
from pitwall.session import work_path
from pitwall.sources.store import ProcessedStore
from pitwall.sources.tables import read_feed
from pitwall.sources.topics import Topic
from pitwall.streaming.seen import SeenMessages

RESULT = ["driver_id", "ts", "speed", "temperature", "rain_intensity", "rolling_avg_speed", "anomaly_score", "tire_health"]


def score_repaired(letters: DataFrame, telemetry_feed: DataFrame, weather_feed: DataFrame, models: ModelPair) -> DataFrame:
    """The recovered readings with weather, scores and the driver's mean speed, to which valid readings count too."""
    valid = parse_telemetry(telemetry_feed, distinct=False).select(*TELEMETRY_COLUMNS, F.lit(False).alias("recovered"))
    readings = valid.unionByName(letters.where("recovered").select(*valid.columns))
    enriched = enrich.enriched_readings(readings, parse_weather(weather_feed, distinct=False), distinct=True)
    return telemetry_job.score_readings(enriched.where("recovered"), models)


def store_repaired(letters: DataFrame, scored: DataFrame, telemetry_feed: DataFrame, outputs: telemetry_job.JobOutputs, seen: SeenMessages) -> int:
    """Append recovered readings, alert on them and keep the other letters; messages of earlier runs add nothing.

    Messages are noted under the number of the append before it is made, and count as handled once it is there. A run
    that stopped in between is made good by running again before anything else is appended. Returns the number of
    letters handled now.
    """
    done = outputs.store.commits.before()
    newest = None if done is None else done.agg(F.max("batch")).first()[0]
    batch = 0 if newest is None else newest + 1
    new = cut_lineage(seen.unseen(letters.select(*MESSAGE_KEY), batch))
    handled = new.count()
    if not handled:
        return 0
    mended = cut_lineage(enrich.with_row_ids(scored.join(new, MESSAGE_KEY, "left_semi").drop("id")).drop(CHUNK))
    left = telemetry_feed.select(*MESSAGE_KEY, "raw").join(letters.where("not recovered").join(new, MESSAGE_KEY, "left_semi"), MESSAGE_KEY, "left_semi")
    outputs.dead_letter_topic.of_batch(batch).write(
        telemetry_job.dead_letter_messages(left.distinct().select("*", F.lit(True).alias("_error"))), mode="overwrite")
    outputs.alert_topic.of_batch(batch).write(telemetry_job.alert_messages(telemetry_job.alerts(mended)), mode="overwrite")
    seen.note(new, batch)
    outputs.store.append(telemetry_job.processed_rows(mended), batch)
    return handled


def recover_dead_letters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every dead letter of the stored feed: whether it was recovered, and the scored reading if so."""
    out = out_dir or work_path(spark, "recovered")
    telemetry = read_feed(spark, folder, "telemetry_feed")
    letters = cut_lineage(repair_telemetry(telemetry))
    scored = cut_lineage(score_repaired(letters, telemetry, read_feed(spark, folder, "weather_feed"), given_models(spark, folder)))
    outputs = telemetry_job.JobOutputs(
        store=ProcessedStore(spark, os.path.join(out, "telemetry_processed")), alert_topic=Topic("alerts_topic", os.path.join(out, "alerts_topic")),
        dead_letter_topic=Topic("dlq_topic", os.path.join(out, "dlq_topic")))
    store_repaired(letters, scored, telemetry, outputs, SeenMessages(spark, os.path.join(out, "recovered_messages")))
    return letters.select(*MESSAGE_KEY, "recovered").join(scored.select(*MESSAGE_KEY, *RESULT), MESSAGE_KEY, "left")
