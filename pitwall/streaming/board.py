"""One line per driver, kept current while readings and pit stops stream in.

Both feeds run through one query with one checkpoint. The board is a table of the latest reading and the latest
stop of each driver; a micro-batch reduces its messages to one row per driver, scores those, and merges them into
the version before it. The latest is decided by event time, so a late message never replaces a newer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.scoring import with_scores
from pitwall.ml.trees import ModelPair
from pitwall.operators.parse import MESSAGE_KEY
from pitwall.sources.batch_log import VersionedTable
from pitwall.streaming.pipeline import pitstops_of, readings_of
from pitwall.streaming.seen import SeenMessages
from pitwall.streaming.weather import WeatherHistory

#: Structs compare field by field, so the greatest is the latest message.
ORDER = ["ts", *MESSAGE_KEY]
READING = [*ORDER, "track", "speed", "lat", "lon"]
SCORED = [*READING, "temperature", "rain_intensity", "anomaly_score", "tire_health"]


class DriverBoard:
    """The board under one folder, written by ``update`` for each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, history: WeatherHistory, models: ModelPair):
        self.lines, self.history, self.models = VersionedTable(spark, os.path.join(path, "lines")), history, models
        self.seen = SeenMessages(spark, os.path.join(path, "seen-stops"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of both feeds, told apart by ``feed``. One that runs again after a stop gives the same board."""
        batch = batch.persist()
        try:
            latest = readings_of(batch.where("feed = 'telemetry'")).groupBy("driver_id").agg(F.max(F.struct(*READING)).alias("reading"))
            scored = with_scores(self.history.attach(latest.select("driver_id", "reading.*")), self.models)
            # A stop sent twice counts once; for readings only the latest matters, so copies do no harm.
            messages = batch.where("feed = 'pitstop'")
            stops = pitstops_of(self.seen.unseen(messages, batch_id)).groupBy("driver_id").agg(
                F.max(F.struct(*ORDER, "tire")).alias("stop"), F.count("*").alias("stops"))
            lines = scored.select("driver_id", F.struct(*SCORED).alias("reading")).unionByName(stops, allowMissingColumns=True)
            before = self.lines.read(before=batch_id)
            merged = (lines if before is None else lines.unionByName(before)).groupBy("driver_id").agg(
                F.max("reading").alias("reading"), F.max("stop").alias("stop"), F.coalesce(F.sum("stops"), F.lit(0)).alias("stops"))
            self.lines.write(batch_id, merged)
            self.seen.note(messages, batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame | None:
        """The board as it stands; None before the first micro-batch."""
        lines = self.lines.read()
        if lines is None:
            return None
        age = (F.unix_micros("reading.ts") - F.unix_micros("stop.ts")) / 1_000_000
        return lines.select("driver_id", F.col("reading.ts").alias("last_seen"), *[f"reading.{name}" for name in SCORED if name not in ORDER],
                            F.col("stop.ts").alias("last_stop"), "stop.tire", "stops", age.alias("tire_age_s"))


def start_board(telemetry: DataFrame, pitstops: DataFrame, board: DriverBoard, checkpoint: str, trigger: dict):
    """Start the query that keeps the board current."""
    both = telemetry.withColumn("feed", F.lit("telemetry")).unionByName(pitstops.withColumn("feed", F.lit("pitstop")))
    return both.writeStream.foreachBatch(board.update).option("checkpointLocation", checkpoint).trigger(**trigger).start()
