"""The weather that a stream has received so far, laid out for micro-batches that need a few days of it.

Readings are stored by day. A second, small table keeps the latest reading of every track on every day. The
latest weather at any moment is either among the readings of that day or the latest of an earlier day, so a
micro-batch reads the days of its own readings and the small table, whatever the length of the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import enrich
from pitwall.sources.batch_log import BatchLog, entry_names

SCHEMA = "feed_partition int, feed_offset long, track string, timestamp long, ts timestamp, temperature double, rain_intensity double"
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def latest_of_days(readings: DataFrame) -> DataFrame:
    """The latest reading of each track on each day."""
    latest = F.max_by(F.struct(*COLUMNS), F.struct("ts", "feed_offset", "feed_partition")).alias("latest")
    return readings.groupBy(F.to_date("ts").alias("day"), "track").agg(latest).select("latest.*")


class WeatherHistory:
    """Weather readings under one folder, added by micro-batches and read by the day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.days = spark, os.path.join(path, "days")
        self.latest = BatchLog(spark, os.path.join(path, "latest"), SCHEMA, latest_of_days)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Store the readings of a micro-batch; one that runs again replaces its rows."""
        dated = readings.select(*COLUMNS, F.to_date("ts").alias("day"), F.lit(int(batch_id)).alias("batch")).persist()
        try:
            (dated.repartitionByRange("day", "ts", "feed_offset").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(self.days))
            self.latest.write(batch_id, latest_of_days(dated))
        finally:
            dated.unpersist()

    def around(self, readings: DataFrame) -> DataFrame | None:
        """The weather that can be the latest for any of ``readings``; None before the first weather."""
        latest = self.latest.before()
        if latest is None:
            return None
        days = [row.day for row in readings.select(F.to_date("ts").alias("day")).distinct().collect()]
        stored = set(entry_names(self.spark, self.days))
        own = [os.path.join(self.days, f"day={day}") for day in days if f"day={day}" in stored]
        if not own:
            return latest
        readings_then = self.spark.read.schema(SCHEMA).option("basePath", self.days).parquet(*own).select(*COLUMNS)
        return latest.where(~F.to_date("ts").isin(days)).unionByName(readings_then)

    def attach(self, readings: DataFrame, by: str | None = None) -> DataFrame:
        """Readings with the latest weather at or before each, of the same ``by`` if given; defaults where there is none."""
        weather = self.around(readings)
        if weather is None:
            none = F.lit(None).cast("struct<temperature:double,rain_intensity:double>")
            return readings.select("*", *enrich.weather_values(none))
        return enrich.with_weather(readings, weather, by=by)
