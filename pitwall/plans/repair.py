"""Repair of the processed table after the fact: readings stored twice and weather that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.ml.scoring import rescore_table
from pitwall.ml.trees import ModelPair, load_models
from pitwall.operators.enrich import DEFAULT_RAIN, DEFAULT_TEMPERATURE, weather_values
from pitwall.operators.ordering import asof_latest
from pitwall.operators.parse import parse_weather
from pitwall.schemas import PROCESSED_COLUMNS
from pitwall.session import work_path
from pitwall.sources.store import read_lookup_table, write_lookup_table
from pitwall.sources.tables import read_feed, read_table


def repair_rows(rows: DataFrame, weather: DataFrame, models: ModelPair) -> DataFrame:
    """Each reading once, with the weather of its time in place of the defaults, scored again.

    Rows that differ only in ``id`` and ``event_time`` are one reading; the one with the smallest id stays. Rows
    with exactly the default weather take the latest reading at or before their ``event_time``, if there is one.
    """
    same = [c for c in PROCESSED_COLUMNS if c not in ("id", "event_time")]
    once = rows.groupBy(*same).agg(F.min("id").alias("id"), F.min_by("event_time", "id").alias("event_time")).select(PROCESSED_COLUMNS)
    default = F.coalesce((F.col("temperature") == DEFAULT_TEMPERATURE) & (F.col("rain_intensity") == DEFAULT_RAIN), F.lit(False))
    found = asof_latest(once.filter(default).withColumn("timestamp", F.col("event_time")), weather, ["temperature", "rain_intensity"],
                        out="found", ts="timestamp", left_tiebreak=("id", "id"))
    others = [c for c in PROCESSED_COLUMNS if c not in ("temperature", "rain_intensity")]
    mended = found.select(*others, *weather_values(F.col("found"))).unionByName(once.filter(~default))
    return rescore_table(mended.select(PROCESSED_COLUMNS), models)


def repair_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The repaired processed table, written for lookups by driver and time and read back."""
    models = load_models(read_table(spark, folder, "model_trees"), read_table(spark, folder, "model_registry"))
    path = path or work_path(spark, "repaired")
    repaired = repair_rows(read_table(spark, folder, "processed_readings"), parse_weather(read_feed(spark, folder, "weather_feed")), models)
    write_lookup_table(repaired, path)
    return read_lookup_table(spark, path)
