"""Enrichment of valid telemetry: row ids, latest weather, running mean speed.

The processing order of readings is ``(ts, feed_partition, feed_offset)``: event
time with the message's position as a unique tie-breaker. Row ids number the
readings in that order from 1 and define "newest" for every view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ordering import asof_latest, number_rows, ordered_enrichment, running_mean

PROCESSING_ORDER = ["ts", "feed_partition", "feed_offset"]

#: Values used when no weather reading is known, or the latest one lacks a field.
DEFAULT_TEMPERATURE = 25.0
DEFAULT_RAIN = 0.0


def with_row_ids(readings: DataFrame, order: list[str] | None = None,
                 partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Readings with ``id`` from 1 in processing order, plus the chunk column.

    ``distinct`` drops redelivered copies during the numbering (no extra shuffle).
    """
    return number_rows(readings, order or PROCESSING_ORDER, id_col="id", partitions=partitions,
                       distinct=distinct)


def with_running_avg(numbered: DataFrame, key: str = "driver_id", value: str = "speed",
                     out: str = "rolling_avg_speed", **extra) -> DataFrame:
    """Cumulative mean speed of each driver so far, in id order.

    Driver codes compare exactly (case and spaces matter) and readings without a
    driver form one driver. The mean never resets and includes outliers.
    """
    return running_mean(numbered, [key], value, out, order_col="id", **extra)


def weather_values(asof: Column) -> list[Column]:
    """Temperature and rain from an attached weather struct, with defaults."""
    return [
        F.coalesce(asof["temperature"], F.lit(DEFAULT_TEMPERATURE)).alias("temperature"),
        F.coalesce(asof["rain_intensity"], F.lit(DEFAULT_RAIN)).alias("rain_intensity"),
    ]


def with_weather(readings: DataFrame, weather: DataFrame, by: str | None = None,
                 partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Readings with the latest weather at or before each one, defaults filled.

    Without ``by`` every track's weather counts, as in the original job; with
    ``by="track"`` only the reading's own track counts.
    """
    attached = asof_latest(readings, weather, ["temperature", "rain_intensity"], out="_wx",
                           by=by, partitions=partitions, distinct=distinct)
    cols = [c for c in readings.columns if c not in ("temperature", "rain_intensity")]
    return attached.select(*cols, *weather_values(F.col("_wx")))


def enriched_readings(telemetry: DataFrame, weather: DataFrame,
                      partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Valid readings with id, as-of weather (all tracks) and running mean speed.

    All three come from one ordered pass over readings and weather together;
    ``distinct`` drops redelivered copies of either feed during that pass.
    """
    out = ordered_enrichment(telemetry, weather, ["temperature", "rain_intensity"], key="driver_id",
                             measure="speed", partitions=partitions, distinct=distinct)
    cols = [c for c in out.columns if c not in ("temperature", "rain_intensity", "_wx")]
    return out.select(*cols, *weather_values(F.col("_wx")))


ENRICHED_COLUMNS = ["id", "feed_partition", "feed_offset", "driver_id", "track", "ts", "speed",
                    "rpm", "lat", "lon", "temperature", "rain_intensity", "rolling_avg_speed"]
