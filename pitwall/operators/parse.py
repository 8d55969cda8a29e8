"""Parsing and validation of the raw message feeds.

Every feed row is ``(feed_partition, feed_offset, msg_key, raw, ingest_ts)``.
A topic may redeliver a message; copies share ``(feed_partition, feed_offset)``
and are identical, so each operator keeps one row per message. Parsing is a
narrow projection; the de-duplication is the only shuffle, and it runs on the
parsed, narrower rows wherever the raw text is no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.json_rules import finite, with_parsed_body
from pitwall.operators.ordering import cut_lineage
from pitwall.schemas import PITSTOP_FIELDS, TELEMETRY_FIELDS, WEATHER_FIELDS

MESSAGE_KEY = ["feed_partition", "feed_offset"]

TELEMETRY_COLUMNS = ["feed_partition", "feed_offset", "driver_id", "track", "timestamp", "ts",
                     "speed", "rpm", "lat", "lon"]
WEATHER_COLUMNS = ["feed_partition", "feed_offset", "track", "timestamp", "ts",
                   "temperature", "rain_intensity"]
PITSTOP_COLUMNS = ["feed_partition", "feed_offset", "driver_id", "timestamp", "ts",
                   "pit_duration", "tire"]


#: Text in one pair of square brackets, and a number as JSON writes it.
WRAPPED = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

#: Epoch milliseconds of the years 1 to 9999, the range of Spark's timestamps.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_ts(timestamp: Column) -> Column:
    """Time from epoch milliseconds; null outside the years 1 to 9999, as when a sender uses another unit."""
    return F.timestamp_millis(F.when(timestamp.between(FIRST_MS, LAST_MS), timestamp))


def event_ts(timestamp: Column, fallback: Column) -> Column:
    """Event time from epoch milliseconds, else the given fallback time."""
    return F.coalesce(millis_ts(timestamp), fallback)


def finite_or_null(number: Column) -> Column:
    """The number, or null when it is NaN or infinite."""
    return F.when(finite(number), number)


def flag_telemetry(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed ``body`` and the required-key flag ``valid``.

    A message is valid when its text is exactly one JSON object that has a
    ``driver_id`` key (a null value is allowed), a ``speed`` key holding a finite
    number, and no ``_error`` key. ``valid`` is never null.
    """
    parsed = with_parsed_body(feed, TELEMETRY_FIELDS, presence=["driver_id", "_error"])
    b = F.col("body")
    return parsed.withColumn("valid", b["__object"] & b["driver_id__present"] & ~b["_error__present"]
                             & finite(b["speed"]))


def _flag_telemetry(feed: DataFrame) -> DataFrame:
    return flag_telemetry(feed.select("feed_partition", "feed_offset", "raw", "ingest_ts"))


def _finish(rows: DataFrame, distinct: bool) -> DataFrame:
    # Copies of a message are identical in every column, so dropping whole-row
    # duplicates equals keeping one row per (feed_partition, feed_offset), and it
    # runs as a hash aggregation with a map-side partial step.
    return rows.distinct() if distinct else rows


def _arrival(keep: bool) -> list:
    return ["ingest_ts"] if keep else []


def validate_telemetry(feed: DataFrame) -> DataFrame:
    """One row per distinct message with its validity flag."""
    return _finish(_flag_telemetry(feed).select(*MESSAGE_KEY, "valid"), True)


def parse_telemetry(feed: DataFrame, distinct: bool = True, arrival: bool = False) -> DataFrame:
    """Valid telemetry messages as typed readings, one row per message.

    ``ts`` is the message's own ``timestamp`` as UTC time, or the ingest time when
    the message carries none. Unknown keys are dropped. ``arrival`` keeps the
    ingest time; ``distinct=False`` leaves copies for a streaming de-duplication.
    """
    return _finish(_flag_telemetry(feed).where("valid").select(*MESSAGE_KEY, *_reading_fields(), *_arrival(arrival)), distinct)


def _reading_fields() -> list[Column]:
    b = F.col("body")
    return [b["driver_id"].alias("driver_id"), b["track"].alias("track"), b["timestamp"].alias("timestamp"),
            event_ts(b["timestamp"], F.col("ingest_ts")).alias("ts"), b["speed"].alias("speed"), b["rpm"].alias("rpm"),
            finite_or_null(b["lat"]).alias("lat"), finite_or_null(b["lon"]).alias("lon")]


def split_telemetry(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid readings (copies still in) and the dead letters of a stored feed, from parsing each message once.

    What the parser found is stored with the validity flag, and with the text of invalid messages only.
    """
    text = F.when(~F.col("valid"), F.col("raw")).alias("raw")
    parsed = cut_lineage(_flag_telemetry(feed).select(*MESSAGE_KEY, "valid", text, *_reading_fields()))
    letters = parsed.where("not valid").select(*MESSAGE_KEY, F.lit(True).alias("_error"), "raw").distinct()
    return parsed.where("valid").select(*TELEMETRY_COLUMNS), letters


def dead_letters(feed: DataFrame, distinct: bool = True, arrival: bool = False) -> DataFrame:
    """Every distinct telemetry message that fails parsing or validation.

    ``raw`` is the original text, unchanged; ``_error`` is always true.
    """
    return _finish(_flag_telemetry(feed).where(~F.col("valid"))
                   .select(*MESSAGE_KEY, F.lit(True).alias("_error"), "raw", *_arrival(arrival)), distinct)


def repair_telemetry(feed: DataFrame) -> DataFrame:
    """Every distinct dead letter with what can be read from it without guessing.

    Three repairs, combined if needed: an array that holds only one object stands for that object, a missing
    ``driver_id`` key is filled from the message key, and a speed sent as the text of a JSON number is that number.
    ``recovered`` tells whether the message is valid then; the fields of a reading are null if it is not.
    """
    columns = [*MESSAGE_KEY, "msg_key", "raw", "ingest_ts"]
    letters = flag_telemetry(feed.select(*columns)).where(~F.col("valid")).select(*columns).distinct()
    inside = F.regexp_extract("raw", WRAPPED, 1)
    opened = letters.withColumn("raw", F.when(F.col("raw").rlike(WRAPPED), inside).otherwise(F.col("raw")))
    parsed = with_parsed_body(with_parsed_body(opened, TELEMETRY_FIELDS, presence=["driver_id", "_error"]),
                              [("speed", T.StringType())], out="as_text")
    b, sent = F.col("body"), F.col("as_text.speed")
    speed = F.coalesce(b["speed"], F.when(sent.rlike(JSON_NUMBER), sent.try_cast("double")))
    driver = F.when(b["driver_id__present"], b["driver_id"]).otherwise(F.col("msg_key"))
    usable = b["__object"] & ~b["_error__present"] & (b["driver_id__present"] | F.col("msg_key").isNotNull()) & finite(speed)
    read = parsed.select(*MESSAGE_KEY, usable.alias("recovered"), *_reading_fields(), speed.alias("_speed"), driver.alias("_driver"))
    mended = {"speed": "_speed", "driver_id": "_driver"}
    return read.select(*MESSAGE_KEY, "recovered", *[F.when(F.col("recovered"), F.col(mended.get(name, name))).alias(name)
                                                    for name in TELEMETRY_COLUMNS if name not in MESSAGE_KEY])


def _weather_values(b: Column) -> list[Column]:
    return [finite_or_null(b[name]).alias(name) for name in ("temperature", "rain_intensity")]


def parse_weather(feed: DataFrame, distinct: bool = True, arrival: bool = False) -> DataFrame:
    """Weather readings with a usable timestamp, one row per message.

    A message is kept when it is exactly one JSON object whose ``timestamp`` is an
    integer. Temperature and rain are kept as sent when they are finite numbers,
    with no range check, and are null otherwise. Other messages are dropped.
    """
    parsed = with_parsed_body(feed.select("feed_partition", "feed_offset", "raw", "ingest_ts"),
                              WEATHER_FIELDS, out="b")
    b = F.col("b")
    return _finish(parsed.where(b["__object"] & millis_ts(b["timestamp"]).isNotNull())
                   .select("feed_partition", "feed_offset", b["track"].alias("track"),
                           b["timestamp"].alias("timestamp"), millis_ts(b["timestamp"]).alias("ts"),
                           *_weather_values(b), *_arrival(arrival)), distinct)


def weather_by_telemetry_rule(feed: DataFrame) -> DataFrame:
    """Weather readings validated by the telemetry rule instead of their own.

    This reproduces the original job, which ran weather through the telemetry
    validator: a real weather message has neither ``driver_id`` nor ``speed``,
    so it is rejected and readings fall back to the weather defaults. Messages
    that do pass carry whatever ``timestamp``, ``temperature`` and
    ``rain_intensity`` they hold; without a timestamp they take the ingest time.
    """
    flagged = flag_telemetry(feed.select("feed_partition", "feed_offset", "raw", "ingest_ts"))
    parsed = with_parsed_body(flagged.drop("body"), WEATHER_FIELDS, out="b")
    b = F.col("b")
    return _finish(parsed.where("valid")
                   .select("feed_partition", "feed_offset", b["track"].alias("track"),
                           b["timestamp"].alias("timestamp"),
                           event_ts(b["timestamp"], F.col("ingest_ts")).alias("ts"),
                           *_weather_values(b)), True)


def parse_pitstops(feed: DataFrame, distinct: bool = True, arrival: bool = False) -> DataFrame:
    """Pit-stop messages as typed rows; no field is required.

    A message is kept when it is exactly one JSON object. Driver and tire are kept
    as sent; ``ts`` is the message time or the ingest time.
    """
    parsed = with_parsed_body(feed.select("feed_partition", "feed_offset", "raw", "ingest_ts"),
                              PITSTOP_FIELDS, out="b")
    b = F.col("b")
    return _finish(parsed.where(b["__object"])
                   .select("feed_partition", "feed_offset", b["driver_id"].alias("driver_id"),
                           b["timestamp"].alias("timestamp"),
                           event_ts(b["timestamp"], F.col("ingest_ts")).alias("ts"),
                           finite_or_null(b["pit_duration"]).alias("pit_duration"), b["tire"].alias("tire"),
                           *_arrival(arrival)), distinct)
