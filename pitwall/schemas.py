"""Declared schemas of every feed, message body and table the jobs touch."""

from __future__ import annotations

from pyspark.sql import types as T

#: A raw message feed as stored or received from a topic.
FEED = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

#: Declared fields of a telemetry message body, in message order.
TELEMETRY_FIELDS = [
    ("driver_id", T.StringType()),
    ("track", T.StringType()),
    ("timestamp", T.LongType()),
    ("speed", T.DoubleType()),
    ("rpm", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

#: Declared fields of a weather message body.
WEATHER_FIELDS = [
    ("track", T.StringType()),
    ("timestamp", T.LongType()),
    ("temperature", T.DoubleType()),
    ("rain_intensity", T.DoubleType()),
]

#: Declared fields of a pit-stop message body.
PITSTOP_FIELDS = [
    ("driver_id", T.StringType()),
    ("timestamp", T.LongType()),
    ("pit_duration", T.DoubleType()),
    ("tire", T.StringType()),
]

#: The stored processed-readings table.
PROCESSED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rain_intensity", T.DoubleType()),
    T.StructField("rolling_avg_speed", T.DoubleType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("tire_health", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

#: Labelled training rows for the wear model.
WEAR_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("rpm", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("rain_intensity", T.DoubleType()),
    T.StructField("tire_wear", T.DoubleType()),
])

#: One row per tree node of a saved tree model.
MODEL_TREES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("leaf_size", T.LongType()),
    T.StructField("leaf_value", T.DoubleType()),
])

#: One row per saved model version.
MODEL_REGISTRY = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
    T.StructField("score_offset", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
])

#: Feature order of both models.
FEATURES = ["speed", "rpm", "temperature", "rain_intensity"]
