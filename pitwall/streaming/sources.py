"""Streaming sources for the message feeds.

Production reads topics with ``format("kafka")``: each record's partition,
offset, key, value and timestamp become the feed columns. A folder (or a single
stored file) of feed rows can be streamed with the file source instead; new
files are picked up as they land, ``max_files_per_trigger`` bounds each
micro-batch, and a stored feed can be replayed from its earliest row.

A topic may redeliver a message. Copies share ``(feed_partition, feed_offset)``
and are identical; ``pitwall.streaming.seen`` drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import FEED
from pitwall.sources.tables import read_if_any


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: a folder as is, a single file as a glob of itself."""
    stored = read_if_any(spark, path)
    files = [] if stored is None else stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed rows stored as Parquet, from the earliest file on."""
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path)).select(*[f.name for f in FEED.fields])


def kafka_feed_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as feed rows, from the earliest offset when none is stored."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("offset").cast("long").alias("feed_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("raw"),
        F.col("timestamp").alias("ingest_ts"))


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a stored Parquet table as they are appended."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))
