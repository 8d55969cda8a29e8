"""Readers for the stored feeds and tables.

Tables are Parquet datasets named after the table, so a folder holds
``telemetry_feed.parquet``, ``processed_readings.parquet`` and so on. Readers
declare nothing beyond the path: Parquet carries its schema, and Catalyst pushes
column pruning and filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("telemetry_feed", "weather_feed", "pitstop_feed")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there. A table that cannot be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table_if_any(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """As ``read_table``, or None when the folder has no such table."""
    return read_if_any(spark, table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing message text and scoring rows are CPU-bound, and a table stored as
    one large row group scans as a single task. A round-robin repartition to the
    default parallelism lets every core work. A large table already scans as
    many partitions and is left alone. Apply it to a plain scan only: asking a
    plan with shuffles for its partition count would run those shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored message feed with the declared feed columns."""
    if name not in FEED_TABLES:
        raise ValueError(f"unknown feed {name!r}; expected one of {FEED_TABLES}")
    return spread(read_table(spark, folder, name).select(
        "feed_partition", "feed_offset", "msg_key", "raw", "ingest_ts"))
