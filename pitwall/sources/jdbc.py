"""The processed table in a relational database, through Spark's JDBC source.

Reads split the table into ``num_partitions`` ranges of ``id`` so every
executor reads its own slice; the bounds come from the table's own min and max
id. Appends write in batches of ``batch_size`` rows per round trip, one
connection per task. The column types follow the declared processed schema.

A JDBC append is at-least-once: a task retried after a failure may insert its
rows again. Exactly-once needs a unique key on ``id`` in the database (then a
replayed insert fails instead of duplicating), or the Parquet store in
``pitwall.sources.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import PROCESSED

#: Column types used when Spark creates the table.
CREATE_COLUMN_TYPES = ("id BIGINT, driver_id VARCHAR(64), speed DOUBLE PRECISION, "
                       "temperature DOUBLE PRECISION, rain_intensity DOUBLE PRECISION, "
                       "rolling_avg_speed DOUBLE PRECISION, lap INTEGER, event_time BIGINT, "
                       "anomaly_score DOUBLE PRECISION, tire_health DOUBLE PRECISION, "
                       "lat DOUBLE PRECISION, lon DOUBLE PRECISION")


def read_processed(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Read the processed table in ``num_partitions`` parallel slices of ``id``."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
              .collect()[0])
    if bounds.lo is None:
        return spark.createDataFrame([], PROCESSED)
    df = spark.read.jdbc(url, table, column="id", lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                         numPartitions=int(num_partitions), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROCESSED.fields])


def append_processed(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Append processed rows, creating the table with the declared types if needed."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROCESSED.fields])
     .write.option("createTableColumnTypes", CREATE_COLUMN_TYPES)
     .jdbc(url, table, mode="append", properties=props))
