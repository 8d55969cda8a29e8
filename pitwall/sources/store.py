"""The processed-readings table store.

The store is a folder of Parquet data laid out for the two lookups the table is
indexed for -- by driver and by time:

* rows are partitioned by event date (``event_date``, from ``event_time``), so
  a time-range query prunes whole folders;
* inside each file rows are sorted by ``(driver_id, event_time)``, so Parquet
  row-group statistics let a driver lookup or a time range skip row groups.

Appends are exactly once. Each append names its input batch; the rows go to
their own ``batch=<id>`` folder and a commit marker is written after them. A
batch whose marker exists is skipped, and readers only see committed batches,
so a batch interrupted half-way is invisible until its replay rewrites it. The
markers are a ``BatchLog``, so finding out what is committed costs the same after
any number of batches. An
optional read-only *base* table (rows stored before the store existed) is read
together with the appended batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.ordering import number_rows
from pitwall.schemas import PROCESSED
from pitwall.sources.batch_log import BatchLog


#: Stored batch files: the processed columns plus the two partition columns.
DATA_SCHEMA = T.StructType(list(PROCESSED.fields) + [T.StructField("batch", T.LongType()),
                                                     T.StructField("event_date", T.DateType())])


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROCESSED.fields])


def lookup_layout(table: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows arranged for writing: balanced ranges of (date, driver, time), sorted.

    Range partitioning on the full sort key keeps tasks even when one day or
    one driver holds most rows; each task then writes sorted files.
    """
    n = partitions or int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = table.withColumn("event_date", F.to_date(F.timestamp_millis(F.col("event_time"))))
    order = ["event_date", "driver_id", "event_time", "id"]
    return dated.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_lookup_table(table: DataFrame, path: str, mode: str = "overwrite",
                       partitions: int | None = None) -> None:
    """Write a processed table laid out by event date, driver and time."""
    (lookup_layout(_typed(table), partitions).write.mode(mode)
     .partitionBy("event_date").parquet(path))


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_lookup_table``, with its declared columns."""
    return _typed(spark.read.parquet(path))


class ProcessedStore:
    """An append-only processed table with exactly-once batch appends."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = _typed(base) if base is not None else None
        self.commits = BatchLog(spark, os.path.join(path, "commits"), "batch long, first_id_before long, last_id long")

    @property
    def data_path(self) -> str:
        return os.path.join(self.path, "data")

    def is_committed(self, batch: int) -> bool:
        """Whether the append of a batch has completed."""
        done = self.commits.before()
        return done is not None and not done.where(F.col("batch") == int(batch)).isEmpty()

    def _of_batches(self, batches: DataFrame) -> DataFrame:
        stored = self.spark.read.schema(DATA_SCHEMA).parquet(self.data_path)
        return _typed(stored.join(batches.select("batch"), "batch", "left_semi"))

    def _with_base(self, appended: DataFrame | None) -> DataFrame:
        if appended is None:
            return self.base if self.base is not None else self.spark.createDataFrame([], PROCESSED)
        return self.base.unionByName(appended) if self.base is not None else appended

    def read(self) -> DataFrame:
        """The whole table: the base rows plus every committed batch."""
        done = self.commits.before()
        return self._with_base(None if done is None else self._of_batches(done))

    def max_id(self) -> int:
        """The largest id stored so far.

        Each commit marker records the last id of its batch, so after the first
        append this reads only the small commit log, not the table.
        """
        done = self.commits.before()
        last = None if done is None else done.agg(F.max("last_id")).first()[0]
        if last is None and self.base is not None:
            last = self.base.agg(F.max("id")).first()[0]
        return int(last or 0)

    def append(self, rows: DataFrame, batch: int, order: list[str] | None = None,
               partitions: int | None = None) -> bool:
        """Append one batch of processed rows; returns False when it was committed already.

        New batches have larger numbers than those before. Ids continue after the table's largest id. With ``order`` the rows are
        numbered in that order (for example ``["ts", "feed_partition",
        "feed_offset"]``); without it their own ``id`` must already run from 1
        without gaps and is shifted.
        """
        batch = int(batch)
        if self.is_committed(batch):
            return False
        done = self.commits.before()
        newest = None if done is None else done.agg(F.max("batch")).first()[0]
        if newest is not None and batch < newest:
            raise ValueError(f"batch {batch} was never appended, but the later batch {newest} was")
        start = self.max_id()
        if order:
            numbered = number_rows(rows.drop("id"), order, id_col="_n", partitions=partitions)
            rows = numbered.withColumn("id", F.col("_n") + F.lit(start)).drop("_n", "_chunk")
        else:
            rows = rows.withColumn("id", F.col("id") + F.lit(start))
        # A replay replaces the whole batch, whatever dates a stopped attempt left behind.
        folder = os.path.join(self.data_path, f"batch={batch}")
        (lookup_layout(_typed(rows), partitions).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("event_date").parquet(folder))
        last = self.spark.read.schema(PROCESSED).parquet(folder).agg(F.max("id")).first()[0]
        # The marker goes last: until it exists, readers ignore the batch.
        marker = (batch, start, int(last if last is not None else start))
        self.commits.write(batch, self.spark.createDataFrame([marker], self.commits.schema))
        return True

    def newest(self, n: int) -> DataFrame:
        """The n rows with the largest ids, reading only the batches that hold them.

        Every batch's ids follow all earlier ones without gaps, so the newest rows sit in
        the batches whose last id is among the n largest (partition pruning on ``batch``).
        The base table is read only when the batches hold fewer than n rows.
        """
        done, top = self.commits.before(), self.max_id()
        if done is None:
            return self._with_base(None).orderBy(F.col("id").desc()).limit(int(n))
        appended = self._of_batches(done.where(F.col("last_id") > top - int(n)))
        enough = top - done.agg(F.min("first_id_before")).first()[0] >= n
        return (appended if enough else self._with_base(appended)).orderBy(F.col("id").desc()).limit(int(n))

    def batch_rows(self, batch: int) -> DataFrame:
        return _typed(self.spark.read.schema(DATA_SCHEMA).parquet(self.data_path)
                      .where(F.col("batch") == int(batch)))


__all__ = ["ProcessedStore", "write_lookup_table", "read_lookup_table", "lookup_layout"]
