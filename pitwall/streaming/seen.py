"""Which messages of a topic earlier micro-batches held already.

A topic may deliver a message again, seconds or days later. Message offsets count up within a partition, so the
messages seen so far are kept as runs of consecutive offsets: one run for each partition once all its messages are
there, and one more for each gap that a late message will fill. A copy is dropped whenever it comes, an original
is kept however late it is, and what is kept does not grow with the number of messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.parse import MESSAGE_KEY
from pitwall.sources.batch_log import BatchLog

#: Offsets are compared and joined in spans of 2 to this power, so that no task gets a whole partition.
SPAN_BITS = 14


def merge_runs(runs: DataFrame) -> DataFrame:
    """Join runs of offsets that overlap or follow each other."""
    earlier = Window.partitionBy("feed_partition").orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("gap", F.coalesce((F.col("first") > reached + 1).cast("long"), F.lit(0)))
    return (marked.withColumn("run", F.sum("gap").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("feed_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def offset_runs(messages: DataFrame) -> DataFrame:
    """The runs of consecutive offsets among ``messages``; spans are joined from their few runs."""
    span = F.shiftright("feed_offset", SPAN_BITS)
    place = F.row_number().over(Window.partitionBy("feed_partition", "span").orderBy("feed_offset"))
    runs = (messages.select(*MESSAGE_KEY).distinct().withColumn("span", span).withColumn("run", F.col("feed_offset") - place)
            .groupBy("feed_partition", "span", "run").agg(F.min("feed_offset").alias("first"), F.max("feed_offset").alias("last")))
    return merge_runs(runs.select("feed_partition", "first", "last"))


class SeenMessages:
    """The messages of all micro-batches so far, under a folder that outlives the stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path, "feed_partition int, first long, last long", merge_runs)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each message of the batch that no earlier batch held."""
        messages, runs = batch.dropDuplicates(MESSAGE_KEY), self.log.before(batch_id)
        if runs is None:
            return messages
        # One row for each partition of the topic; runs outside the batch's offsets cannot match.
        ranges = batch.groupBy("feed_partition").agg(F.min("feed_offset").alias("low"), F.max("feed_offset").alias("high"))
        spans = F.sequence(F.shiftright(F.greatest("first", "low"), SPAN_BITS), F.shiftright(F.least("last", "high"), SPAN_BITS))
        near = (runs.join(F.broadcast(ranges), "feed_partition").where("first <= high and last >= low")
                .select("feed_partition", "first", "last", F.explode(spans).alias("span")))
        known = ((F.col("m.feed_partition") == F.col("k.feed_partition")) & (F.shiftright("m.feed_offset", SPAN_BITS) == F.col("k.span"))
                 & F.col("m.feed_offset").between(F.col("k.first"), F.col("k.last")))
        return messages.alias("m").join(near.alias("k"), known, "left_anti")

    def note(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the messages of a batch."""
        self.log.write(batch_id, offset_runs(batch))


def each_message_once(spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame],
                      write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``write`` the parsed messages that no earlier micro-batch held.

    The messages are noted after ``write``. A batch that runs again after a stop gets the same messages again, as
    only those of earlier batches are left out.
    """
    seen = SeenMessages(spark, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(parse(seen.unseen(batch, batch_id)), batch_id)
        seen.note(batch, batch_id)

    return handle
