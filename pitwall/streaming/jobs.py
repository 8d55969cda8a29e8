"""Runnable streaming jobs over a folder of stored feeds and tables.

Each function streams the stored feed from its earliest row with an
``availableNow`` trigger (drain what is there, then stop), writes to sinks under
an output folder, and returns the final result read back from the sink. The same
queries run continuously when started with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import parse, views
from pitwall.plans import dashboard, telemetry_job
from pitwall.plans.jobs import given_models
from pitwall.schemas import PROCESSED, PROCESSED_COLUMNS
from pitwall.session import work_path
from pitwall.sources.batch_log import VersionedTable
from pitwall.sources.replay import arrival_slices
from pitwall.sources.store import ProcessedStore
from pitwall.sources.tables import read_table, table_path
from pitwall.sources.topics import Topic
from pitwall.streaming import live, pipeline
from pitwall.streaming.board import DriverBoard, start_board
from pitwall.streaming.sources import file_feed_stream, table_stream
from pitwall.streaming.state import batch_running_means, totals_path
from pitwall.streaming.weather import WeatherHistory

DRAIN = {"availableNow": True}
STOPPED = "stopped after the append, before the micro-batch was noted as done"


def _feed(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    return file_feed_stream(spark, table_path(folder, name), max_files)


def _stored_rows(spark: SparkSession, feed: DataFrame, out: str, rows_of) -> DataFrame:
    """Drain a feed into a table of the rows that ``rows_of`` makes of its messages, and read that back."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}"))

    pipeline.drain(pipeline.start_feed(spark, feed, os.path.join(out, "checkpoint"), DRAIN, rows_of, write))
    return spark.read.parquet(os.path.join(out, "rows")).drop("batch")


def stream_source(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The telemetry feed streamed from its earliest row: key, text, ingest time, position."""
    out = out_dir or work_path(spark, "stream-source")
    return _stored_rows(spark, _feed(spark, folder, "telemetry_feed"), out, lambda messages: messages.select(
        "feed_partition", "feed_offset", F.col("msg_key").alias("key"), "raw", F.col("ingest_ts").alias("ts")))


def running_avg_writer(spark: SparkSession, out: str):
    """``foreachBatch`` writing each batch's readings with their running means."""
    totals = VersionedTable(spark, totals_path(out))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return
            means, after = batch_running_means(rows, totals.read(before=batch_id))
            (means.select("feed_partition", "feed_offset", "driver_id", "speed", "rolling_avg_speed")
             .write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}")))
            totals.write(batch_id, after)
        finally:
            rows.unpersist()

    return write


def running_avg_stream(spark: SparkSession, feed: DataFrame, out: str, trigger: dict = DRAIN,
                       stop_after: int | None = None) -> None:
    """Run the streamed running mean into ``out/rows``; optionally stop after some batches."""
    q = pipeline.start_feed(spark, feed, os.path.join(out, "checkpoint"), trigger, pipeline.readings_of, running_avg_writer(spark, out))
    if stop_after is None:
        pipeline.drain(q)
        return
    while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < stop_after - 1):
        q.awaitTermination(0.5)
    q.stop()


def _rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "rows")).select(
        "feed_partition", "feed_offset", "driver_id", "speed", "rolling_avg_speed")


def stream_running_avg(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each streamed valid reading with its driver's running mean in arrival order."""
    out = out_dir or work_path(spark, "stream-avg")
    running_avg_stream(spark, _feed(spark, folder, "telemetry_feed"), out)
    return _rows(spark, out)


def _sliced_feed(spark: SparkSession, folder: str, out: str, slices: int) -> Iterator[DataFrame]:
    """The telemetry feed as a stream, once for each slice of it that has just landed in arrival order.

    A query that is drained each time makes one micro-batch of every slice, so it can stop between them.
    """
    landed = os.path.join(out, "landed")
    for part in arrival_slices(read_table(spark, folder, "telemetry_feed"), slices):
        part.write.mode("append").parquet(landed)
        yield file_feed_stream(spark, landed)


def stream_checkpoint_restart(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 4) -> DataFrame:
    """The running-mean stream stopped after its first micro-batch and resumed from its checkpoint."""
    out = out_dir or work_path(spark, "stream-restart")
    feeds = _sliced_feed(spark, folder, out, slices)
    first = next(feeds)
    running_avg_stream(spark, first, out, trigger={"processingTime": "0 seconds"}, stop_after=1)
    for feed in chain([first], feeds):
        running_avg_stream(spark, feed, out)
    return _rows(spark, out)


def _outputs(spark: SparkSession, folder: str, out: str, echo: bool = False) -> pipeline.StreamOutputs:
    return pipeline.StreamOutputs(
        root=out, models=given_models(spark, folder), echo=echo,
        dead_letter_topic=Topic("dlq_topic", os.path.join(out, "dlq_topic")),
        alert_topic=Topic("alerts_topic", os.path.join(out, "alerts_topic")))


def _run_pipeline(spark: SparkSession, folder: str, out: str, echo: bool = False, max_files: int | None = None) -> pipeline.StreamOutputs:
    outputs = _outputs(spark, folder, out, echo)
    pipeline.run_job(spark, _feed(spark, folder, "telemetry_feed", max_files),
                     _feed(spark, folder, "weather_feed"), outputs)
    return outputs


def process_telemetry_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                             echo: bool = True, max_files: int | None = None) -> DataFrame:
    """The whole job run continuously over both feeds; returns the final stored table."""
    out = out_dir or work_path(spark, "stream-job")
    outputs = _run_pipeline(spark, folder, out, echo=echo, max_files=max_files)
    return ProcessedStore(spark, outputs.store_path).read()


def stream_table_append(spark: SparkSession, folder: str, out_dir: str | None = None, slices: int = 4) -> DataFrame:
    """The stored table after the streamed job stopped behind its first append and started again.

    The stop comes before the stream could note the micro-batch as done, so the restarted job gets its rows again.
    """
    out = out_dir or work_path(spark, "stream-append")
    outputs = _outputs(spark, folder, out)
    append, feeds = pipeline.telemetry_batch_writer(spark, outputs), _sliced_feed(spark, folder, out, slices)
    first = next(feeds)

    def append_and_stop(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        raise InterruptedError(STOPPED)

    pipeline.drain(pipeline.start_weather(spark, _feed(spark, folder, "weather_feed"), outputs, DRAIN))
    try:
        pipeline.drain(pipeline.start_telemetry(spark, first, outputs, DRAIN, append_and_stop))
    except StreamingQueryException as error:
        if STOPPED not in str(error):
            raise
    for feed in chain([first], feeds):
        pipeline.run_job(spark, feed, _feed(spark, folder, "weather_feed"), outputs)
    return ProcessedStore(spark, outputs.store_path).read()


def stream_weather_asof(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each streamed reading with the latest weather kept from the weather stream."""
    out = out_dir or work_path(spark, "stream-wx")
    outputs = _run_pipeline(spark, folder, out)
    return _enriched_rows(spark, outputs).select("feed_partition", "feed_offset", "ts", "temperature",
                                                 "rain_intensity")


def stream_weather_asof_by_track(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each streamed reading with the latest weather of its own track, from the weather kept so far."""
    out = out_dir or work_path(spark, "stream-wx-track")
    outputs = pipeline.StreamOutputs(root=out)
    history = WeatherHistory(spark, outputs.weather_history)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = history.attach(batch.select("feed_partition", "feed_offset", "track", "ts"), by="track")
        rows.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}"))

    pipeline.drain(pipeline.start_weather(spark, _feed(spark, folder, "weather_feed"), outputs, DRAIN))
    pipeline.drain(pipeline.start_telemetry(spark, _feed(spark, folder, "telemetry_feed", max_files), outputs, DRAIN, write))
    return spark.read.parquet(os.path.join(out, "rows")).drop("batch")


def _enriched_rows(spark: SparkSession, outputs: pipeline.StreamOutputs) -> DataFrame:
    """Streamed readings with weather and scores, read back from the scored-rows sink."""
    return spark.read.parquet(os.path.join(outputs.root, "scored_rows"))


def stream_score(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Both model scores for every streamed reading."""
    out = out_dir or work_path(spark, "stream-score")
    outputs = _run_pipeline(spark, folder, out)
    return _enriched_rows(spark, outputs).select("feed_partition", "feed_offset", "anomaly_score", "tire_health")


def stream_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every streamed reading scored below the alert cut."""
    out = out_dir or work_path(spark, "stream-alerts")
    outputs = _run_pipeline(spark, folder, out)
    return spark.read.parquet(os.path.join(outputs.root, "alert_rows")).select(*telemetry_job.ALERT_COLUMNS)


def stream_dead_letters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Invalid streamed telemetry, routed to the dead-letter topic."""
    out = out_dir or work_path(spark, "stream-dlq")
    outputs = pipeline.StreamOutputs(root=out, dead_letter_topic=Topic("dlq_topic", os.path.join(out, "dlq_topic")))
    pipeline.drain(pipeline.start_dead_letters(spark, _feed(spark, folder, "telemetry_feed"), outputs, DRAIN))
    return spark.read.parquet(os.path.join(out, "dead_letter_rows")).select("feed_partition", "feed_offset",
                                                                           "_error", "raw")


def stream_pitstops(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The pit-stop feed streamed into a typed pit-stop table."""
    out = out_dir or work_path(spark, "stream-pit")
    return _stored_rows(spark, _feed(spark, folder, "pitstop_feed"), out,
                        lambda messages: pipeline.pitstops_of(messages).select(*parse.PITSTOP_COLUMNS))


def start_recent_rows(spark: SparkSession, rows: DataFrame, out: str, every: float = dashboard.DEFAULT_REFRESH,
                      limit: int = views.FETCH_ROWS):
    """Keep the newest ``limit`` of the streamed ``rows`` in a result table, refreshed every ``every`` seconds.

    Returns the running query and the result table.
    """
    kept = VersionedTable(spark, os.path.join(out, "kept"))

    def write(batch: DataFrame, batch_id: int) -> None:
        before, top = kept.read(before=batch_id), views.newest(batch.select(*PROCESSED_COLUMNS), limit)
        kept.write(batch_id, top if before is None else views.newest(before.unionByName(top), limit))

    query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(processingTime=f"{dashboard.check_interval(every)} seconds").start())
    return query, kept


def stream_recent_rows(spark: SparkSession, folder: str, out_dir: str | None = None, every: float = dashboard.DEFAULT_REFRESH) -> DataFrame:
    """The newest 500 stored rows, refreshed every two seconds while rows stream in; returns once all are in."""
    rows = table_stream(spark, table_path(folder, "processed_readings"), PROCESSED)
    query, kept = start_recent_rows(spark, rows, out_dir or work_path(spark, "stream-recent"), every)
    pipeline.catch_up(query)
    return kept.read()


def live_dashboard(spark: SparkSession, folder: str, out_dir: str | None = None, drivers=views.DEFAULT_DRIVERS, n: int = views.DEFAULT_REPLAY,
                   every: float = dashboard.DEFAULT_REFRESH, max_files: int | None = None) -> DataFrame:
    """The whole job run live, with every dashboard panel refreshed from the rows just stored, every two seconds.

    Returns the rows that the panels show once both feeds are used up, marked with the panels they appear in.
    """
    out = out_dir or work_path(spark, "live")
    outputs = _outputs(spark, folder, out)
    panels = live.LiveDashboard(spark, ProcessedStore(spark, outputs.store_path), os.path.join(out, "panels"), drivers, n)
    timed = {"processingTime": f"{dashboard.check_interval(every)} seconds"}
    pipeline.drain(pipeline.start_weather(spark, _feed(spark, folder, "weather_feed"), outputs, DRAIN))
    feed = _feed(spark, folder, "telemetry_feed", max_files)
    pipeline.catch_up(pipeline.start_dead_letters(spark, feed, outputs, timed),
                      pipeline.start_telemetry(spark, feed, outputs, timed, live.refreshing_writer(spark, outputs, panels)))
    return panels.panel("rows").read()


def live_driver_board(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """One line per driver from all three feeds: latest reading with weather and scores, tire and its age, number of stops."""
    out = out_dir or work_path(spark, "board")
    outputs = pipeline.StreamOutputs(root=out)
    pipeline.drain(pipeline.start_weather(spark, _feed(spark, folder, "weather_feed"), outputs, DRAIN))
    board = DriverBoard(spark, os.path.join(out, "board"), WeatherHistory(spark, outputs.weather_history), given_models(spark, folder))
    pipeline.drain(start_board(_feed(spark, folder, "telemetry_feed", max_files), _feed(spark, folder, "pitstop_feed", max_files), board,
                               outputs.checkpoint("board"), DRAIN))
    return board.read().select("driver_id", "last_seen", "track", "speed", "lat", "lon", "temperature", "rain_intensity",
                               "anomaly_score", "tire_health", "last_stop", "tire", "stops", "tire_age_s")
