"""The dashboard kept current while the telemetry job runs.

After each micro-batch has been appended, the newest rows are read back from the store and every panel is
written as a small result table. Whoever shows a panel reads that table, without a query over the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import views
from pitwall.plans import dashboard
from pitwall.sources.batch_log import VersionedTable
from pitwall.sources.store import ProcessedStore
from pitwall.streaming import pipeline


def mark_rows(view: DataFrame) -> DataFrame:
    """The rows of the view (500 at most), with the panels that show each: ``in_table``, ``in_anomalies`` and ``is_latest``."""
    newest_first = Window.orderBy(F.desc("id"))
    anomalous = F.coalesce(views.is_anomalous(F.col("anomaly_score")), F.lit(False))
    place, anomalies = F.row_number().over(newest_first), F.count_if(anomalous).over(newest_first)
    return view.select("*", (place <= views.TABLE_ROWS).alias("in_table"), (anomalous & (anomalies <= views.ANOMALY_ROWS)).alias("in_anomalies"),
                       (place == 1).alias("is_latest"))


class LiveDashboard:
    """A result table for each panel, under ``root``; ``rows`` holds all rows that the panels show."""

    def __init__(self, spark: SparkSession, store: ProcessedStore, root: str, drivers=views.DEFAULT_DRIVERS, n: int = views.DEFAULT_REPLAY):
        self.spark, self.store, self.root, self.drivers, self.n = spark, store, root, drivers, views.check_replay(n)
        self.tables: dict[str, VersionedTable] = {}

    def panel(self, name: str) -> VersionedTable:
        return self.tables.setdefault(name, VersionedTable(self.spark, os.path.join(self.root, name)))

    def refresh(self, version: int) -> None:
        """Bring all panels up to the rows stored now."""
        fetched = self.store.newest(views.FETCH_ROWS)
        view = views.newest(views.driver_filter(fetched, self.drivers), self.n).coalesce(1).persist()
        try:
            for name, rows in {**dashboard.panels(view, self.drivers), "rows": mark_rows(view)}.items():
                self.panel(name).write(version, rows)
        finally:
            view.unpersist()


def refreshing_writer(spark: SparkSession, outputs: pipeline.StreamOutputs, panels: LiveDashboard):
    """The ``foreachBatch`` function that appends a micro-batch and then refreshes the panels."""
    append = pipeline.telemetry_batch_writer(spark, outputs)

    def write(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        panels.refresh(batch_id)

    return write
