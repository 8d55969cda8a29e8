"""The dashboard refresh: fetch, re-score, narrow, then derive every panel.

One refresh reads the newest 500 stored rows, replaces both scores with the
given models' scores, keeps the chosen drivers and then the newest N. Every
panel is a function of that one view, which is materialised once per refresh so
the panels do not each re-read the table.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from pitwall.ml.scoring import rescore_table
from pitwall.ml.trees import ModelPair
from pitwall.operators import views

#: Refresh interval in seconds: default, smallest and largest.
DEFAULT_REFRESH = 2.0
MIN_REFRESH, MAX_REFRESH = 1.0, 10.0


def refreshed_view(table: DataFrame, models: ModelPair, drivers=views.DEFAULT_DRIVERS,
                   n: int = views.DEFAULT_REPLAY) -> DataFrame:
    """Newest 500 rows re-scored, then the chosen drivers, then the newest n."""
    fetched = rescore_table(views.recent_rows(table), models)
    return views.newest(views.driver_filter(fetched, drivers), views.check_replay(n))


def panels(view: DataFrame, drivers=views.DEFAULT_DRIVERS) -> dict[str, DataFrame]:
    """Every panel of the page as a DataFrame over the view."""
    return {
        "latest_rows": views.latest_rows(view),
        "track_positions": views.track_positions(view),
        "pivot_speed": views.pivot_by_driver(view, "speed", drivers),
        "pivot_running_avg": views.pivot_by_driver(view, "rolling_avg_speed", drivers),
        "pivot_anomaly_score": views.pivot_by_driver(view, "anomaly_score", drivers),
        "recent_anomalies": views.recent_anomalies(view),
        "anomaly_status": views.anomaly_status(view),
        "metric_text": views.metric_text(view),
    }


def check_interval(seconds: float) -> float:
    if not MIN_REFRESH <= seconds <= MAX_REFRESH:
        raise ValueError(f"refresh interval must be {MIN_REFRESH} to {MAX_REFRESH} s, got {seconds}")
    return seconds


def refresh_views(read_table: Callable[[], DataFrame], models: ModelPair, drivers=views.DEFAULT_DRIVERS, n: int = views.DEFAULT_REPLAY,
                  interval: float = DEFAULT_REFRESH, refreshes: int | None = None) -> Iterator[DataFrame]:
    """A fresh view every ``interval`` seconds, for ever or ``refreshes`` times.

    The table is read anew each time. A view is held in memory for its panels until the next one is ready.
    """
    check_interval(interval)
    shown = None
    for turn in itertools.count() if refreshes is None else range(refreshes):
        if turn:
            time.sleep(max(0.0, started + interval - time.monotonic()))
        started = time.monotonic()
        view = refreshed_view(read_table(), models, drivers, n).persist()
        view.count()
        if shown is not None:
            shown.unpersist()
        shown = view
        yield view
