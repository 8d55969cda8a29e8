"""Landing a stored feed again in arrival order, slice by slice.

A topic archived to storage usually lands as one batch of files per time slice.
``arrival_slices`` cuts a feed that way; a stream that is drained after each
slice has landed sees the feed in arrival order, one micro-batch per slice,
whatever number of files the slice has. ``land_feed`` writes small feeds as one
file per slice, which a stream can read one by one. Redelivered copies share
their ingest time and land in the same slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Share of the rows by which a slice may be longer or shorter than the others.
UNEVEN = 0.001


def arrival_slices(feed: DataFrame, slices: int) -> list[DataFrame]:
    """The feed cut into at most ``slices`` parts of about equal size by ingest time.

    Equal times never straddle two parts.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    t = F.unix_micros("ingest_ts").cast("double")
    bounds = sorted(set(feed.select(t.alias("_t")).approxQuantile("_t", [i / slices for i in range(1, slices)], UNEVEN)))
    parts = []
    for lo, hi in zip([None] + bounds, bounds + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        parts.append(feed.where(cond))
    return parts


def land_feed(feed: DataFrame, path: str, files: int) -> list[int]:
    """Write ``feed`` under ``path`` as ``files`` Parquet files by ingest time; one task writes each.

    Returns the row count of each file.
    """
    counts = []
    for part in arrival_slices(feed, files):
        counts.append(part.count())
        part.coalesce(1).write.mode("append").parquet(path)
    return counts
