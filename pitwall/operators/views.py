"""The dashboard's views over the processed-readings table.

Every panel is a function of one *replay view*: the newest 500 stored rows, then
the chosen drivers, then the newest N of those. The order of those three steps
matters: filtering by driver before the 500-row cut would reach back to older
rows. "Newest" always means the largest ``id``.

All cuts are top-k by ``id`` (``orderBy(desc).limit``), which Spark plans as a
per-partition top-k followed by a small merge, so no step sorts the table.
Pivots are plain projections: ``id`` is unique, so each row fills exactly one
driver column and no grouping (and no shuffle) is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import two_decimals

#: Driver codes offered by default; the feeds' three busiest drivers.
DEFAULT_DRIVERS = ("KZR", "YQM", "XJT")
#: Rows fetched from the table on each refresh.
FETCH_ROWS = 500
#: Default, smallest and largest replay size.
DEFAULT_REPLAY = 200
MIN_REPLAY, MAX_REPLAY = 10, 500
#: Rows the table panel shows, and anomalies listed.
TABLE_ROWS = 20
ANOMALY_ROWS = 10
#: A reading is anomalous when its score is strictly below this cut.
ALERT_CUT = -0.05
#: Map position used when a table has no coordinates.
FALLBACK_LAT, FALLBACK_LON = 19.076, 72.877


def newest(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """The n rows with the largest key (all rows if fewer)."""
    return df.orderBy(F.col(key).desc()).limit(int(n))


def recent_rows(table: DataFrame, limit: int = FETCH_ROWS) -> DataFrame:
    """The newest ``limit`` stored rows across all drivers, stored scores kept.

    The smallest id among them is found from the id column alone. As a filter it then reaches the scan, which
    reads the other columns only where such ids are stored.
    """
    ids = newest(table.select("id"), limit).agg(F.min("id").alias("least"), F.count("id").alias("n")).first()
    return newest(table.where(F.col("id") >= ids.least) if ids.n == limit else table, limit)


def driver_condition(drivers) -> Column:
    """Exact match against the listed driver codes; null never matches."""
    codes = list(dict.fromkeys(drivers or ()))
    if not codes:
        return F.lit(False)
    return F.coalesce(F.col("driver_id").isin(codes), F.lit(False))


def driver_filter(table: DataFrame, drivers=DEFAULT_DRIVERS) -> DataFrame:
    """Rows of the chosen drivers only; case and white space matter.

    A plain ``IN`` list (null never matches) is pushed into the Parquet scan.
    """
    codes = list(dict.fromkeys(drivers or ()))
    if not codes:
        return table.where(F.lit(False))
    return table.where(F.col("driver_id").isin(codes))


def check_replay(n: int) -> int:
    if not MIN_REPLAY <= int(n) <= MAX_REPLAY:
        raise ValueError(f"replay size must be between {MIN_REPLAY} and {MAX_REPLAY}, got {n}")
    return int(n)


def replay_view(table: DataFrame, drivers=DEFAULT_DRIVERS, n: int = DEFAULT_REPLAY,
                fetch: int = FETCH_ROWS) -> DataFrame:
    """Newest ``fetch`` rows, then the chosen drivers, then the newest ``n``."""
    return newest(driver_filter(recent_rows(table, fetch), drivers), check_replay(n))


def latest_rows(view: DataFrame, n: int = TABLE_ROWS) -> DataFrame:
    """The newest rows of the view, as the table panel shows them."""
    return newest(view, n)


def track_positions(view: DataFrame) -> DataFrame:
    """Unbinned map points of the view's readings; nulls stay null."""
    if "lat" in view.columns and "lon" in view.columns:
        lat, lon = F.col("lat"), F.col("lon")
    else:
        lat, lon = F.lit(FALLBACK_LAT), F.lit(FALLBACK_LON)
    return view.select("id", lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))


def pivot_by_driver(view: DataFrame, value: str, drivers=DEFAULT_DRIVERS) -> DataFrame:
    """One row per reading with a non-null value, one column per requested driver.

    The value sits in its own driver's column and the others are null; every
    requested driver has a column even when it has no rows. Rows come in id order.
    """
    codes = list(dict.fromkeys(drivers or ()))
    cells = [F.when(F.col("driver_id") == F.lit(code), F.col(value)).cast("double").alias(code)
             for code in codes]
    return (view.where(F.col(value).isNotNull() & driver_condition(codes))
            .select("id", *cells).orderBy("id"))


def is_anomalous(score: Column) -> Column:
    return F.coalesce(score < F.lit(ALERT_CUT), F.lit(False))


def recent_anomalies(view: DataFrame, n: int = ANOMALY_ROWS) -> DataFrame:
    """The newest anomalous rows of the view; top means recent, not worst."""
    return newest(view.where(is_anomalous(F.col("anomaly_score"))), n)


def anomaly_status(view: DataFrame) -> DataFrame:
    """One row: the view's size, its anomaly count and whether there is any."""
    return view.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(is_anomalous(F.col("anomaly_score"))).alias("n_anomalies")) \
        .select(F.col("n_rows").cast("long"), F.col("n_anomalies").cast("long"),
                (F.col("n_anomalies") > 0).alias("any_anomaly"))


def latest_reading(view: DataFrame) -> DataFrame:
    """The single newest row of the view (none when empty)."""
    return newest(view, 1)


def latest_tire_wear(view: DataFrame) -> DataFrame:
    """Predicted wear of the newest reading: one value overall, not per driver."""
    return latest_reading(view).select("id", "tire_health")


def latest_weather(view: DataFrame) -> DataFrame:
    """Temperature and rain of the newest reading, from that same reading."""
    return latest_reading(view).select("id", "temperature", "rain_intensity")


def metric_text(view: DataFrame) -> DataFrame:
    """The metric texts of the newest reading: wear, temperature and rain."""
    return latest_reading(view).select(
        "id",
        two_decimals(F.col("tire_health")).alias("wear_text"),
        two_decimals(F.col("temperature"), " °C").alias("temperature_text"),
        two_decimals(F.col("rain_intensity")).alias("rain_text"))


def preview_rows(table: DataFrame, n: int = 10) -> DataFrame:
    """Any n stored rows, unordered: a quick look at the table."""
    return table.limit(int(n))


def table_anomalies(table: DataFrame) -> DataFrame:
    """Every stored row whose stored score is below the alert cut.

    A plain comparison (a null score never passes) is pushed into the scan.
    """
    return table.where(F.col("anomaly_score") < F.lit(ALERT_CUT))
