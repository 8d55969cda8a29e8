"""Reference SQL for the dashboard views, written for DuckDB over the named tables.

Each statement restates one view with the default parameters (drivers KZR, YQM
and XJT, replay size 200). Tests run them in DuckDB and compare the rows with
the Spark views.
"""

from pitwall.ml import scoring_sql

_REPLAY = """
WITH fetched AS (SELECT * FROM processed_readings ORDER BY id DESC LIMIT 500),
replay AS (SELECT * FROM fetched WHERE driver_id IN ('KZR', 'YQM', 'XJT') ORDER BY id DESC LIMIT 200)
"""

#: The newest 500 stored rows.
RECENT_ROWS_SQL = "SELECT * FROM processed_readings ORDER BY id DESC LIMIT 500"

#: Stored rows of the default drivers.
DRIVER_FILTER_SQL = "SELECT * FROM processed_readings WHERE driver_id IN ('KZR', 'YQM', 'XJT')"

#: Newest 500, then the drivers, then the newest 200.
REPLAY_VIEW_SQL = _REPLAY + "SELECT * FROM replay"

#: Newest 20 rows of the replay view.
LATEST_ROWS_SQL = _REPLAY + "SELECT * FROM replay ORDER BY id DESC LIMIT 20"

#: Map points of the replay view.
TRACK_POSITIONS_SQL = _REPLAY + "SELECT id, lat, lon FROM replay"


def _pivot(value: str) -> str:
    return _REPLAY + f"""
SELECT id,
       CASE WHEN driver_id = 'KZR' THEN {value} END AS "KZR",
       CASE WHEN driver_id = 'YQM' THEN {value} END AS "YQM",
       CASE WHEN driver_id = 'XJT' THEN {value} END AS "XJT"
FROM replay WHERE {value} IS NOT NULL ORDER BY id
"""


#: Speed per driver column, one row per reading.
PIVOT_SPEED_SQL = _pivot("speed")
#: Running mean speed per driver column.
PIVOT_RUNNING_AVG_SQL = _pivot("rolling_avg_speed")
#: Anomaly score per driver column.
PIVOT_ANOMALY_SCORE_SQL = _pivot("anomaly_score")

#: Newest 10 anomalous rows of the replay view.
RECENT_ANOMALIES_SQL = _REPLAY + """
SELECT * FROM replay WHERE anomaly_score < -0.05 ORDER BY id DESC LIMIT 10
"""

#: Size and anomaly count of the replay view.
ANOMALY_STATUS_SQL = _REPLAY + """
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE anomaly_score < -0.05)::BIGINT AS n_anomalies,
       count(*) FILTER (WHERE anomaly_score < -0.05) > 0 AS any_anomaly
FROM replay
"""

#: Wear of the newest replay row.
LATEST_TIRE_WEAR_SQL = _REPLAY + "SELECT id, tire_health FROM replay ORDER BY id DESC LIMIT 1"

#: Weather of the newest replay row.
LATEST_WEATHER_SQL = _REPLAY + "SELECT id, temperature, rain_intensity FROM replay ORDER BY id DESC LIMIT 1"

#: Metric texts of the newest replay row.
METRIC_TEXT_SQL = _REPLAY + """
SELECT id, printf('%.2f', tire_health) AS wear_text, printf('%.2f', temperature) || ' °C' AS temperature_text,
       printf('%.2f', rain_intensity) AS rain_text
FROM replay ORDER BY id DESC LIMIT 1
"""

#: Every stored row below the alert cut.
TABLE_ANOMALIES_SQL = "SELECT * FROM processed_readings WHERE anomaly_score < -0.05"

#: Noise-free formula wear of every training sample.
TIRE_WEAR_LABEL_SQL = """
SELECT sample_id, 0.3 * speed + 0.2 * temperature + 50 * rain_intensity AS wear_label FROM wear_samples
"""

#: One refresh: newest 500 re-scored, then the drivers, then the newest 200.
DASHBOARD_REFRESH_SQL = """
WITH RECURSIVE fetched AS (SELECT * FROM processed_readings ORDER BY id DESC LIMIT 500),
scored_rows AS (
  SELECT id, coalesce(speed, 300.0) AS speed, 13000.0 AS rpm,
         coalesce(temperature, 25.0) AS temperature, coalesce(rain_intensity, 0.0) AS rain_intensity
  FROM fetched
),
""" + scoring_sql.MODEL_SCORES_CTE + """
SELECT f.id, f.driver_id, f.speed, f.temperature, f.rain_intensity, f.rolling_avg_speed, f.lap, f.event_time,
       s.anomaly_score, s.tire_health, f.lat, f.lon
FROM fetched f JOIN scores s ON s.id = f.id
WHERE f.driver_id IN ('KZR', 'YQM', 'XJT')
ORDER BY f.id DESC LIMIT 200
"""
