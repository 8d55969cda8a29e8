"""Dashboard views and model scores against their reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from pitwall.ml import scoring_sql
from pitwall.operators import views_sql
from pitwall.plans import jobs

TABLES = ["processed_readings", "model_trees", "model_registry", "wear_samples"]

CHECKS = [
    ("recent_rows", jobs.recent_rows, views_sql.RECENT_ROWS_SQL, ["id"]),
    ("driver_filter", jobs.driver_filter, views_sql.DRIVER_FILTER_SQL, ["id"]),
    ("replay_view", jobs.replay_view, views_sql.REPLAY_VIEW_SQL, ["id"]),
    ("latest_rows", jobs.latest_rows, views_sql.LATEST_ROWS_SQL, ["id"]),
    ("track_positions", jobs.track_positions, views_sql.TRACK_POSITIONS_SQL, ["id"]),
    ("pivot_speed", jobs.pivot_speed, views_sql.PIVOT_SPEED_SQL, ["id"]),
    ("pivot_running_avg", jobs.pivot_running_avg, views_sql.PIVOT_RUNNING_AVG_SQL, ["id"]),
    ("pivot_anomaly_score", jobs.pivot_anomaly_score, views_sql.PIVOT_ANOMALY_SCORE_SQL, ["id"]),
    ("recent_anomalies", jobs.recent_anomalies, views_sql.RECENT_ANOMALIES_SQL, ["id"]),
    ("anomaly_status", jobs.anomaly_status, views_sql.ANOMALY_STATUS_SQL, []),
    ("latest_tire_wear", jobs.latest_tire_wear, views_sql.LATEST_TIRE_WEAR_SQL, ["id"]),
    ("latest_weather", jobs.latest_weather, views_sql.LATEST_WEATHER_SQL, ["id"]),
    ("metric_text", jobs.metric_text, views_sql.METRIC_TEXT_SQL, ["id"]),
    ("table_anomalies", jobs.table_anomalies, views_sql.TABLE_ANOMALIES_SQL, ["id"]),
    ("tire_wear_label", jobs.tire_wear_label, views_sql.TIRE_WEAR_LABEL_SQL, ["sample_id"]),
    ("build_features", jobs.build_features, scoring_sql.BUILD_FEATURES_SQL, ["id"]),
    ("anomaly_score", jobs.anomaly_score, scoring_sql.ANOMALY_SCORE_SQL, ["id"]),
    ("tire_health", jobs.tire_health, scoring_sql.TIRE_HEALTH_SQL, ["id"]),
    ("rescore_table", jobs.rescore_table, scoring_sql.RESCORE_TABLE_SQL, ["id"]),
    ("load_or_train_models", jobs.load_or_train_models, scoring_sql.MODEL_SCORES_SQL, ["id"]),
    ("model_roundtrip", jobs.model_roundtrip, scoring_sql.SAMPLE_SCORES_SQL, ["sample_id"]),
    ("dashboard_refresh", jobs.dashboard_refresh, views_sql.DASHBOARD_REFRESH_SQL, ["id"]),
]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def missing(v) -> bool:
    """Null in either engine's pandas form (None, NaN or NA); pandas merges null and NaN."""
    return v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def close(a, b):
    if missing(a) or missing(b):
        return missing(a) and missing(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)))
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CHECKS, ids=[c[0] for c in CHECKS])
def test_matches_reference_sql(spark, data_root, which, name, fn, sql, key):
    folder = f"{data_root}/{which}"
    got = fn(spark, folder).toPandas()
    want = duck(folder).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    if key:
        got = got.sort_values(key).reset_index(drop=True)
        want = want.sort_values(key).reset_index(drop=True)
    for col in got.columns:
        for a, b in zip(got[col].tolist(), want[col].tolist()):
            assert close(a, b), (name, col, a, b)
