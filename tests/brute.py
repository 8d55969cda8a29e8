"""Plain-Python restatements of the job's rules, used as brute-force oracles."""

from __future__ import annotations

import json
import math

import duckdb


def strict_object(raw):
    """The parsed object when ``raw`` is exactly one JSON object, else None."""
    if raw is None:
        return None
    try:
        value = json.loads(raw)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def telemetry_reading(raw):
    """Typed fields of a valid telemetry message, or None when it is invalid."""
    v = strict_object(raw)
    if v is None or "driver_id" not in v or "_error" in v:
        return None
    speed = v.get("speed")
    if not _number(speed) or not math.isfinite(speed):
        return None

    def text(k):
        x = v.get(k)
        return x if isinstance(x, str) else None

    def num(k):
        x = v.get(k)
        return float(x) if _number(x) else None

    def integer(k):
        x = v.get(k)
        return x if isinstance(x, int) and not isinstance(x, bool) else None

    return {"driver_id": text("driver_id"), "track": text("track"), "timestamp": integer("timestamp"),
            "speed": float(speed), "rpm": integer("rpm"), "lat": num("lat"), "lon": num("lon")}


def distinct_feed(folder: str, name: str):
    return duckdb.sql(f"SELECT DISTINCT feed_partition, feed_offset, msg_key, raw, epoch_ms(ingest_ts) AS ingest_ms "
                      f"FROM '{folder}/{name}.parquet'").fetchall()


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
