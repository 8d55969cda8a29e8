"""Message parsing and validation: edge cases and a brute-force check on whole feeds."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pitwall.operators import parse
from pitwall.schemas import FEED
from pitwall.sources.tables import read_feed
from tests.brute import distinct_feed, same, telemetry_reading

# Telemetry bodies made up for the test, one per parser case, with the expected
# validity.
CASES = [
    ('{"driver_id":"HAM","speed":300}', True),
    ('{"driver_id":null,"speed":300}', True),
    ('{"driver_id":"HAM","speed":1,"speed":2}', True),
    ('{"driver_id":"HAM","speed":300,"rpm":"x"}', True),
    ('{"driver_id":"HAM","speed":300,"extra":1}', True),
    ('{"driver_id":"HAM"}', False),
    ('{"speed":300}', False),
    ('{"driver_id":"HAM","speed":300', False),
    ('{"driver_id":"HAM","speed":300} x', False),
    ('{"driver_id":"HAM","speed":300}{"a":1}', False),
    ("{'driver_id':'HAM','speed':300}", False),
    ('[{"driver_id":"HAM","speed":300}]', False),
    ('null', False),
    ('42', False),
    ('', False),
    ('{"driver_id":"HAM","speed":300,"_error":false}', False),
    ('{"driver_id":"HAM","speed":null}', False),
    ('{"driver_id":"HAM","speed":"300"}', False),
    ('{"driver_id":"HAM","speed":NaN}', False),
    ('["driver_id","speed"]', False),
    ('{"driver_id":"HAM","speed":300}],[{"b":2}', False),
    ('{"driver_id":"HAM","speed":300},0],[', False),
    ('{"driver_id":123,"speed":300}', True),
    ('{"driver_id":{"a":1,"a":2},"speed":300}', True),
    ('{"driver_id":"HAM","speed":1e400}', False),
    ('{"driver_id":"HAM","speed":true}', False),
]


def feed_rows(spark, bodies, partition=0):
    ts = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(partition, i, None, body, ts) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED)


def test_parser_cases(spark):
    feed = feed_rows(spark, [c for c, _ in CASES])
    flags = {r.feed_offset: r.valid for r in parse.validate_telemetry(feed).collect()}
    for i, (body, expected) in enumerate(CASES):
        assert flags[i] is expected, body
    valid = {r.feed_offset: r for r in parse.parse_telemetry(feed).collect()}
    assert valid[2].speed == 2.0                       # the last repeated key wins
    assert valid[3].rpm is None and valid[3].speed == 300.0
    assert valid[1].driver_id is None
    assert valid[22].driver_id is None                 # a number is not a driver code
    letters = {r.feed_offset: r.raw for r in parse.dead_letters(feed).collect()}
    assert set(letters) == {i for i, (_, ok) in enumerate(CASES) if not ok}
    assert all(letters[i] == CASES[i][0] for i in letters)


def test_redelivered_copies_are_one_message(spark):
    bodies = ['{"driver_id":"A","speed":1}', '{"driver_id":"A","speed":2}']
    feed = feed_rows(spark, bodies)
    doubled = feed.unionByName(feed)
    assert parse.parse_telemetry(doubled).count() == 2
    assert parse.validate_telemetry(doubled).count() == 2


def test_timestamp_or_ingest_time(spark):
    feed = feed_rows(spark, ['{"driver_id":"A","speed":1,"timestamp":1772409720821}',
                             '{"driver_id":"A","speed":1}'])
    parsed = parse.parse_telemetry(feed).select("feed_offset", "timestamp", F.unix_millis("ts").alias("ms"))
    rows = {r.feed_offset: r for r in parsed.collect()}
    assert rows[0].timestamp == 1772409720821 and rows[0].ms == 1772409720821
    ingest_ms = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp() * 1000)
    assert rows[1].timestamp is None and rows[1].ms == ingest_ms


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_whole_feed_matches_brute_force(spark, data_root, which):
    folder = f"{data_root}/{which}"
    feed = read_feed(spark, folder, "telemetry_feed")
    got = {(r.feed_partition, r.feed_offset): r for r in parse.parse_telemetry(feed).collect()}
    letters = {(r.feed_partition, r.feed_offset) for r in parse.dead_letters(feed).collect()}
    expected, everything = {}, set()
    for p, o, _, raw, _ in distinct_feed(folder, "telemetry_feed"):
        everything.add((p, o))
        reading = telemetry_reading(raw)
        if reading is not None:
            expected[(p, o)] = reading
    assert set(got) == set(expected)
    assert letters == everything - set(expected)
    for key, want in expected.items():
        row = got[key].asDict()
        for col, value in want.items():
            assert same(row[col], value), (key, col, row[col], value)


def test_weather_and_pitstops(spark):
    weather = feed_rows(spark, [
        '{"track":"Monza","timestamp":2000,"temperature":30.0,"rain_intensity":0.5}',
        '{"track":"Monza","timestamp":5000,"rain_intensity":0.75}',
        '{"track":"Monza","timestamp":"x","temperature":1}',
        '{"track":"Monza","timestamp":7000,"temperature":"hot","rain_intensity":2.5}',
        '{"track":"Monza","temperature":1}',
    ])
    rows = {r.feed_offset: r for r in parse.parse_weather(weather).collect()}
    assert set(rows) == {0, 1, 3}
    assert rows[1].temperature is None and rows[1].rain_intensity == 0.75
    assert rows[3].temperature is None and rows[3].rain_intensity == 2.5   # no range check
    assert parse.weather_by_telemetry_rule(weather).count() == 0
    pits = feed_rows(spark, ['{"driver_id":"A","timestamp":1,"pit_duration":2.5,"tire":" soft"}',
                             '{}', '{"tire":3}', '{"driver_id":"A"'])
    got = {r.feed_offset: r for r in parse.parse_pitstops(pits).collect()}
    assert set(got) == {0, 1, 2}
    assert got[0].tire == " soft" and got[2].tire is None


def test_values_out_of_range(spark):
    # Bodies made up for the test: nanoseconds for milliseconds, and numbers that are not finite, sent as text.
    late, bad = 1_700_000_000_000_000_000, '"timestamp":1700000000000000000'
    row = parse.parse_telemetry(feed_rows(spark, ['{"driver_id":"A","speed":1,"lat":"NaN","lon":"Infinity",' + bad + "}"])).first()
    assert (row.lat, row.lon, row.timestamp) == (None, None, late) and row.ts is not None
    assert parse.parse_weather(feed_rows(spark, ['{"track":"M","temperature":20,' + bad + "}"])).count() == 0
    stop = parse.parse_pitstops(feed_rows(spark, ['{"driver_id":"A","pit_duration":"Infinity",' + bad + "}"])).first()
    assert stop.pit_duration is None and stop.ts is not None
