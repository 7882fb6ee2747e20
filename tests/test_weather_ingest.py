"""Hourly weather documents: zipping parallel arrays, latest fetch wins, bad labels dropped."""

import datetime as dt

from tripspark.operators.blend import blend_weather
from tripspark.sources.weather import ingest_weather_hourly

HOURLY = ("struct<time: array<string>, temperature_2m: array<double>, apparent_temperature: array<double>, "
          "precipitation: array<double>, snowfall: array<double>, windspeed_10m: array<double>, "
          "weathercode: array<int>>")
SCHEMA = f"fetch_id bigint, fetched_at timestamp_ntz, hourly {HOURLY}"


def doc(times, temps):
    n = len(times)
    return (times, temps, temps, [0.0] * n, [0.0] * n, [1.0] * n, [3] * n)


def test_latest_fetch_wins_and_nulls_survive(spark):
    early, late = dt.datetime(2026, 2, 1, 1), dt.datetime(2026, 2, 1, 2)
    fetches = spark.createDataFrame([
        (1, early, doc(["2025-09-01T00:00", "2025-09-01T01:00", "2025-09-01T02:00"], [1.0, 2.0, None])),
        (2, late, doc(["2025-09-01T02:00", "bad-label", "2025-09-01T03:00"], [20.0, 9.0, 30.0])),
        (3, late, doc(["2025-09-01T03:00"], [31.0])),   # same fetch time, higher id wins
    ], SCHEMA)
    rows = {r.datetime: r for r in ingest_weather_hourly(fetches).collect()}
    assert sorted(rows) == [dt.datetime(2025, 9, 1, h) for h in range(4)]
    assert rows[dt.datetime(2025, 9, 1, 1)].temperature_2m == 2.0
    assert rows[dt.datetime(2025, 9, 1, 2)].temperature_2m == 20.0
    assert rows[dt.datetime(2025, 9, 1, 3)].temperature_2m == 31.0
    assert rows[dt.datetime(2025, 9, 1, 0)].weathercode == 3


def test_blend_keeps_every_trip_and_defaults_to_clear(spark):
    weather = spark.createDataFrame([(dt.datetime(2025, 9, 1, 0), -1.0, -2.0, 0.0, 0.0, 5.0, 1)],
                                    "datetime timestamp_ntz, temperature_2m double, apparent_temperature double, "
                                    "precipitation double, snowfall double, windspeed_10m double, weathercode int")
    trips = spark.createDataFrame([(dt.datetime(2025, 9, 1, 0),), (dt.datetime(2025, 9, 1, 0),),
                                   (dt.datetime(2025, 9, 1, 5),)], "pickup_hour_key timestamp_ntz")
    out = blend_weather(trips, weather).collect()
    assert len(out) == 3
    assert sorted(r.weather_category for r in out) == ["clear", "freezing", "freezing"]
