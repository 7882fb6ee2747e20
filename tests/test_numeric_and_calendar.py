"""Rounding, day-of-week and calendar feature boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from tripspark.functions import calendar as cal
from tripspark.functions.categories import weather_category
from tripspark.functions.numeric import round_half, sort_direction


def test_round_half_scales_the_double_first(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (2.675,), (0.125,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half("x", 2)).collect()]
    assert got == [1.0, 0.28, 2.68, 0.13, -0.13, None]


def test_sort_direction_is_case_insensitive_with_desc_default():
    assert sort_direction("asc") == "ASC"
    assert sort_direction("Desc") == "DESC"
    assert sort_direction("sideways") == "DESC"
    assert sort_direction(None) == "DESC"


def test_calendar_boundaries(spark):
    rows = [dt.datetime(2025, 9, 6, 5, 59), dt.datetime(2025, 9, 6, 6, 0), dt.datetime(2025, 9, 8, 11, 59),
            dt.datetime(2025, 9, 8, 12, 0), dt.datetime(2025, 9, 8, 16, 59), dt.datetime(2025, 9, 8, 17, 0),
            dt.datetime(2025, 9, 8, 19, 59), dt.datetime(2025, 9, 8, 20, 0), dt.datetime(2025, 9, 8, 21, 0),
            dt.datetime(2025, 9, 8, 7, 0), dt.datetime(2025, 9, 8, 9, 59), dt.datetime(2025, 9, 8, 10, 0),
            dt.datetime(2025, 9, 7, 8, 0)]
    df = spark.createDataFrame([(r,) for r in rows], "ts timestamp_ntz")
    out = df.select(cal.hour_of("ts").alias("h"), cal.day_of_week("ts").alias("d"),
                    cal.hour_key("ts").alias("k")).select(
        "h", "d", "k", cal.time_of_day("h").alias("tod"), cal.is_rush_hour("d", "h").alias("rush"),
        cal.is_weekend("d").alias("we")).collect()
    assert [r.tod for r in out] == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                                    "evening", "night", "morning", "morning", "morning", "morning"]
    assert [r.rush for r in out] == [False, False, False, False, False, True, True, False, False, True, True, False,
                                     False]
    assert out[0].d == 6 and out[0].we is True           # Saturday
    assert out[-1].d == 0 and out[-1].we is True          # Sunday
    assert out[2].d == 1 and out[2].we is False           # Monday
    assert out[0].k == dt.datetime(2025, 9, 6, 5, 0)


def test_seconds_between_keeps_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 1, 0, 0, 0), dt.datetime(2025, 9, 1, 0, 0, 1, 750000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(cal.seconds_between("a", "b")).first()[0] == 1.75


def test_weather_category_order(spark):
    df = spark.createDataFrame([(0.1, 6.0, 5.0), (0.0, 5.0, 5.0), (0.0, 5.01, 5.0), (0.0, 0.0, -0.1),
                                (0.0, 0.0, 0.0), (None, None, None)], "s double, p double, t double")
    got = [r[0] for r in df.select(weather_category("s", "p", "t")).collect()]
    assert got == ["snow", "light_rain", "heavy_rain", "freezing", "clear", "clear"]
