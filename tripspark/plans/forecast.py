"""Forecast of the trips that start in each zone in each hour of a week."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.calendar import day_of_week, hour_of
from tripspark.functions.categories import weather_category

log = logging.getLogger(__name__)
SLOT = ["day", "hour"]


def hours_between(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour from ``start`` to before ``end``, with its weekday and hour."""
    first, last = (F.lit(at).cast("timestamp_ntz") for at in (start, end - dt.timedelta(hours=1)))
    hours = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return hours.select("hour_start", day_of_week("hour_start").alias("day"), hour_of("hour_start").alias("hour"))


def _with_weather(hours: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    kinds = weather_hourly.select(F.col("datetime").alias("hour_start"),
                                  weather_category("snowfall", "precipitation", "temperature_2m").alias("kind"))
    return hours.join(kinds, "hour_start", "left")


def learn_demand(trips: DataFrame, weather_hourly: DataFrame, start: dt.datetime, end: dt.datetime, path: str) -> None:
    """Store a demand model from the trips of ``start`` to before ``end``.

    ``zones`` holds each zone's usual trips per hour of the week, over all such
    hours, those without a trip included. ``weather`` holds how many times the usual
    trips of the whole city each kind of weather brings. Neither grows with the trips.
    """
    spark = trips.sparkSession
    hours = hours_between(spark, start, end)
    slots = hours.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("hours"))
    past = trips.filter((F.col("pickup_hour_key") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("pickup_hour_key") < F.lit(end).cast("timestamp_ntz")))
    counts = (past.groupBy(F.col("pickup_location_id").alias("zone_id"), F.col("pickup_hour_key").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select("zone_id", "hour_start", "n", day_of_week("hour_start").alias("day"), hour_of("hour_start").alias("hour")))
    (counts.groupBy("zone_id", *SLOT).agg(F.sum("n").alias("n")).join(slots, SLOT)
     .select("zone_id", *SLOT, (F.col("n") / F.col("hours")).alias("usual")).write.parquet(f"{path}/zones"))
    usual = spark.read.parquet(f"{path}/zones").groupBy(*SLOT).agg(F.sum("usual").alias("usual"))
    city = counts.groupBy("hour_start").agg(F.sum("n").alias("n"))
    (_with_weather(hours, weather_hourly).join(city, "hour_start", "left").join(usual, SLOT, "left")
     .filter("kind is not null").groupBy("kind")
     .agg(F.coalesce(F.try_divide(F.coalesce(F.sum("n"), F.lit(0)), F.sum("usual")), F.lit(1.0)).alias("times"))
     .write.parquet(f"{path}/weather"))


def forecast_demand(spark: SparkSession, path: str, weather_hourly: DataFrame, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """The stored model's trips for each of its zones and each hour; an hour without weather counts as a usual one."""
    zones, factors = spark.read.parquet(f"{path}/zones"), spark.read.parquet(f"{path}/weather")
    hours = _with_weather(hours_between(spark, start, end), weather_hourly).join(factors, "kind", "left")
    # Bounded by zones x hours of the forecast.
    every = zones.groupBy("zone_id").agg(F.collect_list(F.struct(*SLOT, "usual")).alias("usual"))
    slots = hours.groupBy(*SLOT).agg(F.collect_list(F.struct("hour_start", F.coalesce("times", F.lit(1.0)).alias("times"))).alias("at"))
    week = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(hour).alias("hour")) for day in range(7) for hour in range(24)])
    grid = every.select("zone_id", F.inline(week)).select("zone_id", F.col("day").cast("bigint"), F.col("hour").cast("bigint"))
    return (grid.join(slots, SLOT).join(zones, ["zone_id", *SLOT], "left").select("zone_id", "usual", F.inline("at"))
            .select("zone_id", "hour_start", (F.coalesce("usual", F.lit(0.0)) * F.col("times")).alias("expected_trips")))


def forecast_zone_demand(trips: DataFrame, weather_hourly: DataFrame, path: str, history: dt.datetime, start: dt.datetime,
                         days: int = 7) -> DataFrame:
    """Learn from the trips before ``start``, forecast the following days and set the actual trips beside it.

    The log tells the mean squared error, and that of taking the week before as the forecast.
    """
    end = start + dt.timedelta(days=days)
    learn_demand(trips, weather_hourly, history, start, path)
    counts = (trips.groupBy(F.col("pickup_location_id").alias("zone_id"), F.col("pickup_hour_key").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    found = (forecast_demand(trips.sparkSession, path, weather_hourly, start, end)
             .join(counts, ["zone_id", "hour_start"], "left")
             .select("zone_id", "hour_start", "expected_trips", F.coalesce("n", F.lit(0)).alias("actual_trips")))
    before = counts.select("zone_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"), F.col("n").alias("before"))
    wrong = F.avg((F.col("expected_trips") - F.col("actual_trips")) ** 2)
    lagged = F.avg((F.coalesce("before", F.lit(0)) - F.col("actual_trips")) ** 2)
    errors = found.join(before, ["zone_id", "hour_start"], "left").agg(wrong.alias("model"), lagged.alias("week_before")).first()
    log.info("mean squared error of the forecast: %s", errors.asDict())
    return found
