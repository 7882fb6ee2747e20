"""Blending hourly weather into trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.categories import weather_category
from tripspark.operators.joins import broadcast_bounded
from tripspark.sources.weather import WEATHER_MEASURES


def blend_weather(trips: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Attach the weather of each trip's pickup hour (NULL when the hour is missing) and its category.

    ``weather_hourly`` must hold one row per ``datetime`` (``ingest_weather_hourly``
    guarantees it), so the left join never repeats a trip. The weather side is
    small and fixed in size per hour of history, and broadcast after a size check.
    """
    w = broadcast_bounded(weather_hourly.select(F.col("datetime").alias("_w_hour"), *WEATHER_MEASURES))
    joined = trips.join(w, trips["pickup_hour_key"] == w["_w_hour"], "left").drop("_w_hour")
    return joined.withColumn("weather_category",
                             weather_category("snowfall", "precipitation", "temperature_2m"))


def weather_match_audit(blended: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Pickup hours without a weather hour (one row each) plus a NULL-keyed summary row."""
    hours = broadcast_bounded(weather_hourly.select(F.col("datetime").alias("_w_hour")).distinct())
    flagged = (blended.select("pickup_hour_key")
               .join(hours, F.col("pickup_hour_key") == F.col("_w_hour"), "left")
               .withColumn("_matched", F.col("_w_hour").isNotNull()))
    per_hour = flagged.groupBy("pickup_hour_key", "_matched").agg(F.count(F.lit(1)).alias("trips"))
    missing = (per_hour.filter(~F.col("_matched"))
               .select("pickup_hour_key", "trips", F.lit(None).cast("bigint").alias("matched_trips")))
    summary = per_hour.agg(
        F.coalesce(F.sum(F.when(~F.col("_matched"), F.col("trips")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("trips"),
        F.coalesce(F.sum(F.when(F.col("_matched"), F.col("trips")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("matched_trips"),
    ).select(F.lit(None).cast("timestamp_ntz").alias("pickup_hour_key"), "trips", "matched_trips")
    return missing.unionByName(summary)

