"""Typing, zone enrichment and derived trip features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions import calendar as cal
from tripspark.functions.numeric import round_half
from tripspark.operators.joins import broadcast_bounded

TRANSFORMED_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "pickup_location_id",
    "dropoff_location_id", "payment_type", "fare_amount", "tip_amount", "total_amount", "pickup_zone",
    "pickup_borough", "pickup_service_zone", "dropoff_zone", "dropoff_borough", "trip_duration_min",
    "tip_rate_pct", "avg_speed_mph", "pickup_hour", "pickup_day_of_week", "pickup_month", "time_of_day",
    "is_rush_hour", "is_weekend", "pickup_hour_key",
]


def typed_trips(clean: DataFrame) -> DataFrame:
    """Rename and type the ten raw columns; riders are rounded half to even."""
    return clean.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.rint("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("payment_type").cast("int").alias("payment_type"),
        F.col("fare_amount").cast("double"),
        F.col("tip_amount").cast("double"),
        F.col("total_amount").cast("double"),
    )


def trip_features(typed: DataFrame) -> DataFrame:
    """Duration, tip rate, speed and calendar features of typed trips."""
    secs = cal.seconds_between("pickup_datetime", "dropoff_datetime")
    fare, tip, dist = F.col("fare_amount"), F.col("tip_amount"), F.col("trip_distance")
    with_secs = typed.withColumn("_secs", secs)
    s = F.col("_secs")
    hour, dow = F.col("pickup_hour"), F.col("pickup_day_of_week")
    return (with_secs
            .withColumns({
                "trip_duration_min": round_half(s / 60.0, 2),
                "tip_rate_pct": F.when(fare > 0, round_half(tip * 100.0 / fare, 2)).otherwise(F.lit(0.0)),
                "avg_speed_mph": F.when(s > 0, round_half(dist / (s / 3600.0), 2)).otherwise(F.lit(0.0)),
                "pickup_hour": cal.hour_of("pickup_datetime"),
                "pickup_day_of_week": cal.day_of_week("pickup_datetime"),
                "pickup_month": cal.month_of("pickup_datetime"),
                "pickup_hour_key": cal.hour_key("pickup_datetime"),
            })
            .withColumns({
                "time_of_day": cal.time_of_day(hour),
                "is_rush_hour": cal.is_rush_hour(dow, hour),
                "is_weekend": cal.is_weekend(dow),
            })
            .drop("_secs"))


def attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join pickup and dropoff zone names from the lookup (two roles of one small dimension)."""
    dim = broadcast_bounded(zones.select("LocationID", "Borough", "Zone", "service_zone"))
    pu = dim.select(F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pickup_zone"),
                    F.col("Borough").alias("pickup_borough"), F.col("service_zone").alias("pickup_service_zone"))
    do = dim.select(F.col("LocationID").alias("_do_id"), F.col("Zone").alias("dropoff_zone"),
                    F.col("Borough").alias("dropoff_borough"))
    return (trips
            .join(pu, trips["pickup_location_id"] == pu["_pu_id"], "left")
            .join(do, F.col("dropoff_location_id") == do["_do_id"], "left")
            .drop("_pu_id", "_do_id"))


def transform_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned raw trips -> typed, zone-enriched trips with derived features (25 columns)."""
    enriched = attach_zones(typed_trips(clean), zones)
    return trip_features(enriched).select(*TRANSFORMED_COLUMNS)
