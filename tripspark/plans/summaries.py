"""Stored summaries that answer quantiles and distinct counts for any dashboard filter without reading trips.

Every delivery of trips is reduced to cells: pickup borough, weather category, day
of the week and hour. A cell holds the number of its trips, a quantile sketch of
each measure and a distinct-count sketch of the routes. Sketches can be merged, so
a new month adds cells and nothing earlier is read again, and a request merges
the cells that its filter keeps. Their number is bounded by the calendar and the
categories, whatever the number of trips.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.plans.refresh import TableFiles
from tripspark.plans.requests import request_signatures

log = logging.getLogger(__name__)

HOUR = ["pickup_day_of_week", "pickup_hour", "is_rush_hour", "is_weekend"]
CELL = ["pickup_borough", "weather_category", *HOUR]
MEASURES = {"distance": "trip_distance", "duration": "trip_duration_min", "tip": "tip_rate_pct"}
QUANTILES = {"p50": 0.5, "p90": 0.9}
# Ranks are off by 0.3 % of the trips at most in 99 of 100 cases, distinct counts by 0.8 % on average.
RANK_SIZE, COUNT_BITS = 1000, 14
# Filters that one task answers. An aggregate of more than 128 groups sorts its input, here several sketches for
# every filter and cell, instead of merging them as they come.
TASK_FILTERS = 64


def summarize(trips: DataFrame) -> DataFrame:
    """The cells of some trips: ``trips``, a quantile sketch of each measure, and a sketch of the ``routes``."""
    route = F.col("pickup_location_id").cast("bigint") * (1 << 32) + F.col("dropoff_location_id")
    return trips.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, COUNT_BITS).alias("routes"),
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), RANK_SIZE).alias(name) for name, c in MEASURES.items()])


def _merge(cells: DataFrame, *keys: str | Column) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"),
        *[F.kll_merge_agg_double(name, RANK_SIZE).alias(name) for name in MEASURES])


class TripSummaries:
    """The stored cells of all deliveries under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), TableFiles(spark)

    def add(self, delivery: str, trips: DataFrame) -> bool:
        """Add the trips of a delivery; one that is already there is not added again."""
        path = f"{self.root}/delivery={delivery}"
        if self.files.exists(f"{path}/_SUCCESS"):
            return False
        summarize(trips).coalesce(1).write.mode("overwrite").parquet(path)
        return True

    def cells(self) -> DataFrame:
        """One row per cell over all deliveries."""
        return _merge(self.spark.read.parquet(self.root), *CELL)


def _allowed(sig: Column) -> Column:
    """Whether a cell's hour passes the filter's hour range, rush-hour and weekend modes and days."""
    return (F.col("pickup_hour").between(sig["hour_lo"], sig["hour_hi"])
            & (sig["rush"].isNull() | (sig["rush"] == F.col("is_rush_hour")))
            & (sig["weekend"].isNull() | (sig["weekend"] == F.col("is_weekend")))
            & (sig["days"].isNull() | F.array_contains(sig["days"], F.col("pickup_day_of_week"))))


def request_trip_quantiles(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request: its trips, typical and high values of distance, duration and tip rate, and different routes.

    ``cells`` should be a stored table. Filters that keep the same cells keep the
    same trips and are answered once. Boroughs and weather categories are merged
    beforehand for filters without a condition on them, so most filters merge one
    cell per hour of the week.
    """
    reqs = request_signatures(requests).select("request_id", "sig")
    sig = F.col("sig")
    keys = cells.select(*CELL, "trips", F.xxhash64(*CELL).cast("decimal(38,0)").alias("mark"))
    borough = sig["boroughs"].isNull() | F.array_contains(sig["boroughs"], F.col("pickup_borough"))
    weather = sig["weather"].isNull() | F.array_contains(sig["weather"], F.col("weather_category"))
    # Cells are bounded: boroughs x weather categories x 168 hours of the week.
    kept = (reqs.select("sig").distinct().join(F.broadcast(keys), _allowed(sig) & borough & weather)
            .groupBy("sig").agg(F.sum("trips").alias("trips"), F.sum("mark").alias("marks"), F.count(F.lit(1)).alias("n")))
    kept = kept.withColumn("choice", F.struct("marks", "n", "trips"))
    asked = kept.groupBy("choice").agg(F.min_by("sig", F.xxhash64("sig")).alias("sig"))

    parts = math.ceil(max(asked.count(), 1) / TASK_FILTERS)
    merged = None
    for all_boroughs in (True, False):
        for all_weather in (True, False):
            names = [*([] if all_boroughs else ["pickup_borough"]), *([] if all_weather else ["weather_category"]), *HOUR]
            mine = asked.filter((sig["boroughs"].isNull() == F.lit(all_boroughs))
                                & (sig["weather"].isNull() == F.lit(all_weather)))
            condition = _allowed(sig)
            condition = condition if all_boroughs else condition & borough
            condition = condition if all_weather else condition & weather
            part = _merge(mine.repartition(parts, "choice").join(F.broadcast(_merge(cells, *names)), condition), "choice")
            merged = part if merged is None else merged.unionByName(part)
    figures = [F.when(F.kll_sketch_get_n_double(name) > 0, F.kll_sketch_get_quantile_double(name, F.lit(q)))
               .alias(f"{name}_{label}") for name in MEASURES for label, q in QUANTILES.items()]
    answers = merged.select("choice", *figures, F.hll_sketch_estimate("routes").alias("routes"))
    return (reqs.join(kept.select("sig", "choice", "trips"), "sig", "left").join(answers, "choice", "left")
            .select("request_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    *[f"{name}_{label}" for name in MEASURES for label in QUANTILES],
                    F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes")))
