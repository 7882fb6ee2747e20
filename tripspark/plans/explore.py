"""Exploration queries over the trip fact: volumes by hour, borough and zone, tip distribution, map stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.numeric import avg_rounded
from tripspark.operators.sampling import fixed_size_sample
from tripspark.operators.stats import equal_width_histogram

TIME_OF_DAY_ORDER = ["morning", "afternoon", "evening"]


def explore_hourly_trips(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("pickup_hour").asc_nulls_last()))


def explore_borough_trips(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("pickup_borough").isNotNull()).groupBy("pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").desc(), "pickup_borough"))


def explore_top10_zones(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zone names (a top-k: partial per task, then merged)."""
    return (fact.filter(F.col("pickup_zone").isNotNull()).groupBy("pickup_zone")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("trips").desc(), F.col("pickup_zone").asc())
            .limit(n))


def explore_tip_by_borough(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("pickup_borough").isNotNull() & (F.col("tip_rate_pct") > 0))
            .groupBy("pickup_borough")
            .agg(avg_rounded("tip_rate_pct", 1).alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min", 1).alias("avg_duration"))
            .orderBy(F.col("avg_tip_rate").desc_nulls_last(), "pickup_borough"))


def explore_time_of_day(fact: DataFrame) -> DataFrame:
    rank = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in TIME_OF_DAY_ORDER]), F.col("time_of_day")),
                      F.lit(0))
    return (fact.filter(F.col("time_of_day").isNotNull()).groupBy("time_of_day")
            .agg(F.count(F.lit(1)).alias("trips"), avg_rounded("tip_rate_pct", 1).alias("avg_tip_rate"))
            .orderBy(F.when(rank == 0, F.lit(len(TIME_OF_DAY_ORDER) + 1)).otherwise(rank), "time_of_day"))


def explore_rush_split(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("is_rush_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_duration_min", 1).alias("avg_duration"),
                 avg_rounded("tip_rate_pct", 1).alias("avg_tip"))
            .orderBy(F.col("is_rush_hour").desc_nulls_last()))


def zone_map_stats(fact: DataFrame) -> DataFrame:
    """Per pickup zone: trips and mean tip rate, duration, distance and speed."""
    return (fact.filter(F.col("pickup_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("zone_id"), F.col("pickup_zone").alias("zone_name"),
                     F.col("pickup_borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 avg_rounded("trip_distance").alias("avg_distance_mi"),
                 avg_rounded("avg_speed_mph").alias("avg_speed_mph"))
            .orderBy("zone_id", "zone_name", "borough"))


def explore_tip_distribution(fact: DataFrame, sample_size: int = 50000, bins: int = 40, seed: int = 42,
                             key_cols: list[str] | None = None) -> DataFrame:
    """Histogram of 0 < tip rate < 100 over a repeatable uniform sample of ``sample_size`` trips.

    Bin edges come from the smallest and largest eligible tip rate over all
    eligible trips; counts come from the sample.
    """
    eligible = fact.filter((F.col("tip_rate_pct") > 0) & (F.col("tip_rate_pct") < 100))
    keys = key_cols or [c for c in fact.columns]
    sample = fixed_size_sample(eligible, sample_size, seed, keys)
    bounds = eligible.agg(F.min("tip_rate_pct").alias("m"), F.max("tip_rate_pct").alias("M")).first()
    return equal_width_histogram(sample, "tip_rate_pct", bins, bounds["m"], bounds["M"], all_bins=True)


TIP_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_tip_quantiles_by_borough(fact: DataFrame, quantiles: list[float] = TIP_QUANTILES,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate tip-rate percentiles per pickup borough (rank error at most n / accuracy).

    Each group keeps a bounded quantile sketch instead of its values, so a
    borough holding most trips costs no more memory than a small one.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = (fact.groupBy("pickup_borough")
           .agg(F.count("tip_rate_pct").alias("trips"),
                F.percentile_approx("tip_rate_pct", list(quantiles), accuracy).alias("_v")))
    pairs = F.transform(qs, lambda q, i: F.struct(q.alias("q"), F.col("_v")[i].alias("value")))
    return (per.select("pickup_borough", "trips", F.inline(pairs))
            .select("pickup_borough", "q", "trips", F.col("value").cast("double"))
            .orderBy(F.col("pickup_borough").asc_nulls_last(), "q"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests.
def _fact_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES


EXPLORE_HOURLY_TRIPS_SQL = _fact_sql() + """
SELECT pickup_hour, count(*) AS trips FROM blended GROUP BY 1 ORDER BY pickup_hour NULLS LAST"""

EXPLORE_BOROUGH_TRIPS_SQL = _fact_sql() + """
SELECT pickup_borough, count(*) AS trips FROM blended WHERE pickup_borough IS NOT NULL
GROUP BY 1 ORDER BY trips DESC, pickup_borough"""

EXPLORE_TOP10_ZONES_SQL = _fact_sql() + """
SELECT pickup_zone, count(*) AS trips FROM blended WHERE pickup_zone IS NOT NULL
GROUP BY 1 ORDER BY trips DESC, pickup_zone LIMIT 10"""

EXPLORE_TIP_BY_BOROUGH_SQL = _fact_sql() + """
SELECT pickup_borough, round(avg(tip_rate_pct) * 10) / 10 AS avg_tip_rate,
       round(avg(trip_duration_min) * 10) / 10 AS avg_duration
FROM blended WHERE pickup_borough IS NOT NULL AND tip_rate_pct > 0
GROUP BY 1 ORDER BY avg_tip_rate DESC, pickup_borough"""

EXPLORE_TIME_OF_DAY_SQL = _fact_sql() + """
SELECT time_of_day, count(*) AS trips, round(avg(tip_rate_pct) * 10) / 10 AS avg_tip_rate
FROM blended WHERE time_of_day IS NOT NULL GROUP BY 1
ORDER BY CASE time_of_day WHEN 'morning' THEN 1 WHEN 'afternoon' THEN 2 WHEN 'evening' THEN 3 ELSE 4 END, time_of_day"""

EXPLORE_RUSH_SPLIT_SQL = _fact_sql() + """
SELECT is_rush_hour, count(*) AS trips, round(avg(trip_duration_min) * 10) / 10 AS avg_duration,
       round(avg(tip_rate_pct) * 10) / 10 AS avg_tip
FROM blended GROUP BY 1"""

ZONE_MAP_STATS_SQL = _fact_sql() + """
SELECT pickup_location_id AS zone_id, pickup_zone AS zone_name, pickup_borough AS borough, count(*) AS trip_count,
       round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate, round(avg(trip_duration_min) * 100) / 100 AS avg_duration_min,
       round(avg(trip_distance) * 100) / 100 AS avg_distance_mi, round(avg(avg_speed_mph) * 100) / 100 AS avg_speed_mph
FROM blended WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2, 3"""
