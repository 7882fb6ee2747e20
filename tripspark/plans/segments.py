"""Customer-segment queries over segmented trips (the weather fact plus cluster_id and customer_segment)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions.categories import ALL_SEGMENTS, SEGMENT_NAMES, distance_band_cluster, segment_name
from tripspark.functions.numeric import avg_rounded, ordered, ratio_true, round_half, sort_direction
from tripspark.operators.filters import DEFAULT_FILTER, TripFilter

PROFILE_METRICS = ["avg_trip_distance", "avg_trip_duration_min", "avg_tip_rate_pct", "avg_speed_mph",
                   "rush_hour_ratio", "weekend_ratio"]


def label_segments(fact: DataFrame, cluster_col: str = "cluster_id", names: dict[int, str] | None = None) -> DataFrame:
    """Every row with its persona name by cluster id (unmapped ids keep their decimal text)."""
    return fact.withColumn("customer_segment", segment_name(F.col(cluster_col), names or SEGMENT_NAMES))


def distance_band_segments(fact: DataFrame) -> DataFrame:
    """Segmented trips with the rule-based cluster id (distance below 2, below 8, else) and names."""
    return label_segments(fact.withColumn("cluster_id", distance_band_cluster("trip_distance")))


def _kept(segmented: DataFrame, trip_filter: TripFilter | None) -> DataFrame:
    return (trip_filter or DEFAULT_FILTER).apply(segmented, use_weather=True, use_segment=True)


def segment_profile(segmented: DataFrame, trip_filter: TripFilter | None = None,
                    direction: str | None = "DESC") -> DataFrame:
    d = sort_direction(direction)
    return (_kept(segmented, trip_filter).groupBy("cluster_id", "customer_segment")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_distance").alias("avg_trip_distance"),
                 avg_rounded("trip_duration_min").alias("avg_trip_duration_min"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate_pct"),
                 avg_rounded("avg_speed_mph").alias("avg_speed_mph"),
                 ratio_true("is_rush_hour").alias("rush_hour_ratio"),
                 ratio_true("is_weekend").alias("weekend_ratio"))
            .orderBy(ordered("trips", d), "cluster_id", "customer_segment"))


def segment_borough_mix(segmented: DataFrame, trip_filter: TripFilter | None = None,
                        direction: str | None = "DESC") -> DataFrame:
    d = sort_direction(direction)
    return (_kept(segmented, trip_filter).groupBy("cluster_id", "customer_segment", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(ordered("trips", d), "cluster_id", F.col("pickup_borough").asc_nulls_last()))


def segment_hourly_pattern(segmented: DataFrame, trip_filter: TripFilter | None = None,
                           direction: str | None = "DESC") -> DataFrame:
    d = sort_direction(direction)
    return (_kept(segmented, trip_filter).groupBy("cluster_id", "customer_segment", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(ordered("pickup_hour", d), F.col("trips").desc(), "cluster_id"))


def segment_weather_pattern(segmented: DataFrame, trip_filter: TripFilter | None = None,
                            direction: str | None = "DESC") -> DataFrame:
    d = sort_direction(direction)
    return (_kept(segmented, trip_filter).groupBy("cluster_id", "customer_segment", "weather_category")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate_pct"),
                 avg_rounded("trip_duration_min").alias("avg_trip_duration_min"))
            .orderBy(ordered("trips", d), "cluster_id", F.col("weather_category").asc_nulls_last()))


def segment_zone_dominance(segmented: DataFrame, trip_filter: TripFilter | None = None,
                           limit: int = 20) -> DataFrame:
    """For the busiest zones: the segment with most trips, its trips, the zone total and its share.

    Counts are aggregated first, so the per-zone windows see one row per
    (zone, segment), never the trips themselves.
    """
    counts = (_kept(segmented, trip_filter)
              .groupBy(F.col("pickup_location_id").alias("zone_id"), F.col("pickup_zone").alias("zone_name"),
                       F.col("pickup_borough").alias("borough"), "cluster_id", "customer_segment")
              .agg(F.count(F.lit(1)).alias("trips")))
    per_zone = Window.partitionBy("zone_id")
    ranked = (counts.withColumn("zone_total_trips", F.sum("trips").over(per_zone))
              .withColumn("_rk", F.row_number().over(per_zone.orderBy(F.col("trips").desc(),
                                                                      F.col("cluster_id").asc_nulls_last())))
              .filter(F.col("_rk") == 1))
    return (ranked.select("zone_id", "zone_name", "borough", "cluster_id", "customer_segment",
                          F.col("trips").alias("dominant_segment_trips"),
                          F.col("zone_total_trips").cast("bigint"),
                          round_half(F.col("trips") * 100.0 / F.col("zone_total_trips"), 2)
                          .alias("dominant_share_pct"))
            .orderBy(F.col("zone_total_trips").desc(), F.col("zone_id").asc_nulls_last())
            .limit(max(int(limit), 0)))


def segment_kpis(profile: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("cluster_id").asc_nulls_last()))
    out = (profile.withColumn("_rk", rank)
           .agg(F.sum("trips").cast("bigint").alias("total_trips"),
                F.countDistinct("customer_segment").alias("active_segments"),
                F.max(F.when(F.col("_rk") == 1, F.col("customer_segment"))).alias("dominant_segment"),
                F.avg("avg_tip_rate_pct").alias("avg_segment_tip_pct"),
                F.count(F.lit(1)).alias("_n")))
    return out.filter(F.col("_n") > 0).drop("_n")


def segment_options(segmented: DataFrame) -> DataFrame:
    """'Semua Segmen' first, then each segment name once, in cluster-id order."""
    names = (segmented.filter(F.col("customer_segment").isNotNull())
             .groupBy("customer_segment").agg(F.min("cluster_id").alias("_cid")))
    ranked = names.select((F.row_number().over(Window.orderBy(F.col("_cid").asc_nulls_last(), "customer_segment"))
                           + 1).cast("int").alias("position"), F.col("customer_segment").alias("value"))
    head = segmented.sparkSession.createDataFrame([(1, ALL_SEGMENTS)], "position int, value string")
    return head.unionByName(ranked).orderBy("position")


def cluster_profile(segmented: DataFrame) -> DataFrame:
    return (segmented.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_distance").alias("avg_distance"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate_pct"),
                 avg_rounded("fare_amount").alias("avg_fare"))
            .orderBy("cluster_id"))


def zone_cluster_counts(segmented: DataFrame) -> DataFrame:
    return (segmented.groupBy("pickup_zone", "cluster_id").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("pickup_zone").asc_nulls_last(), "cluster_id"))


def segment_signatures(boroughs: DataFrame, weather: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per cluster: main borough and its share, main weather category, peak hour."""
    per = Window.partitionBy("cluster_id")
    b = (boroughs.withColumn("_rk", F.row_number().over(per.orderBy(F.col("trips").desc(),
                                                                    F.col("pickup_borough").asc_nulls_last())))
         .withColumn("_ct", F.sum("trips").over(per)).filter(F.col("_rk") == 1)
         .select("cluster_id", "customer_segment", F.col("pickup_borough").alias("main_borough"),
                 (F.col("trips") * 100.0 / F.col("_ct")).alias("main_borough_share_pct")))
    w = (weather.withColumn("_rk", F.row_number().over(per.orderBy(F.col("trips").desc(),
                                                                   F.col("weather_category").asc_nulls_last())))
         .filter(F.col("_rk") == 1).select("cluster_id", F.col("weather_category").alias("main_weather")))
    h = (hourly.withColumn("_rk", F.row_number().over(per.orderBy(F.col("trips").desc(),
                                                                  F.col("pickup_hour").asc_nulls_last())))
         .filter(F.col("_rk") == 1).select("cluster_id", F.col("pickup_hour").alias("peak_hour")))
    return (b.join(w, "cluster_id", "left").join(h, "cluster_id", "left")
            .select("cluster_id", "customer_segment", "main_borough", "main_borough_share_pct", "main_weather",
                    "peak_hour").orderBy("cluster_id"))


def segment_metric_long(profile: DataFrame) -> DataFrame:
    return (profile.select("customer_segment", "cluster_id",
                           *[F.col(m).cast("double") for m in PROFILE_METRICS])
            .unpivot(["customer_segment", "cluster_id"], PROFILE_METRICS, "metric", "value")
            .orderBy("cluster_id", "metric").drop("cluster_id"))


def segment_ranges(profile: DataFrame) -> DataFrame:
    out = profile.agg(F.min("avg_trip_distance").alias("distance_min"), F.max("avg_trip_distance").alias("distance_max"),
                      F.min("avg_trip_duration_min").alias("duration_min"),
                      F.max("avg_trip_duration_min").alias("duration_max"),
                      F.min("avg_tip_rate_pct").alias("tip_min"), F.max("avg_tip_rate_pct").alias("tip_max"),
                      F.count(F.lit(1)).alias("_n"))
    return out.filter(F.col("_n") > 0).drop("_n")


def segment_behavior_class(profile: DataFrame) -> DataFrame:
    """Ordered rules on a segment's profile: long-haul, urban high-value, leisure, commuter, else mixed."""
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    cls = (F.when((z("avg_trip_distance") >= 8) & (z("avg_tip_rate_pct") <= 8), "long_haul")
           .when((z("avg_trip_distance") <= 2) & (z("avg_tip_rate_pct") >= 18), "urban_high_value")
           .when(z("weekend_ratio") >= 0.30, "leisure")
           .when(z("rush_hour_ratio") >= 0.25, "commuter")
           .otherwise("mixed"))
    return profile.select("cluster_id", "customer_segment", cls.alias("behavior_class")).orderBy("cluster_id")


def segment_map_rows(dominance: DataFrame) -> DataFrame:
    """Dominance rows keyed for the map: defaults are filled by the caller's left join."""
    return dominance.select("zone_id", F.col("zone_name").alias("_dz"), F.col("borough").alias("_db"),
                            F.col("cluster_id").alias("dominant_cluster_id"),
                            F.col("customer_segment").alias("dominant_segment"),
                            "dominant_segment_trips", "zone_total_trips", "dominant_share_pct")



# Reference SQL (DuckDB dialect) over the raw tables with the distance-band segments, for tests.
def _segmented_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES + """,
segmented AS (
  SELECT *, CAST(CASE WHEN trip_distance < 2 THEN 0 WHEN trip_distance < 8 THEN 1 ELSE 2 END AS INTEGER) AS cluster_id,
         CASE WHEN trip_distance < 2 THEN 'Short Daily Commute' WHEN trip_distance < 8 THEN 'Mid-Range Travel'
              ELSE 'Long-Distance / Airport' END AS customer_segment
  FROM blended
),
kept AS (SELECT * FROM segmented WHERE pickup_hour BETWEEN 0 AND 23)
"""


SEGMENT_PROFILE_SQL = _segmented_sql() + """
SELECT cluster_id, customer_segment, count(*) AS trips,
       round(avg(trip_distance) * 100) / 100 AS avg_trip_distance,
       round(avg(trip_duration_min) * 100) / 100 AS avg_trip_duration_min,
       round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct,
       round(avg(avg_speed_mph) * 100) / 100 AS avg_speed_mph,
       round(avg(CASE WHEN is_rush_hour THEN 1.0 ELSE 0.0 END) * 1000) / 1000 AS rush_hour_ratio,
       round(avg(CASE WHEN is_weekend THEN 1.0 ELSE 0.0 END) * 1000) / 1000 AS weekend_ratio
FROM kept GROUP BY 1, 2 ORDER BY trips DESC"""

SEGMENT_BOROUGH_MIX_SQL = _segmented_sql() + """
SELECT cluster_id, customer_segment, pickup_borough, count(*) AS trips FROM kept GROUP BY 1, 2, 3"""

SEGMENT_HOURLY_PATTERN_SQL = _segmented_sql() + """
SELECT cluster_id, customer_segment, pickup_hour, count(*) AS trips FROM kept GROUP BY 1, 2, 3"""

SEGMENT_WEATHER_PATTERN_SQL = _segmented_sql() + """
SELECT cluster_id, customer_segment, weather_category, count(*) AS trips,
       round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct,
       round(avg(trip_duration_min) * 100) / 100 AS avg_trip_duration_min
FROM kept GROUP BY 1, 2, 3"""

SEGMENT_ZONE_DOMINANCE_SQL = _segmented_sql() + """,
counts AS (
  SELECT pickup_location_id AS zone_id, pickup_zone AS zone_name, pickup_borough AS borough, cluster_id,
         customer_segment, count(*) AS trips
  FROM kept GROUP BY 1, 2, 3, 4, 5
),
ranked AS (
  SELECT *, sum(trips) OVER (PARTITION BY zone_id) AS zone_total_trips,
         row_number() OVER (PARTITION BY zone_id ORDER BY trips DESC, cluster_id) AS rk
  FROM counts
)
SELECT zone_id, zone_name, borough, cluster_id, customer_segment, trips AS dominant_segment_trips,
       CAST(zone_total_trips AS BIGINT) AS zone_total_trips,
       round(trips * 100.0 / zone_total_trips * 100) / 100 AS dominant_share_pct
FROM ranked WHERE rk = 1 ORDER BY zone_total_trips DESC, zone_id LIMIT 20"""

CLUSTER_PROFILE_SQL = _segmented_sql() + """
SELECT cluster_id, count(*) AS trips, round(avg(trip_distance) * 100) / 100 AS avg_distance,
       round(avg(trip_duration_min) * 100) / 100 AS avg_duration_min,
       round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct, round(avg(fare_amount) * 100) / 100 AS avg_fare
FROM segmented GROUP BY 1 ORDER BY cluster_id"""

ZONE_CLUSTER_COUNTS_SQL = _segmented_sql() + """
SELECT pickup_zone, cluster_id, count(*) AS trips FROM segmented GROUP BY 1, 2"""

SEGMENT_OPTIONS_SQL = _segmented_sql() + """
SELECT 1 AS position, 'Semua Segmen' AS value
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY min(cluster_id), customer_segment) + 1 AS INTEGER), customer_segment
FROM segmented WHERE customer_segment IS NOT NULL GROUP BY customer_segment"""

_PROFILE_CTE = """,
profile AS (
  SELECT cluster_id, customer_segment, count(*) AS trips,
         round(avg(trip_distance) * 100) / 100 AS avg_trip_distance,
         round(avg(trip_duration_min) * 100) / 100 AS avg_trip_duration_min,
         round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct,
         round(avg(CASE WHEN is_rush_hour THEN 1.0 ELSE 0.0 END) * 1000) / 1000 AS rush_hour_ratio,
         round(avg(CASE WHEN is_weekend THEN 1.0 ELSE 0.0 END) * 1000) / 1000 AS weekend_ratio
  FROM kept GROUP BY 1, 2
)
"""

SEGMENT_KPIS_SQL = _segmented_sql() + _PROFILE_CTE + """
SELECT CAST(sum(trips) AS BIGINT) AS total_trips, count(DISTINCT customer_segment) AS active_segments,
       (SELECT customer_segment FROM profile ORDER BY trips DESC, cluster_id LIMIT 1) AS dominant_segment,
       avg(avg_tip_rate_pct) AS avg_segment_tip_pct
FROM profile HAVING count(*) > 0"""

SEGMENT_RANGES_SQL = _segmented_sql() + _PROFILE_CTE + """
SELECT min(avg_trip_distance) AS distance_min, max(avg_trip_distance) AS distance_max,
       min(avg_trip_duration_min) AS duration_min, max(avg_trip_duration_min) AS duration_max,
       min(avg_tip_rate_pct) AS tip_min, max(avg_tip_rate_pct) AS tip_max
FROM profile HAVING count(*) > 0"""

SEGMENT_BEHAVIOR_CLASS_SQL = _segmented_sql() + _PROFILE_CTE + """
SELECT cluster_id, customer_segment,
       CASE WHEN coalesce(avg_trip_distance, 0) >= 8 AND coalesce(avg_tip_rate_pct, 0) <= 8 THEN 'long_haul'
            WHEN coalesce(avg_trip_distance, 0) <= 2 AND coalesce(avg_tip_rate_pct, 0) >= 18 THEN 'urban_high_value'
            WHEN coalesce(weekend_ratio, 0) >= 0.30 THEN 'leisure'
            WHEN coalesce(rush_hour_ratio, 0) >= 0.25 THEN 'commuter' ELSE 'mixed' END AS behavior_class
FROM profile ORDER BY cluster_id"""

SEGMENT_METRIC_LONG_SQL = _segmented_sql() + _PROFILE_CTE.replace(
    "round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct,",
    "round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate_pct, round(avg(avg_speed_mph) * 100) / 100 AS avg_speed_mph,"
) + """
SELECT customer_segment, metric, value FROM (
  UNPIVOT (SELECT customer_segment, CAST(avg_trip_distance AS DOUBLE) AS avg_trip_distance,
                  CAST(avg_trip_duration_min AS DOUBLE) AS avg_trip_duration_min,
                  CAST(avg_tip_rate_pct AS DOUBLE) AS avg_tip_rate_pct, CAST(avg_speed_mph AS DOUBLE) AS avg_speed_mph,
                  CAST(rush_hour_ratio AS DOUBLE) AS rush_hour_ratio, CAST(weekend_ratio AS DOUBLE) AS weekend_ratio
           FROM profile)
  ON avg_trip_distance, avg_trip_duration_min, avg_tip_rate_pct, avg_speed_mph, rush_hour_ratio, weekend_ratio
  INTO NAME metric VALUE value)"""
