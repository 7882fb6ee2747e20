"""Dashboard query catalogue: filtered aggregates over the weather trip fact.

Each query takes the trip fact (``Warehouse.trips()`` or any frame with the
fact columns) and a :class:`TripFilter`, and returns a small aggregated
DataFrame. Aggregates are two-phase (partial per task, final per key), so a
pickup zone or borough holding a large share of trips never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.categories import airport_group, rush_period
from tripspark.functions.numeric import avg_rounded, ordered, sort_direction
from tripspark.operators.filters import DEFAULT_FILTER, TripFilter


def _kept(trips: DataFrame, trip_filter: TripFilter | None, use_weather: bool) -> DataFrame:
    return (trip_filter or DEFAULT_FILTER).apply(trips, use_weather=use_weather)


def behavior_kpis(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """One row: trips, mean distance / duration / tip rate (2 dp) and active pickup zones."""
    return _kept(trips, trip_filter, False).agg(
        F.count(F.lit(1)).alias("total_trips"),
        avg_rounded("trip_distance").alias("avg_trip_distance"),
        avg_rounded("trip_duration_min").alias("avg_trip_duration_min"),
        avg_rounded("tip_rate_pct").alias("avg_tip_rate_pct"),
        F.countDistinct("pickup_location_id").alias("active_pickup_zones"),
    )


def borough_mobility_distribution(trips: DataFrame, trip_filter: TripFilter | None = None,
                                  direction: str | None = "DESC") -> DataFrame:
    """Trips, mean tip rate and duration per pickup borough, ordered by trips."""
    d = sort_direction(direction)
    return (_kept(trips, trip_filter, False).groupBy("pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate_pct"),
                 avg_rounded("trip_duration_min").alias("avg_trip_duration_min"))
            .orderBy(ordered("trips", d), F.col("pickup_borough").asc_nulls_last()))


def zone_behavior_intensity(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Trip count, mean tip rate and duration per pickup zone, busiest first."""
    return (_kept(trips, trip_filter, False)
            .groupBy(F.col("pickup_location_id").alias("zone_id"), F.col("pickup_zone").alias("zone_name"),
                     F.col("pickup_borough").alias("borough"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"))
            .orderBy(F.col("trip_count").desc(), F.col("zone_id").asc_nulls_last(),
                     F.col("zone_name").asc_nulls_last(), F.col("borough").asc_nulls_last()))


def _zone_groups(kept: DataFrame) -> DataFrame:
    return (kept.groupBy("pickup_zone", "pickup_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min")))


def top_pickup_zones(trips: DataFrame, trip_filter: TripFilter | None = None, limit: int | None = 15,
                     direction: str | None = "DESC") -> DataFrame:
    """First ``limit`` (zone, borough) groups by trips in the given direction (a top-k, not a full sort)."""
    d = sort_direction(direction)
    n = 15 if limit is None else max(int(limit), 0)
    return (_zone_groups(_kept(trips, trip_filter, False))
            .orderBy(ordered("trips", d), F.col("pickup_zone").asc_nulls_last(),
                     F.col("pickup_borough").asc_nulls_last())
            .limit(n)
            .select("pickup_zone", "pickup_borough", "trips", "avg_tip_rate", "avg_duration_min"))


def zone_tip_behavior(trips: DataFrame, trip_filter: TripFilter | None = None, min_trips: int = 1000,
                      limit: int = 20, direction: str | None = "DESC") -> DataFrame:
    """Zones with at least ``min_trips`` trips ranked by mean tip rate."""
    d = sort_direction(direction)
    return (_zone_groups(_kept(trips, trip_filter, False))
            .filter(F.col("trips") >= min_trips)
            .orderBy(ordered("avg_tip_rate", d), F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last(),
                     F.col("pickup_borough").asc_nulls_last())
            .limit(max(int(limit), 0))
            .select("pickup_zone", "pickup_borough", "avg_tip_rate", "trips"))


def airport_corridor_behavior(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Airport-corridor pickups against all other pickups."""
    return (_kept(trips, trip_filter, False)
            .groupBy(airport_group("pickup_zone", "pickup_service_zone").alias("behavior_group"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_distance").alias("avg_distance"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"))
            .orderBy(F.col("trips").desc(), "behavior_group"))


def hourly_mobility_trends(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Trips, mean tip rate and duration per pickup hour (weather filter applies)."""
    return (_kept(trips, trip_filter, True).groupBy("pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"))
            .orderBy(F.col("pickup_hour").asc_nulls_last()))


def rush_hour_comparison(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Rush-hour trips against other trips (weather filter applies)."""
    return (_kept(trips, trip_filter, True)
            .groupBy(rush_period("is_rush_hour").alias("period"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_distance").alias("avg_distance"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"))
            .orderBy(F.col("trips").desc(), "period"))


def weather_behavior_comparison(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Trips and mean distance, duration and tip rate per weather category."""
    return (_kept(trips, trip_filter, True).groupBy("weather_category")
            .agg(F.count(F.lit(1)).alias("trips"),
                 avg_rounded("trip_distance").alias("avg_distance"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 avg_rounded("tip_rate_pct").alias("avg_tip_rate"))
            .orderBy(F.col("trips").desc(), F.col("weather_category").asc_nulls_last()))


def weather_tip_behavior(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Weather categories ranked by mean tip rate."""
    return (_kept(trips, trip_filter, True).groupBy("weather_category")
            .agg(avg_rounded("tip_rate_pct").alias("avg_tip_rate"),
                 avg_rounded("trip_duration_min").alias("avg_duration_min"),
                 F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("avg_tip_rate").desc_nulls_last(), F.col("weather_category").asc_nulls_last()))


def filter_trips(fact: DataFrame, trip_filter: TripFilter | None = None, use_weather: bool = True) -> DataFrame:
    """The fact rows a filter keeps, all columns unchanged."""
    return _kept(fact, trip_filter, use_weather)


def option_values(fact: DataFrame) -> DataFrame:
    """Selectable filter values: (option_list, position, value), the 'all' sentinel first in each list."""
    from tripspark.functions.calendar import DAY_LABELS, DAY_PICKER_ORDER
    from tripspark.operators.filters import ALL, ALL_DAYS

    def listed(kind: str, sentinel: str, values: DataFrame, order_col) -> DataFrame:
        ranked = values.select(F.lit(kind).alias("option_list"),
                               (F.row_number().over(_rank_window(order_col)) + 1).cast("int").alias("position"),
                               F.col("value"))
        head = fact.sparkSession.createDataFrame([(kind, 1, sentinel)], "option_list string, position int, value string")
        return head.unionByName(ranked)

    boroughs = fact.select(F.col("pickup_borough").alias("value")).filter(F.col("value").isNotNull()).distinct()
    weather = fact.select(F.col("weather_category").alias("value")).filter(F.col("value").isNotNull()).distinct()
    day_rank = F.create_map(*[x for i, d in enumerate(DAY_PICKER_ORDER) for x in (F.lit(d), F.lit(i))])
    day_name = F.create_map(*[x for k, v in DAY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    days = (fact.select("pickup_day_of_week").filter(F.col("pickup_day_of_week").isNotNull()).distinct()
            .select(day_name[F.col("pickup_day_of_week")].alias("value"),
                    day_rank[F.col("pickup_day_of_week")].alias("_rank"))
            .filter(F.col("value").isNotNull()))
    return (listed("borough", ALL, boroughs, F.col("value"))
            .unionByName(listed("weather", ALL, weather, F.col("value")))
            .unionByName(listed("day", ALL_DAYS, days.select("value", "_rank"), F.col("_rank"))))


def _rank_window(order_col):
    from pyspark.sql import Window
    # Option lists are distinct values of small categorical columns.
    return Window.orderBy(order_col)


# Reference SQL (DuckDB dialect) of the queries with the default filter, over the raw tables.
def _r2(expr: str) -> str:
    return f"round(avg({expr}) * 100) / 100"


_DEFAULT_KEEP = "WHERE pickup_hour BETWEEN 0 AND 23"


def _fact_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES


BEHAVIOR_KPIS_SQL = _fact_sql() + f"""
SELECT count(*) AS total_trips, {_r2('trip_distance')} AS avg_trip_distance,
       {_r2('trip_duration_min')} AS avg_trip_duration_min, {_r2('tip_rate_pct')} AS avg_tip_rate_pct,
       count(DISTINCT pickup_location_id) AS active_pickup_zones
FROM blended {_DEFAULT_KEEP}"""

BOROUGH_MOBILITY_DISTRIBUTION_SQL = _fact_sql() + f"""
SELECT pickup_borough, count(*) AS trips, {_r2('tip_rate_pct')} AS avg_tip_rate_pct,
       {_r2('trip_duration_min')} AS avg_trip_duration_min
FROM blended {_DEFAULT_KEEP} GROUP BY pickup_borough ORDER BY trips DESC, pickup_borough NULLS LAST"""

ZONE_BEHAVIOR_INTENSITY_SQL = _fact_sql() + f"""
SELECT pickup_location_id AS zone_id, pickup_zone AS zone_name, pickup_borough AS borough, count(*) AS trip_count,
       {_r2('tip_rate_pct')} AS avg_tip_rate, {_r2('trip_duration_min')} AS avg_duration_min
FROM blended {_DEFAULT_KEEP} GROUP BY 1, 2, 3 ORDER BY trip_count DESC, zone_id"""

TOP_PICKUP_ZONES_SQL = _fact_sql() + f"""
SELECT pickup_zone, pickup_borough, count(*) AS trips, {_r2('tip_rate_pct')} AS avg_tip_rate,
       {_r2('trip_duration_min')} AS avg_duration_min
FROM blended {_DEFAULT_KEEP} GROUP BY 1, 2
ORDER BY trips DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 15"""

ZONE_TIP_BEHAVIOR_SQL = _fact_sql() + f"""
SELECT pickup_zone, pickup_borough, {_r2('tip_rate_pct')} AS avg_tip_rate, count(*) AS trips
FROM blended {_DEFAULT_KEEP} GROUP BY 1, 2 HAVING count(*) >= 1000
ORDER BY avg_tip_rate DESC NULLS LAST, trips DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 20"""

AIRPORT_CORRIDOR_BEHAVIOR_SQL = _fact_sql() + f"""
SELECT CASE WHEN pickup_zone IN ('JFK Airport', 'LaGuardia Airport', 'EWR') OR pickup_service_zone = 'Airports'
            THEN 'Airport corridor behavior' ELSE 'Non-airport behavior' END AS behavior_group,
       count(*) AS trips, {_r2('trip_distance')} AS avg_distance, {_r2('trip_duration_min')} AS avg_duration_min,
       {_r2('tip_rate_pct')} AS avg_tip_rate
FROM blended {_DEFAULT_KEEP} GROUP BY 1 ORDER BY trips DESC"""

HOURLY_MOBILITY_TRENDS_SQL = _fact_sql() + f"""
SELECT pickup_hour, count(*) AS trips, {_r2('tip_rate_pct')} AS avg_tip_rate,
       {_r2('trip_duration_min')} AS avg_duration_min
FROM blended {_DEFAULT_KEEP} GROUP BY 1 ORDER BY pickup_hour"""

RUSH_HOUR_COMPARISON_SQL = _fact_sql() + f"""
SELECT CASE WHEN is_rush_hour THEN 'Jam sibuk' ELSE 'Non-jam sibuk' END AS period, count(*) AS trips,
       {_r2('trip_distance')} AS avg_distance, {_r2('trip_duration_min')} AS avg_duration_min,
       {_r2('tip_rate_pct')} AS avg_tip_rate
FROM blended {_DEFAULT_KEEP} GROUP BY 1 ORDER BY trips DESC"""

WEATHER_BEHAVIOR_COMPARISON_SQL = _fact_sql() + f"""
SELECT weather_category, count(*) AS trips, {_r2('trip_distance')} AS avg_distance,
       {_r2('trip_duration_min')} AS avg_duration_min, {_r2('tip_rate_pct')} AS avg_tip_rate
FROM blended {_DEFAULT_KEEP} GROUP BY 1 ORDER BY trips DESC"""

WEATHER_TIP_BEHAVIOR_SQL = _fact_sql() + f"""
SELECT weather_category, {_r2('tip_rate_pct')} AS avg_tip_rate, {_r2('trip_duration_min')} AS avg_duration_min,
       count(*) AS trips
FROM blended {_DEFAULT_KEEP} GROUP BY 1 ORDER BY avg_tip_rate DESC, weather_category"""

FILTER_OPTIONS_SQL = _fact_sql() + """
SELECT 'borough' AS option_list, 1 AS position, 'All' AS value
UNION ALL SELECT 'borough', CAST(row_number() OVER (ORDER BY b) + 1 AS INTEGER), b
  FROM (SELECT DISTINCT pickup_borough AS b FROM blended WHERE pickup_borough IS NOT NULL)
UNION ALL SELECT 'weather', 1, 'All'
UNION ALL SELECT 'weather', CAST(row_number() OVER (ORDER BY w) + 1 AS INTEGER), w
  FROM (SELECT DISTINCT weather_category AS w FROM blended WHERE weather_category IS NOT NULL)
UNION ALL SELECT 'day', 1, 'Semua'
UNION ALL SELECT 'day', CAST(row_number() OVER (ORDER BY (d + 6) % 7) + 1 AS INTEGER),
  ['Minggu', 'Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu'][d + 1]
  FROM (SELECT DISTINCT pickup_day_of_week AS d FROM blended WHERE pickup_day_of_week IS NOT NULL)"""


def borough_flow_matrix(trips: DataFrame, trip_filter: TripFilter | None = None) -> DataFrame:
    """Origin-destination view: trips, mean duration and tip rate per (pickup borough, dropoff borough).

    share_of_origin_pct is the pair's share of all trips leaving the pickup
    borough. One grouped aggregate, then a window over the (few) pairs of
    each origin borough.
    """
    from pyspark.sql import Window
    pairs = (_kept(trips, trip_filter, False).groupBy("pickup_borough", "dropoff_borough")
             .agg(F.count(F.lit(1)).alias("trips"),
                  avg_rounded("trip_duration_min").alias("avg_duration_min"),
                  avg_rounded("tip_rate_pct").alias("avg_tip_rate")))
    origin = Window.partitionBy("pickup_borough")
    return (pairs.withColumn("share_of_origin_pct", F.col("trips") * 100.0 / F.sum("trips").over(origin))
            .orderBy(F.col("trips").desc(), F.col("pickup_borough").asc_nulls_last(),
                     F.col("dropoff_borough").asc_nulls_last()))


BOROUGH_FLOW_MATRIX_SQL = _fact_sql() + f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trips, {_r2('trip_duration_min')} AS avg_duration_min,
       {_r2('tip_rate_pct')} AS avg_tip_rate,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_origin_pct
FROM blended {_DEFAULT_KEEP} GROUP BY 1, 2"""
