"""How the demand of each pickup zone changes with the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.calendar import day_of_week, hour_of
from tripspark.functions.categories import WEATHER_CATEGORIES, weather_category
from tripspark.operators.clean import CleaningConfig
from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES

SLOT = ["day", "hour"]
ZONE = ["zone_id", "pickup_zone", "pickup_borough"]


def zone_weather_demand(trips: DataFrame, weather_hourly: DataFrame,
                        period: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Per zone and kind of bad weather: its trips and those expected from clear hours of the same weekday and hour.

    Trips are first counted per zone and pickup hour. From then on every table
    is bounded by zones x 168 hours of the week x weather categories. Hours of
    the week that never had clear weather are left out, as nothing can be expected there.
    """
    hours = (weather_hourly.filter((F.col("datetime") >= F.lit(period.period_start).cast("timestamp_ntz"))
                                   & (F.col("datetime") < F.lit(period.period_end).cast("timestamp_ntz")))
             .select("datetime", day_of_week("datetime").alias("day"), hour_of("datetime").alias("hour"),
                     weather_category("snowfall", "precipitation", "temperature_2m").alias("kind")))
    slots = hours.groupBy(*SLOT, "kind").agg(F.count(F.lit(1)).alias("slot_hours"))
    clear = slots.filter("kind = 'clear'").select(*SLOT, F.col("slot_hours").alias("clear_hours"))
    bad = slots.filter("kind != 'clear'").join(clear, SLOT)

    per_hour = (trips.groupBy(F.col("pickup_location_id").alias("zone_id"), "pickup_zone", "pickup_borough",
                              F.col("pickup_hour_key").alias("datetime")).agg(F.count(F.lit(1)).alias("n")))
    counted = (per_hour.join(hours, "datetime").join(clear.select(*SLOT), SLOT, "left_semi")
               .groupBy(*ZONE, *SLOT, "kind").agg(F.sum("n").alias("n")))
    usual = (counted.filter("kind = 'clear'").drop("kind").join(bad, SLOT)
             .select(*ZONE, "kind", F.lit(0).cast("bigint").alias("n"),
                     (F.col("n") / F.col("clear_hours") * F.col("slot_hours")).alias("expected")))
    # Every zone gets a row for each kind of weather, also where it had no trips at all.
    kinds = F.array(*[F.lit(kind) for kind in WEATHER_CATEGORIES if kind != "clear"])
    empty = (counted.select(*ZONE).distinct()
             .select(*ZONE, F.explode(kinds).alias("kind"), F.lit(0).cast("bigint").alias("n"),
                     F.lit(0.0).alias("expected")))
    seen = counted.filter("kind != 'clear'").select(*ZONE, "kind", "n", F.lit(0.0).alias("expected"))
    totals = (seen.unionByName(usual).unionByName(empty).groupBy(*ZONE, "kind")
              .agg(F.sum("n").alias("trips"), F.sum("expected").alias("expected_trips")))
    return (totals.join(bad.groupBy("kind").agg(F.sum("slot_hours").alias("hours")), "kind")
            .select(*ZONE, F.col("kind").alias("weather_category"), "hours", "trips", "expected_trips",
                    F.when(F.col("expected_trips") > 0, F.col("trips") / F.col("expected_trips")).alias("ratio")))


def weather_route_shift(trips: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Per pickup zone and kind of bad weather: how far the destinations differ from those in clear weather.

    ``shift`` is half the sum of all changes in the destinations' shares: 0 for the
    same shares, 1 for no destination in common. The destinations that gain and
    lose most come with their change. Trips without a weather hour are left out.
    Everything after the first count is bounded by zones x zones x categories, and
    changes are compared as whole numbers over a common denominator.
    """
    known = trips.join(weather_hourly.select(F.col("datetime").alias("pickup_hour_key")), "pickup_hour_key", "left_semi")
    counts = (known.groupBy(F.col("pickup_location_id").alias("zone_id"), "dropoff_location_id", "weather_category")
              .agg(F.count(F.lit(1)).alias("n")))
    clear = F.coalesce(F.sum(F.when(F.col("weather_category") == "clear", F.col("n"))), F.lit(0))
    kinds = [kind for kind in WEATHER_CATEGORIES if kind != "clear"]
    routes = counts.groupBy("zone_id", "dropoff_location_id").agg(clear.alias("before"), F.array(*[F.struct(
        F.lit(kind).alias("weather_category"),
        F.coalesce(F.sum(F.when(F.col("weather_category") == kind, F.col("n"))), F.lit(0)).alias("now")) for kind in kinds])
        .alias("kinds")).select("zone_id", "dropoff_location_id", "before", F.inline("kinds"))
    group = ["zone_id", "weather_category"]
    totals = (routes.groupBy(*group).agg(F.sum("now").alias("trips"), F.sum("before").alias("clear_trips"))
              .filter("trips > 0"))
    change = F.col("now").cast("decimal(19,0)") * F.col("clear_trips") - F.col("before").cast("decimal(19,0)") * F.col("trips")
    by_id = -F.col("dropoff_location_id")  # of equal changes the smaller id counts
    found = (routes.join(totals, group).withColumn("change", change).groupBy(*group, "trips", "clear_trips")
             .agg(F.sum(F.abs("change")).cast("double").alias("moved"),
                  F.max(F.struct("change", by_id.alias("id"))).alias("gain"),
                  F.max(F.struct((-F.col("change")).alias("change"), by_id.alias("id"))).alias("loss")))
    whole = F.col("trips").cast("double") * F.col("clear_trips")
    changed = F.col("moved") > 0
    return found.select(
        *group, "trips", "clear_trips", F.when(whole > 0, F.col("moved") / 2 / whole).alias("shift"),
        F.when(changed, -F.col("gain.id")).alias("gained_zone"),
        F.when(changed, F.col("gain.change").cast("double") / whole).alias("gained_share"),
        F.when(changed, -F.col("loss.id")).alias("lost_zone"),
        F.when(changed, -F.col("loss.change").cast("double") / whole).alias("lost_share"))


# Reference SQL (DuckDB dialect) over the raw tables: it compares the shares of every pair of zones, for tests.
WEATHER_ROUTE_SHIFT_SQL = BLENDED_TRIPS_SQL_CTES + """,
known AS (SELECT pickup_location_id AS zone_id, dropoff_location_id AS d, weather_category AS w FROM blended
          WHERE pickup_hour_key IN (SELECT datetime FROM weather)),
bad AS (SELECT zone_id, w, count(*) AS trips FROM known WHERE w <> 'clear' GROUP BY ALL),
clear AS (SELECT zone_id, count(*) AS clear_trips FROM known WHERE w = 'clear' GROUP BY ALL),
ends AS (SELECT DISTINCT zone_id, d FROM known),
shares AS (
  SELECT b.zone_id, b.w, b.trips, coalesce(c.clear_trips, 0) AS clear_trips, e.d,
         (SELECT count(*) FROM known k WHERE k.zone_id = b.zone_id AND k.w = b.w AND k.d = e.d) * coalesce(c.clear_trips, 0)
         - (SELECT count(*) FROM known k WHERE k.zone_id = b.zone_id AND k.w = 'clear' AND k.d = e.d) * b.trips AS change
  FROM bad b LEFT JOIN clear c USING (zone_id) JOIN ends e USING (zone_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id, w ORDER BY change DESC, d) AS up,
         row_number() OVER (PARTITION BY zone_id, w ORDER BY change, d) AS down,
         sum(abs(change)) OVER (PARTITION BY zone_id, w) AS moved
  FROM shares
)
SELECT zone_id, w AS weather_category, trips, clear_trips,
       max(CASE WHEN clear_trips > 0 THEN moved / 2.0 / (trips * clear_trips) END) AS shift,
       max(CASE WHEN up = 1 AND moved > 0 THEN d END) AS gained_zone,
       max(CASE WHEN up = 1 AND moved > 0 THEN change / CAST(trips * clear_trips AS DOUBLE) END) AS gained_share,
       max(CASE WHEN down = 1 AND moved > 0 THEN d END) AS lost_zone,
       max(CASE WHEN down = 1 AND moved > 0 THEN change / CAST(trips * clear_trips AS DOUBLE) END) AS lost_share
FROM ranked GROUP BY zone_id, w, trips, clear_trips"""

# Reference SQL (DuckDB dialect) over the raw tables: it lists every zone and hour, empty ones included, for tests.
ZONE_WEATHER_DEMAND_SQL = BLENDED_TRIPS_SQL_CTES + """,
hours AS (
  SELECT datetime, dayofweek(datetime) AS d, hour(datetime) AS h,
         CASE WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 5 THEN 'heavy_rain'
              WHEN precipitation > 0 THEN 'light_rain' WHEN temperature_2m < 0 THEN 'freezing' ELSE 'clear' END AS kind
  FROM weather WHERE datetime >= TIMESTAMP '2025-09-01' AND datetime < TIMESTAMP '2026-02-01'
),
usable AS (SELECT * FROM hours WHERE (d, h) IN (SELECT (d, h) FROM hours WHERE kind = 'clear')),
counts AS (
  SELECT pickup_location_id AS zone_id, pickup_zone, pickup_borough, pickup_hour_key, count(*) AS n
  FROM blended WHERE pickup_hour_key IN (SELECT datetime FROM usable) GROUP BY ALL
),
zones AS (SELECT DISTINCT zone_id, pickup_zone, pickup_borough FROM counts),
grid AS (
  SELECT z.*, u.d, u.h, u.kind, coalesce(c.n, 0) AS n
  FROM zones z CROSS JOIN usable u
  LEFT JOIN counts c ON c.zone_id = z.zone_id AND c.pickup_hour_key = u.datetime
),
usual AS (SELECT zone_id, d, h, avg(n) AS expected FROM grid WHERE kind = 'clear' GROUP BY ALL)
SELECT g.zone_id, g.pickup_zone, g.pickup_borough, g.kind AS weather_category, count(*) AS hours,
       CAST(sum(g.n) AS BIGINT) AS trips, sum(u.expected) AS expected_trips,
       CASE WHEN sum(u.expected) > 0 THEN sum(g.n) / sum(u.expected) END AS ratio
FROM grid g JOIN usual u ON g.zone_id = u.zone_id AND g.d = u.d AND g.h = u.h
WHERE g.kind <> 'clear' GROUP BY ALL"""
