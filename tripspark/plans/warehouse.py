"""The star schema: stage chain from raw trips to dim_zones, fact_trips and fact_trips_with_weather.

Every stage is a DataFrame -> DataFrame function, so a query that reads the
fact sees one plan from the Parquet scan up, with columns pruned and filters
pushed down. Only the surrogate id needs the trips sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.functions.calendar import hour_key
from tripspark.operators.blend import blend_weather
from tripspark.operators.clean import CleaningConfig, clean_trips
from tripspark.operators.ids import assign_dense_ids
from tripspark.operators.transform import (TRANSFORMED_COLUMNS, attach_zones, transform_trips, trip_features,
                                           typed_trips)
from tripspark.sources.tables import TripTables
from tripspark.sources.weather import WEATHER_MEASURES, ingest_weather_hourly

FACT_TRIP_COLUMNS = [
    "trip_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime",
    "pickup_hour_key", "passenger_count", "trip_distance", "trip_duration_min", "avg_speed_mph",
    "fare_amount", "tip_amount", "total_amount", "tip_rate_pct", "payment_type", "pickup_hour",
    "pickup_day_of_week", "pickup_month", "time_of_day", "is_rush_hour", "is_weekend", "pickup_zone",
    "pickup_borough", "pickup_service_zone", "dropoff_zone", "dropoff_borough",
]
FACT_WEATHER_LEAD = ["temperature_2m", "apparent_temperature", "precipitation", "snowfall",
                     "windspeed_10m", "weather_category"]
FACT_TRIP_WEATHER_COLUMNS = FACT_WEATHER_LEAD + FACT_TRIP_COLUMNS
BLENDED_COLUMNS = TRANSFORMED_COLUMNS + WEATHER_MEASURES + ["weather_category"]

# Columns that fix a blended trip completely (the rest derive from them);
# the surrogate id follows this order, pickup time first.
ID_ORDER = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
            "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type"]


def build_dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: one row per lookup row, text unchanged."""
    return zones.select(F.col("LocationID").cast("int").alias("zone_id"), F.col("Zone").alias("zone_name"),
                        F.col("Borough").alias("borough"), F.col("service_zone"))


class Warehouse:
    """Lazy stage outputs of one set of input tables."""

    def __init__(self, tables: TripTables, cleaning: CleaningConfig = CleaningConfig()):
        self.tables = tables
        self.cleaning = cleaning
        self._stages: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        """Build a stage's (lazy) DataFrame once per warehouse object."""
        if name not in self._stages:
            self._stages[name] = build()
        return self._stages[name]

    @property
    def spark(self):
        return self.tables.spark

    def raw(self) -> DataFrame:
        return self.tables.trip_records

    def cleaned(self) -> DataFrame:
        return self._stage("cleaned", lambda: clean_trips(self.raw(), self.cleaning))

    def transformed(self) -> DataFrame:
        return self._stage("transformed", lambda: transform_trips(self.cleaned(), self.tables.zone_lookup))

    def weather_hourly(self) -> DataFrame:
        return self._stage("weather_hourly", lambda: ingest_weather_hourly(self.tables.weather_fetches))

    def blended(self) -> DataFrame:
        return self._stage("blended", lambda: blend_weather(self.transformed(), self.weather_hourly()))

    def trips(self) -> DataFrame:
        """Blended trips without the surrogate id: every fact column but trip_id, fully lazy.

        Aggregating queries read this, so they never pay for the id's sort.
        """
        return self.blended()

    def numbered(self) -> DataFrame:
        """Cleaned trips numbered 1..n in pickup order with their features, but without zone names and weather.

        Each reading sorts the trips again: store it before reading it more than once.
        """
        def build() -> DataFrame:
            trips = typed_trips(self.cleaned())
            ids = self.tables.zone_lookup.select("LocationID").dropna()
            if ids.groupBy("LocationID").count().filter("count > 1").limit(1).count():
                # A trip of a zone that is listed twice becomes two rows, each with an id of its own.
                trips = attach_zones(trips, self.tables.zone_lookup)
            hours = trips.withColumn("pickup_hour_key", hour_key("pickup_datetime"))
            return trip_features(assign_dense_ids(hours, ID_ORDER, "trip_id", steps=["pickup_hour_key"]))

        return self._stage("numbered", build)

    def completed(self, numbered: DataFrame) -> DataFrame:
        """Numbered trips with their zone names and weather."""
        named = numbered if "pickup_zone" in numbered.columns else attach_zones(numbered, self.tables.zone_lookup)
        return blend_weather(named, self.weather_hourly())

    def fact_with_ids(self) -> DataFrame:
        """Blended trips numbered 1..n in pickup order (see ``numbered``)."""
        return self._stage("fact_with_ids", lambda: self.completed(self.numbered()))

    def fact_trips(self, with_ids: DataFrame | None = None) -> DataFrame:
        return (with_ids if with_ids is not None else self.fact_with_ids()).select(*FACT_TRIP_COLUMNS)

    def fact_trips_weather(self, with_ids: DataFrame | None = None) -> DataFrame:
        return (with_ids if with_ids is not None else self.fact_with_ids()).select(*FACT_TRIP_WEATHER_COLUMNS)

    def dim_zones(self) -> DataFrame:
        return build_dim_zones(self.tables.zone_lookup)


# Reference SQL (DuckDB dialect) for the warehouse stages over the raw tables registered as
# views trip_records, zone_lookup and weather_fetches. Tests run it beside the Spark plan.
BLENDED_TRIPS_SQL_CTES = """
WITH cleaned AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID,
         DOLocationID, payment_type, fare_amount, tip_amount, total_amount
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
    AND fare_amount > 0 AND trip_distance > 0 AND tip_amount >= 0 AND total_amount > 0
    AND passenger_count > 0 AND passenger_count <= 6
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_pickup_datetime >= TIMESTAMP '2025-09-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01 00:00:00'
    AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) <= 18000000000
    AND trip_distance <= 100
    AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263
),
typed AS (
  SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
         CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, tip_amount, total_amount,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS secs
  FROM cleaned
),
transformed AS (
  SELECT t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.pickup_location_id,
         t.dropoff_location_id, t.payment_type, t.fare_amount, t.tip_amount, t.total_amount,
         pu.Zone AS pickup_zone, pu.Borough AS pickup_borough, pu.service_zone AS pickup_service_zone,
         dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough,
         round(t.secs / 60 * 100) / 100 AS trip_duration_min,
         CASE WHEN t.fare_amount > 0 THEN round(t.tip_amount * 100.0 / t.fare_amount * 100) / 100 ELSE 0 END
           AS tip_rate_pct,
         CASE WHEN t.secs > 0 THEN round(t.trip_distance / (t.secs / 3600) * 100) / 100 ELSE 0 END AS avg_speed_mph,
         CAST(hour(t.pickup_datetime) AS BIGINT) AS pickup_hour,
         CAST(dayofweek(t.pickup_datetime) AS BIGINT) AS pickup_day_of_week,
         CAST(month(t.pickup_datetime) AS BIGINT) AS pickup_month,
         CASE WHEN hour(t.pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
              WHEN hour(t.pickup_datetime) BETWEEN 12 AND 16 THEN 'afternoon'
              WHEN hour(t.pickup_datetime) BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
         (dayofweek(t.pickup_datetime) BETWEEN 1 AND 5
           AND (hour(t.pickup_datetime) BETWEEN 7 AND 9 OR hour(t.pickup_datetime) BETWEEN 17 AND 19)) AS is_rush_hour,
         dayofweek(t.pickup_datetime) IN (0, 6) AS is_weekend,
         date_trunc('hour', t.pickup_datetime) AS pickup_hour_key
  FROM typed t
  LEFT JOIN zone_lookup pu ON t.pickup_location_id = pu.LocationID
  LEFT JOIN zone_lookup dz ON t.dropoff_location_id = dz.LocationID
),
weather_elements AS (
  SELECT fetch_id, fetched_at, unnest(hourly.time) AS label,
         unnest(hourly.temperature_2m) AS temperature_2m, unnest(hourly.apparent_temperature) AS apparent_temperature,
         unnest(hourly.precipitation) AS precipitation, unnest(hourly.snowfall) AS snowfall,
         unnest(hourly.windspeed_10m) AS windspeed_10m, unnest(hourly.weathercode) AS weathercode
  FROM weather_fetches
),
weather_ranked AS (
  SELECT CAST(replace(label, 'T', ' ') || ':00' AS TIMESTAMP) AS datetime, temperature_2m, apparent_temperature,
         precipitation, snowfall, windspeed_10m, weathercode,
         row_number() OVER (PARTITION BY label ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM weather_elements
  WHERE regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
),
weather AS (
  SELECT datetime, CAST(temperature_2m AS DOUBLE) AS temperature_2m,
         CAST(apparent_temperature AS DOUBLE) AS apparent_temperature, CAST(precipitation AS DOUBLE) AS precipitation,
         CAST(snowfall AS DOUBLE) AS snowfall, CAST(windspeed_10m AS DOUBLE) AS windspeed_10m,
         CAST(weathercode AS INTEGER) AS weathercode
  FROM weather_ranked WHERE rn = 1
),
blended AS (
  SELECT tr.*, w.temperature_2m, w.apparent_temperature, w.precipitation, w.snowfall, w.windspeed_10m,
         w.weathercode,
         CASE WHEN w.snowfall > 0 THEN 'snow' WHEN w.precipitation > 5 THEN 'heavy_rain'
              WHEN w.precipitation > 0 THEN 'light_rain' WHEN w.temperature_2m < 0 THEN 'freezing'
              ELSE 'clear' END AS weather_category
  FROM transformed tr LEFT JOIN weather w ON tr.pickup_hour_key = w.datetime
)
"""

CLEANED_TRIPS_SQL = BLENDED_TRIPS_SQL_CTES + "SELECT * FROM cleaned"
TRANSFORMED_TRIPS_SQL = BLENDED_TRIPS_SQL_CTES + "SELECT * FROM transformed"
WEATHER_HOURLY_SQL = BLENDED_TRIPS_SQL_CTES + "SELECT * FROM weather"
BLENDED_TRIPS_SQL = BLENDED_TRIPS_SQL_CTES + "SELECT * FROM blended"
DIM_ZONES_SQL = ("SELECT CAST(LocationID AS INTEGER) AS zone_id, Zone AS zone_name, Borough AS borough, service_zone "
                 "FROM zone_lookup ORDER BY zone_id")

WEATHER_MATCH_AUDIT_SQL = BLENDED_TRIPS_SQL_CTES + """,
flagged AS (SELECT pickup_hour_key, pickup_hour_key IN (SELECT datetime FROM weather) AS matched FROM blended)
SELECT pickup_hour_key, count(*) AS trips, CAST(NULL AS BIGINT) AS matched_trips
FROM flagged WHERE NOT matched GROUP BY 1
UNION ALL
SELECT CAST(NULL AS TIMESTAMP), count(*) FILTER (WHERE NOT matched), count(*) FILTER (WHERE matched) FROM flagged"""
