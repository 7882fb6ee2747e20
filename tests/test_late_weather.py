"""After each late weather document the stored fact is the one that all documents so far give."""

from pyspark.sql import functions as F

from tripspark import jobs
from tripspark.operators.blend import blend_weather
from tripspark.plans.late_weather import LateWeather, refresh_late_weather
from tripspark.plans.warehouse import FACT_TRIP_COLUMNS, FACT_TRIP_WEATHER_COLUMNS
from tripspark.sources.tables import TripTables
from tripspark.sources.weather import ingest_weather_hourly


def test_documents_change_only_what_they_bring(spark, sf0001, tmp_path):
    trips = jobs.build_fact_trips_weather(spark, sf0001).cache()
    documents = TripTables(spark, sf0001).weather_fetches.orderBy("fetched_at", "fetch_id").limit(4).cache()
    late, known = LateWeather(spark, f"{tmp_path}/steps", documents), []
    late.store_trips(trips)
    before = blend_weather(trips.select(*FACT_TRIP_COLUMNS), ingest_weather_hourly(documents.limit(0))).select(*FACT_TRIP_WEATHER_COLUMNS)
    assert late.fact().exceptAll(before).count() == before.exceptAll(late.fact()).count() == 0
    assert before.filter("temperature_2m is not null or weather_category != 'clear'").count() == 0
    for run, row in enumerate(documents.collect(), 1):
        report = late.take_in(run, known, row.fetch_id)
        known.append(row.fetch_id)
        weather = ingest_weather_hourly(documents.filter(F.col("fetch_id").isin(known)))
        want = blend_weather(trips.select(*FACT_TRIP_COLUMNS), weather).select(*FACT_TRIP_WEATHER_COLUMNS).cache()
        assert late.fact().exceptAll(want).count() == want.exceptAll(late.fact()).count() == 0
        assert report["trips_changed"] == want.exceptAll(before).count()
        hours = weather.select(F.col("datetime").alias("pickup_hour_key"))
        assert report["trips_without_weather"] == trips.join(hours, "pickup_hour_key", "left_anti").count()
        assert late.take_in(run, known[:-1], row.fetch_id) == report  # repeated after a stop
        before = want
    again = documents.limit(1).unionByName(documents.limit(1).withColumn("fetch_id", F.lit(999).cast("bigint")))
    rows = refresh_late_weather(spark, trips, again, f"{tmp_path}/again").orderBy("run").collect()
    assert rows[0].hours_changed > 0 and rows[1][2:4] == (0, 0)


def test_a_day_is_written_by_several_tasks(spark, tmp_path):
    trips = spark.range(96).select(
        *[F.lit(None).cast("string").alias(c) for c in FACT_TRIP_COLUMNS if c not in ("trip_id", "pickup_hour_key")],
        F.col("id").alias("trip_id"),
        F.expr("timestamp_ntz '2025-10-01 00:00:00' + make_dt_interval(0, int(id % 24))").alias("pickup_hour_key"))
    documents = spark.createDataFrame([], "fetch_id bigint, fetched_at timestamp_ntz, hourly struct<time: array<string>, "
                                          "temperature_2m: array<double>, apparent_temperature: array<double>, "
                                          "precipitation: array<double>, snowfall: array<double>, "
                                          "windspeed_10m: array<double>, weathercode: array<int>>")
    late = LateWeather(spark, str(tmp_path), documents)
    late.store_trips(trips)
    assert late.fact().count() == 96 and len(late.fact().inputFiles()) > 1
