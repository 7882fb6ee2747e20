"""Answers from stored summaries stay within their stated errors of the trips themselves."""

import numpy as np
from pyspark.sql import functions as F

from tripspark import jobs
from tripspark.operators.filters import TripFilter
from tripspark.plans.requests import WEATHER_PAGES
from tripspark.plans.summaries import TripSummaries, request_trip_quantiles, summarize
from tripspark.sources.tables import TripTables


def test_requests_are_answered_within_the_stated_error(spark, sf001):
    got = {row.request_id: row for row in jobs.request_trip_quantiles(spark, sf001).collect()}
    kpis = {row.request_id: row.total_trips for row in jobs.dashboard_request_kpis(spark, sf001).collect()}
    assert {i: row.trips for i, row in got.items()} == kpis
    trips = jobs.stored_trips(spark, sf001).cache()
    same = {}
    for row in got.values():  # the same trips, the same figures
        same.setdefault((row.trips, row.distance_p50, row.duration_p90, row.tip_p90), set()).add(tuple(row[1:]))
    assert all(len(figures) == 1 for figures in same.values())
    checked = 0
    for request in TripTables(spark, sf001).dashboard_requests.orderBy("request_id").limit(40).collect():
        weather = request.page in WEATHER_PAGES
        chosen = TripFilter(boroughs=request.boroughs, hour_range=request.hour_range,
                            rush_hour_mode=request.rush_hour_mode, weekend_mode=request.weekend_mode,
                            pickup_days=request.pickup_days, weather_categories=request.weather_categories)
        kept = chosen.apply(trips, use_weather=weather).select(
            "trip_distance", "trip_duration_min", "tip_rate_pct", "pickup_location_id", "dropoff_location_id").toPandas()
        row, n = got[request.request_id], len(kept)
        assert row.trips == n
        if not n:
            assert row.distance_p50 is None and row.routes == 0
            continue
        for name, column in (("distance", "trip_distance"), ("duration", "trip_duration_min"), ("tip", "tip_rate_pct")):
            values = np.sort(kept[column].to_numpy())
            for label, q in (("p50", 0.5), ("p90", 0.9)):
                first, last = (np.searchsorted(values, row[f"{name}_{label}"], side) for side in ("left", "right"))
                assert last > first and first + 1 - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1
        routes = len(kept[["pickup_location_id", "dropoff_location_id"]].drop_duplicates())
        assert abs(row.routes - routes) <= (0.05 * routes if routes > 20 else 0)
        checked += 1
    trips.unpersist()
    assert checked > 10


def test_a_delivery_is_added_once(spark, sf0001, tmp_path):
    trips = jobs.stored_trips(spark, sf0001)
    summaries = TripSummaries(spark, str(tmp_path))
    assert summaries.add("one", trips) and summaries.add("two", trips) and not summaries.add("one", trips)
    assert summaries.cells().groupBy().sum("trips").first()[0] == 2 * trips.count()


def test_few_filters_are_answered_by_one_task(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("tripspark.plans.summaries.TASK_FILTERS", 1)
    summarize(jobs.stored_trips(spark, sf0001)).write.parquet(f"{tmp_path}/cells")
    requests = TripTables(spark, sf0001).dashboard_requests.filter("page = 'overview'").withColumns(
        {"boroughs": F.lit(None).cast("array<string>"), "rush_hour_mode": F.lit("All"), "weekend_mode": F.lit("All"),
         "pickup_days": F.lit(None).cast("array<string>")}).limit(1)
    hours = spark.range(12).select(F.array(F.lit(0), F.col("id").cast("int") + 12).alias("hour_range"), "id")
    asked = requests.drop("hour_range", "request_id").crossJoin(hours.withColumnRenamed("id", "request_id"))
    answers = request_trip_quantiles(asked, spark.read.parquet(f"{tmp_path}/cells"))
    assert "hashpartitioning(choice" in answers._jdf.queryExecution().executedPlan().toString()
    assert ", 12), REPARTITION_BY_NUM" in answers._jdf.queryExecution().executedPlan().toString()
    assert len({row.trips for row in answers.collect()}) == 12
