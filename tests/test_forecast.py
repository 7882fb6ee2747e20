"""The demand forecast beats the week before it and knows nothing of the week it forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from tripspark import jobs
from tripspark.plans.forecast import forecast_zone_demand

HISTORY, WEEK = dt.datetime(2025, 9, 1), dt.datetime(2026, 1, 25)


def test_forecast_of_a_week(spark, sf001, tmp_path):
    trips, weather = jobs.stored_trips(spark, sf001).cache(), jobs.warehouse(spark, sf001).weather_hourly()
    found = forecast_zone_demand(trips, weather, f"{tmp_path}/model", HISTORY, WEEK).toPandas()
    counts = trips.groupBy("pickup_location_id", "pickup_hour_key").count().toPandas()
    counts = {(z, t): n for z, t, n in counts.itertuples(index=False)}
    zones = {z for z, t in counts if t < WEEK}
    assert len(found) == 168 * len(zones) == len(found.drop_duplicates(["zone_id", "hour_start"])) and set(found.zone_id) == zones
    assert found.expected_trips.notna().all() and (found.expected_trips >= 0).all()
    assert found.actual_trips.tolist() == [counts.get(key, 0) for key in zip(found.zone_id, found.hour_start)]
    lagged = [counts.get((z, t - dt.timedelta(days=7)), 0) for z, t in zip(found.zone_id, found.hour_start)]
    assert ((found.expected_trips - found.actual_trips) ** 2).mean() <= 0.8 * ((found.actual_trips - lagged) ** 2).mean()
    without = forecast_zone_demand(trips.filter(F.col("pickup_hour_key") < F.lit(WEEK)), weather, f"{tmp_path}/other",
                                   HISTORY, WEEK).toPandas()
    both = found.merge(without, on=["zone_id", "hour_start"])
    trips.unpersist()
    assert len(both) == len(found) and (both.expected_trips_x - both.expected_trips_y).abs().max() < 1e-9
