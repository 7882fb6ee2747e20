"""The refresh takes in months that arrive later, and segment labels come from the stored model alone."""

import os

import numpy as np

from tripspark import jobs
from tripspark.plans.refresh import ArrivedTables, WarehouseRefresh
from tripspark.sources.tables import TripTables


def test_each_run_lands_one_month_and_updates_every_stage(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/trip_records.parquet").groupBy("source_month").count().collect()
    counts = dict(sorted(map(tuple, raw)))
    got = jobs.refresh_new_months(spark, sf0001).toPandas()
    landed = got[got.stage == "ingest_trip_months"].sort_values("run")
    months = list(counts)
    assert landed.new_month.tolist()[:-1] == months and landed.new_month.tolist()[-1] is None
    assert landed.rows_out.tolist() == [*np.cumsum(list(counts.values())), sum(counts.values())]
    facts = got[got.stage == "build_fact_trips_weather"].sort_values("run").rows_out.tolist()
    assert facts == got[got.stage == "clean_trips"].sort_values("run").rows_out.tolist()
    assert len(set(facts)) == len(months) and facts[-1] == facts[-2]


def test_segments_of_all_trips_are_numbered_by_distance(spark, sf0001):
    got = jobs.kmeans_label_all_trips(spark, sf0001).toPandas()
    complete = got[["trip_distance", "trip_duration_min", "tip_rate_pct"]].notna().all(axis=1)
    assert (got.cluster_id.notna() == complete).all()
    assert got.groupby("cluster_id").trip_distance.mean().is_monotonic_increasing
    points = np.column_stack([np.log1p(got.trip_distance), np.log1p(got.trip_duration_min), got.tip_rate_pct])[complete]
    z = (points - points.mean(0)) / points.std(0)
    own = got.cluster_id[complete].to_numpy().astype(int)
    centres = np.stack([z[own == i].mean(0) for i in range(3)])
    distances = ((z[:, None] - centres) ** 2).sum(2)
    assert (distances[np.arange(len(own)), own] <= distances.min(1) + 1e-9).all()


def files_of(root: str, months: list[str]) -> dict[str, float]:
    """When each file of these months was written, over all trip tables."""
    found = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]
    return {path: os.path.getmtime(path) for path in found if any(f"source_month={m}/" in path for m in months)}


def test_a_new_month_leaves_earlier_files_alone_and_ends_like_a_full_build(spark, sf0001, tmp_path):
    tables = TripTables(spark, sf0001)
    months = sorted(r[0] for r in tables.trip_records.select("source_month").distinct().collect())
    order = [months[1], months[0], *months[2:]]  # one month arrives late
    for count in (1, 2, len(months)):
        before = files_of(f"{tmp_path}/steps", order[:count - 1])
        steps = WarehouseRefresh(spark, ArrivedTables(tables, order[:count]), f"{tmp_path}/steps")
        steps.run()
        known = order[:1] if count == 2 else order[:2] if count > 2 else []
        assert files_of(f"{tmp_path}/steps", known) == {p: t for p, t in before.items() if any(m in p for m in known)}
    whole = WarehouseRefresh(spark, tables, f"{tmp_path}/whole")
    whole.run()
    for stage in ("clean_trips", "transform_trips", "blend_weather", "build_fact_trips", "build_fact_trips_weather"):
        own, want = (refresh.read(stage).drop("trip_id") for refresh in (steps, whole))
        assert own.exceptAll(want).count() == want.exceptAll(own).count() == 0
    ids = sorted(r[0] for r in steps.read("build_fact_trips_weather").select("trip_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_the_weather_fact_is_ordered_without_moving_its_trips(spark):
    trips = spark.range(9).selectExpr("'2025-09' as source_month", "id as pickup_datetime", "id as trip_id")
    plan = WarehouseRefresh._in_pickup_order(trips, [], 4)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Exchange" not in plan
