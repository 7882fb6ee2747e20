"""Filter model, dense ids and repeatable samples."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripspark.operators.filters import TripFilter
from tripspark.operators.ids import assign_dense_ids
from tripspark.operators.sampling import (capped_stratified_sample, fixed_size_sample,
                                          proportional_stratified_sample, systematic_sample)

FACT = ("trip_id bigint, pickup_borough string, pickup_hour bigint, pickup_day_of_week bigint, "
        "is_rush_hour boolean, is_weekend boolean, weather_category string")


def facts(spark):
    rows = [(1, "Central Isle", 8, 1, True, False, "clear"),
            (2, "Northfield", 0, 0, False, True, "snow"),
            (3, "o'Hara Flats", 23, 6, False, True, "light_rain"),
            (4, None, 12, 3, False, False, None),
            (5, "Central Isle", None, 2, None, False, "clear"),   # no hour: never passes the hour range
            (6, "Central Isle", 18, 5, True, False, "heavy_rain")]
    return spark.createDataFrame(rows, FACT)


def kept(spark, f, **kw):
    return sorted(r.trip_id for r in f.apply(facts(spark), **kw).select("trip_id").collect())


def test_filter_matrix(spark):
    assert kept(spark, TripFilter()) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(boroughs=["All", "Northfield"])) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(boroughs=[])) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(boroughs=["o'Hara Flats", "northfield"])) == [3]
    assert kept(spark, TripFilter(hour_range=[0, 8])) == [1, 2]
    assert kept(spark, TripFilter(rush_hour_mode="Rush only")) == [1, 6]
    assert kept(spark, TripFilter(rush_hour_mode="Non-rush only")) == [2, 3, 4]
    assert kept(spark, TripFilter(rush_hour_mode="rush only")) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(weekend_mode="Akhir Pekan")) == [2, 3]
    assert kept(spark, TripFilter(weekend_mode="Hari Kerja")) == [1, 4, 6]
    assert kept(spark, TripFilter(pickup_days=["Senin", "Funday"])) == [1]
    assert kept(spark, TripFilter(pickup_days=["Funday"])) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(pickup_days=["Semua", "Senin"])) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(weather_categories=["snow"])) == [1, 2, 3, 4, 6]
    assert kept(spark, TripFilter(weather_categories=["snow"]), use_weather=True) == [2]
    assert kept(spark, TripFilter(weather_categories=["All", "snow"]), use_weather=True) == [1, 2, 3, 4, 6]


def key(r):
    return (r.ts, r.v)


def test_dense_ids_are_one_to_n_and_repeatable(spark):
    base = dt.datetime(2025, 9, 1)
    rnd = random.Random(7)
    rows = [(base + dt.timedelta(minutes=rnd.randint(0, 500)), rnd.randint(1, 5)) for _ in range(2000)]
    rows += rows[:300]   # exact repeats stay separate rows
    df = spark.createDataFrame(rows, "ts timestamp_ntz, v int")
    a = assign_dense_ids(df, ["ts", "v"], num_partitions=3)
    b = assign_dense_ids(df.repartition(7), ["ts", "v"], num_partitions=5)
    ids = sorted(r.trip_id for r in a.collect())
    assert ids == list(range(1, len(rows) + 1))
    assert sorted((key(r), r.trip_id) for r in a.collect()) == sorted((key(r), r.trip_id) for r in b.collect())
    ordered = [key(r) for r in sorted(a.collect(), key=lambda r: r.trip_id)]
    assert ordered == sorted(ordered)


def test_dense_ids_move_rows_once_and_store_nothing(spark):
    rows = [(dt.datetime(2025, 9, 1, i % 5, i % 60), i) for i in range(300)] + [(None, -1), (None, -2)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, v int").withColumn("hour", F.date_trunc("hour", "ts"))
    got = assign_dense_ids(df, ["ts", "v"], num_partitions=3, steps=["hour"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "ExistingRDD" not in plan.replace("Scan ExistingRDD[ts", "")
    assert [(r.ts, r.v) for r in got.orderBy("trip_id").collect()] == sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or dt.datetime.min, r[1]))
    assert [r.trip_id for r in got.collect()] == list(range(1, 303))


def test_more_rows_are_numbered_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr("tripspark.operators.ids.PARTITION_ROWS", 100)
    numbered = assign_dense_ids(spark.range(3000).withColumnRenamed("id", "v"), ["v"])
    moved = numbered._jdf.queryExecution().executedPlan().toString().split("Exchange rangepartitioning")[1]
    assert ", 30)" in moved.splitlines()[0]
    assert [r.trip_id for r in numbered.orderBy("v").collect()] == list(range(1, 3001))


def zone_trips(spark, counts):
    rows, tid = [], 0
    for zone, n in counts.items():
        for _ in range(n):
            tid += 1
            rows.append((tid, zone))
    return spark.createDataFrame(rows, "trip_id bigint, pickup_zone string")


def test_capped_stratified_sample_laws(spark):
    df = zone_trips(spark, {"A": 500, "B": 120, "C": 30, None: 50})
    got = capped_stratified_sample(df, "pickup_zone", cap=100, floor=40, seed=42, key_cols=["trip_id"])
    per = {r.pickup_zone: r["count"] for r in got.groupBy("pickup_zone").count().collect()}
    assert per == {"A": 100, "B": 100}
    again = capped_stratified_sample(df.repartition(5), "pickup_zone", 100, 40, 42, ["trip_id"])
    assert sorted(r.trip_id for r in got.collect()) == sorted(r.trip_id for r in again.collect())
    assert got.select("trip_id").distinct().count() == 200


def test_proportional_stratified_sample_laws(spark):
    df = zone_trips(spark, {"A": 600, "B": 300, "C": 90, None: 10})
    got = proportional_stratified_sample(df, "pickup_zone", target=100, min_n=20, max_n=50, seed=42,
                                         key_cols=["trip_id"])
    per = {r.pickup_zone: r["count"] for r in got.groupBy("pickup_zone").count().collect()}
    # targets: A 60 -> 50, B 30, C 9 -> 20, NULL 1 -> 20 but only 10 rows
    assert per == {"A": 50, "B": 30, "C": 20, None: 10}


def test_fixed_size_and_systematic(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("trip_id"))
    s1 = fixed_size_sample(df, 700, 42, ["trip_id"])
    s2 = fixed_size_sample(df.repartition(9), 700, 42, ["trip_id"])
    a = sorted(r.trip_id for r in s1.collect())
    assert len(a) == 700 and len(set(a)) == 700
    assert a == sorted(r.trip_id for r in s2.collect())
    assert fixed_size_sample(df, 10000, 42, ["trip_id"]).count() == 5000
    sys_ids = sorted(r.trip_id for r in systematic_sample(df, 200).collect())
    assert sys_ids == list(range(1, 5001, 200))


def test_stratified_samples_do_not_depend_on_how_strata_are_looked_up(spark):
    rows = [(i, "busy" if i % 3 else None if i % 2 else f"zone {i % 5}") for i in range(6000)]
    df = spark.createDataFrame(rows, "trip_id bigint, pickup_zone string")
    for sample, sizes in ((capped_stratified_sample, (90, 20)), (proportional_stratified_sample, (500, 40, 300))):
        few, many = (sample(df, "pickup_zone", *sizes, 7, ["trip_id"], max_strata=n) for n in (100, 1))
        assert sorted(map(tuple, few.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    assert capped_stratified_sample(df.limit(0), "pickup_zone", 5, 1, 7, ["trip_id"]).count() == 0


def test_strata_are_looked_up_by_hash(spark):
    df = zone_trips(spark, {"A": 60, "B": 30, None: 10})
    got = proportional_stratified_sample(df, "pickup_zone", 50, 5, 20, 42, ["trip_id"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "keys: [" not in plan
