"""Cleaning rules at their boundaries, the audit, and the typed/derived trip features."""

import datetime as dt

from pyspark.sql import functions as F

from tripspark.operators.clean import clean_audit, clean_trips
from tripspark.operators.transform import transform_trips
from tripspark.sources.trips import RAW_TRIP_SCHEMA

T0 = dt.datetime(2025, 9, 10, 8, 0, 0)


def trip(**kw):
    base = dict(tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10), passenger_count=1.0,
                trip_distance=2.0, PULocationID=10, DOLocationID=20, payment_type=1, fare_amount=10.0,
                tip_amount=2.0, total_amount=14.0)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_TRIP_SCHEMA.fields)


# (row, kept, failing rule) - each row breaks at most one rule
EDGE_ROWS = [
    (trip(), True, None),
    (trip(passenger_count=0.0), False, "passenger_range"),
    (trip(passenger_count=0.4), True, None),
    (trip(passenger_count=6.0), True, None),
    (trip(passenger_count=7.0), False, "passenger_range"),
    (trip(passenger_count=None), False, "not_null"),
    (trip(trip_distance=0.0), False, "distance_positive"),
    (trip(trip_distance=100.0), True, None),
    (trip(trip_distance=100.01), False, "distance_max"),
    (trip(trip_distance=float("nan")), False, "distance_max"),
    (trip(fare_amount=0.0), False, "fare_positive"),
    (trip(tip_amount=0.0), True, None),
    (trip(tip_amount=-0.01), False, "tip_non_negative"),
    (trip(total_amount=0.0), False, "total_positive"),
    (trip(total_amount=None), False, "total_positive"),
    (trip(tpep_dropoff_datetime=T0), False, "dropoff_after_pickup"),
    (trip(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=18000)), True, None),
    (trip(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=18000, microseconds=1)), False, "duration_max"),
    (trip(PULocationID=0), False, "zone_ids"),
    (trip(PULocationID=1, DOLocationID=263), True, None),
    (trip(DOLocationID=264), False, "zone_ids"),
    (trip(tpep_pickup_datetime=dt.datetime(2025, 9, 1), tpep_dropoff_datetime=dt.datetime(2025, 9, 1, 0, 5)),
     True, None),
    (trip(tpep_pickup_datetime=dt.datetime(2025, 8, 31, 23, 59, 59),
          tpep_dropoff_datetime=dt.datetime(2025, 9, 1, 0, 5)), False, "in_period"),
    (trip(tpep_pickup_datetime=dt.datetime(2026, 2, 1), tpep_dropoff_datetime=dt.datetime(2026, 2, 1, 0, 5)),
     False, "in_period"),
    (trip(payment_type=None), True, None),
]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_each_rule_at_its_boundary(spark):
    raw = raw_frame(spark, [r for r, _, _ in EDGE_ROWS])
    kept = clean_trips(raw).collect()
    assert len(kept) == sum(1 for _, k, _ in EDGE_ROWS if k)
    assert clean_trips(raw).columns == [f.name for f in RAW_TRIP_SCHEMA.fields]


def test_audit_counts_each_rule_alone(spark):
    raw = raw_frame(spark, [r for r, _, _ in EDGE_ROWS] + [EDGE_ROWS[0][0]] * 3)  # repeated rows count each time
    audit = {r.rule: r for r in clean_audit(raw).collect()}
    expected = {}
    for _, _, rule in EDGE_ROWS:
        if rule:
            expected[rule] = expected.get(rule, 0) + 1
    for rule, row in audit.items():
        if rule == "all":
            continue
        assert row.rows_failed == expected.get(rule, 0), rule
    assert audit["all"].rows_failed == sum(1 for _, k, _ in EDGE_ROWS if not k)
    assert audit["all"].rows_in == len(EDGE_ROWS) + 3
    assert [r.rule_order for r in sorted(audit.values(), key=lambda r: r.rule_order)] == list(range(1, 13))


def test_transform_types_and_features(spark):
    zones = spark.createDataFrame([(10, "Central Isle", "Alder Heights", "Core Zone"),
                                   (20, "Northfield", None, "Outer Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    rows = [trip(passenger_count=2.5, fare_amount=8.0, tip_amount=1.0, trip_distance=3.0,
                 tpep_dropoff_datetime=T0 + dt.timedelta(minutes=12, seconds=30)),
            trip(passenger_count=3.5, PULocationID=30)]
    out = transform_trips(raw_frame(spark, rows), zones).orderBy("passenger_count").collect()
    a, b = out
    assert a.passenger_count == 2 and b.passenger_count == 4          # half to even
    assert a.trip_duration_min == 12.5 and a.tip_rate_pct == 12.5
    assert a.avg_speed_mph == 14.4
    assert a.pickup_zone == "Alder Heights" and a.dropoff_zone is None and a.dropoff_borough == "Northfield"
    assert b.pickup_zone is None and b.pickup_borough is None          # id without lookup row
    assert a.is_rush_hour is True and a.time_of_day == "morning" and a.pickup_hour_key == dt.datetime(2025, 9, 10, 8)
