"""Clustering laws and indexes, zone map payloads, and per-request answers against brute force."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripspark.operators.filters import TripFilter
from tripspark.plans import dashboard, geo, requests
from tripspark.sources.zones import load_zone_shapes

COLS = ["z_distance", "z_duration", "z_tip"]


def blobs(spark, n=300, seed=1):
    rnd = random.Random(seed)
    centres = [(0, 0, 0), (4, 4, 0), (0, 4, 4)]
    rows = []
    for i in range(n):
        c = centres[i % 3]
        rows.append((i + 1, *(v + rnd.gauss(0, 0.6) for v in c), i % 3))
    return spark.createDataFrame(rows, "trip_id bigint, z_distance double, z_duration double, z_tip double, "
                                       "cluster_id int")


# Made-up zone features for the test: a polygon, a multipolygon, a padded id and a non-numeric id.
def shapes(spark):
    poly = json.dumps([[[1.00005, 2.0], [2.675, 2.0], [2.0, 3.0], [1.00005, 2.0]]])
    multi = json.dumps([[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]], [[[5.0, 5.0], [6.0, 5.0], [5.0, 5.0]]]])
    rows = [("Feature", (1, "1", "One", "B1", 1.0), ("Polygon", poly)),
            ("Feature", (2, " 2 ", "Two", "B2", 1.0), ("MultiPolygon", multi)),
            ("Feature", (3, "zone-x", "X", "B3", 1.0), ("Polygon", poly))]
    schema = ("type string, properties struct<OBJECTID bigint, LocationID string, zone string, borough string, "
              "Shape_Area double>, geometry struct<type string, coordinates string>")
    return load_zone_shapes(spark.createDataFrame(rows, schema))


def test_zone_shapes_and_payload(spark):
    loaded = {r.zone_id: r for r in shapes(spark).collect()}
    assert sorted(loaded) == [1, 2]
    assert len(loaded[1].polygons) == 1 and len(loaded[2].polygons) == 2
    metrics = spark.createDataFrame([(2, "Two", "B2", 7, 12.5, 3.0), (9, "Nine", "B9", 1, 1.0, 1.0)],
                                    "zone_id int, zone_name string, borough string, trip_count bigint, "
                                    "avg_tip_rate double, avg_duration_min double")
    payload = {r.zone_id: r for r in geo.zone_geo_payload(shapes(spark), metrics, precision=2).collect()}
    assert payload[1].trip_count == 0 and payload[2].trip_count == 7
    assert payload[1].polygons[0][0][1][0] == 2.67       # 2.675 is below the tie in binary
    assert payload[1].polygons[0][0][0][0] == 1.0
    missing = [r.zone_id for r in geo.zones_missing_polygon(metrics, shapes(spark)).collect()]
    assert missing == [9]
    text = geo.feature_collection_text(geo.zone_geo_payload(shapes(spark), metrics),
                                       ["zone_id", "zone", "trip_count"]).first().value
    doc = json.loads(text)
    assert [f["geometry"]["type"] for f in doc["features"]] == ["Polygon", "MultiPolygon"]


def test_segment_map_document(spark, tmp_path):
    dominance = spark.createDataFrame([(2, ' "Zwö" ', None, 1, "Short", 5, 9, 55.56)],
                                      "zone_id int, zone_name string, borough string, cluster_id int, "
                                      "customer_segment string, dominant_segment_trips bigint, "
                                      "zone_total_trips bigint, dominant_share_pct double")
    payload = geo.segment_map_payload(shapes(spark), dominance)
    row = geo.segment_map_document(payload, str(tmp_path / "map")).first()
    features = {f["properties"]["zone_id"]: f for f in json.loads(row.geojson)["features"]}
    assert row.features == len(features) == 2
    for own in payload.collect():
        feature = features[own.zone_id]
        assert feature["properties"] == {name: own[name] for name in geo.SEGMENT_PROPERTIES}
        points = feature["geometry"]["coordinates"]
        assert (points if feature["geometry"]["type"] == "MultiPolygon" else [points]) == own.polygons
    assert features[1]["geometry"]["type"] == "Polygon" and features[1]["properties"]["dominant_cluster_id"] is None
    assert geo.segment_map_document(payload.limit(0), str(tmp_path / "none")).first().features == 0


TRIPS = ("pickup_location_id int, pickup_zone string, pickup_borough string, pickup_hour bigint, "
         "pickup_day_of_week bigint, is_rush_hour boolean, is_weekend boolean, weather_category string, "
         "trip_distance double, trip_duration_min double, tip_rate_pct double")


def random_trips(spark, n=600, seed=11):
    rnd = random.Random(seed)
    boroughs = ["Central Isle", "Northfield", "o'Hara Flats", None]
    rows = []
    for _ in range(n):
        z = rnd.randint(1, 12)
        h, d = rnd.randint(0, 23), rnd.randint(0, 6)
        rows.append((z, f"zone{z}", boroughs[z % 4], h, d, 1 <= d <= 5 and (7 <= h <= 9 or 17 <= h <= 19),
                     d in (0, 6), rnd.choice(["clear", "snow", "light_rain"]), round(rnd.uniform(0.5, 9), 2),
                     round(rnd.uniform(2, 40), 2), round(rnd.uniform(0, 30), 2)))
    return spark.createDataFrame(rows, TRIPS)


REQUESTS = ("request_id bigint, page string, boroughs array<string>, hour_range array<int>, rush_hour_mode string, "
            "weekend_mode string, pickup_days array<string>, weather_categories array<string>, segment_filter string, "
            "sort_dir string, top_n int")
# Made-up dashboard requests: defaults, odd labels, NULL parts and an empty selection.
REQUEST_ROWS = [
    (1, "overview", ["All"], [0, 23], "All", "Semua", ["Semua"], ["All"], "Semua Segmen", "DESC", 15),
    (2, "weather", ["Northfield", "o'Hara Flats"], [7, 19], "Rush only", None, None, ["snow"], None, "asc", 3),
    (3, "spatial", [], None, "Non-rush only", "Hari Kerja", ["Senin", "senin", "Funday"], ["snow"], None, None, None),
    (4, "temporal", None, [22, 23], None, "Akhir Pekan", ["Minggu"], [], None, "sideways", 0),
    (5, "overview", ["Nowhere"], [0, 23], None, None, None, None, None, "DESC", 5),
    (6, "segmentation", ["All", "Central Isle"], [5, 5], "All", "Semua", ["Funday"], ["clear", "light_rain"], None,
     "ASC", 100),
]


def filter_of(row, use_weather):
    _, page, b, hr, rush, wk, days, weather, _, _, _ = row
    return TripFilter(boroughs=b, hour_range=hr, rush_hour_mode=rush, weekend_mode=wk, pickup_days=days,
                      weather_categories=weather), page in ("temporal", "weather", "segmentation")


def test_request_kpis_equal_one_query_per_request(spark):
    trips = random_trips(spark)
    reqs = spark.createDataFrame(REQUEST_ROWS, REQUESTS)
    got = {r.request_id: r for r in requests.dashboard_request_kpis(reqs, trips).collect()}
    assert sorted(got) == [r[0] for r in REQUEST_ROWS]
    for row in REQUEST_ROWS:
        f, use_weather = filter_of(row, None)
        kept = f.apply(trips, use_weather=use_weather)
        want = dashboard.behavior_kpis(kept).first()
        g = got[row[0]]
        assert g.total_trips == want.total_trips, row[0]
        assert g.active_pickup_zones == want.active_pickup_zones, row[0]
        for c in ("avg_trip_distance", "avg_trip_duration_min", "avg_tip_rate_pct"):
            assert (g[c] is None and want[c] is None) or g[c] == pytest.approx(want[c], abs=0.0100001), (row[0], c)


def test_request_top_zones_equal_one_query_per_request(spark):
    trips = random_trips(spark)
    reqs = spark.createDataFrame(REQUEST_ROWS, REQUESTS)
    got = requests.dashboard_request_top_zones(reqs, trips).collect()
    for row in REQUEST_ROWS:
        f, use_weather = filter_of(row, None)
        kept = f.apply(trips, use_weather=use_weather)
        want = dashboard.top_pickup_zones(kept, None, 15 if row[10] is None else row[10], row[9]).collect()
        mine = sorted((r for r in got if r.request_id == row[0]), key=lambda r: r.rank)
        assert [(r.pickup_zone, r.pickup_borough, r.trips) for r in mine] == \
            [(r.pickup_zone, r.pickup_borough, r.trips) for r in want], row[0]


def test_a_trip_without_a_usable_tip_spoils_no_other_answer(spark):
    trips = random_trips(spark)
    early = F.col("pickup_hour") < 12
    trips = trips.withColumn("tip_rate_pct", F.when(early, F.lit(float("nan"))).otherwise(F.col("tip_rate_pct")))
    afternoon = spark.createDataFrame([(1, "overview", None, [12, 23], None, None, None, None, None, "DESC", 100)], REQUESTS)
    got = requests.dashboard_request_top_zones(afternoon, trips)
    assert got.count() and not got.filter(F.isnan("avg_tip_rate")).count()
    assert requests.dashboard_request_kpis(afternoon, trips).filter(~F.isnan("avg_tip_rate_pct")).count() == 1
