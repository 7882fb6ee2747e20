"""Segment metrics derived from segment profiles, on a small made-up profile."""

import pytest

from tripspark.plans import segments

PROFILE = ("cluster_id int, customer_segment string, trips bigint, avg_trip_distance double, "
           "avg_trip_duration_min double, avg_tip_rate_pct double, avg_speed_mph double, rush_hour_ratio double, "
           "weekend_ratio double")


def profile(spark):
    return spark.createDataFrame([
        (0, "Short Daily Commute", 50, 1.5, 8.0, 20.0, 10.0, 0.1, 0.1),
        (1, "Mid-Range Travel", 50, 4.0, 15.0, 15.0, 12.0, 0.30, 0.2),
        (2, "Long-Distance / Airport", 20, 12.0, 40.0, 7.0, 20.0, 0.1, 0.4),
        (3, "3", 5, None, None, None, None, 0.0, 0.35),
    ], PROFILE)


def test_behavior_class_rules_in_order(spark):
    got = {r.cluster_id: r.behavior_class for r in segments.segment_behavior_class(profile(spark)).collect()}
    assert got == {0: "urban_high_value", 1: "commuter", 2: "long_haul", 3: "leisure"}


def test_kpis_ranges_and_long_form(spark):
    k = segments.segment_kpis(profile(spark)).first()
    assert k.total_trips == 125 and k.active_segments == 4
    assert k.dominant_segment == "Short Daily Commute"      # tie at 50 trips goes to the smaller cluster id
    assert k.avg_segment_tip_pct == pytest.approx(14.0)
    r = segments.segment_ranges(profile(spark)).first()
    assert (r.distance_min, r.distance_max, r.tip_min, r.tip_max) == (1.5, 12.0, 7.0, 20.0)
    long = segments.segment_metric_long(profile(spark)).collect()
    assert len(long) == 24 and sum(1 for x in long if x.value is None) == 4


def test_signatures(spark):
    b = spark.createDataFrame([(0, "A", "X", 5), (0, "A", "Y", 5), (0, "A", None, 9), (1, "B", "Y", 2)],
                              "cluster_id int, customer_segment string, pickup_borough string, trips bigint")
    w = spark.createDataFrame([(0, "A", "clear", 7), (0, "A", "snow", 7), (1, "B", "snow", 2)],
                              "cluster_id int, customer_segment string, weather_category string, trips bigint")
    h = spark.createDataFrame([(0, "A", 8, 3), (0, "A", 7, 3), (1, "B", 23, 2)],
                              "cluster_id int, customer_segment string, pickup_hour bigint, trips bigint")
    got = {r.cluster_id: r for r in segments.segment_signatures(b, w, h).collect()}
    assert got[0].main_borough is None and got[0].main_borough_share_pct == pytest.approx(900 / 19)
    assert got[0].main_weather == "clear" and got[0].peak_hour == 7
    assert got[1].main_borough == "Y" and got[1].main_borough_share_pct == pytest.approx(100.0)
