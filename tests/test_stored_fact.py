"""Jobs over the stored trip fact, checked with pandas and numpy."""

import numpy as np
import pandas as pd
import pytest

from test_plans import plan_text
from tripspark import jobs
from tripspark.operators import features as ft
from tripspark.operators.filters import TripFilter
from tripspark.plans.insights import weather_lift_vs_clear
from tripspark.sources.tables import TripTables


@pytest.fixture(scope="module")
def fact(spark, sf0001):
    return jobs.build_fact_trips_weather(spark, sf0001).toPandas()


def test_fact_is_written_once_and_read_without_a_sort(spark, sf0001, fact):
    first, second = (jobs.build_fact_trips_weather(spark, sf0001).inputFiles() for _ in range(2))
    assert sorted(first) == sorted(second)
    plan = plan_text(jobs.cluster_features(spark, sf0001))
    assert "Sort" not in plan and "Exchange" not in plan
    assert sorted(fact.trip_id) == list(range(1, len(fact) + 1))


def test_each_file_of_the_fact_covers_its_own_pickup_times(spark, sf0001):
    ranges = []
    for path in jobs.build_fact_trips_weather(spark, sf0001).inputFiles():
        times = pd.read_parquet(path.removeprefix("file://"), columns=["pickup_datetime"]).pickup_datetime
        assert times.is_monotonic_increasing
        if len(times):
            ranges.append((times.min(), times.max()))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_clipped_values_equal_numpy(spark, sf0001, fact):
    got = jobs.clip_extreme_values(spark, sf0001).toPandas().sort_values("trip_id", ignore_index=True)
    want = fact.sort_values("trip_id", ignore_index=True)
    assert list(got.columns) == list(want.columns)
    for c in want.columns:
        if c in ft.CLIPPED_FEATURES:
            low, high = np.quantile(want[c].dropna(), [0.01, 0.99])
            np.testing.assert_allclose(got[c], want[c].clip(low, high), rtol=1e-12)
        else:
            assert got[c].equals(want[c]), c


def test_bounds_filter_equals_pandas(spark, sf0001, fact):
    kept = np.logical_and.reduce([fact[c].between(lo, hi) for c, (lo, hi) in ft.PLAUSIBLE_BOUNDS.items()])
    got = jobs.bounds_filter(spark, sf0001).toPandas()
    assert sorted(got.trip_id) == sorted(fact.trip_id[kept])


def test_iqr_filter_equals_pandas(spark, sf0001, fact):
    kept = fact
    for c in ft.IQR_FEATURES:
        q1, q3 = np.quantile(kept[c].dropna(), [0.25, 0.75])
        kept = kept[kept[c].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    assert sorted(jobs.iqr_outlier_filter(spark, sf0001).toPandas().trip_id) == sorted(kept.trip_id)


def test_hours_on_the_circle_equal_numpy(spark, sf0001, fact):
    got = jobs.cyclic_hour_encoding(spark, sf0001).toPandas().set_index("trip_id").loc[fact.trip_id]
    np.testing.assert_allclose(got.hour_sin, np.sin(2 * np.pi * fact.pickup_hour / 24), atol=1e-12)
    np.testing.assert_allclose(got.hour_cos, np.cos(2 * np.pi * fact.pickup_hour / 24), atol=1e-12)


def test_weather_lift_of_each_request_equals_its_own_query(spark, sf0001):
    trips = jobs.build_fact_trips_weather(spark, sf0001)
    requests = TripTables(spark, sf0001).dashboard_requests.orderBy("request_id").toPandas()
    got = jobs.request_weather_lift(spark, sf0001).toPandas()
    kpis = jobs.dashboard_request_kpis(spark, sf0001).toPandas().set_index("request_id").total_trips
    assert got.groupby("request_id").trips.sum().reindex(kpis.index, fill_value=0).equals(kpis)

    def part(value):
        return None if value is None else list(value)

    distinct = requests.astype(str).drop(columns="request_id").drop_duplicates(
        ["page", "boroughs", "hour_range", "rush_hour_mode", "weekend_mode", "pickup_days", "weather_categories"])
    for row in requests.loc[distinct.index[:12]].itertuples():
        chosen = TripFilter(part(row.boroughs), part(row.hour_range), row.rush_hour_mode, row.weekend_mode,
                            part(row.pickup_days), part(row.weather_categories))
        use_weather = row.page in ("temporal", "weather", "segmentation")
        want = weather_lift_vs_clear(chosen.apply(trips, use_weather=use_weather)).toPandas()
        mine = got[got.request_id == row.request_id].drop(columns="request_id")
        pd.testing.assert_frame_equal(mine.sort_values("weather_category", ignore_index=True),
                                      want.sort_values("weather_category", ignore_index=True), check_dtype=False)
