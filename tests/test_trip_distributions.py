"""Distributions, scaled features and segment names of all trips, against the trips themselves."""

import numpy as np
import pytest

from tripspark import jobs
from tripspark.operators.features import FINAL_FEATURES


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return jobs.build_fact_trips_weather(spark, sf001).toPandas()


def test_histogram_of_tip_rates(spark, sf001, fact):
    bins = jobs.explore_tip_distribution(spark, sf001).toPandas().sort_values("bin")
    rates = fact.tip_rate_pct[(fact.tip_rate_pct > 0) & (fact.tip_rate_pct < 100)].to_numpy()
    low, width = rates.min(), (rates.max() - rates.min()) / 40
    own = np.minimum(np.floor((rates - low) / width), 39).astype(int)
    assert bins["count"].tolist() == np.bincount(own, minlength=40).tolist()  # fewer trips than the sample may hold
    assert bins.lo.iloc[0] == low and bins.hi.iloc[-1] == pytest.approx(rates.max())


def test_tip_quantiles_are_near_their_rank(spark, sf001, fact):
    for row in jobs.approx_tip_quantiles_by_borough(spark, sf001).collect():
        values = np.sort(fact.tip_rate_pct[fact.pickup_borough == row.pickup_borough].to_numpy())
        first, last = (np.searchsorted(values, row.value, side) for side in ("left", "right"))
        n = len(values)
        assert row.trips == n and last > first and first - 0.01 * n <= row.q * n <= last + 0.01 * n


def test_final_features_are_standardised(spark, sf001):
    scaled = jobs.final_feature_scaling(spark, sf001).toPandas()[[f"z_{c}" for c in FINAL_FEATURES]].to_numpy()
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9) and np.allclose(scaled.std(axis=0), 1)
    ranked = jobs.final_feature_correlation_ranking(spark, sf001).toPandas()
    assert ranked.iloc[:, -1].is_monotonic_decreasing and ranked.iloc[:, -1].abs().max() <= 1


def test_segment_names_go_by_distance(spark, sf001, fact):
    labelled = jobs.label_segments(spark, sf001).toPandas()
    assert sorted(labelled.trip_id) == sorted(fact.trip_id)
    spans = labelled.groupby("customer_segment").trip_distance.agg(["min", "max"])
    order = ["Short Daily Commute", "Mid-Range Travel", "Long-Distance / Airport"]
    assert spans.loc[order[0], "max"] < 2 <= spans.loc[order[1], "min"] and spans.loc[order[1], "max"] < 8 <= spans.loc[order[2], "min"]
