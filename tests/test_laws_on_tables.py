"""Laws of the sampling and model queries on the sample tables (their exact rows are open by design)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark import jobs


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return jobs.warehouse(spark, sf001).fact_trips_weather()


def test_capped_and_proportional_sample_sizes(spark, sf001, fact):
    counts = {r.pickup_zone: r["count"] for r in fact.groupBy("pickup_zone").count().collect()}
    capped = jobs.capped_stratified_sample(spark, sf001)
    got = {r.pickup_zone: r["count"] for r in capped.groupBy("pickup_zone").count().collect()}
    want = {z: min(10000, c) for z, c in counts.items() if z is not None and min(10000, c) >= 2000}
    assert got == want
    assert capped.select("trip_id").distinct().count() == capped.count()
    prop = jobs.proportional_stratified_sample(spark, sf001)
    total = sum(counts.values())
    got = {r.pickup_zone: r["count"] for r in prop.groupBy("pickup_zone").count().collect()}
    for zone, c in counts.items():
        target = round(c / total * 500000)          # Python rounds halves to even
        assert got[zone] == min(max(min(target, 10000), 2000), c), zone


def test_fixed_size_and_systematic(spark, sf001, fact):
    n = fact.count()
    ids = [r.trip_id for r in jobs.fixed_size_sample(spark, sf001).select("trip_id").collect()]
    assert len(ids) == min(50000, n) == len(set(ids))
    sys_ids = sorted(r.trip_id for r in jobs.systematic_sample(spark, sf001).select("trip_id").collect())
    assert sys_ids == list(range(1, n + 1, 200))


def test_dense_ids_and_fact_shapes(spark, sf001, fact):
    stats = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    assert fact.columns[:6] == ["temperature_2m", "apparent_temperature", "precipitation", "snowfall",
                                "windspeed_10m", "weather_category"] and fact.columns[6] == "trip_id"


def test_cluster_features_are_standardised(spark, sf001):
    z = jobs.cluster_features(spark, sf001).toPandas()
    for c in ("z_distance", "z_duration", "z_tip"):
        assert abs(z[c].mean()) < 1e-9 and z[c].std(ddof=0) == pytest.approx(1.0)


def test_kmeans_segments_fixed_point(spark, sf001):
    labels = jobs.kmeans_segments(spark, sf001)
    z = jobs.cluster_features(spark, sf001).join(labels, "trip_id").toPandas()
    x = z[["z_distance", "z_duration", "z_tip"]].to_numpy()
    lab = z.cluster_id.to_numpy()
    assert set(lab) == {0, 1, 2}
    means = np.array([x[lab == k].mean(axis=0) for k in range(3)])
    nearest = np.argmin(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).mean() > 0.9999


def test_pca_projection_laws(spark, sf001):
    p = jobs.pca_projection(spark, sf001).toPandas()
    z = jobs.cluster_features(spark, sf001).toPandas()
    cov = np.cov(z[["z_distance", "z_duration", "z_tip"]].to_numpy().T, bias=True)
    top = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert p.pc1.var(ddof=0) == pytest.approx(top[0], rel=1e-6)
    assert p.pc2.var(ddof=0) == pytest.approx(top[1], rel=1e-6)
    assert abs(np.corrcoef(p.pc1, p.pc2)[0, 1]) < 1e-6
