"""Profiling statistics and insight metrics against plain numpy / pandas versions."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tripspark.operators import stats
from tripspark.plans import insights


def test_exact_quantiles_and_describe_match_numpy(spark):
    rnd = random.Random(3)
    a = [round(rnd.gauss(10, 4), 2) for _ in range(997)] + [None] * 5
    b = [rnd.choice([0.0, 1.0, 1.0, 2.5]) for _ in range(1002)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    out = {r.feature: r for r in stats.numeric_describe(df, ["a", "b"]).collect()}
    for name, vals in (("a", [v for v in a if v is not None]), ("b", b)):
        arr = np.array(vals)
        r = out[name]
        assert r.n == len(arr) and r.distinct_values == len(set(vals))
        assert r.mean == pytest.approx(arr.mean()) and r.std == pytest.approx(arr.std(ddof=1))
        for col, q in (("p10", .1), ("p25", .25), ("median", .5), ("p75", .75), ("p90", .9)):
            assert r[col] == pytest.approx(np.quantile(arr, q), abs=1e-9), (name, col)


def test_box_summary_matches_pandas(spark):
    rnd = random.Random(5)
    vals = [rnd.expovariate(0.3) for _ in range(500)] + [80.0, 95.0, -20.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = stats.box_summary(df, ["x"]).first()
    s = pd.Series(vals)
    q1, q3 = s.quantile(.25), s.quantile(.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r.q1 == pytest.approx(q1) and r.q3 == pytest.approx(q3)
    assert r.lower_whisker == pytest.approx(s[s >= lo].min()) and r.upper_whisker == pytest.approx(s[s <= hi].max())
    assert r.outliers == int(((s < lo) | (s > hi)).sum())


def test_correlations_pairwise_complete(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(300):
        x = rnd.gauss(0, 1)
        rows.append((x, 2 * x + rnd.gauss(0, .1), None if rnd.random() < .2 else rnd.gauss(0, 1), 1.0))
    df = spark.createDataFrame(rows, "x double, y double, z double, c double")
    got = {(r.feature_1, r.feature_2): r.corr for r in stats.correlation_matrix(df, ["x", "y", "z", "c"]).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "y", "z", "c"])
    assert len(got) == 16
    assert got[("x", "y")] == pytest.approx(pdf.x.corr(pdf.y)) and got[("y", "x")] == got[("x", "y")]
    assert got[("x", "z")] == pytest.approx(pdf.x.corr(pdf.z))
    assert got[("x", "x")] == 1.0 and got[("c", "c")] is None and got[("x", "c")] is None
    strong = stats.strong_correlation_pairs(df, ["x", "y", "z", "c"]).collect()
    assert [(r.feature_1, r.feature_2) for r in strong] == [("x", "y")]


def test_duplicates_and_nulls(spark):
    nan = float("nan")
    rows = [(1, nan, "a"), (1, nan, "a"), (1, nan, "a"), (2, None, None), (2, None, None), (3, 1.0, "b")]
    df = spark.createDataFrame(rows, "k int, v double, s string")
    d = stats.duplicate_row_count(df).first()
    assert (d.rows, d.duplicated_rows, d.distinct_rows, d.extra_copies) == (6, 5, 3, 3)
    n = {r.column_name: r.null_count for r in stats.null_counts(df).collect()}
    assert n == {"k": 0, "v": 2, "s": 2}


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10, 25]], "trip_distance double")
    h = stats.fixed_bin_histogram(df, "trip_distance", bins=5, upper_cut=20.0).collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1]
    assert h[0].lo == 0.0 and h[-1].hi == pytest.approx(10.0)


def zones(spark, counts, tips=None):
    tips = tips or [10.0] * len(counts)
    return spark.createDataFrame([(i + 1, f"z{i}", "B", c, t, 5.0) for i, (c, t) in enumerate(zip(counts, tips))],
                                 "zone_id int, zone_name string, borough string, trip_count bigint, "
                                 "avg_tip_rate double, avg_duration_min double")


def gini_ref(x):
    x = sorted(x)
    n, s = len(x), sum(x)
    return min(max(2 * sum((i + 1) * v for i, v in enumerate(x)) / (n * s) - (n + 1) / n, 0.0), 1.0)


def test_gini_closed_forms(spark):
    assert insights.zone_gini(zones(spark, [5, 5, 5, 5])).first().gini == pytest.approx(0.0)
    g = insights.zone_gini(zones(spark, [0, 0, 0, 0, 9])).first()
    assert g.gini == pytest.approx(4 / 5) and g.tone == "high" and g.top5_share_pct == pytest.approx(100.0)
    small = insights.zone_gini(zones(spark, [1, 3, 6])).first()
    assert small.gini == pytest.approx(gini_ref([1, 3, 6])) and small.top5_share_pct == pytest.approx(60.0)
    assert insights.zone_gini(zones(spark, [0, 0])).count() == 0


def test_hotspot_and_volume_contrast(spark):
    z = zones(spark, [10, 50, 50, 5], [12.0, 9.0, 20.0, 11.0])
    h = insights.hotspot_zone(z).first()
    assert h.zone_id == 2 and h.city_median_tip == pytest.approx(11.5) and h.tips_above_median is False
    v = insights.volume_tip_contrast(z).first()
    assert v.zone_name == "z1" and v.relation == "below"


def test_borough_concentration(spark):
    b = spark.createDataFrame([("A", 40), ("B", 30), ("C", 30)], "pickup_borough string, trips bigint")
    r = insights.borough_concentration(b).first()
    assert r.dominant_borough == "A" and r.top2_share_pct == pytest.approx(70.0) and r.concentration == "two_borough"
    empty = spark.createDataFrame([], "pickup_borough string, trips bigint")
    assert insights.borough_concentration(empty).count() == 0


def test_peak_trough(spark):
    h = spark.createDataFrame([(0, 5), (1, 9), (2, 9), (3, 1), (4, 1)], "pickup_hour bigint, trips bigint")
    r = insights.peak_trough_hour(h).first()
    assert (r.peak_hour, r.peak_trips, r.trough_hour, r.trough_trips) == (1, 9, 3, 1)
    assert r.trough_pct_of_peak == pytest.approx(100 / 9)


def test_correlations_far_from_zero_keep_their_digits(spark):
    import numpy as np
    from tripspark.operators.stats import correlation_long
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, 2000)
    y = 0.3 * x + rng.normal(0, 1, 2000)
    rows = [(float(a + 1e8), float(b - 3e8), 7.1) for a, b in zip(x, y)]
    got = {(r.feature_1, r.feature_2): r["corr"] for r in
           correlation_long(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert abs(got["a", "b"] - np.corrcoef(x, y)[0, 1]) < 1e-6
    assert got["a", "a"] == 1.0 and got["a", "c"] is None and got["c", "c"] is None


def test_more_rows_are_compared_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr("tripspark.operators.ids.PARTITION_ROWS", 100)
    df = spark.range(3000).selectExpr("id % 2999 AS a", "cast(id % 2999 AS double) AS b")
    counted = stats.duplicate_row_count(df)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and ", 30)" in plan
    assert tuple(counted.first()) == (3000, 2, 2999, 1)
