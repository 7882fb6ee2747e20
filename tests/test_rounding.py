"""Rounding of every derived feature: checked against exact decimals, and free of decimal text."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from test_plans import plan_text
from tripspark.functions.numeric import round_half


def test_round_half_equals_exact_decimals(spark):
    rng = np.random.default_rng(5)
    values = [0.0, -0.001, 1.005, 0.285, -0.125, 0.125, 2.5, 0.49999999999999994 / 100, 1e300, -7.375,
              *(rng.integers(-4000, 4000, 500) / 8 / 100).tolist(), *rng.normal(0, 50, 500).tolist()]
    rounded = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half("v").alias("r"))
    assert "round(" not in plan_text(rounded)
    for v, r in rounded.collect():
        assert r == float(Decimal(v * 100.0).quantize(Decimal(1), ROUND_HALF_UP, None) if abs(v) < 1e20 else v * 100.0) / 100.0
        assert str(r) != "-0.0"
    odd = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "v double").select(round_half("v").alias("r"))
    assert [str(row.r) for row in odd.collect()] == ["None", "nan", "inf"]
