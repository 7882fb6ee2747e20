"""Model features: bounds and IQR filters, log scaling, z-scores, cyclic hour encoding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.operators.stats import quantile_columns, to_long, value_frequencies

# Fixed plausible bounds (inclusive) for the modelling rows.
PLAUSIBLE_BOUNDS = {
    "trip_distance": (0.0, 80.0),
    "trip_duration_min": (0.0, 250.0),
    "avg_speed_mph": (0.0, 80.0),
    "fare_amount": (0.0, 300.0),
    "tip_amount": (0.0, 200.0),
    "tip_rate_pct": (0.0, 600.0),
}
# Features the IQR filter visits, in order.
IQR_FEATURES = ["trip_distance", "trip_duration_min", "fare_amount", "tip_rate_pct", "avg_speed_mph"]
# Measures whose extreme values are limited before modelling.
CLIPPED_FEATURES = ["temperature_2m", "apparent_temperature", "precipitation", "snowfall", "windspeed_10m",
                    "trip_distance", "trip_duration_min", "avg_speed_mph", "fare_amount", "tip_amount",
                    "total_amount", "tip_rate_pct"]
# The ten final modelling features.
FINAL_FEATURES = ["temperature_2m", "precipitation", "snowfall", "windspeed_10m", "trip_distance",
                  "passenger_count", "tip_rate_pct", "pickup_hour", "pickup_day_of_week", "pickup_month"]
# Segmentation features: log-scaled distance and duration, and tip rate.
SEGMENT_FEATURES = ["z_distance", "z_duration", "z_tip"]


def bounds_filter(df: DataFrame, bounds: dict[str, tuple[float, float]] = PLAUSIBLE_BOUNDS) -> DataFrame:
    """Rows with every bounded column inside its inclusive range (NULL or NaN drops the row)."""
    conds = [F.coalesce(F.col(c).between(lo, hi) & ~F.isnan(F.col(c)), F.lit(False)) for c, (lo, hi) in bounds.items()]
    return df.filter(reduce(lambda a, b: a & b, conds))


def iqr_outlier_filter(df: DataFrame, features: list[str] = IQR_FEATURES, k: float = 1.5) -> DataFrame:
    """Drop rows outside [q1 - k*iqr, q3 + k*iqr], feature by feature, quartiles recomputed on survivors.

    Each step's two quartiles are one global aggregate (exact, memory bounded
    by the feature's distinct values); the thresholds then enter the next
    step's plan as literals.
    """
    kept = df
    for c in features:
        col = F.col(c).cast("double")
        q = kept.agg(F.percentile(col, F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first()["q"]
        if q is None:
            return kept.limit(0)
        q1, q3 = q
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        kept = kept.filter(col.between(lo, hi) & ~F.isnan(col))
    return kept


def quantile_limits(df: DataFrame, features: list[str], low: float, high: float) -> dict[str, tuple[float, float]]:
    """The two quantiles of each feature that has any value, over all rows."""
    limits = (value_frequencies(to_long(df, features)).groupBy("feature")
              .agg(*quantile_columns({"low": low, "high": high})))
    return {row["feature"]: (row["low"], row["high"]) for row in limits.collect()}


def clip(df: DataFrame, limits: dict[str, tuple[float, float]]) -> DataFrame:
    """Values beyond a column's limits become the limit; NULL stays, and NaN counts as above every number."""
    return df.withColumns({c: F.when(F.col(c) < low, F.lit(low)).when(F.col(c) > high, F.lit(high)).otherwise(F.col(c))
                           for c, (low, high) in limits.items()})


@dataclass(frozen=True)
class Scaler:
    """Population mean and deviation per column, fitted once and applied as column expressions."""

    means: dict[str, float]
    sds: dict[str, float]

    @staticmethod
    def fit(df: DataFrame, cols: list[str]) -> "Scaler":
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return Scaler({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})

    def z(self, c: str) -> F.Column:
        m, s = self.means[c], self.sds[c]
        if m is None or s is None or s == 0 or math.isnan(s):
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(m)) / F.lit(s)


def segment_inputs(fact: DataFrame) -> DataFrame:
    """The fact with the inputs of the segmentation features: ln(1 + distance), ln(1 + duration), tip rate."""
    return fact.withColumns({"_a": F.log1p("trip_distance"), "_b": F.log1p("trip_duration_min"),
                             "_c": F.col("tip_rate_pct").cast("double")})


def cluster_features(fact: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per trip: z-scores of ln(1 + distance), ln(1 + duration) and tip rate (population deviation).

    Rows missing any of the three inputs are dropped. ``keep`` lists extra
    fact columns to carry along.
    """
    rows = (fact.filter(F.col("trip_distance").isNotNull() & F.col("trip_duration_min").isNotNull()
                        & F.col("tip_rate_pct").isNotNull())
            .select("trip_id", *(keep or []),
                    F.log1p("trip_distance").alias("_a"), F.log1p("trip_duration_min").alias("_b"),
                    F.col("tip_rate_pct").cast("double").alias("_c")))
    sc = Scaler.fit(rows, ["_a", "_b", "_c"])
    return rows.select("trip_id", *(keep or []), sc.z("_a").alias("z_distance"), sc.z("_b").alias("z_duration"),
                       sc.z("_c").alias("z_tip"))


def with_all_features(rows: DataFrame, features: list[str] = FINAL_FEATURES) -> DataFrame:
    """The rows where every feature is present and not NaN."""
    return rows.filter(reduce(lambda a, b: a & b,
                              [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in features]))


def final_feature_scaling(rows: DataFrame, features: list[str] = FINAL_FEATURES,
                          keep: list[str] | None = None) -> DataFrame:
    """z-scores of the ten final features over rows where all are present; ``keep`` lists columns to carry along."""
    kept = with_all_features(rows, features)
    sc = Scaler.fit(kept, features)
    return kept.select("trip_id", *(keep or []), *[sc.z(c).alias(f"z_{c}") for c in features])


def cyclic_hour_encoding(fact: DataFrame) -> DataFrame:
    angle = F.lit(2.0 * math.pi) * F.col("pickup_hour").cast("double") / F.lit(24.0)
    return fact.select("trip_id", F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"))
