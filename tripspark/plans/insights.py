"""Insight metrics computed from the dashboard's aggregated results.

Inputs are the small per-borough / per-hour / per-zone / per-category frames
of :mod:`tripspark.plans.dashboard`; their size is bounded by the number of
zones, hours or categories, so the whole-frame windows here run over a few
hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.functions.categories import NON_RUSH_LABEL, RUSH_LABEL


def _whole():
    """A window over the whole (small, aggregated) frame."""
    return Window.partitionBy()


def borough_concentration(boroughs: DataFrame) -> DataFrame:
    """Busiest borough share, top-two share and a concentration flag (no row when there are no trips)."""
    ranked = (boroughs.withColumn("_rk", F.row_number().over(
        Window.orderBy(F.col("trips").desc(), F.col("pickup_borough").asc_nulls_last())))
        .withColumn("_total", F.sum("trips").over(_whole())))
    out = ranked.groupBy().agg(
        F.max(F.when(F.col("_rk") == 1, F.col("pickup_borough"))).alias("dominant_borough"),
        F.max(F.when(F.col("_rk") == 1, F.col("trips"))).alias("_top1"),
        F.sum(F.when(F.col("_rk") <= 2, F.col("trips"))).alias("_top2"),
        F.max("_total").alias("_total"))
    dom = F.col("_top1") * 100.0 / F.col("_total")
    top2 = F.col("_top2") * 100.0 / F.col("_total")
    return (out.filter(F.col("_total") > 0)
            .select("dominant_borough", dom.alias("dominant_share_pct"), top2.alias("top2_share_pct"))
            .withColumn("concentration", F.when(F.col("dominant_share_pct") > 50, "high")
                        .when(F.col("top2_share_pct") > 65, "two_borough").otherwise("none")))


def peak_trough_hour(hourly: DataFrame) -> DataFrame:
    """Busiest and quietest hours present (ties to the earliest) and trough as % of peak."""
    agg = hourly.agg(
        F.min_by("pickup_hour", F.struct((-F.col("trips")).alias("t"), F.col("pickup_hour").alias("h")))
        .alias("peak_hour"),
        F.max("trips").alias("peak_trips"),
        F.min_by("pickup_hour", F.struct(F.col("trips").alias("t"), F.col("pickup_hour").alias("h")))
        .alias("trough_hour"),
        F.min("trips").alias("trough_trips"),
        F.count(F.lit(1)).alias("_n"))
    return (agg.filter(F.col("_n") > 0)
            .select("peak_hour", "peak_trips", "trough_hour", "trough_trips",
                    F.when(F.col("peak_trips") != 0, F.col("trough_trips") * 100.0 / F.col("peak_trips"))
                    .alias("trough_pct_of_peak")))


def tip_anomaly_zone(zone_tips: DataFrame) -> DataFrame:
    """Top tip zone, flagged when its volume is below the median and its tip above mean + 1 sd."""
    rank = F.row_number().over(Window.orderBy(
        F.col("avg_tip_rate").desc_nulls_last(), F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last(),
        F.col("pickup_borough").asc_nulls_last()))
    top = (zone_tips
           .withColumns({"_med": F.percentile("trips", 0.5).over(_whole()), "_mean": F.avg("avg_tip_rate").over(_whole()),
                         "_sd": F.stddev_samp("avg_tip_rate").over(_whole()), "_n": F.count(F.lit(1)).over(_whole()),
                         "_rk": rank})
           .filter(F.col("_rk") == 1))
    flag = (F.col("_n") > 1) & (F.col("trips") < F.col("_med")) & \
        (F.col("avg_tip_rate") > F.col("_mean") + F.col("_sd"))
    return top.select("pickup_zone", "pickup_borough", "avg_tip_rate", "trips",
                      F.coalesce(flag, F.lit(False)).alias("low_volume_high_tip"))


def weather_lift_vs_clear(kept: DataFrame) -> DataFrame:
    """Trips per active pickup hour per weather category, relative to clear weather."""
    per = kept.groupBy("weather_category").agg(F.count(F.lit(1)).alias("trips"),
                                               F.countDistinct("pickup_hour_key").alias("hours"))
    per = per.withColumn("trips_per_hour", F.col("trips") / F.col("hours"))
    clear = F.max(F.when(F.col("weather_category") == "clear", F.col("trips_per_hour"))).over(_whole())
    change = F.col("trips_per_hour") / clear - 1
    ranked = F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("weather_category").asc_nulls_last()))
    return (per.withColumn("trips_change_vs_clear",
                           F.when(F.col("weather_category") == "clear", F.lit(0.0)).otherwise(change))
            .withColumn("direction", F.when(F.col("trips_change_vs_clear") < -0.1, "down")
                        .when(F.col("trips_change_vs_clear") > 0.1, "up")
                        .when(F.col("trips_change_vs_clear").isNotNull(), "flat"))
            .withColumn("is_dominant", ranked == 1)
            .select("weather_category", F.col("trips").cast("bigint"), F.col("hours").cast("bigint"),
                    "trips_per_hour", "trips_change_vs_clear", "direction", "is_dominant")
            .orderBy(F.col("trips").desc(), "weather_category"))


def rush_deltas(rush: DataFrame) -> DataFrame:
    """Rush minus non-rush mean duration and tip rate (from the rounded means)."""
    agg = rush.agg(
        F.max(F.when(F.col("period") == RUSH_LABEL, F.col("avg_duration_min"))).alias("_rd"),
        F.max(F.when(F.col("period") == NON_RUSH_LABEL, F.col("avg_duration_min"))).alias("_nd"),
        F.max(F.when(F.col("period") == RUSH_LABEL, F.col("avg_tip_rate"))).alias("_rt"),
        F.max(F.when(F.col("period") == NON_RUSH_LABEL, F.col("avg_tip_rate"))).alias("_nt"),
        F.count_if(F.col("period") == RUSH_LABEL).alias("_hr"),
        F.count_if(F.col("period") == NON_RUSH_LABEL).alias("_hn"))
    return (agg.filter((F.col("_hr") > 0) & (F.col("_hn") > 0))
            .select((F.col("_rd") - F.col("_nd")).alias("duration_delta_min"),
                    (F.col("_rt") - F.col("_nt")).alias("tip_delta_pct_points")))


def hotspot_zone(zones: DataFrame) -> DataFrame:
    """Busiest zone (ties to the smaller id) and whether its tip beats the median over zones."""
    rank = F.row_number().over(Window.orderBy(F.col("trip_count").desc(), F.col("zone_id").asc_nulls_last()))
    top = (zones.withColumns({"city_median_tip": F.percentile("avg_tip_rate", 0.5).over(_whole()), "_rk": rank})
           .filter(F.col("_rk") == 1))
    return top.select("zone_id", "zone_name", "borough", "trip_count", "avg_tip_rate", "city_median_tip",
                      F.coalesce(F.col("avg_tip_rate") > F.col("city_median_tip"), F.lit(False))
                      .alias("tips_above_median"))


def zone_gini(zones: DataFrame) -> DataFrame:
    """Gini coefficient of trips over zones, tone and top-five share (no row when all zero)."""
    x = F.coalesce(F.col("trip_count"), F.lit(0)).cast("double")
    ranked = zones.select(x.alias("x")).withColumn("i", F.row_number().over(Window.orderBy("x")))
    ranked = ranked.withColumn("_desc", F.row_number().over(Window.orderBy(F.col("x").desc())))
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("i") * F.col("x")).alias("ix"),
                     F.sum(F.when(F.col("_desc") <= 5, F.col("x"))).alias("top5"), F.max("x").alias("top1"))
    g = 2.0 * F.col("ix") / (F.col("n") * F.col("s")) - (F.col("n") + 1) / F.col("n")
    g = F.least(F.greatest(g, F.lit(0.0)), F.lit(1.0))
    return (agg.filter((F.col("n") > 0) & (F.col("s") > 0))
            .select(F.col("n").cast("bigint").alias("zones"), g.alias("gini"),
                    F.when(F.col("n") >= 5, F.col("top5")).otherwise(F.col("top1")).alias("_top"), "s")
            .withColumn("tone", F.when(F.col("gini") > 0.5, "high").when(F.col("gini") > 0.3, "medium")
                        .otherwise("low"))
            .select("zones", "gini", "tone", (F.col("_top") * 100.0 / F.col("s")).alias("top5_share_pct")))


def tip_contrast_zones(zone_tips: DataFrame) -> DataFrame:
    """High-tip zone with modest volume vs. low-tip zone with large volume, from p90 / p10 of tip."""
    rows = zone_tips.withColumns({
        "p90": F.percentile("avg_tip_rate", 0.9).over(_whole()), "p10": F.percentile("avg_tip_rate", 0.1).over(_whole()),
        "_med": F.percentile("trips", 0.5).over(_whole())})
    high = F.col("avg_tip_rate") >= F.col("p90")
    modest = high & (F.col("trips") <= F.col("_med"))
    rows = rows.withColumn("_any_modest", F.max(modest.cast("int")).over(_whole()) == 1)
    high_cand = high & (~F.col("_any_modest") | modest)
    low_cand = (F.col("avg_tip_rate") <= F.col("p10")) & (F.col("trips") >= F.col("_med"))
    zone = F.col("pickup_zone").asc_nulls_last()
    rows = rows.withColumns({
        "_hc": F.coalesce(high_cand, F.lit(False)), "_lc": F.coalesce(low_cand, F.lit(False))})
    rows = rows.withColumns({
        "_hr": F.row_number().over(Window.orderBy(F.col("_hc").desc(), F.col("avg_tip_rate").desc(), zone)),
        "_lr": F.row_number().over(Window.orderBy(F.col("_lc").desc(), F.col("avg_tip_rate").asc(), zone))})
    pick_h = F.col("_hc") & (F.col("_hr") == 1)
    pick_l = F.col("_lc") & (F.col("_lr") == 1)
    out = rows.agg(F.max(F.when(pick_h, F.col("pickup_zone"))).alias("high_zone"),
                   F.max(F.when(pick_h, F.col("avg_tip_rate"))).alias("high_tip"),
                   F.max(F.when(pick_l, F.col("pickup_zone"))).alias("low_zone"),
                   F.max(F.when(pick_l, F.col("avg_tip_rate"))).alias("low_tip"),
                   (F.max("p90") - F.max("p10")).alias("spread"),
                   F.count(F.lit(1)).alias("_n"))
    return out.filter(F.col("_n") > 0).drop("_n")


def volume_tip_contrast(zones: DataFrame) -> DataFrame:
    """Whether the busiest zone tips above or below the median zone."""
    rank = F.row_number().over(Window.orderBy(F.col("trip_count").desc(), F.col("zone_id").asc_nulls_last()))
    top = (zones.withColumns({"median_tip": F.percentile("avg_tip_rate", 0.5).over(_whole()), "_rk": rank})
           .filter(F.col("_rk") == 1))
    return top.select("zone_name", "avg_tip_rate", "median_tip",
                      F.when(F.col("avg_tip_rate") < F.col("median_tip"), "below")
                      .when(F.col("avg_tip_rate") > F.col("median_tip"), "above").alias("relation"))


def weather_tip_extremes(weather_tips: DataFrame) -> DataFrame:
    """Categories with the highest and lowest mean tip rate (ties to the smaller name)."""
    name = F.col("weather_category").asc_nulls_last()
    rows = weather_tips.withColumns({
        "_t": F.row_number().over(Window.orderBy(F.col("avg_tip_rate").desc_nulls_last(), name)),
        "_b": F.row_number().over(Window.orderBy(F.col("avg_tip_rate").asc_nulls_last(), name))})
    out = rows.agg(F.max(F.when(F.col("_t") == 1, F.col("weather_category"))).alias("top_category"),
                   F.max(F.when(F.col("_t") == 1, F.col("avg_tip_rate"))).alias("top_tip"),
                   F.max(F.when(F.col("_b") == 1, F.col("weather_category"))).alias("bottom_category"),
                   F.max(F.when(F.col("_b") == 1, F.col("avg_tip_rate"))).alias("bottom_tip"),
                   F.count(F.lit(1)).alias("_n"))
    return out.filter(F.col("_n") > 0).drop("_n")


# Reference SQL (DuckDB dialect) of the metrics with the default filter, over the raw tables, for tests.
def _blended_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES + """,
kept AS (SELECT * FROM blended WHERE pickup_hour BETWEEN 0 AND 23),
zones AS (
  SELECT pickup_location_id AS zone_id, pickup_zone AS zone_name, pickup_borough AS borough, count(*) AS trip_count,
         round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate
  FROM kept GROUP BY 1, 2, 3
)
"""


ZONE_GINI_SQL = _blended_sql() + """,
ranked AS (SELECT CAST(trip_count AS DOUBLE) AS x, row_number() OVER (ORDER BY trip_count) AS i,
                  row_number() OVER (ORDER BY trip_count DESC) AS d FROM zones),
agg AS (SELECT count(*) AS n, sum(x) AS s, sum(i * x) AS ix, sum(x) FILTER (WHERE d <= 5) AS top5, max(x) AS top1
        FROM ranked)
SELECT n AS zones, least(greatest(2 * ix / (n * s) - (n + 1.0) / n, 0.0), 1.0) AS gini,
       CASE WHEN least(greatest(2 * ix / (n * s) - (n + 1.0) / n, 0.0), 1.0) > 0.5 THEN 'high'
            WHEN least(greatest(2 * ix / (n * s) - (n + 1.0) / n, 0.0), 1.0) > 0.3 THEN 'medium' ELSE 'low' END AS tone,
       CASE WHEN n >= 5 THEN top5 ELSE top1 END * 100.0 / s AS top5_share_pct
FROM agg WHERE n > 0 AND s > 0"""

HOTSPOT_ZONE_SQL = _blended_sql() + """,
med AS (SELECT quantile_cont(avg_tip_rate, 0.5) AS city_median_tip FROM zones)
SELECT zone_id, zone_name, borough, trip_count, avg_tip_rate, city_median_tip,
       coalesce(avg_tip_rate > city_median_tip, false) AS tips_above_median
FROM (SELECT * FROM zones ORDER BY trip_count DESC, zone_id LIMIT 1), med"""

VOLUME_TIP_CONTRAST_SQL = _blended_sql() + """,
med AS (SELECT quantile_cont(avg_tip_rate, 0.5) AS median_tip FROM zones)
SELECT zone_name, avg_tip_rate, median_tip,
       CASE WHEN avg_tip_rate < median_tip THEN 'below' WHEN avg_tip_rate > median_tip THEN 'above' END AS relation
FROM (SELECT * FROM zones ORDER BY trip_count DESC, zone_id LIMIT 1), med"""

BOROUGH_CONCENTRATION_SQL = _blended_sql() + """,
b AS (SELECT pickup_borough, count(*) AS trips FROM kept GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY trips DESC, pickup_borough NULLS LAST) AS rk, sum(trips) OVER () AS total
      FROM b)
SELECT max(pickup_borough) FILTER (WHERE rk = 1) AS dominant_borough,
       max(trips) FILTER (WHERE rk = 1) * 100.0 / max(total) AS dominant_share_pct,
       sum(trips) FILTER (WHERE rk <= 2) * 100.0 / max(total) AS top2_share_pct,
       CASE WHEN max(trips) FILTER (WHERE rk = 1) * 100.0 / max(total) > 50 THEN 'high'
            WHEN sum(trips) FILTER (WHERE rk <= 2) * 100.0 / max(total) > 65 THEN 'two_borough' ELSE 'none' END
         AS concentration
FROM r HAVING max(total) > 0"""

PEAK_TROUGH_HOUR_SQL = _blended_sql() + """,
h AS (SELECT pickup_hour, count(*) AS trips FROM kept GROUP BY 1)
SELECT (SELECT pickup_hour FROM h ORDER BY trips DESC, pickup_hour LIMIT 1) AS peak_hour, max(trips) AS peak_trips,
       (SELECT pickup_hour FROM h ORDER BY trips, pickup_hour LIMIT 1) AS trough_hour, min(trips) AS trough_trips,
       min(trips) * 100.0 / max(trips) AS trough_pct_of_peak
FROM h HAVING count(*) > 0"""

WEATHER_LIFT_VS_CLEAR_SQL = _blended_sql() + """,
w AS (SELECT weather_category, count(*) AS trips, count(DISTINCT pickup_hour_key) AS hours,
             count(*) / count(DISTINCT pickup_hour_key) AS trips_per_hour FROM kept GROUP BY 1),
c AS (SELECT max(trips_per_hour) FILTER (WHERE weather_category = 'clear') AS clear_tph FROM w)
SELECT weather_category, trips, hours, trips_per_hour,
       CASE WHEN weather_category = 'clear' THEN 0.0 ELSE trips_per_hour / clear_tph - 1 END AS trips_change_vs_clear,
       CASE WHEN weather_category = 'clear' THEN 'flat' WHEN clear_tph IS NULL THEN NULL
            WHEN trips_per_hour / clear_tph - 1 < -0.1 THEN 'down' WHEN trips_per_hour / clear_tph - 1 > 0.1 THEN 'up'
            ELSE 'flat' END AS direction,
       row_number() OVER (ORDER BY trips DESC, weather_category) = 1 AS is_dominant
FROM w, c"""

WEATHER_TIP_EXTREMES_SQL = _blended_sql() + """,
w AS (SELECT weather_category, round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate FROM kept GROUP BY 1)
SELECT t.weather_category AS top_category, t.avg_tip_rate AS top_tip, b.weather_category AS bottom_category,
       b.avg_tip_rate AS bottom_tip
FROM (SELECT * FROM w ORDER BY avg_tip_rate DESC, weather_category LIMIT 1) t,
     (SELECT * FROM w ORDER BY avg_tip_rate, weather_category LIMIT 1) b"""

RUSH_DELTAS_SQL = _blended_sql() + """,
r AS (SELECT is_rush_hour IS TRUE AS rush, round(avg(trip_duration_min) * 100) / 100 AS d,
             round(avg(tip_rate_pct) * 100) / 100 AS t FROM kept GROUP BY 1)
SELECT a.d - b.d AS duration_delta_min, a.t - b.t AS tip_delta_pct_points
FROM r a, r b WHERE a.rush AND NOT b.rush"""

_ZONE_TIPS_CTE = """,
zone_tips AS (
  SELECT pickup_zone, pickup_borough, round(avg(tip_rate_pct) * 100) / 100 AS avg_tip_rate, count(*) AS trips
  FROM kept GROUP BY 1, 2 HAVING count(*) >= 1000
  ORDER BY avg_tip_rate DESC NULLS LAST, trips DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 20
)
"""

TIP_ANOMALY_ZONE_SQL = _blended_sql() + _ZONE_TIPS_CTE + """,
s AS (SELECT quantile_cont(trips, 0.5) AS med, avg(avg_tip_rate) AS mu, stddev_samp(avg_tip_rate) AS sd,
             count(*) AS n FROM zone_tips)
SELECT pickup_zone, pickup_borough, avg_tip_rate, trips,
       coalesce(n > 1 AND trips < med AND avg_tip_rate > mu + sd, false) AS low_volume_high_tip
FROM (SELECT * FROM zone_tips ORDER BY avg_tip_rate DESC NULLS LAST, trips DESC, pickup_zone NULLS LAST,
      pickup_borough NULLS LAST LIMIT 1), s"""

TIP_CONTRAST_ZONES_SQL = _blended_sql() + _ZONE_TIPS_CTE + """,
q AS (SELECT quantile_cont(avg_tip_rate, 0.9) AS p90, quantile_cont(avg_tip_rate, 0.1) AS p10,
             quantile_cont(trips, 0.5) AS med, count(*) AS n FROM zone_tips),
high AS (SELECT z.* FROM zone_tips z, q WHERE z.avg_tip_rate >= q.p90),
high_pick AS (
  SELECT pickup_zone, avg_tip_rate FROM high, q
  WHERE trips <= q.med OR NOT EXISTS (SELECT 1 FROM high h2, q q2 WHERE h2.trips <= q2.med)
  ORDER BY avg_tip_rate DESC, pickup_zone NULLS LAST LIMIT 1),
low_pick AS (
  SELECT z.pickup_zone, z.avg_tip_rate FROM zone_tips z, q WHERE z.avg_tip_rate <= q.p10 AND z.trips >= q.med
  ORDER BY z.avg_tip_rate, z.pickup_zone NULLS LAST LIMIT 1)
SELECT (SELECT pickup_zone FROM high_pick) AS high_zone, (SELECT avg_tip_rate FROM high_pick) AS high_tip,
       (SELECT pickup_zone FROM low_pick) AS low_zone, (SELECT avg_tip_rate FROM low_pick) AS low_tip,
       p90 - p10 AS spread
FROM q WHERE n > 0"""
