"""Zone map payloads: polygons at a set precision joined with zone metrics or dominant segments."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tripspark.functions.categories import UNKNOWN_SEGMENT
from tripspark.sources.zones import MULTI_POLYGON_TYPE

MAP_METRICS = ["trip_count", "avg_tip_rate", "avg_duration_min"]


def rounded_polygons(polygons: Column, digits: int) -> Column:
    """Every coordinate rounded to ``digits`` decimals, correctly rounded from the double with ties to even.

    Python's ``round`` rounds from the exact binary value (2.675 -> 2.67),
    which Spark's decimal-text rounding does not; zone polygons are a small
    fixed table, so this per-feature helper stays off the trip path.
    """
    @pandas_udf(MULTI_POLYGON_TYPE)
    def _round(col: pd.Series) -> pd.Series:
        def nested(value):
            if value is None:
                return None
            if isinstance(value, float):
                return round(value, digits)
            if hasattr(value, "tolist") and not isinstance(value, (list, tuple)):
                value = value.tolist()
            if isinstance(value, (list, tuple)):
                return [nested(v) for v in value]
            return round(float(value), digits)

        return col.apply(nested)

    return _round(polygons)


def zone_geo_payload(shapes: DataFrame, zone_metrics: DataFrame, precision: int = 5) -> DataFrame:
    """One row per zone feature with rounded polygons and the zone's metrics (0 when it has none)."""
    # Metrics are one row per zone after an aggregate; adaptive execution broadcasts them at run time.
    metrics = zone_metrics.filter(F.col("zone_id").isNotNull()).select(F.col("zone_id").alias("_mz"), *MAP_METRICS)
    joined = shapes.join(metrics, shapes["zone_id"] == metrics["_mz"], "left")
    return joined.select(
        "zone_id", F.col("zone_name").alias("zone"), "borough", "geometry_type",
        rounded_polygons(F.col("polygons"), precision).alias("polygons"),
        F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce("avg_tip_rate", F.lit(0.0)).cast("double").alias("avg_tip_rate"),
        F.coalesce("avg_duration_min", F.lit(0.0)).cast("double").alias("avg_duration_min"),
    ).orderBy("zone_id")


def zones_missing_polygon(zone_metrics: DataFrame, shapes: DataFrame) -> DataFrame:
    """Zone ids with metrics but no polygon, ascending."""
    ids = zone_metrics.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
    mapped = shapes.select(F.col("zone_id").alias("_sz")).distinct()
    return ids.join(mapped, ids["zone_id"] == mapped["_sz"], "left_anti").select(
        F.col("zone_id").cast("int")).orderBy("zone_id")


def segment_map_payload(shapes: DataFrame, dominance: DataFrame, precision: int = 3) -> DataFrame:
    """One row per zone feature with its dominant segment, defaults where the zone has none."""
    dom = (dominance.select(
        F.col("zone_id").alias("_dz_id"), F.col("zone_name").alias("_dz"), F.col("borough").alias("_db"),
        F.col("cluster_id").alias("dominant_cluster_id"), F.col("customer_segment").alias("_seg"),
        "dominant_segment_trips", "zone_total_trips", "dominant_share_pct"))
    joined = shapes.join(dom, shapes["zone_id"] == dom["_dz_id"], "left")
    found = F.col("_dz_id").isNotNull()
    return joined.select(
        "zone_id",
        F.when(found, F.col("_dz")).otherwise(F.col("zone_name")).alias("zone"),
        F.when(found, F.col("_db")).otherwise(F.col("borough")).alias("borough"),
        rounded_polygons(F.col("polygons"), precision).alias("polygons"),
        F.col("dominant_cluster_id").cast("int"),
        F.when(found, F.col("_seg")).otherwise(F.lit(UNKNOWN_SEGMENT)).alias("dominant_segment"),
        F.coalesce("dominant_segment_trips", F.lit(0)).cast("bigint").alias("dominant_segment_trips"),
        F.coalesce("zone_total_trips", F.lit(0)).cast("bigint").alias("zone_total_trips"),
        F.coalesce("dominant_share_pct", F.lit(0.0)).cast("double").alias("dominant_share_pct"),
    ).orderBy("zone_id")


SEGMENT_PROPERTIES = ["zone_id", "zone", "borough", "dominant_cluster_id", "dominant_segment", "dominant_segment_trips",
                      "zone_total_trips", "dominant_share_pct"]


def segment_map_document(payload: DataFrame, path: str) -> DataFrame:
    """Write the segment map as one GeoJSON file below ``path``; one row with its ``features`` count and text.

    A zone of one polygon becomes a Polygon, any other a MultiPolygon. The row
    is read from the written file, so the payload is computed once.
    """
    kind = F.when(F.size("polygons") == 1, "Polygon").otherwise("MultiPolygon")
    write_feature_collection(payload.withColumn("geometry_type", kind), SEGMENT_PROPERTIES, path)
    features = F.json_array_length(F.get_json_object("value", "$.features"))
    return payload.sparkSession.read.text(path).select(features.cast("bigint").alias("features"),
                                                       F.col("value").alias("geojson"))


def metric_value_range(zone_metrics: DataFrame, metric: str = "trip_count") -> DataFrame:
    if metric not in MAP_METRICS:
        raise ValueError(f"metric must be one of {MAP_METRICS}")
    return zone_metrics.agg(F.lit(metric).alias("metric"), F.min(F.col(metric).cast("double")).alias("vmin"),
                            F.max(F.col(metric).cast("double")).alias("vmax"))


def feature_collection_text(payload: DataFrame, property_cols: list[str]) -> DataFrame:
    """The payload as one GeoJSON FeatureCollection document (a one-row ``value`` column).

    Polygon features are written with one polygon level, MultiPolygon with
    all. A property without a value is written as null. The document is assembled in one aggregate, which is bounded by the
    number of map features (a fixed zone map), not by trips.
    """
    gtype = F.col("geometry_type") if "geometry_type" in payload.columns else F.lit("MultiPolygon")
    coords = F.when(gtype == "Polygon", F.to_json(F.col("polygons")[0])).otherwise(F.to_json(F.col("polygons")))
    feature = F.concat(F.lit('{"type":"Feature","properties":'),
                       F.to_json(F.struct(*[F.col(c) for c in property_cols]), {"ignoreNullFields": "false"}),
                       F.lit(',"geometry":{"type":"'), F.coalesce(gtype, F.lit("MultiPolygon")),
                       F.lit('","coordinates":'), F.coalesce(coords, F.lit("[]")), F.lit("}}"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("zone_id").alias("k"), feature.alias("f"))))
    return payload.agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                F.concat_ws(",", F.transform(ordered, lambda s: s["f"])),
                                F.lit("]}")).alias("value"))


def write_feature_collection(payload: DataFrame, property_cols: list[str], path: str) -> None:
    feature_collection_text(payload, property_cols).coalesce(1).write.mode("overwrite").text(path)


# Reference SQL (DuckDB dialect) with the default filter over the raw tables, for tests.
def _blended_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES


METRIC_VALUE_RANGE_SQL = _blended_sql() + """,
zones AS (SELECT pickup_location_id, pickup_zone, pickup_borough, count(*) AS trip_count
          FROM blended WHERE pickup_hour BETWEEN 0 AND 23 GROUP BY 1, 2, 3)
SELECT 'trip_count' AS metric, CAST(min(trip_count) AS DOUBLE) AS vmin, CAST(max(trip_count) AS DOUBLE) AS vmax
FROM zones"""

ZONES_MISSING_POLYGON_SQL = _blended_sql() + """,
ids AS (SELECT DISTINCT pickup_location_id AS zone_id FROM blended
        WHERE pickup_hour BETWEEN 0 AND 23 AND pickup_location_id IS NOT NULL),
shapes AS (SELECT CAST(trim(properties.LocationID) AS INTEGER) AS zone_id FROM zone_shapes
           WHERE regexp_full_match(trim(properties.LocationID), '[0-9]{1,9}'))
SELECT CAST(zone_id AS INTEGER) AS zone_id FROM ids WHERE zone_id NOT IN (SELECT zone_id FROM shapes) ORDER BY 1"""
