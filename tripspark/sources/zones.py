"""Zone lookup (id -> borough, zone, service zone) and zone map polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# A GeoJSON feature as stored row by row: coordinates stay JSON text because
# Polygon and MultiPolygon nest to different depths.
ZONE_SHAPE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("OBJECTID", T.LongType()),
        T.StructField("LocationID", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("Shape_Area", T.DoubleType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])

MULTI_POLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from Parquet, or from CSV with a header when the path ends in .csv."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=ZONE_LOOKUP_SCHEMA)
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_LOOKUP_SCHEMA.fields])


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone features, one row each: from a feature table in Parquet, or a GeoJSON FeatureCollection file."""
    lower = path.lower()
    if lower.endswith(".geojson") or lower.endswith(".json"):
        raw = spark.read.text(path, wholetext=True)
        collection = F.from_json("value", T.StructType([
            T.StructField("features", T.ArrayType(T.StructType([
                T.StructField("type", T.StringType()),
                T.StructField("properties", ZONE_SHAPE_SCHEMA["properties"].dataType),
                T.StructField("geometry", T.StructType([
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.StringType()),
                ])),
            ])))
        ]))
        return raw.select(F.inline(collection["features"]))
    return spark.read.parquet(path)


def parse_polygons(geometry_type: F.Column, coordinates: F.Column) -> F.Column:
    """Coordinates as one uniform multi-polygon: polygons -> rings -> points -> [lon, lat].

    A Polygon is wrapped as a one-polygon list so both geometry kinds nest alike.
    """
    return (F.when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTI_POLYGON_TYPE))
            .when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON_TYPE))))


def load_zone_shapes(shapes: DataFrame) -> DataFrame:
    """One row per feature whose id text is a whole number: zone id, names, type and polygons."""
    trimmed = F.regexp_replace(F.col("properties.LocationID"), r"^\s+|\s+$", "")
    zone_id = F.when(trimmed.rlike(r"^[0-9]{1,9}$"), trimmed.cast("int"))
    return (shapes
            .select(zone_id.alias("zone_id"),
                    F.col("properties.zone").alias("zone_name"),
                    F.col("properties.borough").alias("borough"),
                    F.col("geometry.type").alias("geometry_type"),
                    parse_polygons(F.col("geometry.type"), F.col("geometry.coordinates")).alias("polygons"))
            .filter(F.col("zone_id").isNotNull()))
