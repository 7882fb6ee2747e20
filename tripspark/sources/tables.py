"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripspark.sources.trips import read_trip_records
from tripspark.sources.zones import read_zone_lookup, read_zone_shapes


class TripTables:
    """The raw inputs of one warehouse: ``{folder}/{table}.parquet`` for each table.

    DataFrames are lazy; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def trip_records(self) -> DataFrame:
        return read_trip_records(self.spark, self.path("trip_records"))

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path("zone_lookup"))

    @cached_property
    def weather_fetches(self) -> DataFrame:
        return self.spark.read.parquet(self.path("weather_fetches"))

    @cached_property
    def zone_shapes(self) -> DataFrame:
        return read_zone_shapes(self.spark, self.path("zone_shapes"))

    @cached_property
    def dashboard_requests(self) -> DataFrame:
        return self.spark.read.parquet(self.path("dashboard_requests"))


def resolve_table(spark: SparkSession, candidates: list[str], required_columns: list[str]) -> DataFrame:
    """The first candidate Parquet table that exists and holds every required column.

    Dashboards prefer richer artifacts (segmented trips, then the weather
    fact, then the plain fact); a candidate that exists but lacks a needed
    column is skipped rather than failing later in a query.
    """
    missing = {}
    for path in candidates:
        try:
            df = spark.read.parquet(path)
        except Exception as exc:  # absent or unreadable candidate
            missing[path] = type(exc).__name__
            continue
        lacking = [c for c in required_columns if c not in df.columns]
        if not lacking:
            return df
        missing[path] = f"lacks {lacking}"
    raise FileNotFoundError(f"no table with columns {required_columns}: {missing}")
