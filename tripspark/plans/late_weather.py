"""Weather that arrives after the trips: the stored weather fact is brought up to date day by day.

The fact is stored in one folder per pickup day. A weather document covers about a
week, and what it changes is found by comparing hours, not trips. Only the days of
trips whose hour changed are written anew.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.categories import weather_category
from tripspark.operators.blend import blend_weather
from tripspark.operators.ids import partitions_for
from tripspark.plans.refresh import TableFiles
from tripspark.plans.warehouse import FACT_TRIP_COLUMNS, FACT_TRIP_WEATHER_COLUMNS
from tripspark.sources.weather import WEATHER_MEASURES, ingest_weather_hourly

log = logging.getLogger(__name__)
DAY = "pickup_date"
# Hours differ in their trips and some fall to the same task, so there are more tasks than for rows that spread evenly.
TASKS_PER_PARTITION = 4


class LateWeather:
    """A weather trip fact under one folder that takes in weather documents one at a time."""

    def __init__(self, spark: SparkSession, root: str, documents: DataFrame):
        self.spark, self.root, self.files = spark, root.rstrip("/"), TableFiles(spark)
        self.documents = documents

    def fact(self) -> DataFrame:
        """The stored weather trip fact."""
        return self.spark.read.parquet(f"{self.root}/fact").select(*FACT_TRIP_WEATHER_COLUMNS)

    def store_trips(self, trips: DataFrame) -> None:
        """Store the trip fact before any weather is known, and how many trips each pickup hour has."""
        if self.files.exists(f"{self.root}/hours/_SUCCESS"):
            return
        self._write(trips.select(*FACT_TRIP_COLUMNS), trips.count(), [])
        self.fact().groupBy("pickup_hour_key").agg(F.count(F.lit(1)).alias("trips")).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/hours")

    def _weather(self, fetch_ids: list[int]) -> DataFrame:
        return ingest_weather_hourly(self.documents.filter(F.col("fetch_id").isin(fetch_ids)))

    def _write(self, trips: DataFrame, rows: int, fetch_ids: list[int]) -> None:
        """Write the days of these trips. A task gets few whole hours, so that it can sort them in memory."""
        spread = trips.repartition(partitions_for(self.spark, TASKS_PER_PARTITION * rows), "pickup_hour_key")
        (blend_weather(spread, self._weather(fetch_ids)).select(*FACT_TRIP_WEATHER_COLUMNS)
         .withColumn(DAY, F.to_date("pickup_hour_key")).sortWithinPartitions(DAY, "trip_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(f"{self.root}/fact"))

    def _changes(self, known: list[int], fetch_id: int) -> DataFrame:
        """The hours that a document brings or changes: ``trips``, and whether a column of the fact changed."""
        sides = []
        for name, ids in (("old", known), ("new", [*known, fetch_id])):
            category = weather_category("snowfall", "precipitation", "temperature_2m").alias("category")
            sides.append(self._weather(ids).select("datetime", F.struct(*WEATHER_MEASURES, category).alias(name)))
        both = sides[1].join(sides[0], "datetime", "left")

        def differs(column: str, missing: Column) -> Column:
            return ~F.col(f"new.{column}").eqNullSafe(F.when(F.col("old").isNull(), missing).otherwise(F.col(f"old.{column}")))

        def any_of(columns: list[str]) -> Column:
            return F.exists(F.array(*[differs(c, F.lit(None)) for c in columns]), lambda changed: changed)

        shown = any_of([m for m in WEATHER_MEASURES if m != "weathercode"]) | differs("category", F.lit("clear"))
        hours = self.spark.read.parquet(f"{self.root}/hours").withColumnRenamed("pickup_hour_key", "datetime")
        return (both.filter(F.col("old").isNull() | any_of(WEATHER_MEASURES)).withColumn("shown", shown)
                .join(hours, "datetime", "left").select("datetime", "shown", F.coalesce("trips", F.lit(0)).alias("trips")))

    def take_in(self, run: int, known: list[int], fetch_id: int) -> dict:
        """Bring the fact up to date with one more document; what changed, also if this run was stopped and repeated."""
        done, begun = f"{self.root}/runs/{run}", f"{self.root}/runs/{run}-begun"
        if self.files.exists(done):
            return json.loads(self.files.read_text(done))
        changes = self._changes(known, fetch_id).collect()  # a row per changed hour of one document
        days = sorted({row.datetime.date() for row in changes if row.shown and row.trips})
        hours = self.spark.read.parquet(f"{self.root}/hours")
        lacking = hours.join(self._weather([*known, fetch_id]), F.col("pickup_hour_key") == F.col("datetime"), "left_anti")
        report = {"run": run, "fetch_id": fetch_id, "hours_changed": len(changes),
                  "trips_changed": sum(row.trips for row in changes if row.shown),
                  "trips_without_weather": lacking.agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]}
        if days:
            stored = self.spark.read.parquet(f"{self.root}/fact").filter(F.col(DAY).isin(days))
            rows = hours.filter(F.to_date("pickup_hour_key").isin(days)).agg(F.sum("trips")).first()[0]
            self._write(stored.select(*FACT_TRIP_COLUMNS), rows, [*known, fetch_id])
        self.files.write_text(begun, json.dumps(report))
        self.files.fs(begun).rename(self.files._path(begun), self.files._path(done))
        log.info("weather document: %s, %d days written", report, len(days))
        return report


def refresh_late_weather(spark: SparkSession, trips: DataFrame, documents: DataFrame, root: str) -> DataFrame:
    """Store all trips without weather, then take in the documents in the order they were fetched; a row for each."""
    late, known, rows = LateWeather(spark, root, documents), [], []
    late.store_trips(trips)
    for run, (fetch_id,) in enumerate(documents.orderBy("fetched_at", "fetch_id").select("fetch_id").collect(), 1):
        report = late.take_in(run, known, fetch_id)
        rows.append(tuple(report.values()))
        known.append(fetch_id)
    return spark.createDataFrame(rows, "run int, fetch_id bigint, hours_changed bigint, trips_changed bigint, "
                                       "trips_without_weather bigint")
