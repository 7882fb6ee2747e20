"""The batch job from raw files to the star schema, stage by stage and month by month, resumable after a stop.

Each stage writes its table under one output root, the trip stages in one folder
per monthly file, and a small ``_ROWS`` marker with the row count once a table or
month is complete. A run computes only months whose marker is missing or older
than what they are made from. So a new month leaves the files of earlier months
alone, and a job stopped mid-way resumes at the first unfinished stage.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripspark.functions.numeric import round_half
from tripspark.operators.blend import blend_weather
from tripspark.operators.clean import CleaningConfig, clean_trips, kept_flag
from tripspark.operators.ids import assign_dense_ids, partitions_for
from tripspark.operators.transform import transform_trips
from tripspark.plans.warehouse import (FACT_TRIP_COLUMNS, FACT_TRIP_WEATHER_COLUMNS, ID_ORDER,
                                       build_dim_zones)
from tripspark.sources.tables import TripTables
from tripspark.sources.trips import MONTH_COLUMN, land_trip_table, landed_months, read_landed
from tripspark.sources.weather import ingest_weather_hourly

log = logging.getLogger(__name__)

STAGES = ["ingest_trip_months", "ingest_weather_hourly", "clean_trips", "transform_trips", "blend_weather",
          "build_dim_zones", "build_fact_trips", "build_fact_trips_weather"]


def month_landing_report(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Per monthly file: rows landed, rows kept by cleaning, removed share and rows that arrived late."""
    late = F.date_format("tpep_pickup_datetime", "yyyy-MM") != F.col(MONTH_COLUMN)
    return (raw.groupBy(MONTH_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows_landed"), F.count_if(kept_flag(cfg)).alias("rows_clean"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
            .select(MONTH_COLUMN, "rows_landed", "rows_clean",
                    round_half((F.col("rows_landed") - F.col("rows_clean")) * 100.0 / F.col("rows_landed"), 2)
                    .alias("removed_pct"), "late_rows")
            .orderBy(MONTH_COLUMN))


class TableFiles:
    """Small Hadoop file-system helper for markers and modification times."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return self.fs(p).exists(self._path(p))

    def newest(self, p: str) -> int:
        """When the youngest file of a table was written."""
        files = self.fs(p).listStatus(self._path(p))
        return max([self.mtime(p), *(f.getModificationTime() for f in files)])

    def mtime(self, p: str) -> int:
        return self.fs(p).getFileStatus(self._path(p)).getModificationTime()

    def write_text(self, p: str, text: str) -> None:
        out = self.fs(p).create(self._path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs(p).open(self._path(p))
        reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


@dataclass
class StageResult:
    stage: str
    rows_out: int
    skipped: bool


class WarehouseRefresh:
    """Runs the stages in order under ``output_root``; each starts only when its inputs exist."""

    def __init__(self, spark: SparkSession, tables: TripTables, output_root: str,
                 cleaning: CleaningConfig = CleaningConfig()):
        self.spark = spark
        self.tables = tables
        self.root = output_root.rstrip("/")
        self.cleaning = cleaning
        self.fs = TableFiles(spark)

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def _marker(self, stage: str) -> str:
        return f"{self.path(stage)}/_ROWS"

    def _current(self, marker: str, inputs: list[str], sources: list[str]) -> bool:
        """Whether a marker exists and is as young as the markers and source tables it depends on."""
        if not self.fs.exists(marker):
            return False
        stamp = self.fs.mtime(marker)
        return (all(self.fs.exists(i) and self.fs.mtime(i) <= stamp for i in inputs)
                and all(self.fs.newest(self.tables.path(source)) <= stamp for source in sources))

    def _month(self, stage: str, month: str, file: str = "_ROWS") -> str:
        return f"{self.path(stage)}/{MONTH_COLUMN}={month}/{file}"

    def _rows(self, marker: str) -> int:
        return json.loads(self.fs.read_text(marker))["rows"]

    def read(self, stage: str) -> DataFrame:
        """The stored table of a stage; trip tables also tell the monthly file of each row."""
        schema = f"{self.path(stage)}/_SCHEMA"
        if not self.fs.exists(schema):
            raise RuntimeError(f"stage input missing: {stage} has not completed")
        return self.spark.read.schema(StructType.fromJson(json.loads(self.fs.read_text(schema)))).parquet(self.path(stage))

    def _run(self, stage: str, source: str, build: Callable[[DataFrame], DataFrame]) -> StageResult:
        """Build a table of one piece unless it is younger than its source table."""
        if self._current(self._marker(stage), [], [source]):
            return StageResult(stage, self._rows(self._marker(stage)), True)
        table = build(getattr(self.tables, source))
        table.write.mode("overwrite").parquet(self.path(stage))
        self.fs.write_text(f"{self.path(stage)}/_SCHEMA", table.schema.json())
        rows = self.read(stage).count()
        self.fs.write_text(self._marker(stage), json.dumps({"rows": rows}))
        log.info("stage %s wrote %d rows", stage, rows)
        return StageResult(stage, rows, False)

    def _run_months(self, stage: str, before: str, build: Callable[[DataFrame], DataFrame], *,
                    inputs: list[str] | None = None, sources: list[str] | None = None,
                    together: Callable[[DataFrame, list[str], int], DataFrame] | None = None) -> StageResult:
        """Build the months of a trip table that are missing or out of date, all in one job.

        ``build`` maps one month of the table ``before`` to a month of this one, and
        ``together`` works on the rows of all these months at last, in the given number
        of partitions.
        """
        months = sorted(landed_months(self.spark, self.path("ingest_trip_months")))
        mark = "_LANDED" if before == "ingest_trip_months" else "_ROWS"
        others = [self._marker(i) for i in inputs or []]
        due = [m for m in months
               if not self._current(self._month(stage, m), [self._month(before, m, mark), *others], sources or [])]
        if due:
            rows = read_landed(self.spark, self.path(before)) if mark == "_LANDED" else self.read(before)
            parts = [build(rows.filter(F.col(MONTH_COLUMN) == m).drop(MONTH_COLUMN)).withColumn(MONTH_COLUMN, F.lit(m))
                     for m in due]
            table = reduce(DataFrame.unionByName, parts)
            if together:
                parts = partitions_for(self.spark, sum(self._rows(self._month(before, m)) for m in due))
                table = together(table, [m for m in months if m not in due], parts)
            (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN)
             .parquet(self.path(stage)))
            self.fs.write_text(f"{self.path(stage)}/_SCHEMA", table.schema.json())
            written = self.read(stage).filter(F.col(MONTH_COLUMN).isin(due)).groupBy(MONTH_COLUMN).count().collect()
            counts = dict(map(tuple, written))
            for m in due:
                self.fs.write_text(self._month(stage, m), json.dumps({"rows": counts.get(m, 0)}))
            log.info("stage %s wrote %s", stage, counts)
        return StageResult(stage, sum(self._rows(self._month(stage, m)) for m in months), not due)

    def run(self) -> list[StageResult]:
        results = [self._land(), self._run("ingest_weather_hourly", "weather_fetches", ingest_weather_hourly)]
        weather = self.read("ingest_weather_hourly")
        results += [
            self._run_months("clean_trips", "ingest_trip_months", lambda trips: clean_trips(trips, self.cleaning)),
            self._run_months("transform_trips", "clean_trips",
                             lambda trips: transform_trips(trips, self.tables.zone_lookup), sources=["zone_lookup"]),
            self._run_months("blend_weather", "transform_trips", lambda trips: blend_weather(trips, weather),
                             inputs=["ingest_weather_hourly"]),
            self._run("build_dim_zones", "zone_lookup", lambda zones: build_dim_zones(zones).orderBy("zone_id").coalesce(1)),
            self._run_months("build_fact_trips", "blend_weather", lambda trips: trips, together=self._number),
            self._run_months("build_fact_trips_weather", "build_fact_trips",
                             lambda fact: blend_weather(fact, weather).select(*FACT_TRIP_WEATHER_COLUMNS),
                             inputs=["ingest_weather_hourly"], together=self._in_pickup_order)]
        landed, cleaned = results[0].rows_out, results[2].rows_out
        log.info("cleaning removed %d of %d rows (%.2f%%)", landed - cleaned, landed,
                 100.0 * (landed - cleaned) / landed if landed else 0.0)
        return results

    def _land(self) -> StageResult:
        """Land the months that are not there yet."""
        stage = "ingest_trip_months"
        report = land_trip_table(self.spark, self.tables.trip_records, self.path(stage))
        log.info("rows landed by month: %s, %d in total; not landed: %s", report.landed, report.total, report.unreadable)
        if not report.landed and self.fs.exists(self._marker(stage)):
            return StageResult(stage, self._rows(self._marker(stage)), True)
        rows = read_landed(self.spark, self.path(stage)).count()
        self.fs.write_text(self._marker(stage), json.dumps({"rows": rows}))
        return StageResult(stage, rows, False)

    def _number(self, trips: DataFrame, kept_months: list[str], parts: int) -> DataFrame:
        """Trip ids for new months, after the last id of the months that stay as they are.

        They follow the months, then pickup time, so a stop between two months leaves no gap.
        """
        last = 0
        if kept_months:
            last = self.read("build_fact_trips").filter(F.col(MONTH_COLUMN).isin(kept_months)).agg(F.max("trip_id")).first()[0] or 0
        numbered = assign_dense_ids(trips, [MONTH_COLUMN, *ID_ORDER], num_partitions=parts,
                                    steps=[MONTH_COLUMN, "pickup_hour_key"])
        return (numbered.withColumn("trip_id", F.col("trip_id") + F.lit(last).cast("bigint"))
                .select(*FACT_TRIP_COLUMNS, MONTH_COLUMN))

    @staticmethod
    def _in_pickup_order(trips: DataFrame, *_) -> DataFrame:
        """The fact it is made from is stored in this order, so rows have to be sorted within their task only."""
        return trips.sortWithinPartitions(MONTH_COLUMN, "pickup_datetime", "trip_id")

    def report(self, results: list[StageResult]) -> DataFrame:
        rows = [(STAGES.index(r.stage) + 1, r.stage, r.rows_out) for r in results]
        return self.spark.createDataFrame(rows, "stage_order int, stage string, rows_out bigint").orderBy("stage_order")


def refresh_trip_warehouse(spark: SparkSession, tables: TripTables, output_root: str) -> DataFrame:
    refresh = WarehouseRefresh(spark, tables, output_root)
    return refresh.report(refresh.run())


class ArrivedTables(TripTables):
    """The raw tables as they are when only some monthly trip files have arrived."""

    def __init__(self, tables: TripTables, months: list[str]):
        super().__init__(tables.spark, tables.folder)
        self.trip_records = tables.trip_records.filter(F.col("source_month").isin(months))


def refresh_new_months(spark: SparkSession, tables: TripTables, output_root: str) -> DataFrame:
    """Refresh one warehouse after each monthly file arrives, and once more with nothing new.

    One row per run and stage with the rows of the stage's table after that run.
    """
    months = sorted(r[0] for r in tables.trip_records.select("source_month").distinct().collect() if r[0])
    rows = []
    for run, month in enumerate([*months, None], 1):
        results = WarehouseRefresh(spark, ArrivedTables(tables, months[:run]), output_root).run()
        rows += [(run, month, STAGES.index(r.stage) + 1, r.stage, r.rows_out) for r in results]
    return spark.createDataFrame(rows, "run int, new_month string, stage_order int, stage string, rows_out bigint")


# Reference SQL (DuckDB dialect) of the per-month landing report over the raw trip table, for tests.
MONTH_LANDING_REPORT_SQL = """
WITH flagged AS (
  SELECT source_month, tpep_pickup_datetime,
         COALESCE(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
           AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
           AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL
           AND fare_amount > 0 AND trip_distance > 0 AND tip_amount >= 0 AND total_amount > 0
           AND passenger_count > 0 AND passenger_count <= 6 AND tpep_dropoff_datetime > tpep_pickup_datetime
           AND tpep_pickup_datetime >= TIMESTAMP '2025-09-01' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
           AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) <= 18000000000
           AND trip_distance <= 100 AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, false)
           AS kept
  FROM trip_records
)
SELECT source_month, count(*) AS rows_landed, count(*) FILTER (WHERE kept) AS rows_clean,
       round((count(*) - count(*) FILTER (WHERE kept)) * 100.0 / count(*) * 100) / 100 AS removed_pct,
       count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS late_rows
FROM flagged GROUP BY 1 ORDER BY 1"""
