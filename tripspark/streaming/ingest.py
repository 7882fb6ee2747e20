"""Incremental trip landing as a Structured Streaming job.

Monthly trip files dropped into a folder are picked up as they arrive and
appended to the landed table exactly once. The file source records which
files it has read in the query's checkpoint, and the file sink commits each
micro-batch in its own metadata log, so a stop at any point followed by a
restart neither repeats nor loses a file. ``availableNow`` processes what is
there and stops, which suits a scheduled (e.g. daily) run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripspark.sources.trips import LANDED_TRIP_COLUMNS, LANDED_TRIP_SCHEMA, MONTH_COLUMN, conform_raw


@dataclass
class StreamRun:
    batches: int
    rows: int


def trip_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Arriving trip files as a stream of raw rows (the ten columns and source_month)."""
    return (spark.readStream.schema(LANDED_TRIP_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def land_trip_stream(spark: SparkSession, source_dir: str, landed_path: str, checkpoint_location: str,
                     max_files_per_trigger: int = 1) -> StreamRun:
    """Append every not-yet-seen file in ``source_dir`` to ``landed_path`` and stop."""
    rows = conform_raw(trip_file_stream(spark, source_dir, max_files_per_trigger))
    query = (rows.writeStream.format("parquet")
             .option("path", landed_path)
             .option("checkpointLocation", checkpoint_location)
             .partitionBy(MONTH_COLUMN)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p.get("numInputRows") is not None]
    return StreamRun(batches=len([p for p in progress if p["numInputRows"] > 0]),
                     rows=sum(p["numInputRows"] for p in progress))


def read_landed_stream_output(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table as committed by the stream's sink (its metadata log hides partial files)."""
    return spark.read.schema(LANDED_TRIP_SCHEMA).parquet(landed_path).select(*LANDED_TRIP_COLUMNS)
