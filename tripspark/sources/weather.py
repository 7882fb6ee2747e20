"""Hourly weather documents -> one row per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six hourly measures carried from the documents, in output order.
WEATHER_MEASURES = ["temperature_2m", "apparent_temperature", "precipitation", "snowfall",
                    "windspeed_10m", "weathercode"]
HOUR_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def hourly_rows(fetches: DataFrame) -> DataFrame:
    """Every (document, hour) element: element i of ``hourly.time`` with element i of each measure."""
    zipped = F.arrays_zip(F.col("hourly.time").alias("label"),
                          *[F.col(f"hourly.{m}").alias(m) for m in WEATHER_MEASURES])
    label = F.col("label")
    parsed = F.when(label.rlike(HOUR_LABEL_PATTERN),
                    F.expr("try_cast(replace(label, 'T', ' ') AS TIMESTAMP_NTZ)"))
    return (fetches.select("fetch_id", "fetched_at", F.inline(zipped))
            .select("fetch_id", "fetched_at", parsed.alias("datetime"), *WEATHER_MEASURES)
            .filter(F.col("datetime").isNotNull()))


def ingest_weather_hourly(fetches: DataFrame) -> DataFrame:
    """One row per distinct hour across all documents.

    When documents overlap, the hour's values come from the latest fetch
    (``fetched_at``, ties to the higher ``fetch_id``). This is a grouped
    ``max_by``, so overlapping hours are resolved with a partial aggregate
    rather than a sort of every element.
    """
    rows = hourly_rows(fetches)
    latest = F.max_by(F.struct(*WEATHER_MEASURES), F.struct("fetched_at", "fetch_id"))
    return (rows.groupBy("datetime").agg(latest.alias("m"))
            .select("datetime",
                    *[F.col(f"m.{m}").cast("int" if m == "weathercode" else "double").alias(m)
                      for m in WEATHER_MEASURES]))
