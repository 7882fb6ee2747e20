"""Stage tables that are written once and read back by every job of the session that needs them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripspark.plans.refresh import TableFiles
from tripspark.session import scratch_path
from tripspark.sources.tables import TripTables

log = logging.getLogger(__name__)
SOURCES = ["trip_records", "zone_lookup", "weather_fetches"]

_written: dict[tuple, str] = {}


def stored_path(tables: TripTables, name: str, build: Callable[[str], None]) -> str:
    """The path of what ``build`` writes from the source tables.

    It is called when the session first asks for ``name``, and again, with a new
    path, once a source table has changed.
    """
    spark = tables.spark
    files = TableFiles(spark)
    paths = [tables.path(source) for source in SOURCES]
    versions = tuple(files.newest(path) if files.exists(path) else None for path in paths)
    key = (spark.sparkContext.applicationId, tables.folder, name, versions)
    path = _written.get(key)
    if path is None or not files.exists(path):
        path = scratch_path(spark, name)
        build(path)
        _written[key] = path
    return path


def stored_stage(tables: TripTables, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a stage, read from its files (see ``stored_path``).

    Readers then prune columns and push filters into its scan, and the fact's
    ids are not sorted anew for each of them.
    """
    def write(path: str) -> None:
        build().write.parquet(path)
        log.info("%s: %d rows written", stage, tables.spark.read.parquet(path).count())

    return tables.spark.read.parquet(stored_path(tables, stage, write))
