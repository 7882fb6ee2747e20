"""The tables that dashboard pages read: versions side by side, and one small record of which ones are current.

A table is written to a folder of its own and never changed. A release is a
numbered record that names the current folder of each table; it appears in one
step, by renaming a finished file. Readers take the newest record and keep reading
its folders, so they see all tables before a refresh or all after it, and a
refresh that fails halfway is never seen. Old versions stay until someone who
knows their readers removes them; ``unused`` lists them.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripspark.plans.refresh import TableFiles

log = logging.getLogger(__name__)

FACT, WEATHER_FACT, SEGMENTED = "fact_trips", "fact_trips_with_weather", "segmented_trips"
# Tables that can serve a page, the one it shows best with first.
PAGE_TABLES = {
    "overview": [FACT],
    "spatial": [FACT],
    "temporal": [WEATHER_FACT, FACT],
    "weather": [WEATHER_FACT],
    "segmentation": [SEGMENTED],
}


class PageTables:
    """Published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), TableFiles(spark)

    def _releases(self) -> list[int]:
        folder = f"{self.root}/releases"
        if not self.files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self.files.fs(folder).listStatus(self.files._path(folder))]
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def current(self) -> dict[str, str]:
        """The folder of each current table, all from one release."""
        releases = self._releases()
        return json.loads(self.files.read_text(f"{self.root}/releases/{releases[-1]:08d}.json")) if releases else {}

    def publish(self, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, str]:
        """Write new versions of some tables and make them all current at once; other tables stay as they are.

        If another refresh publishes in the meantime this one takes its place after
        it, on top of the tables that are current then.
        """
        written = {}
        for name, build in tables.items():
            written[name] = f"{self.root}/tables/{name}-{uuid.uuid4().hex[:12]}"
            build().write.parquet(written[name])
        draft = f"{self.root}/releases/draft-{uuid.uuid4().hex[:12]}"
        while True:
            number = max(self._releases(), default=0) + 1
            release = self.current() | written
            self.files.write_text(draft, json.dumps(release))
            target = f"{self.root}/releases/{number:08d}.json"
            # Renaming does not replace a file, so of two refreshes that pick one number only one succeeds.
            if not self.files.exists(target) and self.files.fs(draft).rename(self.files._path(draft), self.files._path(target)):
                log.info("release %d: %s", number, release)
                return release

    def for_page(self, page: str, tables: dict[str, str] | None = None) -> tuple[str, DataFrame] | None:
        """The best current table for a page and its name; None if no stored table can serve it.

        Pass ``tables`` (from ``current``) to read several pages from one release.
        """
        stored = self.current() if tables is None else tables
        name = next((name for name in PAGE_TABLES[page] if name in stored), None)
        return (name, self.spark.read.parquet(stored[name])) if name else None

    def unused(self) -> list[str]:
        """Table folders that the newest release does not name: old versions, and leftovers of failed refreshes."""
        folder = f"{self.root}/tables"
        if not self.files.exists(folder):
            return []
        used = {path.rpartition("/")[2] for path in self.current().values()}
        names = [status.getPath().getName() for status in self.files.fs(folder).listStatus(self.files._path(folder))]
        return sorted(f"{folder}/{name}" for name in names if name not in used)


def served_tables(pages: PageTables, state: int) -> list[tuple[int, str, str | None, int | None]]:
    """What each page reads at the moment: state, page, table and its number of rows."""
    stored, rows = pages.current(), []
    for page in PAGE_TABLES:
        found = pages.for_page(page, stored)
        rows.append((state, page, found[0], found[1].count()) if found else (state, page, None, None))
    return rows


def publish_page_tables(pages: PageTables, first: dict[str, Callable[[], DataFrame]],
                        refreshed: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Publish tables one by one, then replace all at once; per state and page the table it read and its rows."""
    rows = served_tables(pages, 0)
    for state, (name, build) in enumerate(first.items(), 1):
        pages.publish({name: build})
        rows += served_tables(pages, state)
    pages.publish(refreshed)
    rows += served_tables(pages, len(first) + 1)
    return pages.spark.createDataFrame(rows, "state int, page string, source_table string, rows_served bigint")
