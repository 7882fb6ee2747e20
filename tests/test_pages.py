"""Pages read whole releases of the best stored tables, also while they are replaced."""

import pytest

from tripspark import jobs
from tripspark.plans import modeling
from tripspark.plans.pages import FACT, SEGMENTED, WEATHER_FACT, PageTables


def test_readers_see_old_or_new_tables_but_no_mix(spark, tmp_path):
    pages = PageTables(spark, str(tmp_path))
    assert pages.current() == {} and pages.for_page("overview") is None and pages.unused() == []
    pages.publish({FACT: lambda: spark.range(3)})
    assert pages.for_page("temporal")[0] == FACT and pages.for_page("weather") is None
    pages.publish({WEATHER_FACT: lambda: spark.range(3)})
    before = pages.current()
    open_table = pages.for_page("temporal", before)[1]

    def look_and_build():
        assert pages.current() == before  # the first table of the refresh is written, but nobody sees it yet
        return spark.range(5)

    pages.publish({FACT: lambda: spark.range(5), WEATHER_FACT: look_and_build})
    assert open_table.count() == 3  # its version is still there
    assert [pages.for_page(page)[1].count() for page in ("overview", "temporal")] == [5, 5]
    assert sorted(pages.unused()) == sorted(before.values())


def test_a_failed_refresh_changes_nothing(spark, tmp_path):
    pages = PageTables(spark, str(tmp_path))
    pages.publish({FACT: lambda: spark.range(2)})
    before = pages.current()

    def fail():
        raise OSError("made up: the disk is full")

    with pytest.raises(OSError):
        pages.publish({FACT: lambda: spark.range(9), SEGMENTED: fail})
    assert pages.current() == before and pages.for_page("overview")[1].count() == 2 and len(pages.unused()) == 1


def test_pages_of_the_trip_tables(spark, sf0001):
    rows = {(row.state, row.page): (row.source_table, row.rows_served) for row in jobs.publish_page_tables(spark, sf0001).collect()}
    assert len(rows) == 25 and all(rows[0, page] == (None, None) for _, page in rows)
    assert [rows[state, "temporal"][0] for state in range(1, 5)] == [FACT, WEATHER_FACT, WEATHER_FACT, WEATHER_FACT]
    trips = jobs.build_fact_trips_weather(spark, sf0001)
    assert rows[4, "overview"] == (FACT, trips.count()) and rows[3, "overview"][1] < trips.count()
    assert rows[2, "segmentation"] == (None, None) and rows[3, "segmentation"][0] == SEGMENTED


def test_the_sample_of_a_segment_table_is_drawn_once(spark, sf0001):
    segmented = modeling.segment_trips(jobs.build_fact_trips_weather(spark, sf0001), cap=40, floor=20)
    assert segmented.count() and all("segment-sample" in path for path in segmented.inputFiles())
