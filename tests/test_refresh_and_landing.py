"""Landing and the stage chain: reruns add nothing, resumed runs end with the same tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tripspark.plans.refresh import STAGES, WarehouseRefresh, month_landing_report
from tripspark.sources.tables import TripTables
from tripspark.sources.trips import land_trip_table, landed_months, read_landed
from tripspark.streaming.ingest import land_trip_stream, read_landed_stream_output


def test_landing_twice_adds_nothing(spark, sf0001):
    trips = TripTables(spark, sf0001).trip_records
    out = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "landed")
    first = land_trip_table(spark, trips, out)
    second = land_trip_table(spark, trips, out)
    assert sorted(second.skipped_existing) == sorted(first.landed) and not second.landed
    assert read_landed(spark, out).count() == trips.count()
    assert landed_months(spark, out) == set(first.landed)


def test_refresh_resumes_without_redoing_finished_stages(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="refresh-test-"), "warehouse")
    tables = TripTables(spark, sf0001)
    first = WarehouseRefresh(spark, tables, root).run()
    assert [r.stage for r in first] == STAGES and not any(r.skipped for r in first)
    counts = {r.stage: r.rows_out for r in first}
    assert counts["blend_weather"] == counts["transform_trips"] == counts["clean_trips"]
    assert counts["build_fact_trips"] == counts["build_fact_trips_weather"] == counts["clean_trips"]
    second = WarehouseRefresh(spark, tables, root).run()
    assert all(r.skipped for r in second) and {r.stage: r.rows_out for r in second} == counts
    fact = spark.read.parquet(f"{root}/build_fact_trips")
    ids = fact.agg(F.min("trip_id"), F.max("trip_id"), F.countDistinct("trip_id")).first()
    assert tuple(ids) == (1, counts["build_fact_trips"], counts["build_fact_trips"])
    both = spark.read.parquet(f"{root}/build_fact_trips_weather").select("trip_id", "pickup_datetime")
    assert both.join(fact.select("trip_id", "pickup_datetime"), ["trip_id", "pickup_datetime"]).count() == ids[2]


def test_month_report_adds_up(spark, sf0001):
    raw = TripTables(spark, sf0001).trip_records
    rep = month_landing_report(raw).collect()
    assert sum(r.rows_landed for r in rep) == raw.count()
    assert all(0 <= r.rows_clean <= r.rows_landed for r in rep)


def test_stream_restart_neither_repeats_nor_loses(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-test-")
    trips = TripTables(spark, sf0001).trip_records
    months = sorted(r[0] for r in trips.select("source_month").distinct().collect())
    incoming = os.path.join(root, "incoming")
    for i, m in enumerate(months):
        trips.filter(F.col("source_month") == m).coalesce(1).write.parquet(os.path.join(root, "staging", m))
        part = [f for f in os.listdir(os.path.join(root, "staging", m)) if f.startswith("part-")][0]
        os.makedirs(incoming, exist_ok=True)
        os.rename(os.path.join(root, "staging", m, part), os.path.join(incoming, f"trips-{m}.parquet"))
        if i in (0, len(months) - 1):
            land_trip_stream(spark, incoming, os.path.join(root, "landed"), os.path.join(root, "ckpt"))
    again = land_trip_stream(spark, incoming, os.path.join(root, "landed"), os.path.join(root, "ckpt"))
    assert again.rows == 0
    landed = read_landed_stream_output(spark, os.path.join(root, "landed"))
    assert landed.count() == trips.count()
    assert landed.exceptAll(trips.select(*landed.columns)).count() == 0


def test_resolver_skips_tables_missing_columns(spark, sf0001):
    from tripspark.sources.tables import resolve_table
    root = tempfile.mkdtemp(prefix="resolve-test-")
    spark.createDataFrame([(1, 2.0)], "trip_id bigint, tip_rate_pct double").write.parquet(f"{root}/base")
    spark.createDataFrame([(1, 2.0, 0)], "trip_id bigint, tip_rate_pct double, cluster_id int") \
        .write.parquet(f"{root}/segmented")
    got = resolve_table(spark, [f"{root}/missing", f"{root}/base", f"{root}/segmented"], ["cluster_id"])
    assert "cluster_id" in got.columns
    assert resolve_table(spark, [f"{root}/base", f"{root}/segmented"], ["tip_rate_pct"]).columns == \
        ["trip_id", "tip_rate_pct"]


def test_unreadable_month_is_skipped_and_reported(spark, sf0001):
    from tripspark.sources.trips import land_trip_months
    root = tempfile.mkdtemp(prefix="months-test-")
    trips = TripTables(spark, sf0001).trip_records
    good = f"{root}/good"
    trips.filter(F.col("source_month") == "2025-09").write.parquet(good)
    bad = os.path.join(root, "bad.parquet")
    with open(bad, "w") as fh:
        fh.write("made-up corrupt file for the test, not Parquet")
    report = land_trip_months(spark, {"2025-09": good, "2025-10": bad}, f"{root}/landed")
    assert list(report.landed) == ["2025-09"] and "2025-10" in report.unreadable
    again = land_trip_months(spark, {"2025-09": good}, f"{root}/landed")
    assert again.skipped_existing == ["2025-09"] and not again.landed


def test_larger_months_are_sorted_in_more_partitions(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("tripspark.operators.ids.PARTITION_ROWS", 100)
    refresh = WarehouseRefresh(spark, TripTables(spark, sf0001), str(tmp_path))
    refresh.run()
    fact = refresh.read("build_fact_trips_weather")
    assert len(fact.inputFiles()) >= fact.count() // 100
