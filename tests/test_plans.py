"""Plan shape: small dimensions are broadcast, filters reach the scan, no Python on the trip path."""

from tripspark import jobs
from tripspark.plans import dashboard


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dashboard_query_plan(spark, sf001):
    plan = plan_text(dashboard.zone_tip_behavior(jobs.warehouse(spark, sf001).trips()))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThan(fare_amount,0.0)" in plan and "GreaterThan(total_amount,0.0)" in plan
    assert "TakeOrderedAndProject" in plan


def test_kpis_read_only_needed_columns(spark, sf001):
    plan = plan_text(dashboard.behavior_kpis(jobs.warehouse(spark, sf001).trips()))
    scans = plan.split("Scan parquet")
    trip_scan = [s for s in scans if "trip_records" in s][0]
    schema = [line for line in trip_scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "VendorID" not in schema and "extra" not in schema and "source_month" not in schema


def test_jobs_read_the_stored_trips_alone(spark, sf001):
    plan = plan_text(jobs.zone_tip_behavior(spark, sf001))
    assert "Join" not in plan and "trip_records" not in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(schema) == 1 and "fare_amount" not in schema[0] and "tip_rate_pct" in schema[0]
