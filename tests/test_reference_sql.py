"""Each job with reference SQL gives the same rows as DuckDB over the same sample tables."""

import pytest

from frames import assert_same_rows, duck_connection
from tripspark import jobs
from tripspark.operators import clean, stats
from tripspark.plans import dashboard, demand, explore, geo, insights, refresh, segments, warehouse

CASES = {
    "clean_trips": warehouse.CLEANED_TRIPS_SQL,
    "transform_trips": warehouse.TRANSFORMED_TRIPS_SQL,
    "ingest_weather_hourly": warehouse.WEATHER_HOURLY_SQL,
    "blend_weather": warehouse.BLENDED_TRIPS_SQL,
    "build_dim_zones": warehouse.DIM_ZONES_SQL,
    "behavior_kpis": dashboard.BEHAVIOR_KPIS_SQL,
    "borough_mobility_distribution": dashboard.BOROUGH_MOBILITY_DISTRIBUTION_SQL,
    "zone_behavior_intensity": dashboard.ZONE_BEHAVIOR_INTENSITY_SQL,
    "top_pickup_zones": dashboard.TOP_PICKUP_ZONES_SQL,
    "zone_tip_behavior": dashboard.ZONE_TIP_BEHAVIOR_SQL,
    "airport_corridor_behavior": dashboard.AIRPORT_CORRIDOR_BEHAVIOR_SQL,
    "hourly_mobility_trends": dashboard.HOURLY_MOBILITY_TRENDS_SQL,
    "rush_hour_comparison": dashboard.RUSH_HOUR_COMPARISON_SQL,
    "weather_behavior_comparison": dashboard.WEATHER_BEHAVIOR_COMPARISON_SQL,
    "weather_tip_behavior": dashboard.WEATHER_TIP_BEHAVIOR_SQL,
    "filter_options": dashboard.FILTER_OPTIONS_SQL,
    "borough_flow_matrix": dashboard.BOROUGH_FLOW_MATRIX_SQL,
    "explore_hourly_trips": explore.EXPLORE_HOURLY_TRIPS_SQL,
    "explore_borough_trips": explore.EXPLORE_BOROUGH_TRIPS_SQL,
    "explore_top10_zones": explore.EXPLORE_TOP10_ZONES_SQL,
    "explore_tip_by_borough": explore.EXPLORE_TIP_BY_BOROUGH_SQL,
    "explore_time_of_day": explore.EXPLORE_TIME_OF_DAY_SQL,
    "explore_rush_split": explore.EXPLORE_RUSH_SPLIT_SQL,
    "zone_map_stats": explore.ZONE_MAP_STATS_SQL,
    "segment_profile": segments.SEGMENT_PROFILE_SQL,
    "segment_borough_mix": segments.SEGMENT_BOROUGH_MIX_SQL,
    "segment_hourly_pattern": segments.SEGMENT_HOURLY_PATTERN_SQL,
    "segment_weather_pattern": segments.SEGMENT_WEATHER_PATTERN_SQL,
    "segment_zone_dominance": segments.SEGMENT_ZONE_DOMINANCE_SQL,
    "cluster_profile": segments.CLUSTER_PROFILE_SQL,
    "zone_cluster_counts": segments.ZONE_CLUSTER_COUNTS_SQL,
    "segment_options": segments.SEGMENT_OPTIONS_SQL,
    "month_landing_report": refresh.MONTH_LANDING_REPORT_SQL,
    "clean_audit": clean.CLEAN_AUDIT_SQL,
    "null_counts": stats.NULL_COUNTS_SQL,
    "duplicate_row_count": stats.DUPLICATE_ROW_COUNT_SQL,
    "value_counts": stats.VALUE_COUNTS_SQL,
    "numeric_describe": stats.NUMERIC_DESCRIBE_SQL,
    "box_summary": stats.BOX_SUMMARY_SQL,
    "zone_gini": insights.ZONE_GINI_SQL,
    "hotspot_zone": insights.HOTSPOT_ZONE_SQL,
    "volume_tip_contrast": insights.VOLUME_TIP_CONTRAST_SQL,
    "borough_concentration": insights.BOROUGH_CONCENTRATION_SQL,
    "peak_trough_hour": insights.PEAK_TROUGH_HOUR_SQL,
    "weather_lift_vs_clear": insights.WEATHER_LIFT_VS_CLEAR_SQL,
    "weather_tip_extremes": insights.WEATHER_TIP_EXTREMES_SQL,
    "rush_deltas": insights.RUSH_DELTAS_SQL,
    "segment_kpis": segments.SEGMENT_KPIS_SQL,
    "segment_ranges": segments.SEGMENT_RANGES_SQL,
    "segment_behavior_class": segments.SEGMENT_BEHAVIOR_CLASS_SQL,
    "metric_value_range": geo.METRIC_VALUE_RANGE_SQL,
    "weather_match_audit": warehouse.WEATHER_MATCH_AUDIT_SQL,
    "fixed_bin_histogram": stats.FIXED_BIN_HISTOGRAM_SQL,
    "tip_anomaly_zone": insights.TIP_ANOMALY_ZONE_SQL,
    "tip_contrast_zones": insights.TIP_CONTRAST_ZONES_SQL,
    "segment_metric_long": segments.SEGMENT_METRIC_LONG_SQL,
    "zones_missing_polygon": geo.ZONES_MISSING_POLYGON_SQL,
    "zone_weather_demand": demand.ZONE_WEATHER_DEMAND_SQL,
    "weather_route_shift": demand.WEATHER_ROUTE_SHIFT_SQL,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, duck, sf001, name):
    want = duck.execute(CASES[name]).df()
    assert_same_rows(getattr(jobs, name)(spark, sf001), want)
