"""Runnable jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read
``{folder}/trip_records.parquet``, ``zone_lookup``, ``weather_fetches``,
``zone_shapes`` and ``dashboard_requests`` and build everything else from them
with the library's operators, using the default dashboard filter and the
documented default parameters.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripspark.operators import stats
from tripspark.operators.clean import clean_audit as _clean_audit
from tripspark.operators.filters import DEFAULT_FILTER
from tripspark.plans import dashboard, explore, insights, modeling, segments
from tripspark.plans.stored import stored_path, stored_stage
from tripspark.plans.warehouse import Warehouse
from tripspark.session import scratch_path
from tripspark.sources.tables import TripTables

log = logging.getLogger(__name__)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(TripTables(spark, folder))


def stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its weather, without a trip id: the stored table that all pages and statistics read."""
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "blend_weather", wh.blended)


# --- warehouse stages -------------------------------------------------------------------------

def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trip table; the log tells how many rows cleaning removed."""
    wh = warehouse(spark, folder)
    cleaned = stored_stage(wh.tables, "clean_trips", wh.cleaned)
    before, after = wh.raw().count(), cleaned.count()
    log.info("cleaning kept %d of %d rows, %.2f%% removed", after, before, 100 * (before - after) / max(before, 1))
    return cleaned


def clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_audit(warehouse(spark, folder).raw())


def transform_trips(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "transform_trips", wh.transformed)


def ingest_weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "ingest_weather_hourly", wh.weather_hourly)


def blend_weather(spark: SparkSession, folder: str) -> DataFrame:
    return stored_trips(spark, folder)


def build_dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "build_dim_zones", lambda: wh.dim_zones().orderBy("zone_id")).orderBy("zone_id")


def build_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "build_fact_trips", wh.fact_trips)


def build_fact_trips_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather trip fact, stored in pickup order."""
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "build_fact_trips_weather", wh.fact_trips_weather)


def trip_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its id, measures and calendar features, but without zone names and weather.

    This is what jobs that need trip ids store; names and weather are joined to it where they are needed.
    """
    wh = warehouse(spark, folder)
    return stored_stage(wh.tables, "numbered_trips", wh.numbered)


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the weather trip fact for jobs that need trip ids, from the stored numbered trips."""
    wh = warehouse(spark, folder)
    return wh.fact_trips_weather(wh.completed(trip_measures(spark, folder)))


def weather_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.operators.blend import weather_match_audit as audit
    wh = warehouse(spark, folder)
    return audit(wh.blended(), wh.weather_hourly())


def filter_trips(spark: SparkSession, folder: str) -> DataFrame:
    kept = dashboard.filter_trips(trip_fact(spark, folder), DEFAULT_FILTER, use_weather=True)
    return modeling.with_listed_first(kept, ["trip_id", "pickup_borough", "pickup_hour", "pickup_day_of_week",
                                             "is_rush_hour", "is_weekend", "weather_category"])


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.option_values(stored_trips(spark, folder))


# --- dashboard queries ------------------------------------------------------------------------

def behavior_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.behavior_kpis(stored_trips(spark, folder))


def borough_mobility_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.borough_mobility_distribution(stored_trips(spark, folder))


def zone_behavior_intensity(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.zone_behavior_intensity(stored_trips(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_pickup_zones(stored_trips(spark, folder))


def zone_tip_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.zone_tip_behavior(stored_trips(spark, folder))


def airport_corridor_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.airport_corridor_behavior(stored_trips(spark, folder))


def hourly_mobility_trends(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.hourly_mobility_trends(stored_trips(spark, folder))


def rush_hour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rush_hour_comparison(stored_trips(spark, folder))


def weather_behavior_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.weather_behavior_comparison(stored_trips(spark, folder))


def weather_tip_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.weather_tip_behavior(stored_trips(spark, folder))


# --- insight metrics --------------------------------------------------------------------------

def borough_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return insights.borough_concentration(borough_mobility_distribution(spark, folder))


def peak_trough_hour(spark: SparkSession, folder: str) -> DataFrame:
    return insights.peak_trough_hour(hourly_mobility_trends(spark, folder))


def tip_anomaly_zone(spark: SparkSession, folder: str) -> DataFrame:
    return insights.tip_anomaly_zone(zone_tip_behavior(spark, folder))


def weather_lift_vs_clear(spark: SparkSession, folder: str) -> DataFrame:
    kept = DEFAULT_FILTER.apply(stored_trips(spark, folder), use_weather=True)
    return insights.weather_lift_vs_clear(kept)


def rush_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return insights.rush_deltas(rush_hour_comparison(spark, folder))


def hotspot_zone(spark: SparkSession, folder: str) -> DataFrame:
    return insights.hotspot_zone(zone_behavior_intensity(spark, folder))


def zone_gini(spark: SparkSession, folder: str) -> DataFrame:
    return insights.zone_gini(zone_behavior_intensity(spark, folder))


def tip_contrast_zones(spark: SparkSession, folder: str) -> DataFrame:
    return insights.tip_contrast_zones(zone_tip_behavior(spark, folder))


def volume_tip_contrast(spark: SparkSession, folder: str) -> DataFrame:
    return insights.volume_tip_contrast(zone_behavior_intensity(spark, folder))


def weather_tip_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return insights.weather_tip_extremes(weather_tip_behavior(spark, folder))


# --- exploration ------------------------------------------------------------------------------

def explore_hourly_trips(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_hourly_trips(stored_trips(spark, folder))


def explore_borough_trips(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_borough_trips(stored_trips(spark, folder))


def explore_top10_zones(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_top10_zones(stored_trips(spark, folder))


def explore_tip_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_tip_by_borough(stored_trips(spark, folder))


def explore_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_time_of_day(stored_trips(spark, folder))


def explore_rush_split(spark: SparkSession, folder: str) -> DataFrame:
    return explore.explore_rush_split(stored_trips(spark, folder))


def zone_map_stats(spark: SparkSession, folder: str) -> DataFrame:
    return explore.zone_map_stats(stored_trips(spark, folder))


def explore_tip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    fact = trip_fact(spark, folder)
    return explore.explore_tip_distribution(fact, key_cols=["trip_id"])


# --- segments (rule-based distance bands as cluster ids) ---------------------------------------

def _segmented(spark: SparkSession, folder: str) -> DataFrame:
    return segments.distance_band_segments(stored_trips(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_profile(_segmented(spark, folder))


def segment_borough_mix(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_borough_mix(_segmented(spark, folder))


def segment_hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_hourly_pattern(_segmented(spark, folder))


def segment_weather_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_weather_pattern(_segmented(spark, folder))


def segment_zone_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_zone_dominance(_segmented(spark, folder))


def segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_kpis(segment_profile(spark, folder))


def segment_options(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_options(_segmented(spark, folder))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cluster_profile(_segmented(spark, folder))


def zone_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    return segments.zone_cluster_counts(_segmented(spark, folder))


def segment_signatures(spark: SparkSession, folder: str) -> DataFrame:
    seg = _segmented(spark, folder)
    return segments.segment_signatures(segments.segment_borough_mix(seg), segments.segment_weather_pattern(seg),
                                       segments.segment_hourly_pattern(seg))


def segment_metric_long(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_metric_long(segment_profile(spark, folder))


def segment_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_ranges(segment_profile(spark, folder))


def segment_behavior_class(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_behavior_class(segment_profile(spark, folder))


def label_segments(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.functions.categories import distance_band_cluster
    fact = trip_fact(spark, folder)
    labelled = segments.label_segments(fact.withColumn("cluster_id", distance_band_cluster("trip_distance")))
    output = scratch_path(spark, "segmented-trips")
    modeling.with_listed_first(labelled, ["trip_id", "cluster_id", "customer_segment"]).write.parquet(output)
    return spark.read.parquet(output)


# --- profiling --------------------------------------------------------------------------------

def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.null_counts(warehouse(spark, folder).raw())


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return stats.duplicate_row_count(warehouse(spark, folder).raw())


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.value_counts(stored_trips(spark, folder))


def numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    return stats.numeric_describe(stored_trips(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_summary(stored_trips(spark, folder))


def fixed_bin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.fixed_bin_histogram(stored_trips(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(stored_trips(spark, folder))


def strong_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.strong_correlation_pairs(stored_trips(spark, folder))


# --- samples, features, models ----------------------------------------------------------------

def bounds_filter(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.bounds_filter(trip_fact(spark, folder))


def iqr_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.iqr_outlier_filter(trip_fact(spark, folder))


def clip_extreme_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip, with the measures limited to the range between their 1st and 99th percentile."""
    return modeling.clip_extreme_values(trip_fact(spark, folder))


def capped_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.capped_stratified_sample(trip_fact(spark, folder))


def proportional_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.proportional_stratified_sample(trip_fact(spark, folder))


def systematic_sample(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.systematic_sample(trip_fact(spark, folder))


def fixed_size_sample(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.fixed_size_sample(trip_fact(spark, folder))


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.operators.features import cluster_features as features
    return features(trip_measures(spark, folder))


def cyclic_hour_encoding(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.operators.features import cyclic_hour_encoding as encode
    return encode(trip_measures(spark, folder))


def final_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.final_feature_scaling(trip_fact(spark, folder))


def final_feature_correlation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.final_feature_correlation_ranking(stored_trips(spark, folder))


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.pca_explained_variance(trip_fact(spark, folder))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.pca_projection(trip_measures(spark, folder))


def davies_bouldin_index(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.davies_bouldin_index(modeling.banded_features(trip_measures(spark, folder)))


def calinski_harabasz_index(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.calinski_harabasz_index(modeling.banded_features(trip_measures(spark, folder)))


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.silhouette_score(modeling.banded_features(trip_measures(spark, folder)))


def _segment_model(spark: SparkSession, folder: str) -> str:
    """The folder of the three-cluster model of all trips: ``model`` and, labelled while fitting it, ``trips``."""
    def build(path: str) -> None:
        labelled = modeling.fit_segment_model(trip_measures(spark, folder), f"{path}/model")
        labelled.select("trip_id", "cluster_id").write.parquet(f"{path}/trips")
        log.info("segment model: %s", spark.read.text(f"{path}/model").first()[0])

    return stored_path(TripTables(spark, folder), "segment-model", build)


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour cluster of every trip; the fitted model stays stored and can label further trips."""
    return spark.read.parquet(f"{_segment_model(spark, folder)}/trips")


def kmeans_label_all_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the segment that the stored three-cluster model gives it, written for the segment pages."""
    fact, output = trip_fact(spark, folder), scratch_path(spark, "all-trips")
    modeling.label_all_trips(fact, f"{_segment_model(spark, folder)}/model").write.parquet(output)
    labelled = spark.read.parquet(output)
    log.info("segments: %s", [r.asDict() for r in segments.cluster_profile(
        labelled.filter("cluster_id is not null")).collect()])
    return labelled


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.kmeans_k_sweep(trip_measures(spark, folder))


def gmm_soft_segments(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.gmm_soft_segments(trip_measures(spark, folder), model_path=scratch_path(spark, "mixture-model"))


def cluster_quality_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.cluster_quality_sweep(trip_fact(spark, folder))


def weather_soft_segments(spark: SparkSession, folder: str) -> DataFrame:
    """How far each trip belongs to each of five kinds of trips that weather, calendar and riders set apart."""
    return modeling.weather_soft_segments(trip_fact(spark, folder), scratch_path(spark, "soft-segments"))


def segment_fit_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """How well the customer segments fit the trips of each pickup zone, measured on every trip."""
    return modeling.segment_fit_by_zone(trip_measures(spark, folder))


def segment_trips(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.segment_trips(trip_fact(spark, folder), output_path=scratch_path(spark, "segmented-trips"))


def month_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans.refresh import month_landing_report as report
    return report(warehouse(spark, folder).raw())


def approx_tip_quantiles_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return explore.approx_tip_quantiles_by_borough(stored_trips(spark, folder))


def ingest_trip_months(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.sources.trips import land_trip_table, read_landed
    landed = scratch_path(spark, "landed-trips")
    report = land_trip_table(spark, TripTables(spark, folder).trip_records, landed)
    log.info("rows landed by month: %s, %d in total; months that were there: %s; not landed: %s", report.landed,
             report.total, report.skipped_existing, report.unreadable)
    return read_landed(spark, landed)


def refresh_trip_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans.refresh import refresh_trip_warehouse as refresh
    return refresh(spark, TripTables(spark, folder), scratch_path(spark, "warehouse"))


def refresh_new_months(spark: SparkSession, folder: str) -> DataFrame:
    """The daily refresh while monthly trip files arrive one by one: rows of every stage after each run."""
    from tripspark.plans.refresh import refresh_new_months as refresh
    return refresh(spark, TripTables(spark, folder), scratch_path(spark, "warehouse"))


# --- zone map payloads ------------------------------------------------------------------------

def load_zone_shapes(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.sources.zones import load_zone_shapes as load
    return load(TripTables(spark, folder).zone_shapes)


def zone_geo_payload(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import geo
    payload = geo.zone_geo_payload(load_zone_shapes(spark, folder), zone_behavior_intensity(spark, folder))
    geo.write_feature_collection(payload, ["zone_id", "zone", "borough", *geo.MAP_METRICS],
                                 scratch_path(spark, "zone-map"))
    return payload


def zones_missing_polygon(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import geo
    return geo.zones_missing_polygon(zone_behavior_intensity(spark, folder), load_zone_shapes(spark, folder))


def segment_map_payload(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import geo
    dominance = segments.segment_zone_dominance(_segmented(spark, folder), limit=24)
    return geo.segment_map_payload(load_zone_shapes(spark, folder), dominance)


def segment_map_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """The segment map as one GeoJSON document, for map clients that load a file rather than rows."""
    from tripspark.plans import geo
    return geo.segment_map_document(segment_map_payload(spark, folder), scratch_path(spark, "segment-map"))


def metric_value_range(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import geo
    return geo.metric_value_range(zone_behavior_intensity(spark, folder))


# --- logged dashboard requests ----------------------------------------------------------------

def dashboard_request_kpis(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import requests
    return requests.dashboard_request_kpis(TripTables(spark, folder).dashboard_requests,
                                           stored_trips(spark, folder))


def dashboard_request_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.plans import requests
    return requests.dashboard_request_top_zones(TripTables(spark, folder).dashboard_requests,
                                                stored_trips(spark, folder))


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from tripspark.operators.density import dbscan, density_report
    from tripspark.operators.features import SEGMENT_FEATURES, cluster_features
    labelled = dbscan(cluster_features(trip_measures(spark, folder)), SEGMENT_FEATURES, eps=0.05, min_pts=50)
    log.info("density clusters: %s", density_report(labelled))
    return labelled


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.borough_flow_matrix(stored_trips(spark, folder))


def request_weather_lift(spark: SparkSession, folder: str) -> DataFrame:
    """The weather lift against clear weather for every logged request, over the trips its own filter keeps."""
    from tripspark.plans import requests
    return requests.request_weather_lift(TripTables(spark, folder).dashboard_requests,
                                         stored_trips(spark, folder))


def zone_weather_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that each pickup zone gains or loses in bad weather, to plan where the fleet is needed."""
    from tripspark.plans.demand import zone_weather_demand as demand
    wh = warehouse(spark, folder)
    return demand(stored_trips(spark, folder), wh.weather_hourly(), wh.cleaning)


def publish_page_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The table each dashboard page reads while tables are added, and after a refresh with the latest month."""
    from tripspark.plans import pages
    from tripspark.plans.refresh import ArrivedTables
    tables = TripTables(spark, folder)
    months = sorted(r[0] for r in tables.trip_records.select("source_month").distinct().collect() if r[0])

    def builds(wh: Warehouse, numbered: DataFrame) -> dict:
        trips = wh.completed(numbered)
        return {pages.FACT: lambda: wh.fact_trips(trips), pages.WEATHER_FACT: lambda: wh.fact_trips_weather(trips),
                pages.SEGMENTED: lambda: modeling.segment_trips(wh.fact_trips_weather(trips))}

    earlier, path = Warehouse(ArrivedTables(tables, months[:-1])), scratch_path(spark, "page-trips")
    earlier.numbered().write.parquet(path)
    return pages.publish_page_tables(pages.PageTables(spark, scratch_path(spark, "pages")),
                                     builds(earlier, spark.read.parquet(path)),
                                     builds(Warehouse(tables), trip_measures(spark, folder)))


def request_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and high values of the trips that each logged request keeps, from summaries stored month by month."""
    from tripspark.plans.refresh import ArrivedTables
    from tripspark.plans.summaries import TripSummaries
    from tripspark.plans.summaries import request_trip_quantiles as answer
    tables = TripTables(spark, folder)
    summaries = TripSummaries(spark, scratch_path(spark, "trip-summaries"))
    for month in sorted(r[0] for r in tables.trip_records.select("source_month").distinct().collect() if r[0]):
        summaries.add(month, Warehouse(ArrivedTables(tables, [month])).trips())
    cells = scratch_path(spark, "summary-cells")
    summaries.cells().write.parquet(cells)
    return answer(tables.dashboard_requests, spark.read.parquet(cells))


def weather_route_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How bad weather changes where the trips of each pickup zone go."""
    from tripspark.plans.demand import weather_route_shift as shift
    return shift(stored_trips(spark, folder), warehouse(spark, folder).weather_hourly())


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual trips of every pickup zone for each hour of the last full week of the period."""
    from tripspark.plans.forecast import forecast_zone_demand as forecast
    wh = warehouse(spark, folder)
    start, end = (datetime.fromisoformat(str(at)) for at in (wh.cleaning.period_start, wh.cleaning.period_end))
    return forecast(stored_trips(spark, folder), wh.weather_hourly(), scratch_path(spark, "demand-model"), start,
                    end - timedelta(days=7))


def refresh_late_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weather fact while weather documents arrive after the trips: what each document changed."""
    from tripspark.plans.late_weather import refresh_late_weather as refresh
    return refresh(spark, trip_fact(spark, folder), TripTables(spark, folder).weather_fetches,
                   scratch_path(spark, "late-weather"))
