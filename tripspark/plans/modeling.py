"""Data-science jobs over the weather trip fact: samples, features, clustering, PCA and quality indexes."""

from __future__ import annotations

import json
import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.categories import distance_band_cluster, segment_name
from tripspark.operators import clustering as cl
from tripspark.operators import features as ft
from tripspark.operators import sampling as sm
from tripspark.operators import stats
from tripspark.operators.cluster_fit import fit_by_group, score_clusterings
from tripspark.operators.mixture import Mixture, add_memberships, fit_mixtures, single_gaussian
from tripspark.operators.packed import PackedPoints
from tripspark.plans.segments import cluster_profile, label_segments
from tripspark.plans.warehouse import FACT_TRIP_WEATHER_COLUMNS
from tripspark.session import scratch_path

log = logging.getLogger(__name__)
SEED = 42


def with_listed_first(df: DataFrame, listed: list[str]) -> DataFrame:
    """The listed columns first, then every other column of the frame in its order."""
    rest = [c for c in df.columns if c not in listed]
    return df.select(*listed, *rest)


def bounds_filter(fact: DataFrame) -> DataFrame:
    return with_listed_first(ft.bounds_filter(fact), ["trip_id", *ft.PLAUSIBLE_BOUNDS])


def iqr_outlier_filter(fact: DataFrame) -> DataFrame:
    return with_listed_first(ft.iqr_outlier_filter(fact), ["trip_id", *ft.IQR_FEATURES])


def clip_extreme_values(fact: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Every trip with its measures limited to two quantiles; the log tells the limits and how many values changed."""
    limits = ft.quantile_limits(fact, ft.CLIPPED_FEATURES, low, high)
    if limits:
        changed = fact.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c) for c, (lo, hi) in limits.items()])
        for c, n in changed.first().asDict().items():
            log.info("%s: %d values clipped to %s..%s", c, n, *limits[c])
    return ft.clip(fact, limits)


def capped_stratified_sample(fact: DataFrame, cap: int = 10000, floor: int = 2000, seed: int = SEED) -> DataFrame:
    return with_listed_first(sm.capped_stratified_sample(fact, "pickup_zone", cap, floor, seed, ["trip_id"]),
                             ["trip_id", "pickup_zone"])


def proportional_stratified_sample(fact: DataFrame, target: int = 500000, min_n: int = 2000,
                                   max_n: int = 10000, seed: int = SEED) -> DataFrame:
    return with_listed_first(
        sm.proportional_stratified_sample(fact, "pickup_zone", target, min_n, max_n, seed, ["trip_id"]),
        ["trip_id", "pickup_zone"])


def systematic_sample(fact: DataFrame, step: int = 200) -> DataFrame:
    return with_listed_first(sm.systematic_sample(fact, step), ["trip_id"])


def fixed_size_sample(fact: DataFrame, size: int = 50000, seed: int = SEED) -> DataFrame:
    return with_listed_first(sm.fixed_size_sample(fact, size, seed, ["trip_id"]), ["trip_id"])


def final_feature_scaling(fact: DataFrame) -> DataFrame:
    return ft.final_feature_scaling(ft.bounds_filter(fact))


def final_feature_correlation_ranking(fact: DataFrame) -> DataFrame:
    return stats.correlation_ranking(ft.bounds_filter(fact), ft.FINAL_FEATURES)


def pca_explained_variance(fact: DataFrame) -> DataFrame:
    scaled = final_feature_scaling(fact)
    return cl.explained_variance(scaled, [f"z_{c}" for c in ft.FINAL_FEATURES])


def pca_projection(fact: DataFrame) -> DataFrame:
    feats = ft.cluster_features(fact)
    mean, cov = cl.covariance(feats, ft.SEGMENT_FEATURES)
    _, axes = cl.principal_axes(cov)
    return cl.project(feats, ft.SEGMENT_FEATURES, mean, axes, 2, ["trip_id"])


def banded_features(fact: DataFrame) -> DataFrame:
    """Segmentation features labelled with the rule-based distance-band cluster id."""
    feats = ft.cluster_features(fact, keep=["trip_distance"])
    return feats.withColumn("cluster_id", distance_band_cluster("trip_distance")).drop("trip_distance")


def davies_bouldin_index(labelled: DataFrame) -> DataFrame:
    k, v = cl.davies_bouldin(labelled, ft.SEGMENT_FEATURES)
    return labelled.sparkSession.createDataFrame([(k, v)], "clusters bigint, davies_bouldin double")


def calinski_harabasz_index(labelled: DataFrame) -> DataFrame:
    k, v = cl.calinski_harabasz(labelled, ft.SEGMENT_FEATURES)
    return labelled.sparkSession.createDataFrame([(k, v)], "clusters bigint, calinski_harabasz double")


def silhouette_score(labelled: DataFrame, sample_size: int = 20000, seed: int = SEED) -> DataFrame:
    sample = sm.fixed_size_sample(labelled, sample_size, seed, ["trip_id"])
    n, v = cl.silhouette_exact(sample, ft.SEGMENT_FEATURES)
    return labelled.sparkSession.createDataFrame([(n, v)], "rows_used bigint, silhouette double")


def fit_segment_model(fact: DataFrame, path: str, k: int = 3, seed: int = SEED, starts: int = 10) -> DataFrame:
    """Fit behaviour clusters on all trips, store the model at ``path`` and return each trip's features and cluster.

    The stored model is one JSON line with the features' scaling and the centres,
    so it can label further trips by itself. Clusters are numbered by the mean
    distance of their trips, which is what the segment names go by.
    """
    inputs = ["_a", "_b", "_c"]
    scaler = ft.Scaler.fit(ft.segment_inputs(fact).dropna(subset=inputs), inputs)
    feats = ft.cluster_features(fact, keep=["trip_distance"])
    fit = _by_distance(cl.fit_kmeans(feats, ft.SEGMENT_FEATURES, k, seed, starts), feats)
    model = json.dumps({"means": scaler.means, "deviations": scaler.sds, "centres": fit.centres, "wcss": fit.wcss,
                        "seed": fit.seed})
    fact.sparkSession.createDataFrame([(model,)], "model string").coalesce(1).write.text(path)
    return fit.assign(feats, ft.SEGMENT_FEATURES)


def _by_distance(fit: cl.KMeansFit, feats: DataFrame) -> cl.KMeansFit:
    """The fit with its clusters numbered by the mean trip distance."""
    means = cl.cluster_means(fit.assign(feats, ft.SEGMENT_FEATURES), ["trip_distance"])
    order = sorted(range(fit.k), key=lambda i: means.get(i, [float("inf")]))
    return cl.KMeansFit(fit.k, [fit.centres[i] for i in order], fit.wcss, fit.seed)


def label_all_trips(fact: DataFrame, model_path: str) -> DataFrame:
    """Every trip with its ``cluster_id`` and ``customer_segment`` by a stored model; both NULL without its features."""
    model = json.loads(fact.sparkSession.read.text(model_path).first()[0])
    scaler = ft.Scaler(model["means"], model["deviations"])
    scaled = ft.segment_inputs(fact).withColumns(
        {z: scaler.z(c) for z, c in zip(ft.SEGMENT_FEATURES, ["_a", "_b", "_c"])})
    complete = F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_c").isNotNull()
    labelled = scaled.withColumn("cluster_id", F.when(complete, cl.nearest_centre(ft.SEGMENT_FEATURES, model["centres"])))
    return labelled.select(*fact.columns, "cluster_id", segment_name("cluster_id").alias("customer_segment"))


def kmeans_k_sweep(fact: DataFrame, ks: range = range(2, 11), seed: int = SEED, starts: int = 10) -> DataFrame:
    return cl.kmeans_sweep(ft.cluster_features(fact), ft.SEGMENT_FEATURES, ks, seed, starts)


def _save_mixture(spark: SparkSession, mixture: Mixture, scaler: ft.Scaler | None, path: str) -> None:
    """One JSON line with the mixture and, if given, the scaling of its features."""
    model = {"weights": mixture.weights.tolist(), "means": mixture.means.tolist(),
             "covariances": mixture.covariances.tolist(), "log_likelihood": mixture.log_likelihood}
    if scaler:
        model |= {"feature_means": scaler.means, "feature_deviations": scaler.sds}
    spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.text(path)


def _fit_mixture(feats: DataFrame, cols: list[str], k: int, seed: int) -> Mixture:
    """A mixture of ``k`` from the centres of a K-Means fit; the log tells how much better than one Gaussian it is."""
    with PackedPoints(feats, cols) as points:
        start = cl.fit_kmeans_packed(points, [k], seed, starts=3)
        mixture = fit_mixtures(points, {k: np.array(start[k].centres)})[k]
        log.info("mixture of %d: log-likelihood %.6f a row, one Gaussian %.6f", k, mixture.log_likelihood,
                 single_gaussian(points).log_likelihood)
    return mixture


def gmm_soft_segments(fact: DataFrame, k: int = 3, seed: int = SEED, model_path: str | None = None) -> DataFrame:
    """Each trip's membership in ``k`` soft behaviour segments, and the likeliest one (ties to the smaller id)."""
    feats = ft.cluster_features(fact)
    mixture = _fit_mixture(feats, ft.SEGMENT_FEATURES, k, seed)
    if model_path:
        _save_mixture(feats.sparkSession, mixture, None, model_path)
    shares = [f"p{i}" for i in range(k)]
    best = F.array_position(F.array(*shares), F.greatest(*shares)) - 1
    return (add_memberships(feats, ft.SEGMENT_FEATURES, mixture)
            .select("trip_id", *shares, best.cast("int").alias("cluster_id")))


def weather_soft_segments(fact: DataFrame, output: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """How far each trip belongs to each of ``k`` kinds of trips by weather, distance, riders, tip and calendar.

    Written under ``output``: ``model`` (the mixture with the scaling of its
    features), ``trips`` (the returned rows), and the mean memberships per pickup
    zone and per weather category, ``zones`` and ``weather``.
    """
    rows, cols = ft.bounds_filter(fact), [f"z_{c}" for c in ft.FINAL_FEATURES]
    scaler = ft.Scaler.fit(ft.with_all_features(rows), ft.FINAL_FEATURES)
    keep = ["pickup_zone", "weather_category"]
    feats = ft.final_feature_scaling(rows, keep=keep)
    mixture = _fit_mixture(feats, cols, k, seed)
    _save_mixture(fact.sparkSession, mixture, scaler, f"{output}/model")
    add_memberships(feats, cols, mixture).write.parquet(f"{output}/trips")
    trips = fact.sparkSession.read.parquet(f"{output}/trips")
    shares = [F.avg(f"p{i}").alias(f"p{i}") for i in range(k)]
    for column, name in zip(keep, ("zones", "weather")):
        trips.groupBy(column).agg(F.count(F.lit(1)).alias("trips"), *shares).write.parquet(f"{output}/{name}")
    return trips.drop(*keep)


def cluster_quality_sweep(fact: DataFrame, ks: range = range(2, 9), seed: int = SEED) -> DataFrame:
    """K-Means and Gaussian mixtures for each k on the PCA-reduced final features, scored three ways on every row.

    Components are kept until 85 % of the variance is explained. All fits share
    their scans: ten K-Means starts for each k, then a mixture for each k from the
    best centres. The silhouette is in squared distances.
    """
    scaled = final_feature_scaling(fact)
    zcols = [f"z_{c}" for c in ft.FINAL_FEATURES]
    with PackedPoints(scaled, zcols) as features:
        mean, cov = cl.packed_covariance(features)
        vals, axes = cl.principal_axes(cov)
        cum = (vals / vals.sum()).cumsum() if vals.sum() > 0 else vals
        n_comp = next((i + 1 for i, c in enumerate(cum) if c >= 0.85 - 1e-12), len(zcols))
        points = features.derive(lambda x: [(x - mean) @ axes[:, :n_comp]], [f"pc{i + 1}" for i in range(n_comp)])
        points.count()  # packs the components, so that the features can be let go of
    with points:
        kmeans = cl.fit_kmeans_packed(points, list(ks), seed)
        centres = {k: np.array(fit.centres) for k, fit in kmeans.items()}
        mixtures = fit_mixtures(points, centres)
        models = {("kmeans", k): (k, partial(_nearest, own)) for k, own in centres.items()}
        models |= {("gmm", k): (k, partial(_likeliest, own)) for k, own in mixtures.items()}
        scores = score_clusterings(points, models)
    rows = [(name, k, n_comp, own.silhouette, own.calinski_harabasz, own.davies_bouldin)
            for (name, k), own in scores.items()]
    return fact.sparkSession.createDataFrame(
        rows, "model string, k int, components int, silhouette double, calinski_harabasz double, davies_bouldin double")


def _nearest(centres: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * x @ centres.T, axis=1)


def _likeliest(mixture: Mixture, x: np.ndarray) -> np.ndarray:
    return np.argmax(mixture.memberships(x)[0], axis=1)


def segment_fit_by_zone(fact: DataFrame) -> DataFrame:
    """How well the distance-band segments fit the trips of each pickup zone; the log tells the fit of each segment."""
    feats = ft.cluster_features(fact, keep=["trip_distance", "pickup_location_id"])
    labelled = (feats.withColumn("cluster_id", distance_band_cluster("trip_distance"))
                .withColumnRenamed("pickup_location_id", "zone_id"))
    fits = fit_by_group(labelled, ft.SEGMENT_FEATURES, "zone_id")
    weighted = F.try_divide(F.sum(F.col("mean_fit") * F.col("trips")), F.sum("trips")).alias("fit")
    log.info("segment fit: %s", [row.asDict() for row in fits.rollup("cluster_id").agg(weighted).collect()])
    return fits


def segment_trips(fact: DataFrame, cap: int = 10000, floor: int = 2000, k: int = 3, seed: int = SEED,
                  starts: int = 10, output_path: str | None = None, eval_size: int = 20000) -> DataFrame:
    """The segmentation job: stratified sample -> features -> K-Means -> persona names -> segmented table."""
    sample = sm.capped_stratified_sample(fact, "pickup_zone", cap, floor, seed, ["trip_id"])
    sample = sample.filter(F.col("trip_distance").isNotNull() & F.col("trip_duration_min").isNotNull()
                           & F.col("tip_rate_pct").isNotNull())
    # Drawing the sample reads all trips, and every step of the fit reads the sample: it is drawn once.
    path = scratch_path(fact.sparkSession, "segment-sample")
    sample.write.parquet(path)
    sample = fact.sparkSession.read.parquet(path)
    feats = ft.cluster_features(sample, keep=["trip_distance"])
    fit = _by_distance(cl.fit_kmeans(feats, ft.SEGMENT_FEATURES, k, seed, starts), feats)
    labels = fit.assign(feats, ft.SEGMENT_FEATURES)
    segmented = label_segments(sample.join(labels.select("trip_id", "cluster_id"), "trip_id"))
    segmented = segmented.select("trip_id", "cluster_id", "customer_segment",
                                 *[c for c in FACT_TRIP_WEATHER_COLUMNS if c != "trip_id"])
    if output_path:
        segmented.write.mode("overwrite").partitionBy("cluster_id").parquet(output_path)
        segmented = fact.sparkSession.read.parquet(output_path).select(*segmented.columns)
        profile = [r.asDict() for r in cluster_profile(segmented).collect()]
        eval_rows = sm.fixed_size_sample(labels, eval_size, seed, ["trip_id"])
        _, sil = cl.silhouette_exact(eval_rows, ft.SEGMENT_FEATURES)
        _, db = cl.davies_bouldin(eval_rows, ft.SEGMENT_FEATURES)
        log.info("segment profile %s; silhouette %s; davies-bouldin %s", profile, sil, db)
    return segmented
