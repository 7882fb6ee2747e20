"""Model fits that share their scans, and fit measures on every row, against plain numpy versions."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark import jobs
from tripspark.operators.features import FINAL_FEATURES

COLS = ["a", "b", "c"]


def made_up_points(n: int = 900) -> np.ndarray:
    """Three invented groups of different spread; the third feature is constant in one of them."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(0, 1, (n, 3)), rng.normal(6, 0.3, (n // 3, 3)), rng.normal(-5, 2, (n // 9, 3))])
    x[:n, 2] = 0.0
    return x


def frame(spark, x: np.ndarray, labels=None):
    labels = labels if labels is not None else [0] * len(x)
    return spark.createDataFrame([(i, *map(float, row), int(c)) for i, (row, c) in enumerate(zip(x, labels))],
                                 "id int, a double, b double, c double, cluster_id int").repartition(5)


def silhouettes(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Every row's silhouette in squared distances, from all pairs."""
    away = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    found = []
    for i, own in enumerate(labels):
        mates = labels == own
        if mates.sum() == 1:
            found.append(0.0)
            continue
        near, far = away[i, mates].sum() / (mates.sum() - 1), min(away[i, labels == c].mean() for c in set(labels) - {own})
        found.append((far - near) / max(far, near) if max(far, near) else 0.0)
    return np.array(found)


def test_comparison_of_models_over_k(spark, sf001):
    scores = jobs.cluster_quality_sweep(spark, sf001).collect()
    assert sorted((row.model, row.k) for row in scores) == [(m, k) for m in ("gmm", "kmeans") for k in range(2, 9)]
    assert all(-1 <= row.silhouette <= 1 and row.calinski_harabasz > 0 and row.davies_bouldin > 0 for row in scores)


def test_costs_fall_with_k_and_the_stored_model_labels_all_trips(spark, sf001):
    costs = [row.wcss for row in jobs.kmeans_k_sweep(spark, sf001).orderBy("k").collect()]
    trips = jobs.kmeans_segments(spark, sf001)
    assert costs == sorted(costs, reverse=True) and 0 < costs[0] <= 3 * trips.count()
    labelled = jobs.kmeans_label_all_trips(spark, sf001)
    same = trips.join(labelled.select("trip_id", F.col("cluster_id").alias("stored")), "trip_id")
    assert same.count() == trips.count() == same.filter("cluster_id = stored").count()
