"""A customer segment model that follows a stream of trip files without reading earlier trips again.

Each delivery is reduced to a grid over the three features of a trip: per occupied
cell the number of trips, their sums and their squares. The grid is bounded by the
ranges that cleaning allows, whatever the number of trips. Grids add up, so after
each delivery the model is fitted to the grid of all trips so far, beginning with
the centres it had. What is stored per delivery is its grid and the model after
it, under the number of the stream's batch: a batch that is repeated after a stop
finds its work done or does it anew from the model before it.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.functions.categories import segment_name
from tripspark.operators.clean import clean_trips
from tripspark.operators.clustering import nearest_centre, spread_centres, squared_distance
from tripspark.operators.features import SEGMENT_FEATURES, Scaler, segment_inputs
from tripspark.operators.transform import trip_features, typed_trips
from tripspark.plans.refresh import TableFiles
from tripspark.sources.trips import conform_raw
from tripspark.streaming.ingest import trip_file_stream

log = logging.getLogger(__name__)
INPUTS = ["_a", "_b", "_c"]  # ln(1 + distance), ln(1 + duration), tip rate
CELL = 0.1  # width of a cell in the logarithms; twice that in the logarithm of the tip rate


def trip_grid(features: DataFrame) -> DataFrame:
    """Per occupied cell: trips ``n``, and the sum and the sum of squares of each feature."""
    cell = [F.floor(F.col("_a") / CELL), F.floor(F.col("_b") / CELL), F.floor(F.log1p("_c") / (2 * CELL))]
    sums = [F.sum(c).alias(f"sum{c}") for c in INPUTS] + [F.sum(F.col(c) * F.col(c)).alias(f"squares{c}") for c in INPUTS]
    return features.groupBy(*[c.alias(f"cell{i}") for i, c in enumerate(cell)]).agg(F.count(F.lit(1)).alias("n"), *sums)


def weighted_kmeans(x: np.ndarray, weight: np.ndarray, k: int, seed: int, starts: int,
                    first: np.ndarray | None = None, max_rounds: int = 1000) -> np.ndarray:
    """The centres of the cheapest of several K-Means fits to weighted points, one of them from the given centres."""
    tries = [spread_centres(x, k, s) for s in range(seed, seed + starts)] + ([] if first is None else [first])
    best = (np.inf, tries[0])
    for centres in tries:
        for _ in range(max_rounds):
            away = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            members = np.eye(k)[nearest] * weight[:, None]
            sizes = members.sum(axis=0)[:, None]
            moved = np.where(sizes > 0, members.T @ x / np.maximum(sizes, 1e-300), centres)
            if np.abs(moved - centres).max() < 1e-9:
                break
            centres = moved
        cost = (away.min(axis=1) * weight).sum()
        if cost < best[0]:
            best = cost, centres
    return best[1]


class SegmentFollower:
    """The stored model under one folder, and how a delivery changes it."""

    def __init__(self, spark: SparkSession, root: str, k: int = 3, seed: int = 42, starts: int = 10):
        self.spark, self.root, self.files = spark, root.rstrip("/"), TableFiles(spark)
        self.k, self.seed, self.starts = k, seed, starts

    def model(self, before: int | None = None) -> dict | None:
        """The newest stored model, or the newest of an earlier batch."""
        folder = f"{self.root}/models"
        if not self.files.exists(folder):
            return None
        names = [status.getPath().getName() for status in self.files.fs(folder).listStatus(self.files._path(folder))]
        batches = [int(name) for name in names if name.isdigit() and (before is None or int(name) < before)]
        return json.loads(self.files.read_text(f"{folder}/{max(batches)}")) if batches else None

    def take_in(self, delivery: DataFrame, batch: int) -> None:
        """Update the model with the raw trips of one delivery."""
        if self.files.exists(f"{self.root}/models/{batch}"):
            return
        trips = segment_inputs(trip_features(typed_trips(clean_trips(conform_raw(delivery))))).select(*INPUTS).dropna().persist()
        try:
            trip_grid(trips).write.mode("overwrite").parquet(f"{self.root}/grids/batch={batch}")
            grid = self.spark.read.parquet(f"{self.root}/grids").filter(F.col("batch") <= batch)
            sums = [F.sum(c).alias(c) for c in grid.columns if c not in ("cell0", "cell1", "cell2", "batch")]
            cells = grid.groupBy("cell0", "cell1", "cell2").agg(*sums).toPandas()
            if not len(cells):
                return
            earlier = self.model(before=batch)
            model = self._fit(cells, earlier)
            scaler = Scaler(model["means"], model["deviations"])
            scaled = trips.select(*[scaler.z(c).alias(z) for c, z in zip(INPUTS, SEGMENT_FEATURES)])
            cost = F.least(*[squared_distance(SEGMENT_FEATURES, centre) for centre in model["centres"]])
            arrived = {row[0]: row[1:] for row in
                       scaled.groupBy(nearest_centre(SEGMENT_FEATURES, model["centres"]).alias("cluster_id"))
                       .agg(F.count(F.lit(1)), F.sum(cost)).collect()}
            known = earlier["trips"] if earlier else [0] * self.k
            model["trips"] = [n + arrived.get(i, (0, 0))[0] for i, n in enumerate(known)]
            total = sum(n for n, _ in arrived.values())
            model["cost_per_trip"] = sum(c for _, c in arrived.values()) / total if total else None
        finally:
            trips.unpersist()
        log.info("delivery %d: %d trips, cost %s a trip, centres %s", batch, total, model["cost_per_trip"], model["centres"])
        draft = f"{self.root}/models/draft-{batch}"
        self.files.write_text(draft, json.dumps(model))
        self.files.fs(draft).rename(self.files._path(draft), self.files._path(f"{self.root}/models/{batch}"))

    def _fit(self, cells, earlier: dict | None) -> dict:
        n = cells["n"].to_numpy(float)
        x = cells[[f"sum{c}" for c in INPUTS]].to_numpy() / n[:, None]
        means = (x * n[:, None]).sum(axis=0) / n.sum()
        spread = np.sqrt(np.maximum(cells[[f"squares{c}" for c in INPUTS]].to_numpy().sum(axis=0) / n.sum() - means ** 2, 0))
        scale = np.where(spread > 0, spread, 1.0)
        first = None
        if earlier:  # its centres in the units of all trips so far
            old = [[side[c] for c in INPUTS] for side in (earlier["means"], earlier["deviations"])]
            first = (np.array(earlier["centres"]) * old[1] + old[0] - means) / scale
        centres = weighted_kmeans((x - means) / scale, n, self.k, self.seed, self.starts, first)
        centres = centres[np.argsort(centres[:, 0], kind="stable")]  # segment names go by distance
        return {"means": dict(zip(INPUTS, means.tolist())), "deviations": dict(zip(INPUTS, spread.tolist())),
                "centres": centres.tolist()}

    def segments(self) -> DataFrame:
        """Per segment: its name, its centre in standard deviations of all trips, and the trips assigned on arrival."""
        model = self.model()
        rows = [(i, *centre, n) for i, (centre, n) in enumerate(zip(model["centres"], model["trips"]))] if model else []
        found = self.spark.createDataFrame(rows, "cluster_id int, centre_distance double, centre_duration double, "
                                                 "centre_tip double, trips bigint")
        return found.select("cluster_id", segment_name("cluster_id").alias("customer_segment"), "centre_distance",
                            "centre_duration", "centre_tip", "trips")


def follow_trip_files(follower: SegmentFollower, source_dir: str, checkpoint_location: str,
                      max_files_per_trigger: int = 1) -> None:
    """Take in every trip file that has arrived since the last run, so many as one delivery, and stop."""
    query = (trip_file_stream(follower.spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(follower.take_in)
             .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    query.awaitTermination()
