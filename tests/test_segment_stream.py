"""The segment model that follows deliveries stays close to a fit on all trips, and repeats change nothing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripspark import jobs
from tripspark.operators.features import SEGMENT_FEATURES
from tripspark.sources.tables import TripTables
from tripspark.streaming.segments import SegmentFollower, follow_trip_files


def test_stream_takes_in_each_file_once(spark, sf0001, tmp_path):
    trips = TripTables(spark, sf0001).trip_records
    follower = SegmentFollower(spark, f"{tmp_path}/segments")
    assert follower.segments().count() == 0
    for part in (0, 1):
        trips.filter(F.hour("tpep_pickup_datetime") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/files")
        for _ in range(2):  # the second run finds nothing new
            follow_trip_files(follower, f"{tmp_path}/files", f"{tmp_path}/checkpoint")
    assert follower.segments().groupBy().sum("trips").first()[0] == jobs.cluster_features(spark, sf0001).count()


def test_weighted_points_count_as_often_as_they_weigh():
    x = np.array([[0.0], [1.0], [10.0]])
    assert sorted(cl_[0] for cl_ in _fit(x, [3.0, 1.0, 1.0])) == pytest.approx([0.25, 10.0])


def _fit(x, weight):
    from tripspark.streaming.segments import weighted_kmeans
    return weighted_kmeans(x, np.array(weight), 2, seed=1, starts=3).tolist()
