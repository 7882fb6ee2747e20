"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.session import checkpoint_dir

log = logging.getLogger(__name__)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return (both.filter(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them (every edge has u > v)."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v")).distinct())


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """(node, label) for every node of an edge between two nodes; the label is the component's smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn
    every component into a star around its smallest node. Each step is a grouped
    minimum and a join, never a list of neighbours, and each round's edges are
    checkpointed. The loop ends only when a round changes nothing: by then each
    component is a star, whatever the number of rounds it took.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter(F.col("u") != F.col("v")).distinct().checkpoint())
    seen, rounds = None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, rounds = state, rounds + 1
        edges = _small_star(_large_star(edges)).checkpoint()
        log.info("components after round %d: %d edges before it", rounds, state[0])
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
