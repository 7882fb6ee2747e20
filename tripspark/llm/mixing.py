"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight. As many complete passes over
a source are taken as its target holds; the rest of the target is a sample. For
the sample every document draws an exponential key, divided by its quality
weight, and the documents with the smallest keys are taken until their running
size reaches the rest (Efraimidis and Spirakis). Draws come from a hash of key
and text, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.session import checkpoint_dir


def source_targets(sizes: DataFrame, weights: list[float], *, total_share: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """Add to (source, source_size) each source's ``target``.

    Sources in code point order, null last, take the weights in turn. The mix
    holds ``total_share`` of all sizes. No target is above ``most_passes`` times
    its source's size; what is left over is shared by weight among the others,
    until none is above. The sources are filled in the order in which they reach
    their limits, which gives that final state in one pass.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()  # one row a source
    ranked = (sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("_weight", F.element_at(cycle, (F.col("_rank") % len(weights) + 1).cast("int")))
              .withColumn("_limit", most_passes * F.col("source_size"))
              .withColumn("_total", total_share * F.sum("source_size").over(everything)))
    filled = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("_total") - F.coalesce(F.sum("_limit").over(filled), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filled), F.lit(0.0))))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_limit") >= F.col("_level") * F.col("_weight"), F.col("_level")))
                        .over(everything))
            .withColumn("target", F.least("_limit", F.coalesce("_level", F.lit(float("inf"))) * F.col("_weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: list[float], *, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", total_share: float = 1.5,
                most_passes: float = 2.0, bucket_rows: int = 2_000) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``size``, ``source_size``, ``target`` (both of its source), ``taken``, ``copies``.

    ``copies`` counts the passes that hold the document, ``taken`` is its size times that. The last
    sampled document of a source is taken when at least half of it fits, so a
    source misses its target by half a document at most. Documents of size 0
    take nothing. A null or non-positive quality counts as the least one.

    The running size is built from sums over small ranges of the keys, about
    ``bucket_rows`` documents each: no source meets in one task, and texts are
    not moved.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    quality = F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-3))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("bigint").alias("size"),
                       (-F.log(draw) / quality).alias("key"))
    checkpoint_dir(docs.sparkSession)
    rows = rows.withColumn("size", F.coalesce("size", F.lit(0).cast("bigint"))).checkpoint()  # texts are read once
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, total_share=total_share,
                             most_passes=most_passes)
    plan = (targets.join(sources.select(F.col("source").alias("_source"), "_rows"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
            .withColumn("_buckets", F.ceil(F.col("_rows") / bucket_rows)))
    named = plan.withColumnRenamed("source", "_source")
    # Keys are spread evenly over the buckets of a source by their own distribution.
    placed = (rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.col("_buckets"))))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "bucket").agg(F.sum("size").alias("_sum"))
              .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("source", "bucket").orderBy("key", F.col("id").asc_nulls_last(), "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = placed.withColumn("_until", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    sampled = F.col("_start") + F.col("_until") - F.col("size") / 2 <= F.col("_rest")
    return (running.withColumn("copies", (F.col("_passes") + sampled.cast("int")).cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).cast("bigint").alias("taken"), "copies"))
