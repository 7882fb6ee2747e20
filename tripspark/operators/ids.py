"""Dense surrogate ids 1..n, assigned in a total order without a single-partition window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.session import shuffle_partitions

# Rows that one task sorts or groups; more rows make more tasks, so that none needs more memory or has to spill.
PARTITION_ROWS = 250_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions to move this many rows to."""
    return max(shuffle_partitions(spark), math.ceil(rows / PARTITION_ROWS))


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "trip_id", num_partitions: int | None = None,
                     steps: list[str] | None = None) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (rows equal in every order column are interchangeable).

    ``steps`` are columns that never fall along that order, such as the hour of an
    ordering timestamp; by default the first order column. One pass counts the rows
    of each step, which gives the first id of every step. Then the rows are
    range-partitioned by step, sorted, and numbered within their step. So the rows
    are moved once and written nowhere in between, and the result is in order. All rows
    are counted at once, as their number decides the number of partitions.
    Only the counts go through one task: steps should be far fewer than rows.

    Order columns should determine a row fully (pass all its columns), so a
    rerun on the same input gives the same ids.
    """
    steps = steps or order_cols[:1]
    by_step = [F.col(c).asc_nulls_first() for c in steps]
    before = Window.orderBy(*by_step).rowsBetween(Window.unboundedPreceding, -1)
    parts = num_partitions or partitions_for(df.sparkSession, df.count())
    firsts = (df.groupBy(*steps).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(c).alias(f"_step{i}") for i, c in enumerate(steps)],
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*steps).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = df.repartitionByRange(parts, *by_step).withColumn("_place", F.row_number().over(within))
    same_step = [F.col(c).eqNullSafe(F.col(f"_step{i}")) for i, c in enumerate(steps)]
    return (numbered.join(F.broadcast(firsts), same_step, "left")
            .withColumn(id_col, (F.col("_before") + F.col("_place")).cast("bigint"))
            .drop("_place", "_before", *[f"_step{i}" for i in range(len(steps))]))
