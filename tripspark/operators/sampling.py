"""Repeatable samples: fixed-size, capped and proportional stratified, systematic.

Every sample orders rows by a seeded hash of their content (including a unique
id such as trip_id), so the same input and seed give the same rows whatever
the partitioning, and no sample needs a global sort of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_U_BITS = 53
# Number of salt buckets per stratum for the first round of the per-stratum top-k.
STRATUM_SALTS = 64


def uniform_key(cols: list[str], seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << _U_BITS)).cast("double") / float(1 << _U_BITS))


def fixed_size_sample(df: DataFrame, size: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly ``min(size, n)`` rows, uniformly without replacement, by smallest seeded key.

    A threshold on the key first keeps a candidate set a little larger than
    ``size`` (grown if it falls short), so the final exact top-k sorts only
    about ``size`` rows instead of the input.
    """
    n = df.count()
    if n <= size:
        return df
    keyed = df.withColumn("_u", uniform_key(key_cols, seed))
    p = min(1.0, (size + 8.0 * math.sqrt(size) + 64.0) / n)
    while True:
        candidates = keyed.filter(F.col("_u") < p)
        if p >= 1.0 or candidates.count() >= size:
            break
        p = min(1.0, p * 1.5)
    return (candidates.orderBy(F.col("_u"), *[F.col(c).asc_nulls_first() for c in key_cols])
            .limit(size).drop("_u"))


def _per_stratum_top(keyed: DataFrame, stratum: str, limit_col: Column, key_cols: list[str]) -> DataFrame:
    """Rows with rank <= limit inside their stratum by ``_u``; two rounds so a huge stratum is split first."""
    order = [F.col("_u")] + [F.col(c).asc_nulls_first() for c in key_cols]
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64(F.col("_u")), F.lit(STRATUM_SALTS)))
    first = (salted.withColumn("_r1", F.row_number().over(Window.partitionBy(stratum, "_salt").orderBy(*order)))
             .filter(F.col("_r1") <= limit_col))
    second = (first.withColumn("_r2", F.row_number().over(Window.partitionBy(stratum).orderBy(*order)))
              .filter(F.col("_r2") <= limit_col))
    return second.drop("_salt", "_r1", "_r2")


def _sample_strata(df: DataFrame, stratum: str, sizes: DataFrame, seed: int, key_cols: list[str],
                   max_strata: int) -> DataFrame:
    """``take`` rows of each stratum, those with the smallest seeded keys; ``sizes`` holds stratum, count and take.

    With at most ``max_strata`` strata (zones: a few hundred) each one gets a
    threshold on the key that lets a few more rows through than it takes. Only
    those rows are shuffled. Their number is checked first, and a stratum that
    falls short is let through whole.
    """
    sizes = sizes.select(F.col(stratum).alias("_s"), "count", F.col("take").cast("bigint").alias("_take"))
    keyed = df.withColumn("_u", uniform_key(key_cols, seed))
    few = sizes.limit(max_strata + 1).collect()
    if len(few) > max_strata:
        wanted = keyed.join(sizes.drop("count").filter("_take > 0"), F.col(stratum).eqNullSafe(F.col("_s"))).drop("_s")
        return _per_stratum_top(wanted, stratum, F.col("_take"), key_cols).drop("_take", "_u")
    takes = {row["_s"]: row["_take"] for row in few}
    limits = {row["_s"]: min(1.0, (row["_take"] + 8.0 * math.sqrt(row["_take"]) + 64.0) / row["count"]) if row["_take"] else 0.0
              for row in few}
    found = {row[0]: row[1] for row in _below_limits(keyed, stratum, takes, limits).groupBy(stratum).count().collect()}
    limits = {s: limit if found.get(s, 0) >= takes[s] else 1.0 for s, limit in limits.items()}
    candidates = _below_limits(keyed, stratum, takes, limits)
    return _per_stratum_top(candidates, stratum, F.col("_take"), key_cols).drop("_take", "_u")


def _below_limits(keyed: DataFrame, stratum: str, takes: dict, limits: dict) -> DataFrame:
    """The rows whose key is below their stratum's limit, with its ``_take``; NULL is a stratum like any other.

    The strata are hashed by a broadcast join: looking each row up in a literal map would compare it with all of them.
    """
    schema = T.StructType([T.StructField("_s", keyed.schema[stratum].dataType), T.StructField("_take", T.LongType()),
                           T.StructField("_limit", T.DoubleType())])
    strata = keyed.sparkSession.createDataFrame([(s, takes[s], limit) for s, limit in limits.items()], schema)
    return (keyed.join(F.broadcast(strata), F.col(stratum).eqNullSafe(F.col("_s")))
            .filter(F.col("_u") < F.col("_limit")).drop("_s", "_limit"))


def capped_stratified_sample(df: DataFrame, stratum: str, cap: int, floor: int, seed: int,
                             key_cols: list[str], max_strata: int = 100_000) -> DataFrame:
    """At most ``cap`` random rows per stratum; strata that cannot supply ``floor`` rows are dropped.

    Rows with a NULL stratum are never sampled.
    """
    named = df.filter(F.col(stratum).isNotNull())
    taken = F.least(F.col("count"), F.lit(cap))
    sizes = named.groupBy(stratum).count().withColumn("take", F.when(taken >= floor, taken).otherwise(0))
    return _sample_strata(named, stratum, sizes, seed, key_cols, max_strata)


def proportional_stratified_sample(df: DataFrame, stratum: str, target: int, min_n: int, max_n: int,
                                   seed: int, key_cols: list[str], max_strata: int = 100_000) -> DataFrame:
    """Per stratum min(clamp(round_half_even(c / N * target), min_n, max_n), c) random rows; NULL is a stratum."""
    share = F.bround(F.col("count") / F.sum("count").over(Window.partitionBy()) * float(target), 0)
    final = F.least(F.greatest(share, F.lit(float(min_n))), F.lit(float(max_n)), F.col("count").cast("double"))
    return _sample_strata(df, stratum, df.groupBy(stratum).count().withColumn("take", final), seed, key_cols, max_strata)


def systematic_sample(fact: DataFrame, step: int = 200, id_col: str = "trip_id") -> DataFrame:
    """Rows whose id - 1 is a multiple of ``step`` (ids 1, step + 1, 2 * step + 1, ...)."""
    return fact.filter(F.pmod(F.col(id_col) - 1, F.lit(step)) == 0)
