"""Profiling statistics: null counts, duplicates, value counts, exact quantiles, histograms, correlations.

Quantiles are exact and distributed: values are first counted per distinct
value (a partial aggregate), then ranked per feature over the distinct values
only, so memory follows the number of distinct values, never the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.operators.ids import partitions_for


def to_long(df: DataFrame, features: list[str], value_type: str = "double") -> DataFrame:
    """(feature, value) rows for every non-NULL value of the listed columns."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(value_type).alias("value"))
                        for f in features])
    return df.select(F.inline(entries)).filter(F.col("value").isNotNull())


def value_frequencies(long: DataFrame) -> DataFrame:
    """(feature, value, cnt) with the running count window per feature: cum_end, n."""
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("cum_end", F.sum("cnt").over(w))
            .withColumn("n", F.sum("cnt").over(Window.partitionBy("feature"))))


def quantile_columns(qs: dict[str, float]) -> list[Column]:
    """Aggregates over value_frequencies giving the linear-interpolation quantile at q*(n-1)."""
    out = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        k = F.floor(pos)
        frac = pos - k
        lower = F.min(F.when(F.col("cum_end") > k, F.col("value")))
        upper = F.min(F.when(F.col("cum_end") > k + 1, F.col("value")))
        frac_agg = F.max(frac)
        out.append((lower + F.coalesce(frac_agg * (F.coalesce(upper, lower) - lower), F.lit(0.0))).alias(name))
    return out


NUMERIC_FEATURES = ["temperature_2m", "apparent_temperature", "precipitation", "snowfall", "windspeed_10m",
                    "passenger_count", "trip_distance", "trip_duration_min", "avg_speed_mph", "fare_amount",
                    "tip_amount", "total_amount", "tip_rate_pct", "pickup_hour", "pickup_day_of_week",
                    "pickup_month"]


def _feature_frame(df: DataFrame, features: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")


def numeric_describe(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """n, min, max, mean, sample std, distinct values and p10/p25/median/p75/p90 per feature."""
    long = to_long(df, features)
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    freq = value_frequencies(long)
    quant = freq.groupBy("feature").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        *quantile_columns({"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}))
    all_features = _feature_frame(df, features)
    return (all_features.join(moments, "feature", "left").join(quant, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "min", "max", "mean",
                    F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "p10", "p25", "median", "p75", "p90", "_pos")
            .orderBy("_pos").drop("_pos"))


def box_summary(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Quartiles, IQR, whiskers (most extreme values inside 1.5 IQR) and outlier count per feature."""
    freq = value_frequencies(to_long(df, features))
    quart = freq.groupBy("feature").agg(*quantile_columns({"q1": 0.25, "median": 0.5, "q3": 0.75}))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    fences = (freq.join(F.broadcast(quart), "feature")
              .groupBy("feature", "q1", "median", "q3", "iqr")
              .agg(F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("lower_whisker"),
                   F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("upper_whisker"),
                   F.sum(F.when((F.col("value") < lo) | (F.col("value") > hi), F.col("cnt")).otherwise(0))
                   .cast("bigint").alias("outliers")))
    order = _feature_frame(df, features)
    return fences.join(F.broadcast(order), "feature").orderBy("_pos").drop("_pos")


def equal_width_histogram(values: DataFrame, column: str, bins: int, m: float | None, M: float | None,
                          all_bins: bool = False) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins over [m, M]; M falls in the last bin.

    lo = m + bin * width and hi = lo + width. With ``all_bins`` every bin is
    listed, empty ones with count 0; otherwise only when at least one value exists.
    """
    spark = values.sparkSession
    schema = "bin int, lo double, hi double, count bigint"
    if m is None or M is None:
        return spark.createDataFrame([], schema)
    width = (M - m) / bins
    v = F.col(column)
    b = (F.lit(0) if width == 0 else
         F.least(F.floor((v - F.lit(m)) / F.lit(width)), F.lit(bins - 1))).cast("int")
    counts = values.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
             .withColumn("lo", F.lit(m) + F.col("bin") * F.lit(width))
             .withColumn("hi", F.col("lo") + F.lit(width)))
    out = (edges.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))
    return out.select("bin", "lo", "hi", "count").orderBy("bin")


def fixed_bin_histogram(df: DataFrame, column: str = "trip_distance", bins: int = 50,
                        upper_cut: float | None = 20.0) -> DataFrame:
    """Equal-width histogram of a column over its own range (values below ``upper_cut`` only)."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    if upper_cut is not None:
        vals = vals.filter(F.col("v") < upper_cut)
    bounds = vals.agg(F.min("v").alias("m"), F.max("v").alias("M"), F.count(F.lit(1)).alias("n")).first()
    if not bounds["n"]:
        return df.sparkSession.createDataFrame([], "bin int, lo double, hi double, count bigint")
    return equal_width_histogram(vals, "v", bins, bounds["m"], bounds["M"], all_bins=True)


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column in table order, in one pass (NaN is a value)."""
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                 F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return (totals.select("_rows", F.inline(entries))
            .select("column_name", F.col("position").cast("int"), F.col("null_count").cast("bigint"),
                    F.col("_rows").cast("bigint").alias("rows")))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows, rows that have a full duplicate (each member counted), distinct rows and extra copies.

    Nearly all rows differ, so grouping them before they are moved would hold
    whole tables in memory and save nothing. Rows are spread by their content
    first, over as many partitions as their number asks for.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    groups = df.repartition(partitions_for(df.sparkSession, df.count()), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return (groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("bigint")
                       .alias("duplicated_rows"),
                       F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .withColumn("extra_copies", (F.col("rows") - F.col("distinct_rows")).cast("bigint")))


CATEGORICAL_FEATURES = ["weather_category", "payment_type", "time_of_day", "pickup_zone", "pickup_borough",
                        "pickup_service_zone", "dropoff_zone", "dropoff_borough"]


def value_counts(df: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Count and share of each value (NULL included) of each categorical feature."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                        for f in features])
    counts = (df.select(F.inline(entries)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("feature"))
    return (counts.withColumn("share", F.col("count") / total)
            .orderBy("feature", F.col("count").desc(), F.col("value").asc_nulls_last()))


def _pattern_sums(df: DataFrame, features: list[str]) -> DataFrame:
    """Sufficient statistics per NULL pattern: count, sums and cross-product sums of the present values.

    Values are taken as differences from their column's mean, so that a mean far
    from zero costs no digits. One grouped pass of plain sums; the number of groups
    is the number of distinct NULL patterns (a handful), not the row count.
    """
    vals = [F.col(f).cast("double") for f in features]
    present = [v.isNotNull() & ~F.isnan(v) for v in vals]
    means = df.agg(*[F.avg(F.when(p, v)).alias(f"m{i}") for i, (p, v) in enumerate(zip(present, vals))]).first()
    mask = sum((F.when(p, F.lit(1 << i)).otherwise(F.lit(0)) for i, p in enumerate(present)), F.lit(0))
    zero = [F.when(p, v - F.lit(mean or 0.0)).otherwise(F.lit(0.0)) for p, v, mean in zip(present, vals, means)]
    cols = [mask.cast("long").alias("_mask")] + [z.alias(f"_v{i}") for i, z in enumerate(zero)]
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f"_v{i}").alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(F.col(f"_v{i}") * F.col(f"_v{j}")).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    return df.select(*cols).groupBy("_mask").agg(*aggs)


def correlation_long(df: DataFrame, features: list[str], max_patterns: int = 1 << 16) -> DataFrame:
    """Pearson correlation of every ordered feature pair (self pairs included), pairwise-complete.

    Each pair uses the rows where both values are present. Per NULL pattern
    the rows are reduced to counts, sums and cross-product sums in one pass;
    each pair then adds up the patterns where both of its features are
    present. NULL when fewer than two such rows or a zero variance.
    """
    spark = df.sparkSession
    d = len(features)
    patterns = _pattern_sums(df, features).limit(max_patterns + 1).collect()
    if len(patterns) > max_patterns:
        raise ValueError("too many NULL patterns for pairwise correlation")
    rows = []
    for i in range(d):
        for j in range(d):
            a, b = min(i, j), max(i, j)
            n = sa = sb = saa = sbb = sab = 0.0
            for r in patterns:
                m = r["_mask"]
                if (m >> a) & 1 and (m >> b) & 1:
                    n += r["n"]
                    sa += r[f"s{a}"]
                    sb += r[f"s{b}"]
                    saa += r[f"p{a}_{a}"]
                    sbb += r[f"p{b}_{b}"]
                    sab += r[f"p{a}_{b}"]
            corr = None
            if n >= 2:
                ma, mb = sa / n, sb / n
                va, vb = saa / n - ma * ma, sbb / n - mb * mb
                cov = sab / n - ma * mb
                tiny_a = 1e-12 * max(saa / n, 1e-300)
                tiny_b = 1e-12 * max(sbb / n, 1e-300)
                if va > tiny_a and vb > tiny_b:
                    corr = 1.0 if i == j else max(-1.0, min(1.0, cov / math.sqrt(va * vb)))
            rows.append((features[i], features[j], i, j, corr))
    return spark.createDataFrame(rows, "feature_1 string, feature_2 string, _i int, _j int, corr double")


def correlation_matrix(df: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    return correlation_long(df, features).orderBy("_i", "_j").drop("_i", "_j")


def strong_correlation_pairs(df: DataFrame, features: list[str] = NUMERIC_FEATURES,
                             threshold: float = 0.5) -> DataFrame:
    """Distinct-feature pairs with |corr| > threshold, each once (earlier feature first), strongest first."""
    return (correlation_long(df, features)
            .filter((F.col("_i") < F.col("_j")) & (F.abs("corr") > threshold))
            .select("feature_1", "feature_2", F.abs("corr").alias("abs_corr"), "_i", "_j")
            .orderBy(F.col("abs_corr").desc(), "_i", "_j").drop("_i", "_j"))


def correlation_ranking(df: DataFrame, features: list[str]) -> DataFrame:
    """Every ordered pair of different features by signed correlation, strongest positive first."""
    return (correlation_long(df, features).filter(F.col("_i") != F.col("_j"))
            .orderBy(F.col("corr").desc_nulls_last(), "_i", "_j").drop("_i", "_j"))



# Reference SQL (DuckDB dialect) over the raw tables, for tests.
TRIP_RECORD_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                       "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
                       "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                       "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "source_month"]

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) - count(\"{c}\") AS null_count, count(*) AS rows "
    f"FROM trip_records" for i, c in enumerate(TRIP_RECORD_COLUMNS))

DUPLICATE_ROW_COUNT_SQL = """
WITH g AS (SELECT count(*) AS c FROM trip_records GROUP BY ALL_COLUMNS)
SELECT CAST(sum(c) AS BIGINT) AS rows, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicated_rows,
       count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS extra_copies FROM g""".replace(
    "ALL_COLUMNS", ", ".join(f'"{c}"' for c in TRIP_RECORD_COLUMNS))


def _blended_sql() -> str:
    from tripspark.plans.warehouse import BLENDED_TRIPS_SQL_CTES
    return BLENDED_TRIPS_SQL_CTES


VALUE_COUNTS_SQL = _blended_sql() + ", long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS value FROM blended" for f in CATEGORICAL_FEATURES) + """)
SELECT feature, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM long GROUP BY 1, 2"""

NUMERIC_DESCRIBE_SQL = _blended_sql() + ", long AS (" + "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM blended WHERE {f} IS NOT NULL"
    for i, f in enumerate(NUMERIC_FEATURES)) + """)
SELECT feature, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS std,
       count(DISTINCT v) AS distinct_values, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90
FROM long GROUP BY pos, feature ORDER BY pos"""

BOX_SUMMARY_SQL = _blended_sql() + ", long AS (" + "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM blended WHERE {f} IS NOT NULL"
    for i, f in enumerate(NUMERIC_FEATURES)) + """),
q AS (SELECT pos, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY 1, 2)
SELECT q.feature, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long USING (pos, feature) GROUP BY q.pos, q.feature, q1, median, q3 ORDER BY q.pos"""


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of a frame, in schema order."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]

FIXED_BIN_HISTOGRAM_SQL = _blended_sql() + """,
vals AS (SELECT trip_distance AS v FROM blended WHERE trip_distance IS NOT NULL AND trip_distance < 20),
b AS (SELECT min(v) AS m, max(v) AS mx, (max(v) - min(v)) / 50 AS w FROM vals),
counted AS (
  SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((v - m) / w), 49) END AS INTEGER) AS bin, count(*) AS c
  FROM vals, b GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, m + g.bin * w AS lo, m + g.bin * w + w AS hi,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN b LEFT JOIN counted USING (bin)
WHERE (SELECT count(*) FROM vals) > 0 ORDER BY bin"""
