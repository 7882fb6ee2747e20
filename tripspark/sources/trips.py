"""Raw trip records: the ten columns later stages use, and month-by-month landing."""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten raw columns the warehouse keeps, with their stored types.
RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]
MONTH_COLUMN = "source_month"
LANDED_TRIP_COLUMNS = RAW_TRIP_COLUMNS + [MONTH_COLUMN]
LANDED_TRIP_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField(MONTH_COLUMN, T.StringType())])


def conform_raw(df: DataFrame, keep_month: bool = True) -> DataFrame:
    """Project a trip file to the raw columns, casting each to its stored type."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields]
    if keep_month and MONTH_COLUMN in df.columns:
        cols.append(F.col(MONTH_COLUMN).cast("string"))
    return df.select(*cols)


def read_trip_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read trip records (one path, a glob, a folder or a list of files) as a lazy DataFrame."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


@dataclass
class LandingReport:
    """What one landing run did, month by month."""

    landed: dict[str, int] = field(default_factory=dict)
    skipped_existing: list[str] = field(default_factory=list)
    unreadable: dict[str, str] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.landed.values())


def landed_months(spark: SparkSession, landed_path: str) -> set[str]:
    """Months already present in a landed table (partition folders ``source_month=YYYY-MM``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(landed_path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return set()
    months = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{MONTH_COLUMN}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_LANDED")
            if fs.exists(marker):
                months.add(name.split("=", 1)[1])
    return months


def _mark_landed(spark: SparkSession, landed_path: str, month: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{landed_path}/{MONTH_COLUMN}={month}/_LANDED")
    fs = marker.getFileSystem(conf)
    fs.create(marker, True).close()


def land_month(spark: SparkSession, month_df: DataFrame, month: str, landed_path: str) -> int:
    """Write one month's rows into its partition folder (replacing a half-written one) and mark it landed."""
    rows = (conform_raw(month_df, keep_month=False)
            .withColumn(MONTH_COLUMN, F.lit(month)))
    target = f"{landed_path}/{MONTH_COLUMN}={month}"
    rows.drop(MONTH_COLUMN).write.mode("overwrite").parquet(target)
    _mark_landed(spark, landed_path, month)
    return spark.read.parquet(target).count()


def land_trip_months(spark: SparkSession, months: dict[str, DataFrame | str], landed_path: str) -> LandingReport:
    """Land monthly trip inputs once each.

    ``months`` maps 'YYYY-MM' to a DataFrame or a Parquet path. A month whose
    partition already carries the landed marker is skipped, so reruns and runs
    restarted after a stop add nothing twice. A month that cannot be read is
    reported and skipped; the run fails only when no month is available.
    """
    report = LandingReport()
    done = landed_months(spark, landed_path)
    for month in sorted(months):
        if month in done:
            report.skipped_existing.append(month)
            continue
        source = months[month]
        if isinstance(source, str):
            try:
                spark.read.parquet(source)  # opens the file's footer
            except (PySparkException, Py4JJavaError) as exc:
                report.unreadable[month] = f"{type(exc).__name__}: {str(exc).splitlines()[0][:200]}"
                continue
            source = read_trip_records(spark, source)
        report.landed[month] = land_month(spark, source, month, landed_path)
    if not report.landed and not report.skipped_existing:
        raise RuntimeError(f"no trip month could be landed: {report.unreadable}")
    return report


def land_trip_table(spark: SparkSession, trips: DataFrame, landed_path: str) -> LandingReport:
    """Land a trip table whose rows carry their monthly file in ``source_month``.

    All months not yet landed are written in one pass, partitioned by month with
    dynamic partition overwrite, and only then marked landed. A stop mid-write
    leaves unmarked partitions that the rerun overwrites, so every source row
    ends up exactly once; marked months are never written again.
    """
    report = LandingReport()
    done = landed_months(spark, landed_path)
    months = sorted(r[0] for r in trips.select(MONTH_COLUMN).distinct().collect() if r[0] is not None)
    report.skipped_existing = [m for m in months if m in done]
    new = [m for m in months if m not in done]
    nameless = trips.filter(F.col(MONTH_COLUMN).isNull()).count()
    if nameless:
        report.unreadable["(no month)"] = f"{nameless} rows do not say which monthly file they came in"
    if new:
        (conform_raw(trips).filter(F.col(MONTH_COLUMN).isin(new))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_COLUMN).parquet(landed_path))
        counts = (read_landed(spark, landed_path).filter(F.col(MONTH_COLUMN).isin(new))
                  .groupBy(MONTH_COLUMN).count().collect())
        for row in counts:
            _mark_landed(spark, landed_path, row[0])
            report.landed[row[0]] = row[1]
    if not report.landed and not report.skipped_existing:
        raise RuntimeError("no trip month could be landed")
    return report


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed raw table, columns in their stored order."""
    df = spark.read.schema(LANDED_TRIP_SCHEMA).parquet(landed_path)
    return df.select(*LANDED_TRIP_COLUMNS)
