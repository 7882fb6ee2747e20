"""Cleaning: named validity rules over raw trips, and the audit of what they remove."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.functions.calendar import seconds_between
from tripspark.functions.numeric import round_half
from tripspark.sources.trips import RAW_TRIP_COLUMNS

# Columns that must be present for a trip to be usable.
REQUIRED_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                    "PULocationID", "DOLocationID", "fare_amount", "tip_amount"]


@dataclass(frozen=True)
class CleaningConfig:
    """Thresholds of the cleaning rules."""

    period_start: str = "2025-09-01 00:00:00"
    period_end: str = "2026-02-01 00:00:00"
    max_duration_seconds: float = 18000.0
    max_distance: float = 100.0
    max_passengers: float = 6.0
    min_zone_id: int = 1
    max_zone_id: int = 263


@dataclass(frozen=True)
class Rule:
    """A named rule; a row passes when ``condition`` is true.

    In the audit a NULL comparison counts as a failure of this rule only when
    ``null_fails`` is set; otherwise a NULL input is the not-null rule's failure.
    """

    name: str
    condition: Column
    null_fails: bool = False


def cleaning_rules(cfg: CleaningConfig = CleaningConfig()) -> list[Rule]:
    """The rules in their reporting order."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    start = F.lit(cfg.period_start).cast("timestamp_ntz")
    end = F.lit(cfg.period_end).cast("timestamp_ntz")
    pax, dist = F.col("passenger_count"), F.col("trip_distance")
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    return [
        Rule("not_null", reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS])),
        Rule("fare_positive", F.col("fare_amount") > 0),
        Rule("distance_positive", dist > 0),
        Rule("tip_non_negative", F.col("tip_amount") >= 0),
        Rule("total_positive", F.col("total_amount") > 0, null_fails=True),
        Rule("passenger_range", (pax > 0) & (pax <= cfg.max_passengers)),
        Rule("dropoff_after_pickup", dropoff > pickup),
        Rule("in_period", (pickup >= start) & (pickup < end)),
        Rule("duration_max", seconds_between(pickup, dropoff) <= cfg.max_duration_seconds),
        Rule("distance_max", dist <= cfg.max_distance),
        Rule("zone_ids", pu.between(cfg.min_zone_id, cfg.max_zone_id) & do.between(cfg.min_zone_id, cfg.max_zone_id)),
    ]


def keep_condition(cfg: CleaningConfig = CleaningConfig()) -> Column:
    """Conjunction of all rules as a filter predicate; a NULL comparison drops the row.

    The rules stay plain comparisons so the ones against literals reach the
    Parquet scan as pushed filters (row-group skipping on min/max).
    """
    return reduce(lambda a, b: a & b, [r.condition for r in cleaning_rules(cfg)])


def kept_flag(cfg: CleaningConfig = CleaningConfig()) -> Column:
    """True when cleaning keeps the row, never NULL (for counting kept and removed rows)."""
    return F.coalesce(keep_condition(cfg), F.lit(False))


def clean_trips(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Raw trips that pass every rule, projected to the ten raw columns unchanged.

    The comparisons against literals reach the Parquet scan as pushed filters.
    """
    return raw.select(*RAW_TRIP_COLUMNS).filter(keep_condition(cfg))


def _fails(rule: Rule) -> Column:
    return F.coalesce(~rule.condition, F.lit(rule.null_fails))


def clean_audit(raw: DataFrame, cfg: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Rows failing each rule taken alone, plus 'all' = rows removed by cleaning, in one pass."""
    rules = cleaning_rules(cfg)
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    aggs += [F.count_if(_fails(r)).alias(f"f{i}") for i, r in enumerate(rules)]
    aggs.append(F.count_if(~kept_flag(cfg)).alias("f_all"))
    totals = raw.agg(*aggs)
    entries = [F.struct(F.lit(i + 1).alias("rule_order"), F.lit(r.name).alias("rule"),
                        F.col(f"f{i}").alias("rows_failed")) for i, r in enumerate(rules)]
    entries.append(F.struct(F.lit(len(rules) + 1).alias("rule_order"), F.lit("all").alias("rule"),
                            F.col("f_all").alias("rows_failed")))
    rows_in = F.col("rows_in")
    return (totals.select("rows_in", F.inline(F.array(*entries)))
            .select(F.col("rule_order").cast("int"), "rule", rows_in,
                    F.col("rows_failed").cast("bigint"),
                    round_half(F.try_divide(F.col("rows_failed") * 100.0, rows_in.cast("double")), 2)
                    .alias("removed_pct")))


# Reference SQL (DuckDB dialect) of the audit over the raw trip table, for tests.
CLEAN_AUDIT_SQL = """
WITH f AS (
  SELECT count(*) AS rows_in,
    count(*) FILTER (WHERE NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL
      AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL)) AS f1,
    count(*) FILTER (WHERE NOT fare_amount > 0) AS f2,
    count(*) FILTER (WHERE NOT trip_distance > 0) AS f3,
    count(*) FILTER (WHERE NOT tip_amount >= 0) AS f4,
    count(*) FILTER (WHERE NOT coalesce(total_amount > 0, false)) AS f5,
    count(*) FILTER (WHERE NOT (passenger_count > 0 AND passenger_count <= 6)) AS f6,
    count(*) FILTER (WHERE NOT tpep_dropoff_datetime > tpep_pickup_datetime) AS f7,
    count(*) FILTER (WHERE NOT (tpep_pickup_datetime >= TIMESTAMP '2025-09-01'
                                AND tpep_pickup_datetime < TIMESTAMP '2026-02-01')) AS f8,
    count(*) FILTER (WHERE NOT (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) <= 18000000000)) AS f9,
    count(*) FILTER (WHERE NOT trip_distance <= 100) AS f10,
    count(*) FILTER (WHERE NOT (PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263)) AS f11,
    count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL
      AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL AND fare_amount > 0
      AND trip_distance > 0 AND tip_amount >= 0 AND total_amount > 0 AND passenger_count > 0 AND passenger_count <= 6
      AND tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_pickup_datetime >= TIMESTAMP '2025-09-01'
      AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
      AND epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) <= 18000000000 AND trip_distance <= 100
      AND PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263, false)) AS f12
  FROM trip_records
),
rules AS (
  SELECT * FROM (VALUES (1, 'not_null'), (2, 'fare_positive'), (3, 'distance_positive'), (4, 'tip_non_negative'),
    (5, 'total_positive'), (6, 'passenger_range'), (7, 'dropoff_after_pickup'), (8, 'in_period'),
    (9, 'duration_max'), (10, 'distance_max'), (11, 'zone_ids'), (12, 'all')) AS t(rule_order, rule)
)
SELECT rule_order, rule, rows_in,
       [f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12][rule_order] AS rows_failed,
       round([f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12][rule_order] * 100.0 / rows_in * 100) / 100
         AS removed_pct
FROM rules, f ORDER BY rule_order"""
