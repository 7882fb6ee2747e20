"""Answering logged dashboard requests in bulk, each with its own filter.

A request's filter tests borough, hour range, rush/weekend modes, days and
weather. Trips are reduced once to sums per pickup zone and *slot*: a day of the
week, a weather category and a pickup hour. They are bounded by zones x 840 slots,
whatever the trip count, and are sent to every task. Requests are reduced to their
distinct filter signatures (most use the defaults). A signature keeps some slots and
boroughs, so the answers to many of them are one product of matrices, and no row is
made for a signature and a zone that the answer doesn't list. The answers are joined
back to every request sharing the signature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.functions.calendar import DAY_LABELS
from tripspark.functions.categories import WEATHER_CATEGORIES
from tripspark.functions.numeric import round_half
from tripspark.operators.filters import (ALL, ALL_DAYS, DEFAULT_HOURS, NON_RUSH_ONLY, RUSH_ONLY, WEEKDAYS_ONLY,
                                         WEEKEND_ONLY)

# Pages whose queries also filter on weather.
WEATHER_PAGES = ["temporal", "weather", "segmentation"]
# Rush hours on weekdays (Monday-Friday), inclusive ranges.
RUSH_RANGES = [(7, 9), (17, 19)]
# Sums that the answers are made of: trips, and for each mean its sum and the number of its values.
MEASURES = {"n": "count(1)", "s_dist": "sum(trip_distance)", "c_dist": "count(trip_distance)",
            "s_dur": "sum(trip_duration_min)", "c_dur": "count(trip_duration_min)",
            "s_tip": "sum(tip_rate_pct)", "c_tip": "count(tip_rate_pct)"}


def _no_all(values: Column, sentinel: str) -> Column:
    """The list as a condition, or NULL (no condition) when it is NULL, empty or holds the sentinel."""
    return F.when(values.isNull() | (F.size(values) == 0) | F.array_contains(values, sentinel),
                  F.lit(None)).otherwise(F.array_sort(F.array_distinct(values)))


def request_signatures(requests: DataFrame) -> DataFrame:
    """Each request's filter normalised to a canonical signature struct ``sig``."""
    hours = F.col("hour_range")
    has_hours = hours.isNotNull() & (F.size(hours) == 2)
    lo = F.when(has_hours, F.coalesce(hours[0], F.lit(DEFAULT_HOURS[0]))).otherwise(F.lit(DEFAULT_HOURS[0]))
    hi = F.when(has_hours, F.coalesce(hours[1], F.lit(DEFAULT_HOURS[1]))).otherwise(F.lit(DEFAULT_HOURS[1]))
    rush = (F.when(F.col("rush_hour_mode") == RUSH_ONLY, F.lit(True))
            .when(F.col("rush_hour_mode") == NON_RUSH_ONLY, F.lit(False)))
    weekend = (F.when(F.col("weekend_mode") == WEEKEND_ONLY, F.lit(True))
               .when(F.col("weekend_mode") == WEEKDAYS_ONLY, F.lit(False)))
    day_numbers = F.create_map(*[x for n, label in DAY_LABELS.items() for x in (F.lit(label), F.lit(n))])
    days_all = F.col("pickup_days")
    mapped = F.filter(F.transform(F.coalesce(days_all, F.array().cast("array<string>")),
                                  lambda d: day_numbers[d].cast("bigint")), lambda d: d.isNotNull())
    days = F.when(days_all.isNull() | F.array_contains(days_all, ALL_DAYS) | (F.size(mapped) == 0),
                  F.lit(None)).otherwise(F.array_sort(F.array_distinct(mapped)))
    use_weather = F.col("page").isin(*WEATHER_PAGES)
    weather = F.when(use_weather, _no_all(F.col("weather_categories"), ALL))
    sig = F.struct(_no_all(F.col("boroughs"), ALL).alias("boroughs"), lo.cast("int").alias("hour_lo"),
                   hi.cast("int").alias("hour_hi"), rush.alias("rush"), weekend.alias("weekend"),
                   days.alias("days"), weather.alias("weather"))
    return requests.withColumn("sig", sig)


def _signature_keys(signatures: DataFrame) -> DataFrame:
    """Distinct signatures with a compact ``sig_key`` for grouping.

    The key is a 64-bit hash of the signature; it is used only after checking
    that no two distinct signatures share it, otherwise the signature itself
    is the key (exact either way).
    """
    distinct = signatures.select("sig").distinct()
    hashed = distinct.withColumn("sig_key", F.xxhash64("sig"))
    counts = hashed.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sig_key").alias("k")).first()
    if counts["n"] == counts["k"]:
        return hashed
    return distinct.withColumn("sig_key", F.col("sig"))


class TripSlots:
    """Sums of the trips of every place by slot, small enough to be sent to every task.

    A slot is a day of the week, a weather category and a pickup hour. ``sums`` has a matrix of slots and
    places for each measure; ``places`` are the distinct values of the place columns in ascending order, NULL last.
    """

    def __init__(self, trips: DataFrame, place: list[str], measures: list[str]):
        weather = F.array_position(F.array(*[F.lit(c) for c in WEATHER_CATEGORIES]), F.col("weather_category")) - 1
        slot = (F.col("pickup_day_of_week") * len(WEATHER_CATEGORIES) + weather) * 24 + F.col("pickup_hour")
        found = (trips.filter(F.col("pickup_hour").between(0, 23) & F.col("pickup_day_of_week").between(0, 6) & (weather >= 0))
                 .groupBy(*place, slot.alias("slot")).agg(*[F.expr(f"coalesce(double({MEASURES[m]}), 0)").alias(m) for m in measures]).toArrow())
        keys = list(zip(*[found.column(c).to_pylist() for c in place]))
        self.places = sorted(set(keys), key=lambda key: [(value is None, value) for value in key])
        at = {key: i for i, key in enumerate(self.places)}
        self.sums = np.zeros((len(measures), 7 * len(WEATHER_CATEGORIES) * 24, len(at)))
        if keys:
            self.sums[:, found.column("slot").to_numpy(), [at[key] for key in keys]] = [
                found.column(m).to_numpy() for m in measures]
        self.boroughs = np.array([key[place.index("pickup_borough")] for key in self.places], dtype=object)

    def kept(self, filters: pa.RecordBatch) -> np.ndarray:
        """For each measure a matrix of filters and places: the sums over the trips that the filter keeps.

        A filter is a vector of zeros and ones over the slots, so many of them are one matrix product.
        """
        day, weather, hour = np.unravel_index(np.arange(self.sums.shape[1]), (7, len(WEATHER_CATEGORIES), 24))
        rush_hour = (day >= 1) & (day <= 5) & np.logical_or.reduce([(hour >= a) & (hour <= b) for a, b in RUSH_RANGES])
        lo, hi, rush, days, categories = (filters.column(c).to_numpy()[:, None] for c in FILTER_NUMBERS)
        wanted = ((hour >= lo) & (hour <= hi) & ((rush < 0) | (rush == rush_hour)) & (days >> day & 1 > 0)
                  & (categories >> weather & 1 > 0)).astype(float)
        finite = np.isfinite(self.sums)
        kept = wanted @ np.where(finite, self.sums, 0.0)
        if not finite.all():
            kept[wanted @ ~finite > 0] = np.nan
        for i, names in enumerate(filters.column("boroughs").to_pylist()):
            if names is not None:
                kept[:, i, ~np.isin(self.boroughs, [name for name in names if name is not None])] = 0.0
        return kept


FILTER_NUMBERS = ["hour_lo", "hour_hi", "rush", "days", "weather"]


def _answers(filters: DataFrame, slots: TripSlots, answer: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
             schema: str, keep: list[str], extra: list[str] | None = None) -> DataFrame:
    """``answer(filters, kept sums)`` for all filters, some hundred at a time.

    An answer has the ``keep`` columns of its filter, then those of ``schema``; it may look at the ``extra`` ones.

    ``filters`` has a signature ``sig`` in each row. They are few bytes each, and adaptive
    execution would pack them into one task, so they are spread over all cores.
    """
    sig = F.col("sig")
    every_day = F.sequence(F.lit(0), F.lit(6)).cast("array<bigint>")
    days = F.filter(F.coalesce(sig["days"], every_day), lambda d: sig["weekend"].isNull() | (d.isin(0, 6) == sig["weekend"]))

    def bits(chosen: list[Column]) -> Column:
        return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(chosen)), F.lit(0))

    numbers = [sig["hour_lo"], sig["hour_hi"], F.coalesce(sig["rush"].cast("int"), F.lit(-1)),
               bits([F.array_contains(days, F.lit(d).cast("bigint")) for d in range(7)]),
               bits([sig["weather"].isNull() | F.array_contains(sig["weather"], c) for c in WEATHER_CATEGORIES])]
    rows = (filters.repartition(filters.sparkSession.sparkContext.defaultParallelism * 2)
            .select(*keep, *(extra or []), sig["boroughs"].alias("boroughs"), *[n.alias(name) for n, name in zip(numbers, FILTER_NUMBERS)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield answer(part, slots.kept(part))

    kept = T.StructType([rows.schema[c] for c in keep])
    return rows.mapInArrow(run, T.StructType([*kept, *T.StructType.fromDDL(schema)]))


def _mean(s: str, c: str) -> Column:
    return round_half(F.when(F.col(c) > 0, F.col(s) / F.col(c)), 2)


def dashboard_request_kpis(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per request: trips, rounded means and distinct pickup zones of the trips its filter keeps."""
    reqs = request_signatures(requests).select("request_id", "sig")
    sigs = _signature_keys(reqs)
    slots = TripSlots(trips, ["pickup_location_id", "pickup_borough"], list(MEASURES))
    first = [i for i, key in enumerate(slots.places) if not i or key[0] != slots.places[i - 1][0]]  # place of each zone id

    def answer(filters: pa.RecordBatch, kept: np.ndarray) -> pa.RecordBatch:
        zones = np.logical_or.reduceat(kept[0] > 0, first, axis=1).sum(axis=1) if first else np.zeros(len(filters), int)
        return pa.RecordBatch.from_arrays([filters.column("sig_key"), *map(pa.array, kept.sum(axis=2)), pa.array(zones)],
                                          ["sig_key", *MEASURES, "zones"])

    schema = ", ".join(f"{m} double" for m in MEASURES) + ", zones bigint"
    per_sig = _answers(sigs, slots, answer, schema, ["sig_key"])
    return (reqs.join(sigs, "sig").join(per_sig, "sig_key", "left")
            .select("request_id", F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("total_trips"),
                    _mean("s_dist", "c_dist").alias("avg_trip_distance"),
                    _mean("s_dur", "c_dur").alias("avg_trip_duration_min"),
                    _mean("s_tip", "c_tip").alias("avg_tip_rate_pct"),
                    F.coalesce("zones", F.lit(0)).cast("bigint").alias("active_pickup_zones"))
            .orderBy("request_id"))


def dashboard_request_top_zones(requests: DataFrame, trips: DataFrame, default_limit: int = 15) -> DataFrame:
    """Per request, its own top-N (zone, borough) groups by trips in its sort direction."""
    reqs = request_signatures(requests).select(
        "request_id", "sig", F.coalesce(F.upper(F.col("sort_dir")) == "ASC", F.lit(False)).alias("rising"),
        F.coalesce(F.col("top_n"), F.lit(default_limit)).alias("top_n"))
    wanted = reqs.filter(F.col("top_n") > 0)
    sigs = _signature_keys(wanted)
    keyed = wanted.join(sigs, "sig")
    # Requests with one filter and direction share a ranking, as long as the longest of them asks for.
    rankings = keyed.groupBy("sig_key", "rising").agg(F.first("sig").alias("sig"), F.max("top_n").alias("longest"))
    measures = ["n", "s_tip", "c_tip", "s_dur", "c_dur"]
    slots = TripSlots(trips, ["pickup_zone", "pickup_borough"], measures)
    names = [pa.array([key[i] for key in slots.places], pa.string()) for i in range(2)]

    def answer(filters: pa.RecordBatch, kept: np.ndarray) -> pa.RecordBatch:
        found = []
        for trips_of, rising, longest in zip(kept[0], filters.column("rising").to_pylist(), filters.column("longest").to_pylist()):
            order = np.argsort(trips_of if rising else -trips_of, kind="stable")  # ties stay in the order of the places
            found.append(order[trips_of[order] > 0][:longest])
        sizes = [len(places) for places in found]
        row, places = np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
        rank = np.concatenate([np.arange(1, size + 1, dtype=np.int32) for size in sizes])
        columns = [filters.column("sig_key").take(pa.array(row)), filters.column("rising").take(pa.array(row)), pa.array(rank),
                   *[name.take(pa.array(places)) for name in names], *[pa.array(sums[row, places]) for sums in kept]]
        return pa.RecordBatch.from_arrays(columns, ["sig_key", "rising", "rank", "pickup_zone", "pickup_borough", *measures])

    schema = "rank int, pickup_zone string, pickup_borough string, " + ", ".join(f"{m} double" for m in measures)
    ranked = _answers(rankings, slots, answer, schema, ["sig_key", "rising"], ["longest"])
    return (keyed.join(ranked, ["sig_key", "rising"]).filter(F.col("rank") <= F.col("top_n"))
            .select("request_id", "rank", "pickup_zone", "pickup_borough", F.col("n").cast("bigint").alias("trips"),
                    _mean("s_tip", "c_tip").alias("avg_tip_rate"), _mean("s_dur", "c_dur").alias("avg_duration_min"))
            .orderBy("request_id", "rank"))


def _hours_per_selection(signatures: DataFrame, trips: DataFrame) -> DataFrame:
    """Per borough selection, hour of the week and weather category: trips, and pickup hours that had any.

    A pickup hour has one weather category, so hours add up over these rows.
    There are at most 168 x 5 of them for each distinct selection.
    """
    week = ["pickup_day_of_week", "pickup_hour", "is_rush_hour", "is_weekend", "weather_category"]
    per_hour = (trips.filter(F.col("pickup_hour").between(0, 23))
                .groupBy(*week, "pickup_hour_key", "pickup_borough").agg(F.count(F.lit(1)).alias("n")))
    everywhere, named = F.lit("all"), F.concat(F.lit("borough "), F.col("pickup_borough"))
    areas = per_hour.select(*week, "pickup_hour_key", "n", F.explode(F.array(everywhere, named)).alias("area"))
    boroughs = F.col("sig")["boroughs"]
    chosen = F.when(boroughs.isNull(), F.array(everywhere)).otherwise(
        F.transform(boroughs, lambda borough: F.concat(F.lit("borough "), borough)))
    selections = (signatures.select(boroughs.alias("selection"), chosen.alias("areas")).distinct()
                  .select("selection", F.explode("areas").alias("area")))
    return (selections.join(areas, "area").groupBy("selection", *week)
            .agg(F.sum("n").alias("trips"), F.countDistinct("pickup_hour_key").alias("hours")))


def request_weather_lift(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Per request and weather category: trips per active pickup hour, and the change against clear weather.

    Requests that share a filter are answered once. A request that keeps no trips has no row.
    """
    reqs = request_signatures(requests).select("request_id", "sig")
    sigs = _signature_keys(reqs)
    sig = F.col("sig")
    allowed = (F.col("pickup_hour").between(sig["hour_lo"], sig["hour_hi"])
               & (sig["rush"].isNull() | (sig["rush"] == F.col("is_rush_hour")))
               & (sig["weekend"].isNull() | (sig["weekend"] == F.col("is_weekend")))
               & (sig["days"].isNull() | F.array_contains(sig["days"], F.col("pickup_day_of_week")))
               & (sig["weather"].isNull() | F.array_contains(sig["weather"], F.col("weather_category"))))
    kept = (sigs.join(_hours_per_selection(sigs, trips), sig["boroughs"].eqNullSafe(F.col("selection")))
            .filter(allowed).groupBy("sig_key", "weather_category")
            .agg(F.sum("trips").alias("trips"), F.sum("hours").alias("hours"))
            .withColumn("trips_per_hour", F.col("trips") / F.col("hours")))
    mine = Window.partitionBy("sig_key")
    clear = F.max(F.when(F.col("weather_category") == "clear", F.col("trips_per_hour"))).over(mine)
    change = F.col("trips_change_vs_clear")
    lifts = (kept.withColumn("trips_change_vs_clear", F.col("trips_per_hour") / clear - 1)
             .withColumn("direction", F.when(change < -0.1, "down").when(change > 0.1, "up")
                         .when(change.isNotNull(), "flat"))
             .withColumn("is_dominant", F.row_number().over(
                 mine.orderBy(F.col("trips").desc(), "weather_category")) == 1))
    return (reqs.join(sigs, "sig").join(lifts, "sig_key")
            .select("request_id", "weather_category", "trips", "hours", "trips_per_hour", "trips_change_vs_clear",
                    "direction", "is_dominant"))
