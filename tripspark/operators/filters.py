"""The dashboard filter model: a typed filter set compiled to one Column predicate."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.functions.calendar import DAY_LABELS
from tripspark.functions.categories import ALL_SEGMENTS

ALL = "All"
ALL_DAYS = "Semua"
RUSH_ONLY = "Rush only"
NON_RUSH_ONLY = "Non-rush only"
WEEKDAYS_ONLY = "Hari Kerja"   # weekdays
WEEKEND_ONLY = "Akhir Pekan"   # weekend
DEFAULT_HOURS = (0, 23)
DAY_NUMBERS = {label: number for number, label in DAY_LABELS.items()}


@dataclass(frozen=True)
class TripFilter:
    """A dashboard filter set; ``None`` in any part means that part's default (no condition).

    The hour range is always applied (default 0..23), so trips without an hour
    never pass.
    """

    boroughs: Sequence[str] | None = None
    hour_range: Sequence[int] | None = None
    rush_hour_mode: str | None = None
    weekend_mode: str | None = None
    pickup_days: Sequence[str] | None = None
    weather_categories: Sequence[str] | None = None
    segment_filter: str | None = None

    def hours(self) -> tuple[int, int]:
        lo, hi = DEFAULT_HOURS
        if self.hour_range is not None and len(self.hour_range) == 2:
            lo = DEFAULT_HOURS[0] if self.hour_range[0] is None else self.hour_range[0]
            hi = DEFAULT_HOURS[1] if self.hour_range[1] is None else self.hour_range[1]
        return int(lo), int(hi)

    def conditions(self, use_weather: bool = False, use_segment: bool = False) -> list[Column]:
        conds = []
        if self.boroughs and ALL not in self.boroughs:
            conds.append(F.col("pickup_borough").isin(list(self.boroughs)))
        lo, hi = self.hours()
        conds.append(F.col("pickup_hour").between(lo, hi))
        if self.rush_hour_mode == RUSH_ONLY:
            conds.append(F.col("is_rush_hour") == F.lit(True))
        elif self.rush_hour_mode == NON_RUSH_ONLY:
            conds.append(F.col("is_rush_hour") == F.lit(False))
        if self.weekend_mode == WEEKDAYS_ONLY:
            conds.append(F.col("is_weekend") == F.lit(False))
        elif self.weekend_mode == WEEKEND_ONLY:
            conds.append(F.col("is_weekend") == F.lit(True))
        if self.pickup_days and ALL_DAYS not in self.pickup_days:
            days = sorted({DAY_NUMBERS[d] for d in self.pickup_days if d in DAY_NUMBERS})
            if days:
                conds.append(F.col("pickup_day_of_week").isin(days))
        if use_weather and self.weather_categories and ALL not in self.weather_categories:
            conds.append(F.col("weather_category").isin(list(self.weather_categories)))
        if use_segment and self.segment_filter and self.segment_filter != ALL_SEGMENTS:
            conds.append(F.col("customer_segment") == F.lit(self.segment_filter))
        return conds

    def to_column(self, use_weather: bool = False, use_segment: bool = False) -> Column:
        """One predicate: the conjunction of every active condition (NULL never passes)."""
        return reduce(lambda a, b: a & b, self.conditions(use_weather, use_segment))

    def apply(self, trips: DataFrame, use_weather: bool = False, use_segment: bool = False) -> DataFrame:
        return trips.filter(self.to_column(use_weather, use_segment))


DEFAULT_FILTER = TripFilter()
