"""Calendar features of a pickup timestamp (local wall-clock time without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day labels the dashboard uses for pickup_day_of_week (0 = Sunday ... 6 = Saturday).
DAY_LABELS = {0: "Minggu", 1: "Senin", 2: "Selasa", 3: "Rabu", 4: "Kamis", 5: "Jumat", 6: "Sabtu"}
# Order in which the day picker lists days: Monday first, Sunday last.
DAY_PICKER_ORDER = [1, 2, 3, 4, 5, 6, 0]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, fractions kept (microsecond resolution)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)


def hour_of(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(_c(ts)) - 1).cast("bigint")


def month_of(ts: Column | str) -> Column:
    return F.month(_c(ts)).cast("bigint")


def hour_key(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, still without zone, independent of the session zone."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def time_of_day(hour: Column | str) -> Column:
    """06-11 morning, 12-16 afternoon, 17-20 evening, otherwise night."""
    h = _c(hour)
    return (F.when(h.between(6, 11), "morning")
            .when(h.between(12, 16), "afternoon")
            .when(h.between(17, 20), "evening")
            .otherwise("night"))


def is_rush_hour(dow: Column | str, hour: Column | str) -> Column:
    """Monday-Friday, hours 7-9 or 17-19 (so until 09:59 and 19:59)."""
    d, h = _c(dow), _c(hour)
    return d.between(1, 5) & (h.between(7, 9) | h.between(17, 19))


def is_weekend(dow: Column | str) -> Column:
    return _c(dow).isin(0, 6)


def day_label(dow: Column | str) -> Column:
    mapping = F.create_map(*[x for k, v in DAY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[_c(dow)]
