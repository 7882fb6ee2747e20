"""Categorical labels derived from trip and weather columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather categories in the order the rules are tried.
WEATHER_CATEGORIES = ["snow", "heavy_rain", "light_rain", "freezing", "clear"]

# Zone names that count as airport pickups in the corridor comparison.
AIRPORT_ZONES = ["JFK Airport", "LaGuardia Airport", "EWR"]
AIRPORT_SERVICE_ZONE = "Airports"
AIRPORT_GROUP = "Airport corridor behavior"
NON_AIRPORT_GROUP = "Non-airport behavior"

# Labels of the rush-hour comparison: 'peak hours' and 'off-peak hours'.
RUSH_LABEL = "Jam sibuk"
NON_RUSH_LABEL = "Non-jam sibuk"

# Persona names of the three customer segments, by cluster id.
SEGMENT_NAMES = {0: "Short Daily Commute", 1: "Mid-Range Travel", 2: "Long-Distance / Airport"}
ALL_SEGMENTS = "Semua Segmen"
UNKNOWN_SEGMENT = "Segmen tidak diketahui"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weather_category(snowfall: Column | str, precipitation: Column | str,
                     temperature: Column | str, heavy_rain_mm: float = 5.0) -> Column:
    """First rule that holds: snow, heavy rain, light rain, freezing, else clear.

    NULL measures make every comparison false, so trips without weather are 'clear'.
    """
    return (F.when(_c(snowfall) > 0, "snow")
            .when(_c(precipitation) > heavy_rain_mm, "heavy_rain")
            .when(_c(precipitation) > 0, "light_rain")
            .when(_c(temperature) < 0, "freezing")
            .otherwise("clear"))


def airport_group(zone: Column | str, service_zone: Column | str) -> Column:
    is_airport = _c(zone).isin(*AIRPORT_ZONES) | (_c(service_zone) == AIRPORT_SERVICE_ZONE)
    return F.when(is_airport, AIRPORT_GROUP).otherwise(NON_AIRPORT_GROUP)


def rush_period(is_rush: Column | str) -> Column:
    return F.when(_c(is_rush), RUSH_LABEL).otherwise(NON_RUSH_LABEL)


def segment_name(cluster_id: Column | str, names: dict[int, str] | None = None) -> Column:
    """Persona name by cluster id; an unmapped id is written as its decimal text."""
    names = SEGMENT_NAMES if names is None else names
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    cid = _c(cluster_id)
    return F.coalesce(mapping[cid], cid.cast("string"))


def distance_band_cluster(distance: Column | str, short_below: float = 2.0, mid_below: float = 8.0) -> Column:
    """Rule-based segment id by trip distance: 0 short, 1 mid-range, 2 long.

    A transparent stand-in for a fitted clustering, used where the segment
    queries must be reproducible without a trained model.
    """
    d = _c(distance)
    return F.when(d < short_below, 0).when(d < mid_below, 1).otherwise(2).cast("int")
