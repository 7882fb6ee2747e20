"""Join helpers: broadcast a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) the warehouse is willing to ship to every executor.
MAX_BROADCAST_ROWS = 2_000_000


_checked: dict[tuple[int, int, int], bool] = {}


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for dimension tables read from files (zone lookup, hourly weather).
    The check reads at most ``max_rows + 1`` rows and is remembered per
    session and plan, so repeated queries over the same dimension pay for it
    once. Above the bound the join falls back to the shuffle join Spark plans
    by itself. Aggregated inputs should not use this: their count would run
    the aggregate twice; adaptive execution sizes those joins at run time.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(df) if small else df
