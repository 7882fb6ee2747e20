"""Comparing a Spark result with a DuckDB result as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["trip_records", "zone_lookup", "weather_fetches", "zone_shapes", "dashboard_requests"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, tol: float = 1e-6, ordered: bool = False) -> None:
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(duck_pdf.columns), (list(got_pdf.columns), list(duck_pdf.columns))
    got, want = rows_of(got_pdf), rows_of(duck_pdf)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, float) or isinstance(b, float):
                ok = (a is None and b is None) or (a is not None and b is not None and
                                                   abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))))
            else:
                ok = a == b
            assert ok, f"row {i} col {list(duck_pdf.columns)[j]}: spark {g} != duckdb {w}"
