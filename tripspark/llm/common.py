"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.session import scratch_path

# Share of documents kept out of every model fit, so that fitted models can be judged on them.
HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model may learn from; a null id is never held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS
    return F.coalesce(fold == 0, F.lit(False))


def text_slices(batches: Iterator[pa.RecordBatch], column: str | int,
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that each part holds about ``max_bytes`` of the text column (one row at least)."""
    for batch in batches:
        rows = batch.num_rows
        if rows:
            step = max(1, int(rows * max_bytes / max(batch.column(column).nbytes, 1)))
            for start in range(0, rows, step):
                yield batch.slice(start, step)


_kept_state: dict = {}


def worker_state(key: object, build: Callable[[], object]) -> object:
    """What a worker keeps from one task to the next; asking for another key lets go of it."""
    if key not in _kept_state:
        _kept_state.clear()
        _kept_state[key] = build()
    return _kept_state[key]


def release_worker_state() -> None:
    """Let go of what earlier tasks left in this worker, before work that needs much memory itself."""
    _kept_state.clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones in every run: those whose key has the smallest hashes."""
    return rows.orderBy(F.xxhash64(key), F.col(key)).limit(size)


def range_bounds(rows: DataFrame, key: str, parts: int) -> list:
    """Keys that cut the rows into about ``parts`` even ranges, found on 50 sampled keys a range.

    A key that many rows hold can appear more than once. The bounds spread work
    and never decide a result.
    """
    sampled = rows.select(key, F.rand(7).alias("_order")).filter(F.col(key).isNotNull())
    keys = sorted(row[0] for row in sampled.orderBy("_order").limit(50 * parts).select(key).collect())
    return [keys[len(keys) * i // parts] for i in range(1, parts)] if keys else []


def stored(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """The rows written as a table to the session's shared folder and read back: cuts lineage, survives lost executors."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
