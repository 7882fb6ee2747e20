"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written from its last label to its first (``com.example.www.``), so a
rule for a host and all its subdomains covers one interval of these keys.
Intervals of two rules are nested or apart. URLs and rules are sorted together,
and one sweep keeps the stack of hosts whose interval holds the current key;
only their paths are left to compare.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.common import range_bounds
from tripspark.session import shuffle_partitions

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PLACED = ("part int, key string, is_url boolean, stop string, id {kind}, host string, path string, "
           "verdict string")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, _PARTS, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from the last to the first, each with a full stop behind it."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits the URLs of its
    host and of all subdomains whose path starts with its own path. The longest
    rule (host and path) wins; of equal rules, ``block`` does. Without a rule the
    verdict is ``otherwise``. A URL that is null or has no ``://`` has an empty
    host and path and fits no rule. Repeated rows stay.

    Keys are cut into ranges by a sample. A rule goes to every range that its
    interval meets, a URL to one of those that hold its key, so that the URLs of
    one crowded key spread over several ranges.
    """
    urls = (pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
            .withColumn("key", F.concat(host_key(F.col("host")), "path")))
    bounds = range_bounds(urls, "key", 4 * shuffle_partitions(pages.sparkSession))
    kind = urls.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each row its ranges; a rule's interval ends before the key with ``/`` for its last full stop."""
        for batch in batches:
            keys, stops = batch.column("key").to_pylist(), batch.column("stop").to_pylist()
            rows, parts = [], []
            for row, (key, stop) in enumerate(zip(keys, stops)):
                first, last = bisect_left(bounds, key), bisect_right(bounds, stop or key)
                if stop is None:
                    first = last = first + crc32(f"{row} {key}".encode()) % (last - first + 1)
                parts += range(first, last + 1)
                rows += [row] * (last - first + 1)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *batch.take(pa.array(rows, pa.int64())).columns],
                                             ["part", *batch.schema.names])

    both = urls.select("key", F.lit(True).alias("is_url"), F.lit(None).cast("string").alias("stop"), "id", "host",
                       "path", F.lit(None).cast("string").alias("verdict")).unionByName(
        rules.withColumn("key", host_key(F.col("host")))
        .select("key", F.lit(False).alias("is_url"), F.regexp_replace("key", r"\.$", "/").alias("stop"),
                F.lit(None).cast(kind).alias("id"), "host", "path", "verdict"))
    placed = both.mapInArrow(place, _PLACED.format(kind=kind))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, open_hosts = None, []  # (end of interval, host, verdict by path, sizes of paths), outer hosts first
        for batch in batches:
            found = []
            for now, key, is_url, stop, own, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if now != part:
                    part, open_hosts = now, []
                while open_hosts and open_hosts[-1][0] <= key:
                    open_hosts.pop()
                if is_url:
                    found.append((own, host, path, *_longest(open_hosts, path, otherwise)))
                    continue
                if not open_hosts or open_hosts[-1][1] != host:
                    open_hosts.append((stop, host, {}, set()))
                *_, by_path, sizes = open_hosts[-1]
                sizes.add(len(path))
                by_path[path] = max(verdict, by_path.get(path, verdict))  # "block" sorts after "allow"
            if found:
                types = [batch.column("id").type, *[pa.string()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 ["id", "host", "path", "rule", "verdict"])

    return (placed.repartition("part").sortWithinPartitions("part", "key", "is_url", "host")
            .mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))


def _longest(open_hosts: list[tuple], path: str, otherwise: str) -> tuple[str | None, str]:
    best, verdict = None, otherwise
    for _, host, by_path, sizes in open_hosts:
        for size in sizes:
            if size <= len(path) and path[:size] in by_path and len(host) + size > len(best or ""):
                best, verdict = host + path[:size], by_path[path[:size]]
    return best, verdict
