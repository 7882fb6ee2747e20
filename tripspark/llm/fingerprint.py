"""Quartile digests of texts: short fingerprints whose difference follows that of the texts.

The hashed byte triplets of a text are counted in buckets. The digest holds, for
every bucket, in which quarter of all counts its own lies, and the text's length
on a logarithmic scale. The score of two digests adds the steps between their
quarters and between their lengths, and stops at a fixed bound.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.common import range_bounds
from tripspark.session import shuffle_partitions

BUCKETS = 1024


def digest(text: str) -> str:
    """The fingerprint of a text: a length code of two hex digits, then two bits a bucket."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    triplets = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(22), minlength=BUCKETS)
    quarters = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])
    codes = sum((counts > quarters[BUCKETS * k // 4]).astype(np.uint8) for k in (1, 2, 3)).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    return f"{min(255, round(8 * math.log2(len(data) + 1))):02x}{packed.tobytes().hex()}"


def _codes(fingerprint: str) -> tuple[int, np.ndarray]:
    packed = np.frombuffer(bytes.fromhex(fingerprint[2:]), np.uint8)
    return int(fingerprint[:2], 16), np.stack([packed >> shift & 3 for shift in (6, 4, 2, 0)]).astype(np.int8)


def likeness(left: str, right: str) -> float:
    """1 for equal fingerprints, 0 from a mean step of one quarter a bucket on."""
    if left == right:
        return 1.0
    (size_a, a), (size_b, b) = _codes(left), _codes(right)
    steps = int(np.abs(a - b).sum()) + 4 * abs(size_a - size_b)
    return 1.0 - min(steps, BUCKETS) / BUCKETS


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def fingerprint_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text after its last third gave way to its neighbour's beginning.

    Neighbours follow each other by descending key, rows with one key by text,
    null keys last; the first document follows the last. Per row: ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text counts as empty.

    Keys are cut into ranges, so each text is moved once; the first document of
    each range also goes to the range before it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    bounds = sorted(set(range_bounds(rows, "key", 4 * shuffle_partitions(spark)))) or [0]
    cut = Bucketizer(splits=[-math.inf, *map(float, bounds), math.inf], inputCol="_number", outputCol="_range",
                     handleInvalid="keep")
    placed = (cut.transform(rows.withColumn("_number", F.col("key").cast("double")))
              .withColumn("part", F.when(F.col("key").isNull(), 1).otherwise(-F.col("_range")).cast("int")))
    firsts = sorted((row.part, row.first) for row in  # one row a range
                    placed.groupBy("part").agg(F.max("key").alias("first")).collect())
    kind = rows.schema["key"].dataType.simpleString()
    # The first range follows the last.
    lent = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)],
                                 f"_first {kind}, _before int")
    own = placed.select("part", F.lit(0).alias("lent"), "key", "text")
    guests = (placed.join(F.broadcast(lent), F.col("key").eqNullSafe(F.col("_first")))
              .select(F.col("_before").alias("part"), F.lit(1).alias("lent"), "key", "text"))
    order = ["part", "lent", F.col("key").desc_nulls_last(), "text"]
    sorted_rows = own.unionByName(guests).repartition("part").sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(_compare, f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"
                                  ).withColumnRenamed("key", id_col)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None  # the document that still waits for its neighbour
    for batch in batches:
        out = []
        for part, lent, key, text in zip(*(batch.column(n).to_pylist() for n in ("part", "lent", "key", "text"))):
            if held and held[0] != part:
                held = None
            if lent and held is None:
                continue
            own = digest(text)
            if held:
                _, key_before, before, fingerprint = held
                changed = edited(before, text)
                new = digest(changed)
                out.append((key_before, len(before), hashlib.sha256(changed.encode()).hexdigest(), fingerprint, new,
                            likeness(fingerprint, new), likeness(fingerprint, own)))
            held = None if lent else (part, key, text, own)
        if out:
            key_type = batch.column("key").type
            types = [key_type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
