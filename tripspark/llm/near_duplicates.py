"""Near-duplicate documents by DartMinHash signatures of word shingles.

Darts are thrown at every shingle's region, a strip as wide as its weight. Where
they land depends on the shingle alone, so shared shingles get the same darts.
Each dart has a rank and one of the signature's coordinates, and every
coordinate keeps its dart of lowest rank. Two weighted sets agree in a
coordinate with the probability of their weighted Jaccard similarity, and a set
needs few darts for each shingle instead of one hash for each coordinate.
Documents that agree in a whole band of coordinates are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.common import stored, text_slices, worker_state
from tripspark.operators.components import connected_components
from tripspark.session import checkpoint_dir

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _share(values: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1."""
    return (values >> np.uint64(11)).astype(float) / (1 << 53)


class WordHashes(dict):
    """64-bit hashes by word, emptied at ``limit`` entries."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, hashes: WordHashes, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``size`` words and how often each occurs.

    Words end at white space. A text of fewer words is one run; one without a word has none.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ numbers[i:i + len(runs)]) * _ODD
        runs ^= runs >> np.uint64(32)
    return np.unique(runs, return_counts=True)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, count: int,
                    coordinates: int) -> np.ndarray:
    """Signatures of ``count`` weighted sets; each element belongs to the set that ``owner`` names.

    Ranks are cut into ranges, the first ending at 1/64 and each next one twice
    as far. Sets go on to the next range until every coordinate has a dart, so a
    kept dart is always its coordinate's first.
    """
    signatures = np.zeros((count, coordinates), np.uint64)
    filled = np.zeros((count, coordinates), bool)
    filled[np.bincount(owner, minlength=count) == 0] = True
    # A strip wider than 1 is cut into cells of width 1; the last one may be narrower.
    cells = np.ceil(weights).astype(np.int64)
    nth = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    width = np.minimum(np.repeat(weights, cells) - nth, 1.0)
    strips, owner = _mixed(np.repeat(elements, cells) + _ODD * nth.astype(np.uint64)), np.repeat(owner, cells)
    start, length = 0.0, 1 / 64
    while not filled.all():
        open_sets = ~filled.all(1)
        wanted = open_sets[owner]
        strips, owner, width = strips[wanted], owner[wanted], width[wanted]
        # Ranges longer than 1 are cut as well, so that a cell gets one dart at most on average.
        parts = max(1, round(length))
        ranges = np.arange(parts) * (length / parts) + start
        seeds = _mixed(strips[:, None] ^ _mixed((ranges * 64 + 1).astype(np.uint64))[None]).ravel()
        chance, mean = _share(seeds), length / parts
        thrown, term, below = np.zeros(len(seeds), np.int64), np.exp(-mean), 0.0
        for k in range(1, 9):  # a Poisson number of darts; more than eight have a chance of one in a million
            below += term
            thrown += chance >= below
            term *= mean / k
        cell = np.repeat(np.arange(len(seeds)), thrown)
        order = np.arange(len(cell)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        darts = _mixed(seeds[cell] + _ODD * (order + 1).astype(np.uint64))
        hit = _share(_mixed(darts ^ np.uint64(1))) <= width[cell // parts]
        cell, darts = cell[hit], darts[hit]
        rank = ranges[cell % parts] + _share(_mixed(darts ^ np.uint64(2))) * mean
        slot = owner[cell // parts] * coordinates + (_mixed(darts ^ np.uint64(3)) % np.uint64(coordinates)).astype(int)
        late_first = np.argsort(-rank, kind="stable")
        slot, darts = slot[late_first], darts[late_first]
        free = ~filled.ravel()[slot]
        signatures.ravel()[slot[free]] = darts[free]  # the last one written has the lowest rank
        filled.ravel()[slot[free]] = True
        start, length = start + length, start + length
    return signatures


def _sign(bands: int, rows: int, size: int, weighted: bool):
    """Batches of (id, text) to batches of (id, shingle set, band hashes)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_state("word hashes", WordHashes)
        for part in text_slices(batches, "text", 1 << 20):
            sets = [shingles(text, hashes, size) for text in part.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
            counts = np.concatenate([n for _, n in sets]).astype(float)
            signature = dart_signatures(np.concatenate([s for s, _ in sets]),
                                        counts if weighted else np.ones(len(counts)), owner, len(sets), bands * rows)
            keys = signature.reshape(len(sets), bands, rows)
            folded = np.zeros(keys.shape[:2], np.uint64)
            for i in range(rows):
                folded = _mixed(folded + _ODD ^ keys[:, :, i])
            names = [hashlib.blake2b(s.tobytes() + (n.tobytes() if weighted else b""), digest_size=16).digest()
                     if len(s) else None for s, n in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names, pa.binary()),
                 pa.array([row if name else [] for row, name in zip(folded.view(np.int64), names)],
                          pa.list_(pa.int64()))], ["id", "same", "bands"])
    return sign


def _sets(size: int, weighted: bool):
    """Batches of (id, text) to batches of (id, sorted shingle hashes); repeats are elements of their own if weighted."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = worker_state("word hashes", WordHashes)
        for part in text_slices(batches, "text", 1 << 20):
            found = []
            for text in part.column("text").to_pylist():
                runs, counts = shingles(text, hashes, size)
                if weighted:
                    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    runs = np.sort(_mixed(np.repeat(runs, counts) + _ODD * nth.astype(np.uint64)))
                found.append(runs.tobytes())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], ["id", "runs"])
    return convert


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (a, b, runs of a, runs of b) to (a, b, exact similarity)."""
    for batch in batches:
        found = []
        for left, right in zip(batch.column("runs_a").to_pylist(), batch.column("runs_b").to_pylist()):
            x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            shared = int((y[place] == x).sum())
            found.append(shared / (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                                         ["a", "b", "similarity"])


def _neighbours(scored: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes that share a bucket's first member; each document meets about eight others."""
    member = (scored.join(groups.select(F.col("node").alias("b"), "label"), "b", "left")
              .join(scored.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / 8).alias("slots")), "a")
              .select("a", "b", "similarity", F.coalesce("label", "b").alias("label"),
                      F.expr("pmod(xxhash64(b), slots)").alias("slot")))
    other = member.select("a", "slot", F.col("b").alias("b_2"), F.col("label").alias("label_2"))
    return (member.filter(F.col("similarity") < similarity).join(other, ["a", "slot"])
            .filter(F.col("label") != F.col("label_2"))
            .select(F.least("b", "b_2").alias("a"), F.greatest("b", "b_2").alias("b")).distinct())


_SLOTS = 1 << 16


def _sharing_rare_runs(runs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that can be linked, found by their rarest shingles.

    Of two sets with similarity ``t``, in any common order of the elements, each
    has one of the shared ones among its first ``n - ceil(t * n) + 1``. With rare
    elements first, documents that only share a common passage don't meet; and if
    too few elements follow the first shared one, a pair is out as well. How
    common an element is comes from a table of fixed size; a coarse count costs
    comparisons, never a pair.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for own in batch.column("runs"):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.uint64) % _SLOTS, minlength=_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    common = np.zeros(_SLOTS, np.int64)
    for slot, n in runs.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n")).collect():
        common[slot] = n
    shared = runs.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, sizes = [], []
            for own in batch.column("runs"):
                elements = np.frombuffer(own.as_buffer(), np.uint64)
                order = np.lexsort((elements, shared.value[elements % _SLOTS]))
                first = len(order) - int(np.ceil(similarity * len(order) - 1e-9)) + 1
                chosen.append(elements[order[:first]].view(np.int64))
                sizes.append(len(order))
            row = np.repeat(np.arange(len(sizes)), list(map(len, chosen)))
            if len(row):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen)), *(batch.column(c).take(pa.array(row)) for c in ("id", "label")),
                     pa.array(np.array(sizes)[row]), pa.array(np.concatenate([np.arange(len(c)) for c in chosen]))],
                    ["run", "id", "label", "size", "before"])

    rare = (runs.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label"), "runs")
            .mapInArrow(rarest, "run bigint, id bigint, label bigint, size bigint, before bigint"))
    met = Window.partitionBy("run")  # runs within one class alone bring nothing together
    rare = rare.withColumn("mixed", F.min("label").over(met) != F.max("label").over(met)).filter("mixed").drop("mixed")
    rare = stored(rare, "rare-runs")
    other = rare.select("run", *[F.col(c).alias(f"{c}_2") for c in ("id", "label", "size", "before")])
    return (rare.join(other, "run")
            .filter((F.col("id") < F.col("id_2")) & (F.col("label") != F.col("label_2"))
                    & (F.least(F.col("size") - F.col("before"), F.col("size_2") - F.col("before_2"))
                       >= similarity / (1 + similarity) * (F.col("size") + F.col("size_2")) - 1e-6))
            .select(F.col("id").alias("a"), F.col("id_2").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                           similarity: float = 0.8, bands: int = 36, rows: int = 8,
                           weighted: bool = False) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``class_id`` (the smallest id of its class) and ``kept`` (the row has that id).

    Documents are linked when the Jaccard similarity of their shingles of
    ``size`` words is at least ``similarity``; classes are the groups that links
    connect. ``weighted`` counts a shingle as often as it occurs. A null text and
    one without a word are a class of their own. Rows that share an id share
    its class, the smallest of their texts'; a null id has no class and is not kept.

    Documents with equal shingles are merged before any comparison. Each bucket
    of a band then compares its members with its first one only. Members of one
    bucket that this leaves in different classes are compared with each other:
    first with a few, then with all that share a rare enough shingle. ``bands`` of
    ``rows`` coordinates miss a pair at 0.8 about once in 750 times, one at 0.85 hardly ever, and bring few
    documents together that only share a passage.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = (texts.filter("id is not null")
              .mapInArrow(_sign(bands, rows, size, weighted), "id bigint, same binary, bands array<bigint>").checkpoint())
    firsts = (signed.filter("same is not null").groupBy("same")
              .agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    hits = firsts.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = hits.groupBy("band", "value").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    starred = (hits.join(buckets.filter("first < last").drop("last"), ["band", "value"])
               .filter("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct().checkpoint())
    asked = starred.select(F.col("a").alias("id")).unionByName(starred.select(F.col("b").alias("id"))).distinct()
    runs = (texts.join(asked, "id", "left_semi").mapInArrow(_sets(size, weighted), "id bigint, runs binary")
            .checkpoint())

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(runs.select(F.col("id").alias("a"), F.col("runs").alias("runs_a")), "a")
                .join(runs.select(F.col("id").alias("b"), F.col("runs").alias("runs_b")), "b")
                .mapInArrow(_similarities, "a bigint, b bigint, similarity double"))

    scored = compared(starred).checkpoint()
    same = signed.join(firsts.select("same", F.col("id").alias("first")), "same").select("id", "first")
    links = scored.filter(F.col("similarity") >= similarity).select("a", "b")
    groups = connected_components(links, "a", "b")
    # Members of a bucket whose first one does not link them may still be linked with each other. Most of these are
    # found by comparing each with a few other members, the rest by the rare shingles that linked documents share.
    for find in (lambda: _neighbours(scored, groups, similarity), lambda: _sharing_rare_runs(runs, groups, similarity)):
        more = compared(find()).filter(F.col("similarity") >= similarity).select("a", "b").checkpoint()
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links, "a", "b")
    classes = (same.join(groups.withColumnRenamed("node", "first"), "first", "left")
               .groupBy("id").agg(F.min(F.coalesce("label", "first")).alias("class_id")))
    return (texts.select("id").join(classes, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("class_id"), F.lit(False))))
