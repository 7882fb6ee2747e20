"""Near-duplicate vectors by product quantisation and an exact cosine.

Equal vectors are merged first. Every vector joins the inverted list of its
nearest coarse centre; what is left of it after that centre is coded by
subspace. To find its neighbours, a vector visits the lists near enough to hold
one. There a table of distances from the vector's own residual to every code
gives a bound on each distance, and the few vectors within it are compared by
their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.common import bounded_sample
from tripspark.operators.components import connected_components
from tripspark.session import checkpoint_dir

SUBSPACES, CODES = 8, 64
LINKS = "id bigint, n bigint, other bigint"


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def _centres(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters at most, by Lloyd's method from evenly drawn points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(steps):
        own = _nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centres and, for each slice of the dimensions, the codes of what they leave."""

    coarse: np.ndarray
    slices: list[slice]
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Quantiser:
        coarse = _centres(points, lists)
        left = points - coarse[_nearest(points, coarse)]
        cuts = np.linspace(0, points.shape[1], min(SUBSPACES, points.shape[1]) + 1).astype(int)
        slices = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return cls(coarse, slices, [_centres(left[:, s], CODES) for s in slices])

    def codes(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each row and how far the coded vector is from it."""
        codes = np.stack([_nearest(residuals[:, s], book) for s, book in zip(self.slices, self.codebooks)], 1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.codebooks)], 1)
        return codes.astype(np.uint8), np.linalg.norm(residuals - coded, axis=1)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every row (not coded) to every coded vector of the same list, by table lookup."""
        total = np.zeros((len(residuals), len(codes)))
        for i, (s, book) in enumerate(zip(self.slices, self.codebooks)):
            table = ((residuals[:, None, s] - book[None]) ** 2).sum(2)
            total += table[:, codes[:, i]]
        return np.sqrt(total)

    def lists_near(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own list, and a mask of the lists whose border is within ``reach`` of it."""
        squares = (self.coarse ** 2).sum(1) - 2 * points @ self.coarse.T
        own = squares.argmin(1)
        apart = np.linalg.norm(self.coarse[own][:, None] - self.coarse[None], axis=2)
        to_border = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * np.maximum(apart, 1e-12))
        return own, to_border <= reach


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column without nulls."""
    points = column.flatten().to_numpy().astype(float).reshape(len(column), -1)
    scaled = points / np.abs(points).max(1, keepdims=True)  # squares neither vanish nor overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Few edges that join the same nodes as the given ones."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[:len(left)], index[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    joined = label != np.arange(len(nodes))
    return np.stack([nodes[joined], nodes[label[joined]]], 1)


def link_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cosine: float = 0.93, fit_rows: int = 20_000, list_rows: int = 1_000,
                 most_lists: int = 4_096, block_rows: int = 8_192, spread: float = 4.0) -> DataFrame:
    """Per row of ``vectors``: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their labels are equal and their cosine, in
    double precision, is at least ``cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the row that has it. Vectors that are null, zero or hold null or
    non-finite numbers, and rows without label or id, link with nothing. Vectors of
    different lengths have no cosine; each length is quantised and searched by itself.

    A vector at the linking distance ``r`` lies, in any one direction, within
    ``spread * r / sqrt(dimensions)`` nearly always; lists whose border is nearer
    than that are visited. ``spread = sqrt(dimensions)`` visits every list that
    could hold a link. Within a visited list no link is lost.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("vector", lambda x: x != 0))
    classes = (rows.filter(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
               .checkpoint())
    # Embeddings come from few models, so there are few lengths.
    sizes = classes.groupBy(F.size("vector").alias("d")).count().filter("count > 1").orderBy("d").collect()
    found = [_search(classes.filter(F.size("vector") == d), d, count, cosine, fit_rows, list_rows, most_lists, block_rows,
                     spread) for d, count in sizes]
    found = reduce(DataFrame.unionByName, found, spark.createDataFrame([], LINKS))
    links = found.filter("other is null").groupBy("id").agg(F.sum("n").alias("links"))
    groups = connected_components(found.filter("other is not null"), "id", "other")
    answers = (classes.join(links, "id", "left")
               .join(groups.select(F.col("node").alias("id"), F.col("label").alias("smallest")), "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                       F.coalesce("smallest", "id").alias("smallest")))
    return _answer(rows, answers, id_col)


def _search(usable: DataFrame, dimensions: int, count: int, cosine: float, fit_rows: int, list_rows: int,
            most_lists: int, block_rows: int, spread: float) -> DataFrame:
    """The links among different vectors of one length, as link counts and as edges that join the linked ones."""
    spark, reach = usable.sparkSession, math.sqrt(2 - 2 * cosine)
    sample = _units(bounded_sample(usable, "id", fit_rows).toArrow().column("vector").combine_chunks())
    shared = spark.sparkContext.broadcast(
        Quantiser.fit(sample, max(1, min(most_lists, count // list_rows))))
    border = min(1.0, spread / math.sqrt(dimensions)) * reach

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1_000):
                batch = whole.slice(start, 1_000)
                units = _units(batch.column("vector"))
                own, near = quantiser.lists_near(units, border)
                codes, errors = quantiser.codes(units - quantiser.coarse[own])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own.astype(np.int32)), pa.array([np.flatnonzero(x) for x in near],
                                                                              pa.list_(pa.int32())),
                     pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(errors)],
                    [*batch.schema.names, "list", "near", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in usable.schema}
    placed = usable.mapInArrow(place, ", ".join(f"{k} {v}" for k, v in kinds.items())
                               + ", list int, near array<int>, codes binary, error double").checkpoint()
    blocks = (placed.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")))
    members = placed.join(blocks, ["label", "list"]).select(
        "label", "list", F.expr("pmod(xxhash64(id), blocks)").cast("int").alias("block"), F.lit(False).alias("asks"),
        "id", "n", "vector", "codes", "error")
    asking = (placed.withColumn("list", F.explode("near")).join(blocks, ["label", "list"])
              .select("label", "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                      F.lit(True).alias("asks"), "id", "n", "vector", F.lit(None).cast("binary").alias("codes"),
                      F.lit(None).cast("double").alias("error")))
    key = ["label", "list", "block"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser, at, block = shared.value, None, []
        for whole in batches:
            names = list(zip(*(whole.column(k).to_pylist() for k in [*key, "asks"])))
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for start, stop in zip(cuts, cuts[1:]):
                part = whole.slice(start, stop - start)
                if names[start][:3] != at:
                    at, block = names[start][:3], []
                if not names[start][3]:
                    block.append(part)
                    continue
                if len(block) > 1:
                    block = [pa.Table.from_batches(block).combine_chunks().to_batches()[0]]
                for first in range(0, part.num_rows if block else 0, 256):
                    yield from _links(quantiser, at[1], block[0], part.slice(first, 256), cosine, reach)

    return (members.unionByName(asking).repartition(*key).sortWithinPartitions(*key, "asks")
            .mapInArrow(compare, LINKS).checkpoint())


def _links(quantiser: Quantiser, number: int, block: pa.RecordBatch, asking: pa.RecordBatch, cosine: float,
           reach: float) -> Iterator[pa.RecordBatch]:
    """Link counts of the asking vectors within one block, and edges that join the linked ones."""
    ids, others = block.column("id").to_numpy(), asking.column("id").to_numpy()
    points, units = _units(asking.column("vector")), _units(block.column("vector"))
    codes = np.frombuffer(b"".join(block.column("codes").to_pylist()), np.uint8).reshape(len(ids), -1)
    bound = quantiser.distances(points - quantiser.coarse[number], codes) - block.column("error").to_numpy()
    row, column = np.nonzero((bound <= reach + 1e-9) & (others[:, None] != ids))
    linked = np.einsum("ij,ij->i", points[row], units[column]) >= cosine
    row, column = row[linked], column[linked]
    counts = np.bincount(row, block.column("n").to_numpy()[column], len(others)).astype(np.int64)
    edges = _spanning_edges(others[row], ids[column])
    some = counts > 0
    if some.any():
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([others[some], edges[:, 0]])),
            pa.array(np.concatenate([counts[some], np.zeros(len(edges), np.int64)])),
            pa.array([*[None] * int(some.sum()), *edges[:, 1].tolist()], pa.int64())], ["id", "n", "other"])


def _answer(rows: DataFrame, answers: DataFrame | None, id_col: str) -> DataFrame:
    if answers is None:
        found = rows.select("id", F.lit(None).cast("bigint").alias("links"), F.col("id").alias("smallest"))
    else:
        found = rows.join(answers, ["label", "vector"], "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "id"))
    return found.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                        group.alias("component_id"), F.coalesce(F.col("id") == group, F.lit(False)).alias("kept"))
