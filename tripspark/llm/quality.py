"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a few numbers. Each number is cut into bins, and boosting
visits the features in turn: a shallow tree over one feature's bins adds its
leaf values to that feature's lookup table. When all single tables are learnt,
the pairs of features that explain most of what is left get two-dimensional
tables the same way. A score is the sum of one entry per table, so a batch is
scored by looking up bins and adding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.common import bounded_sample, held_out, text_slices
from tripspark.session import checkpoint_dir

FEATURES = ("log_length", "upper", "lower", "digits", "sentence_marks", "exclamations", "bars_and_brackets",
            "other_symbols", "line_feeds", "word_length", "distinct_words", "distinct_lines", "longest_word")


def _byte_classes() -> np.ndarray:
    """For each byte, which of the counted classes it belongs to."""
    classes = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": bytes(range(97, 123)) + bytes(range(128, 256)),
               "digits": b"0123456789", "sentence_marks": b".,;:?'\"-", "exclamations": b"!",
               "bars_and_brackets": b"|<>[]{}()\\/=_", "other_symbols": b"#$%&*+@^`~", "line_feeds": b"\n"}
    table = np.zeros((256, len(classes)))
    for column, members in enumerate(classes.values()):
        table[list(members), column] = 1
    return table


_CLASSES = _byte_classes()


def text_features(text: str | None) -> list[float]:
    """The numbers a text is judged by; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(len(data), 1)
    return [math.log1p(len(data)), *shares.tolist(), len(data) / max(len(words), 1),
            len(set(words)) / max(len(words), 1) * math.log1p(len(words)), len(set(lines)) / max(len(lines), 1),
            math.log1p(max(map(len, words), default=0))]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, for single features and for pairs."""

    edges: list[np.ndarray]
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)]

    def margin(self, bins: list[np.ndarray]) -> np.ndarray:
        total = self.base + sum(table[column] for table, column in zip(self.single, bins))
        return total + sum((table[bins[a], bins[b]] for (a, b), table in self.pairs.items()), np.zeros(len(bins[0])))

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(self.bins(features)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def _best_cut(slope: np.ndarray, weight: np.ndarray, start: int, stop: int) -> tuple[float, int]:
    """The cut of bins ``start`` to ``stop`` that lowers the loss most, and by how much."""
    if stop - start < 2:
        return 0.0, start
    left, size = np.cumsum(slope[start:stop])[:-1], np.cumsum(weight[start:stop])[:-1]
    total, whole = slope[start:stop].sum(), weight[start:stop].sum()
    gain = left ** 2 / (size + 1) + (total - left) ** 2 / (whole - size + 1) - total ** 2 / (whole + 1)
    best = int(gain.argmax())
    return float(gain[best]), start + best + 1


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value by bin of a tree of depth two over one feature."""
    _, middle = _best_cut(slope, weight, 0, len(slope))
    cuts = sorted({0, len(slope), middle, _best_cut(slope, weight, 0, middle)[1],
                   _best_cut(slope, weight, middle, len(slope))[1]})
    values = np.zeros(len(slope))
    for start, stop in zip(cuts, cuts[1:]):
        values[start:stop] = slope[start:stop].sum() / (weight[start:stop].sum() + 1)
    return values


def _cross_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts a pair's table once across, then each half once along."""
    _, row = _best_cut(slope.sum(1), weight.sum(1), 0, len(slope))
    values, gain = np.zeros(slope.shape), 0.0
    for rows in (slice(0, row), slice(row, len(slope))):
        own, size = slope[rows].sum(0), weight[rows].sum(0)
        _, column = _best_cut(own, size, 0, len(own))
        for columns in (slice(0, column), slice(column, len(own))):
            total, count = own[columns].sum(), size[columns].sum() + 1
            values[rows, columns] = total / count
            gain += total ** 2 / count
    return gain, values


def fit_additive_model(features: np.ndarray, labels: np.ndarray, *, bins: int = 32, rounds: int = 150,
                       n_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables by cyclic boosting on the logistic loss. Without rows, every score is one half."""
    if not len(labels):
        return AdditiveModel([np.empty(0) for _ in FEATURES], 0.0, [np.zeros(1) for _ in FEATURES])
    grid = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, grid)) for column in features.T])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = math.log(share / (1 - share))
    model.single = [np.zeros(len(edges) + 1) for edges in model.edges]
    columns = model.bins(features)
    margin = np.full(len(labels), model.base)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _sigmoid(margin)
        return (np.bincount(index, labels - chance, size), np.bincount(index, chance * (1 - chance), size))

    for _ in range(rounds):
        for table, column in zip(model.single, columns):
            step = rate * _tree(*sums(column, len(table)))
            table += step
            margin += step[column]
    shapes = {(a, b): (len(model.single[a]), len(model.single[b])) for a, b in combinations(range(len(columns)), 2)}
    cells = {pair: columns[pair[0]] * shape[1] + columns[pair[1]] for pair, shape in shapes.items()}

    def grown(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = shapes[pair]
        slope, weight = sums(cells[pair], shape[0] * shape[1])
        return _cross_tree(slope.reshape(shape), weight.reshape(shape))

    chosen = sorted(shapes, key=lambda pair: -grown(pair)[0])[:n_pairs]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * grown(pair)[1]
            table += step
            margin += step.ravel()[cells[pair]]
    return model


def with_features(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its key and the numbers of its whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            numbers = pa.array(map(text_features, part.column("text").to_pylist()), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("key"), numbers], ["key", "features"])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(measure, f"key {kind}, features array<double>").withColumnRenamed("key", id_col)


def score_quality(docs: DataFrame, labels: DataFrame, *, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", fit_rows: int = 50_000, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``held_out``, ``score`` (0 to 1, higher is better), ``predicted`` (1 or 0).

    The model learns from at most ``fit_rows`` labelled documents outside the
    held-out fifth, drawn by a hash of their key; every document is scored.
    Documents without key or label are scored and never learnt from; one with
    several labels counts with their mean. Null and empty texts get the score of
    an empty text. Columns beside key and text are not read.
    """
    checkpoint_dir(docs.sparkSession)
    measured = with_features(docs, id_col=id_col, text_col=text_col).checkpoint()  # texts are read once
    known = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(id_col).agg(F.avg(label_col).alias("_label")))
    drawn = F.broadcast(bounded_sample(known, id_col, fit_rows))  # fit_rows bounds its size
    rows = measured.join(drawn, id_col).select("features", "_label").orderBy(F.xxhash64(id_col)).limit(fit_rows)
    fitted = rows.toArrow()
    features = np.array(fitted.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    model = docs.sparkSession.sparkContext.broadcast(
        fit_additive_model(features, fitted.column("_label").to_numpy().astype(float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("held_out"),
                                              pa.array(model.value.score(numbers))], ["key", "held_out", "score"])

    rows = measured.select(F.col(id_col).alias("key"), held_out(F.col(id_col)).alias("held_out"), "features")
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(score, f"key {kind}, held_out boolean, score double")
            .select(F.col("key").alias(id_col), "held_out", "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
