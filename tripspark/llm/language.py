"""Language identification by known words first, then by ever shorter pieces of unknown ones.

The model holds the log frequency of words in each language. A text's words are
scored with it. A word that no language's list holds is scored by its character
n-grams: the longest ones first, and shorter ones only when no longer one is known.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.llm.common import bounded_sample, held_out, text_slices, worker_state

UNDETERMINED = "und"
GRAM_SIZES = (5, 4, 3, 2, 1)
_WORDS = re.compile(r"[^\W\d_]+").findall


@dataclass
class Frequencies:
    """Log frequencies of strings: ``places`` has each one's row of ``table``, which has a column a language."""

    places: dict[str, int]
    table: np.ndarray

    @classmethod
    def of(cls, counts: list[Counter]) -> Frequencies:
        places = {string: i for i, string in enumerate(dict.fromkeys(chain(*counts)))}
        table = np.full((len(places), len(counts)), 0.1)
        for i, own in enumerate(counts):
            table[[places[string] for string in own], i] += list(own.values())
        return cls(places, np.log(table / table.sum(0)).astype(np.float32))


@dataclass
class LanguageModel:
    """Languages and the log frequencies in them of words and, by size, of n-grams."""

    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]


def build_model(counted: list[tuple[str, str, int]]) -> LanguageModel:
    """A model from (language, word, count) rows, with every n-gram of these words."""
    words: dict[str, Counter] = defaultdict(Counter)
    for language, word, count in counted:
        words[language][word] += count
    languages = sorted(words)

    def grams(own: Counter, n: int) -> Counter:
        found: Counter = Counter()
        for word, count in own.items():
            padded = f" {word} "
            for at in range(len(padded) - n + 1):
                found[padded[at:at + n]] += count
        return found

    return LanguageModel(languages, Frequencies.of([words[x] for x in languages]),
                         {n: Frequencies.of([grams(words[x], n) for x in languages]) for n in GRAM_SIZES})


class WordScores(dict):
    """Log frequencies by word, remembered for up to ``limit`` words; unknown words are scored by their n-grams."""

    def __init__(self, model: LanguageModel, limit: int = 50_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.unknown = np.zeros(len(model.languages))

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) >= self.limit:
            self.clear()
        place = self.model.words.places.get(word)
        self[word] = row = self.by_grams(word) if place is None else self.model.words.table[place]
        return row

    def by_grams(self, word: str) -> np.ndarray:
        padded = f" {word} "
        for n in GRAM_SIZES:
            places = self.model.grams[n].places
            known = [places[g] for g in {padded[i:i + n] for i in range(len(padded) - n + 1)} if g in places]
            if known:
                return self.model.grams[n].table[known].mean(0)
        return self.unknown


def predict(text: str | None, scores: WordScores) -> tuple[str, float]:
    """The likeliest language and the model's belief in it, from 0 to 1.

    The belief weighs the languages by their mean score per word, counted for
    eight words at most: long texts do not all end at certainty. A null text or
    one without a letter is undetermined with score 0.
    """
    counts = Counter(_WORDS((text or "").lower()))
    if not any(c.isalpha() for word in counts for c in word):
        return UNDETERMINED, 0.0
    if not scores.model.languages:
        return UNDETERMINED, 0.0
    n_words = counts.total()
    total = np.fromiter(counts.values(), float, len(counts)) @ np.array(list(map(scores.__getitem__, counts)))
    mean = total / n_words * min(n_words, 8)
    odds = np.exp(mean - mean.max())
    best = int(odds.argmax())
    return scores.model.languages[best], float(odds[best] / odds.sum())


def fit_language_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       fit_rows: int = 10_000, vocabulary: int = 100_000) -> LanguageModel:
    """Count the words of at most ``fit_rows`` labelled documents outside the held-out fifth.

    The documents are drawn by a hash of their key. Each language brings its
    ``vocabulary`` most frequent words into the model, so that one with few
    documents keeps its words beside the others.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()
                           & ~held_out(F.col(id_col)))
    drawn = F.broadcast(bounded_sample(labelled.select(id_col).distinct(), id_col, fit_rows))  # bounded by fit_rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for part in text_slices(batches, "text"):
            for language, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                counts[language].update(_WORDS(text.lower()))
        rows = [(language, word, n) for language, own in counts.items() for word, n in own.items()]
        for start in range(0, len(rows), 50_000):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows[start:start + 50_000]))),
                                             ["lang", "word", "n"])

    counted = (labelled.join(drawn, id_col, "left_semi")
               .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
               .mapInArrow(count, "lang string, word string, n bigint")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return build_model([tuple(row) for row in
                        counted.withColumn("place", place).filter(F.col("place") <= vocabulary).drop("place").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                       lang_out: str = "lang_pred", score_out: str = "lang_score") -> DataFrame:
    """The rows with the predicted language and its score added.

    All columns pass through. A column that already has one of the two output
    names is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the model's vocabulary
    rows = docs.drop(*(name for name in (lang_out, score_out) if name != text_col))
    at, key = rows.columns.index(text_col), ("languages", uuid.uuid4().hex)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = worker_state(key, lambda: WordScores(shared.value))
        for part in text_slices(batches, at):
            found = [predict(text, scores) for text in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             [*part.schema.names, lang_out, score_out])

    added = [T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType())]
    return rows.mapInArrow(identify, T.StructType([*rows.schema.fields, *added]))
