"""Group the spelling variants of a vocabulary: words that differ by one inserted, deleted or replaced character.

A block of words is held as bitsets: for every position and letter, which of its
words have that letter there, one bit a word. To search a word, its letters are
read one by one while four sets are kept: the words that agree so far, and those
that agree but for one replaced, one missing or one additional character. The
latter two look at the letter one position earlier or later. Each step takes a
few operations on 64 words at once, and all words of a block are searched together.

Blocks come from halves: one edit leaves the first or the second half of a word
intact. So words meet where they share a half and are equally long or one apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.common import stored, text_slices

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
BLOCK = 2048  # words of a bitset


def count_words(docs: DataFrame, *, text_col: str = "text", shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """``word`` and ``n``: how often each word of ``shortest`` characters or more occurs, from ``least`` times on.

    Words are runs of Latin letters with A-Z in lower case; a null text has none.
    """
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                               "n": pa.array(counts.values(), pa.int64())})

        for part in text_slices(batches, 0):
            for text in part.column(0).to_pylist():
                if text:
                    counts.update(find(text.encode().lower().decode()))  # bytes.lower leaves all but A-Z alone
            if len(counts) > 500_000:
                yield counted()
                counts.clear()
        if counts:
            yield counted()

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


class PositionIndex:
    """Bitsets over a block of words, per position and letter."""

    def __init__(self, words: list[str]):
        count, self.sizes = len(words), np.array([len(word) for word in words])
        width = int(self.sizes.max()) + 2
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        word = np.repeat(np.arange(count), self.sizes)
        letters, letter = np.unique(flat, return_inverse=True)
        self.letter = np.zeros((count, width), np.int64)
        self.letter[word, place] = letter
        self.bits = np.zeros((width, len(letters), -(-count // 64)), np.uint64)
        np.bitwise_or.at(self.bits, (place, letter, word // 64), np.uint64(1) << (word % 64).astype(np.uint64))

    def _of_size(self, size: int) -> np.ndarray:
        members = np.pad(self.sizes == size, (0, -len(self.sizes) % 64))
        return np.packbits(members, bitorder="little").view(np.uint64)

    def near(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word of ``size`` characters, any word) of the block that differ by exactly one edit."""
        searched = np.flatnonzero(self.sizes == size)
        same = np.full((len(searched), self.bits.shape[2]), ~np.uint64(0))
        replaced, shorter, longer = (np.zeros_like(same) for _ in range(3))
        for at in range(size):
            letter = self.letter[searched, at]
            here = self.bits[at, letter]
            replaced = replaced & here | same & ~here
            shorter = (shorter & self.bits[at - 1, letter] if at else shorter) | same  # the other word lacks a letter
            longer = (longer | same) & self.bits[at + 1, letter]  # the other word has a letter more
            same &= here
        found = (replaced & self._of_size(size) | shorter & self._of_size(size - 1)
                 | (longer | same) & self._of_size(size + 1))
        row, column = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return searched[row[hit]], column[hit] * 64 + bit


def near_pairs(words: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """(``word``, ``near``, ``n``, ``near_n``) for all words that differ by exactly one edit, in both directions.

    ``words`` holds different words of two characters or more, and their ``n``.
    Where more than ``block`` words share a half they are dealt into parts, and
    every two parts meet by themselves, so a group never holds more than two of them.
    """
    size, halves = F.length("word"), []
    for shorter in (size, size - 1):  # the length of the shorter word of a pair
        cut = F.floor(shorter / 2).cast("int")
        halves += [F.xxhash64(shorter, F.lit("first"), F.substring("word", F.lit(1), cut)),
                   F.xxhash64(shorter, F.lit("second"), F.right("word", shorter - cut))]
    entries = words.select("word", "n", F.explode(F.array(*halves)).alias("half"))
    crowded = (entries.groupBy("half").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > block)
               .select("half", F.ceil(F.col("members") / block).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word", F.lit("part")), F.col("parts"))
    meeting = (entries.join(crowded, "half", "left").fillna(1, ["parts"])
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select(F.xxhash64("half", F.least(own, "other"), F.greatest(own, "other")).alias("group"), "word", "n"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, block):
            counts = dict(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()))
            own, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
            index, names = PositionIndex(own), pa.array(own, pa.string())
            for size in np.unique(index.sizes).tolist():
                left, right = index.near(size)
                if len(left):
                    yield pa.RecordBatch.from_pydict({"word": names.take(pa.array(left)), "n": n[left],
                                                      "near": names.take(pa.array(right)), "near_n": n[right]})

    found = (meeting.repartition("group").sortWithinPartitions("group")
             .mapInArrow(run, "word string, n bigint, near string, near_n bigint"))
    return found.distinct()  # a pair can meet in several groups


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Rows sorted by group, cut into tables of ``least`` rows or a little more that end where a group ends."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(part.num_rows for part in kept) < 4 * least:
            continue
        table = pa.Table.from_batches(kept)
        ends, start = np.flatnonzero(np.diff(table.column("group").to_numpy())) + 1, 0
        for end in ends.tolist():
            if end - start >= least:
                yield table.slice(start, end - start)
                start = end
        kept = table.slice(start).to_batches()
    rest = pa.Table.from_batches(kept) if kept else None
    if rest:
        yield rest


def spelling_variants(words: DataFrame, *, factor: int = 10) -> DataFrame:
    """Each word's more usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the most frequent of the words that are one edit away (ties: the
    smallest in code-point order) if it occurs at least ``factor`` times as often,
    else null. ``root`` is where following the forms ends, the word itself if it
    has none. ``n_near`` counts the words one edit away.
    """
    words = stored(words.select("word", "n"), "words")
    near = (near_pairs(words).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")))
    usual = -F.col("top.less") >= F.col("n") * factor
    forms = stored(near.select("word", "n_near", F.when(usual, F.col("top.near")).alias("form"),
                               F.when(usual, -F.col("top.less")).alias("form_n")), "word-forms")
    # Each form occurs ``factor`` times as often as its word, so the largest count bounds the steps to a root.
    # Every round doubles the steps behind each word.
    steps = max(1, math.ceil(math.log(words.agg(F.max("n")).first()[0] or 1, factor)))
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                       "word-roots")
    return (words.join(forms, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
