"""Exact removal of long passages that occur earlier in the corpus.

A byte goes when a string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller key, or before it in the same document.
The first copy of every passage stays.

Strings that are equal must meet, and few others should. Every string holds a
run of bytes with the smallest hash, its anchor, and equal strings have equal
anchors. The strings of a document that share one anchor form a segment of the
text. Segments are grouped by anchor: of equal segments all but the first are
copies. Only where segments with one anchor differ, their texts are sent out
and put in suffix order. There, the longest previous factor of a position
follows from the nearest smaller positions before and after it; it reaches
``length`` exactly for the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.llm.common import release_worker_state, stored, text_slices

_ODD = np.uint64(0x9E3779B97F4A7C15)
# A place packs the first byte (31 bits) and the number of strings that start from there on (8).
_START_BITS, _COUNT_BITS = 31, 8
_NO_KEY = (1 << 63) - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, built from runs of doubling length."""
    powers, factor, found, done, width = data.astype(np.uint64) + np.uint64(1), np.array([_ODD]), None, 0, 1
    while True:
        if size & width:
            part = powers[done:len(data) - size + done + 1] if size - done == width else powers[done:]
            found = part if found is None else found[:len(part)] * factor + part[:len(found)]
            done += width
        if done == size:
            return _mixed(found)
        powers = powers[:-width] * factor + powers[width:]
        factor, width = factor * factor, 2 * width


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    lowest = values
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(lowest[:count], lowest[width - size:width - size + count])


def _anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at each position, and where it stands: the first of equal ones."""
    hashes = _window_hashes(data, gram)
    bits = np.uint64(len(data).bit_length())
    ordered = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_minimum(ordered, length - gram + 1) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    return hashes[at], at


def _pack(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return starts << _COUNT_BITS | counts


def _unpack(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> _COUNT_BITS & (1 << _START_BITS) - 1, places & (1 << _COUNT_BITS) - 1


def _segments(length: int, gram: int):
    """Batches of (doc, version, text) to batches of segments; copies found within a batch are already settled."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_state()
        for part in text_slices(batches, "text", 1 << 20):
            texts = [text.encode() for text in part.column("text").to_pylist()]
            sizes = np.array([len(text) for text in texts])
            keys = np.stack([part.column(c).to_numpy() for c in ("doc", "version")], 1)
            once = np.sort(np.unique(keys, axis=0, return_index=True)[1])  # rows that repeat key and text are one document
            long = once[sizes[once] >= length]
            if not len(long):
                continue
            data = np.frombuffer(b"".join([texts[i] for i in long]), np.uint8)
            stops = np.cumsum(sizes[long])
            begins = stops - sizes[long]
            anchors, at = _anchors(data, length, gram)
            strings = _window_hashes(data, length)
            owner = np.repeat(np.arange(len(long)), sizes[long])[:len(anchors)]
            inside = np.arange(len(anchors)) <= (stops - length)[owner]
            cut = np.ones(len(anchors), bool)
            cut[1:] = (at[1:] != at[:-1]) | ~inside[1:] | ~inside[:-1]
            edges = np.flatnonzero(cut)
            lengths = np.diff(np.append(edges, len(anchors)))
            first, count = edges[inside[edges]], lengths[inside[edges]]
            anchor = anchors[first]
            content = _mixed(strings[first] * _ODD + strings[first + count - 1])
            row = owner[first]
            doc, version = keys[long][row].T
            place = _pack(first - begins[row], count)
            order = np.lexsort((place, version, doc, content, anchor))
            anchor, content, doc, version, place = (x[order] for x in (anchor, content, doc, version, place))
            settled = np.zeros(len(order), bool)
            settled[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            own = (doc ^ version).astype(np.uint64) * _ODD + place.astype(np.uint64)
            anchor = np.where(settled, _mixed(own), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(version),
                 pa.array(place), pa.array(settled)], ["anchor", "content", "doc", "version", "place", "settled"])
    return find


def _contexts(length: int):
    """Batches of documents with the segments asked of them to batches of texts, one a segment.

    Segments of a crowded anchor are sent as the hashes of their single strings.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            keys, docs, versions, places, texts = [], [], [], [], []
            for doc, version, text, asked in zip(*(part.column(c).to_pylist()
                                                   for c in ("doc", "version", "text", "asked"))):
                data = text.encode()
                for segment in asked:
                    place = segment["place"]
                    start, count = (int(x) for x in _unpack(np.int64(place)))
                    context = data[start:start + count - 1 + length]
                    if not segment["crowded"]:
                        keys.append(segment["anchor"])
                        docs.append(doc)
                        versions.append(version)
                        places.append(place)
                        texts.append(context)
                        continue
                    keys += _window_hashes(np.frombuffer(context, np.uint8), length).view(np.int64).tolist()
                    docs += [doc] * count
                    versions += [version] * count
                    places += [place - count + 1 + (i << _COUNT_BITS) for i in range(count)]
                    texts += [None] * count
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (keys, docs, versions, places)),
                                              pa.array(texts, pa.binary())],
                                             ["anchor", "doc", "version", "place", "context"])
    return send


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position's next ``length`` bytes among all positions; equal strings share a rank.

    Ranks of strings of doubling length come from sorting pairs of ranks.
    Positions nearer to the end than ``length`` are not ranked.
    """
    ranks, size = data.astype(np.int64), 1
    while size < length:
        step = min(size, length - size)
        pairs = ranks[:len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        size += step
        ranks = np.unique(pairs, return_inverse=True)[1] if size > 4 else pairs
    return ranks


def earlier_matches(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each of the ascending positions an earlier one with the same next bytes, or -1.

    In suffix order, with equal strings in text order, the nearest smaller
    position before a string is its longest previous factor's: it stands right
    before the string if an equal one occurs earlier. The nearest smaller
    position after it starts a different string and can't match as far.
    """
    order = np.argsort(ranks[positions], kind="stable")
    sorted_ranks, matches = ranks[positions][order], np.full(len(positions), -1)
    same = np.flatnonzero(sorted_ranks[1:] == sorted_ranks[:-1]) + 1
    matches[order[same]] = positions[order[same - 1]]
    return matches


def _copies(length: int, enough: int = 1 << 20):
    """Batches of contexts, sorted by anchor, document and place, to the places of copies."""
    def out(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        doc, version = (pa.array(batch.column(c).to_numpy()[row]) for c in ("doc", "version"))
        return pa.RecordBatch.from_arrays([doc, version, pa.array(place)], ["doc", "version", "place"])

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Contexts of whole anchors: the strings that an earlier context holds."""
        texts = batch.column("context").to_pylist()
        sizes = np.array([len(text) for text in texts])
        begins = np.cumsum(sizes) - sizes
        starts, counts = _unpack(batch.column("place").to_numpy())
        row = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ranks = suffix_ranks(np.frombuffer(b"".join(texts), np.uint8), length)
        copied = earlier_matches(ranks, begins[row] + nth) >= 0
        row, nth = row[copied], nth[copied]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (nth[1:] != nth[:-1] + 1)
        first = np.flatnonzero(fresh)
        lengths = np.diff(np.append(first, len(row)))
        row, nth = row[first], nth[first]
        place = batch.column("place").to_numpy()[row]
        return out(batch, row, place - counts[row] + lengths + (nth << _COUNT_BITS))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            alone = batch.filter(batch.column("context").is_null())
            if alone.num_rows:  # equal hashes stand together, the first string of the corpus in front
                keys = alone.column("anchor").to_numpy()
                copy = np.concatenate([[keys[0] == last], keys[1:] == keys[:-1]])
                last = keys[-1]
                yield out(alone, copy, alone.column("place").to_numpy()[copy])
            batch = batch.filter(batch.column("context").is_valid())
            if batch.num_rows:
                held.append(batch)
                size += batch.column("context").nbytes
            if size >= enough:
                whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                keys = whole.column("anchor").to_numpy()
                stop = int(np.flatnonzero(keys == keys[-1])[0])  # the last anchor may go on
                if stop:
                    yield compare(whole.slice(0, stop))
                held = [whole.slice(stop)]
                size = 0 if stop else size
        if held and (whole := pa.Table.from_batches(held).combine_chunks()).num_rows:
            yield compare(whole.to_batches()[0])
    return find


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   gram: int = 32, crowded: int = 20_000, whole_characters: bool = False) -> DataFrame:
    """The rows of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary) added.

    All columns pass through; one with an added name is replaced. A null text
    counts as empty. Null keys count as the largest; documents that share a key
    are ordered by a hash of their texts, and rows that repeat key and text are
    one document. Strings are judged on the texts as they come.

    ``whole_characters`` also removes the rest of characters that a cut divides,
    so that what is kept is valid text.

    An anchor with more than ``crowded`` segments, as at the edges of a passage
    that very many documents hold, is not compared in one group: its strings are
    grouped one by one.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*(c for c in added if c not in (id_col, text_col)))
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_KEY))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(doc.alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    segments = texts.mapInArrow(
        _segments(length, gram),
        "anchor bigint, content bigint, doc bigint, version bigint, place bigint, settled boolean")
    by_content = Window.partitionBy("anchor", "settled").orderBy("content", "doc", "version", "place")
    whole = by_content.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    as_before = {c: F.lag(c).over(by_content).eqNullSafe(F.col(c)) for c in ("content", "doc", "version", "place")}
    copy = F.col("settled") | as_before["content"]
    again = as_before["content"] & as_before["doc"] & as_before["version"] & as_before["place"]  # of a repeated row
    found = stored(
        segments.select("anchor", "doc", "version", "place", copy.alias("copy"), again.alias("again"),
                        (F.first("content").over(whole) != F.last("content").over(whole)).alias("differ"),
                        (F.count("content").over(whole) > crowded).alias("crowded"))
        .filter("(copy or differ) and not again").drop("again"), "repeats")
    asked = (found.filter("not copy").groupBy("doc", "version")
             .agg(F.collect_list(F.struct("place", "anchor", "crowded")).alias("asked")))
    more = (texts.join(asked, ["doc", "version"]).dropDuplicates(["doc", "version"])
            .mapInArrow(_contexts(length), "anchor bigint, doc bigint, version bigint, place bigint, context binary")
            .repartition("anchor").sortWithinPartitions("anchor", "doc", "version", "place")
            .mapInArrow(_copies(length), "doc bigint, version bigint, place bigint"))
    removed = (found.filter("copy").select("doc", "version", "place").unionByName(more)
               .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.collect_list("place").alias("_places")))
    marked = docs.withColumns({"_doc": doc, "_version": F.xxhash64(text)}).join(removed, ["_doc", "_version"], "left")
    marked = marked.drop("_doc", "_version")
    at = marked.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, at):
            rows = []
            for own, places in zip(part.column(at).to_pylist(), part.column("_places").to_pylist()):
                data = (own or "").encode()
                rows.append((len(data), *_without(data, places, length, whole_characters)))
            new = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], [*part.schema.names[:-1], *added])

    kinds = [T.LongType(), T.LongType(), T.LongType(), T.BinaryType()]
    return marked.mapInArrow(cut, T.StructType([*docs.schema.fields, *map(T.StructField, added, kinds)]))


def _without(data: bytes, places: list[int] | None, length: int, whole_characters: bool) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left."""
    if not places:
        return 0, 0, data
    starts, counts = _unpack(np.array(places))
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + counts - 1 + length, -1)
    gone = np.cumsum(steps[:-1]) > 0
    if whole_characters:
        leads = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()
