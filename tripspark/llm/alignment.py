"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers encode a space and the text. Walking along the bytes, the
current token of the one and of the other overlap: a link. Whichever ends first
moves on; where both end together the text can be cut into groups that hold the
same bytes in both vocabularies.

A batch of documents is walked in lockstep. One vector holds a pointer into the
first and one into the second token sequence for every document, each step
advances all of them at once and emits their links and cuts, and finished ones
are taken out. Long documents enter the vector as several stretches, so it stays
full to the end of the batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.llm.common import stored, text_slices, worker_state
from tripspark.llm.pretokens import WordTable, byte_bpe_table

STRETCH = 256  # tokens that one pointer passes at most


class Vocabulary:
    """Token bytes by id, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of the tokens."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[shift + np.arange(len(shift))]


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each entry of a byte-level BPE.

    Such a vocabulary writes the visible Latin-1 characters as themselves and the
    other bytes, in ascending order, as the characters from U+0100 on.
    """
    from tokenizers import Tokenizer

    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in visible]
    value = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        tokens[i] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()
    return tokens


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each piece of a sentencepiece model; U+2581 stands for a space, <0xHH> for one byte."""
    pieces = map(processor.id_to_piece, range(len(processor)))
    return [bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode() for piece in pieces]


def piece_table(processor) -> WordTable:
    """Encodes texts that begin with a space, which the model itself would put before them."""
    opens = np.array([piece[0] == "▁" or piece == "<0x0A>"
                      for piece in map(processor.id_to_piece, range(len(processor)))])

    def encode(text: str) -> np.ndarray:
        ids = np.array(processor.encode(text.removeprefix(" ")), np.uint32)
        return ids if text[:1] in ("", " ") else ids[1:]  # without the space that the model put first

    return WordTable(encode, opens)


class Aligned(NamedTuple):
    """The tokens of a batch of documents, all laid end to end, and how they lie over each other."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_from: np.ndarray  # per document its first token of either kind, and the end of the last document
    b_from: np.ndarray
    a_cut: np.ndarray  # whether the text can be cut after a token
    b_cut: np.ndarray
    links: np.ndarray  # two rows: indexes of overlapping tokens, in text order
    links_from: np.ndarray


def align(a_ids: np.ndarray, b_ids: np.ndarray, a_from: np.ndarray, b_from: np.ndarray,
          a_ends: np.ndarray, b_ends: np.ndarray) -> Aligned:
    """Walk all documents at once. The ends are byte offsets over the joined documents, the same total in both."""
    sizes = np.diff(a_from)
    stretches = -(-sizes // STRETCH)
    number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    a = np.repeat(a_from[:-1], stretches) + number * STRETCH
    stop = np.minimum(a + STRETCH, np.repeat(a_from[1:], stretches))
    b = np.searchsorted(b_ends, np.concatenate([[0], a_ends])[a], side="right")
    a_cut, b_cut = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    steps_a, steps_b = [a[:0]], [b[:0]]
    while len(a):
        steps_a.append(a)
        steps_b.append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        a_cut[a[together]] = b_cut[b[together]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b = np.concatenate(steps_a), np.concatenate(steps_b)
    # Every link moves one pointer on, and the one before a cut moves both: that gives each link its place.
    cuts = np.concatenate([[0], np.cumsum(a_cut)])
    links = np.empty((2, len(a)), np.int64)
    links[:, a + b - cuts[a]] = a, b
    return Aligned(a_ids, b_ids, a_from, b_from, a_cut, b_cut, links, a_from + b_from - cuts[a_from])


class Aligner:
    """Encodes and aligns batches of texts."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.tables = byte_bpe_table(byte_tokenizer), piece_table(processor)
        tokens = byte_level_tokens(byte_tokenizer), piece_tokens(processor)
        self.vocabularies = tuple(map(Vocabulary, tokens))
        # Group texts: every id followed by the sign that comes after it inside a group, or at its end.
        self.written = [[f"{i}{sign}".encode() for sign in signs for i in range(len(kind))]
                        for kind, signs in zip(tokens, (",|", ",;"))]

    def align_texts(self, texts: list[str | None]) -> Aligned:
        """Texts that are null, empty or changed by a tokenizer have no tokens."""
        whole = [" " + text if text else "" for text in texts]
        packed = [table.encode_texts(whole) for table in self.tables]
        want = "".join(whole).encode()
        ids = [np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in packed]
        if not all(np.array_equal(v.join(i), np.frombuffer(want, np.uint8)) for v, i in zip(self.vocabularies, ids)):
            for number, text in enumerate(whole):
                own = np.frombuffer(text.encode(), np.uint8)
                if not all(np.array_equal(v.join(np.frombuffer(side[number], np.uint32)), own)
                           for v, side in zip(self.vocabularies, packed)):
                    packed[0][number] = packed[1][number] = b""
            ids = [np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in packed]
        starts = [np.cumsum([0, *map(len, side)]) // 4 for side in packed]
        ends = [np.cumsum(v.sizes[i]) for v, i in zip(self.vocabularies, ids)]
        return align(*ids, *starts, *ends)

    def write_groups(self, found: Aligned) -> Iterator[bytes]:
        """Each document's groups as text: ids of the first kind, a bar, ids of the second; groups split by semicolons."""
        a_before = np.concatenate([[0], np.cumsum(found.a_cut)])[:-1]  # groups that end before a token
        b_before = np.concatenate([[0], np.cumsum(found.b_cut)])[:-1]
        a_ends, b_ends = np.flatnonzero(found.a_cut) + 1, np.flatnonzero(found.b_cut) + 1
        order = np.empty(len(found.a_ids) + len(found.b_ids), np.int64)
        order[np.arange(len(found.a_ids)) + np.concatenate([[0], b_ends])[a_before]] = (
            found.a_ids + found.a_cut * (len(self.written[0]) // 2))
        order[np.arange(len(found.b_ids)) + a_ends[b_before]] = (
            found.b_ids + found.b_cut * (len(self.written[1]) // 2) + len(self.written[0]))
        written = self.written[0] + self.written[1]
        borders = (found.a_from + found.b_from).tolist()
        for start, stop in zip(borders, borders[1:]):
            yield b"".join(map(written.__getitem__, order[start:stop].tolist()))[:-1]


LINK = np.dtype([("b", "<u2"), ("a", "<u2")])  # as one number: a * 65536 + b


def align_documents(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, *,
                    text_col: str = "text", keep_groups: bool = False) -> DataFrame:
    """The rows without their text, with how the tokens of two vocabularies lie over each other.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: how many tokens, groups and links a text has;
    - ``groups_sha256``: digest of the groups as text (``a1,a2|b1;a3|b2,b3``), empty for a text without tokens;
      ``keep_groups`` adds that text as ``groups``;
    - ``links``: every pair of overlapping tokens in text order, four bytes each: the second id, then the first.

    A null or empty text, or one that a tokenizer does not keep byte for byte, has no tokens. Columns of the
    input that bear one of these names are replaced. Both vocabularies may hold 65,536 entries at most.
    """
    with open(byte_tokenizer_path, encoding="utf-8") as tokenizer, open(piece_model_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((tokenizer.read(), model.read()))
    added = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    added += [T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.BinaryType())]
    if keep_groups:
        added.append(T.StructField("groups", T.StringType()))
    names = [field.name for field in added]
    kept = [c for c in docs.columns if c not in (text_col, *names)]
    key = ("alignment", byte_tokenizer_path, piece_model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = worker_state(key, lambda: Aligner(*shared.value))
        for part in text_slices(batches, len(kept)):
            found = own.align_texts(part.column(len(kept)).to_pylist())
            cuts = np.concatenate([[0], np.cumsum(found.a_cut)])
            pairs = np.empty(found.links.shape[1], LINK)
            pairs["a"], pairs["b"] = found.a_ids[found.links[0]], found.b_ids[found.links[1]]
            packed, at = pairs.tobytes(), (found.links_from * 4).tolist()
            counts = [pa.array(np.diff(x)) for x in (found.a_from, found.b_from, cuts[found.a_from], found.links_from)]
            digests, texts = [], []
            for groups in own.write_groups(found):
                digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                texts.extend([groups.decode()] if keep_groups else [])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], *counts, pa.array(digests, pa.string()),
                 pa.array([packed[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                 *([pa.array(texts, pa.string())] if keep_groups else [])], [*kept, *names])

    rows = docs.select(*kept, F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], *added]))


def _distinct_links(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different links of each document of a batch, in order of the link: link, document's row, how often."""
    column = part.column("links")
    sizes = [len(packed or b"") // 4 for packed in column.to_pylist()]
    links = np.frombuffer(b"".join(packed or b"" for packed in column.to_pylist()), "<u4").astype(np.int64)
    keys = np.sort(links * part.num_rows + np.repeat(np.arange(part.num_rows), sizes))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return *np.divmod(keys[first], max(part.num_rows, 1)), np.diff(first, append=len(keys))


def count_links(aligned: DataFrame) -> DataFrame:
    """For every pair of ids that is linked anywhere: ``a``, ``b`` and ``n_docs``, the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            links = np.concatenate([links for links, _ in seen])
            order = np.argsort(links, kind="stable")
            first = np.flatnonzero(np.diff(links[order], prepend=-1))
            return links[order][first], np.add.reduceat(np.concatenate([n for _, n in seen])[order], first)

        for part in text_slices(batches, "links", 8 << 20):
            links, _, _ = _distinct_links(part)
            if len(links):
                first = np.flatnonzero(np.diff(links, prepend=-1))
                seen.append((links[first], np.diff(first, append=len(links))))
                held += len(first)
            if held > 4_000_000:  # merge now and then, so that memory follows the different pairs
                seen = [merged()]
                held = 0
        if seen:
            links, n = merged()
            for start in range(0, len(links), 1 << 16):
                some = links[start:start + (1 << 16)]
                yield pa.RecordBatch.from_pydict({"a": (some >> 16).astype(np.int32), "b": (some & 65535).astype(np.int32),
                                                  "n_docs": n[start:start + (1 << 16)].astype(np.int64)})

    partial = aligned.select("links").mapInArrow(run, "a int, b int, n_docs bigint")
    return partial.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))


def rate_links(aligned: DataFrame, counts: DataFrame, *, block: int = 4_000_000) -> DataFrame:
    """The aligned rows with ``count_sum`` and ``n_best`` instead of their links.

    ``count_sum`` adds up the ``n_docs`` of all links of a document. ``n_best``
    counts those of its links that no other partner of the same first id
    exceeds. The table of counts is bounded by the vocabularies, not by the
    corpus; it is sent to the workers in blocks of ``block`` pairs at most, one
    pass over the rows for each, so that its size never matters.
    """
    best = counts.groupBy("a").agg(F.max("n_docs").alias("_most"))
    table = stored(counts.join(best, "a").select((F.col("a").cast("bigint") * 65536 + F.col("b")).alias("link"), "n_docs",
                                                 (F.col("n_docs") == F.col("_most")).alias("best")), "link-counts")
    spark, pairs = aligned.sparkSession, table.count()
    blocks = max(1, -(-pairs // block))
    rows = (aligned.drop("count_sum", "n_best")
            .withColumns({"count_sum": F.lit(0).cast("bigint"), "n_best": F.lit(0).cast("bigint")}))
    for number in range(blocks):
        some = table.filter(F.pmod(F.xxhash64("link"), F.lit(blocks)) == number) if blocks > 1 else table
        arrow = some.toArrow().sort_by("link")
        rows = _add_block(rows, spark.sparkContext.broadcast([arrow.column(i).to_numpy() for i in range(3)]))
        if number < blocks - 1:
            rows = stored(rows, "rated-links")
    return rows.drop("links")


def _add_block(rows: DataFrame, shared) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for part in text_slices(batches, "links", 8 << 20):
            found, row, times = _distinct_links(part)
            at = np.minimum(np.searchsorted(links, found), max(len(links) - 1, 0))
            known = links[at] == found if len(links) else np.zeros(len(found), bool)
            row, times, at = row[known], times[known], at[known]
            for name, value in (("count_sum", counts[at] * times), ("n_best", best[at] * times)):
                total = np.zeros(part.num_rows, np.int64)
                np.add.at(total, row, value)
                column = part.schema.get_field_index(name)
                part = part.set_column(column, name, pa.array(part.column(column).to_numpy() + total))
            yield part

    return rows.mapInArrow(run, rows.schema)
