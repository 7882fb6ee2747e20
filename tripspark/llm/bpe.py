"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The BPE encoding of every prefix of a piece ends in exactly one token. Storing
that token for each prefix describes the encodings of all prefixes at once: the
token that ends prefix ``i`` is the longest vocabulary entry ``t`` that the
prefix ends with and that may follow the token stored for the prefix before
``t``. Two tokens may follow each other when BPE leaves their joined bytes as
these two. Reading the table backwards gives the ids. Bytes can be appended
without looking at earlier ones, and after an edit only the prefixes near it
are filled in anew.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.llm.common import text_slices, worker_state
from tripspark.llm.pretokens import PackedWords

# The split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words whose ids a worker keeps, some 80 MB of them; large corpora have several hundred thousand different ones.
WORDS_KEPT = 400_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes single pieces (what one match of the split pattern covers)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.may_follow = functools.lru_cache(maxsize=1 << 18)(self._may_follow)

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether BPE encodes the joined bytes of two tokens as these two tokens."""
        data = self.tokens[left] + self.tokens[right]
        cut = len(self.tokens[left])
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, -1) for a, b in zip(parts, parts[1:])]
            known = [rank for rank in joined if rank >= 0]
            if not known:
                break
            at = joined.index(min(known))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return len(parts) == 2 and len(parts[0]) == cut

    def table(self, data: bytes) -> list[int]:
        """The last token of each prefix; entry 0, for the empty prefix, is -1."""
        return self.append(b"", [-1], data)

    def append(self, data: bytes, last: list[int], more: bytes) -> list[int]:
        """The table of ``data + more`` from the table of ``data``."""
        last = list(last)
        self._fill(data + more, last, len(data) + len(more))
        return last

    def _fill(self, data: bytes, last: list[int], stop: int) -> None:
        """Add the entries up to prefix ``stop`` to a table that begins rightly."""
        may_follow, want = self.may_follow, len(last)
        text = data[:stop].decode("latin-1")
        # For each end, the automaton names the tokens that end there, the longest first.
        for at, (token, size) in self.endings.iter(text, max(0, want - self.longest)):
            if at + 1 == want and (size == want or may_follow(last[want - size], token)):
                last.append(token)
                want += 1
        if want <= stop:
            raise ValueError(f"no token of the vocabulary ends at byte {want}")

    def replace(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> list[int]:
        """The table after ``data[start:stop]`` became ``new``.

        Prefixes before the edit keep their tokens. After it, a prefix's token
        depends on the ``longest`` entries before it alone, so once that many
        in a row agree with the old table, the rest of the old table holds.
        """
        edited = data[:start] + new + data[stop:]
        fresh, shift, agreed = last[:start + 1], len(new) - (stop - start), 0
        for end in range(start + 1, len(edited) + 1):
            self._fill(edited, fresh, end)
            behind = end - start - len(new)
            agreed = agreed + 1 if behind > 0 and fresh[end] == last[end - shift] else 0
            if agreed >= self.longest and behind >= 2 * self.longest:
                return fresh + last[end - shift + 1:]
        return fresh

    def read(self, last: list[int]) -> list[int]:
        """The ids that a table stands for."""
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        known = self.ranks.get(data)
        return [known] if known is not None else self.read(self.table(data))


class TextCodec:
    """Encodes whole texts to packed ids (little-endian unsigned 32-bit)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.encoder = PrefixEncoder(ranks)
        self.split = regex.compile(pattern).findall
        self.piece = functools.lru_cache(maxsize=150_000)(self._piece)
        self.words = PackedWords(self._part, WORDS_KEPT)

    def _piece(self, piece: str) -> bytes:
        return array("I", self.encoder.encode(piece.encode())).tobytes()

    def _part(self, part: str) -> bytes:
        return b"".join(map(self.piece, self.split(part)))

    def encode(self, text: str | None) -> bytes:
        return self.words.encode_text(text or "")


def decode_packed(packed: bytes, tokens: Sequence[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(packed).cast("I").tolist()))


def _shared_vocabulary(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    """Token bytes by rank: a few MB, whatever the size of the corpus."""
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    return spark.sparkContext.broadcast(vocabulary)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text", ids_col: str = "token_ids",
                 keep_text: bool = False, intact_col: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The rows with ``ids_col``: the ids of their texts, packed as little-endian unsigned 32-bit integers.

    A null or empty text gives no ids. The other columns pass through, the text
    only with ``keep_text``; a column that is already named ``ids_col`` is replaced.

    ``intact_col`` names a further column that tells whether the ids decode to
    the text's bytes. They are decoded right where they were made, so that no
    second set of Python workers is needed.
    """
    vocabulary = _shared_vocabulary(docs.sparkSession, ranks)
    key = ("bpe", pattern, hash(frozenset(ranks.items())))
    kept = [c for c in docs.columns if c not in (ids_col, intact_col) and (keep_text or c != text_col)]
    added = [T.StructField(ids_col, T.BinaryType())]
    if intact_col:
        added.append(T.StructField(intact_col, T.BooleanType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = worker_state(key, lambda: TextCodec({t: i for i, t in enumerate(vocabulary.value) if t}, pattern))
        for part in text_slices(batches, len(kept)):
            texts = part.column(len(kept)).to_pylist()
            ids = list(map(own.encode, texts))
            new = [pa.array(ids, pa.binary())]
            if intact_col:
                new.append(pa.array([decode_packed(packed, vocabulary.value) == (text or "").encode()
                                     for packed, text in zip(ids, texts)], pa.bool_()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], [*kept, *(field.name for field in added)])

    rows = docs.select(*kept, F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(encode, T.StructType([*rows.schema.fields[:-1], *added]))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], *, ids_col: str = "token_ids",
               out_col: str = "decoded") -> DataFrame:
    """The rows with ``out_col`` instead of ``ids_col``: the bytes that the packed ids stand for (null: none)."""
    vocabulary = _shared_vocabulary(encoded.sparkSession, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary.value
        for part in text_slices(batches, ids_col):
            at = part.schema.get_field_index(ids_col)
            texts: Iterable[bytes] = (decode_packed(ids or b"", tokens) for ids in part.column(at).to_pylist())
            yield part.set_column(at, out_col, pa.array(texts, pa.binary()))

    fields = [T.StructField(out_col, T.BinaryType()) if f.name == ids_col else f for f in encoded.schema]
    return encoded.mapInArrow(decode, T.StructType(fields))
