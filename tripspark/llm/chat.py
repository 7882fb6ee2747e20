"""Format conversations for training, with a mask over the tokens that a model should learn to say.

Every turn is written as a mark, its role, a mark, its text and a mark. The marks
are tokens of their own. Strings inside a role or text that are a mark, or a
control string of the tokenizer or of common chat formats, are disarmed by a
backslash after their first character, and one that already has backslashes there
gets one more. That can be undone exactly and leaves ordinary text alone.

A conversation is encoded once, as a whole. The learnt turns and the tokens are
both sorted spans of the written text, so two binary searches a turn find its tokens.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripspark.llm.common import text_slices, worker_state


class ChatTemplate:
    """Writes turns as text and reads them back.

    No mark or other control string may hold the first character of another one
    after its own first character; this keeps their places unambiguous.
    """

    def __init__(self, turn: str = "<|turn|>", text: str = "<|text|>", end: str = "<|end|>",
                 others: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")):
        self.marks = turn, text, end
        control = {*self.marks, *others}
        if {string[0] for string in control} & set("\\".join(string[1:] for string in control)) or "" in control:
            raise ValueError("a control string may not begin inside another one or with a backslash")
        self.plain, self.disarmed = (re.compile("|".join(
            re.escape(string[0]) + slashes + re.escape(string[1:]) for string in sorted(control)))
            for slashes in (r"\\*", r"\\+"))
        self.turns = re.compile("{}(.*?){}(.*?){}".format(*map(re.escape, self.marks)), re.DOTALL)

    def escape(self, text: str | None) -> str:
        return self.plain.sub(lambda found: found[0][0] + "\\" + found[0][1:], text or "")

    def unescape(self, text: str) -> str:
        return self.disarmed.sub(lambda found: found[0][0] + found[0][2:], text)

    def write(self, turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
        """The text of a conversation of (role, text), and where in it each turn's text lies."""
        turn, text, end = self.marks
        parts, spans, at = [], [], 0
        for role, said in turns:
            head, body = turn + self.escape(role) + text, self.escape(said)
            parts += head, body, end
            spans.append((at + len(head), at + len(head) + len(body)))
            at = spans[-1][1] + len(end)
        return "".join(parts), spans

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) of each turn."""
        return [(self.unescape(role), self.unescape(text)) for role, text in self.turns.findall(formatted)]


def span_mask(starts: np.ndarray, ends: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which of the sorted token spans overlap one of the sorted, separate text spans."""
    wanted = np.array([span for span in spans if span[0] < span[1]], np.int64).reshape(-1, 2)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, np.searchsorted(ends, wanted[:, 0], side="right"), 1)
    np.add.at(change, np.searchsorted(starts, wanted[:, 1], side="left"), -1)
    return np.cumsum(change[:-1]) > 0


def gather_turns(rows: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``turns``, ordered by turn, then role and text (nulls first).

    Rows without an id make up one conversation.
    """
    turn = F.struct(F.col("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


TOKENS = [T.StructField("formatted", T.StringType()), T.StructField("token_ids", T.ArrayType(T.IntegerType())),
          T.StructField("token_starts", T.ArrayType(T.IntegerType())), T.StructField("token_ends", T.ArrayType(T.IntegerType())),
          T.StructField("loss_mask", T.ArrayType(T.BooleanType()))]


def format_conversations(conversations: DataFrame, tokenizer_path: str, *, template: ChatTemplate | None = None,
                         learnt_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """Conversations (see ``gather_turns``) as text and as tokens, instead of their turns.

    - ``formatted``: the whole conversation as the template writes it;
    - ``token_ids``, ``token_starts``, ``token_ends``: its tokens and the characters they cover;
    - ``loss_mask``: true for the tokens of texts said by one of ``learnt_roles``.

    A null role or text counts as empty. The marks get the ids after the tokenizer's own.
    """
    template = template or ChatTemplate()
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = conversations.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in conversations.columns if c not in ("turns", *(field.name for field in TOKENS))]

    def load() -> object:
        from tokenizers import AddedToken, Tokenizer
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in template.marks])
        return tokenizer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_state(("chat", tokenizer_path, template.marks), load)
        for part in text_slices(batches, len(kept)):
            texts, ids, offsets, masks, sizes = [], [], [], [], [0]
            for turns in part.column(len(kept)).to_pylist():
                text, spans = template.write([(turn["role"], turn["text"]) for turn in turns])
                found = tokenizer.encode(text, add_special_tokens=False)
                own = np.array(found.offsets, np.int32).reshape(-1, 2)
                texts.append(text)
                ids.append(np.array(found.ids, np.int32))
                offsets.append(own)
                masks.append(span_mask(own[:, 0], own[:, 1],
                                       [span for span, turn in zip(spans, turns) if turn["role"] in learnt_roles]))
                sizes.append(sizes[-1] + len(own))
            starts, ends = np.concatenate(offsets).T.copy()
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values))
                     for values in (np.concatenate(ids), starts, ends, np.concatenate(masks))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), *lists],
                                             [*kept, *(field.name for field in TOKENS)])

    rows = conversations.select(*kept, "turns")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], *TOKENS]))


def learnt_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray,
                 template: ChatTemplate) -> list[str]:
    """The texts under the loss mask of a formatted conversation: one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    runs = zip(starts[edges[::2]].tolist(), ends[edges[1::2] - 1].tolist())
    return [template.unescape(formatted[start:end]) for start, end in runs]


DIGESTS = [T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
           T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
           T.StructField("formatted_chars", T.LongType())]


def digest_formatted(formatted: DataFrame, *, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from formatted conversations, for comparison with their source.

    - ``n_turns``, ``turns_sha256``: how many turns there are, and the digest of each one's role and text, both
      followed by a line feed;
    - ``loss_chars``, ``loss_sha256``: length and digest of all text under the loss mask;
    - ``formatted_chars``: length of the formatted text.
    """
    template = template or ChatTemplate()
    columns = ["formatted", "token_starts", "token_ends", "loss_mask"]
    kept = [c for c in formatted.columns if c not in {field.name for field in TOKENS + DIGESTS}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, len(kept)):
            texts, *lists = part.columns[len(kept):]
            starts, ends, masks = (values.flatten().to_numpy(zero_copy_only=False) for values in lists)
            at = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy(zero_copy_only=False))]).tolist()
            rows = []
            for text, first, stop in zip(texts.to_pylist(), at, at[1:]):
                turns = template.read(text)
                learnt = "".join(learnt_texts(text, starts[first:stop], ends[first:stop], masks[first:stop], template))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *map(pa.array, zip(*rows))],
                                             [*kept, *(field.name for field in DIGESTS)])

    rows = formatted.select(*kept, *columns)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:len(kept)], *DIGESTS]))
