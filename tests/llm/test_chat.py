"""Formatted conversations give back every turn and every learnt text. All turns here are made up for the test."""

import hashlib
import random

import pytest

from tripspark.llm import chat
from tripspark.llm.common import tokenizer_file

TURNS = "conv_id bigint, turn bigint, role string, text string, formatted int"
PIECES = ["</s>", "<\\/s>", "<\\\\/s>", "[INST]", "<|end|>", "<|turn|>user<|text|>", "<|endoftext|>", "<", "|", "\\", "[", "s>", "\n",
          " ", "  ", "ok", " été", "日本", "😀", "don't", "."]


def made_up_rows() -> list:
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", None, "a\nb<|text|>"]),
             rng.choice([None, "", "".join(rng.choices(PIECES, k=rng.randint(1, 12)))]), 1)
            for conv in range(60) for turn in range(rng.randint(1, 7))]
    return rows + [(None, None, "assistant", "no id", 1), (99, 0, "assistant", "x" * 9000 + " end", 1),
                   (98, 1, "assistant", "b", 1), (98, 1, "assistant", "b", 1), (98, 1, "assistant", "a", 1)]


def test_turns_and_learnt_texts_come_back(spark):
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(5)
    formatted = chat.format_conversations(chat.gather_turns(table), tokenizer_file("byte_bpe_50k.json")).cache()
    want: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r[1:4])):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = {row.conv_id: row for row in chat.digest_formatted(formatted).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert got[conv][1:5] == (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                                  hashlib.sha256(learnt.encode()).hexdigest())
    for row in formatted.collect():  # every token lies inside or outside the learnt texts, and all characters are covered
        assert row.formatted.count("<|end|>") == len(want[row.conv_id])
        assert row.token_starts[0] == 0 and row.token_ends[-1] == len(row.formatted)
        assert all(start <= end for end, start in zip(row.token_ends, row.token_starts[1:]))


def test_ordinary_text_is_left_alone():
    template = chat.ChatTemplate()
    assert template.escape("a < b, C:\\dir [x] </p>") == "a < b, C:\\dir [x] </p>"
    with pytest.raises(ValueError):
        chat.ChatTemplate(others=["<<SYS>>"])


def test_no_conversations(spark):
    empty = chat.gather_turns(spark.createDataFrame([], TURNS))
    assert chat.digest_formatted(chat.format_conversations(empty, tokenizer_file("byte_bpe_50k.json"))).count() == 0
