"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random
import re
from collections import Counter

from tripspark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def made_up_words() -> dict[str, int]:
    """Invented words with random slips, many of them behind the same first half."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcéÿ") for _ in range(rng.randint(7, 13))) for _ in range(150)]
    words += ["abcabc" + "".join(rng.choice("ab") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    for word in list(words):
        for _ in range(3):
            at = rng.randrange(len(word))
            words.append(rng.choice([word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "b" + word[at + 1:]]))
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "x" * 400, "x" * 401]
    return {word: 10 ** rng.randint(0, 6) + rng.randint(1, 3) for word in words if len(word) >= 7}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words()
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(4)
    for block in (2048, 16):  # 16: crowded halves are split
        found = {(row.word, row.near) for row in spelling.near_pairs(table, block=block).collect()}
        assert found == {(a, b) for a in words for b in near[a]}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = top if top and words[top] >= 10 * words[word] else None
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == len(words)
    for row in rows:
        root = row.word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            form[row.word], root, words[row.word], len(near[row.word]), words.get(form[row.word]))


def test_words_are_counted(spark):
    texts = ["Straßen STRASSENBAHN strassenbahn, Übergänge übergänge Übergänge", None, "", "abcdefg abcdefgh " * 200,
             "abcdefg\nabcdefgh×abcdefgh", "short wörter", "Straßen " * 3]
    want = Counter("".join(c.lower() if c.isascii() else c for c in run)
                   for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(2)
    got = {row.word: row.n for row in spelling.count_words(docs).collect()}
    assert got == {word: n for word, n in want.items() if len(word) >= 7 and n >= 2}


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.count_words(spark.createDataFrame([], "doc_id int, text string"))).count() == 0
