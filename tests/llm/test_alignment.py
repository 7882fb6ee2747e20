"""Alignment of two tokenizers against a walk over every pair of tokens, on small made-up rows."""

import hashlib
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tripspark.llm import alignment
from tripspark.llm.common import tokenizer_file

DOCS = "doc_id bigint, text string, n_a string, links string"


def made_up_texts() -> list:
    """Invented words, repeated texts, odd white space, control strings and characters without a piece of their own."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abeinorst") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(25)]
    return texts + [texts[0], " ".join(rng.choices(words, k=3000)), None, "", " ", "\n", "  a \n\n b\t c ", "▁a b▁", "x" * 3000,
                    "été 日本語 😀😀 ½ don't 1234", "</s> <s> <0x0A> <|endoftext|>", "\x00 a\x00", "a\nb c", "ﬁ Å  x"]


def by_hand(texts: list) -> tuple[list, Counter]:
    """Per text the groups and links by comparing the byte ranges of all tokens, and the documents of each pair."""
    byte_level = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = alignment.byte_level_tokens(file.read()), alignment.piece_tokens(pieces)
    found, documents = [], Counter()
    for text in texts:
        ids = (byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ((), ())
        if any(b"".join(map(own.__getitem__, side)) != f" {text}".encode() for own, side in zip(tokens, ids)):
            ids = (), ()
        ranges = []
        for own, side in zip(tokens, ids):
            at, spans = 0, []
            for i in side:
                spans.append((at, at + len(own[i]), i))
                at += len(own[i])
            ranges.append(spans)
        cuts = sorted({end for _, end, _ in ranges[0]} & {end for _, end, _ in ranges[1]})
        groups = ["|".join(",".join(str(i) for _, end, i in side if start < end <= cut) for side in ranges)
                  for start, cut in zip([0, *cuts], cuts)]
        links, first = [], 0
        for start, end, a in ranges[0]:
            while first < len(ranges[1]) and ranges[1][first][1] <= start:
                first += 1
            at = first
            while at < len(ranges[1]) and ranges[1][at][0] < end:
                links.append((a, ranges[1][at][2]))
                at += 1
        found.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
        documents.update(set(links))
    return found, documents


def test_alignment_equals_a_comparison_of_all_byte_ranges(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS).repartition(3)
    aligned = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
                                        keep_groups=True).cache()
    want, documents = by_hand(texts)
    counts = alignment.count_links(aligned)
    assert {(row.a, row.b): row.n_docs for row in counts.collect()} == documents
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    for block in (4_000_000, 1_000):  # in one pass, and in several
        got = {row.doc_id: row for row in alignment.rate_links(aligned, counts, block=block).collect()}
        assert len(got) == len(texts)
        for i, (n_a, n_b, groups, links) in enumerate(want):
            row = got[i]
            assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links)), texts[i]
            assert row.n_groups == (groups.count(";") + 1 if groups else 0)
            assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            assert row.count_sum == sum(documents[link] for link in links)
            assert row.n_best == sum(documents[link] == most[link[0]] for link in links)


def test_alignment_of_no_rows(spark):
    aligned = alignment.align_documents(spark.createDataFrame([], DOCS), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))
    assert alignment.rate_links(aligned, alignment.count_links(aligned)).count() == 0
