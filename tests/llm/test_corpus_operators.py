"""Corpus operators against brute-force versions, on small made-up rows with nulls, empty texts, ties and repeats."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tripspark.llm import (bpe, fingerprint, language, mixing, near_duplicates, quality, repeats, token_files,
                           url_rules, vectors)
from tripspark.llm.common import tokenizer_file
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def made_up_texts() -> list:
    """Invented word salad with copies, near copies, a shared passage, white space runs and odd characters."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abeinorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [texts[3], texts[3] + " end", f"{texts[5]} {passage} {texts[6]}", f"{passage}\n{texts[7]}", "ab" * 200,
              None, "", " \n\n x  y ", "été 日本 😀 ½ 1234 don't" * 9, "z" * 5000, "!!! ???", None]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 3}" if i % 7 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_bpe_equals_the_reference_encoder_and_round_trips(docs, texts, nothing):
    ranks = bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    want = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, ranks, keep_text=True, intact_col="intact")
    assert encoded.filter("intact").count() == len(texts)
    for row in bpe.decode_ids(encoded.withColumn("ids", F.col("token_ids")), ranks, ids_col="ids").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "") and row.score == "clash"
    assert bpe.encode_texts(nothing, ranks).count() == 0


def test_tables_of_prefixes_after_appends_and_edits():
    encoder, rng = bpe.PrefixEncoder(bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))), random.Random(2)
    for _ in range(200):
        data, new = (bytes(rng.choices(b"abeinorst", k=rng.randint(1, n))) for n in (300, 5))
        start = rng.randint(0, len(data))
        stop = rng.randint(start, min(len(data), start + 4))
        assert encoder.append(data, encoder.table(data), new) == encoder.table(data + new)
        assert encoder.replace(data, encoder.table(data), start, stop, new) == encoder.table(data[:start] + new + data[stop:])


def test_token_files_hold_every_document(spark, docs, texts, nothing, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer_file("byte_bpe_50k.json")
    files = token_files.write_token_files(docs, path, f"file://{tmp_path}/ids", end_id=2, length=64, rows=4)
    got, start, own = by_id(token_files.read_token_files(spark, files)), 0, Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    none = token_files.write_token_files(nothing, path, f"file://{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, none).count() == 0


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeats_equal_brute_force(spark, docs, texts, nothing, crowded):
    # Rows that repeat key and text are one document; those without a key come last.
    nameless = f"{texts[9][::-1]} {texts[3]} {texts[8][::-1]}"
    rows = docs.unionByName(docs.filter("doc_id % 3 = 0")).unionByName(
        spark.createDataFrame([(None, nameless, None, None, None, None)] * 3, DOCS)).repartition(7)
    found = repeats.remove_repeats(rows, crowded=crowded).collect()
    got, seen = {row.doc_id: row for row in found}, set()
    assert len(found) == rows.count() and len({(r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}) == len(got)
    got[len(texts)] = got.pop(None)
    for i, text in enumerate([*texts, nameless]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            gone[at:at + 100] |= string in seen
            seen.add(string)
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum() and got[i].n_bytes == len(data)
    assert repeats.remove_repeats(nothing).count() == 0


def test_repeats_tell_texts_without_a_key_apart(spark):
    # Made-up texts; hashes of the second and third agree in their first 24 bits.
    first, other = (" ".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(4)) for i in (1398, 5087))
    rows = spark.createDataFrame([(1, first), (None, first), (None, other)], "doc_id bigint, text string")
    got = {(r.doc_id, r.text): r.n_removed for r in repeats.remove_repeats(rows).collect()}
    assert got == {(1, first): 0, (None, first): len(first), (None, other): 0}


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:  # enough passes for any chain
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = by_id(near_duplicates.near_duplicate_classes(docs))
    assert [got[i].class_id for i in range(len(texts))] == label and len(set(label)) < len(label)
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 1 << 62, 300).astype(np.uint64)
    left = rng.uniform(0.2, 3, 300)
    right = left * rng.uniform(0.5, 1.5, 300)
    a, b = near_duplicates.dart_signatures(np.tile(elements, 2), np.concatenate([left, right]),
                                           np.repeat([0, 1], 300), 2, 5000)
    assert abs((a == b).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_fingerprints_of_edited_texts(docs, texts, nothing):
    got = by_id(fingerprint.fingerprint_edits(docs))
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprint.digest(text) and got[i].edited_fingerprint == fingerprint.digest(edited)
    assert got[3].fingerprint == got[40].fingerprint
    assert fingerprint.fingerprint_edits(nothing).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    rows = mixing.mix_sources(docs, words, F.lit(1.0), [3.0, 1.0, 2.0]).join(docs.select("doc_id", "source"), "doc_id")
    mixed = rows.toPandas().groupby("source", dropna=False)
    total = mixed["size"].sum().sum()
    assert mixed.target.first().sum() == pytest.approx(1.5 * total)
    assert (abs(mixed.taken.sum() - mixed.target.first()) <= mixed["size"].max() / 2 + 1).all()
    assert (rows.toPandas().eval("taken - 2 * size") <= 0).all()
    assert mixing.mix_sources(nothing, words, F.lit(1.0), [1.0]).count() == 0


def test_mix_takes_sources_without_a_word(spark, docs):
    blank = spark.createDataFrame([(100 + i, t, None, "blank", None, None) for i, t in enumerate([None, "", " \n "])], DOCS)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    got = by_id(mixing.mix_sources(docs.unionByName(blank), words, F.lit(1.0), [3.0, 1.0, 2.0]))
    assert len(got) == docs.count() + 3 and sum(row.taken for row in got.values()) > 0
    assert all((got[i].source_size, got[i].target, got[i].taken) == (0, 0, 0) for i in (100, 101, 102))


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")],
                                  "host string, path string, verdict string")
    want = {"http://a.net/x": ("net/", "block"), "https://WWW.Example.net/en/1?q": ("example.net/en/", "allow"),
            "http://badexample.net/en/": ("net/", "block"), "http://x.org/fr": (None, "block"),
            "http://a.net?/": (None, "block"), "no url": (None, "block"), None: (None, "block"), "": (None, "block")}
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(want)] * 2, "page_id bigint, url string")
    got = url_rules.judge_urls(pages, rules, otherwise="block").collect()
    assert len(got) == 2 * len(want)
    assert {(r.page_id, r.rule, r.verdict) for r in got} == {(i, *v) for i, v in enumerate(want.values())}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.25, base[:5]]).astype(np.float32)
    rows = [(i, p.tolist(), i % 20 % 3) for i, p in enumerate(points)]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, points[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = by_id(vectors.link_vectors(table, spread=4.0), "vec_id")
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    for i in range(len(points)):
        assert got[i][1:3] == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all(got[i][1:] == (0, i, True) for i in range(90, 94)) and linked.sum() > len(points)
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from tripspark.llm import jobs
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    judged = jobs.identify_languages(spark, folder).join(known, "doc_id").filter("held_out").toPandas()
    assert (judged.lang == judged.lang_pred).mean() > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = jobs.score_quality(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert (judged.quality == judged.predicted).mean() > 0.95


def test_languages_with_few_documents_keep_their_words(spark):
    rng = random.Random(8)  # two made-up languages with the same letters
    common, scarce = (["".join(rng.choices("abdeinorst", k=6)) for _ in range(300)] for _ in range(2))
    rows = [(i, " ".join(common), "aa") for i in range(40)] + [(i, " ".join(scarce[:60]), "bb") for i in range(40, 45)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.identify_languages(docs, language.fit_language_model(docs, vocabulary=200))
    assert found.filter("lang = lang_pred").count() == len(rows)


def test_models_take_odd_rows(docs, nothing):
    model = language.fit_language_model(docs)
    found = by_id(language.identify_languages(docs, model))
    assert found[45].lang_pred == found[46].lang_pred == found[50].lang_pred == "und" and found[0].lang_pred == "xx"
    assert language.identify_languages(nothing, language.fit_language_model(nothing)).count() == 0
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert quality.score_quality(docs, labels).filter("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(nothing, labels).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, nothing):
    for table in (docs.drop("score"), nothing.drop("score")):
        kept = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "").checkpoint()
            assert kept.columns == table.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, kept, "").filter("not intact").count() == 0


def test_words_of_a_large_vocabulary_are_encoded_once():
    codec, again = bpe.TextCodec({bytes([b]): b for b in range(256)}), []
    text = "the " + " ".join(map(str, range(150_000)))
    first = codec.encode(text)
    codec.words.encode = lambda part: again.append(part) or codec._part(part)
    assert codec.encode(text) == first and again == ["the"]
