"""Corpus jobs: each takes a session and the folder of input tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import (alignment, bpe, fingerprint, language, mixing, near_duplicates, quality, repeats, token_files,
                           url_rules, vectors)
from tripspark.llm.common import held_out, read_table, stored, tokenizer_file
from tripspark.session import scratch_path


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE over every text and back: id count, digest of the ids, digest of the decoded bytes."""
    ranks = bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    kept = encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return (bpe.decode_ids(kept, ranks)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def pack_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every text's ids to Arrow files of equal-length sequences and report each document from those files."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"), scratch_path(spark, "token-files"),
                                          end_id=2)
    return token_files.read_token_files(spark, files)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those whose language is given."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs)
    found = language.identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                                        model, score_out="score")
    return found.select("doc_id", "held_out", "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, compared with those of an edited text and of the next document."""
    return fingerprint.fingerprint_edits(read_table(spark, folder, "documents"))


# Words end at ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the sources takes from each document."""
    return mix(read_table(spark, folder, "documents"))


def mix(docs: DataFrame) -> DataFrame:
    """How many words of each document a mix of one and a half corpus sizes takes.

    Documents with few marks other than letters, spaces, commas and full stops
    are likelier to be in the sampled part.
    """
    text = F.coalesce("text", F.lit(""))
    odd_marks = F.regexp_count(text, F.lit(r"[^\p{L}\s.,]")) / F.greatest(F.length(text), F.lit(1))
    return mixing.mix_sources(docs, F.regexp_count(text, F.lit(WORD)), 1 - F.least(odd_marks * 4, F.lit(0.8)),
                              SOURCE_WEIGHTS)


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: how many each one is linked with, and which one of each group to keep."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and which document of each class to keep."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary lie over each other in every text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = stored(alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"),
                                               tokenizer_file("piece_bpe_32k.model")), "aligned", compression="zstd")
    rated = alignment.rate_links(aligned, alignment.count_links(aligned))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
