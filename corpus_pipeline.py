"""Prepare a training corpus from raw documents, stage by stage.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of input tables. Its result is written as a table, which
the next stage reads, so a stage can be looked at or repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import bpe, jobs, language, near_duplicates, repeats
from tripspark.llm.common import read_table, stored, tokenizer_file


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language the model rather doubts than believes."""
    found = language.identify_languages(docs, language.fit_language_model(docs), lang_out="_lang", score_out="_score")
    return found.filter((F.col("_lang") != language.UNDETERMINED) & (F.col("_score") >= 0.5)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; rows that share an id stay or go together."""
    copies = near_duplicates.near_duplicate_classes(docs).filter("not kept and doc_id is not null")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, whole_characters=True).filter("n_removed = 0 or length(kept) > 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of the sources holds it: not at all, once or twice."""
    copies = jobs.mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return (docs.join(copies.filter("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    ranks = bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, intact_col="intact")
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          "token_ids", "intact")


STAGES = [
    ("identify languages", keep_identified_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
