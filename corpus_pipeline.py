"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes the documents that its predecessor kept; its result is written and read again before the next
stage begins, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import RANK_FILE, encode_texts
from riskloom.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.near_duplicates import keep_one_of_each_class
from riskloom.llm.scratch import Scratch
from riskloom.llm.source_mixing import mix_sources
from riskloom.sources.tables import read_table

#: Below this score no language fits the text.
MIN_LANGUAGE_SCORE = 0.35


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with the language found as their ``lang``."""
    found = identify_languages(docs, fit_languages(docs))
    found = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus; those that consist of them go."""
    left = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | (F.length("text") > 0))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each source in its share, documents repeated where their source has too few."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and whether they decode to the very text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    decoded = encode_texts(docs, ranks, keep=("doc_id", "lang", "source", "text"), decode=True)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids", exact.alias("decodes_exactly"))


STAGES = [
    ("language identification", known_languages),
    ("line dedup", without_repeated_lines),
    ("near-duplicate join", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
