"""Every stage of the corpus pipeline, and all of them in turn, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm.quality_rules import COMMON_WORDS

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the input may have and that share names with working columns of the stages.
CLASHING = ("row", "doc", "key", "place", "taken", "copy", "_text", "runs")
SHARED = "This line stands at the end of several documents, and it is long enough to be taken for a repeated one."


def made_up_documents(n: int = 60) -> list[tuple]:
    """Documents of their own words in two languages, some with a shared line, near copies, and odd rows."""
    rng = random.Random(11)
    rows = []
    for k in range(n):
        lang = ("en", "de")[k % 2]
        text = " ".join(rng.choice(COMMON_WORDS[lang].split()) for _ in range(80))
        rows.append((k, text + f"\n{SHARED}" * (k % 2 == 0), lang, ("web", "books", None)[k % 3], None))
    rows += [(n + k, f"{rows[k][1]} end", rows[k][2], "copies", 1) for k in range(1, 9, 2)]
    return [*rows, (900, None, "en", "web", None), (901, "", None, None, 0), (902, "12 + 30", "en", "web", 7), rows[3], rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(made_up_documents(), DOCUMENTS).coalesce(2)
    return rows.select("*", *[F.lit("kept").alias(name) for name in CLASHING])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_documents_with_all_their_columns(spark, documents, name, stage):
    found = stage(spark, documents, "")
    assert found.columns == documents.columns
    rows = found.collect()
    assert rows and {row[column] for row in rows for column in CLASHING} == {"kept"}
    assert {row["doc_id"] for row in rows} <= {row[0] for row in made_up_documents()}
    assert stage(spark, documents.limit(0), "").count() == 0


def test_decisions_take_effect(spark, documents):
    told = {row["doc_id"] for row in corpus_pipeline.known_languages(spark, documents, "").collect()}
    assert not told & {900, 901, 902} and len(told) >= 60
    lines = corpus_pipeline.without_repeated_lines(spark, documents, "").collect()
    assert sum(SHARED in (row["text"] or "") for row in lines) == 1
    alone = [row["doc_id"] for row in corpus_pipeline.without_near_duplicates(spark, documents, "").collect()]
    assert len(alone) == len(set(alone)) and not set(alone) & {60, 61, 62, 63}


def test_whole_pipeline_ends_in_tokens_that_decode(spark, tmp_path):
    folder = os.fspath(tmp_path)
    spark.createDataFrame(made_up_documents(), DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(row["decodes_exactly"] and row["n_tokens"] == len(row["ids"]) for row in rows)
    assert {row["lang"] for row in rows} == {"de", "en"}
