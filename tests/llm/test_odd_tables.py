"""Every query over documents on tables with odd rows, clashing extra columns, or no rows at all."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from marketbars.llm import context_tree, licenses, mixing, pieces, quality, sharding, simhash, token_counts

PER_DOCUMENT = [
    mixing.document_mix,
    quality.document_quality,
    simhash.document_groups,
    sharding.document_shards,
    pieces.document_pieces,
    context_tree.document_scores,
]
# Names that the operators use for columns of their own.
CLASHING = ["size", "key", "before", "place", "shard", "slot", "curve", "fingerprint", "component_id", "n", "row", "_part"]
CLASHING += ["ids", "decoded", "score", "section", "start", "source_size", "target", "epochs", "first", "text_crc32", "held_out"]
# Made up for the test: repeated rows, a repeated id, missing ids, and texts that are missing, empty, odd or very long.
TEXTS = [
    (1, "The river runs past the old mill and the quiet town below it.", "web"),
    (1, "The river runs past the old mill and the quiet town below it.", "web"),
    (2, "Another text that shares its id with the next row of the table.", "web"),
    (2, "A text that shares its id with the row before, but not its words.", "books"),
    (None, "A text without an id still counts as a text of the table.", "web"),
    (None, None, None),
    (3, None, "books"),
    (4, "", ""),
    (5, "\x00\x0b  \U0001f600́ ﻿", "books"),
    (-6, "many words of a very long text " * 40_000, "web"),
    (7, "x" * 300_000, "web"),
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    docs = docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("int")})
    docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING}).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (5, 0), (99, 1)], "doc_id long, quality int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(os.path.join(odd_folder, name)).limit(0).write.parquet(os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda query: query.__name__)
def test_every_row_has_a_result(spark, odd_folder, empty_folder, query):
    found = [row["doc_id"] for row in query(spark, odd_folder).collect()]
    assert sorted(found, key=str) == sorted([doc_id for doc_id, *_ in TEXTS], key=str)
    assert query(spark, empty_folder).count() == 0


def test_sections_and_licenses(spark, odd_folder, empty_folder):
    sections = token_counts.document_section_tokens(spark, odd_folder)
    assert sections.count() == len(TEXTS)
    assert licenses.document_licenses(spark, odd_folder).count() == 0
    for query in (token_counts.document_section_tokens, licenses.document_licenses):
        assert query(spark, empty_folder).count() == 0


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, odd_folder, empty_folder):
    docs = spark.read.parquet(os.path.join(odd_folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_folder)
        assert kept.columns == docs.columns
        assert {row["size"] for row in kept.select("size").distinct().collect()} == {"own size"}
    assert corpus_pipeline.run(spark, odd_folder).count() > 0
    assert corpus_pipeline.run(spark, empty_folder).count() == 0
