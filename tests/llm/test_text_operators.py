"""Text operators against direct evaluations, with null, empty, repeated and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from marketbars.llm import context_tree, licenses, mixing, pieces, quality, sharding, simhash, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
# Made up for the test: short texts, copies, a null row and text without words.
ROWS = [
    (1, "the cat sat on the mat and looked at the dog by the door", "en", "a", 1, "x"),
    (2, "The cat  sat on the mat and looked at the dog\nby the door", "en", "a", 1, "x"),
    (3, "an entirely different text about ships and the sea at night", "en", "b", 1, "x"),
    (4, None, None, None, None, None),
    (5, "", "en", "b", 0, "x"),
    (6, " \t\n", "en", None, 3, "x"),
    (7, "Released under the MIT License. " + "日本語 é\u0000 word " * 40, "de", "b", 9, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_reaches_every_target(docs, no_docs):
    sized = mixing.sized_documents(docs)
    rows = mixing.mixed_words(sized, mixing.mix_cuts(sized)).collect()
    assert len(rows) == len(ROWS)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=0.51)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= set(range(1, 8))
    assert mixing.mixed_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_rows_with_one_id_share_the_end_of_a_budget(spark, seed):
    # Made up for the test: repeated ids of very different sizes, an exact copy, and sources that fill up.
    sizes = [(1, 100), (1, 1), (2, 40), (2, 40), (3, 7), (None, 5), (None, 60)]
    rows = [(doc_id, source, "w " * size) for source in "ab" for doc_id, size in sizes] + [(9, "c", "w")]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    found = mixing.mixed_words(sized, mixing.mix_cuts(sized, seed=seed), seed).collect()
    assert sorted((r["doc_id"] or 0, r["source"], r["size"]) for r in found) == sorted((i or 0, s, len(t) // 2 or 1) for i, s, t in rows)
    # 150% of 507 words by weights 3, 1, 2; c takes twice its word, a twice its 253, b the rest.
    targets = {"a": 506, "b": 252.5, "c": 2}
    for source, target in targets.items():
        own = [r for r in found if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target) and sum(r["taken"] for r in own) == pytest.approx(target, abs=2.5)
        assert all(r["taken"] <= 2 * r["size"] for r in own)


def test_dictionaries_hold_texts_until_they_are_full(monkeypatch):
    monkeypatch.setattr(quality, "DICTIONARY_BYTES", 40)
    texts = [f"text number {i}" for i in range(9)]
    content, rest = quality.dealt(texts)
    assert content.decode().split("\n") == [texts[0], texts[2]] and rest == [texts[1], *texts[3:]]
    assert quality.dealt([]) == (b" " * 8, [])


def test_shares_are_dealt_anew_when_a_source_is_full(spark):
    sizes = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 2.0)], "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.share_out(sizes).collect()}
    assert targets == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3})


def test_groups_of_near_copies(docs, no_docs):
    groups = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in groups.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7}
    assert groups[4]["fingerprint"] == 0
    repeated = docs.union(docs.where("doc_id = 3"))
    assert sorted(r["doc_id"] for r in simhash.distinct_documents(repeated).collect()) == [1, 3, 4, 7]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_texts_that_share_a_doc_id_are_kept_each_for_itself(spark):
    # Made up for the test: a copy and a text of its own under one doc_id, and copies without any.
    copied, alone, unnamed = ROWS[0][1], ROWS[2][1], "one more text that nobody gave a number or a name yet"
    rows = [(1, copied), (2, copied), (2, alone), (None, unnamed), (None, unnamed.upper())]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == [(0, unnamed), (1, copied), (2, alone)]


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_links_join_all_fingerprints_in_reach(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 12)
    near = [int(c) ^ sum(1 << int(b) for b in random.choice(63, random.integers(0, 7), replace=False)) for c in centres for _ in range(9)]
    values = np.unique(np.array(near, np.int64))
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"))
    found = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    roots = values.copy()
    reach = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= simhash.DISTANCE
    for _ in values:
        roots = np.where(reach, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
    assert [found.get(int(v), int(v)) for v in values] == roots.tolist()


def test_blocks_stay_small_where_neighbours_look_up_a_crowded_value(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 20)
    monkeypatch.setattr(simhash, "_forest", lambda group, distance: pd.DataFrame({"a": [len(group)], "b": [-1]}))
    random = np.random.default_rng(5)
    value = (1 << 21) - 1
    tops = [value] * 25 + [value ^ (1 << bit) for bit in range(21) for _ in range(15)]
    rows = [((top << 42) | int(random.integers(0, 1 << 42)),) for top in tops]
    sizes = [r["a"] for r in simhash.near_links(spark.createDataFrame(rows, "fingerprint long")).where("b = -1").collect()]
    assert sizes and max(sizes) < 4 * simhash.CROWD


def test_curve_visits_neighbours_and_shards_are_even(spark, docs, no_docs):
    for dims, bits in ((2, 4), (3, 2)):
        side = 1 << bits
        cells = spark.range(side**dims).select(*[(F.floor(F.col("id") / side**i) % side).cast("int").alias(f"c{i}") for i in range(dims)])
        place = sharding.hilbert_index([F.col(f"c{i}") for i in range(dims)], bits)
        rows = cells.withColumn("place", place).orderBy("place").toPandas()
        assert rows["place"].tolist() == list(range(side**dims))
        assert (rows.drop(columns="place").diff().abs().sum(axis=1).iloc[1:] == 1).all()
    sized = docs.select("doc_id", "source", "lang", F.lit(5).cast("long").alias("size"))
    shards = sharding.hilbert_shards(sized, ["source", "lang"], "size", "doc_id", shards=3).collect()
    assert sorted((r["shard"], r["slot"]) for r in shards) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 0), (2, 1)]
    empty = sharding.hilbert_shards(no_docs.withColumn("size", F.lit(1)), ["source"], "size", "doc_id")
    assert empty.count() == 0


def test_pieces_equal_the_library(docs):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_documents(docs, model).collect():
        ids = library.encode(row["text"] or "")
        assert row["ids"] == ids and row["decoded"] == (library.decode(ids) if ids else "")
    odd = [" " * 200 + "x" + " " * 333, "a" * 5000, "\n\n \n", "<s> ▁▁x", "in" * 99 + "ing" * 99, "😀" * 50]
    assert [ids.tolist() for ids in pieces.PieceEncoder(model).encode(odd)] == [library.encode(text) for text in odd]


def test_the_corpus_ends_with_ids_and_their_text(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    for row in corpus_pipeline.encoded_documents(spark, docs, "").collect():
        assert row["n_tokens"] == len(row["ids"]) and row["decoded"] == (library.decode(row["ids"]) if row["ids"] else "")


def test_sections_add_up_to_the_documents_tokens(docs):
    ranks = token_counts.read_ranks()
    tokenizer, _ = token_counts.encoding(ranks)
    rows = token_counts.section_tokens(docs, ranks).collect()
    for doc_id, text, *_ in ROWS:
        own = sorted((r["section"], r["start"], r["end"], r["n_tokens"]) for r in rows if r["doc_id"] == doc_id)
        assert sum(r[3] for r in own) == len(tokenizer.encode_ordinary(text or ""))
        assert own[0][1] == 0 and own[-1][2] == len(text or "")


def test_licenses_are_found_at_either_end(spark, docs, no_docs):
    assert [(r["doc_id"], r["license"]) for r in licenses.license_matches(docs).collect()] == [(7, "MIT")]
    notice = licenses.TEMPLATES["MIT"][2]
    texts = [(1, "word " * 333 + notice), (2, " ".join(notice.split()[:11])), (3, notice.replace("free", "Free") + " more" * 50)]
    found = licenses.license_matches(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 3]
    assert licenses.license_matches(no_docs).count() == 0


def test_notices_of_few_words_and_of_common_licenses(spark):
    # Made up for the test: texts around the wording of real notices.
    texts = [
        (1, "All rights reserved."),
        (2, "some words before it. All Rights\nReserved, and more " + "words " * 99),
        (3, "all rights are reserved"),
        (4, "This is free and unencumbered software released into the public domain."),
        (5, "The text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    reserved = "LicenseRef-All-Rights-Reserved"
    found = sorted((r["doc_id"], r["license"]) for r in licenses.license_matches(docs).collect())
    assert found == [(1, reserved), (2, reserved), (4, "Unlicense"), (5, "CC-BY-SA-4.0")]
    only = licenses.license_matches(docs, {"reserved": ["All rights reserved."]})
    assert sorted(r["doc_id"] for r in only.collect()) == [1, 2]


def test_a_notice_is_reported_under_its_own_license_only(spark):
    # Made up for the test: notices put together from the wording of the licenses.
    def gnu(name, version):
        return (
            f"You can redistribute it under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version. "
        )

    bsd, end = licenses.BSD_CONDITIONS, "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    names = "Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products"
    texts = {
        gnu("General Public License", "2"): ["GPL-2.0-or-later"],
        gnu("General Public License", "3"): ["GPL-3.0-or-later"],
        gnu("Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"],
        gnu("Affero General Public License", "3"): ["AGPL-3.0-or-later"],
        gnu("General Public License", "3") + gnu("Lesser General Public License", "3"): ["GPL-3.0-or-later", "LGPL-3.0-or-later"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        f"{bsd} {end}": ["BSD-2-Clause"],
        f"{bsd} 3. {names} derived from this software without specific prior written permission. {end}": ["BSD-3-Clause"],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_matches(docs).collect()
    assert [sorted(r["license"] for r in found if r["doc_id"] == i) for i in range(len(texts))] == list(texts.values())


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_labels(spark, docs):
    model = quality.learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()} == {0.5}


def test_probabilities_of_all_bytes_add_up(spark, docs):
    history = int.from_bytes(b"the c", "big") << 8
    counts = spark.createDataFrame([(history | b, 7 if b == 97 else 0) for b in range(256)], "item long, n long")
    values = {r["item"] & 255: 10 ** r["value"] for r in context_tree.byte_probabilities(counts).collect()}
    assert sum(values.values()) == pytest.approx(1)
    assert max(values, key=values.get) == 97
    scores = {r["doc_id"]: r for r in context_tree.text_scores(docs, F.col("doc_id") == 3).collect()}
    assert len(scores) == len(ROWS) and all(r["score"] < 0 for r in scores.values())
    assert scores[4]["n_tokens"] == 1 and scores[4]["score"] == scores[6]["score"]
