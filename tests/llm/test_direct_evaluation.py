"""Whole results of text operators against plain evaluations, row by row, with ties and repeated rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from marketbars.llm import context_tree, mixing, sharding, token_counts

# Made up for the test: repeated rows and ids, texts without words, and words in several scripts.
TEXTS = [
    (1, "The cat sat on the mat, and THE dog on the floor."),
    (1, "The cat sat on the mat, and THE dog on the floor."),
    (2, "the cat\tsat on\n\nthe other mat"),
    (3, "ein Hund saß auf der Matte\n"),
    (4, "the dog sat on the cat"),
    (5, ""),
    (6, None),
    (7, " \n \r\n"),
    (8, "日本語 text on the mat 😀\nmat"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def tree_scorer(training: list[bytes], depth: int):
    """A context tree's log10 probability of a text, straight from the definition."""
    seen = Counter()
    children: dict[tuple, set] = {}

    def decisions(text: bytes):
        padded = b"\n" * depth + text
        for place in range(depth, len(padded)):
            bits = f"{padded[place]:08b}"
            for i in range(8):
                yield padded[place - depth : place], bits[:i], bits[i]

    for text in training:
        for context, before, bit in decisions(text):
            for length in range(depth + 1):
                seen[context[depth - length :], before, bit] += 1
                if length < depth:
                    children.setdefault((context[depth - length :], before), set()).add(context[depth - length - 1 :])

    def own(context, before):
        zeros, ones = (seen[context, before, bit] for bit in "01")
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def mixed(context, before):
        if len(context) == depth:
            return own(context, before)
        deeper = sum(mixed(child, before) for child in children.get((context, before), ()))
        high = max(own(context, before), deeper)
        return high + math.log((math.exp(own(context, before) - high) + math.exp(deeper - high)) / 2)

    def score(text: bytes) -> float:
        total = 0.0
        for context, before, bit in decisions(text):
            chance, left = 0.0, 1.0
            for length in range(depth + 1):
                node = context[depth - length :]
                share = 1.0 if length == depth else math.exp(own(node, before) - mixed(node, before)) / 2
                counts = [seen[node, before, b] for b in "01"]
                chance += left * share * (counts[int(bit)] + 0.5) / (sum(counts) + 1)
                left *= 1 - share
            total += math.log10(chance)
        return total

    return score


@pytest.mark.parametrize("at_once", [context_tree.ITEMS_AT_ONCE, 20])
def test_text_scores(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(context_tree, "ITEMS_AT_ONCE", at_once)
    lower = {text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for _, text in TEXTS}
    words = {text: re.findall(r"[^\x20\x09-\x0D]+", lower[text]) for text in lower}
    held_out = {4, 8}
    training = [text for doc_id, text in TEXTS if doc_id not in held_out]
    counts = Counter(word for text in training for word in [*words[text], None])
    total, distinct = sum(counts.values()), len(counts)
    score = tree_scorer([" ".join(words[text]).encode() + b"\n" for text in training], context_tree.DEPTH)
    found = context_tree.text_scores(docs, F.col("doc_id").isin(*held_out)).collect()
    want = []
    for doc_id, text in TEXTS:
        tokens = [*words[text], None]
        base = sum(math.log10((counts[token] + 1) / (total + distinct + 1)) for token in tokens)
        known = sum(counts[token] > 0 for token in tokens)
        want.append((doc_id, doc_id in held_out, len(tokens), known, total, base, score(" ".join(words[text]).encode() + b"\n")))
    names = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = sorted(tuple(row[name] for name in names) for row in found)
    assert [row[:5] for row in rows] == [row[:5] for row in sorted(want)]
    for row, expected in zip(rows, sorted(want)):
        assert row[5:] == pytest.approx(expected[5:], rel=1e-6)


def test_section_tokens(docs):
    ranks = token_counts.read_ranks()
    tokenizer, _ = token_counts.encoding(ranks)
    want = []
    for doc_id, text in TEXTS:
        text = text or ""
        starts = [0, *(m.end() for m in re.finditer("\n", text))]
        if len(starts) > 1 and starts[-1] == len(text):
            starts.pop()
        sizes = [len(text[:start].encode()) for start in starts]
        n_tokens, at = [0] * len(starts), 0
        for token in tokenizer.encode_ordinary(text):
            n_tokens[max(i for i, start in enumerate(sizes) if start <= at)] += 1
            at += len(tokenizer.decode_single_token_bytes(token))
        want += [(doc_id, i, start, end, n) for i, (start, end, n) in enumerate(zip(starts, [*starts[1:], len(text)], n_tokens))]
    found = token_counts.section_tokens(docs, ranks).select("doc_id", "section", "start", "end", "n_tokens").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_mix_takes_documents_in_hash_order(spark):
    # Made up for the test: sources of unlike sizes, one of them null, and documents of equal size.
    rows = [(i, (None, "b", "a", "b")[i % 4], "w " * (i % 5)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    keys = {row["doc_id"]: row["key"] for row in docs.select("doc_id", mixing.mix_key().alias("key")).collect()}
    sized = mixing.sized_documents(docs)
    found = {row["doc_id"]: row for row in mixing.mixed_words(sized, mixing.mix_cuts(sized)).collect()}
    sizes = {doc_id: len(text.split()) for doc_id, _, text in rows}
    budget, weights = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, None: 2}
    limits = {source: 2 * sum(sizes[i] for i, own, _ in rows if own == source) for source in weights}
    targets, free = {}, set(weights)
    while free:
        level = (budget - sum(targets.values())) / sum(weights[source] for source in free)
        full = {source for source in free if weights[source] * level > limits[source]}
        targets |= {source: limits[source] if full else weights[source] * level for source in full or free}
        free -= full or free
    for source, target in targets.items():
        own = sorted((keys[i], i) for i, name, _ in rows if name == source)
        epochs, rest = divmod(round(target), limits[source] // 2)
        for _, doc_id in own:
            part = min(rest, sizes[doc_id])
            rest -= part
            row = found[doc_id]
            assert (row["size"], row["source_size"], row["taken"]) == (sizes[doc_id], limits[source] // 2, epochs * sizes[doc_id] + part)
            assert row["target"] == pytest.approx(target)


def test_shards_are_cut_from_curve_order(spark):
    # Made up for the test: ties in all columns, missing values and one row larger than a shard.
    rows = [(i // 2, ("x", "y", None)[i % 3], i % 7, 900 if i == 40 else i % 11 + 1) for i in range(200)]
    df = spark.createDataFrame(rows, "key long, kind string, age int, size long")
    found = sharding.hilbert_shards(df, ["kind", "age"], "size", "key", shards=5).collect()
    assert sorted((r["key"], r["kind"] or "", r["age"], r["size"]) for r in found) == sorted((k, kind or "", a, s) for k, kind, a, s in rows)
    total, before, slots = sum(row[3] for row in rows), 0, Counter()
    for row in sorted(found, key=lambda r: (r["shard"], r["slot"])):
        assert row["shard"] == min((2 * before + row["size"]) * 5 // (2 * total), 4)
        assert row["slot"] == slots[row["shard"]]
        slots[row["shard"]] += 1
        before += row["size"]
    order = [(r["curve"], r["kind"] or "", r["age"], r["key"]) for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)


def test_a_column_of_four_values_lets_filters_skip_shards(spark):
    df = spark.range(4000).select("id", (F.col("id") % 4).alias("kind"), F.xxhash64("id").alias("age"), F.lit(1).cast("long").alias("size"))
    sharded = sharding.hilbert_shards(df, ["kind", "age"], "size", "id").groupBy("shard")
    ranges = sharded.agg(F.min("kind").alias("low"), F.max("kind").alias("high")).collect()
    for kind in range(4):
        assert sum(row["low"] <= kind <= row["high"] for row in ranges) <= 5
