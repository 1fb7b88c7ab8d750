"""Comparison of sources against a direct count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketbars.llm import divergence

FREQUENT, LISTED = 3, 4


def direct(rows: list[tuple]) -> set[tuple]:
    """All parts from plain counters, in Python's exact numbers."""
    documents, counts = {}, {}
    for _, text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        documents.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    found = set()
    for lang, held in documents.items():
        kept = [word for word, n in held.items() if n >= FREQUENT]

        def shares(own: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(own[word] for word in kept)
            return {word: 1 + 10**9 * (own[word] + 5) // (total + 5 * len(kept)) for word in kept}

        groups = {source: own for (its_lang, source), own in counts.items() if its_lang == lang}
        p = {source: shares(own) for source, own in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source, own in groups.items():
            pairs = [(-sum(abs(p[source][w] - p[other][w]) for w in kept), other) for other in groups if other != source]
            above = [(q[w] - p[source][w], w) for w in kept if own[w] and p[source][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above, key=lambda x: (x[0], x[1].encode()))[:LISTED])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("several", [False, True])
def test_equals_a_direct_count(spark, monkeypatch, several):
    if several:
        # More than one shard, round, flush and block.
        for name, bound in {"SHARD_TERMS": 6, "ROUND_BYTES": 1500, "HELD_SLOTS": 5, "BLOCK": 20}.items():
            monkeypatch.setattr(divergence, name, bound)
    draw = random.Random(1)
    words = ["Alpha", "alpha", "beta", "b\x00c", "É", "é", "日本", "x1y", "don't", "zeta", "eta", "theta", "iota"]
    # Made up for the test: repeated rows, missing values, a lang without frequent terms and sources without any term.
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "de", None, ""]), draw.choice("abcd")) for i in range(80)]
    rows += rows[:7] + [(None, None, "en", None), (1, "12 34", "en", "numbers"), (2, "one word", "fr", "a"), (3, "other", "fr", "b"), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(2).selectExpr("*", "'own' AS share", "1 AS n")
    found = divergence.source_divergence(docs, FREQUENT, LISTED)
    assert {tuple(row) for row in found.collect()} == direct(rows)
    if not several:
        assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_knows_its_keys():
    keys = [f"term {i}".encode() for i in range(5000)]
    numbered = divergence.PerfectHash(keys)
    slots = numbered.slots(keys)
    assert sorted(slots.tolist()) == list(range(5000))
    assert [numbered.keys[i].as_py() for i in slots[:50]] == keys[:50]
    assert set(numbered.slots([b"other %d" % i for i in range(5000)]).tolist()) == {-1}
    assert divergence.PerfectHash([]).slots([b"a"]).tolist() == [-1]
