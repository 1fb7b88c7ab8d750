"""Winnowed fingerprints against a direct evaluation of every window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketbars.llm import winnowing


def direct(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    """Hash and place of the smallest run of every window, one window after the other."""
    gram = min(gram, len(text))
    if not gram:
        return []
    codes = [winnowing.np.frombuffer(text[i : i + gram].encode("utf-32-le"), "u4") for i in range(len(text) - gram + 1)]
    hashes = [int(winnowing.gram_hashes(run, gram)[0]) for run in codes]
    kept = set()
    for start in range(max(1, len(hashes) - window + 1)):
        least = min(hashes[start : start + window])
        kept.add(max(i for i in range(start, min(start + window, len(hashes))) if hashes[i] == least))
    return [(hashes[i], i) for i in sorted(kept)]


# Made up for the test: repeated characters (ties), marks outside the basic plane, short and empty texts.
TEXTS = ["", "a", "abcab", "a" * 90, "ab" * 60, "the cat sat on the mat and the cat sat on the hat", "é😀 " * 40, "\x00\n" * 9]


@pytest.mark.parametrize("piece", [1 << 16, 24])
@pytest.mark.parametrize(("gram", "window"), [(12, 16), (5, 4), (1, 1), (3, 7)])
def test_every_window_keeps_its_rightmost_smallest_hash(monkeypatch, piece, gram, window):
    monkeypatch.setattr(winnowing, "PIECE", piece)
    draw = random.Random(gram)
    texts = TEXTS + ["".join(draw.choices("abc ", k=size)) for size in (gram, gram + window - 1, gram + window, 200)]
    found = winnowing.winnowed(texts, gram, window)
    assert [list(zip(h.tolist(), p.tolist(), strict=True)) for h, p in found] == [direct(t, gram, window) for t in texts]


def test_a_shared_passage_is_always_found():
    draw = random.Random(5)
    passage = "".join(draw.choices("abcdefgh ", k=winnowing.GRAM + winnowing.WINDOW - 1))
    for _ in range(50):
        one, other = ("".join(draw.choices("ijklm ", k=draw.randrange(60))) for _ in range(2))
        (a, at_a), (b, at_b) = winnowing.winnowed([one + passage + other, other + passage + one])
        places = {h: p - len(one) for h, p in zip(a.tolist(), at_a.tolist(), strict=True)}
        assert any(places.get(h) == p - len(other) for h, p in zip(b.tolist(), at_b.tolist(), strict=True))


def test_columns(spark):
    shared = "one text of a few words that is long enough"
    # Made up for the test: a copy, missing and empty texts, and a text that shares its beginning only.
    rows = [(1, f"{shared} to have many hashes"), (1, f"{shared} to have many hashes"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "id int, text string").selectExpr("*", f"'{shared}, and then it goes on' AS other", "7 AS hashes")
    found = {r["id"]: r for r in winnowing.with_fingerprints(docs).collect()}
    assert found[2]["hashes"] == found[3]["hashes"] == found[2]["positions"] == []
    assert list(zip(found[1]["hashes"], found[1]["positions"], strict=True)) == [
        ((h + 2**63) % 2**64 - 2**63, p) for h, p in direct(rows[0][1], winnowing.GRAM, winnowing.WINDOW)
    ]
    near = {r["id"]: r for r in winnowing.compared(docs.withColumn("same", F.col("text")), "text", ["other", "same"]).collect()}
    assert 0 < near[1]["near_other"] < 1 and near[2]["near_other"] == 0 and {r["near_same"] for r in near.values()} == {1}
    assert near[2]["fingerprint"] == near[3]["same_fingerprint"] != near[1]["fingerprint"] != near[1]["other_fingerprint"]
    assert near[1]["hashes"] == 7 and "text" not in near[1]
    assert winnowing.compared(docs.limit(0), "text", ["other"]).collect() == winnowing.with_fingerprints(docs.limit(0)).collect() == []
