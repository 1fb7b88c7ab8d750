"""Runs of repeated words against a direct search for every period."""

from __future__ import annotations

import random

import pytest

from marketbars.llm import repetitions


def direct(words: list[str], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch per period; of one stretch only the smallest period."""
    found = {}
    for period in range(len(words) // times, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, times * period):
                found[start, length] = period
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("block", [repetitions.BLOCK, 3])
@pytest.mark.parametrize(("shortest", "times"), [(24, 3), (4, 2), (7, 3)])
def test_runs_of_random_texts(monkeypatch, block, shortest, times):
    monkeypatch.setattr(repetitions, "BLOCK", block)
    draw = random.Random(shortest + block)
    # Made up for the test: few different words, repeated passages with errors, and texts of one word.
    texts = [[], ["a"], ["a"] * 50, ["a", "b"] * 30, ["a"] * 23, ["a"] * 24]
    for _ in range(60):
        text = []
        while len(text) < 90:
            text += draw.choices("abcd", k=draw.randrange(1, 12)) * draw.choice([1, 1, 2, 3, 5])
            text += draw.choices("abcdefgh", k=draw.randrange(4))
        texts.append(text)
    runs, kept = repetitions.repeated_passages([" \t\n"[i % 3].join(text) for i, text in enumerate(texts)], shortest, times)
    for text, own, rest in zip(texts, runs, kept, strict=True):
        expected = direct(text, shortest, times)
        assert [tuple(run) for run in own.tolist()] == expected
        assert rest.decode() == collapsed(text, expected)
    assert sum(map(len, runs)) > 30


def test_columns(spark):
    # Made up for the test: a repeated line, a copy of the row, missing and empty texts, and a very long one.
    line = "one two three four five six seven eight nine "
    rows = [(1, "before " + line * 3 + "after"), (1, "before " + line * 3 + "after"), (2, None), (3, " \n"), (None, "é b " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'own' AS runs", "'own' AS start")
    found = {(r["doc_id"], r["text"]): r for r in repetitions.with_runs(docs).collect()}
    assert [tuple(run) for run in found[1, rows[0][1]]["runs"]] == [(1, 27, 9)]
    assert found[1, rows[0][1]]["collapsed"] == "before " + line + "after"
    assert found[2, None]["runs"] == [] and found[2, None]["collapsed"] == found[3, " \n"]["collapsed"] == ""
    assert [tuple(run) for run in found[None, rows[4][1]]["runs"]] == [(0, 80_000, 2)]
    assert found[None, rows[4][1]]["collapsed"] == "é b" and found[2, None]["start"] == "own"
    assert repetitions.with_runs(docs.limit(0)).count() == 0
