"""Vector searches against all pairs, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm import graph_search, maxscore, vector_search


def test_top_k_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    weights = np.random.default_rng(1).integers(-3, 4, (600, 12))
    weights[100:140] = weights[0]
    table = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(weights)], "vec_id long, vector array<long>")
    found = maxscore.top_k(table, F.col("vec_id") % 50 == 0, k=7).collect()
    expected = []
    for query in range(0, 600, 50):
        scores = weights @ weights[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:7]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_graph_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 700)
    points = np.random.default_rng(2).normal(size=(2000, 16))
    points[5] = points[0]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = {}
    for row in graph_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = sum(len(found[q] & {i for i in np.argsort(-(unit @ unit[q]))[:6].tolist() if i != q}) for q in range(0, 2000, 50))
    assert hits >= 0.9 * 5 * 40 and 5 in found[0]


def test_shorter_vectors_count_as_filled_with_zeros(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    draw = np.random.default_rng(6)
    points = [draw.normal(size=size) for size in draw.integers(1, 6, 60)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    unit = np.array([np.pad(p, (0, 5 - len(p))) / np.linalg.norm(p) for p in points])
    found = graph_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=3).collect()
    assert len(found) == 6 * 3
    for row in found:
        others = np.delete(unit @ unit[row["query_id"]], row["query_id"])
        assert row["score"] == pytest.approx(np.sort(others)[-row["rank"]]) == pytest.approx(unit[row["vec_id"]] @ unit[row["query_id"]])


def test_unusable_vectors(spark):
    rows = [(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([0.0, 2.0],)]
    table = spark.createDataFrame(rows, "vector array<double>")
    assert [r[0] for r in table.select(vector_search.finite(F.col("vector"))).collect()] == [False] * 5 + [True]
    one = spark.createDataFrame([(50, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert graph_search.nearest_neighbours(one, F.col("vec_id") == 50).count() == 0
    assert graph_search.nearest_neighbours(one.limit(0), F.col("vec_id") == 50).count() == 0
