"""Exact top-k search over weighted terms with MaxScore.

A shard's postings hold, per term, the documents with a weight and those weights.
For a query, a term can add at most its bound to a score.  Terms with small
bounds, which together can't lift a document into the result, are non-essential:
the postings of the others are traversed, and the rest is only looked up for
documents that are still competitive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.vector_search import finite, search, top
from marketbars.sources.tables import read_table

TOP = 20
# Documents scored in full to begin with, which gives the first threshold.
FIRST = 256


class Postings:
    """Inverted lists of a shard; weights are whole numbers and may be negative."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int):
        self.ids, self.weights, self.k = ids, weights, k
        self.lists = []
        for term in range(weights.shape[1]):
            documents = np.flatnonzero(weights[:, term])
            # A list of most documents is read faster as a whole column, with zeros for the others.
            documents = slice(None) if 2 * len(documents) > len(ids) else documents
            self.lists.append((documents, np.ascontiguousarray(weights[documents, term])))
        self.most, self.least = weights.max(axis=0), weights.min(axis=0)

    def best(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best documents for one query, given as one weight per term."""
        terms = np.flatnonzero(query[: self.weights.shape[1]])
        bounds = np.maximum(np.maximum(query[terms] * self.most[terms], query[terms] * self.least[terms]), 0)
        order = np.argsort(bounds, kind="stable")
        terms, rest = terms[order], np.cumsum(bounds[order])
        first = self.weights[:FIRST][:, terms] @ query[terms]
        threshold = np.partition(first, len(first) - self.k)[len(first) - self.k] if len(first) >= self.k else None

        # Documents in none of the essential lists score at most what the other terms can add.
        spared = 0 if threshold is None else int(np.searchsorted(rest, threshold, side="left"))
        scores = np.zeros(len(self.ids), np.int64)
        met = np.zeros(len(self.ids), bool)
        for term in terms[spared:]:
            documents, weights = self.lists[term]
            scores[documents] += query[term] * weights
            met[documents] = True
        competing = np.flatnonzero(met) if spared else np.arange(len(self.ids))
        for place in range(spared - 1, -1, -1):
            competing = competing[scores[competing] + rest[place] >= threshold]
            scores[competing] += query[terms[place]] * self.weights[competing, terms[place]]
        best = competing[top(scores[competing], self.ids[competing], self.k)]
        return self.ids[best], scores[best]


def top_k(vectors: DataFrame, queries: Column, k: int = TOP) -> DataFrame:
    """Exactly the `k` highest inner products of every query with other rows.

    `vectors` has vec_id and vector, an array with one whole weight per term.
    """

    def build(ids: np.ndarray, matrix: np.ndarray):
        postings = Postings(ids, matrix, k + 1)

        def answer(queries: np.ndarray, asked: np.ndarray):
            found = [postings.best(query) for query in asked]
            return (
                np.repeat(queries, [len(ids) for ids, _ in found]),
                np.concatenate([ids for ids, _ in found]),
                np.concatenate([scores for _, scores in found]),
            )

        return answer

    return search(vectors, queries, k, build, "long")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding, components as whole 64ths."""
    table = read_table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return top_k(table.select("vec_id", weights.alias("vector")), F.col("vec_id") % 20 == 0)
