"""Nearest vectors of many queries: indexes per shard, searched in blocks of queries.

The vectors are dealt into shards of bounded size.  A task reads a shard's
vectors, builds its index once, and then answers the queries block by block as
they stream in.  The shards' best hits are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.staging import saved

SHARD_ROWS = 8_192
QUERY_BLOCK = 512


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows of each (shard, part) together, as they arrive in order: shard, part, ids and a matrix of vectors."""
    held: list[pd.DataFrame] = []

    def joined() -> tuple[int, int, np.ndarray, np.ndarray]:
        rows = pd.concat(held)
        width = max(map(len, rows["vector"]))
        matrix = np.array([np.pad(v, (0, width - len(v))) if len(v) < width else v for v in rows["vector"]])
        return int(rows["shard"].iloc[0]), int(rows["part"].iloc[0]), rows["vec_id"].to_numpy(), matrix

    for frame in frames:
        for key, rows in frame.groupby(["shard", "part"], sort=False):
            if held and (held[0]["shard"].iloc[0], held[0]["part"].iloc[0]) != key:
                yield joined()
                held = []
            held.append(rows)
    if held:
        yield joined()


def search(vectors: DataFrame, queries: Column, k: int, build: Callable, kind: str) -> DataFrame:
    """The `k` best other vectors of every query: query_id, rank from 1, vec_id, score; ties go to the smaller id.

    `vectors` has vec_id and vector, `queries` tells by vec_id which rows are queries.
    Rows without an id take no part, and of rows with one id the smallest vector counts.
    ``build(ids, matrix)`` makes a shard's index: a function from query ids and
    a matrix of queries to arrays (query_id, vec_id, score) with at least each
    query's best `k`.  Of equal vectors only the k + 1 with the smallest ids can
    be among a result, so the others stay out of the indexes.
    """
    same = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    once = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    table = saved(once.select("vec_id", "vector", queries.alias("asks")), "vectors")
    indexed = table.select("vec_id", "vector").withColumn("copy", same).where(F.col("copy") <= k + 1).drop("copy")
    count, asked = table.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-max(count, 1) // SHARD_ROWS), -(-max(asked, 1) // QUERY_BLOCK)
    stored = indexed.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("part"), "vec_id", "vector")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asking = table.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("part"), "vec_id", "vector")

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        built = index = None
        for shard, part, ids, matrix in _runs(frames):
            if part < 0:
                built, index = shard, build(ids, matrix)
            elif built == shard:
                query, found, score = index(ids, matrix)
                yield pd.DataFrame({"query_id": query, "vec_id": found, "score": score})

    dealt = stored.union(asking).repartition(shards, "shard").sortWithinPartitions("shard", "part", "vec_id")
    hits = dealt.mapInPandas(answer, f"query_id long, vec_id long, score {kind}").where("query_id <> vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]
