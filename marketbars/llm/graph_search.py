"""Approximate nearest neighbours on hierarchical navigable small-world graphs.

Every shard has a graph of several layers.  The lowest holds all its vectors, each
higher one about a sixteenth of the layer below.  A layer's links are one flat
array of neighbours per vector.  A search goes from the top layer down, in each
starting from the best it found above.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.vector_search import finite, search, top
from marketbars.sources.tables import read_table

TOP = 5
# Links chosen per vector and layer; links back from others can double them.
LINKS = 16
# Nearest vectors among which a vector's links are chosen.
CHOICE = 48
# Best vectors a search keeps and follows, and how many it follows at once.
WIDTH = 96
STEP = 4
BLOCK = 512


def layer_links(points: np.ndarray) -> np.ndarray:
    """Neighbours of each point in a layer, as a flat table padded with the point itself.

    Of its nearest points, a point is linked to those that are nearer to it than
    to any point it is linked to already, so that links lead in all directions.
    """
    count, choice = len(points), min(CHOICE, len(points) - 1)
    table = np.repeat(np.arange(count, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    if choice < 1:
        return table
    sources, targets = [], []
    for start in range(0, count, BLOCK):
        rows = np.arange(start, min(start + BLOCK, count))
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, choice - 1, axis=1)[:, :choice]
        closeness = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-closeness, axis=1, kind="stable")
        found, closeness = np.take_along_axis(found, order, axis=1), np.take_along_axis(closeness, order, axis=1)
        vectors = points[found]
        among = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for place in range(choice):
            blocked = (chosen[:, :place] & (among[:, place, :place] >= closeness[:, place, None])).any(axis=1)
            chosen[:, place] = ~blocked & (chosen.sum(axis=1) < LINKS)
        # Free places go to the nearest points that are left.
        left = np.cumsum(~chosen, axis=1) <= (LINKS - chosen.sum(axis=1))[:, None]
        chosen |= ~chosen & left
        at, place = np.nonzero(chosen)
        sources.append(rows[at])
        targets.append(found[at, place])
    source, target = np.concatenate(sources), np.concatenate(targets)
    # Own links first, then links back, as far as there is room.
    pairs = np.concatenate([np.stack([source, target], 1), np.stack([target, source], 1)])
    pairs = pairs[np.sort(np.unique(pairs[:, 0] * count + pairs[:, 1], return_index=True)[1])]
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    fits = place < 2 * LINKS
    table[pairs[fits, 0], place[fits]] = pairs[fits, 1]
    return table


class Graph:
    """Layers of links over unit vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        order = np.random.default_rng(0).permutation(len(points))
        self.layers = []
        members = np.arange(len(points))
        while True:
            self.layers.append((members, layer_links(points[members])))
            if len(members) <= 2 * LINKS:
                break
            members = np.sort(order[: len(members) // LINKS])

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Up to WIDTH near points of each query; -1 where there are fewer."""
        found = None
        for members, links in reversed(self.layers):
            entry = np.tile(np.arange(min(len(members), WIDTH)), (len(queries), 1)) if found is None else np.searchsorted(members, found)
            found = members[self.walk(queries, self.points[members], links, entry)]
        return found

    @staticmethod
    def walk(queries: np.ndarray, points: np.ndarray, links: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Follow the links of each query's best points until none of them is new."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(points)), bool)
        seen[rows, entry] = True
        best, followed = entry, np.zeros(entry.shape, bool)
        near = np.einsum("qmd,qd->qm", points[best], queries)
        while not followed.all():
            waiting = np.where(followed, -np.inf, near)
            step = np.argsort(-waiting, axis=1)[:, :STEP]
            fresh = ~np.take_along_axis(followed, step, axis=1)
            followed[rows, step] = True
            around = links[np.take_along_axis(best, step, axis=1)]
            around = np.sort(np.where(fresh[:, :, None], around, best[:, :1, None]).reshape(len(queries), -1), axis=1)
            new = ~seen[rows, around]
            new[:, 1:] &= around[:, 1:] != around[:, :-1]
            seen[rows, around] = True
            if not new.any():
                continue
            closeness = np.full(around.shape, -np.inf, near.dtype)
            at, place = np.nonzero(new)
            closeness[at, place] = np.einsum("nd,nd->n", points[around[at, place]], queries[at])
            best, near = np.concatenate([best, around], axis=1), np.concatenate([near, closeness], axis=1)
            followed = np.concatenate([followed, ~new], axis=1)
            width = min(WIDTH, best.shape[1], len(points))
            keep = np.argpartition(-near, width - 1, axis=1)[:, :width]
            best, near, followed = (np.take_along_axis(x, keep, axis=1) for x in (best, near, followed))
            followed |= near == -np.inf
        return best


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = TOP) -> DataFrame:
    """About the `k` largest cosines of every query with other rows; the scores themselves are exact.

    `vectors` has vec_id and vector, an array of doubles that aren't all zero.
    A vector shorter than others counts as if zeros followed.
    """

    def unit(matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

    def build(ids: np.ndarray, matrix: np.ndarray):
        exact = unit(matrix)
        graph = Graph(exact.astype(np.float32))

        def answer(queries: np.ndarray, asked: np.ndarray):
            # What a query has beyond the shard's longest vector meets only zeros there.
            asked = unit(asked)[:, : exact.shape[1]]
            asked = np.pad(asked, ((0, 0), (0, exact.shape[1] - asked.shape[1])))
            near = graph.nearest(asked.astype(np.float32))
            query, found, score = [], [], []
            for row, (name, places) in enumerate(zip(queries.tolist(), near, strict=True)):
                places = np.unique(places)
                places = places[ids[places] != name]
                cosines = exact[places] @ asked[row]
                best = top(cosines, ids[places], k)
                query.append(np.full(len(best), name))
                found.append(ids[places[best]])
                score.append(cosines[best])
            return np.concatenate(query), np.concatenate(found), np.concatenate(score)

        return answer

    return search(vectors, queries, k, build, "double")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    vector = F.col("embedding").cast("array<double>")
    table = read_table(spark, data_dir, "embeddings").where(finite(vector) & F.exists(vector, lambda x: x != 0))
    return nearest_neighbours(table.select("vec_id", vector.alias("vector")), F.col("vec_id") % 50 == 0)
