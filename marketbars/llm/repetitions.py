"""Passages that a text repeats three times or more in a row, found with an enhanced suffix array.

A run is a stretch of words that repeats with a period and cannot be made
longer.  At its right end two copies of the period stand next to each other that
no shift to the right preserves; such a pair branches off in an interval of the
suffix array whose common prefix is just as long as the period.  So every place where neighbouring
suffixes part is visited, the smaller side of it is tested for partners one
period away on the other side, and the pairs found are shifted left as far as
they go.  No suffix tree is built.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.llm.batches import with_text_columns
from marketbars.llm.winnowing import gram_hashes, mixed

# A run has at least so many words, and its period at least so many times.
SHORTEST = 24
TIMES = 3
RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
# Suffixes tested at once.
BLOCK = 1 << 20


def ranks(words: np.ndarray, owners: np.ndarray) -> list[np.ndarray]:
    """Alphabetical ranks of the stretches of 1, 2, 4... words that start at each word, until all differ.

    Stretches end with their text and are equal only within one text.
    """
    size = len(words)
    last = np.append(owners[1:] != owners[:-1], True)
    ends = np.flatnonzero(last)[owners] + 1
    levels = [np.unique(owners * (int(words.max()) + 1) + words, return_inverse=True)[1].astype(np.int32)]
    length = 1
    while levels[-1].max() < size - 1:
        after = np.arange(length, size + length)
        follows = np.where(after < ends, levels[-1][np.minimum(after, size - 1)].astype(np.int64) + 1, 0)
        levels.append(np.unique(levels[-1].astype(np.int64) * (size + 1) + follows, return_inverse=True)[1].astype(np.int32))
        length *= 2
    return levels


def common(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, leftwards: bool = False) -> np.ndarray:
    """How many words two different places have in common from there on, or before them."""
    found = np.zeros(len(one), np.int64)
    size = len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        a, b = (place - found - (1 << level) if leftwards else place + found for place in (one, other))
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < size)
        equal = levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)]
        found += (inside & equal).astype(np.int64) << level
    return found


def sides(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes around each boundary part from it: first of its left side, end of its right side.

    Between equally deep boundaries of an interval the leftmost parts it first.
    """
    first, end = [0] * len(depths), [len(depths)] * len(depths)
    stack = [0]
    for place in range(1, len(depths)):
        depth = depths[place]
        while len(stack) > 1 and depths[stack[-1]] > depth:
            end[stack.pop()] = place
        first[place] = stack[-1]
        stack.append(place)
    return np.array(first), np.array(end)


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every stretch that is its first half twice, and not so one word further right."""
    rank = levels[-1]
    suffixes = np.argsort(rank)
    depths = np.append(0, common(levels, suffixes[:-1], suffixes[1:]))
    first, end = sides(depths.tolist())
    bounds = np.flatnonzero(depths)
    depths, first, end = depths[bounds], first[bounds], end[bounds]
    left = bounds - first <= end - bounds
    low, high = np.where(left, first, bounds), np.where(left, bounds, end)
    other_low, other_high = np.where(left, bounds, first), np.where(left, end, bounds)
    blocks = np.cumsum(high - low) // BLOCK
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in np.split(np.arange(len(bounds)), np.flatnonzero(np.diff(blocks)) + 1):
        sizes = (high - low)[part]
        of = np.repeat(part, sizes)
        places = suffixes[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[of]]
        for shift in (0, -1):
            # The partner stands one period after the suffix, or one before it.
            partner = places + (depths[of] if shift == 0 else -depths[of])
            its_rank = rank[np.clip(partner, 0, len(rank) - 1)]
            found = (partner >= 0) & (partner < len(rank)) & (its_rank >= other_low[of]) & (its_rank < other_high[of])
            starts.append(np.minimum(places, partner)[found])
            periods.append(depths[of][found])
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(words: np.ndarray, owners: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """Runs of several texts, laid end to end: rows of start, length and smallest period, by start and period."""
    levels = ranks(words, owners)
    squares, periods = branching_squares(levels)
    before = common(levels, squares, squares + periods, leftwards=True)
    starts, lengths = squares - before, before + 2 * periods
    long = lengths >= np.maximum(shortest, times * periods)
    found = np.unique(np.column_stack([starts, lengths, periods])[long], axis=0).reshape(-1, 3)
    # Multiples of a period repeat over the same stretch; the smallest stands first.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def texts_with_repeats(words: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Numbers of the texts in which a stretch of `length` words comes twice; a few others may be among them."""
    hashes = gram_hashes(words, length)
    hashes ^= mixed(owners[: len(hashes)].astype(np.uint64))
    return np.unique(owners[: len(hashes)][pd.Series(hashes).duplicated().to_numpy()])


def repeated_passages(texts: list[str], shortest: int = SHORTEST, times: int = TIMES) -> tuple[list[np.ndarray], list[bytes]]:
    """Per text its runs, with starts as word numbers, and its words without the repeats, joined by single spaces.

    Words are split at ASCII white space.  Of every run the first period stays.
    """
    split = [text.encode().split() for text in texts]
    runs = [np.empty((0, 3), np.int64)] * len(texts)
    kept = [b" ".join(words) for words in split]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words = pd.factorize(np.array([word for words in split for word in words], object))[0]
    owners = np.repeat(np.arange(len(texts)), sizes)
    # Most texts end here: a run repeats at least so many words one period later.
    doubtful = texts_with_repeats(words, owners, shortest - shortest // times)
    if not len(doubtful):
        return runs, kept
    inside = np.isin(owners, doubtful)
    place = np.searchsorted(doubtful, owners[inside])
    found = runs_of(words[inside], place, shortest, times)
    offsets = np.cumsum(sizes[doubtful]) - sizes[doubtful]
    of = place[found[:, 0]]
    for which in np.unique(of):
        number = doubtful[which]
        runs[number] = found[of == which] - [offsets[which], 0, 0]
        kept[number] = b" ".join(np.array(split[number], object)[first_times(runs[number], sizes[number])])
    return runs, kept


def first_times(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of a text's words no run holds after its first period."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def with_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the `runs` of every whole text and the text without their repeats (`collapsed`); null counts as empty.

    Runs are ordered by start and period; a text without words has none and
    collapses to an empty one.
    """

    def work():
        def compute(texts: list[str]) -> list[pa.Array]:
            runs, kept = repeated_passages(texts)
            offsets = pa.array(np.cumsum([0] + [len(own) for own in runs]), pa.int32())
            columns = np.concatenate(runs).T
            values = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], list(RUN.names))
            return [pa.ListArray.from_arrays(offsets, values), pa.array(kept, pa.binary()).cast(pa.string())]

        return compute

    return with_text_columns(docs, column, T.StructType().add("runs", T.ArrayType(RUN)).add("collapsed", "string"), work)
