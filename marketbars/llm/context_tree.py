"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision there is a tree of contexts:
no byte before it, the last one, the last two and so on.  Every node of it has the
Krichevsky-Trofimov estimate of its counts, and the nodes on a context's path
are mixed by how well they have predicted the training texts so far.

Texts are handled in blocks.  A block gives the counts of its distinct contexts,
the tree is built from the counts of all blocks by joins and sums, and each block
gets back the probabilities of just the contexts that occur in it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.staging import saved
from marketbars.sources.tables import read_table

# Bytes of context.
DEPTH = 5
# Contexts with so many last bytes in common form a subtree; subtrees are dealt to tasks.
FAR = 3
# The nodes on top of the subtrees are dealt by so many last bytes, and what lies above these is mixed in one task.
NEAR = 2
# Distinct contexts with a byte behind them that a task handles at once, on average.
ITEMS_AT_ONCE = 1 << 18
BLOCK_BYTES = 16 << 20
# Text of a block whose contexts are sorted at once.
PART_BYTES = 2 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
END = b"\n"


def normalised(text: str | None) -> list[bytes]:
    """Words of a text, split at ASCII white space, A-Z in lower case."""
    return (text or "").encode().translate(LOWER).split()


def contexts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the DEPTH bytes before it as one number, and each text's number of bytes.

    Words are joined by spaces.  An end mark closes each text, and fills the context of its beginning.
    """
    joined = [b" ".join(words) + END for words in texts]
    sizes = np.fromiter(map(len, joined), np.int64, len(joined))
    flat = np.frombuffer((END * DEPTH).join([b"", *joined]), np.uint8)
    value = np.zeros(len(flat) - DEPTH, np.int64)
    for place in range(DEPTH + 1):
        value = (value << 8) | flat[place : place + len(value)]
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    keep = np.ones(len(value), bool)
    gaps = (starts[1:, None] - DEPTH + np.arange(DEPTH)[None, :]).ravel()
    keep[gaps] = False
    return value[keep], sizes


def _parts(texts: list, limit: int = PART_BYTES) -> Iterator[slice]:
    start = size = 0
    for place, text in enumerate(texts):
        size += len(text or "")
        if size >= limit or place == len(texts) - 1:
            yield slice(start, place + 1)
            start, size = place + 1, 0


def word_items(words) -> np.ndarray:
    """Hashes of words as negative numbers, which contexts never are."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def block_counts(table: pa.Table) -> pa.Table:
    """What occurs in a block: distinct contexts and words, with their counts in training texts."""
    texts, trains = table["text"].to_pylist(), table["trains"].to_numpy()
    seen, times = [], []
    # Words of texts held out, and of training texts.
    words = Counter(), Counter()
    for part in _parts(texts):
        split = [normalised(text) for text in texts[part]]
        found, sizes = contexts(split)
        weight = np.repeat(trains[part], sizes)
        for flag in (True, False):
            values, counts = np.unique(found[weight == flag], return_counts=True)
            seen.append(values)
            times.append(counts * flag)
        for row, train in zip(split, trains[part].tolist(), strict=True):
            words[train].update(row)
            words[train][END] += 1
    place, values = pd.factorize(np.concatenate(seen))
    counts = np.bincount(place, weights=np.concatenate(times), minlength=len(values)).astype(np.int64)
    new = words[0].keys() - words[1].keys()
    items = np.concatenate([values, word_items(words[1]), word_items(new)])
    uses = np.concatenate([counts, np.fromiter(words[1].values(), np.int64, len(words[1])), np.zeros(len(new), np.int64)])
    # Neighbours in order share their leading bytes, so they take less room in files and shuffles.
    order = np.argsort(items)
    return pa.table({"block": np.full(len(items), table["block"][0].as_py(), np.int32), "item": items[order], "n": uses[order]})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    far = x + 8
    steps = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (far - 0.5) * np.log(far) - far + 0.5 * math.log(2 * math.pi) + 1 / (12 * far) - 1 / (360 * far**3) - steps


@dataclass
class Level:
    """Nodes of one depth: context and bits of the byte so far as a number, counts, and how they are mixed."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    # Log probability of the training texts under the node's own estimate mixed with the deeper nodes.
    weighted: np.ndarray
    # Weight of the node's own estimate in that mix.
    share: np.ndarray
    # Place of each node's parent in the next level.
    parent: np.ndarray | None = None

    @property
    def one(self) -> np.ndarray:
        """Krichevsky-Trofimov estimate of the next bit being 1."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)

    def above(self, length: int) -> Level:
        """The nodes whose contexts are the last `length` bytes of these."""
        mask = ((1 << (8 * length)) - 1) << 8 | 255
        key, self.parent = np.unique(self.key & mask, return_inverse=True)
        zeros, ones, deeper = (np.bincount(self.parent, x, len(key)) for x in (self.zeros, self.ones, self.weighted))
        own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
        mixed = np.logaddexp(own, deeper) - math.log(2)
        return Level(key, zeros, ones, mixed, np.exp(own - mixed - math.log(2)))

    def below(self, p: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of a 1 gathered down to these nodes, and the weight left for deeper ones, from those of the parents."""
        p, left = p[self.parent], left[self.parent]
        return p + left * self.share * self.one, left * (1 - self.share)


NODES = "key long, zeros double, ones double, weighted double, share double"
STARTS = "key long, p double, remaining double"


def climb(nodes: Level, length: int, top: int) -> list[Level]:
    """The levels from these nodes, with `length` bytes of context, up to those with `top` bytes."""
    levels = [nodes]
    for shorter in range(length - 1, top - 1, -1):
        levels.append(levels[-1].above(shorter))
    return levels


def descend(levels: list[Level], start: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """What `Level.below` gives for the first of the levels; `start` holds it for the last one."""
    order = np.argsort(start["key"].to_numpy())
    p, left = start["p"].to_numpy()[order], start["remaining"].to_numpy()[order]
    for level in reversed(levels[:-1]):
        p, left = level.below(p, left)
    return p, left


def node_table(nodes: Level) -> pa.Table:
    return pa.table({name: getattr(nodes, name) for name in ("key", "zeros", "ones", "weighted", "share")})


def sorted_nodes(table: pa.Table) -> Level:
    """Nodes of a table in the order of their keys, as every other level has them."""
    table = table.sort_by("key")
    return Level(*[table[name].to_numpy() for name in ("key", "zeros", "ones", "weighted", "share")])


def subtrees(items: np.ndarray, n: np.ndarray) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels from DEPTH up to FAR bytes of context; per item its eight nodes in the first one, and its bits."""
    places = np.arange(8)
    byte = items[:, None] & 255
    bits = (byte >> (7 - places)) & 1
    # The bits of the byte so far stand behind a 1 that tells how many they are.
    key, node = np.unique((items[:, None] >> 8 << 8) | ((byte | 256) >> (8 - places)), return_inverse=True)
    node = node.reshape(bits.shape)
    ones = np.bincount(node.ravel(), (n[:, None] * bits).ravel(), len(key))
    zeros = np.bincount(node.ravel(), (n[:, None] * (1 - bits)).ravel(), len(key))
    own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
    # At the deepest level there is nothing to mix with.
    return climb(Level(key, zeros, ones, own, np.ones(len(key))), DEPTH, FAR), node, bits


def far_nodes(table: pa.Table) -> pa.Table:
    """The topmost level of some subtrees."""
    return node_table(subtrees(table["item"].to_numpy(), table["n"].to_numpy())[0][-1])


def near_nodes(table: pa.Table) -> pa.Table:
    """The level with NEAR bytes of context above that of the subtrees."""
    return node_table(climb(sorted_nodes(table), FAR, NEAR)[-1])


def tree_top(table: pa.Table) -> pa.Table:
    """Mix the levels above the near nodes: what these start with."""
    levels = climb(sorted_nodes(table), NEAR, 0)
    root = levels[-1]
    p, left = descend(levels, pa.table({"key": root.key, "p": root.share * root.one, "remaining": 1 - root.share}))
    return pa.table({"key": levels[0].key, "p": p, "remaining": left})


def far_starts(nodes: pa.Table, start: pa.Table) -> pa.Table:
    """What the subtrees start with, from what the near nodes above them have."""
    levels = climb(sorted_nodes(nodes), FAR, NEAR)
    p, left = descend(levels, start)
    return pa.table({"key": levels[0].key, "p": p, "remaining": left})


def subtree_values(counts: pa.Table, start: pa.Table) -> pa.Table:
    """log10 probability of each byte of some subtrees in its context."""
    items = counts["item"].to_numpy()
    levels, node, bits = subtrees(items, counts["n"].to_numpy())
    p = descend(levels, start)[0]
    return pa.table({"item": items, "value": np.log10(np.where(bits == 1, p[node], 1 - p[node])).sum(axis=1)})


def byte_probabilities(counts: DataFrame) -> DataFrame:
    """log10 probability of each byte in its context: item, value.

    `counts` has an item, a byte with the DEPTH bytes before it as one number,
    and its count `n` in the training texts, which may be 0.  The tree is mixed
    from its leaves to its root and read from the root to the leaves, both in
    three steps.  Every task has whole subtrees, by a hash of the last bytes of
    their contexts.  With more texts there are more tasks, not larger ones: a
    subtree has at most 256 ** (DEPTH - FAR) contexts, and the last step, which
    one task does, 256 ** NEAR.
    """
    tasks = max(1, -(-counts.count() // ITEMS_AT_ONCE))

    def dealt(df: DataFrame, context: str, length: int) -> DataFrame:
        ending = F.shiftright(context, 8).bitwiseAND((1 << (8 * length)) - 1)
        return df.withColumn("task", F.pmod(F.xxhash64(ending), F.lit(tasks)).cast("int"))

    leaves = dealt(counts.select("item", "n"), "item", FAR).groupBy("task")
    nodes = dealt(saved(leaves.applyInArrow(far_nodes, NODES), "context-nodes"), "key", NEAR).groupBy("task")
    top = nodes.applyInArrow(near_nodes, NODES).groupBy(F.lit(0).alias("all")).applyInArrow(tree_top, STARTS)
    starts = nodes.cogroup(dealt(saved(top, "contexts"), "key", NEAR).groupBy("task")).applyInArrow(far_starts, STARTS)
    return leaves.cogroup(dealt(starts, "key", FAR).groupBy("task")).applyInArrow(subtree_values, "item long, value double")


def block_scores(texts: pa.Table, values: pa.Table, unknown: float) -> pa.Table:
    """Scores of a block's documents from the values of its contexts and words; `unknown` is a new word's value."""
    items, logs = pd.Index(values["item"].to_numpy()), values["value"].to_numpy().astype(float)
    base, known, tokens, scores = [], [], [], []
    rows = texts["text"].to_pylist()
    for part in _parts(rows):
        split = [normalised(text) for text in rows[part]]
        found, sizes = contexts(split)
        place, distinct = pd.factorize(found)
        scores.append(np.add.reduceat(logs[items.get_indexer(distinct)][place], np.cumsum(sizes) - sizes))
        for words in split:
            words.append(END)
        names = list(set().union(*split))
        number = dict(zip(names, range(len(names)), strict=True))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        each = logs[items.get_indexer(word_items(names))]
        each = each[np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())]
        starts = np.cumsum(counts) - counts
        base.append(np.add.reduceat(each, starts))
        known.append(np.add.reduceat((each > unknown * (1 - 1e-6)).astype(np.int64), starts))
        tokens.append(counts)
    columns = {"n_tokens": tokens, "n_known": known, "base_score": base, "score": scores}
    return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"]} | {k: np.concatenate(v) for k, v in columns.items()})


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every whole text (`score`), learned from the documents that aren't held out.

    Beside it stands what single words give: their add-one log10 frequencies in
    the training texts (`base_score`), the number of words and one end mark
    (`n_tokens`), and how many of these occur in the training texts (`n_known`).
    Null texts count as empty.  Words are counted by a 64-bit hash.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    training = dealt.select("block", "text", (~F.col("held_out")).alias("trains"))
    counts = saved(training.groupBy("block").applyInArrow(block_counts, "block int, item long, n long"), "text-counts")
    totals = saved(counts.groupBy("item").agg(F.sum("n").alias("n")), "text-totals")
    words = totals.where("item < 0")
    train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    everything = float(train + distinct + 1)
    frequencies = words.select("item", F.log10((F.col("n") + 1) / F.lit(everything)).alias("value"))
    model = saved(frequencies.union(byte_probabilities(totals.where("item >= 0"))), "text-model")
    # Single precision is enough for a value and halves what is sent back.
    values = counts.select("block", "item").join(model, "item").select("block", "item", F.col("value").cast("float"))
    unknown = -math.log10(everything)
    scored = (
        dealt.groupBy("block")
        .cogroup(values.groupBy("block"))
        .applyInArrow(
            lambda texts, values: block_scores(texts, values, unknown),
            "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(train).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; every seventh or so, by a checksum of its id, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return text_scores(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
