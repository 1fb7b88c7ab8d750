"""How sources of one language differ in the words they use, from exact counts of all frequent terms.

A first pass finds the terms that enough documents hold.  They are dealt into
shards with a minimal perfect hash each: every term has a slot of its own, and
its text is stored there, so other words are told apart for certain.  A second
pass counts the terms per group of documents in dense arrays, one number per slot.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.batches import chunks
from marketbars.llm.staging import saved
from marketbars.sources.tables import read_table

# Documents of a language that must hold a term.
FREQUENT = 30
# Terms of a shard, and bytes of terms and hashes sent to every executor at once; more take another pass.
SHARD_TERMS = 1 << 16
ROUND_BYTES = 64 << 20
# Slots that a task holds before it passes its counts on.
HELD_SLOTS = 1 << 22
# Numbers compared by one task at a time.
BLOCK = 1 << 20
# Counts are smoothed by so much, and shares are given in so many parts of one.
SMOOTHING = 5
PARTS = 1_000_000_000
LISTED = 50
# Letters A-Z in lower case; other ASCII characters part terms.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The words of a text: letters A-Z, in lower case, and all characters beyond ASCII."""
    return text.encode().translate(LETTERS).split()


def hashes_of(keys: list[bytes], level: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key, level) for key in keys), np.uint64, len(keys))


class PerfectHash:
    """Numbers different keys from 0 without a gap, and knows for certain which keys it numbers.

    On every level the keys that are left hash to twice as many places; those
    alone at theirs get the next slots, the others go to the next level.
    """

    def __init__(self, keys: list[bytes]):
        self.places: list[np.ndarray] = []
        order, used = [], 0
        left = keys
        while left:
            at = (hashes_of(left, len(self.places)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            slots = np.where(alone, np.cumsum(alone) + used - 1, -1).astype(np.int32)
            placed = alone[at]
            order += [left[i] for i in np.flatnonzero(placed)[np.argsort(at[placed])]]
            used += int(placed.sum())
            left = [left[i] for i in np.flatnonzero(~placed)]
            self.places.append(slots)
        self.keys = pa.array(order, pa.binary())

    def slots(self, words: list[bytes]) -> np.ndarray:
        """The slot of every word, -1 for words that are no keys."""
        found = np.full(len(words), -1, np.int64)
        open_, left = np.arange(len(words)), words
        for level, places in enumerate(self.places):
            slot = places[(hashes_of(left, level) % np.uint64(len(places))).astype(np.int64)]
            found[open_] = slot
            again = np.flatnonzero(slot < 0)
            if not len(again):
                break
            open_, left = open_[again], [left[i] for i in again]
        numbered = np.flatnonzero(found >= 0)
        stored = self.keys.take(pa.array(found[numbered]))
        same = pc.equal(stored, pa.array([words[i] for i in numbered], pa.binary())).to_numpy(zero_copy_only=False)
        found[numbered[~same]] = -1
        return found


def _counted(counts: dict[tuple, dict[bytes, int]], names: list[str]) -> pa.RecordBatch:
    """One row per key and term: the key's parts, the term and its number."""
    sizes = [len(own) for own in counts.values()]
    columns = [pa.array(np.repeat(np.array([key[i] for key in counts], object), sizes), pa.string()) for i in range(len(names) - 2)]
    words = pa.array([word for own in counts.values() for word in own], pa.binary()).cast(pa.string())
    numbers = pa.array([n for own in counts.values() for n in own.values()], pa.int64())
    return pa.RecordBatch.from_arrays([*columns, words, numbers], names)


def document_frequencies(texts: DataFrame) -> DataFrame:
    """Number of texts of each `lang` that hold each term: lang, term, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            for part in chunks(batch, "text"):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    held[lang,].update(set(terms(text)))
                if sum(map(len, held.values())) > HELD_SLOTS // 8:
                    yield _counted(held, ["lang", "term", "n"])
                    held.clear()
        yield _counted(held, ["lang", "term", "n"])

    found = texts.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def term_hashes(frequent: DataFrame) -> DataFrame:
    """Perfect hashes of the terms of every lang, in shards dealt by the terms' XXH64; `round` bounds what is sent at once."""

    def build(table: pa.Table) -> pa.Table:
        made = pickle.dumps(PerfectHash(table["term"].cast(pa.binary()).to_pylist()))
        return table.select(["lang", "shard", "shards"]).slice(0, 1).append_column("hash", pa.array([made], pa.binary()))

    sizes = frequent.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    dealt = frequent.join(sizes, "lang").select("lang", "term", "shards", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"))
    built = dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, shards int, hash binary")
    built = saved(built, "term-hashes")
    before = Window.orderBy("lang", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, without its hash.
    rounds = built.select("lang", "shard", F.coalesce(F.sum(F.octet_length("hash")).over(before), F.lit(0)).alias("before"))
    rounds = rounds.select("lang", "shard", F.floor(F.col("before") / ROUND_BYTES).alias("round"))
    return saved(built.join(rounds, ["lang", "shard"]), "term-rounds")


def recounted(texts: DataFrame, sent: Callable[[], dict[str, dict[int, PerfectHash]]], shards: dict[str, int]) -> DataFrame:
    """Occurrences of the sent terms per lang and source, counted in dense arrays: lang, source, term, n."""
    names = ["lang", "source", "term", "n"]

    def passed_on(held: dict[tuple, np.ndarray], hashes: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), slots in held.items():
            used = np.flatnonzero(slots)
            term = hashes[lang][shard].keys.take(pa.array(used)).cast(pa.string())
            key = [pa.array([value] * len(used), pa.string()) for value in (lang, source)]
            yield pa.RecordBatch.from_arrays([*key, term, pa.array(slots[used])], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = sent()
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch, "text"):
                words = defaultdict(list)
                for lang, source, text in zip(*(part.column(name).to_pylist() for name in ("lang", "source", "text")), strict=True):
                    if lang in hashes:
                        words[lang, source] += terms(text)
                for (lang, source), own in words.items():
                    numbers = Counter(own)
                    distinct, n = list(numbers), np.fromiter(numbers.values(), np.int64, len(numbers))
                    digests = np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in distinct), np.uint64, len(distinct))
                    shard_of = digests.view(np.int64) % shards[lang]
                    for shard, known in hashes[lang].items():
                        inside = np.flatnonzero(shard_of == shard)
                        slots = known.slots([distinct[i] for i in inside])
                        if (lang, source, shard) not in held:
                            held[lang, source, shard] = np.zeros(len(known.keys), np.int64)
                        held[lang, source, shard][slots[slots >= 0]] += n[inside[slots >= 0]]
                if sum(map(len, held.values())) > HELD_SLOTS:
                    yield from passed_on(held, hashes)
                    held.clear()
        yield from passed_on(held, hashes)

    found = texts.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def term_counts(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Exact occurrences of the frequent terms in every group of texts with one lang and source, where there are any.

    As many shards as fit the bound are sent to the executors at once; the texts
    are read once for each such round, usually the only one.
    """
    spark = texts.sparkSession
    hashes = term_hashes(frequent)
    rounds = hashes.agg(F.max("round")).first()[0]
    counts = spark.createDataFrame([], "lang string, source string, term string, n long")
    for number in range(0 if rounds is None else rounds + 1):
        sent, shards = defaultdict(dict), {}
        for row in hashes.where(F.col("round") == number).collect():
            sent[row["lang"]][row["shard"]] = pickle.loads(row["hash"])
            shards[row["lang"]] = row["shards"]
        shared = spark.sparkContext.broadcast(dict(sent))
        counts = counts.union(saved(recounted(texts, lambda shared=shared: shared.value, shards), "term-counts"))
        shared.destroy()
    return counts


def share(n: str, total: str, kept: str) -> Column:
    """Smoothed share of a term among all occurrences, in whole parts from 1; exact for any counts."""
    return F.expr(f"1 + ({PARTS}BD * ({n} + {SMOOTHING})) DIV CAST({total} + {SMOOTHING} * {kept} AS DECIMAL(20, 0))")


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum of the differences of all terms' shares between any two sources of a lang: lang, source, item, value.

    `groups` has lang, source, `base`, the share of a term that the source
    lacks, and `blocks`, among which the lang's terms are dealt; `counts` has
    lang, source, term and share.
    """

    def compare(table: pa.Table) -> pa.Table:
        is_base = pc.is_null(table["term"])
        bases, given = table.filter(is_base), table.filter(pc.invert(is_base))
        sources = bases["source"].to_pylist()
        place = dict(zip(sources, range(len(sources)), strict=True))
        column, names = pd.factorize(given["term"].to_numpy(zero_copy_only=False))
        shares = np.repeat(bases["share"].to_numpy()[:, None], len(names), axis=1)
        shares[[place[source] for source in given["source"].to_pylist()], column] = given["share"].to_numpy()
        found = [np.abs(shares - own).sum(axis=1) for own in shares]
        lang = [table["lang"][0].as_py()] * (len(sources) * (len(sources) - 1))
        pairs = [(one, other, int(found[i][j])) for i, one in enumerate(sources) for j, other in enumerate(sources) if i != j]
        columns = [pa.array([pair[i] for pair in pairs], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
        return pa.table([pa.array(lang, pa.string()), *columns], ["lang", "source", "item", "value"])

    bases = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"))
    blocks = groups.select("lang", "source", "blocks")
    dealt = counts.join(blocks, ["lang", "source"]).select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share")
    parts = bases.union(dealt).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, frequent: int = FREQUENT, listed: int = LISTED) -> DataFrame:
    """Which sources of a lang use other words than the rest, and which words these are.

    Part `pair` ranks, for every lang and source, the lang's other sources by
    the summed differences of all frequent terms' shares.  Part `term` ranks the
    `listed` terms whose share exceeds that in the whole lang most.  Null texts,
    langs and sources count as empty ones.
    """
    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = saved(document_frequencies(texts).where(F.col("n") >= frequent).select("lang", "term"), "frequent-terms")
    counts = saved(term_counts(texts, kept), "source-terms")
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["kept", "total"])
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total"))
    cells = F.ceil(F.col("kept") * F.col("sources") / BLOCK)
    base = F.when(F.col("kept") > 0, share("0", "total", "kept")).otherwise(0)
    groups = groups.join(sources, "lang").withColumns({"base": base, "blocks": F.greatest(cells, F.lit(1)).cast("int")})
    groups = saved(groups, "source-groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "kept"))
    pairs = source_distances(groups, shares.select("lang", "source", "term", "share"))
    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    above = shares.join(overall, ["lang", "term"]).withColumn("value", F.col("share") - share("lang_n", "lang_total", "kept"))
    above = above.where(F.col("value") > 0).select("lang", "source", F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, above)]
    parts = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for part, name in zip(ranked, ("pair", "term"), strict=True)]
    return parts[0].union(parts[1].where(F.col("rank") <= listed))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all documents' sources."""
    return source_divergence(read_table(spark, data_dir, "documents"))
