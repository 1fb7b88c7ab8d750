"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits
differ in very few of some segment, so each one looks up, per segment, all values
in a small Hamming ball around its own, and whole distances are checked on what
it finds.  No link is lost, and unlike texts are hardly ever compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import with_text_columns
from marketbars.llm.components import connected_components
from marketbars.llm.staging import saved
from marketbars.sources.tables import read_table

BITS = 64
SHINGLE = 4
DISTANCE = 4
# With s segments, 2 ** (64 / s) should not be far below the number of documents.
SEGMENTS = 3
# Fingerprints with one segment value that are compared as a join; more are compared in blocks of this size.
CROWD = 500
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the hashed word shingles of a text, as an unsigned number; 0 without words.

    Words are split at ASCII white space, A-Z count as lower case.  A text of
    fewer words is one shingle.  A bit is set if more than half the hashes have it.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    count = max(1, len(words) - shingle + 1)
    spans = zip((ends - sizes)[:count].tolist(), ends[-count:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        rows = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, column: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add the `fingerprint` of every whole text as a signed long; a null text counts as empty."""

    def work():
        return lambda texts: [pa.array(np.array([fingerprint(text, shingle) for text in texts], np.uint64).view(np.int64))]

    return with_text_columns(docs, column, T.StructType([T.StructField("fingerprint", T.LongType())]), work)


def segment_balls(distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """Per segment its first bit, its number of bits, and the bit patterns to look up around a value.

    Were two fingerprints further apart than the ball's radius in every segment,
    they would differ in more than `distance` bits in all.
    """
    spare = distance - segments + 1
    if spare < 0:
        raise ValueError("more segments than differing bits")
    balls, start = [], 0
    for i in range(segments):
        width = (BITS - start) // (segments - i)
        radius = (spare + i) // segments
        masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        balls.append((start, width, masks))
        start += width
    return balls


def _forest(group: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Tie each fingerprint of a block to the smallest one it is linked with, directly or by others of the block."""
    found = np.unique(group["fingerprint"].to_numpy())
    near = np.bitwise_count(found.view(np.uint64)[:, None] ^ found.view(np.uint64)[None, :]) <= distance
    root = np.arange(len(found))
    while True:
        least = np.where(near, root[None, :], len(found)).min(axis=1)
        least = least[least]
        if (least == root).all():
            tied = root != np.arange(len(found))
            return pd.DataFrame({"a": found[tied], "b": found[root[tied]]})
        root = least


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints up to `distance` bits apart.

    Where many fingerprints share a segment's value, they are compared among
    themselves and with those that look the value up in pairs of blocks, each of
    which gives only as many links as it has fingerprints.
    """
    own = F.col("fingerprint")

    def looked_up(place: int, start: int, width: int, masks: list[int]) -> Column:
        value = F.shiftrightunsigned(own, start).bitwiseAND((1 << width) - 1)
        around = F.transform(F.array(*[F.lit(mask).cast("long") for mask in masks]), lambda mask: value.bitwiseXOR(mask))
        # Of two values within a ball, the smaller one looks up the larger.
        return F.transform(
            F.filter(around, lambda x: x >= value), lambda x: F.struct(F.lit(place).alias("segment"), x.alias("value"), (x == value).alias("owned"))
        )

    balls = segment_balls(distance, segments)
    table = fingerprints.select(own, F.inline(F.concat(*[looked_up(i, start, width, [0]) for i, (start, width, _) in enumerate(balls)]))).drop("owned")
    probes = fingerprints.select(own, F.inline(F.concat(*[looked_up(i, *ball) for i, ball in enumerate(balls)])))
    crowded = saved(table.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWD), "crowded")
    crowds = not crowded.isEmpty()
    a, b = F.col("p.fingerprint"), F.col("t.fingerprint")
    near = (F.bit_count(a.bitwiseXOR(b)) <= distance) & (a != b)
    few = table.join(crowded, ["segment", "value"], "left_anti") if crowds else table
    links = probes.alias("p").join(few.alias("t"), ["segment", "value"]).where(near).select(a.alias("a"), b.alias("b"))
    if not crowds:
        return links
    dealt = saved(probes.join(crowded.select("segment", "value"), ["segment", "value"]), "crowds")
    # The first blocks hold the value's own fingerprints, the others those that only look it up and needn't meet each other.
    blocks = [F.ceil(F.count_if(kind) / CROWD).cast("int").alias(name) for kind, name in ((F.col("owned"), "inner"), (~F.col("owned"), "outer"))]
    sizes = saved(dealt.groupBy("segment", "value").agg(*blocks), "crowd-blocks")
    digest = F.xxhash64("fingerprint")
    block = F.when(F.col("owned"), F.pmod(digest, "inner")).otherwise(F.col("inner") + F.pmod(digest, "outer")).cast("int")
    last = F.col("inner") + F.when(F.col("owned"), F.col("outer")).otherwise(0) - 1
    paired = dealt.join(sizes, ["segment", "value"]).select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "segment", "value", "fingerprint", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    forest = paired.groupBy("segment", "value", "i", "j").applyInPandas(lambda group: _forest(group, distance), "a long, b long")
    return links.union(forest)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    A group is named by its smallest doc_id.  Texts without words have equal
    fingerprints and form a group.  Rows with a null doc_id stay in the result;
    a group of such rows only has a null name.
    """
    marked = saved(with_fingerprints(docs.select("doc_id", "text"), shingle=shingle).select("doc_id", "fingerprint"), "fingerprints")
    groups = fingerprint_groups(marked, distance, segments)
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(marked: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Every distinct fingerprint with its group's smallest fingerprint (`root`) and smallest doc_id (`component_id`)."""
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), distance, segments))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return saved(rooted.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")


def distinct_documents(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Documents are told apart by doc_id and text, so different texts with one
    doc_id, or without any, are kept or left out each for itself.
    """
    digest = F.xxhash64("text")
    marked = with_fingerprints(docs.select("doc_id", "text"), shingle=shingle).select("doc_id", digest.alias("digest"), "fingerprint")
    marked = saved(marked, "fingerprints")
    rooted = saved(marked.join(fingerprint_groups(marked, distance), "fingerprint").select("root", "doc_id", "digest"), "groups")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    firsts = rooted.groupBy("root").agg(F.min(row).alias("first"))
    later = rooted.join(firsts, "root").where(row != F.col("first"))
    surplus = saved(later.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct(), "surplus")
    kept = docs.join(surplus, F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest")), "left_anti")
    if rooted.groupBy("doc_id", "digest").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
