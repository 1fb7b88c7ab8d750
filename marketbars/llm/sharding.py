"""Cut a corpus into shards along a Hilbert curve over several metadata columns.

Documents that are close in all the columns land in the same or in neighbouring
shards, so a filter on any of them can skip most files by their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.staging import running_totals, saved
from marketbars.sources.tables import read_table

# Cells per dimension: 2 ** BITS.
BITS = 6
SHARDS = 8


def curve_steps(dims: int) -> list[tuple[int, int]]:
    """State machine of the Hilbert curve in `dims` dimensions.

    A cell of the cube is a number with one bit per dimension.  Entry
    ``state * 2**dims + cell`` tells the cell's place along the curve and the
    state in which the curve runs inside that cell.  A state is a corner where
    the curve enters the cube and the direction in which it leaves it.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def rotate(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def trailing_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    place = {gray(i): i for i in range(size)}
    entry = [0 if i == 0 else gray(2 * ((i - 1) // 2)) for i in range(size)]
    turn = [0 if i == 0 else trailing_ones(i - 1 if i % 2 == 0 else i) % dims for i in range(size)]
    steps = []
    for state in range(size * dims):
        corner, direction = divmod(state, dims)
        for cell in range(size):
            at = place[rotate(cell ^ corner, -(direction + 1))]
            inner = corner ^ rotate(entry[at], direction + 1)
            steps.append((at, inner * dims + (direction + turn[at] + 1) % dims))
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place of a point along the Hilbert curve; `cells` are its coordinates, each below 2**bits."""
    dims = len(cells)
    steps = curve_steps(dims)
    places = F.array(*[F.lit(at) for at, _ in steps])
    states = F.array(*[F.lit(state) for _, state in steps])

    def descend(acc: Column, level: Column) -> Column:
        corner = reduce(
            lambda x, y: x.bitwiseOR(y),
            [F.call_function("shiftleft", F.call_function("shiftright", c, level).bitwiseAND(1), F.lit(i)) for i, c in enumerate(cells)],
        )
        entry = acc["state"] * (1 << dims) + corner
        return F.struct(
            (acc["index"] * (1 << dims) + F.get(places, entry)).alias("index"), F.get(states, entry).alias("state")
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend)["index"]


def cell_starts(df: DataFrame, column: str, cells: int) -> list[tuple[int, object]]:
    """Up to `cells` ranges of a column: the cell of each and its smallest value.

    A range's cell tells which part of all rows comes before it.  So a column of
    few values reaches over the whole axis too, and has its share in the cuts.
    Works for any type with an order.  Only these values reach the driver.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    counts = saved(counts, "cell-values")
    total = counts.agg(F.sum("n")).first()[0] or 0
    before = running_totals(counts, ["value"], {"before": F.col("n")}, "cell-order")
    cell = F.floor(F.col("before") * cells / F.lit(max(total, 1))).cast("int")
    starts = before.groupBy(cell.alias("cell")).agg(F.min("value").alias("start")).collect()
    return sorted(((row["cell"], row["start"]) for row in starts), key=lambda start: start[0])


def cell_of(column: Column, starts: list[tuple[int, object]]) -> Column:
    """Cell of the range a value lies in; 0 for null."""
    later = [F.when(column >= F.lit(start), cell - before).otherwise(0) for (before, _), (cell, start) in zip(starts, starts[1:])]
    return reduce(lambda x, y: x + y, later, F.lit(0))


def hilbert_shards(df: DataFrame, dimensions: list[str], size: str, key: str, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add `shard` and `slot`: runs of near equal total `size` along the curve over `dimensions`.

    Every dimension is cut into up to 2**bits ranges of about equal row counts.
    A row belongs to the shard in which its middle falls, so a shard's size is
    off by half a row at either end.  `slot` counts a shard's rows from 0 in
    curve order.  Rows of one cell are ordered by `key`.
    """
    cells = [cell_of(F.col(d), cell_starts(df, d, 1 << bits)) for d in dimensions]
    placed = saved(df.withColumn("curve", hilbert_index(cells, bits)), "curve-index")
    placed = saved(running_totals(placed, ["curve", *dimensions, key], {"before": F.col(size), "place": F.lit(1)}, "curve-order"), "curve")
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = (F.col("before") * 2 + F.col(size)) * shards
    dealt = placed.withColumn("shard", F.least(F.floor(middle / F.lit(2 * total)), F.lit(shards - 1)).cast("int"))
    firsts = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("place") - F.col("first")).drop("before", "place", "first")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes, along a curve over source, language and size.

    A document's size is its text's UTF-8 bytes plus 1, and 1 without a text.
    Null sources and languages lie in the first cell.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded = hilbert_shards(saved(narrow, "shard-sizes"), ["source", "lang", "size"], "size", "doc_id")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
        "curve",
    )
