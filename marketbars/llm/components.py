"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.staging import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable (`root`) from every `node` of the links (`a`, `b`).

    Every pass first ties each node's larger neighbours, then its smaller ones,
    to the smallest node around it.  The links become stars around the roots in
    a number of passes that grows with the logarithm of the longest path.
    """
    spark = links.sparkSession
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct() if seen[0] else spark.createDataFrame([], "node long, root long")
            )
        state = seen
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.union(smallest).distinct(), "links")
