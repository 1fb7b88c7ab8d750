"""Mix sources to target weights: how many words of every document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.staging import running_totals, saved
from marketbars.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the whole mix over words of all documents.
SHARE = 1.5
# How often a source may be repeated at most.
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, sorted by code point with null last, the `weights` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, place % len(weights)))


def share_out(weighted: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's `target`: its weight's part of the budget, at most `max_epochs` times its size.

    Input: one row per source with `source_size` and a positive `weight`.  What
    a full source can't take goes to the others by weight.  Taken in the order
    in which they fill up, a source is full if the rest of the budget, dealt by
    weight among it and all later ones, exceeds its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    fills_up = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    before = fills_up.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills_up.rowsBetween(0, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    staged = weighted.withColumns({"_limit": limit, "_budget": budget, "_full": limit / F.col("weight") < level})
    taken = F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(
        F.least(F.col("_limit"), F.col("weight") * (F.col("_budget") - taken) / open_weight)
    )
    return staged.withColumn("target", target).drop("_limit", "_budget", "_full")


def mix_key(seed: int = 0) -> Column:
    """The hash-random place of a document within its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document, written once: later steps don't read texts."""
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix_cuts(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Where the mix ends in every source: one row per source.

    Each document gets a hash-random key; in the order of source, key and id,
    running totals of words find the document on which a source's budget ends.
    A row tells how often the source is taken whole (`epochs`), and for the
    partial pass after that the document it ends on (`cut_key`, `cut_id`) with
    its `cut_size` and the `cut_words` it takes of that document; null if there
    is no such pass.  Rows of a source with one id count as one document.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = share_out(cycled_weights(sizes, weights), share, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    earlier = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    plan = saved(
        targets.withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
        .select("source", "source_size", "target", "epochs", "rest", "start"),
        "mix-targets",
    )
    placed = running_totals(
        sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size")).withColumn("key", mix_key(seed)), ["source", "key", "doc_id"], {"before": F.col("size")}, "mix-order"
    )
    words = F.col("p.start") + F.col("p.rest") - F.col("d.before")
    ends = (
        placed.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .where((words > 0) & (words <= F.col("d.size")) & (F.col("p.rest") > 0))
        .groupBy("d.source")
        .agg(F.min(F.struct("d.key", "d.doc_id", "d.size", words.alias("words"))).alias("end"))
    )
    return saved(
        plan.alias("p")
        .join(ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left")
        .select(
            "p.source",
            "source_size",
            "target",
            "epochs",
            F.col("end.key").alias("cut_key"),
            F.col("end.doc_id").alias("cut_id"),
            F.col("end.size").alias("cut_size"),
            F.col("end.words").alias("cut_words"),
        ),
        "mix-cuts",
    )


def _against_cut(seed: int) -> tuple[Column, Column]:
    """Whether a document (alias d) comes before its source's cut (alias c), or is the one on it."""
    key, at = mix_key(seed), F.col("c.cut_key")
    before = (key < at) | ((key == at) & (F.col("d.doc_id") < F.col("c.cut_id")))
    return F.coalesce(before, F.lit(False)), at.isNotNull() & (key == at) & F.col("d.doc_id").eqNullSafe(F.col("c.cut_id"))


def mixed_words(sized: DataFrame, cuts: DataFrame, seed: int = 0) -> DataFrame:
    """Words the mix takes of every document (`taken`), repeats counted.

    Rows with one id share what is taken of the last document by their sizes, in whole words.
    """
    before, on_cut = _against_cut(seed)
    size = F.col("d.size")
    part = F.when(before, size).when(on_cut, F.expr("d.size * c.cut_words DIV c.cut_size")).otherwise(0)
    return (
        sized.alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("d.doc_id", "d.source", "d.size", "c.source_size", "c.target", (F.col("c.epochs") * size + part).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    The document on which a source's budget ends stays whole.
    """
    cuts = mix_cuts(sized_documents(docs), weights, share, max_epochs, seed)
    before, on_cut = _against_cut(seed)
    copies = (F.col("c.epochs") + (before | on_cut).cast("long")).cast("int")
    return (
        docs.alias("d")
        .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select(F.explode(F.array_repeat(F.struct("d.*"), copies)).alias("row"))
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words.

    Null and empty texts have no words and take none; a null source is a source
    of its own, the last one.  Rows with equal ids in a source share its fate.
    """
    sized = sized_documents(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed_words(sized, mix_cuts(sized))
