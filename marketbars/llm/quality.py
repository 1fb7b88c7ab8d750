"""Text quality by compression: does a text compress better with good or with bad text at hand?

One zstandard dictionary holds good texts and one bad texts.  A text is
compressed with either; the difference of the two sizes, relative to the text's
size, is calibrated on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.staging import saved
from marketbars.sources.tables import read_table

# Labelled texts to learn from, and the longest of them in bytes: at most 128 MB reach the driver, usually a tenth.
SAMPLE = 4_000
LONGEST = 32_000
# A long text is compressed in pieces of so many bytes, or its own beginning would replace the dictionary.
PIECE_BYTES = 1_000
# Labelled texts that a dictionary holds, in bytes; those beyond serve to calibrate the scores.
DICTIONARY_BYTES = 1 << 20
LEVEL = 3
# Keeps the fitted weights finite when the texts can be told apart perfectly.
RIDGE = 1e-5


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores texts between 0 and 1, higher for texts like the good ones."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
        return made

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    def features(self, text: str | None) -> list[float]:
        """Constant, normalised size difference, and the size with the good texts per byte."""
        raw = (text or "").encode()
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw) or 1, PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors)
        return [1.0, (bad - good) / (good + bad), good / (len(raw) + 16)]

    def scores(self, texts) -> np.ndarray:
        x = np.array([self.features(text) for text in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + RIDGE * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def dealt(texts: list[str]) -> tuple[bytes, list[str]]:
    """A dictionary of every other text, as long as there is room for it, and all texts that aren't in it."""
    held, size, rest = [], 0, []
    for place, text in enumerate(texts):
        raw = text.encode()
        if place % 2 == 0 and size + len(raw) < DICTIONARY_BYTES:
            held.append(raw)
            size += len(raw) + 1
        else:
            rest.append(text)
    return b"\n".join(held) or b" " * 8, rest


def fit(good: list[str], bad: list[str]) -> CompressionClassifier:
    """Learn from labelled texts: of each class about half fill the dictionary, the rest calibrate.

    Without texts of both classes there is nothing to tell apart: every text scores 0.5.
    """
    (good_content, good_checks), (bad_content, bad_checks) = dealt(good), dealt(bad)
    model = CompressionClassifier(good_content, bad_content, (0.0, 0.0, 0.0))
    if not good_checks or not bad_checks:
        return model
    x = np.array([model.features(text) for text in good_checks + bad_checks])
    y = np.repeat([1.0, 0.0], [len(good_checks), len(bad_checks)])
    return CompressionClassifier(model.good, model.bad, tuple(logistic_fit(x, y).tolist()))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit a classifier on a bounded sample of the labelled documents that aren't held out.

    The sample has up to SAMPLE documents of up to LONGEST bytes; of rows with
    one id it takes one text.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    usable = docs.where(F.octet_length("text").between(1, LONGEST))
    chosen = usable.select("doc_id").join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE)
    # Only ids are sorted; the chosen ones, a small table of known size, then pick their texts from a scan.
    chosen = saved(chosen.distinct(), "quality-sample")
    rows = usable.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").collect()
    good, bad = ([row["text"] for row in rows if row["quality"] == label] for label in (1, 0))
    return fit(good, bad)


def quality_score(model: CompressionClassifier, text: Column) -> Column:
    """Score of a text column between 0 and 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; documents from 0.5 on are predicted to be good."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
