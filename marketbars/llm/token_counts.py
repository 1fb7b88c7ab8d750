"""Token counts of sections, from one encoding of the whole document.

Encoding a section on its own gives other tokens at its edges than the document
has.  So whole texts are encoded once, and the tokens' spans are joined to the
sections' spans.  A token that crosses a boundary belongs to the section in
which it starts; a document's sections thus add up to its tokens.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import with_text_columns
from marketbars.sources.tables import read_table

RANKS_NAME = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODINGS: dict[bytes, tuple[tiktoken.Encoding, np.ndarray]] = {}


def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """This process's tokenizer for a rank file, and the bytes each of its tokens stands for."""
    if ranks not in _ENCODINGS:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(merges.values()) + 1, np.int64)
        sizes[list(merges.values())] = list(map(len, merges))
        _ENCODINGS[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), sizes
    return _ENCODINGS[ranks]


def line_sections(text: str) -> list[str]:
    """The lines of a text, each with the line break that ends it; an empty text is one empty section."""
    lines = text.split("\n")
    sections = [line + "\n" for line in lines[:-1]]
    return sections + [lines[-1]] if lines[-1] or not sections else sections


def tokens_by_section(token_sizes: np.ndarray, section_sizes: np.ndarray) -> np.ndarray:
    """Number of tokens that start in each section; both tile the same text, sizes in bytes."""
    starts = np.cumsum(token_sizes) - token_sizes
    return np.bincount(np.searchsorted(np.cumsum(section_sizes), starts, side="right"), minlength=len(section_sizes))


def section_tokens(docs: DataFrame, ranks: bytes, column: str = "text") -> DataFrame:
    """One row per section of every document: `section` from 0, its span of characters and `n_tokens`.

    The other columns of `docs` but the text stay.  A null text counts as empty.
    """

    def work():
        tokenizer, sizes = encoding(ranks)

        def compute(texts: list[str]) -> list[pa.Array]:
            counts, starts, ends, offsets = [], [], [], [0]
            for text in texts:
                sections = line_sections(text)
                tokens = sizes[np.array(tokenizer.encode_ordinary(text), np.int64)]
                counts.append(tokens_by_section(tokens, np.array([len(s.encode()) for s in sections])))
                end = np.cumsum(list(map(len, sections)))
                starts.append(np.concatenate([[0], end[:-1]]))
                ends.append(end)
                offsets.append(offsets[-1] + len(sections))
            values = [pa.array(np.concatenate(part).astype(np.int64)) for part in (starts, ends, counts)]
            rows = pa.StructArray.from_arrays(values, ["start", "end", "n_tokens"])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)]

        return compute

    spans = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "end", "n_tokens")])
    found = with_text_columns(docs, column, T.StructType([T.StructField("_sections", T.ArrayType(spans))]), work)
    kept = [name for name in docs.columns if name not in (column, "section", "start", "end", "n_tokens")]
    return found.select(*kept, F.posexplode("_sections").alias("section", "_span")).select(*kept, "section", "_span.*")


def read_ranks(folder: str | None = None, name: str = RANKS_NAME) -> bytes:
    """A rank file's bytes from the tokenizer folder, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_ranks())
