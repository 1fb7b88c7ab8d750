"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

No piece holds a space behind another character, so words with the spaces
before them are encoded on their own, and each distinct word once.  The words
still to do lie one behind another in flat arrays of symbols.  Every round finds
each word's best pair and merges it in all words at once, until none is left.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.batches import with_text_columns
from marketbars.sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
NONE = np.iinfo(np.int32).max
# Distinct words whose ids a Python process remembers.
REMEMBERED = 300_000
# Characters of new words merged at once.
MERGED_AT_ONCE = 500_000


class PieceEncoder:
    """Encodes texts exactly as the sentencepiece library does with the same model.

    Takes BPE models with byte fallback whose pieces hold spaces only in front.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        self.size = sp.vocab_size()
        plain = [i for i in range(self.size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(sp.is_byte, self.bytes)):
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids):
            raise ValueError("the model has pieces that go on behind a space")

        # A symbol is a piece's id, or for a character without a piece the vocabulary size plus its code point.
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.span = self.size + 0x110000
        scores = np.array([sp.get_score(i) for i in range(self.size)])
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        def symbol(part: str) -> int | None:
            return int(self.of_char[ord(part)]) if len(part) == 1 else ids.get(part)

        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                parts = symbol(piece[:cut]), symbol(piece[cut:])
                if None not in parts:
                    pairs[parts[0] * self.span + parts[1]] = i
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[key] for key in self.keys.tolist()], dtype=np.int64)
        self.rank = order[self.merged]
        # The longest piece of spaces alone, if a long row of them always starts with such pieces.
        self.run = max((len(piece) for piece in ids if not piece.strip(SPACE)), default=1)
        blank = [i for piece, i in ids.items() if len(piece) > 1 and not piece.strip(SPACE)]
        self.even_runs = bool(blank) and (scores[blank] == scores[plain].min()).all()
        self.even_runs &= self.merge([SPACE * self.run * 3])[0].tolist() == [ids.get(SPACE * self.run)] * 3
        whole = "" if any("\n" in piece for piece in ids) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{whole}]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the piece that two symbols form, NONE if they form none, and its place in the pair table."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NONE), at

    def leftmost(self, symbols, word, hits, at, rank) -> np.ndarray:
        """Those of the words' best pairs that can merge in one round with the result of merging one by one from the left.

        A merge can give a pair, with a neighbour, that comes before the word's
        other best pairs; these then wait for a later round.
        """
        order = np.arange(len(hits))
        first = np.diff(word[hits], prepend=-1) != 0
        # Of pairs that overlap, as in a run of one letter, every other one counts.
        run = np.maximum.accumulate(np.where(first | (np.diff(hits, prepend=-2) > 1), order, 0))
        hits = hits[(order - run) % 2 == 0]
        first = np.diff(word[hits], prepend=-1) != 0
        if first.all():
            return hits
        piece, now = self.merged[at[hits]], rank[hits]
        left, right = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbols) - 1)
        merged_left = ~first & (np.diff(hits, prepend=-9) == 2)
        before = np.where(merged_left, np.roll(piece, 1), symbols[left])
        waits = (word[left] == word[hits]) & (left < hits) & (self.pairs(before, piece)[0] <= now)
        waits |= (word[right] == word[hits]) & (right == hits + 2) & (self.pairs(piece, symbols[right])[0] <= now)
        earlier = np.cumsum(waits) - waits
        return hits[earlier == np.maximum.accumulate(np.where(first, earlier, 0))]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words in a row, and the word each belongs to."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(symbols), NONE, np.int32)
        at = np.zeros(len(symbols), np.int64)
        rank[:-1], at[:-1] = self.pairs(symbols[:-1], symbols[1:])
        rank[:-1][word[1:] != word[:-1]] = NONE
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(word))
            going = np.repeat(best < NONE, lengths)
            if not going.all():
                done.append((symbols[~going], word[~going]))
                symbols, word, rank, at = symbols[going], word[going], rank[going], at[going]
                lengths, best = lengths[best < NONE], best[best < NONE]
                if not len(symbols):
                    break
            hits = self.leftmost(symbols, word, np.flatnonzero(rank == np.repeat(best, lengths)), at, rank)
            piece = self.merged[at[hits]]
            symbols[hits] = piece
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            new = hits - np.arange(len(hits))
            symbols, word, rank, at = symbols[stay], word[stay], rank[stay], at[stay]
            touched = np.zeros(len(symbols), bool)
            touched[new] = touched[np.maximum(new - 1, 0)] = True
            changed = np.flatnonzero(touched)
            inside = changed[changed < len(symbols) - 1]
            rank[changed] = NONE
            rank[inside], at[inside] = self.pairs(symbols[inside], symbols[inside + 1])
            rank[inside[word[inside] != word[inside + 1]]] = NONE
        symbols, word = (np.concatenate(parts) for parts in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        symbols, word = self.merge(words)
        lacking = np.flatnonzero(symbols >= self.size)
        if len(lacking):
            fallback = [[self.bytes[b] for b in chr(s - self.size).encode()] for s in symbols[lacking].tolist()]
            repeats = np.ones(len(symbols), np.int64)
            repeats[lacking] = list(map(len, fallback))
            symbols, word = np.repeat(symbols, repeats), np.repeat(word, repeats)
            symbols[symbols >= self.size] = np.concatenate(fallback)
        ids = symbols.astype(np.int32).tobytes()
        ends = (np.searchsorted(word, np.arange(len(words)), side="right") * 4).tolist()
        start = 0
        for text, end in zip(words, ends, strict=True):
            self.known[text] = ids[start:end]
            start = end

    def split(self, text: str) -> list[str]:
        """Words of the normalised text, with the spaces before them."""
        words = self.words.findall(self.library.normalize(text))
        longest = SPACE * (4 * self.run)
        if self.even_runs and longest in text.replace(" ", SPACE):
            cut = []
            for word in words:
                spaces = len(word) - len(word.lstrip(SPACE))
                runs = max(0, spaces // self.run - 2)
                cut += [SPACE * self.run] * runs + [word[runs * self.run :]]
            return cut
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        start = size = 0
        for place, word in enumerate(new):
            size += len(word)
            if size > MERGED_AT_ONCE or place == len(new) - 1:
                self.learn(new[start : place + 1])
                start, size = place + 1, 0
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """This process's encoder for a model; it keeps the words it knows from task to task."""
    if model not in _ENCODERS:
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


def encode_documents(docs: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """Add `ids`, the ids of every whole text, and `decoded`, the text these ids stand for.

    A null text counts as empty and has no ids.  Copies of a text that stand
    near each other, as in a mix that repeats documents, are encoded once.
    """

    def work():
        coder = encoder(model)

        def compute(texts: list[str]) -> list[pa.Array]:
            distinct = list(dict.fromkeys(texts))
            encoded = dict(zip(distinct, coder.encode(distinct), strict=True))
            decoded = {text: coder.decode(row.tolist()) if len(row) else "" for text, row in encoded.items()}
            ids = [encoded[text] for text in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array([decoded[text] for text in texts], pa.string())]

        return compute

    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return with_text_columns(docs, column, added, work)


def read_model(folder: str | None = None, name: str = MODEL_NAME) -> bytes:
    """A model's bytes from the tokenizer folder, by default $TOKENIZER_DIR; tasks get them with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and hashes of the ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
