"""Document fingerprints by winnowing: of every window of neighbouring character runs one hash is kept.

Texts that share a passage of at least `gram + window - 1` characters share a
window, and so the hash kept of it, wherever the passage stands.  The place of
every hash is kept beside it, so that a match can be found again in both texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars.llm.batches import chunks, with_text_columns

# Characters hashed together, and neighbouring hashes of which one is kept.
GRAM = 12
WINDOW = 16
# Characters handled at once; a longer text is cut into pieces that overlap by a window.
PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread, so that their order says nothing about the characters."""
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return values ^ (values >> np.uint64(32))


def steps(size: int) -> Iterator[int]:
    """Shifts that grow runs of one to runs of `size`: they double, and the last two overlap."""
    length = 1
    while length < size:
        step = min(length, size - length)
        yield step
        length += step


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit polynomial hash of every run of `gram` characters."""
    values = codes.astype(np.uint64) + np.uint64(1)
    for step in steps(gram):
        values = values[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + values[step:]
    return mixed(values)


def smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the smallest of every `window` neighbouring hashes, the rightmost of equals.

    A number holds the hash's first bits and, in place of its last, how far the end is.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~low) | np.arange(len(hashes), 0, -1, dtype=np.uint64)
    for step in steps(window):
        packed = np.minimum(packed[:-step], packed[step:])
    return len(hashes) - (packed & low).astype(np.int64)


def kept_hashes(texts: list[str], gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes kept of texts that all have room for a window: number of the text, place in it, hash."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    hashes = gram_hashes(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), gram)
    places = smallest(hashes, window)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(places)]
    # A window that reaches into the next text is none.
    whole = np.arange(len(places)) + gram + window - 1 <= ends[owner]
    places, owner = places[whole], owner[whole]
    first = np.diff(places, prepend=-1) != 0
    places, owner = places[first], owner[first]
    return owner, places - (ends - sizes)[owner], hashes[places]


def winnowed(texts: list[str], gram: int = GRAM, window: int = WINDOW) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and places kept of every text, in the order of the text.

    A text with fewer than `window` runs is one window, and one with fewer than
    `gram` characters one run.  An empty text has no hashes.
    """
    overlap = gram + window - 2
    alike = defaultdict(list)
    for number, text in enumerate(texts):
        if len(text) <= overlap:
            own = min(gram, len(text))
            alike[own, len(text) - own + 1].append((number, 0, text))
        else:
            for start in range(0, len(text) - overlap, PIECE):
                alike[gram, window].append((number, start, text[start : start + PIECE + overlap]))
    found = [[] for _ in texts]
    for (own_gram, own_window), pieces in alike.items():
        if not own_gram:
            continue
        first = size = 0
        for last, (_, _, piece) in enumerate(pieces, 1):
            size += len(piece)
            if size < PIECE and last < len(pieces):
                continue
            part = pieces[first:last]
            owner, places, hashes = kept_hashes([piece for _, _, piece in part], own_gram, own_window)
            cuts = np.searchsorted(owner, np.arange(1, len(part)))
            split = zip(part, np.split(places, cuts), np.split(hashes, cuts), strict=True)
            for (number, start, _), its_places, its_hashes in split:
                found[number].append((its_hashes, its_places + start))
            first, size = last, 0
    return [_joined(parts) for parts in found]


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One text's pieces together; neighbours may both have kept a hash where they overlap."""
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, places = (np.concatenate(values) for values in zip(*parts, strict=True))
    new = np.diff(places, prepend=-1) > 0
    return hashes[new], places[new]


def with_fingerprints(docs: DataFrame, column: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add the `hashes` kept of every whole text and their `positions` in characters; null counts as empty."""

    def compute(texts: list[str]) -> list[pa.Array]:
        kept = winnowed(texts, gram, window)
        offsets = pa.array(np.cumsum([0] + [len(hashes) for hashes, _ in kept]), pa.int32())
        hashes = np.concatenate([hashes for hashes, _ in kept]).view(np.int64)
        places = np.concatenate([places for _, places in kept]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (hashes, places)]

    added = T.StructType().add("hashes", T.ArrayType(T.LongType())).add("positions", T.ArrayType(T.IntegerType()))
    return with_text_columns(docs, column, added, lambda: compute)


def name(hashes: np.ndarray, places: np.ndarray) -> str:
    """A fingerprint in 64 hex digits: equal for equal hashes at equal places."""
    return sha256(np.concatenate([hashes.astype("<u8"), places.astype("<u8")]).tobytes()).hexdigest()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the different hashes of either text that both have; 1 if neither has any."""
    one, other = np.unique(one), np.unique(other)
    shared = len(one) + len(other) - len(np.union1d(one, other))
    return shared / (len(one) + len(other) - shared) if len(one) or len(other) else 1.0


def compared(docs: DataFrame, column: str, others: list[str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Compare a row's text with other texts of the row, without keeping any of their hashes.

    In place of the texts come the `fingerprint` of `column`, and for every
    other text its `<name>_fingerprint` and how like it is, `near_<name>`.
    Columns of `docs` with such a name are replaced.  Null texts count as empty.
    """
    added = T.StructType().add("fingerprint", "string")
    for other in others:
        added = added.add(f"{other}_fingerprint", "string").add(f"near_{other}", "double")
    kept = [field for field in docs.schema if field.name not in {column, *others, *added.names}]
    places = [docs.columns.index(field.name) for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, column):
                own = winnowed([text or "" for text in part.column(column).to_pylist()], gram, window)
                results = [pa.array([name(*prints) for prints in own], pa.string())]
                for other in others:
                    its = winnowed([text or "" for text in part.column(other).to_pylist()], gram, window)
                    near = [likeness(a, b) for (a, _), (b, _) in zip(own, its, strict=True)]
                    results += [pa.array([name(*prints) for prints in its], pa.string()), pa.array(near, pa.float64())]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + results, [f.name for f in kept] + added.names)

    return docs.mapInArrow(run, T.StructType([*kept, *added]))
