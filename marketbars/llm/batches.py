"""Python operators that add columns to a table, batch by batch, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once by one task, in bytes; a longer text is handled alone.
CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame, column: str, added: T.StructType, work: Callable[[], Callable[[list[str]], list[pa.Array]]]
) -> DataFrame:
    """Add the columns `added`, computed from a text column by `work()`, called once per task.

    What it returns gets a list of texts, null read as empty, and returns one
    array per added column.  Columns of `df` with such a name are replaced.
    """
    names = {field.name for field in added}
    kept = [field for field in df.schema if field.name not in names]
    places = [df.columns.index(field.name) for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            for part in chunks(batch, column):
                compute = compute or work()
                columns = compute([text or "" for text in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in places] + columns, [field.name for field in kept] + [field.name for field in added]
                )

    return df.mapInArrow(run, T.StructType([*kept, *added]))
