"""Provider calls that keep every column the provider sends.

`make_calls` asks a provider once per row of a table of calls, on the
executors, and notes how each call ended.  A frame travels as one array of
bars, so whatever columns the provider has are kept with their names.
`recorded_reply` stands in for a live provider: it gives the answer that the
call's own row holds.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marketbars.sources.workspace import written_once

# Takes the values of one call by column name; returns its bars, None for none, or raises.
Ask = Callable[[dict[str, pa.Scalar]], "pa.StructArray | None"]


class ProviderError(Exception):
    """What a provider raises when it cannot answer."""


def recorded_reply(call: dict[str, pa.Scalar]) -> pa.StructArray | None:
    """The answer recorded in the call's columns `bars` and `error`."""
    if call["error"].is_valid:
        raise ProviderError(call["error"].as_py())
    return call["bars"].values


def _asker(ask: Ask, bars_type: pa.DataType):
    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                call = {name: batch.column(name)[row] for name in batch.schema.names}
                frame, error = None, None
                try:
                    frame = ask(call)
                    status = "empty"
                except Exception as err:  # any provider failure is reported, not raised
                    status, error = "error", str(err)
                if frame is not None:
                    frame = frame.filter(frame.is_valid())
                    status = "ok" if len(frame) else "empty"
                bars = pa.ListArray.from_arrays([0, len(frame)], frame) if status == "ok" else pa.nulls(1, bars_type)
                known = [batch.column(name).slice(row, 1) for name in ("call_id", "ticker", "called_at")]
                yield pa.RecordBatch.from_arrays(
                    [*known, pa.array([status]), pa.array([error], pa.string()), bars.cast(bars_type)],
                    ["call_id", "ticker", "called_at", "status", "error", "bars"],
                )

    return ask_all


def make_calls(calls: DataFrame, bars: T.ArrayType, ask: Ask = recorded_reply, concurrency: int | None = None) -> DataFrame:
    """One row per call: call_id, ticker, called_at, status, error and its bars (type `bars`).

    status is 'ok', 'empty' (no bars) or 'error' (with the text that was
    raised); only 'ok' calls have bars.  The outcome is written to the shared
    folder once and read from there, so later steps never call again; a call
    repeats only if its task is lost before it has finished.  `concurrency`
    bounds how many calls run at a time.
    """
    # Ship this module's code with the task, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T.StructType(
        [*(calls.schema[name] for name in ("call_id", "ticker", "called_at")), T.StructField("status", T.StringType()),
         T.StructField("error", T.StringType()), T.StructField("bars", bars)]
    )
    if concurrency is not None:
        calls = calls.repartition(concurrency)
    return written_once(calls.mapInArrow(_asker(ask, to_arrow_type(bars)), schema), "provider-calls")
