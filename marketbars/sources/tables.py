"""Landing tables of the quote service, read with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketbars.schema import BAR_SCHEMA, ERROR_SCHEMA, FEED_SCHEMA, REQUEST_SCHEMA

DECLARED = {
    "bar_feed": FEED_SCHEMA,
    "fetch_requests": REQUEST_SCHEMA,
    "fetch_errors": ERROR_SCHEMA,
    "stored_bars": BAR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; known tables use their declared schema.

    A declared schema skips inference and keeps symbol columns as text.
    The basket table has a header that varies with its tickers, so it is
    read with the schema stored in the file.
    """
    schema = schema or DECLARED.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))
