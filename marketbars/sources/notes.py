"""Small tables beside a store that say what its latest run did.

Each writing gets a folder of its own, and readers take the newest complete
one, so a run that stops while it writes never costs the notes before it.
Older notes stay as a record of earlier runs.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_notes(notes: DataFrame, path: str) -> None:
    """Make `notes` the newest ones under `path`."""
    notes.write.parquet(posixpath.join(path, f"notes-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))


def read_notes(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The newest complete notes under `path`, None if there are none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.listStatus(place)] if files.exists(place) else []
    for folder in sorted(found, key=lambda folder: folder.getName(), reverse=True):
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            reader = spark.read if schema is None else spark.read.schema(schema)
            return reader.parquet(folder.toString())
    return None
