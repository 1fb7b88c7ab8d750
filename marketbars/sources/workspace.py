"""Where jobs put the stores they build: a folder under the shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, object storage, a shared mount).  Only a local-mode session
(tests, a laptop) that leaves it unset gets a private temporary folder, one
per application; a cluster session without it is refused, since a folder on
one machine is invisible to the executors and lost with that machine.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Fallback folders chosen for applications whose session names none.
_LOCAL_ROOTS: dict[str, str] = {}
# Tables written for results that are still lazy, by application.
_KEPT: dict[str, list[str]] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local one only if none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    chosen = sc.getCheckpointDir()
    if chosen:
        # Set by the caller with setCheckpointDir: a folder the cluster shares.
        return posixpath.dirname(chosen.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, object storage or a shared mount) before running marketbars jobs"
        )
    _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="marketbars-")
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of `job`; writers create it on demand."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return posixpath.join(shared_root(spark), "marketbars-runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a fresh run folder and read back.

    The rows no longer depend on the executors that made them, and the planner
    knows the table's real size before it chooses a join.  The table stays until
    `remove_kept_tables` is called.
    """
    path = new_run_dir(df.sparkSession, label)
    _KEPT.setdefault(df.sparkSession.sparkContext.applicationId, []).append(path)
    return _written(df, path)


def remove_kept_tables(spark: SparkSession) -> int:
    """Remove what `written_once` wrote in this application, once no result needs it; returns the number of tables."""
    paths = _KEPT.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        _remove(spark, path)
    return len(paths)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Scratch:
    """Intermediate tables of one job: a fresh shared folder that goes when the job ends.

    For jobs that write all their results inside the ``with`` block; a result
    that is still lazy afterwards needs `written_once`.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._path = new_run_dir(spark, job)
        self._tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """`df` written to the folder and read back."""
        self._tables += 1
        return _written(df, posixpath.join(self._path, f"table-{self._tables}"))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        _remove(self._spark, self._path)
