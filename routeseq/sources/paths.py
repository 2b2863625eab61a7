"""Where jobs keep what they write when the caller names no folder.

Jobs that must store intermediate tables (to cut lineage, or because their
result is a stored table) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Each call takes a fresh sub-folder, so nothing
written by another run is ever replaced or removed.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="routeseq-")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a private temporary folder, one per process.  The
    session's settings stay as the caller made them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return _local_root()
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of ``label``."""
    return f"{checkpoint_root(spark)}/routeseq/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that survive a lost executor, instead of
    repeating the work behind ``df``.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
