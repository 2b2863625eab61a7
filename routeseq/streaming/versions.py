"""A table that a stream updates by key, stored in versions so that readers always find a whole one.

Rows lie in buckets by a hash of their key.  A batch writes new versions of the buckets it
touches and leaves all others alone; every bucket's newest version makes up the table.  A
version counts once Spark has marked it as complete, so readers never see half of a batch, and
a batch that is repeated after a stop starts from the versions before it.

Each bucket's last two versions stay, so that a reader who has just looked can finish.  A run
removes only older ones that it wrote itself: every restart may leave one more behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A batch that touches one key rewrites one bucket, which one task holds.
BUCKETS = 64


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _matching(spark: SparkSession, pattern: str) -> list[list[str]]:
    """The last two names of every path that fits the pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()).split("/")[-2:] for f in found or []]


class VersionedTable:
    """The table below ``path``; one object serves one run of a stream, or any number of reads."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.written: dict[int, list[str]] = {}

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def newest(self, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket's newest version, or of the newest one from before a batch."""
        complete = {version for version, _ in _matching(self.spark, f"{self.path}/*/_SUCCESS")}
        if any(int(version.split("-")[1]) != self.buckets for version in complete):
            raise ValueError(f"the table at {self.path} does not have {self.buckets} buckets")
        found = {}
        for version, bucket in sorted(_matching(self.spark, f"{self.path}/*/bucket=*")):
            if version in complete and (before is None or int(version.split("-")[0]) < before):
                found[int(bucket.removeprefix("bucket="))] = f"{self.path}/{version}/{bucket}"
        return found

    def read(self, schema: str, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        folders = [f for b, f in self.newest(before).items() if only is None or b in only]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows``, all those of their buckets; the column ``bucket`` says which."""
        version = f"{self.path}/{batch_id:012d}-{self.buckets}-{uuid.uuid4().hex}"
        marked = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        marked.partitionBy("bucket").parquet(version)
        for name, bucket in _matching(self.spark, f"{version}/bucket=*"):
            own = self.written.setdefault(int(bucket.removeprefix("bucket=")), [])
            own.append(f"{self.path}/{name}/{bucket}")
            if len(own) > 2:
                self._drop(own.pop(0))

    def _drop(self, folder: str) -> None:
        """Remove an outdated bucket, and its version if that was its last one."""
        remove(self.spark, folder)
        version = folder.rpartition("/")[0] + "/"
        if not any(f.startswith(version) for own in self.written.values() for f in own):
            remove(self.spark, version)
