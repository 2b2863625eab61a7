"""Structured Streaming over the wide time export.

Rows of the export arrive as files; each micro-batch is melted, keyed or
profiled with the same operators as the batch jobs.  Every stream keeps a
checkpoint, so a stopped query restarts where it left off: file sinks commit
each batch exactly once through their metadata log, and the profile's running
totals live in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeseq.operators import quality as q
from routeseq.operators import wide
from routeseq.plans.wide_tables import MELT_EVENTS_SQL, NULL_PROFILE_SQL, ROUTE_KEYS_SQL
from routeseq.sources.paths import fresh_dir, table_path
from routeseq.streaming.versions import remove

ID = "Id"


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 128 << 20) -> DataFrame:
    """A table of ``data_dir`` read as a stream of files, about ``batch_bytes`` at a time.

    Every batch has fixed costs, such as a state store for each shuffle partition.  Batches are
    therefore measured in bytes: a table in many small files takes no more of them than one in few.

    A table stored as a folder of files streams that folder; a table stored as
    one ``{name}.parquet`` file streams the folder filtered to that file.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def start_event_log(wide_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the events of each batch of wide time rows to a Parquet table."""
    events = wide.melt_events(wide_stream)
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(out_path)


def start_route_keys(wide_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's rows with their route keys to the lake, partitioned by the keys."""
    keyed = wide.route_keys(wide_stream)
    writer = (
        keyed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .partitionBy("line_key", "station_last")
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(out_path)


def start_null_profile(
    wide_stream: DataFrame, dataset: str, out_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep running missing-value totals per column; each batch stores the updated totals.

    The totals are one global aggregate in the state store.  Each batch's
    totals are stored under ``batch_id={n}``; the latest batch holds the
    current profile (see :func:`latest_profile`), and a replayed batch simply
    rewrites its own folder.  The last two batches stay; older ones of this run
    are removed.
    """
    profile = q.null_profile(wide_stream, dataset)
    written: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        written.append(batch_id)
        if len(written) > 2:
            remove(batch.sparkSession, f"{out_path}/batch_id={written.pop(0)}")

    writer = profile.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_profile(spark: SparkSession, out_path: str) -> DataFrame:
    """The totals stored by the most recent batch of a profile stream."""
    stored = spark.read.parquet(out_path)
    last = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, "batch_id").drop("batch_id")


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the time export into the event table; the table after all rows arrived."""
    out = fresh_dir(spark, "stream_event_log")
    start_event_log(table_stream(spark, data_dir, "train_date"), f"{out}/events", f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/events")


def stream_route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the time export into the keyed lake table; the table read back."""
    out = fresh_dir(spark, "stream_route_keys")
    start_route_keys(table_stream(spark, data_dir, "train_date"), f"{out}/keys", f"{out}/_checkpoint").awaitTermination()
    back = spark.read.parquet(f"{out}/keys")
    return back.select(
        ID,
        F.col("line_key").cast("int").alias("line_key"),
        F.col("station_first").cast("int").alias("station_first"),
        F.col("station_last").cast("int").alias("station_last"),
        F.col("n_events").cast("int").alias("n_events"),
    )


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running missing-value totals of the time export; the totals after all rows arrived."""
    out = fresh_dir(spark, "stream_null_profile")
    start_null_profile(
        table_stream(spark, data_dir, "train_date"), "train_date", f"{out}/profile", f"{out}/_checkpoint"
    ).awaitTermination()
    return latest_profile(spark, f"{out}/profile")


# ---- final results stated in DuckDB SQL over views named after the tables --------------

STREAM_EVENT_LOG_SQL = MELT_EVENTS_SQL
STREAM_ROUTE_KEYS_SQL = ROUTE_KEYS_SQL
STREAM_NULL_PROFILE_SQL = NULL_PROFILE_SQL
