"""Structured Streaming over the station event feed.

``stream_station_counts`` keeps per-station totals in the state store: one
query counts events, another counts distinct units after dropping repeated
``(line, station, Id)`` keys.

``stream_feed_sequences`` maintains each unit's packed sequence as rows
arrive, late rows included.  Only the unit's event count and its T earliest
events can ever matter for the packed arrays, so that is all that is kept per
unit, however many rows it has.  Each task cuts a unit to T rows and a count
before the shuffle.  Units lie in buckets, and a batch rewrites only those of
its own units (see :mod:`routeseq.streaming.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeseq.functions.ticks import MINUTES_PER_TICK
from routeseq.functions.tokens import DEFAULT_T, check_length, station_token
from routeseq.operators import events as ev
from routeseq.operators.sequences import pack_ticks
from routeseq.plans.feed_tables import FEED_SEQUENCES_SQL
from routeseq.sources.paths import fresh_dir
from routeseq.streaming.versions import BUCKETS, VersionedTable, remove
from routeseq.streaming.wide_streams import table_stream

ID = "Id"

#: What is kept of a unit: its event count and its earliest events, in order.
HEADS = "Id long, n long, head array<struct<tick: long, line: int, station: int, col_ordinal: int>>"


def start_station_counts(
    feed_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Per (line, station): running event counts and distinct-unit counts, stored per batch.

    The newest batch that both counts have and the one before it stay; older ones of this run are removed.
    """
    usable = ev.usable_events(feed_stream).select(ID, "line", "station")
    events = usable.groupBy("line", "station").agg(F.count(F.lit(1)).alias("events"))
    units = (
        usable.dropDuplicates(["line", "station", ID])
        .groupBy("line", "station")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    written: dict[str, list[int]] = {"events": [], "units": []}
    started = []
    for name, df in (("events", events), ("units", units)):

        def store(batch: DataFrame, batch_id: int, name: str = name) -> None:
            # A shuffle, as merely fewer partitions would leave all state stores to the one task that writes.
            batch.repartition(1).write.mode("overwrite").parquet(f"{out_path}/{name}/batch_id={batch_id}")
            written[name].append(batch_id)
            shared = min(own[-1] if own else 0 for own in written.values())
            while written[name][0] < shared - 1:
                remove(batch.sparkSession, f"{out_path}/{name}/batch_id={written[name].pop(0)}")

        writer = (
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(store)
        )
        started.append(writer.trigger(**(trigger or {"availableNow": True})).start())
    return started


def read_station_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Both station-count queries' totals at the newest batch that both have stored, joined per station.

    Both queries read the same source in the same batches, so totals of one batch belong together.
    """
    events, units = (spark.read.parquet(f"{out_path}/{name}") for name in ("events", "units"))
    shared = events.select("batch_id").distinct().join(units.select("batch_id").distinct(), "batch_id", "left_semi")
    last = shared.agg(F.max("batch_id").alias("batch_id"))
    return (
        events.join(last, "batch_id").drop("batch_id")
        .join(units.join(last, "batch_id").drop("batch_id"), ["line", "station"], "full")
        .select(
            "line",
            "station",
            F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
            F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        )
    )


def batch_heads(batch: DataFrame, T: int) -> DataFrame:
    """Per unit of a batch, in up to two rows: its event count ``n`` and its T earliest events ``head``."""
    event = F.struct("tick", "line", "station", "col_ordinal")
    heads = ev.first_events(batch, T).groupBy(ID).agg(F.lit(0).cast("long").alias("n"), F.collect_list(event).alias("head"))
    counts = batch.groupBy(ID).agg(F.count(F.lit(1)).alias("n"))
    return heads.unionByName(counts, allowMissingColumns=True)


def update_heads(batch: DataFrame, batch_id: int, table: VersionedTable, T: int) -> None:
    """Merge one batch of usable events into the heads of its units."""
    fresh = batch_heads(batch, T).withColumn("bucket", table.bucket(ID)).persist()
    touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
    held = table.read(HEADS, touched, before=batch_id).withColumn("bucket", table.bucket(ID))
    # Dealt by bucket, units need no further shuffle to be merged, and a bucket becomes one file.
    dealt = fresh.unionByName(held).repartition("bucket")
    merged = dealt.groupBy("bucket", ID).agg(F.sum("n").alias("n"), F.flatten(F.collect_list("head")).alias("head"))
    table.write(merged.select("bucket", ID, "n", F.slice(F.array_sort("head"), 1, T).alias("head")), batch_id)
    fresh.unpersist()


def read_sequences(
    spark: SparkSession, path: str, T: int = DEFAULT_T, minutes_per_tick: int = MINUTES_PER_TICK, buckets: int = BUCKETS
) -> DataFrame:
    """The packed sequences of all units that a stream has stored at ``path``; ``T`` is at most that of the stream."""
    token = F.transform("head", lambda e: F.struct(station_token(e["line"], e["station"]).alias("token"), e["tick"].alias("tick")))
    heads = VersionedTable(spark, path, buckets).read(HEADS)
    first = heads.select(ID, F.col("n").alias("length_orig"), F.slice(token, 1, T).alias("ev"))
    return pack_ticks(first, T, minutes_per_tick)


def start_feed_sequences(
    feed_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    T: int = DEFAULT_T,
    trigger: dict | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Maintain each unit's count and first T events at ``out_path``, for :func:`read_sequences`.

    A task holds the units of one bucket, so give a large plant more ``buckets``; a table keeps the number it started with.
    """
    T = check_length(T)
    table = VersionedTable(feed_stream.sparkSession, out_path, buckets)

    def store(batch: DataFrame, batch_id: int) -> None:
        update_heads(batch, batch_id, table, T)

    usable = ev.usable_events(feed_stream).select(*ev.EVENT_COLUMNS)
    writer = usable.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into per-station counts; the totals after all rows arrived."""
    out = fresh_dir(spark, "stream_station_counts")
    for query in start_station_counts(table_stream(spark, data_dir, "event_feed"), f"{out}/counts", f"{out}/_checkpoint"):
        query.awaitTermination()
    return read_station_counts(spark, f"{out}/counts")


def stream_feed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into upserted per-unit sequences; the table after all rows arrived."""
    out = fresh_dir(spark, "stream_feed_sequences")
    start_feed_sequences(table_stream(spark, data_dir, "event_feed"), f"{out}/sequences", f"{out}/_checkpoint").awaitTermination()
    return read_sequences(spark, f"{out}/sequences")


# ---- final result stated in DuckDB SQL over views named after the tables ---------------

STREAM_STATION_COUNTS_SQL = """
SELECT line, station, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT Id) AS BIGINT) AS units
FROM event_feed WHERE line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL
GROUP BY line, station
"""

STREAM_FEED_SEQUENCES_SQL = "SELECT * EXCLUDE (Response) FROM (" + FEED_SEQUENCES_SQL + ")"
