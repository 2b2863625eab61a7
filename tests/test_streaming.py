"""Streams over row batches equal the batch results, also across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from routeseq.operators import events as ev
from routeseq.operators import quality as q
from routeseq.operators import wide
from routeseq.plans import feed_tables
from routeseq.streaming import feed_streams as fs
from routeseq.streaming import wide_streams as ws
from routeseq.streaming.versions import VersionedTable

from .conftest import data_dir


def _split(spark, name: str, folder: str, parts: int) -> str:
    """The table rewritten as several files, so that a stream sees several batches."""
    df = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    df.repartition(parts).write.parquet(folder)
    return folder


def _stream(spark, folder: str, like: str):
    schema = spark.read.parquet(like).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _stop_after_first_batch(queries) -> None:
    """Stop running queries as soon as each has committed a batch, possibly mid-way through the next."""
    import time

    queries = queries if isinstance(queries, list) else [queries]
    deadline = time.time() + 120
    while time.time() < deadline and not all(
        q.lastProgress and q.lastProgress.get("numInputRows", 0) > 0 for q in queries
    ):
        time.sleep(0.2)
    for q in queries:
        q.stop()


FIRST = {"processingTime": "1 second"}


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_event_log_survives_restart(spark, scratch):
    src = _split(spark, "train_date", f"{scratch}/src", 4)
    out, ckpt = f"{scratch}/events", f"{scratch}/ckpt"
    # First run stops after one batch; the second resumes from the checkpoint.
    _stop_after_first_batch(ws.start_event_log(_stream(spark, src, src), out, ckpt, FIRST))
    partial = spark.read.parquet(out).count()
    ws.start_event_log(_stream(spark, src, src), out, ckpt).awaitTermination()
    ws.start_event_log(_stream(spark, src, src), out, ckpt).awaitTermination()
    full = spark.read.parquet(out)
    want = wide.melt_events(spark.read.parquet(src))
    assert 0 < partial < full.count()
    assert _rows(full) == _rows(want)


def test_route_keys_and_profile_survive_restart(spark, scratch):
    src = _split(spark, "train_date", f"{scratch}/src", 3)
    _stop_after_first_batch(ws.start_route_keys(_stream(spark, src, src), f"{scratch}/keys", f"{scratch}/k", FIRST))
    ws.start_route_keys(_stream(spark, src, src), f"{scratch}/keys", f"{scratch}/k").awaitTermination()
    keys = spark.read.parquet(f"{scratch}/keys").select("Id", "line_key", "station_first", "station_last", "n_events")
    assert _rows(keys) == _rows(wide.route_keys(spark.read.parquet(src)))

    _stop_after_first_batch(ws.start_null_profile(_stream(spark, src, src), "train_date", f"{scratch}/p", f"{scratch}/pc", FIRST))
    ws.start_null_profile(_stream(spark, src, src), "train_date", f"{scratch}/p", f"{scratch}/pc").awaitTermination()
    got = ws.latest_profile(spark, f"{scratch}/p")
    assert _rows(got) == _rows(q.null_profile(spark.read.parquet(src), "train_date"))


def test_feed_streams_equal_batch_after_restart(spark, scratch):
    src = _split(spark, "event_feed", f"{scratch}/src", 4)
    _stop_after_first_batch(fs.start_feed_sequences(_stream(spark, src, src), f"{scratch}/seq", f"{scratch}/sc", trigger=FIRST))
    fs.start_feed_sequences(_stream(spark, src, src), f"{scratch}/seq", f"{scratch}/sc").awaitTermination()
    got = fs.read_sequences(spark, f"{scratch}/seq")
    want = feed_tables.feed_sequences_lazy(spark, data_dir("sf0.001")).drop("Response")
    assert _rows(got) == _rows(want)

    _stop_after_first_batch(fs.start_station_counts(_stream(spark, src, src), f"{scratch}/c", f"{scratch}/cc", FIRST))
    for query in fs.start_station_counts(_stream(spark, src, src), f"{scratch}/c", f"{scratch}/cc"):
        query.awaitTermination()
    counts = fs.read_station_counts(spark, f"{scratch}/c")
    usable = ev.usable_events(spark.read.parquet(src))
    want_counts = usable.groupBy("line", "station").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("Id").alias("units")
    )
    assert _rows(counts) == _rows(want_counts)


def test_repeated_batch_changes_no_sequence(spark, scratch):
    feed = ev.usable_events(spark.read.parquet(f"{data_dir('sf0.001')}/event_feed.parquet")).select(*ev.EVENT_COLUMNS)
    parts = [feed.where(F.col("col_ordinal") % 3 == i) for i in range(3)]
    for i in (0, 1, 1, 2, 2):
        # A batch that is repeated after a restart meets a table it did not write.
        fs.update_heads(parts[i], i, VersionedTable(spark, f"{scratch}/seq"), 128)
        got = fs.read_sequences(spark, f"{scratch}/seq")
        assert got.count() == got.select("Id").distinct().count()
    assert _rows(got) == _rows(feed_tables.feed_sequences_lazy(spark, data_dir("sf0.001")).drop("Response"))


def test_batch_of_one_unit_rewrites_one_bucket(spark, scratch):
    row = "Id long, line int, station int, tick long, col_ordinal int"
    table = VersionedTable(spark, f"{scratch}/seq", 8)
    fs.update_heads(spark.createDataFrame([(i, 0, 1, 5, 0) for i in range(100)], row), 0, table, 128)
    before = table.newest()
    for batch in range(1, 6):
        fs.update_heads(spark.createDataFrame([(7, 0, batch, 5 - batch, 0)], row), batch, table, 128)
    after = table.newest()
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    # The first version still holds seven buckets; of the others, the last two stay.
    assert len([f for f in os.listdir(f"{scratch}/seq") if f[0] != "."]) == 3
    got = {r.Id: r for r in fs.read_sequences(spark, f"{scratch}/seq", buckets=8).collect()}
    assert len(got) == 100 and got[7].length_orig == 6 and got[8].length_orig == 1


def test_unfinished_version_is_not_read(spark, scratch):
    row = "Id long, line int, station int, tick long, col_ordinal int"
    assert fs.read_sequences(spark, f"{scratch}/seq").count() == 0
    for batch in range(2):
        fs.update_heads(spark.createDataFrame([(7, 0, 1, batch, 0)], row), batch, VersionedTable(spark, f"{scratch}/seq"), 128)
    last = max(f for f in os.listdir(f"{scratch}/seq"))
    os.rename(f"{scratch}/seq/{last}/_SUCCESS", f"{scratch}/seq/{last}/_other")
    assert [r.length_orig for r in fs.read_sequences(spark, f"{scratch}/seq").collect()] == [1]
    with pytest.raises(ValueError):
        fs.read_sequences(spark, f"{scratch}/seq", buckets=8)


def test_streams_leave_few_batches(spark, scratch):
    src = _split(spark, "event_feed", f"{scratch}/src", 5)
    for query in fs.start_station_counts(_stream(spark, src, src), f"{scratch}/c", f"{scratch}/cc"):
        query.awaitTermination()
    kept = {name: {f for f in os.listdir(f"{scratch}/c/{name}") if f.startswith("batch_id")} for name in ("events", "units")}
    assert {"batch_id=4"} <= kept["events"] & kept["units"]
    assert min(map(len, kept.values())) <= 2


def test_small_files_share_a_batch(spark, scratch):
    _split(spark, "event_feed", f"{scratch}/data/event_feed.parquet", 12)

    def batches(**size) -> int:
        stream = ws.table_stream(spark, f"{scratch}/data", "event_feed", **size)
        seen = []
        writer = stream.writeStream.option("checkpointLocation", f"{scratch}/c{len(size)}").trigger(availableNow=True)
        writer.foreachBatch(lambda batch, n: seen.append(batch.count())).start().awaitTermination()
        assert sum(seen) == spark.read.parquet(f"{scratch}/data/event_feed.parquet").count()
        return len(seen)

    assert batches() == 1
    assert batches(batch_bytes=1000) == 12


def test_state_of_station_counts_is_spread(spark, scratch):
    src = _split(spark, "event_feed", f"{scratch}/src", 1)
    tracker = spark.sparkContext.statusTracker()
    for query in fs.start_station_counts(_stream(spark, src, src), f"{scratch}/c", f"{scratch}/cc"):
        query.awaitTermination()
        stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
        tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
        assert max(tasks) >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_station_counts_come_from_one_batch(spark, scratch):
    row = "line int, station int, {} long"
    for name, batches in (("events", 3), ("units", 2)):
        for b in range(batches):
            totals = spark.createDataFrame([(0, 1, 10 * (b + 1))], row.format(name))
            totals.write.parquet(f"{scratch}/c/{name}/batch_id={b}")
    assert [tuple(r) for r in fs.read_station_counts(spark, f"{scratch}/c").collect()] == [(0, 1, 20, 20)]
