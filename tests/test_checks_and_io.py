"""Checks fail on broken outputs; readers and writers keep rows, types and layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routeseq.operators import quality as q
from routeseq.operators import wide
from routeseq.plans import chains, jobs
from routeseq.sources import readers, writers

from .conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    return jobs.load_exports(spark, data_dir("sf0.001"))


def test_checks_pass_on_job_output_and_fail_on_broken(spark, small, scratch):
    dates = small["train_date"]
    log_res = jobs.build_event_log(spark, dates, f"{scratch}/log", partitions=4)
    assert log_res.checks["check_event_count"].first().passed
    assert log_res.checks["check_tick_order"].first().passed
    log = log_res.output
    dropped = log.where(~((F.col("rank") == 1) & (F.col("Id") == log.first().Id)))
    assert not q.check_event_count(wide.wide_event_total(dates), dropped).first().passed
    # Move every second event before the first one in time.
    backwards = log.withColumn("tick", F.when(F.col("rank") == 2, F.col("tick") - 100000).otherwise(F.col("tick")))
    assert q.check_tick_order(backwards).first().violations > 0

    enr = jobs.enrich_events(spark, f"{scratch}/log", f"{scratch}/enriched", partitions=4)
    assert enr.checks["check_gaps"].first().passed and enr.checks["check_row_count"].first().passed
    negative = enr.output.withColumn("dt_min", F.when(F.col("rank") == 2, F.lit(-1.0)).otherwise(F.col("dt_min")))
    assert q.check_gaps(negative).first().negative_gaps > 0
    assert not q.check_row_count(log, enr.output.limit(5)).first().passed

    pack = jobs.pack_sequences(spark, f"{scratch}/enriched", small["train_numeric"], f"{scratch}/seq", 128, partitions=4)
    assert pack.checks["check_array_lengths"].first().passed
    short = pack.output.withColumn("dt", F.slice("dt", 1, 3))
    assert q.check_array_lengths(short, 128).first().bad_dt == pack.output.count()


def test_corrupt_parquet_fails_unless_skipped(spark, small, scratch):
    path = f"{scratch}/log"
    chains.event_log(small["train_date"]).repartition(3, "Id").write.parquet(path)
    rows = spark.read.parquet(path).count()
    # Made-up bytes that are not Parquet, placed among the real files.
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/part-99999-bad.parquet")
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    stream.write(bytearray(b"not a parquet file"))
    stream.close()
    with pytest.raises(Exception):
        readers.scan_parquet(spark, path).count()
    assert readers.scan_parquet(spark, path, ignore_corrupt=True).count() == rows


def test_append_events_batches_equal_melt_and_rerun_does_not_double(spark, small, scratch):
    dates = small["train_date"]
    path = f"{scratch}/events"
    assert writers.append_events(spark, dates, path, batch_size=50) == 5
    writers.append_events(spark, dates, path, batch_size=50)
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == sorted(map(tuple, wide.melt_events(dates).collect()))


def test_append_events_without_time_columns_leaves_target(spark, small, scratch):
    path = f"{scratch}/events"
    writers.append_events(spark, small["train_date"], path)
    before = spark.read.parquet(path).count()
    with pytest.raises(ValueError):
        writers.append_events(spark, small["train_numeric"], path)
    assert spark.read.parquet(path).count() == before


def test_lake_round_trip_keeps_null_partitions_as_int(spark, small, scratch):
    keyed = chains.keyed_exports(small)["train_numeric"]
    path = f"{scratch}/lake/train_numeric"
    writers.write_lake(keyed, path)
    back = readers.scan_lake(spark, path)
    assert dict(back.dtypes)["line_key"] == "int" and dict(back.dtypes)["station_last"] == "int"
    want = sorted(map(tuple, keyed.select("Id", "Response", "line_key", "station_last").collect()), key=repr)
    assert sorted(map(tuple, back.collect()), key=repr) == want


def test_all_null_keys_read_back_as_int(spark, scratch):
    df = spark.createDataFrame([(1, 0, None, None), (2, 1, None, None)],
                               "Id bigint, Response int, line_key int, station_last int")
    writers.write_lake(df, f"{scratch}/lake")
    back = readers.scan_lake(spark, f"{scratch}/lake")
    assert dict(back.dtypes)["line_key"] == "int" and back.where("line_key IS NULL").count() == 2


def test_partition_read_prunes_folders(spark, small, scratch):
    path = f"{scratch}/lake/train_numeric"
    writers.write_lake(chains.keyed_exports(small)["train_numeric"], path)
    df = readers.read_lake_partition(spark, path, 0, 39)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(line_key" in plan and "(line_key" in plan


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up category cells with commas, quotes, a line break, blanks and non-ASCII letters.
    rows = [(1, "T1", " t2 "), (2, 'a,"b"', "x\ny"), (3, None, "Ünï"), (4, "UNK", None)]
    df = spark.createDataFrame(rows, "Id bigint, L0_S1_F2 string, L0_S1_F4 string")
    path = f"{scratch}/cat.csv"
    (
        df.coalesce(1).write.option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    )
    back = readers.scan_wide_csv(spark, path, "categorical")
    assert dict(back.dtypes) == {"Id": "bigint", "L0_S1_F2": "string", "L0_S1_F4": "string"}
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_chained_run_resumes_and_reruns_identically(spark, small, scratch):
    out = f"{scratch}/run"
    first = jobs.sequences_from_wide(spark, small, out, partitions=4)
    rows = sorted(map(lambda r: tuple(map(str, r)), first.sequences.collect()))
    again = jobs.sequences_from_wide(spark, small, out, partitions=4)
    assert sorted(map(lambda r: tuple(map(str, r)), again.sequences.collect())) == rows
    assert all(c.first()["passed"] for n, c in again.checks.items() if "passed" in c.columns)
    fresh = jobs.sequences_from_wide(spark, small, out, partitions=4, restart=False)
    assert sorted(map(lambda r: tuple(map(str, r)), fresh.sequences.collect())) == rows


def test_ingest_requires_all_tables(spark, small, scratch):
    with pytest.raises(ValueError):
        jobs.ingest_lake(spark, {"train_date": small["train_date"]}, f"{scratch}/l", f"{scratch}/r", f"{scratch}/m")
