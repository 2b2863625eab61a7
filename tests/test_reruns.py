"""Raw CSV exports load without losing ticks, and repeated or changed runs give their own results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routeseq.operators import wide
from routeseq.plans import jobs
from routeseq.sources import writers

from .conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_exports_keep_every_tick(spark, scratch):
    stored = jobs.load_exports(spark, data_dir("sf0.001"))
    for name, df in stored.items():
        df.write.option("header", "true").option("escape", '"').csv(f"{scratch}/{name}.csv")
    loaded = jobs.load_csv_exports(spark, scratch)
    assert rows(wide.melt_events(loaded["train_date"])) == rows(wide.melt_events(stored["train_date"]))
    assert loaded["train_numeric"].dtypes == stored["train_numeric"].dtypes
    assert loaded["train_numeric"].count() == stored["train_numeric"].count()


def test_route_keys_of_many_whole_number_columns(spark):
    n = 1_200
    df = spark.range(50).select(F.col("id").alias("Id"), *(F.when(F.col("id") % n == i, F.lit(i)).cast("long").alias(f"L{i % 4}_S{i % 40}_D{i}") for i in range(n)))
    got = {r.Id: (r.line_key, r.station_first, r.station_last, r.n_events) for r in wide.route_keys(df).collect()}
    assert got == {i: (i % 4, i % 40, i % 40, 1) for i in range(50)}


def test_changed_settings_start_afresh(spark, scratch):
    source = data_dir("sf0.001")
    first = jobs.sequences_from_wide(spark, source, scratch, T=16, partitions=2)
    before = rows(first.sequences)
    again = jobs.sequences_from_wide(spark, source, scratch, T=16, partitions=2)
    assert rows(again.sequences) == before
    metrics = writers.read_run_metrics(spark, again.paths["metrics"])
    assert metrics.count() == metrics.select("experiment", "run", "kind", "key").distinct().count()
    shorter = jobs.sequences_from_wide(spark, source, scratch, T=8, minutes_per_tick=10, partitions=2)
    assert {len(r.tokens) for r in shorter.sequences.collect()} == {8}
    few = {n: df.filter("Id % 2 = 0") for n, df in jobs.load_exports(spark, source).items()}
    assert jobs.sequences_from_wide(spark, few, scratch, T=8, minutes_per_tick=10, partitions=2).sequences.filter("Id % 2 = 1").isEmpty()


def test_a_stopped_run_goes_on(spark, scratch, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    source = data_dir("sf0.001")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "pack_sequences", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.sequences_from_wide(spark, source, scratch, T=8, partitions=2)
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "ingest_lake", stop)
        assert jobs.sequences_from_wide(spark, source, scratch, T=8, partitions=2).sequences.count() > 0
