"""Large tables are dealt to tasks of bounded size, whatever their files and partitions look like."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from routeseq.operators import events as ev
from routeseq.operators import analytics, ordering, visits
from routeseq.plans import feed_tables, merge
from routeseq.sources import writers
from routeseq.sources.paths import stored
from tests.conftest import data_dir
from tests.test_ranking import brute_force, made_up_feed


@pytest.fixture()
def two_steps(monkeypatch):
    monkeypatch.setattr(ordering, "SENT_UNSORTED", 3)


def _dealt_to(df, tasks: int) -> bool:
    """Whether a plan has a shuffle to just so many tasks."""
    return f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_a_large_feed_is_ranked_after_two_steps(spark, two_steps):
    rows = made_up_feed(8, 1000)
    ranked = ev.rank_events(spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS)), tasks=5)
    assert _dealt_to(ranked, 3) and _dealt_to(ranked, 5)
    cols = ev.EVENT_COLUMNS + ["rank", "prev_tick", "prev_line", "prev_station"]
    assert sorted(tuple(r) for r in ranked.select(*cols).collect()) == brute_force(rows)


def test_returns_to_a_station_are_counted_after_two_steps(spark, two_steps, monkeypatch):
    monkeypatch.setattr(feed_tables, "tasks_for", lambda table: 5)
    returns = feed_tables.rework_revisits(spark, data_dir("sf0.001"))
    assert _dealt_to(returns, 3) and _dealt_to(returns, 5)


def test_flows_between_stations_are_counted_after_two_steps(spark, two_steps, monkeypatch):
    monkeypatch.setattr(ev, "tasks_for", lambda table: 5)
    rows = made_up_feed(9, 300)
    flows = analytics.station_flows(ev.rank_events(spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS))))
    assert _dealt_to(flows, 3) and _dealt_to(flows, 5)
    assert flows.agg(F.sum("n")).first()[0] == len(rows)


def test_stamps_of_visits_are_dealt_by_their_units(spark, monkeypatch):
    monkeypatch.setattr(visits, "UNITS_PER_TASK", 10)
    units = spark.range(1_000).withColumnRenamed("id", "Id")
    stamps = units.select("Id", F.lit(0).alias("line"), F.lit(1).alias("station"), F.lit(5).alias("tick"))
    found = stored(units.limit(7).selectExpr("Id", "0 AS line", "1 AS station", "5L AS arrive_tick", "5L AS leave_tick"), "visits")
    quality = visits.visit_quality(found, stamps, units)
    assert _dealt_to(quality, 100)
    assert [tuple(r) for r in quality.collect()] == [(0, 1, 7, 0, 0, 0.0)]


def test_a_large_partition_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 100)
    rows = spark.range(5_000).selectExpr("id AS Id", "1.0D AS v", "IF(id < 4900, 1, 2) AS line_key", "7 AS station_last")

    def most_rows_of_a_file() -> int:
        return spark.read.parquet(f"{scratch}/table").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]

    writers.write_lake(rows, f"{scratch}/table")
    assert most_rows_of_a_file() < 500
    merge.merge_rows(spark, f"{scratch}/table", rows.filter("Id % 2 = 0"))
    assert most_rows_of_a_file() < 500
    assert spark.read.parquet(f"{scratch}/table").count() == 5_000
