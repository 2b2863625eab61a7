"""Late rows in the lake: which files change, and what a stopped merge leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routeseq.plans import merge
from routeseq.sources import writers

COLUMNS = "Id long, v double, line_key int, station_last int"


def rows_of(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).select("Id", "v", "line_key", "station_last").collect()), key=str)


def files_of(spark, path):
    read = spark.read.parquet(path).select("line_key", "station_last", F.input_file_name().alias("f"))
    return {tuple(r[:2]): r.f for r in read.distinct().collect()}


@pytest.fixture()
def lake(spark, scratch):
    rows = [(1, 1.0, 0, 5), (1, 1.5, 0, 5), (2, 2.0, 0, 5), (3, 3.0, 1, 7), (4, 4.0, 2, 9), (5, 5.0, None, None)]
    writers.write_lake(spark.createDataFrame(rows, COLUMNS), f"{scratch}/table")
    return f"{scratch}/table"


WANTED = [(1, 10.0, 2, 8), (1, 10.0, 2, 8), (2, 2.0, 0, 5), (3, 30.0, 2, 8), (4, 4.0, 2, 9), (5, 50.0, 0, 5), (6, None, None, None)]


def delivery(spark):
    # Unit 1 moves and leaves others behind, units 3 and 5 leave their partitions empty, unit 6 is new and repeated rows stay.
    return spark.createDataFrame([(1, 10.0, 2, 8), (1, 10.0, 2, 8), (3, 30.0, 2, 8), (5, 50.0, 0, 5), (6, None, None, None)], COLUMNS)


def test_only_touched_partitions_are_rewritten(spark, lake):
    before = files_of(spark, lake)
    merge.merge_rows(spark, lake, delivery(spark))
    assert rows_of(spark, lake) == sorted(WANTED, key=str)
    assert files_of(spark, lake)[2, 9] == before[2, 9]
    merge.merge_rows(spark, lake, delivery(spark))
    assert rows_of(spark, lake) == sorted(WANTED, key=str)
    merge.merge_rows(spark, lake, delivery(spark).limit(0))
    assert rows_of(spark, lake) == sorted(WANTED, key=str)


def test_a_stopped_replacement_is_finished_by_the_next_merge(spark, lake, monkeypatch):
    def stop(spark, path, number, compression):
        # As if the job ended after old folders were gone and before new ones were in place.
        spark.createDataFrame([], "Id long, v double").write.mode("overwrite").parquet(f"{path}/line_key=0/station_last=5")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(merge, "_replace_partitions", stop)
        merge.merge_rows(spark, lake, delivery(spark))
    assert (2, 2.0, 0, 5) not in rows_of(spark, lake)
    merge.merge_rows(spark, lake, delivery(spark))
    assert rows_of(spark, lake) == sorted(WANTED, key=str)
