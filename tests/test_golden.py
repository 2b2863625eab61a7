"""A small hand-checked production line: keys, events, enrichment and sequences.

The rows below are made up for the test.  They cover two cells of one station
at one tick, a fractional tick that is lost, a unit without events, time order
against station order, a real token 0 next to padding, exactly T events, and
a labelled unit missing from the time export.
"""

from __future__ import annotations

import math

import pytest

from routeseq.operators import events as ev
from routeseq.operators import sequences as sq
from routeseq.operators import wide

T = 4
DATE_COLUMNS = ["L0_S0_D1", "L0_S0_D3", "L0_S1_D5", "L1_S24_D7", "L3_S29_D9", "L3_S30_D11"]
DATE_ROWS = [
    (1, 59.0, 59.0, 60.0, None, 140.0, 220.0),
    (2, None, None, 139.0, 219.0, None, None),
    (3, None, None, None, None, None, None),
    (4, 1680.0, None, None, None, 240.0, None),
    (5, 10.0, 10.0, 10.0, None, 10.0, None),
    (6, 82.24, None, None, None, None, 100.0),
]
NUMERIC_ROWS = [(1, 0.03, math.nan, 0), (2, None, -0.5, 1), (3, None, None, 0), (4, 0.1, 0.2, 0),
                (6, 0.0, None, 1), (7, 0.4, None, 0)]


@pytest.fixture(scope="module")
def dates(spark):
    schema = "Id bigint, " + ", ".join(f"{c} double" for c in DATE_COLUMNS)
    return spark.createDataFrame(DATE_ROWS, schema)


@pytest.fixture(scope="module")
def numeric(spark):
    return spark.createDataFrame(NUMERIC_ROWS, "Id bigint, L0_S0_F0 double, L3_S29_F8 double, Response int")


def test_route_keys(dates):
    got = {r.Id: tuple(r)[1:] for r in wide.route_keys(dates).collect()}
    assert got == {
        1: (0, 0, 30, 5),
        2: (0, 1, 24, 2),
        3: (None, None, None, 0),
        4: (0, 0, 29, 2),
        5: (0, 0, 29, 4),
        6: (3, 30, 30, 1),
    }
    assert wide.event_coverage(wide.route_keys(dates)).first().asDict() == {"with_events": 5, "total": 6}
    assert wide.wide_event_total(dates).first().events == 14


@pytest.mark.parametrize("group_size", [1, 2, 4, 200])
def test_merged_keys_equal_keys(dates, group_size):
    a = sorted(map(tuple, wide.route_keys(dates).collect()))
    b = sorted(map(tuple, wide.merge_route_keys(dates, group_size).collect()))
    assert a == b


def _enriched(dates):
    return ev.enrich(ev.rank_bounded(wide.melt_events(dates)), 6)


def test_enriched_log(dates):
    got = sorted((tuple(r) for r in _enriched(dates).collect()), key=repr)
    assert got == sorted([
        (1, 0, 0, 59, 1, 0.0, 5, 0, "night", None),
        (1, 0, 0, 59, 2, 0.0, 5, 0, "night", 0),
        (1, 0, 1, 60, 3, 6.0, 6, 0, "early", 1),
        (1, 3, 29, 140, 4, 480.0, 14, 0, "late", 1),
        (1, 3, 30, 220, 5, 480.0, 22, 0, "night", 1),
        (2, 0, 1, 139, 1, 0.0, 13, 0, "early", None),
        (2, 1, 24, 219, 2, 480.0, 21, 0, "late", 1),
        (4, 3, 29, 240, 1, 0.0, 0, 1, "night", None),
        (4, 0, 0, 1680, 2, 8640.0, 0, 0, "night", 1),
        (5, 0, 0, 10, 1, 0.0, 1, 0, "night", None),
        (5, 0, 0, 10, 2, 0.0, 1, 0, "night", 0),
        (5, 0, 1, 10, 3, 0.0, 1, 0, "night", 1),
        (5, 3, 29, 10, 4, 0.0, 1, 0, "night", 1),
        (6, 3, 30, 100, 1, 0.0, 10, 0, "early", None),
    ], key=repr)


def test_sequences(dates, numeric):
    packed = sq.attach_labels(sq.pack_sequences(_enriched(dates), T, 6), sq.dedupe_labels(numeric))
    got = {r.Id: r for r in packed.collect()}
    assert sorted(got) == [1, 2, 4, 5, 6]
    one, two, four, five, six = (got[i] for i in (1, 2, 4, 5, 6))
    assert (one.length_orig, one.length, one.truncated) == (5, 4, 1)
    assert one.tokens == [0, 0, 1, 3029] and one.dt == [0.0, 0.0, 6.0, 480.0] and one.hour == [5, 5, 6, 14]
    assert one.mask == [1, 1, 1, 1] and one.Response == 0
    assert two.tokens == [1, 1024, 0, 0] and two.mask == [1, 1, 0, 0] and two.Response == 1
    assert four.tokens == [3029, 0, 0, 0] and four.dt == [0.0, 8640.0, 0.0, 0.0] and four.mask == [1, 1, 0, 0]
    assert five.Response is None and five.truncated == 0 and five.path_id == one.path_id
    assert one.path_id.startswith("11977c0781af")
    assert two.path_id.startswith("aa3d9bc407ae")
    assert four.path_id.startswith("e298e68d1dc6")
    assert six.path_id.startswith("b74b7e3fcb62") and six.tokens == [3030, 0, 0, 0]
    summary = sq.sequence_summary(packed).first().asDict()
    assert summary == {"sequences": 5, "truncated": 1, "truncated_pct": 20.0, "mean_length_orig": 2.8}


def test_negative_tick_hour_and_shift(spark):
    from pyspark.sql import functions as F

    from routeseq.functions.ticks import tick_day_of_week, tick_hour, work_shift

    row = spark.range(1).select(F.lit(-15).cast("long").alias("t")).select(
        tick_hour(F.col("t")).alias("h"), tick_day_of_week(F.col("t")).alias("d")
    ).select("h", "d", work_shift(F.col("h")).alias("s")).first()
    assert tuple(row) == (-1, 0, "night")


def test_stray_and_foreign_columns_are_ignored(spark):
    # Made-up columns: a stray time name, a foreign grammar and a measurement name.
    df = spark.createDataFrame([(1, 5.0, 6.0, 7.0, 8.0)], "Id bigint, L0_S0_D1 double, L1_S24_Dref double, "
                               "X1_Y2_Dfoo double, L0_S0_F1 double")
    assert [tuple(r) for r in wide.melt_events(df).collect()] == [(1, 0, 0, 5, 0)]


def test_no_time_column(spark):
    df = spark.createDataFrame([(1, 2.0)], "Id bigint, L0_S0_F1 double")
    assert tuple(wide.route_keys(df).first()) == (1, None, None, None, 0)
    with pytest.raises(ValueError):
        wide.melt_events(df)


def test_rejects_bad_parameters(dates):
    with pytest.raises(ValueError):
        sq.pack_sequences(_enriched(dates), 0)
    with pytest.raises(ValueError):
        ev.enrich(ev.rank_bounded(wide.melt_events(dates)), 0)


def test_conflicting_labels_take_the_greatest(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (2, None), (3, 0)], "Id bigint, Response int")
    assert sorted(map(tuple, sq.dedupe_labels(df).collect())) == [(1, 1), (2, None), (3, 0)]
