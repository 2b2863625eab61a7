"""Visits, outcomes and measurements on small made-up tables: hot units, ties, planted changes and hand-worked numbers."""

from __future__ import annotations

import math
import random
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeseq.operators import measurements as ms
from routeseq.operators import outcomes as oc
from routeseq.operators import visits as vs
from routeseq.plans import jobs, line_tables
from tests.conftest import data_dir


def plain_visits(rows):
    out = []
    for unit in sorted({r[0] for r in rows}):
        left = None
        runs = groupby(sorted((t, line, s) for i, line, s, t in rows if i == unit), key=lambda x: x[1:])
        for n, ((line, station), run) in enumerate(runs, 1):
            ticks = [x[0] for x in run]
            wait = 0.0 if left is None else (ticks[0] - left) * 6.0
            out.append((unit, n, line, station, ticks[0], ticks[-1], len(ticks), wait))
            left = ticks[-1]
    return out


def test_visits_of_a_unit_that_holds_most_events(spark):
    rng = random.Random(11)
    rows = [(1, 0, s // 300 % 3, s // 2) for s in range(4_000)]  # long stays, two events a tick
    rows += [(1, rng.randint(0, 1), rng.randint(0, 2), rng.randint(-50, 900)) for _ in range(2_000)]
    rows += [(i, 0, rng.randint(0, 3), rng.randint(0, 9)) for i in range(2, 60) for _ in range(5)]
    rows += rows[:50]
    events = spark.createDataFrame(rows, "Id long, line int, station int, tick long")
    got = sorted(map(tuple, vs.station_visits(events.repartition(6)).collect()))
    assert got == plain_visits(rows)
    assert vs.station_visits(events.limit(0)).count() == 0


def test_levels_add_up_to_the_units_in_progress(spark):
    visits = line_tables.station_visits(spark, data_dir("sf0.001"))
    hours = vs.units_in_progress(visits)
    last = hours.groupBy("line", "station").agg(F.max_by("at_end", "hour").alias("at_end"))
    assert {r.at_end for r in last.collect()} == {0}
    assert hours.filter("peak < at_end OR peak < 0").count() == 0


def test_stored_visits_hold_every_event(spark, scratch):
    feed = spark.read.parquet(f"{data_dir('odd')}/event_feed.parquet")
    result = jobs.station_visits(spark, feed, scratch)
    check = result.checks["check_visit_events"].first()
    assert check.expected == check.found > 0
    before = sorted(map(tuple, result.output.collect()))
    assert sorted(map(tuple, jobs.station_visits(spark, feed, scratch).output.collect())) == before


def test_both_ends_of_the_trailing_window(spark):
    # Unit 9 starts at tick 100: with 10 trailing ticks, ticks 90 to 99 count.
    spans = spark.createDataFrame(
        [(1, 0, 89), (2, 0, 90), (3, 0, 99), (4, 0, 100), (5, 0, 95), (9, 100, 300), (8, 100, 100)], "Id long, first_tick long, last_tick long"
    )
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 1), (5, None), (8, 1)], "Id long, Response int")
    got = {r.Id: (r.finished, r.failures, r.failure_rate) for r in oc.recent_failure_rate(spans, labels, trailing=10).collect()}
    assert got[9] == got[8] == (2, 1, 0.5) and got[1] == (0, 0, None) and len(got) == 7


def test_survival_by_hand(spark):
    # Units finish after 6, 12 and 12 minutes; one is still open after 6 and one after 18.
    leads = [(1, 6.0, 1), (2, 12.0, 0), (3, 12.0, 1), (4, 6.0, None), (5, 18.0, None)]
    spans = spark.createDataFrame([(i, 5, 5 + int(m / 6), 1, 7) for i, m, _ in leads], "Id long, first_tick long, last_tick long, line_key int, station_last int")
    labels = spark.createDataFrame([(i, r) for i, _, r in leads], "Id long, Response int")
    got = [(r.lead_min, r.at_risk, r.finished, round(r.open_share, 12)) for r in oc.lead_time_survival(spans, labels).orderBy("lead_min").collect()]
    assert got == [(6.0, 5, 1, 0.8), (12.0, 3, 2, round(0.8 / 3, 12))]


def all_cuts(values, strictness):
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            found.append((sum(((r - r.mean()) ** 2).sum() for r in runs) + strictness * noise * math.log(n) * len(runs), k, cuts))
    least = min(f[0] for f in found)
    _, cuts = min((k, cuts) for total, k, cuts in found if total <= least * (1 + 1e-9) + 1e-12)
    return [(a, b - 1) for a, b in zip([0, *cuts], [*cuts, n])]


def test_cuts_of_a_series_are_the_best_of_all():
    rng = np.random.default_rng(4)
    for _ in range(150):
        n = int(rng.integers(1, 11))
        values = rng.integers(0, rng.choice([2, 4, 30]), n).astype(float)
        assert oc.steady_runs(values) == all_cuts(values, 3.0), values
    planted = np.concatenate([np.full(30, 50.0), np.full(20, 80.0), np.full(40, 20.0)]) + rng.integers(-3, 4, 90)
    assert oc.steady_runs(planted) == [(0, 29), (30, 49), (50, 89)]
    assert oc.steady_runs(50.0 + rng.integers(-3, 4, 90)) == [(0, 89)]


def test_throughput_runs_cover_all_weeks(spark):
    weekly = spark.createDataFrame([(0, 1, w, 10 if w < 12 else 30) for w in range(25) if w != 3] + [(1, 2, 7, 4)], "line int, station int, week long, units long")
    got = sorted(map(tuple, oc.throughput_shifts(weekly).collect()))
    assert got[-1] == (1, 2, 1, 7, 7, 4.0)
    of_first = [g for g in got if g[1] == 1]
    assert [w for *_, a, b, _ in of_first for w in range(a, b + 1)] == list(range(25)) and of_first[-1][3:] == (12, 24, 30.0)
    stations = spark.read.parquet(f"{data_dir('sf0.01')}/event_feed.parquet").filter("tick IS NOT NULL").select("line", "station").dropna().distinct().count()
    assert line_tables.throughput_shifts(spark, data_dir("sf0.01")).select("line", "station").distinct().count() == stations


def test_equal_values_and_signed_zeros_count_one_half(spark):
    rows = [(1, 0.0, float("nan"), 1), (2, -0.0, None, 0), (3, 5.0, 1.0, 1), (3, None, 1.0, 0), (4, 7.0, None, None), (5, 9.0, 2.0, 0)]
    numeric = spark.createDataFrame(rows, "Id long, L0_S0_F0 double, L0_S0_F2 double, Response int")
    labels = numeric.groupBy("Id").agg(F.max("Response").alias("Response"))
    got = {r.column: (r.failed, r.passed, r.separation) for r in ms.failure_drivers(numeric, labels).collect()}
    # Failed 0 and 5 against passed -0 and 9: a tie, a loss, a win and a loss.
    assert got == {"L0_S0_F0": (2, 2, 1.5 / 4), "L0_S0_F2": (1, 1, 0.0)}


def test_raw_csv_keeps_fractional_ticks(spark, scratch):
    rows = [(7, 3.0, 1042.37, None, 5.0), (8, float("nan"), -2.5, 1.0, None), (9, None, None, None, 1.0), (7, 3.0, None, None, None)]
    dates = spark.createDataFrame(rows, "Id long, L0_S1_D2 double, L0_S0_D1 double, L3_S30_D9 double, L1_S24_Dref double")
    dates.coalesce(1).write.option("header", "true").csv(f"{scratch}/dates.csv")
    for _ in range(2):  # a second run replaces the log
        log = jobs.fractional_event_log(spark, f"{scratch}/dates.csv", f"{scratch}/log", partitions=3).output
        want = [(7, 0, 1, 3.0, 1), (7, 0, 1, 3.0, 2), (7, 0, 0, 1042.37, 3), (8, 0, 0, -2.5, 1), (8, 3, 30, 1.0, 2)]
        assert sorted(map(tuple, log.collect()), key=lambda r: (r[0], r[4])) == want
    spark.createDataFrame([(1, 2.0)], "Id long, L0_S1_F2 double").write.option("header", "true").csv(f"{scratch}/none.csv")
    with pytest.raises(ValueError):
        jobs.fractional_event_log(spark, f"{scratch}/none.csv", f"{scratch}/none")
