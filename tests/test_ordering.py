"""Places, running totals and lookups over tables with one large group, ties and nulls."""

from __future__ import annotations

import random

from routeseq.operators.lookup import look_up
from routeseq.operators import events as ev
from routeseq.operators import analytics, ordering, visits
from routeseq.operators.measurements import failure_drivers
from routeseq.operators.ordering import numbered, running_totals, tasks_for
from routeseq.plans import chains
from routeseq.sources.paths import stored


def test_rows_are_numbered_across_tasks(spark):
    values = [random.Random(3).randint(0, 50) for _ in range(2_000)] + [None] * 5
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(7)
    got = sorted((r.place, r.v, r.i) for r in numbered(df, ["v", "i"]).collect())
    order = sorted(((v, i) for i, v in enumerate(values)), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    assert got == [(n, v, i) for n, (v, i) in enumerate(order, 1)]
    assert numbered(df.limit(0), ["v"]).count() == 0


def test_running_totals_of_a_large_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaaab"), i, rng.randint(-3, 9)) for i in range(3_000)]
    got = running_totals(spark.createDataFrame(rows, "g string, i int, x int").repartition(9), ["g"], ["i"], ["x"])
    sums, want = {}, []
    for g, i, x in rows:
        want.append((g, i, x, sums.get(g, 0)))
        sums[g] = sums.get(g, 0) + x
    assert sorted((r.g, r.i, r.x, r.before_x) for r in got.collect()) == sorted(want)


def test_lookup_finds_frequent_and_rare_keys(spark):
    rows = [(7, i) for i in range(500)] + [(k, k) for k in range(20)] + [(None, -1), (99, -2)]
    table = spark.createDataFrame([(k, f"name {k}") for k in range(20)], "k int, name string")
    for most, tasks in ((3, None), (50_000, None), (3, 4), (50_000, 4)):
        got = look_up(stored(spark.createDataFrame(rows, "k int, i int"), "rows"), table, ["k"], most, tasks)
        want = [(k, i, f"name {k}" if k is not None and k < 20 else None) for k, i in rows]
        assert sorted(((r.k, r.i, r.name) for r in got.collect()), key=str) == sorted(want, key=str)


def test_tasks_follow_the_number_of_rows(spark):
    least = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(0)) == least
    assert tasks_for(spark.range(1001 * least), 1000) == least + 1 + (least - 1) // 1000


def _dealt_by_number(df) -> int:
    """How many shuffles of a plan have a fixed number of tasks."""
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_ranking_a_feed_has_tasks_of_bounded_size(spark):
    feed = spark.createDataFrame([(1, 0, 1, 5, 0), (1, 0, 2, 4, 1)], "Id long, line int, station int, tick long, col_ordinal int")
    assert _dealt_by_number(ev.rank_events(feed)) >= 1


def test_a_feed_is_sent_to_no_more_tasks_than_get_it_unsorted(spark, monkeypatch):
    monkeypatch.setattr(ordering, "tasks_for", lambda table: 1_000)
    assert ordering.feed_tasks(spark.range(3)) == max(spark.sparkContext.defaultParallelism, 200)


def test_no_shuffle_of_a_ranked_feed_is_left_to_the_session(spark):
    feed = spark.createDataFrame([(1, 0, 1, 5, 0), (1, 0, 2, 4, 1)], "Id long, line int, station int, tick long, col_ordinal int")
    ranked = ev.rank_events(feed, 5)
    assert _dealt_by_number(ranked) >= 2  # by unit and tick, and by unit
    assert _dealt_by_number(analytics.station_transitions(ranked, tasks=5)) > _dealt_by_number(ranked)
    assert _dealt_by_number(analytics.rework_revisits(ranked, 5)) > _dealt_by_number(ranked)
    assert _dealt_by_number(visits.station_visits(feed)) >= 2  # ranges of units, and visits
    assert _dealt_by_number(ev.first_events(feed, 7, 5)) == 2


def test_ranking_an_export_has_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(chains, "UNITS_PER_TASK", 1)
    dates = spark.createDataFrame([(i, 5.0, 4.0) for i in range(300)], "Id long, L0_S1_D1 double, L0_S2_D3 double")
    assert _dealt_by_number(chains.event_log(dates)) == 1


def test_visits_and_failure_drivers_have_ranges_of_bounded_size(spark, monkeypatch):
    dealt = []

    def in_ranges(df, keys, tasks=None, whole=ordering.in_ranges):
        dealt.append(tasks)
        return whole(df, keys, tasks)

    monkeypatch.setattr(ordering, "in_ranges", in_ranges)
    monkeypatch.setattr(visits, "in_ranges", in_ranges)
    feed = spark.createDataFrame([(1, 0, 1, 5), (1, 0, 2, 4)], "Id long, line int, station int, tick long")
    assert visits.station_visits(feed).count() == 2
    numeric = spark.createDataFrame([(1, 1, 2.0), (2, 0, 1.0)], "Id long, Response int, L0_S1_F0 double")
    assert failure_drivers(numeric, numeric).first().separation == 1.0
    assert len(dealt) == 2 and all(dealt)
