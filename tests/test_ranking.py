"""The skew-safe ranking equals a brute-force ranking, whatever the skew and repeats."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from routeseq.operators import events as ev


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Rank per unit in plain Python; rows equal in all columns are interchangeable."""
    out = []
    by_unit: dict[int, list[tuple]] = {}
    for r in rows:
        by_unit.setdefault(r[0], []).append(r)
    for unit, events in by_unit.items():
        events.sort(key=lambda r: (r[3], r[1], r[2], r[4]))
        prev = None
        for rank, r in enumerate(events, 1):
            out.append((*r, rank, prev[3] if prev else None, prev[1] if prev else None, prev[2] if prev else None))
            prev = r
    return sorted(out)


def made_up_feed(seed: int, hot_rows: int) -> list[tuple]:
    # Made-up feed: one hot unit, many small ones, repeated rows and shared ticks.
    rng = random.Random(seed)
    rows = []
    for _ in range(hot_rows):
        rows.append((999, rng.randint(0, 3), rng.randint(0, 5), rng.randint(-3, 40), rng.randint(0, 7)))
    for unit in range(1, 40):
        for _ in range(rng.randint(1, 12)):
            rows.append((unit, rng.randint(0, 3), rng.randint(0, 5), rng.randint(0, 10), rng.randint(0, 3)))
    rows += rows[: len(rows) // 10]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,hot_rows", [(1, 0), (2, 500), (3, 3000)])
def test_rank_events_matches_brute_force(spark, seed, hot_rows):
    rows = made_up_feed(seed, hot_rows)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS)).repartition(5)
    cols = ev.EVENT_COLUMNS + ["rank", "prev_tick", "prev_line", "prev_station"]
    got = sorted(tuple(r) for r in ev.rank_events(df).select(*cols).collect())
    assert got == brute_force(rows)


def test_rank_events_matches_window(spark):
    rows = made_up_feed(4, 800)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS))
    cols = ev.EVENT_COLUMNS + ["rank", "prev_tick", "prev_line", "prev_station"]
    a = sorted(tuple(r) for r in ev.rank_events(df).select(*cols).collect())
    b = sorted(tuple(r) for r in ev.rank_bounded(df).select(*cols).collect())
    assert a == b


def test_first_events_keep_the_earliest(spark):
    rows = made_up_feed(5, 1000)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS))
    got = sorted(tuple(r) for r in ev.first_events(df, 7).select(*ev.EVENT_COLUMNS, "rank").collect())
    want = sorted(r[:6] for r in brute_force(rows) if r[5] <= 7)
    assert got == want


def test_first_events_of_a_dealt_feed_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(ev, "TICK_PARTS", 4)
    rows = made_up_feed(7, 1000)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS))
    got = sorted(tuple(r) for r in ev.first_events(df, 7, tasks=5).select(*ev.EVENT_COLUMNS, "rank").collect())
    assert got == sorted(r[:6] for r in brute_force(rows) if r[5] <= 7)


def test_balanced_predecessors_equal_window(spark):
    rows = made_up_feed(6, 1500)
    df = spark.createDataFrame(pd.DataFrame(rows, columns=ev.EVENT_COLUMNS))
    log = ev.rank_events(df).select(*ev.LOG_COLUMNS)
    a = sorted(map(tuple, ev.enrich(log, 6).collect()), key=repr)
    b = sorted(map(tuple, ev.enrich(log, 6, balanced=True).collect()), key=repr)
    assert a == b
