"""Plan shapes that matter at scale, and the approximate and model-based queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routeseq.operators import classifier as clf
from routeseq.operators import sequences as sq
from routeseq.plans import chains, feed_tables, stored_tables, wide_tables

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_melt_is_one_scan_without_python(spark):
    d = data_dir("sf0.001")
    plan = plan_of(feed_tables.union_events(spark, d))
    assert plan.count("FileScan parquet") == 2  # the time export once, the feed once
    for name in ("rank_events", "event_gaps", "station_transitions", "first_events", "clip_pad"):
        p = plan_of(getattr(feed_tables, name)(spark, d))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_first_events_cut_before_the_shuffle(spark):
    df = feed_tables.first_events(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    text = df._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "Exchange" in text or "AQEShuffleRead" in plan


def test_feed_scan_prunes_columns_and_pushes_filters(spark):
    plan = plan_of(feed_tables.filter_rows(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(line), IsNotNull(station), IsNotNull(tick)]" in plan
    plan = plan_of(feed_tables.sequence_length(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<Id:bigint,line:int,station:int,tick:bigint>" in plan


def test_reports_and_lists_shuffle_no_wide_rows(spark):
    d = data_dir("sf0.001")
    assert plan_of(feed_tables.clip_pad(spark, d)).count("FileScan parquet") == 1
    assert plan_of(stored_tables.approx_distinct_paths(spark, d)).count("FileScan parquet") == 1
    joins = [x for x in plan_of(stored_tables.sort_null_report(spark, d)).splitlines() if "Exchange hashpartitioning(Id" in x]
    assert all("_F" not in x for x in joins)
    assert "Join" not in plan_of(wide_tables.row_counts(spark, d))


def test_distinct_paths_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = {r.line_key: (r.sequences, r.est_paths) for r in stored_tables.approx_distinct_paths(spark, d).collect()}
    dates = spark.read.parquet(f"{d}/train_date.parquet")
    from routeseq.operators import wide

    exact = (
        chains.sequences(dates, None).join(wide.route_keys(dates), "Id")
        .groupBy("line_key").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("path_id").alias("paths"))
    )
    for r in exact.collect():
        n, e = est[r.line_key]
        assert n == r.n and abs(e - r.paths) <= 0.05 * r.paths


def test_gap_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r.token: r for r in stored_tables.approx_gap_quantiles(spark, d).collect()}
    enriched = chains.enriched_log(spark.read.parquet(f"{d}/train_date.parquet")).where("rank > 1")
    lists = enriched.groupBy((F.col("line") * 1000 + F.col("station")).alias("token")).agg(
        F.sort_array(F.collect_list("dt_min")).alias("v")
    )
    import math

    for r in lists.collect():
        g, values = got[r.token], r.v
        n = len(values)
        assert g.gaps == n
        for q, est in ((0.5, g.q50), (0.9, g.q90), (0.99, g.q99)):
            target = math.ceil(q * n)
            ok = [p for p in range(1, n + 1) if values[p - 1] == est and abs(p - target) <= 0.01 * n]
            assert ok, (r.token, q, est)


def brute_force_stationary(rows: list[tuple]) -> dict[int, float]:
    """The same chain built in numpy: moves between consecutive events, exits back to entry stations."""
    import numpy as np

    units: dict[int, list[tuple]] = {}
    for r in rows:
        units.setdefault(r[0], []).append(r)
    moves: dict[tuple[int, int], int] = {}
    entry: dict[int, int] = {}
    for evs in units.values():
        evs.sort(key=lambda r: (r[3], r[1], r[2], r[4]))
        toks = [r[1] * 1000 + r[2] for r in evs]
        entry[toks[0]] = entry.get(toks[0], 0) + 1
        for a, b in zip(toks, toks[1:]):
            moves[(a, b)] = moves.get((a, b), 0) + 1
    states = sorted({s for ab in moves for s in ab} | set(entry)) + [-1]
    idx = {s: i for i, s in enumerate(states)}
    P = np.zeros((len(states), len(states)))
    for (a, b), n in moves.items():
        P[idx[a], idx[b]] += n
    for i in range(len(states) - 1):
        if P[i].sum() == 0:
            P[i, idx[-1]] = 1.0
    for s, n in entry.items():
        P[idx[-1], idx[s]] = n
    P = P / P.sum(axis=1, keepdims=True)
    P = (P + np.eye(len(states))) / 2
    pi = np.zeros(len(states))
    for s, n in entry.items():
        pi[idx[s]] = n
    pi /= pi.sum()
    for _ in range(200000):
        nxt = pi @ P
        if np.abs(nxt - pi).max() < 1e-15:
            break
        pi = nxt
    pi = pi[:-1] / pi[:-1].sum()
    return {s: float(pi[idx[s]]) for s in states[:-1]}


def test_stationary_flow_matches_brute_force(spark):
    d = data_dir("sf0.001")
    shares = {r.token: r.share for r in feed_tables.station_flow_stationary(spark, d).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-9 and min(shares.values()) >= 0
    feed = feed_tables.filter_rows(spark, d).collect()
    want = brute_force_stationary([tuple(r) for r in feed])
    assert set(shares) == set(want)
    assert max(abs(shares[k] - want[k]) for k in want) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_classifier_beats_the_floor_and_repeats(spark, folder):
    d = data_dir(folder)
    scores = stored_tables.failure_classifier(spark, d)
    labels = sq.dedupe_labels(spark.read.parquet(f"{d}/train_numeric.parquet"))
    rows = scores.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.Id % 5 == 0 for r in rows)
    assert clf.roc_auc(scores, labels) >= 0.65
    again = {r.Id: r.score for r in stored_tables.failure_classifier(spark, d).collect()}
    assert again == {r.Id: r.score for r in rows}
