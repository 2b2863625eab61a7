"""Failure rates and lead times of units, as known at the time: nothing here looks ahead."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick
from routeseq.operators.lookup import look_up
from routeseq.operators.ordering import running_totals
from routeseq.sources.paths import stored

ID = "Id"
WEEK_OF_TICKS = 1_680


def unit_spans(events: DataFrame) -> DataFrame:
    """Per unit with an event: its first and last tick, and its route as in the route keys: least line and greatest station."""
    return events.groupBy(ID).agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"), F.min("line").alias("line_key"), F.max("station").alias("station_last")
    )


def recent_failure_rate(spans: DataFrame, labels: DataFrame, trailing: int = WEEK_OF_TICKS) -> DataFrame:
    """The failure rate of the units that finished in the ``trailing`` ticks before each unit started.

    ``spans`` has ``Id``, ``first_tick`` and ``last_tick``.  A unit counts from the tick after its last one, if it has a label.  Every count is the difference of two running totals, so no unit meets another.
    """
    units = stored(spans.join(labels.select(ID, "Response"), ID, "left").select(ID, "first_tick", "last_tick", "Response"), "units")
    starts = units.select("first_tick").distinct()
    ends = units.filter("Response IS NOT NULL").select(F.col("last_tick").alias("tick"), F.lit(1).alias("finished"), F.col("Response").alias("failures"))
    # Both ends of each window are looked up, so they must have rows of their own.
    bounds = [starts.select((F.col("first_tick") - back).alias("tick"), F.lit(0).alias("finished"), F.lit(0).alias("failures")) for back in (0, trailing)]
    ticks = reduce(DataFrame.unionByName, [ends, *bounds]).groupBy("tick").agg(F.sum("finished").alias("finished"), F.sum("failures").alias("failures"))
    totals = stored(running_totals(ticks, [], ["tick"], ["finished", "failures"]).select("tick", "before_finished", "before_failures"), "totals")
    until = totals.toDF("first_tick", "finished_until", "failures_until")
    since = totals.select((F.col("tick") + trailing).alias("first_tick"), "before_finished", "before_failures")
    rates = starts.join(until, "first_tick").join(since, "first_tick").select(
        "first_tick",
        (F.col("finished_until") - F.col("before_finished")).alias("finished"),
        (F.col("failures_until") - F.col("before_failures")).alias("failures"),
    )
    found = look_up(units.select(ID, "first_tick"), rates, ["first_tick"])
    return found.select(ID, "first_tick", "finished", "failures", F.when(F.col("finished") > 0, F.col("failures") / F.col("finished")).alias("failure_rate"))


def lead_time_survival(spans: DataFrame, labels: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Per route and lead time at which a unit finished: the share of units that take longer, learned from unfinished ones too.

    ``spans`` are the rows of :func:`unit_spans`.  A unit without a label hasn't passed final inspection.  It was still open after its lead time, and counts as at risk up to there.
    """
    route = ["line_key", "station_last"]
    lead = (F.col("last_tick") - F.col("first_tick")) * check_minutes_per_tick(minutes_per_tick)
    units = spans.join(labels.select(ID, "Response"), ID, "left")
    leads = units.groupBy(*route, lead.cast("double").alias("lead_min")).agg(F.count(F.lit(1)).alias("units"), F.count("Response").alias("finished"))
    # A route has no more lead times than the export spans ticks.
    longer = Window.partitionBy(*route).orderBy(F.desc("lead_min")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = Window.partitionBy(*route).orderBy("lead_min").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = leads.withColumn("at_risk", F.sum("units").over(longer)).filter("finished > 0")
    share = F.product(1 - F.col("finished") / F.col("at_risk")).over(up_to)
    return at_risk.select(*route, "lead_min", "at_risk", "finished", share.alias("open_share"))


def steady_runs(values: np.ndarray, strictness: float = 3.0) -> list[tuple[int, int]]:
    """Cuts a series into runs of steady level: first and last place of each.

    The squared deviations from the runs' means, plus a price for each run, are least.  The price is ``strictness`` times the series'
    own noise, taken from neighbouring values, times the logarithm of its length.  Of equally good cuts (to a relative 1e-9), the one
    with the fewest runs counts, then the one that cuts earliest.
    """
    n = len(values)
    x = values - round(float(values.mean()))  # small whole numbers have exact sums
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    size = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = np.maximum(squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / size, 0)
    spread[size <= 0] = np.inf
    price = strictness * (float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0) * math.log(n)
    # rest[k][i]: the least deviations of what follows place i, in k + 1 runs.
    rest = [spread[:, n]]
    best = rest[0][0] + price
    while len(rest) < n and price * (len(rest) + 1) <= best:
        rest.append(np.min(spread[:, :n] + rest[-1][None, :n], axis=1))
        best = min(best, rest[-1][0] + price * len(rest))
    limit = best * (1 + 1e-9)
    runs = next(k for k, r in enumerate(rest, 1) if r[0] + price * k <= limit)
    cuts, spent = [0], price * runs
    for left in range(runs - 1, 0, -1):
        totals = spent + spread[cuts[-1], :n] + rest[left - 1][:n]
        cut = int(np.flatnonzero(totals <= limit)[0])
        spent += spread[cuts[-1], cut]
        cuts.append(cut)
    return [(a, b - 1) for a, b in zip(cuts, [*cuts[1:], n])]


def throughput_shifts(weekly: DataFrame, strictness: float = 3.0) -> DataFrame:
    """The runs of weeks between lasting changes of each station's throughput, with their mean.

    ``weekly`` has ``line``, ``station``, ``week`` and ``units``; weeks without a row between a station's first and last count as 0.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first = int(rows["week"].min())
        series = np.zeros(int(rows["week"].max()) - first + 1)
        series[rows["week"] - first] = rows["units"]
        found = [(i, first + a, first + b, series[a : b + 1].mean()) for i, (a, b) in enumerate(steady_runs(series, strictness), 1)]
        out = pd.DataFrame(found, columns=["run", "first_week", "last_week", "mean_units"])
        return out.assign(line=rows["line"].iloc[0], station=rows["station"].iloc[0])[SHIFT_COLUMNS]

    # A station's series has one number a week, however many units pass.
    return weekly.groupBy("line", "station").applyInPandas(cut, "line int, station int, run int, first_week long, last_week long, mean_units double")


SHIFT_COLUMNS = ["line", "station", "run", "first_week", "last_week", "mean_units"]
