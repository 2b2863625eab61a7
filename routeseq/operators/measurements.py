"""Measured values with the time at which they were taken, and what they say about failures.

The measurement export has a column ``L{line}_S{station}_F{n}`` for each measurement, and the time
export times it in ``L{line}_S{station}_D{n+1}``.  Both are melted by position in the same list of
columns, so they meet in one aggregation and not in a join of wide rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeseq.functions.names import DATE_PATTERN, FEATURE_PATTERN, CoordColumn, date_columns, feature_columns
from routeseq.functions.sql import quote, sql_string
from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick, tick_value
from routeseq.operators.ordering import running_totals, tasks_for

ID = "Id"


def melt_numbers(wide: DataFrame, columns: list[str | None]) -> DataFrame:
    """``Id``, ``at`` and ``v`` for every number in ``columns``; ``at`` is the place in that list.  NULL and NaN are no numbers."""
    cells = ", ".join("CAST(NULL AS DOUBLE)" if c is None else f"TRY_CAST({quote(c)} AS DOUBLE)" for c in columns)
    return wide.selectExpr(quote(ID), f"posexplode(array({cells})) AS (at, v)").where("v IS NOT NULL AND NOT isnan(v)")


def fractional_events(wide_dates: DataFrame, partitions: int | None = None) -> DataFrame:
    """The ranked event log with every finite time, whole or fractional: ``Id``, ``line``, ``station``, ``tick`` as DOUBLE, ``rank``.

    Each unit's rows lie in one partition.  Raises when no column matches the time pattern.
    """
    columns = date_columns(wide_dates.schema)
    if not columns:
        raise ValueError("no column matches the time-column pattern")
    cells = melt_numbers(wide_dates, [c.name for c in columns]).where("abs(v) < double('inf')")
    dealt = cells.repartition(partitions, ID) if partitions else cells.repartition(ID)
    order = Window.partitionBy(ID).orderBy("tick", "line", "station", "at")
    events = dealt.select(ID, "at", _by_place([c.line for c in columns]).alias("line"), _by_place([c.station for c in columns]).alias("station"), F.col("v").alias("tick"))
    return events.select(ID, "line", "station", "tick", F.row_number().over(order).alias("rank"))


def _by_place(values: list[int] | list[str]) -> Column:
    """The element of ``values`` at the place ``at``."""
    literals = ", ".join(sql_string(v) if isinstance(v, str) else f"{v}" for v in values)
    return F.expr(f"element_at(array({literals}), at + 1)")


def _measurements(schema: StructType) -> list[CoordColumn]:
    columns = feature_columns(schema)
    if not columns:
        raise ValueError("no column matches the measurement pattern")
    return columns


def time_columns_of(measurements: list[CoordColumn], dates: StructType) -> list[str | None]:
    """The time column of each measurement column, None where the time export has none."""
    known = {tuple(map(int, re.fullmatch(DATE_PATTERN, c.name).groups())): c.name for c in date_columns(dates)}
    places = [tuple(map(int, re.fullmatch(FEATURE_PATTERN, c.name).groups())) for c in measurements]
    return [known.get((line, station, n + 1)) for line, station, n in places]


def timed_measurements(numeric: DataFrame, dates: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per unit and measurement: ``Id``, ``column``, ``line``, ``station``, ``tick`` and ``value``.

    A unit's rows may repeat; its greatest value counts.  ``tick`` is NULL where the time export has no row for the unit or no whole
    tick for the measurement.  Times without a measurement give no row.  Each unit's rows lie in one partition.
    """
    columns = _measurements(numeric.schema)
    values = melt_numbers(numeric, [c.name for c in columns]).select(ID, "at", F.col("v").alias("value"), F.lit(None).cast("long").alias("tick"))
    times = melt_numbers(dates, time_columns_of(columns, dates.schema))
    times = times.select(ID, "at", F.lit(None).cast("double").alias("value"), tick_value(F.col("v"), times.schema["v"].dataType).alias("tick"))
    both = values.unionByName(times)
    # Dealing out by unit serves the aggregation and the stored table alike.
    dealt = both.repartition(partitions, ID) if partitions else both.repartition(ID)
    pairs = dealt.groupBy(ID, "at").agg(F.max("value").alias("value"), F.max("tick").alias("tick")).filter("value IS NOT NULL")
    return pairs.select(
        ID,
        _by_place([c.name for c in columns]).alias("column"),
        _by_place([c.line for c in columns]).alias("line"),
        _by_place([c.station for c in columns]).alias("station"),
        "tick",
        "value",
    )


def out_of_control_days(series: DataFrame, sigmas: float = 3.0, margin: float = 1e-9, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Days on which a measurement's mean lies beyond its control limits, from the rows of :func:`timed_measurements`.

    The limits are ``sigmas`` standard errors of the day's mean around the mean of all values.  The series is read once: each day's
    count, mean and sum of squares are merged into those of the whole column.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    usable = series.filter(F.col("tick").isNotNull() & (F.abs("value") < float("inf")))
    day = F.call_function("div", F.col("tick") * m, F.lit(1440))
    days = usable.groupBy("column", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count(F.lit(1))).alias("squares")
    )
    # One row per column and day: as many as the export spans days.
    whole = Window.partitionBy("column")
    merged = days.withColumn("all", F.sum("n").over(whole)).withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(whole) / F.col("all"))
    spread = F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2).over(whole)
    merged = merged.withColumn("s", F.when(F.col("all") > 1, F.sqrt(spread / (F.col("all") - 1))))
    width = sigmas * F.col("s") / F.sqrt("n")
    limits = merged.select("column", "day", "n", "mean", (F.col("centre") - width).alias("lower"), (F.col("centre") + width).alias("upper"))
    return limits.filter((F.col("mean") < F.col("lower") - margin) | (F.col("mean") > F.col("upper") + margin))


def failure_drivers(numeric: DataFrame, labels: DataFrame) -> DataFrame:
    """Per measurement column: failed and passed units with a value, and how well the value alone tells them apart.

    ``separation`` is the share of pairs of a failed and a passed unit in which the failed one has the greater value, equal values
    counting one half.  It comes from sorted distinct values with their counts, never from pairs; a column is cut into ranges of
    values, since one measurement may hold most of them.
    """
    columns = _measurements(numeric.schema)
    tasks = tasks_for(numeric, max(1, 1_000_000 // len(columns)))
    values = melt_numbers(numeric, [c.name for c in columns]).repartition(tasks, ID).groupBy(ID, "at").agg(F.max("v").alias("value"))
    labelled = values.join(labels.select(ID, "Response").filter("Response IS NOT NULL"), ID)
    counts = labelled.groupBy("at", "value").agg(F.count_if(F.col("Response") == 1).alias("failed"), F.count_if(F.col("Response") == 0).alias("passed"))
    below = running_totals(counts, ["at"], ["value"], ["passed"], tasks)
    won = F.col("failed") * (F.col("before_passed") + F.col("passed") / 2)
    found = below.groupBy("at").agg(F.sum("failed").alias("failed"), F.sum("passed").alias("passed"), F.sum(won).alias("won"))
    pairs = F.col("failed").cast("double") * F.col("passed")
    names = numeric.sparkSession.createDataFrame([(i, c.name) for i, c in enumerate(columns)], "at int, column string")
    return names.join(found, "at", "left").select(
        "column",
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
        F.when(pairs > 0, F.col("won") / pairs).alias("separation"),
    )
