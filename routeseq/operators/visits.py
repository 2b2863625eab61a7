"""Station visits: what a unit's time stamps say about where it was, and since when.

A visit is a longest run of a unit's consecutive events at one station.  Everything here works on
ranges of ``(Id, tick)``, so that a calibration unit measured around the clock is spread over all
tasks like any other part of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick
from routeseq.operators.lookup import look_up
from routeseq.operators.ordering import UNITS_PER_TASK, dealt, in_ranges, running_totals, tasks_for, with_previous, with_totals
from routeseq.sources.paths import stored

ID = "Id"
VISIT_COLUMNS = [ID, "visit", "line", "station", "arrive_tick", "leave_tick", "events", "wait_min"]


def station_visits(events: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """One row per visit of ``events`` (``Id``, ``line``, ``station``, ``tick``, none of them null), numbered 1..k for each unit.

    Events count in the order of their ranks: by tick, then line and station.  ``wait_min`` is the time since the unit left its
    previous station, 0.0 for its first visit.  Repeated events only raise ``events``.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    tasks = tasks_for(events)
    stamps = dealt(events.select(ID, "tick", "line", "station"), tasks, ID, "tick").groupBy(ID, "tick", "line", "station").agg(F.count(F.lit(1)).alias("n"))
    # The stations at one tick are in order and differ, so only the first can go on with the visit before.
    stop = F.struct("line", "station", "n")
    moments = stamps.groupBy(ID, "tick").agg(F.array_sort(F.collect_list(stop)).alias("stops"))
    last = F.element_at("stops", -1)
    moments = moments.withColumns({"last": F.struct(last["line"].alias("line"), last["station"].alias("station")), "size": F.size("stops")})
    moments = dealt(in_ranges(moments, [ID, "tick"], tasks), tasks, ID, "_range")
    moments = with_previous(moments, [ID], ["tick", "last"])
    first = F.element_at("stops", 1)
    goes_on = (F.col("previous.last.line") == first["line"]) & (F.col("previous.last.station") == first["station"])
    moments = moments.withColumn("goes_on", F.coalesce(goes_on.cast("int"), F.lit(0)))
    counted = with_totals(moments.withColumn("started", F.col("size") - F.col("goes_on")), [ID], ["started"])

    rows = counted.select(ID, "tick", "goes_on", "before_started", "previous.tick", F.posexplode("stops").alias("at", "stop")).toDF(
        ID, "tick", "goes_on", "before", "previous_tick", "at", "stop"
    )
    starts = (F.col("at") > 0) | (F.col("goes_on") == 0)
    waited = F.when(F.col("at") == 0, F.col("tick") - F.col("previous_tick")).otherwise(0)
    rows = rows.withColumn("visit", (F.col("before") + F.col("at") + 1 - F.col("goes_on")).cast("int"))
    visits = rows.repartition(tasks, ID, "visit").groupBy(ID, "visit").agg(
        F.max("stop.line").alias("line"),
        F.max("stop.station").alias("station"),
        F.min("tick").alias("arrive_tick"),
        F.max("tick").alias("leave_tick"),
        F.sum("stop.n").alias("events"),
        (F.coalesce(F.max(F.when(starts, waited)), F.lit(0)) * m).cast("double").alias("wait_min"),
    )
    return visits.select(*VISIT_COLUMNS)


def units_in_progress(visits: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """How many units are at each station, for every hour in which that changes: the hour's greatest level and its last.

    From its first event to its last a unit is always at one station; a unit on its way counts for the station it goes to.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    if 60 % m:
        raise ValueError(f"an hour must hold whole ticks, got {m} minutes per tick")
    left_before = F.col("arrive_tick") - (F.col("wait_min") / m).cast("long")
    since = F.when(F.col("visit") == 1, F.col("arrive_tick")).otherwise(left_before + 1)
    stays = visits.select("line", "station", since.alias("since"), F.col("leave_tick").alias("until")).filter("since <= until")
    steps = F.array(F.struct(F.col("since").alias("tick"), F.lit(1).alias("step")), F.struct((F.col("until") + 1).alias("tick"), F.lit(-1).alias("step")))
    changes = stays.select("line", "station", F.inline(steps)).groupBy("line", "station", "tick").agg(F.sum("step").alias("step")).filter("step <> 0")
    levels = running_totals(changes, ["line", "station"], ["tick"], ["step"])
    hour = F.floor(F.col("tick") / (60 // m))
    level = F.col("before_step") + F.col("step")
    # The level from before the hour counts too, unless it changes with the hour's first tick.
    highest = F.when(F.col("tick") == hour * (60 // m), level).otherwise(F.greatest(level, "before_step"))
    hours = levels.groupBy("line", "station", hour.alias("hour")).agg(F.max(highest).alias("peak"), F.max_by(level, "tick").alias("at_end"))
    return hours.select("line", "station", "hour", "peak", "at_end")


def visit_quality(visits: DataFrame, stamps: DataFrame, units: DataFrame, tolerance: int = 3) -> DataFrame:
    """Per station: visits, those of units that the time export doesn't know, and those whose stamp it lacks.

    ``visits`` is a stored table.  ``stamps`` are the export's events and ``units`` its rows.  A visit has its stamp if the unit has
    one at the same station from ``tolerance`` ticks before arrival to as many after leaving.
    """
    # A unit has no more stamps than the export has time columns, but often several for each visit.
    tasks = max(tasks_for(visits), tasks_for(units, UNITS_PER_TASK))
    at_station = dealt(stamps, tasks, ID).groupBy(ID, "line", "station").agg(F.collect_set("tick").alias("ticks"))
    entry = F.when(F.col("line").isNotNull(), F.struct(F.struct("line", "station"), "ticks"))
    known = units.select(ID).repartition(tasks, ID).distinct().join(at_station, ID, "left").groupBy(ID).agg(F.map_from_entries(F.collect_list(entry)).alias("stamps"))
    found = look_up(visits, known, [ID], tasks=tasks)
    ticks = F.element_at("stamps", F.struct("line", "station"))
    near = F.exists(ticks, lambda t: t.between(F.col("arrive_tick") - tolerance, F.col("leave_tick") + tolerance))
    unknown = F.col("stamps").isNull()
    return (
        found.groupBy("line", "station")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(unknown).alias("unknown"), F.count_if(~unknown & ~F.coalesce(near, F.lit(False))).alias("missing"))
        .withColumn("missing_share", F.when(F.col("visits") > F.col("unknown"), F.col("missing") / (F.col("visits") - F.col("unknown"))))
    )


def throughput(events: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Distinct units with an event at each station in each relative week, for weeks that have any."""
    week = F.call_function("div", F.col("tick") * check_minutes_per_tick(minutes_per_tick), F.lit(10_080))
    return events.select("line", "station", week.alias("week"), ID).distinct().groupBy("line", "station", "week").agg(F.count(F.lit(1)).alias("units"))
