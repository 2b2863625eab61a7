"""Event-log operators: filtering, ranking, predecessors and time features.

An event is one recorded time stamp of a unit at a station.  Events of a unit
are ranked 1..n by ``(tick, line, station, col_ordinal)``; rows equal in all
of these are interchangeable, so ranks are distinct and gap-free whatever
order the rows arrived in.

Two ranking strategies are offered:

* :func:`rank_bounded` -- one window per unit.  Right when a unit's events are
  bounded by something other than data volume, as for events melted from a
  wide export (at most one per time column).
* :func:`rank_events` -- skew-safe.  A single unit may hold a large share of
  all rows (a calibration unit measured around the clock), and a per-unit
  window would put all of them in one task.  Instead the work is split on
  ``(Id, tick)``: identical rows collapse into one counted key, tick groups get
  their offsets from a window whose size per unit is bounded by the tick span,
  and ranks are regenerated from the counts.  The largest piece of work that
  must sit in one task is a single ``(Id, tick)`` group, and the result equals
  the single-window ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeseq.functions.ticks import (
    MINUTES_PER_TICK,
    check_minutes_per_tick,
    gap_minutes,
    minutes,
    tick_day_of_week,
    tick_hour,
    work_shift,
)
from routeseq.functions.tokens import DEFAULT_T, check_length, station_token
from routeseq.operators.ordering import dealt, tasks_for

ID = "Id"
EVENT_COLUMNS = ["Id", "line", "station", "tick", "col_ordinal"]
ORDER = ["tick", "line", "station", "col_ordinal"]
LOG_COLUMNS = ["Id", "line", "station", "tick", "rank"]
#: Into how many parts, by tick, the events of a unit are cut when a large feed is dealt out.
TICK_PARTS = 1_000
ENRICHED_COLUMNS = LOG_COLUMNS + ["dt_min", "hour", "dow", "shift", "is_jump"]


def usable_events(feed: DataFrame) -> DataFrame:
    """Feed rows that can become events: line, station and tick all present."""
    return feed.where(F.col("line").isNotNull() & F.col("station").isNotNull() & F.col("tick").isNotNull())


def project_feed(feed: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Feed rows as ``(Id, token, minute, col_ordinal)``; repeats kept, NULLs propagate."""
    return feed.select(
        ID,
        station_token(F.col("line"), F.col("station")).alias("token"),
        minutes(F.col("tick"), minutes_per_tick).cast("long").alias("minute"),
        "col_ordinal",
    )


def union_events(melted: DataFrame, feed_events: DataFrame) -> DataFrame:
    """Stack melted and feed events by name with a ``source`` tag, keeping every duplicate."""
    a = melted.select(*EVENT_COLUMNS).withColumn("source", F.lit("train_date"))
    b = feed_events.select(*EVENT_COLUMNS).withColumn("source", F.lit("event_feed"))
    return a.unionByName(b)


def _unit_window() -> Window:
    return Window.partitionBy(ID).orderBy(*ORDER)


def rank_bounded(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rank with one window per unit, adding the predecessor's tick, line and station.

    Use when each unit's events are bounded independently of data volume.  Units are dealt to
    ``tasks`` tasks if those are more than there are cores; otherwise the session decides.
    """
    if tasks and tasks > events.sparkSession.sparkContext.defaultParallelism:
        events = events.repartition(tasks, ID)
    w = _unit_window()
    return events.select(
        *EVENT_COLUMNS,
        F.row_number().over(w).cast("int").alias("rank"),
        F.lag("tick").over(w).alias("prev_tick"),
        F.lag("line").over(w).alias("prev_line"),
        F.lag("station").over(w).alias("prev_station"),
    )


def rank_events(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Skew-safe ranking with predecessors; see the module docstring.

    The feed is dealt to ``tasks`` tasks, by default as many as its number of rows asks for.

    Output: ``Id, line, station, tick, col_ordinal, rank`` and the predecessor's
    ``prev_tick, prev_line, prev_station`` (NULL at rank 1).
    """
    tasks = tasks or tasks_for(events)
    ev = dealt(events.select(*EVENT_COLUMNS), tasks, ID, "tick")
    # Identical rows collapse into one key carrying its multiplicity.
    keys = ev.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    # Within a tick group, offsets of each key and the key before it.  The
    # partitioning on (Id, tick) is reused: no further shuffle of the keys.
    wt = Window.partitionBy(ID, "tick").orderBy("line", "station", "col_ordinal")
    within = keys.select(
        *EVENT_COLUMNS,
        "n",
        F.coalesce(
            F.sum("n").over(wt.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("within"),
        F.lag(F.struct("line", "station")).over(wt).alias("prev_key"),
    )

    # One row per (Id, tick): its size and last key.  A unit has at most one
    # row per distinct tick, so this per-unit window stays small.
    groups = keys.groupBy(ID, "tick").agg(
        F.sum("n").alias("tn"),
        F.max(F.struct("line", "station", "col_ordinal")).alias("last"),
    ).repartition(tasks, ID)
    wu = Window.partitionBy(ID).orderBy("tick")
    offsets = groups.select(
        ID,
        "tick",
        F.coalesce(F.sum("tn").over(wu.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "offset"
        ),
        F.lag("tick").over(wu).alias("group_prev_tick"),
        F.lag("last").over(wu).alias("group_prev_last"),
    )

    joined = within.join(offsets, [ID, "tick"])
    k = F.col("k")
    first_in_tick = F.col("within") == 0
    return joined.select(*EVENT_COLUMNS, "offset", "within", "prev_key", "group_prev_tick", "group_prev_last",
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("k")).select(
        *EVENT_COLUMNS,
        (F.col("offset") + F.col("within") + k).cast("int").alias("rank"),
        F.when(k > 1, F.col("tick"))
        .when(first_in_tick, F.col("group_prev_tick"))
        .otherwise(F.col("tick"))
        .alias("prev_tick"),
        F.when(k > 1, F.col("line"))
        .when(first_in_tick, F.col("group_prev_last.line"))
        .otherwise(F.col("prev_key.line"))
        .alias("prev_line"),
        F.when(k > 1, F.col("station"))
        .when(first_in_tick, F.col("group_prev_last.station"))
        .otherwise(F.col("prev_key.station"))
        .alias("prev_station"),
    )


def first_events(events: DataFrame, T: int = DEFAULT_T, tasks: int | None = None) -> DataFrame:
    """Each unit's earliest T events with their rank.

    ``row_number() <= T`` lets Spark cut every unit to T rows on the map side
    before the shuffle (a partial window group limit), so a unit with millions
    of rows sends at most T per map task.  Spark does so up to a T of its
    ``windowGroupLimitThreshold``; beyond that the balanced ranking is used.

    That cut sorts all that a task reads.  With ``tasks``, a large feed is first
    dealt to so many by unit and tick, and the result is dealt by unit.
    """
    T = check_length(T)
    limit = int(events.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if T > limit:
        return rank_events(events.select(*EVENT_COLUMNS), tasks).where(F.col("rank") <= T).select(*EVENT_COLUMNS, "rank")
    if tasks:
        parts = events.select(*EVENT_COLUMNS, F.pmod("tick", F.lit(TICK_PARTS)).alias("part")).repartition(tasks, ID, "part")
        place = F.row_number().over(Window.partitionBy(ID, "part").orderBy(*ORDER))
        events = parts.withColumn("place", place).where(F.col("place") <= T).select(*EVENT_COLUMNS).repartition(tasks, ID)
    ranked = events.select(*EVENT_COLUMNS, F.row_number().over(_unit_window()).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= T)


def add_predecessors(log: DataFrame, balanced: bool = False) -> DataFrame:
    """Add ``prev_tick`` and ``prev_station`` to a ranked log, via the event at rank - 1.

    Works on any table with ``Id``, ``rank``, ``tick`` and ``station``.  By
    default one window per unit finds the predecessor, which suits logs whose
    units are bounded in size.  ``balanced=True`` joins each event to the one
    at ``rank - 1`` on ``(Id, rank)`` instead: two shuffles, but a unit holding
    a large share of the log is spread over all tasks.
    """
    if not balanced:
        w = Window.partitionBy(ID).orderBy("rank")
        return log.withColumns({"prev_tick": F.lag("tick").over(w), "prev_station": F.lag("station").over(w)})
    prev = log.select(
        ID, (F.col("rank") + 1).alias("rank"), F.col("tick").alias("prev_tick"), F.col("station").alias("prev_station")
    )
    return log.join(prev, [ID, "rank"], "left")


def enrich(log: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK, balanced: bool = False) -> DataFrame:
    """Add ``dt_min``, ``hour``, ``dow``, ``shift`` and ``is_jump`` to a ranked log.

    ``dt_min`` is the gap to the previous event in minutes (0.0 at rank 1);
    ``is_jump`` is 1 when the station differs from the previous event's,
    ignoring the line, and NULL at rank 1.  Predecessors are taken from
    ``prev_tick``/``prev_station`` when the log already carries them, and
    otherwise found as in :func:`add_predecessors` (``balanced`` for logs with
    very large units).
    """
    m = check_minutes_per_tick(minutes_per_tick)
    if "prev_tick" not in log.columns or "prev_station" not in log.columns:
        log = add_predecessors(log, balanced)
    hour = tick_hour(F.col("tick"), m)
    return log.select(
        *LOG_COLUMNS,
        gap_minutes(F.col("tick"), F.col("prev_tick"), m).alias("dt_min"),
        hour.alias("hour"),
        tick_day_of_week(F.col("tick"), m).alias("dow"),
        work_shift(hour).alias("shift"),
        (F.col("station") != F.col("prev_station")).cast("int").alias("is_jump"),
    )
