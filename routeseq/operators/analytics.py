"""Analytics over units, stations, routes and the event feed.

All of these are aggregations whose partial results combine before the
shuffle, so a unit or station that holds a large share of the rows is reduced
map-side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from routeseq.functions.sql import quote, sql_string
from routeseq.functions.names import FEATURE_PATTERN, feature_columns
from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick
from routeseq.functions.tokens import station_token

ID = "Id"


def _rate(failures: Column, labelled: Column) -> Column:
    return F.when(labelled > 0, failures / labelled).cast("double")


def _label_counts() -> list[Column]:
    """Units, labelled units and failures of a table of labelled units."""
    return [
        F.count(F.lit(1)).cast("long").alias("units"),
        F.count(F.col("Response")).cast("long").alias("labelled"),
        F.count_if(F.col("Response") == 1).cast("long").alias("failures"),
    ]


def numeric_feature_profile(numeric: DataFrame, pattern: str = FEATURE_PATTERN) -> DataFrame:
    """Per measurement column: present cells (neither NULL nor NaN), mean, sample stddev, min, max.

    Present cells are unpivoted into ``(column, value)`` rows and aggregated
    per column; partial aggregation leaves one small row per column and task.
    """
    types = {f.name: f.dataType for f in numeric.schema.fields}
    cols = [c for c in feature_columns(numeric.schema, pattern) if isinstance(types[c.name], (DoubleType, FloatType))]
    if not cols:
        raise ValueError("no measurement column matches the pattern")
    cells = ", ".join(f"named_struct('idx', {i}, 'v', CAST({quote(c.name)} AS DOUBLE))" for i, c in enumerate(cols))
    long = numeric.selectExpr(f"inline(filter(array({cells}), e -> e.v IS NOT NULL AND NOT isnan(e.v)))")
    stats = long.groupBy("idx").agg(
        F.count(F.lit(1)).cast("long").alias("present"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    catalog = numeric.sparkSession.createDataFrame(
        [(i, c.name, c.line, c.station) for i, c in enumerate(cols)],
        "idx int, column string, line int, station int",
    )
    # The catalog has one row per column of the schema: a fixed, small side.
    return F.broadcast(catalog).join(stats, "idx", "left").select(
        "column",
        "line",
        "station",
        F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
        "mean",
        F.when(F.col("present") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        "min",
        "max",
    )


def category_value_counts(categorical: DataFrame) -> DataFrame:
    """Rows holding each value of each STRING column; values compare exactly."""
    names = [f.name for f in categorical.schema.fields if isinstance(f.dataType, StringType)]
    cells = ", ".join(f"named_struct('column', {sql_string(n)}, 'value', {quote(n)})" for n in names)
    long = categorical.selectExpr(f"inline(array({cells}))")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("units"))


def route_summary(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (line_key, station_last): units, events, labelled units, failures and failure rate."""
    joined = keys.join(labels.select(ID, "Response"), ID, "left")
    agg = joined.groupBy("line_key", "station_last").agg(
        F.count(F.lit(1)).cast("long").alias("units"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events"),
        F.count(F.col("Response")).cast("long").alias("labelled"),
        F.count_if(F.col("Response") == 1).cast("long").alias("failures"),
    )
    return agg.withColumn("failure_rate", _rate(F.col("failures"), F.col("labelled")))


def station_failure_rates(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (line, station): distinct units timed there, how many are labelled, how many failed."""
    visits = log.select(ID, "line", "station").distinct()
    joined = visits.join(labels.select(ID, "Response"), ID, "left")
    agg = joined.groupBy("line", "station").agg(*_label_counts())
    return agg.withColumn("failure_rate", _rate(F.col("failures"), F.col("labelled")))


def path_failure_rates(sequences: DataFrame) -> DataFrame:
    """Per route fingerprint: sequences, labelled, failures, failure rate and mean length."""
    agg = sequences.groupBy("path_id").agg(
        F.count(F.lit(1)).cast("long").alias("sequences"),
        F.count(F.col("Response")).cast("long").alias("labelled"),
        F.count_if(F.col("Response") == 1).cast("long").alias("failures"),
        F.avg("length_orig").cast("double").alias("mean_length_orig"),
    )
    return agg.select(
        "path_id",
        "sequences",
        "labelled",
        "failures",
        _rate(F.col("failures"), F.col("labelled")).alias("failure_rate"),
        "mean_length_orig",
    )


def transitions(ranked: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Consecutive event pairs of one unit as ``(Id, from_token, to_token, dt_min)``.

    Needs a ranked table carrying its predecessor (``prev_tick``,
    ``prev_line``, ``prev_station``); each unit's first event starts no pair.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    return ranked.where(F.col("rank") > 1).select(
        ID,
        station_token(F.col("prev_line"), F.col("prev_station")).alias("from_token"),
        station_token(F.col("line"), F.col("station")).alias("to_token"),
        ((F.col("tick") - F.col("prev_tick")) * F.lit(m)).cast("double").alias("dt_min"),
    )


def station_transitions(ranked: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK, tasks: int | None = None) -> DataFrame:
    """Per (from_token, to_token): moves, distinct units making them and the mean wait.

    Nearly every event is a move of its own, so a large log is dealt to ``tasks`` tasks; otherwise the session decides.
    """
    pairs = transitions(ranked, minutes_per_tick)
    if tasks:
        pairs = pairs.repartition(tasks, ID, "from_token", "to_token")
    return pairs.groupBy("from_token", "to_token").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct(F.col(ID)).cast("long").alias("units"),
        F.avg("dt_min").cast("double").alias("mean_dt_min"),
    )


def busiest_entities(events: DataFrame, k: int = 20) -> DataFrame:
    """The k units with the most events, numbered by events descending then Id.

    Counting combines map-side; the top k is taken per partition and merged,
    so only k rows per task travel.
    """
    counts = events.groupBy(ID).agg(F.count(F.lit(1)).cast("long").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col(ID).asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col(ID).asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), ID, "events")


def shift_event_counts(enriched: DataFrame) -> DataFrame:
    """Per (dow, shift): events and distinct units."""
    return enriched.groupBy("dow", "shift").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct(F.col(ID)).cast("long").alias("units"),
    )


def rework_revisits(ranked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (Id, line, station): times the unit came back after leaving for another station.

    An entry is an event whose predecessor is elsewhere (or that has none);
    the first entry is the first visit, and every later one is a return.  Only
    entries are shuffled, by unit and station, so a unit with many events is
    spread.  They are dealt to ``tasks`` tasks; otherwise the session decides.
    """
    entry = (
        F.col("prev_line").isNull()
        | (F.col("prev_line") != F.col("line"))
        | (F.col("prev_station") != F.col("station"))
    )
    entries = ranked.where(entry).select(ID, "line", "station")
    if tasks:
        entries = entries.repartition(tasks, ID, "line", "station")
    agg = entries.groupBy(ID, "line", "station").agg(F.count(F.lit(1)).alias("entries"))
    return agg.where(F.col("entries") > 1).select(
        ID, "line", "station", (F.col("entries") - 1).cast("long").alias("returns")
    )


EXIT_STATE = -1


def station_flows(ranked: DataFrame) -> DataFrame:
    """Moves counted per (from_token, to_token); a unit's first event comes from nowhere, so its from_token is NULL."""
    return ranked.groupBy(
        station_token(F.col("prev_line"), F.col("prev_station")).alias("from_token"),
        station_token(F.col("line"), F.col("station")).alias("to_token"),
    ).agg(F.count(F.lit(1)).alias("n"))


def station_flow_stationary(
    flows: DataFrame,
    work_dir: str,
    squarings: int = 40,
    tolerance: float = 1e-12,
    unchecked: int = 8,
) -> DataFrame:
    """Long-run share of flow at each station of the feed's transition chain.

    The chain moves from a station to the next one a unit visits, with
    probabilities from the counted moves (``flows``, see :func:`station_flows`).
    A unit that leaves the line, at a station with no outgoing moves, passes
    through a virtual exit state that sends a new unit to a station drawn from
    the first stations of all units.  With the chain made lazy (``(P + I) / 2``: same
    stationary law, never periodic), the entry distribution is pushed through
    ``P`` raised to a power of two by repeated squaring, until no entry of
    the power moves by more than ``tolerance`` (at most ``squarings`` times,
    and checked only after the first ``unchecked`` squarings, since fewer
    than ``2 ** unchecked`` steps rarely mix a line's chain);
    then the exit state is dropped and the shares renormalised.

    The state space is the set of stations, fixed by the line layout, so each
    squaring joins two small tables.  The flows are stored first, so the feed
    is ranked once.  Each power is written below ``work_dir``
    (a fresh folder on shared storage) and read back: that cuts the lineage
    and resets the size estimates, which would otherwise square with every
    self-join.
    """
    spark = flows.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = f"{work_dir.rstrip('/')}/{name}"
        # All these tables have one row per pair of stations at most: one small file.
        df.coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    flows = stored(flows, "flows")
    w_from = Window.partitionBy("from_token")
    moves = flows.where(F.col("from_token").isNotNull()).select(
        F.col("from_token").alias("i"),
        F.col("to_token").alias("j"),
        (F.col("n") / F.sum("n").over(w_from)).alias("p"),
    )
    start = flows.where(F.col("from_token").isNull()).select(F.col("to_token").alias("j"), F.col("n").alias("w"))
    start = start.select("j", (F.col("w") / F.sum("w").over(Window.partitionBy())).alias("p"))
    states = (
        moves.select(F.col("i").alias("s"))
        .unionByName(moves.select(F.col("j").alias("s")))
        .unionByName(start.select(F.col("j").alias("s")))
        .distinct()
    )
    dangling = states.join(moves.select(F.col("i").alias("s")), "s", "left_anti").distinct()
    exit_edges = dangling.select(F.col("s").alias("i"), F.lit(EXIT_STATE).alias("j"), F.lit(1.0).alias("p"))
    entry_edges = start.select(F.lit(EXIT_STATE).alias("i"), "j", "p")
    full = moves.unionByName(exit_edges).unionByName(entry_edges)
    all_states = states.unionByName(full.select(F.col("i").alias("s"))).distinct()
    lazy = (
        full.select("i", "j", (F.col("p") / 2).alias("p"))
        .unionByName(all_states.select(F.col("s").alias("i"), F.col("s").alias("j"), F.lit(0.5).alias("p")))
        .groupBy("i", "j")
        .agg(F.sum("p").alias("p"))
    )

    power = stored(lazy, "power_0")
    for step in range(1, squarings + 1):
        a = power.select("i", F.col("j").alias("k"), F.col("p").alias("pa"))
        b = power.select(F.col("i").alias("k"), "j", F.col("p").alias("pb"))
        squared = stored(a.join(b, "k").groupBy("i", "j").agg(F.sum(F.col("pa") * F.col("pb")).alias("p")), f"power_{step}")
        if step <= unchecked:
            power = squared
            continue
        moved = (
            squared.alias("n")
            .join(power.alias("o"), ["i", "j"], "full")
            .agg(F.max(F.abs(F.coalesce(F.col("n.p"), F.lit(0.0)) - F.coalesce(F.col("o.p"), F.lit(0.0)))))
            .first()[0]
        )
        power = squared
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"the chain did not settle within {squarings} squarings")
    dist = (
        start.select(F.col("j").alias("i"), F.col("p").alias("p0"))
        .join(power, "i")
        .groupBy("j")
        .agg(F.sum(F.col("p0") * F.col("p")).alias("mass"))
        .where(F.col("j") != EXIT_STATE)
    )
    return dist.select(
        (F.col("j") / 1000).cast("int").alias("line"),
        (F.col("j") % 1000).cast("int").alias("station"),
        F.col("j").cast("int").alias("token"),
        (F.col("mass") / F.sum("mass").over(Window.partitionBy())).cast("double").alias("share"),
    )
