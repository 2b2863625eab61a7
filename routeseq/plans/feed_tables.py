"""Queries over the station event feed of a data folder.

The feed holds one row per recorded time stamp and may carry one unit with a
large share of all rows, repeated rows and late rows.  Full rankings use the
skew-safe :func:`routeseq.operators.events.rank_events`; queries that need
only each unit's first T events use the map-side row-number limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeseq.functions import ticks as tk
from routeseq.functions import tokens as tok
from routeseq.functions.ticks import MINUTES_PER_TICK
from routeseq.functions.tokens import DEFAULT_T
from routeseq.operators import analytics as an
from routeseq.operators import events as ev
from routeseq.operators import sequences as sq
from routeseq.operators import wide
from routeseq.operators.ordering import tasks_for
from routeseq.plans.wide_tables import DATE_EVENTS_CTE
from routeseq.sources.paths import fresh_dir
from routeseq.sources.readers import read_table

ID = "Id"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_feed")


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a line, a station and a tick, repeats kept."""
    return ev.usable_events(_feed(spark, data_dir)).select(*ev.EVENT_COLUMNS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows as token and minute columns."""
    return ev.project_feed(_feed(spark, data_dir))


def union_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melted time-export events stacked with usable feed rows, tagged by source."""
    melted = wide.melt_events(read_table(spark, data_dir, "train_date"))
    return ev.union_events(melted, filter_rows(spark, data_dir))


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rank_events(filter_rows(spark, data_dir))


def rank_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable feed event numbered 1..n per unit in time order."""
    return _ranked(spark, data_dir).select(*ev.EVENT_COLUMNS, "rank")


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the unit's previous feed event."""
    enriched = ev.enrich(_ranked(spark, data_dir), MINUTES_PER_TICK)
    return enriched.select(ID, "rank", "tick", "dt_min")


def station_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each feed event is at another station than the unit's previous one."""
    enriched = ev.enrich(_ranked(spark, data_dir), MINUTES_PER_TICK)
    return enriched.select(ID, "rank", "station", "is_jump")


def _distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).select("tick").where(F.col("tick").isNotNull()).distinct()


def tick_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the relative day of every distinct feed tick."""
    return _distinct_ticks(spark, data_dir).select("tick", tk.tick_hour(F.col("tick")).alias("hour"))


def tick_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative weekday of every distinct feed tick."""
    return _distinct_ticks(spark, data_dir).select("tick", tk.tick_day_of_week(F.col("tick")).alias("dow"))


def work_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and work shift of every distinct feed tick."""
    hours = tick_hour(spark, data_dir)
    return hours.select("tick", "hour", tk.work_shift(F.col("hour")).alias("shift"))


def station_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer token of every (line, station) pair in the feed."""
    pairs = (
        _feed(spark, data_dir)
        .select("line", "station")
        .where(F.col("line").isNotNull() & F.col("station").isNotNull())
        .distinct()
    )
    return pairs.select("line", "station", tok.station_token(F.col("line"), F.col("station")).alias("token"))


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's earliest 128 feed events."""
    head = ev.first_events(filter_rows(spark, data_dir), DEFAULT_T)
    return head.select(ID, "rank", "line", "station", "tick")


def clip_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's first 128 feed tokens, padded with zeros to 128."""
    event = F.struct("rank", tok.station_token(F.col("line"), F.col("station")).alias("token"))
    lists = ev.first_events(filter_rows(spark, data_dir), DEFAULT_T).groupBy(ID).agg(F.array_sort(F.collect_list(event)).alias("ev"))
    return lists.select(ID, tok.clip_pad(F.col("ev.token"), DEFAULT_T, 0).alias("tokens"))


def sequence_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's feed event count, clipped length and truncation flag."""
    counts = filter_rows(spark, data_dir).groupBy(ID).agg(F.count(F.lit(1)).cast("long").alias("length_orig"))
    length, truncated = tok.sequence_length(F.col("length_orig"), DEFAULT_T)
    return counts.select(ID, "length_orig", length.alias("length"), truncated.alias("truncated"))


def padding_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's 128-long validity mask over its feed events."""
    lengths = sequence_length(spark, data_dir)
    return lengths.select(ID, tok.padding_mask(F.col("length"), DEFAULT_T).alias("mask"))


def busiest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 units with the most usable feed events."""
    return an.busiest_entities(filter_rows(spark, data_dir), 20)


def station_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive stations of the feed, with units and mean wait."""
    usable = filter_rows(spark, data_dir)
    tasks = tasks_for(usable)
    return an.station_transitions(ev.rank_events(usable, tasks), tasks=tasks)


def rework_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that come back to a station after leaving it, with the number of returns."""
    usable = filter_rows(spark, data_dir)
    tasks = tasks_for(usable)
    return an.rework_revisits(ev.rank_events(usable, tasks), tasks)


def station_flow_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of flow per station of the feed's transition chain."""
    return an.station_flow_stationary(an.station_flows(_ranked(spark, data_dir)), fresh_dir(spark, "station_flow"))


def feed_sequences_lazy(spark: SparkSession, data_dir: str, T: int = DEFAULT_T) -> DataFrame:
    """Labelled sequences of the feed as a lazy plan (the stored job writes the same rows)."""
    usable = filter_rows(spark, data_dir)
    head = ev.first_events(usable, T)
    counts = usable.groupBy(ID).agg(F.count(F.lit(1)).alias("length_orig"))
    packed = sq.pack_sequences(head, T, MINUTES_PER_TICK, counts=counts)
    labels = sq.dedupe_labels(read_table(spark, data_dir, "train_numeric"))
    return sq.attach_labels(packed, labels).select(*sq.LABELLED_COLUMNS)


# ---- the same results stated in DuckDB SQL over views named after the tables ----------

# Usable feed rows, ranked per unit with their predecessor.
FEED_RANKED_CTE = """
WITH usable AS (
  SELECT Id, line, station, tick, col_ordinal FROM event_feed
  WHERE line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank,
         lag(tick) OVER w AS prev_tick, lag(line) OVER w AS prev_line, lag(station) OVER w AS prev_station
  FROM usable
  WINDOW w AS (PARTITION BY Id ORDER BY tick, line, station, col_ordinal)
)
"""

FILTER_ROWS_SQL = FEED_RANKED_CTE + "SELECT Id, line, station, tick, col_ordinal FROM usable"

PROJECT_COLUMNS_SQL = """
SELECT Id, CAST(line * 1000 + station AS INTEGER) AS token, CAST(tick * 6 AS BIGINT) AS minute, col_ordinal
FROM event_feed
"""

RANK_EVENTS_SQL = FEED_RANKED_CTE + "SELECT Id, line, station, tick, col_ordinal, rank FROM ranked"

EVENT_GAPS_SQL = FEED_RANKED_CTE + """
SELECT Id, rank, tick, CAST(coalesce(tick - prev_tick, 0) * 6 AS DOUBLE) AS dt_min FROM ranked
"""

STATION_JUMPS_SQL = FEED_RANKED_CTE + """
SELECT Id, rank, station, CAST(station <> prev_station AS INTEGER) AS is_jump FROM ranked
"""

TICK_HOUR_SQL = """
SELECT DISTINCT tick, CAST((tick * 6 // 60) % 24 AS INTEGER) AS hour FROM event_feed WHERE tick IS NOT NULL
"""

TICK_DAY_OF_WEEK_SQL = """
SELECT DISTINCT tick, CAST((tick * 6 // 1440) % 7 AS INTEGER) AS dow FROM event_feed WHERE tick IS NOT NULL
"""

WORK_SHIFT_SQL = """
SELECT tick, hour,
       CASE WHEN hour >= 22 OR hour < 6 THEN 'night' WHEN hour >= 6 AND hour < 14 THEN 'early' ELSE 'late' END AS shift
FROM (SELECT DISTINCT tick, CAST((tick * 6 // 60) % 24 AS INTEGER) AS hour FROM event_feed WHERE tick IS NOT NULL)
"""

STATION_TOKEN_SQL = """
SELECT DISTINCT line, station, CAST(line * 1000 + station AS INTEGER) AS token
FROM event_feed WHERE line IS NOT NULL AND station IS NOT NULL
"""

FIRST_EVENTS_SQL = FEED_RANKED_CTE + "SELECT Id, rank, line, station, tick FROM ranked WHERE rank <= 128"

SEQUENCE_LENGTH_SQL = FEED_RANKED_CTE + """
SELECT Id, CAST(count(*) AS BIGINT) AS length_orig, CAST(least(count(*), 128) AS INTEGER) AS length,
       CAST(count(*) > 128 AS INTEGER) AS truncated
FROM usable GROUP BY Id
"""

BUSIEST_ENTITIES_SQL = FEED_RANKED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, Id) AS INTEGER) AS position, Id, events
FROM (SELECT Id, CAST(count(*) AS BIGINT) AS events FROM usable GROUP BY Id)
ORDER BY events DESC, Id LIMIT 20
"""

STATION_TRANSITIONS_SQL = FEED_RANKED_CTE + """
SELECT CAST(prev_line * 1000 + prev_station AS INTEGER) AS from_token,
       CAST(line * 1000 + station AS INTEGER) AS to_token,
       CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT Id) AS BIGINT) AS units,
       avg((tick - prev_tick) * 6.0) AS mean_dt_min
FROM ranked WHERE rank > 1
GROUP BY ALL
"""

REWORK_REVISITS_SQL = FEED_RANKED_CTE + """
SELECT Id, line, station, CAST(count(*) - 1 AS BIGINT) AS returns
FROM ranked
WHERE prev_line IS NULL OR prev_line <> line OR prev_station <> station
GROUP BY Id, line, station HAVING count(*) > 1
"""

UNION_EVENTS_SQL = DATE_EVENTS_CTE + """,
usable AS (
  SELECT Id, line, station, tick, col_ordinal FROM event_feed
  WHERE line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL
)
SELECT Id, line, station, tick, col_ordinal, 'train_date' AS source FROM events
UNION ALL
SELECT Id, line, station, tick, col_ordinal, 'event_feed' AS source FROM usable
"""

# Packed sequences of the feed with DuckDB lists (array results are compared in tests).
FEED_SEQUENCES_SQL = FEED_RANKED_CTE + """
SELECT r.Id, CAST(count(*) AS BIGINT) AS length_orig,
       CAST(least(count(*), 128) AS INTEGER) AS length,
       CAST(count(*) > 128 AS INTEGER) AS truncated,
       list_resize(list(CAST(r.line * 1000 + r.station AS INTEGER) ORDER BY r.rank) FILTER (WHERE r.rank <= 128), 128, 0)
         AS tokens,
       list_resize(list(CAST(coalesce(r.tick - r.prev_tick, 0) * 6 AS DOUBLE) ORDER BY r.rank)
         FILTER (WHERE r.rank <= 128), 128, 0.0) AS dt,
       list_resize(list(CAST((r.tick * 6 // 60) % 24 AS INTEGER) ORDER BY r.rank) FILTER (WHERE r.rank <= 128), 128, 0)
         AS hour,
       list_resize(list_resize([1], least(count(*), 128), 1), 128, 0) AS mask,
       sha256(string_agg(CAST(r.line * 1000 + r.station AS VARCHAR), '-' ORDER BY r.rank) FILTER (WHERE r.rank <= 128))
         AS path_id,
       any_value(l.Response) AS Response
FROM ranked r LEFT JOIN (SELECT Id, CAST(max(Response) AS INTEGER) AS Response FROM train_numeric GROUP BY Id) l
  ON r.Id = l.Id
GROUP BY r.Id
"""

CLIP_PAD_SQL = FEED_RANKED_CTE + """
SELECT Id, list_resize(list(CAST(line * 1000 + station AS INTEGER) ORDER BY rank) FILTER (WHERE rank <= 128), 128, 0)
  AS tokens
FROM ranked GROUP BY Id
"""

PADDING_MASK_SQL = FEED_RANKED_CTE + """
SELECT Id, list_resize(list_resize([1], least(count(*), 128), 1), 128, 0) AS mask FROM usable GROUP BY Id
"""


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long units spend at each station between their first and last feed event there, in minutes.

    Quantiles are exact: the least dwell that the wanted share of units does not exceed.
    """
    stays = filter_rows(spark, data_dir).groupBy(ID, "line", "station").agg((F.max("tick") - F.min("tick")).alias("ticks"))
    # Dwells are whole ticks, so a station has few different ones however many units pass it.
    sizes = stays.groupBy("line", "station", "ticks").agg(F.count("*").alias("n"))
    station = Window.partitionBy("line", "station")
    ranked = sizes.withColumns({"upto": F.sum("n").over(station.orderBy("ticks")), "units": F.sum("n").over(station)})

    def quantile(percent: int):
        reached = F.col("upto") * 100 >= F.col("units") * percent
        return (F.min(F.when(reached, F.col("ticks"))) * MINUTES_PER_TICK).cast("double").alias(f"q{percent}_min")

    return ranked.groupBy("line", "station").agg(
        F.sum("n").alias("units"),
        (F.sum(F.col("ticks") * F.col("n")) * MINUTES_PER_TICK / F.sum("n")).alias("mean_min"),
        *(quantile(p) for p in (50, 90, 99)),
        (F.max("ticks") * MINUTES_PER_TICK).cast("double").alias("max_min"),
    )


STATION_DWELL_TIMES_SQL = """
WITH stays AS (
  SELECT Id, line, station, (max(tick) - min(tick)) * 6 AS dwell FROM event_feed
  WHERE line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY line, station ORDER BY dwell) AS place, count(*) OVER (PARTITION BY line, station) AS n FROM stays
)
SELECT line, station, count(*) AS units, avg(dwell) AS mean_min,
       CAST(min(dwell) FILTER (WHERE place * 100 >= 50 * n) AS DOUBLE) AS q50_min,
       CAST(min(dwell) FILTER (WHERE place * 100 >= 90 * n) AS DOUBLE) AS q90_min,
       CAST(min(dwell) FILTER (WHERE place * 100 >= 99 * n) AS DOUBLE) AS q99_min,
       CAST(max(dwell) AS DOUBLE) AS max_min
FROM placed GROUP BY line, station
"""


def feed_vs_export_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit, the events that feed and time export share and those that only one of them has."""
    feed = filter_rows(spark, data_dir).groupBy(*ev.EVENT_COLUMNS).agg(F.lit(1).alias("fed"), F.lit(0).alias("exported"))
    export = wide.melt_events(read_table(spark, data_dir, "train_date")).select(*ev.EVENT_COLUMNS, F.lit(0).alias("fed"), F.lit(1).alias("exported"))
    events = feed.unionByName(export).groupBy(*ev.EVENT_COLUMNS).agg(F.max("fed").alias("fed"), F.sum("exported").alias("exported"))
    return events.groupBy(ID).agg(
        F.sum(F.when(F.col("fed") == 1, F.col("exported")).otherwise(0)).alias("matched"),
        F.count_if((F.col("fed") == 1) & (F.col("exported") == 0)).alias("feed_only"),
        F.sum(F.when(F.col("fed") == 0, F.col("exported")).otherwise(0)).alias("export_only"),
    )


FEED_VS_EXPORT_AGREEMENT_SQL = DATE_EVENTS_CTE + """,
fed AS (
  SELECT DISTINCT Id, line, station, tick, col_ordinal FROM event_feed
  WHERE line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL
)
SELECT coalesce(f.Id, e.Id) AS Id,
       count(*) FILTER (WHERE f.Id IS NOT NULL AND e.Id IS NOT NULL) AS matched,
       count(*) FILTER (WHERE e.Id IS NULL) AS feed_only,
       count(*) FILTER (WHERE f.Id IS NULL) AS export_only
FROM fed f FULL JOIN events e
  ON f.Id = e.Id AND f.line = e.line AND f.station = e.station AND f.tick = e.tick AND f.col_ordinal = e.col_ordinal
GROUP BY 1
"""
