"""Queries on how units move through the line, what was measured on them and which of them fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeseq.operators import measurements as ms
from routeseq.operators import outcomes as oc
from routeseq.operators import visits as vs
from routeseq.operators import wide
from routeseq.operators.events import usable_events
from routeseq.operators.sequences import dedupe_labels
from routeseq.plans import jobs
from routeseq.plans.feed_tables import FEED_RANKED_CTE
from routeseq.plans.wide_tables import DATE_EVENTS_CTE
from routeseq.sources.paths import fresh_dir
from routeseq.sources.readers import read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.station_visits(usable_events(read_table(spark, data_dir, "event_feed")))


def _spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.unit_spans(wide.melt_events(read_table(spark, data_dir, "train_date")))


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_labels(read_table(spark, data_dir, "train_numeric"))


def station_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each unit arrived at a station, when it left and how long it had waited; stored and read back."""
    return jobs.station_visits(spark, read_table(spark, data_dir, "event_feed"), f"{fresh_dir(spark, 'station_visits')}/visits").output


def station_visits_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, how many feed visits lack their stamp in the time export."""
    dates = read_table(spark, data_dir, "train_date")
    return vs.visit_quality(station_visits(spark, data_dir), wide.melt_events(dates), dates)


def units_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many units wait for or stand at each station, for every hour in which that changes."""
    return vs.units_in_progress(_visits(spark, data_dir))


def throughput_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a station's throughput changed lastingly, and its level between them."""
    return oc.throughput_shifts(vs.throughput(usable_events(read_table(spark, data_dir, "event_feed"))))


def timed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured value with the tick at which it was taken; stored and read back."""
    numeric, dates = (read_table(spark, data_dir, t) for t in ("train_numeric", "train_date"))
    return jobs.timed_measurements(spark, numeric, dates, f"{fresh_dir(spark, 'timed_measurements')}/series", partitions=None).output


def out_of_control_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a measurement's mean left its three-sigma limits."""
    return ms.out_of_control_days(ms.timed_measurements(*(read_table(spark, data_dir, t) for t in ("train_numeric", "train_date"))))


def failure_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each measurement alone tells failed units from passed ones."""
    return ms.failure_drivers(read_table(spark, data_dir, "train_numeric"), _labels(spark, data_dir))


def recent_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure rate of the seven days before each unit started."""
    return oc.recent_failure_rate(_spans(spark, data_dir), _labels(spark, data_dir))


def lead_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, the share of units still unfinished after each lead time."""
    return oc.lead_time_survival(_spans(spark, data_dir), _labels(spark, data_dir))


# ---- the same results, stated in SQL -------------------------------------------------

VISITS_CTE = FEED_RANKED_CTE + """,
marked AS (
  SELECT *, sum(CASE WHEN prev_line = line AND prev_station = station THEN 0 ELSE 1 END)
              OVER (PARTITION BY Id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS visit
  FROM ranked
),
runs AS (
  SELECT Id, CAST(visit AS INTEGER) AS visit, line, station, min(tick) AS arrive_tick, max(tick) AS leave_tick, count(*) AS events
  FROM marked GROUP BY ALL
),
visits AS (
  SELECT *, lag(leave_tick) OVER (PARTITION BY Id ORDER BY visit) AS left_before FROM runs
)
"""

STATION_VISITS_SQL = VISITS_CTE + """
SELECT Id, visit, line, station, arrive_tick, leave_tick, events, CAST(coalesce(arrive_tick - left_before, 0) * 6 AS DOUBLE) AS wait_min
FROM visits
"""

STATION_VISITS_QUALITY_SQL = VISITS_CTE + DATE_EVENTS_CTE.replace("\nWITH catalog", ", catalog", 1) + """,
checked AS (
  SELECT line, station, Id NOT IN (SELECT Id FROM train_date) AS unknown,
         EXISTS (SELECT 1 FROM events e WHERE e.Id = v.Id AND e.line = v.line AND e.station = v.station
                   AND e.tick BETWEEN v.arrive_tick - 3 AND v.leave_tick + 3) AS matched
  FROM visits v
),
counted AS (
  SELECT line, station, count(*) AS visits, count(*) FILTER (WHERE unknown) AS unknown,
         count(*) FILTER (WHERE NOT unknown AND NOT matched) AS missing
  FROM checked GROUP BY line, station
)
SELECT *, CASE WHEN visits > unknown THEN missing / (visits - unknown) END AS missing_share FROM counted
"""

# Levels tick by tick: every stay is written out, which only small tables allow.
UNITS_IN_PROGRESS_SQL = VISITS_CTE + """,
stays AS (
  SELECT line, station, coalesce(left_before + 1, arrive_tick) AS since, leave_tick AS until FROM visits
),
present AS (
  SELECT line, station, tick, count(*) AS level
  FROM (SELECT line, station, unnest(range(since, until + 1)) AS tick FROM stays) GROUP BY ALL
),
ticks AS (
  SELECT line, station, unnest(range(min(since), max(until) + 2)) AS tick FROM stays GROUP BY line, station
),
levels AS (
  SELECT t.line, t.station, t.tick, CAST(floor(t.tick / 10) AS BIGINT) AS hour, coalesce(p.level, 0) AS level
  FROM ticks t LEFT JOIN present p ON t.line = p.line AND t.station = p.station AND t.tick = p.tick
),
compared AS (
  SELECT *, level <> lag(level, 1, 0) OVER (PARTITION BY line, station ORDER BY tick) AS changed FROM levels
)
SELECT line, station, hour, CAST(max(level) AS BIGINT) AS peak, CAST(max_by(level, tick) AS BIGINT) AS at_end
FROM compared GROUP BY line, station, hour HAVING bool_or(changed)
"""

TIMED_CTE = DATE_EVENTS_CTE + r""",
measured AS (
  SELECT Id, col, max(v) AS value,
         CAST(regexp_extract(col, 'L(\d+)_S(\d+)_F(\d+)', 1) AS INTEGER) AS line,
         CAST(regexp_extract(col, 'L(\d+)_S(\d+)_F(\d+)', 2) AS INTEGER) AS station,
         CAST(regexp_extract(col, 'L(\d+)_S(\d+)_F(\d+)', 3) AS INTEGER) AS n
  FROM (UNPIVOT train_numeric ON COLUMNS('^L[0-9]+_S[0-9]+_F[0-9]+$') INTO NAME col VALUE v)
  WHERE NOT isnan(v) GROUP BY Id, col
),
timed AS (
  SELECT m.Id, m.col AS "column", m.line, m.station, e.tick, m.value
  FROM measured m
  LEFT JOIN catalog c ON c.col = format('L{}_S{}_D{}', m.line, m.station, m.n + 1)
  LEFT JOIN events e ON e.Id = m.Id AND e.col_ordinal = c.col_ordinal
)
"""

TIMED_MEASUREMENTS_SQL = TIMED_CTE + "SELECT * FROM timed"

OUT_OF_CONTROL_DAYS_SQL = TIMED_CTE + """,
usable AS (SELECT *, tick * 6 // 1440 AS day FROM timed WHERE tick IS NOT NULL AND isfinite(value)),
wholes AS (SELECT "column", avg(value) AS m, stddev_samp(value) AS s FROM usable GROUP BY "column"),
days AS (SELECT "column", day, count(*) AS n, avg(value) AS mean FROM usable GROUP BY "column", day),
limits AS (
  SELECT "column", day, n, mean, m - 3 * s / sqrt(n) AS lower, m + 3 * s / sqrt(n) AS upper FROM days JOIN wholes USING ("column")
)
SELECT * FROM limits WHERE mean < lower - 1e-9 OR mean > upper + 1e-9
"""

# Every pair of a failed and a passed unit is compared, which only small tables allow.
FAILURE_DRIVERS_SQL = TIMED_CTE + """,
valued AS (SELECT m.col, m.value, l.Response FROM measured m JOIN labels l ON m.Id = l.Id WHERE l.Response IS NOT NULL),
counts AS (SELECT col, count(*) FILTER (WHERE Response = 1) AS failed, count(*) FILTER (WHERE Response = 0) AS passed FROM valued GROUP BY col),
pairs AS (
  SELECT f.col, avg(CASE WHEN f.value > p.value THEN 1.0 WHEN f.value = p.value THEN 0.5 ELSE 0.0 END) AS separation
  FROM valued f JOIN valued p ON f.col = p.col WHERE f.Response = 1 AND p.Response = 0 GROUP BY f.col
)
SELECT c.column_name AS "column", coalesce(failed, 0) AS failed, coalesce(passed, 0) AS passed, separation
FROM information_schema.columns c LEFT JOIN counts n ON n.col = c.column_name LEFT JOIN pairs p ON p.col = c.column_name
WHERE c.table_name = 'train_numeric' AND regexp_full_match(c.column_name, 'L[0-9]+_S[0-9]+_F[0-9]+')
"""

SPANS_CTE = DATE_EVENTS_CTE + """,
spans AS (
  SELECT e.Id, min(tick) AS first_tick, max(tick) AS last_tick, any_value(Response) AS Response
  FROM events e LEFT JOIN labels l ON l.Id = e.Id GROUP BY e.Id
)
"""

RECENT_FAILURE_RATE_SQL = SPANS_CTE + """
SELECT u.Id, u.first_tick, count(f.Response) AS finished, CAST(coalesce(sum(f.Response), 0) AS BIGINT) AS failures,
       CASE WHEN count(f.Response) > 0 THEN sum(f.Response) / count(f.Response) END AS failure_rate
FROM spans u LEFT JOIN spans f ON f.last_tick >= u.first_tick - 1680 AND f.last_tick < u.first_tick
GROUP BY u.Id, u.first_tick
"""

LEAD_TIME_SURVIVAL_SQL = SPANS_CTE + """,
units AS (
  SELECT line_key, station_last, CAST((last_tick - first_tick) * 6 AS DOUBLE) AS lead_min, Response FROM spans s JOIN keys k ON k.Id = s.Id
),
steps AS (
  SELECT d.line_key, d.station_last, d.lead_min, count(*) AS at_risk,
         count(*) FILTER (WHERE u.lead_min = d.lead_min AND u.Response IS NOT NULL) AS finished
  FROM (SELECT DISTINCT line_key, station_last, lead_min FROM units WHERE Response IS NOT NULL) d
  JOIN units u ON u.line_key = d.line_key AND u.station_last = d.station_last AND u.lead_min >= d.lead_min
  GROUP BY ALL
)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY line_key, station_last ORDER BY lead_min) AS open_share FROM steps
"""
