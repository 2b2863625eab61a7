"""Queries over the three wide exports of a data folder.

Each function takes a session and the folder holding the tables
(``train_numeric``, ``train_categorical``, ``train_date`` as Parquet) and
returns a lazy DataFrame.  None of them writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.functions import ticks
from routeseq.operators import analytics as an
from routeseq.operators import quality as q
from routeseq.operators import sequences as sq
from routeseq.operators import wide
from routeseq.sources.readers import read_table


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_date")


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time columns of the time export with their line, station and position."""
    return wide.column_catalog(spark, _dates(spark, data_dir))


def fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category export with missing categories replaced by ``UNK``."""
    return wide.fill_categorical(read_table(spark, data_dir, "train_categorical"), "UNK")


def route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least line, least and greatest station and event count of every time-export row."""
    return wide.route_keys(_dates(spark, data_dir))


def melt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded time stamp of the time export, with its column coordinates."""
    return wide.melt_events(_dates(spark, data_dir))


def merge_route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route keys from groups of 200 time columns, merged per unit."""
    return wide.merge_route_keys(_dates(spark, data_dir), 200)


def tick_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's first and last tick and the lead time between them in minutes."""
    return wide.tick_span(_dates(spark, data_dir))


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with at least one time stamp against all units of the time export."""
    return wide.event_coverage(wide.route_keys(_dates(spark, data_dir)))


def wide_event_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded time stamps across the time columns."""
    return wide.wide_event_total(_dates(spark, data_dir))


def any_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any time cell holds a fractional tick, which the event jobs lose."""
    return wide.any_fractional_tick(_dates(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw time export."""
    return q.null_profile(_dates(spark, data_dir), "train_date")


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value profiles of the three raw exports, stacked."""
    names = ["train_numeric", "train_categorical", "train_date"]
    return q.null_report({n: read_table(spark, data_dir, n) for n in names})


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that occur more than once in an export, with copies and distinct variants."""
    names = ["train_numeric", "train_categorical", "train_date"]
    parts = [q.duplicate_ids(read_table(spark, data_dir, n), n) for n in names]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units labelled both pass and fail."""
    return q.label_conflicts(read_table(spark, data_dir, "train_numeric"))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units missing from one or two of the three exports."""
    return q.orphan_ids(
        read_table(spark, data_dir, "train_numeric"),
        read_table(spark, data_dir, "train_categorical"),
        _dates(spark, data_dir),
    )


def numeric_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, mean, spread and range of every measurement column."""
    return an.numeric_feature_profile(read_table(spark, data_dir, "train_numeric"))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each category value occurs per column after the fill."""
    return an.category_value_counts(fill_categorical(spark, data_dir))


def dedupe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One failure label per unit of the measurement export."""
    return sq.dedupe_labels(read_table(spark, data_dir, "train_numeric"))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, events and failure rate per (line_key, station_last)."""
    keys = wide.route_keys(_dates(spark, data_dir))
    return an.route_summary(keys, dedupe_labels(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each keyed table ingest stores: those of the exports, since the time export has one row per unit."""
    names = ("train_numeric", "train_categorical", "train_date")
    return q.row_counts({n: read_table(spark, data_dir, n) for n in names})


# ---- the same results stated in DuckDB SQL over views named after the tables ----------

# Time-column catalog, cells and events of the time export.
DATE_EVENTS_CTE = r"""
WITH catalog AS (
  SELECT column_name AS col,
         CAST(regexp_extract(column_name, '^L(\d+)_S(\d+)_D(\d+)$', 1) AS INTEGER) AS line,
         CAST(regexp_extract(column_name, '^L(\d+)_S(\d+)_D(\d+)$', 2) AS INTEGER) AS station,
         CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INTEGER) AS col_ordinal
  FROM information_schema.columns
  WHERE table_name = 'train_date' AND regexp_full_match(column_name, 'L[0-9]+_S[0-9]+_D[0-9]+')
),
cells AS (
  UNPIVOT train_date ON COLUMNS('^L[0-9]+_S[0-9]+_D[0-9]+$') INTO NAME col VALUE v
),
events AS (
  SELECT c.Id, k.line, k.station, CAST(c.v AS BIGINT) AS tick, k.col_ordinal
  FROM cells c JOIN catalog k ON c.col = k.col
  WHERE NOT isnan(c.v) AND isfinite(c.v) AND c.v = trunc(c.v)
),
keys AS (
  SELECT d.Id,
         CAST(min(e.line) AS INTEGER) AS line_key,
         CAST(min(e.station) AS INTEGER) AS station_first,
         CAST(max(e.station) AS INTEGER) AS station_last,
         CAST(count(e.tick) AS INTEGER) AS n_events
  FROM train_date d LEFT JOIN events e ON d.Id = e.Id
  GROUP BY d.Id
),
labels AS (
  SELECT Id, CAST(max(Response) AS INTEGER) AS Response FROM train_numeric GROUP BY Id
)
"""

COLUMN_CATALOG_SQL = DATE_EVENTS_CTE + 'SELECT col AS "column", line, station, col_ordinal FROM catalog'

ROUTE_KEYS_SQL = DATE_EVENTS_CTE + "SELECT * FROM keys"

MERGE_ROUTE_KEYS_SQL = ROUTE_KEYS_SQL

MELT_EVENTS_SQL = DATE_EVENTS_CTE + "SELECT Id, line, station, tick, col_ordinal FROM events"

TICK_SPAN_SQL = DATE_EVENTS_CTE + """
SELECT d.Id, min(e.tick) AS first_tick, max(e.tick) AS last_tick,
       CAST((max(e.tick) - min(e.tick)) * 6 AS DOUBLE) AS span_min
FROM train_date d LEFT JOIN events e ON d.Id = e.Id
GROUP BY d.Id
"""

EVENT_COVERAGE_SQL = DATE_EVENTS_CTE + """
SELECT CAST(count(*) FILTER (WHERE n_events > 0) AS BIGINT) AS with_events, CAST(count(*) AS BIGINT) AS total
FROM keys
"""

WIDE_EVENT_TOTAL_SQL = DATE_EVENTS_CTE + "SELECT CAST(count(*) AS BIGINT) AS events FROM events"

ANY_VIOLATION_SQL = DATE_EVENTS_CTE + """
SELECT CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS found
FROM cells WHERE NOT isnan(v) AND isfinite(v) AND v <> trunc(v)
"""

# Missing cells per column of one table; NaN counts as missing in DOUBLE columns.
_PROFILE = """
SELECT '{name}' AS dataset, col AS "column",
       CAST(count(*) FILTER (WHERE v IS NULL{nan}) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE v IS NULL{nan}) AS DOUBLE) / count(*) AS null_frac,
       CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT COLUMNS(*)::{cast} FROM {name}) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
GROUP BY col
"""

NULL_PROFILE_SQL = _PROFILE.format(name="train_date", nan=" OR isnan(v)", cast="DOUBLE")

NULL_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _PROFILE.format(name="train_numeric", nan=" OR isnan(v)", cast="DOUBLE"),
        _PROFILE.format(name="train_categorical", nan="", cast="VARCHAR"),
        _PROFILE.format(name="train_date", nan=" OR isnan(v)", cast="DOUBLE"),
    ]
)

_DUPLICATES = """
SELECT '{name}' AS dataset, Id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL)
GROUP BY Id HAVING sum(n) > 1
"""

DUPLICATE_IDS_SQL = "\nUNION ALL\n".join(
    _DUPLICATES.format(name=n) for n in ("train_numeric", "train_categorical", "train_date")
)

LABEL_CONFLICTS_SQL = """
SELECT Id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Response = 1) AS BIGINT) AS positives
FROM train_numeric GROUP BY Id HAVING min(Response) = 0 AND max(Response) = 1
"""

ORPHAN_IDS_SQL = """
SELECT Id, bool_or(src = 'n') AS in_numeric, bool_or(src = 'c') AS in_categorical, bool_or(src = 'd') AS in_date
FROM (SELECT Id, 'n' AS src FROM train_numeric UNION ALL SELECT Id, 'c' FROM train_categorical
      UNION ALL SELECT Id, 'd' FROM train_date)
GROUP BY Id HAVING NOT (bool_or(src = 'n') AND bool_or(src = 'c') AND bool_or(src = 'd'))
"""

NUMERIC_FEATURE_PROFILE_SQL = r"""
SELECT col AS "column",
       CAST(regexp_extract(col, '^L(\d+)_S(\d+)_F(\d+)$', 1) AS INTEGER) AS line,
       CAST(regexp_extract(col, '^L(\d+)_S(\d+)_F(\d+)$', 2) AS INTEGER) AS station,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS present,
       avg(v) FILTER (WHERE ok) AS mean,
       stddev_samp(v) FILTER (WHERE ok) AS stddev,
       min(v) FILTER (WHERE ok) AS min,
       max(v) FILTER (WHERE ok) AS max
FROM (SELECT col, v, v IS NOT NULL AND NOT isnan(v) AS ok
      FROM (SELECT COLUMNS('^L[0-9]+_S[0-9]+_F[0-9]+$') FROM train_numeric)
           UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*))))
GROUP BY col
"""

CATEGORY_VALUE_COUNTS_SQL = """
SELECT col AS "column", coalesce(v, 'UNK') AS value, CAST(count(*) AS BIGINT) AS units
FROM (SELECT * EXCLUDE (Id) FROM train_categorical) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
GROUP BY ALL
"""

FILL_CATEGORICAL_SQL = "SELECT Id, coalesce(COLUMNS(* EXCLUDE (Id)), 'UNK') FROM train_categorical"

DEDUPE_LABELS_SQL = "SELECT Id, CAST(max(Response) AS INTEGER) AS Response FROM train_numeric GROUP BY Id"

ROUTE_SUMMARY_SQL = DATE_EVENTS_CTE + """
SELECT k.line_key, k.station_last, CAST(count(*) AS BIGINT) AS units,
       CAST(coalesce(sum(k.n_events), 0) AS BIGINT) AS events,
       CAST(count(l.Response) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE l.Response = 1) AS BIGINT) AS failures,
       CASE WHEN count(l.Response) > 0
            THEN count(*) FILTER (WHERE l.Response = 1) / count(l.Response) END AS failure_rate
FROM keys k LEFT JOIN labels l ON k.Id = l.Id
GROUP BY k.line_key, k.station_last
"""

ROW_COUNTS_SQL = """
SELECT 'train_numeric' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM train_numeric
UNION ALL SELECT 'train_categorical', CAST(count(*) AS BIGINT) FROM train_categorical
UNION ALL SELECT 'train_date', CAST(count(*) AS BIGINT) FROM train_date
"""


def line_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units entering and leaving each line per relative day of the time export."""
    spans = wide.melt_events(read_table(spark, data_dir, "train_date")).groupBy("Id", "line").agg(F.min("tick").alias("first"), F.max("tick").alias("last"))
    # Position 0 is the tick of entry, position 1 that of leaving.
    moves = spans.select("line", F.posexplode(F.array("first", "last")).alias("way", "tick"))
    day = (ticks.minutes(F.col("tick")) / 1440).cast("long")
    return moves.groupBy("line", day.alias("day")).agg(F.count_if(F.col("way") == 0).alias("entered"), F.count_if(F.col("way") == 1).alias("left"))


LINE_THROUGHPUT_SQL = DATE_EVENTS_CTE + """,
spans AS (SELECT Id, line, min(tick) AS a, max(tick) AS b FROM events GROUP BY Id, line),
moves AS (SELECT line, trunc(a * 6 / 1440) AS day, 1 AS e, 0 AS l FROM spans UNION ALL SELECT line, trunc(b * 6 / 1440), 0, 1 FROM spans)
SELECT line, CAST(day AS BIGINT) AS day, CAST(sum(e) AS BIGINT) AS entered, CAST(sum(l) AS BIGINT) AS "left" FROM moves GROUP BY line, day
"""
