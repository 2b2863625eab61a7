"""Queries that run the stored jobs or writers and return what was stored.

Each call writes below a fresh folder under the session's checkpoint folder
(see :mod:`routeseq.sources.paths`), so runs never touch each other's output.
Queries that only need a job's rows, not its files, use the lazy chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeseq.functions.names import date_columns
from routeseq.functions.tokens import DEFAULT_T, path_id as path_id_col, station_token
from routeseq.operators import analytics as an
from routeseq.operators import classifier as clf
from routeseq.operators import quality as q
from routeseq.operators import sequences as sq
from routeseq.plans import chains, jobs
from routeseq.plans.wide_tables import DATE_EVENTS_CTE
from routeseq.sources import readers, writers
from routeseq.sources.paths import fresh_dir
from routeseq.sources.readers import read_table

ID = "Id"
T = DEFAULT_T
REPORT_COLUMNS = ["dataset", "column", "null_count", "null_frac", "row_count"]


def _exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return jobs.load_exports(spark, data_dir)


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_date")


def _numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_numeric")


# ---- the four jobs and their chain -------------------------------------------------


def ingest_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest into a fresh lake; return the null report as written."""
    out = fresh_dir(spark, "ingest_lake")
    res = jobs.ingest_lake(spark, _exports(spark, data_dir), f"{out}/lake", f"{out}/reports/null_map.csv",
                           f"{out}/metrics")
    return res.output


def _event_log_job(spark: SparkSession, data_dir: str, out: str) -> jobs.JobResult:
    return jobs.build_event_log(spark, _dates(spark, data_dir), f"{out}/events_long", partitions=None)


def _enrich_job(spark: SparkSession, data_dir: str, out: str) -> tuple[jobs.JobResult, jobs.JobResult]:
    log = _event_log_job(spark, data_dir, out)
    return log, jobs.enrich_events(spark, f"{out}/events_long", f"{out}/events_long_enriched", partitions=None)


def _pack_job(spark: SparkSession, data_dir: str, out: str) -> jobs.JobResult:
    _enrich_job(spark, data_dir, out)
    return jobs.pack_sequences(spark, f"{out}/events_long_enriched", _numeric(spark, data_dir),
                               f"{out}/sequences_T{T}", T, partitions=None)


def build_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt, rank and store the event log; return the stored log."""
    return _event_log_job(spark, data_dir, fresh_dir(spark, "build_event_log")).output


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log, then the enriched log; return the stored enriched log."""
    return _enrich_job(spark, data_dir, fresh_dir(spark, "enrich_events"))[1].output


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store event log, enriched log and labelled sequences; return the stored sequences."""
    return _pack_job(spark, data_dir, fresh_dir(spark, "pack_sequences")).output


def sequences_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, event log, enrichment and packing chained through storage; the sequences."""
    run = jobs.sequences_from_wide(spark, _exports(spark, data_dir), fresh_dir(spark, "sequences_from_wide"),
                                   T, partitions=None)
    return run.sequences


def feed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sequences straight from the event feed, stored; the stored sequences."""
    out = fresh_dir(spark, "feed_sequences")
    res = jobs.feed_sequences(spark, read_table(spark, data_dir, "event_feed"), _numeric(spark, data_dir),
                              f"{out}/sequences_T{T}", T, partitions=None)
    return res.output


# ---- checks on stored outputs --------------------------------------------------------


def check_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored event log rows against the time export's event cells."""
    return _event_log_job(spark, data_dir, fresh_dir(spark, "check_event_count")).checks["check_event_count"]


def check_tick_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decreasing ticks along the ranks of the stored event log."""
    return _event_log_job(spark, data_dir, fresh_dir(spark, "check_tick_order")).checks["check_tick_order"]


def check_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative gaps in the stored enriched log."""
    return _enrich_job(spark, data_dir, fresh_dir(spark, "check_gaps"))[1].checks["check_gaps"]


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored event log against the stored enriched log."""
    return _enrich_job(spark, data_dir, fresh_dir(spark, "check_row_count"))[1].checks["check_row_count"]


def check_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrays of the stored sequences that are not T long."""
    return _pack_job(spark, data_dir, fresh_dir(spark, "check_array_lengths")).checks["check_array_lengths"]


def sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, truncation and mean length of the stored sequences."""
    return _pack_job(spark, data_dir, fresh_dir(spark, "sequence_summary")).checks["sequence_summary"]


# ---- writers and readers -----------------------------------------------------------


def _in_file_order(df: DataFrame) -> DataFrame:
    """Number the rows of a small single-file table in file order."""
    numbered = df.withColumn("_seq", F.monotonically_increasing_id())
    return numbered.withColumn("position", F.row_number().over(Window.orderBy("_seq")).cast("int")).drop("_seq")


def sort_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest null report, numbered by dataset, descending missing share, column."""
    return q.sort_null_report(chains.ingest_null_report(_exports(spark, data_dir)))


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingest null report as one sorted CSV file and read it back in file order."""
    out = f"{fresh_dir(spark, 'write_csv_report')}/null_map.csv"
    writers.write_csv_report(chains.ingest_null_report(_exports(spark, data_dir)), out)
    back = spark.read.option("header", "true").schema(jobs.REPORT_SCHEMA).csv(out)
    return _in_file_order(back).select("position", *REPORT_COLUMNS)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one ingest run's parameters and row counts; the stored rows."""
    out = f"{fresh_dir(spark, 'run_metrics')}/metrics"
    # Keying adds no rows: the time export has one row per unit.
    counts = q.row_counts(_exports(spark, data_dir))
    params = {"format": "parquet", "compression": "zstd", "shuffle_partitions": "256", "categorical_fill": "UNK"}
    writers.append_run_metrics(
        writers.run_metrics_rows(spark, "routeseq_ingest", "env_ingest", params, counts), out
    )
    return writers.read_run_metrics(spark, out)


def _stored_keyed(spark: SparkSession, data_dir: str, name: str, label: str) -> str:
    path = f"{fresh_dir(spark, label)}/lake/parquet/{name}"
    writers.write_lake(chains.keyed_exports(_exports(spark, data_dir))[name], path)
    return path


def write_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed time table to the lake; rows and events per stored partition."""
    path = _stored_keyed(spark, data_dir, "train_date", "write_lake")
    back = spark.read.parquet(path)
    return back.groupBy(F.col("line_key").cast("int").alias("line_key"),
                        F.col("station_last").cast("int").alias("station_last")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events"),
    )


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, label and partition keys read back from the stored keyed measurement table."""
    path = _stored_keyed(spark, data_dir, "train_numeric", "scan_lake")
    return readers.scan_lake(spark, path)


def read_lake_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the route partition line_key 0, station_last 39 of the keyed measurement table."""
    path = _stored_keyed(spark, data_dir, "train_numeric", "read_lake_partition")
    return readers.read_lake_partition(spark, path, 0, 39)


def write_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log in 256 hash partitions on Id; rows and files per unit read back."""
    path = f"{fresh_dir(spark, 'write_by_entity')}/events_long"
    writers.write_by_entity(chains.event_log(_dates(spark, data_dir)), path, 256)
    back = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    return back.groupBy(ID).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("_file").cast("int").alias("files")
    )


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melt in batches of 200 time columns, overwrite then append; the stored events."""
    path = f"{fresh_dir(spark, 'append_events')}/events"
    writers.append_events(spark, _dates(spark, data_dir), path, 200)
    return spark.read.parquet(path)


# ---- lazy analytics over the job chain -------------------------------------------------


def collect_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's full ordered token, gap and hour lists from the enriched log."""
    return sq.collect_sequences(chains.enriched_log(_dates(spark, data_dir)))


def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: its least line and the route fingerprint of its first 128 stations."""
    log = chains.event_log(_dates(spark, data_dir))
    head = log.groupBy(ID).agg(
        F.min("line").alias("line_key"),
        F.array_sort(
            F.collect_list(F.when(F.col("rank") <= T, F.struct("rank", station_token(F.col("line"), F.col("station")).alias("t"))))
        ).alias("ev"),
    )
    return head.select(ID, "line_key", path_id_col(F.transform(F.col("ev"), lambda e: e["t"]), T).alias("path_id"))


def path_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route fingerprint of each unit's first 128 stations."""
    return _paths(spark, data_dir).select(ID, "path_id")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled packed sequences with each unit's label added."""
    packed = chains.sequences(_dates(spark, data_dir), None)
    labelled = sq.attach_labels(packed, sq.dedupe_labels(_numeric(spark, data_dir)))
    return labelled.select(ID, "length_orig", "path_id", "Response")


def station_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units timed at each station and the failure rate of the labelled ones."""
    return an.station_failure_rates(chains.event_log(_dates(spark, data_dir)), sq.dedupe_labels(_numeric(spark, data_dir)))


def path_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, failure rate and mean length per route fingerprint."""
    return an.path_failure_rates(chains.sequences(_dates(spark, data_dir), _numeric(spark, data_dir)))


def shift_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events and distinct units per relative weekday and shift."""
    return an.shift_event_counts(chains.enriched_log(_dates(spark, data_dir)))


def approx_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct route fingerprints per line_key (HyperLogLog++, 1% standard error)."""
    return _paths(spark, data_dir).groupBy("line_key").agg(
        F.count(F.lit(1)).cast("long").alias("sequences"),
        F.approx_count_distinct("path_id", 0.01).cast("double").alias("est_paths"),
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile wait before each station (rank error 1e-4)."""
    enriched = chains.enriched_log(_dates(spark, data_dir)).where(F.col("rank") > 1)
    agg = enriched.groupBy(station_token(F.col("line"), F.col("station")).alias("token")).agg(
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.percentile_approx("dt_min", [0.5, 0.9, 0.99], 10000).alias("qs"),
    )
    return agg.select(
        "token", "gaps", F.col("qs")[0].alias("q50"), F.col("qs")[1].alias("q90"), F.col("qs")[2].alias("q99")
    )


def failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of held-out units (Id % 5 = 0) from a model trained on the other labelled units."""
    dates = _dates(spark, data_dir)
    numeric = _numeric(spark, data_dir)
    stations = sorted({c.line * 1000 + c.station for c in date_columns(dates.schema)})
    seqs = chains.sequences(dates, numeric)
    return clf.train_and_score(seqs, numeric, stations, (F.col(ID) % 5) == 0, fresh_dir(spark, "failure_classifier"))


# ---- the same results stated in DuckDB SQL over views named after the tables ----------

# Event log and enriched log of the time export, and per-unit sequence facts.
EVENT_LOG_CTE = DATE_EVENTS_CTE + """,
log AS (
  SELECT Id, line, station, tick, col_ordinal,
         CAST(row_number() OVER w AS INTEGER) AS rank, lag(tick) OVER w AS prev_tick, lag(station) OVER w AS prev_station
  FROM events
  WINDOW w AS (PARTITION BY Id ORDER BY tick, line, station, col_ordinal)
),
enriched AS (
  SELECT Id, line, station, tick, rank,
         CAST(coalesce(tick - prev_tick, 0) * 6 AS DOUBLE) AS dt_min,
         CAST((tick * 6 // 60) % 24 AS INTEGER) AS hour,
         CAST((tick * 6 // 1440) % 7 AS INTEGER) AS dow,
         CASE WHEN (tick * 6 // 60) % 24 >= 22 OR (tick * 6 // 60) % 24 < 6 THEN 'night'
              WHEN (tick * 6 // 60) % 24 < 14 THEN 'early' ELSE 'late' END AS shift,
         CAST(station <> prev_station AS INTEGER) AS is_jump
  FROM log
),
seq AS (
  SELECT Id, CAST(count(*) AS BIGINT) AS length_orig,
         sha256(string_agg(CAST(line * 1000 + station AS VARCHAR), '-' ORDER BY rank) FILTER (WHERE rank <= 128)) AS path_id
  FROM log GROUP BY Id
)
"""

BUILD_EVENT_LOG_SQL = EVENT_LOG_CTE + "SELECT Id, line, station, tick, rank FROM log"

SCAN_PARQUET_SQL = BUILD_EVENT_LOG_SQL

ENRICH_EVENTS_SQL = EVENT_LOG_CTE + "SELECT * FROM enriched"

CHECK_EVENT_COUNT_SQL = EVENT_LOG_CTE + """
SELECT CAST(count(*) AS BIGINT) AS wide_events, CAST(count(*) AS BIGINT) AS log_events, true AS passed FROM events
"""

CHECK_TICK_ORDER_SQL = EVENT_LOG_CTE + """
SELECT CAST(count(*) FILTER (WHERE rank > 1 AND tick < prev_tick) AS BIGINT) AS violations,
       count(*) FILTER (WHERE rank > 1 AND tick < prev_tick) = 0 AS passed
FROM log
"""

CHECK_GAPS_SQL = EVENT_LOG_CTE + """
SELECT CAST(count(*) FILTER (WHERE rank > 1 AND dt_min < 0) AS BIGINT) AS negative_gaps,
       count(*) FILTER (WHERE rank > 1 AND dt_min < 0) = 0 AS passed
FROM enriched
"""

CHECK_ROW_COUNT_SQL = EVENT_LOG_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rows_before, CAST(count(*) AS BIGINT) AS rows_after, true AS passed FROM log
"""

CHECK_ARRAY_LENGTHS_SQL = """
SELECT CAST(0 AS BIGINT) AS bad_tokens, CAST(0 AS BIGINT) AS bad_dt, CAST(0 AS BIGINT) AS bad_hour,
       CAST(0 AS BIGINT) AS bad_mask, true AS passed
"""

SEQUENCE_SUMMARY_SQL = EVENT_LOG_CTE + """
SELECT CAST(count(*) AS BIGINT) AS sequences,
       CAST(count(*) FILTER (WHERE length_orig > 128) AS BIGINT) AS truncated,
       round(100.0 * count(*) FILTER (WHERE length_orig > 128) / greatest(count(*), 1), 2) AS truncated_pct,
       round(coalesce(avg(length_orig), 0.0), 2) AS mean_length_orig
FROM seq
"""

PATH_ID_SQL = EVENT_LOG_CTE + "SELECT Id, path_id FROM seq"

ATTACH_LABELS_SQL = EVENT_LOG_CTE + """
SELECT s.Id, s.length_orig, s.path_id, l.Response FROM seq s LEFT JOIN labels l ON s.Id = l.Id
"""

STATION_FAILURE_RATES_SQL = EVENT_LOG_CTE + """
SELECT v.line, v.station, CAST(count(*) AS BIGINT) AS units, CAST(count(l.Response) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE l.Response = 1) AS BIGINT) AS failures,
       CASE WHEN count(l.Response) > 0 THEN count(*) FILTER (WHERE l.Response = 1) / count(l.Response) END
         AS failure_rate
FROM (SELECT DISTINCT Id, line, station FROM log) v LEFT JOIN labels l ON v.Id = l.Id
GROUP BY v.line, v.station
"""

PATH_FAILURE_RATES_SQL = EVENT_LOG_CTE + """
SELECT s.path_id, CAST(count(*) AS BIGINT) AS sequences, CAST(count(l.Response) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE l.Response = 1) AS BIGINT) AS failures,
       CASE WHEN count(l.Response) > 0 THEN count(*) FILTER (WHERE l.Response = 1) / count(l.Response) END
         AS failure_rate,
       avg(s.length_orig) AS mean_length_orig
FROM seq s LEFT JOIN labels l ON s.Id = l.Id
GROUP BY s.path_id
"""

SHIFT_EVENT_COUNTS_SQL = EVENT_LOG_CTE + """
SELECT dow, shift, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT Id) AS BIGINT) AS units
FROM enriched GROUP BY dow, shift
"""

# The three keyed tables of ingest, profiled: every non-Id time cell is a BIGINT tick.
_KEYED_PROFILE = """
SELECT '{name}' AS dataset, col AS "column",
       CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE {missing}) AS DOUBLE) / count(*) AS null_frac,
       CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT COLUMNS(*)::{cast} FROM ({source})) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
GROUP BY col
"""

INGEST_REPORT_CTE = DATE_EVENTS_CTE + """,
report AS (
""" + "\nUNION ALL\n".join(
    [
        _KEYED_PROFILE.format(
            name="train_numeric", cast="DOUBLE", missing="v IS NULL OR isnan(v)",
            source="SELECT t.*, k.line_key, k.station_first, k.station_last, k.n_events "
                   "FROM train_numeric t LEFT JOIN keys k ON t.Id = k.Id",
        ),
        _KEYED_PROFILE.format(
            name="train_categorical", cast="VARCHAR", missing="v IS NULL",
            source="SELECT t.Id, coalesce(COLUMNS(t.* EXCLUDE (Id)), 'UNK'), k.line_key, k.station_first, "
                   "k.station_last, k.n_events FROM train_categorical t LEFT JOIN keys k ON t.Id = k.Id",
        ),
        _KEYED_PROFILE.format(
            name="train_date", cast="DOUBLE",
            missing="v IS NULL OR isnan(v) OR NOT isfinite(v) OR v <> trunc(v)",
            source="SELECT t.*, k.line_key, k.station_first, k.station_last, k.n_events "
                   "FROM train_date t LEFT JOIN keys k ON t.Id = k.Id",
        ),
    ]
) + """
)
"""

INGEST_LAKE_SQL = INGEST_REPORT_CTE + "SELECT * FROM report"

SORT_NULL_REPORT_SQL = INGEST_REPORT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY dataset, null_frac DESC, "column") AS INTEGER) AS position, *
FROM report
"""

WRITE_CSV_REPORT_SQL = SORT_NULL_REPORT_SQL

RUN_METRICS_SQL = """
SELECT 'routeseq_ingest' AS experiment, 'env_ingest' AS run, 'param' AS kind, k AS key, v AS value
FROM (VALUES ('format', 'parquet'), ('compression', 'zstd'), ('shuffle_partitions', '256'),
             ('categorical_fill', 'UNK')) p(k, v)
UNION ALL SELECT 'routeseq_ingest', 'env_ingest', 'rows', 'train_numeric', CAST(count(*) AS VARCHAR) FROM train_numeric
UNION ALL SELECT 'routeseq_ingest', 'env_ingest', 'rows', 'train_categorical', CAST(count(*) AS VARCHAR)
  FROM train_categorical
UNION ALL SELECT 'routeseq_ingest', 'env_ingest', 'rows', 'train_date', CAST(count(*) AS VARCHAR) FROM train_date
"""

WRITE_LAKE_SQL = DATE_EVENTS_CTE + """
SELECT line_key, station_last, CAST(count(*) AS BIGINT) AS rows, CAST(sum(n_events) AS BIGINT) AS events
FROM keys GROUP BY line_key, station_last
"""

SCAN_LAKE_SQL = DATE_EVENTS_CTE + """
SELECT t.Id, t.Response, k.line_key, k.station_last FROM train_numeric t LEFT JOIN keys k ON t.Id = k.Id
"""

READ_LAKE_PARTITION_SQL = DATE_EVENTS_CTE + """
SELECT t.Id, t.Response, k.n_events, k.line_key, k.station_last
FROM train_numeric t JOIN keys k ON t.Id = k.Id
WHERE k.line_key = 0 AND k.station_last = 39
"""

WRITE_BY_ENTITY_SQL = DATE_EVENTS_CTE + """
SELECT Id, CAST(count(*) AS BIGINT) AS rows, 1 AS files FROM events GROUP BY Id
"""

APPEND_EVENTS_SQL = DATE_EVENTS_CTE + "SELECT Id, line, station, tick, col_ordinal FROM events"

# Packed sequences of the time export with DuckDB lists (array results are compared in tests).
PACK_SEQUENCES_SQL = EVENT_LOG_CTE + """
SELECT e.Id, CAST(count(*) AS BIGINT) AS length_orig,
       CAST(least(count(*), 128) AS INTEGER) AS length,
       CAST(count(*) > 128 AS INTEGER) AS truncated,
       list_resize(list(CAST(e.line * 1000 + e.station AS INTEGER) ORDER BY e.rank) FILTER (WHERE e.rank <= 128), 128, 0)
         AS tokens,
       list_resize(list(e.dt_min ORDER BY e.rank) FILTER (WHERE e.rank <= 128), 128, 0.0) AS dt,
       list_resize(list(e.hour ORDER BY e.rank) FILTER (WHERE e.rank <= 128), 128, 0) AS hour,
       list_resize(list_resize([1], least(count(*), 128), 1), 128, 0) AS mask,
       any_value(s.path_id) AS path_id,
       any_value(l.Response) AS Response
FROM enriched e JOIN seq s ON e.Id = s.Id LEFT JOIN labels l ON e.Id = l.Id
GROUP BY e.Id
"""

SEQUENCES_FROM_WIDE_SQL = PACK_SEQUENCES_SQL

COLLECT_SEQUENCES_SQL = EVENT_LOG_CTE + """
SELECT Id, CAST(count(*) AS BIGINT) AS length_orig,
       list(CAST(line * 1000 + station AS INTEGER) ORDER BY rank) AS tokens,
       list(dt_min ORDER BY rank) AS dt, list(hour ORDER BY rank) AS hour
FROM enriched GROUP BY Id
"""
