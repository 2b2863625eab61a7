"""The stored jobs: ingest, event log, enrichment, packing, and the feed path.

Each job reads its input, writes its output with an overwriting commit, and
reports its checks on the written table rather than on the plan that produced
it.  A rerun replaces every output with the same rows.  ``sequences_from_wide``
chains the four jobs and records each finished job, so a stopped run resumes
at the first unfinished one.

The caller owns the session and names every path; only the names of finished
jobs and checksums of the inputs come to the driver.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.functions.sql import quote
from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick
from routeseq.functions.tokens import DEFAULT_T, check_length
from routeseq.operators import events as ev
from routeseq.operators import measurements as ms
from routeseq.operators import quality as q
from routeseq.operators import sequences as sq
from routeseq.operators import visits as vs
from routeseq.operators import wide
from routeseq.operators.ordering import UNITS_PER_TASK, feed_tasks, tasks_for
from routeseq.sources import readers, writers

ID = "Id"
EXPORTS = ["train_numeric", "train_categorical", "train_date"]
REPORT_SCHEMA = "dataset string, column string, null_count bigint, null_frac double, row_count bigint"


@dataclass(frozen=True)
class LakeOptions:
    """Storage and fill settings of the ingest job."""

    fmt: str = "parquet"
    compression: str = "zstd"
    fill: str = "UNK"
    shuffle_partitions: int = 256


@dataclass
class JobResult:
    """A job's stored output, read back, and its checks (one-row DataFrames)."""

    output: DataFrame
    checks: dict[str, DataFrame] = field(default_factory=dict)


def load_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three wide exports stored as Parquet tables in ``data_dir``."""
    return {name: readers.read_table(spark, data_dir, name) for name in EXPORTS}


def load_csv_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The three wide exports as CSV files ``{raw_dir}/{name}.csv``, typed by domain."""
    domains = {"train_numeric": "numeric", "train_categorical": "categorical", "train_date": "date"}
    return {n: readers.scan_wide_csv(spark, f"{raw_dir.rstrip('/')}/{n}.csv", d) for n, d in domains.items()}


def lake_path(lake_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{lake_dir.rstrip('/')}/{fmt}/{name}"


def keyed_table(export: DataFrame, keys: DataFrame) -> DataFrame:
    """An export with the four route keys of its unit; units without time rows get NULLs."""
    return export.join(keys.select(ID, *wide.KEY_COLUMNS), ID, "left")


def ingest_lake(
    spark: SparkSession,
    exports: dict[str, DataFrame],
    lake_dir: str,
    report_dir: str,
    metrics_dir: str,
    options: LakeOptions = LakeOptions(),
    experiment: str = "routeseq_ingest",
    run: str = "env_ingest",
) -> JobResult:
    """Three wide exports to three keyed lake tables, a null report and run metrics.

    The time export gets its keys in the same projection that types its ticks
    (no join), is written first, and its stored keys are joined to the other
    two exports.  The null report is profiled from the stored tables.
    Output: the null report as written to one sorted CSV file.
    """
    missing = [n for n in EXPORTS if n not in exports]
    if missing:
        raise ValueError(f"missing input tables: {missing}")
    fmt = options.fmt
    date_keyed = wide.with_route_keys(exports["train_date"])
    writers.write_lake(date_keyed, lake_path(lake_dir, "train_date", fmt), fmt, options.compression)
    stored_dates = spark.read.format(fmt).load(lake_path(lake_dir, "train_date", fmt))
    keys = stored_dates.select(ID, *[F.col(k).cast("int").alias(k) for k in wide.KEY_COLUMNS])

    numeric_keyed = keyed_table(exports["train_numeric"], keys)
    categorical_keyed = keyed_table(wide.fill_categorical(exports["train_categorical"], options.fill), keys)
    writers.write_lake(numeric_keyed, lake_path(lake_dir, "train_numeric", fmt), fmt, options.compression)
    writers.write_lake(categorical_keyed, lake_path(lake_dir, "train_categorical", fmt), fmt, options.compression)

    stored = {n: read_keyed(spark, lake_dir, n, fmt) for n in EXPORTS}
    report = q.null_report({n: stored[n] for n in EXPORTS})
    writers.write_csv_report(report, report_dir)

    counts = q.row_counts(stored)
    params = {
        "format": fmt,
        "compression": options.compression,
        "shuffle_partitions": str(options.shuffle_partitions),
        "categorical_fill": options.fill,
    }
    writers.append_run_metrics(writers.run_metrics_rows(spark, experiment, run, params, counts), metrics_dir)

    written_report = spark.read.option("header", "true").schema(REPORT_SCHEMA).csv(report_dir)
    return JobResult(
        output=written_report,
        checks={"event_coverage": wide.event_coverage(keys), "row_counts": counts},
    )


def read_keyed(spark: SparkSession, lake_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored keyed table with its partition keys typed INT (also when all are NULL)."""
    df = spark.read.format(fmt).load(lake_path(lake_dir, name, fmt))
    return df.withColumns({k: F.col(k).cast("int") for k in writers.LAKE_KEYS})


def build_event_log(
    spark: SparkSession, wide_dates: DataFrame, out_path: str, partitions: int | None = 256
) -> JobResult:
    """Melt, rank and store the event log of a wide time export.

    A unit's events are bounded by the number of time columns, so one window
    per unit ranks them.  Fails when no column matches the time pattern.
    """
    log = ev.rank_bounded(wide.melt_events(wide_dates), tasks_for(wide_dates, UNITS_PER_TASK)).select(*ev.LOG_COLUMNS)
    writers.write_by_entity(log, out_path, partitions)
    written = spark.read.parquet(out_path)
    return JobResult(
        output=written,
        checks={
            "check_event_count": q.check_event_count(wide.wide_event_total(wide_dates), written),
            "check_tick_order": q.check_tick_order(written),
        },
    )


def enrich_events(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    minutes_per_tick: int = MINUTES_PER_TICK,
    partitions: int | None = 256,
    balanced: bool = False,
) -> JobResult:
    """Add gaps, hour, relative weekday, shift and jump flag to a stored event log.

    ``balanced`` finds each event's predecessor by a join rather than a
    per-unit window; use it for logs with very large units.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    log = spark.read.parquet(log_path)
    writers.write_by_entity(ev.enrich(log, m, balanced), out_path, partitions)
    written = spark.read.parquet(out_path)
    return JobResult(
        output=written,
        checks={"check_gaps": q.check_gaps(written), "check_row_count": q.check_row_count(log, written)},
    )


def pack_sequences(
    spark: SparkSession,
    enriched_path: str,
    labels: DataFrame | None,
    out_path: str,
    T: int = DEFAULT_T,
    minutes_per_tick: int = MINUTES_PER_TICK,
    partitions: int | None = 256,
) -> JobResult:
    """Pack a stored enriched log into labelled fixed-length sequences and store them.

    ``labels`` is any table with ``Id`` and ``Response``; it is reduced to
    one label per unit (the greatest) before the join.
    """
    T = check_length(T)
    m = check_minutes_per_tick(minutes_per_tick)
    enriched = spark.read.parquet(enriched_path)
    packed = sq.pack_sequences(enriched, T, m)
    if labels is not None:
        packed = sq.attach_labels(packed, sq.dedupe_labels(labels))
    else:
        packed = packed.withColumn("Response", F.lit(None).cast("int"))
    writers.write_by_entity(packed.select(*sq.LABELLED_COLUMNS), out_path, partitions)
    written = spark.read.parquet(out_path)
    return JobResult(
        output=written,
        checks={
            "sequence_summary": sq.sequence_summary(written),
            "check_array_lengths": q.check_array_lengths(written, T),
        },
    )


def feed_sequences(
    spark: SparkSession,
    feed: DataFrame,
    labels: DataFrame | None,
    out_path: str,
    T: int = DEFAULT_T,
    minutes_per_tick: int = MINUTES_PER_TICK,
    partitions: int | None = 256,
) -> JobResult:
    """Labelled fixed-length sequences straight from a raw event feed, stored.

    Only each unit's first T events are needed for the arrays, so they are
    picked with a row-number limit before the events of a unit meet; the full
    event count comes from a separate aggregation that combines map-side.  A
    unit holding a large share of the feed is therefore cut in many tasks.
    Gaps and hours are derived from the ordered first T ticks, as enrichment
    would.  ``partitions=None`` leaves the number of files to the feed's size.
    """
    T = check_length(T)
    m = check_minutes_per_tick(minutes_per_tick)
    usable = ev.usable_events(feed).select(*ev.EVENT_COLUMNS)
    tasks = feed_tasks(usable)
    head = ev.first_events(usable, T, tasks)
    # Counts and labels are dealt like the events, so that no sequence is shuffled to meet them.
    counts = usable.groupBy(ID).agg(F.count(F.lit(1)).alias("length_orig")).repartition(tasks, ID)
    packed = sq.pack_sequences(head, T, m, counts=counts)
    if labels is not None:
        packed = sq.attach_labels(packed, sq.dedupe_labels(labels).repartition(tasks, ID))
    else:
        packed = packed.withColumn("Response", F.lit(None).cast("int"))
    writers.write_by_entity(packed.select(*sq.LABELLED_COLUMNS), out_path, partitions or tasks)
    written = spark.read.parquet(out_path)
    return JobResult(
        output=written,
        checks={
            "sequence_summary": sq.sequence_summary(written),
            "check_array_lengths": q.check_array_lengths(written, T),
        },
    )


def station_visits(spark: SparkSession, feed: DataFrame, out_path: str, minutes_per_tick: int = MINUTES_PER_TICK) -> JobResult:
    """Condense a raw event feed into station visits and store them.

    Rows are not dealt out by unit, so a unit measured around the clock doesn't end up in one file.
    """
    usable = ev.usable_events(feed)
    vs.station_visits(usable, minutes_per_tick).write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    events = usable.agg(F.count(F.lit(1)).alias("expected")).join(written.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("found")))
    return JobResult(output=written, checks={"check_visit_events": events})


def fractional_event_log(spark: SparkSession, csv_path: str, out_path: str, partitions: int | None = 256) -> JobResult:
    """Turn a raw time export, a CSV file with a header, into a stored event log that keeps fractional ticks.

    Unlike :func:`build_event_log`, which reads whole ticks only, it loses no recorded time.  Fails when no column matches the time pattern.
    """
    dates = readers.scan_wide_csv(spark, csv_path, "date")
    ms.fractional_events(dates, partitions).write.mode("overwrite").parquet(out_path)
    return JobResult(output=spark.read.parquet(out_path))


def timed_measurements(spark: SparkSession, numeric: DataFrame, dates: DataFrame, out_path: str, partitions: int | None = 256) -> JobResult:
    """Store every measured value with the tick at which it was taken, each unit's values in one file."""
    ms.timed_measurements(numeric, dates, partitions).write.mode("overwrite").parquet(out_path)
    return JobResult(output=spark.read.parquet(out_path))


_DONE_SCHEMA = "attempt int, settings string, job string"
CHAIN = ["ingest_lake", "build_event_log", "enrich_events", "pack_sequences"]


def _settings(exports: dict[str, DataFrame], **parameters) -> str:
    """What a run depends on: its parameters, and row count and checksum of each input table."""
    sums = {}
    for name, export in sorted(exports.items()):
        row = F.pmod(F.xxhash64(*(F.col(quote(c)) for c in export.columns)), F.lit(1 << 31))
        sums[name] = [*export.agg(F.count(F.lit(1)), F.sum(row)).first(), export.schema.simpleString()]
    return hashlib.sha256(json.dumps([sums, parameters], sort_keys=True, default=str).encode()).hexdigest()


def _last_attempt(spark: SparkSession, state_path: str, settings: str) -> tuple[int, set[str]]:
    """Number and finished jobs of the attempt to go on with: the last one if it stopped early with equal settings, else a new one."""
    try:
        rows = spark.read.schema(_DONE_SCHEMA).parquet(state_path).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1, set()
    last = max((r.attempt for r in rows), default=0)
    done = {r.job for r in rows if r.attempt == last and r.settings == settings}
    return (last, done) if done and done != set(CHAIN) else (last + 1, set())


@dataclass
class SequenceRun:
    """Outputs of a chained run, each read back from storage."""

    sequences: DataFrame
    null_report: DataFrame
    checks: dict[str, DataFrame]
    paths: dict[str, str]


def sequences_from_wide(
    spark: SparkSession,
    exports: dict[str, DataFrame] | str,
    out_dir: str,
    T: int = DEFAULT_T,
    minutes_per_tick: int = MINUTES_PER_TICK,
    options: LakeOptions = LakeOptions(),
    partitions: int | None = 256,
    restart: bool = True,
) -> SequenceRun:
    """Ingest, event log, enrichment and packing in order, each reading what the last wrote.

    ``exports`` holds the three tables, or names the folder of their Parquet
    tables.  Labels come back from the keyed measurement table in the lake.
    With ``restart``, a run that stopped early is resumed at its first
    unfinished job, provided that inputs and parameters are the same; anything
    else runs every job again (each overwrites its output).
    """
    if isinstance(exports, str):
        exports = load_exports(spark, exports)
    T = check_length(T)
    m = check_minutes_per_tick(minutes_per_tick)
    out = out_dir.rstrip("/")
    paths = {
        "lake": f"{out}/lake",
        "null_report": f"{out}/reports/null_map.csv",
        "metrics": f"{out}/metrics",
        "events_long": lake_path(f"{out}/lake", "events_long", "parquet"),
        "events_long_enriched": f"{out}/seq/events_long_enriched",
        "sequences": f"{out}/seq/sequences_T{T}",
    }
    state = f"{out}/_jobs"
    settings = _settings(exports, T=T, minutes_per_tick=m, options=options, partitions=partitions)
    attempt, done = _last_attempt(spark, state, settings)
    if not restart and done:
        attempt, done = attempt + 1, set()

    def mark_finished(job: str) -> None:
        spark.createDataFrame([(attempt, settings, job)], _DONE_SCHEMA).coalesce(1).write.mode("append").parquet(state)

    checks: dict[str, DataFrame] = {}

    if "ingest_lake" not in done:
        res = ingest_lake(spark, exports, paths["lake"], paths["null_report"], paths["metrics"], options)
        checks.update(res.checks)
        mark_finished("ingest_lake")
    if "build_event_log" not in done:
        res = build_event_log(spark, exports["train_date"], paths["events_long"], partitions)
        checks.update(res.checks)
        mark_finished("build_event_log")
    if "enrich_events" not in done:
        res = enrich_events(spark, paths["events_long"], paths["events_long_enriched"], m, partitions)
        checks.update(res.checks)
        mark_finished("enrich_events")
    if "pack_sequences" not in done:
        labels = readers.scan_lake(spark, lake_path(paths["lake"], "train_numeric", options.fmt), options.fmt)
        res = pack_sequences(spark, paths["events_long_enriched"], labels, paths["sequences"], T, m, partitions)
        checks.update(res.checks)
        mark_finished("pack_sequences")

    sequences = spark.read.parquet(paths["sequences"])
    # Checks of skipped jobs are recomputed from their stored outputs.
    log = spark.read.parquet(paths["events_long"])
    enriched = spark.read.parquet(paths["events_long_enriched"])
    checks.setdefault(
        "check_event_count", q.check_event_count(wide.wide_event_total(exports["train_date"]), log)
    )
    checks.setdefault("check_tick_order", q.check_tick_order(log))
    checks.setdefault("check_gaps", q.check_gaps(enriched))
    checks.setdefault("check_row_count", q.check_row_count(log, enriched))
    checks.setdefault("sequence_summary", sq.sequence_summary(sequences))
    checks.setdefault("check_array_lengths", q.check_array_lengths(sequences, T))
    null_report = spark.read.option("header", "true").schema(REPORT_SCHEMA).csv(paths["null_report"])
    return SequenceRun(sequences=sequences, null_report=null_report, checks=checks, paths=paths)
