"""Writers: the partitioned lake, entity-clustered stage outputs, reports and run metrics.

Every writer overwrites or appends through Spark's own commit protocol, so a
task lost mid-write is retried and only committed files become visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from routeseq.functions.names import DATE_PATTERN, batches, date_columns
from routeseq.operators.ordering import tasks_for
from routeseq.operators.wide import melt_columns

ID = "Id"
LAKE_KEYS = ["line_key", "station_last"]
#: Wide rows that one task sorts and writes: some 100 MB in memory with 240 columns.
ROWS_PER_FILE = 50_000

METRICS_SCHEMA = StructType(
    [
        StructField("experiment", StringType(), False),
        StructField("run", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("key", StringType(), False),
        StructField("value", StringType(), True),
    ]
)


def by_folder(df: DataFrame, keys: list[str] = LAKE_KEYS) -> DataFrame:
    """``df`` in tasks of about ``ROWS_PER_FILE`` rows, each with neighbouring values of the partition ``keys``.

    A route that most units take is cut between units, so that no task grows with it; small ones share a task.
    """
    return df.repartitionByRange(tasks_for(df, ROWS_PER_FILE), *keys, ID)


def write_lake(
    df: DataFrame, path: str, fmt: str = "parquet", compression: str = "zstd", keys: list[str] = LAKE_KEYS
) -> None:
    """Overwrite a keyed table, one folder per partition-key combination.

    Rows are put in the order of the keys first, so each partition folder gets
    a few files instead of one file per task, and a large partition is written
    by several tasks (:func:`by_folder`).  NULL keys go to the default partition.
    """
    (
        by_folder(df, keys)
        .write.partitionBy(*keys)
        .format(fmt)
        .option("compression", compression)
        .mode("overwrite")
        .save(path)
    )


def write_by_entity(df: DataFrame, path: str, partitions: int | None = 256, key: str = ID) -> None:
    """Overwrite Parquet hashed on the unit key, so each unit's rows share one file.

    ``partitions=None`` leaves the count to the session.
    """
    out = df.repartition(partitions, key) if partitions else df.repartition(key)
    out.write.mode("overwrite").parquet(path)


def append_events(
    spark: SparkSession,
    wide_dates: DataFrame,
    path: str,
    batch_size: int = 200,
    partitions: int | None = None,
    pattern: str = DATE_PATTERN,
) -> int:
    """Melt the time columns batch by batch: the first batch overwrites, the rest append.

    ``col_ordinal`` is the column's position among all time columns, not
    within its batch, and a rerun starts again with an overwrite, so rows are
    never doubled.  Fails before touching the target when no column matches.
    Returns the number of batches written.
    """
    cols = date_columns(wide_dates.schema, pattern)
    groups = batches(cols, batch_size)
    if not groups:
        raise ValueError("no column matches the time-column pattern; nothing to write")
    for i, group in enumerate(groups):
        melted = melt_columns(wide_dates, group)
        if partitions:
            melted = melted.repartition(partitions, ID)
        melted.write.mode("overwrite" if i == 0 else "append").parquet(path)
    return len(groups)


def write_csv_report(report: DataFrame, path: str, order: list | None = None) -> None:
    """Overwrite a folder with one sorted CSV file with a header.

    Meant for small reports (one row per column); the single writing task
    sorts the rows itself.  The default order is dataset, descending missing
    share, then column.
    """
    if order is None:
        order = [F.col("dataset").asc(), F.col("null_frac").desc(), F.col("column").asc()]
    (
        report.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("header", "true")
        .csv(path)
    )


def run_metrics_rows(
    spark: SparkSession,
    experiment: str,
    run: str,
    params: dict[str, str],
    row_counts: DataFrame,
) -> DataFrame:
    """Tagged metric rows: one ``param`` row per parameter and one ``rows`` row per table.

    ``row_counts`` has ``dataset`` and ``rows``; the counts stay in Spark.
    """
    param_rows = spark.createDataFrame(
        [(experiment, run, "param", str(k), str(v)) for k, v in params.items()], METRICS_SCHEMA
    )
    count_rows = row_counts.select(
        F.lit(experiment).alias("experiment"),
        F.lit(run).alias("run"),
        F.lit("rows").alias("kind"),
        F.col("dataset").alias("key"),
        F.col("rows").cast("string").alias("value"),
    )
    return param_rows.unionByName(count_rows)


def append_run_metrics(metrics: DataFrame, path: str) -> None:
    """Add a run's metric rows to the metrics table; rows of the same experiment and run are replaced, others stay."""
    (
        metrics.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("experiment", "run")
        .parquet(path)
    )


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics table with its columns in their usual order."""
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRICS_SCHEMA.names)
