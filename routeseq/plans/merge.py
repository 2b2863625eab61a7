"""Late deliveries of raw exports, merged into the partitioned lake.

A delivery holds all rows of the units it names, and they replace every stored row of those units.
Only partitions that such a unit leaves or enters are rewritten; all others keep their files.

Replacing partition folders is not atomic.  A merge therefore first stores the new content of
those partitions beside the table, notes that, and only then replaces them.  If it stops in
between, the next merge begins by finishing the replacement from what was stored.  One merge
runs on a table at a time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeseq.functions.sql import quote
from routeseq.operators import wide
from routeseq.plans import jobs
from routeseq.sources import readers
from routeseq.sources.writers import LAKE_KEYS, by_folder

ID = "Id"
_LOG = "merge int, step string"
#: The folder name of a missing partition key.
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def _notes(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_merges"


def _note(spark: SparkSession, table_path: str, merge: int, step: str) -> None:
    spark.createDataFrame([(merge, step)], _LOG).coalesce(1).write.mode("append").parquet(f"{_notes(table_path)}/log")


def _steps(spark: SparkSession, table_path: str) -> dict[int, set[str]]:
    """The finished steps of every merge into a table so far."""
    try:
        rows = spark.read.schema(_LOG).parquet(f"{_notes(table_path)}/log").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {n: {r.step for r in rows if r.merge == n} for n in {r.merge for r in rows}}


def _partitions(df: DataFrame) -> set[tuple[int | None, ...]]:
    """The key values that occur in ``df``: no more than there are routes."""
    return {tuple(row) for row in df.select(*LAKE_KEYS).distinct().collect()}


def _in_partitions(partitions: set[tuple[int | None, ...]]) -> Column:
    """Whether a row's keys are among ``partitions``; as constants, they let the scan skip all other folders."""
    return reduce(or_, [reduce(and_, [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(LAKE_KEYS, p)]) for p in partitions], F.lit(False))


def _replace_partitions(spark: SparkSession, table_path: str, merge: int, compression: str) -> None:
    """Put the stored content of a merge in the place of the partitions it touches; doing so again changes nothing."""
    staged = f"{_notes(table_path)}/{merge}"
    content = spark.read.parquet(f"{staged}/rows")
    replaced = by_folder(content).write.partitionBy(*LAKE_KEYS).mode("overwrite")
    replaced.option("partitionOverwriteMode", "dynamic").option("compression", compression).parquet(table_path)
    # A partition that all its units have left gets no new files by that.
    for keys in _partitions(spark.read.parquet(f"{staged}/touched")) - _partitions(content):
        folder = "/".join(f"{k}={_NULL_KEY if v is None else v}" for k, v in zip(LAKE_KEYS, keys))
        content.drop(*LAKE_KEYS).limit(0).write.mode("overwrite").option("compression", compression).parquet(f"{table_path}/{folder}")
    _note(spark, table_path, merge, "replaced")


def merge_rows(spark: SparkSession, table_path: str, delivery: DataFrame, compression: str = "zstd") -> None:
    """Replace all rows of the delivered units in a keyed Parquet table; ``delivery`` has the table's columns, its keys included."""
    steps = _steps(spark, table_path)
    for merge, done in sorted(steps.items()):
        if "replaced" not in done:
            _replace_partitions(spark, table_path, merge, compression)
    merge = max(steps, default=0) + 1  # one that stopped before its first note is stored anew
    staged = f"{_notes(table_path)}/{merge}"

    table = spark.read.parquet(table_path).withColumns({k: F.col(k).cast("int") for k in LAKE_KEYS})
    delivery = delivery.select(*[F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in table.schema])
    units = delivery.select(ID).distinct()
    touched = _partitions(table.select(ID, *LAKE_KEYS).join(units, ID, "left_semi")) | _partitions(delivery)
    staying = table.where(_in_partitions(touched)).join(units, ID, "left_anti")
    staying.select(*table.columns).unionByName(delivery).write.mode("overwrite").parquet(f"{staged}/rows")
    keys = ", ".join(f"{k} int" for k in LAKE_KEYS)
    spark.createDataFrame(list(touched), keys).coalesce(1).write.mode("overwrite").parquet(f"{staged}/touched")
    _note(spark, table_path, merge, "stored")
    _replace_partitions(spark, table_path, merge, compression)


def merge_late_exports(spark: SparkSession, lake_dir: str, numeric_csv: str, date_csv: str, compression: str = "zstd") -> dict[str, DataFrame]:
    """Merge raw measurement and time exports, CSV files with a header, into the lake of the ingest job; the two tables afterwards.

    Route keys come from the delivered times, and from the lake for units whose times aren't delivered.  A unit's measurements move
    to another route only when they are delivered too.
    """
    dates = wide.with_route_keys(readers.scan_wide_csv(spark, date_csv, "date"))
    merge_rows(spark, jobs.lake_path(lake_dir, "train_date"), dates, compression)
    keys = jobs.read_keyed(spark, lake_dir, "train_date")
    numeric = readers.scan_wide_csv(spark, numeric_csv, "numeric")
    merge_rows(spark, jobs.lake_path(lake_dir, "train_numeric"), jobs.keyed_table(numeric, keys), compression)
    return {name: jobs.read_keyed(spark, lake_dir, name) for name in ("train_numeric", "train_date")}


def stored_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and unit: its partition keys, its rows, and their cells that hold a value."""
    parts = []
    for name, table in tables.items():
        types = dict(table.dtypes)
        values = [c for c in table.columns if c not in (ID, *wide.KEY_COLUMNS)]
        held = [f"({quote(c)} IS NOT NULL" + (f" AND NOT isnan({quote(c)}))" if types[c] in ("double", "float") else ")") for c in values]
        cells = F.expr(f"size(filter(array({', '.join(held)}), h -> h))")
        counted = table.select(ID, *LAKE_KEYS, cells.alias("cells")).groupBy(ID, *LAKE_KEYS)
        parts.append(counted.agg(F.count(F.lit(1)).alias("rows"), F.sum("cells").alias("cells")).select(F.lit(name).alias("dataset"), ID, *LAKE_KEYS, "rows", "cells"))
    return reduce(DataFrame.unionByName, parts)
