"""Data-quality operators: missing-value profiles, duplicate and orphan units, checks.

Profiles are one aggregate per table however wide it is: a ``count_if`` per
column and a row count, unpacked into rows afterwards.  Checks return a
one-row DataFrame with their counts and a ``passed`` flag, so a caller can
store them or enforce them; they accept any table with the named columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from routeseq.functions.sql import quote, sql_string
from routeseq.functions.tokens import DEFAULT_T, check_length

ID = "Id"
REPORT_COLUMNS = ["dataset", "column", "null_count", "null_frac", "row_count"]


def _missing_sql(name: str, is_float: bool) -> str:
    c = quote(name)
    return f"({c} IS NULL OR isnan({c}))" if is_float else f"{c} IS NULL"


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: NULL cells (and NaN in float columns), their share and the row count.

    One global aggregate over the table (a ``count_if`` per column, combined
    map-side), then unpacked into rows.
    """
    fields = df.schema.fields
    agg = df.selectExpr(
        "count(1) AS row_count",
        *[
            f"count_if({_missing_sql(f.name, isinstance(f.dataType, (DoubleType, FloatType)))}) AS m{i}"
            for i, f in enumerate(fields)
        ],
    )
    cells = ", ".join(
        f"named_struct('column', {sql_string(f.name)}, 'null_count', m{i})" for i, f in enumerate(fields)
    )
    rows = agg.selectExpr(f"inline(array({cells}))", "row_count")
    return rows.select(
        F.lit(dataset).alias("dataset"),
        "column",
        F.col("null_count").cast("long"),
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("null_frac"),
        F.col("row_count").cast("long"),
    )


def null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack the profiles of several tables, tagged by name."""
    return reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])


def sort_null_report(report: DataFrame) -> DataFrame:
    """Number the report rows by dataset, descending missing share, then column.

    The report has one row per column of a few tables, so a single ordered
    window over it is small.
    """
    w = Window.orderBy(F.col("dataset").asc(), F.col("null_frac").desc(), F.col("column").asc())
    return report.select(F.row_number().over(w).cast("int").alias("position"), *REPORT_COLUMNS)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias("dataset"), "rows")
         for n, df in tables.items()],
    )


def duplicate_ids(df: DataFrame, dataset: str) -> DataFrame:
    """Units that occur in more than one row: copies and distinct row variants.

    Rows are compared over all columns with NULL equal to NULL and NaN equal
    to NaN (grouping semantics).  Only rows of repeated units reach the wide
    grouping.
    """
    repeated = df.groupBy(ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = df.join(repeated.select(ID), ID, "left_semi")
    variants = rows.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy(ID).agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("variants")
    )
    return per_id.select(F.lit(dataset).alias("dataset"), ID, "copies", "variants")


def label_conflicts(numeric: DataFrame) -> DataFrame:
    """Units whose non-null labels include both 0 and 1, with their row and positive counts."""
    agg = numeric.groupBy(ID).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("Response") == 1).cast("long").alias("positives"),
        F.min("Response").alias("lo"),
        F.max("Response").alias("hi"),
    )
    return agg.where((F.col("lo") == 0) & (F.col("hi") == 1)).select(ID, "rows", "positives")


def orphan_ids(numeric: DataFrame, categorical: DataFrame, dates: DataFrame) -> DataFrame:
    """Units present in at least one but not all three exports, with where they occur."""
    flags = ["in_numeric", "in_categorical", "in_date"]

    def tagged(df: DataFrame, which: str) -> DataFrame:
        return df.select(ID, *[F.lit(f == which).alias(f) for f in flags])

    stacked = tagged(numeric, "in_numeric").unionByName(tagged(categorical, "in_categorical")).unionByName(
        tagged(dates, "in_date")
    )
    per_id = stacked.groupBy(ID).agg(*[F.bool_or(f).alias(f) for f in flags])
    return per_id.where(~(F.col("in_numeric") & F.col("in_categorical") & F.col("in_date")))


def _two_counts(a: DataFrame, a_name: str, b: DataFrame, b_name: str) -> DataFrame:
    """One row holding two single-value aggregates, without a join."""
    stacked = a.select(F.lit(0).alias("side"), F.col(a_name).cast("long").alias("v")).unionByName(
        b.select(F.lit(1).alias("side"), F.col(b_name).cast("long").alias("v"))
    )
    return stacked.agg(
        F.coalesce(F.sum(F.when(F.col("side") == 0, F.col("v"))), F.lit(0)).cast("long").alias(a_name),
        F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("v"))), F.lit(0)).cast("long").alias(b_name),
    )


def check_event_count(wide_total: DataFrame, log: DataFrame) -> DataFrame:
    """The wide export's event cells (``events`` of the total) against the log's rows."""
    counts = _two_counts(
        wide_total.select(F.col("events").alias("wide_events")),
        "wide_events",
        log.agg(F.count(F.lit(1)).alias("log_events")),
        "log_events",
    )
    return counts.withColumn("passed", F.col("wide_events") == F.col("log_events"))


def check_tick_order(log: DataFrame) -> DataFrame:
    """Events with ``rank > 1`` whose tick is below the tick at ``rank - 1`` of the same unit.

    The predecessor is found by joining on ``(Id, rank)``, which spreads even a
    very large unit over all tasks.
    """
    cur = log.select(ID, "rank", "tick")
    prev = log.select(ID, (F.col("rank") + 1).alias("rank"), F.col("tick").alias("prev_tick"))
    bad = cur.where(F.col("rank") > 1).join(prev, [ID, "rank"]).agg(
        F.count_if(F.col("tick") < F.col("prev_tick")).cast("long").alias("violations")
    )
    return bad.withColumn("passed", F.col("violations") == 0)


def check_gaps(enriched: DataFrame) -> DataFrame:
    """Events with ``rank > 1`` and a negative ``dt_min``; NULL gaps are not counted."""
    agg = enriched.agg(
        F.count_if((F.col("rank") > 1) & (F.col("dt_min") < 0)).cast("long").alias("negative_gaps")
    )
    return agg.withColumn("passed", F.col("negative_gaps") == 0)


def check_row_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts of two tables, equal when a step kept every row."""
    counts = _two_counts(
        before.agg(F.count(F.lit(1)).alias("rows_before")),
        "rows_before",
        after.agg(F.count(F.lit(1)).alias("rows_after")),
        "rows_after",
    )
    return counts.withColumn("passed", F.col("rows_before") == F.col("rows_after"))


def check_array_lengths(sequences: DataFrame, T: int = DEFAULT_T) -> DataFrame:
    """Rows whose ``tokens``, ``dt``, ``hour`` or ``mask`` does not have T elements (NULL is bad)."""
    T = check_length(T)
    names = ["tokens", "dt", "hour", "mask"]
    agg = sequences.agg(
        *[
            F.count_if(F.coalesce(F.size(F.col(n)) != F.lit(T), F.lit(True))).cast("long").alias(f"bad_{n}")
            for n in names
        ]
    )
    return agg.withColumn("passed", reduce(lambda a, b: a & b, [F.col(f"bad_{n}") == 0 for n in names]))


def any_violation(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``found`` = 1 if any row matches ``predicate``; the scan stops at the first."""
    hits = df.where(predicate).limit(1).agg(F.count(F.lit(1)).alias("n"))
    return hits.select(F.when(F.col("n") > 0, 1).otherwise(0).cast("int").alias("found"))
