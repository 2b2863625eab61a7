"""Operators on the wide, sparse exports: one row per unit, one column per cell.

Everything here is a single projection over the rows (no shuffle) except
``merge_route_keys``, which combines keys computed on separate column groups.
The column list comes from the schema, never from the rows, so a plan over
1,000 columns is still one scan and one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from routeseq.functions.sql import quote
from routeseq.functions.names import DATE_PATTERN, CoordColumn, batches, date_columns
from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick
from routeseq.operators.quality import any_violation

ID = "Id"
KEY_COLUMNS = ["line_key", "station_first", "station_last", "n_events"]

CATALOG_SCHEMA = StructType(
    [
        StructField("column", StringType(), False),
        StructField("line", IntegerType(), False),
        StructField("station", IntegerType(), False),
        StructField("col_ordinal", IntegerType(), False),
    ]
)


def _require_dates(cols: list[CoordColumn]) -> list[CoordColumn]:
    if not cols:
        raise ValueError("no column matches the time-column pattern")
    return cols


def column_catalog(spark: SparkSession, wide: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """One row per time column: its name, line, station and 0-based position.

    Built from the schema alone; the rows of ``wide`` are never read.
    """
    rows = [(c.name, c.line, c.station, c.ordinal) for c in date_columns(wide.schema, pattern)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def fill_categorical(wide: DataFrame, fill: str = "UNK") -> DataFrame:
    """Replace NULL in every STRING column with ``fill``; other cells stay as they are."""
    string_cols = [f.name for f in wide.schema.fields if isinstance(f.dataType, StringType)]
    if not string_cols:
        return wide
    return wide.na.fill(fill, subset=string_cols)


def tick_sql(name: str, data_type) -> str:
    """SQL text of :func:`routeseq.functions.ticks.tick_value` for one column."""
    c = quote(name)
    if isinstance(data_type, IntegralType):
        return f"CAST({c} AS BIGINT)"
    if not isinstance(data_type, (DoubleType, FloatType)):
        c = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN {_valid('' + c)} THEN CAST({c} AS BIGINT) END"


def _valid(v: str) -> str:
    """SQL predicate: the double ``v`` is a tick (finite, whole, fits in 64 bits)."""
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND {v} >= -9223372036854775808D AND {v} < 9223372036854775808D AND {v} = rint({v}))"


def _literal_array(values: list[int]) -> str:
    return "array(" + ", ".join(str(int(v)) for v in values) + ")"


def _values(wide: DataFrame, cols: list[CoordColumn]) -> str:
    """SQL text of the array of the given time cells, as DOUBLE (BIGINT when all are integral).

    Building one plain array and scanning it with a lambda is about three times
    faster than hundreds of per-cell expressions.  The text is parsed once by
    Spark: building a thousand-column expression through individual Column
    calls costs seconds of driver time.
    """
    types = {f.name: f.dataType for f in wide.schema.fields}
    integral = all(isinstance(types[c.name], IntegralType) for c in cols)
    cast = "BIGINT" if integral else "DOUBLE"
    return "array(" + ", ".join(f"TRY_CAST({quote(c.name)} AS {cast})" for c in cols) + ")"


def _positions(values: str, integral: bool = False) -> str:
    """SQL text of the 0-based positions of ``values`` that hold ticks."""
    # The array is the function's argument: inside a lambda it could be built anew for every cell.
    test = "v IS NOT NULL" if integral else _valid("v")
    return f"filter(transform({values}, (v, i) -> CASE WHEN {test} THEN i END), i -> i IS NOT NULL)"


def _is_integral(wide: DataFrame, cols: list[CoordColumn]) -> bool:
    types = {f.name: f.dataType for f in wide.schema.fields}
    return all(isinstance(types[c.name], IntegralType) for c in cols)


# Route keys over the positions ``{p}`` of a row's events, given literal
# arrays of the columns' lines ``{lines}`` and stations ``{stations}``.
_KEY_EXPRS = {
    "line_key": "CAST(array_min(transform({p}, i -> {lines}[i])) AS INT)",
    "station_first": "CAST(array_min(transform({p}, i -> {stations}[i])) AS INT)",
    "station_last": "CAST(array_max(transform({p}, i -> {stations}[i])) AS INT)",
    "n_events": "CAST(size({p}) AS INT)",
}
_NO_KEYS = [
    "CAST(NULL AS INT) AS line_key",
    "CAST(NULL AS INT) AS station_first",
    "CAST(NULL AS INT) AS station_last",
    "0 AS n_events",
]


def _key_sql(p: str, cols: list[CoordColumn]) -> dict[str, str]:
    lines = _literal_array([c.line for c in cols])
    stations = _literal_array([c.station for c in cols])
    return {k: e.format(p=p, lines=lines, stations=stations) for k, e in _KEY_EXPRS.items()}


def _add_keys(wide: DataFrame, cols: list[CoordColumn], keep: list[str]) -> DataFrame:
    """``keep`` expressions plus the four route keys, each row's cells scanned once."""
    if not cols:
        return wide.selectExpr(*keep, *_NO_KEYS)
    staged = wide.selectExpr(*keep, f"{_values(wide, cols)} AS __v")
    staged = staged.selectExpr(
        "*", f"{_positions('__v', _is_integral(wide, cols))} AS __p"
    )
    kept = [f.name for f in staged.schema.fields if f.name not in ("__v", "__p")]
    return staged.selectExpr(*[quote(k) for k in kept], *[f"{e} AS {k}" for k, e in _key_sql("__p", cols).items()])


def route_keys(wide_dates: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """One row per time-export row: ``Id`` and its four route keys.

    ``line_key`` is the least line and ``station_first``/``station_last`` the
    least and greatest station over the row's events: extremes of the numbers,
    not first and last in time.  Without events: NULL, NULL, NULL, 0.
    """
    return _add_keys(wide_dates, date_columns(wide_dates.schema, pattern), [quote(ID)])


def with_route_keys(wide_dates: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """The time export with its own route keys appended, without a join.

    Every column except ``Id`` is typed as BIGINT ticks, so fractional and NaN
    cells become NULL, as in a 64-bit integer read of the export.
    """
    cols = date_columns(wide_dates.schema, pattern)
    types = {f.name: f.dataType for f in wide_dates.schema.fields}
    ticks = [f"{tick_sql(f.name, types[f.name])} AS {quote(f.name)}" for f in wide_dates.schema.fields if f.name != ID]
    return _add_keys(wide_dates, cols, [quote(ID), *ticks])


def melt_events(wide_dates: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """Wide to long: one ``(Id, line, station, tick, col_ordinal)`` row per event cell.

    One scan and one generator over each row's plain array of time cells;
    coordinates come from literal arrays indexed by position.  Cells of one
    station at one tick stay separate rows.  Raises when no column matches
    the time pattern.
    """
    cols = _require_dates(date_columns(wide_dates.schema, pattern))
    return melt_columns(wide_dates, cols)


def melt_columns(wide_dates: DataFrame, cols: list[CoordColumn]) -> DataFrame:
    """Melt only the given time columns; ordinals are those the columns carry."""
    cols = _require_dates(cols)
    test = "v IS NOT NULL" if _is_integral(wide_dates, cols) else _valid("v")
    cells = wide_dates.selectExpr(quote(ID), f"posexplode({_values(wide_dates, cols)}) AS (pos, v)").where(test)
    return cells.selectExpr(
        quote(ID),
        f"CAST(element_at({_literal_array([c.line for c in cols])}, pos + 1) AS INT) AS line",
        f"CAST(element_at({_literal_array([c.station for c in cols])}, pos + 1) AS INT) AS station",
        "CAST(v AS BIGINT) AS tick",
        f"CAST(element_at({_literal_array([c.ordinal for c in cols])}, pos + 1) AS INT) AS col_ordinal",
    )


def _merge_keys(stacked: DataFrame) -> DataFrame:
    """One row per unit from route keys of several column groups; partial merges happen before the shuffle."""
    return stacked.groupBy(ID).agg(
        F.min("line_key").cast("int").alias("line_key"),
        F.min("station_first").cast("int").alias("station_first"),
        F.max("station_last").cast("int").alias("station_last"),
        F.coalesce(F.sum("n_events"), F.lit(0)).cast("int").alias("n_events"),
    )


def merge_route_keys(wide_dates: DataFrame, group_size: int = 200, pattern: str = DATE_PATTERN) -> DataFrame:
    """Route keys computed per group of ``group_size`` time columns, then merged per unit.

    The time columns are split in table order into groups; each group's keys
    are one struct of the same projection, so the export is scanned once.  The
    structs are stacked into rows and merged per ``Id`` with null-skipping
    extremes and a count sum (partial merges happen before the shuffle).  For
    any grouping the result equals :func:`route_keys` when ``Id`` is unique.
    """
    cols = date_columns(wide_dates.schema, pattern)
    groups = batches(cols, group_size) or [[]]
    parts = []
    for i, g in enumerate(groups):
        if not g:
            parts.append("named_struct('line_key', CAST(NULL AS INT), 'station_first', CAST(NULL AS INT), "
                         "'station_last', CAST(NULL AS INT), 'n_events', 0)")
            continue
        p = _positions(f"__g{i}", _is_integral(wide_dates, g))
        parts.append("named_struct(" + ", ".join(f"'{k}', {e}" for k, e in _key_sql(p, g).items()) + ")")
    staged = wide_dates.selectExpr(
        quote(ID), *[f"{_values(wide_dates, g)} AS __g{i}" for i, g in enumerate(groups) if g]
    )
    stacked = staged.selectExpr(quote(ID), f"inline(array({', '.join(parts)}))")
    return _merge_keys(stacked)


def tick_span(
    wide_dates: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK, pattern: str = DATE_PATTERN
) -> DataFrame:
    """Each row's earliest and latest tick and the lead time between them in minutes.

    Missing cells never make a bound NULL; a row without events gets NULLs.
    """
    m = check_minutes_per_tick(minutes_per_tick)
    cols = date_columns(wide_dates.schema, pattern)
    if not cols:
        return wide_dates.selectExpr(
            quote(ID), "CAST(NULL AS BIGINT) AS first_tick", "CAST(NULL AS BIGINT) AS last_tick",
            "CAST(NULL AS DOUBLE) AS span_min",
        )
    staged = wide_dates.selectExpr(quote(ID), f"{_values(wide_dates, cols)} AS __v")
    p = _positions("__v", _is_integral(wide_dates, cols))
    ticks = staged.selectExpr(quote(ID), f"transform({p}, i -> CAST(__v[i] AS BIGINT)) AS t")
    return ticks.selectExpr(
        quote(ID), "array_min(t) AS first_tick", "array_max(t) AS last_tick",
        f"CAST((array_max(t) - array_min(t)) * {m} AS DOUBLE) AS span_min",
    )


def wide_event_total(wide_dates: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """One row: ``events`` = number of event cells across all time columns."""
    cols = date_columns(wide_dates.schema, pattern)
    if not cols:
        return wide_dates.agg(F.lit(0).cast("long").alias("events"))
    staged = wide_dates.selectExpr(f"{_values(wide_dates, cols)} AS __v")
    n = F.expr(f"size({_positions('__v', _is_integral(wide_dates, cols))})")
    return staged.agg(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("events"))


def event_coverage(keys: DataFrame) -> DataFrame:
    """One row: units with at least one event against all units."""
    return keys.agg(
        F.count_if(F.col("n_events") > 0).cast("long").alias("with_events"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def any_fractional_tick(wide_dates: DataFrame, pattern: str = DATE_PATTERN) -> DataFrame:
    """One row: ``found`` = 1 if any time cell holds a finite value with a fractional part.

    These are the cells the event jobs silently lose.  The scan stops at the
    first such row.
    """
    cols = date_columns(wide_dates.schema, pattern)
    types = {f.name: f.dataType for f in wide_dates.schema.fields}
    frac = [quote(c.name) for c in cols if isinstance(types[c.name], (DoubleType, FloatType))]
    if not frac:
        return wide_dates.sparkSession.range(1).select(F.lit(0).alias("found"))
    cond = F.expr(
        f"exists(array({', '.join(frac)}), v -> NOT isnan(v) AND abs(v) < double('inf') AND v != rint(v))"
    )
    return any_violation(wide_dates, cond)
