"""Places and running totals in the order of a whole table, without one task that sees it all.

Rows are dealt to tasks by ranges of the order, sorted there and stored.  Each range then
needs only the totals of the ranges before it: one row per range, however many rows the
table has.  The stored table fixes which rows a range holds, so that a repeated task, after
an executor is lost, can't place a row twice.

A group, such as one measurement column, may hold most of a table: it is cut into ranges too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeseq.sources.paths import stored

#: Rows of a wide export whose events one task ranks: half a million at a hundred events each.
UNITS_PER_TASK = 5_000
#: To more tasks than this, Spark sorts in memory all that a task sends, which may be 128 MB of compressed file.
#: It is the default of ``spark.shuffle.sort.bypassMergeThreshold``.
SENT_UNSORTED = 200
#: Into how many parts a table is cut for the first of two steps; enough for tasks of about the same size.
_PARTS = 20_000
#: ``monotonically_increasing_id`` counts a task's rows in its lower bits.
_TASK_BITS = 33


def tasks_for(table: DataFrame, rows: int = 500_000) -> int:
    """Into how many tasks to deal what comes from ``table``, so that each has about ``rows`` of its rows to sort and aggregate.

    Without such a number, Spark goes by the size of compressed shuffle files, and sorted rows may take thirty times as much memory.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))


def feed_tasks(feed: DataFrame) -> int:
    """Into how many tasks to deal a feed straight from its files: as :func:`tasks_for`, but no more than are sent rows unsorted."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, min(tasks_for(feed), SENT_UNSORTED))


def dealt(table: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``table``, as it comes from files, dealt by ``keys`` to ``tasks`` tasks, however many rows a file holds.

    More than ``SENT_UNSORTED`` tasks get their rows in two steps: what reads the files deals them to so few tasks that it
    sorts nothing, and each of those then sorts only its own share.
    """
    if tasks > SENT_UNSORTED:
        # Two steps by the same columns would be planned as one; the column dropped in between keeps them apart.
        part = F.pmod(F.xxhash64(*keys), F.lit(_PARTS))
        table = table.withColumn("_part", part).repartition(SENT_UNSORTED, "_part").drop("_part")
    return table.repartition(tasks, *keys)


def in_ranges(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``df`` stored in ranges of ``keys``, with each row's range and place in it as ``_range`` and ``_place``.

    There are at most ``tasks`` ranges; without that number, the session decides.
    """
    ordered = (df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    at = stored(ordered, "ordered")
    return at.withColumns({"_range": F.shiftright("_at", _TASK_BITS), "_place": F.col("_at").bitwiseAND((1 << _TASK_BITS) - 1)}).drop("_at")


def numbered(df: DataFrame, order: list[str], name: str = "place") -> DataFrame:
    """``df`` with its rows numbered 1..n by the columns ``order``, nulls first; equal rows follow each other in any order."""
    dealt = in_ranges(df, order)
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    # One row per range, and there are no more ranges than tasks.
    joined = dealt.join(F.broadcast(offsets), "_range")
    return joined.withColumn(name, F.col("_offset") + F.col("_place") + 1).drop("_range", "_place", "_offset")


def with_previous(dealt: DataFrame, group: list[str], values: list[str], name: str = "previous") -> DataFrame:
    """A table of :func:`in_ranges` with the ``values`` of the group's row before each row, as a struct; null for the first."""
    row = F.struct(*values)
    lasts = dealt.groupBy(*group, "_range").agg(F.max_by(row, "_place").alias("_last"))
    before = lasts.select(*group, "_range", F.lag("_last").over(Window.partitionBy(*group).orderBy("_range")).alias("_before"))
    inner = dealt.withColumn(name, F.lag(row).over(Window.partitionBy(*group, "_range").orderBy("_place")))
    # Only a range's first row looks beyond it.
    return inner.join(before, [*group, "_range"]).withColumn(name, F.coalesce(name, "_before")).drop("_before")


def with_totals(dealt: DataFrame, group: list[str], sums: list[str]) -> DataFrame:
    """A table of :func:`in_ranges` with ``before_<c>`` for each column ``c`` of ``sums``: its total over the group's earlier rows."""
    parts = dealt.groupBy(*group, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*group, "_range", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sums])
    within = Window.partitionBy(*group, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums})
    totals = {f"before_{c}": F.col(f"before_{c}") + F.col(f"_offset_{c}") for c in sums}
    return inner.join(offsets, [*group, "_range"]).withColumns(totals).drop(*[f"_offset_{c}" for c in sums])


def running_totals(df: DataFrame, group: list[str], order: list[str], sums: list[str], tasks: int | None = None) -> DataFrame:
    """``df`` with ``before_<c>`` for each column ``c`` of ``sums``: its total over the group's earlier rows, 0 for the first.

    ``group`` columns are never null.  Rows that are equal in ``order`` follow each other in any order, so add them up first
    where that matters.
    """
    dealt = in_ranges(df, [*group, *order], tasks)
    return with_totals(dealt.repartition(tasks, *group, "_range") if tasks else dealt, group, sums).drop("_range", "_place")
