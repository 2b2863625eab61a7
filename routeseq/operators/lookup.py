"""Joins of a large table to the rows that describe its keys, when a few keys hold most of it.

A plain join sends all rows of one key to one task.  Keys that are frequent enough for that to
matter are few by definition: no more than ``MOST`` keys can each hold more than one in ``MOST``
rows.  Their descriptions are broadcast, and only the rows of other keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.operators.ordering import dealt

#: At most so many keys are broadcast; every other key holds at most this share of the rows.
MOST = 50_000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], most: int = MOST, tasks: int | None = None) -> DataFrame:
    """Left join of ``rows``, a stored table, to ``table``, which has each combination of ``keys`` once.

    Rows without a match, those with a null key included, get nulls.  Rows of rare keys are dealt to ``tasks`` tasks; without
    that number, the session decides.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    frequent = counts.filter(F.col("_n") > rows.count() / most).drop("_n")
    marked = rows.join(F.broadcast(frequent.withColumn("_frequent", F.lit(True))), keys, "left")
    known = table.join(F.broadcast(frequent), keys, "left_semi")
    often = marked.filter("_frequent").drop("_frequent").join(F.broadcast(known), keys, "left")
    rare = marked.filter("_frequent IS NULL").drop("_frequent")
    if tasks:
        rare, table = dealt(rare, tasks, *keys), table.repartition(tasks, *keys)
    return often.unionByName(rare.join(table, keys, "left"))
