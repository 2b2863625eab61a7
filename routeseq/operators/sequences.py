"""Sequence operators: per-unit lists, fixed-length packing, labels and summaries.

Packing collects only the events of rank <= T.  The filter sits inside the
aggregate, so partial aggregation before the shuffle keeps at most T events
per unit and map task, and ``length_orig`` (a plain count) still sees every
event.  Arrays are ordered by sorting structs that start with ``rank``, since
``collect_list`` promises no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeseq.functions.ticks import MINUTES_PER_TICK, check_minutes_per_tick, tick_hour
from routeseq.functions.tokens import (
    DEFAULT_T,
    check_length,
    clip_pad,
    padding_mask,
    path_id,
    sequence_length,
    station_token,
)

ID = "Id"
SEQUENCE_COLUMNS = [
    "Id",
    "length_orig",
    "length",
    "truncated",
    "tokens",
    "dt",
    "hour",
    "mask",
    "path_id",
]
LABELLED_COLUMNS = SEQUENCE_COLUMNS + ["Response"]


def _event_struct(df: DataFrame) -> Column:
    fields = [F.col("rank"), station_token(F.col("line"), F.col("station")).alias("token")]
    if "dt_min" in df.columns:
        fields.append(F.col("dt_min").alias("dt"))
    else:
        fields.append(F.col("tick"))
    if "hour" in df.columns:
        fields.append(F.col("hour"))
    return F.struct(*fields)


def _lists(sorted_events: Column, has_dt: bool, has_hour: bool, minutes_per_tick: int) -> dict[str, Column]:
    tokens = F.transform(sorted_events, lambda e: e["token"])
    if has_dt:
        dt = F.transform(sorted_events, lambda e: e["dt"])
    else:
        # Gaps from consecutive ticks of the ordered list; 0.0 for the first.
        ticks = F.transform(sorted_events, lambda e: e["tick"])
        before = F.slice(F.concat(F.slice(ticks, 1, 1), ticks), F.lit(1), F.size(ticks))
        dt = F.zip_with(ticks, before, lambda t, b: ((t - b) * F.lit(minutes_per_tick)).cast("double"))
    if has_hour:
        hour = F.transform(sorted_events, lambda e: e["hour"])
    else:
        hour = F.transform(sorted_events, lambda e: tick_hour(e["tick"], minutes_per_tick))
    return {"tokens": tokens, "dt": dt, "hour": hour}


def collect_sequences(enriched: DataFrame) -> DataFrame:
    """Each unit's full ordered token, gap and hour lists, before clipping.

    Every event of a unit is held in one list, so this is for logs whose units
    are bounded in size (such as one melted from a wide export).
    """
    has_dt, has_hour = "dt_min" in enriched.columns, "hour" in enriched.columns
    agg = enriched.groupBy(ID).agg(
        F.count(F.lit(1)).alias("length_orig"),
        F.array_sort(F.collect_list(_event_struct(enriched))).alias("ev"),
    )
    lists = _lists(F.col("ev"), has_dt, has_hour, MINUTES_PER_TICK)
    return agg.select(ID, "length_orig", lists["tokens"].alias("tokens"), lists["dt"].alias("dt"),
                      lists["hour"].alias("hour"))


def pack_sequences(
    events: DataFrame,
    T: int = DEFAULT_T,
    minutes_per_tick: int = MINUTES_PER_TICK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """One fixed-length sequence per unit with at least one event.

    ``events`` needs ``Id``, ``rank``, ``line`` and ``station``, plus either
    ``dt_min``/``hour`` (an enriched log) or ``tick`` (gaps and hours are then
    derived from the ordered first T ticks).  When ``events`` holds only the
    first T events of each unit, pass the full per-unit event counts as
    ``counts`` (``Id``, ``length_orig``).
    """
    T = check_length(T)
    m = check_minutes_per_tick(minutes_per_tick)
    has_dt, has_hour = "dt_min" in events.columns, "hour" in events.columns
    head = F.collect_list(F.when(F.col("rank") <= T, _event_struct(events)))
    if counts is None:
        agg = events.groupBy(ID).agg(F.count(F.lit(1)).alias("length_orig"), head.alias("ev"))
    else:
        agg = events.groupBy(ID).agg(head.alias("ev")).join(counts.select(ID, "length_orig"), ID)
    ordered = F.slice(F.array_sort(F.col("ev")), 1, T)
    heads = agg.select(ID, F.col("length_orig").cast("long").alias("length_orig"), ordered.alias("ev"))
    return pack_heads(heads, _lists(F.col("ev"), has_dt, has_hour, m), T)


def pack_heads(heads: DataFrame, lists: dict[str, Column], T: int) -> DataFrame:
    """Sequences from ``Id``, ``length_orig`` and the ordered ``tokens``, ``dt`` and ``hour`` lists of the first T events."""
    length, truncated = sequence_length(F.col("length_orig"), T)
    return heads.select(
        ID,
        "length_orig",
        length.alias("length"),
        truncated.alias("truncated"),
        clip_pad(lists["tokens"], T, 0).alias("tokens"),
        clip_pad(lists["dt"], T, 0.0).alias("dt"),
        clip_pad(lists["hour"], T, 0).alias("hour"),
        padding_mask(length, T).alias("mask"),
        path_id(lists["tokens"], T).alias("path_id"),
    )


def pack_ticks(heads: DataFrame, T: int = DEFAULT_T, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Sequences from ``Id``, ``length_orig`` and ``ev``, each unit's first T events in order (structs with ``token`` and ``tick``)."""
    return pack_heads(heads, _lists(F.col("ev"), False, False, check_minutes_per_tick(minutes_per_tick)), check_length(T))


def dedupe_labels(numeric: DataFrame) -> DataFrame:
    """One label per unit: the greatest non-null ``Response``, so 0 and 1 give 1."""
    return numeric.groupBy(ID).agg(F.max("Response").cast("int").alias("Response"))


def attach_labels(sequences: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``Response`` to every sequence; sequences without a label keep NULL."""
    return sequences.join(labels.select(ID, "Response"), ID, "left")


def sequence_summary(sequences: DataFrame) -> DataFrame:
    """One row: sequences, truncated, truncated share in percent and mean length."""
    return sequences.agg(
        F.count(F.lit(1)).alias("sequences"),
        F.count_if(F.col("truncated") == 1).alias("truncated"),
        F.avg("length_orig").alias("mean"),
    ).select(
        F.col("sequences").cast("long"),
        F.col("truncated").cast("long"),
        F.round(F.lit(100.0) * F.col("truncated") / F.greatest(F.col("sequences"), F.lit(1)), 2).alias(
            "truncated_pct"
        ),
        F.round(F.coalesce(F.col("mean"), F.lit(0.0)), 2).cast("double").alias("mean_length_orig"),
    )
