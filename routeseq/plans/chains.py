"""Lazy chains of the stored jobs: the same rows, without writing anything.

Queries that only need a job's rows (not the stored files) build them here;
the stored jobs in :mod:`routeseq.plans.jobs` write exactly these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routeseq.functions.ticks import MINUTES_PER_TICK
from routeseq.functions.tokens import DEFAULT_T
from routeseq.operators import events as ev
from routeseq.operators import quality as q
from routeseq.operators import sequences as sq
from routeseq.operators import wide
from routeseq.operators.ordering import UNITS_PER_TASK, tasks_for

ID = "Id"


def event_log(wide_dates: DataFrame) -> DataFrame:
    """Ranked event log of a wide time export (``Id, line, station, tick, rank``)."""
    return ev.rank_bounded(wide.melt_events(wide_dates), tasks_for(wide_dates, UNITS_PER_TASK)).select(*ev.LOG_COLUMNS)


def enriched_log(wide_dates: DataFrame, minutes_per_tick: int = MINUTES_PER_TICK) -> DataFrame:
    """Enriched event log of a wide time export; predecessors come from the ranking window."""
    ranked = ev.rank_bounded(wide.melt_events(wide_dates), tasks_for(wide_dates, UNITS_PER_TASK))
    return ev.enrich(ranked, minutes_per_tick)


def sequences(
    wide_dates: DataFrame,
    numeric: DataFrame | None,
    T: int = DEFAULT_T,
    minutes_per_tick: int = MINUTES_PER_TICK,
) -> DataFrame:
    """Packed sequences of a wide time export, labelled from ``numeric`` when given."""
    packed = sq.pack_sequences(enriched_log(wide_dates, minutes_per_tick), T, minutes_per_tick)
    if numeric is None:
        return packed
    return sq.attach_labels(packed, sq.dedupe_labels(numeric)).select(*sq.LABELLED_COLUMNS)


def keyed_exports(exports: dict[str, DataFrame], fill: str = "UNK") -> dict[str, DataFrame]:
    """The three keyed tables ingest stores, as lazy plans.

    The time export is typed as BIGINT ticks and gets its keys in the same
    projection; the other two are joined to those keys on ``Id``.
    """
    dates = wide.with_route_keys(exports["train_date"])
    keys = dates.select(ID, *wide.KEY_COLUMNS)
    return {
        "train_numeric": exports["train_numeric"].join(keys, ID, "left"),
        "train_categorical": wide.fill_categorical(exports["train_categorical"], fill).join(keys, ID, "left"),
        "train_date": dates,
    }


def ingest_null_report(exports: dict[str, DataFrame], fill: str = "UNK") -> DataFrame:
    """The null report ingest writes: profiles of the three keyed tables.

    The time export has one row per unit, so joining its keys adds no rows.
    Measurements and categories are therefore counted where they are scanned,
    and only unit numbers meet the keys.
    """
    keys = wide.route_keys(exports["train_date"])
    tables = {
        "train_numeric": exports["train_numeric"],
        "train_categorical": wide.fill_categorical(exports["train_categorical"], fill),
        "train_date": wide.with_route_keys(exports["train_date"]),
    }
    report = q.null_report(tables)
    for name in ("train_numeric", "train_categorical"):
        keyed = exports[name].select(ID).join(keys, ID, "left").select(*wide.KEY_COLUMNS)
        report = report.unionByName(q.null_profile(keyed, name))
    return report
