"""Column expressions over ticks: the integer time unit of the production line.

A tick has no epoch and no time zone; one tick lasts ``minutes_per_tick``
minutes (six on the lines this library was written for).  Hour and day are
derived with truncating division and a sign-keeping remainder, so negative
ticks give negative hours and days rather than wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

MINUTES_PER_TICK = 6

# Doubles from -2^63 up to but not including 2^63 fit into a 64-bit tick.
LONG_LIMIT = 2.0**63


def check_minutes_per_tick(minutes_per_tick: int) -> int:
    if minutes_per_tick is None or minutes_per_tick <= 0:
        raise ValueError(f"minutes_per_tick must be above 0, got {minutes_per_tick!r}")
    return minutes_per_tick


def tick_value(c: Column, data_type: DataType | None = None) -> Column:
    """A recorded tick as BIGINT, or NULL.

    Time cells are read as 64-bit integers: NULL, NaN, infinite and
    fractional cells (``1042.37``) are not ticks and give NULL.  Integral
    columns pass through unchanged.
    """
    if isinstance(data_type, IntegralType):
        return c.cast("long")
    if data_type is not None and not isinstance(data_type, (DoubleType, FloatType)):
        c = c.try_cast("double")
    whole = ~F.isnan(c) & (c >= F.lit(-LONG_LIMIT)) & (c < F.lit(LONG_LIMIT)) & (c == F.rint(c))
    return F.when(whole, c.cast("long"))


def minutes(tick: Column, minutes_per_tick: int = MINUTES_PER_TICK) -> Column:
    return tick * F.lit(check_minutes_per_tick(minutes_per_tick)).cast("long")


def tick_hour(tick: Column, minutes_per_tick: int = MINUTES_PER_TICK) -> Column:
    """Hour of the relative day: ``(tick * m div 60) % 24``; tick -15 gives -1."""
    return (F.call_function("div", minutes(tick, minutes_per_tick), F.lit(60)) % 24).cast("int")


def tick_day_of_week(tick: Column, minutes_per_tick: int = MINUTES_PER_TICK) -> Column:
    """Relative day of the week: ``(tick * m div 1440) % 7``; not a calendar weekday."""
    return (F.call_function("div", minutes(tick, minutes_per_tick), F.lit(1440)) % 7).cast("int")


def work_shift(hour: Column) -> Column:
    """``night`` for hours >= 22 or < 6, ``early`` for 6 to 13, otherwise ``late``."""
    return (
        F.when(hour.between(6, 13), F.lit("early"))
        .when(~hour.between(14, 21), F.lit("night"))
        .otherwise(F.lit("late"))
    )


def gap_minutes(tick: Column, prev_tick: Column, minutes_per_tick: int = MINUTES_PER_TICK) -> Column:
    """Minutes since the previous event as DOUBLE; 0.0 when there is none."""
    return (F.coalesce(tick - prev_tick, F.lit(0)) * F.lit(check_minutes_per_tick(minutes_per_tick))).cast(
        "double"
    )
