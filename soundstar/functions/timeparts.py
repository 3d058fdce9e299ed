"""Epoch conversion and calendar parts.

Log instants are epoch milliseconds in UTC.  Every conversion here produces
``TIMESTAMP_NTZ`` values by adding an interval to the epoch, so no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ts: str | Column) -> Column:
    """Whole-second wall clock: the epoch plus ``ts div 1000`` seconds.

    The remainder is taken toward zero as integer division does, so -1500 ms
    becomes 1969-12-31 23:59:59.
    """
    ms = _col(ts).cast("bigint")
    return F.timestamp_add("MILLISECOND", ms - (ms % 1000), F.expr(EPOCH_NTZ))


def epoch_ms_to_instant(ts: str | Column) -> Column:
    """Timestamp without zone keeping milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("bigint"), F.expr(EPOCH_NTZ))


def epoch_ms_to_date(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(epoch_ms_to_instant(ts))


def epoch_ms_to_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour, without zone."""
    ms = _col(ts).cast("bigint")
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(3_600_000)), F.expr(EPOCH_NTZ))


def epoch_ms_to_minute(ts: str | Column) -> Column:
    """The instant truncated to its UTC minute, without zone."""
    ms = _col(ts).cast("bigint")
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(60_000)), F.expr(EPOCH_NTZ))


def week_start(t: str | Column) -> Column:
    """Monday of the ISO week holding the date or timestamp ``t``."""
    d = F.to_date(_col(t))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def calendar_parts(start_time: str | Column, weekday: str = "week") -> list[Column]:
    """hour, day, week, month, year and weekday of a timestamp, as smallint.

    ``week`` is the ISO-8601 week number and ``year`` the calendar year.  By
    default ``weekday`` repeats the ISO week number, as the warehouse schema
    defines it; ``weekday='dow'`` gives the day of the week with Sunday 0.
    """
    t = _col(start_time)
    if weekday == "week":
        wd = F.weekofyear(t)
    elif weekday == "dow":
        wd = F.dayofweek(t) - 1
    else:
        raise ValueError(f"weekday must be 'week' or 'dow', not {weekday!r}")
    parts = {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": wd,
    }
    return [c.cast("smallint").alias(n) for n, c in parts.items()]
