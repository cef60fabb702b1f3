"""Calendar and date expressions.

Calendars are generated from their parameters with ``sequence``/``explode``,
so their size is known from the date range alone and they are safe to
broadcast.  Timestamps are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def lit_date(d: DateLike) -> Column:
    return F.lit(as_date(d))


def to_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def day_start(day: Column | str) -> Column:
    """Midnight at the start of a day, as ``timestamp_ntz``."""
    day = F.col(day) if isinstance(day, str) else day
    return day.cast("timestamp_ntz")


def is_midnight(ts: Column | str) -> Column:
    """True when the timestamp is exactly 00:00:00.000000."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts == day_start(to_day(ts))


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def day_key(c: Column | str) -> Column:
    """Year-day-month text key, e.g. ``2024-15-06`` for 15 June 2024."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-dd-MM")


def day_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM-dd")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double (NULL if either is NULL)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3600e6)


def lookback_start(as_of: DateLike, lookback_months: int) -> dt.date:
    """First day of the month ``lookback_months + 1`` months before ``as_of``.

    On 2024-03-15 with a lookback of 1 the window starts 2024-01-01.
    """
    d = as_date(as_of)
    months = d.year * 12 + (d.month - 1) - (lookback_months + 1)
    return dt.date(months // 12, months % 12 + 1, 1)


def pay_date_sql(day_sql: str, first_day: DateLike, last_day: DateLike, period_days: int = 14) -> str:
    """SQL text of :func:`pay_date` for a day given as SQL text."""
    first, last = f"DATE '{as_date(first_day).isoformat()}'", f"DATE '{as_date(last_day).isoformat()}'"
    return (
        f"CASE WHEN {day_sql} BETWEEN {first} AND {last} THEN date_add({first}, "
        f"CAST(floor(datediff({day_sql}, {first}) / {period_days}) * {period_days} + {period_days - 1} AS INT)) END"
    )


def pay_date(day: Column | str, first_day: DateLike, last_day: DateLike, period_days: int = 14) -> Column:
    """Pay date of ``day``: the last day of its ``period_days`` block.

    Blocks start on ``first_day``; days outside ``[first_day, last_day]`` have
    no pay date (NULL).
    """
    if isinstance(day, str):
        return F.expr(pay_date_sql(f"`{day}`", first_day, last_day, period_days))
    start = lit_date(first_day)
    offset = F.datediff(day, start)
    end = F.date_add(start, (F.floor(offset / period_days) * period_days + (period_days - 1)).cast("int"))
    return F.when(day.between(start, lit_date(last_day)), end)


def ts_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
