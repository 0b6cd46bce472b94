"""Time column expressions.  Session time is UTC; local views take a zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanboard.functions.text import col_


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal (UTC); constant-folded by the optimizer."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def add_months(ts: Column | str, months: Column | int) -> Column:
    """``ts`` plus whole calendar months, clamped to the end of a shorter
    month (31 January plus one month is 29 February), time of day kept."""
    months = F.lit(months) if isinstance(months, int) else months
    return col_(ts) + F.make_interval(F.lit(0), months)


def epoch_to_ts(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; null and 0 give null."""
    c = col_(c)
    return F.when(c.isNotNull() & (c != 0), F.timestamp_seconds(c))


def week_start(ts: Column | str) -> Column:
    """The Monday (UTC) that opens the ISO week of ``ts``, as a date."""
    return F.to_date(F.date_trunc("week", col_(ts)))


def local_ts(ts: Column | str, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant."""
    return F.from_utc_timestamp(col_(ts), tz)


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(col_(ts)) + 1
