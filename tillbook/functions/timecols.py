"""Time columns: local wall-clock time, business day, weekday and calendar week.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation. None depends on the session time zone: an instant is turned
shifted by the named zone's offset at that moment (daylight saving included), and
the result is re-read as a zone-less UTC reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_reading(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def local_time(ts: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, as TIMESTAMP_NTZ."""
    return utc_reading(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Business day of an instant: the date of its wall-clock time in ``tz``.

    Whole days are counted from the shifted seconds. Every job needs the day of every
    row, and ``convert_timezone``, which looks up the zone's name each time, takes
    several times as long.
    """
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(ts, tz)) / 86400).cast("int"))


def weekday0(day: Column) -> Column:
    """Monday = 0 .. Sunday = 6 (Spark's ``dayofweek`` starts on Sunday)."""
    return F.weekday(day)


def weekday_name(weekday: Column, labels: tuple[str, ...]) -> Column:
    """Label of a Monday-based weekday number (0 = Monday)."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), (weekday + 1).cast("int"))


def weekday_label(day: Column, labels: tuple[str, ...]) -> Column:
    """Label of a day's weekday, Monday first."""
    return weekday_name(weekday0(day), labels)


def week_year(day: Column) -> Column:
    return F.year(day)


def monday_week_number(day: Column) -> Column:
    """Monday-started week of the year, '00'..'53'; days before the first Monday are '00'.

    It counts the Mondays of the year up to and including the day, which is
    the ``%W`` week of C's strftime (not the ISO week).
    """
    n = F.floor((F.dayofyear(day) + 6 - weekday0(day)) / 7)
    return F.lpad(n.cast("string"), 2, "0")


def next_monday_on_or_after(day: Column) -> Column:
    """The Monday that ends the Tuesday..Monday week holding ``day``."""
    return F.date_add(day, F.pmod(F.lit(7) - weekday0(day), F.lit(7)).cast("int"))


def instant_bounds(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants that surely enclose local days ``first_day..last_day`` in any zone.

    Zone offsets stay within one day, so a day of slack on each side is
    enough. A filter on these raw bounds reaches the Parquet scan (and the
    partition filter of a stored table), unlike one on the derived local day.
    """
    lo = dt.datetime.combine(first_day - dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last_day + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)
    return lo, hi


def instant_upper_bound(last_day: dt.date) -> dt.datetime:
    return instant_bounds(last_day, last_day)[1]


def within_instants(ts: Column, first_day: dt.date | None, last_day: dt.date) -> Column:
    """Pushable pre-filter on the raw instant for local days up to ``last_day``."""
    if first_day is None:
        return ts < F.lit(instant_upper_bound(last_day))
    lo, hi = instant_bounds(first_day, last_day)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))
