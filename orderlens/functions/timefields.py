"""Calendar and elapsed-time fields used by the order and courier reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (bigint).

    Both are timestamps without zone. Their difference is taken as an interval,
    as ``timestamp_diff`` would read them in the session's time zone.
    """
    gap = end - start
    part = lambda field: F.extract(F.lit(field), gap).cast("bigint")
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")


def minute_field(start: Column, end: Column) -> Column:
    """The minute field of ``end - start``: whole minutes modulo 60, signed.

    75 min 30 s gives 15; minus 5 min 30 s gives -5. This is what
    ``EXTRACT(MINUTE FROM interval)`` returns.
    """
    secs = seconds_between(start, end)
    field = F.call_function("div", F.abs(secs), F.lit(60)) % F.lit(60)
    return F.when(secs < 0, -field).otherwise(field).cast("int")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (int).

    NULL if there are more than an int holds.
    """
    return F.call_function("div", seconds_between(start, end), F.lit(60)).try_cast("int")


def weekday_label(ts: Column) -> Column:
    """Upper-case English day name padded to 9 characters (``'MONDAY   '``)."""
    return F.rpad(F.upper(F.date_format(ts, "EEEE")), 9, " ")


def iso_weekday(ts: Column) -> Column:
    """ISO day number: 1 for Monday to 7 for Sunday (int)."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def week_block(d: Column) -> Column:
    """Seven-day block of the year counted from 1 January (1..53), not ISO."""
    return (F.call_function("div", F.dayofyear(d) - F.lit(1), F.lit(7)) + F.lit(1)).cast("int")
