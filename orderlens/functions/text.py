"""Text cleaning expressions: sentinel nulls, unit suffixes and id lists.

The raw delivery tables spell a missing value three ways (NULL, the text
``'null'`` and ``''``) and keep units glued to numbers (``'13.4km'``,
``'25 mins'``). These helpers turn that text into typed values. A value that
still does not parse becomes NULL; callers that must report it compare the
parsed value with the raw one (see ``measure_unparsed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text used in the raw tables for a missing value.
NULL_TEXT = "null"

# Unit suffixes stripped from raw measures, tested in this order.
DISTANCE_SUFFIXES = ("km",)
DURATION_SUFFIXES = ("mins", "minute", "minutes")

# One integer, optionally signed, with nothing else around it.
_INTEGER_PIECE = r"^-?[0-9]+$"
# Integers separated by commas, spaces allowed around each one.
_ID_LIST_TEXT = r"^ *-?[0-9]+ *(, *-?[0-9]+ *)*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_empty(c: Column | str) -> Column:
    """NULL or exactly ``'null'`` becomes ``''``; anything else is kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit(NULL_TEXT)), F.lit("")).otherwise(c)


def missing_as_null(c: Column | str) -> Column:
    """Exactly ``'null'`` becomes NULL; anything else is kept."""
    c = _col(c)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(c)


def is_delivered(cancellation: Column | str) -> Column:
    """A delivery row succeeded when its cancellation is NULL, ``'null'`` or ``''``.

    Never NULL itself, so it can be used directly in filters and counts.
    """
    c = _col(cancellation)
    return c.isNull() | (c == F.lit(NULL_TEXT)) | (c == F.lit(""))


def strip_unit(c: Column | str, suffixes: Sequence[str]) -> Column:
    """Remove a unit suffix the way SQL ``TRIM(chars FROM s)`` does.

    When the text ends with one of ``suffixes`` (first match wins, case
    sensitive) every leading and trailing character belonging to that suffix is
    removed; otherwise the text is unchanged.
    """
    c = _col(c)
    out = None
    for suffix in suffixes:
        trimmed = F.btrim(c, F.lit(suffix))
        out = (F.when(c.endswith(suffix), trimmed) if out is None
               else out.when(c.endswith(suffix), trimmed))
    return c if out is None else out.otherwise(c)


def _number_text(raw: Column | str, suffixes: Sequence[str]) -> Column:
    return F.trim(strip_unit(missing_as_null(raw), suffixes))


def parse_distance(raw: Column | str, precision: int = 12, scale: int = 3) -> Column:
    """Kilometres from text such as ``'13.4km'``, ``'13.4 km'`` or ``'20'``."""
    return _number_text(raw, DISTANCE_SUFFIXES).try_cast(f"decimal({precision},{scale})")


def parse_duration(raw: Column | str) -> Column:
    """Whole minutes from text such as ``'25'``, ``'25mins'`` or ``'25 minutes'``."""
    return _number_text(raw, DURATION_SUFFIXES).try_cast("int")


def parse_pickup(raw: Column | str) -> Column:
    """Pickup time without zone from ``'YYYY-MM-DD HH:MM:SS'`` text."""
    return F.trim(missing_as_null(raw)).try_cast("timestamp_ntz")


def measure_unparsed(raw: Column | str, parsed: Column) -> Column:
    """True when a raw measure holds a value (not NULL or ``'null'``) that did not parse."""
    raw = _col(raw)
    return raw.isNotNull() & (raw != F.lit(NULL_TEXT)) & parsed.isNull()


def _integer_pieces(c: Column | str) -> Column:
    pieces = F.transform(F.split(missing_as_empty(c), ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p.rlike(_INTEGER_PIECE))


def id_list(c: Column | str) -> Column:
    """Parse comma separated component ids into ``array<bigint>``.

    NULL, ``'null'`` and ``''`` give an empty array. Each piece is trimmed of
    outer spaces; pieces that are not integers, or too long for an id, are skipped.
    Repeats and order are kept, so ``'1, 1'`` gives ``[1, 1]``.
    """
    parsed = F.transform(_integer_pieces(c), lambda p: p.try_cast("bigint"))
    return F.filter(parsed, lambda x: x.isNotNull())


def lists_impossible_id(c: Column | str) -> Column:
    """True when a list names an integer that is too long to be an id."""
    return F.exists(_integer_pieces(c), lambda p: p.try_cast("bigint").isNull())


def is_id_list_text(c: Column | str) -> Column:
    """True when a list is empty (after sentinels) or only integers and commas."""
    text = missing_as_empty(c)
    return (text == F.lit("")) | text.rlike(_ID_LIST_TEXT)
