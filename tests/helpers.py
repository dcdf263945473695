"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt


def rows(df, *cols) -> list[tuple]:
    """Rows of ``df`` (optionally only ``cols``) as sorted tuples."""
    if cols:
        df = df.select(*cols)
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def as_dict(df, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
